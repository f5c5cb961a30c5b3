"""Physical plans: pruned scans, pushed filters, no needless exchanges, broadcasts only
where asked, no Python in the native jobs, and results independent of partitioning."""

import re

import pytest

from skein.operators import words as W
from skein.plans import catalog, corpus, library
from skein.sources import tables as line_tables
from skein.sources.tables import read_table
from skein.streaming import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(tables):
    return tables["sf0.01"]


def test_token_pairs_operator_has_no_exchange(spark, sf):
    raw = read_table(spark, sf, "corpus_lines")
    text = plan(W.token_pairs(raw))
    assert "Exchange" not in text


def test_word_count_prunes_columns_and_stays_in_jvm(spark, sf):
    df = corpus.word_count(spark, sf)
    text = plan(df)
    assert "ReadSchema: struct<file_path:string,line_offset:bigint,line:string>" in text
    assert "EvalPython" not in text
    assert "partial_count" in text


def test_stop_words_are_broadcast(spark, sf):
    df = corpus.stopword_filtered_word_count(spark, sf)
    df.collect()
    assert "BroadcastHashJoin" in plan(df) or "BroadcastHashJoin" in df._jdf.queryExecution() \
        .executedPlan().toString()


def test_prefix_filter_reaches_the_scan(spark, sf):
    text = plan(catalog.recursive_listing(spark, sf))
    assert "StringStartsWith(path,/data/loans/)" in text


def test_latest_member_is_aggregated_before_the_join(spark, sf):
    text = plan(library.loan_borrower_join(spark, sf))
    assert "max_by" in text and "EvalPython" not in text


def test_results_do_not_depend_on_partitioning(spark, sf):
    before = sorted(map(tuple, corpus.word_count(spark, sf).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(map(tuple, corpus.word_count(spark, sf).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_counts_of_two_halves_add_up(spark, sf):
    from pyspark.sql import functions as F
    from skein.sources.tables import distinct_lines
    lines = distinct_lines(read_table(spark, sf, "corpus_lines").select(
        "file_path", "line_offset", "line"))
    odd = F.abs(F.xxhash64("file_path")) % 2 == 1
    a = W.word_count(lines.where(odd))
    b = W.word_count(lines.where(~odd))
    merged = a.unionByName(b).groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert sorted(map(tuple, merged.collect())) == sorted(
        map(tuple, W.word_count(lines).collect()))


def test_day_arithmetic_ignores_the_session_time_zone(spark, sf):
    from skein.plans import library
    utc = sorted(map(tuple, catalog.late_file_report(spark, sf).collect()))
    late_loans = sorted(map(tuple, library.late_loan_arrivals(spark, sf)
                            .select("loan_id", "delay_days").collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(map(tuple, catalog.late_file_report(spark, sf)
                           .select("path", "day", "delay_hours").collect()))
        other_loans = sorted(map(tuple, library.late_loan_arrivals(spark, sf)
                                 .select("loan_id", "delay_days").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(p, d, h) for p, d, _, h in utc] == other
    assert late_loans == other_loans


def test_the_day_is_computed_per_line_not_per_token(spark, sf):
    text = corpus.daily_word_count(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Generate explode") < text.index("dt=([0-9]")


def test_lines_of_a_file_stay_together_for_counts_per_file(spark, tables):
    """Else each task sees a word of a file once per line, and sends it on as often."""
    for job in (corpus.per_file_word_count, corpus.word_document_frequency, corpus.inverted_index):
        by_file = re.search(r"hashpartitioning\(file_path#\d+, __part#", plan(job(spark, tables["sf0.001"])))
        assert by_file, job


def test_scores_keep_the_counts_without_another_join(spark):
    counts = spark.createDataFrame([("a", "x", 2), ("a", "y", 1), ("b", "x", 3)],
                                   "file_path string, word string, cnt long")
    scored = W.tf_idf(counts, keep=["cnt"])
    assert plan(scored).count("Join") == 2
    assert {(r.file_path, r.word, r.cnt) for r in scored.collect()} == set(map(tuple, counts.collect()))


def test_arriving_lines_are_not_shuffled_by_their_text(spark, tables, tmp_path):
    plans = []
    sink = jobs.new_lines_to(lambda lines, _: plans.append(plan(lines)), str(tmp_path / "ledger"))
    batch = read_table(spark, tables["sf0.001"], "corpus_lines")
    for number in (0, 1):
        sink(batch, number)
    for text in plans:
        assert "hashpartitioning(file_path#" in text
        assert not re.search(r"hashpartitioning\([^)]*\bline#", text)


@pytest.mark.parametrize("job", [corpus.per_file_word_count, corpus.word_document_frequency])
def test_counts_per_file_take_more_tasks_for_larger_tables(spark, tables, monkeypatch, job):
    monkeypatch.setattr(line_tables, "TASK_BYTES", 100)
    tasks = line_tables.tasks_for(spark, tables["sf0.001"], "corpus_lines")
    assert tasks > 200
    text = plan(job(spark, tables["sf0.001"]))
    assert re.search(rf"hashpartitioning\(file_path#\d+, __part#\d+L, {tasks}\)", text)
    assert re.search(rf"hashpartitioning\(file_path#\d+, word#\d+, {tasks}\)", text)


def test_lines_that_recur_are_divided_by_their_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_tables, "TASK_BYTES", 10_000)
    line = "the same words in every line " * 10
    (spark.range(5000).selectExpr("'a' AS file_path", "id * 291 AS line_offset", f"'{line}' AS line")
     .write.parquet(str(tmp_path / "corpus_lines.parquet")))
    assert line_tables.tasks_for(spark, str(tmp_path), "corpus_lines") == 5000 * len(line) // 10_000 + 1
