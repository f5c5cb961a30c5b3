"""Merges take in every new file once, whatever stops them and however old the file is.
The rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skein.operators.keyed_log import KeyedLog
from skein.operators.upsert import merge_new_files
from skein.plans import incremental
from tests.helpers import lines_of, write_line_table


def _day(text):
    return dt.datetime.fromisoformat(f"{text}T00:00:00+00:00")


def _counts(df):
    return dict(map(tuple, df.collect()))


def test_later_runs_merge_new_files_of_any_period(spark, tmp_path):
    folder, table = str(tmp_path / "tables"), str(tmp_path / "counts")
    rows = lines_of("/c/a", ["x y"], _day("2025-02-01"))
    write_line_table(folder, "corpus_lines", rows)
    assert _counts(incremental.incremental_word_count_upsert(spark, folder, table)) == {
        "x": 1, "y": 1}
    rows += lines_of("/c/b", ["x z"], _day("2025-02-03"))  # the same quarter
    rows += lines_of("/c/old", ["old"], _day("2024-01-01"))
    write_line_table(folder, "corpus_lines", rows)
    expected = {"x": 2, "y": 1, "z": 1, "old": 1}
    for unit in ("quarter", "year"):
        got = incremental.incremental_word_count_upsert(spark, folder, table, unit)
        assert _counts(got) == expected


def test_later_members_replace_earlier_ones(spark, tmp_path):
    folder, table = str(tmp_path / "tables"), str(tmp_path / "members")
    rows = lines_of("/m/a", ["1,Ada,Old,30,math"], _day("2025-02-01"))
    write_line_table(folder, "member_lines", rows)
    incremental.member_latest_upsert(spark, folder, table)
    rows += lines_of("/m/b", ["1,Ada,New,31,math"], _day("2025-02-02"))
    write_line_table(folder, "member_lines", rows)
    got = incremental.member_latest_upsert(spark, folder, table).collect()
    assert [(r.last_name, r.age) for r in got] == [("New", "31")]


def test_a_stopped_merge_goes_on_where_it_stopped(spark, tmp_path):
    schema = "file_path STRING, file_mtime TIMESTAMP, line_offset BIGINT, line STRING"
    rows = [("/a", _day("2025-01-01"), 0, "a"), ("/b", _day("2025-02-01"), 0, "b")]
    lines = spark.createDataFrame(rows, schema)
    table = KeyedLog(spark, str(tmp_path / "t"), schema, "line", lambda rows: rows)
    merged = []

    def changes(batch):
        merged.append(batch.first().line)
        if merged == ["a", "b"]:
            raise RuntimeError("stopped")
        return batch.select("file_path", "file_mtime", "line_offset", "line")

    with pytest.raises(RuntimeError):
        merge_new_files(lines, table, changes, "month")
    got = merge_new_files(lines, table, changes, "month")
    assert merged == ["a", "b", "b"]
    assert sorted(r.line for r in got.collect()) == ["a", "b"]
    assert merge_new_files(lines, table, changes, "month").count() == 2 and len(merged) == 3


def test_a_small_change_touches_few_files(spark, tmp_path):
    """Keys 0 to 999, then one key more often; sums are folded every third step."""
    table = KeyedLog(spark, str(tmp_path / "t"), "k BIGINT, n BIGINT", "k",
                     lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), fold_every=3)
    table.add(0, spark.range(1000).select(F.col("id").alias("k"), F.lit(1).cast("bigint").alias("n")))
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "t").rglob("*.parquet")}
    one = spark.createDataFrame([(7, 5)], "k BIGINT, n BIGINT")
    table.add(1, one)
    table.add(1, one)  # repeated after a stop: replaces the step
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "t").rglob("*.parquet")}
    assert len(after) == len(before) + 1 and before.items() <= after.items()
    bucket = table.buckets_of(one)
    found = table.rows(buckets=bucket)
    assert dict(map(tuple, found.where("k = 7").collect())) == {7: 6}
    assert 0 < found.count() < 200
    table.add(2, one)
    assert (tmp_path / "t/folded/step=2").exists()
    got = dict(map(tuple, table.rows().collect()))
    assert len(got) == 1000 and got[7] == 11 and sum(got.values()) == 1010
    assert dict(map(tuple, table.rows(before=2).collect()))[7] == 6


def test_result_does_not_depend_on_batch_boundaries(spark, tables):
    from skein.plans import corpus, incremental
    folder = tables["sf0.001"]
    expected = sorted(map(tuple, corpus.word_count(spark, folder).collect()))
    for unit in ("month", "year"):
        got = incremental.incremental_word_count_upsert(spark, folder, unit=unit)
        assert sorted(map(tuple, got.collect())) == expected


def test_prepared_tables_give_the_same_results_without_a_copy_shuffle(spark, tables, tmp_path):
    from skein.plans import corpus, files, library
    from skein.plans.prepare import prepare_tables
    from skein.sources.tables import distinct_lines, read_table
    folder = tables["odd"]
    out = str(tmp_path / "clean")
    prepare_tables(spark, folder, out)
    for job in (corpus.word_count, library.loan_borrower_join, files.file_profile):
        assert sorted(map(tuple, job(spark, out).collect())) == sorted(
            map(tuple, job(spark, folder).collect()))
    clean = read_table(spark, out, "corpus_lines")
    plan = distinct_lines(clean, "split")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
