"""User functions, group reducers and piped programs on small made-up rows, including
NULLs, empty groups and a failing program."""

import sys

import pytest
from pyspark.sql import functions as F

from skein.operators.custom import broadcast_side, flat_map, pipe_rows, reduce_groups
from skein.plans import corpus
from skein.scripts import script_path


def test_flat_map_gives_zero_or_more_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, None)], "id INT, text STRING")

    def split(row, side):
        return [(row["id"], w) for w in (row["text"] or "").split()]

    out = flat_map(df, split, "id INT, word STRING").collect()
    assert sorted(map(tuple, out)) == [(1, "a"), (1, "b")]


def test_setup_runs_once_per_task_with_side_data(spark):
    stop = broadcast_side(spark, spark.createDataFrame([("b",)], "entry STRING"), "entry")
    df = spark.createDataFrame([("a b c",), ("b b",)], "text STRING").repartition(2)

    def keep(row, side):
        return [(w,) for w in row["text"].split() if w not in side]

    out = flat_map(df, keep, "word STRING", setup=lambda: stop.value).collect()
    assert sorted(r.word for r in out) == ["a", "c"]


def test_side_data_size_is_checked(spark):
    big = spark.range(11).select(F.col("id").cast("string").alias("entry"))
    with pytest.raises(ValueError):
        broadcast_side(spark, big, "entry", max_rows=10)


def test_reduce_groups_with_and_without_combiner(spark):
    rows = [("hot", "1")] * 500 + [("cold", "2"), ("cold", "x"), ("none", "oops")]
    df = spark.createDataFrame(rows, "word STRING, count STRING").repartition(4)

    def total(key, values):
        ints = [int(v["count"]) for v in values if v["count"].lstrip("+-").isdigit()]
        return [(key[0], sum(ints))] if ints else []

    def partial(key, values):
        return [(w, str(n)) for w, n in total(key, values)]

    plain = reduce_groups(df, "word", total, "word STRING, cnt BIGINT").collect()
    combined = reduce_groups(df, "word", total, "word STRING, cnt BIGINT", combine=partial,
                             combine_schema="word STRING, count STRING").collect()
    expected = [("cold", 2), ("hot", 500)]
    assert sorted(map(tuple, plain)) == expected
    assert sorted(map(tuple, combined)) == expected


def test_pipe_rows_sorts_reducer_input_and_fails_on_exit_status(spark):
    df = spark.createDataFrame([("b\t1",), ("a\t2",), ("b\t3",)], "line STRING")
    mapped = pipe_rows(df.select(F.split("line", "\t")[0].alias("word"),
                                 F.split("line", "\t")[1].alias("cnt")),
                       f"{sys.executable} -c \"import sys; sys.stdout.write(sys.stdin.read())\"",
                       "word STRING, cnt STRING")
    reduced = pipe_rows(mapped, f"{sys.executable} {script_path('wc_reducer.py')}",
                        "word STRING, cnt STRING", key="word")
    assert sorted(map(tuple, reduced.collect())) == [("a", "2"), ("b", "4")]
    failing = pipe_rows(df, f"{sys.executable} -c \"import sys; sys.exit(3)\"", "x STRING")
    with pytest.raises(Exception):
        failing.collect()


def test_word_count_refuses_existing_output(spark, tables, tmp_path):
    out = tmp_path / "exists"
    out.mkdir()
    with pytest.raises(FileExistsError):
        corpus.word_count(spark, tables["sf0.001"], out=str(out))


def test_text_files_word_count_reads_folders(spark, tmp_path):
    d = tmp_path / "texts" / "dt=2025-01-01"
    d.mkdir(parents=True)
    (d / "a.txt").write_text("to be or\nnot to be\n", encoding="utf-8")
    (tmp_path / "texts" / "b.txt").write_text("be\n", encoding="utf-8")
    got = {r.word: r.cnt for r in
           corpus.text_files_word_count(spark, str(tmp_path / "texts")).collect()}
    assert got == {"to": 2, "be": 3, "or": 1, "not": 1}


def test_plain_values_reach_user_functions(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(big, "a"), (None, "b"), (None, "c")], "id BIGINT, t STRING")
    same = flat_map(df, lambda row, side: [(row["id"], row["t"])], "id BIGINT, t STRING")
    assert {tuple(r) for r in same.collect()} == {(big, "a"), (None, "b"), (None, "c")}
    sizes = reduce_groups(df, "id", lambda key, rows: [(key[0], len(list(rows)))],
                          "id BIGINT, n INT")
    assert {tuple(r) for r in sizes.collect()} == {(big, 1), (None, 2)}
    texts = spark.createDataFrame([("\\N",), (None,), ("",)], "t STRING")
    assert {r.t for r in pipe_rows(texts, "cat", "t STRING").collect()} == {"\\N", None, ""}


def test_anagram_groups(spark, tables):
    from collections import defaultdict

    from skein.plans import corpus, usercode
    expected = defaultdict(set)
    for row in corpus.word_count(spark, tables["odd"]).collect():
        for word in filter(None, row.word.split("\v")):
            expected["".join(sorted(word))].add(word)
    got = usercode.script_anagram_groups(spark, tables["odd"]).collect()
    assert {r.letters: (r.words, r.n_words) for r in got} == {
        k: (sorted(v), len(v)) for k, v in expected.items() if len(v) > 1}
