"""Sinks round-trip exactly; small helpers behave as documented.  All rows here are
made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from skein.functions.text import strip_whitespace
from skein.operators.relational import merge_counts, observe_counts, pipeline, swap
from skein.sources.sequence import read_sequence, write_sequence
from skein.sources.textfiles import profile_text_files, read_documents, read_kv, write_kv, \
    write_lines


ODD_WORDS = [("zażółć", 1), ("ß", 2147483648), ("", -2), ("x" * 300, 0), ("a,b", 7),
             ("naïve\u00a0space", 3), ("\ufeffbom", 5)]


def test_kv_roundtrip_keeps_text_and_large_values(spark, tmp_path):
    df = spark.createDataFrame(ODD_WORDS, "word STRING, cnt BIGINT")
    path = str(tmp_path / "kv")
    write_kv(df, path, "word", "cnt")
    with pytest.raises(Exception):
        write_kv(df, path, "word", "cnt")
    back = read_kv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(ODD_WORDS)


def test_kv_reader_fails_or_drops_malformed_lines(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.createDataFrame([("a\t1",), ("a\t2",), ("b\toops",), ("no-tab",)], "value STRING") \
        .write.text(path)
    with pytest.raises(Exception):
        read_kv(spark, path).collect()
    got = read_kv(spark, path, on_error="drop").groupBy("word").agg(F.sum("cnt")).collect()
    assert [tuple(r) for r in got] == [("a", 3)]


def test_sequence_roundtrip(spark, tmp_path):
    df = spark.createDataFrame(ODD_WORDS, "word STRING, cnt BIGINT")
    path = str(tmp_path / "seq")
    write_sequence(df, path)
    assert sorted(map(tuple, read_sequence(spark, path).collect())) == sorted(ODD_WORDS)
    raw = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text",
                                          "org.apache.hadoop.io.LongWritable").collect()
    assert sorted(raw) == sorted(ODD_WORDS)


def test_write_lines_overwrite_append_and_documents(spark, tmp_path):
    path = str(tmp_path / "text")
    one = spark.createDataFrame([("first",), ("second",)], "line STRING")
    write_lines(one, path)
    write_lines(spark.createDataFrame([("third",)], "line STRING"), path, mode="append")
    assert sorted(r.value for r in spark.read.text(path).collect()) == [
        "first", "second", "third"]
    write_lines(spark.createDataFrame([("only",)], "line STRING"), path, mode="overwrite")
    assert [r.value for r in spark.read.text(path).collect()] == ["only"]
    docs = read_documents(spark, path).collect()
    assert [d.text for d in docs] == ["only\n"]
    prof = profile_text_files(spark, path).collect()
    assert [(p.n_lines, p.size_bytes) for p in prof] == [(1, 5)]


def test_helpers(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "word STRING, cnt BIGINT")
    assert swap(df, "word", "cnt").columns == ["cnt", "word"]
    doubled = pipeline(df, lambda d: d.withColumn("cnt", F.col("cnt") * 2),
                       lambda d: d.where(F.col("cnt") > 2))
    assert [tuple(r) for r in doubled.collect()] == [("b", 4)]
    merged = merge_counts(df, spark.createDataFrame([("a", 5)], "word STRING, cnt INT"))
    assert sorted(map(tuple, merged.collect())) == [("a", 6), ("b", 2)]
    observed, obs = observe_counts(df.groupBy("word").count(),
                                   {"big": F.col("count") > 0})
    observed.collect()
    assert obs.get == {"big": 2}
    got = spark.range(1).select(strip_whitespace(F.lit("\x0b a\tb \f")).alias("s")).first().s
    assert got == "a\tb"


def test_merge_text_files_keeps_file_and_line_order(spark, tmp_path):
    from skein.plans.files import merge_text_files
    src = tmp_path / "small"
    src.mkdir()
    for i in range(12):
        (src / f"f{i:02d}.txt").write_text(f"{i}-a\n{i}-b\n", encoding="utf-8")
    got = merge_text_files(spark, str(src), str(tmp_path / "merged"), num_files=3)
    rows = [r.line for r in got.orderBy("seq").collect()]
    assert rows == [f"{i}-{x}" for i in range(12) for x in "ab"]
    parts = list((tmp_path / "merged").glob("part-*"))
    assert 1 <= len(parts) <= 3


def test_jobs_write_the_rows_they_return_in_order(spark, tables, tmp_path):
    """The text files of a job, read in file order, hold its result line by line."""
    from skein.plans import corpus
    jobs = {corpus.frequency_sorted_words: True, corpus.normalized_word_count: True,
            corpus.chained_normalize_filter_count: True,
            corpus.stopword_filtered_word_count: False, corpus.merged_word_counts: False,
            corpus.word_count: False}
    for job, ordered in jobs.items():
        out = tmp_path / job.__name__
        rows = ["\t".join(map(str, r)) for r in job(spark, tables["sf0.001"], str(out)).collect()]
        written = [line for part in sorted(out.glob("part-*"))
                   for line in part.read_text().split("\n")[:-1]]
        assert (written if ordered else sorted(written)) == (rows if ordered else sorted(rows))
