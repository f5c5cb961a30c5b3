"""Pair counts with a heavy borrower, loads that stop half-way, and user functions that get
ordered rows, large side data or calls from SQL.  All records are made up for the test."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.operators import custom
from skein.operators.pairs import common_counts
from skein.plans import library_tables, usercode
from tests.helpers import lines_of, write_line_table


def test_pairs_of_a_heavy_group_spread_and_add_up(spark):
    rng = random.Random(3)
    taken = {("heavy", f"t{i}") for i in range(130)}
    taken |= {(f"p{rng.randint(0, 60)}", f"t{rng.randint(0, 140)}") for _ in range(260)} | {(None, "t1")}
    expected = Counter()
    for person in {p for p, _ in taken if p}:
        own = [t for p, t in taken if p == person]
        expected.update((a, b) for a in own for b in own if a != b)
    df = spark.createDataFrame(sorted(taken, key=str), "person STRING, title STRING")
    found = common_counts(df, "person", "title", block=20)
    assert {(r.item, r.other): r.n_common for r in found.collect()} == expected


def _tables(folder, members, loans):
    write_line_table(folder, "member_lines", lines_of("/m", members))
    write_line_table(folder, "loan_lines", lines_of("/l", loans))
    return folder


def test_a_stopped_load_leaves_the_old_tables_visible(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    first = _tables(str(tmp_path / "a"), ["1,Ada,L,30,math", "bad,record"],
                    ["1,01.02.2025,1,Emma", "1,31.02.2025,1,Emma"])
    assert library_tables.published(spark, out, "members") is None
    report = library_tables.library_tables_load(spark, first, out)
    assert {tuple(r) for r in report.collect()} == {
        ("members", "current", 1), ("members", "superseded", 0), ("members", "rejected", 1),
        ("loans", "current", 1), ("loans", "superseded", 1), ("loans", "rejected", 0)}
    assert library_tables.published(spark, out, "loans").first().loan_date is None
    assert library_tables.published(spark, out, "rejected_members").first().record == "bad,record"

    second = _tables(str(tmp_path / "b"), ["2,Bo,L,30,law"], ["7,01.02.2025,2,Faust"])
    parsed = library_tables.loans_parsed
    monkeypatch.setattr(library_tables, "loans_parsed", lambda *a: parsed(*a).withColumn(
        "title", F.raise_error(F.lit("stopped")).cast("string")))
    with pytest.raises(Exception, match="stopped"):
        library_tables.library_tables_load(spark, second, out)
    assert [r.person_id for r in library_tables.published(spark, out, "members").collect()] == ["1"]
    monkeypatch.undo()
    library_tables.library_tables_load(spark, second, out)
    assert [r.person_id for r in library_tables.published(spark, out, "members").collect()] == ["2"]
    assert [r.loan_id for r in library_tables.published(spark, out, "loans").collect()] == ["7"]


def test_reducers_get_rows_in_order(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("k"), F.hash("id").alias("v"))

    def in_order(key, rows):
        values = [r["v"] for r in rows]
        yield key[0], len(values), values == sorted(values)

    got = custom.reduce_groups(df.repartition(7), "k", in_order, "k BIGINT, n INT, sorted BOOLEAN",
                               order=["v"]).collect()
    assert sorted(map(tuple, got)) == [(0, 1667, True), (1, 1667, True), (2, 1666, True)]


def test_side_data_of_any_size_reaches_its_rows(spark, monkeypatch):
    monkeypatch.setattr(custom, "MAX_SIDE_ROWS", 10)
    side = spark.range(200_000).select((F.col("id") % 100_000).alias("k"), F.col("id").alias("v"))
    rows = spark.createDataFrame([(5,), (5,), (None,), (-1,)], "k BIGINT")
    got = custom.flat_map_with_side(
        rows, side, "k", lambda row, entries: [(row["k"], sorted(e["v"] for e in entries))],
        "k BIGINT, found ARRAY<BIGINT>").collect()
    assert sorted(map(str, (tuple(r) for r in got))) == [
        "(-1, [])", "(5, [5, 100005])", "(5, [5, 100005])", "(None, [])"]


def test_every_word_survives_external_programs(spark, tmp_path):
    lines = lines_of("/c", ["\x01 a \\N NULL \x01", "\x01\x01 \\u0001"])
    folder = str(tmp_path / "t")
    write_line_table(folder, "corpus_lines", lines)
    got = dict(map(tuple, usercode.script_word_count(spark, folder).collect()))
    assert got == {"\x01": 2, "a": 1, "\\N": 1, "NULL": 1, "\x01\x01": 1, "\\u0001": 1}


def test_sql_calls_a_parser_that_is_told_its_columns(spark):
    spark.udtf.register("parse_fields", F.udtf(usercode.RecordParser))
    rows = spark.sql("""SELECT r.* FROM VALUES ('1,a,,x 2,,'), (''), (NULL), (',,') AS l(line),
                        LATERAL parse_fields(l.line, 'id, name,note') AS r""")
    assert rows.columns == ["id", "name", "note"]
    assert sorted(map(str, map(tuple, rows.collect()))) == [
        "('', None, None)", "('1', 'a', '')", "('2', None, None)"]
