"""Property tests: the JVM expressions agree with plain Python on random lines made of
awkward characters (all five delimiters, vertical tab, no-break and zero-width spaces,
a byte order mark, commas, dots, signs and digits).  The text is random, made up here."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skein.functions.records import dmy_date, int32_or_null, record_fields
from skein.functions.text import normalize_word, tokens
from skein.operators.records import count_pair_parse

ALPHABET = list(" \t\n\r\f\x0b\u00a0\u200b\ufeff,.;-+0123456789aAzZ\u0085\u2028\u2029\u00df\ufb01\u0142")
lines = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)
SPLIT = re.compile(r"[ \t\n\r\f]+")


def py_tokens(line):
    return [t for t in SPLIT.split(line) if t]


def py_fields(piece):
    parts = piece.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_int32(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


@settings(max_examples=15, deadline=None)
@given(lines)
def test_tokens_records_and_ints_match_python(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i INT, line STRING")
    got = (df.select("i", tokens("line").alias("t"),
                     F.transform(tokens("line"), lambda p: record_fields(p)).alias("f"),
                     F.transform(tokens("line"), lambda p: int32_or_null(p)).alias("n"),
                     F.transform(tokens("line"), lambda p: normalize_word(p)).alias("u"))
           .orderBy("i").collect())
    for row, line in zip(got, rows):
        toks = py_tokens(line)
        assert row.t == toks
        assert [list(f) for f in row.f] == [py_fields(t) for t in toks]
        assert list(row.n) == [py_int32(t) for t in toks]
        assert list(row.u) == [t.upper().replace(".", "").replace(",", "") for t in toks]


@settings(max_examples=10, deadline=None)
@given(lines)
def test_count_pairs_match_python(spark, rows):
    df = spark.createDataFrame([(f"/f{i}", i, r) for i, r in enumerate(rows)],
                               "file_path STRING, line_offset BIGINT, line STRING")
    got = sorted((r.line_offset, r.pair_index, r.word, r.cnt, r.reason)
                 for r in count_pair_parse(df).collect())
    expected = []
    for i, line in enumerate(rows):
        toks = py_tokens(line)
        for k in range(0, len(toks), 2):
            count = toks[k + 1] if k + 1 < len(toks) else None
            n = py_int32(count)
            reason = "missing_count" if count is None else (None if n is not None else "bad_count")
            expected.append((i, k // 2, toks[k], n, reason))
    assert got == sorted(expected, key=lambda x: (x[0], x[1]))


@settings(max_examples=20, deadline=None)
@given(st.dates(), st.sampled_from(["%d.%m.%Y", "%Y-%m-%d", "%-d.%-m.%Y"]))
def test_dates_parse_only_exact_day_month_year(spark, day, fmt):
    text = day.strftime(fmt)
    got = spark.range(1).select(dmy_date(F.lit(text)).alias("d")).first().d
    exact = re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", text)
    assert got == (day if exact else None)


def test_impossible_dates(spark):
    for text in ["31.02.2026", "00.13.2026", "29.02.2025", "32.01.2025"]:
        assert spark.range(1).select(dmy_date(F.lit(text)).alias("d")).first().d is None
    assert str(spark.range(1).select(dmy_date(F.lit("29.02.2024")).alias("d")).first().d) == \
        "2024-02-29"


files = st.lists(st.tuples(st.sampled_from(["/d/dt=2025-01-01/a", "/d/dt=2025-01-02/b", "/d/c"]),
                           st.lists(st.text(alphabet=ALPHABET, max_size=30), max_size=6),
                           st.booleans()),
                 min_size=1, max_size=4)


@settings(max_examples=8, deadline=None)
@given(files)
def test_counting_laws_on_random_tables(spark, tmp_path_factory, spec):
    import datetime as dt
    from skein.plans import corpus
    from tests.helpers import lines_of, write_line_table
    folder = str(tmp_path_factory.mktemp("laws"))
    rows, seen = [], set()
    t = dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)
    for path, texts, copied in spec:
        if path in seen:
            continue
        seen.add(path)
        part = lines_of(path, texts, t)
        rows += part + (part if copied else [])  # a copied file: every row twice
    if not rows:
        return
    write_line_table(folder, "corpus_lines", rows)
    distinct_lines = {(p, o): line for p, _, o, line in rows}
    all_tokens = [w for line in distinct_lines.values() for w in py_tokens(line)]
    counts = {r.word: r.cnt for r in corpus.word_count(spark, folder).collect()}
    assert sum(counts.values()) == len(all_tokens)
    assert counts == {w: all_tokens.count(w) for w in set(all_tokens)}
    per_file = corpus.per_file_word_count(spark, folder).collect()
    summed = {}
    for r in per_file:
        summed[r.word] = summed.get(r.word, 0) + r.cnt
    assert summed == counts
    non_blank = sum(1 for line in distinct_lines.values() if py_tokens(line))
    bigrams = sum(r.cnt for r in corpus.bigram_count(spark, folder).collect())
    assert bigrams == len(all_tokens) - non_blank
