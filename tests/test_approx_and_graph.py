"""Approximate jobs against exact answers, sampling laws, and connected components
against a plain union-find."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.functions.text import code_points, tokens
from skein.operators.records import loan_parse, valid
from skein.plans import analytics, corpus
from skein.sources.tables import read_lines


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(tables, request):
    return tables[request.param]


def exact_counts(spark, folder):
    return {r["word"]: r["cnt"] for r in corpus.word_count(spark, folder).collect()}


def test_approx_distinct_words_within_two_percent(spark, sf):
    exact = exact_counts(spark, sf)
    row = analytics.approx_distinct_words(spark, sf).collect()[0]
    assert abs(row["distinct_words"] - len(exact)) <= 0.02 * len(exact)
    assert row["tokens"] == sum(exact.values())


def test_approx_daily_distinct_within_five_percent(spark, sf):
    exact = {r["day"]: r["n"] for r in corpus.daily_word_count(spark, sf)
             .where(F.col("day").isNotNull()).groupBy("day")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    est = {r["day"]: r["distinct_words"]
           for r in analytics.approx_daily_distinct_words(spark, sf).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_heavy_hitters_guarantees(spark, sf):
    share = 0.001
    exact = exact_counts(spark, sf)
    n = sum(exact.values())
    got = {r["word"]: r["est_cnt"] for r in analytics.approx_top_words(spark, sf, share).collect()}
    for w, c in exact.items():
        if c >= share * n:
            assert w in got
        if c < share * n / 2:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= share * n / 2


def test_line_length_quantiles_rank_error(spark, sf):
    lines = read_lines(spark, sf, "corpus_lines", ["line"])
    lengths = sorted(r["n"] for r in lines.where(F.size(tokens("line")) > 0)
                     .select(code_points("line").alias("n")).collect())
    n = len(lengths)
    for row in analytics.approx_line_length_quantiles(spark, sf).collect():
        q, v = row["q"], row["length"]
        assert v in lengths
        lo = sum(1 for x in lengths if x < v)
        hi = sum(1 for x in lengths if x <= v)
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_sample_size_and_repeatability(spark, sf):
    n = read_lines(spark, sf, "corpus_lines", ["line"]).count()
    f = 0.01
    a = analytics.sampled_lines(spark, sf, f, seed=7)
    rows = a.collect()
    assert abs(len(rows) - n * f) <= 5 * math.sqrt(n * f * (1 - f))
    keys = [(r["file_path"], r["line_offset"]) for r in rows]
    assert len(keys) == len(set(keys))
    again = analytics.sampled_lines(spark, sf, f, seed=7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    other = analytics.sampled_lines(spark, sf, f, seed=8).collect()
    assert sorted(map(tuple, rows)) != sorted(map(tuple, other))


def test_reader_components_match_union_find(spark, sf):
    loans = valid(loan_parse(read_lines(spark, sf, "loan_lines", ["file_mtime", "line"])))
    edges = {(r["person_id"], r["title"]) for r in loans.select("person_id", "title").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, t in edges:
        a, b = find(("p", p)), find(("t", t))
        if a != b:
            parent[a] = b
    members = {}
    for p, _ in edges:
        members.setdefault(find(("p", p)), set()).add(p)
    expected = {p: (min(ps), len(ps)) for ps in members.values() for p in ps}
    got = {r["person_id"]: (r["component"], r["component_size"])
           for r in analytics.reader_title_components(spark, sf).collect()}
    assert got == expected


def test_top_words_per_day_bounds(spark, sf):
    daily = {}
    for r in corpus.daily_word_count(spark, sf).where(F.col("day").isNotNull()).collect():
        daily.setdefault(r["day"], {})[r["word"]] = r["cnt"]
    got = {}
    for r in corpus.top_words_per_day(spark, sf).collect():
        got.setdefault(r["day"], {})[r["word"]] = r["cnt"]
    assert set(got) == set(daily)
    for day, counts in daily.items():
        picked = got[day]
        assert len(picked) == min(10, len(counts))
        assert all(counts[w] == c for w, c in picked.items())
        floor = min(picked.values())
        assert all(c <= floor for w, c in counts.items() if w not in picked)


def test_top_titles_and_borrowers_bounds(spark, sf):
    from skein.plans import library
    loans = library.latest_loans(spark, sf)
    per_title = Counter(r["title"] for r in loans.collect())
    top = library.top_titles(spark, sf).collect()
    assert len(top) == min(20, len(per_title))
    floor = min(r["n_loans"] for r in top)
    chosen = {r["title"] for r in top}
    assert all(c <= floor for t, c in per_title.items() if t not in chosen)
    assert all(per_title[r["title"]] == r["n_loans"] for r in top)
    per_person = Counter(r["person_id"] for r in loans.collect())
    tb = library.top_borrowers(spark, sf).collect()
    assert len(tb) == min(20, len(per_person))
    assert all(per_person[r["person_id"]] == r["n_loans"] for r in tb)
