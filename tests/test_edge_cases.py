"""Small hand-built tables with the awkward cases: punctuation, empty lines, copies,
bad counts and records, duplicate members and unmatched loans.  All names, words and
records here are made up for the tests."""

import datetime as dt

import pytest

from skein.plans import corpus, library, records
from tests.helpers import lines_of, write_line_table

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 2, 3, 0, tzinfo=UTC)
T1 = dt.datetime(2025, 1, 5, 3, 0, tzinfo=UTC)

TEXT = ["Red fox, red fox.", "", "  fox\tRed  ", "... 3.14 straße end; a,b"]


def as_dict(df, key="word", value="cnt"):
    return {r[key]: r[value] for r in df.collect()}


@pytest.fixture(scope="module")
def text_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("text"))
    rows = lines_of("/data/corpus/dt=2025-01-02/a.txt", TEXT, T0)
    rows += rows[:2]  # the file was ingested twice: exact copies of its first rows
    rows += lines_of("/data/corpus/dt=2025-01-03/b.txt", ["a\x0bb c\u00a0d", "\ufeffx"], T1)
    write_line_table(d, "corpus_lines", rows)
    stop = lines_of("/data/stop/one.txt", ["fox", "red ", "f.*"], T0)
    stop += lines_of("/data/stop/two.txt", ["fox", ""], T0)
    write_line_table(d, "stop_lines", stop)
    counts = lines_of("/data/counts/c.tsv", [
        "fox 4 owl\t2", "owl -2", "big 2147483647", "big +1", "a 1 b", "a 1.5",
        "a 2147483648", "  spaced\t7  ", "no-tab", "x\toops", "two words\t3"], T0)
    write_line_table(d, "count_lines", counts)
    return d


def test_word_count_keeps_case_punctuation_and_odd_spaces(spark, text_dir):
    counts = as_dict(corpus.word_count(spark, text_dir))
    assert counts["Red"] == 2 and counts["fox"] == 1 and counts["fox,"] == 1
    assert counts["a\x0bb"] == 1 and counts["c\u00a0d"] == 1 and counts["\ufeffx"] == 1
    assert sum(counts.values()) == 11 + 3


def test_frequency_order_and_top_words(spark, text_dir):
    rows = corpus.frequency_sorted_words(spark, text_dir).collect()
    assert rows[0]["word"] == "Red" and rows[0]["cnt"] == 2
    assert [r["cnt"] for r in rows] == sorted((r["cnt"] for r in rows), reverse=True)
    top = corpus.top_words(spark, text_dir, k=3).collect()
    assert len(top) == 3 and top[0]["word"] == "Red"


def test_normalized_word_count(spark, text_dir):
    rows = corpus.normalized_word_count(spark, text_dir).collect()
    got = {r["word"]: r["cnt"] for r in rows}
    assert got[""] == 1 and got["314"] == 1 and got["AB"] == 1 and got["END;"] == 1
    assert got["FOX"] == 3 and got["RED"] == 3 and got["STRASSE"] == 1
    assert [r["word"] for r in rows] == sorted(r["word"] for r in rows)


def test_punctuation_counters(spark, text_dir):
    got = as_dict(corpus.punctuation_counters(spark, text_dir), "counter", "value")
    assert got == {"COMMA": 1, "DOT": 2, "ANY": 3}


def test_stop_words_are_exact_text(spark, text_dir):
    got = as_dict(corpus.stopword_filtered_word_count(spark, text_dir))
    assert "fox" not in got and got["fox,"] == 1 and got["Red"] == 2
    assert sum(got.values()) == 10 + 3


def test_stopword_hits_counts_lists_and_zero_hits(spark, text_dir):
    rows = {r["entry"]: (r["n_lists"], r["hits"])
            for r in corpus.stopword_hits(spark, text_dir).collect()}
    assert rows["fox"] == (2, 1) and rows["red "] == (1, 0) and rows[""] == (1, 0)
    assert rows["f.*"] == (1, 0)


def test_chained_filter_drops_punctuation_only_tokens(spark, text_dir):
    got = {r["word"]: r["cnt"] for r in
           corpus.chained_normalize_filter_count(spark, text_dir).collect()}
    # The empty entry normalises to '' and removes '...'; 'fox' removes every FOX.
    assert "" not in got and "FOX" not in got and got["RED"] == 3


def test_corpus_counters(spark, text_dir):
    got = as_dict(corpus.corpus_counters(spark, text_dir), "counter", "value")
    assert got["files"] == 2 and got["lines"] == 6 and got["blank_lines"] == 1
    assert got["tokens"] == 14 and got["distinct_words"] == 13


def test_bigrams_stay_within_lines(spark, text_dir):
    rows = corpus.bigram_count(spark, text_dir).collect()
    total = sum(r["cnt"] for r in rows)
    assert total == 14 - 5  # tokens minus non-blank lines
    pairs = {(r["first"], r["second"]) for r in rows}
    assert ("fox.", "fox") not in pairs and ("Red", "fox,") in pairs


def test_merged_counts_add_in_64_bits(spark, text_dir):
    got = as_dict(corpus.merged_word_counts(spark, text_dir))
    assert got["fox"] == 5 and got["owl"] == 0 and got["big"] == 2147483648
    assert got["a"] == 1 and "b" not in got


def test_count_pairs_and_lenient_sum(spark, text_dir):
    pairs = {(r["word"], r["cnt"]) for r in records.parse_count_pairs(spark, text_dir).collect()}
    assert ("owl", -2) in pairs and ("big", 1) in pairs and ("a", 1) in pairs
    assert all(w != "b" for w, _ in pairs)
    lenient = as_dict(records.lenient_count_sum(spark, text_dir))
    assert lenient["spaced"] == 7 and lenient["two words"] == 3 and "x" not in lenient
    assert "no-tab" not in lenient and "a 2147483648" not in lenient


@pytest.fixture(scope="module")
def roster_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("roster"))
    write_line_table(d, "roster_lines", lines_of("/data/roster/r.csv", [
        "7,Ada,Kol 007,Bo,Lin", "10,Cy,Moe,extra", "2,,Nox", "1,Ada", "1,Ada,",
        "x,Ada,Kol", "1,Ada Mae,Kol", "", "99999999999,Too,Big"], T0))
    return d


def test_roster_parsing_and_counts(spark, roster_dir):
    valid = records.parse_roster_records(spark, roster_dir).collect()
    assert sorted(r["id"] for r in valid) == [2, 7, 7, 10]
    invalid = {(r["record"], r["reason"]) for r in
               records.roster_invalid_records(spark, roster_dir).collect()}
    assert invalid == {("1,Ada", "too_few_fields"), ("1,Ada,", "too_few_fields"),
                       ("x,Ada,Kol", "bad_id"), ("Mae,Kol", "too_few_fields"),
                       ("99999999999,Too,Big", "bad_id")}
    counted = {r["id"]: (r["first_name"], r["last_name"], r["cnt"]) for r in
               records.roster_count_by_id(spark, roster_dir).collect()}
    assert counted[2] == ("", "Nox", 1) and counted[7][2] == 2 and counted[10] == ("Cy", "Moe", 1)
    conflicts = records.roster_name_conflicts(spark, roster_dir).collect()
    assert [(r["id"], r["n_records"], r["n_names"]) for r in conflicts] == [(7, 2, 2)]


def test_strict_roster_parsing_fails(spark, roster_dir):
    with pytest.raises(Exception):
        records.parse_roster_records(spark, roster_dir, strict=True).collect()


@pytest.fixture(scope="module")
def library_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("library"))
    members = lines_of("/data/members/m.csv", [
        "1,Ada,Kol,30,Art", "1,Bo,Lin,31,Law", "2,Cy,Moe,40,Math,", "3,Di,Nox,50,Bio"], T0)
    write_line_table(d, "member_lines", members)
    loans = lines_of("/data/loans/l.csv", [
        "10,01.02.2020,1,Atlas", "11,31.02.2020,2,Up|Down", "12,03.02.2020,9,Atlas",
        "13,04.02.2020,01,Atlas", "14,2020-02-05,3"], T1)
    write_line_table(d, "loan_lines", loans)
    return d


def test_loan_borrower_join_is_many_to_one_and_keeps_unmatched(spark, library_dir):
    rows = {r["loan_id"]: r for r in library.loan_borrower_join(spark, library_dir).collect()}
    assert set(rows) == {"10", "11", "12", "13"}
    assert (rows["10"]["first_name"], rows["10"]["age"]) == ("Bo", "31")
    assert rows["11"]["major"] == "Math" and rows["11"]["title"] == "Up|Down"
    assert rows["12"]["first_name"] is None and rows["13"]["first_name"] is None


def test_join_sink_renders_empty_person(spark, library_dir, tmp_path):
    out = str(tmp_path / "joined")
    library.loan_borrower_join(spark, library_dir, out=out)
    lines = {r.value for r in spark.read.text(out).collect()}
    assert "Bo,Lin,31,Law\t10,01.02.2020,Atlas" in lines
    assert "\t12,03.02.2020,Atlas" in lines


def test_library_reports(spark, library_dir):
    assert {r["person_id"] for r in library.members_without_loans(spark, library_dir)
            .collect()} == {"3"}
    assert {r["loan_id"] for r in library.unmatched_loans(spark, library_dir).collect()} == {
        "12", "13"}
    quality = as_dict(library.loan_date_quality(spark, library_dir), "date_class", "n_records")
    assert quality == {"valid": 3, "impossible": 1}
    per = {r["person_id"]: r for r in library.loans_per_borrower(spark, library_dir).collect()}
    assert per["1"]["is_member"] and not per["9"]["is_member"]
    assert per["2"]["first_date"] is None


def test_empty_corpus_gives_zero_counters(spark, tmp_path):
    d = str(tmp_path)
    write_line_table(d, "corpus_lines", lines_of("/data/corpus/e.txt", ["", "   "], T0))
    assert corpus.word_count(spark, d).count() == 0
    assert as_dict(corpus.punctuation_counters(spark, d), "counter", "value") == {
        "COMMA": 0, "DOT": 0, "ANY": 0}
    got = as_dict(corpus.corpus_counters(spark, d), "counter", "value")
    assert got["tokens"] == 0 and got["distinct_words"] == 0 and got["blank_lines"] == 2


def test_compaction_keeps_order_and_a_leading_byte_order_mark(spark, tmp_path):
    from skein.plans import files
    d = str(tmp_path / "tables")
    rows = lines_of("/data/corpus/dt=2025-02-01/a.txt", ["\ufeffstart", "", "two"], T0)
    rows += lines_of("/data/corpus/dt=2025-02-01/b.txt", ["three", "\ufeffodd", "five"], T1)
    rows += lines_of("/data/corpus/other/c.txt", ["\ufeffc-only"], T1)
    rows += rows[:2]  # copies of an ingested-twice file
    write_line_table(d, "corpus_lines", rows)
    got = files.compact_small_files(spark, d, max_files=2, out=str(tmp_path / "out"))
    by_folder = {}
    for r in got.orderBy("folder", "seq").collect():
        by_folder.setdefault(r["folder"], []).append((r["seq"], r["line"]))
    assert by_folder["/data/corpus/dt=2025-02-01"] == list(enumerate(
        ["\ufeffstart", "", "two", "three", "\ufeffodd", "five"]))
    assert by_folder["/data/corpus/other"] == [(0, "\ufeffc-only")]
    written = [f for f in (tmp_path / "out").rglob("part-*")]
    per_folder = {}
    for f in written:
        per_folder.setdefault(f.parent.name, []).append(f)
    assert all(len(v) <= 2 for v in per_folder.values())


def test_quarantine_tables(spark, library_dir, text_dir, roster_dir, tmp_path):
    members_q = str(tmp_path / "members_q")
    library.member_records(spark, library_dir, quarantine_out=members_q)
    assert spark.read.parquet(members_q).count() == 0
    loans_q = str(tmp_path / "loans_q")
    library.loan_records(spark, library_dir, quarantine_out=loans_q)
    bad = spark.read.parquet(loans_q).collect()
    assert [(r.record, r.reason) for r in bad] == [("14,2020-02-05,3", "too_few_fields")]
    pairs_q = str(tmp_path / "pairs_q")
    records.parse_count_pairs(spark, text_dir, quarantine_out=pairs_q)
    reasons = {(r.word, r.count_text, r.reason) for r in spark.read.parquet(pairs_q).collect()}
    assert ("b", None, "missing_count") in reasons and ("a", "1.5", "bad_count") in reasons
    roster_q = str(tmp_path / "roster_q")
    records.parse_roster_records(spark, roster_dir, quarantine_out=roster_q)
    assert spark.read.parquet(roster_q).count() == 6  # "1,Ada" appears twice
    rejects = str(tmp_path / "rejects")
    records.lenient_count_sum(spark, text_dir, rejects_out=rejects)
    assert spark.read.parquet(rejects).count() == 7


def test_parse_records_with_a_declared_schema(spark, tmp_path):
    from skein.operators.records import parse_records
    from skein.sources.tables import read_lines
    d = str(tmp_path)
    write_line_table(d, "roster_lines", lines_of("/data/x.csv", [
        "1,a,9999999999 2,b,-3,extra", "x,c,1", "3,d", "+4,e,007,", ""], T0))
    lines = read_lines(spark, d, "roster_lines", ["file_mtime", "line"])
    rows = {r.record: (r.id, r.name, r.big, r.reason) for r in
            parse_records(lines, "id INT, name STRING, big BIGINT").collect()}
    assert rows == {
        "1,a,9999999999": (1, "a", 9999999999, None),
        "2,b,-3,extra": (2, "b", -3, None),
        "x,c,1": (None, "c", 1, "bad_id"),
        "3,d": (3, "d", None, "too_few_fields"),
        "+4,e,007,": (4, "e", 7, None),
    }


def test_join_and_count_quarantines(spark, library_dir, roster_dir, tmp_path):
    q = str(tmp_path / "join_q")
    library.loan_borrower_join(spark, library_dir, quarantine_out=q)
    rows = [(r.table_name, r.record, r.reason) for r in spark.read.parquet(q).collect()]
    assert rows == [("loan_lines", "14,2020-02-05,3", "too_few_fields")]
    rq = str(tmp_path / "roster_count_q")
    records.roster_count_by_id(spark, roster_dir, quarantine_out=rq)
    assert spark.read.parquet(rq).count() == 6


def test_counters_beside_the_written_word_count(spark, text_dir, tmp_path):
    out = str(tmp_path / "wc")
    got = as_dict(corpus.punctuation_counters(spark, text_dir, out=out), "counter", "value")
    assert got == {"COMMA": 1, "DOT": 2, "ANY": 3}
    written = {r.value.split("\t")[0]: int(r.value.split("\t")[1])
               for r in spark.read.text(out).collect()}
    assert written["Red"] == 2 and sum(written.values()) == 14
