"""The columns of the document queries against plain Python.  Texts and secrets are made up."""

import hashlib
import re
from collections import Counter

import pytest

from skein.llm import queries
from tests.llm.conftest import prose

SECRETS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32)}
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@pytest.fixture(scope="module")
def texts():
    shared = prose(60, 80)
    return dict(enumerate([
        None, "", " \n\t ", "one", prose(61, 120), prose(61, 120), f"{prose(62, 60)}\n{shared}",
        f"é{shared} {shared[:150]} {prose(63, 70)}", "ab" * 300, "a b c " * 30 + "d\x0be\x85f",
        "The MIT License, the Apache\nLICENSE; GNU General  Public License. MIT-license",
        "mit licenses, apache-2 license, general public", "MİT License mit license\x00mit license",
        "A line | of #1\na line | of #1\n\nA line | of #1\r\nA line | of #1 " + prose(64, 60),
        "Password: hunter2 PASSWORD = 'hunter2hunter2' api_key=token=abcdefgh",
        "é😀 AKIA" + "A" * 12 + " AKIA" + "B" * 11 + " " + "0f" * 16 + " secret: " + "ab" * 16,
        'x "token":"abc-def_ghi" toKen=abcdefghijk %70assword%3Dhunter2hunter2']))


@pytest.fixture(scope="module")
def tables(make_docs, texts, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    make_docs(list(texts.items())).coalesce(1).write.parquet(f"{path}/documents.parquet")
    return str(path)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_license_columns(spark, tables, texts):
    found = by_id(queries.license_scan(spark, tables))
    for i, text in texts.items():
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts, row = [at for at, _ in places], found.pop(i)
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places}))), text
        labels = [x for x in row.labels.split(",") if x]
        assert labels == sorted(set(labels)) and {label for _, label in places} <= set(labels)
        assert 0 <= row.score <= 1
    assert not found


def test_quality_columns(spark, tables, texts):
    found = by_id(queries.quality_rule_verdicts(spark, tables))
    for i, text in texts.items():
        text, row = text or "", found.pop(i)
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[a:a + 3]) for a in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {a + k for a, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        bad = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert row[1:7] == (len(words), sum(map(len, words)),
                            len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                            len(repeated), bad), text
        assert not (bad and row.kept)
    assert not found


def test_columns_of_removed_strings(spark, tables, texts):
    data = {i: (text or "").encode() for i, text in texts.items()}
    often = Counter(d[a:a + 200] for d in data.values() for a in range(len(d) - 199))
    found = by_id(queries.repeated_string_removal(spark, tables))
    for i, d in data.items():
        gone = bytearray(len(d))
        for a in range(len(d) - 199):
            if often[d[a:a + 200]] > 1:
                gone[a:a + 200] = b"\x01" * 200
        kept = bytes(byte for byte, g in zip(d, gone) if not g)
        assert found.pop(i)[1:] == (len(d), sum(gone), len(re.findall(b"\x01+", gone)),
                                    hashlib.sha256(kept).hexdigest()), texts[i]
    assert not found


def test_secret_columns(spark, tables, texts):
    found = by_id(queries.secret_scan(spark, tables))
    for i, text in texts.items():
        spans = sorted((m.start(), order, kind, m.end())
                       for order, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
                       for m in pattern.finditer(text or "") if len(m.group(group)) >= least)
        listed, row = [f"{kind}:{start}:{end}" for start, _, kind, end in spans], found.pop(i)
        counts = Counter(kind for _, _, kind, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (
            *(counts[kind] for kind in SECRETS),
            hashlib.sha256(",".join(listed).encode()).hexdigest()), text
        assert set(listed) <= set(row.spans.split(","))
    assert not found
