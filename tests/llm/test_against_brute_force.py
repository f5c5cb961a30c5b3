"""Each operator against a plain computation of the same result.  Texts are made up."""

import base64
import gzip
import os
import random
import re
import tracemalloc
import urllib.parse
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skein.llm import (
    decontamination,
    jaccard_join,
    licenses,
    packing,
    passage_chains,
    quality_ranking,
    quality_rules,
    repeated_bytes,
    secrets,
    token_counts,
    words,
)
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def edited(text: str, every: int, seed: int) -> str:
    """A copy with about one word in ``every`` replaced."""
    rng = random.Random(seed)
    return re.sub(r"\w+", lambda m: "edit" + str(rng.random())[2:8]
                  if rng.random() < 1 / every else m.group(), text)


@pytest.fixture(scope="module")
def corpus():
    """Copies and near copies of a few texts among others, and a shared passage."""
    texts = [prose(i, 60 + 10 * i) for i in range(12)]
    passage = prose(99, 70)
    texts += [edited(texts[k % 3], every, k) for k in range(9) for every in (100, 40, 15)]
    texts += [texts[0], texts[5], texts[5], prose(50, 40) + passage, passage + prose(51, 30)]
    return list(enumerate(texts))


def test_word_hashes_tell_words_apart():
    texts = ["", None, "Ab aB,ab  é", "a" * 50 + " " + "a" * 51, "x"]
    hashes, at = words.hash_words(pa.array(texts))
    assert np.diff(at).tolist() == [0, 0, 4, 2, 1]
    assert len({*hashes[:3].tolist()}) == 1 and len({*hashes.tolist()}) == 5


def test_links_equal_all_pairs(make_docs, corpus, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)  # several blocks in a bucket
    sets = {}
    for i, t in corpus:
        w = WORD.findall(t.lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)}
    links = {i: {j for j in sets if j != i and len(sets[i] & sets[j])
                 >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    groups = {}
    for i in sets:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        groups[i] = min(reached)
    got = jaccard_join.near_duplicates(make_docs(corpus)).collect()
    assert {r.doc_id: r.n_links for r in got} == {i: len(x) for i, x in links.items()}
    assert {r.doc_id: r.class_id for r in got} == groups


def test_token_counts_equal_a_search_of_all_segmentations():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "ba": -3.1, "aba": -9.0}
    counter = token_counts.UnigramCounter(scores)

    def best(text):
        found = [(0.0, 0)] + [(-1e9, 0)] * len(text)
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            found[end] = (found[end - 1][0] + counter.unknown * size, found[end - 1][1] - size)
            for start in range(end):
                if text[start:end] in scores:
                    s, n = found[start]
                    found[end] = max(found[end], (s + scores[text[start:end]], n - 1))
        return -found[-1][1]

    rng = random.Random(4)
    texts = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 9))) for _ in range(300)}
    assert counter.count(texts) == {t: best("▁" + t) for t in texts}


def test_license_phrases_and_notices(make_docs):
    text = ("The MIT  license, mit-License; permitted license.\nLicensed under the Apache "
            "License, Version 2.0. See the GNU General Public License")
    row = licenses.scan_licenses(make_docs([(1, text)]), {
        "mit license": "mit", "apache license": "apache",
        "general public license": "gpl"}).first()
    found = WORD.findall(text.lower())
    assert row.n_words == len(found)
    assert [(p.start, p.label) for p in row.places] == [(1, "mit"), (3, "mit"), (10, "apache"),
                                                       (18, "gpl")]
    spans = {(" ".join(found[d.start:d.end]), d.label) for d in row.detections}
    assert ("licensed under the apache license version 2 0", "apache-2.0") in spans
    # "apache license" lies inside that notice and is not reported again.
    assert not any(phrase == "apache license version 2 0" for phrase, _ in spans)


def test_every_license_name_is_found_in_every_use(make_docs):
    notices = {
        "Released under the GPLv3": "gpl-3.0", "distributed under the LGPL": "lgpl",
        "available under CC BY-SA 4.0": "cc-by-sa", "see the WTFPL": "wtfpl", "CC0": "cc0",
        "Creative Commons Attribution Share Alike": "cc-by-sa",
        "released to the public domain": "public-domain",
        "proprietary and confidential": "proprietary",
        "GNU Affero General Public License": "agpl"}
    docs = make_docs([(i, f"some words. {text}; more words") for i, text in enumerate(notices)]
                     + [(50, "The GPL, or so. The GPL"), (51, "a general account of python")])
    got = {r.doc_id: r.detections for r in licenses.scan_licenses(docs, {"x": "x"}).collect()}
    for i, (text, label) in enumerate(notices.items()):
        size = len(WORD.findall(text.lower()))
        assert [(d.label, d.start, d.end) for d in got[i]] == [(label, 2, 2 + size)], text
    assert [d.start for d in got[50]] == [1, 5] and got[51] == []


def test_license_texts_are_known_without_a_name(make_docs):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission is hereby granted, free of charge, to any person or organization\n"
        "obtaining a copy": "bsl-1.0",
        "Redistribution and use in source and binary forms, with or without": "bsd",
        "names of its contributors may be used to endorse or promote products\n * derived": "bsd-3-clause",
        "and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "This library is free software; you can redistribute it and/or": "lgpl",
        "This program is free software: you can redistribute it and/or": "gpl",
        "1. The origin of this software must not be misrepresented;": "zlib",
        "This is free and unencumbered software released": "unlicense",
        "a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable\n"
        "copyright license to reproduce": "apache-2.0"}
    docs = make_docs([(i, f"some words. {text} more words") for i, text in enumerate(texts, 1)])
    got = {r.doc_id: {d.label for d in r.detections}
           for r in licenses.scan_licenses(docs, {"x": "x"}).collect()}
    assert got == {i: {label} for i, label in enumerate(texts.values(), 1)}


def test_text_measures(make_docs, odd_pairs, corpus):
    pairs = odd_pairs + corpus + [(90, "a b c a b c\na b c\n\na b c x"), (91, "s s s s"), (92, "a b")]
    token = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality_rules.apply_quality_rules(make_docs(pairs)).collect():
        text = r.text or ""
        w = token.findall(text)
        runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        counts = Counter(runs)
        covered = {i + k for i, x in enumerate(runs) if counts[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if token.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_boilerplate_depletes_a_document(make_docs):
    notice = prose(7, 60).replace("\n", " ")
    docs = [(i, notice + "\n" + prose(100 + i, 200)) for i in range(30)]
    docs += [(50, notice + "\n" + prose(200, 5)), (51, prose(300, 80)), (52, prose(300, 80))]
    kept = {r.doc_id for r in quality_rules.keep_good(make_docs(docs)).collect()}
    assert kept == {i for i, _ in docs} - {50}


def test_texts_are_not_shuffled_for_their_boilerplate(make_docs):
    judged = quality_rules.apply_quality_rules(make_docs([(1, "one"), (2, None)]))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_boilerplate_lines_are_removed_from_the_text(make_docs):
    own = {i: prose(100 + i, 200) + "\n\nEnd " + str(i) for i in range(1, 31)}
    docs = [(i, f" Share THIS page\n{text}\nshare this page\r") for i, text in own.items()]
    got = quality_rules.keep_good(make_docs(docs)).collect()
    assert {r.doc_id: r.text for r in got} == own


def test_ranking_orders_unseen_texts():
    good = [prose(i, 80) for i in range(80)]
    bad = [re.sub(r" ", " ### ", prose(i, 60)) for i in range(80, 160)]
    rows = quality_ranking.features(pa.array(good + bad))
    label = np.array([True] * 80 + [False] * 80)
    learn = np.arange(160) % 4 != 2
    model = quality_ranking.fit(rows[learn], label[learn])
    score = model.score(rows[~learn])
    assert score[label[~learn]].min() > score[~label[~learn]].max()
    assert ((score >= quality_ranking.CUT) == label[~learn]).all()


def test_ranking_learns_from_every_labelled_document(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "concat_ws(' ', id % 7 = 0, repeat('la ', int(id % 11)), id, '.') AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 7 = 0 OR doc_id % 5 = 0) AS quality")
    every = docs.join(labels, "doc_id").orderBy("doc_id").toPandas()
    rows = quality_ranking.features(pa.array(every.text))
    learn = np.array([zlib.crc32(str(i).encode()) % 4 != 2 for i in every.doc_id])
    model = quality_ranking.fit(rows[learn], every.quality.to_numpy()[learn] == 1)
    got = quality_ranking.score_quality(docs, labels).orderBy("doc_id").toPandas()
    assert learn.sum() > 20_000 and (got.held_out == ~learn).all()
    assert np.abs(got.score - model.score(rows)).max() < 1e-9


@pytest.mark.parametrize("most", [200_000, 1])
def test_repeated_ranges_equal_a_count_of_all_windows(make_docs, corpus, odd_pairs, most):
    pairs = corpus + odd_pairs + [(70, "la " * 200), (71, prose(1, 30) * 4)]
    counts = Counter()
    for _, t in pairs:
        data = (t or "").encode()
        counts.update(data[i:i + 200] for i in range(len(data) - 199))
    expected = []
    for i, t in pairs:
        data, ranges = (t or "").encode(), []
        for k in range(len(data) - 199):
            if counts[data[k:k + 200]] > 1:
                if ranges and k <= ranges[-1][1]:
                    ranges[-1] = (ranges[-1][0], k + 200)
                else:
                    ranges.append((k, k + 200))
        expected.append((str(i), ranges))
    got = repeated_bytes.find_repeats(make_docs(pairs), max_stretches=most).collect()
    assert sorted((str(r.doc_id), [tuple(x) for x in r.repeats]) for r in got) == sorted(expected)


def test_secrets_are_found_through_layers_of_encoding():
    # Credentials made up for the test.
    secret = "password = hunter2hunter2"
    packed = base64.b64encode(gzip.compress(secret.encode(), mtime=0)).decode()
    quoted = urllib.parse.quote("é " + secret, safe="")
    escaped = "".join(f"\\u{ord(c):04x}" for c in "token:abcdefgh1234")
    twice = urllib.parse.quote(base64.b64encode(secret.encode()).decode(), safe="")
    for hidden in (packed, quoted, escaped, twice):
        text = f"before {hidden} after"
        spans = secrets.find_secrets(text)
        assert spans and all(d > 0 for *_, d in spans)
        assert all(7 <= s < e <= 7 + len(hidden) for _, s, e, _ in spans)
        assert secrets.find_secrets(secrets.redact(text)) == []
    # The value is "secret", too short; what it swallowed is not searched again.
    assert secrets.find_secrets("password=secret:abcdefgh") == []
    assert secrets.find_secrets("AKIA" + "A" * 12 + " " + "0f" * 16) == [
        ("access", 0, 16, 0), ("hex", 17, 49, 0)]


def test_an_escape_in_a_long_text_takes_little_memory():
    text = "some words " * 100_000 + "%41 secret%3Dhunter2hunter2"
    tracemalloc.start()
    spans = secrets.find_secrets(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert spans == [("assign", len(text) - 23, len(text), 1)]
    assert peak < 10 * len(text)


def test_secrets_are_found_in_untidy_base64(monkeypatch):
    # Credentials made up for the test.
    secret = b"password = hunter2hunter2"
    noise = random.Random(3).randbytes(300).hex(" ").encode()
    plain = [b"x-auth: " + secret, "a\u00a0b ".encode() + secret, b"\xff\x00 " + secret]
    hidden = [base64.b64encode(p).decode() for p in plain]
    for data in (b"some words " * 5 + secret, gzip.compress(noise + secret, mtime=0)):
        hidden.append(base64.encodebytes(data).decode().strip())
    for run in hidden:
        text = f"before {run}\nand after"
        assert [s[:3] for s in secrets.find_secrets(text)] == [("assign", 7, 7 + len(run))]
        assert secrets.redact(f"{run} and {run}") == "[SECRET] and [SECRET]"
    monkeypatch.setattr(secrets, "PART", 1000)
    monkeypatch.setattr(secrets, "OVERLAP", 100)
    for size in range(1970, 2010, 3):  # around the cut between two parts
        run = base64.b64encode(zlib.compress(b"." * size + secret + b" " * 3000)).decode()
        assert len(secrets.find_secrets(run)) == 1


def test_shared_passages_are_found_and_nothing_else(make_docs, corpus):
    pairs = [(i, t) for i, t in corpus]
    texts = {i: WORD.findall(t.lower()) for i, t in pairs}
    where = defaultdict(set)
    for i, w in texts.items():
        for k in range(len(w) - 50):
            where[tuple(w[k:k + 51])].add(i)
    exact = {i for ids in where.values() if len(ids) > 1 for i in ids}
    rows = passage_chains.shared_passages(make_docs(pairs)).collect()
    assert exact <= {r.doc_id for r in rows}
    for r in rows:
        one = Counter(texts[r.doc_id][r.start_word:r.end_word])
        two = Counter(texts[r.other_doc_id][r.other_start:r.other_end])
        assert (one & two).total() >= 0.75 * one.total()


def _found_pairs(make_docs, texts, pairs):
    rows = passage_chains.shared_passages(make_docs(list(enumerate(texts)))).collect()
    found = {frozenset((r.doc_id, r.other_doc_id)) for r in rows}
    return sum(frozenset(p) in found for p in pairs)


def test_passages_are_found_whatever_texts_hold_their_parts(make_docs):
    texts, pairs = [], []
    for k in range(40):
        words = prose(3000 + k, 70).split()
        passage = " ".join(words)
        texts += [prose(k, 50) + passage + " " + prose(100 + k, 50),
                  prose(200 + k, 40) + passage + " " + prose(300 + k, 60)]
        pairs.append((len(texts) - 2, len(texts) - 1))
        for part in range(0, 70, 14):
            texts += [prose(1000 * j + 7 * k + part, 30) + " ".join(words[part:part + 14]) + " "
                      + prose(1000 * j + 7 * k + part + 1, 30) for j in range(5, 9)]
    assert _found_pairs(make_docs, texts, pairs) >= 0.95 * len(pairs)


@pytest.mark.parametrize("block", [passage_chains.BLOCK, 3])
def test_passages_are_found_whatever_texts_hold_long_parts_of_them(make_docs, monkeypatch, block):
    """Every 30 words of a passage also stand in several other texts."""
    monkeypatch.setattr(passage_chains, "BLOCK", block)
    texts, pairs = [], []
    for k in range(20):
        words = prose(6000 + k, 70).split()
        passage = " ".join(words)
        texts += [prose(k, 50) + passage + " " + prose(100 + k, 50),
                  prose(200 + k, 40) + passage + " " + prose(300 + k, 60)]
        pairs.append((len(texts) - 2, len(texts) - 1))
        for part in range(0, 50, 5):
            texts += [prose(1000 * j + 70 * k + part, 30) + " ".join(words[part:part + 30]) + " "
                      + prose(1000 * j + 70 * k + part + 1, 30) for j in range(10, 13)]
    assert _found_pairs(make_docs, texts, pairs) == len(pairs)


def test_repeated_words_are_compared_only_where_they_can_make_a_passage(make_docs):
    def count(text):
        batch = pa.RecordBatch.from_pydict({"text": [text], "text_key": [1]})
        return sum(len(b) for b in passage_chains._seed_rows(5, 8, 50)(iter([batch])))

    assert count("la " * 49) == 0
    assert count("la " * 50) == 1
    assert count("so " + "la " * 49 + "do") == 2  # where the repetition begins and ends
    texts, pairs = [], []
    for k, n in enumerate((45, 49, 50, 53, 70, 300)):
        texts += [prose(50 + 2 * k + i, 40) + f" w{k}" * n + " " + prose(80 + 2 * k + i, 40)
                  for i in range(2)]
        pairs.append((2 * k, 2 * k + 1))
    assert _found_pairs(make_docs, texts, pairs[:2]) == 0
    assert _found_pairs(make_docs, texts, pairs[2:]) == 4


def test_passages_may_hold_repeated_words(make_docs):
    texts, pairs = [], []
    for k in range(10):
        passage = prose(500 + k, 8 + k) + f" w{k}" * (42 - k) + " " + prose(600 + k, 8)
        texts += [prose(700 + 2 * k + i, 40) + " " + passage + " " + prose(800 + 2 * k + i, 40)
                  for i in range(2)]
        pairs.append((2 * k, 2 * k + 1))
    assert _found_pairs(make_docs, texts, pairs) == len(pairs)


def test_words_around_seeds_are_never_undercounted():
    rng = np.random.default_rng(5)
    words = rng.integers(1, 60, 4000).astype(np.uint64)
    at = rng.integers(0, 3990, 300)
    first, end = at // 1000 * 1000, np.minimum(at // 1000 * 1000 + 1000, 4000)
    sign, taken = passage_chains.signs(words, first, end, at, 5, 45)
    sides = [(Counter(words[max(a - 45, f):a].tolist()), Counter(words[a + 5:min(a + 50, e)].tolist()))
             for a, f, e in zip(at, first, end)]
    for i in range(0, 300, 2):
        common = sum((x & y).total() for x, y in zip(sides[i], sides[i + 1]))
        bits = int(np.bitwise_count(sign[i] & sign[i + 1]).sum())
        assert common <= bits + min(taken[i], taken[i + 1])


@pytest.mark.parametrize("edits", [4, 8, 12])
def test_edited_passages_are_found(make_docs, edits):
    texts, pairs = [], []
    rng = random.Random(edits)
    for k in range(80):
        words = prose(4000 + k, 80).split()
        changed = list(words)
        for i in rng.sample(range(80), edits):
            changed[i] = f"edit{rng.randint(0, 10**6)}"
        texts += [prose(k, 50) + " ".join(words) + " " + prose(100 + k, 50),
                  prose(200 + k, 40) + " ".join(changed) + " " + prose(300 + k, 60)]
        pairs.append((2 * k, 2 * k + 1))
    assert _found_pairs(make_docs, texts, pairs) >= 0.9 * len(pairs)


def test_infix_edit_distance():
    rng = random.Random(2)
    for _ in range(200):
        a = [rng.randint(0, 3) for _ in range(rng.randint(1, 8))]
        b = [rng.randint(0, 3) for _ in range(rng.randint(0, 12))]
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
            row = new
        got = decontamination.edit_distance(np.array(a, np.uint64), np.array(b, np.uint64))
        assert got[0] == min(row) and row[got[1]] == min(row)


@pytest.mark.parametrize("length", [30, 180])
def test_edited_benchmark_passages_are_found(spark, make_docs, length):
    items = [(i, prose(500 + i, length)) for i in range(40)]
    docs = [(i, prose(600 + i, 60) + " " + edited(t, 12, i) + " " + prose(700 + i, 60))
            for i, t in items]
    docs += [(100 + i, prose(800 + i, 150)) for i in range(40)]
    table = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_items(make_docs(docs), table).collect()}
    allowed = set()
    for (i, item), (_, text) in zip(items, docs):
        a, b = (words.hash_words(pa.array([t]))[0] for t in (item, text))
        if decontamination.edit_distance(a, b)[0] <= int(decontamination.MAX_EDITS * len(a)):
            allowed.add((i, i))
    assert got <= allowed and len(got) >= 0.95 * len(allowed) > 20


def test_short_and_unspaced_items_are_found(spark, make_docs):
    items = ["kolo mira", "one two three four five six", "東京は日本の首都であり人口が多い", "多い都市"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = [(1, "a Kolo, mira b kolo mira"), (2, "kolo b mira"), (3, "x one two three four five six"),
            (4, "one two three four five"), (5, "人口。東京は日本の首都であり人口が多い。"), (6, "東京は日本の首都だ"),
            (7, "この多い都市"), (8, "one two three"), (8, "four five six"), (9, "")]
    found = decontamination.find_items(make_docs(docs), table).collect()
    assert {(r.doc_id, r.item_id, r.edits, r.start_word) for r in found} == {
        (1, 0, 0, 1), (3, 1, 0, 1), (5, 2, 0, 3), (7, 3, 0, 2)}
    left = decontamination.drop_contaminated(make_docs(docs), table).collect()
    assert sorted(r.doc_id for r in left) == [1, 2, 4, 6, 7, 8, 8, 9]


def test_pieces_hold_every_token_once(make_docs, odd_pairs, corpus, tokenizers):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pairs = [(k, t) for k, (_, t) in enumerate(odd_pairs + corpus)] + [
        (900, "a \x01 b\x01c"), (901, "a\xa0B\u3000c\x1cd \x85 e ΟΔΟΣ, İ <|ENDOFTEXT|> It's")]
    pieces = packing.pack_documents(make_docs(pairs), path, block_tokens=20_000).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    for i, text in pairs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted(of_doc[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for own in of_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096 and at & (at - 1) == 0  # full or a power of two: no padding


def test_words_encode_as_whole_texts_do(tokenizers):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    # Made-up strings where lower case, accents, white space or special tokens matter.
    texts = ["", "  ", "J\u030c a", "y\u030a Y\u030a", "İstanbul ΑΣ Σ", "ŁÓDŹ łódź.", "中文 字",
             "<|endoftext|> <|ENDOFTEXT|> a<|endoftext|>b", "don't I'LL it's. 's", "no..., yes?!",
             "x\u00a0y\u3000z\u0085w\x1cq", "a\x01b \x00", "a1b2 33", "ﬁ ǅ ŉ ª", "\ufeffThe end"]
    rng = random.Random(4)
    texts += ["".join(rng.choice("abJTYß É.,'\u0301\u030c\u0131\u0130\n") for _ in range(40))
              for _ in range(500)]
    words = packing.WordTokenizer(path, max_words=100)
    for some in (texts[:200], texts[200:]):
        for text, ids in zip(some, words.encode_all(pa.array(some))):
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text
    assert [len(x) for x in words.encode_all(pa.array([None, ""], pa.string()))] == [0, 0]


def test_the_pipeline_keeps_clean_documents(spark, make_docs, tmp_path):
    import corpus_pipeline
    clean = [(i, prose(900 + i, 150)) for i in range(6)]
    item = prose(5000, 25)
    docs = clean + [(20, clean[0][1]), (21, edited(clean[1][1], 200, 1)), (22, "short"),
                    (23, prose(950, 80) + " " + item + " " + prose(951, 80))]
    folder = str(tmp_path)
    make_docs(docs).withColumn("n_chars", F.length("text")).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(
        f"{folder}/benchmark.parquet")
    got = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert got == {i for i, _ in clean}
