"""Periodic runs, manifests and toxicity against plain computations.  Texts are made up."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skein.llm import manifest, periodic_runs, toxicity
from skein.llm.queries import manifest_check, periodic_run_summary
from tests.llm.conftest import prose


def runs_of(words):
    """Every run, by comparing all words at every distance."""
    found, seen = [], set()
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q) and (start, i) not in seen:
                if (start, i + q) not in {(s, s + n) for s, n, _ in found}:
                    found.append((start, i + q - start, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(seed: int) -> list[str]:
    rng = random.Random(seed)
    words = []
    for _ in range(rng.randint(0, 6)):
        part = [str(rng.randint(0, rng.choice([2, 50]))) for _ in range(rng.choice([2, 9, 40, 110]))]
        words += (part * rng.randint(1, 7))[:rng.randint(1, 500)]
    return words


def test_runs_equal_a_comparison_at_every_distance():
    for seed in range(150):
        texts = [repetitive(3 * seed + k) for k in range(3)]
        at = np.cumsum([0] + [len(t) for t in texts])
        runs, owners = periodic_runs.find_in_texts(
            np.array([int(w) for t in texts for w in t], np.int64), at)
        for i, words in enumerate(texts):
            assert [tuple(r) for r in runs[owners == i].tolist()] == runs_of(words)


def test_repeats_are_collapsed_in_documents(make_docs, odd_pairs):
    sep = random.Random(1)
    pairs = [(100 + s, "".join(w + sep.choice([" ", "\n\t", "\r", "\x0b "]) for w in repetitive(s)))
             for s in range(40)] + odd_pairs + [(99, "\xa0x " * 30)]
    expected = []
    for i, text in pairs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words) if len(words) < 20_000 else []
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        expected.append((str(i), len(words), runs,
                         " ".join(w for k, w in enumerate(words) if k not in dropped)))
    got = periodic_runs.find_periodic_runs(make_docs(pairs)).collect()
    assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed)
                  for r in got) == sorted(expected)
    assert periodic_runs.find_periodic_runs(make_docs([])).collect() == []


def test_the_run_with_most_periods_is_reported(make_docs):
    words = [f"w{i}" for i in range(20)]
    text = " ".join(["a", "b"] * 15 + words + ["c", "d"] * 15 + ["e"] * 24 + ["e"] + ["f", "g", "h"] * 9)
    row = periodic_run_summary(make_docs([(1, text), (2, "a b")])).orderBy("doc_id").collect()
    assert row[0][1:6] == (4, 80, 25, 1, 25000)
    assert row[1][1:6] == (0, None, None, None, None)
    assert row[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert row[1].collapsed_sha256 == hashlib.sha256(b"a b").hexdigest()


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The last node, and for every leaf its siblings to the left and right per level."""
    proofs = [[] for _ in nodes]
    level = [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 3):
            part = level[i:i + 3]
            for s, (_, leaves) in enumerate(part):
                for leaf in leaves:
                    proofs[leaf].append(("".join(x for x, _ in part[:s]),
                                         "".join(x for x, _ in part[s + 1:])))
            above.append((digest(*[x for x, _ in part]), [k for _, own in part for k in own]))
        level = above
    return level[0][0], proofs


def test_every_row_proves_the_root(spark):
    schema = "doc_id BIGINT, source STRING, text STRING, tree STRING, pos INT, item STRING"
    sizes = {"b": 30, None: 4, "": 1, "é": 10, "a": 9, "z": 3}
    rows = [(i, source, f"text é {i}", "x", 1, "y")
            for source, n in sizes.items() for i in range(n)]
    rows += [(None, "b", None, None, None, None), (5, "b", "other", None, None, None)]
    rows += rows[3:5]
    docs = spark.createDataFrame(rows, schema).repartition(5)
    order = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()),
                                        (r[0] is not None, r[0]), leaf_of(r[:3])))
    groups = {}
    for row in order:
        groups.setdefault(row[1], []).append(leaf_of(row[:3]))
    trees = [tree(leaves) for leaves in groups.values()]
    root, above = tree([top for top, _ in trees])
    expected = [(leaf, top, root, proof + rest)
                for leaves, (top, proofs), rest in zip(groups.values(), trees, above)
                for leaf, proof in zip(leaves, proofs)]
    built = manifest.build_manifest(docs, ["doc_id", "source", "text"])
    got = [(r.leaf, r.subroot, r.root, [(p.left.hex(), p.right.hex()) for p in r.proof])
           for r in built.collect()]
    assert sorted(got) == sorted(expected)
    assert built.where(manifest.fold(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert manifest.build_manifest(docs.where("false"), ["doc_id", "text"]).collect() == []


def test_changed_texts_do_not_prove_the_root(make_docs):
    docs = make_docs([(i, f"text\n{i}") for i in range(1, 12)] + [(12, None)])
    docs = docs.withColumn("n_chars", F.length("text")).withColumn(
        "received_text", F.when(F.col("doc_id") == 5, "text5").otherwise(F.col("text")))
    got = {r.doc_id: r.verified for r in manifest_check(docs).collect()}
    assert got == {i: i != 5 for i in range(1, 13)}


def insulted(text: str, seed: int) -> str:
    """Adds words that the test calls toxic."""
    rng = random.Random(seed)
    return re.sub(r" ", lambda _: f" grumpel{rng.choice(['a', 'ix', 'on', 'ur'])} "
                  if rng.random() < 0.08 else " ", text)


def test_toxic_documents_and_places_are_found(spark, make_docs, odd_pairs):
    pairs = [(i, insulted(prose(i, 90), i) if i % 4 == 0 else prose(i, 90)) for i in range(20, 320)]
    pairs += odd_pairs
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(20, 320)] + [(None, 1), (5, None)],
        "doc_id BIGINT, toxic INT")
    got = toxicity.score_toxicity(make_docs(pairs), labels).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in pairs)
    texts = dict(pairs)
    for r in got:
        toxic = r.doc_id is not None and 20 <= r.doc_id and "grumpel" in texts[r.doc_id]
        assert (r.score >= toxicity.CUT) == toxic
        if r.doc_id is not None and r.doc_id >= 20:
            found = "".join(texts[r.doc_id][s.start:s.end] for s in r.spans)
            assert found.count("grumpel") == texts[r.doc_id].count("grumpel")
    held = {r.doc_id for r in got if r.held_out}
    assert 0 < len(held) < len(got)


def test_without_labels_or_rows(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id BIGINT, toxic INT")
    rows = toxicity.score_toxicity(make_docs([(1, "some text"), (2, None)]), labels).collect()
    assert len({r.score for r in rows}) == 1 and all(r.spans == [] for r in rows)
    assert toxicity.score_toxicity(make_docs([]), labels).collect() == []


def test_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(3)
    emission, pairs = rng.normal(size=6), rng.normal(size=(2, 2))
    chance = np.zeros(6)
    total = 0.0
    for tagging in range(64):
        tags = [(tagging >> k) & 1 for k in range(6)]
        weight = np.exp(sum(e * t for e, t in zip(emission, tags))
                        + sum(pairs[a, b] for a, b in zip(tags, tags[1:])))
        total += weight
        chance += weight * np.array(tags)
    field = toxicity.Field(np.zeros(1), pairs, np.zeros(4))
    chains = toxicity.cut_chains(np.array([0, 6]))
    got = field.marginals(emission, chains)[0][chains.own]
    assert np.allclose(got, chance / total)


def test_features_tell_words_apart():
    known = pa.array([b"abcdef", b"abcdefghij", b"abcdefghik", b"a"], pa.large_binary())
    slots = toxicity.word_features(known)
    assert len({*slots[:, 0]}) == 4 and len({*slots[:3, 1]}) == 1 and len({*slots[1:3, 5]}) == 1
    assert (slots[3, 1:] == 0).all()
