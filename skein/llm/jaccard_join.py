"""Near-duplicate documents: a similarity join on the Jaccard index of word n-grams.

Every distinct text gets a MinHash signature in each of several tables (trees); two texts
meet in a table if their signatures there are equal.  All signatures have the greatest
length with which a pair at the similarity threshold meets in some table with the target
probability.  Texts that meet are compared exactly on their n-gram sets.

Copies count as one text with a weight, so a group of copies costs one comparison however
large it is.  A large bucket is dealt out in blocks, and each task compares two blocks.
The tasks return link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.words import hash_words, mix, shingles, small_batches
from skein.operators.graph import connected_components
from skein.session import work_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES = 14
LONGEST_PREFIX = 8
# Texts of a bucket that are compared in one task: two blocks.
BLOCK = 256


def matched_prefix(similarity: float, recall: float, trees: int = TREES,
                   longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix with which a pair of that similarity meets in some tree with
    probability ``recall``."""
    for length in range(longest, 0, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} trees cannot reach a recall of {recall} at {similarity}")


def tree_prefixes(grams: np.ndarray, offsets: np.ndarray, trees: int,
                  length: int) -> np.ndarray:
    """The signature prefix of every text in every tree, as one number that holds the
    tree in its high bits.  Texts without n-grams must be left out before."""
    rng = np.random.default_rng(20)
    factors = rng.integers(1, 2**63, (trees, length), np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(offsets) - 1, trees), np.int64)
    for tree in range(trees):
        prefix = np.full(len(offsets) - 1, tree, np.uint64)
        for factor in factors[tree]:
            value = grams * factor
            value ^= value >> np.uint64(31)
            prefix = mix(prefix ^ np.minimum.reduceat(value, offsets[:-1]))
        out[:, tree] = (prefix >> np.uint64(6)).astype(np.int64) | (tree << 58)
    return out


def _gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words, word_at = hash_words(texts)
    return words, word_at, *shingles(words, word_at, size)


def _describe(size: int, trees: int, length: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, word_at, grams, at = _gram_sets(batch.column("text"), size)
            keys = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest()
                    if b > a else None for a, b in zip(word_at, word_at[1:])]
            full = np.flatnonzero(np.diff(at))
            prefixes: list = [[]] * len(keys)
            if len(full):
                found = tree_prefixes(grams, np.append(at[full], at[-1]), trees, length)
                for i, row in zip(full.tolist(), found.tolist()):
                    prefixes[i] = row
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"),
                 pa.array(keys, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "words_key", "prefixes"])
    return describe


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            _, _, grams, at = _gram_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("words_key"),
                 pa.array([np.unique(grams[a:b]).tobytes() for a, b in zip(at, at[1:])],
                          pa.binary())], ["words_key", "grams"])
    return sets


def overlaps(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Number of common elements of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    element = np.cumsum(new) - 1
    shared = np.bincount(element)[element] > 1
    owner, element = owner[shared], element[shared]
    _, element = np.unique(element, return_inverse=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(element.max()) + 1 if len(element) else 0, columns):
        a, b = np.searchsorted(element, [first, first + columns])
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[a:b], element[a:b] - first] = 1
        common += has @ has.T
    return common


def _compare(similarity: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table.column("words_key").to_pylist()
        sets = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
        copies = table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        prefixes = np.array(table.column("prefixes").to_pylist(), np.int64)
        tree = int(table.column("prefix")[0].as_py() >> 58)
        size = np.array([len(s) for s in sets])
        common = overlaps(sets)
        linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            linked &= block[:, None] != block[None, :]
        for earlier in range(tree):  # a pair counts in the first tree where it meets
            linked &= prefixes[:, None, earlier] != prefixes[None, :, earlier]
        root = np.arange(len(keys))
        while True:  # smallest member reachable through links
            least = np.where(linked, root[None, :], len(keys)).min(axis=1)
            least = np.minimum(root, least)
            if (least == root).all():
                break
            root = least
        found = np.flatnonzero(linked.any(axis=1))
        return pa.table({
            "words_key": pa.array([keys[i] for i in found], pa.binary()),
            "links": pa.array((linked[found] @ copies).astype(np.int64)),
            "root": pa.array([keys[root[i]] for i in found], pa.binary())})
    return compare


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY, words: int = WORDS,
                    recall: float = RECALL, trees: int = TREES) -> DataFrame:
    """``(doc_id, text_key, class_id, n_links, first)`` of every row.

    ``n_links`` counts the other rows whose n-gram sets have a Jaccard index of at least
    ``similarity``, copies included.  Rows connected by links form a class, named by its
    smallest ``doc_id``; ``first`` marks the row (and exact repetitions of it) that has
    that id.  ``text_key`` is ``xxhash64`` of the text.

    Case and punctuation do not matter.  Texts of fewer than ``words`` words equal only
    their copies; texts without words, NULL included, equal nothing and are each first of
    a class of their own.  A NULL ``doc_id`` counts as larger than any other.
    """
    work_dir(docs.sparkSession)
    length = matched_prefix(similarity, recall, trees)
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"),
                         F.xxhash64(docs[text]).alias("text_key"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    rows = source.mapInArrow(
        _describe(words, trees, length),
        f"doc_id {id_type}, text_key bigint, words_key binary, prefixes array<bigint>"
    ).checkpoint()
    texts = (rows.where(F.col("words_key").isNotNull()).groupBy("words_key")
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                                 "text_key")).alias("name"),
                  F.max("prefixes").alias("prefixes")).checkpoint())

    # Buckets with the same members in several trees are compared once, in the first.
    meets = texts.select("words_key", F.explode("prefixes").alias("prefix"))
    buckets = (meets.groupBy("prefix")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("words_key")).alias("members"))
               .where(F.col("n") > 1)
               .groupBy("n", "members").agg(F.min("prefix").alias("prefix")))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (meets.join(buckets, "prefix")
             .select("words_key", "prefix", blocks.alias("blocks"),
                     F.pmod(F.xxhash64("words_key"), blocks).cast("int").alias("block"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("words_key", "prefix", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"))).checkpoint()

    wanted = (dealt.select("words_key").distinct().join(texts, "words_key")
              .select("words_key", "name.doc_id", "name.text_key"))
    sets = (source.alias("s").join(wanted.alias("w"), F.expr(
        "s.text_key = w.text_key AND s.doc_id <=> w.doc_id"))
        .select("w.words_key", "s.text")
        .mapInArrow(_sets(words), "words_key binary, grams binary")
        .dropDuplicates(["words_key"]))
    compared = (dealt.join(sets, "words_key")
                .join(texts.select("words_key", "copies", "prefixes"), "words_key")
                .groupBy("prefix", "low", "high")
                .applyInArrow(_compare(similarity),
                              "words_key binary, links bigint, root binary").checkpoint())

    links = compared.groupBy("words_key").agg(F.sum("links").alias("links"))
    groups = (connected_components(compared.where("words_key <> root"), "words_key", "root")
              .withColumnRenamed("node", "words_key"))
    named = (texts.select("words_key", "copies", "name").join(links, "words_key", "left")
             .join(groups, "words_key", "left")
             .withColumn("component", F.coalesce("component", "words_key")))
    names = named.groupBy("component").agg(F.min("name").alias("class"))
    classes = named.join(names, "component").select(
        "words_key", "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    alone = F.col("class").isNull()
    return rows.join(classes, "words_key", "left").select(
        "doc_id", "text_key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class.doc_id")).alias("class_id"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("class.doc_id"))
                  & (F.col("text_key") == F.col("class.text_key")))).alias("first"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of every class of near-duplicates, with its own columns.

    Rows without words all stay, except exact repetitions of a row's id and text.
    """
    chosen = (near_duplicates(docs, doc_id, text).where("first")
              .select("doc_id", "text_key").distinct().alias("c"))
    keyed = docs.select(F.struct("*").alias("row"), docs[doc_id].alias("doc_id"),
                        F.xxhash64(docs[text]).alias("text_key")).alias("d")
    return (keyed.join(chosen, F.expr("d.text_key = c.text_key AND d.doc_id <=> c.doc_id"),
                       "left_semi")
            .dropDuplicates(["doc_id", "text_key"]).select("row.*"))
