"""Passages of benchmark items in documents, also with words changed, added or left out.

The words of an item and of every item-sized window of a document are embedded by random
walks after Chakraborty, Goldenberg and Koucky: a walk reads a word and moves on or stays
by a random bit of that word, so that after an edit two walks soon run in step again and
edit distance becomes Hamming distance.  Sampled steps of a walk form the key of a
window; equal keys make a candidate.  The walk is repeated with other bits until the
target recall is reached, and candidates are checked by their exact edit distance.

Only windows that share enough word pairs with some item are embedded.  An edit destroys
at most two pairs, so no passage within the allowed distance is lost by that.  The word
pairs and the keys of the items are known to the tasks as tables of slots.  These grow with
the items up to a fixed size; with more items more windows become candidates, and the
join with the items sorts them out.

Short items are found word for word, by the hash of all their words.  Characters of scripts
that are written without spaces count as words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.words import hash_words, mix, shingles, small_batches, text_bytes

# Edits allowed per word of an item.
MAX_EDITS = 0.15
# Shorter items say too little to be recognised after an edit.
MIN_WORDS = 8
# Clean documents hold still shorter items by chance.
MIN_CONTAMINATION = 5
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
RECALL = 0.97
# One walk gives a passage at the allowed distance the key of its item with a probability
# of about HIT divided by the square root of the window size, as measured.
HIT = 0.8
SAMPLED = 4
# Slots for each entry of the tables that tasks know, and the limits of their number.
SPARE = 16
LEAST_SLOTS, MOST_SLOTS = 1 << 20, 1 << 24


def repetitions(recall: float, size: int) -> int:
    """Walks needed so that one of them finds a passage with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - HIT / math.sqrt(size)))


def window_sizes(longest: int, shortest: int = MIN_WORDS) -> list[int]:
    """Window sizes that grow by a quarter; an item uses the largest that it fills."""
    sizes = [shortest]
    while sizes[-1] < longest:
        sizes.append(math.ceil(sizes[-1] * 1.25))
    return sizes


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int, repeat: int,
              sampled: int = SAMPLED) -> np.ndarray:
    """The key of the window of ``size`` words at each start, for one repetition."""
    rng = np.random.default_rng((repeat, size))
    steps = 2 * size  # a walk moves on at every other step on average
    chosen = np.sort(rng.choice(steps, sampled, replace=False))
    bits = rng.integers(1, 2**63, chosen[-1] + 1, np.uint64) * np.uint64(2) + np.uint64(1)
    at, end = starts.copy(), starts + size - 1
    key = np.full(len(starts), repeat * 1009 + size, np.uint64)
    for step in range(chosen[-1] + 1):
        word = words[at]
        if step in chosen:
            key = mix(key ^ word)
        at = np.minimum(at + ((word * bits[step]) >> np.uint64(63)).astype(np.int64), end)
    return key.view(np.int64)


def edit_distance(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``passage``, and where it ends.

    Columns of the edit matrix are kept as bits of one integer, after Myers.
    """
    n = len(item)
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, score = full, 0, n
    best = (n, 0)
    for j, word in enumerate(passage.tolist()):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        grow = down | ~(diagonal | up) & full
        shrink = up & diagonal
        score += bool(grow & top) - bool(shrink & top)
        grow, shrink = grow << 1 & full, shrink << 1 & full
        up = shrink | ~(diagonal | grow) & full
        down = grow & diagonal
        best = min(best, (score, j + 1))
    return best


def item_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and each text's offsets, as ``hash_words`` gives them, with every
    character of an unspaced script as a word."""
    if (text_bytes(texts)[0] >= 0xE0).any():  # these scripts take three bytes or more
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
    return hash_words(texts)


def _taken(hashes: DataFrame, entries: int) -> np.ndarray:
    """Flags for the slots that a column of ``entries`` hashes takes, as many as a power of
    two.  A hash belongs to the slot that its low bits name."""
    slots = min(max(LEAST_SLOTS, 1 << (SPARE * entries).bit_length()), MOST_SLOTS)
    table = np.zeros(slots, bool)
    used = hashes.select(F.col(hashes.columns[0]).bitwiseAND(F.lit(slots - 1)).cast("int"))
    table[used.distinct().toArrow().column(0).to_numpy()] = True
    return table


def _known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return table[hashes.view(np.int64) & (len(table) - 1)]


def _item_keys(recall: float):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, at = item_words(batch.column("text"))
            pairs, pair_at = shingles(words, at, 2)
            pairs = pairs.view(np.int64)
            item, key, size, raw, slots = [], [], [], [], []
            for i, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist())):
                if b == a:
                    continue
                if b - a < MIN_WORDS:
                    fits = b - a
                    found = shingles(words[a:b], np.array([0, fits]), fits)[0].view(np.int64)
                else:
                    fits = max(s for s in window_sizes(b - a) if s <= b - a)
                    found = [walk_keys(words, np.array([a]), fits, repeat)[0]
                             for repeat in range(repetitions(recall, fits))]
                for repeat, k in enumerate(found):
                    item.append(i)
                    key.append(int(k))
                    size.append(fits)
                    raw.append(words[a:b].tobytes())
                    slots.append(pairs[pair_at[i]:pair_at[i + 1]] if repeat == 0 else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(item, pa.int64())),
                 pa.array(key, pa.int64()), pa.array(size, pa.int32()),
                 pa.array(raw, pa.binary()), pa.array(slots, pa.list_(pa.int64()))],
                ["item_id", "key", "size", "item_words", "pairs"])
    return keys


def _same_runs(words: np.ndarray, at: np.ndarray, size: int,
               table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and keys of the runs of ``size`` words whose key ``table`` knows; of equal
    runs in a text only the first."""
    key, run_at = shingles(words, at, size)
    run = np.flatnonzero(_known(table, key))
    owner = np.searchsorted(run_at, run, side="right") - 1
    _, first = np.unique(mix(key[run] ^ owner.astype(np.uint64)), return_index=True)
    run, owner = run[first], owner[first]
    return at[owner] + run - run_at[owner], key[run].view(np.int64)


def _near(flags: np.ndarray, at: np.ndarray, size: int, edits: float) -> np.ndarray:
    """Starts of the windows within a text that share enough word pairs with items.

    An item of a size class can be a quarter longer than its window, and all its edits
    may fall into the window.
    """
    if len(flags) < size:
        return np.zeros(0, np.int64)
    shared = np.concatenate([[0], np.cumsum(flags)])
    starts = np.arange(len(flags) - size + 1)
    least = max(1, size - 1 - 2 * math.floor(edits * math.ceil(1.25 * size)))
    enough = shared[starts + size - 1] - shared[starts] >= least
    starts = starts[enough]
    return starts[at[np.searchsorted(at, starts, side="right")] - starts >= size]


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", edits: float = MAX_EDITS,
               recall: float = RECALL) -> DataFrame:
    """``(doc_id, text_key, item_id, edits, start_word, n_item_words)``: one row for each
    document and item of which it holds a passage.

    A passage may differ from the whole item by ``edits`` word edits per word of the
    item; its best place is returned, the first of equal ones.  Items of fewer than
    ``MIN_WORDS`` words are found word for word only.  NULL and empty texts match nothing.
    Repeated rows give one row; rows with a NULL ``doc_id`` are told apart by ``text_key``,
    ``xxhash64`` of the text.
    """
    asked = items.select(items[item_id].alias("item_id"), items[item_text].alias("text"))
    item_type = asked.schema["item_id"].dataType.simpleString()
    keys = asked.distinct().mapInArrow(
        _item_keys(recall), f"item_id {item_type}, key bigint, size int, item_words binary, "
        "pairs array<bigint>").persist()
    context = docs.sparkSession.sparkContext
    known = keys.agg(F.count(F.lit(1)), F.sum(F.size("pairs")),
                     F.collect_set("size")).first()  # few sizes: they grow by a quarter
    sizes = sorted(known[2])
    pair_table = context.broadcast(_taken(keys.select(F.explode("pairs")), known[1] or 0))
    key_table = context.broadcast(_taken(keys.select("key"), known[0]))

    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"),
                         F.xxhash64(docs[text]).alias("text_key"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, at = item_words(batch.column("text"))
            if not len(words):
                continue
            pairs = words[:-1].copy()
            pairs *= np.uint64(0x9E3779B97F4A7C15)
            pairs += words[1:]
            near = np.append(_known(pair_table.value, mix(pairs)), False)
            found: set[tuple[int, int, int]] = set()
            for size in sizes:
                if size < MIN_WORDS:
                    starts, key = _same_runs(words, at, size, key_table.value)
                    found.update(zip(starts.tolist(), key.tolist(), [size] * len(key)))
                    continue
                starts = _near(near, at, size, edits)
                for repeat in range(repetitions(recall, size) if len(starts) else 0):
                    key = walk_keys(words, starts, size, repeat)
                    hit = _known(key_table.value, key)
                    found.update(zip(starts[hit].tolist(), key[hit].tolist(),
                                     [size] * int(hit.sum())))
            if not found:
                continue
            start, key, size = (np.array(c, np.int64) for c in zip(*sorted(found)))
            owner = np.searchsorted(at, start, side="right") - 1
            short = size < MIN_WORDS
            reach = np.where(short, 0, np.ceil(size * 1.25 * edits).astype(np.int64) + 1)
            longest = np.where(short, size, np.ceil(1.25 * size).astype(np.int64))
            first = np.maximum(start - reach, at[owner])
            last = np.minimum(start + longest + reach, at[owner + 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)),
                 batch.column("text_key").take(pa.array(owner)), pa.array(key),
                 pa.array(first - at[owner]),
                 pa.array([words[a:b].tobytes() for a, b in zip(first, last)], pa.binary())],
                ["doc_id", "text_key", "key", "first", "passage"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edit, start, size = [], [], []
            for item, passage, first in zip(*(batch.column(c).to_pylist() for c in
                                              ("item_words", "passage", "first"))):
                item, passage = np.frombuffer(item, np.uint64), np.frombuffer(passage, np.uint64)
                distance, end = edit_distance(item, passage)
                back, length = edit_distance(item[::-1], passage[:end][::-1])
                edit.append(distance)
                start.append(first + end - length)
                size.append(len(item))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), batch.column("item_id"),
                 pa.array(edit, pa.int64()), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64())],
                ["doc_id", "text_key", "item_id", "edits", "start_word", "n_item_words"])

    matched = (source.mapInArrow(candidates, f"doc_id {id_type}, text_key bigint, key bigint, "
                                 "first bigint, passage binary")
               .join(keys.select("item_id", "key", "item_words"), "key").drop("key").distinct())
    checked = matched.mapInArrow(
        verify, f"doc_id {id_type}, text_key bigint, item_id {item_type}, edits bigint, "
        "start_word bigint, n_item_words bigint")
    best = F.min(F.struct("edits", "start_word", "n_item_words")).alias("best")
    return (checked.where(F.col("edits") <= F.floor(edits * F.col("n_item_words")))
            .groupBy("doc_id", "text_key", "item_id").agg(best)
            .select("doc_id", "text_key", "item_id", "best.*"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text",
                      doc_id: str = "doc_id",
                      min_words: int = MIN_CONTAMINATION) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``items``, with their own columns.

    Items of fewer than ``min_words`` words do not count: any text may hold them.  Rows
    with a NULL or empty text stay.
    """
    bad = (find_items(docs, items, doc_id, text).where(F.col("n_item_words") >= min_words)
           .select("text_key").distinct())
    return (docs.select(F.struct("*").alias("row"), F.xxhash64(docs[text]).alias("text_key"))
            .join(bad, "text_key", "left_anti").select("row.*"))
