"""Passages that documents share, word for word or with small changes.

Sampled word n-grams (seeds) that occur in several texts are joined.  Seeds that two
texts share in the same order are chained: a chain gains the words of each seed and pays
for the words it skips, and the best predecessor of a seed is looked up in a Fenwick tree
over the positions in the other text.  The ends of a chain are extended and the two
passages are aligned, which gives their exact edit distance.

Every occurrence of a seed is first linked to two texts: the one with the smallest key
among all that hold the seed, and among those that also have the ``CONTEXT`` words around it
in common.  So a passage in a third of all documents makes two links per document, not one
per pair.  Seeds outside the passages found that way are then compared with every other
occurrence of the seed.  A passage needs enough pairs of successive words in common around
its seeds; bit sets of those pairs tell which occurrences have them, and only these are
linked.  So no passage is missed because its seeds stand in other texts too.  A passage
found is reported for both texts.

A word that is repeated over and over makes a seed where the repetition begins and ends, and
further ones only once it is long enough to be a passage of its own.  Otherwise all texts with
some 40 times the same word would be compared with each other, to no avail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skein.llm.decontamination import edit_distance
from skein.llm.words import hash_words, mix, shingles, small_batches
from skein.session import drop_used_shuffles, new_work_path, work_dir

SEED_WORDS = 5
# One seed is taken from every run of this many n-grams.
SEED_WINDOW = 8
MIN_WORDS = 50
MIN_SAME = 0.8
# Cost of a skipped word, against 1 for a matched one.
GAP_COST = 0.3
# Chains of fewer words than this share of MIN_WORDS cannot grow to a passage.
LEAST_CHAIN = 0.2
# Words around a seed that tell passages apart which have the seed in common.
CONTEXT = 20
# Words on either side of a chain within which it may grow.
MARGIN = 60
# Bits that stand for the pairs of words around a seed.
SIGN_BITS = 1024
# Occurrences of a seed that one step compares with as many others; more make more steps.
BLOCK = 16384


def seeds(grams: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest n-gram of every ``window`` successive ones of a text."""
    if len(grams) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)
    inside = np.ones(len(views), bool)
    for edge in offsets[1:-1].tolist():  # windows across two texts
        inside[max(edge - window + 1, 0):edge] = False
    first = np.flatnonzero(inside)
    return np.unique(first + views[first].argmin(axis=1))


def repetitions(words: np.ndarray, offsets: np.ndarray, size: int, least: int,
                window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams repeat one word only, and which ones stand for such repetitions: those with
    one other word before or after it, the one that ends the first ``least`` repetitions, and
    every ``window``-th after that."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    if not counts.sum():
        return np.zeros(0, bool), np.zeros(0, bool)
    new = np.ones(len(words), bool)
    new[1:] = words[1:] != words[:-1]
    new[offsets[:-1][offsets[:-1] < len(words)]] = True
    places = np.arange(len(words))
    turn = places - np.maximum.accumulate(np.where(new, places, 0))
    first = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    last = turn[first + size - 1]
    edge = ((last == 0) & (turn[first + size - 2] >= size - 2)) | (
        (last == size - 2) & (turn[first + 1] == 0))
    over = last + 1 - max(least, size)
    return last >= size - 1, edge | ((over >= 0) & (over % window == 0))


def numbered(values: np.ndarray, owner: np.ndarray, at: np.ndarray, near: int) -> np.ndarray:
    """Tell the repetitions of a seed apart where it recurs within ``near`` words, so that
    the n-th one in a run such as ``la la la la`` meets the n-th one of another text."""
    order = np.lexsort((at, values, owner))
    v, o, p = values[order], owner[order], at[order]
    starts = np.ones(len(v), bool)
    starts[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1]) | (p[1:] - p[:-1] > near)
    places = np.arange(len(v))
    turn = places - np.maximum.accumulate(np.where(starts, places, 0))
    out = values.copy()
    out[order] += turn.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return out


class Fenwick:
    """Largest ``(score, item)`` among the positions before a given one."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def add(self, position: int, score: float, item: int) -> None:
        position += 1
        while position < len(self.best):
            self.best[position] = max(self.best[position], (score, item))
            position += position & -position

    def before(self, position: int) -> tuple[float, int]:
        found = (float("-inf"), -1)
        while position > 0:
            if self.best[position][1] >= 0:
                found = max(found, self.best[position])
            position -= position & -position
        return found


def chains(here: list[int], there: list[int], seed_words: int = SEED_WORDS,
           gap_cost: float = GAP_COST) -> list[tuple[int, int, int, int]]:
    """Chains of seeds that stand in the same order in two texts.

    ``here`` and ``there`` are the positions of each common seed, sorted by ``here``.
    Returns ``(start, end, other start, other end)`` in words; each seed is in one chain.
    """
    ranks = {p: i for i, p in enumerate(sorted(set(there)))}
    tree, score, previous = Fenwick(len(ranks)), [], []
    waiting: list[int] = []  # seeds at the current position do not precede each other
    for i, (a, b) in enumerate(zip(here, there)):
        if waiting and here[waiting[0]] < a:
            for j in waiting:
                tree.add(ranks[there[j]], score[j] + gap_cost * (here[j] + there[j]) / 2, j)
            waiting = []
        found, j = tree.before(ranks[b])
        gain = 0.0
        if j >= 0:
            # Overlapping seeds add only the words between their starts.
            step = min(a - here[j], b - there[j], seed_words)
            gain = found - gap_cost * (a + b) / 2 + gap_cost * step + step - seed_words
        if gain <= 0:
            gain, j = 0.0, -1
        score.append(seed_words + gain)
        previous.append(j)
        waiting.append(i)
    used, out = [False] * len(score), []
    for i in sorted(range(len(score)), key=lambda i: (-score[i], i)):
        if used[i]:
            continue
        first = i
        used[i] = True
        while previous[first] >= 0 and not used[previous[first]]:
            first = previous[first]
            used[first] = True
        out.append((here[first], here[i] + seed_words, there[first], there[i] + seed_words))
    return out


def extend(one: np.ndarray, two: np.ndarray, drop: int = 6) -> int:
    """Words by which two aligned runs go on alike: the end of the best-scoring prefix,
    with 1 for an equal word and -2 for another, given up ``drop`` below the best."""
    n = min(len(one), len(two))
    if not n:
        return 0
    score = np.cumsum(np.where(one[:n] == two[:n], 1, -2))
    best = np.maximum.accumulate(np.maximum(score, 0))
    over = np.flatnonzero(best - score >= drop)
    end = int(over[0]) if len(over) else n
    at = int(np.argmax(score[:end])) if end else 0
    return at + 1 if end and score[at] > 0 else 0


def reach(one: np.ndarray, two: np.ndarray, skip: int = 6, again: int = 3) -> tuple[int, int]:
    """How far two passages go on alike when each may skip up to ``skip`` words wherever
    ``again`` equal words follow."""
    a = b = 0
    while True:
        step = extend(one[a:], two[b:])
        a, b = a + step, b + step
        places = {one[i:i + again].tobytes(): i
                  for i in range(min(a + skip, len(one) - again), a - 1, -1)}
        found = [(places[key] + j, places[key], j) for j in range(b, min(b + skip, len(two) - again) + 1)
                 if (key := two[j:j + again].tobytes()) in places]
        if not found:
            return a, b
        _, a, b = min(found)


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of every row."""
    for batch in small_batches(batches):
        _, at = hash_words(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(at))],
            ["doc_id", "text_key", "n_words"])


def _seed_rows(size: int, window: int, min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashed = hash_words(batch.column("text"))
            grams, at = shingles(*hashed, size)
            chosen = seeds(grams, at, window)
            single, kept = repetitions(*hashed, size, min_words, window)
            chosen = np.union1d(chosen[~single[chosen]], np.flatnonzero(kept))
            owner = np.searchsorted(at, chosen, side="right") - 1
            values = numbered(grams[chosen], owner, chosen, window)
            around, begins = shingles(*hashed, CONTEXT)
            place = chosen - at[owner]
            first = begins[owner] + place - (CONTEXT - size) // 2
            inside = (first >= begins[owner]) & (first < begins[owner + 1])
            context = np.zeros(len(chosen), np.uint32)
            context[inside] = around[first[inside]].astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)),
                 batch.column("text_key").take(pa.array(owner)),
                 pa.array(place.astype(np.int32)),
                 pa.array(context.view(np.int32), mask=~inside)],
                ["seed", "text_key", "at", "context"])
    return rows


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]
            ) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rows sorted by ``keys``, many whole groups at a time, and where each group starts."""
    held = None
    for batch in _with_end(batches):
        table = held if batch is None else (
            batch if held is None else pa.concat_batches([held, batch]))
        if table is None or not len(table):
            continue
        new = np.zeros(len(table) - 1, bool)
        for key in keys:
            values = table.column(key).to_numpy()
            new |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(table)]
        if batch is not None:  # the last group may go on in the next batch
            held = table.slice(cuts[-2])
            cuts.pop()
        yield table, cuts


def _chain_rows(size: int, least: float):
    """Chains of each pair of texts, from rows sorted by pair and position."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in _groups(batches, ["one", "two"]):
            one, two, a, b = (table.column(c).to_numpy() for c in ("one", "two", "a", "b"))
            found = []
            for x, y in zip(cuts, cuts[1:]):
                found += [(one[x], two[x], *c)
                          for c in chains(a[x:y].tolist(), b[x:y].tolist(), size)
                          if c[1] - c[0] >= least]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(c, np.int64)) for c in zip(*found)],
                    ["one", "two", "start", "end", "other_start", "other_end"])
    return rows


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _cut(margin: int):
    """The words of every asked range of a text, with a margin on both sides."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, at = hash_words(batch.column("text"))
            out: list[tuple] = []
            for i, ranges in enumerate(batch.column("ranges").to_pylist()):
                own, key = words[at[i]:at[i + 1]], batch.column("text_key")[i].as_py()
                for r in ranges:
                    first = max(r["start"] - margin, 0)
                    out.append((key, r["start"], r["end"], first,
                                own[first:r["end"] + margin].astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    zip(*out) if out else [[]] * 5, [pa.int64()] * 4 + [pa.binary()])],
                ["text_key", "start", "end", "first", "words"])
    return cut


def signs(words: np.ndarray, first: np.ndarray, end: np.ndarray, at: np.ndarray,
          size: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``reach`` words on either side of each seed as a set of bits, and how many of them
    found their bit taken.  ``words`` may also be pairs of words.

    The seed at ``at`` lies in the text ``words[first:end]``.  The n-th repetition of a word
    on one side counts as a word of its own.  So two seeds have at most as many words in
    common as their sets have bits in common, plus the smaller number of taken ones.
    """
    places = at[:, None] + np.concatenate([np.arange(-reach, 0), np.arange(size, size + reach)])
    inside = (places >= first[:, None]) & (places < end[:, None])
    near = words[np.clip(places, 0, len(words) - 1)]
    near[:, reach:] ^= np.uint64(0x9E3779B97F4A7C15)
    near[~inside] = 0
    near.sort(axis=1)
    turn = np.broadcast_to(np.arange(near.shape[1]), near.shape)
    starts = np.ones(near.shape, bool)
    starts[:, 1:] = near[:, 1:] != near[:, :-1]
    turn = turn - np.maximum.accumulate(np.where(starts, turn, 0), axis=1)
    bit = mix(near + turn.astype(np.uint64)) % np.uint64(SIGN_BITS)
    row, column = np.nonzero(near)
    bits = np.zeros((len(at), SIGN_BITS), bool)
    bits[row, bit[row, column].astype(np.int64)] = True
    return np.packbits(bits, axis=1), np.count_nonzero(near, axis=1) - bits.sum(axis=1)


def _sign_rows(size: int, reach: int):
    """The signs of the asked seeds of every text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            pairs, begins = shingles(*hash_words(batch.column("text")), 2)
            asked = batch.column("ranges")
            owner = np.repeat(np.arange(len(batch)), pc.list_value_length(asked).to_numpy())
            asked = asked.flatten()
            at = begins[owner] + asked.field("at").to_numpy()
            for i in range(0, len(at), 8192):
                part = slice(i, i + 8192)
                sign, taken = signs(pairs, begins[owner[part]], begins[owner[part] + 1],
                                    at[part], size - 1, reach)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").take(pa.array(owner[part])),
                     *(asked.field(c)[part] for c in ("at", "seed", "open", "n", "n_open")),
                     pa.FixedSizeBinaryArray.from_buffers(
                         pa.binary(sign.shape[1]), len(sign), [None, pa.py_buffer(sign)]
                     ).cast(pa.binary()), pa.array(taken.astype(np.int32))],
                    ["text_key", "at", "seed", "open", "n", "n_open", "sign", "taken"])
    return rows


def _alike(least: float):
    """Links between seeds that ask and the others of their group, if ``least`` of the pairs of
    words around both are the same."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in _groups(batches, ["seed", "i", "j"]):
            if len(cuts) < 2:
                continue
            key, at, taken = (table.column(c).to_numpy() for c in ("text_key", "at", "taken"))
            asks, both = (table.column(c).to_numpy(zero_copy_only=False) for c in ("asks", "open"))
            sign = np.frombuffer(b"".join(table.column("sign").to_pylist()), np.uint64
                                 ).reshape(len(table), -1)
            for x, y in zip(cuts, cuts[1:]):
                middle = x + int(np.count_nonzero(~asks[x:y]))  # those that ask come last
                step = max(1, (1 << 18) // max(middle - x, 1))
                for a in range(middle, y, step):
                    b = min(a + step, y)
                    common = np.minimum(taken[a:b, None], taken[None, x:middle])
                    for w in range(sign.shape[1]):
                        common += np.bitwise_count(sign[a:b, None, w] & sign[None, x:middle, w])
                    # Of two seeds that both ask, the one with the larger key is answered.
                    one, two = np.nonzero((common >= least) & np.where(
                        both[None, x:middle], key[a:b, None] > key[None, x:middle],
                        key[a:b, None] != key[None, x:middle]))
                    if len(one):
                        one, two = one + a, two + x
                        swap = key[one] < key[two]
                        one, two = np.where(swap, two, one), np.where(swap, one, two)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key[one]), pa.array(key[two]),
                             pa.array(at[one]), pa.array(at[two])], ["one", "two", "a", "b"])
    return rows


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            one, two = (np.frombuffer(r[c], np.uint32) for c in ("words", "other_words"))
            a, b = r["start"] - r["first"], r["other_start"] - r["other_first"]
            c, d = r["end"] - r["first"], r["other_end"] - r["other_first"]
            back, other_back = reach(one[:a][::-1], two[:b][::-1])
            on, other_on = reach(one[c:], two[d:])
            left, right = one[a - back:c + on], two[b - other_back:d + other_on]
            short, long = sorted((left, right), key=len)
            edits = max(edit_distance(short, long)[0], len(long) - len(short))
            out.append((r["one"], r["two"], r["start"] - back, r["end"] + on,
                        r["other_start"] - other_back, r["other_end"] + other_on, edits))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 7)],
            ["one", "two", "start_word", "end_word", "other_start", "other_end", "edits"])


def _names(rows: DataFrame) -> DataFrame:
    """The number of copies of each text, and the first and last document that has it."""
    return rows.groupBy("text_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("name"),
        F.max("doc_id").alias("last"))


def _passages(docs: DataFrame, doc_id: str, text: str, min_words: int, min_same: float,
              seed_words: int, window: int) -> tuple[DataFrame, DataFrame]:
    """The length of every row's text, and the passages that two texts share."""
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"),
                         F.xxhash64(docs[text]).alias("text_key"))
    every = source.select("text_key", "text").mapInArrow(
        _seed_rows(seed_words, window, min_words),
        "seed bigint, text_key bigint, at int, context int").repartition("seed")
    # The partners of each occurrence are found where its seed is counted, in one shuffle.
    seed, place = Window.partitionBy("seed"), F.struct("text_key", "at")
    path = new_work_path(docs.sparkSession, "common-seeds")
    (every.withColumn("low", F.min(place).over(seed))
     .withColumn("high", F.max("text_key").over(seed)).where("low.text_key < high").drop("high")
     .withColumn("near", F.when(F.col("context").isNotNull(), F.min(place).over(
         Window.partitionBy("seed", "context"))))
     .drop("context").distinct().write.parquet(path))
    shared = docs.sparkSession.read.parquet(path)
    links = (shared.select("text_key", "at", F.explode(F.array("low", "near")).alias("other"))
             .where("text_key > other.text_key")
             .selectExpr("text_key AS one", "other.text_key AS two", "at AS a", "other.at AS b"))

    id_type = source.schema["doc_id"].dataType.simpleString()
    rows = source.mapInArrow(_lengths, f"doc_id {id_type}, text_key bigint, n_words bigint"
                             ).checkpoint()
    names = _names(rows)

    def texts_with(asked: DataFrame) -> DataFrame:
        """One row of each text that ``asked`` names, with its ``ranges``."""
        asked = asked.join(names, "text_key").alias("r")
        return (source.alias("s").join(asked, F.expr(
            "s.text_key = r.text_key AND s.doc_id <=> r.name"))
            .select("r.text_key", "s.text", "r.ranges"))

    def aligned(links: DataFrame, least: float) -> DataFrame:
        """The passages that linked texts share, from chains of ``least`` words or more."""
        found = (links.repartition("one").distinct().sortWithinPartitions("one", "two", "a", "b")
                 .mapInArrow(_chain_rows(seed_words, least),
                             "one bigint, two bigint, start bigint, end bigint, "
                             "other_start bigint, other_end bigint").checkpoint())
        # The words of both passages of a chain, cut from one row of each text.
        asked = (found.select(F.col("one").alias("text_key"), "start", "end")
                 .unionByName(found.select(F.col("two").alias("text_key"),
                                           F.col("other_start").alias("start"),
                                           F.col("other_end").alias("end")))
                 .groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges")))
        cut = (texts_with(asked)
               .mapInArrow(_cut(MARGIN), "text_key bigint, start bigint, end bigint, "
                           "first bigint, words binary").dropDuplicates(["text_key", "start", "end"]))
        other = cut.select(F.col("text_key").alias("two"), F.col("start").alias("other_start"),
                           F.col("end").alias("other_end"), F.col("first").alias("other_first"),
                           F.col("words").alias("other_words"))
        same = F.lit(1 - min_same) * (F.col("end_word") - F.col("start_word"))
        return (found.join(cut.withColumnRenamed("text_key", "one"), ["one", "start", "end"])
                .join(other, ["two", "other_start", "other_end"])
                .mapInArrow(_align, "one bigint, two bigint, start_word bigint, "
                            "end_word bigint, other_start bigint, other_end bigint, edits bigint")
                .where((F.col("end_word") - F.col("start_word") >= min_words)
                       & (F.col("edits") <= same)).checkpoint())

    first = aligned(links, LEAST_CHAIN * min_words)

    # Seeds outside those passages are open: they are compared with all others alike.
    inside = first.selectExpr("one AS text_key", "int(start_word) AS at", "end_word AS end").union(
        first.selectExpr("two", "int(other_start)", "other_end"))
    so_far = (Window.partitionBy("text_key").orderBy("at", F.asc_nulls_first("seed"))
              .rowsBetween(Window.unboundedPreceding, 0))
    rest = (shared.select("text_key", "at", "seed")
            .unionByName(inside, allowMissingColumns=True)
            .withColumn("open", F.coalesce(
                F.max("end").over(so_far) < F.col("at") + seed_words, F.lit(True)))
            .where("seed IS NOT NULL")
            .withColumn("n", F.count(F.lit(1)).over(seed))
            .withColumn("n_open", F.count_if("open").over(seed)).where("n_open > 0")
            .groupBy("text_key")
            .agg(F.collect_list(F.struct("at", "seed", "open", "n", "n_open")).alias("ranges")))
    signed = (texts_with(rest).mapInArrow(
        _sign_rows(seed_words, min_words - seed_words),
        "text_key bigint, at int, seed bigint, open boolean, n bigint, n_open bigint, "
        "sign binary, taken int").dropDuplicates(["text_key", "at", "seed"]))
    # An edit changes two pairs of words at most, and a seed holds some of the others itself.
    least = 2 * min_same * min_words - min_words - seed_words
    # Open seeds and all seeds are dealt into blocks, and each block meets each other.
    meetings = signed.selectExpr(
        "seed", "text_key", "at", "open", "sign", "taken", f"""inline(concat(
            transform(sequence(0, (n_open - 1) div {BLOCK}), i -> struct(
                false AS asks, i, pmod(xxhash64(text_key, at), (n - 1) div {BLOCK} + 1) AS j)),
            if(open, transform(sequence(0, (n - 1) div {BLOCK}), j -> struct(
                true AS asks, pmod(xxhash64(at, text_key), (n_open - 1) div {BLOCK} + 1) AS i, j)),
               array())))""")
    more = (meetings.repartition("seed", "i", "j").sortWithinPartitions("seed", "i", "j", "asks")
            .mapInArrow(_alike(least),
                        "one bigint, two bigint, a int, b int"))
    return rows, first.unionByName(aligned(more, seed_words))


def shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    min_words: int = MIN_WORDS, min_same: float = MIN_SAME,
                    seed_words: int = SEED_WORDS, window: int = SEED_WINDOW) -> DataFrame:
    """``(doc_id, start_word, end_word, other_doc_id, other_start, other_end, edits)``.

    One row for each passage of at least ``min_words`` words of a document that another
    one shares, with at most ``1 - min_same`` edits per word.  The other document is one
    example.  Copies of a text share all of it, and each row of a text has its passages;
    of copies, the smallest ``doc_id`` stands for the text.  NULL, empty and short texts
    share nothing.  A NULL ``doc_id`` stays NULL.
    """
    work_dir(docs.sparkSession)
    with drop_used_shuffles(docs.sparkSession):
        rows, passages = _passages(docs, doc_id, text, min_words, min_same, seed_words, window)
    names = _names(rows)

    def side(own: list[str], other: list[str]) -> Column:
        key, start, end = own
        two, other_start, other_end = other
        return F.struct(
            F.col(key).alias("one"), F.col(start).alias("start_word"),
            F.col(end).alias("end_word"),
            F.struct("edits", F.col(two).alias("two"), F.col(other_start).alias("other_start"),
                     F.col(other_end).alias("other_end")).alias("best"))

    here, there = ["one", "start_word", "end_word"], ["two", "other_start", "other_end"]
    passages = (passages.select(F.inline(F.array(side(here, there), side(there, here))))
                .groupBy("one", "start_word", "end_word")
                .agg(F.min("best").alias("best"))
                .select("one", "start_word", "end_word", "best.*"))

    shared = (rows.join(passages, F.col("text_key") == F.col("one"))
              .join(names.select(F.col("text_key").alias("two"), "name"), "two")
              .select("doc_id", "start_word", "end_word", F.col("name").alias("other_doc_id"),
                      "other_start", "other_end", "edits"))
    copied = (rows.where(F.col("n_words") >= min_words)
              .join(names.where("copies > 1"), "text_key")
              .select("doc_id", F.lit(0).cast("bigint").alias("start_word"),
                      F.col("n_words").alias("end_word"),
                      F.when(F.col("doc_id").eqNullSafe(F.col("name")), F.col("last"))
                      .otherwise(F.col("name")).alias("other_doc_id"),
                      F.lit(0).cast("bigint").alias("other_start"),
                      F.col("n_words").alias("other_end"),
                      F.lit(0).cast("bigint").alias("edits")))
    return shared.unionByName(copied)
