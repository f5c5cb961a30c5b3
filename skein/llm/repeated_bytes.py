"""Long byte strings that a corpus holds more than once.

Every window of ``length`` bytes picks the 64-byte string in it with the smallest hash as
its anchor.  Equal windows pick equal anchors at equal places, so only windows around
common anchors can repeat.  Successive windows with one anchor form a stretch; a stretch
that occurs twice as a whole is repeated throughout, and the distinct stretches around an
anchor are compared with each other.

For that their suffixes are sorted column by column: the texts of a group are aligned at
the anchor, and each round puts one more symbol in front of every text, from the last
column to the first.  It moves the texts into the new suffix order (a stable sort by the
new symbol alone) and updates the longest common prefix of neighbours.  A window repeats
if its suffix shares ``length`` bytes with a neighbour.

Anchors with more distinct stretches than a task should hold are compared through the
hashes of their windows instead, which spreads one anchor over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.words import mix, small_batches, text_bytes
from skein.session import work_dir

LENGTH = 200
ANCHOR = 64
# Distinct stretches of one anchor that one task compares at most, and how many stretches
# of several anchors it compares at once.
MAX_STRETCHES = 200_000
AT_ONCE = 20_000
# Bytes whose windows are hashed at once.
PART = 1 << 19

RANGES = "array<struct<start:bigint,end:bigint>>"


def _doubled(values: np.ndarray, reach: int) -> np.ndarray:
    """Hashes of twice the length, from those at a place and ``reach`` further on."""
    out = values[:-reach] * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(29)
    out += values[reach:]
    out *= np.uint64(0xD1B54A32D192ED03)
    return out


def window_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``ANCHOR``-byte strings and of the ``length``-byte windows at each
    place (the last ones, for which bytes are missing, are left out)."""
    values = mix(data.astype(np.uint64) + np.uint64(1))
    whole, done, size, anchors = None, 0, 1, None
    while True:
        if length & size:  # a window is put together from its binary parts
            part = values[done:len(data) - length + 1 + done]
            whole = part.copy() if whole is None else mix(whole) + part
            done += size
        if size == ANCHOR:
            anchors = values
        if 2 * size > length and size >= ANCHOR:
            return anchors, mix(whole)
        values = _doubled(values, size)
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` successive ones."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, at: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(anchor, content, text, first, last, anchor place)`` of the stretches of windows,
    places counted from the start of ``data``."""
    low = np.uint64((1 << 21) - 1)
    for begin in range(0, len(data) - length + 1, PART):
        part = data[begin:begin + PART + length - 1]
        anchors, windows = window_hashes(part, length)
        # The place in the low bits makes the leftmost of equal anchors the smallest.
        placed = (anchors & ~low) | np.arange(len(anchors), dtype=np.uint64)
        chosen = (sliding_min(placed, length - ANCHOR + 1) & low).astype(np.int64)
        starts = np.arange(len(chosen))
        text = np.searchsorted(at, starts + begin, side="right") - 1
        inside = starts + begin + length <= at[text + 1]
        starts, chosen, text = starts[inside], chosen[inside], text[inside]
        if not len(starts):
            continue
        new = np.flatnonzero((np.diff(chosen) != 0) | (np.diff(text) != 0)) + 1
        first = np.concatenate([[0], new])
        last = np.concatenate([new, [len(starts)]]) - 1
        a, b, p = starts[first], starts[last], chosen[first]
        # First and last window overlap, so together they tell the whole stretch.
        content = mix(mix(windows[a] + (b - a).astype(np.uint64)) ^ windows[b])
        yield mix(anchors[p].copy()), content, text[first], a + begin, b + begin, p + begin


def repeated_windows(columns: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Flags of the places in aligned texts whose next ``length`` symbols another text of
    the group has at the same place.

    ``columns`` has a row per text and -1 where a text has no symbol; ``group`` ascends.
    """
    n, width = columns.shape
    repeated = np.zeros((n, width), bool)
    order = np.arange(n)
    prefix = np.zeros(n, np.int32)  # common with the text before in the order
    for at in range(width - 1, -1, -1):
        symbol = columns[order, at].astype(np.int64)
        key = group[order] * 257 + symbol + 1
        move = np.argsort(key, kind="stable")
        key, symbol = key[move], symbol[move]
        same = np.zeros(n, bool)
        same[1:] = (key[1:] == key[:-1]) & (symbol[1:] >= 0)
        # Between two texts that become neighbours, the shortest common prefix counts.
        new = np.zeros(n, np.int32)
        here = np.flatnonzero(same)
        gap = move[here] - move[here - 1]
        least, size = prefix, 1
        while len(here):
            fits = gap < 2 * size
            i, g = here[fits], gap[fits]
            new[i] = 1 + np.minimum(least[move[i - 1] + 1], least[move[i - 1] + 1 + g - size])
            here, gap = here[~fits], gap[~fits]
            if len(here):
                least = np.minimum(least[:-size], least[size:])
                size *= 2
        order, prefix = order[move], new
        long = np.append(prefix >= length, False)
        repeated[order, at] = long[:-1] | long[1:]
    return repeated


def _stretch_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, at = text_bytes(batch.column("text"))
            for anchor, content, text, a, b, p in stretches(data, at, length):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                     batch.column("text_key").take(pa.array(text)), pa.array(a - at[text]),
                     pa.array((b - a).astype(np.int32)), pa.array((p - a).astype(np.int32))],
                    ["anchor", "content", "text_key", "first", "more", "lead"])
    return rows


def _cut(length: int):
    """The bytes of the asked stretches."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            keys, texts = batch.column("text_key").to_pylist(), batch.column("text").to_pylist()
            for key, text, asked in zip(keys, texts, batch.column("asked").to_pylist()):
                data = text.encode()
                out += [(r["anchor"], r["large"], key, r["first"], r["lead"],
                         data[r["first"]:r["first"] + r["more"] + length]) for r in asked]
            types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, types)],
                ["anchor", "large", "text_key", "first", "lead", "data"])
    return cut


def _compare(length: int):
    """Runs of repeated windows, from stretches sorted by anchor."""
    lead = length - ANCHOR

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(table: pa.RecordBatch) -> pa.RecordBatch:
            data, at = text_bytes_of(table.column("data"))
            size = np.diff(at)
            columns = np.full((len(size), lead + length), -1, np.int16)
            row = np.repeat(np.arange(len(size)), size)
            shift = lead - table.column("lead").to_numpy()
            columns[row, np.arange(len(data)) - at[row] + shift[row]] = data
            _, group = np.unique(table.column("anchor").to_numpy(), return_inverse=True)
            flags = np.pad(repeated_windows(columns, group, length), ((0, 0), (1, 1)))
            text, start = np.nonzero(flags[:, 1:] & ~flags[:, :-1])
            _, end = np.nonzero(flags[:, :-1] & ~flags[:, 1:])
            first = table.column("first").to_numpy()[text] - shift[text]
            return pa.RecordBatch.from_arrays(
                [table.column("text_key").take(pa.array(text)), pa.array(first + start),
                 pa.array(first + end - 1)], ["text_key", "first", "last"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= AT_ONCE:
                table = pa.concat_batches(held)
                anchors = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last may go on
                if whole:
                    yield found(table.slice(0, whole))
                held = [table.slice(whole)]
        if held and sum(map(len, held)):
            yield found(pa.concat_batches(held))

    return compare


def text_bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column in one array and the offsets of each value."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def _window_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data in enumerate(batch.column("data").to_pylist()):
                _, windows = window_hashes(np.frombuffer(data, np.uint8), length)
                first = batch.column("first")[i].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows.view(np.int64)),
                     pa.array(np.full(len(windows), batch.column("text_key")[i].as_py())),
                     pa.array(np.arange(first, first + len(windows)))],
                    ["window", "text_key", "first"])
    return rows


def _merged(length: int):
    @F.arrow_udf(RANGES)
    def merged(runs: pa.Array) -> pa.Array:
        out = []
        for each in runs.to_pylist():
            ranges: list[dict] = []
            for first, last in sorted((r["first"], r["last"]) for r in each or []):
                if ranges and first <= ranges[-1]["end"]:
                    ranges[-1]["end"] = max(ranges[-1]["end"], last + length)
                else:
                    ranges.append({"start": first, "end": last + length})
            out.append(ranges)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
    return merged


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 length: int = LENGTH, max_stretches: int = MAX_STRETCHES) -> DataFrame:
    """``(doc_id, text, repeats)``: the ranges of UTF-8 bytes of each row's text that are
    covered by strings of ``length`` bytes which also start elsewhere in the corpus.

    The same text counts as elsewhere too, overlapping or not.  Ranges are maximal and in
    order.  ``length`` must be at least twice ``ANCHOR``.  NULL, empty and short texts have
    none; repeated rows are copies of each other, so all their windows repeat.
    """
    work_dir(docs.sparkSession)
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"),
                         F.xxhash64(docs[text]).alias("text_key"))
    every = source.select("text_key", "text").mapInArrow(
        _stretch_rows(length), "anchor bigint, content bigint, text_key bigint, first bigint, "
        "more int, lead int")
    common = (every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("anchor"))
    near = every.join(common, "anchor").checkpoint()

    contents = near.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("text_key", "first", "more", "lead")).alias("one"))
    whole = (near.join(contents.where("n > 1").select("anchor", "content"),
                       ["anchor", "content"])
             .select("text_key", "first", (F.col("first") + F.col("more")).alias("last")))

    several = (contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("distinct"))
               .where("distinct > 1")
               .select("anchor", (F.col("distinct") > max_stretches).alias("large")))
    asked = (contents.join(several, "anchor").groupBy(F.col("one.text_key").alias("asked_key"))
             .agg(F.collect_list(F.struct("anchor", "large", "one.first", "one.more",
                                          "one.lead")).alias("asked")))
    # The id is not needed here, but with it both joins with the texts share one exchange.
    cut = (source.join(asked, F.col("text_key") == F.col("asked_key"))
           .select("doc_id", "text", "text_key", "asked")
           .mapInArrow(_cut(length), "anchor bigint, large boolean, text_key bigint, "
                       "first bigint, lead int, data binary")
           .distinct())
    compared = (cut.where("NOT large").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_compare(length), "text_key bigint, first bigint, last bigint"))
    windows = cut.where("large").mapInArrow(
        _window_rows(length), "window bigint, text_key bigint, first bigint")
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    split = windows.join(again, "window").select("text_key", "first",
                                                 F.col("first").alias("last"))

    runs = (whole.unionByName(compared).unionByName(split)
            .groupBy(F.col("text_key").alias("run_key"))
            .agg(F.collect_set(F.struct("first", "last")).alias("runs")))
    return (source.join(runs, F.col("text_key") == F.col("run_key"), "left")
            .select("doc_id", "text", _merged(length)("runs").alias("repeats")))


def without_ranges(text: Column, ranges: Column) -> Column:
    """The UTF-8 bytes of a text outside the given ranges, joined."""
    @F.arrow_udf("binary")
    def rest(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for value, ranges in zip(texts, gone.to_pylist()):
            data, kept, at = (value.as_py() or "").encode(), [], 0
            for r in ranges:
                kept.append(data[at:r["start"]])
                at = r["end"]
            out.append(b"".join(kept) + data[at:])
        return pa.array(out, pa.binary())
    return rest(text, ranges)
