"""Periodic runs: stretches of words that repeat themselves, however long the period.

A run is a stretch of consecutive words with smallest period ``q`` that holds at least
``REPEATS`` periods and ``SHORTEST`` words and cannot be extended.  Inside a run whatever
is chosen by content alone is chosen again one period later.  So for a scale of periods
from ``Q`` to ``1.5 * Q``, the smallest hash among neighbouring word groups of ``1.5 * Q``
words, a minimizer, repeats at the distance of the period.  Within a run two places of one
such group are never closer than the period, hence it is enough to look at successive
places of equal minimizers: each pair at a distance of this scale seeds a comparison that
extends it both ways.  Periods up to ``DIRECT`` words are too short for that; for each of
them all words are compared with those so many places later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skein.llm.words import mix, small_batches, split_words

SHORTEST = 24
REPEATS = 3
DIRECT = 16

# Words are separated by space, tab, LF, VT, FF and CR only.
WORD_BYTE = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
# Odd, and one less is not a multiple of four: swapped halves keep different hashes.
_MUL = np.uint64(0xD1B54A32D192ED03)
_NONE = np.zeros((0, 3), np.int64)


def _windows(pick: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``size`` successive values."""
    span = 1
    while 2 * span <= size:
        x = pick(x[:-span], x[span:])
        span *= 2
    return pick(x[:len(x) - size + span], x[size - span:]) if span < size else x


def _group_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` successive words."""
    x = mix(words.astype(np.uint64))
    span = 1
    while 2 * span <= size:
        x = x[:-span] * _MUL + x[span:]
        span *= 2
    if span < size:
        x = x[:len(x) - size + span] * _MUL + x[size - span:]
    return mix(x)


def _direct(words: np.ndarray, period: int) -> np.ndarray:
    """Runs of one period, by comparing every word with the one a period later."""
    same = np.concatenate([[False], words[period:] == words[:-period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2] + period
    long = ends - starts >= max(SHORTEST, REPEATS * period)
    return np.stack([starts[long], ends[long], np.full(long.sum(), period)], axis=1)


def _reach(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on, in the direction ``step``, are equal."""
    done, size = 0, 64
    while True:
        one, two = (words[p + done:p + done + size] if step > 0 else
                    words[max(0, p - done - size + 1):p - done + 1][::-1] for p in (a, b))
        n = min(len(one), len(two))
        other = np.flatnonzero(one[:n] != two[:n])
        if len(other):
            return done + int(other[0])
        if n < size:
            return done + n
        done, size = done + size, 2 * size


def _seeded(words: np.ndarray, low: int, high: int) -> np.ndarray:
    """Runs with periods above ``low`` and up to ``high``, from equal minimizers."""
    width = low // 2 + 1
    if len(words) < high + width:
        return _NONE
    groups = _group_hashes(words, high)
    least = np.pad(_windows(np.minimum, groups, width), width - 1)
    places = np.flatnonzero(_windows(np.maximum, least, width) == groups)
    places = places[np.argsort(groups[places], kind="stable")]
    gaps = np.diff(places)
    pairs = (groups[places[1:]] == groups[places[:-1]]) & (gaps > low) & (gaps <= high)
    seeds, periods = places[:-1][pairs], gaps[pairs]
    order = np.lexsort((seeds, periods))
    found, last, covered = [], 0, 0
    for place, period in zip(seeds[order].tolist(), periods[order].tolist()):
        if period == last and place < covered:
            continue  # inside the stretch just extended
        start = place - _reach(words, place - 1, place + period - 1, -1)
        last, covered = period, place + _reach(words, place, place + period, 1)
        if covered + period - start >= max(SHORTEST, REPEATS * period):
            found.append((start, covered + period, period))
    return np.array(found, np.int64).reshape(-1, 3)


def find_in_texts(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(runs, owners)``: start, length and period of every run, by text, start and period,
    and the text it lies in.  The words of text ``i`` are ``words[at[i]:at[i + 1]]``."""
    sizes = np.diff(at)
    found = [np.zeros((0, 4), np.int64)]
    low, high = 0, 1
    while True:
        texts = np.flatnonzero(sizes >= max(SHORTEST, REPEATS * (low + 1)))
        if not len(texts):
            break
        # The long enough texts in a row, each between two values that occur once.
        begins = np.concatenate([[0], np.cumsum(sizes[texts] + 1)]) + 1
        row = np.empty(begins[-1], np.int64)
        row[begins - 1] = -1 - np.arange(len(begins))
        inside = np.ones(len(row), bool)
        inside[begins - 1] = False
        row[inside] = words[np.repeat(at[texts] - np.concatenate(
            [[0], np.cumsum(sizes[texts])[:-1]]), sizes[texts]) + np.arange(sizes[texts].sum())]
        runs = _direct(row, high) if high <= DIRECT else _seeded(row, low, high)
        text = np.searchsorted(begins, runs[:, 0], side="right") - 1
        found.append(np.column_stack([texts[text], runs[:, 0] - begins[text],
                                      runs[:, 1] - runs[:, 0], runs[:, 2]]))
        low, high = high, high + 1 if high < DIRECT else high + high // 2
    runs = np.concatenate(found)
    # A stretch is found again with the multiples of its period; the smallest counts.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    return runs[:, 1:], runs[:, 0]


def _collapse(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Words of each text, its runs and their owners, and the text without repeats."""
    words = split_words(texts, WORD_BYTE)
    runs, owners = find_in_texts(words.codes, words.at)
    depth = np.zeros(len(words.codes) + 1, np.int64)
    begins = words.at[owners] + runs[:, 0]
    np.add.at(depth, begins + runs[:, 2], 1)
    np.add.at(depth, begins + runs[:, 1], -1)
    kept = np.cumsum(depth[:-1]) == 0
    # Every word with the separator behind it, which becomes a space.
    sizes = words.ends - words.starts + 1
    inside = WORD_BYTE[words.data]
    taken = inside.copy()
    taken[words.ends] = True
    data = np.where(inside, words.data, np.uint8(0x20))[taken][np.repeat(kept, sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes * kept)])[words.at]
    some = np.diff(ends) > 0
    data = np.delete(data, ends[1:][some] - 1)  # no space behind the last word
    offsets = ends - np.concatenate([[0], np.cumsum(some)])
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    return np.diff(words.at), runs, owners, collapsed


def find_periodic_runs(docs: DataFrame, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` of every row of ``docs``.

    ``runs`` holds start, length (both in words) and period of every run, by start and
    period.  ``collapsed`` is the text with the first period of each run only, its words
    joined by single spaces.  NULL and empty texts have no words, no runs and an empty
    ``collapsed``; repeated rows get equal results.
    """
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_words, runs, owners, collapsed = _collapse(batch.column("text"))
            offsets = np.searchsorted(owners, np.arange(batch.num_rows + 1))
            items = pa.StructArray.from_arrays(
                [pa.array(np.ascontiguousarray(x)) for x in runs.T], fields=list(run_type.value_type))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n_words),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items, type=run_type),
                collapsed.cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return source.mapInArrow(search, (
        f"doc_id {id_type}, n_words bigint, "
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"))
