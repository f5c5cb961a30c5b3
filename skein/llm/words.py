"""Words of many texts at once, as arrays of 64-bit hashes.

``hash_words`` turns an Arrow column of texts into one flat array of word hashes plus
the offsets of each text, using a few NumPy passes instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII letters and digits, and every byte of a character beyond ASCII.
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_MUL = np.uint64(0x9E3779B97F4A7C15)
_ADD = np.uint64(0xD1B54A32D192ED03)
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (in place)."""
    x ^= x >> np.uint64(32)
    x *= _MUL
    x ^= x >> np.uint64(29)
    x *= _ADD
    x ^= x >> np.uint64(32)
    return x


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of at most about ``max_bytes`` of text (one row at least), so that the
    arrays made from a slice stay small however long the texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the offsets of each text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)``: the lower-cased words of text ``i`` are
    ``hashes[offsets[i]:offsets[i + 1]]``.  NULL and empty texts have none."""
    data, at = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    inside = WORD_BYTE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, strides=(1,))
    length = ends - starts
    hashes = mix(length.astype(np.uint64) + _ADD)
    todo = np.arange(len(starts))
    done = 0
    while len(todo):  # eight bytes of every unfinished word at a time
        rest = np.minimum(length[todo] - done, 8)
        hashes[todo] = mix(hashes[todo] ^ (eight[starts[todo] + done] & _TAIL[rest]))
        done += 8
        todo = todo[length[todo] > done]
    return hashes, np.searchsorted(starts, at).astype(np.int64)


def shingles(hashes: np.ndarray, offsets: np.ndarray,
             size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and each text's offsets.

    A text of fewer words has no run.
    """
    n = len(hashes) - size + 1
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    out = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    if n <= 0 or not out[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    runs = hashes[:n].copy()
    for j in range(1, size):
        runs *= _MUL
        runs += hashes[j:n + j]
    keep = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], counts)
    return mix(runs[keep]), out


@dataclass
class Words:
    """The words of many texts: ``codes`` index the distinct words in ``known``, the words
    of text ``i`` are those from ``at[i]`` up to ``at[i + 1]``, and ``starts`` and ``ends``
    are their places in ``data``, where a line end follows every text."""

    data: np.ndarray
    text_at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray
    codes: np.ndarray
    known: pa.Array


def split_words(texts: pa.Array, word_byte: np.ndarray) -> Words:
    """Words are the longest runs of the bytes marked in ``word_byte`` (no line end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    line_end = pa.scalar("\n", pa.large_string())
    data, text_at = text_bytes(
        pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), line_end))
    inside = np.concatenate([[False], word_byte[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:]])]).dictionary_encode()
    return Words(data, text_at, starts, ends, np.searchsorted(starts, text_at).astype(np.int64),
                 values.indices.to_numpy(), values.dictionary)
