"""Packing of tokenized documents into training sequences of balanced cost.

A sequence costs ``linear * n + quadratic * n * n`` summed over its pieces of ``n``
tokens, since attention looks only inside a piece.  Documents are packed in blocks of a
bounded number of tokens: the sequences of a block have fixed capacities that add up to
exactly its tokens, and documents, costliest first, go to the cheapest sequence with
room for them.  A document that fits nowhere whole is cut at the cheapest sequence with
any room.  The tokens left over after the full sequences of a block fill shorter ones
whose lengths are powers of two, so nothing is padded.

Blocks are formed within a task, so no document moves between tasks and a lost task is
repeated with the same result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skein.llm.words import small_batches

SEQUENCE_TOKENS = 4096
BLOCK_TOKENS = 1 << 20
LINEAR, QUADRATIC = 1.0, 1 / 4096
END_OF_TEXT = 2

PIECES = ("start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
# Texts with these are not put in lower case ahead of the tokenizer: special tokens count as
# written, and an accent can join a small letter but not the capital.
_AS_WRITTEN = r"<\||[\x{0300}-\x{036F}]"
_STOPS = ".,;:!?"


class WordTokenizer:
    """Token ids of whole texts, encoding every distinct word once.

    Right for byte-level BPE files that ignore case, split letters from punctuation and
    drop white space.  The memory of known words is emptied when it reaches ``max_words``.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.max_words = max_words
        self._clear()

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.at = np.zeros(1, np.int64)  # word i has ids[at[i]:at[i + 1]]

    def _word_ids(self, word: str, stops: dict[str, list[int]]) -> list[int]:
        """The ids of one word.  Small Latin letters, with or without stops behind them, go
        straight to the model, as normalising would not change them."""
        letters = word.rstrip(_STOPS)
        if not (letters.isalpha() and letters.islower() and max(letters) < "\u0250"):
            return self._encode(word)
        stop = word[len(letters):]
        if stop not in stops:
            stops[stop] = self._encode(stop)
        if not letters.isascii():
            letters = self.byte_level.pre_tokenize_str(letters)[0][0]
        return [t.id for t in self.model.tokenize(letters)] + stops[stop]

    def _learn(self, words: list[str]) -> None:
        stops: dict[str, list[int]] = {}
        coded = [self._word_ids(w, stops) for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        self.index.update(zip(words, count(len(self.index))))
        self.ids = np.concatenate([self.ids, np.fromiter(
            chain.from_iterable(coded), np.uint32, int(sizes.sum()))])
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(sizes)])

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text, an empty array for NULL."""
        if len(self.index) > self.max_words:
            self._clear()
        texts = pc.fill_null(texts, "")
        split = pc.ascii_split_whitespace(pc.if_else(
            pc.match_substring_regex(texts, _AS_WRITTEN), texts, pc.ascii_lower(texts)))
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.index]
        if new:
            self._learn(new)
        known = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))
        words = known[coded.indices.to_numpy()]
        sizes = self.at[words + 1] - self.at[words]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        flat = self.ids[np.arange(total) + np.repeat(self.at[words] - (ends - sizes), sizes)]
        counts = pc.list_value_length(split).to_numpy()
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return [flat[a:b] for a, b in zip(bounds, bounds[1:])]


def capacities(tokens: int, size: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of the sequences of a block: full ones, then powers of two."""
    rest = tokens % size
    return [size] * (tokens // size) + [1 << b for b in range(rest.bit_length() - 1, -1, -1)
                                        if rest >> b & 1]


def assign(lengths: list[int], size: int = SEQUENCE_TOKENS, linear: float = LINEAR,
           quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: ``(document, start, length, sequence,
    offset)`` per piece.  Every token gets one place and every sequence is filled."""
    room = np.array(capacities(sum(lengths), size), np.int64)
    whole = room.copy()
    cost = np.zeros(len(room))
    pieces = []
    for doc in sorted(range(len(lengths)), key=lambda d: (-lengths[d], d)):
        start = 0
        while start < lengths[doc]:
            left = lengths[doc] - start
            fits = room >= min(left, size)
            at = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            n = int(min(left, room[at]))
            pieces.append((doc, start, n, at, int(whole[at] - room[at])))
            room[at] -= n
            cost[at] += linear * n + quadratic * n * n
            start += n
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id",
                   text: str = "text", size: int = SEQUENCE_TOKENS,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path, on every worker, of a ``tokenizers`` file as ``WordTokenizer``
    takes it.  A document's ids end with an end-of-text id; NULL and empty texts have only
    that.  Returns ``doc_id`` and, per piece, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``; repeated rows are packed each, and a
    NULL ``doc_id`` stays NULL.
    """
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 32
        keys: list = []
        ids: list[np.ndarray] = []
        held = 0

        def placed() -> pa.RecordBatch:
            nonlocal sequence
            rows = assign([len(x) for x in ids], size)
            doc, start, length, at, offset = (np.array(c, np.int64)
                                              for c in zip(*rows))
            crc = [zlib.crc32(ids[d][s:s + n]) for d, s, n, _, _ in rows]
            total = np.array([len(x) for x in ids], np.int64)
            out = pa.RecordBatch.from_arrays(
                [pa.concat_arrays(keys).take(pa.array(doc)), pa.array(start),
                 pa.array(length), pa.array(crc, pa.int64()), pa.array(total[doc]),
                 pa.array(at + sequence), pa.array(offset)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                 "offset"])
            sequence += int(at.max()) + 1
            return out

        for batch in small_batches(batches):
            keys.append(batch.column("doc_id"))
            for x in words.encode_all(batch.column("text")):
                ids.append(np.append(x, np.uint32(END_OF_TEXT)).astype("<u4"))
                held += len(ids[-1])
            if held >= block_tokens:
                yield placed()
                keys, ids, held = [], [], 0
        if ids:
            yield placed()

    return source.mapInArrow(pack, f"doc_id {id_type}, {PIECES}")
