"""Token counts under a unigram tokenizer, without segmenting any word twice.

The distinct words of a batch are inserted into a trie in sorted order.  The best score
of a prefix is computed once, when its last character is added, and shared by all words
that begin with it; the number of tokens is read off where a word ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skein.llm.words import small_batches

SPACE = "▁"


def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of the pieces of a sentencepiece model.

    Pieces of a merge-based model carry only their rank; they get the probability that
    Zipf's law gives that rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    norm = math.log(sum(1 / (r + 1) for r in range(len(pieces))))
    ranked = sorted(pieces, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(r + 1) - norm for r, i in enumerate(ranked)}


class UnigramCounter:
    """Number of tokens of words in their most probable segmentation.

    A character that no piece covers costs one token per UTF-8 byte.  Of equally
    probable segmentations the one with fewer tokens counts.
    """

    def __init__(self, scores: dict[str, float]):
        self.next: dict[tuple[int, str], int] = {}  # trie of the pieces
        self.score: list[float | None] = [None]
        for piece, score in scores.items():
            node = 0
            for c in piece:
                child = self.next.get((node, c))
                if child is None:
                    child = self.next[node, c] = len(self.score)
                    self.score.append(None)
                node = child
            self.score[node] = score
        self.unknown = min(scores.values(), default=0.0) - 10.0

    def _extend(self, prefix: tuple, c: str) -> tuple:
        """``(score, -tokens, open pieces)`` of a prefix and one more character."""
        score, tokens, opened = prefix
        size = len(c.encode("utf-8", "surrogatepass"))
        best = (score + self.unknown * size, tokens - size)
        grown = []
        for node, at, n in (*opened, (0, score, tokens)):
            node = self.next.get((node, c))
            if node is not None:
                grown.append((node, at, n))
                if (s := self.score[node]) is not None and (at + s, n - 1) > best:
                    best = (at + s, n - 1)
        return (*best, grown)

    def count(self, words: Iterable[str]) -> dict[str, int]:
        """Tokens of each distinct word, with the word-start mark in front."""
        root = self._extend((0.0, 0, ()), SPACE)
        path, last, counts = [root], "", {}
        for word in sorted(words):
            shared, most = 0, min(len(word), len(last))
            while shared < most and word[shared] == last[shared]:
                shared += 1
            del path[shared + 1:]
            for c in word[shared:]:
                path.append(self._extend(path[-1], c))
            counts[word] = -path[-1][1]
            last = word
        return counts


def count_tokens(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text",
                 max_words: int = 1_000_000) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every row.

    Words are separated by white space.  ``model`` is the path of a sentencepiece model
    on every worker.  A task remembers the counts of the words it has seen and forgets
    them at ``max_words``.  NULL and empty texts have no tokens; repeated rows are
    counted each and a NULL ``doc_id`` stays NULL.
    """
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    scores = source.sparkSession.sparkContext.broadcast(piece_scores(model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = UnigramCounter(scores.value), {}
        for batch in small_batches(batches):
            words = [t.split() if t else [] for t in batch.column("text").to_pylist()]
            if len(known) > max_words:
                known = {}
            known |= counter.count(set().union(*words) - known.keys())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array([len(w) for w in words], np.int64)),
                 pa.array([sum(map(known.__getitem__, w)) for w in words], pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return source.mapInArrow(count, f"doc_id {id_type}, n_words bigint, n_tokens bigint")
