"""A quality score learned from preferences between documents.

Every pair of a good and a bad document is a preference.  As in the Bradley-Terry model,
the chance that one document beats another is the logistic function of their score
difference, and the scores are linear in features of the texts; the weights minimise the
logistic loss over all the pairs.  The threshold is a quantile of the scores: the share of
bad documents among the labelled ones.

Every labelled document takes part.  The pairs are never written out: what a document adds to
the loss depends only on its score and on how the scores of the other class are spread, so
each step of the fit needs one table of counts of fixed size, summed over all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.words import hash_words, shingles, small_batches, text_bytes
from skein.session import new_work_path

# The score that the threshold quantile is mapped to.
CUT = 0.7
BINS = 8
STEPS = 10
# Scores are counted in this many cells: while the weights are learned, and for the threshold.
CELLS = 512
FINE_CELLS = 1 << 16
# Values of features are counted by their leading bits, which keep them to 0.2 %.
VALUE_SHIFT = 14
VALUE_CELLS = 0x7F800000 >> VALUE_SHIFT

# Characters whose share of a text is a feature of its own.
MARKS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".", b",", b"!?",
         b"#*$%&", b"|<>{}[]\\^~", b"'\"-_()/:;=+@"]
N_FEATURES = len(MARKS) + 8


def _sums(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the flags of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at]).astype(float)


def _distinct(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of distinct values of each text."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    new = np.ones(len(v), bool)
    new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o[new], minlength=len(at) - 1).astype(float)


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers per text; all zero for NULL and empty texts."""
    data, at = text_bytes(texts)
    words, word_at = hash_words(texts)
    runs, run_at = shingles(words, word_at, 3)
    size = np.maximum(np.diff(at), 1).astype(float)
    n_words = np.diff(word_at).astype(float)
    out = []
    for mark in MARKS:
        table = np.zeros(256, bool)
        table[list(mark)] = True
        out.append(_sums(table[data], at) / size)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[word_at[:-1][word_at[:-1] < len(words)]] = False
    spread = np.sqrt(np.maximum(n_words, 1))
    out += [np.log1p(np.diff(at)), np.log1p(n_words), size / np.maximum(n_words, 1),
            _sums(same, word_at) / np.maximum(n_words, 1),
            _distinct(words, word_at) / np.maximum(n_words, 1),
            _distinct(words, word_at) / spread,
            _distinct(runs, run_at) / np.maximum(np.diff(run_at), 1),
            _sums(data >= 128, at) / size]
    result = np.stack(out, axis=1)
    result[np.diff(at) == 0] = 0
    return result


@dataclass
class Ranking:
    """Bin edges per feature, a weight per bin, and the map from raw to final scores."""

    edges: np.ndarray
    weights: np.ndarray
    threshold: float
    scale: float

    def encode(self, rows: np.ndarray) -> np.ndarray:
        """Each feature as the weights' index of the quantile bin it falls in."""
        bins = np.stack([np.searchsorted(e, rows[:, i], side="right")
                         for i, e in enumerate(self.edges)], axis=1)
        return bins + np.arange(len(self.edges)) * BINS

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.weights[self.encode(rows)].sum(axis=1)

    def grid(self, cells: int) -> np.ndarray:
        """Evenly spaced values from the least to the greatest possible raw score."""
        each = self.weights.reshape(-1, BINS)
        return np.linspace(each.min(axis=1).sum(), each.max(axis=1).sum(), cells)

    def cell(self, rows: np.ndarray, cells: int) -> np.ndarray:
        """The place of each raw score in the grid."""
        low, *_, high = self.grid(cells)
        return np.rint((self.raw(rows) - low) * ((cells - 1) / ((high - low) or 1.0))).astype(int)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the threshold quantile gets ``CUT``."""
        z = (self.raw(rows) - self.threshold) / self.scale + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


# Sums a table of counts, made from feature rows and their labels, over all labelled rows.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def _value_counts(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """How often each feature has a value of each cell."""
    cells = rows.astype(np.float32).view(np.int32) >> VALUE_SHIFT
    size = rows.shape[1] * VALUE_CELLS
    return np.bincount((cells + np.arange(rows.shape[1]) * VALUE_CELLS).ravel(), minlength=size)


def _edges(counts: np.ndarray) -> np.ndarray:
    """The inner edges of ``BINS`` quantile bins of each feature."""
    below = np.cumsum(counts.reshape(-1, VALUE_CELLS), axis=1)
    wanted = below[:, -1:] * np.arange(1, BINS) / BINS
    cells = np.stack([np.searchsorted(b, w) for b, w in zip(below, wanted)])
    return (cells.astype(np.int32) << VALUE_SHIFT).view(np.float32).astype(float)


def learn(total: Total, width: int = N_FEATURES, steps: int = STEPS,
          penalty: float = 1e-4) -> Ranking:
    """Learn a ranking from the labelled rows that ``total`` sums over.

    Without a single pair of a good and a bad document every score is ``CUT``.
    """
    size = width * BINS
    model = Ranking(_edges(total(_value_counts)), np.zeros(size), 0.0, 1.0)

    def together(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        """Per class, how many rows have each two bins in common."""
        found = np.zeros((2, size, size))
        for kind in (0, 1):
            flags = np.zeros(((good == kind).sum(), size), np.float32)
            np.put_along_axis(flags, model.encode(rows[good == kind]), 1, axis=1)
            found[kind] = flags.T @ flags
        return found.astype(np.int64).ravel()

    shared = total(together).reshape(2, size, size)
    n = shared.trace(axis1=1, axis2=2) / width
    if not n.all():
        return model
    shared = shared / n[:, None, None]
    bad, good = shared.diagonal(axis1=1, axis2=2)
    # The loss is nowhere more curved than this, so that every step below is safe.
    curve = (shared.sum(axis=0) - np.outer(good, bad) - np.outer(bad, good)) / 4
    curve += penalty * np.eye(size)

    def by_score(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        """Per class and cell of the score, how many rows have each bin."""
        place = (good * CELLS + model.cell(rows, CELLS)) * size
        return np.bincount((place[:, None] + model.encode(rows)).ravel(),
                           minlength=2 * CELLS * size)

    weights = model.weights
    for step in range(steps):  # accelerated descent
        bad, good = total(by_score).reshape(2, CELLS, size) / n[:, None, None]
        at = model.grid(CELLS)
        wrong = 1 / (1 + np.exp(np.clip(at[:, None] - at, -500, 500)))  # good row, bad column
        grad = ((good.sum(axis=1) / width @ wrong) @ bad - (wrong @ bad.sum(axis=1) / width) @ good
                + penalty * model.weights)
        last, weights = weights, model.weights - np.linalg.solve(curve, grad)
        model.weights = weights + step / (step + 3) * (weights - last)
    model.weights = weights

    spread = total(lambda rows, good: np.bincount(model.cell(rows, FINE_CELLS),
                                                  minlength=FINE_CELLS))
    at, share = model.grid(FINE_CELLS), spread / spread.sum()
    place = (n.sum() - 1) * n[0] / n.sum()  # between two of the ordered scores
    near = at[np.searchsorted(np.cumsum(spread), np.floor([place, place + 1]), side="right")]
    model.threshold = float(near[0] + place % 1 * (near[1] - near[0]))
    model.scale = float(np.sqrt(share @ (at - share @ at) ** 2)) or 1.0
    return model


def fit(rows: np.ndarray, good: np.ndarray) -> Ranking:
    """Learn a ranking from labelled feature rows in memory."""
    return learn(lambda count: count(rows, good.astype(int)), rows.shape[1])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(-1, N_FEATURES)


def _total(labelled: DataFrame) -> Total:
    """Sums over the rows of ``(label, features)``, task by task and then by place."""
    def total(count: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = 0
            for batch in batches:
                table = table + count(_rows(batch), batch.column("label").to_numpy())
            places = np.flatnonzero(table)
            if len(places):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places), pa.array(table[places])], ["place", "n"])

        found = (labelled.mapInArrow(add, "place bigint, n bigint")
                 .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
        table = count(np.zeros((0, N_FEATURES)), np.zeros(0, int))
        table[found.column("place").to_numpy()] = found.column("n").to_numpy()
        return table
    return total


def _held(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality") -> DataFrame:
    """``(doc_id, held_out, score)`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and the label (1: good, 0: bad).  A quarter of all ids is
    held out: their labels are never read.  All the others are learned from.  Rows without a
    label value are ignored; NULL and empty texts are scored like any other; repeated rows
    get equal scores.
    """
    spark = docs.sparkSession
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = pa.array(features(batch.column("text")).ravel())
            at = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * N_FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(at, values)],
                ["doc_id", "features"])

    path = new_work_path(spark, "text-features")  # read for the fit and for the scores
    source.mapInArrow(measure, f"doc_id {id_type}, features array<double>").write.parquet(path)
    measured = spark.read.parquet(path)
    known = (labels.select(labels[doc_id].alias("doc_id"), labels[label].cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & ~_held(F.col("doc_id"))))
    path = new_work_path(spark, "labelled-features")  # read in every step of the fit
    measured.join(known, "doc_id").select("label", "features").write.parquet(path)
    model = learn(_total(spark.read.parquet(path)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(_rows(batch)))],
                ["doc_id", "score"])

    scored = measured.mapInArrow(score, f"doc_id {id_type}, score double")
    return scored.select("doc_id", _held(F.col("doc_id")).alias("held_out"), "score")
