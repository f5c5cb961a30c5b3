"""Toxic passages and a toxicity score, from a linear-chain conditional random field.

Each word gets one of two tags, toxic or not.  The field weighs the word itself, its first
and last letters (so that it knows forms it has never seen) and the tag of the word before.
The forward-backward algorithm gives the chance of every word to be toxic; neighbouring
words above one half make an offending span, and the expected number of toxic words, the
different ones among them and the length of the document give its score.

The field learns from tagged words.  Where only whole documents are labelled,
``tag_words`` finds the words to tag: those with a feature that stands in far more different
contexts in toxic documents than in others.  Copies of a document repeat its contexts and
add nothing.

Learning uses a bounded sample of labelled documents, chosen by a hash of their ids;
scoring covers every document and every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.words import WORD_BYTE, mix, small_batches, split_words

# Labelled documents that are read for learning at most, and the longest text in characters.
MAX_LABELLED = 6_000
MAX_LEARNED_CHARS = 16_000
# Score from which a document counts as toxic.
CUT = 0.3

SLOTS = 1 << 18
PREFIXES, SUFFIXES = (4, 5, 6, 7, 8), (4, 6)  # bytes
# Words that are worked on together, and how many words on either side of them the chain
# goes on; what lies further away has no measurable influence on a tag.
CHAIN, AROUND = 128, 16


def word_features(known: pa.Array) -> np.ndarray:
    """The weight slots of each distinct word; slot 0 stands for a part it does not have."""
    words = pc.utf8_lower(known.cast(pa.large_string())).cast(pa.large_binary())
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    padded = np.concatenate([np.zeros(8, np.uint8), data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 9,), np.dtype("<u8"), padded, strides=(1,))
    size, first, last = np.diff(at), eight[at[:-1] + 8], eight[at[1:]]
    whole, done = mix(size.astype(np.uint64) + np.uint64(1)), 0
    while len(words) and done < size.max():
        rest = np.clip(size - done, 0, 8)
        left = rest > 0
        part = eight[at[:-1][left] + done + 8] & _low_bytes(rest[left])
        whole[left] = mix(whole[left] ^ part)
        done += 8
    out = [1 + whole % np.uint64(SLOTS - 1)]
    for kind, lengths in enumerate((PREFIXES, SUFFIXES)):
        for n in lengths:
            part = first & _low_bytes(np.array([n]))[0] if kind == 0 else last >> np.uint64(64 - 8 * n)
            slot = 1 + mix(part + np.uint64(1 + 16 * kind + n)) % np.uint64(SLOTS - 1)
            out.append(np.where(size >= n, slot, 0))
    return np.stack(out, axis=1).astype(np.int64)


def _low_bytes(n: np.ndarray) -> np.ndarray:
    return np.uint64(2**64 - 1) >> (64 - 8 * n).astype(np.uint64)


@dataclass
class Chains:
    """Words of many texts, cut into rows of ``CHAIN`` words and those around them."""

    words: np.ndarray  # index of the word, -1 beyond the text
    own: np.ndarray    # whether the word belongs to this row


def cut_chains(at: np.ndarray) -> Chains:
    sizes = np.diff(at)
    per_text = -(-sizes // CHAIN)
    text = np.repeat(np.arange(len(sizes)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    place = at[text][:, None] + (number * CHAIN)[:, None] + np.arange(-AROUND, CHAIN + AROUND)
    inside = (place >= at[text][:, None]) & (place < at[text + 1][:, None])
    own = np.zeros(CHAIN + 2 * AROUND, bool)
    own[AROUND:-AROUND] = True
    return Chains(np.where(inside, place, -1), inside & own)


@dataclass
class Field:
    """Weights of the toxic tag per slot and of each pair of neighbouring tags, and of the
    measures of a document in its score."""

    weights: np.ndarray
    pairs: np.ndarray
    document: np.ndarray

    def marginals(self, emission: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """By forward-backward, per place of each row: the chance of the toxic tag, and of
        each pair of tags of a word and the one before."""
        rows, width = chains.words.shape
        there = (chains.words >= 0).T
        step = np.exp(self.pairs)
        toxic = np.ones((width, rows))
        toxic[there] = np.exp(np.clip(emission[chains.words.T[there]], -30, 30))
        ahead, behind = np.empty((width, 2, rows)), np.ones((width, 2, rows))
        state = np.ones((2, rows))
        for t in range(width):
            # The first word of a text has none before it.
            new = np.where(there[t] & there[t - 1], step.T @ state, 1.0) if t else state.copy()
            new[1] *= toxic[t]
            state = new / new.sum(axis=0)
            ahead[t] = state
        for t in range(width - 2, -1, -1):
            later = behind[t + 1].copy()
            later[1] *= toxic[t + 1]
            later = np.where(there[t + 1], step @ later, 1.0)
            behind[t] = later / later.sum(axis=0)
        both = ahead * behind
        chance = both[:, 1] / both.sum(axis=1)
        pair = np.zeros((width, 2, 2, rows))
        after = behind[1:].copy()
        after[:, 1] *= toxic[1:]
        pair[1:] = ahead[:-1, :, None] * step[:, :, None] * after[:, None]
        pair[1:] /= pair[1:].sum(axis=(1, 2), keepdims=True)
        pair[1:] *= (there[1:] & there[:-1])[:, None, None]
        return chance.T, pair

    def chances(self, features: np.ndarray, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The chance of every word to be toxic."""
        out = np.zeros(len(codes))
        if len(codes):
            chains = cut_chains(at)
            emission = self.weights[features].sum(axis=1)[codes] + self.weights[0]
            for row in range(0, len(chains.words), 1000):  # bounds the memory
                part = Chains(chains.words[row:row + 1000], chains.own[row:row + 1000])
                out[part.words[part.own]] = self.marginals(emission, part)[0][part.own]
        return out


def measures(chance: np.ndarray, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text: expected toxic words, those that differ, and all words, as logarithms."""
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((-chance, codes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(codes[order]) != 0) | (np.diff(owner[order]) != 0)
    different = order[new]
    n = len(at) - 1
    return np.log1p(np.stack([np.bincount(owner, chance, n),
                              np.bincount(owner[different], chance[different], n),
                              np.diff(at)], axis=1))


def tag_words(features: np.ndarray, codes: np.ndarray, at: np.ndarray,
              toxic: np.ndarray) -> np.ndarray:
    """Which words of the toxic texts are toxic, told from the labels of whole texts.

    For each feature it counts different contexts (the words on both sides) in toxic and in
    other texts.  A word is tagged if for one of its features the ratio of the two rates is
    above two even after three standard errors are taken off.
    """
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    around = np.concatenate([[-1], codes, [-1]]).astype(np.uint64)
    context = mix(mix(around[:-2].copy()) * np.uint64(3) + around[2:])
    bad = toxic[owner]
    counts = np.zeros((2, SLOTS))
    for column in features.T:
        for side in (0, 1):
            slot = column[codes[bad == side]]
            seen = mix(context[bad == side] + slot.astype(np.uint64))
            different = np.unique(seen, return_index=True)[1]
            counts[side] += np.bincount(slot[different], minlength=SLOTS)
    counts += 0.5
    rates = np.log(counts[1] / max(1, bad.sum())) - np.log(counts[0] / max(1, (~bad).sum()))
    telling = rates - 3 * np.sqrt((1 / counts).sum(axis=0)) > np.log(2)
    telling[0] = False
    return telling[features].any(axis=1)[codes] & bad


def _adam(start: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    x, first, second = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(x, step)
        first = 0.9 * first + 0.1 * g
        second = 0.999 * second + 0.001 * g**2
        x -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return x


def fit(features: np.ndarray, codes: np.ndarray, at: np.ndarray, tags: np.ndarray,
        toxic: np.ndarray, steps: int = 120, rows: int = 600, penalty: float = 1e-6) -> Field:
    """Learn the field from tagged words and the score from labelled texts.

    Without a text of either kind every score is the share of toxic texts.
    """
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    field = Field(np.zeros(SLOTS), np.zeros((2, 2)), np.array([np.log(share / (1 - share)), 0, 0, 0]))
    field.weights[0] = -4.0
    if toxic.all() or not toxic.any() or not len(codes):
        return field
    chains = cut_chains(at)
    rng = np.random.default_rng(5)
    # Half of each step's rows have a tagged word, and weigh what they are worth.
    marked = (tags[chains.words] & chains.own).any(axis=1)
    groups = [g for g in (np.flatnonzero(marked), np.flatnonzero(~marked)) if len(g)]
    emission = np.zeros(len(codes))

    def gradient(x: np.ndarray, step: int) -> np.ndarray:
        field.weights, field.pairs = x[:SLOTS], x[SLOTS:].reshape(2, 2)
        out, total = penalty * x, 0.0
        for group in groups:
            picked = rng.choice(group, min(rows // 2, len(group)), replace=False)
            part = Chains(chains.words[picked], chains.own[picked])
            weight = len(group) / len(picked)
            used = part.words[part.words >= 0]
            emission[used] = field.weights[features[codes[used]]].sum(axis=1) + field.weights[0]
            chance, pair = field.marginals(emission, part)
            word = part.words[part.own]
            error = weight * (chance[part.own] - tags[word])
            out[:SLOTS] += np.bincount(features[codes[word]].ravel(),
                                       np.repeat(error, features.shape[1]), SLOTS)
            out[0] += error.sum()
            tag = np.where(part.words >= 0, tags[part.words], 0).T.astype(int)
            there = (part.own[:, 1:] & part.own[:, :-1]).T
            pair = pair[1:] * there[:, None, None]
            seen = np.bincount((2 * tag[:-1] + tag[1:])[there], minlength=4)
            out[SLOTS:] += weight * (pair.sum(axis=(0, 3)).ravel() - seen)
            total += weight * len(word)
        return out / total

    learned = _adam(np.concatenate([field.weights, np.zeros(4)]), gradient, steps, 0.1)
    field.weights, field.pairs = learned[:SLOTS], learned[SLOTS:].reshape(2, 2)
    found = measures(field.chances(features, codes, at), codes, at)
    x = np.column_stack([np.ones(len(found)), found])
    for _ in range(30):  # Newton's method on the logistic loss
        p = 1 / (1 + np.exp(-np.clip(x @ field.document, -30, 30)))
        slope = x.T @ (p - toxic) + 0.1 * field.document * [0, 1, 1, 1]
        field.document -= np.linalg.solve(
            (x.T * (p * (1 - p))) @ x + 0.1 * np.diag([0, 1, 1, 1]) + 1e-6 * np.eye(4), slope)
    return field


def _held(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic",
          max_labelled: int = MAX_LABELLED) -> Field:
    """A field from labelled documents (``doc_id``, ``text``), those held out left aside."""
    wanted = (labels.select(labels["doc_id"], labels[label].alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
                     & ~_held(F.col("doc_id")))
              .orderBy(F.xxhash64("doc_id"), "label").limit(max_labelled))
    # At most max_labelled rows of bounded length.
    sample = (docs.where(F.length("text") <= MAX_LEARNED_CHARS)
              .join(F.broadcast(wanted), "doc_id").select("label", "text")
              .orderBy("text", "label").toArrow())
    words = split_words(sample.column("text").combine_chunks(), WORD_BYTE)
    features = word_features(words.known)
    toxic = sample.column("label").to_numpy() == 1
    tags = tag_words(features, words.codes, words.at, toxic)
    return fit(features, words.codes, words.at, tags, toxic)


def judge(field: Field, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
    """Score and offending spans of each text."""
    words = split_words(texts, WORD_BYTE)
    chance = field.chances(word_features(words.known), words.codes, words.at)
    found = measures(chance, words.codes, words.at)
    score = 1 / (1 + np.exp(-np.clip(field.document[0] + found @ field.document[1:], -30, 30)))
    bad = chance >= 0.5
    joined = bad[1:] & bad[:-1]
    joined[words.at[1:-1][(words.at[1:-1] > 0) & (words.at[1:-1] < len(bad))] - 1] = False
    first, last = bad.copy(), bad.copy()
    first[1:] &= ~joined
    last[:-1] &= ~joined
    # Places in characters: bytes that continue one do not count.
    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    starts, ends = words.starts[first], words.ends[last]
    text = np.searchsorted(words.text_at, starts, side="right") - 1
    begin = chars[words.text_at[text]]
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for t, a, b in zip(text.tolist(), (chars[starts] - begin).tolist(), (chars[ends] - begin).tolist()):
        spans[t].append({"start": a, "end": b})
    return score, spans


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                   text: str = "text", label: str = "toxic",
                   max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``(doc_id, held_out, score, spans)`` of every row of ``docs``.

    ``labels`` has ``doc_id`` and the label (1: toxic, 0: not).  A quarter of all ids is held
    out: their labels are never read.  ``spans`` are the offending places, in characters.
    NULL and empty texts have no spans and the score of a text without words; repeated rows
    get equal results; label rows without an id or a value are ignored.
    """
    source = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    field = learn(source, labels.select(labels[doc_id].alias("doc_id"), labels[label].alias("label")),
                  "label", max_labelled)
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores, spans = judge(field, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(spans, span_type)],
                ["doc_id", "score", "spans"])

    scored = source.mapInArrow(score, (
        f"doc_id {id_type}, score double, spans array<struct<start: bigint, end: bigint>>"))
    return scored.select("doc_id", _held(F.col("doc_id")).alias("held_out"), "score", "spans")
