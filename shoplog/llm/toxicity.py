"""Scoring texts for toxicity with subword embeddings and a linear softmax.

A word is the bag of its character n-grams (three to five bytes, with the space
around it), and each n-gram has an embedding.  The embeddings of a few words in a
row are averaged and go through a linear softmax; embeddings and softmax are
trained together.  A misspelt or inflected word that was never seen shares most
of its n-grams, and so most of its vector, with the words it comes from.

A text is scored by its worst passage, so that a few toxic words count the same
in a long text as in a short one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.llm.rows import sampled
from shoplog.llm.words import sliced, text_bytes

# The classifier is fitted on at most this many labelled texts of each class.
TRAINING_TEXTS = 1500
BUCKETS = 1 << 17
DIMENSIONS = 8
PASSAGE = 8
# Steps of training on whole texts, to find what is toxic at all, and then on the
# worst passages.
WHOLE_STEPS, PASSAGE_STEPS = 100, 500
BATCH = 128
RATE = 0.5

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[65:91] += 32
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], dtype=np.uint32)


def subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams that start at each byte (three rows of bucket numbers, or
    ``BUCKETS`` where there is none), the space before each word, and the bounds
    of each text's words.  Bytes count with one space put before every text."""
    n = len(data) + len(bounds) - 1
    x = np.full(n + 4, 32, np.uint32)
    letters = np.ones(n, dtype=bool)
    letters[bounds[:-1] + np.arange(len(bounds) - 1)] = False
    x[:n][letters] = _LETTERS[data]
    space = x == 32
    inner = space[1 : n + 1].copy()
    code = x[:n] * _FACTORS[0] + x[1 : n + 1] * _FACTORS[1]
    grams = np.empty((3, n), dtype=np.int32)
    for row, at in enumerate((2, 3, 4)):
        code = code + x[at : n + at] * _FACTORS[at]
        mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        grams[row] = (mixed >> np.uint32(15)) & np.uint32(BUCKETS - 1)
        grams[row][inner] = BUCKETS
        inner |= space[at : n + at]
    begins = np.flatnonzero(space[:n] & ~space[1 : n + 1])
    return grams, begins, np.searchsorted(begins, bounds + np.arange(len(bounds)))


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # one row a bucket, and zeros for "no n-gram"
    softmax: np.ndarray  # dimensions by two classes
    bias: np.ndarray

    def weights(self) -> np.ndarray:
        """How far each n-gram speaks for the second class rather than the first."""
        return self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])

    def worst_passages(
        self, data: np.ndarray, bounds: np.ndarray, words: int, weights: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text the log odds of its worst passage of ``words`` words (0
        words: the whole text), where the passage begins and ends among the n-grams,
        and the n-grams of all texts."""
        weights = self.weights() if weights is None else weights
        grams, begins, word_bounds = subwords(data, bounds)
        total = np.concatenate([[0.0], np.cumsum(weights[grams].sum(axis=0), dtype=np.float64)])
        count = np.concatenate([[0], np.cumsum((grams < BUCKETS).sum(axis=0))])
        begins = np.append(begins, grams.shape[1])
        first = np.arange(len(begins) - 1)
        last_of_text = np.repeat(word_bounds[1:], np.diff(word_bounds))
        if words:
            until = np.minimum(first + words, last_of_text)
            # a shorter passage at the end of a text is part of one before it
            first = np.maximum(until - words, np.repeat(word_bounds[:-1], np.diff(word_bounds)))
        else:
            first, until = np.repeat(word_bounds[:-1], np.diff(word_bounds)), last_of_text
        start, end = begins[first], begins[until]
        odds = (total[end] - total[start]) / np.maximum(count[end] - count[start], 1)
        texts = len(bounds) - 1
        best, low, high = np.zeros(texts), np.zeros(texts, np.int64), np.zeros(texts, np.int64)
        full = np.flatnonzero(np.diff(word_bounds))
        if len(full):
            order = np.lexsort((odds, np.repeat(np.arange(texts), np.diff(word_bounds))))
            top = order[word_bounds[full + 1] - 1]
            best[full], low[full], high[full] = odds[top], start[top], end[top]
        return best + self.bias[1] - self.bias[0], low, high, grams


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def training_sample(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``texts`` documents of each class, chosen by
    the hash of their ids in ``labels`` (``doc_id``, ``toxic``)."""
    found = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = [
        sampled(labels.where(F.col("toxic") == c).select("doc_id", "toxic").distinct(), "doc_id", found.get(c, 0), texts) for c in (0, 1)
    ]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))  # twice ``texts`` rows at most
    return docs.select("doc_id", "text").join(ids, "doc_id").select("text", "toxic")


def fit(labelled: DataFrame, seed: int = 1) -> ToxicityModel:
    """Learns from ``text`` and ``toxic`` (0 or 1) of a sample that the driver can
    hold.  Without texts of both classes every text scores the same."""
    rng = np.random.default_rng(seed)
    rows = labelled.where(F.col("text").isNotNull()).orderBy("text").collect()
    classes = [[r["text"] for r in rows if r["toxic"] == c] for c in (0, 1)]
    sample = np.array([t.encode() for c in classes for t in c], dtype=object)
    toxic = np.repeat([0.0, 1.0], [len(c) for c in classes])
    model = ToxicityModel(
        np.zeros((BUCKETS + 1, DIMENSIONS), np.float32),
        rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32),
        np.log([len(c) + 1 for c in classes]),
    )
    if not all(classes):
        return model
    model.bias[:] = 0  # classes weigh the same from here on
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    seen = np.full((BUCKETS + 1, 1), 1e-6, np.float32)
    for step in range(WHOLE_STEPS + PASSAGE_STEPS):
        rows = rng.choice(len(sample), min(BATCH, len(sample)), replace=False)
        _learn(model, seen, sample[rows], toxic[rows], weight[rows], 0 if step < WHOLE_STEPS else PASSAGE)
    return model


def _learn(model: ToxicityModel, seen: np.ndarray, texts: np.ndarray, toxic: np.ndarray, weight: np.ndarray, words: int) -> None:
    """One step of gradient descent on the texts' worst passages, with rates that
    fall for n-grams that have moved much (sums of squares in ``seen``)."""
    bounds = np.cumsum([0, *map(len, texts)])
    odds, start, end, grams = model.worst_passages(np.frombuffer(b"".join(texts), np.uint8), bounds, words)
    error = (_probability(odds) - toxic) * weight / len(texts)
    bags = [g[g < BUCKETS] for g in (grams[:, a:b].ravel() for a, b in zip(start, end))]
    sizes = np.array([max(len(b), 1) for b in bags])
    # the gradient of an n-gram's embedding is this sum times the softmax's weights
    pull = np.bincount(np.concatenate(bags), np.repeat(error / sizes, [len(b) for b in bags]), BUCKETS + 1).astype(np.float32)
    means = np.array([model.embeddings[b].sum(axis=0) for b in bags]) / sizes[:, None]
    direction = model.softmax[:, 1] - model.softmax[:, 0]
    moved = np.flatnonzero(pull)
    seen[moved, 0] += pull[moved] ** 2
    model.embeddings[moved] -= RATE * np.outer(pull[moved] / np.sqrt(seen[moved, 0]), direction)
    change = 0.1 * error @ means
    model.softmax += np.stack([change, -change], axis=1)
    model.bias += 0.1 * error.sum() * np.array([1, -1])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the ``score`` of each row's text: 0 to 1, the probability
    that its worst passage is toxic.  A text without words gets what the model
    gives for no evidence, and no documents give no rows."""
    weights = model.weights()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in sliced(batch["text"], 1 << 20):
                odds, *_ = model.worst_passages(*text_bytes(texts), PASSAGE, weights)
                yield pa.record_batch([batch["doc_id"].slice(start, len(texts)), pa.array(_probability(odds))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, score double")
