"""Language identification by nearest centroid.

A text is the vector of its letter n-grams (three bytes of UTF-8, case folded),
weighted by TF-IDF and normalised.  Each language has several centroids, found by
clustering its training texts, since one language is written in more than one
way.  The nearest centroid by cosine names the language.  A text is rejected if it
is further from it than texts of that language and size are, as measured on
labelled texts that the centroids were not fitted on."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplog.llm.rows import sampled
from shoplog.llm.words import sliced, text_bytes

UNKNOWN = "und"
# The classifier is fitted on at most this many labelled texts of each language.
TRAINING_TEXTS = 1500
CENTROIDS = 4
GRAMS = 1 << 13
# A cluster with less than this part of a language's texts is not taken as a way
# to write it: it holds texts with another language in them or a wrong label.
LEAST_CLUSTER = 0.1
# Of each language one labelled text in so many is kept out of the fit, to measure
# how near texts of the language come to it.
HELD_OUT = 5
# They are measured whole and cut to these numbers of bytes: short texts share
# fewer n-grams with a centroid.
CUTS = (16, 32, 64, 128, 256, 512, 1024, 2048)
# A text is rejected below this part of the cosine that all but LOWEST of the
# held-out texts of its size reach.
LOWEST = 0.005
REJECTED = 0.8
# No text is kept below this part of the median cosine of whole held-out texts.
FLOOR = 0.05

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[65:91] += 32
_LETTERS[:65] = 32  # spaces, digits and most signs only part words


def gram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each of ``GRAMS`` hashed n-grams occurs in each text."""
    x = _LETTERS[data]
    out = np.zeros((len(bounds) - 1, GRAMS), dtype=np.float32)
    if len(x) < 3:
        return out
    codes = (x[:-2] * np.uint32(0x9E3779B1)) ^ (x[1:-1] * np.uint32(0x85EBCA6B)) ^ (x[2:] * np.uint32(0xC2B2AE35))
    codes = ((codes ^ (codes >> np.uint32(15))) & np.uint32(GRAMS - 1)).astype(np.int64)
    for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b - a >= 3:
            out[row] = np.bincount(codes[a : b - 2], minlength=GRAMS)
    return out


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def clustered(vectors: np.ndarray, clusters: int, steps: int = 12) -> np.ndarray:
    """Centres of normalised vectors by k-means on the sphere, begun with vectors
    far from those already chosen."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(steps):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _normalised(np.array([vectors[nearest == k].sum(axis=0) for k in range(len(centres))]))
    sizes = np.bincount((vectors @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[sizes >= min(LEAST_CLUSTER * len(vectors), sizes.max())]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # inverse document frequency of each n-gram
    centroids: np.ndarray
    language_of: np.ndarray  # index into ``languages`` for each centroid
    least_cosine: np.ndarray  # for each language and ``sizes`` of a text

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _normalised(np.log1p(counts) * self.weights)

    def cosines(self, counts: np.ndarray) -> np.ndarray:
        """The best cosine of each text with each language."""
        all_of = self.vectors(counts) @ self.centroids.T
        return np.stack([all_of[:, self.language_of == k].max(axis=1) for k in range(len(self.languages))], axis=1)

    def near(self, counts: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Whether each text is as near to its best language as texts in it are."""
        return cosines.max(axis=1) >= self.least_cosine[cosines.argmax(axis=1), sizes(counts)]


def sizes(counts: np.ndarray) -> np.ndarray:
    """The binary logarithm of how many different n-grams each text has."""
    return np.log2(np.maximum(np.count_nonzero(counts, axis=1), 1)).astype(int)


def cut_counts(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """``gram_counts`` of the first ``length`` bytes of each text that is longer."""
    longer = np.flatnonzero(np.diff(bounds) > length)
    edges = np.stack([bounds[longer], bounds[longer] + length], axis=1)
    return np.vstack([np.zeros((0, GRAMS), dtype=np.float32), *[gram_counts(data[a:b], np.array([0, b - a])) for a, b in edges.tolist()]])


def least_cosines(model: LanguageModel, held_out: list[list[tuple[np.ndarray, np.ndarray]]]) -> np.ndarray:
    """The bounds of ``LanguageModel.least_cosine`` from texts of each language
    (bytes and where each text begins and ends).  Texts nearer to another language have a wrong
    label or are mostly in that one, and do not count.  A size without texts takes
    the bound between those of its neighbours."""
    every = np.arange(GRAMS.bit_length())
    bounds = np.zeros((len(held_out), len(every)))
    whole = []
    for k, parts in enumerate(held_out):
        found = []
        for length in (None, *CUTS):
            for part in parts:
                counts = gram_counts(*part) if length is None else cut_counts(*part, length)
                cosines = model.cosines(counts)
                found.append((cosines[:, k], sizes(counts), cosines.argmax(axis=1) == k))
        whole += [own for own, _, _ in found[: len(parts)]]
        own, size, right = (np.concatenate(x) for x in zip(*found))
        own, size = own[right], size[right]
        if len(own):
            there = np.unique(size)
            bounds[k] = np.interp(every, there, [REJECTED * np.quantile(own[size == x], LOWEST) for x in there])
    return np.maximum(bounds, FLOOR * float(np.median(np.concatenate(whole))))


def fit(labelled: DataFrame, texts: int = TRAINING_TEXTS, centroids: int = CENTROIDS) -> LanguageModel | None:
    """Learns from ``text`` and ``lang``.  Of each language at most ``texts``
    different texts are used, chosen by their hash.  Returns None if no text is labelled.

    A language with fewer than ``HELD_OUT`` texts is measured on those it was
    fitted on."""
    usable = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select("lang", "text")
    found = usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("count")).orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in found]
    fitted, held_out = [], []
    for r in found:
        different = usable.where(F.col("lang") == r["lang"]).select("text").distinct()
        own = sampled(different, "text", r["count"], texts).toArrow()["text"].combine_chunks()
        own = own.chunk(0) if isinstance(own, pa.ChunkedArray) else own
        kept = np.arange(len(own)) % HELD_OUT != HELD_OUT - 1
        fitted.append([text_bytes(part) for _, part in sliced(own.filter(pa.array(kept)))])
        held_out.append([text_bytes(part) for _, part in sliced(own if kept.all() else own.filter(pa.array(~kept)))])
    if not languages:
        return None
    # the counts of one language at a time: they take far more memory than its texts
    within, number = np.zeros(GRAMS, dtype=np.int64), 0
    for parts in fitted:
        for part in parts:
            counts = gram_counts(*part)
            within, number = within + np.count_nonzero(counts, axis=0), number + len(counts)
    model = LanguageModel(languages, np.log((1 + number) / (1 + within)).astype(np.float32), *[np.zeros(0)] * 3)
    per_language = [clustered(np.vstack([model.vectors(gram_counts(*part)) for part in parts]), centroids) for parts in fitted]
    model.centroids = np.vstack(per_language).astype(np.float32)
    model.language_of = np.repeat(np.arange(len(languages)), [len(c) for c in per_language])
    model.least_cosine = least_cosines(model, held_out)
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, the predicted ``lang_pred`` of each row's text, its ``score`` (0
    to 1: the cosine with the nearest centroid) and whether it is ``rejected``.

    A null text or one without a letter is ``und`` with score 0 and rejected, as
    is every text if there is no model.  A rejected text keeps the name of the
    nearest language.  No documents give no rows."""
    columns = "doc_id long, lang_pred string, score double, rejected boolean"
    given = docs.select(F.col("doc_id").cast("long"), "text", has_letter(F.col("text")).alias("letters"))
    if model is None:
        return given.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for start, texts in sliced(batch["text"], 1 << 20):
                for first in range(0, len(texts), 512):
                    rows = texts.slice(first, 512)
                    known = batch["letters"].slice(start + first, len(rows)).to_numpy(zero_copy_only=False)
                    counts = gram_counts(*text_bytes(rows))
                    cosines = model.cosines(counts)
                    best = np.where(known, cosines.argmax(axis=1), len(names) - 1)
                    score = np.where(known, cosines.max(axis=1), 0).clip(0, 1).astype(float)
                    yield pa.record_batch(
                        [
                            batch["doc_id"].slice(start + first, len(rows)),
                            pa.array(names[best], pa.string()),
                            pa.array(score),
                            pa.array(~known | ~model.near(counts, cosines)),
                        ],
                        ["doc_id", "lang_pred", "score", "rejected"],
                    )

    return given.mapInArrow(predict, columns)


def keep_recognised(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` that ``identify`` does not reject, with all columns.  Without
    a model, as in a corpus that has no labels, nothing is known against any: all stay."""
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in sliced(batch["text"], 1 << 20):
                for first in range(0, len(texts), 512):
                    counts = gram_counts(*text_bytes(texts.slice(first, 512)))
                    near = model.near(counts, model.cosines(counts))
                    yield batch.slice(start + first, len(near)).filter(pa.array(near))

    return docs.where(has_letter(F.col("text"))).mapInArrow(keep, docs.schema)
