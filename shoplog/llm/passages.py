"""Removing passages that repeat across documents or within one.

Texts are parsed against each other as in relative Lempel-Ziv compression: what
occurs earlier is a reference, and a stretch found there is a factor of the text.
Comparing every text with every other one is out of the question, so the
reference is cut into blocks that are indexed by a seed.  Of the seeds (five words)
in each window of 20 words the one with the least hash is chosen; neighbouring
windows mostly share it and form a block.  Equal windows always choose the same
seed, so all that can match meets under it:

* a block that occurs earlier as a whole is a factor, whatever surrounds it, and
  neighbouring blocks join into long factors;
* where a factor ends, blocks share a seed but differ; there, and only there, the
  windows are compared one by one.

Blocks that a task has seen before are settled in that task, so a text or passage
with any number of copies sends one block from each task to the index."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplog.llm.rows import any_names
from shoplog.llm.words import range_hashes, shingles, sliced, text_bytes, word_places, words
from shoplog.session import fresh_dir

WINDOW = 20
SEED = 5
# Blocks that a task compares before it sends them on.
HELD = 500_000

# A place is a row (its id, and 31 bits of its text's hash where ids repeat) and a
# word in it; places are in the order in which passages count as earlier.
BLOCKS = "key long, block long, id long, at long, n int, repeated boolean"
_WORD = 1 << 32


def _least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` values in a row."""
    have = 1
    while have < n:
        step = min(have, n - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def blocks(hashes: np.ndarray, text_of: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Seed, content, first window and number of windows of each block."""
    windows = len(hashes) - window + 1
    if windows <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    seeds = shingles(hashes, seed)
    # upper half: the hash; lower half: the place, which tells equal seeds apart
    ranked = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
    chosen = (_least(ranked, window - seed + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = text_of[:windows] == text_of[window - 1 :]
    begins = np.ones(windows, dtype=bool)
    begins[1:] = (chosen[1:] != chosen[:-1]) | (text_of[1:windows] != text_of[: windows - 1])
    begins &= whole
    first = np.flatnonzero(begins)
    # a block ends where the next one begins or its text has no more windows
    edges = np.flatnonzero(begins | ~whole)
    edges = np.append(edges, windows)
    count = edges[np.searchsorted(edges, first, "right")] - first
    content = range_hashes(hashes, first, first + count + window - 1)
    at = (chosen[first] - first).astype(np.uint64)
    return seeds[chosen[first]], content ^ shingles(np.append(at, np.uint64(0)), 1)[:-1], first, count


def _settled(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Marks all but the earliest of equal blocks as repeated.  They need no
    comparison any more and are dealt out by their place instead of their key."""
    key, block, ids, at, n = columns
    order = np.lexsort((at, ids, block, key))
    key, block, ids, at, n = (c[order] for c in (key, block, ids, at, n))
    same = np.zeros(len(key), dtype=bool)
    same[1:] = (key[1:] == key[:-1]) & (block[1:] == block[:-1])
    group = np.maximum.accumulate(np.where(same, 0, np.arange(len(key))))
    repeated = (ids != ids[group]) | (at != at[group])  # a row that is there twice is one text
    key = np.where(repeated, ids * 1_000_003 + at, key)
    return pa.record_batch(
        [pa.array(c) for c in (key, block, ids, at, n.astype(np.int32), repeated)], ["key", "block", "id", "at", "n", "repeated"]
    )


def _mapped(rows: DataFrame, find: Callable, columns: list[str]) -> DataFrame:
    """Blocks that ``find`` returns for slices of ``rows``, settled in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            for start, texts in sliced(batch["text"]):
                held.append(find(texts, *(batch[c].slice(start, len(texts)) for c in columns)))
                if sum(len(x[0]) for x in held) >= HELD:
                    yield _settled([np.concatenate(c) for c in zip(*held)])
                    held = []
        if held:
            yield _settled([np.concatenate(c) for c in zip(*held)])

    return rows.select("text", *columns).mapInArrow(run, BLOCKS)


def _judged(found: DataFrame) -> DataFrame:
    """Adds whether each block is ``repeated`` and, if not, whether its key has
    other blocks too (``mixed``)."""
    of_key = Window.partitionBy("key")
    earliest = F.first(F.struct("id", "at")).over(Window.partitionBy("key", "block").orderBy("id", "at"))
    return (
        found.withColumn("mixed", F.min("block").over(of_key) != F.max("block").over(of_key))
        .withColumn("repeated", F.col("repeated") | (earliest != F.struct("id", "at")))
        .where("repeated or mixed")
        .select("id", "at", "n", "repeated")
    )


def _by_text(marks: DataFrame) -> DataFrame:
    """One row a text with its marked windows (no more than the text has)."""
    return marks.groupBy("id", F.shiftright("at", 32).alias("copy")).agg(
        F.collect_list(F.struct(F.col("at").bitwiseAND(_WORD - 1).cast("int").alias("first"), "n")).alias("marks")
    )


def _marked(marks: pa.Array, word_bounds: np.ndarray) -> np.ndarray:
    """For each word whether a marked window begins there."""
    rows = np.repeat(np.arange(len(marks)), np.asarray(pc.fill_null(pc.list_value_length(marks), 0)))
    values = marks.flatten()
    first = word_bounds[rows] + values.field("first").to_numpy().astype(np.int64)
    change = np.zeros(word_bounds[-1] + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + values.field("n").to_numpy(), -1)
    return np.cumsum(change)[:-1] > 0


@any_names
def remove_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``docs`` without the words of any ``window`` words in a row that occur
    earlier: in a row with a smaller id, or further ahead in the same text.

    Words are those between white space, compared unchanged.  What counts as
    repeated is judged on the texts as given.  All rows and columns stay, with
    ``text`` (and ``n_chars``) changed and ``n_words`` and ``n_removed`` added.  A
    null text stays null.  A null id comes first; rows that repeat an id are
    ordered by a hash of their texts, and identical rows count as one text."""
    id_column = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id")
    copy = F.shiftrightunsigned(F.xxhash64("text"), 33).alias("copy")
    texts = docs.where(F.col("text").isNotNull()).select(id_column, copy, "text")

    def find_blocks(column: pa.Array, ids: pa.Array, copies: pa.Array) -> list[np.ndarray]:
        found = words(*text_bytes(column))
        text_of = found.text_of()
        key, block, first, count = blocks(found.hashes, text_of, window, seed)
        row = text_of[first] if len(first) else first
        at = copies.to_numpy()[row] * _WORD + first - found.bounds[row]
        return [key.view(np.int64), block.view(np.int64), ids.to_numpy()[row], at, count]

    def find_windows(column: pa.Array, ids: pa.Array, copies: pa.Array, marks: pa.Array) -> list[np.ndarray]:
        found = words(*text_bytes(column))
        first = np.flatnonzero(_marked(marks, found.bounds))
        row = found.text_of()[first]
        key = range_hashes(found.hashes, first, first + window).view(np.int64)
        at = copies.to_numpy()[row] * _WORD + first - found.bounds[row]
        return [key, key, ids.to_numpy()[row], at, np.ones(len(first), np.int64)]

    path = os.path.join(fresh_dir(docs.sparkSession, "passages"), "blocks")
    _judged(_mapped(texts, find_blocks, ["id", "copy"])).write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)
    mixed = texts.join(_by_text(judged.where("not repeated")), ["id", "copy"])
    single = _judged(_mapped(mixed, find_windows, ["id", "copy", "marks"]))
    marks = _by_text(judged.where("repeated").unionByName(single))

    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    given = docs.select(*columns, id_column.alias("_id"), copy.alias("_copy"))
    joined = given.join(marks.select(F.col("id").alias("_id"), F.col("copy").alias("_copy"), F.col("marks").alias("_marks")), ["_id", "_copy"], "left")
    joined = joined.select(*columns, "_marks")
    out = docs.select(*columns).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, column in sliced(batch["text"]):
                rows = batch.slice(start, len(column))
                changed = _cut_texts(column, rows["_marks"], window)
                values = dict(zip(columns, rows.columns)) | changed
                if "n_chars" in values:
                    values["n_chars"] = pc.utf8_length(values["text"]).cast(rows["n_chars"].type)
                yield pa.record_batch(list(values.values()), list(values))

    return joined.mapInArrow(cut, out)


def _cut_texts(column: pa.Array, marks: pa.Array, window: int) -> dict[str, pa.Array]:
    """The texts without the words of marked windows (each goes with the space
    after it), their numbers of words, and how many were removed."""
    data, bounds = text_bytes(column)
    starts, _, word_bounds = word_places(data, bounds)
    begins = _marked(marks, word_bounds)
    covered = np.concatenate([[0], np.cumsum(begins)])
    word = np.arange(len(starts))
    removed = covered[1:] > covered[np.maximum(word - window + 1, 0)]
    # bytes from each word's first to the next word's, or to the end of the text
    ends = np.append(starts[1:], len(data))[: len(starts)]
    last = word_bounds[1:][np.diff(word_bounds) > 0] - 1
    ends[last] = bounds[1:][np.diff(word_bounds) > 0]
    change = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(change, starts[removed], 1)
    np.add.at(change, ends[removed], -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    sizes = np.concatenate([[0], np.cumsum(kept)])[bounds]
    texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[kept]))
    gone = np.concatenate([[0], np.cumsum(removed)])[word_bounds]
    return {
        "text": pc.if_else(pc.is_valid(column), texts, None).cast(column.type),
        "n_words": pa.array(np.diff(word_bounds)),
        "n_removed": pa.array(np.diff(gone)),
    }
