"""Dividing documents into shards of equal bytes by sampled splitters.

Records are ordered by the hash of their text, then by id, so equal texts stand
together.  A size-weighted sample of that order gives boundaries between ranges
of about equal bytes.  The ranges are then measured, and any that is overfull is
subdivided by a new sample of its own.  Sums within each range, on top of the
totals of the ranges before it, give every record its exact place in the whole
order, and shards are cut from that."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplog.session import checkpointed

SAMPLE = 20_000
RANGE_ROWS = 500_000
LEAST_RANGES = 128
# A group of equal texts is kept in one shard unless it is more than this part of one.
WHOLE_GROUP = 0.005
_FIRST = np.iinfo(np.int64).min


def _ranges(bounds: np.ndarray):
    """The range a record falls in: how many ``(key, id)`` bounds are not after it."""

    @F.pandas_udf("long")
    def place(key: pd.Series, doc_id: pd.Series) -> pd.Series:
        key, ids = key.to_numpy(np.int64), doc_id.to_numpy(np.int64)
        low = np.searchsorted(bounds["key"], key, "left")
        high = np.searchsorted(bounds["key"], key, "right")
        # among bounds of the same key (one text in several ranges) the id decides
        for row in np.flatnonzero(high > low):
            low[row] += np.searchsorted(bounds["id"][low[row] : high[row]], ids[row], "right")
        return pd.Series(low)

    return place("key", "id")


def _sampled(records: DataFrame, most: int, total: int) -> np.ndarray:
    """``(key, id)`` of at most ``most`` records in order, each drawn with a chance
    in proportion to its size; ``total`` is the sum of sizes.  The draw hangs on
    the record alone, so a task that runs again draws the same."""
    chance = (F.pmod(F.xxhash64("key", "id", F.lit("sample")), F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    drawn = records.select("key", "id", (-F.log(chance) / F.col("size")).alias("turn"))
    # about twice as many rows as wanted are below this bound
    rows = drawn.where(F.col("turn") <= (2 * most + 100) / total).orderBy("turn", "key", "id").limit(most)
    return np.sort(np.array([(r["key"], r["id"]) for r in rows.collect()], dtype=[("key", "i8"), ("id", "i8")]))


def _quantiles(sample: np.ndarray, parts: int) -> np.ndarray:
    """Boundaries between ``parts`` equal parts of the sample.  One is set before
    the first record of its text, unless that text fills several parts."""
    bounds = sample[(np.arange(1, parts) * len(sample)) // parts] if len(sample) else sample
    keys, counts = np.unique(bounds["key"], return_counts=True)
    bounds = np.unique(bounds)
    bounds["id"][np.isin(bounds["key"], keys[counts == 1])] = _FIRST
    return bounds


def splitters(records: DataFrame, ranges: int, total: int, sample: int = SAMPLE) -> tuple[np.ndarray, list]:
    """Boundaries of at least ``ranges`` ranges, and rows and bytes of each range.
    Ranges of over twice the mean are subdivided until none is left that can be."""
    bounds = _quantiles(_sampled(records, max(sample, 32 * ranges), total), ranges)
    most = 2 * total / ranges
    while True:
        placed = records.withColumn("range", _ranges(bounds))
        measured = placed.groupBy("range").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), F.count_distinct("key", "id").alias("places")
        ).orderBy("range").collect()
        overfull = [r for r in measured if r["bytes"] > most and r["places"] > 1]
        added = [bounds]
        for r in overfull:
            drawn = _sampled(placed.where(F.col("range") == r["range"]), sample, r["bytes"])
            parts = int(r["bytes"] // (total / ranges)) + 1
            added.append(np.unique(drawn[(np.arange(1, parts) * len(drawn)) // parts]))
        finer = np.unique(np.concatenate(added))
        if len(finer) == len(bounds):
            return bounds, measured
        bounds = finer


def shard_by_bytes(docs: DataFrame, shards: int, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Puts each document into one of ``shards`` shards of equal bytes.

    Returns for each input row ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    one), ``text_crc32``, ``shard`` and ``slot`` (its place in the shard, without
    gaps from 0).  A shard differs from the mean by a record, or by a group of
    equal texts of at most half a percent of a shard; larger groups are divided.
    A null text has size 1, a null id comes before all others, and rows that
    repeat an id and a text each get a slot.  No documents give no rows."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = checkpointed(
        docs.select(
            "doc_id",
            F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST)).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        )
    )
    rows, total = records.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    bounds, measured = splitters(records, max(LEAST_RANGES, rows // range_rows), max(total, 1))
    before, seen, counted = [], 0, 0
    for r in measured:
        before.append((r["range"], seen, counted))
        seen, counted = seen + r["bytes"], counted + r["rows"]
    offsets = records.sparkSession.createDataFrame(before, "range long, bytes_before long, rows_before long")

    in_range = Window.partitionBy("range")
    in_order = in_range.orderBy("key", "id")
    group = Window.partitionBy("range", "key")
    part = total / shards
    placed = (
        records.withColumn("range", _ranges(bounds))
        .withColumn("row", F.row_number().over(in_order))
        .withColumn("start", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("group_bytes", F.sum("size").over(group))
        .withColumn("group_start", F.min("start").over(group))
        .join(offsets, "range")
        .withColumn("at", F.when(F.col("group_bytes") <= part * WHOLE_GROUP, F.col("group_start")).otherwise(F.col("start")))
        .withColumn("shard", F.least(F.floor((F.col("at") + F.col("bytes_before")) / F.lit(max(part, 1.0))), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.col("rows_before") + F.col("row") - 1)
        .select("doc_id", "size", "text_crc32", "shard", "place")
    )
    placed = checkpointed(placed)
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
