"""Exact deduplication of arriving documents against those already held.

The held documents' distinct digests are stored in a minimal perfect hash: n
digests have n slots, and a slot holds the whole digest with the id of the row
that stays and the number of copies.  Any digest leads to one slot at most, and
comparing it byte for byte with the digest there tells whether it is held.
Arrivals that are not held are grouped among themselves.

The index is cut into shards by digest.  Digests are spread evenly whatever the
texts are, and copies are counted before anything is dealt out, so a text that
makes up a third of all rows weighs one row in its shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.llm.words import mixed
from shoplog.session import checkpointed

DIGEST_BYTES = 32
DIGESTS_PER_SHARD = 200_000

INDEX_COLUMNS = "shard int, sizes array<int>, taken binary, digests binary, keep_ids binary, copies binary"
GROUP_COLUMNS = "digest binary, keep_id long, group_size long"


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (a row of four 64-bit words) falls on a level."""
    x = np.full(len(digests), level + 1, dtype=np.uint64)
    for word in digests.T:
        x = mixed(x ^ word)
    return (x % np.uint64(size)).astype(np.int64)


def _as_words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, dtype="<u8").reshape(-1, DIGEST_BYTES // 8)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes, and for each place of all levels whether one digest alone
    fell on it.  Digests that met others go on to the next level."""
    sizes: list[int] = []
    taken = []
    while len(digests):
        sizes.append(max(8, 2 * len(digests)))
        places = _places(digests, len(sizes), sizes[-1])
        alone = np.bincount(places, minlength=sizes[-1]) == 1
        taken.append(alone)
        digests = digests[~alone[places]]
    return sizes, np.concatenate(taken) if taken else np.zeros(0, bool)


def slots(digests: np.ndarray, sizes: list[int], taken: np.ndarray) -> np.ndarray:
    """The slot of each digest: the rank of its place among the taken ones, or
    -1 if every level sends it on (then it was not among those hashed)."""
    ranks = np.cumsum(taken) - 1
    out = np.full(len(digests), -1, dtype=np.int64)
    open_rows = np.arange(len(digests))
    start = 0
    for level, size in enumerate(sizes, 1):
        places = start + _places(digests[open_rows], level, size)
        hit = taken[places]
        out[open_rows[hit]] = ranks[places[hit]]
        open_rows = open_rows[~hit]
        start += size
    return out


def digested(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each text; null counts as empty."""
    return docs.select("doc_id", F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)).alias("digest"))


def _counted(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")


def build_index(held: DataFrame, shards: int) -> DataFrame:
    """One row for each shard of the index over ``held`` (``digest``, ``keep_id``,
    ``copies``; each digest once).  It can be written and used again for as long
    as arrivals are looked up with the same number of shards."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        digests = _as_words(b"".join(rows["digest"]))
        sizes, taken = perfect_hash(digests)
        order = np.argsort(slots(digests, sizes, taken))
        ids = rows["keep_id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64)
        return pd.DataFrame(
            {
                "shard": rows["shard"].iloc[:1].to_numpy(),
                "sizes": [sizes],
                "taken": [np.packbits(taken).tobytes()],
                "digests": [digests[order].tobytes()],
                "keep_ids": [ids[order].tobytes()],
                "copies": [rows["copies"].to_numpy(np.int64)[order].tobytes()],
            }
        )

    return held.select(_shard(shards), "digest", "keep_id", "copies").groupBy("shard").applyInPandas(build, INDEX_COLUMNS)


# Stands for a null id inside the index; no greater id is smaller.
NO_ID = np.iinfo(np.int64).min


def merge_arrivals(arrived: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Every distinct digest of the index and of ``arrived`` (``digest``,
    ``keep_id``, ``copies``; each digest once) with the id that stays and the
    number of copies on both sides together."""

    def merge(rows: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        keep = rows["keep_id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64)
        keep, copies = keep.copy(), rows["copies"].to_numpy(np.int64).copy()
        out = [(rows["digest"].tolist(), keep, copies)]
        if len(held):
            shard = held.iloc[0]
            sizes = [int(x) for x in shard["sizes"]]
            taken = np.unpackbits(np.frombuffer(shard["taken"], np.uint8), count=sum(sizes)).astype(bool)
            known = _as_words(shard["digests"])
            known_keep, known_copies = (np.frombuffer(shard[c], np.int64) for c in ("keep_ids", "copies"))
            digests = _as_words(b"".join(rows["digest"]))
            slot = slots(digests, sizes, taken)
            same = (slot >= 0) & (known[slot] == digests).all(axis=1)
            found = slot[same]
            keep[same] = np.maximum(keep[same], known_keep[found])
            copies[same] += known_copies[found]
            rest = np.ones(len(known), dtype=bool)
            rest[found] = False
            out.append(([x.tobytes() for x in known[rest]], known_keep[rest], known_copies[rest]))
        ids = pd.Series(np.concatenate([x[1] for x in out]), dtype="Int64")
        return pd.DataFrame(
            {
                "digest": [d for x in out for d in x[0]],
                "keep_id": ids.mask(ids == NO_ID),
                "group_size": np.concatenate([x[2] for x in out]),
            }
        )

    arrived = arrived.select(_shard(shards), "digest", "keep_id", "copies")
    return arrived.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(merge, GROUP_COLUMNS)


def deduplicate(held: DataFrame, arrived: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD) -> DataFrame:
    """Finds equal texts among ``held`` and ``arrived`` documents together.

    Returns a row for each input row: ``doc_id``, ``digest``, ``keep_id`` (the
    largest id among its copies), ``group_size`` and ``kept``.  A null text
    equals an empty one.  Of rows that repeat both id and text, all are marked
    kept or none.  Where every copy's id is null, ``keep_id`` is null and
    ``kept`` true.  Two empty inputs give no rows."""
    both = checkpointed(
        digested(held).withColumn("arrived", F.lit(False)).unionByName(digested(arrived).withColumn("arrived", F.lit(True)))
    )
    shards = both.count() // digests_per_shard + 1
    index = build_index(_counted(both.where(~F.col("arrived"))), shards)
    groups = merge_arrivals(_counted(both.where("arrived")), index, shards)
    return both.join(groups, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
