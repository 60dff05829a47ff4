"""Shards of equal bytes: a partition of the rows, balanced, without gaps."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shoplog.llm import sharding
from tests.llm.conftest import SCHEMA, prose, rows_of


def check(docs, shards, largest):
    placed = sharding.shard_by_bytes(docs, shards).collect()
    given = Counter((r["doc_id"], len((r["text"] or "").encode()) + 1, zlib.crc32((r["text"] or "").encode())) for r in docs.collect())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in placed) == given
    slots, sizes, places = defaultdict(list), Counter(), defaultdict(set)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        places[r["text_crc32"]].add(r["shard"])
    assert all(0 <= s < shards for s in slots)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    mean = sum(sizes.values()) / shards
    assert all(abs(sizes[s] - mean) <= 2 * largest + sharding.WHOLE_GROUP * mean for s in range(shards))
    return places


def test_odd_rows(odd_docs):
    check(odd_docs, 3, 200_000)


def test_balance_with_a_text_that_a_third_of_all_rows_have(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(1, 60)) for _ in range(2000)]
    hot = prose(rng, 30)
    docs = spark.createDataFrame(rows_of(texts + [hot] * 1000 + texts[:50]), SCHEMA)
    places = check(docs, 16, 400)
    assert len(places[zlib.crc32(hot.encode())]) > 1
    assert sum(len(x) > 1 for x in places.values()) == 1  # smaller groups stay whole


def test_overfull_ranges_are_subdivided(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") < 4000, 7).otherwise(F.xxhash64("id")).alias("key"), "id", F.lit(10).cast("long").alias("size")
    )
    _, ranges = sharding.splitters(rows, 32, 50_000, sample=40)
    assert max(r["bytes"] for r in ranges) <= 2 * 50_000 / 32


def test_no_documents(no_docs):
    assert sharding.shard_by_bytes(no_docs, 16).count() == 0
