"""Exact deduplication against a dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from shoplog.llm import exact


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            out[i, hashlib.sha256(text.encode()).digest(), keep, len(ids), i == keep] += 1
    return out


def found(df):
    return Counter((r["doc_id"], bytes(r["digest"]), r["keep_id"], r["group_size"], r["kept"]) for r in df.collect())


def test_matches_a_dictionary_on_odd_rows(odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    for held in (F.lit(False), F.lit(True), F.coalesce(F.col("doc_id") % 2 == 0, F.lit(True))):
        for per_shard in (3, 1000):
            got = exact.deduplicate(odd_docs.where(held), odd_docs.where(~held), per_shard)
            assert found(got) == expected(rows)


def test_no_documents(no_docs):
    assert exact.deduplicate(no_docs, no_docs).count() == 0


def test_perfect_hash_fills_every_slot_once():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (20_000, 4), dtype=np.uint64)
    digests[1:50] = digests[0]
    digests[1:50, 3] = np.arange(49)  # digests that differ in their last bytes only
    sizes, taken = exact.perfect_hash(digests)
    assert sorted(exact.slots(digests, sizes, taken)) == list(range(20_000))
    others = np.random.default_rng(2).integers(0, 1 << 63, (20_000, 4), dtype=np.uint64)
    assert exact.slots(others, sizes, taken).max() < 20_000
