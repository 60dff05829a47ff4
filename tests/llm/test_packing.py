"""Packed pieces: an exact cover of all tokens, near the least possible number
of sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplog.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def check_places(rows, sequence):
    """Sequences are filled from 0 without gaps or overlaps; returns their number."""
    filled = defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= sequence
    return len(filled)


@pytest.mark.parametrize("seed", range(4))
def test_plan_covers_all_pieces_in_few_sequences(seed):
    rng = random.Random(seed)
    counts = Counter(min(64, int(rng.lognormvariate(2.5, 1)) + 1) for _ in range(5000))
    packed = packing.plan(counts, 64)
    assert sum((Counter({x: n * lengths.count(x) for x in set(lengths)}) for lengths, n in packed), Counter()) == counts
    assert all(sum(lengths) <= 64 for lengths, _ in packed)
    least = -(-sum(x * n for x, n in counts.items()) // 64)
    assert sum(n for _, n in packed) <= least * 1.01 + 1


def test_knapsack_finds_the_best_configuration():
    rng = np.random.default_rng(0)
    for _ in range(50):
        lengths = np.unique(rng.integers(1, 15, 4))
        prices = rng.random(len(lengths))

        def best(room):
            return max([0.0, *(p + best(room - x) for x, p in zip(lengths, prices) if x <= room)])

        chosen = packing.best_configuration(prices, lengths, 14)
        assert lengths[chosen].sum() <= 14
        assert prices[chosen].sum() == pytest.approx(best(14))


def test_every_piece_gets_a_place(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([1, 7, 30, 64, 64])) for i in range(4000)] + [(1, 30)] * 500
    got = packing.pack(spark.createDataFrame(rows, "id long, length long"), 64, ranked=300).collect()
    assert Counter((r["id"], r["length"]) for r in got) == Counter(rows)
    assert check_places(got, 64) <= -(-sum(x for _, x in rows) // 64) * 1.02


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR does not hold the vocabulary")
def test_pieces_of_odd_rows(odd_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(PATH)
    want = Counter()
    for r in odd_docs.collect():
        ids = [*library.encode(r["text"] or "", add_special_tokens=False).ids, packing.END]
        first = len(ids) % 1024 or 1024
        edges = [0, *range(first, len(ids) + 1, 1024)]
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            want[r["doc_id"], i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    pieces = packing.text_pieces(odd_docs, PATH, with_ids=True)
    assert all(len(r["ids"]) == r["length"] for r in pieces.collect())
    got = packing.pack(packing.text_pieces(odd_docs, PATH)).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    check_places(got, 1024)


def test_no_documents(no_docs):
    assert packing.pack(no_docs.selectExpr("doc_id", "n_chars as length")).count() == 0
