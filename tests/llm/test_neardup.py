"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplog.llm import neardup
from tests.llm.conftest import SCHEMA, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def expected(rows, n, percent=80):
    sets = [shingle_set(t, n) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    out = Counter()
    for i, (doc_id, _) in enumerate(rows):
        least = min((r for r, g in zip((r[0] for r in rows), group) if g == group[i] and r is not None), default=None)
        out[doc_id, len(sets[i]), least] += 1
    return out


def found(df):
    return Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in df.collect())


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("shingle", [4, 5])
def test_edited_copies(spark, shingle):
    rng = random.Random(shingle)
    texts = []
    for _ in range(40):
        base = prose(rng, rng.choice([3, 5, 9, 40, 150]))
        texts += [edited(rng, base, rng.randrange(1 + len(base) // 60)) for _ in range(rng.randrange(1, 12))]
    base = prose(rng, 200)
    texts += [edited(rng, base, rng.randrange(7)) for _ in range(120)]  # more than can all be hubs
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA)
    assert found(neardup.near_duplicates(docs, shingle)) == expected(rows, shingle)


def test_links_beside_the_hubs(spark):
    rng = random.Random(9)
    base = prose(rng, 150)
    texts = [edited(rng, base, rng.randrange(4, 9)) for _ in range(60)]
    for _ in range(60):  # each one an edited copy of an edited copy
        texts.append(edited(rng, rng.choice(texts), rng.randrange(1, 5)))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA)
    wanted = expected(rows, 4)
    assert 1 < len({component for _, _, component in wanted}) < len(rows)
    assert found(neardup.near_duplicates(docs, 4, hubs=1)) == wanted


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (3, 20, 1000):
        agree = []
        for _ in range(60):
            values = np.unique(rng.integers(0, 1 << 63, size + size // 3, dtype=np.uint64) * np.uint64(2))
            a, b = values[: -(size // 3) or None], values[size // 3 :]
            x, y = neardup.signatures([np.sort(a), np.sort(b)])
            agree.append((x == y).mean() - len(np.intersect1d(a, b)) / len(values))
        assert abs(np.mean(agree)) < 0.08


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (200, 100), (300, 100), (7, 7)]
    got = {r["node"]: r["component"] for r in neardup.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 200: 100, 300: 100}


def test_links_are_shuffled_once_for_each_half_of_a_round(spark, monkeypatch):
    """Each shuffle leaves files for every task, however few links there are."""
    shuffles = []

    def counted(df):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return df.checkpoint()

    monkeypatch.setattr(neardup, "checkpointed", counted)
    links = spark.createDataFrame([(i, i + 1) for i in range(9)] * 2, "a long, b long").repartition(3)
    assert neardup.components(links).count() == 10
    assert len(shuffles) > 3 and max(shuffles) == 2


def test_odd_rows(odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert found(neardup.near_duplicates(odd_docs)) == expected(rows, 5)
    kept = neardup.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r["text"] is None for r in kept.collect())[True] == sum(t is None for _, t in rows)
    assert neardup.near_duplicates(no_docs).count() == 0
    assert neardup.keep_one_of_each(no_docs).count() == 0
