"""Periodic runs against a search through all starts and periods."""

from __future__ import annotations

import random
import re

import numpy as np

from shoplog.llm import runs


def longest_lyndon(word):
    """By definition: less than all its own suffixes."""
    found = []
    for i in range(len(word)):
        ends = [j for j in range(i + 1, len(word) + 1) if all(word[i:j] < word[k:j] for k in range(i + 1, j))]
        found.append(max(ends) - i)
    return found


def all_runs(words, least):
    found = []
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // 2 + 1):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start < max(least, 2 * period) or (start and words[start - 1] == words[start - 1 + period]):
                continue
            own = words[start:end]
            if not any(own[d:] == own[:-d] for d in range(1, period)):
                found.append((start, end - start, period))
    return found


def test_lyndon_words():
    rng = random.Random(1)
    for _ in range(1500):
        word = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 20))]
        ranks = np.unique(word, return_inverse=True)[1].tolist()
        assert runs.lyndon_lengths(ranks) == longest_lyndon(ranks)


def test_runs_of_short_sequences():
    rng = random.Random(2)
    for _ in range(1500):
        words = [rng.randrange(rng.randint(1, 3)) for _ in range(rng.randint(1, 40))]
        for least in (2, 12):
            assert runs.runs_of(np.array(words), least) == all_runs(words, least)


def texts():
    rng = random.Random(3)
    out = []
    for i in range(150):
        words = [f"w{rng.randrange(30)}" for _ in range(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 9)
            root = [rng.choice(["a", "b", "ça", "aa"]) for _ in range(period)]
            words[at:at] = (root * 12)[: rng.randint(period, 5 * period)]
        out.append(rng.choice([" ", "\n", " \t "]).join(words))
    return out


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def check(rows):
    for r in rows:
        words = split(r["given"])
        found = all_runs(words, runs.LEAST)
        gone = {i for start, length, period in found for i in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == found
        kept = [w for i, w in enumerate(words) if i not in gone]
        assert split(r["text"]) == kept
        assert r["text"] == r["given"] or gone


def test_texts_lose_repetitions(spark):
    docs = spark.createDataFrame([(i, t, t, "x") for i, t in enumerate(texts())], "doc_id long, text string, given string, runs string")
    rows = runs.collapse_runs(docs).collect()
    assert len(rows) == 150 and sum(len(r["runs"]) > 1 for r in rows) > 10
    check(rows)


def test_odd_documents(spark, odd_docs, no_docs):
    found = runs.collapse_runs(odd_docs.withColumn("given", odd_docs["text"]))
    rows = found.collect()
    assert len(rows) == odd_docs.count() and set(odd_docs.columns) <= set(found.columns)
    check([r for r in rows if len(r["given"] or "") < 3000])
    assert all(r["n_chars"] == len(r["text"]) for r in rows if r["runs"])
    assert runs.collapse_runs(no_docs).count() == 0


def test_a_very_long_run(spark):
    docs = spark.createDataFrame([(1, "x " + "one two three " * 100_000 + "y", None, None, 0)], "doc_id long, text string, lang string, source string, n_chars long")
    row = runs.collapse_runs(docs).first()
    assert (row["text"], [tuple(x) for x in row["runs"]]) == ("x one two three y", [(1, 300_000, 3)])
