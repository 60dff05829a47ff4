"""Toxicity scores on texts held out from training, with made-up insults."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplog.llm import toxicity
from tests.llm.conftest import SCHEMA, prose

INSULTS = ["grumbolt", "snarfwit", "plonkhead", "vilescum"]


def text(rng, toxic, n, insults=INSULTS):
    words = prose(rng, n).split()
    for _ in range(1 + n // 60 if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(text(rng, i % 4 == 0, rng.randrange(20, 200)), int(i % 4 == 0)) for i in range(600)]
    return toxicity.fit(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))


def scores(spark, model, texts):
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    return [r["score"] for r in toxicity.score(docs, model).orderBy("doc_id").collect()]


def test_held_out_texts(spark, model):
    rng = random.Random(2)
    toxic = scores(spark, model, [text(rng, True, rng.choice([10, 100, 3000])) for _ in range(150)])
    clean = scores(spark, model, [text(rng, False, rng.choice([10, 100, 3000])) for _ in range(150)])
    assert sum(s >= 0.7 for s in toxic) >= 145
    assert sum(s >= 0.7 for s in clean) <= 2


def test_unseen_spellings(spark, model):
    rng = random.Random(3)
    odd = ["grumbolts", "snarfwitted", "plonkheaad", "vilescumm"]
    assert sum(s >= 0.7 for s in scores(spark, model, [text(rng, True, 60, odd) for _ in range(100)])) >= 90


def test_a_text_is_scored_alike_whatever_stands_beside_it(spark, model):
    import numpy as np

    texts = [b"grumbolt", b"a", b"", b"w1 w2 snarfwit w3", b" \n ", b"w5 " * 40]

    def odds(parts):
        return model.worst_passages(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]), 8)[0]

    assert np.allclose(odds(texts), [odds([t])[0] for t in texts], atol=1e-4)


def test_odd_rows(odd_docs, no_docs, model):
    got = toxicity.score(odd_docs, model).collect()
    assert len(got) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in got)
    assert toxicity.score(no_docs, model).count() == 0
    unlabelled = toxicity.fit(no_docs.withColumn("toxic", F.lit(1)))
    assert {r["score"] for r in toxicity.score(odd_docs, unlabelled).collect()} == {0.5}


def test_training_sample_is_bounded(spark):
    docs = spark.createDataFrame([(i, f"text {i}", None, None, 0) for i in range(500)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(450)] + [(9999, 1), (7, None)], "doc_id long, toxic int")
    sample = toxicity.training_sample(docs, labels, 50).collect()
    assert sum(r["toxic"] for r in sample) in (49, 50) and sum(1 - r["toxic"] for r in sample) == 50
    assert all((int(r["text"].split()[1]) % 5 == 0) == r["toxic"] for r in sample)
