"""Small tables of documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# names that operators use for columns of their own
CLASHING = ["line", "key", "size", "shard", "digest", "doc", "hash", "range", "words", "ids", "_id", "_doc", "_host", "_share", "_copy", "_marks"]


def rows_of(texts, lang="en", source=None, first=1):
    return [(i, t, lang, source or f"site{i % 7}", None if t is None else len(t)) for i, t in enumerate(texts, first)]


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, repeated rows, a
    repeated id, text outside ASCII and a text without any space."""
    rng = random.Random(5)
    long = prose(rng, 30_000)
    base = prose(rng, 120)
    texts = [None, "", "  \n\t ", "one", "ça va, où ça? 你好   x", base, base, base + " and more", long, "a" * 50_000,
             "line one\nline two\nline one\n\nline one", "\n".join([base] * 3), "0 1 2 3", "x y \x0b z", "<|endoftext|> a"]
    rows = rows_of(texts)
    rows += [rows[5], rows[5], rows[0]]
    rows += [(3, "another text under a known id", None, None, None), (None, "no id", "en", "site1", 5), (None, None, None, None, None)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows with further columns that clash with internal names."""
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    return docs.withColumns({c: F.lit("x") for c in CLASHING})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
