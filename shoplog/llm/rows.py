"""Naming a document row across the stages of an operator."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator name its own columns with a leading underscore: columns of the
    given table that are named like that have other names while it works."""

    @wraps(operator)
    def run(docs: DataFrame, *settings, **named) -> DataFrame:
        aside = {c: f"given column {i}" for i, c in enumerate(docs.columns) if c.startswith("_")}
        if not aside:
            return operator(docs, *settings, **named)
        found = operator(docs.withColumnsRenamed(aside), *settings, **named)
        return found.withColumnsRenamed({new: old for old, new in aside.items()})

    return run


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Identifies a row by its id and its text.  Rows that repeat an id with
    another text stay apart, identical rows share a key, and a null id equals
    another null id (fields of a struct compare that way)."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text, in the same columns; ``n_chars``, where there
    is one, follows the text."""
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return docs.withColumns(changed)


def sampled(rows: DataFrame, column: str, count: int, most: int) -> DataFrame:
    """At most ``most`` of ``count`` rows, those whose ``column`` has the least
    hashes.  A bound on the hash leaves a few times as many to put in order."""
    turn = F.shiftrightunsigned(F.xxhash64(column), 1)
    bound = min((1 << 63) - 1, (1 << 63) * (4 * most + 100) // max(count, 1))
    return rows.where(turn <= bound).orderBy(turn, column).limit(most)
