"""Removing boilerplate lines that spread over many sites.

How many distinct sites carry a line is estimated by a HyperLogLog sketch for
each line, built in every task and merged by aggregation, so a line of a million
documents costs one small sketch a task.  Lines whose estimate is near the
threshold are counted exactly before anything is removed.

Copies of an article spread its lines over sites too.  Such lines stand beside the
same lines in one text and the next, and make up much of the texts that have them;
boilerplate stands in texts that are otherwise different."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplog.llm.rows import any_names, row_key, with_text
from shoplog.session import checkpointed

LEAST_SITES = 10
# Sketches of 2**6 registers: a relative error of about 13 %, here taken three times.
SKETCH_BITS = 6
NEAR = 0.4
# Up to this many spread lines (8 bytes each) are sent to all tasks.
BROADCAST = 1_000_000
# A spread line is boilerplate if less than this part of its texts have the same
# line before it, or after it.
AGREEING = 0.2
# It also is if no more than this part of its texts' characters is in spread lines:
# the lines of a menu stand together, but mostly on pages with more text.
SPREAD_PART = 0.2
# Without boilerplate, a document is a copy of others if more than this part of its
# characters is in spread lines.
MOST_REMOVED = 0.5


def _plain(text: Column) -> Column:
    """Lines are equal if they are after folding case and trimming."""
    return F.lower(F.translate(text, "\t\x0b\f\r", "    "))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    given = docs.select(row_key().alias("doc"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), "text")
    lines = given.select("doc", "site", F.explode(F.split(_plain(F.col("text")), "\n")).alias("line"))
    return lines.withColumn("line", F.trim("line")).where("line != ''").withColumn("line", F.xxhash64("line"))


def spread_lines(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes of the lines (column ``line``) that ``least_sites`` or more distinct
    sites carry.  Estimates decide only where they are far from the threshold."""
    lines = _lines(docs, site).select("line", "site")
    estimated = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    estimated = estimated.where(F.col("sites") >= least_sites * (1 - NEAR))
    far = F.col("sites") > least_sites * (1 + NEAR)
    exact = (
        lines.join(estimated.where(~far).select("line"), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= least_sites)
    )
    return estimated.where(far).select("line").unionByName(exact.select("line"))


def _in_context(docs: DataFrame) -> DataFrame:
    """The lines of each document that are not blank, with their ``size`` and the
    lines ``before`` and ``after`` them, and the ``length`` of its text."""
    lines = F.filter(F.transform(F.split(_plain(F.col("text")), "\n"), lambda x: F.trim(x)), lambda x: x != "")
    hashed = docs.select(row_key().alias("doc"), F.length("text").alias("length"), lines.alias("lines")).withColumn(
        "lines", F.transform("lines", lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("size")))
    )
    around = F.transform(
        "lines",
        lambda x, i: F.struct(
            x["line"].alias("line"),
            x["size"].alias("size"),
            F.get("lines", i - 1)["line"].alias("before"),
            F.get("lines", i + 1)["line"].alias("after"),
        ),
    )
    return hashed.select("doc", "length", F.inline(around))


def _boilerplate(found: DataFrame) -> DataFrame:
    """Which spread lines (column ``line``) are boilerplate, from the spread lines of
    each document.  Equal texts count once."""
    texts = found.withColumn("text", F.col("doc.text")).dropDuplicates(["text"])
    spread = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["size"])
    lines = texts.select("length", spread.alias("spread"), F.inline("lines"))
    parts = lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("length").alias("length"), F.sum("spread").alias("spread")
    )
    # a line that is a whole text agrees with others that are
    alone = F.when(F.col("before").isNull() & F.col("after").isNull(), F.lit(0).cast("long"))
    sides = F.array(*[F.struct(F.lit(c).alias("side"), F.coalesce(c, alone).alias("beside")) for c in ("before", "after")])
    same = (
        lines.select("line", F.inline(sides))
        .where("beside is not null")
        .groupBy("line", "side", "beside")
        .agg(F.count(F.lit(1)).alias("same"))
        .groupBy("line")
        .agg(F.max("same").alias("same"))
    )
    differs = F.coalesce("same", F.lit(0)) < AGREEING * F.col("texts")
    return parts.join(same, "line", "left").where(differs | (F.col("spread") <= SPREAD_PART * F.col("length"))).select("line")


@any_names
def remove_spread_lines(
    docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES, most_removed: float = MOST_REMOVED
) -> DataFrame:
    """``docs`` with lines that spread over sites taken out of their texts.

    All rows and columns stay; ``n_chars``, where there is one, follows the text.
    Boilerplate goes from every document, however much of it that is.  If other
    spread lines are more than ``most_removed`` of what is left, the document is a
    copy that several sites carry: they stay, for document-level deduplication to
    judge.  Null and empty texts and blank lines stay as they are, documents with a
    null site share one, and an empty table gives an empty one."""
    spread = checkpointed(spread_lines(docs, site, least_sites))
    few = spread.count() <= BROADCAST
    found = checkpointed(
        _in_context(docs)
        .join(F.broadcast(spread) if few else spread, "line")
        .groupBy("doc")
        .agg(F.first("length").alias("length"), F.collect_list(F.struct("line", "size", "before", "after")).alias("lines"))
    )
    boilerplate = _boilerplate(found).withColumn("boilerplate", F.col("line"))
    marked = (
        found.select(F.col("doc").alias("_doc"), F.explode("lines.line").alias("line"))
        .join(F.broadcast(boilerplate) if few else boilerplate, "line", "left")
        .groupBy("_doc")
        .agg(F.collect_set("line").alias("_spread"), F.collect_set("boilerplate").alias("_boilerplate"))
    )

    def without(lines: str) -> Column:
        kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(lines, F.xxhash64(F.trim(_plain(line)))))
        return F.when(F.col("_spread").isNotNull(), F.array_join(kept, "\n"))

    joined = docs.withColumn("_doc", row_key()).join(marked, "_doc", "left")
    joined = joined.withColumns({"_kept": without("_spread"), "_rest": without("_boilerplate")})
    cleaned = F.when(F.length("_kept") >= (1 - most_removed) * F.length("_rest"), F.col("_kept")).otherwise(F.col("_rest"))
    return with_text(joined, F.coalesce(cleaned, F.col("text"))).select(*docs.columns)
