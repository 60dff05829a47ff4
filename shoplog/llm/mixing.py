"""Mixing sources to target weights by pivotal rounding.

A source's target says how often each of its documents is wanted: some whole times
and a fraction.  Rounding every fraction for itself would leave each source far from
its target.  Here documents are taken in pairs: one passes some of what is wanted of
its words to the other, at random in either direction, so that one of the two is
wanted a whole time or not at all, and the other goes on to the next pair.  The
words of a pair stay the same, and each document's chance stays what it was.

Documents are dealt into groups, each of which leaves one fraction over.  These are
rounded in groups again, up a tree with as many levels as the number of
documents has digits, more or less, until a source has one left."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplog.session import checkpointed

# Documents that are rounded one after another.
GROUP = 64
# No document is taken more often than this.
MOST = 3
# Up to this many sources are sent to all tasks.
BROADCAST = 100_000


def n_words(text: Column) -> Column:
    """The number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weights_in_turn(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Each ``source`` of ``docs`` with a ``weight``: those given, in turn, by the code
    points of the sources' names, null last.  Tasks sort a range of names each; only
    the sizes of the ranges are added up in one place."""
    placed = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    placed = checkpointed(placed.withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", before.alias("before"))
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    weight = F.element_at(F.lit(list(weights)), (rank % len(weights) + 1).cast("int"))
    return placed.join(parts, "part").select("source", weight.alias("weight"))


def targets(sizes: DataFrame, most: int = MOST) -> DataFrame:
    """Adds to sources (``source``, ``source_size``, ``weight``) the ``target`` of each.
    They share the sum of all sizes by weight; what would be above ``most`` times a
    source's size is shared among the others."""
    limit = F.col("source_size") * most
    total = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level = 0.0  # words for each unit of weight
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        held, weight = sizes.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (held or 0)) / weight if weight else level
        if higher <= level:
            return sizes.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(level)))
        level = higher


def _chance(*turns: Column) -> Column:
    """A number from 0 to 1 that hangs on ``turns`` alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*turns, F.lit("chance")), 11) / F.lit(float(1 << 53))


def _pair(state: Column, b: Column) -> Column:
    """Rounds one of two documents: the one that is left over so far and ``b``.  Words
    that are wanted of one pass to the other until one is wanted whole or not at all."""
    a = state["left"]
    up = F.least(a["size"] - a["wanted"], b["wanted"])  # what a can take over
    down = F.least(a["wanted"], b["size"] - b["wanted"])  # what it can pass on
    gains = _chance(a["turn"], b["turn"]) * (up + down) < down
    a_is_round = F.when(gains, a["size"] - a["wanted"] <= b["wanted"]).otherwise(a["wanted"] <= b["size"] - b["wanted"])
    taken = gains == a_is_round
    done, left = F.when(a_is_round, a).otherwise(b), F.when(a_is_round, b).otherwise(a)
    wanted = F.greatest(a["wanted"] + b["wanted"] - F.when(taken, done["size"]).otherwise(0), F.lit(0.0))
    left = F.struct(left["turn"].alias("turn"), F.least(wanted, left["size"]).alias("wanted"), left["size"].alias("size"), left["row"].alias("row"))
    return F.struct(left.alias("left"), F.concat(state["done"], F.array(F.struct(done["row"].alias("row"), taken.alias("taken")))).alias("done"))


def _rounded(documents: DataFrame) -> DataFrame:
    """Rounds the documents of each ``source`` and ``group`` in a row, in the order of
    their ``turn``.  One is ``left``, the others are ``done``."""
    grouped = documents.groupBy("source", "group").agg(F.sort_array(F.collect_list(F.struct("turn", "wanted", "size", "row"))).alias("all"))
    none = F.slice(F.transform("all", lambda x: F.struct(x["row"].alias("row"), F.lit(False).alias("taken"))), 1, 0)
    start = F.struct(F.element_at("all", 1).alias("left"), none.alias("done"))
    rest = F.slice("all", F.lit(2), F.greatest(F.size("all") - 1, F.lit(0)))
    return grouped.select("source", "group", F.aggregate(rest, start, _pair).alias("found")).select("source", "group", "found.*")


def mix(docs: DataFrame, weights: DataFrame | None = None, most: int = MOST, group: int = GROUP) -> DataFrame:
    """How often to take each document so that the words of all ``source``s come near
    their targets.

    ``weights`` has a ``weight`` for each ``source`` (by default those of
    ``weights_in_turn``); see ``targets``.  Returns for each row of ``docs`` its
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and how many
    ``copies`` to take: at most ``most``, and the same number as other documents of the
    source or one more.  A source is off its target by less than a document.  Reruns
    agree.  A null text has no words and a null source is one of its own.  Rows that
    repeat are decided one by one, and no documents give no rows."""
    sized = checkpointed(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("turn")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    weights = (weights or weights_in_turn(sized)).select(F.col("source").alias("of"), "weight")
    weighted = checkpointed(sizes.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    sources = targets(weighted, most).withColumnRenamed("source", "of")
    few, largest = sources.agg(F.count(F.lit(1)) <= BROADCAST, F.max("documents")).first()
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    row = F.struct("doc_id", "source", "size", "source_size", "target", F.floor(rate).alias("copies"))
    given = sized.join(F.broadcast(sources) if few else sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "source",
        "turn",
        ((rate - F.floor(rate)) * F.col("size")).alias("wanted"),
        F.col("size").cast("double").alias("size"),
        row.alias("row"),
        F.pmod(F.xxhash64("turn"), F.ceil(F.col("documents") / group)).alias("group"),
    )
    done = [given.where("wanted = 0").select("row", F.lit(False).alias("taken"))]
    left, groups = given.where("wanted > 0"), (largest or 0) / group
    while True:
        found = checkpointed(_rounded(left))
        done.append(found.select(F.inline("done")))
        left = found.select("source", "left.*", F.floor(F.col("group") / group).alias("group"))
        if groups <= 1:
            break
        groups /= group
    done.append(left.select("row", (_chance(F.col("turn")) < F.col("wanted") / F.col("size")).alias("taken")))
    columns = ["doc_id", "source", "size", "source_size", "target"]
    copies = (F.col("row.copies") + F.col("taken").cast("long")).alias("copies")
    return reduce(DataFrame.unionByName, done).select(*[F.col(f"row.{c}").alias(c) for c in columns], copies)
