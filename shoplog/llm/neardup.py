"""Near-duplicate documents by one-permutation hashing.

A text is the set of its distinct word shingles.  One hash of each shingle serves
for the whole signature: its upper bits name a bin, and each bin keeps its least
hash.  Empty bins copy from others in an order fixed for each bin (optimal
densification), so short texts compare as well as long ones.  Signatures are cut
into bands, and texts that agree on a band meet in a bucket.

Texts with equal sets count once.  In a bucket, texts are not compared with each
other but with its hubs, the texts that meet the most others in all their buckets:
the original of many edited copies is closer to each of them than they are among
themselves.  So the number of pairs grows with the number of texts, not with the
square of a group.  What hubs leave apart is compared by how it differs from them:
a text that is unlike a hub can only be linked to texts that differ from the hub in
some of the same shingles, and the rare ones of these name the pairs.  Every link is
confirmed on the full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplog.llm.rows import any_names
from shoplog.llm.words import mixed, range_hashes, shingles, sliced, text_bytes, words
from shoplog.session import checkpointed

SHINGLE = 5
PERCENT = 80
BINS, BANDS = 128, 32
# Texts of a bucket that all others in it are compared with.  Buckets of up to one
# more text are compared in full.
HUBS = 8

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
# For each bin the order in which it looks for another one to copy from.
_ORDER = np.stack([np.random.default_rng(i).permutation(BINS) for i in range(BINS)], axis=1)


def text_sets(column: pa.Array, shingle: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text in ascending order.  A text with
    fewer words than a shingle has one for all of them; A-Z equal a-z."""
    found = words(*text_bytes(column), lower=True)
    all_of = shingles(found.hashes, shingle)
    begin, end = found.bounds[:-1], found.bounds[1:]
    short = range_hashes(found.hashes, begin, end)
    return [
        np.unique(all_of[a : b - shingle + 1]) if b - a >= shingle else short[i : i + (b > a)]
        for i, (a, b) in enumerate(zip(begin.tolist(), end.tolist()))
    ]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each set; an empty set has no value at all."""
    out = np.full((len(sets), BINS), _EMPTY)
    for row, values in enumerate(sets):
        bins = (values >> _BIN_SHIFT).astype(np.int64)
        # values ascend, so the first one of a bin is its least
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        out[row, bins[first]] = values[first]
    full = out.copy()
    rows = np.flatnonzero((out == _EMPTY).any(axis=1) & (out != _EMPTY).any(axis=1))
    for source in _ORDER:
        if not len(rows):
            break
        part = full[rows]
        full[rows] = part = np.where(part == _EMPTY, out[rows][:, source], part)
        rows = rows[(part == _EMPTY).any(axis=1)]
    return full


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    parts = signature.reshape(len(signature), BANDS, BINS // BANDS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for at in range(parts.shape[2]):
        key = mixed(key + parts[:, :, at])
    return key


def described(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``copy`` (a hash of the text), the number of shingles, a hash of
    the whole ``set`` (null if it is empty) and its ``bands``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in sliced(batch["text"]):
                rows = batch.slice(start, len(texts))
                sets = text_sets(texts, shingle)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                whole = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
                whole = mixed(whole + sizes.astype(np.uint64)).view(np.int64)
                keys = band_keys(signatures(sets)).view(np.int64)
                bounds = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS)
                yield pa.record_batch(
                    [rows["doc_id"], rows["copy"], pa.array(sizes), pa.array(whole, mask=sizes == 0),
                     pa.ListArray.from_arrays(bounds, pa.array(keys.ravel()))],
                    ["doc_id", "copy", "n_shingles", "set", "bands"],
                )

    given = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"), "text")
    return given.mapInArrow(describe, "doc_id long, copy long, n_shingles long, set long, bands array<long>")


def bucket_members(sets: DataFrame) -> DataFrame:
    """The sets (``set``) in buckets (``key``) that more than one set shares, and
    how many others each one ``met`` in all its buckets."""
    classes = sets.where(F.col("set").isNotNull()).groupBy("set").agg(F.first("bands").alias("bands"))
    members = classes.select("set", F.explode("bands").alias("key"))
    shared = members.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("size > 1")
    return checkpointed(shared.select("key", "set", F.sum("size").over(Window.partitionBy("set")).alias("met")))


def hub_pairs(members: DataFrame, hubs: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets, where ``b`` is one of the ``hubs`` hubs of a
    bucket of ``a``, and in how many ``buckets`` it is."""
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("met"), "set"))
    centres = members.withColumn("rank", rank).where(F.col("rank") <= hubs).select("key", F.col("set").alias("b"), F.col("met").alias("most"))
    before = (F.col("most") > F.col("met")) | ((F.col("most") == F.col("met")) & (F.col("b") < F.col("set")))
    pairs = members.join(centres, "key").where(before)
    return pairs.groupBy(F.col("set").alias("a"), "b").agg(F.count(F.lit(1)).alias("buckets"))


def confirmed(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets (``set``, ``shingles``) have ``percent`` of their union
    in common."""
    left = contents.select(F.col("set").alias("a"), F.col("shingles").alias("x"))
    right = contents.select(F.col("set").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - both
    sized = pairs.select("a", "b").join(left, "a").join(right, "b")
    return sized.where(100 * both >= percent * union).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The connected ``component`` (its least member) of every ``node`` in links
    ``a``, ``b``.  Each round links all neighbours of a node to the least of them,
    first the greater ones and then the others, until only stars are left: then no
    link has ``moved``.  Each half of a round shuffles the links once, by node."""
    least = F.min("b").over(Window.partitionBy("a"))
    edges = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    moved = True
    while moved:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.withColumn("least", F.least("a", least)).where("b > a")
        larger = larger.select(F.col("b").alias("a"), F.col("least").alias("b"), (F.col("least") != F.col("a")).alias("moved"))
        once = larger.repartition("a").groupBy("a", "b").agg(F.max("moved").alias("moved")).withColumn("least", least)
        stays = F.col("b") == F.col("least")
        edges = checkpointed(once.select(
            F.when(stays, F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"), (F.col("moved") | ~stays).alias("moved")
        ))
        moved = not edges.where("moved").isEmpty()
    roots = edges.select(F.col("b").alias("node")).distinct()
    return checkpointed(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    ))


def _apart(pairs: DataFrame, group: DataFrame) -> DataFrame:
    """The pairs whose sets are not in the same group yet."""
    return (
        pairs.join(group.select(F.col("node").alias("a"), F.col("component").alias("of_a")), "a", "left")
        .join(group.select(F.col("node").alias("b"), F.col("component").alias("of_b")), "b", "left")
        .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
        .select("a", "b")
    )


def _around_hubs(members: DataFrame, group: DataFrame, hubs: int) -> DataFrame:
    """Each ``set`` of the buckets that hubs left in several groups, with the first
    ``hub`` of its bucket and the groups of both (``component``, ``of_hub``)."""
    grouped = members.join(group.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    first = F.max(F.struct("met", F.bitwise_not("set").alias("turned"), "component"))
    split = grouped.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"), first.alias("first")
    ).where((F.col("size") > hubs + 1) & (F.col("low") != F.col("high")))
    split = split.select("key", F.bitwise_not("first.turned").alias("hub"), F.col("first.component").alias("of_hub"))
    return grouped.join(split, "key").where("set != hub").select("hub", "of_hub", "set", "component").distinct()


def pairs_beside_hubs(members: DataFrame, group: DataFrame, contents: DataFrame, percent: int, hubs: int) -> DataFrame:
    """Pairs ``a``, ``b`` that may be linked though ``a`` is unlike the first hub of
    a bucket they share and ``group`` has them apart.

    Let two sets of n and m shingles differ from the hub in c and d shingles.  They
    are linked if they differ from each other in at most r * (n + m) shingles, where
    r = (100 - percent) / (100 + percent).  So c and d have at least
    (c + d - r * (n + m)) / 2 shingles in common, which is more than none if one of
    the sets is unlike the hub.  With the differences of each set in the same order,
    rare ones first, the first common one leaves room for the others behind it."""
    of_set = contents.select("set", F.col("shingles").alias("x"))
    of_hub = contents.select(F.col("set").alias("hub"), F.col("shingles").alias("y"))
    both = _around_hubs(members, group, hubs).join(of_set, "set").join(of_hub, "hub")
    differing = F.concat(F.array_except("x", "y"), F.array_except("y", "x"))
    apart = checkpointed(both.select(
        F.monotonically_increasing_id().alias("id"), "hub", "set", "component", (F.col("component") != F.col("of_hub")).alias("unlike"),
        F.size("x").alias("n"), F.size("y").alias("of_hub"), F.size(differing).alias("d"), differing.alias("differing"),
    ))
    each = apart.select("id", "hub", F.explode("differing").alias("shingle")).select("id", F.xxhash64("hub", "shingle").alias("key"))
    shared = each.groupBy("key").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    ordered = each.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("often", "key"))).alias("common"))
    # those that no other set has come first; ``after`` counts from a shingle to the end
    placed = ordered.select("id", F.size("common").alias("k"), F.posexplode("common").alias("at", "one"))
    placed = placed.select("id", F.col("one.key").alias("key"), (F.col("k") - F.col("at")).alias("after")).join(apart.drop("differing", "hub"), "id")
    # what a set has in common with any other one that it is linked to, at least; one
    # like the hub is only compared with those unlike it
    near = F.col("unlike") | ((100 + percent) * F.col("after") >= percent * F.col("d"))
    far = 200 * F.col("after") >= (100 + percent) * F.col("d") - (100 - percent) * (F.col("n") + F.col("of_hub"))
    placed = checkpointed(placed.where(near & far).select("key", "set", "component", "unlike", "n", "d", "after"))
    a, b = placed.where("unlike").alias("a"), placed.alias("b")
    needed = (100 + percent) * (F.col("a.d") + F.col("b.d")) - (100 - percent) * (F.col("a.n") + F.col("b.n"))
    room = 2 * (100 + percent) * F.least("a.after", "b.after") >= needed
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component")) & room)
    return pairs.select(F.greatest("a.set", "b.set").alias("a"), F.least("a.set", "b.set").alias("b")).distinct()


def linked_sets(members: DataFrame, contents: DataFrame, percent: int, hubs: int = HUBS) -> DataFrame:
    """The ``component`` of each linked set (``node``).  Each set is compared with
    the hub it met most, then with the other hubs that it is not grouped with by
    then, and last with the sets that differ from a hub as it does."""
    pairs = checkpointed(hub_pairs(members, hubs))
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("buckets", "b")).alias("b"))
    group = components(confirmed(best, contents, percent))
    found = confirmed(_apart(pairs.join(best, ["a", "b"], "left_anti"), group), contents, percent)
    group = _joined(group, found)
    beside = checkpointed(confirmed(pairs_beside_hubs(members, group, contents, percent, hubs), contents, percent))
    return group if beside.isEmpty() else _joined(group, beside)


def _joined(group: DataFrame, links: DataFrame) -> DataFrame:
    """``group`` with more links; its groups are stars, which stand for the links
    found before."""
    return components(links.unionByName(group.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, hubs: int = HUBS) -> DataFrame:
    """Groups documents that are linked, directly or through others, by sets with at
    least ``percent`` of their union in common.

    Returns for each input row ``doc_id``, ``copy`` (the xxhash64 of its text),
    ``n_shingles``, ``component_id`` (the least id in its group) and ``kept`` (it
    has that id).  A text without words is linked with nothing.  Rows that repeat
    an id and a text share their result; a group of only null ids has a null
    component and keeps all its rows.  No documents give no rows."""
    sets = checkpointed(described(docs, shingle))
    members = bucket_members(sets)
    rows = sets.groupBy("set").agg(F.min(F.struct("doc_id", "copy")).alias("row"))
    wanted = rows.join(members.select("set").distinct(), "set").select("set", "row.doc_id", "row.copy")
    group = linked_sets(members, checkpointed(_contents(docs, wanted, shingle)), percent, hubs)

    least = sets.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("doc_id").alias("least"))
    joined = least.join(group.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    ids = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = joined.join(ids, "component").select("set", "component_id")
    component = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return sets.join(of_set, "set", "left").select(
        "doc_id", "copy", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _contents(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The shingles of the wanted sets, each from one row that has it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in sliced(batch["text"]):
                sets = text_sets(texts, shingle)
                bounds = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.record_batch([batch["set"].slice(start, len(texts)), pa.ListArray.from_arrays(bounds, values)], ["set", "shingles"])

    given = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("of"), "text")
    rows = given.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of") == F.col("copy"))).select("set", "text")
    return rows.mapInArrow(read, "set long, shingles array<long>").dropDuplicates(["set"])


@any_names
def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` that stay if each group of near duplicates keeps the one
    with the least id; all columns stay as they are."""
    kept = near_duplicates(docs, shingle, percent).where("kept").select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy")).distinct()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_copy"))
    return docs.join(kept, same, "left_semi")
