"""Packing documents into training sequences of fixed length.

How many pieces there are of each length is all that a good packing depends on,
and that histogram is as small for any corpus.  A configuration says how many
pieces of which lengths share a sequence.  Choosing how often to use each one so
that all pieces are covered is a linear program with far too many columns to
list; multiplicative weights solve it, with a knapsack over the lengths' present
prices to find the next configuration.  Whole uses are kept, and the few pieces
that rounding leaves over go by best fit, the longest first.  Pieces then take
their places by their rank among those of their length, without a single task
seeing more than a share of them."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplog.llm import tokens
from shoplog.llm.rows import any_names
from shoplog.session import checkpointed

SEQUENCE = 1024
END = 2
# Part of a length that one step of the linear program covers at most.
STEP = 0.25
# A length's price is its size to this power (above 1: long pieces go first, as
# short ones still find room later) and falls by this part as it gets covered.
SIZE_POWER = 1.05
FALL = 0.05
# Pieces of one length that are ranked together.  More are dealt out in shares.
RANKED = 1000
_LENGTH_UNIT = 1 << 40

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def text_pieces(
    docs: DataFrame, vocabulary_path: str, sequence: int = SEQUENCE, end: int = END, with_ids: bool = False
) -> DataFrame:
    """Token ids of each text and then ``end``, cut where they exceed a sequence.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, if asked for,
    the ``ids``.  Of a text that is cut, the first piece takes the remainder and
    all others are full.  A null text is empty: one piece that holds ``end``."""
    content = tokens.read_vocabulary(docs, vocabulary_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.vocabulary(content).encode_text
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                rows = batch.slice(begin, 1000)
                out = []
                for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                    ids = np.append(encode(text or ""), end).astype("<u4")
                    edges = [0, *range(len(ids) % sequence or sequence, len(ids) + 1, sequence)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        out.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b]), ids[a:b].view("<i4") if with_ids else None))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), [f.type for f in schema])]
                yield pa.record_batch(columns, schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        + [("ids", pa.list_(pa.int32()))] * with_ids
    )
    columns = PIECE_COLUMNS + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, columns)


def best_configuration(prices: np.ndarray, lengths: np.ndarray, sequence: int) -> np.ndarray:
    """The lengths, with repeats, of the most valuable pieces that fit together."""
    value = np.zeros(sequence + 1)
    last = np.full(sequence + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(sequence + 1), "right")
    for room in range(int(lengths[0]), sequence + 1):
        n = fitting[room]
        worth = prices[:n] + value[room - lengths[:n]]
        last[room] = best = worth.argmax()
        value[room] = worth[best]
    chosen = []
    room = sequence
    while last[room] >= 0:
        chosen.append(last[room])
        room -= lengths[last[room]]
    return np.array(chosen)


def configurations(counts: dict[int, int], sequence: int, step: float = STEP) -> dict[tuple[int, ...], float]:
    """How often to use each configuration (a tuple of lengths, the longest
    first) so that all pieces are covered: a near-optimal fractional solution.

    Every step buys the configuration that is worth most at present prices, and
    the prices of the lengths in it fall exponentially as they get covered."""
    lengths = np.array(sorted(counts), dtype=np.int64)
    need = np.array([counts[x] for x in lengths], dtype=float)
    worth = lengths**SIZE_POWER
    covered = np.zeros(len(lengths))
    used: dict[tuple[int, ...], float] = {}
    while len(lengths):
        chosen, times = np.unique(best_configuration(worth * np.exp(-FALL * covered), lengths, sequence), return_counts=True)
        amount = (np.minimum(step, 1 - covered[chosen]) * need[chosen] / times).min()
        covered[chosen] += amount * times / need[chosen]
        key = tuple(np.repeat(lengths[chosen], times)[::-1].tolist())
        used[key] = used.get(key, 0.0) + amount
        left = covered < 1 - 1e-9
        if not left.all():
            lengths, need, worth, covered = (x[left] for x in (lengths, need, worth, covered))
    return used


def best_fit(pieces: list[int], sequence: int) -> list[list[int]]:
    """Packs each piece, the longest first, where it leaves the least room."""
    by_room: list[list[list[int]]] = [[] for _ in range(sequence + 1)]
    packed = []
    for length in sorted(pieces, reverse=True):
        room = next((r for r in range(length, sequence) if by_room[r]), sequence)
        bin_ = by_room[room].pop() if room < sequence else []
        if not bin_:
            packed.append(bin_)
        bin_.append(length)
        by_room[room - length].append(bin_)
    return packed


def plan(counts: dict[int, int], sequence: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and the whole number of sequences that use each; together
    they hold exactly ``counts`` pieces."""
    left = dict(counts)
    chosen: dict[tuple[int, ...], int] = {}
    for lengths, amount in configurations(counts, sequence).items():
        if times := int(amount + 1e-6):
            times = min([times, *(left[x] // lengths.count(x) for x in set(lengths))])
        if times:
            chosen[lengths] = times
            for x in lengths:
                left[x] -= times
    for bin_ in best_fit([x for x, n in left.items() for _ in range(n)], sequence):
        chosen[tuple(bin_)] = chosen.get(tuple(bin_), 0) + 1
    return list(chosen.items())


def places(packed: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Where the pieces of each length go, in order of their rank among them:
    from rank ``first`` on, ``each`` pieces to a sequence, beginning at ``offset``
    of sequence ``sequence``.  ``first`` has the length in its upper bits."""
    rows = []
    ranks: dict[int, int] = {}
    sequence = 0
    for lengths, times in packed:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            first = ranks.get(length, 0)
            rows.append((length * _LENGTH_UNIT + first, sequence, offset, each))
            ranks[length] = first + each * times
            offset += length * each
        sequence += times
    return np.sort(np.array(rows, dtype=[(c, "i8") for c in ("first", "sequence", "offset", "each")]), order="first")


@any_names
def pack(pieces: DataFrame, sequence: int = SEQUENCE, ranked: int = RANKED) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of 1 to ``sequence`` tokens
    (column ``length``; other columns stay).  Sequences are numbered from 0 and
    filled from offset 0 without gaps.  Pieces that are equal in all columns each
    get a place; no pieces give no rows."""
    pieces = checkpointed(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(plan(counts, sequence))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy(np.int64) * _LENGTH_UNIT + rank.to_numpy(np.int64)
        row = table[np.searchsorted(table["first"], key, "right") - 1]
        at = key - row["first"]
        return pd.DataFrame(
            {"sequence_id": row["sequence"] + at // row["each"], "offset": row["offset"] + at % row["each"] * length.to_numpy(np.int64)}
        )

    # ranks within shares of a length, on top of the shares before
    shares = F.lit([counts.get(length, 0) // ranked + 1 for length in range(1, sequence + 1)])
    share = F.pmod(F.xxhash64(*pieces.columns), F.element_at(shares, F.col("length").cast("int")))
    given = pieces.withColumn("_share", share)
    before = (
        given.groupBy("length", "_share")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_share")) - F.col("_n"))
        .drop("_n")
    )
    rank = F.row_number().over(Window.partitionBy("length", "_share").orderBy(*pieces.columns)) - 1
    return (
        given.withColumn("_rank", rank)
        .join(before, ["length", "_share"])
        .withColumn("_place", placed("length", F.col("_before") + F.col("_rank")))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )
