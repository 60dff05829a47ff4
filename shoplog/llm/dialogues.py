"""Repairing the structure of conversations.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn, or nothing at all.  Turns may be kept, given another role, deleted
or inserted, each at a cost, and the cheapest repair is found by weighted CYK parsing
over intervals: for every symbol of the grammar, a span of turns has one cell with
the least cost, and the least audit (a letter for each edit) among equal costs.
A symbol stands for a piece of a sound conversation by how it begins and ends, in
Chomsky normal form, so the pieces on both sides of any cut have symbols of their
own.  One cut is therefore as good as all, and spans are combined from the
bottom up, each with the one beside it: 1, 2, 4 turns and so on.

Cells need roles and faults only.  Spans of a long conversation are parsed by
different tasks, and their cells are combined afterwards; texts take part once the
edits are known."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplog.session import checkpointed

SPACES = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Turns are dealt to tasks in blocks of 2**10 turn numbers; spans have no more turns.
BLOCK_BITS = 10
SPAN = 1 << BLOCK_BITS
NO_TURN = -(1 << 63)
ROLES = ("user", "assistant")

# Pieces of a sound conversation by their first and last turn (u, a: user, assistant;
# with a system turn in front: s).  The empty piece is "".
SYMBOLS = ("", "uu", "ua", "au", "aa", "s", "su", "sa")
SOUND = ("", "ua", "sa")
NEXT = ("su", "ua", "au")
Cells = tuple[tuple[int, str] | None, ...]


def _joined(left: str, right: str) -> str | None:
    """The symbol of two pieces in a row, if they may follow each other."""
    if not left or not right:
        return left or right
    if right[0] == "s" or left[-1] + right[0] not in NEXT:
        return None
    return left[0] + right[-1]


_RULES = [
    (SYMBOLS.index(whole), x, y)
    for x, left in enumerate(SYMBOLS)
    for y, right in enumerate(SYMBOLS)
    if (whole := _joined(left, right)) is not None
]


def combined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    best: list[tuple[int, str] | None] = [None] * len(SYMBOLS)
    for whole, x, y in _RULES:
        a, b = left[x], right[y]
        if a is None or b is None:
            continue
        cost, now = a[0] + b[0], best[whole]
        if now is None or cost < now[0] or (cost == now[0] and a[1] + b[1] < now[1]):
            best[whole] = (cost, a[1] + b[1])
    return tuple(best)


# What can be inserted where there is no turn.
INSERTED: Cells = tuple(
    None if "s" in symbol else (INSERT * n, "I" * n) for symbol, n in zip(SYMBOLS, (0, 1, 2, 2, 1, 0, 0, 0))
)


def turn_cells(initial: str, fault: str) -> Cells:
    """The cells of one turn, with insertions on both sides of it."""
    one: dict[str, tuple[int, str]] = {"": (DELETE, "D")}
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault == "truncated" else 0
        one |= {"uu": (REROLE + more, "R"), "aa": (REROLE + more, "R")}
        if initial in ("s", "u", "a"):
            one[{"s": "s", "u": "uu", "a": "aa"}[initial]] = (more, "K")
    return combined(combined(INSERTED, tuple(one.get(s) for s in SYMBOLS)), INSERTED)


class Parse:
    """Combines the cells of spans that arrive in order.  Spans that are equally
    long, and stand beside each other, become one."""

    def __init__(self) -> None:
        self.spans: list[tuple[int, Cells]] = []

    def add(self, cells: Cells) -> None:
        size = 1
        while self.spans and self.spans[-1][0] == size:
            cells = combined(self.spans.pop()[1], cells)
            size *= 2
        self.spans.append((size, cells))

    def cells(self) -> Cells:
        whole = self.spans[-1][1]
        for _, cells in reversed(self.spans[:-1]):
            whole = combined(cells, whole)
        return whole


def _role() -> Column:
    return F.coalesce(F.col("role"), F.lit(" "))


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(" "))


def _given(turns: DataFrame) -> DataFrame:
    """Turns by conversation and block, with their ``place`` (turns without a number
    come first) and a ``digest`` that only turns of equal role and text share."""
    place = F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN))
    return turns.select(
        F.col("conv_id").cast("string").alias("conv"),
        F.shiftright(place, BLOCK_BITS).alias("block"),
        place.alias("place"),
        F.md5(F.concat(F.length(_role()).cast("string"), F.lit(":"), _role(), _text())).alias("digest"),
        _role().alias("role"),
        _text().alias("text"),
    )


def _facts(given: DataFrame) -> DataFrame:
    """What parsing needs to know of each turn, without its text, and the ``first``
    place in its conversation where the same was said."""
    trimmed = F.rtrim("text", F.lit(SPACES))
    ended = F.substring(trimmed, -1, 1).isin(".", "!", "?")
    fault = F.when(trimmed == "", "blank").when(~ended, "truncated").otherwise("")
    facts = given.select("conv", "block", "place", "digest", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    first = facts.groupBy(F.col("conv").alias("of"), F.col("digest").alias("same")).agg(F.min("place").alias("first"))
    return facts.join(first, F.col("conv").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same"))).drop("of", "same")


def _streamed(rows: DataFrame, keys: list[str], order: list[str], work: Callable, columns: dict[str, str]) -> DataFrame:
    """Applies ``work`` to an iterator over rows as tuples and takes rows of
    ``columns`` (names and types) from it.  Rows with equal ``keys`` come together and
    in ``order``; no task holds more than a batch of them."""
    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    types = [kinds[t] for t in columns.values()]

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], list(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        letters = 0
        for row in work(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            held.append(row)
            letters += sum(len(x) for x in row if isinstance(x, str))
            if len(held) == 5000 or letters > 1 << 22:
                yield batch(held)
                held, letters = [], 0
        if held:
            yield batch(held)

    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


FAULTS = ("blank", "duplicate", "truncated", "illegal")
SPAN_COLUMNS = {"conv": "string", "block": "long", "span": "long", "turns": "long"} | dict.fromkeys(FAULTS, "long")
SPAN_COLUMNS |= {"first": "string", "last": "string", "costs": "array<long>", "audits": "array<string>"}


def parsed_spans(turns: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each span of at most ``SPAN`` turns of a block: how many turns and
    faults it has, the roles at its ends, and its cells."""
    leaves: dict[tuple[str, str], Cells] = {}
    where = before = None
    for key, block in groupby(turns, key=lambda turn: turn[:2]):
        for span, own in groupby(enumerate(block), key=lambda turn: turn[0] // SPAN):
            parse, faults = Parse(), dict.fromkeys(FAULTS, 0)
            first = last = None
            size = 0
            for size, (_, (*_, place, digest, initial, fault, earliest)) in enumerate(own, 1):
                if fault != "blank" and (place > earliest or (where, before) == (key, (place, digest))):
                    fault = "duplicate"
                where, before = key, (place, digest)
                if fault:
                    faults[fault] += 1
                if last is None:
                    first = initial
                elif last + initial not in NEXT:
                    faults["illegal"] += 1
                last = initial
                if (initial, fault) not in leaves:
                    leaves[initial, fault] = turn_cells(initial, fault)
                parse.add(leaves[initial, fault])
            cells = parse.cells()
            yield *key, span, size, *faults.values(), first, last, [c and c[0] for c in cells], [c and c[1] for c in cells]


REPAIR_COLUMNS = {"conv": "string"} | dict.fromkeys(FAULTS, "long") | {"cost": "long", "audit": "string"}
REPAIR_COLUMNS |= {"blocks": "array<long>", "edits": "array<string>", "positions": "array<long>", "lead": "long"}


def cheapest_repairs(spans: Iterator[tuple]) -> Iterator[tuple]:
    """One row for each conversation, from its spans in order: its faults, its
    cheapest repair, and for each block of its turns the edits and how many turns the
    repaired conversation has before them.  ``lead`` is 1 if a system turn leads it."""
    for conv, own in groupby(spans, key=lambda span: span[0]):
        parse, faults = Parse(), dict.fromkeys(FAULTS, 0)
        turns: dict[int, int] = {}
        before = None
        for _, block, _, size, *counts, first, last, costs, audits in own:
            parse.add(tuple(None if c is None else (c, a) for c, a in zip(costs, audits)))
            turns[block] = turns.get(block, 0) + size
            for fault, count in zip(FAULTS, counts):
                faults[fault] += count
            faults["illegal"] += before is not None and before + first not in NEXT
            before = last
        cells = parse.cells()
        (cost, audit), symbol = min((cells[SYMBOLS.index(s)], s) for s in SOUND if cells[SYMBOLS.index(s)])
        letters = np.frombuffer(audit.encode(), dtype=np.uint8)
        given = np.flatnonzero(letters != ord("I"))
        # a block's edits end with its last turn; what is inserted behind goes to the next
        cuts = [0, *(given[np.cumsum(list(turns.values()))[:-1] - 1] + 1).tolist(), len(audit)]
        there = np.concatenate([[0], np.cumsum(letters != ord("D"))])
        edits = [audit[a:b] for a, b in zip(cuts, cuts[1:])]
        yield conv, *faults.values(), cost, audit, list(turns), edits, there[cuts[:-1]].tolist(), int(symbol[:1] == "s")


TURN_COLUMNS = {"conv": "string", "position": "long", "role": "string", "text": "string", "edit": "string"}


def edited_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns of repaired conversations: each block's first row has its edits, the
    others are its turns."""
    for (conv, _), block in groupby(rows, key=lambda row: row[:2]):
        *_, edits, position, lead = next(block)
        for edit in edits:
            role, text = (None, "") if edit == "I" else next(block)[4:6]
            if edit == "D":
                continue
            yield conv, position, role if edit == "K" else ROLES[(position - lead) % 2], text, edit
            position += 1


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of each conversation in ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``; further columns are not read).

    Turns are in order of ``turn``, those without one first.  A turn is *blank* if it is
    all white space, a *duplicate* if its role and text came earlier in the
    conversation, or *truncated* if it doesn't end in ``.``, ``!`` or ``?``; the first of
    these counts.  Blank turns and duplicates must go (cost 4, as for any turn).  A
    truncated turn that stays costs 3, a new role (user or assistant) 3, and an
    inserted turn without text 3.

    The first table has a row for each conversation: ``conv_id``, ``gaps`` (numbers
    that no turn has between the least and the greatest), how many turns have each
    fault, ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and
    ``audit``, the edits in order as letters (Keep, Rerole, Delete, Insert).  Of equally
    cheap audits it is the first in ASCII order.  The second has the repaired turns:
    ``conv_id``, ``position`` (from 0), ``role``, ``text`` and the letter of their ``edit``.

    A null role or text is a space, turns without a conversation form one of their own,
    and no turns give no rows.  Turns that share a number are ordered by a digest of
    role and text."""
    given = _given(turns)
    facts = _facts(given)
    spans = _streamed(
        facts.select("conv", "block", "place", "digest", "initial", "fault", "first"),
        ["conv", "block"], ["place", "digest"], parsed_spans, SPAN_COLUMNS,
    )
    found = checkpointed(_streamed(spans, ["conv"], ["block", "span"], cheapest_repairs, REPAIR_COLUMNS))

    key = F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id")
    number = F.when(F.col("place") != NO_TURN, F.col("place"))
    missing = F.max(number) - F.min(number) + 1 - F.count_distinct(number)
    gaps = given.groupBy(F.col("conv").alias("of")).agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
    report = found.join(gaps, F.col("conv").eqNullSafe(F.col("of"))).select(key, "gaps", *FAULTS, "cost", "audit")

    edits = found.select("conv", "lead", F.inline(F.arrays_zip("blocks", "edits", "positions")))
    edits = edits.select("conv", F.col("blocks").alias("block"), "edits", F.col("positions").alias("position"), "lead")
    rows = edits.unionByName(given, allowMissingColumns=True)
    order = ["conv", "block", "place", "digest", "role", "text", "edits", "position", "lead"]
    repaired = _streamed(rows.select(*order), ["conv", "block"], ["place", "digest"], edited_turns, TURN_COLUMNS)
    return report, repaired.select(key, "position", "role", "text", "edit")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation that has turns: of its turns as
    ``role:text``, joined by line feeds."""

    def hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for _, position, line in own:
                digest.update((b"\n" if position else b"") + line.encode())
            yield conv, digest.hexdigest()

    lines = repaired.select(F.col("conv_id").cast("string").alias("conv"), "position", F.concat("role", F.lit(":"), "text").alias("line"))
    found = _streamed(lines, ["conv"], ["position"], hashed, {"conv": "string", "sha256": "string"})
    return found.select(F.col("conv").cast(repaired.schema["conv_id"].dataType).alias("conv_id"), "sha256")
