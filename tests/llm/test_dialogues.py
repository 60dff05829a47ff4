"""Repairs of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shoplog.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns):
    """The first fault of each ``(role, text)``."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].strip(" \t\n\x0b\f\r")
        out.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def cheapest(turns):
    """Cost, audit and repaired turns: the first sound conversation in order of cost
    and audit among all that edits can make."""
    found = faults(turns)
    waiting = [(0, "", 0, "", ())]
    done = set()
    while True:
        cost, audit, at, roles, kept = heapq.heappop(waiting)
        # what comes later with the same turns left and the same role due is no better
        if (at, roles[-1:], roles == "") in done:
            continue
        done.add((at, roles[-1:], roles == ""))
        body = roles[1:] if roles[:1] == "s" else roles
        if at == len(turns) and (not roles or (body and body == "ua" * (len(body) // 2))):
            return cost, audit, list(kept)
        wanted = "assistant" if body[-1:] == "u" else "user"
        heapq.heappush(waiting, (cost + 3, audit + "I", at, roles + wanted[0], (*kept, (wanted, ""))))
        if at == len(turns):
            continue
        heapq.heappush(waiting, (cost + 4, audit + "D", at + 1, roles, kept))
        if found[at] in ("blank", "duplicate"):
            continue
        role, text = turns[at]
        more = 3 * (found[at] == "truncated")
        heapq.heappush(waiting, (cost + 3 + more, audit + "R", at + 1, roles + wanted[0], (*kept, (wanted, text))))
        if role[:1] == wanted[0] or (role[:1] == "s" and not roles):
            heapq.heappush(waiting, (cost + more, audit + "K", at + 1, roles + role[0], (*kept, (role, text))))


def check(spark, rows):
    """Compares both tables with the search; the rows' turns are numbered in order."""
    report, repaired = dialogues.repair(spark.createDataFrame(rows, SCHEMA))
    of = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1])):
        of[conv].append((" " if role is None else role, " " if text is None else text))
    got = {r["conv_id"]: r for r in report.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in dialogues.digests(repaired).collect()}
    assert set(got) == set(of)
    for conv, turns in of.items():
        cost, audit, kept = cheapest(turns)
        row, found = got[conv], faults(turns)
        assert (row["cost"], row["audit"]) == (cost, audit), (turns, row)
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in turns]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        text = "\n".join(f"{r}:{t}" for r, t in kept)
        assert digests.get(conv) == (hashlib.sha256(text.encode()).hexdigest() if kept else None)


def test_repairs_are_the_cheapest(spark):
    # chat turns made up for the test
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Hello.", "And then", "Why?", " \t\n", "", None, "So it is!  \n", "Hello."]
    rows = []
    for conv in range(250):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv if conv else None, turn * 3, rng.choice(roles), rng.choice(texts) or rng.choice(["", "x."])))
    check(spark, rows)


def test_long_conversations_are_parsed_in_parts(spark, monkeypatch):
    """Turn numbers fall into several blocks."""
    monkeypatch.setattr(dialogues, "BLOCK_BITS", 3)
    rng = random.Random(4)
    rows = []
    for conv in range(6):
        for turn in range(rng.randint(20, 40)):
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.8 else rng.choice(["user", "assistant", "system"])
            rows.append((conv, turn, role, rng.choice([f"Turn {turn}.", f"Turn {turn}.", f"cut {turn}", "Same.", ""])))
    check(spark, rows)


def test_spans_do_not_change_a_repair(monkeypatch):
    rng = random.Random(5)
    turns = [("1", 0, 7, str(i), rng.choice("uas"), rng.choice(["", "", "truncated", "blank"]), 7) for i in range(50)]
    whole = list(dialogues.cheapest_repairs(dialogues.parsed_spans(iter(turns))))
    monkeypatch.setattr(dialogues, "SPAN", 4)
    assert len(list(dialogues.parsed_spans(iter(turns)))) == 13
    assert list(dialogues.cheapest_repairs(dialogues.parsed_spans(iter(turns)))) == whole


def test_numbers_missing_and_repeated(spark):
    rows = [(1, None, "user", "a."), (1, 4, "assistant", "b."), (1, 4, "assistant", "b."), (1, 9, "user", "c."), (2, None, "user", "a.")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("conv", "block", "place", "digest", "edits")})
    report, repaired = dialogues.repair(turns)
    got = {r["conv_id"]: (r["gaps"], r["duplicate"], r["illegal"], r["cost"], r["audit"]) for r in report.collect()}
    assert got == {1: (4, 1, 1, 7, "KKDKI"), 2: (0, 0, 0, 3, "KI")}
    ordered = repaired.orderBy("conv_id", "position").collect()
    assert [(r["role"], r["text"], r["edit"]) for r in ordered if r["conv_id"] == 2] == [("user", "a.", "K"), ("assistant", "", "I")]


def test_no_turns(spark):
    report, repaired = dialogues.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == dialogues.digests(repaired).count() == 0
