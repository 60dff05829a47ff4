"""Finding periodic runs: stretches of words that repeat themselves at once.

Every run has a root, the shortest stretch it repeats, that is a Lyndon word (less
than all its own suffixes) under some order of the words or under the reverse
order, and that is the longest Lyndon word where it begins.  The first phase of a
suffix sorter finds these longest Lyndon words directly: it groups suffixes by
them, from the greatest group to the least, and never has to sort suffixes
completely.  Each root is then extended to both sides for as long as words one period
apart are equal, which gives the run.

In a run of 12 words or more, all words lie in stretches of six that the text has twice.
Only parts of texts that consist of such stretches are searched, so ordinary prose
costs a hash a word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.llm.words import mixed, shingles, sliced, text_bytes, without_words, word_codes, word_places

LEAST = 12


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each place of a
    sequence of ranks (whole numbers from 0, none left out).

    Places are grouped by the longest Lyndon word known to begin there, at first one
    rank.  The greatest group is final.  Each of its places lengthens the word of
    the nearest place before it that is not final yet; places lengthened equally
    often leave their group for a new one just above it."""
    groups = max(ranks) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    group_of = list(ranks)
    length = [1] * groups
    below = list(range(-1, groups - 1))
    above = list(range(1, groups + 1))
    # leads from a final place towards the nearest one before it that is not
    before = list(range(-1, len(ranks) - 1))
    final = bytearray(len(ranks) + 1)  # its last byte, at -1, stays 0
    found = [0] * len(ranks)
    group = groups - 1
    while group >= 0:
        size = length[group]
        own = [x for x in members[group] if group_of[x] == group]
        for place in own:
            found[place] = size
            final[place] = 1
        lengthened: dict[int, int] = {}
        for place in own:
            to = before[place]
            while final[to]:
                to = before[to]
            at = place
            while at != to:  # later searches take the short way
                before[at], at = to, before[at]
            if to >= 0:
                lengthened[to] = lengthened.get(to, 0) + 1
        if len(lengthened) == 1:
            moves = [(group_of[to], times, to) for to, times in lengthened.items()]
        else:
            moves = sorted((group_of[to], -times, to) for to, times in lengthened.items())
            moves = [(old, -times, to) for old, times, to in moves]
        last = None
        for old, times, to in moves:
            # the more often lengthened, the greater: those come first, and each new
            # group goes right above the old one, below those made before it
            if last != (old, times):
                last = (old, times)
                new = len(length)
                length.append(length[old] + times * size)
                members.append([])
                up = above[old]
                above.append(up)
                below.append(old)
                above[old] = new
                below[up] = new
            members[new].append(to)
            group_of[to] = new
        group = below[group]
    return found


def runs_of(words: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run of ``least`` words or more in a
    sequence of numbered words: it has its period twice at least, and no word beside
    it continues it.  In order of start, then period."""
    ranks = np.unique(words, return_inverse=True)[1]
    codes = ranks.tolist()
    found = set()
    for order in (codes, (ranks.max() - ranks).tolist()):
        ends: dict[int, int] = {}  # where the last run of each period ends
        for place, period in enumerate(lyndon_lengths(order)):
            end = place + period
            if ends.get(period, 0) >= end:
                continue
            start = place
            while end < len(codes) and codes[end] == codes[end - period]:
                end += 1
            while start and codes[start - 1] == codes[start - 1 + period]:
                start -= 1
            if end - start >= 2 * period:
                ends[period] = end
                if end - start >= least:
                    found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_parts(codes: np.ndarray, bounds: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """``(text, begin, end)`` of the parts of texts that may hold runs.  A run of
    ``least`` words or more is equal to itself one period on over half of these at
    least, so it consists of stretches of that length that its text has twice."""
    size = least // 2
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(codes) < least:
        return []
    whole = text_of[: len(codes) - size + 1] == text_of[size - 1 :]
    keys = mixed(shingles(mixed(codes.astype(np.uint64)), size) + text_of[: len(whole)].astype(np.uint64))
    order = np.argsort(keys[whole])
    places = np.flatnonzero(whole)[order]
    same = np.diff(keys[places]) == 0
    change = np.zeros(len(codes) + 1, dtype=np.int32)
    twice = np.zeros(len(whole), dtype=bool)
    twice[places[1:][same]] = twice[places[:-1][same]] = True
    begins = np.flatnonzero(twice)
    change[begins] += 1
    change[begins + size] -= 1
    inside = np.cumsum(change[:-1]) > 0
    edges = np.zeros(len(codes) + 1, dtype=bool)
    edges[1:-1] = (inside[1:] != inside[:-1]) | (text_of[1:] != text_of[:-1])
    edges[[0, -1]] = True
    edges = np.flatnonzero(edges)
    parts = np.stack([text_of[edges[:-1]], edges[:-1], edges[1:]], axis=1)
    return parts[inside[edges[:-1]] & (np.diff(edges) >= least)].tolist()


def collapse_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``docs`` without the repetitions of periodic runs of ``least`` words or more.

    Words are those between white space, compared unchanged.  Of each run, the words
    of its first period stay and the others go.  All rows and columns stay, with ``text`` (and ``n_chars``)
    changed and ``runs`` added: an array of ``start`` (number of the first word, from
    0), ``length`` and ``period`` in order of start, then period, as found in the text
    as given.  A null text stays null and has no runs; rows that repeat are treated
    alike, and no documents give no rows.  Nothing is shuffled."""
    columns = [c for c in docs.columns if c != "runs"]
    kind = "array<struct<start:bigint,length:bigint,period:bigint>>"
    out = docs.select(*columns).withColumn("runs", F.lit(None).cast(kind)).schema
    struct = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, column in sliced(batch["text"]):
                data, bounds = text_bytes(column)
                starts, ends, of_texts = word_places(data, bounds)
                codes = word_codes(data, starts, ends)
                found: list[list[dict[str, int]]] = [[] for _ in range(len(column))]
                removed = np.zeros(len(codes), dtype=bool)
                for text, begin, end in repeating_parts(codes, of_texts, least):
                    for start, length, period in runs_of(codes[begin:end], least):
                        removed[begin + start + period : begin + start + length] = True
                        found[text].append({"start": int(begin + start - of_texts[text]), "length": length, "period": period})
                rows = batch.slice(first, len(column))
                values = dict(zip(columns, rows.columns))
                if removed.any():
                    values["text"] = without_words(column, removed)
                    if "n_chars" in values:
                        values["n_chars"] = pc.utf8_length(values["text"]).cast(rows["n_chars"].type)
                values["runs"] = pa.array(found, pa.list_(struct))
                yield pa.record_batch(list(values.values()), list(values))

    return docs.select(*columns).mapInArrow(search, out)
