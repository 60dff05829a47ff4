"""Words and word shingles of whole columns of text, as 64-bit hashes in numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Everything works on the buffers of an Arrow
string column, so no Python object is made per word.  A null text has no words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: the hash arrays take about 40 times as much
# memory.  A longer single text is still handled whole.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n (kept between calls)."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit is usable."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sliced(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, rows)`` slices of a string column of about ``most`` bytes."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(column), 0))
    start = size = 0
    for row, n in enumerate(lengths.tolist()):
        if size and size + n > most:
            yield start, column.slice(start, row - start)
            start, size = row, 0
        size += n
    if start < len(column):
        yield start, column.slice(start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and each row's bounds in
    them (one more than there are rows).  Null rows are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of the texts in ``data`` begin and end, and for each text
    the bounds of its words in those arrays."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # a text's first byte begins a word even if the text before it ends in one
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = ends[joined] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, bounds)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word between ``starts`` and ``ends``: the same for equal
    words and different for others, whatever the words."""
    edges = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = data[~_SPACE[data]]
    column = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(letters)])
    return column.dictionary_encode().indices.to_numpy()


def without_words(column: pa.Array, removed: np.ndarray) -> pa.Array:
    """The texts without the words for which ``removed`` is true.  Each goes with the
    white space after it."""
    data, bounds = text_bytes(column)
    starts, _, of_texts = word_places(data, bounds)
    # bytes from each word's first to the next word's, or to the end of the text
    ends = np.append(starts[1:], len(data))[: len(starts)]
    some = np.diff(of_texts) > 0
    ends[of_texts[1:][some] - 1] = bounds[1:][some]
    change = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(change, starts[removed], 1)
    np.add.at(change, ends[removed], -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    sizes = np.concatenate([[0], np.cumsum(kept)])[bounds]
    texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[kept]))
    return pc.if_else(pc.is_valid(column), texts, None).cast(column.type)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, from one running sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """Hashes of the words of consecutive texts, and for each text the bounds of
    its words."""

    hashes: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """All words of the texts in ``data``; ``lower`` folds A-Z to a-z first."""
    starts, ends, of_texts = word_places(data, bounds)
    letters = (_LOWER[data] if lower else data)[~_SPACE[data]]
    edges = np.concatenate([[0], np.cumsum(ends - starts)])
    # each letter is scrambled together with its place in the word, so that no two words
    # cancel out by their structure
    places = np.arange(len(letters), dtype=np.uint64) - np.repeat(edges[:-1], ends - starts).astype(np.uint64)
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(mixed((places << np.uint64(8)) + letters + np.uint64(1)), out=sums[1:])
    return Words(mixed(sums[edges[1:]] - sums[edges[:-1]]), of_texts)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words (also those across two texts)."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for j in range(1, n):
        out *= _STEP
        out += hashes[j : j + size]
    return mixed(out)
