"""Hashes of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoplog.llm.words import text_bytes, words


def hashes(texts, lower=False):
    return words(*text_bytes(pa.array(texts, pa.string())), lower=lower).hashes.tolist()


def test_words_that_mirror_each_other_differ():
    """Two words of 4,096 letters in which a and b change places by the parity of each
    place's binary digits: their sums agree in hashes that weigh places by powers."""
    parity = [bin(i).count("1") % 2 for i in range(4096)]
    first, second = ("".join(letters[p] for p in parity) for letters in ("ab", "ba"))
    assert len(set(hashes([first, second, first[1:], second[1:]]))) == 4


def test_equal_words_have_equal_hashes():
    rng = np.random.default_rng(1)
    made = ["".join(rng.choice(list("abA é"), 5)) for _ in range(3000)]
    own = [w for text in made for w in text.split(" ") if w]
    found = hashes(made)
    assert len(found) == len(own) and len(set(zip(own, found))) == len(set(own)) == len(set(found))
    assert hashes(["Ab aB"], lower=True) == hashes(["ab ab"])
