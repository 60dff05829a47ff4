"""Forced-boundary BPE against the tokenizers library on whole texts."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplog.llm import tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR does not hold the vocabulary")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def words():
    with open(PATH, encoding="utf-8") as f:
        return tokens.Vocabulary(f.read())


PIECES = st.sampled_from(
    [" ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "　", " ", "\x85", "\x1f", "don't", "'s", "'", "!!", "é", "ça", "你好", "🙂", "the",
     "Theronre", "123", "<|endoftext|>", "<|endof", ".", ",", "\x00", "\x0b", "́", "²", "_"]
)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.lists(st.one_of(PIECES, st.text(max_size=3)), max_size=12).map("".join), max_size=4))
def test_ids_and_text_equal_the_library(library, words, texts):
    ids, bounds = words.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        own = ids[bounds[i] : bounds[i + 1]]
        want = library.encode(text, add_special_tokens=False).ids
        assert own.tolist() == want
        assert words.decode(own) == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("space", [" ", "\n", " \n\u3000", "\xa0"])
def test_long_white_space(library, words, space):
    long = space * (1_500_000 // len(space))
    for text in (f"word{long}word", long, f"{long} a{long}<|endoftext|>", f"a{long}\nb {space * 9_999}c"):
        assert words.encode_text(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_no_token_crosses_a_cut(words):
    for token in words.tokens.values():
        assert not any(words.cuts[a, b] for a, b in zip(token, token[1:]))
    assert words.cuts[ord("e"), ord(" ")]


def test_odd_rows(odd_docs, library):
    encoded = tokens.decode_ids(tokens.encode_texts(odd_docs, PATH), PATH)
    got = Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in encoded.collect())
    want = Counter()
    for r in odd_docs.collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        want[r["doc_id"], tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    assert got == want


def test_no_documents(no_docs):
    assert tokens.decode_ids(tokens.encode_texts(no_docs, PATH), PATH).count() == 0
