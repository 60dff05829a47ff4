"""Byte-level BPE by forced boundaries.

A pair of neighbouring bytes that no vocabulary token contains can never end up
inside one token, so the text may be cut there whatever surrounds it.  Before a
space such a cut is also a boundary of the pre-tokenizer's pattern.  Texts are
cut at all of these places, the fragments are encoded on their own, each distinct
one once, and their ids are put end to end.  The result is that of encoding the
whole text, special tokens in it included."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.llm.words import sliced, text_bytes

# The pre-tokenizer's pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = (32, 9, 10, 11, 12, 13)
# White space of any kind that goes on for so long that the pattern would run out of
# stack.
LONG = 10_000
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)
# Distinct fragments that a worker remembers, and the longest one worth it.
FRAGMENTS = 600_000
LONGEST = 64


def _bytes_of_characters() -> dict[str, int]:
    """The vocabulary file writes printable bytes as themselves and the others,
    in order, as the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Ids and bytes of a byte-level BPE vocabulary (the content of a
    ``tokenizer.json`` whose ids are in the order of its merges)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        byte = _bytes_of_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.tokens = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        inside = np.zeros((256, 256), dtype=bool)
        for token in self.tokens.values():
            inside[list(token[:-1]), list(token[1:])] = True
        # [left, right]: a certain cut between the two bytes
        self.cuts = np.zeros((256, 256), dtype=bool)
        self.cuts[:, SPACES] = ~inside[:, SPACES]
        self.cuts[SPACES, :] = False
        self.known: dict[bytes, bytes] = {}

    def encode_text(self, text: str) -> np.ndarray:
        """The ids of a whole text.  Long white space is one piece for the pattern, but for
        its last character if text follows, and is encoded as that."""
        if len(text) < LONG:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        parts, at = [], 0
        for space in LONG_SPACE.finditer(text):
            ends = space.end() == len(text) or text.startswith(self.special, space.end())
            end = space.end() - (not ends)
            parts.append(self.encoding.encode_to_numpy(text[at : space.start()], allowed_special="all"))
            parts.append(np.array(self.encoding._encode_single_piece(text[space.start() : end]), dtype=np.uint32))
            at = end
        parts.append(self.encoding.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts)

    def encode_fragment(self, fragment: bytes) -> bytes:
        """The ids of one fragment as 32-bit integers."""
        ids = self.encode_text(fragment.decode()).astype("<i4").tobytes()
        if len(fragment) <= LONGEST:
            if len(self.known) >= FRAGMENTS:
                self.known.clear()
            self.known[fragment] = ids
        return ids

    def fragments(self, data: np.ndarray, bounds: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The fragments of all texts in ``data``, and the bounds of each text's
        fragments in that list."""
        at = np.flatnonzero(self.cuts[data[:-1], data[1:]]) + 1 if len(data) else np.zeros(0, np.int64)
        at = np.union1d(at, bounds)
        whole, edges = data.tobytes(), at.tolist()
        return [whole[a:b] for a, b in zip(edges, edges[1:])], np.searchsorted(at, bounds)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of each text's ids."""
        fragments, bounds = self.fragments(*text_bytes(column))
        known, fresh = self.known.get, self.encode_fragment
        parts = [known(f) or fresh(f) for f in fragments]
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4)])
        return np.frombuffer(b"".join(parts), dtype="<i4"), ends[bounds]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    """Kept for the life of a worker process."""
    return Vocabulary(content)


def read_vocabulary(docs: DataFrame, path: str) -> str:
    """The content of a vocabulary file, read by Spark so that it may lie in any
    store.  Its size is that of the vocabulary, whatever the corpus."""
    return docs.sparkSession.read.text(path, wholetext=True).first()[0]


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` (array) of each row's text.

    Null and empty texts have no ids.  Rows that repeat are encoded like any
    others, and no documents give no rows."""
    content = read_vocabulary(docs, vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(content)
        for batch in batches:
            for start, texts in sliced(batch["text"]):
                ids, bounds = words.encode(texts)
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.record_batch([batch["doc_id"].slice(start, len(texts)), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` (with ``ids``) and the ``decoded`` text of each row."""
    content = read_vocabulary(encoded, vocabulary_path)
    schema = encoded.drop("decoded").withColumn("decoded", F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(content)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                column = rows["ids"]
                ids, bounds = column.flatten().to_numpy(), np.cumsum([0, *(n or 0 for n in column.value_lengths().to_pylist())])
                texts = [words.decode(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "decoded"])

    return encoded.drop("decoded").mapInArrow(decode, schema)
