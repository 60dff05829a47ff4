"""The operators applied to the stored tables, with production settings.

Each function takes ``(spark, tables_dir)`` and reads whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplog.llm import exact, language, lines, mixing, neardup, packing, passages, quality, sharding, tokens, toxicity
from shoplog.sources.tables import table

SHARDS = 16
TOXIC = 0.7


def default_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts: the older half of the documents is held in an index, the
    newer half arrives and is looked up in it."""
    docs = table(spark, tables_dir, "documents")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    held = F.col("doc_id").isNull() | (F.col("doc_id") <= F.lit(((low or 0) + (high or 0)) // 2))
    found = exact.deduplicate(docs.where(held), docs.where(~held))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 16 shards of equal bytes."""
    placed = sharding.shard_by_bytes(table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; its source is its host."""
    return quality.judge_quality(table(spark, tables_dir, "documents")).drop("text")


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that spread over sources, and how many
    characters each of them lost."""
    docs = table(spark, tables_dir, "documents").withColumn("n_chars_before", F.length("text"))
    cleaned = lines.remove_spread_lines(docs)
    return cleaned.select("doc_id", "text", (F.col("n_chars_before") - F.length("text")).alias("n_chars_removed"))


def token_digests(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them."""
    path = vocabulary_path or default_vocabulary()
    coded = tokens.decode_ids(tokens.encode_texts(table(spark, tables_dir, "documents"), path), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    docs = table(spark, tables_dir, "documents")
    return packing.pack(packing.text_pieces(docs, vocabulary_path or default_vocabulary()))


def _fold(parts: int) -> Column:
    """Which of ``parts`` equal parts of the documents a row belongs to."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % parts


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, tables_dir, "documents")
    model = language.fit(docs.where(_fold(5) != 0))
    return language.identify(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, learned from two thirds of the labels."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(toxicity.training_sample(docs, labels.where(_fold(3) != 1)))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, how many of them repeat earlier passages, and a
    digest of the words that are left."""
    found = passages.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", "     "), " "), "")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return neardup.near_duplicates(table(spark, tables_dir, "documents"), shingle=4).drop("copy")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2 and 3
    in turn."""
    mixed = mixing.mix(table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)
