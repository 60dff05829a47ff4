"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next one's documents, so a lost executor
or a stopped run costs one stage at most.  All but the last return the columns of
the documents table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplog.llm import language, lines, neardup, packing, passages
from shoplog.llm.queries import default_vocabulary
from shoplog.session import fresh_dir
from shoplog.sources.tables import table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are written in."""
    return language.keep_recognised(docs, language.fit(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that spread over many sources."""
    return lines.remove_spread_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return neardup.keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return passages.remove_repeats(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where the tokens of each document go in sequences of 1024."""
    return packing.pack(packing.text_pieces(docs, default_vocabulary()))


STAGES = [
    ("language", known_languages),
    ("boilerplate lines", without_boilerplate),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; returns what the last one wrote."""
    docs = table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
