"""Loading the shop's stored tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplog import schemas


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` with its declared schema (columns are
    pruned and filters pushed to the scan by Catalyst)."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    reader = spark.read
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    return reader.parquet(path)
