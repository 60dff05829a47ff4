"""Declared schemas of the shop's tables; nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

LOG_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

PAYLOADS = T.StructType(
    [T.StructField("received_at", T.TimestampType()), T.StructField("body", T.StringType())]
)

INTERACTIONS = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("user_agent", T.StringType()),
    ]
)

REPORT_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

PRODUCT_FEEDS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SUBJECT_FEEDS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Stored hourly report rows; the store adds report_date and hour_key partitions.
HOURLY = "hour string, product string, category string, total_price decimal(28,2)"

TABLES = {
    "log_lines": LOG_LINES,
    "payloads": PAYLOADS,
    "interactions": INTERACTIONS,
    "report_lines": REPORT_LINES,
    "product_feeds": PRODUCT_FEEDS,
    "subject_feeds": SUBJECT_FEEDS,
}
