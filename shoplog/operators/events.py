"""Parsing collector log lines into typed events, and checks on the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.functions import numbers, text, timefmt

BAD_TIMESTAMP = "bad_timestamp"
FIELD_COUNT = "field_count"
BAD_PRICE = "bad_price"

EVENT_FIELDS = ["ts", "action", "agent", "product", "price", "route"]


def _fields(ts, pieces, price_type: str) -> dict:
    price_text = text.piece(pieces, 4)
    price = numbers.parse_amount(price_text, price_type)
    parse_error = (
        F.when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.size(pieces) != 6, F.lit(FIELD_COUNT))
        .when(price.isNull(), F.lit(BAD_PRICE))
    )
    return {
        "ts": ts,
        "action": text.piece(pieces, 1),
        "agent": text.piece(pieces, 2),
        "product": text.piece(pieces, 3),
        "price_text": price_text,
        "price": price,
        "route": text.piece(pieces, 5),
        "parse_error": parse_error,
    }


def parse_events(lines: DataFrame, price_type: str = numbers.PRICE_TYPE) -> DataFrame:
    """Every line with its typed fields and a ``parse_error`` flag:
    'bad_timestamp', else 'field_count' (not six pieces), else 'bad_price',
    else NULL.  No line is dropped.

    The time parse and the split are produced once per line by a one-row
    ``inline`` (a Generate node): later filters such as ``action = 'BUY'`` or
    ``ts IS NOT NULL`` then read the parsed values instead of Catalyst pushing
    them below the projection with the split and the time parse copied in."""
    value = F.col("value")
    staged = lines.select(
        *lines.columns,
        F.inline(
            F.array(
                F.struct(
                    timefmt.parse_log_time(value).alias("_ts"),
                    text.split_pipes(F.substr(value, F.lit(20))).alias("_pieces"),
                )
            )
        ),
    )
    f = _fields(F.col("_ts"), F.col("_pieces"), price_type)
    return staged.select(
        *lines.columns,
        *[f[c].alias(c) for c in EVENT_FIELDS],
        f["parse_error"].alias("parse_error"),
    )


def is_purchase(action: str = "BUY"):
    """Whether a line's action is exactly ``action`` (case-sensitive, untrimmed)."""
    return F.col("action") == F.lit(action)


def purchase_events(events: DataFrame, action: str = "BUY") -> DataFrame:
    """Lines whose action is exactly ``action`` (case-sensitive, untrimmed)."""
    return events.where(is_purchase(action))


def with_sales_dimensions(events: DataFrame) -> DataFrame:
    """Adds the reporting ``hour`` ('yyyy/MM/dd HH') and ``category`` (route up
    to its first space) to purchases with a valid time."""
    return events.where(F.col("ts").isNotNull()).withColumns(
        {"hour": timefmt.hour_label(F.col("ts")), "category": text.first_word(F.col("route"))}
    )


def sales_dimensions(processed: DataFrame) -> DataFrame:
    """Timed purchase lines of the processed log with hour and category."""
    return (
        processed.transform(parse_events)
        .transform(purchase_events)
        .transform(with_sales_dimensions)
        .select("file_path", "line_no", "ts", "product", "price", "route", "hour", "category")
    )


def parse_error_summary(processed: DataFrame) -> DataFrame:
    """Number of lines per parse outcome, a clean line (NULL) included."""
    return (
        processed.transform(parse_events)
        .groupBy("parse_error")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def split_quarantine(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean events, quarantined lines): each parsed line lands in exactly one."""
    clean = parsed.where(F.col("parse_error").isNull()).drop("parse_error")
    bad = parsed.where(F.col("parse_error").isNotNull()).select(
        "file_path", "line_no", "value", "parse_error"
    )
    return clean, bad


def misfiled_lines(processed: DataFrame) -> DataFrame:
    """Lines whose own hour differs from the hour folder holding their file.
    The line's own time is the truth for reporting; this lists the mismatch."""
    parsed = processed.select(
        "file_path", "line_no", "value", timefmt.parse_log_time(F.col("value")).alias("ts")
    )
    return (
        parsed.where(F.col("ts").isNotNull())
        .select(
            "file_path",
            "line_no",
            "value",
            text.last_folder(F.col("file_path")).alias("folder_hour"),
            timefmt.hour_key(F.col("ts")).alias("line_hour"),
        )
        .where(F.col("folder_hour") != F.col("line_hour"))
    )


# Rows that one task of the delivery check gets, so that its memory stays the same
# however long the log is.
ROWS_PER_TASK = 250_000


def duplicate_deliveries(log_lines: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Files delivered more than once: delivery count, first and last delivery
    time, and distinct line numbers in the first and last delivery.

    Two aggregations, per delivery (file_path, landed_at) and then per file with
    ``min_by``/``max_by`` - no per-file list is ever collected, so a file delivered a
    million times is fine.  Most files have one line and one delivery, so adding up
    before the shuffle would only fill the memory of the tasks that read; the rows are
    dealt out first, to more tasks the more there are."""
    least = int(log_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, -(-log_lines.count() // rows_per_task))
    per_delivery = log_lines.select("file_path", "landed_at", "line_no").repartition(tasks, "file_path", "landed_at").groupBy(
        "file_path", "landed_at"
    ).agg(F.countDistinct("line_no").alias("lines"))
    return (
        per_delivery.repartition(tasks, "file_path")
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.min_by("lines", "landed_at").alias("first_lines"),
            F.max_by("lines", "landed_at").alias("last_lines"),
        )
        .where(F.col("deliveries") > 1)
    )
