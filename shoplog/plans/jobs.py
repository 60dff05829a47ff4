"""Batch jobs: each reads its input, does its work on the cluster, and writes a
store.  None of them collects data rows to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplog.session import checkpointed

from shoplog.functions import timefmt
from shoplog.operators import encoding
from shoplog.operators import events as ev
from shoplog.operators import interactions as I
from shoplog.operators import sales
from shoplog.plans import stores
from shoplog.plans.textfiles import read_text_files, write_text_files
from shoplog.sources import catalogs as C
from shoplog.sources import logs, reports
from shoplog.sources import payloads as P


def hourly_sales_job(lines: DataFrame, store_path: str, parsed_path: str | None = None) -> DataFrame:
    """The hourly batch job over log lines (``value`` column).

    Totals purchases per hour, product and category and writes them to the
    report store partitioned by report_date and hour_key, replacing only the
    hours produced; every other stored hour stays.  Rerunning on the same
    input gives the same store.  With ``parsed_path`` every parsed line, with
    its ``parse_error`` flag, is also written there, so purchases left out of
    the totals (no valid time) stay visible; the totals are then computed from
    that written table, so the lines are parsed once.  Without lines both tables
    stay as they are.  Returns the store read back, ordered."""
    spark = lines.sparkSession
    if lines.isEmpty():
        return sales.order_hourly(stores.read_hourly_reports(spark, store_path))
    parsed = ev.parse_events(lines)
    if parsed_path is not None:
        parsed.write.mode("overwrite").parquet(parsed_path)
        parsed = spark.read.parquet(parsed_path)
    dims = parsed.transform(ev.purchase_events).transform(ev.with_sales_dimensions)
    stores.write_hourly_reports(sales.hourly_totals(dims), store_path)
    return sales.order_hourly(stores.read_hourly_reports(spark, store_path))


def run_hourly_sales_job(
    spark: SparkSession, input_path: str, store_path: str, recursive: bool = False, parsed_path: str | None = None
) -> DataFrame:
    """One command taking input and output locations: reads the '*.txt' files
    of a log folder (a missing or empty folder writes nothing) and runs
    :func:`hourly_sales_job`."""
    lines = logs.read_log_folder(spark, input_path, recursive=recursive)
    return hourly_sales_job(lines, store_path, parsed_path)


def quarantine_job(processed: DataFrame, events_path: str, quarantine_path: str) -> DataFrame:
    """Parses the processed log once and writes clean events and malformed
    lines to two tables; each line lands in exactly one.  Both tables are
    replaced as a whole, so a rerun leaves them unchanged.  The parse is
    checkpointed so both writes read the same parsed rows without parsing twice.
    Returns the quarantine read back."""
    spark = processed.sparkSession
    parsed = checkpointed(ev.parse_events(processed))
    clean, bad = ev.split_quarantine(parsed)
    clean.write.mode("overwrite").parquet(events_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def import_report_archive(report_rows: DataFrame, store_path: str) -> DataFrame:
    """Loads dated report lines into the partitioned report store: one row per
    (report_date, hour, product, category) with the summed total.  A rerun
    replaces the same partitions.  Returns the store read back."""
    grouped = report_rows.groupBy("report_date", "hour", "product", "category").agg(
        F.sum("total_price").cast("decimal(28,2)").alias("total_price")
    )
    rows = grouped.withColumn("hour_key", F.translate("hour", "/ ", ""))
    stores.write_partitions(rows, store_path, ["report_date", "hour_key"], aggregated=True)
    spark = report_rows.sparkSession
    return stores.read_store(spark, store_path, stores.REPORT_STORE_SCHEMA).select(
        "report_date", "hour", "product", "category", "total_price", "hour_key"
    )


def store_range_report(spark: SparkSession, store_path: str, start: str, end: str) -> DataFrame:
    """The range report served from the partitioned report store: bounds are
    validated first, then only partitions dated in range are read."""
    first, last = sales.validate_range(start, end)
    rows = stores.read_hourly_reports(spark, store_path, first, last)
    return sales.totals_by_product(rows)


# --- the collector ------------------------------------------------------------


def collect_events_job(payloads: DataFrame, log_path: str, rejects_path: str, run_id: str) -> DataFrame:
    """The collector as a batch job: decodes request bodies and appends the
    events to the event log partitioned by hour_key; bodies that are not JSON
    objects go to the rejects table with their reason.

    Exactly once across restarts: each run writes under its own ``run_id``
    sub-partition with dynamic overwrite, so rerunning a stopped run replaces
    its partial output instead of appending a second copy, and other runs'
    rows are never touched.  Returns the event log read back."""
    checked = checkpointed(P.with_body_check(payloads))
    f = P.decoded_columns()
    ts = F.date_trunc("second", F.col("received_at"))
    events = checked.where(F.col("reason").isNull()).select(
        "received_at",
        ts.alias("ts"),
        *[f[c].alias(c) for c in ("action", "agent", "product", "price", "route")],
        timefmt.hour_key(ts).alias("hour_key"),
        F.lit(run_id).alias("run_id"),
    )
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "received_at", "body", "reason", F.lit(run_id).alias("run_id")
    )
    stores.write_partitions(events, log_path, ["hour_key", "run_id"])
    rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(
        rejects_path
    )
    spark = payloads.sparkSession
    return stores.read_event_log(spark, log_path)


def event_log_range(spark: SparkSession, log_path: str, first_hour: str, last_hour: str) -> DataFrame:
    """Events of hour keys first_hour..last_hour ('yyyyMMddHH', both included);
    only those hour partitions are listed and read."""
    return stores.read_event_log(spark, log_path, first_hour, last_hour)


# --- page tracking ------------------------------------------------------------


def append_log_lines(lines: DataFrame, logs_path: str, run: str | None = None) -> int:
    """Appends collector lines (``hour_key``, ``file_name``, ``line``) to the text files
    ``<hour_key>/<file_name>`` below ``logs_path``, as the collector does.  Naming the
    ``run`` lets a stopped one be finished without writing a line twice."""
    path = F.concat_ws("/", "hour_key", "file_name")
    return write_text_files(lines.select(path.alias("path"), "line"), logs_path, append=True, run=run)


def collector_log_files(payloads: DataFrame, logs_path: str, run: str | None = None) -> DataFrame:
    """The collector's text log: each body that is a JSON object becomes a line of its
    second's file.  Returns all lines of the log, read from the files."""
    append_log_lines(encoding.event_log_text(P.decode_with_bodies(payloads)), logs_path, run)
    return read_text_files(payloads.sparkSession, logs_path, depth=2)


def requests_to_dashboard_job(payloads: DataFrame, logs_path: str, reports_path: str, start: str, end: str) -> DataFrame:
    """From request bodies to the dashboard in one run: the collector's log files, the
    hourly report files totalled from them, and the totals per product and category of
    the report files dated from ``start`` to ``end``."""
    first, last = sales.validate_range(start, end)
    lines = collector_log_files(payloads, logs_path)
    write_report_text(sales.hourly_sales(lines), reports_path)
    return sales.totals_by_product(reports.read_report_folder(payloads.sparkSession, reports_path, first, last))


def track_interactions_job(interactions: DataFrame, logs_path: str) -> DataFrame:
    """From page interactions to collector log text: builds one request body for each
    interaction, stamps it with its receipt second and appends its line to
    ``<hour_key>/<yyyyMMddHHmmss>.txt`` below ``logs_path``.  Returns the lines
    (received_at, hour_key, file_name, line)."""
    lines = I.tracked_log_text(I.build_payloads(interactions))
    append_log_lines(lines, logs_path)
    return lines


# --- catalogue ----------------------------------------------------------------


def catalog_job(product_feeds: DataFrame, subject_feeds: DataFrame, listing_path: str, rejects_path: str) -> DataFrame:
    """Reads both feeds with declared shapes, writes the shop listing table
    (replacing the previous version) and sets documents that do not parse
    aside with their feed, doc_id and reason; a bad document never fails the
    job.  Returns the listing read back."""
    catalog = C.flat_catalog(product_feeds, "Clothes").unionByName(C.nested_catalog(subject_feeds, "Books"))
    C.catalog_listing(catalog).write.mode("overwrite").parquet(listing_path)
    rejects = C.catalog_doc_validation(product_feeds, subject_feeds)
    rejects.write.mode("overwrite").parquet(f"{rejects_path}/documents")
    # documents set aside, counted per feed and reason
    spark_ = product_feeds.sparkSession
    (
        spark_.read.parquet(f"{rejects_path}/documents")
        .groupBy("feed", "reason")
        .agg(F.count(F.lit(1)).alias("documents"))
        .write.mode("overwrite")
        .parquet(f"{rejects_path}/counts")
    )
    spark = product_feeds.sparkSession
    return spark.read.parquet(listing_path)


# --- text reports ---------------------------------------------------------------


def write_report_text(hourly: DataFrame, out_dir: str) -> None:
    """Writes the hourly report as text files, one per hour, named
    'yyyyMMddHH.txt', one 'hour|product|category|total' line per row."""
    lines = encoding.report_text_lines(hourly)
    write_text_files(lines.withColumnRenamed("file_name", "path"), out_dir)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the '*.txt' files of a folder with each file's name."""
    return read_text_files(spark, folder).select(F.col("path").alias("file_name"), F.col("value").alias("line"))
