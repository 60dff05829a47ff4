"""Streaming jobs over landed log deliveries: the processed store and the
hourly report store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplog import schemas
from shoplog.functions import text, timefmt
from shoplog.operators import events as ev
from shoplog.operators import sales
from shoplog.plans import stores
from shoplog.sources import logs
from shoplog.session import checkpointed
from shoplog.streaming import common

DELIVERY_COLUMNS = ["file_path", "line_no", "value", "landed_at"]


def file_group(path) -> "F.Column":
    """Partition group of a log file: the day of its hour folder
    ('logs/<node>/<yyyyMMddHH>/<file>' -> 'yyyyMMdd').  A redelivery has the
    same path, so all deliveries of one file share one group; day-sized
    groups keep partitions large enough to avoid a small-files problem."""
    return F.substring(text.last_folder(path), 1, 8)


def _arrived(batch: DataFrame) -> DataFrame:
    """'*.txt' delivery rows of a batch with the file's partition group."""
    return logs.txt_deliveries(batch.select(*DELIVERY_COLUMNS)).withColumn("file_group", file_group(F.col("file_path")))


def _delivered(batch: DataFrame) -> DataFrame:
    """The rows that arrived, copies within a delivery taken once.  Copies are equal
    rows, so an exact distinct finds them, without sorting the lines."""
    return _arrived(batch).distinct()


# --- the processed store -------------------------------------------------------


def _deliveries_stream(spark: SparkSession, landing_dir: str, source: str, max_files_per_trigger: int | None):
    """Delivery rows from ``landing_dir``: ``source="rows"`` reads landed
    Parquet rows of the log_lines shape, ``source="text"`` reads the
    collector's own '*.txt' files (recursively), numbering their lines."""
    if source == "text":
        return logs.text_file_stream(spark, landing_dir, max_files_per_trigger)
    return common.landing_stream(spark, landing_dir, schemas.LOG_LINES, max_files_per_trigger)


def ingest_batch(store_dir: str):
    """foreachBatch handler: lands a batch's deliveries in the processed store
    under (file_group, batch) partitions."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = F.lit(common.batch_tag(batch_id))
        rows, arrived = (x.withColumn("batch", tag) for x in (_delivered(batch), _arrived(batch)))
        common.overwrite_own_partitions(rows, store_dir, ["file_group", "batch"], counted=arrived)

    return handle


def ingest_logs_stream(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source: str = "rows",
):
    """Streams newly landed log deliveries into the processed store, once each.
    Non-'*.txt' files are ignored.  Read the store with
    :func:`read_processed_store`: a redelivered file replaces its earlier copy."""
    stream = _deliveries_stream(spark, landing_dir, source, max_files_per_trigger)
    return common.start(stream, ingest_batch(store_dir), checkpoint_dir, trigger, "ingest_logs")


def read_processed_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The processed log from the store: each file at its latest delivery."""
    schema = T.StructType(
        schemas.LOG_LINES.fields + [T.StructField("file_group", T.StringType()), T.StructField("batch", T.StringType())]
    )
    rows = stores.read_store(spark, store_dir, schema)
    return logs.processed_log(rows.select(*DELIVERY_COLUMNS))


# --- the hourly report store ------------------------------------------------------

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("hour", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("file_group", T.StringType()),
        T.StructField("hour_key", T.StringType()),
        T.StructField("day_key", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)
DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("hour_keys", T.ArrayType(T.StringType())),
        T.StructField("file_group", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)


def _values(single_column: DataFrame) -> list:
    """The values of a one-column DataFrame known to be small (a list of days)."""
    return [r[0] for r in single_column.collect()]


def hourly_batch(state_dir: str, report_dir: str):
    """foreachBatch handler keeping the hourly report store current.

    1. The batch's purchase lines go to ``purchases`` (partitioned by line day and
       batch), and each delivery with the hours it touches goes to
       ``deliveries`` (partitioned by file group and batch).
    2. Touched hours are the batch's own hours plus the hours of earlier
       deliveries of the same files (a redelivery replaces their lines).
    3. Each touched hour is recomputed from the purchases of every file's latest
       delivery and written with dynamic overwrite; other hours stay as they are.
       An hour left without sales (a shorter redelivery) is written as a
       tombstone row, which the store's reader drops.

    A delivery's rows may come in several batches: each of its lines counts once,
    however often and in whatever parts it arrives."""
    purchases_dir = f"{state_dir}/purchases"
    deliveries_dir = f"{state_dir}/deliveries"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = common.batch_tag(batch_id)
        # The batch is read once.  Of a line that is no purchase only its delivery is kept,
        # so all such lines of a delivery are copies.
        of_purchase = [F.when(ev.is_purchase(), F.col(c)).alias(c) for c in ("line_no", "ts", "action", "product", "price", "route")]
        seen = checkpointed(
            _arrived(batch)
            .transform(ev.parse_events)
            .select("file_path", "landed_at", "file_group", *of_purchase)
            .distinct()
            .withColumn("batch", F.lit(tag))
        )
        purchases = checkpointed(
            seen.transform(ev.purchase_events)
            .transform(ev.with_sales_dimensions)
            .withColumn("hour_key", timefmt.hour_key_of_label(F.col("hour")))
            .withColumn("day_key", F.substring("hour_key", 1, 8))
            .select(*PURCHASES_SCHEMA.names)
        )
        deliveries = seen.groupBy("file_path", "landed_at", "file_group", "batch").agg(
            F.collect_set(timefmt.hour_key(F.col("ts"))).alias("hour_keys")
        )
        common.overwrite_own_partitions(purchases, purchases_dir, ["day_key", "batch"])
        common.overwrite_own_partitions(deliveries, deliveries_dir, ["file_group", "batch"], counted=seen)

        # Day lists below are bounded by the calendar (one entry per day of the
        # log's span), not by data volume; they turn into partition filters so a
        # batch reads only the state of the days it touches, not all history.
        def deliveries_of(groups):
            return stores.read_store(spark, deliveries_dir, DELIVERIES_SCHEMA).where(F.col("file_group").isin(groups))

        batch_groups = _values(seen.select("file_group").distinct())
        batch_files = seen.select("file_path", "file_group").distinct()
        earlier = deliveries_of(batch_groups).where(F.col("batch") != tag)
        earlier_hours = earlier.join(batch_files, ["file_group", "file_path"], "left_semi").select(
            F.explode("hour_keys").alias("hour_key")
        )
        touched = checkpointed(
            purchases.select("hour_key")
            .unionByName(earlier_hours)
            .distinct()
            .withColumn("day_key", F.substring("hour_key", 1, 8))
        )
        touched_days = _values(touched.select("day_key").distinct())

        purchases_now = stores.read_store(spark, purchases_dir, PURCHASES_SCHEMA).where(F.col("day_key").isin(touched_days))
        # touched holds at most one row per hour of the log's span: safe to broadcast.
        in_touched = checkpointed(purchases_now.join(F.broadcast(touched), ["day_key", "hour_key"], "left_semi"))
        file_groups = _values(in_touched.select("file_group").distinct())
        # The current copy of each file: the lines of its latest delivery.
        latest = (
            deliveries_of(file_groups)
            .join(in_touched.select("file_path").distinct(), "file_path", "left_semi")
            .groupBy("file_path")
            .agg(F.max("landed_at").alias("landed_at"))
        )
        current = in_touched.join(latest, ["file_path", "landed_at"]).dropDuplicates(["file_path", "line_no"])
        hourly = checkpointed(sales.hourly_totals(current))  # read twice: for its rows and for its hours
        stores.write_hourly_reports_replacing(hourly, touched, report_dir)

    return handle


def hourly_sales_stream(
    spark: SparkSession,
    landing_dir: str,
    report_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    source: str = "rows",
):
    """Keeps the hourly report store current as log deliveries land.

    No watermark: a file landing weeks late corrects its hour.  A redelivered
    file replaces its earlier copy and is never counted twice.  Each batch
    rewrites only the hours it touches; replays and restarts converge to the
    same store."""
    stream = _deliveries_stream(spark, landing_dir, source, max_files_per_trigger)
    return common.start(stream, hourly_batch(state_dir, report_dir), checkpoint_dir, trigger, "hourly_sales")
