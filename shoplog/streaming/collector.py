"""The collector as a stream: request bodies appended to the hour-partitioned
event log as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplog.session import checkpointed

from shoplog import schemas
from shoplog.functions import timefmt
from shoplog.sources import payloads as P
from shoplog.streaming import common


def collect_batch(log_dir: str, rejects_dir: str):
    """foreachBatch handler: decodes a batch of bodies and writes events under
    (hour_key, batch) partitions and other bodies to the rejects table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = common.batch_tag(batch_id)
        checked = checkpointed(P.with_body_check(batch))
        f = P.decoded_columns()
        ts = F.date_trunc("second", F.col("received_at"))
        events = checked.where(F.col("reason").isNull()).select(
            "received_at",
            ts.alias("ts"),
            *[f[c].alias(c) for c in ("action", "agent", "product", "price", "route")],
            timefmt.hour_key(ts).alias("hour_key"),
            F.lit(tag).alias("run_id"),
        )
        rejects = checked.where(F.col("reason").isNotNull()).select(
            "received_at", "body", "reason", F.lit(tag).alias("run_id")
        )
        common.overwrite_own_partitions(events, log_dir, ["hour_key", "run_id"])
        common.overwrite_own_partitions(rejects, rejects_dir, ["run_id"])

    return handle


def collect_events_stream(
    spark: SparkSession,
    landing_dir: str,
    log_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Appends arriving request bodies to the event log, exactly once across
    restarts; bodies that are not JSON objects are set aside."""
    stream = common.landing_stream(spark, landing_dir, schemas.PAYLOADS, max_files_per_trigger)
    return common.start(stream, collect_batch(log_dir, rejects_dir), checkpoint_dir, trigger, "collect_events")
