"""The hourly report run on a schedule: once at start-up, then at every full
hour, each run recomputing the reports from every log file present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplog.plans import jobs
from shoplog.streaming import common


def scheduled_hourly_sales(
    spark: SparkSession, log_dir: str, store_dir: str, checkpoint_dir: str, every: str = "1 hour", recursive: bool = False
):
    """Starts the scheduled hourly job: a first run at start-up, also after a restart,
    and later ones at multiples of ``every`` (full hours), whether or not files have
    landed.  Each run reads every '*.txt' file in the folder and replaces the hours it
    produces, so a file of any age, and one that has changed, corrects its hour."""

    def run(_turn: DataFrame, _batch_id: int) -> None:
        jobs.run_hourly_sales_job(spark, log_dir, store_dir, recursive)

    return common.start(common.clock(spark), run, checkpoint_dir, {"processingTime": every}, "scheduled_hourly_sales")
