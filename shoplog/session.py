"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pins the session time zone to UTC.  Log times carry no zone and are UTC
    by convention; in a daylight-saving zone '02:30' would move to hour 03."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate and output tables below it so that lost executors
    never lose work.  Only a local-mode session without the setting gets a
    fresh folder of its own, which is then registered as its checkpoint dir."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="shoplog-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"shoplog-{label}-{uuid.uuid4().hex[:12]}")


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, its lineage cut,
    so that later stages reading it twice neither recompute it nor depend on
    executors that may be gone."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
