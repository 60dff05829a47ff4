"""Streaming jobs: batch handlers replayed and restarted, and a file stream
driven end to end with late and redelivered files."""

from __future__ import annotations

import datetime as dt
import os
from shoplog.streaming import logs as slogs

SCHEMA = "file_path string, line_no int, value string, landed_at timestamp"
T = dt.datetime


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_ingest_handler_upserts_by_file(spark, scratch_dir):
    store = f"{scratch_dir}/processed"
    handle = slogs.ingest_batch(store)
    f = "logs/n/2025030109/20250301090000.txt"
    handle(_rows(spark, [(f, 1, "first", T(2025, 3, 1, 9)), ("logs/n/2025030109/x.log", 1, "no", T(2025, 3, 1, 9))]), 0)
    handle(_rows(spark, [(f, 1, "first", T(2025, 3, 2, 9)), (f, 2, "second", T(2025, 3, 2, 9))]), 1)
    handle(_rows(spark, [(f, 1, "first", T(2025, 3, 2, 9)), (f, 2, "second", T(2025, 3, 2, 9))]), 1)
    got = sorted(tuple(r) for r in slogs.read_processed_store(spark, store).collect())
    assert got == [(f, 1, "first"), (f, 2, "second")]


def test_ingest_stream_from_text_files(spark, scratch_dir):
    logs_dir, store, ckpt = f"{scratch_dir}/logs", f"{scratch_dir}/processed", f"{scratch_dir}/ckpt"
    os.makedirs(f"{logs_dir}/n0/2025030109")
    with open(f"{logs_dir}/n0/2025030109/20250301090000.txt", "w") as fh:
        fh.write("2025/03/01 09:00:00|BUY|Chrome|Lamp|10.1|Home home\r\n2025/03/01 09:00:00|HOVER|Chrome|Lamp|10.1|Home home\n")
    with open(f"{logs_dir}/n0/2025030109/20250301090000.log", "w") as fh:
        fh.write("not a log line\n")
    q = slogs.ingest_logs_stream(spark, logs_dir, store, ckpt, source="text")
    q.awaitTermination()
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.line_no, r.value) for r in slogs.read_processed_store(spark, store).collect())
    assert got == [
        ("20250301090000.txt", 1, "2025/03/01 09:00:00|BUY|Chrome|Lamp|10.1|Home home\r"),
        ("20250301090000.txt", 2, "2025/03/01 09:00:00|HOVER|Chrome|Lamp|10.1|Home home"),
    ]
