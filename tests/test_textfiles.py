"""Text files at exact paths: appended, replaced, and finished after a stop."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader
from shoplog.plans import jobs, queries


def lines_of(spark, rows):
    return spark.createDataFrame(rows, "path string, line string")


def content(folder):
    found = {}
    for top, folders, names in os.walk(folder):
        folders[:] = [f for f in folders if not f.startswith("_")]
        for name in names:
            if not name.startswith("."):
                with open(os.path.join(top, name), newline="") as file:
                    found[os.path.relpath(os.path.join(top, name), folder)] = sorted(file.read().split("\n"))
    return found


def test_the_dashboard_run_lists_only_report_files_on_the_driver(spark, scratch_dir, monkeypatch):
    """There is a log file for every second, but a report file for every hour."""
    listed = []
    text = DataFrameReader.text
    monkeypatch.setattr(DataFrameReader, "text", lambda self, paths, **given: listed.append(paths) or text(self, paths, **given))
    # a request body made up for the test
    rows = [(dt.datetime(2024, 11, 5, 9, 30, second), '{"action":"BUY","product":"Lamp","price":1,"route":"Home home"}') for second in range(5)]
    payloads = spark.createDataFrame(rows, "received_at timestamp, body string")
    found = jobs.requests_to_dashboard_job(payloads, f"{scratch_dir}/logs", f"{scratch_dir}/output", "2024-11-05", "2024-11-05")
    assert [tuple(r) for r in found.collect()] == [("Lamp", "Home", Decimal("5.00"))]
    assert listed == [f"{scratch_dir}/output"]


def test_requests_reach_the_dashboard(spark, scratch_dir):
    """Plain requests count as decoded ones do; what text loses stays lost."""
    t = dt.datetime(2024, 11, 5, 9, 30, 0, 5)
    # request bodies made up for the test
    lamp = '{"action":"BUY","product":"Lamp","price":10.10,"route":"Home home","agent":"Chrome"}'
    rows = [
        (t, lamp), (t, lamp), (t + dt.timedelta(days=3), lamp), (t + dt.timedelta(days=40), lamp),
        (t, '{"action":"BUY","product":"A | B","price":5,"route":"Home home","agent":"Chrome"}'),
        (t, '{"action":"BUY","price":2}'), (t, '{"action":"HOVER","product":"Lamp"}'), (t, "[]"), (t, None),
    ]
    payloads = spark.createDataFrame(rows, "received_at timestamp, body string")
    found = jobs.requests_to_dashboard_job(payloads, f"{scratch_dir}/logs", f"{scratch_dir}/output", "2024-11-05", "2024-11-30")
    assert [tuple(r) for r in found.collect()] == [
        ("A ", "5", None), ("Lamp", "Home", Decimal("30.30")), ("undefined", "undefined", Decimal("2.00"))
    ]
    assert sorted(f for f in os.listdir(f"{scratch_dir}/output") if f.endswith(".txt")) == [
        "2024110509.txt", "2024110809.txt", "2024121509.txt"
    ]
    with pytest.raises(ValueError):
        jobs.requests_to_dashboard_job(payloads, f"{scratch_dir}/x", f"{scratch_dir}/y", "2024-11-05", "soon")
    assert not os.path.exists(f"{scratch_dir}/x")
