"""The processed log and the late corrections against brute-force Python
versions, on generated deliveries: redeliveries, shorter and longer copies,
repeated rows, non-*.txt files and lines of neighbouring hours."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplog.operators import sales
from shoplog.sources import logs

T0 = dt.datetime(2025, 3, 1, 9, 0, 0)
FILES = ["logs/n/2025030109/a.txt", "logs/n/2025030109/b.txt", "logs/n/2025030110/c.txt", "logs/n/2025030109/d.log"]
# Log lines made up for the test: two hours, two products, one hover.
VALUES = [
    "2025/03/01 09:10:00|BUY|Chrome|Lamp|10.1|Home home",
    "2025/03/01 09:50:00|BUY|Chrome|Rug|2|Home home",
    "2025/03/01 10:05:00|BUY|Safari|Lamp|1.25|Home details",
    "2025/03/01 10:06:00|HOVER|Safari|Lamp|1|Home home",
]
LANDINGS = [T0 + dt.timedelta(minutes=m) for m in (20, 55, 70, 130, 600)]

delivery = st.tuples(
    st.sampled_from(FILES),
    st.sampled_from(LANDINGS),
    st.lists(st.tuples(st.integers(1, 3), st.sampled_from(VALUES)), min_size=1, max_size=3),
)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(deliveries):
    rows = []
    first_value = {}
    for path, landed, lines in deliveries:
        for line_no, value in lines:
            # rows equal in (file_path, landed_at, line_no) are copies
            value = first_value.setdefault((path, landed, line_no), value)
            rows.append((path, line_no, value, landed))
            if line_no == 1:
                rows.append((path, line_no, value, landed))  # a repeated row in one delivery
    return rows


def _processed(rows, cutoff=None):
    rows = [r for r in rows if r[0].endswith(".txt") and (cutoff is None or r[3] <= cutoff)]
    latest = {}
    for path, _, _, landed in rows:
        latest[path] = max(latest.get(path, landed), landed)
    return {(p, n): v for (p, n, v, landed) in rows if landed == latest[p]}


def _hourly(processed):
    totals = {}
    for value in processed.values():
        t, action, _, product, price, route = value.split("|")
        if action != "BUY":
            continue
        key = (t[:13], product, route.split(" ")[0])
        totals[key] = totals.get(key, Decimal(0)) + Decimal(price)
    return totals


@SETTINGS
@given(st.lists(delivery, min_size=1, max_size=8))
def test_processed_log_matches_brute_force(spark, deliveries):
    rows = _rows(deliveries)
    df = spark.createDataFrame(rows, "file_path string, line_no int, value string, landed_at timestamp")
    got = {(r.file_path, r.line_no): r.value for r in logs.processed_log(df).collect()}
    assert got == _processed(rows)
    assert logs.processed_log(df).count() == len(got)


@SETTINGS
@given(st.lists(delivery, min_size=1, max_size=8))
def test_late_corrections_match_brute_force(spark, deliveries):
    rows = _rows(deliveries)
    df = spark.createDataFrame(rows, "file_path string, line_no int, value string, landed_at timestamp")
    final = _hourly(_processed(rows))
    expected = {}
    hours = {k[0] for k in final}
    for value in {r[2] for r in rows}:
        hours.add(value[:13])
    for hour in hours:
        cutoff = dt.datetime.strptime(hour, "%Y/%m/%d %H") + dt.timedelta(hours=1)
        first = {k: v for k, v in _hourly(_processed(rows, cutoff)).items() if k[0] == hour}
        fin = {k: v for k, v in final.items() if k[0] == hour}
        for key in set(first) | set(fin):
            if first.get(key) != fin.get(key):
                expected[key] = (first.get(key), fin.get(key), key in first, key in fin)
    got = {
        (r.hour, r.product, r.category): (r.first_total, r.final_total, r.in_first, r.in_final)
        for r in sales.late_corrections(df).collect()
    }
    assert got == expected
