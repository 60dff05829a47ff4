"""Report files, the report store and the range report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from shoplog.operators import sales
from shoplog.plans import jobs
from shoplog.sources import reports


def report_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, value string")


def test_report_scan_dates_by_name_and_skips_undated(spark):
    rows = [
        ("output/n/2025030109.txt", 1, "2025/03/01 09|A|X|1.5"),
        ("output/n/20250301.txt", 1, "2025/03/02 10|A|X|2"),
        ("output/n/20250301-summary.txt", 1, "2025/03/01 10|A|X|2"),
        ("output/n/notes.txt", 1, "2025/03/01 09|A|X|3"),
        ("output/n/2025134000.txt", 1, "2025/03/01 09|A|X|3"),
        ("output/n/README.TXT", 1, "2025/03/01 09|A|X|3"),
        ("output/n/2025030109.txt.bak", 1, "2025/03/01 09|A|X|3"),
    ]
    got = sorted((r.file_path, r.report_date) for r in reports.report_scan(report_df(spark, rows)).collect())
    assert got == [
        ("output/n/20250301-summary.txt", dt.date(2025, 3, 1)),
        ("output/n/20250301.txt", dt.date(2025, 3, 1)),
        ("output/n/2025030109.txt", dt.date(2025, 3, 1)),
    ]


def test_report_lines_keep_four_fields_and_strip_white_space(spark):
    rows = [
        ("f.txt", 1, " 2025/03/01 09|A|X|85.94999999999999 \r"),
        ("f.txt", 2, "2025/03/01 09|A|X"),
        ("f.txt", 3, "2025/03/01 09|A|X|1|2"),
        ("f.txt", 4, ""),
        ("f.txt", 5, "2025/03/01 09|B|None|None"),
        ("f.txt", 6, "2025/03/01 09|C|X|abc "),
        ("f.txt", 7, "2025/03/01 09|D|X|1e2"),
    ]
    got = {r.line_no: (r.product, r.category, r.total_price) for r in reports.parse_report_lines(report_df(spark, rows)).collect()}
    assert got == {1: ("A", "X", D("85.95")), 5: ("B", "None", None), 6: ("C", "X", None), 7: ("D", "X", D("100.00"))}


def test_range_report_uses_file_date_not_label(spark):
    rows = [
        ("o/2025030109.txt", 1, "2025/03/02 09|Lamp|Home|1.5"),
        ("o/2025030209.txt", 1, "2025/03/02 09|Lamp|Home|2.5"),
        ("o/2025030309.txt", 1, "2025/03/03 09|Lamp|Home|4"),
    ]
    first, last = sales.validate_range("2025-03-01", "2025-03-01")
    kept = reports.dated_report_rows(report_df(spark, rows), first, last)
    assert [(r.report_date, r.total_price) for r in kept.collect()] == [(dt.date(2025, 3, 1), D("1.50"))]
    totals = sales.totals_by_product(reports.dated_report_rows(report_df(spark, rows), *sales.validate_range("2025-03-01", "2025-03-02")))
    assert [(r.product, r.total_price) for r in totals.collect()] == [("Lamp", D("4.00"))]


def _hourly(spark, rows):
    return spark.createDataFrame(rows, stores_hourly_schema())


def stores_hourly_schema():
    return "hour string, product string, category string, total_price decimal(28,2)"


def test_hourly_job_on_missing_folder_writes_nothing(spark, scratch_dir):
    out = jobs.run_hourly_sales_job(spark, f"{scratch_dir}/absent", f"{scratch_dir}/store")
    assert out.count() == 0


def test_hourly_job_reads_text_folder_and_is_idempotent(spark, scratch_dir):
    import os

    src = f"{scratch_dir}/processed_logs"
    os.makedirs(src)
    with open(f"{src}/20250301090000.txt", "w") as fh:
        fh.write("2025/03/01 09:00:00|BUY|Chrome|Lamp|10.1|Home home\n")
        fh.write("2025/03/01 09:10:00|BUY|Chrome|Lamp|10.1|Home details\n")
    with open(f"{src}/20250301090000.log", "w") as fh:
        fh.write("2025/03/01 09:00:00|BUY|Chrome|Lamp|99|Home home\n")
    first = [tuple(r) for r in jobs.run_hourly_sales_job(spark, src, f"{scratch_dir}/store").collect()]
    again = [tuple(r) for r in jobs.run_hourly_sales_job(spark, src, f"{scratch_dir}/store").collect()]
    assert first == again == [("2025/03/01 09", "Lamp", "Home", D("20.20"), dt.date(2025, 3, 1), "2025030109")]


def test_category_series_labels(spark):
    totals = spark.createDataFrame(
        [("B", "Books", D("85.95")), ("A", "Books", D("7.5")), ("Z", "Clothes", D("1234567.891")), ("N", "Clothes", None)],
        "product string, category string, total_price decimal(38,3)",
    )
    got = {r.category: [(p.product, p.label) for p in r.points] for r in sales.category_series(totals).collect()}
    assert got == {"Books": [("A", "7.50"), ("B", "85.95")], "Clothes": [("N", None), ("Z", "1234567.89")]}


def test_quarantine_and_archive_reruns_change_nothing(spark, scratch_dir):
    from shoplog.plans import jobs

    lines = report_df(spark, [
        ("logs/n/2025030109/a.txt", 1, "2025/03/01 09:00:00|BUY|Chrome|Lamp|10.1|Home home"),
        ("logs/n/2025030109/a.txt", 2, "junk"),
        ("logs/n/2025030109/a.txt", 3, "2025/03/01 09:00:01|BUY|Chrome|Rug|x|Home home"),
    ])
    for _ in range(2):
        bad = jobs.quarantine_job(lines, f"{scratch_dir}/events", f"{scratch_dir}/quarantine")
        assert sorted((r.line_no, r.parse_error) for r in bad.collect()) == [(2, "bad_timestamp"), (3, "bad_price")]
        assert [r.line_no for r in spark.read.parquet(f"{scratch_dir}/events").collect()] == [1]

    archive = report_df(spark, [
        ("o/2025030109.txt", 1, "2025/03/01 09|Lamp|Home|1.5"),
        ("o/2025030109.txt", 2, "2025/03/01 09|Lamp|Home|2"),
        ("o/notes.txt", 1, "2025/03/01 09|Lamp|Home|9"),
    ])
    rows = reports.dated_report_rows(archive)
    first = sorted(tuple(r) for r in jobs.import_report_archive(rows, f"{scratch_dir}/store").collect())
    again = sorted(tuple(r) for r in jobs.import_report_archive(rows, f"{scratch_dir}/store").collect())
    assert first == again == [(dt.date(2025, 3, 1), "2025/03/01 09", "Lamp", "Home", D("3.50"), "2025030109")]
