"""Archived hourly report files: scanning, dating by file name, line parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplog.functions import numbers, text, timefmt


def report_scan(report_lines: DataFrame) -> DataFrame:
    """Lines of '*.txt' report files whose name starts with a valid
    'yyyyMMdd' date, with that ``report_date``.  Undated files ('notes.txt',
    'README.TXT', '2024134000.txt', '*.txt.bak') are skipped, not errors."""
    name = text.file_name(F.col("file_path"))
    dated = report_lines.select(
        "file_path", "line_no", "value", timefmt.date_from_file_name(name).alias("report_date")
    )
    return dated.where(name.endswith(".txt") & F.col("report_date").isNotNull())


def parse_report_line(value) -> dict:
    """Fields of a report line: outer white space stripped, split at '|'."""
    fields = text.split_pipes(text.strip_white_space(value))
    return {
        "n_fields": F.size(fields),
        "hour": text.piece(fields, 0),
        "product": text.piece(fields, 1),
        "category": text.piece(fields, 2),
        "total_price": numbers.parse_amount(text.piece(fields, 3), numbers.HOURLY_TOTAL_TYPE),
    }


def parse_report_lines(lines: DataFrame, keep=("file_path", "line_no")) -> DataFrame:
    """Four-field report lines as hour, product, category and total; lines with
    any other field count, empty lines included, give no row.  Keys stay text,
    so a printed 'None' stays 'None'; a bad total is NULL."""
    f = parse_report_line(F.col("value"))
    return lines.select(
        *keep, *[f[c].alias(c) for c in ("hour", "product", "category", "total_price")],
        f["n_fields"].alias("_n"),
    ).where(F.col("_n") == 4).drop("_n")


def dated_report_rows(report_lines: DataFrame, start=None, end=None) -> DataFrame:
    """Parsed lines of dated report files with start <= report_date <= end
    (both included, either bound optional).  The date comes from the file
    name, never from the line's own hour label."""
    scanned = report_scan(report_lines)
    if start is not None:
        scanned = scanned.where(F.col("report_date") >= F.lit(start))
    if end is not None:
        scanned = scanned.where(F.col("report_date") <= F.lit(end))
    return parse_report_lines(scanned, keep=("file_path", "line_no", "report_date"))


def read_report_folder(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Report lines straight from a folder of text files, dated by file name.
    The date filter is on ``_metadata.file_name``, so Spark lists every file
    but opens only those dated in range."""
    reader = spark.read.option("pathGlobFilter", "*.txt").option("lineSep", "\n")
    df = reader.text(path)
    name = F.col("_metadata.file_name")
    day = timefmt.date_from_file_name(name)
    df = df.select(F.col("_metadata.file_path").alias("file_path"), day.alias("report_date"), "value")
    df = df.where(F.col("report_date").isNotNull())
    if start is not None:
        df = df.where(F.col("report_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("report_date") <= F.lit(end))
    return parse_report_lines(df, keep=("file_path", "report_date"))


