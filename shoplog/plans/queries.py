"""The named queries over a folder of the shop's stored tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs
that write stores put them in a fresh folder under the cluster's shared
checkpoint folder and return what they wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shoplog.operators import events as ev
from shoplog.operators import interactions as I
from shoplog.operators import products, sales
from shoplog.plans import jobs
from shoplog.session import fresh_dir, use_utc
from shoplog.sources import catalogs as C
from shoplog.sources import logs, reports
from shoplog.sources.tables import table

# Default parameters of the parameterised queries.
REPORT_RANGE = ("2024-09-01", "2024-09-30")  # a month of the report archive
LOG_RANGE = ("2024-11-08", "2024-11-14")  # a week of the click log
WHOLE_LOG = ("2024-11-01", "2024-12-31")  # both months of the click log
AS_OF_CUTOFF = "2024-12-01 00:00:00"  # an hourly run at the start of December
PREVIEW_ROWS = 5


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return logs.processed_log(table(spark, tables_dir, "log_lines"))


# --- the processed log and its checks -------------------------------------


def processed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines of every '*.txt' log file after all deliveries."""
    return _processed(spark, tables_dir)


def log_scan(spark: SparkSession, tables_dir: str, folder: str = "logs", recursive: bool = True) -> DataFrame:
    """Lines of one folder of the processed log, optionally recursive."""
    return logs.log_scan(_processed(spark, tables_dir), folder, recursive)


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every processed line with typed fields and a parse_error flag."""
    return ev.parse_events(_processed(spark, tables_dir))


def parse_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed lines counted per parse outcome."""
    return ev.parse_error_summary(_processed(spark, tables_dir))


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines whose action is exactly 'BUY'."""
    return ev.purchase_events(ev.parse_events(_processed(spark, tables_dir)))


def sales_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed purchase lines with reporting hour and category."""
    return ev.sales_dimensions(_processed(spark, tables_dir))


def misfiled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose own hour differs from their file's hour folder."""
    return ev.misfiled_lines(_processed(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files delivered more than once."""
    use_utc(spark)
    return ev.duplicate_deliveries(table(spark, tables_dir, "log_lines"))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes clean events and quarantined lines; returns the quarantine."""
    processed = _processed(spark, tables_dir)
    out = fresh_dir(spark, "quarantine")
    return jobs.quarantine_job(processed, f"{out}/events", f"{out}/quarantine")


# --- hourly sales -----------------------------------------------------------


def hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase totals per hour, product and category (decimal)."""
    return sales.hourly_sales(_processed(spark, tables_dir))


def hourly_sales_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase totals per hour, product and category in double arithmetic."""
    return sales.hourly_sales_double(_processed(spark, tables_dir))


def hourly_preview(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n rows of the ordered hourly report."""
    return sales.preview_hourly(sales.hourly_sales(_processed(spark, tables_dir)), n)


def hourly_sales_as_of(spark: SparkSession, tables_dir: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """The hourly report a scheduled run at ``cutoff`` produces."""
    use_utc(spark)
    lines = table(spark, tables_dir, "log_lines")
    return sales.hourly_sales(logs.processed_log_as_of(lines, cutoff))


def late_sales_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly totals that changed after their first scheduled report."""
    use_utc(spark)
    return sales.late_corrections(table(spark, tables_dir, "log_lines"))


def range_totals_from_logs(
    spark: SparkSession, tables_dir: str, start: str = LOG_RANGE[0], end: str = LOG_RANGE[1]
) -> DataFrame:
    """Totals per product and category for a date range, from raw logs."""
    sales.validate_range(start, end)
    return sales.range_totals(sales.hourly_sales(_processed(spark, tables_dir)), start, end)


def hourly_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly batch job into an empty report store, read back (the parsed
    lines, malformed ones included, are written beside it)."""
    out = fresh_dir(spark, "hourly-job")
    return jobs.hourly_sales_job(_processed(spark, tables_dir), f"{out}/reports", f"{out}/parsed")


# --- products ---------------------------------------------------------------


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every product was hovered, opened and bought; catalogue products
    that nobody touched are there too."""
    clothes, subjects = _feeds(spark, tables_dir)
    catalog = C.flat_catalog(clothes).unionByName(C.nested_catalog(subjects))
    return products.product_funnel(ev.parse_events(_processed(spark, tables_dir)), catalog)


def sold_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases logged at another price than the catalogue showed at that time: the
    collector trusts the price that the browser sends."""
    feeds = _feeds(spark, tables_dir)[0]
    listings = C.flat_catalog(feeds).join(feeds.select("doc_id", "fetched_at"), "doc_id")
    return products.sold_price_check(ev.sales_dimensions(_processed(spark, tables_dir)), listings)


def weekly_bestsellers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each category's best-selling products per week, with their rank the week before."""
    return products.weekly_bestsellers(sales.hourly_sales(_processed(spark, tables_dir)), n)


def title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose sales are split over several spellings of their title."""
    return products.title_variants(ev.sales_dimensions(_processed(spark, tables_dir)))


# --- archived report files --------------------------------------------------


def _report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, tables_dir, "report_lines")


def report_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of dated '*.txt' report files with their report_date."""
    return reports.report_scan(_report_lines(spark, tables_dir))


def parse_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-field report lines of every file, parsed."""
    return reports.parse_report_lines(_report_lines(spark, tables_dir))


def date_range_filter(
    spark: SparkSession, tables_dir: str, start: str = REPORT_RANGE[0], end: str = REPORT_RANGE[1]
) -> DataFrame:
    """Parsed lines of report files dated in the range (by file name)."""
    first, last = sales.validate_range(start, end)
    rows = reports.dated_report_rows(_report_lines(spark, tables_dir), first, last)
    return rows.select("file_path", "line_no", "report_date", "hour", "product", "category", "total_price")


def date_range_report_job(
    spark: SparkSession, tables_dir: str, start: str = REPORT_RANGE[0], end: str = REPORT_RANGE[1]
) -> DataFrame:
    """The dashboard request: totals per product and category in the range."""
    first, last = sales.validate_range(start, end)
    rows = reports.dated_report_rows(_report_lines(spark, tables_dir), first, last)
    return sales.totals_by_product(rows)


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per product and category over every dated report file."""
    return sales.totals_by_product(reports.dated_report_rows(_report_lines(spark, tables_dir)))


def sales_categories(
    spark: SparkSession, tables_dir: str, start: str = REPORT_RANGE[0], end: str = REPORT_RANGE[1]
) -> DataFrame:
    """Distinct categories with sales in the range."""
    return sales.categories(date_range_report_job(spark, tables_dir, start, end))


def category_series(
    spark: SparkSession, tables_dir: str, start: str = REPORT_RANGE[0], end: str = REPORT_RANGE[1]
) -> DataFrame:
    """Chart data of the range report."""
    return sales.category_series(date_range_report_job(spark, tables_dir, start, end))


def import_report_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated report file loaded into the partitioned report store."""
    rows = reports.dated_report_rows(_report_lines(spark, tables_dir))
    return jobs.import_report_archive(rows, fresh_dir(spark, "archive"))


# --- collector request bodies ------------------------------------------------

EVENT_LOG_HOURS = ("2024112000", "2024112523")  # six days of hour partitions


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, tables_dir, "payloads")


def collect_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector batch job over all payloads, its event log read back."""
    out = fresh_dir(spark, "collector")
    return jobs.collect_events_job(_payloads(spark, tables_dir), f"{out}/events", f"{out}/rejects", "run-1")


def event_log_range(
    spark: SparkSession, tables_dir: str, first_hour: str = EVENT_LOG_HOURS[0], last_hour: str = EVENT_LOG_HOURS[1]
) -> DataFrame:
    """The collector's event log, then a range of its hour partitions."""
    out = fresh_dir(spark, "collector")
    jobs.collect_events_job(_payloads(spark, tables_dir), f"{out}/events", f"{out}/rejects", "run-1")
    return jobs.event_log_range(spark, f"{out}/events", first_hour, last_hour)


def collector_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector's text log of all payloads, read back from its per-second files."""
    lines = jobs.collector_log_files(_payloads(spark, tables_dir), fresh_dir(spark, "collector") + "/logs")
    return lines.select(F.concat(F.lit("logs/"), "path").alias("file_path"), "value")


def requests_to_dashboard_job(
    spark: SparkSession, tables_dir: str, start: str = WHOLE_LOG[0], end: str = WHOLE_LOG[1]
) -> DataFrame:
    """Request bodies to collector log files, hourly report files and the dashboard's
    totals for a date range."""
    out = fresh_dir(spark, "dashboard")
    return jobs.requests_to_dashboard_job(_payloads(spark, tables_dir), f"{out}/logs", f"{out}/output", start, end)


# --- page interactions ---------------------------------------------------------


def _interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, tables_dir, "interactions")


def browser_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user agents with browser name and interaction count."""
    return I.browser_families(_interactions(spark, tables_dir))


def build_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request bodies the page builds from its interactions."""
    return I.build_payloads(_interactions(spark, tables_dir))


def interaction_hourly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase totals per hour, product and category from interactions."""
    return I.interaction_hourly_sales(I.build_payloads(_interactions(spark, tables_dir)))


def track_interactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions written as collector log text; returns the built lines."""
    return jobs.track_interactions_job(_interactions(spark, tables_dir), fresh_dir(spark, "tracked") + "/logs")


# --- catalogue feeds -------------------------------------------------------------


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return table(spark, tables_dir, "product_feeds"), table(spark, tables_dir, "subject_feeds")


def flat_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows of the flat clothing feed."""
    return C.flat_catalog(_feeds(spark, tables_dir)[0])


def nested_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows of the nested book subject feed."""
    return C.nested_catalog(_feeds(spark, tables_dir)[1])


def catalog_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display fields of every catalogue product."""
    products, subjects = _feeds(spark, tables_dir)
    return C.catalog_listing(C.flat_catalog(products).unionByName(C.nested_catalog(subjects)))


def catalog_doc_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored catalogue documents that cannot be read as their feed's shape."""
    return C.catalog_doc_validation(*_feeds(spark, tables_dir))


def catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue job: listing table written and read back."""
    products, subjects = _feeds(spark, tables_dir)
    out = fresh_dir(spark, "catalog")
    return jobs.catalog_job(products, subjects, f"{out}/listing", f"{out}/rejects")


# --- report text files ------------------------------------------------------------


def report_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report written as one 'yyyyMMddHH.txt' file per hour, and
    the written lines read back with their file names."""
    out = fresh_dir(spark, "text-reports")
    jobs.write_report_text(sales.hourly_sales(_processed(spark, tables_dir)), out)
    return jobs.read_text_lines(spark, out)


def report_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly report text files read back with the dashboard's line rules."""
    out = fresh_dir(spark, "text-reports")
    jobs.write_report_text(sales.hourly_sales(_processed(spark, tables_dir)), out)
    lines = jobs.read_text_lines(spark, out).withColumnRenamed("line", "value")
    return reports.parse_report_lines(lines, keep=("file_name",))
