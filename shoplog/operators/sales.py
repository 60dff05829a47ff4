"""Sales aggregations: hourly totals, range roll-ups, chart series, previews."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplog.functions import numbers, timefmt
from shoplog.operators import events as ev
from shoplog.sources import logs

HOURLY_KEYS = ["hour", "product", "category"]
_DATE_TEXT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def hourly_totals(dimensions: DataFrame, total_type: str = numbers.HOURLY_TOTAL_TYPE) -> DataFrame:
    """Sum of prices per (hour, product, category).

    NULL prices are ignored and an all-NULL group totals NULL; NULL keys form
    their own group.  The hash aggregate combines map-side first, so a product
    holding a tenth of all purchases costs one partial row per task."""
    total = F.sum("price")
    if total_type != "double":
        total = total.cast(total_type)
    return dimensions.groupBy(*HOURLY_KEYS).agg(total.alias("total_price"))


def hourly_sales(processed: DataFrame, price_type: str = numbers.PRICE_TYPE) -> DataFrame:
    """Purchases (action exactly 'BUY', valid time) totalled per hour, product
    and category over the processed log."""
    dims = (
        processed.transform(lambda d: ev.parse_events(d, price_type))
        .transform(ev.purchase_events)
        .transform(ev.with_sales_dimensions)
    )
    total_type = "double" if price_type == "double" else numbers.HOURLY_TOTAL_TYPE
    return hourly_totals(dims, total_type)


def hourly_sales_double(processed: DataFrame) -> DataFrame:
    """Hourly totals in floating-point arithmetic: prices read as doubles
    ('NaN' and infinities included), summed without rounding."""
    return hourly_sales(processed, price_type="double")


def order_hourly(hourly: DataFrame) -> DataFrame:
    """Hourly rows by hour, product, category (NULLs first, code-point order)."""
    return hourly.orderBy(*[F.col(c).asc_nulls_first() for c in HOURLY_KEYS])


def preview_hourly(hourly: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the ordered report, ranked 1..n.

    A top-n: Spark runs it as a per-partition take-ordered and a final merge of
    at most n rows per task, never a global sort of the report."""
    ordering = [F.col(c).asc_nulls_first() for c in HOURLY_KEYS]
    top = hourly.orderBy(*ordering).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        *HOURLY_KEYS,
        "total_price",
    )


def validate_range(start: str, end: str) -> tuple[_dt.date, _dt.date]:
    """Parses 'yyyy-MM-dd' bounds before any data is read; raises ValueError."""
    try:
        if not (_DATE_TEXT.match(start) and _DATE_TEXT.match(end)):
            raise ValueError("not yyyy-MM-dd")
        first = _dt.datetime.strptime(start, "%Y-%m-%d").date()
        last = _dt.datetime.strptime(end, "%Y-%m-%d").date()
    except (TypeError, ValueError) as err:
        raise ValueError(f"bounds must be 'yyyy-MM-dd' dates: {start!r}, {end!r}") from err
    return first, last


def totals_by_product(rows: DataFrame, total_type: str = numbers.RANGE_TOTAL_TYPE) -> DataFrame:
    """Sum of total_price per (product, category), ordered by product then
    category; NULL totals ignored, all-NULL groups NULL."""
    return (
        rows.groupBy("product", "category")
        .agg(F.sum("total_price").cast(total_type).alias("total_price"))
        .orderBy(F.col("product").asc_nulls_first(), F.col("category").asc_nulls_first())
    )


def range_totals(hourly: DataFrame, start: str, end: str) -> DataFrame:
    """Totals per product and category over hourly rows whose hour's date lies
    in [start, end], both days included.  Reversed bounds give no rows."""
    first, last = validate_range(start, end)
    day = timefmt.date_of_label(F.col("hour"))
    kept = hourly.where(day.between(F.lit(first), F.lit(last)))
    return totals_by_product(kept)


def categories(totals: DataFrame) -> DataFrame:
    """Distinct categories with sales."""
    return totals.select("category").distinct()


def category_series(totals: DataFrame) -> DataFrame:
    """Chart data: per category, its products with totals and two-decimal
    labels, sorted by product.

    One category's array is as long as its product list: the chart's data, by
    design one row per category.  The points are built with a partial
    aggregation (``collect_list`` of structs, then ``array_sort``)."""
    point = F.struct(
        F.col("product").alias("product"),
        F.col("total_price").cast(numbers.RANGE_TOTAL_TYPE).alias("total_price"),
        numbers.two_decimal_label(F.col("total_price")).alias("label"),
    )
    return totals.groupBy("category").agg(F.array_sort(F.collect_list(point)).alias("points"))


def hourly_sales_in_days(processed: DataFrame, start: str, end: str) -> DataFrame:
    """Hourly totals of purchases whose own time falls on days start..end."""
    first, last = validate_range(start, end)
    dims = (
        processed.transform(ev.parse_events)
        .transform(ev.purchase_events)
        .where(F.to_date(F.col("ts")).between(F.lit(first), F.lit(last)))
        .transform(ev.with_sales_dimensions)
    )
    return hourly_totals(dims)


def late_corrections(log_lines: DataFrame) -> DataFrame:
    """Hourly totals that changed between each hour's first scheduled report
    (the run at the next full hour) and the final report.

    Set-based rather than one as-of run per hour: each delivery of a file is
    current from its landing until the file's next delivery, so a purchase line
    of hour H counts in H's first report exactly when its delivery landed by
    H + 1h and the file's next delivery landed after that.  The next delivery
    comes from a range window over the file's landing times (the log is
    shuffled once, by file_path), and both reports come out of one aggregation
    with conditional sums - no second pass and no outer join."""
    lines = logs.txt_deliveries(log_lines.select("file_path", "line_no", "value", "landed_at"))
    # Latest first, so that the frame of later landings only grows from row to row
    # and its least value is carried along: linear in a file's deliveries.
    later = (
        Window.partitionBy("file_path")
        .orderBy(-F.unix_micros(F.col("landed_at")))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    lines = lines.withColumn("next_landed_at", F.min("landed_at").over(later)).distinct()
    dims = (
        lines.transform(ev.parse_events)
        .transform(ev.purchase_events)
        .transform(ev.with_sales_dimensions)
        .withColumn("first_cutoff", F.date_trunc("hour", F.col("ts")) + F.expr("INTERVAL 1 HOUR"))
    )
    in_first = (F.col("landed_at") <= F.col("first_cutoff")) & (
        F.col("next_landed_at").isNull() | (F.col("next_landed_at") > F.col("first_cutoff"))
    )
    in_final = F.col("next_landed_at").isNull()
    reports = dims.groupBy(*HOURLY_KEYS).agg(
        F.sum(F.when(in_first, F.col("price"))).cast(numbers.HOURLY_TOTAL_TYPE).alias("first_total"),
        F.sum(F.when(in_final, F.col("price"))).cast(numbers.HOURLY_TOTAL_TYPE).alias("final_total"),
        F.max(in_first).alias("in_first"),
        F.max(in_final).alias("in_final"),
    )
    changed = (F.col("in_first") != F.col("in_final")) | ~F.col("first_total").eqNullSafe(F.col("final_total"))
    return reports.where((F.col("in_first") | F.col("in_final")) & changed).select(
        *HOURLY_KEYS, "first_total", "final_total", "in_first", "in_final"
    )
