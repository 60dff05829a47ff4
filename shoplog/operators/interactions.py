"""Shop-page interactions: request bodies the page builds, browser names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.functions import numbers, text, timefmt
from shoplog.functions.agents import browser_family

# What the page sends for each kind of interaction: (action, page).
KIND_TO_REQUEST = {
    "hover": ("HOVER", "home"),
    "list_buy": ("BUY", "home"),
    "card_click": ("ENTER_PRODUCT_DETAILS", "details"),
    "detail_buy": ("BUY", "details"),
}


def browser_families(interactions: DataFrame) -> DataFrame:
    """One row per distinct user agent (NULL as one row): its browser name and
    how many interactions carried it.  Classification runs after the
    aggregation, once per distinct string."""
    counted = interactions.groupBy("user_agent").agg(F.count(F.lit(1)).alias("interactions"))
    return counted.select("user_agent", browser_family(F.col("user_agent")).alias("agent"), "interactions")


def build_payloads(interactions: DataFrame) -> DataFrame:
    """The request each interaction makes: action, product, price, route
    ('<section> <page>', NULL without a section), browser and the JSON body
    (nulls written as JSON null).  Other kinds give no row."""
    kind = F.col("kind")
    action = None
    page = None
    for k, (act, pg) in KIND_TO_REQUEST.items():
        action = F.when(kind == k, F.lit(act)) if action is None else action.when(kind == k, F.lit(act))
        page = F.when(kind == k, F.lit(pg)) if page is None else page.when(kind == k, F.lit(pg))
    rows = interactions.where(kind.isin(list(KIND_TO_REQUEST))).select(
        "received_at",
        action.alias("action"),
        "product",
        "price",
        F.concat(F.col("section"), F.lit(" "), page).alias("route"),
        browser_family(F.col("user_agent")).alias("agent"),
    )
    body = F.to_json(
        F.struct("action", "product", "price", "route", "agent"),
        {"ignoreNullFields": "false"},
    )
    return rows.withColumn("body", body)


def interaction_hourly_sales(payloads: DataFrame) -> DataFrame:
    """Built purchase requests totalled per hour of receipt, product and
    category (route up to its first space)."""
    buys = payloads.where(F.col("action") == "BUY")
    dims = buys.select(
        timefmt.hour_label(F.col("received_at")).alias("hour"),
        "product",
        text.first_word(F.col("route")).alias("category"),
        "price",
    )
    return dims.groupBy("hour", "product", "category").agg(
        F.sum("price").cast(numbers.HOURLY_TOTAL_TYPE).alias("total_price")
    )


def tracked_log_text(payloads: DataFrame) -> DataFrame:
    """Built requests stamped at their receipt second and printed as the
    collector's log lines: JSON null prints 'null', the price in the script's
    shortest form (22.30 -> 22.3)."""

    second = F.date_trunc("second", F.col("received_at"))

    def field(c):
        return F.coalesce(c, F.lit("null"))

    price = numbers.js_number_text(F.col("price").cast("double"))
    line = F.concat_ws(
        "|",
        F.date_format(second, timefmt.LOG_TIME_PATTERN),
        field(F.col("action")),
        field(F.col("agent")),
        field(F.col("product")),
        field(price),
        field(F.col("route")),
    )
    return payloads.select(
        "received_at",
        timefmt.hour_key(second).alias("hour_key"),
        timefmt.second_file_name(second).alias("file_name"),
        line.alias("line"),
    )
