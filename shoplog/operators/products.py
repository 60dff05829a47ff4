"""What became of each product: looked at, bought, at which price and rank, and
under which spellings of its title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplog.functions import numbers, text, timefmt


def product_funnel(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """How often each product was hovered, opened and bought, per category.

    Parsed log lines and catalogue rows are counted together, each adding nothing to
    the other's columns.  So products on one side only have a row, a NULL product or
    category is a group of its own, and a product listed many times keeps its
    counts, all without a join."""
    logged = events.where(F.col("ts").isNotNull() & F.col("action").isin("HOVER", "ENTER_PRODUCT_DETAILS", "BUY")).select(
        "product", text.first_word(F.col("route")).alias("category"), F.lit(False).alias("in_catalog"), "action", "price"
    )
    listed = catalog.where(F.col("title").isNotNull()).select(
        F.col("title").alias("product"), "category", F.lit(True).alias("in_catalog"),
        F.lit(None).cast("string").alias("action"), F.lit(None).cast(numbers.PRICE_TYPE).alias("price"),
    )
    return logged.unionByName(listed).groupBy("product", "category").agg(
        F.max("in_catalog").alias("in_catalog"),
        F.count_if(F.col("action") == "HOVER").alias("hovers"),
        F.count_if(F.col("action") == "ENTER_PRODUCT_DETAILS").alias("details"),
        F.count_if(F.col("action") == "BUY").alias("purchases"),
        F.sum(F.when(F.col("action") == "BUY", F.col("price"))).cast(numbers.RANGE_TOTAL_TYPE).alias("total_price"),
    )


def sold_price_check(purchases: DataFrame, listings: DataFrame) -> DataFrame:
    """Purchases at another price than the catalogue listed at that time.

    ``listings`` are catalogue rows with their document's ``fetched_at``; the latest
    one before a purchase counts, of several at once the one with the greatest
    ``doc_id`` and ``position``.

    Each hour of a product is searched by itself, so purchases of a popular title
    spread over as many tasks as there are hours.  What was listed before an hour comes
    from a table with one row for each hour and product."""
    listing = F.struct(F.col("fetched_at").alias("at"), "doc_id", "position", "price")
    listed = listings.where(F.col("title").isNotNull()).select(F.col("title").alias("product"), F.col("fetched_at").alias("at"), listing.alias("listing"))
    bought = purchases.join(listed.select("product").distinct(), "product", "left_semi")
    bought = bought.select("product", F.col("ts").alias("at"), F.struct("file_path", "line_no", "price").alias("purchase"))
    both = bought.unionByName(listed, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "at"))

    earlier = Window.partitionBy("product").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("product", "hour").agg(F.max("listing").alias("last"))
    hours = hours.select("product", "hour", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    # a listing counts from its own instant on, so it comes before purchases of that instant
    so_far = Window.partitionBy("product", "hour").orderBy("at", F.col("purchase").isNotNull(), "listing")
    latest = F.last("listing", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumn("latest", latest).where(F.col("purchase").isNotNull()).join(hours, ["product", "hour"])
    current = F.coalesce("latest", "before")
    rows = found.select(
        "purchase.file_path", "purchase.line_no", F.col("at").alias("ts"), "product", "purchase.price",
        current["price"].alias("listed_price"), current["doc_id"].alias("doc_id"),
    )
    return rows.where((F.col("listed_price") != 0) & ~F.col("price").eqNullSafe(F.col("listed_price")))


def weekly_bestsellers(hourly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest sales of each week and category, and their
    rank in the week before.

    Hours are summed up first, so ranking sees a row for each product and week.  The
    rank a week earlier is the product's own row before, if that is the week before."""
    day = timefmt.date_of_label(F.col("hour"))
    weeks = hourly.groupBy(F.date_trunc("week", day).cast("date").alias("week_start"), "category", "product").agg(
        F.sum("total_price").cast(numbers.RANGE_TOTAL_TYPE).alias("total_price")
    )
    best_first = Window.partitionBy("week_start", "category").orderBy(F.desc("total_price"), F.asc_nulls_first("product"))
    ranked = weeks.where(F.col("total_price").isNotNull()).withColumn("rank", F.row_number().over(best_first))
    of_product = Window.partitionBy("category", "product").orderBy("week_start")
    week_before = F.lag("week_start").over(of_product) == F.date_sub("week_start", 7)
    ranked = ranked.withColumn("previous_rank", F.when(week_before, F.lag("rank").over(of_product)))
    return ranked.where(F.col("rank") <= n).select("week_start", "category", "rank", "product", "total_price", "previous_rank")


def title_variants(purchases: DataFrame) -> DataFrame:
    """Every spelling of the titles that were sold in two or more, which differ in
    letter case or white space only, and the spelling sold most often.

    Purchases are counted for each spelling first, so a popular title costs one row a
    task, and the spellings of a title are few."""
    spelt = purchases.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").cast(numbers.RANGE_TOTAL_TYPE).alias("total_price")
    )
    of_title = Window.partitionBy(text.folded_title(F.col("product")))
    main = F.first("product").over(of_title.orderBy(F.desc("purchases"), "product"))
    counted = spelt.withColumns({"main_product": main, "spellings": F.count(F.lit(1)).over(of_title)})
    return counted.where("spellings > 1").select("product", "main_product", "purchases", "total_price")
