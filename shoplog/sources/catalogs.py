"""Stored catalogue feeds: the flat product feed and the nested subject feed.

Documents are read with declared shapes: each body is parsed to a VARIANT and
only the fields the shop uses are extracted, with their JSON kind checked, so
nothing about the shape is inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.functions import jsontext as J
from shoplog.functions import numbers

WRONG_SHAPE = "wrong_shape"

# Declared shapes of the two feeds: only these fields are read, each only when
# its JSON value has the declared type (a string where text is expected, a
# number where an amount or id is expected); anything else reads as NULL.
FLAT_ITEM_FIELDS = {"title": "string", "price": numbers.PRICE_TYPE, "image": "string", "description": "string"}
NESTED_WORK_FIELDS = {"title": "string", "cover_id": "bigint"}
DEFAULT_COVER_PREFIX = "https://covers.example.org/b/id/"
NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _flat_problem(body, v, k):
    return J.document_problem(body, v, k, "ARRAY", WRONG_SHAPE)


def _nested_problem(body, v, k):
    base = J.document_problem(body, v, k, "OBJECT", WRONG_SHAPE)
    return F.when(base.isNotNull(), base).when(J.field_kind(v, "works") != "ARRAY", F.lit(WRONG_SHAPE)).when(
        J.field(v, "works").isNull(), F.lit(WRONG_SHAPE)
    )


def typed_field(e, name: str, declared: str):
    """A field of a VARIANT object read as its declared type, or NULL when the
    JSON value is of another kind (or out of range)."""
    if declared == "string":
        return J.string_field(e, name)
    return F.when(J.field_kind(e, name).isin(*NUMERIC_KINDS), F.try_variant_get(e, f"$.{name}", declared))


def _rows(docs: DataFrame, elements, category: str) -> DataFrame:
    """One row per array element, with its 0-based position."""
    exploded = docs.select("doc_id", F.posexplode(elements).alias("position", "e"))
    return exploded.select(
        "doc_id", F.col("position").cast("int").alias("position"), F.lit(category).alias("category"), "e"
    )


def flat_catalog(product_feeds: DataFrame, category: str = "Clothes") -> DataFrame:
    """Product rows of flat feed documents (one JSON array of products).

    Titles, images and descriptions are kept only when JSON strings; the price
    only when a JSON number that fits decimal(18,2).  An element that is not an
    object gives a row of NULLs; an empty array gives none."""
    docs = J.with_parsed(product_feeds).where(_flat_problem(F.col("body"), F.col("_v"), F.col("_kind")).isNull())
    elements = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    rows = _rows(docs, elements, category)
    e = F.col("e")
    f = {name: typed_field(e, name, t).alias(name) for name, t in FLAT_ITEM_FIELDS.items()}
    return rows.select(
        "doc_id",
        "position",
        "category",
        f["title"],
        f["price"],
        f["image"],
        F.lit(None).cast("string").alias("cover"),
        f["description"],
    )


def cover_url(cover_id, prefix: str = DEFAULT_COVER_PREFIX):
    """Cover address of a work: '' when the id is absent, null or 0."""
    k = J.kind(cover_id)
    digits = F.when(k.isin(*NUMERIC_KINDS), F.try_variant_get(cover_id, "$", "decimal(38,0)").cast("string"))
    return F.when(digits.isNull() | (digits == "0"), F.lit("")).otherwise(
        F.concat(F.lit(prefix), digits, F.lit("-L.jpg"))
    )


def nested_catalog(subject_feeds: DataFrame, category: str = "Books", cover_prefix: str = DEFAULT_COVER_PREFIX) -> DataFrame:
    """Product rows of subject documents (an object holding a ``works``
    array).  The feed has no price, image or description."""
    docs = J.with_parsed(subject_feeds).where(_nested_problem(F.col("body"), F.col("_v"), F.col("_kind")).isNull())
    works = F.try_variant_get(F.col("_v"), "$.works", "array<variant>")
    rows = _rows(docs, works, category)
    e = F.col("e")
    return rows.select(
        "doc_id",
        "position",
        "category",
        typed_field(e, "title", NESTED_WORK_FIELDS["title"]).alias("title"),
        F.lit(None).cast(numbers.PRICE_TYPE).alias("price"),
        F.lit(None).cast("string").alias("image"),
        cover_url(J.field(e, "cover_id"), cover_prefix).alias("cover"),
        F.lit(None).cast("string").alias("description"),
    )


def catalog_doc_validation(product_feeds: DataFrame, subject_feeds: DataFrame) -> DataFrame:
    """Documents no product row can be read from, for a reason other than an
    empty list: 'missing', 'invalid_json' or 'wrong_shape'."""
    flat = J.with_parsed(product_feeds).select(
        F.lit("products").alias("feed"), "doc_id", _flat_problem(F.col("body"), F.col("_v"), F.col("_kind")).alias("reason")
    )
    nested = J.with_parsed(subject_feeds).select(
        F.lit("subjects").alias("feed"), "doc_id", _nested_problem(F.col("body"), F.col("_v"), F.col("_kind")).alias("reason")
    )
    return flat.unionByName(nested).where(F.col("reason").isNotNull())


def catalog_listing(catalog: DataFrame) -> DataFrame:
    """The shop's display fields for every catalogue product."""
    price = F.col("price")
    has_price = price.isNotNull() & (price != 0)
    label = numbers.two_decimal_label(price)
    image = F.col("image")
    desc = F.col("description")
    return catalog.select(
        "category",
        "doc_id",
        "position",
        "title",
        F.when(image.isNotNull() & (image != ""), image).otherwise(F.col("cover")).alias("image_url"),
        F.when(desc.isNotNull() & (desc != ""), desc).otherwise(F.lit("No description available")).alias(
            "description"
        ),
        F.when(has_price, F.concat(F.lit("$"), label)).otherwise(F.lit("No price available")).alias("list_price"),
        F.when(has_price, label).otherwise(F.lit("N/A")).alias("detail_price"),
    )
