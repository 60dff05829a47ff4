"""JSON document checks and field extraction on Spark's variant type.

``try_parse_json`` turns a body into a VARIANT without failing on bad input;
``schema_of_variant`` then names its top-level kind, so validation and
decoding stay JVM-side and never infer a schema from the data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")
# Everything before a number outside strings, and the number.  Both parts are
# possessive, so the pattern neither goes back nor fails on long texts; it goes on
# where it last ended (\G), never inside a string.
_NUMBERS = r'''\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'''
# A string, or a character that is no bracket of an array.
_NO_BRACKETS = r'''"(?:[^"\\]++|\\.)*+"|[^\[\]"]'''
# VARIANT values can't be larger than 16 MB.  Documents are cut down to the fields
# that are read from this many bytes on.
LARGE = 8 << 20
LONGEST = str((1 << 31) - 1)

MISSING = "missing"
INVALID_JSON = "invalid_json"


def parsed(body: Column) -> Column:
    """The body as a VARIANT, NULL when it is not valid JSON."""
    return F.try_parse_json(body)


def numbers_quoted(body: Column) -> Column:
    """Valid JSON with every number as a string, which keeps its digits: 22.30 is not 22.3."""
    return F.regexp_replace(body, _NUMBERS, '$1"$2"')


def fields_of_large(body: Column, names: tuple[str, ...]) -> Column:
    """``body`` or, if it is large, an object with no other fields than ``names``; an
    empty array if it is one value of another kind, and NULL if it is not JSON."""
    options = {"columnNameOfCorruptRecord": "rest", "maxStringLen": LONGEST}
    fields = "struct<" + ", ".join(f"{name}: variant" for name in names) + ">"
    held = F.concat(F.lit('{"v":'), body, F.lit("}"))
    read = F.from_json(held, f"v {fields}, rest string", options)
    other = F.from_json(held, "v string, rest string", options)
    alone = F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", options)) == 1
    cut = F.when(read["rest"].isNull() & read["v"].isNotNull(), F.to_json(read["v"])).when(other["rest"].isNull(), F.lit("[]"))
    return F.when(F.octet_length(body) <= LARGE, body).otherwise(F.when(alone, cut))


def nesting(v: Column) -> Column:
    """How deep the arrays in a VARIANT are nested: 1 for one without others in it."""
    brackets = F.split(F.regexp_replace(F.to_json(v), _NO_BRACKETS, ""), "")
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(state: Column, bracket: Column) -> Column:
        now = state["now"] + F.when(bracket == "[", 1).when(bracket == "]", -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

    return F.aggregate(brackets, start, step, lambda state: state["most"])


def flat_elements(v: Column) -> Column:
    """The elements of a VARIANT array, those of arrays in it in their place, at any
    depth.  An empty array inside counts as a null."""
    null = F.array(F.parse_json(F.lit("null")))

    def inner(e: Column) -> Column:
        own = F.try_variant_get(e, "$", "array<variant>")
        return F.when(kind(e) != "ARRAY", F.array(e)).when(F.size(own) == 0, null).otherwise(own)

    levels = F.sequence(F.lit(1), F.greatest(nesting(v), F.lit(1)))
    return F.aggregate(levels, F.try_variant_get(v, "$", "array<variant>"), lambda all_of, _: F.flatten(F.transform(all_of, inner)))


def sole_value(body: Column, wrapped: Column) -> Column:
    """The one JSON value that ``body`` consists of, or NULL.

    The variant parser stops after the first value, so a body is parsed inside
    brackets (``wrapped``) and inside an object.  Text after a value, such as a
    second one or a closing bracket too many, breaks at least one of the two."""
    alone = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    return F.when(alone & in_object, F.try_variant_get(wrapped, "$[0]", "variant"))


def _materialise(df, column: Column, name: str):
    """Adds ``column`` as ``name`` through a one-row ``inline`` (a Generate
    node): later filters read the computed value instead of Catalyst pushing
    them below with the expression copied into every condition."""
    return df.select("*", F.inline(F.array(F.struct(column.alias(name)))))


def with_parsed(df, body: str = "body", name: str = "_v", kind_name: str = "_kind"):
    """Adds ``name``, the body parsed once into a VARIANT (NULL when it is not
    one complete JSON text), and ``kind_name``, its top-level kind.

    Both are computed once per row: the parse and the kind (whose
    ``schema_of_variant`` walks the whole document) are each materialised by a
    one-row ``inline``, so filters on them never repeat the work."""
    # a repeated key is valid JSON; the last value counts
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = f"{name}_wrapped"
    staged = _materialise(df, parsed(F.concat(F.lit("["), F.col(body), F.lit("]"))), wrapped)
    staged = _materialise(staged, sole_value(F.col(body), F.col(wrapped)), name)
    return _materialise(staged, kind(F.col(name)), kind_name).drop(wrapped)


def kind(v: Column) -> Column:
    """Top-level kind of a VARIANT: OBJECT, ARRAY, STRING, BOOLEAN, VOID (JSON
    null) or a numeric type name."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_blank(body: Column) -> Column:
    """NULL, empty or only white space."""
    return body.isNull() | body.rlike(r"^\s*$")


def document_problem(body: Column, v: Column, k: Column, wanted_kind: str, wrong_label: str) -> Column:
    """'missing', 'invalid_json', ``wrong_label`` (valid JSON of another kind)
    or NULL when the body (parsed as ``v``, of kind ``k``) is one JSON value of
    ``wanted_kind``."""
    return (
        F.when(is_blank(body), F.lit(MISSING))
        .when(v.isNull(), F.lit(INVALID_JSON))
        .when(k != wanted_kind, F.lit(wrong_label))
    )


def field(v: Column, name: str) -> Column:
    """Top-level field of a VARIANT object as a VARIANT (NULL when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def field_kind(v: Column, name: str) -> Column:
    return kind(field(v, name))


def scalar_text(v: Column, name: str) -> Column:
    """A field's text when it is a string (its content) or a number or boolean
    (its JSON text); NULL when absent, null, an object or an array."""
    k = field_kind(v, name)
    return F.when(
        ~k.isin("OBJECT", "ARRAY", "VOID"), F.try_variant_get(v, f"$.{name}", "string")
    )


def exact_text(v: Column, name: str, body: Column) -> Column:
    """``scalar_text`` with a number's text as it stands in ``body``.  Only bodies with a
    number in this field are read once more."""
    written = F.from_json(numbers_quoted(body), f"{name} string", {"maxStringLen": LONGEST})[name]
    return F.when(field_kind(v, name).isin(*NUMERIC_KINDS), written).otherwise(scalar_text(v, name))


def string_field(v: Column, name: str) -> Column:
    """A field's value only when it is a JSON string."""
    return F.when(field_kind(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))
