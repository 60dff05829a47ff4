"""Collector request bodies, page interactions and catalogue feeds."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal as D

from pyspark.sql import functions as F
from shoplog.functions.agents import browser_family
from shoplog.operators import interactions as I
from shoplog.sources import catalogs as C

T0 = dt.datetime(2025, 3, 1, 9, 30, 15, 250000)

# Request bodies as a browser or a broken client might send them (made up).
BODIES = [
    '{"action":"BUY","product":"Lamp","price":19.99,"route":"Home home","agent":"Chrome"}',
    '{"agent":"Safari","route":"Books details","price":"19.99","product":"Caf\\u00e9","action":"BUY","extra":1}',
    '{"action":"HOVER","product":{"title":"x"},"price":null,"route":["a",1,null,[2.5,[null,"b"]],{}],"agent":true}',
    '{"action":"BUY","price":64.0,"product":"Big","route":"A home"}',
    '{"action":"BUY","price":1e21,"product":"Huge","route":"A home","agent":"X"}',
    " {} ",
    '{"action":"BUY",',
    '{"action":"BUY"} trailing',
    "[1,2]",
    '"text"',
    "",
    "   ",
    None,
]
REASONS = [None, None, None, None, None, None, "invalid_json", "invalid_json", "not_object", "not_object", "missing", "missing", "missing"]


def payloads_df(spark):
    return spark.createDataFrame([(T0, b) for b in BODIES], "received_at timestamp, body string")


def js_text(value) -> str:
    """A model of the browser's String(value) for decoded JSON values."""
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, str):
        return value
    if isinstance(value, dict):
        return "[object Object]"
    if isinstance(value, list):
        return ",".join("" if v is None else js_text(v) for v in value)
    x = float(value)
    if x == 0:
        return "0"
    r = repr(x)
    mant, _, exp = r.partition("e")
    digits = mant.replace("-", "").replace(".", "").lstrip("0").rstrip("0") or "0"
    intpart = mant.replace("-", "").split(".")[0]
    lead = len(intpart) - len(intpart.lstrip("0")) if intpart.strip("0") else len(intpart)
    if intpart.strip("0") == "":
        frac = mant.split(".")[1] if "." in mant else ""
        lead = len(intpart) + (len(frac) - len(frac.lstrip("0")))
    n = len(intpart) + (int(exp) if exp else 0) - lead
    k = len(digits)
    sign = "-" if x < 0 else ""
    if k <= n <= 21:
        body = digits + "0" * (n - k)
    elif 0 < n <= 21:
        body = digits[:n] + "." + digits[n:]
    elif -6 < n <= 0:
        body = "0." + "0" * (-n) + digits
    else:
        e = n - 1
        body = (digits[0] + ("." + digits[1:] if k > 1 else "")) + "e" + ("+" if e >= 0 else "-") + str(abs(e))
    return sign + body


def large(length):
    """A request body with a long field that the shop does not know (made up)."""
    return '{"action":"BUY","product":1.50,"price":2.5,"route":null,"extra":"%s"}' % ("5 x " * (length // 4))


def test_js_number_text_matches_model(spark):
    from shoplog.functions.numbers import js_number_text

    xs = [22.3, 64.0, 1e21, 1e-7, 123456789.5, 0.1 + 0.2, 1e7, 1.5e-5, 999999999999999900000.0, -0.5, 1e-6, 1.7976931348623157e308]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(js_number_text(F.col("x"))).collect()]
    assert got == [js_text(x) for x in xs]
    assert not any(math.isnan(x) for x in xs)


def test_js_number_text_of_round_and_odd_numbers(spark):
    from shoplog.functions.numbers import js_number_text

    printed = {
        0.0: "0", 100.0: "100", -20.5: "-20.5", 0.001: "0.001", 0.00101: "0.00101", 9999999.0: "9999999", 12000000.0: "12000000",
        float("inf"): "Infinity", float("-inf"): "-Infinity", 1.2e-7: "1.2e-7", -3e22: "-3e+22", None: None,
    }
    df = spark.createDataFrame([(x,) for x in printed] + [(-0.0,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(js_number_text(F.col("x"))).collect()] == [*printed.values(), "0", "NaN"]


def test_only_numbers_with_an_exponent_are_taken_apart(spark):
    from shoplog.functions.numbers import js_number_text

    plan = spark.range(1).select(js_number_text(F.col("id").cast("double") / 3))._jdf.queryExecution().analyzed().toString()
    ordinary = plan.rpartition("ELSE")[2]
    assert "rtrim" in plan and "regexp_extract" in plan and "regexp_extract" not in ordinary


def test_browser_rules(spark):
    uas = ["Chrome/120 Safari/537 Edg/120", "CriOS/120 Safari/604", "Firefox/121", "Trident/7.0", "chrome", "", None]
    df = spark.createDataFrame([(u,) for u in uas], "ua string")
    got = [r[0] for r in df.select(browser_family(F.col("ua"))).collect()]
    assert got == ["Chrome", "Safari", "Firefox", "Internet Explorer", "Unknown", "Unknown", "Unknown"]


def test_build_payloads_and_hourly(spark):
    rows = [
        (T0, "hover", "Clothes", "Tee", D("9.99"), "Firefox/121"),
        (T0, "list_buy", "Clothes", "Tee", D("9.99"), "Firefox/121"),
        (T0, "list_buy", "Clothes", "Tee", D("9.99"), "Firefox/121"),
        (T0, "detail_buy", None, "Book", None, None),
        (T0, "scroll", "Books", "Book", D("1"), None),
        (T0, "HOVER", "Books", "Book", D("1"), None),
        (T0, None, "Books", "Book", D("1"), None),
    ]
    df = spark.createDataFrame(rows, "received_at timestamp, kind string, section string, product string, price decimal(18,2), user_agent string")
    built = I.build_payloads(df).collect()
    assert len(built) == 4
    assert [(b.action, b.route, b.agent) for b in built] == [
        ("HOVER", "Clothes home", "Firefox"), ("BUY", "Clothes home", "Firefox"),
        ("BUY", "Clothes home", "Firefox"), ("BUY", None, "Unknown"),
    ]
    body = json.loads(built[3].body)
    assert body == {"action": "BUY", "product": "Book", "price": None, "route": None, "agent": "Unknown"}
    assert json.loads(built[0].body)["price"] == 9.99
    hourly = {(r.product, r.category): r.total_price for r in I.interaction_hourly_sales(I.build_payloads(df)).collect()}
    assert hourly == {("Tee", "Clothes"): D("19.98"), ("Book", None): None}
    lines = [r.line for r in I.tracked_log_text(I.build_payloads(df)).collect()]
    assert lines[0] == "2025/03/01 09:30:15|HOVER|Firefox|Tee|9.99|Clothes home"
    assert lines[3] == "2025/03/01 09:30:15|BUY|Unknown|Book|null|null"


def test_flat_catalog_rows(spark):
    docs = [
        (1, '[{"title":"Tee","price":7.5,"image":"i.png","description":"d"},{"title":null,"price":"3"},5,'
            '{"title":"Big","price":1e30,"image":"","description":""}]'),
        (2, "[]"),
        (3, '[{"title":"x"'),
        (4, None),
        (5, '{"title":"x"}'),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, body string")
    rows = C.flat_catalog(df).orderBy("doc_id", "position").collect()
    assert [(r.doc_id, r.position, r.title, r.price, r.image) for r in rows] == [
        (1, 0, "Tee", D("7.50"), "i.png"), (1, 1, None, None, None), (1, 2, None, None, None), (1, 3, "Big", None, ""),
    ]
    listing = C.catalog_listing(C.flat_catalog(df)).orderBy("position").collect()
    assert (listing[0].list_price, listing[0].detail_price) == ("$7.50", "7.50")
    assert (listing[3].list_price, listing[3].detail_price, listing[3].description) == (
        "No price available", "N/A", "No description available"
    )
    problems = {r.doc_id: r.reason for r in C.catalog_doc_validation(df, df.limit(0)).collect()}
    assert problems == {3: "invalid_json", 4: "missing", 5: "wrong_shape"}


def test_nested_catalog_covers(spark):
    docs = [
        (1, '{"name":"fantasy","works":[{"title":"A","cover_id":42},{"title":"B","cover_id":0},{"title":"C"},{"title":5,"cover_id":null}]}'),
        (2, '{"works":null}'),
        (3, '{"name":"x"}'),
        (4, '{"works":[]}'),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, body string")
    rows = C.nested_catalog(df, cover_prefix="https://covers/").orderBy("position").collect()
    assert [(r.title, r.cover) for r in rows] == [("A", "https://covers/42-L.jpg"), ("B", ""), ("C", ""), (None, "")]
    problems = {r.doc_id: r.reason for r in C.catalog_doc_validation(df.limit(0), df).collect()}
    assert problems == {2: "wrong_shape", 3: "wrong_shape"}


def _is_object(body):
    if body is None or not body.strip():
        return None
    try:
        return json.loads(body) if isinstance(json.loads(body), dict) else None
    except ValueError:
        return None
