"""Bodies and amounts that only look valid, made up for the tests."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoplog.functions import jsontext, numbers
from shoplog.plans import jobs

BODIES = {
    '{"a":1}': "OBJECT", ' {"a":1}\n': "OBJECT", '{"a":1,"a":2}': "OBJECT", "[1,2]": "ARRAY", "[]": "ARRAY", "null": "VOID", "42": "BIGINT",
    '{"a":1}}': None, '{"a":1}{"b":2}': None, '{"a":1} ,}': None, '{"a":1} x': None, "1,2": None, "1],[2": None, '1,"b":2': None,
    '{"a":1': None, "": None, None: None, "]": None,
}


def test_a_body_is_one_json_value_or_none(spark):
    rows = jsontext.with_parsed(spark.createDataFrame([(b,) for b in BODIES], "body string"))
    got = {r["body"]: r["_kind"] for r in rows.select("body", "_kind").collect()}
    assert {b: k and k.replace("TINYINT", "BIGINT") for b, k in got.items()} == BODIES
    twice = rows.where(F.col("body") == '{"a":1,"a":2}').select(jsontext.scalar_text(F.col("_v"), "a")).first()
    assert twice[0] == "2"


@pytest.mark.parametrize("price_type", ["decimal(18,2)", "double"])
def test_an_amount_ends_with_its_text(spark, price_type):
    texts = ["3", "3\r", "3\n", "NaN\n", "3.5"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(numbers.parse_amount(F.col("t"), price_type)).collect()]
    assert got == [D(3), None, None, None, D("3.5")]


def test_a_run_without_input_changes_nothing(spark, scratch_dir):
    store, parsed = f"{scratch_dir}/store", f"{scratch_dir}/parsed"
    lines = spark.createDataFrame([("2025/03/01 09:00:00|BUY|Chrome|Lamp|5|Home home",)], "value string")
    jobs.hourly_sales_job(lines, store, parsed)
    assert jobs.run_hourly_sales_job(spark, f"{scratch_dir}/missing", store, parsed_path=parsed).count() == 1
    assert spark.read.parquet(parsed).count() == 1
