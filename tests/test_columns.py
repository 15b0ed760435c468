"""Exact products, strict JSON, average prices and search patterns on hand-made values."""

import datetime as dt
import re
from decimal import Context, Decimal

from pyspark.sql import functions as F

from candlewick.functions.columns import UTC, strict_json, wide_product
from candlewick.operators.candles import vwap_by_bucket
from candlewick.operators.catalog import like_to_regex
from candlewick.plans.session import prepare
from candlewick.sources.schemas import PRICE_TICKS


def test_wide_product_is_exact(spark):
    pairs = [("1000000000000", "10"), ("1", "100000000000"), ("-3.99999999", "0.00000001"), ("123456789.12345678", "987654321.87654321"), ("0.5", "1.5")]
    pairs = [(Decimal(a), Decimal(b)) for a, b in pairs]
    got = spark.createDataFrame(pairs, "a decimal(28,8), b decimal(28,8)").select(wide_product(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [Context(prec=60).multiply(a, b) for a, b in pairs]


def test_strict_json(spark):
    prepare(spark)
    # Deliberately broken values, made up for this test.
    cases = {'{"a":1}': True, ' {"a":1,"a":2} ': True, "null": True, "[1,2]": True, '{"a":1} xyz': False, '{"a":1}}': False,
             "1 2": False, "1,2": False, "1],[2": False, "": False, "{": False}
    got = spark.createDataFrame([(c,) for c in cases], "t string").select("t", strict_json("t").isNotNull()).collect()
    assert {r[0]: r[1] for r in got} == cases


def test_average_price_of_tiny_prices(spark):
    at = dt.datetime(2025, 1, 1, 10, 5, tzinfo=UTC)
    ticks = [(at, "a", "S", "X", *[Decimal(p)] * 3, Decimal(v), "s", n) for n, (p, v) in enumerate([("0.00000012", "3"), ("0.00000014", "1")])]
    row = vwap_by_bucket(spark.createDataFrame(ticks, PRICE_TICKS)).first()
    assert row.notional == Decimal("0.0000005") and row.vwap == 0.00000013


def test_empty_classes_in_search_patterns():
    assert not re.match(like_to_regex("%[]%"), "AB") and re.match(like_to_regex("A[^]"), "AB")
