"""Dates, assets and users with far more rows than others are spread over tasks."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import risk as RI

ADVISED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_busy_date_is_written_by_several_tasks(spark, scratch_dir):
    price = F.lit(1).cast("decimal(28,8)")
    # 40,000 candles of different assets on one date, 10 on the next.
    day = F.when(F.col("id") < 40_000, "2025-12-30").otherwise("2025-12-31")
    rows = spark.range(0, 40_010, 1, 8).select(
        F.to_timestamp(day).alias("bucket"), F.sha2(F.col("id").cast("string"), 256).alias("asset_id"), F.lit("AAA").alias("symbol"),
        F.lit("XAAA").alias("exchange"), *[price.alias(c) for c in ("open", "high", "low", "close")], price.cast("decimal(38,8)").alias("volume"))
    before = spark.conf.get(ADVISED)
    spark.conf.set(ADVISED, "256k")
    try:
        C.write_candles(rows.select(*C.CANDLE_COLUMNS), f"{scratch_dir}/candles")
    finally:
        spark.conf.set(ADVISED, before)
    files = {d: sum(f.endswith(".parquet") for f in os.listdir(f"{scratch_dir}/candles/date={d}")) for d in ("2025-12-30", "2025-12-31")}
    assert files["2025-12-30"] > 1 and files["2025-12-31"] == 1
    assert C.read_candles(spark, f"{scratch_dir}/candles").count() == 40_010


def test_candle_tables_of_widths_that_cross_midnight_need_one_shuffle(spark, scratch_dir):
    start = dt.datetime(2025, 12, 30, 23, 50, tzinfo=dt.timezone.utc)
    price = Decimal("1.5")
    ticks = spark.createDataFrame(
        [(start + dt.timedelta(minutes=i), f"a{i % 3}", "AAA", "XAAA", price, price, price + i, Decimal(i), "feed", i) for i in range(40)],
        "time timestamp, asset_id string, symbol string, exchange string, bid decimal(28,8), ask decimal(28,8), last decimal(28,8), "
        "volume decimal(28,8), source string, seq long")
    widths = {"one": "1 minute", "seven": "7 minutes", "day": "1 day"}
    paths = C.build_candle_tables(ticks, scratch_dir, list(widths.values()), list(widths))
    for name, width in widths.items():
        found = C.read_candles(spark, paths[name]).select(*C.CANDLE_COLUMNS)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, C.candles(ticks, width).collect()))
    near = ticks.withColumn("_days", C.bucket_start("time", "7 days")).repartitionByRange("_days", "asset_id")
    plan = C.rollup(C.candle_partials(near, within=["_days"]), "1 day", within=["_days"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_scenarios_are_summed_where_their_user_is(spark):
    # The price halves and doubles in turn, so 20 of the days lose half of the value.
    start, listing = dt.datetime(2025, 11, 20, 12, tzinfo=dt.timezone.utc), ("a", "AAA", "XAAA")
    ticks = spark.createDataFrame([(start + dt.timedelta(days=i), *listing, *[Decimal(100 - i % 2 * 50)] * 4, i) for i in range(41)],
                                  "time timestamp, asset_id string, symbol string, exchange string, bid decimal(28,8), ask decimal(28,8), last decimal(28,8), volume decimal(28,8), seq long")
    valid = spark.createDataFrame([("u", "a", start, "BUY", Decimal(3), Decimal(100))],
                                  "user_id string, asset_id string, time timestamp, side string, quantity decimal(28,8), price decimal(28,8)")
    found = RI.value_at_risk(valid, spark.createDataFrame([("a", "USD")], "id string, currency string"), ticks)
    assert [tuple(r) for r in found.collect()] == [("u", "USD", Decimal(300), 150.0, 150.0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning(user_id" in line and "day#" in line]
