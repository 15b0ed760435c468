"""Candles on hand-checked ticks, refresh windows, and the plan shape."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from candlewick.functions.columns import UTC
from candlewick.operators import candles as C
from candlewick.sources.schemas import PRICE_TICKS

D = Decimal


def _ticks(spark, rows):
    base = dt.datetime(2024, 1, 2, tzinfo=UTC)
    out = []
    for seq, offset, last, volume in rows:
        t = base + offset
        out.append(Row(time=t, asset_id="a1", symbol="AAA", exchange="X0", bid=D(last) - D("0.01"), ask=D(last) + D("0.01"),
                       last=D(last), volume=None if volume is None else D(volume), source="simulator", seq=seq))
    return spark.createDataFrame(out, PRICE_TICKS)


H10 = dt.timedelta(hours=10)
CASE = [
    (1, H10, "10", "1"),
    (2, H10, "12", "2"),
    (3, H10 + dt.timedelta(seconds=59, microseconds=999999), "9", "3"),
    (4, H10 + dt.timedelta(seconds=30), "15", "4"),
    (5, H10 + dt.timedelta(minutes=1), "11", "0"),
    (6, H10 + dt.timedelta(minutes=5), "20", "5"),
]


def _ohlcv(df):
    return sorted((r.bucket.astimezone(UTC).strftime("%H:%M"), int(r.open), int(r.high), int(r.low), int(r.close), int(r.volume))
                  for r in df.collect())


def test_one_minute(spark):
    got = _ohlcv(C.candles(_ticks(spark, CASE), "1 minute"))
    assert got == [("10:00", 10, 15, 9, 9, 10), ("10:01", 11, 11, 11, 11, 0), ("10:05", 20, 20, 20, 20, 5)]


def test_five_minutes_and_hour(spark):
    t = _ticks(spark, CASE)
    assert _ohlcv(C.candles(t, "5 minutes")) == [("10:00", 10, 15, 9, 11, 10), ("10:05", 20, 20, 20, 20, 5)]
    assert _ohlcv(C.candles(t, "1 hour")) == [("10:00", 10, 20, 9, 20, 15)]


def test_rejected_and_null_volume(spark):
    rows = CASE + [(7, H10 + dt.timedelta(seconds=10), "99", None)]
    t = _ticks(spark, rows)
    bad = spark.createDataFrame([Row(time=dt.datetime(2024, 1, 2, 10, 0, 20, tzinfo=UTC), asset_id="a1", symbol="AAA",
                                     exchange="X0", bid=None, ask=D("1"), last=D("1000"), volume=D("7"), source=None, seq=8)],
                                PRICE_TICKS)
    got = _ohlcv(C.candles(t.unionByName(bad), "1 minute"))
    assert got[0] == ("10:00", 10, 99, 9, 9, 10)


def test_duplicate_rows_count_each_time(spark):
    t = _ticks(spark, CASE + [CASE[0]])
    assert _ohlcv(C.candles(t, "1 hour")) == [("10:00", 10, 20, 9, 20, 16)]


def test_policy_windows():
    as_of = dt.datetime(2024, 1, 20, 12, 34, 56, tzinfo=UTC)
    expect = {
        "1m": ("2024-01-20T11:35", "2024-01-20T12:33"),
        "5m": ("2024-01-20T06:35", "2024-01-20T12:25"),
        "1h": ("2024-01-18T13:00", "2024-01-20T11:00"),
        "1d": ("2023-12-22T00:00", "2024-01-19T00:00"),
    }
    for policy, (lo, hi) in expect.items():
        width, s, e = C.POLICIES[policy]
        start, end = C.policy_window(width, as_of, s, e)
        assert (start.strftime("%Y-%m-%dT%H:%M"), end.strftime("%Y-%m-%dT%H:%M")) == (lo, hi)


def test_refresh_is_idempotent_and_late_tick_rules(spark, scratch_dir):
    as_of = dt.datetime(2024, 1, 20, 12, 34, 56, tzinfo=UTC)
    base = dt.datetime(2024, 1, 20, 10, 0, tzinfo=UTC)
    on_time = [(i, (base - dt.datetime(2024, 1, 2, tzinfo=UTC)) + dt.timedelta(minutes=i), str(10 + i), "1") for i in range(1, 6)]
    ticks = _ticks(spark, on_time)
    path = f"{scratch_dir}/candles_5m"
    C.write_candles(C.candles(ticks, "5 minutes"), path)
    # A tick stamped 10:15 arrives late: the 5-minute window still reaches it.
    late = _ticks(spark, [(9, (base - dt.datetime(2024, 1, 2, tzinfo=UTC)) + dt.timedelta(minutes=15), "50", "2")])
    everything = ticks.unionByName(late)
    first = sorted(C.refresh_candles(spark, path, everything, "5m", as_of).collect())
    second = sorted(C.refresh_candles(spark, path, everything, "5m", as_of).collect())
    assert first == second
    assert any(r.bucket.astimezone(UTC).strftime("%H:%M") == "10:15" for r in first)
    # The 1-minute window [11:35, 12:33) never reaches 10:15.
    path1 = f"{scratch_dir}/candles_1m"
    C.write_candles(C.candles(ticks, "1 minute"), path1)
    after = C.refresh_candles(spark, path1, everything, "1m", as_of).collect()
    assert not any(r.bucket.astimezone(UTC).strftime("%H:%M") == "10:15" for r in after)


def test_candle_plan_is_one_hash_aggregate_shuffle(spark, sf0001):
    from candlewick.sources.tables import Catalog

    df = C.candles(Catalog(spark, sf0001).price_ticks, "1 hour")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_candle_laws(spark, sf0001):
    from candlewick.sources.tables import Catalog

    ticks = Catalog(spark, sf0001).price_ticks
    for width in ("1 minute", "1 hour", "1 day"):
        c = C.candles(ticks, width)
        bad = c.filter((F.col("low") > F.col("open")) | (F.col("low") > F.col("close"))
                       | (F.col("open") > F.col("high")) | (F.col("close") > F.col("high"))).count()
        assert bad == 0
        total = c.agg(F.sum("volume")).first()[0]
        want = C.accepted_ticks(ticks).agg(F.sum("volume")).first()[0]
        assert total == want


def test_rollup_equals_direct_candles(spark, sf0001):
    from collections import Counter

    from candlewick.sources.tables import Catalog

    ticks = Catalog(spark, sf0001).price_ticks
    partials = C.candle_partials(ticks, "1 minute")
    for width in ("5 minutes", "1 hour", "1 day"):
        want = Counter(tuple(r) for r in C.candles(ticks, width).collect())
        assert Counter(tuple(r) for r in C.rollup(partials, width).collect()) == want


def test_build_candle_tables_one_pass(spark, sf0001, scratch_dir):
    from collections import Counter

    from candlewick.sources.tables import Catalog

    ticks = Catalog(spark, sf0001).price_ticks
    paths = C.build_candle_tables(ticks, scratch_dir)
    for name, width in (("candles_1m", "1 minute"), ("candles_1d", "1 day")):
        stored = C.read_candles(spark, paths[name]).select(*C.CANDLE_COLUMNS)
        assert Counter(tuple(r) for r in stored.collect()) == Counter(tuple(r) for r in C.candles(ticks, width).collect())


@pytest.mark.parametrize(("policy", "width"), [("1m", "1 minute"), ("5m", "5 minutes"), ("1h", "1 hour"), ("1d", "1 day")])
def test_refresh_clears_a_date_without_ticks(spark, scratch_dir, policy, width):
    def day(n):
        return dt.timedelta(days=n, hours=11, minutes=50)

    both = _ticks(spark, [(1, day(0), "10", "1"), (2, day(1), "20", "2")])
    path = f"{scratch_dir}/candles"
    C.write_candles(C.candles(both, width), path)
    # The second day is the newest that the policy still reaches.
    as_of = dt.datetime(2024, 1, 5 if policy == "1d" else 3, 12 if policy != "1h" else 14, 30, tzinfo=UTC)
    first_only = both.filter("seq = 1")
    left = C.refresh_candles(spark, path, first_only, policy, as_of)
    assert [int(r.open) for r in left.collect()] == [10]
    # The date fills again when its ticks are back.
    assert sorted(int(r.open) for r in C.refresh_candles(spark, path, both, policy, as_of).collect()) == [10, 20]


def test_backfill_clears_a_date_without_ticks(spark, scratch_dir):
    ticks = _ticks(spark, [(1, H10, "10", "1")])
    path = f"{scratch_dir}/candles"
    C.write_candles(C.candles(ticks, "1 hour"), path)
    assert C.backfill_candles(spark, path, ticks.filter("seq = 0"), "1 hour", "2024-01-01", "2024-01-05").count() == 0
    assert C.reconcile_candles(C.read_candles(spark, path), C.candles(ticks, "1 hour")).count() == 1


def test_latest_prices_of_a_moved_listing_in_one_scan(spark, sf0001):
    from candlewick.operators.timeseries import latest_prices
    from candlewick.sources.tables import Catalog

    old = _ticks(spark, [(1, H10, "10", "1"), (3, H10, "12", "1"), (2, H10, "11", "1")])
    new = _ticks(spark, [(4, H10, "13", "1")]).withColumn("symbol", F.lit("BBB"))
    assert [(r.symbol, r.seq, int(r["last"])) for r in latest_prices(old.unionByName(new)).collect()] == [("BBB", 4, 13)]
    assert [(r.symbol, r.seq, int(r["last"])) for r in latest_prices(old).collect()] == [("AAA", 3, 12)]
    plan = latest_prices(Catalog(spark, sf0001).price_ticks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
