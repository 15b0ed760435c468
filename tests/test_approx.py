"""Approximate aggregates stay within their promised error."""

import os

from pyspark.sql import functions as F

from candlewick.functions.columns import utc_date
from candlewick.operators.candles import accepted_ticks
from candlewick.operators.timeseries import approx_active_assets, distinct_accepted, spread_quantiles
from candlewick.sources.tables import Catalog


def test_active_assets_close_to_exact(spark, data_root):
    ticks = Catalog(spark, os.path.join(data_root, "sf0.01")).price_ticks
    exact = {(r.exchange, r.date): (r.n, r.t) for r in accepted_ticks(ticks).groupBy("exchange", utc_date("time").alias("date"))
             .agg(F.count_distinct("asset_id").alias("n"), F.count(F.lit(1)).alias("t")).collect()}
    got = {(r.exchange, r.date): (r.assets, r.ticks) for r in approx_active_assets(ticks).collect()}
    assert got.keys() == exact.keys()
    for k, (n, t) in exact.items():
        est, ticks_n = got[k]
        assert ticks_n == t
        assert (est == n) if n < 50 else abs(est - n) <= 0.05 * n


def test_spread_quantile_ranks(spark, data_root):
    ticks = Catalog(spark, os.path.join(data_root, "sf0.01")).price_ticks
    t = distinct_accepted(ticks).filter((F.col("ask") + F.col("bid")) != 0)
    spread = (F.col("ask") - F.col("bid")).cast("double") / ((F.col("ask") + F.col("bid")).cast("double") / 2)
    groups = {}
    for r in t.select("asset_id", utc_date("time").alias("date"), spread.alias("s")).collect():
        groups.setdefault((r.asset_id, r.date), []).append(r.s)
    for r in spread_quantiles(ticks).collect():
        vals = sorted(groups[(r.asset_id, r.date)])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * len(vals)
            slack = 0.01 * len(vals) + 1
            assert lo - slack <= target <= hi + slack
