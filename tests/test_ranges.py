"""Dense ranks across many range partitions, and range reads by asset."""

import os
import random

from pyspark.sql import functions as F

from candlewick.operators.ranking import dense_rank_by
from candlewick.operators.timeseries import ticks_in_range
from candlewick.sources.tables import Catalog


def test_dense_rank_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.randrange(300), rnd.choice([None, 1, 2, 3]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "t long, s long, id long").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {r.id: r.rank for r in dense_rank_by(df, [F.col("t").desc(), F.col("s").desc()], ["t", "s"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")

    def key(r):
        return (-r[0], 1 if r[1] is None else 0, -(r[1] or 0))  # nulls last in descending order

    order = sorted({(t, s) for t, s, _ in rows}, key=lambda k: key(k))
    rank = {k: i + 1 for i, k in enumerate(order)}
    assert got == {i: rank[(t, s)] for t, s, i in rows}


def test_ticks_in_range_by_asset(spark, data_root):
    ticks = Catalog(spark, os.path.join(data_root, "sf0.01")).price_ticks
    asset = ticks.filter(F.col("symbol") == "QVX").select("asset_id").first()[0]
    got = ticks_in_range(ticks, start="2025-01-01", end="2026-01-02", asset_id=asset)
    want = ticks.filter((F.col("asset_id") == asset) & (F.col("time") >= "2025-01-01") & (F.col("time") < "2026-01-02"))
    assert got.count() == want.count()
    rows = got.orderBy("rank").collect()
    assert rows[0].rank == 1
    keys = [(r.time, r.seq) for r in rows]
    assert all(a >= b for a, b in zip(keys, keys[1:]))
    assert len({r.rank for r in rows}) == len(set(keys))
