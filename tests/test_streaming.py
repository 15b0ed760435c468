"""Streams equal batch results across micro-batches and a restart."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from candlewick.functions.columns import UTC
from candlewick.operators.candles import candles
from candlewick.operators.timeseries import latest_prices
from candlewick.streaming import upsert

T0 = dt.datetime(2025, 6, 1, 10, tzinfo=UTC)


def _tick(seq, minutes, last):
    return Row(time=T0 + dt.timedelta(minutes=minutes), asset_id="a" + str(seq % 2), symbol="S", exchange="X",
               bid=Decimal(last), ask=Decimal(last), last=Decimal(last), volume=Decimal(1), source=None, seq=seq)


def test_replaced_partitions_are_staged_in_a_file_for_each_task(spark, scratch_dir, monkeypatch):
    staged = []
    write = upsert.overwrite_partitions
    monkeypatch.setattr(upsert, "overwrite_partitions", lambda df, *to: (staged.extend(df.inputFiles()), write(df, *to)))
    rows = spark.range(0, 300, 1, 3).selectExpr("id", "CAST(id % 20 AS INT) AS part")
    upsert.replace_partitions(spark, rows, f"{scratch_dir}/table", "part", rows.schema)
    assert len(staged) == 3
    assert sorted(spark.read.parquet(f"{scratch_dir}/table").select("id", "part").collect()) == sorted(rows.collect())
