"""Ingest, compaction, retention and tiers on the two-tier time-series store."""

import datetime as dt
import os
import time
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Row

from candlewick.functions.columns import UTC
from candlewick.plans import lifecycle as L
from candlewick.sources import ingest as ING
from candlewick.sources.schemas import PRICE_TICKS
from candlewick.sources.store import TimeSeriesStore


def _tick(seq, when, last="1", volume=None, source=None):
    return Row(time=when, asset_id=f"a{seq % 3}", symbol="S", exchange="X", bid=Decimal(1), ask=Decimal(1),
               last=None if last is None else Decimal(last), volume=None if volume is None else Decimal(volume),
               source=source, seq=seq)


def _write(spark, rows, folder):
    spark.createDataFrame(rows, PRICE_TICKS).coalesce(1).write.mode("overwrite").parquet(folder)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_compact_retain(spark, scratch_dir):
    as_of = dt.datetime(2025, 12, 31, 12, 34, 56, tzinfo=UTC)
    days = [dt.datetime(2023, 12, 30, 10, tzinfo=UTC), dt.datetime(2023, 12, 31, 10, tzinfo=UTC),
            dt.datetime(2025, 12, 20, 10, tzinfo=UTC), dt.datetime(2025, 12, 30, 10, tzinfo=UTC)]
    rows = [_tick(i, days[i % 4]) for i in range(40)] + [_tick(100, days[0], last=None)] + [_tick(5, days[1])]
    src = f"{scratch_dir}/raw"
    _write(spark, rows, f"{src}/part=1")
    store = TimeSeriesStore(spark, f"{scratch_dir}/store", "price_ticks")
    stored = ING.ingest(spark, f"{src}/*/*.parquet", store)
    assert stored.count() == 41
    assert {r.source for r in stored.collect()} == {"simulator"} and all(r.volume == 0 for r in stored.collect())
    assert spark.read.parquet(store.quarantine).count() == 1
    before = _rows(store.read())
    report = L.compact_history(store, as_of)
    assert report["rewritten_dates"] == 3
    assert _rows(store.read()) == before
    assert L.compact_history(store, as_of)["rewritten_dates"] == 0
    # A tick for an already compacted day arrives later: it stays visible and is folded in next time.
    _write(spark, [_tick(200, days[0] + dt.timedelta(hours=1))], f"{src}/part=2")
    ING.ingest(spark, f"{src}/*/*.parquet", store)
    assert store.read().count() == 42
    L.compact_history(store, as_of)
    assert store.read().count() == 42
    L.apply_retention(store, as_of)
    kept = store.read()
    assert {r.date for r in kept.collect()} == {d.date() for d in days[1:]}
    tiers = {(r.date, r.tier) for r in L.partition_tiers([store], as_of).collect()}
    assert (days[3].date(), "hot") in tiers and (days[2].date(), "warm") in tiers and (days[1].date(), "cold") in tiers


def test_rejected_rows_keep_reason(spark, scratch_dir):
    src = f"{scratch_dir}/raw"
    _write(spark, [_tick(1, dt.datetime(2025, 1, 1, tzinfo=UTC), last=None)], f"{src}/p=1")
    store = TimeSeriesStore(spark, os.path.join(scratch_dir, "s"), "price_ticks")
    ING.ingest(spark, f"{src}/*/*.parquet", store)
    assert [r.reason for r in spark.read.parquet(store.quarantine).collect()] == ["null last"]


def test_stopped_compaction_and_other_time_zone_change_no_rows(spark, scratch_dir, monkeypatch):
    as_of = dt.datetime(2025, 12, 31, tzinfo=UTC)
    days = [dt.datetime(2023, 12, 30, 10, tzinfo=UTC), dt.datetime(2023, 12, 31, 10, tzinfo=UTC)]
    store = TimeSeriesStore(spark, f"{scratch_dir}/store", "price_ticks")
    _write(spark, [_tick(i, days[i % 2]) for i in range(6)], f"{scratch_dir}/raw/part=1")
    ING.ingest(spark, f"{scratch_dir}/raw/*/*.parquet", store)
    L.compact_history(store, as_of)
    _write(spark, [_tick(7, days[0])], f"{scratch_dir}/raw/part=2")
    want = _rows(ING.ingest(spark, f"{scratch_dir}/raw/*/*.parquet", store))
    assert sum(want.values()) == 7

    def stop(**_):
        raise RuntimeError("stopped before the state is published")

    with monkeypatch.context() as m:
        m.setattr(store, "publish", stop)
        with pytest.raises(RuntimeError):
            L.compact_history(store, as_of)
    assert _rows(store.read()) == want
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        L.compact_history(store, as_of)
    finally:
        monkeypatch.undo()
        time.tzset()
    assert _rows(store.read()) == want
    _write(spark, [_tick(8, days[1])], f"{scratch_dir}/raw/part=3")
    assert ING.ingest(spark, f"{scratch_dir}/raw/*/*.parquet", store).count() == 8
