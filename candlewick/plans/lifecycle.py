"""Ageing of the tick and event tables: compaction, retention, tiering, and the
scheduled entry point that runs them with the candle refresh policies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import DEFAULT_AS_OF, as_utc
from candlewick.operators import candles as C
from candlewick.sources.storage import overwrite_partitions, path_exists
from candlewick.sources.store import TimeSeriesStore

HOT = dt.timedelta(days=7)
WARM = dt.timedelta(days=90)
KEEP_YEARS = 2


def minus_years(ts: dt.datetime, years: int) -> dt.datetime:
    """Calendar subtraction; 29 February falls back to 28 February."""
    try:
        return ts.replace(year=ts.year - years)
    except ValueError:
        return ts.replace(year=ts.year - years, day=28)


def last_whole_day_before(cutoff: dt.datetime) -> dt.date:
    """The newest date whose whole UTC day ends at or before ``cutoff``."""
    return as_utc(cutoff).date() - dt.timedelta(days=1)


def compact_history(store: TimeSeriesStore, as_of=DEFAULT_AS_OF, older_than: dt.timedelta = HOT) -> dict:
    """Rewrite partitions older than ``older_than`` compactly; newer ones stay untouched."""
    return store.compact(last_whole_day_before(as_utc(as_of) - older_than))


def apply_retention(store: TimeSeriesStore, as_of=DEFAULT_AS_OF, keep_years: int = KEEP_YEARS) -> dict:
    """Drop whole partitions ending at or before ``as_of`` minus ``keep_years`` calendar years."""
    cutoff = minus_years(as_utc(as_of), keep_years)
    return store.retain_from(last_whole_day_before(cutoff) + dt.timedelta(days=1))


def partition_tiers(stores: list[TimeSeriesStore], as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per (table, date) partition with rows: hot, warm, cold or archive by age."""
    a = as_utc(as_of)
    archive_before = minus_years(a, KEEP_YEARS)
    out = None
    for s in stores:
        counts = s.read().groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
        day_end = F.timestamp_micros((F.unix_date("date").cast("long") + F.lit(1)) * F.lit(86_400_000_000))
        tier = (F.when(day_end > F.lit(a - HOT), "hot")
                 .when(day_end > F.lit(a - WARM), "warm")
                 .when(day_end > F.lit(archive_before), "cold")
                 .otherwise("archive"))
        df = counts.select(F.lit(s.table).alias("table_name"), "date", tier.alias("tier"), "rows")
        out = df if out is None else out.unionByName(df)
    return out


def export_archive(stores: list[TimeSeriesStore], archive_root: str, as_of=DEFAULT_AS_OF) -> None:
    """Copy partitions of the archive tier to ``archive_root/<table>``; sources stay in place.

    These are the dates that retention at the same time drops. Dates dropped
    earlier are no longer in the table, so their archived copies stay as they are.
    """
    last = last_whole_day_before(minus_years(as_utc(as_of), KEEP_YEARS))
    for s in stores:
        rows = s.read().filter(F.col("date") <= F.lit(last))
        # Raw rows of one day can be huge: range partitioning splits a heavy day
        # across tasks while keeping each file clustered by asset, newest first.
        order = [F.col("date"), F.col("asset_id"), F.col("time").desc()]
        overwrite_partitions(rows.repartitionByRange(*order).sortWithinPartitions(*order),
                             f"{archive_root.rstrip('/')}/{s.table}", "date")


def audit_ticks(store: TimeSeriesStore, archive_root: str, symbol: str, start, end) -> DataFrame:
    """Ticks of one symbol with ``start`` <= time < ``end``, from the table and, for dates that retention dropped, from the archive.

    The first retained date divides the two, so no date is read twice. Both
    reads are limited to the partitions of the period. ``origin`` says where a row
    is from.
    """
    start, end = as_utc(start), as_utc(end)
    asked = (F.col("date").between(F.lit(start.date()), F.lit(end.date())) & (F.col("symbol") == symbol)
             & (F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    rows = store.read().filter(asked).withColumn("origin", F.lit("live"))
    since, archive = store.state().get("retained_from"), f"{archive_root.rstrip('/')}/{store.table}"
    if since and path_exists(store.spark, archive):
        old = store.spark.read.schema(store.schema).parquet(archive)
        rows = rows.unionByName(old.filter(asked & (F.col("date") < F.lit(dt.date.fromisoformat(since)))).select(*store.schema.fieldNames()).withColumn("origin", F.lit("archive")))
    return rows


def run_candle_policies(spark: SparkSession, ticks: TimeSeriesStore, events: TimeSeriesStore, candle_root: str,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scheduled run at ``as_of``: refresh the four candle tables, compact, then apply retention.

    Returns one row per action with what it did.
    """
    report = []
    tick_df = ticks.read()
    root = candle_root.rstrip("/")
    missing = [p for p in ("1m", "5m", "1h", "1d") if not path_exists(spark, f"{root}/candles_{p}")]
    if missing:
        # Tables start empty and the policies only look back so far: build the
        # missing ones in full, from one pass over the ticks.
        C.build_candle_tables(tick_df, root, [C.POLICIES[p][0] for p in missing], [f"candles_{p}" for p in missing])
        report.append((",".join(f"candles_{p}" for p in missing), "build", "all buckets"))
    for policy in ("1m", "5m", "1h", "1d"):
        width, start_off, end_off = C.POLICIES[policy]
        start, end = C.policy_window(width, as_of, start_off, end_off)
        C.recompute_range(spark, f"{candle_root.rstrip('/')}/candles_{policy}", tick_df, width, start, end)
        report.append((f"candles_{policy}", "refresh", f"[{start.isoformat()}, {end.isoformat()})"))
    for store in (ticks, events):
        r = compact_history(store, as_of)
        report.append((store.table, "compact", f"{r['rewritten_dates']} dates, {r['bytes_before']} -> {r['bytes_after']} bytes"))
    for store in (ticks, events):
        r = apply_retention(store, as_of)
        report.append((store.table, "retention", f"{r['dropped_dates']} dates dropped"))
    return spark.createDataFrame(report, "target string, action string, detail string")


# Reference SQL (DuckDB) at the default as-of time 2025-12-31 12:34:56 UTC.
_STORED_TICKS = """
SELECT time, asset_id, symbol, exchange, bid, ask, last, coalesce(volume, 0) AS volume, coalesce(source, 'simulator') AS source,
       seq, (DATE '1970-01-01' + CAST(epoch_us(time) // 86400000000 AS INTEGER)) AS date
FROM price_ticks
WHERE time IS NOT NULL AND asset_id IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
  AND bid IS NOT NULL AND ask IS NOT NULL AND last IS NOT NULL
"""

COMPACTED_TICKS_SQL = _STORED_TICKS

RETAINED_TICKS_SQL = f"SELECT * FROM ({_STORED_TICKS}) WHERE date >= DATE '2023-12-31'"

AUDITED_TICKS_SQL = f"""
SELECT *, CASE WHEN date < DATE '2023-12-31' THEN 'archive' ELSE 'live' END AS origin FROM ({_STORED_TICKS})
WHERE symbol = 'QVX' AND time >= TIMESTAMPTZ '2023-12-01 00:00:00+00' AND time < TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""

PARTITION_TIERS_SQL = f"""
WITH p AS (
  SELECT 'price_ticks' AS table_name, date, count(*) AS rows FROM ({_STORED_TICKS}) GROUP BY date
  UNION ALL
  SELECT 'market_events', (DATE '1970-01-01' + CAST(epoch_us(time) // 86400000000 AS INTEGER)), count(*) FROM market_events
  WHERE time IS NOT NULL AND asset_id IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL AND event_type IS NOT NULL
    AND (details IS NULL OR json_valid(details)) GROUP BY 2
), a AS (SELECT *, (to_timestamp(0) + to_microseconds((date - DATE '1970-01-01' + 1) * 86400000000)) AS day_end FROM p)
SELECT table_name, date,
       CASE WHEN day_end > TIMESTAMPTZ '2025-12-24 12:34:56+00' THEN 'hot'
            WHEN day_end > TIMESTAMPTZ '2025-10-02 12:34:56+00' THEN 'warm'
            WHEN day_end > TIMESTAMPTZ '2023-12-31 12:34:56+00' THEN 'cold' ELSE 'archive' END AS tier, rows
FROM a
"""
