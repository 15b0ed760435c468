"""OHLCV candles: build, refresh, backfill and reconcile.

One grouping serves every width: ticks are grouped by (bucket, asset_id,
symbol, exchange); open and close are the ``last`` price of the first and
last tick in (time, seq) order, high and low its extremes, volume the sum.
The plan is a partial hash aggregate before a single shuffle on the group
key, so a hot asset is pre-aggregated on the map side and never lands
whole in one task.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import (
    DEFAULT_AS_OF,
    MICROS_PER_DAY,
    accepted_tick,
    bucket_start,
    ceil_micros,
    epoch_micros,
    floor_micros,
    from_micros,
    tick_order_key,
    ts_lit,
    utc_date,
    wide_product,
    width_micros,
)
from candlewick.sources.schemas import CANDLES
from candlewick.sources.storage import gather, list_partition_values, overwrite_partitions, path_exists

KEY = ["bucket", "asset_id", "symbol", "exchange"]
CANDLE_COLUMNS = [f.name for f in CANDLES.fields]

# Refresh policy of each standard width: (width, start offset, end offset).
POLICIES = {
    "1m": ("1 minute", dt.timedelta(hours=1), dt.timedelta(minutes=1)),
    "5m": ("5 minutes", dt.timedelta(hours=6), dt.timedelta(minutes=5)),
    "1h": ("1 hour", dt.timedelta(days=2), dt.timedelta(hours=1)),
    "1d": ("1 day", dt.timedelta(days=30), dt.timedelta(days=1)),
}


def accepted_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that count: listing, time and all three prices present; null volume is 0."""
    return ticks.filter(accepted_tick()).withColumn("volume", F.coalesce(F.col("volume"), F.lit(0).cast("decimal(28,8)")))


def candles(ticks: DataFrame, width="1 hour") -> DataFrame:
    """OHLCV candles of any width aligned to the Unix epoch, from raw ticks."""
    key = tick_order_key("time", "seq")
    return (
        accepted_ticks(ticks)
        .select(bucket_start("time", width).alias("bucket"), "asset_id", "symbol", "exchange", "last", "volume", key.alias("_k"))
        .groupBy(*KEY)
        .agg(
            F.min_by("last", "_k").alias("open"),
            F.max("last").alias("high"),
            F.min("last").alias("low"),
            F.max_by("last", "_k").alias("close"),
            F.sum("volume").cast("decimal(38,8)").alias("volume"),
        )
        .select(*CANDLE_COLUMNS)
    )


def vwap_by_bucket(ticks: DataFrame, width="1 hour") -> DataFrame:
    """Volume-weighted average price per listing and bucket, from the candle's ticks.

    The same ticks as the candle of that bucket count (copies included, so
    ``volume`` equals the candle's volume). The notional
    ``last * volume`` is exact; ``vwap`` is notional over volume, rounded to
    the eight places that prices have, so it never leaves the candle's range,
    and null where the bucket traded no volume. One partial hash aggregate
    and a single shuffle on the group key, like the candles.
    """
    vol = F.sum("volume").cast("decimal(38,8)")
    notional = F.sum(wide_product(F.col("last"), F.col("volume")))
    out = (accepted_ticks(ticks)
           .select(bucket_start("time", width).alias("bucket"), "asset_id", "symbol", "exchange", "last", "volume")
           .groupBy(*KEY)
           .agg(F.count(F.lit(1)).alias("ticks"), vol.alias("volume"), notional.alias("notional")))
    vwap = F.when(F.col("volume") != 0,
                  (F.col("notional") / F.col("volume")).cast("decimal(38,8)").cast("double"))
    return out.select(*KEY, "ticks", "volume", "notional", vwap.alias("vwap"))


def candle_gaps(ticks: DataFrame, width="1 hour") -> DataFrame:
    """Runs of empty buckets between two candles of the same listing.

    One row per gap: ``gap_start`` is the first bucket without a tick,
    ``gap_end`` the next bucket with one, ``missing_buckets`` the count in
    between. Long gaps point at feed outages, short ones at quiet markets.
    The next bucket is found in two steps so that no window spans a whole
    listing: within each (listing, UTC day) by the buckets of that day, and
    across days by one (first, last) row per listing and day. Both steps
    read the distinct buckets, which are checkpointed so the ticks are
    scanned and reduced once.
    """
    from candlewick.sources.storage import cut_lineage

    w = width_micros(width)
    listing = ["asset_id", "symbol", "exchange"]
    b = cut_lineage(accepted_ticks(ticks)
                    .select(*listing, F.unix_micros(bucket_start("time", width)).alias("_b"))
                    .distinct()
                    .withColumn("_day", F.floor(F.col("_b") / F.lit(MICROS_PER_DAY)).cast("long")))
    in_day = b.select(*listing, "_b", F.lead("_b").over(Window.partitionBy(*listing, "_day").orderBy("_b")).alias("_next"))
    days = b.groupBy(*listing, "_day").agg(F.min("_b").alias("_first"), F.max("_b").alias("_last"))
    across = days.select(*listing, F.col("_last").alias("_b"),
                         F.lead("_first").over(Window.partitionBy(*listing).orderBy("_day")).alias("_next"))
    pairs = in_day.unionByName(across).filter(F.col("_next") - F.col("_b") > F.lit(w))
    return pairs.select(*listing, F.timestamp_micros(F.col("_b") + F.lit(w)).alias("gap_start"),
                        F.timestamp_micros("_next").alias("gap_end"),
                        ((F.col("_next") - F.col("_b")) / F.lit(w) - 1).cast("long").alias("missing_buckets"))


def candle_returns(ticks: DataFrame, width="1 hour") -> DataFrame:
    """Close-to-close return of every candle against the listing's previous candle.

    ``ret`` is ``close / prev_close - 1`` rounded to eight places; it is null
    for a listing's first candle and where the previous close is zero. The
    previous close comes from within the (listing, UTC day) for all but the
    first candle of a day, and from one (first, last) row per listing and
    day otherwise, so no window spans a whole listing. The candles are
    checkpointed because both steps read them.
    """
    from candlewick.sources.storage import cut_lineage

    listing = ["asset_id", "symbol", "exchange"]
    c = cut_lineage(candles(ticks, width).select("bucket", *listing, "close")
                    .withColumn("_day", F.floor(F.unix_micros("bucket") / F.lit(MICROS_PER_DAY)).cast("long")))
    in_day = (c.withColumn("prev_close", F.lag("close").over(Window.partitionBy(*listing, "_day").orderBy("bucket")))
              .filter(F.col("prev_close").isNotNull())
              .select("bucket", *listing, "close", "prev_close"))
    days = c.groupBy(*listing, "_day").agg(F.min("bucket").alias("bucket"), F.min_by("close", "bucket").alias("close"),
                                           F.max_by("close", "bucket").alias("_last"))
    first = days.select("bucket", *listing, "close",
                        F.lag("_last").over(Window.partitionBy(*listing).orderBy("_day")).alias("prev_close"))
    ret = F.when(F.col("prev_close") != 0,
                 F.round(F.col("close").cast("double") / F.col("prev_close").cast("double") - F.lit(1.0), 8))
    return in_day.unionByName(first).select("*", ret.alias("ret"))


def candle_partials(ticks: DataFrame, width="1 minute", within=()) -> DataFrame:
    """Candles that keep the (time, seq) keys of their open and close ticks.

    Partials of a fine width roll up exactly into any coarser width that is
    a multiple of it (``rollup``), so several candle tables can be built
    from one pass over the ticks. ``within`` names columns that are the same for
    all ticks of a bucket; ticks already partitioned by them stay where they are.
    """
    key = tick_order_key("time", "seq")
    return (
        accepted_ticks(ticks)
        .select(bucket_start("time", width).alias("bucket"), "asset_id", "symbol", "exchange", "last", "volume", key.alias("_k"), *within)
        .groupBy(*within, *KEY)
        .agg(
            F.min("_k").alias("open_k"), F.min_by("last", "_k").alias("open"),
            F.max("last").alias("high"), F.min("last").alias("low"),
            F.max("_k").alias("close_k"), F.max_by("last", "_k").alias("close"),
            F.sum("volume").cast("decimal(38,8)").alias("volume"),
        )
    )


def rollup(partials: DataFrame, width, keep_keys: bool = False, within=()) -> DataFrame:
    """Coarser candles from finer partials; the width must be a multiple of theirs. ``within`` is as for the partials."""
    out = (partials.withColumn("bucket", bucket_start("bucket", width))
           .groupBy(*within, *KEY)
           .agg(F.min("open_k").alias("open_k"), F.min_by("open", "open_k").alias("open"),
                F.max("high").alias("high"), F.min("low").alias("low"),
                F.max("close_k").alias("close_k"), F.max_by("close", "close_k").alias("close"),
                F.sum("volume").cast("decimal(38,8)").alias("volume")))
    return out if keep_keys else out.select(*CANDLE_COLUMNS)


def build_candle_tables(ticks: DataFrame, root: str, widths=("1 minute", "5 minutes", "1 hour", "1 day"),
                        names=("candles_1m", "candles_5m", "candles_1h", "candles_1d")) -> dict[str, str]:
    """Write several candle tables from one pass over the ticks.

    Ticks are shuffled once, into ranges of (day, asset), and aggregated there
    to partials of the finest width. No bucket of any width crosses a range,
    so every table is rolled up and written from the kept partials where they
    are. A day here is the shortest run of whole days that all widths divide.
    """
    finest = min(widths, key=width_micros)
    if any(width_micros(w) % width_micros(finest) for w in widths):
        raise ValueError("every width must be a multiple of the finest")
    days = dt.timedelta(microseconds=math.lcm(MICROS_PER_DAY, *map(width_micros, widths)))
    near = (accepted_ticks(ticks).select("time", "asset_id", "symbol", "exchange", "bid", "ask", "last", "volume", "seq", bucket_start("time", days).alias("_days"))
            .repartitionByRange("_days", "asset_id"))
    partials = candle_partials(near, finest, within=["_days"]).persist(StorageLevel.DISK_ONLY)
    paths = {}
    try:
        for w, name in zip(widths, names):
            paths[name] = f"{root.rstrip('/')}/{name}"
            _write_new(rollup(partials, w, within=["_days"]), paths[name])
    finally:
        partials.unpersist()
    return paths


def with_date(candle_df: DataFrame) -> DataFrame:
    return candle_df.withColumn("date", utc_date("bucket"))


def write_candles(candle_df: DataFrame, path: str) -> None:
    """Write a new candle table partitioned by the UTC date of its bucket (the path must not exist).

    A quiet day is one file; a day on which far more listings trade is
    written by several tasks. (Range partitioning would evaluate the whole
    aggregation a second time to sample its bounds.)
    """
    _write_new(gather(with_date(candle_df), "date"), path)


def _write_new(candle_df: DataFrame, path: str) -> None:
    """Write candles by date from the tasks that hold them."""
    (with_date(candle_df)
        .sortWithinPartitions("date", "asset_id", "bucket")
        .write.mode("errorifexists").option("compression", "zstd")
        .partitionBy("date").parquet(path))


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(CANDLES.fields + [T.StructField("date", T.DateType())])
    # A date that a refresh has emptied holds one row without a bucket.
    return spark.read.schema(schema).parquet(path).filter(F.col("bucket").isNotNull())


def policy_window(width, as_of, start_offset, end_offset) -> tuple[dt.datetime, dt.datetime]:
    """Buckets lying wholly inside [as_of - start_offset, as_of - end_offset)."""
    w = width_micros(width)
    a = epoch_micros(as_of)
    lo = ceil_micros(a - start_offset // dt.timedelta(microseconds=1), w)
    hi = floor_micros(a - end_offset // dt.timedelta(microseconds=1), w)
    return from_micros(lo), from_micros(max(lo, hi))


def _dates_between(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    if end <= start:
        return []
    last = from_micros(epoch_micros(end) - 1).date()
    d, out = start.date(), []
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=1)
    return out


def ticks_between(ticks: DataFrame, start, end) -> DataFrame:
    """Ticks with start <= time < end; prunes date partitions when the table has them."""
    df = ticks.filter((F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end)))
    if "date" in ticks.columns:
        s = start.date() if isinstance(start, dt.datetime) else start
        e = from_micros(epoch_micros(end) - 1).date()
        df = df.filter((F.col("date") >= F.lit(s)) & (F.col("date") <= F.lit(e)))
    return df


def recompute_range(spark: SparkSession, stored_path: str, ticks: DataFrame, width, start, end) -> DataFrame:
    """Recompute buckets wholly inside [start, end) in a stored candle table.

    Only the date partitions overlapping the range are rewritten; inside
    them, buckets outside the range are carried over unchanged. The new
    partition contents are staged first, because Spark must not overwrite
    a path it is still reading. Overwriting replaces only dates that have
    rows, so a date that loses all its candles gets one row without a
    bucket, which ``read_candles`` skips. Returns the whole table after the run.
    """
    w = width_micros(width)
    lo = from_micros(ceil_micros(epoch_micros(start), w))
    hi = from_micros(floor_micros(epoch_micros(end), w))
    if hi <= lo:
        return read_candles(spark, stored_path).select(*CANDLE_COLUMNS)
    fresh = candles(ticks_between(ticks, lo, hi), width)
    dates = _dates_between(lo, hi)
    parts = [with_date(fresh)]
    if path_exists(spark, stored_path):
        kept = (read_candles(spark, stored_path)
                .filter(F.col("date").isin(dates))
                .filter((F.col("bucket") < ts_lit(lo)) | (F.col("bucket") >= ts_lit(hi))))
        parts.append(kept.select(*CANDLE_COLUMNS, "date"))
    new_parts = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    staging = f"{stored_path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    new_parts.write.mode("errorifexists").partitionBy("date").parquet(staging)
    staged = read_candles(spark, staging)
    stored_dates = set(list_partition_values(spark, stored_path, "date")) & {d.isoformat() for d in dates}
    emptied = stored_dates - set(list_partition_values(spark, staging, "date"))
    if emptied:
        no_candles = [(*[None] * len(CANDLE_COLUMNS), dt.date.fromisoformat(d)) for d in sorted(emptied)]
        staged = staged.unionByName(spark.createDataFrame(no_candles, staged.schema))
    overwrite_partitions(gather(staged, "date"), stored_path, "date")
    _remove_own_folder(spark, staging)
    return read_candles(spark, stored_path).select(*CANDLE_COLUMNS)


def refresh_candles(spark: SparkSession, stored_path: str, ticks: DataFrame, policy: str = "1h", as_of=DEFAULT_AS_OF) -> DataFrame:
    """One scheduled run of a refresh policy ('1m', '5m', '1h' or '1d') at ``as_of``."""
    width, start_offset, end_offset = POLICIES[policy]
    start, end = policy_window(width, as_of, start_offset, end_offset)
    return recompute_range(spark, stored_path, ticks, width, start, end)


def backfill_candles(spark: SparkSession, stored_path: str, ticks: DataFrame, width="1 hour",
                     start="2023-10-01", end="2025-12-01") -> DataFrame:
    """Recompute an explicit range the refresh policies no longer reach."""
    return recompute_range(spark, stored_path, ticks, width, start, end)


def reconcile_candles(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every bucket whose stored and freshly computed candles differ, or exist on one side only."""
    vals = ("open", "close", "high", "low", "volume")
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in KEY], *[F.col(c).alias(f"stored_{c}") for c in vals],
                      F.lit(True).alias("_s"))
    f = fresh.select(*[F.col(k).alias(f"_f_{k}") for k in KEY], *[F.col(c).alias(f"fresh_{c}") for c in vals],
                     F.lit(True).alias("_f"))
    j = s.join(f, on=[F.col(f"_s_{k}") == F.col(f"_f_{k}") for k in KEY], how="full_outer")
    differs = F.col("_s").isNull() | F.col("_f").isNull()
    for c in vals:
        differs = differs | ~F.col(f"stored_{c}").eqNullSafe(F.col(f"fresh_{c}"))
    return j.filter(differs).select(
        *[F.coalesce(f"_s_{k}", f"_f_{k}").alias(k) for k in KEY],
        *[F.col(f"stored_{c}") for c in vals],
        *[F.col(f"fresh_{c}") for c in vals],
    )


def last_n_candles(ticks: DataFrame, n: int = 24, as_of=DEFAULT_AS_OF, width="1 hour") -> DataFrame:
    """The newest n closed candles of every listing, rank 1 being the newest."""
    w = width_micros(width)
    cutoff = from_micros(floor_micros(epoch_micros(as_of), w))
    closed = candles(ticks.filter(F.col("time") < ts_lit(as_of)), width).filter(F.col("bucket") < ts_lit(cutoff))
    win = Window.partitionBy("asset_id", "symbol", "exchange").orderBy(F.col("bucket").desc())
    return (closed.withColumn("rank", F.row_number().over(win).cast("int"))
            .filter(F.col("rank") <= n))


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


# Reference SQL (DuckDB, tables as views under their names) for candles of
# one width; {width_us} is the width in microseconds.
_CANDLES_SQL = """
WITH t AS (
  SELECT epoch_us(time) - (epoch_us(time) % {width_us}) AS b, asset_id, symbol, exchange, last,
         coalesce(volume, 0) AS volume, epoch_us(time)::HUGEINT * 100000000000000000000 + seq AS k
  FROM price_ticks
  WHERE time IS NOT NULL AND asset_id IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND bid IS NOT NULL AND ask IS NOT NULL AND last IS NOT NULL
)
SELECT to_timestamp(0) + to_microseconds(b) AS bucket, asset_id, symbol, exchange,
       arg_min(last, k) AS open, max(last) AS high, min(last) AS low, arg_max(last, k) AS close,
       CAST(sum(volume) AS DECIMAL(38,8)) AS volume
FROM t GROUP BY b, asset_id, symbol, exchange
"""

ONE_MINUTE_CANDLES_SQL = _CANDLES_SQL.format(width_us=60_000_000)
FIVE_MINUTE_CANDLES_SQL = _CANDLES_SQL.format(width_us=300_000_000)
HOURLY_CANDLES_SQL = _CANDLES_SQL.format(width_us=3_600_000_000)
DAILY_CANDLES_SQL = _CANDLES_SQL.format(width_us=86_400_000_000)
FIFTEEN_MINUTE_CANDLES_SQL = _CANDLES_SQL.format(width_us=900_000_000)

LAST_24_HOURLY_CANDLES_SQL = """
WITH t AS (
  SELECT epoch_us(time) - (epoch_us(time) % 3600000000) AS b, asset_id, symbol, exchange, last,
         coalesce(volume, 0) AS volume, epoch_us(time)::HUGEINT * 100000000000000000000 + seq AS k
  FROM price_ticks
  WHERE time IS NOT NULL AND asset_id IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND bid IS NOT NULL AND ask IS NOT NULL AND last IS NOT NULL
    AND time < TIMESTAMPTZ '2025-12-31 12:34:56+00'
), c AS (
  SELECT b, asset_id, symbol, exchange, arg_min(last, k) AS open, max(last) AS high, min(last) AS low,
         arg_max(last, k) AS close, CAST(sum(volume) AS DECIMAL(38,8)) AS volume
  FROM t GROUP BY b, asset_id, symbol, exchange
  HAVING b + 3600000000 <= epoch_us(TIMESTAMPTZ '2025-12-31 12:34:56+00')
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY asset_id, symbol, exchange ORDER BY b DESC) AS INTEGER) AS rank FROM c
)
SELECT to_timestamp(0) + to_microseconds(b) AS bucket, asset_id, symbol, exchange, open, high, low, close, volume, rank
FROM r WHERE rank <= 24
"""

# Reference SQL (DuckDB): hourly volume-weighted average price per listing.
HOURLY_VWAP_SQL = """
WITH t AS (
  SELECT epoch_us(time) - (epoch_us(time) % 3600000000) AS b, asset_id, symbol, exchange,
         coalesce(volume, 0) AS volume, CAST(last AS DECIMAL(19,8)) * CAST(coalesce(volume, 0) AS DECIMAL(19,8)) AS n
  FROM price_ticks
  WHERE time IS NOT NULL AND asset_id IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND bid IS NOT NULL AND ask IS NOT NULL AND last IS NOT NULL
), g AS (
  SELECT b, asset_id, symbol, exchange, count(*) AS ticks, CAST(sum(volume) AS DECIMAL(38,8)) AS volume,
         CAST(sum(n) AS DECIMAL(38,16)) AS notional
  FROM t GROUP BY b, asset_id, symbol, exchange
)
SELECT to_timestamp(0) + to_microseconds(b) AS bucket, asset_id, symbol, exchange, ticks, volume, notional,
       CASE WHEN volume <> 0 THEN round(CAST(notional AS DOUBLE) / CAST(volume AS DOUBLE), 8) END AS vwap
FROM g
"""

# Reference SQL (DuckDB): runs of empty hourly buckets between two candles of a listing.
HOURLY_CANDLE_GAPS_SQL = """
WITH c AS (
  SELECT DISTINCT asset_id, symbol, exchange, epoch_us(time) - (epoch_us(time) % 3600000000) AS b
  FROM price_ticks
  WHERE time IS NOT NULL AND asset_id IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND bid IS NOT NULL AND ask IS NOT NULL AND last IS NOT NULL
), n AS (SELECT *, lead(b) OVER (PARTITION BY asset_id, symbol, exchange ORDER BY b) AS nb FROM c)
SELECT asset_id, symbol, exchange, to_timestamp(0) + to_microseconds(b + 3600000000) AS gap_start,
       to_timestamp(0) + to_microseconds(nb) AS gap_end, (nb - b) // 3600000000 - 1 AS missing_buckets
FROM n WHERE nb - b > 3600000000
"""

# Reference SQL (DuckDB): hourly close-to-close returns against the listing's previous candle.
HOURLY_CANDLE_RETURNS_SQL = """
WITH c AS (""" + HOURLY_CANDLES_SQL + """),
     l AS (SELECT bucket, asset_id, symbol, exchange, close,
                  lag(close) OVER (PARTITION BY asset_id, symbol, exchange ORDER BY bucket) AS prev_close FROM c)
SELECT bucket, asset_id, symbol, exchange, close, prev_close,
       CASE WHEN prev_close <> 0 THEN round(CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1.0, 8) END AS ret
FROM l
"""
