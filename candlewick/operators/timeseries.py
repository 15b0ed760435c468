"""Reads and reports over the tick and event time series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import (
    DEFAULT_AS_OF,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    as_utc,
    strict_json,
    strip_ws,
    tick_order_key,
    ts_lit,
    utc_date,
)
from candlewick.operators.asof import running_max_before
from candlewick.operators.candles import accepted_ticks, ticks_between
from candlewick.operators.ranking import dense_rank_by


def ticks_in_range(ticks: DataFrame, symbol: str | None = "QVX", exchange: str | None = "XBRV",
                   start="2025-12-30", end="2025-12-31", asset_id: str | None = None) -> DataFrame:
    """Ticks of one listing (or one asset) in [start, end), newest first with a dense rank.

    With ``asset_id`` the asset's ticks under every listing are returned;
    otherwise the listing (symbol, exchange) is matched exactly as stored.
    """
    sel = ticks_between(ticks, start, end)
    if asset_id is not None:
        sel = sel.filter(F.col("asset_id") == asset_id)
    else:
        sel = sel.filter((F.col("symbol") == symbol) & (F.col("exchange") == exchange))
    if "date" in sel.columns:
        sel = sel.drop("date")
    return dense_rank_by(sel, [F.col("time").desc(), F.col("seq").desc()], ["time", "seq"])


def events_in_range(events: DataFrame, event_type: str | None = "halt", start="2025-12-01", end="2026-01-01",
                    asset_id: str | None = None) -> DataFrame:
    """Events of one kind (trimmed, case-insensitive) and/or one asset in [start, end), newest first."""
    sel = ticks_between(events, start, end)
    if event_type is not None:
        sel = sel.filter(F.lower(strip_ws("event_type")) == event_type.strip().lower())
    if asset_id is not None:
        sel = sel.filter(F.col("asset_id") == asset_id)
    if "date" in sel.columns:
        sel = sel.drop("date")
    return dense_rank_by(sel, [F.col("time").desc()], ["time"])


def latest_prices(ticks: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest accepted tick per asset at or before ``as_of``, by (time, seq).

    Ticks are read once. The newest tick of every listing comes from a hash
    aggregate (partial per task, so a hot asset is reduced before the
    shuffle); its symbol and exchange are group keys, because text cannot live
    in a hash-aggregate buffer. The newest of an asset's few listings follows.
    """
    t = accepted_ticks(ticks).filter(F.col("time") <= ts_lit(as_of)).withColumn("_k", tick_order_key("time", "seq"))
    per_listing = t.groupBy("asset_id", "symbol", "exchange").agg(
        F.max("_k").alias("_k"), *[F.max_by(c, "_k").alias(c) for c in ("time", "seq", "bid", "ask", "last")])
    newest = F.max(F.struct("_k", "time", "seq", "symbol", "exchange", "bid", "ask", "last")).alias("_newest")
    return (per_listing.groupBy("asset_id").agg(newest)
            .select("asset_id", *[f"_newest.{c}" for c in ("time", "seq", "symbol", "exchange", "bid", "ask", "last")]))


def listing_changes(ticks: DataFrame) -> DataFrame:
    """Every listing of assets whose accepted ticks carry two or more (symbol, exchange) pairs.

    Distinct seqs per listing come from two plain aggregations (per seq, then
    per listing) rather than a distinct-count aggregate.
    """
    per_seq = (accepted_ticks(ticks).groupBy("asset_id", "symbol", "exchange", "seq")
               .agg(F.min("time").alias("_first"), F.max("time").alias("_last")))
    per_listing = per_seq.groupBy("asset_id", "symbol", "exchange").agg(
        F.min("_first").alias("first_time"), F.max("_last").alias("last_time"), F.count(F.lit(1)).alias("ticks"))
    multi = per_listing.groupBy("asset_id").count().filter(F.col("count") >= 2).select("asset_id")
    return per_listing.join(multi, "asset_id", "left_semi").select(
        "asset_id", "symbol", "exchange", "first_time", "last_time", "ticks")


def stale_assets(assets: DataFrame, ticks: DataFrame, as_of=DEFAULT_AS_OF, max_age=dt.timedelta(days=1)) -> DataFrame:
    """Active assets whose newest accepted tick at or before ``as_of`` is older than ``max_age``."""
    newest = (accepted_ticks(ticks).filter(F.col("time") <= ts_lit(as_of))
              .groupBy("asset_id").agg(F.max("time").alias("last_time")))
    a = assets.filter(F.col("is_active")).select(F.col("id").alias("asset_id"))
    j = a.join(newest, "asset_id", "left")
    cutoff = ts_lit(as_utc(as_of) - max_age)
    age = F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros("last_time")) / F.lit(MICROS_PER_SECOND)).cast("long")
    return (j.filter(F.col("last_time").isNull() | (F.col("last_time") < cutoff))
             .select("asset_id", "last_time", age.alias("age_s")))


def tick_lateness(ticks: DataFrame) -> DataFrame:
    """One row per distinct seq with its lateness in microseconds.

    Lateness is the greatest time among ticks with a smaller seq minus the
    tick's own time, or 0. Rows sharing a seq are copies, so one stands for all.
    """
    per_seq = (ticks.filter(F.col("seq").isNotNull() & F.col("time").isNotNull())
               .select("seq", "time", "asset_id").distinct())
    per_seq = per_seq.withColumn("_t", F.unix_micros("time"))
    withmax = running_max_before(per_seq, "seq", "_t", "_prev")
    lateness = F.greatest(F.coalesce(F.col("_prev") - F.col("_t"), F.lit(0)), F.lit(0))
    return withmax.select("seq", "asset_id", "time", lateness.alias("lateness_us"))


def late_tick_report(ticks: DataFrame, threshold=dt.timedelta(hours=1)) -> DataFrame:
    """Accepted ticks arriving later than the 1-minute refresh reach, with the policies they missed."""
    late = tick_lateness(accepted_ticks(ticks))
    us = F.col("lateness_us")
    limit = int(threshold.total_seconds() * MICROS_PER_SECOND)
    return late.filter(us > limit).select(
        "seq", "asset_id", "time",
        F.floor(us / F.lit(MICROS_PER_SECOND)).cast("long").alias("lateness_s"),
        (us > F.lit(MICROS_PER_HOUR)).alias("missed_1m"),
        (us > F.lit(6 * MICROS_PER_HOUR)).alias("missed_5m"),
        (us > F.lit(48 * MICROS_PER_HOUR)).alias("missed_1h"),
        (us > F.lit(30 * 24 * MICROS_PER_HOUR)).alias("missed_1d"),
    )


def tick_quality_report(ticks: DataFrame, late_after=dt.timedelta(hours=1)) -> DataFrame:
    """Daily data-quality counts per asset over raw ticks.

    Row-level counts are one partial aggregation. Distinct seqs and late
    ticks both come from the per-seq table that lateness needs anyway, so
    all ticks are shuffled once (by seq), not once more for a distinct count.
    """
    t = ticks.withColumn("date", utc_date("time"))
    counts = t.groupBy("asset_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("bid").isNull() | F.col("ask").isNull() | F.col("last").isNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("bid") > F.col("ask"), 1)).alias("crossed"),
        F.count(F.when(F.col("volume").isNull() | (F.col("volume") == 0), 1)).alias("zero_volume"),
    )
    limit = int(late_after.total_seconds() * MICROS_PER_SECOND)
    per_seq = (tick_lateness(ticks).groupBy("asset_id", utc_date("time").alias("date"))
               .agg(F.count(F.lit(1)).alias("_seqs"), F.count(F.when(F.col("lateness_us") > limit, 1)).alias("late")))
    j = counts.join(per_seq, on=[counts.asset_id.eqNullSafe(per_seq.asset_id), counts.date == per_seq.date], how="left")
    return j.select(counts.asset_id, counts.date, "rows", "rejected",
                    (F.col("rows") - F.coalesce("_seqs", F.lit(0))).alias("redelivered"), "crossed", "zero_volume",
                    F.coalesce(per_seq.late, F.lit(0)).cast("long").alias("late"))


def distinct_accepted(ticks: DataFrame, *columns: str) -> DataFrame:
    """Accepted ticks with redelivered copies collapsed to one: seq and ``columns`` (all columns if none are named).

    Rows sharing a seq are whole copies, so a distinct removes exactly the
    redeliveries and stays a hash aggregate (keeping the first row per seq
    would need a sort aggregate for the text columns).
    """
    accepted = accepted_ticks(ticks)
    return (accepted.select("seq", *columns) if columns else accepted).distinct()


def daily_exchange_summary(ticks: DataFrame) -> DataFrame:
    """Per exchange and UTC day: distinct ticks, distinct assets, volume and first/last tick.

    Two plain aggregations (per asset, then per exchange) count distinct
    assets without the row expansion of a distinct-count aggregate.
    """
    t = distinct_accepted(ticks, "exchange", "asset_id", "time", "volume").withColumn("date", utc_date("time"))
    per_asset = t.groupBy("exchange", "date", "asset_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("volume").alias("_v"),
        F.min("time").alias("_first"), F.max("time").alias("_last"))
    return per_asset.groupBy("exchange", "date").agg(
        F.sum("_n").alias("ticks"),
        F.count(F.lit(1)).alias("assets"),
        F.sum("_v").cast("decimal(38,8)").alias("volume"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
    )


def spread_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of the relative bid-ask spread per asset and day."""
    t = distinct_accepted(ticks, "asset_id", "time", "bid", "ask").filter((F.col("ask") + F.col("bid")) != 0)
    spread = ((F.col("ask") - F.col("bid")).cast("double") / ((F.col("ask") + F.col("bid")).cast("double") / F.lit(2.0)))
    q = F.percentile_approx(spread, [0.5, 0.95], accuracy)
    return (t.groupBy("asset_id", utc_date("time").alias("date"))
             .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
             .select("asset_id", "date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def approx_active_assets(ticks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per exchange and day, an HLL estimate of distinct assets and the exact tick count.

    The sketch keeps an exact coupon list at small cardinalities and about
    0.8 % relative error at lgConfigK 14 on large ones.
    """
    t = accepted_ticks(ticks)
    return (t.groupBy("exchange", utc_date("time").alias("date"))
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("asset_id", lg_config_k)).cast("long").alias("assets"),
                  F.count(F.lit(1)).alias("ticks")))


def event_details(events: DataFrame) -> DataFrame:
    """Typed reason, level and expected duration from JSON details; null where absent or mistyped."""
    v = strict_json("details")
    e = events.select("time", "asset_id", "event_type", v.alias("_v"))
    valid = F.col("_v").isNotNull() & F.schema_of_variant("_v").startswith("OBJECT")

    def member(name: str, kinds: tuple[str, ...], cast: str) -> Column:
        m = F.try_variant_get("_v", f"$.{name}", "variant")
        ok = valid & m.isNotNull() & F.schema_of_variant(m).isin(*kinds)
        return F.when(ok, F.try_variant_get("_v", f"$.{name}", cast))

    return e.select(
        "time", "asset_id", "event_type", valid.alias("valid"),
        member("reason", ("STRING",), "string").alias("reason"),
        member("level", ("BIGINT",), "int").alias("level"),
        member("expected_duration_s", ("BIGINT",), "bigint").alias("expected_duration_s"),
    )



# Reference SQL (DuckDB, tables as views under their names, session time zone UTC).
_ACCEPTED = """time IS NOT NULL AND asset_id IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND bid IS NOT NULL AND ask IS NOT NULL AND last IS NOT NULL"""

QVX_TICKS_ON_DEC_30_SQL = """
SELECT time, asset_id, symbol, exchange, bid, ask, last, volume, source, seq,
       dense_rank() OVER (ORDER BY time DESC, seq DESC) AS rank
FROM price_ticks
WHERE symbol = 'QVX' AND exchange = 'XBRV'
  AND time >= TIMESTAMPTZ '2025-12-30 00:00:00+00' AND time < TIMESTAMPTZ '2025-12-31 00:00:00+00'
"""

DECEMBER_HALTS_SQL = """
SELECT time, asset_id, symbol, exchange, event_type, details,
       dense_rank() OVER (ORDER BY time DESC) AS rank
FROM market_events
WHERE lower(regexp_replace(event_type, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) = 'halt'
  AND time >= TIMESTAMPTZ '2025-12-01 00:00:00+00' AND time < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

LATEST_PRICES_SQL = f"""
SELECT asset_id, arg_max(time, k) AS time, arg_max(seq, k) AS seq, arg_max(symbol, k) AS symbol,
       arg_max(exchange, k) AS exchange, arg_max(bid, k) AS bid, arg_max(ask, k) AS ask, arg_max(last, k) AS last
FROM (SELECT *, epoch_us(time)::HUGEINT * 100000000000000000000 + seq AS k FROM price_ticks
      WHERE {_ACCEPTED} AND time <= TIMESTAMPTZ '2025-12-31 12:34:56+00')
GROUP BY asset_id
"""

LISTING_CHANGES_SQL = f"""
WITH l AS (
  SELECT asset_id, symbol, exchange, min(time) AS first_time, max(time) AS last_time, count(DISTINCT seq) AS ticks
  FROM price_ticks WHERE {_ACCEPTED} GROUP BY asset_id, symbol, exchange
)
SELECT * FROM l WHERE asset_id IN (SELECT asset_id FROM l GROUP BY asset_id HAVING count(*) >= 2)
"""

STALE_ASSETS_SQL = f"""
WITH n AS (SELECT asset_id, max(time) AS last_time FROM price_ticks
           WHERE {_ACCEPTED} AND time <= TIMESTAMPTZ '2025-12-31 12:34:56+00' GROUP BY asset_id)
SELECT a.id AS asset_id, n.last_time,
       (epoch_us(TIMESTAMPTZ '2025-12-31 12:34:56+00') - epoch_us(n.last_time)) // 1000000 AS age_s
FROM assets a LEFT JOIN n ON n.asset_id = a.id
WHERE a.is_active AND (n.last_time IS NULL OR n.last_time < TIMESTAMPTZ '2025-12-30 12:34:56+00')
"""

TICK_QUALITY_SQL = """
WITH s AS (SELECT seq, any_value(time) AS time, any_value(asset_id) AS asset_id FROM price_ticks
           WHERE seq IS NOT NULL AND time IS NOT NULL GROUP BY seq),
     l AS (SELECT *, max(epoch_us(time)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(time) AS lat FROM s),
     late AS (SELECT asset_id, (DATE '1970-01-01' + CAST(epoch_us(time) // 86400000000 AS INTEGER)) AS date, count(*) AS late FROM l WHERE lat > 3600000000 GROUP BY ALL),
     c AS (SELECT asset_id, (DATE '1970-01-01' + CAST(epoch_us(time) // 86400000000 AS INTEGER)) AS date, count(*) AS rows,
                  count(*) FILTER (WHERE bid IS NULL OR ask IS NULL OR last IS NULL) AS rejected,
                  count(*) - count(DISTINCT seq) AS redelivered,
                  count(*) FILTER (WHERE bid > ask) AS crossed,
                  count(*) FILTER (WHERE volume IS NULL OR volume = 0) AS zero_volume
           FROM price_ticks GROUP BY ALL)
SELECT c.asset_id, c.date, rows, rejected, redelivered, crossed, zero_volume, coalesce(late.late, 0) AS late
FROM c LEFT JOIN late ON c.asset_id IS NOT DISTINCT FROM late.asset_id AND c.date = late.date
"""

LATE_TICKS_SQL = f"""
WITH s AS (SELECT seq, any_value(time) AS time, any_value(asset_id) AS asset_id FROM price_ticks
           WHERE {_ACCEPTED} GROUP BY seq),
     l AS (SELECT *, greatest(coalesce(max(epoch_us(time)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                                       - epoch_us(time), 0), 0) AS lat FROM s)
SELECT seq, asset_id, time, lat // 1000000 AS lateness_s, lat > 3600000000 AS missed_1m,
       lat > 21600000000 AS missed_5m, lat > 172800000000 AS missed_1h, lat > 2592000000000 AS missed_1d
FROM l WHERE lat > 3600000000
"""

DAILY_EXCHANGE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM price_ticks WHERE {_ACCEPTED})
SELECT exchange, (DATE '1970-01-01' + CAST(epoch_us(time) // 86400000000 AS INTEGER)) AS date, count(*) AS ticks, count(DISTINCT asset_id) AS assets,
       CAST(sum(coalesce(volume, 0)) AS DECIMAL(38,8)) AS volume, min(time) AS first_time, max(time) AS last_time
FROM d GROUP BY ALL
"""

ACTIVE_ASSETS_EXACT_SQL = f"""
SELECT exchange, (DATE '1970-01-01' + CAST(epoch_us(time) // 86400000000 AS INTEGER)) AS date, count(DISTINCT asset_id) AS assets, count(*) AS ticks
FROM price_ticks WHERE {_ACCEPTED} GROUP BY ALL
"""
