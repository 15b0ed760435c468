"""Trading sessions of exchanges, and the stretches of them without any tick.

Trading hours are wall-clock times of the exchange, so a session's instants
follow its time zone through clock changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import DEFAULT_AS_OF, MICROS_PER_MINUTE, MICROS_PER_SECOND, date_start, ts_lit, utc_date, width_micros
from candlewick.operators.candles import accepted_ticks
from candlewick.sources.storage import cut_lineage

MINUTES_PER_DAY = 24 * 60


def trading_hours_by_zone(hours: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Usable trading hours with the exchange's time zone as ``_zone``; hours out of order or in an unknown zone are left out."""
    known = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), F.col("timezone")).isNotNull()
    zones = exchanges.select(F.col("code").alias("exchange"), F.when(known, F.col("timezone")).alias("_zone")).where("_zone is not null")
    usable = (F.col("opens") >= 0) & (F.col("opens") < F.col("closes")) & (F.col("closes") <= MINUTES_PER_DAY)
    return hours.where(usable).join(zones, "exchange").select("exchange", "opens", "closes", "days", "_zone").distinct()


def _local_date(time: Column) -> Column:
    return utc_date(F.from_utc_timestamp(time, F.col("_zone")))


def _instant(date: str, minutes: str) -> Column:
    """When the clocks of ``_zone`` show so many minutes after midnight."""
    local = F.timestamp_micros(F.unix_micros(date_start(date)) + F.col(minutes).cast("long") * F.lit(MICROS_PER_MINUTE))
    return F.to_utc_timestamp(local, F.col("_zone"))


def _trades_on(date: str) -> Column:
    return F.array_contains("days", F.weekday(date) + 1)


def feed_outages(ticks: DataFrame, exchanges: DataFrame, hours: DataFrame, as_of=DEFAULT_AS_OF, min_gap="15 minutes") -> DataFrame:
    """Stretches of at least ``min_gap`` within trading hours in which an exchange sent no tick.

    Returns ``exchange``, ``session_date`` (local), ``gap_start``, ``gap_end``
    and ``duration_s``. Sessions count from the exchange's first accepted tick
    to ``as_of``; an outage ends with its session. Ticks are read once and
    reduced to the first and last one of every ``min_gap`` of time: no longer
    gap fits between two ticks of one such slice. What is left per exchange
    and session has a fixed size, however many ticks there are.
    """
    width = width_micros(min_gap)
    zoned = trading_hours_by_zone(hours, exchanges)
    t = (accepted_ticks(ticks).where(F.col("time") <= ts_lit(as_of)).select("exchange", "time").join(zoned, "exchange")
         .withColumn("_date", _local_date(F.col("time"))))
    inside = _trades_on("_date") & F.col("time").between(_instant("_date", "opens"), _instant("_date", "closes"))
    # Ticks outside sessions have no date; they only tell when the exchange's feed began.
    slices = cut_lineage(t.groupBy("exchange", F.when(inside, F.col("_date")).alias("session_date"), F.floor(F.unix_micros("time") / F.lit(width)).alias("_slice"))
                         .agg(F.min("time").alias("_from"), F.max("time").alias("_to")))

    began = slices.groupBy("exchange").agg(F.min("_from").alias("_began"))
    dates = F.sequence(_local_date(F.col("_began")), _local_date(ts_lit(as_of)))
    sessions = (zoned.join(began, "exchange").withColumn("session_date", F.explode(dates)).where(_trades_on("session_date"))
                .select("exchange", "session_date", F.greatest("_began", _instant("session_date", "opens")).alias("_opens"),
                        F.least(ts_lit(as_of), _instant("session_date", "closes")).alias("_closes")).where("_opens < _closes"))
    edges = sessions.select("exchange", "session_date", F.explode(F.array("_opens", "_closes")).alias("_from")).withColumn("_to", F.col("_from"))
    seen = slices.where("session_date is not null").select(*edges.columns).unionByName(edges)
    before = F.lag("_to").over(Window.partitionBy("exchange", "session_date").orderBy("_from", "_to"))
    length = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return (seen.select("exchange", "session_date", before.alias("gap_start"), F.col("_from").alias("gap_end")).where(length >= width)
            .withColumn("duration_s", F.floor(length / F.lit(MICROS_PER_SECOND)).cast("long")))


# Reference SQL (DuckDB).
FEED_OUTAGES_SQL = """
WITH t AS (SELECT DISTINCT exchange, time FROM price_ticks
           WHERE time IS NOT NULL AND asset_id IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL
             AND last IS NOT NULL AND time <= TIMESTAMPTZ '2025-12-31 12:34:56+00'),
  f AS (SELECT exchange, min(time) AS began FROM t GROUP BY exchange),
  h AS (SELECT h.exchange, opens, closes, days, timezone AS zone, began FROM trading_hours h JOIN exchanges e ON e.code = h.exchange JOIN f ON f.exchange = h.exchange
        WHERE 0 <= opens AND opens < closes AND closes <= 1440 AND timezone IN (SELECT name FROM pg_timezone_names())),
  d AS (SELECT *, unnest(generate_series(date_trunc('day', timezone(zone, began))::TIMESTAMP,
                                         date_trunc('day', timezone(zone, TIMESTAMPTZ '2025-12-31 12:34:56+00'))::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM h),
  s AS (SELECT exchange, CAST(day AS DATE) AS session_date, greatest(began, timezone(zone, day + to_minutes(opens))) AS a,
               least(TIMESTAMPTZ '2025-12-31 12:34:56+00', timezone(zone, day + to_minutes(closes))) AS b FROM d WHERE list_contains(days, isodow(day))),
  p AS (SELECT s.exchange, session_date, time FROM s JOIN t ON t.exchange = s.exchange AND time > a AND time < b
        UNION ALL SELECT exchange, session_date, a FROM s WHERE a < b UNION ALL SELECT exchange, session_date, b FROM s WHERE a < b),
  g AS (SELECT *, lag(time) OVER (PARTITION BY exchange, session_date ORDER BY time) AS previous FROM p)
SELECT exchange, session_date, previous AS gap_start, time AS gap_end, (epoch_us(time) - epoch_us(previous)) // 1000000 AS duration_s
FROM g WHERE epoch_us(time) - epoch_us(previous) >= 900000000
"""
