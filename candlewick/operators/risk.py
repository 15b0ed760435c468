"""One-day value at risk from the price moves of past days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import DEFAULT_AS_OF, MICROS_PER_DAY, accepted_tick, as_utc, epoch_micros, tick_order_key, wide_product
from candlewick.operators.trading import _VALIDATED, open_positions, to_money

SCENARIOS = 250
#: The loss that 95 % of the scenarios stay below is the 13th largest of 250.
WORST = 13


def daily_moves(ticks: DataFrame, as_of=DEFAULT_AS_OF, days: int = SCENARIOS) -> DataFrame:
    """``asset_id``, ``day`` and ``move`` of the last ``days`` whole UTC days, only where the close changed.

    A close is the newest price before the day's end, however old. All older
    ticks count for the day before the first move, so an asset has at most one
    row per day, however long its history.
    """
    end = epoch_micros(as_utc(as_of)) // MICROS_PER_DAY
    first = end - days - 1
    day = F.greatest(F.floor(F.unix_micros("time") / F.lit(MICROS_PER_DAY)), F.lit(first))
    closes = (ticks.where(accepted_tick() & (F.unix_micros("time") < end * MICROS_PER_DAY)).groupBy("asset_id", day.alias("day"))
              .agg(F.max_by("last", tick_order_key()).cast("double").alias("close")))
    previous = F.lag("close").over(Window.partitionBy("asset_id").orderBy("day"))
    moves = closes.withColumn("move", F.col("close") / F.nullif(previous, F.lit(0.0)) - 1)
    return moves.where(F.col("move").isNotNull() & (F.col("move") != 0) & (F.col("day") > first)).select("asset_id", "day", "move")


def value_at_risk(valid: DataFrame, assets: DataFrame, ticks: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = SCENARIOS, worst: int = WORST) -> DataFrame:
    """Market value, value at risk and mean of the worst losses per user and currency with a priced position.

    Every past day is a scenario: today's holdings lose what they would have lost
    with that day's price moves. A holding takes all moves of its asset along to
    its user as one array. They are spread into days only there, so a task sums no
    more scenarios than its users have. A day on which nothing moved loses nothing.
    """
    held = open_positions(valid, assets, ticks, as_of).where("_price is not null").select("user_id", "currency", "asset_id", wide_product(F.col("net_quantity"), F.col("_price")).cast("decimal(38,16)").alias("_value"))
    values = held.groupBy("user_id", "currency").agg(to_money(F.sum("_value")).alias("market_value"))
    # A fixed number of tasks: the arrays are small, and few tasks would each hold the scenarios of many users.
    tasks = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moves = daily_moves(ticks, as_of, days).groupBy("asset_id").agg(F.collect_list(F.struct("day", "move")).alias("_moves"))
    losses = (held.join(moves, "asset_id").select("user_id", "currency", F.col("_value").cast("double").alias("_value"), "_moves").repartition(tasks, "user_id", "currency")
              .select("user_id", "currency", "_value", F.inline("_moves")).groupBy("user_id", "currency", "day").agg(F.sum(-F.col("_value") * F.col("move")).alias("loss"))
              .groupBy("user_id", "currency").agg(F.collect_list("loss").alias("losses")))
    some = F.coalesce("losses", F.array().cast("array<double>"))
    ranked = F.slice(F.sort_array(F.concat(some, F.array_repeat(F.lit(0.0), F.lit(days) - F.size(some))), asc=False), 1, worst)
    mean = F.aggregate(ranked, F.lit(0.0), lambda total, loss: total + loss) / worst
    return values.join(losses, ["user_id", "currency"], "left").select("user_id", "currency", "market_value", ranked[worst - 1].alias("value_at_risk"), mean.alias("shortfall"))


# Reference SQL (DuckDB) at the default time.
VALUE_AT_RISK_SQL = _VALIDATED + """
, t AS (SELECT asset_id, last, epoch_us(time) AS us, epoch_us(time)::HUGEINT * 100000000000000000000 + seq AS k FROM price_ticks
        WHERE time IS NOT NULL AND asset_id IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL AND bid IS NOT NULL AND ask IS NOT NULL AND last IS NOT NULL),
  p AS (SELECT user_id, asset_id, sum(sgn * quantity) AS nq FROM ok WHERE time <= TIMESTAMPTZ '2025-12-31 12:34:56+00' GROUP BY ALL HAVING sum(sgn * quantity) <> 0),
  px AS (SELECT asset_id, arg_max(last, k) AS price FROM t WHERE us <= epoch_us(TIMESTAMPTZ '2025-12-31 12:34:56+00') GROUP BY asset_id),
  h AS (SELECT p.*, upper(regexp_replace(a.currency, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS currency, nq * price AS val FROM p JOIN assets a ON a.id = p.asset_id JOIN px USING (asset_id)),
  days AS (SELECT unnest(range(0, 251)) AS i),
  daily AS (SELECT asset_id, us // 86400000000 AS day, arg_max(last, k) AS last FROM t GROUP BY ALL),
  grid AS (SELECT a.asset_id, i, epoch_us(TIMESTAMPTZ '2025-12-31 00:00:00+00') // 86400000000 - 251 + i AS day FROM (SELECT DISTINCT asset_id FROM h) a, days),
  closes AS (SELECT g.asset_id, g.i, d.last::DOUBLE AS c FROM grid g ASOF LEFT JOIN daily d ON d.asset_id = g.asset_id AND g.day >= d.day),
  moves AS (SELECT b.asset_id, b.i, coalesce(b.c / nullif(a.c, 0) - 1, 0) AS move FROM closes b JOIN closes a ON a.asset_id = b.asset_id AND a.i = b.i - 1),
  losses AS (SELECT user_id, currency, i, -sum(val::DOUBLE * move) AS loss FROM h JOIN moves USING (asset_id) GROUP BY ALL),
  worst AS (SELECT user_id, currency, list_sort(list(loss), 'DESC')[1:13] AS w FROM losses GROUP BY ALL)
SELECT user_id, currency, CAST(round(sum(val), 8) AS DECIMAL(38,8)) AS market_value, any_value(w)[13] AS value_at_risk, list_avg(any_value(w)) AS shortfall
FROM h JOIN worst USING (user_id, currency) GROUP BY user_id, currency
"""
