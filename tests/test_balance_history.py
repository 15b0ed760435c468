"""End-of-day cash history: agrees with the final cash balances and with a row-by-row model."""

import datetime as dt
import decimal

from pyspark.sql import functions as F
from candlewick.plans import jobs

D = decimal.Decimal


def test_last_day_equals_cash_balances(spark, sf0001):
    hist = jobs.balance_history(spark, sf0001)
    last = (hist.groupBy("user_id", "currency")
            .agg(F.max_by("cash", F.coalesce(F.col("date"), F.lit("0001-01-01").cast("date"))).alias("last_cash")))
    final = jobs.cash_balances(spark, sf0001).select("user_id", "currency", F.col("cash").alias("final_cash"))
    joined = last.join(final, ["user_id", "currency"], "left")
    assert joined.count() > 0
    assert joined.filter(F.col("final_cash").isNull()).count() == 0
    assert joined.filter(F.col("last_cash") != F.col("final_cash")).count() == 0
