"""Outages across clock changes, and statements of months without trades. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from candlewick.operators.sessions import feed_outages

TICK = "time timestamp, asset_id string, symbol string, exchange string, bid decimal(28,8), ask decimal(28,8), last decimal(28,8), volume decimal(28,8), seq long"


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def ticks(spark, rows):
    return spark.createDataFrame([(t, asset, "A", exchange, *[p and Decimal(p)] * 3, None, k) for k, (t, asset, exchange, p) in enumerate(rows)], TICK)


def test_outages_follow_the_clock(spark):
    exchanges = spark.createDataFrame([("NY", "America/New_York"), ("BAD", "Mars/Olympus"), ("ALL", "UTC")], "code string, timezone string")
    hours = spark.createDataFrame([("NY", 570, 600, [1, 5]), ("BAD", 0, 1440, [1, 2, 3, 4, 5, 6, 7]), ("ALL", 600, 600, [1])], "exchange string, opens int, closes int, days array<int>")
    # Clocks change on 9 March and 2 November 2025, both between a Friday and a Monday.
    for friday, monday in ((utc(2025, 3, 7, 14, 30), utc(2025, 3, 10, 13, 30)), (utc(2025, 10, 31, 13, 30), utc(2025, 11, 3, 14, 30))):
        minute = dt.timedelta(minutes=1)
        rows = [(friday - 60 * minute, "a", "NY", "1"), (friday + 10 * minute, "a", "NY", "1"), (friday + 12 * minute, "a", "NY", None), (monday + 15 * minute, "a", "NY", "1"),
                (monday + 15 * minute, "a", "NY", "1"), (friday, "a", "BAD", "1"), (friday, "a", "ALL", "1"), (friday, "a", "GONE", "1")]
        found = feed_outages(ticks(spark, rows), exchanges, hours, monday + 29 * minute + dt.timedelta(seconds=59)).orderBy("gap_start").collect()
        got = [(r.exchange, r.session_date, r.gap_start.astimezone(dt.timezone.utc), r.gap_end.astimezone(dt.timezone.utc), r.duration_s) for r in found]
        assert got == [("NY", friday.date(), friday + 10 * minute, friday + 30 * minute, 1200), ("NY", monday.date(), monday, monday + 15 * minute, 900)]
