"""Halt latency and candle gap reports on small hand-built tables."""

import datetime as dt
import decimal

from candlewick.operators import candles as C
from candlewick.sources.schemas import PRICE_TICKS

UTC = dt.timezone.utc
D = decimal.Decimal


def t(day, hour, minute=0, second=0):
    return dt.datetime(2025, 3, day, hour, minute, second, tzinfo=UTC)


def test_candle_gaps_by_hand(spark):
    # Made-up ticks for this test.
    p = D("1")
    rows = [
        (t(1, 9, 15), "a1", "AAA", "XA", p, p, p, p, "feed", 1),
        (t(1, 9, 45), "a1", "AAA", "XA", p, p, p, p, "feed", 2),
        (t(1, 12, 5), "a1", "AAA", "XA", p, p, p, p, "feed", 3),    # 10:00 and 11:00 empty
        (t(1, 23, 10), "a1", "AAA", "XA", p, p, p, p, "feed", 4),
        (t(3, 1, 0), "a1", "AAA", "XA", p, p, p, p, "feed", 5),     # all of 2 March empty
        (t(3, 2, 0), "a1", "AAA", "XA", p, p, p, p, "feed", 6),
        (t(3, 5, 0), "a1", "AAA", "XA", p, p, None, p, "feed", 7),  # incomplete: not counted
        (t(1, 9, 0), "a1", "AAA", "XB", p, p, p, p, "feed", 8),     # another listing of a1
        (t(1, 10, 59), "a1", "AAA", "XB", p, p, p, p, "feed", 9),
    ]
    ticks = spark.createDataFrame(rows, PRICE_TICKS)
    got = sorted((r.exchange, r.gap_start.astimezone(UTC), r.gap_end.astimezone(UTC), r.missing_buckets)
                 for r in C.candle_gaps(ticks, "1 hour").collect())
    assert got == [
        ("XA", t(1, 10), t(1, 12), 2),
        ("XA", t(1, 13), t(1, 23), 10),
        ("XA", t(2, 0), t(3, 1), 25),
    ]


def test_candle_returns_by_hand(spark):
    # Made-up ticks for this test.
    def tick(ts, last, seq):
        return (ts, "a1", "AAA", "XA", D("1"), D("1"), D(last), D("1"), "feed", seq)

    ticks = spark.createDataFrame([
        tick(t(1, 9, 10), "10", 1),
        tick(t(1, 9, 50), "12", 2),
        tick(t(1, 10, 30), "0", 3),
        tick(t(1, 11, 0), "5", 4),
        tick(t(3, 1, 0), "6", 5),     # 2 March has no candle
    ], PRICE_TICKS)
    got = sorted((r.bucket.astimezone(UTC), r.close, r.prev_close, r.ret)
                 for r in C.candle_returns(ticks, "1 hour").collect())
    assert got == [
        (t(1, 9), D("12"), None, None),
        (t(1, 10), D("0"), D("12"), -1.0),
        (t(1, 11), D("5"), D("0"), None),
        (t(3, 1), D("6"), D("5"), 0.2),
    ]
