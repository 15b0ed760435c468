"""JSON details, halt intervals and ticks during halts on small made-up events."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from candlewick.functions.columns import UTC
from candlewick.operators.timeseries import event_details
from candlewick.plans.session import prepare
from candlewick.sources.schemas import MARKET_EVENTS

T0 = dt.datetime(2025, 3, 1, 9, 0, tzinfo=UTC)


def ev(spark, rows):
    return spark.createDataFrame([Row(time=T0 + dt.timedelta(minutes=m), asset_id=a, symbol="S", exchange="X",
                                      event_type=k, details=d) for m, a, k, d in rows], MARKET_EVENTS)


def test_event_details(spark):
    prepare(spark)
    # Made-up details: valid, repeated key, truncated, array, mistyped and absent members.
    df = ev(spark, [
        (0, "a", "halt", '{"reason": "news", "level": 2, "expected_duration_s": 900}'),
        (1, "a", "halt", '{"reason": "x", "reason": "y", "level": 1, "level": 3}'),
        (2, "a", "halt", '{"reason": "news", "level": 2'),
        (3, "a", "halt", '[1, 2]'),
        (4, "a", "halt", '{"reason": 5, "level": "2", "expected_duration_s": 1.5}'),
        (5, "a", "halt", None),
        (6, "a", "halt", '{}'),
    ])
    got = [(r.valid, r.reason, r.level, r.expected_duration_s) for r in event_details(df).orderBy("time").collect()]
    assert got == [
        (True, "news", 2, 900), (True, "y", 3, None), (False, None, None, None), (False, None, None, None),
        (True, None, None, None), (False, None, None, None), (True, None, None, None)]


def _expected_details(text):
    import json

    if text is None:
        return (False, None, None, None)
    try:
        obj = json.loads(text)
    except ValueError:
        return (False, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None)

    def integer(v, bits):
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)
        return v if ok else None

    reason = obj.get("reason")
    return (True, reason if isinstance(reason, str) else None, integer(obj.get("level"), 32),
            integer(obj.get("expected_duration_s"), 64))


def test_event_details_match_python_json(spark, data_root):
    import os

    from candlewick.sources.tables import Catalog

    prepare(spark)
    for scale in ("sf0.01", "odd"):
        events = Catalog(spark, os.path.join(data_root, scale)).market_events
        rows = events.select("time", "asset_id", "event_type", "details").collect()
        want = sorted((r.time, r.asset_id, r.event_type) + _expected_details(r.details) for r in rows)
        got = sorted(tuple(r) for r in event_details(events).collect())
        assert got == want
