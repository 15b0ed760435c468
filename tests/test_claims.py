"""Round-based first-come claims equal serial processing; results do not depend on partitioning."""

import random
from collections import Counter

from pyspark.sql import functions as F

from candlewick.operators.mutations import first_come_claims


def serial(rows):
    taken = [set(), set()]
    made = set()
    for seq, a, b in sorted(rows):
        keys = [a, b]
        if any(k is not None and k in taken[i] for i, k in enumerate(keys)):
            continue
        made.add(seq)
        for i, k in enumerate(keys):
            if k is not None:
                taken[i].add(k)
    return made


def test_two_key_claims_match_serial_order(spark):
    rnd = random.Random(11)
    for trial in range(4):
        n = 60
        # Few distinct keys make long chains of requests linked through either key.
        rows = [(s, rnd.choice([None, "a", "b", "c", "d", "e"]), rnd.choice([None, "p", "q", "r", "s"]))
                for s in rnd.sample(range(1000), n)]
        df = spark.createDataFrame(rows, "seq long, k0 string, k1 string")
        got = {r.seq for r in first_come_claims(df, ["k0", "k1"]).collect()}
        assert got == serial(rows), trial


def test_candles_do_not_depend_on_partitioning(spark, sf0001):
    from candlewick.operators.candles import candles
    from candlewick.sources.tables import Catalog

    ticks = Catalog(spark, sf0001).price_ticks
    one = Counter(tuple(r) for r in candles(ticks.coalesce(1), "5 minutes").collect())
    many = Counter(tuple(r) for r in candles(ticks.repartition(13, F.rand(5)), "5 minutes").collect())
    assert one == many
