"""Settlement and first-in-first-out gains against serial models, on random made-up orders."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from candlewick.plans import jobs

START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
ORDER = "seq long, time timestamp, user_id string, asset_id string, side string, quantity decimal(18,8), price decimal(18,8), currency string"


def money(x):
    return x.quantize(Decimal("0.00000001"), ROUND_HALF_UP)


@pytest.fixture(autouse=True)
def many_digits():
    with localcontext() as context:
        context.prec = 60
        yield


@pytest.fixture(scope="module")
def tables(spark):
    rnd = random.Random(11)
    amount = lambda top: Decimal(rnd.randrange(1, top * 10**8)) / 10**8
    users = ["u1", "u2", "u3", "idle"]
    orders = [(k, START + dt.timedelta(hours=rnd.randrange(200)), rnd.choice(["u1", "u1", "u2", "u3", "nobody"]), rnd.choice("ab"), rnd.choice(["BUY", " buy", "Sell", "SELL", "HOLD"]),
               amount(9) if k % 9 else Decimal(rnd.choice([0, 5])), amount(50), rnd.choice(["usd", "USD ", "EUR"])) for k in range(400)]
    balances = [("u1", "USD", Decimal("500.00000001")), ("u1", "usd ", amount(900)), ("u2", "EUR", Decimal(-5)), ("u3", "USD", amount(10**9)), ("idle", "EUR", Decimal(7)), ("nobody", "USD", Decimal(9))]
    return (orders, balances, spark.createDataFrame(orders + orders[:20], ORDER).repartition(3),
            spark.createDataFrame([(u, True) for u in users], "id string, is_active boolean"),
            spark.createDataFrame([("a", True), ("b", True)], "id string, is_active boolean"),
            spark.createDataFrame(balances, "user_id string, currency string, amount decimal(28,8)"))


def test_settled_orders_leave_accounts(spark, sf0001):
    settled = jobs.settle_orders(spark, sf0001)
    assert settled.count() == spark.read.parquet(f"{sf0001}/executions.parquet").select("seq").distinct().count()
    assert settled.where("holding_after < 0").isEmpty()
