"""Hourly catalogue batches: published snapshots, restarts, and reads of the past. The small tables are made up for the test."""

import datetime as dt
from types import SimpleNamespace

import pytest

from candlewick.operators import mutations as M
from candlewick.plans import catalogue as B
from candlewick.sources.schemas import TABLES
from candlewick.sources.tables import Catalog

UTC = dt.timezone.utc


def at(hour, minute=0):
    return dt.datetime(2025, 12, 29, hour, minute, tzinfo=UTC)


@pytest.fixture(scope="module")
def small(spark):
    def table(name, *rows):
        fields = TABLES[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLES[name])

    given = dict(id="s0", name="Old", currency="USD", is_active=True, created_at=at(0))
    tables = {t: table(t) for t in B.TABLES} | {
        "assets": table("assets", given), "stocks": table("stocks", dict(id="s0", symbol="OLD", exchange="X", sector="A", market_identifier="OLD@X"))}
    stock = dict(target="stock", name="New", currency="EUR", exchange="y", sector="B")

    def catalog(*requests):
        return SimpleNamespace(**tables, catalogue_requests=table("catalogue_requests", *requests))
    return catalog, stock


def as_of(spark, root, catalog, when):
    return {r.symbol: (r.name, r.market_identifier, r.is_active, r.created_at.astimezone(UTC), r.deleted_at and r.deleted_at.astimezone(UTC)) for r in B.stocks_as_of(spark, root, catalog, when).collect()}


def test_a_stock_lives_through_several_hours(spark, small, scratch_dir):
    catalog, stock = small
    create = dict(stock, seq=1, received_at=at(10, 5), op="create", symbol="new")
    B.apply_due_hours(spark, catalog(create), f"{scratch_dir}/a")
    new_id = B.read_snapshot(spark, f"{scratch_dir}/a", "stocks").where("symbol = 'NEW'").first().id
    requests = [
        dict(stock, seq=0, received_at=at(10), op="update", id=new_id), create,
        dict(stock, seq=2, received_at=at(10, 30), op="update", id=new_id, name="Newer", exchange="z"),
        dict(stock, seq=3, received_at=at(12), op="create", symbol="NEW "), dict(stock, seq=4, received_at=at(12), op="update", id="s0", name="Older"),
        dict(stock, seq=5, received_at=at(13, 59), op="delete", id=new_id), dict(stock, seq=6, received_at=at(15), op="delete", id="none"),
        dict(seq=7, received_at=at(15), target="etf", op="update", id="s0")]
    whole = catalog(*requests)
    # One run over all hours, one run per hour, and runs stopped before they published.
    B.apply_due_hours(spark, whole, f"{scratch_dir}/b")
    for hour in range(11, 17):
        B.apply_due_hours(spark, whole, f"{scratch_dir}/c", until=at(hour))
        if hour == 13:
            B.write_table(whole.assets, f"{scratch_dir}/c/run=999999999-1/assets.parquet")
    reports = [sorted((r.batch.astimezone(UTC), *r[1:]) for r in B.batch_report(spark, f"{scratch_dir}/{k}").collect()) for k in "bc"]
    assert reports[0] == reports[1] == [
        (at(10), "stock", 3, 2, 0, 1, 0, 2), (at(12), "stock", 2, 1, 1, 0, 0, 2), (at(13), "stock", 1, 1, 0, 0, 0, 2), (at(15), "stock", 1, 0, 0, 1, 0, 2)]
    old = ("Old", "OLD@X", True, at(0), None)
    for root in (f"{scratch_dir}/b", f"{scratch_dir}/c"):
        assert as_of(spark, root, whole, at(10, 59)) == {"OLD": old}
        assert as_of(spark, root, whole, at(11)) == as_of(spark, root, whole, at(12, 30)) == {"OLD": old, "NEW": ("Newer", "NEW@Z", True, at(11), None)}
        assert as_of(spark, root, whole, at(13)) == {"OLD": ("Older", "OLD@Y", True, at(0), None), "NEW": ("Newer", "NEW@Z", True, at(11), None)}
        assert as_of(spark, root, whole, at(23)) == {"OLD": ("Older", "OLD@Y", True, at(0), None), "NEW": ("Newer", "NEW@Z", False, at(11), at(14))}
    assert as_of(spark, f"{scratch_dir}/none", whole, at(23)) == {"OLD": old}


def test_outcomes_equal_those_of_one_batch(spark, sf001, scratch_dir):
    c, root = Catalog(spark, sf001), f"{scratch_dir}/runs"
    B.apply_due_hours(spark, c, root, until="2025-12-30T18:00:00")
    B.apply_due_hours(spark, c, root)
    B.apply_due_hours(spark, c, root)
    runs = B.published_runs(spark, root)
    assert len(runs) == 2
    found = {(r.target, r.seq): r.outcome for r in spark.read.parquet(*(f"{p}/outcomes.parquet" for _, p in runs)).collect()}
    requests = c.catalogue_requests
    outs = {
        "stock": M.apply_stock_requests(c.assets, c.stocks, requests)[0], "etf": M.add_etfs(c.assets, c.etfs, requests)[0], "crypto": M.add_cryptos(c.assets, c.cryptos, requests)[0],
        "user": M.add_users(c.users, requests)[0], "balance": M.open_balances(c.users, c.user_balances, requests)[0]}
    assert found == {(t, r.seq): r.outcome for t, out in outs.items() for r in out.select("seq", "outcome").collect()}
    report = B.batch_report(spark, root).collect()
    assert sum(r.requests for r in report) == len(found) and all(r.requests == r.applied + r.conflict + r.not_found + r.invalid for r in report)
    for target, table in B.TARGETS.items():
        rows = [r.rows_after for r in report if r.target == target]
        assert not rows or max(rows) == B.read_snapshot(spark, root, table).count()
