"""Bulk mutations against a row-by-row model that applies requests one at a time."""

import os
import re

import pytest
from pyspark.sql import Row

from candlewick.operators import mutations as M
from candlewick.sources.schemas import CATALOGUE_REQUESTS
from candlewick.sources.tables import Catalog

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


WHITE = re.compile("[\\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]*")


def blank(v):
    return v is None or WHITE.fullmatch(v) is not None


def u16(v):
    return len(v.encode("utf-16-le")) // 2


def fold(v):
    return None if v is None else v.rstrip(" ").upper()


def bad(r, limits):
    return any(blank(getattr(r, c)) or u16(getattr(r, c)) > n for c, n in limits.items())


def model_creates(reqs, stored_keys, keyfns, invalid, not_found=lambda r: False):
    claimed = [set() for _ in keyfns]
    out = {}
    for r in sorted(reqs, key=lambda r: r.seq):
        keys = [f(r) for f in keyfns]
        if not_found(r):
            out[r.seq] = "not_found"
        elif any(k is not None and (k in stored_keys[i] or k in claimed[i]) for i, k in enumerate(keys)):
            out[r.seq] = "conflict"
        elif invalid(r):
            out[r.seq] = "invalid"
        else:
            out[r.seq] = "created"
            for i, k in enumerate(keys):
                if k is not None:
                    claimed[i].add(k)
    return out


def model_stock_requests(reqs, stocks, assets):
    live = {s.id.lower(): s.id for s in stocks if s.id in {a.id for a in assets}}
    listing = {s.id: (fold(s.symbol), fold(s.exchange)) for s in stocks}
    out = {}
    n = 0
    for r in sorted(reqs, key=lambda r: r.seq):
        if r.op == "create":
            k = fold(r.symbol)
            if k is not None and any(sym == k for sym, _ in listing.values()):
                out[r.seq] = "conflict"
            elif bad(r, M.STOCK_CREATE_LIMITS):
                out[r.seq] = "invalid"
            else:
                out[r.seq] = "created"
                n += 1
                listing[f"new{n}"] = (k, fold(r.exchange))
        elif r.op == "update":
            sid = live.get(r.id.lower()) if r.id else None
            if sid is None:
                out[r.seq] = "not_found"
            elif bad(r, M.STOCK_UPDATE_LIMITS):
                out[r.seq] = "invalid"
            else:
                sym = listing[sid][0]
                if any(other != sid and v == (sym, fold(r.exchange)) for other, v in listing.items()):
                    out[r.seq] = "conflict"
                else:
                    out[r.seq] = "updated"
                    listing[sid] = (sym, fold(r.exchange))
        else:
            out[r.seq] = "deactivated" if r.id and r.id.lower() in live else "not_found"
    return out


SCALES = ["sf0.001", "sf0.01", "odd"]


def _cat(spark, data_root, scale):
    return Catalog(spark, os.path.join(data_root, scale))


def _outcomes(df):
    return {r.seq: r.outcome for r in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_create_stocks(spark, data_root, scale):
    cat = _cat(spark, data_root, scale)
    reqs = cat.requests("stock", "create").collect()
    stored = {fold(s.symbol) for s in cat.stocks.collect() if s.symbol is not None}
    want = model_creates(reqs, [stored], [lambda r: fold(r.symbol)], lambda r: bad(r, M.STOCK_CREATE_LIMITS))
    out, assets, stocks = M.create_stocks(cat.assets, cat.stocks, cat.catalogue_requests)
    rows = out.collect()
    assert {r.seq: r.outcome for r in rows} == want
    ids = [r.id for r in rows if r.outcome == "created"]
    assert all(UUID.match(i) for i in ids) and len(set(ids)) == len(ids)
    assert all(r.id is None for r in rows if r.outcome != "created")
    again = {r.seq: r.id for r in M.create_stocks(cat.assets, cat.stocks, cat.catalogue_requests)[0].collect()}
    assert again == {r.seq: r.id for r in rows}
    assert stocks.count() == cat.stocks.count() + len(ids)
    assert assets.count() == cat.assets.count() + len(ids)


@pytest.mark.parametrize("scale", SCALES)
def test_apply_stock_requests(spark, data_root, scale):
    cat = _cat(spark, data_root, scale)
    reqs = cat.requests("stock").collect()
    want = model_stock_requests(reqs, cat.stocks.collect(), cat.assets.collect())
    out, assets, stocks = M.apply_stock_requests(cat.assets, cat.stocks, cat.catalogue_requests)
    assert _outcomes(out) == want
    deleted = {r.id for r in out.collect() if r.outcome == "deactivated"}
    for a in assets.filter(assets.id.isin(list(deleted))).collect():
        assert a.is_active is False and a.deleted_at is not None


@pytest.mark.parametrize("scale", SCALES)
def test_add_users(spark, data_root, scale):
    cat = _cat(spark, data_root, scale)
    reqs = cat.requests("user", "create").collect()
    users = cat.users.collect()
    stored = [{fold(u.email) for u in users if u.email is not None}, {fold(u.username) for u in users if u.username is not None}]

    def invalid(r):
        return (blank(r.email) or blank(r.username) or blank(r.password_hash) or r.password_salt is None
                or u16(r.email) > 320 or u16(r.username) > 100 or u16(r.password_hash) > 512 or u16(r.password_salt) > 88)

    keys = [lambda r: fold(r.email.lower()) if r.email is not None else None, lambda r: fold(r.username)]
    want = model_creates(reqs, stored, keys, invalid)
    out, _ = M.add_users(cat.users, cat.catalogue_requests)
    assert _outcomes(out) == want


@pytest.mark.parametrize("scale", SCALES)
def test_open_balances(spark, data_root, scale):
    cat = _cat(spark, data_root, scale)
    reqs = cat.requests("balance", "create").collect()
    user_ids = {u.id.lower() for u in cat.users.collect()}
    stored = {(b.user_id.lower(), fold(b.currency)) for b in cat.user_balances.collect()}

    def key(r):
        return None if r.user_id is None or r.currency is None else (r.user_id.lower(), fold(r.currency))

    def invalid(r):
        return blank(r.currency) or u16(r.currency) > 3 or r.amount is None or r.amount < 0

    want = model_creates(reqs, [stored], [key], invalid, not_found=lambda r: r.user_id is None or r.user_id.lower() not in user_ids)
    out, _ = M.open_balances(cat.users, cat.user_balances, cat.catalogue_requests)
    assert _outcomes(out) == want


@pytest.mark.parametrize("scale", SCALES)
def test_add_etfs_cryptos(spark, data_root, scale):
    cat = _cat(spark, data_root, scale)
    etf_reqs = cat.requests("etf", "create").collect()
    stored = {(fold(e.symbol), fold(e.exchange)) for e in cat.etfs.collect()}

    def etf_key(r):
        return None if r.symbol is None or r.exchange is None else (fold(r.symbol), fold(r.exchange))

    def etf_invalid(r):
        ter = r.total_expense_ratio
        return bad(r, {"name": 200, "currency": 3, "symbol": 20, "exchange": 20, "underlying_index": 100}) or ter is None or ter < 0 or ter >= 100

    assert _outcomes(M.add_etfs(cat.assets, cat.etfs, cat.catalogue_requests)[0]) == model_creates(etf_reqs, [stored], [etf_key], etf_invalid)
    c_reqs = cat.requests("crypto", "create").collect()
    cstored = {fold(c.symbol) for c in cat.cryptos.collect()}

    def c_invalid(r):
        return bad(r, {"name": 200, "currency": 3, "symbol": 20, "network": 50}) or (r.max_supply is not None and r.max_supply <= 0)

    assert _outcomes(M.add_cryptos(cat.assets, cat.cryptos, cat.catalogue_requests)[0]) == model_creates(
        c_reqs, [cstored], [lambda r: fold(r.symbol)], c_invalid)


def _requests(spark, rows):
    full = []
    for r in rows:
        d = {f.name: None for f in CATALOGUE_REQUESTS.fields}
        d.update(r)
        full.append(Row(**d))
    return spark.createDataFrame(full, CATALOGUE_REQUESTS)


def test_two_key_chains_follow_serial_order(spark):
    """A rejected request claims nothing, so a later one sharing its key can still be created."""
    import datetime as dt

    from candlewick.sources.schemas import USERS

    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up sign-ups for the test: 2 conflicts with 1 on email, so 3 may take 2's username.
    reqs = _requests(spark, [
        dict(seq=1, received_at=t, target="user", op="create", email="a@x.test", username="u1", password_hash="h", password_salt="s"),
        dict(seq=2, received_at=t, target="user", op="create", email="A@X.test", username="u2", password_hash="h", password_salt="s"),
        dict(seq=3, received_at=t, target="user", op="create", email="c@x.test", username="u2 ", password_hash="h", password_salt="s"),
        dict(seq=4, received_at=t, target="user", op="create", email="d@x.test", username="U2", password_hash="h", password_salt="s"),
        dict(seq=5, received_at=t, target="user", op="create", email="e@x.test", username="\t", password_hash="h", password_salt="s"),
    ])
    users = spark.createDataFrame([], USERS)
    out, _ = M.add_users(users, reqs)
    assert _outcomes(out) == {1: "created", 2: "conflict", 3: "created", 4: "conflict", 5: "invalid"}


def test_stock_cases(spark):
    """Hand-checked catalogue cases: active AAA@X0 and deleted OLD@X0 to start."""
    import datetime as dt

    from candlewick.sources.schemas import ASSETS, STOCKS

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assets = spark.createDataFrame([Row(id="a-aaa", name="Alpha", currency="USD", is_active=True, created_at=t, deleted_at=None),
                                    Row(id="a-old", name="Old", currency="USD", is_active=False, created_at=t, deleted_at=t)], ASSETS)
    stocks = spark.createDataFrame([Row(id="a-aaa", symbol="AAA", exchange="X0", sector="Tech", market_identifier="AAA@X0"),
                                    Row(id="a-old", symbol="OLD", exchange="X0", sector="Tech", market_identifier="OLD@X0")], STOCKS)
    base = dict(received_at=t, target="stock", name="N", currency="usd", sector="S")
    reqs = _requests(spark, [
        dict(base, seq=1, op="create", symbol="bbb", exchange="x1"),
        dict(base, seq=2, op="create", symbol="aaa", exchange="X1"),
        dict(base, seq=3, op="create", symbol="OLD", exchange="X1"),
        dict(base, seq=4, op="create", symbol="AAA", exchange="X1", name=""),
        dict(base, seq=5, op="create", symbol="CCC", exchange="X1", name="\t"),
        dict(base, seq=6, op="create", symbol="CCC", exchange="X1"),
        dict(base, seq=7, op="create", symbol="CCC", exchange="X1"),
        dict(base, seq=8, op="create", symbol="S" * 21, exchange="X1"),
        dict(base, seq=9, op="update", id="A-AAA", exchange="x2"),
        dict(base, seq=10, op="update", id="nope", exchange="x2"),
        dict(base, seq=11, op="delete", id="a-old"),
        dict(base, seq=12, op="delete", id="nope"),
    ])
    out, new_assets, new_stocks = M.apply_stock_requests(assets, stocks, reqs)
    got = {r.seq: r for r in out.collect()}
    assert {s: r.outcome for s, r in got.items()} == {
        1: "created", 2: "conflict", 3: "conflict", 4: "conflict", 5: "invalid", 6: "created", 7: "conflict",
        8: "invalid", 9: "updated", 10: "not_found", 11: "deactivated", 12: "not_found"}
    assert got[9].market_identifier == "AAA@X2"
    s = {r.id: r for r in new_stocks.collect()}
    assert s["a-aaa"].exchange == "X2" and s["a-aaa"].market_identifier == "AAA@X2"
    assert any(r.market_identifier == "BBB@X1" for r in s.values())
    a = {r.id: r for r in new_assets.collect()}
    assert a["a-old"].is_active is False and a["a-old"].deleted_at != t
    created = [r for r in a.values() if r.name == "N"]
    assert all(r.currency == "usd" for r in created)


def test_new_exchanges_and_currencies(spark):
    """Codes are unique without case and trailing spaces; all requests are made up for the test."""
    import datetime as dt

    from candlewick.sources.schemas import CURRENCIES, EXCHANGES

    t, now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    exchanges = spark.createDataFrame([Row(code="XAAA", name="A", country="DE", timezone="UTC", is_active=False, created_at=t)], EXCHANGES)
    base = dict(received_at=t, target="exchange", op="create", name="New", country="fr", timezone="nowhere")
    requests = _requests(spark, [dict(base, seq=1, code="xaaa "), dict(base, seq=2, code="xbbb", country="fra"), dict(base, seq=3, code="xbbb"), dict(base, seq=4, code="XBBB"),
                                 dict(base, seq=5, code="\t"), dict(base, seq=6, code=None), dict(base, seq=7, code="C" * 20, timezone="z" * 51), dict(base, seq=8, code="C" * 20)])
    out, stored = M.add_exchanges(exchanges, requests, now)
    assert {r.seq: (r.outcome, r.code, r.country) for r in out.collect()} == {
        1: ("conflict", "XAAA ", "FR"), 2: ("invalid", "XBBB", "FRA"), 3: ("created", "XBBB", "FR"), 4: ("conflict", "XBBB", "FR"),
        5: ("invalid", "\t", "FR"), 6: ("invalid", None, "FR"), 7: ("invalid", "C" * 20, "FR"), 8: ("created", "C" * 20, "FR")}
    added = {r.code: r for r in stored.collect()}
    assert set(added) == {"XAAA", "XBBB", "C" * 20} and added["XBBB"].is_active and added["XBBB"].created_at.timestamp() == now.timestamp()
    assert (added["XBBB"].name, added["XBBB"].timezone) == ("New", "nowhere")

    currencies = spark.createDataFrame([Row(code="USD", name="Dollar", symbol="$", is_active=True)], CURRENCIES)
    base = dict(received_at=t, target="currency", op="create", name="Coin", symbol="kr")
    requests = _requests(spark, [dict(base, seq=1, code="usd"), dict(base, seq=2, code="abcd"), dict(base, seq=3, code="abc", symbol=" "), dict(base, seq=4, code="abc"),
                                 dict(base, seq=5, code="ABC"), dict(base, seq=6, code="x", symbol="1234567890💰")])
    out, stored = M.add_currencies(currencies, requests)
    assert {r.seq: (r.outcome, r.code) for r in out.collect()} == {
        1: ("conflict", "USD"), 2: ("invalid", "ABCD"), 3: ("invalid", "ABC"), 4: ("created", "ABC"), 5: ("conflict", "ABC"), 6: ("invalid", "X")}
    assert {(r.code, r.name, r.symbol, r.is_active) for r in stored.collect()} == {("USD", "Dollar", "$", True), ("ABC", "Coin", "kr", True)}


def test_columns_of_updates_and_deletes(spark):
    """What the two jobs report besides the outcome, on one made-up stock."""
    import datetime as dt

    from candlewick.sources.schemas import ASSETS, STOCKS

    t, now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    assets = spark.createDataFrame([Row(id="a1", name="Alpha", currency="USD", is_active=True, created_at=t, deleted_at=None)], ASSETS)
    stocks = spark.createDataFrame([Row(id="a1", symbol="AAA", exchange="X0", sector="Tech", market_identifier="AAA@X0")], STOCKS)
    base = dict(received_at=t, target="stock", name="Beta", currency="EUR", sector="S")
    requests = _requests(spark, [dict(base, seq=1, op="update", id="A1", exchange="x9 "), dict(base, seq=2, op="update", id="a1", exchange=" "), dict(base, seq=3, op="update", id=None, exchange="X1"),
                                 dict(base, seq=4, op="delete", id="A1"), dict(base, seq=5, op="delete", id=None)])
    out, _, changed = M.update_stocks(assets, stocks, requests)
    assert sorted(map(tuple, out.collect())) == [(1, "A1", "updated", "X9 ", "AAA@X9 "), (2, "a1", "invalid", None, None), (3, None, "not_found", None, None)]
    assert tuple(changed.first()) == ("a1", "AAA", "X9 ", "S", "AAA@X9 ")
    out, gone, _ = M.deactivate_stocks(assets, stocks, requests, now)
    assert sorted(map(tuple, out.collect())) == [(4, "A1", "deactivated"), (5, None, "not_found")]
    assert gone.first().is_active is False and gone.first().deleted_at.timestamp() == now.timestamp()
