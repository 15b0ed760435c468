"""Search patterns, paging and lookups on small made-up catalogues."""

import datetime as dt
import re

import pytest
from pyspark.sql import Row

from candlewick.operators import catalog as K
from candlewick.sources.schemas import ASSETS, STOCKS

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("pattern,text,hit", [
    ("%A_A%", "AAA", True), ("%A_A%", "AA", False), ("%[A-C]X%", "BX", True), ("%[^A-C]X%", "BX", False),
    ("%[^A-C]X%", "DX", True), ("%.%", "A.B", True), ("%.%", "AB", False), ("%\\%", "A\\", True), ("%", "", True),
    ("%(%", "A(B", True), ("%[%", "A[B", True), ("%[C-A]%", "B", False), ("%[^C-A]%", "B", True), ("%[C-AX]%", "X", True), ("%[C-AX]%", "C", False),
])
def test_like_to_regex(pattern, text, hit):
    assert (re.fullmatch(K.like_to_regex(pattern)[4:], text, re.S) is not None) == hit


def _view(spark, rows):
    assets = spark.createDataFrame([Row(id=i, name=i, currency="USD", is_active=a, created_at=T, deleted_at=None)
                                    for i, _, _, a in rows], ASSETS)
    stocks = spark.createDataFrame([Row(id=i, symbol=s, exchange=x, sector="S", market_identifier=f"{s}@{x}")
                                    for i, s, x, _ in rows], STOCKS)
    return K.stock_view(assets, stocks)


def test_search_and_paging(spark):
    view = _view(spark, [("1", "AAA", "X0", True), ("2", "OLD", "X0", False), ("3", "ABA", "x1", True)])
    assert sorted(r.symbol for r in K.search_stocks(view, "a_a").collect()) == ["AAA", "ABA"]
    assert K.page_stocks(view, "", page=3, page_size=1).count() == 1
    assert K.page_stocks(view, "", page=4, page_size=1).count() == 0
    summary = K.page_summary(view, "", page=3, page_size=2).first()
    assert (summary.total_count, summary.total_pages) == (3, 2)
    assert [r.symbol for r in K.page_stocks(view, "", page=1, page_size=3).orderBy("position").collect()] == ["AAA", "ABA", "OLD"]
    with pytest.raises(ValueError):
        K.page_stocks(view, "", page=0, page_size=20)
    with pytest.raises(ValueError):
        K.page_summary(view, "", page=1, page_size=0)


def test_stock_by_symbol_picks_least_exchange(spark):
    from candlewick.sources.schemas import CATALOGUE_REQUESTS

    view = _view(spark, [("b", "DUP", "XB", True), ("a", "DUP", "XB ", True), ("c", "DUP", "xa", False)])
    fields = {f.name: None for f in CATALOGUE_REQUESTS.fields}
    req = spark.createDataFrame([Row(**{**fields, "seq": 1, "received_at": T, "target": "stock", "op": "create",
                                        "symbol": "dup "})], CATALOGUE_REQUESTS)
    got = K.stock_by_symbol(view, req).collect()
    assert [(r.key, r.id) for r in got] == [("dup ", "c")]
