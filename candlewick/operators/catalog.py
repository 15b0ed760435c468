"""Catalogue reads: views over the asset hierarchy, batch lookups, search and paging.

Lookups take a whole DataFrame of keys and answer them with one join, the
way a request-at-a-time API is served in bulk. Text keys compare as the
source database's collation does: case-insensitive, trailing spaces ignored
(``fold``). The catalogue is small next to the time series; joins against
it are left to AQE, which broadcasts a side only when its measured size is
under the broadcast threshold.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import fold

STOCK_VIEW_COLUMNS = ["id", "name", "currency", "symbol", "exchange", "sector", "market_identifier", "is_active", "created_at"]

# Asset type codes of the hierarchy.
ASSET_TYPES = {"stock": 1, "etf": 2, "bond": 3, "crypto": 4}


def stock_view(assets: DataFrame, stocks: DataFrame) -> DataFrame:
    """Stocks joined to their base asset rows (exact id), deleted stocks included."""
    return stocks.join(assets, "id", "inner").select(*STOCK_VIEW_COLUMNS)


def asset_details(assets: DataFrame, subtype: DataFrame) -> DataFrame:
    """Full rows of one subtype: base asset columns followed by the subtype's own."""
    own = [c for c in subtype.columns if c != "id"]
    return assets.join(subtype, "id", "inner").select(*assets.columns, *own)


def all_assets(assets: DataFrame, stocks: DataFrame, etfs: DataFrame, cryptos: DataFrame) -> DataFrame:
    """The whole hierarchy in one view with its type code and display label."""
    def typed(sub: DataFrame, kind: str, display) -> DataFrame:
        return sub.withColumn("asset_type_code", F.lit(ASSET_TYPES[kind])).withColumn(
            "asset_type", F.lit(kind)).withColumn("display", display)

    s = typed(stocks, "stock", F.col("market_identifier"))
    e = typed(etfs, "etf", F.col("market_identifier"))
    c = typed(cryptos, "crypto", F.col("symbol"))
    subs = s.unionByName(e, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)
    out = subs.join(assets, "id", "inner")
    return out.select(
        "id", "asset_type_code", "asset_type", "name", "currency", "is_active", "created_at", "deleted_at",
        "symbol", "exchange", "display", "sector", "underlying_index", "total_expense_ratio", "network", "max_supply",
    )


def _keyed_lookup(table: DataFrame, keys: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    cond = None
    for kcol, tcol in pairs:
        c = fold(keys[kcol]) == fold(table[tcol])
        cond = c if cond is None else cond & c
    return keys.join(table, cond, "inner").select(*[keys[k] for k, _ in pairs], *[table[c] for c in table.columns])


def etf_by_listing(etfs: DataFrame, requests: DataFrame) -> DataFrame:
    """ETFs matching each requested (symbol, exchange)."""
    keys = (requests.filter((F.col("target") == "etf") & F.col("symbol").isNotNull() & F.col("exchange").isNotNull())
            .select(F.col("symbol").alias("key_symbol"), F.col("exchange").alias("key_exchange")).distinct())
    return _keyed_lookup(etfs, keys, [("key_symbol", "symbol"), ("key_exchange", "exchange")])


def etfs_by_exchange(etfs: DataFrame, exchange: str = "XBRV") -> DataFrame:
    return etfs.filter(fold("exchange") == fold(F.lit(exchange)))


def crypto_by_symbol(cryptos: DataFrame, requests: DataFrame) -> DataFrame:
    keys = (requests.filter((F.col("target") == "crypto") & F.col("symbol").isNotNull())
            .select(F.col("symbol").alias("key")).distinct())
    return _keyed_lookup(cryptos, keys, [("key", "symbol")])


def cryptos_by_network(cryptos: DataFrame, network: str = "KELTA") -> DataFrame:
    return cryptos.filter(fold("network") == fold(F.lit(network)))


def exchange_by_code(exchanges: DataFrame, stocks: DataFrame, etfs: DataFrame) -> DataFrame:
    """Exchanges referenced by stock and ETF listings, key as stored."""
    keys = (stocks.select(F.col("exchange").alias("key")).unionByName(etfs.select(F.col("exchange").alias("key")))
            .filter(F.col("key").isNotNull()).distinct())
    return _keyed_lookup(exchanges, keys, [("key", "code")])


def active_exchanges(exchanges: DataFrame, country: str | None = None) -> DataFrame:
    df = exchanges.filter(F.col("is_active"))
    if country is not None:
        df = df.filter(fold("country") == fold(F.lit(country)))
    return df


def user_lookup(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Users found by email, username or id for the keys a request batch mentions."""
    u = requests.filter(F.col("target") == "user")
    b = requests.filter(F.col("target") == "balance")
    keys = (u.filter(F.col("email").isNotNull()).select(F.lit("email").alias("by"), F.col("email").alias("key"))
            .unionByName(u.filter(F.col("username").isNotNull()).select(F.lit("username").alias("by"), F.col("username").alias("key")))
            .unionByName(b.filter(F.col("user_id").isNotNull()).select(F.lit("id").alias("by"), F.col("user_id").alias("key")))
            .distinct())
    cols = users.select("id", "email", "username", "is_active")
    by_email = keys.filter(F.col("by") == "email").join(cols, fold(keys.key) == fold(cols.email))
    by_name = keys.filter(F.col("by") == "username").join(cols, fold(keys.key) == fold(cols.username))
    by_id = keys.filter(F.col("by") == "id").join(cols, F.lower(keys.key) == F.lower(cols.id))
    out = ["by", "key", "id", "email", "username", "is_active"]
    return by_email.select(*out).unionByName(by_name.select(*out)).unionByName(by_id.select(*out))


def stock_exists(stocks: DataFrame, requests: DataFrame) -> DataFrame:
    """For each stock-create request, whether its symbol is taken on any exchange."""
    req = requests.filter((F.col("target") == "stock") & (F.col("op") == "create")).select("seq", fold("symbol").alias("_k"))
    known = stocks.select(fold("symbol").alias("_k")).filter(F.col("_k").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    return req.join(known, "_k", "left").select("seq", F.coalesce("_hit", F.lit(False)).alias("exists"))


def key_exists(etfs: DataFrame, cryptos: DataFrame, exchanges: DataFrame, currencies: DataFrame,
               users: DataFrame, requests: DataFrame) -> DataFrame:
    """For each create request of the other catalogue tables, whether its unique key is taken."""
    creates = requests.filter(F.col("op") == "create")

    def check(target: str, req_cols: list[str], table: DataFrame, tab_cols: list[str]) -> DataFrame:
        r = creates.filter(F.col("target") == target).select("seq", "target", *[fold(c).alias(f"_k{i}") for i, c in enumerate(req_cols)])
        t = (table.select(*[fold(c).alias(f"_k{i}") for i, c in enumerate(tab_cols)])
             .dropna().distinct().withColumn("_hit", F.lit(True)))
        keys = [f"_k{i}" for i in range(len(req_cols))]
        return r.join(t, keys, "left").select("seq", "target", F.coalesce("_hit", F.lit(False)).alias("exists"))

    etf = check("etf", ["symbol", "exchange"], etfs, ["symbol", "exchange"])
    cry = check("crypto", ["symbol"], cryptos, ["symbol"])
    exc = check("exchange", ["code"], exchanges, ["code"])
    cur = check("currency", ["code"], currencies, ["code"])
    by_mail = check("user", ["email"], users, ["email"])
    by_name = check("user", ["username"], users, ["username"])
    usr = (by_mail.unionByName(by_name).groupBy("seq", "target").agg(F.max(F.col("exists").cast("int")).cast("boolean").alias("exists")))
    return etf.unionByName(cry).unionByName(exc).unionByName(cur).unionByName(usr)


def stock_by_symbol(view: DataFrame, requests: DataFrame) -> DataFrame:
    """One stock per requested symbol: the match with the least folded exchange, then id."""
    keys = (requests.filter((F.col("target") == "stock") & F.col("symbol").isNotNull())
            .select(F.col("symbol").alias("key")).distinct())
    m = keys.join(view, fold(keys.key) == fold(view.symbol), "inner")
    w = Window.partitionBy("key").orderBy(fold("exchange"), F.col("id"))
    return m.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("key", *STOCK_VIEW_COLUMNS)


def stock_by_id(view: DataFrame, requests: DataFrame) -> DataFrame:
    keys = (requests.filter((F.col("target") == "stock") & F.col("id").isNotNull())
            .select(F.col("id").alias("key")).distinct())
    return keys.join(view, F.lower(keys.key) == F.lower(view.id), "inner").select(*[view[c] for c in STOCK_VIEW_COLUMNS])


def stocks_by_exchange(view: DataFrame, exchange: str = "XBRV") -> DataFrame:
    return view.filter(fold("exchange") == fold(F.lit(exchange)))


def like_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern with ``%``, ``_`` and ``[..]``/``[^..]`` classes to a regex.

    A backslash is a literal character, as it is in the source database.
    """
    out, i = ["^"], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[" and "]" in pattern[i + 1:]:
            j = pattern.index("]", i + 1)
            body = pattern[i + 1:j]
            neg = body.startswith("^")
            if neg:
                body = body[1:]
            # A range from a later to an earlier character holds none.
            body = re.sub("(.)-(.)", lambda m: m[0] if m[1] <= m[2] else "", body, flags=re.S)
            esc = "".join("\\" + c if c in "\\[]&^" else c for c in body)
            # An empty class holds no character, and its complement holds all.
            out.append("[" + ("^" if neg else "") + esc + "]" if esc else "." if neg else "(?!)")
            i = j
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
        i += 1
    out.append("$")
    return "(?s)" + "".join(out)


def search_stocks(view: DataFrame, text: str = "QV") -> DataFrame:
    """Stocks whose upper-cased symbol is LIKE '%TEXT%'; empty text matches all."""
    if not text:
        return view
    return view.filter(F.upper("symbol").rlike(like_to_regex("%" + text.upper() + "%")))


def _check_page(page: int, page_size: int) -> None:
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")


def page_stocks(view: DataFrame, text: str = "", page: int = 2, page_size: int = 20) -> DataFrame:
    """One page of the search sorted by symbol, upper-cased exchange and id (binary order).

    The first page * page_size rows are taken with a distributed top-k, so
    only that many rows are numbered.
    """
    _check_page(page, page_size)
    order = [F.col("symbol"), F.upper("exchange"), F.col("id")]
    top = search_stocks(view, text).orderBy(*order).limit(page * page_size)
    pos = F.row_number().over(Window.orderBy(*order)).cast("long")
    return (top.withColumn("position", pos)
               .filter(F.col("position") > (page - 1) * page_size)
               .select(*STOCK_VIEW_COLUMNS, "position"))


def page_summary(view: DataFrame, text: str = "", page: int = 2, page_size: int = 20) -> DataFrame:
    """Total matches and pages for a search, counted before paging."""
    _check_page(page, page_size)
    n = search_stocks(view, text).agg(F.count(F.lit(1)).alias("total_count"))
    return n.select(
        "total_count",
        F.lit(page).cast("int").alias("page"),
        F.lit(page_size).cast("int").alias("page_size"),
        F.ceil(F.col("total_count") / F.lit(page_size)).cast("long").alias("total_pages"),
    )


BALANCE_LIST = T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", T.DecimalType(28, 8)),
]))


def users_with_balances(users: DataFrame, balances: DataFrame) -> DataFrame:
    """Each user with balances nested, sorted by currency then id; empty list when none."""
    nested = (balances.groupBy("user_id")
              .agg(F.sort_array(F.collect_list(F.struct("currency", "id", "amount"))).alias("_b"))
              .select(F.col("user_id").alias("id"),
                      F.transform("_b", lambda s: F.struct(s["id"].alias("id"), s["currency"].alias("currency"),
                                                           s["amount"].alias("amount"))).alias("balances")))
    out = users.select("id", "email", "username", "is_active").join(nested, "id", "left")
    return out.select("id", "email", "username", "is_active",
                      F.coalesce("balances", F.array().cast(BALANCE_LIST)).alias("balances"))


# Reference SQL (DuckDB). Keys compare as upper(rtrim(x, ' ')).
_VIEW = """(SELECT s.id, a.name, a.currency, s.symbol, s.exchange, s.sector, s.market_identifier, a.is_active, a.created_at
           FROM stocks s JOIN assets a ON a.id = s.id)"""

STOCK_VIEW_SQL = f"SELECT * FROM {_VIEW}"

ETF_DETAILS_SQL = """
SELECT a.id, a.name, a.currency, a.is_active, a.created_at, a.deleted_at, e.symbol, e.exchange, e.underlying_index,
       e.total_expense_ratio, e.market_identifier
FROM etfs e JOIN assets a ON a.id = e.id
"""

ALL_ASSETS_SQL = """
SELECT a.id, x.code AS asset_type_code, x.kind AS asset_type, a.name, a.currency, a.is_active, a.created_at, a.deleted_at,
       x.symbol, x.exchange, x.display, x.sector, x.underlying_index, x.total_expense_ratio, x.network, x.max_supply
FROM (
  SELECT id, 1 AS code, 'stock' AS kind, symbol, exchange, market_identifier AS display, sector,
         NULL::VARCHAR AS underlying_index, NULL::DECIMAL(8,6) AS total_expense_ratio, NULL::VARCHAR AS network, NULL::DECIMAL(28,8) AS max_supply FROM stocks
  UNION ALL
  SELECT id, 2, 'etf', symbol, exchange, market_identifier, NULL, underlying_index, total_expense_ratio, NULL, NULL FROM etfs
  UNION ALL
  SELECT id, 4, 'crypto', symbol, NULL, symbol, NULL, NULL, NULL, network, max_supply FROM cryptos
) x JOIN assets a ON a.id = x.id
"""

ETF_BY_LISTING_SQL = """
SELECT k.key_symbol, k.key_exchange, e.*
FROM (SELECT DISTINCT symbol AS key_symbol, exchange AS key_exchange FROM catalogue_requests
      WHERE target = 'etf' AND symbol IS NOT NULL AND exchange IS NOT NULL) k
JOIN etfs e ON upper(rtrim(e.symbol, ' ')) = upper(rtrim(k.key_symbol, ' '))
           AND upper(rtrim(e.exchange, ' ')) = upper(rtrim(k.key_exchange, ' '))
"""

ETFS_ON_XBRV_SQL = "SELECT * FROM etfs WHERE upper(rtrim(exchange, ' ')) = 'XBRV'"

CRYPTO_BY_SYMBOL_SQL = """
SELECT k.key, c.*
FROM (SELECT DISTINCT symbol AS key FROM catalogue_requests WHERE target = 'crypto' AND symbol IS NOT NULL) k
JOIN cryptos c ON upper(rtrim(c.symbol, ' ')) = upper(rtrim(k.key, ' '))
"""

CRYPTOS_ON_KELTA_SQL = "SELECT * FROM cryptos WHERE upper(rtrim(network, ' ')) = 'KELTA'"

EXCHANGE_BY_CODE_SQL = """
SELECT k.key, x.*
FROM (SELECT DISTINCT exchange AS key FROM (SELECT exchange FROM stocks UNION ALL SELECT exchange FROM etfs) WHERE exchange IS NOT NULL) k
JOIN exchanges x ON upper(rtrim(x.code, ' ')) = upper(rtrim(k.key, ' '))
"""

ACTIVE_EXCHANGES_SQL = "SELECT * FROM exchanges WHERE is_active"

USER_LOOKUP_SQL = """
WITH k AS (
  SELECT DISTINCT 'email' AS by, email AS key FROM catalogue_requests WHERE target = 'user' AND email IS NOT NULL
  UNION SELECT DISTINCT 'username', username FROM catalogue_requests WHERE target = 'user' AND username IS NOT NULL
  UNION SELECT DISTINCT 'id', user_id FROM catalogue_requests WHERE target = 'balance' AND user_id IS NOT NULL
)
SELECT k.by, k.key, u.id, u.email, u.username, u.is_active FROM k JOIN users u ON
  (k.by = 'email' AND upper(rtrim(u.email, ' ')) = upper(rtrim(k.key, ' ')))
  OR (k.by = 'username' AND upper(rtrim(u.username, ' ')) = upper(rtrim(k.key, ' ')))
  OR (k.by = 'id' AND lower(u.id) = lower(k.key))
"""

STOCK_EXISTS_SQL = """
SELECT r.seq, coalesce(upper(rtrim(r.symbol, ' ')) IN (SELECT upper(rtrim(symbol, ' ')) FROM stocks WHERE symbol IS NOT NULL), false) AS exists
FROM catalogue_requests r WHERE r.target = 'stock' AND r.op = 'create'
"""

KEY_EXISTS_SQL = """
WITH r AS (SELECT * FROM catalogue_requests WHERE op = 'create')
SELECT seq, target, coalesce(EXISTS (SELECT 1 FROM etfs e WHERE upper(rtrim(e.symbol, ' ')) = upper(rtrim(r.symbol, ' '))
                                        AND upper(rtrim(e.exchange, ' ')) = upper(rtrim(r.exchange, ' '))), false) AS exists
FROM r WHERE target = 'etf'
UNION ALL
SELECT seq, target, EXISTS (SELECT 1 FROM cryptos c WHERE upper(rtrim(c.symbol, ' ')) = upper(rtrim(r.symbol, ' '))) FROM r WHERE target = 'crypto'
UNION ALL
SELECT seq, target, EXISTS (SELECT 1 FROM exchanges x WHERE upper(rtrim(x.code, ' ')) = upper(rtrim(r.code, ' '))) FROM r WHERE target = 'exchange'
UNION ALL
SELECT seq, target, EXISTS (SELECT 1 FROM currencies c WHERE upper(rtrim(c.code, ' ')) = upper(rtrim(r.code, ' '))) FROM r WHERE target = 'currency'
UNION ALL
SELECT seq, target, EXISTS (SELECT 1 FROM users u WHERE upper(rtrim(u.email, ' ')) = upper(rtrim(r.email, ' '))
                                               OR upper(rtrim(u.username, ' ')) = upper(rtrim(r.username, ' '))) FROM r WHERE target = 'user'
"""

STOCK_BY_SYMBOL_SQL = f"""
WITH k AS (SELECT DISTINCT symbol AS key FROM catalogue_requests WHERE target = 'stock' AND symbol IS NOT NULL),
     m AS (SELECT k.key, v.*, row_number() OVER (PARTITION BY k.key ORDER BY upper(rtrim(v.exchange, ' ')) COLLATE "C", v.id COLLATE "C") AS r
           FROM k JOIN {_VIEW} v ON upper(rtrim(v.symbol, ' ')) = upper(rtrim(k.key, ' ')))
SELECT key, id, name, currency, symbol, exchange, sector, market_identifier, is_active, created_at FROM m WHERE r = 1
"""

STOCK_BY_ID_SQL = f"""
SELECT v.* FROM (SELECT DISTINCT id AS key FROM catalogue_requests WHERE target = 'stock' AND id IS NOT NULL) k
JOIN {_VIEW} v ON lower(v.id) = lower(k.key)
"""

STOCKS_ON_XBRV_SQL = f"SELECT * FROM {_VIEW} WHERE upper(rtrim(exchange, ' ')) = 'XBRV'"

STOCKS_MATCHING_QV_SQL = f"SELECT * FROM {_VIEW} WHERE upper(symbol) LIKE '%QV%'"

SECOND_PAGE_OF_ALL_STOCKS_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY symbol COLLATE "C", upper(exchange) COLLATE "C", id COLLATE "C") AS position FROM {_VIEW})
WHERE position BETWEEN 21 AND 40
"""

SECOND_PAGE_SUMMARY_SQL = f"""
SELECT count(*) AS total_count, 2 AS page, 20 AS page_size, CAST(ceil(count(*) / 20) AS BIGINT) AS total_pages FROM {_VIEW}
"""

USERS_WITH_BALANCES_SQL = """
SELECT u.id, u.email, u.username, u.is_active,
       coalesce((SELECT list({'id': b.id, 'currency': b.currency, 'amount': b.amount} ORDER BY b.currency COLLATE "C", b.id COLLATE "C")
                 FROM user_balances b WHERE b.user_id = u.id), []) AS balances
FROM users u
"""
