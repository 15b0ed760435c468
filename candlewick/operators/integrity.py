"""Audits that re-check the source database's constraints over whole tables.

Each audit unpivots the checked columns with ``stack`` so one scan per
table yields one row per failing (row, column); keys and foreign keys are
checked with aggregations and anti joins, never row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import EMPTY_UUID, fold, is_blank, utf16_length

# Required text columns per table.
REQUIRED_TEXT = {
    "assets": ["name", "currency"],
    "stocks": ["symbol", "exchange", "sector"],
    "etfs": ["symbol", "exchange", "underlying_index"],
    "cryptos": ["symbol", "network"],
    "exchanges": ["code", "name", "country", "timezone"],
    "currencies": ["code", "name", "symbol"],
    "users": ["email", "username", "password_hash"],
    "user_balances": ["currency"],
}

# Required id columns per table.
REQUIRED_IDS = {
    "assets": ["id"],
    "users": ["id"],
    "user_balances": ["id", "user_id"],
}

# Column length limits of the source schema, in UTF-16 code units.
LENGTH_LIMITS = {
    "assets": {"name": 200, "currency": 3},
    "stocks": {"symbol": 20, "exchange": 20, "market_identifier": 42, "sector": 100},
    "etfs": {"symbol": 20, "exchange": 20, "market_identifier": 42, "underlying_index": 100},
    "cryptos": {"symbol": 20, "network": 50},
    "exchanges": {"code": 20, "name": 200, "country": 2, "timezone": 50},
    "currencies": {"code": 3, "name": 100, "symbol": 10},
    "users": {"email": 320, "username": 100, "password_hash": 512, "password_salt": 88},
    "user_balances": {"currency": 3},
}

# Codes brought to upper case, and emails to lower case.
UPPER_CODES = {
    "stocks": ["symbol", "exchange"],
    "etfs": ["symbol", "exchange"],
    "cryptos": ["symbol", "network"],
    "exchanges": ["code", "country"],
    "currencies": ["code"],
    "user_balances": ["currency"],
}
LOWER_CODES = {"users": ["email"]}

# Primary keys and unique indexes: (constraint table, key columns).
UNIQUE_KEYS = [
    ("assets", ["id"]), ("stocks", ["id"]), ("etfs", ["id"]), ("cryptos", ["id"]),
    ("users", ["id"]), ("user_balances", ["id"]), ("exchanges", ["code"]), ("currencies", ["code"]),
    ("stocks", ["symbol", "exchange"]), ("etfs", ["symbol", "exchange"]), ("cryptos", ["symbol"]),
    ("users", ["email"]), ("users", ["username"]), ("user_balances", ["user_id", "currency"]),
]


def row_key_column(table: str) -> str:
    return "code" if table in ("exchanges", "currencies") else "id"


def _unpivot(df: DataFrame, key: str, items: list[tuple[str, object]], value_type: str) -> DataFrame:
    """(row_key, column_name, value) rows, one per checked column, from one scan."""
    cols = [F.struct(F.lit(name).alias("column_name"), expr.cast(value_type).alias("value")) for name, expr in items]
    return df.select(F.col(key).alias("row_key"), F.explode(F.array(*cols)).alias("_c")).select(
        "row_key", "_c.column_name", "_c.value")


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """Required fields that are null, empty, only white space, or the all-zero id."""
    parts = []
    for t, cols in REQUIRED_TEXT.items():
        df = tables[t]
        items = [(c, is_blank(c)) for c in cols] + [
            (c, F.col(c).isNull() | (F.col(c) == EMPTY_UUID)) for c in REQUIRED_IDS.get(t, [])]
        u = _unpivot(df, row_key_column(t), items, "boolean").filter("value")
        parts.append(u.select(F.lit(t).alias("table_name"), "row_key", "column_name"))
    return _union(parts)


def check_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its column limit, with its UTF-16 length."""
    parts = []
    for t, limits in LENGTH_LIMITS.items():
        items = [(c, utf16_length(c)) for c in limits]
        u = _unpivot(tables[t], row_key_column(t), items, "int")
        over = None
        for c, n in limits.items():
            cond = (F.col("column_name") == c) & (F.col("value") > n)
            over = cond if over is None else over | cond
        parts.append(u.filter(over).select(F.lit(t).alias("table_name"), "row_key", "column_name", F.col("value").alias("length")))
    return _union(parts)


def check_ranges(etfs: DataFrame, cryptos: DataFrame, balances: DataFrame) -> DataFrame:
    """Negative or missing expense ratios, non-positive max supply, negative or missing balances."""
    def bad(df, table, col, cond):
        return df.filter(cond).select(F.lit(table).alias("table_name"), F.col("id").alias("row_key"),
                                      F.lit(col).alias("column_name"), F.col(col).cast("decimal(28,8)").alias("value"))

    ter = F.col("total_expense_ratio")
    ms = F.col("max_supply")
    amt = F.col("amount")
    return (bad(etfs, "etfs", "total_expense_ratio", ter.isNull() | (ter < 0))
            .unionByName(bad(cryptos, "cryptos", "max_supply", ms.isNotNull() & (ms <= 0)))
            .unionByName(bad(balances, "user_balances", "amount", amt.isNull() | (amt < 0))))


def normalized(df: DataFrame, table: str) -> DataFrame:
    """A table with its codes in canonical case (nothing trimmed)."""
    for c in UPPER_CODES.get(table, []):
        df = df.withColumn(c, F.upper(c))
    for c in LOWER_CODES.get(table, []):
        df = df.withColumn(c, F.lower(c))
    return df


def normalize_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored code that changes when brought to canonical case."""
    parts = []
    for t in list(UPPER_CODES) + list(LOWER_CODES):
        fn = F.lower if t in LOWER_CODES else F.upper
        cols = LOWER_CODES.get(t) or UPPER_CODES[t]
        items = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), fn(c).alias("new_value")) for c in cols]
        u = tables[t].select(F.col(row_key_column(t)).alias("row_key"), F.explode(F.array(*items)).alias("_c"))
        u = u.select("row_key", "_c.*").filter(F.col("old_value").isNotNull() & (F.col("old_value") != F.col("new_value")))
        parts.append(u.select(F.lit(t).alias("table_name"), "row_key", "column_name", "old_value", "new_value"))
    return _union(parts)


def market_identifier_audit(stocks: DataFrame, etfs: DataFrame) -> DataFrame:
    """Listings whose stored identifier differs from SYMBOL@EXCHANGE."""
    def audit(df, table):
        expected = F.concat(F.upper("symbol"), F.lit("@"), F.upper("exchange"))
        return df.select(F.lit(table).alias("table_name"), "id", F.col("market_identifier").alias("stored"),
                         expected.alias("expected")).filter(~F.col("stored").eqNullSafe(F.col("expected")))
    return audit(stocks, "stocks").unionByName(audit(etfs, "etfs"))


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child keys with no parent row, per relation, with how many child rows hold each."""
    t = tables
    ids = [
        ("stocks", "id", "assets", "id"), ("etfs", "id", "assets", "id"), ("cryptos", "id", "assets", "id"),
        ("price_ticks", "asset_id", "assets", "id"), ("market_events", "asset_id", "assets", "id"),
        ("executions", "asset_id", "assets", "id"),
        ("user_balances", "user_id", "users", "id"), ("executions", "user_id", "users", "id"),
    ]
    codes = [
        ("stocks", "exchange", "exchanges", "code"), ("etfs", "exchange", "exchanges", "code"),
        ("assets", "currency", "currencies", "code"), ("user_balances", "currency", "currencies", "code"),
    ]
    parts = []
    for child, ccol, parent, pcol in ids + codes:
        keyed = (child, ccol) in [(c, k) for c, k, _, _ in codes]
        counted = (t[child].filter(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("child_key"))
                   .agg(F.count(F.lit(1)).alias("rows")))
        if keyed:
            counted = counted.withColumn("_k", fold("child_key"))
            parents = t[parent].select(fold(pcol).alias("_k")).distinct()
        else:
            counted = counted.withColumn("_k", F.col("child_key"))
            parents = t[parent].select(F.col(pcol).alias("_k")).distinct()
        missing = counted.join(parents, "_k", "left_anti")
        parts.append(missing.select(F.lit(f"{child}.{ccol}").alias("relation"), "child_key", "rows"))
    return _union(parts)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, compared case-insensitively without trailing spaces."""
    parts = []
    for table, cols in UNIQUE_KEYS:
        df = tables[table]
        folded = [fold(c).alias(f"_k{i}") for i, c in enumerate(cols)]
        keys = [f"_k{i}" for i in range(len(cols))]
        g = df.select(*folded).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
        parts.append(g.select(F.lit(f"{table}({','.join(cols)})").alias("constraint_name"),
                              F.concat_ws("|", *keys).alias("key"), "rows"))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB).
_BLANK = "({c} IS NULL OR regexp_matches({c}, '^[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]*$'))"
_U16 = "(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def _required_sql() -> str:
    parts = []
    for t, cols in REQUIRED_TEXT.items():
        key = row_key_column(t)
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, {key} AS row_key, '{c}' AS column_name FROM {t} WHERE {_BLANK.format(c=c)}")
        for c in REQUIRED_IDS.get(t, []):
            parts.append(f"SELECT '{t}', {key}, '{c}' FROM {t} WHERE {c} IS NULL OR {c} = '{EMPTY_UUID}'")
    return "\nUNION ALL\n".join(parts)


def _lengths_sql() -> str:
    parts = []
    for t, limits in LENGTH_LIMITS.items():
        key = row_key_column(t)
        for c, n in limits.items():
            u = _U16.format(c=c)
            parts.append(f"SELECT '{t}' AS table_name, {key} AS row_key, '{c}' AS column_name, CAST({u} AS INTEGER) AS length FROM {t} WHERE {u} > {n}")
    return "\nUNION ALL\n".join(parts)


def _normalize_sql() -> str:
    parts = []
    for t, cols in list(UPPER_CODES.items()) + list(LOWER_CODES.items()):
        fn = "lower" if t in LOWER_CODES else "upper"
        key = row_key_column(t)
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, {key} AS row_key, '{c}' AS column_name, {c} AS old_value, {fn}({c}) AS new_value "
                         f"FROM {t} WHERE {c} IS NOT NULL AND {c} <> {fn}({c})")
    return "\nUNION ALL\n".join(parts)


def _duplicates_sql() -> str:
    parts = []
    for t, cols in UNIQUE_KEYS:
        keys = ", ".join(f"upper(rtrim({c}, ' '))" for c in cols)
        notnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(f"SELECT '{t}({','.join(cols)})' AS constraint_name, concat_ws('|', {keys}) AS key, count(*) AS rows "
                     f"FROM {t} WHERE {notnull} GROUP BY {keys} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _orphans_sql() -> str:
    ids = [("stocks", "id"), ("etfs", "id"), ("cryptos", "id"), ("price_ticks", "asset_id"), ("market_events", "asset_id"),
           ("executions", "asset_id")]
    parts = [f"SELECT '{t}.{c}' AS relation, {c} AS child_key, count(*) AS rows FROM {t} WHERE {c} IS NOT NULL "
             f"AND {c} NOT IN (SELECT id FROM assets WHERE id IS NOT NULL) GROUP BY {c}" for t, c in ids]
    parts += [f"SELECT '{t}.user_id', user_id, count(*) FROM {t} WHERE user_id IS NOT NULL "
              f"AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY user_id" for t in ("user_balances", "executions")]
    for t, c, p, pc in [("stocks", "exchange", "exchanges", "code"), ("etfs", "exchange", "exchanges", "code"),
                        ("assets", "currency", "currencies", "code"), ("user_balances", "currency", "currencies", "code")]:
        parts.append(f"SELECT '{t}.{c}', {c}, count(*) FROM {t} WHERE {c} IS NOT NULL AND upper(rtrim({c}, ' ')) NOT IN "
                     f"(SELECT upper(rtrim({pc}, ' ')) FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


REQUIRED_FIELD_FAILURES_SQL = _required_sql()
OVERLONG_VALUES_SQL = _lengths_sql()
OUT_OF_RANGE_VALUES_SQL = """
SELECT 'etfs' AS table_name, id AS row_key, 'total_expense_ratio' AS column_name, CAST(total_expense_ratio AS DECIMAL(28,8)) AS value
FROM etfs WHERE total_expense_ratio IS NULL OR total_expense_ratio < 0
UNION ALL
SELECT 'cryptos', id, 'max_supply', max_supply FROM cryptos WHERE max_supply IS NOT NULL AND max_supply <= 0
UNION ALL
SELECT 'user_balances', id, 'amount', amount FROM user_balances WHERE amount IS NULL OR amount < 0
"""
CODE_CASE_CHANGES_SQL = _normalize_sql()
STALE_MARKET_IDENTIFIERS_SQL = """
SELECT 'stocks' AS table_name, id, market_identifier AS stored, upper(symbol) || '@' || upper(exchange) AS expected FROM stocks
WHERE market_identifier IS DISTINCT FROM upper(symbol) || '@' || upper(exchange)
UNION ALL
SELECT 'etfs', id, market_identifier, upper(symbol) || '@' || upper(exchange) FROM etfs
WHERE market_identifier IS DISTINCT FROM upper(symbol) || '@' || upper(exchange)
"""
DANGLING_REFERENCES_SQL = _orphans_sql()
DUPLICATE_KEY_VALUES_SQL = _duplicates_sql()
