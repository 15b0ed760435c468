"""Declared schemas of every stored table. Reads never infer a schema."""

from pyspark.sql import types as T

PRICE = T.DecimalType(28, 8)
SUM_PRICE = T.DecimalType(38, 8)

PRICE_TICKS = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("asset_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("bid", PRICE),
    T.StructField("ask", PRICE),
    T.StructField("last", PRICE),
    T.StructField("volume", PRICE),
    T.StructField("source", T.StringType()),
    T.StructField("seq", T.LongType()),
])

MARKET_EVENTS = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("asset_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("details", T.StringType()),
])

CANDLES = T.StructType([
    T.StructField("bucket", T.TimestampType()),
    T.StructField("asset_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("volume", SUM_PRICE),
])

ASSETS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("deleted_at", T.TimestampType()),
])

STOCKS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("market_identifier", T.StringType()),
])

ETFS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("underlying_index", T.StringType()),
    T.StructField("total_expense_ratio", T.DecimalType(8, 6)),
    T.StructField("market_identifier", T.StringType()),
])

CRYPTOS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("max_supply", PRICE),
])

EXCHANGES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])

CURRENCIES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

USERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("password_hash", T.StringType()),
    T.StructField("password_salt", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("deleted_at", T.TimestampType()),
])

USER_BALANCES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", PRICE),
    T.StructField("updated_at", T.TimestampType()),
])

CATALOGUE_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("target", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("underlying_index", T.StringType()),
    T.StructField("total_expense_ratio", T.DecimalType(18, 6)),
    T.StructField("network", T.StringType()),
    T.StructField("max_supply", PRICE),
    T.StructField("code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("password_hash", T.StringType()),
    T.StructField("password_salt", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", PRICE),
])

TRADING_HOURS = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("opens", T.IntegerType()),
    T.StructField("closes", T.IntegerType()),
    T.StructField("days", T.ArrayType(T.IntegerType())),
])

EXECUTIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("asset_id", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("quantity", T.DecimalType(18, 8)),
    T.StructField("price", T.DecimalType(18, 8)),
    T.StructField("currency", T.StringType()),
])

TABLES = {
    "price_ticks": PRICE_TICKS,
    "market_events": MARKET_EVENTS,
    "assets": ASSETS,
    "stocks": STOCKS,
    "etfs": ETFS,
    "cryptos": CRYPTOS,
    "exchanges": EXCHANGES,
    "currencies": CURRENCIES,
    "users": USERS,
    "user_balances": USER_BALANCES,
    "catalogue_requests": CATALOGUE_REQUESTS,
    "executions": EXECUTIONS,
    "trading_hours": TRADING_HOURS,
}

# Stored tick and event tables carry the UTC date of `time` as partition column.
STORED_TICKS = T.StructType(PRICE_TICKS.fields + [T.StructField("date", T.DateType())])
STORED_EVENTS = T.StructType(MARKET_EVENTS.fields + [T.StructField("date", T.DateType())])
