"""Bulk catalogue mutations with request-at-a-time meaning.

A batch of requests is applied as if one at a time in ``seq`` order. For
inserts guarded by unique keys this is a greedy first-come claim: a valid
request is created when no earlier created request holds any of its keys.
``first_come_claims`` resolves it in rounds of aggregations and anti joins;
a single-key constraint settles in one round, and each further round is
needed only by chains of requests linked through a second key.

Stock updates can move a listing to another exchange and so change which
later updates conflict. Those interactions only happen among stocks with
the same symbol, so the replay runs per symbol group with ``applyInPandas``;
a group holds the listings of one symbol and the requests aimed at them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import (
    DEFAULT_AS_OF,
    deterministic_uuid,
    fold,
    is_blank,
    market_identifier,
    too_long,
    ts_lit,
)
from candlewick.sources.storage import cut_lineage

def blank_or_long(limits: dict[str, int]) -> Column:
    """True when any listed field is blank or longer than its limit (UTF-16 units)."""
    bad = None
    for c, n in limits.items():
        cond = is_blank(c) | too_long(c, n)
        bad = cond if bad is None else bad | cond
    return bad


def first_come_claims(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Seqs of the candidates created under serial first-come order.

    ``candidates`` has ``seq`` and one column per unique key (null parts
    never collide). Each round admits the candidates that come first on
    every key they hold, then drops all others sharing a key with them.
    """
    spark = candidates.sparkSession
    undecided = candidates.select("seq", *keys)
    created = None
    while True:
        winners = undecided
        for k in keys:
            mins = undecided.filter(F.col(k).isNotNull()).groupBy(k).agg(F.min("seq").alias("_min"))
            winners = winners.join(mins, k, "left").filter(F.col("_min").isNull() | (F.col("_min") == F.col("seq"))).drop("_min")
        winners = cut_lineage(winners)
        if winners.isEmpty():
            break
        created = winners if created is None else created.unionByName(winners)
        rest = undecided.join(winners.select("seq"), "seq", "left_anti")
        for k in keys:
            rest = rest.join(winners.select(k).filter(F.col(k).isNotNull()), k, "left_anti")
        undecided = cut_lineage(rest)
        if undecided.isEmpty():
            break
    if created is None:
        return spark.createDataFrame([], "seq bigint")
    return created.select("seq")


def resolve_creates(requests: DataFrame, keys: dict[str, Column], stored: dict[str, DataFrame],
                    invalid: Column, not_found: Column | None = None) -> DataFrame:
    """Outcome per request: not_found, conflict, invalid or created, in that precedence.

    ``keys`` maps a key name to its folded request expression; ``stored``
    maps it to a one-column DataFrame of the folded keys already taken.
    """
    r = requests.select("*", *[e.alias(f"_key_{n}") for n, e in keys.items()], invalid.alias("_invalid"),
                        (not_found if not_found is not None else F.lit(False)).alias("_not_found"))
    hit = F.lit(False)
    for n in keys:
        taken = stored[n].select(F.col(stored[n].columns[0]).alias(f"_key_{n}")).dropna().distinct().withColumn(f"_hit_{n}", F.lit(True))
        r = r.join(taken, f"_key_{n}", "left")
        hit = hit | F.coalesce(F.col(f"_hit_{n}"), F.lit(False))
    r = r.withColumn("_stored_hit", hit)
    key_cols = [f"_key_{n}" for n in keys]
    cand = r.filter(~F.col("_not_found") & ~F.col("_stored_hit") & ~F.col("_invalid"))
    created = first_come_claims(cand, key_cols).withColumn("_created", F.lit(True))
    # A request conflicts when an earlier created request holds one of its keys.
    claimed = cand.join(created, "seq", "inner")
    later = F.lit(False)
    for k in key_cols:
        first = claimed.filter(F.col(k).isNotNull()).groupBy(k).agg(F.min("seq").alias(f"_first_{k}"))
        r = r.join(first, k, "left")
        later = later | F.coalesce(F.col(f"_first_{k}") < F.col("seq"), F.lit(False))
    r = r.join(created, "seq", "left")
    outcome = (F.when(F.col("_not_found"), "not_found")
                .when(F.col("_stored_hit") | later, "conflict")
                .when(F.col("_invalid"), "invalid")
                .when(F.col("_created"), "created")
                .otherwise("conflict"))
    return r.withColumn("outcome", outcome).drop(*[c for c in r.columns if c.startswith("_")])


def _instant(as_of) -> Column:
    """The time at which requests take effect: one for all, or an expression over their ``seq``."""
    return as_of if isinstance(as_of, Column) else ts_lit(as_of)


def _new_id(target: str) -> Column:
    return F.when(F.col("outcome") == "created", deterministic_uuid(F.lit(target), F.col("seq"), F.col("received_at")))


STOCK_CREATE_LIMITS = {"name": 200, "currency": 3, "symbol": 20, "exchange": 20, "sector": 100}
STOCK_UPDATE_LIMITS = {"name": 200, "currency": 3, "exchange": 20, "sector": 100}


def create_stocks(assets: DataFrame, stocks: DataFrame, requests: DataFrame, as_of=DEFAULT_AS_OF):
    """Apply stock-create requests. Returns (outcomes, new assets, new stocks)."""
    r = requests.filter((F.col("target") == "stock") & (F.col("op") == "create"))
    res = resolve_creates(r, {"symbol": fold("symbol")}, {"symbol": stocks.select(fold("symbol"))},
                          blank_or_long(STOCK_CREATE_LIMITS))
    res = res.withColumn("id", _new_id("stock")).withColumn("symbol", F.upper("symbol")).withColumn("exchange", F.upper("exchange"))
    res = res.withColumn("market_identifier", F.when(F.col("outcome") == "created", market_identifier("symbol", "exchange")))
    out = res.select("seq", "outcome", "id", "symbol", "exchange", "market_identifier")
    made = res.filter(F.col("outcome") == "created")
    new_assets = assets.unionByName(_asset_rows(made, as_of))
    new_stocks = stocks.unionByName(made.select("id", "symbol", "exchange", "sector", "market_identifier"))
    return out, new_assets, new_stocks


def _asset_rows(made: DataFrame, as_of) -> DataFrame:
    return made.select("id", "name", "currency", F.lit(True).alias("is_active"), _instant(as_of).alias("created_at"),
                       F.lit(None).cast("timestamp").alias("deleted_at"))


def add_etfs(assets: DataFrame, etfs: DataFrame, requests: DataFrame, as_of=DEFAULT_AS_OF):
    r = requests.filter((F.col("target") == "etf") & (F.col("op") == "create"))
    ter = F.col("total_expense_ratio")
    invalid = blank_or_long({"name": 200, "currency": 3, "symbol": 20, "exchange": 20, "underlying_index": 100}) | ter.isNull() | (ter < 0) | (ter >= 100)
    listing = F.concat_ws("\u0000", fold("symbol"), fold("exchange"))
    key = F.when(F.col("symbol").isNotNull() & F.col("exchange").isNotNull(), listing)
    stored = etfs.select(F.when(F.col("symbol").isNotNull() & F.col("exchange").isNotNull(), listing).alias("k"))
    res = resolve_creates(r, {"listing": key}, {"listing": stored}, invalid)
    res = (res.withColumn("id", _new_id("etf")).withColumn("symbol", F.upper("symbol")).withColumn("exchange", F.upper("exchange"))
              .withColumn("market_identifier", F.when(F.col("outcome") == "created", market_identifier("symbol", "exchange"))))
    made = res.filter(F.col("outcome") == "created")
    new_etfs = etfs.unionByName(made.select("id", "symbol", "exchange", "underlying_index",
                                            F.col("total_expense_ratio").cast("decimal(8,6)").alias("total_expense_ratio"), "market_identifier"))
    return (res.select("seq", "outcome", "id", "symbol", "exchange", "market_identifier"),
            assets.unionByName(_asset_rows(made, as_of)), new_etfs)


def add_cryptos(assets: DataFrame, cryptos: DataFrame, requests: DataFrame, as_of=DEFAULT_AS_OF):
    r = requests.filter((F.col("target") == "crypto") & (F.col("op") == "create"))
    ms = F.col("max_supply")
    invalid = blank_or_long({"name": 200, "currency": 3, "symbol": 20, "network": 50}) | (ms.isNotNull() & (ms <= 0))
    res = resolve_creates(r, {"symbol": fold("symbol")}, {"symbol": cryptos.select(fold("symbol"))}, invalid)
    res = res.withColumn("id", _new_id("crypto")).withColumn("symbol", F.upper("symbol")).withColumn("network", F.upper("network"))
    made = res.filter(F.col("outcome") == "created")
    new_cryptos = cryptos.unionByName(made.select("id", "symbol", "network", "max_supply"))
    return (res.select("seq", "outcome", "id", "symbol", "network", "max_supply"),
            assets.unionByName(_asset_rows(made, as_of)), new_cryptos)


def add_exchanges(exchanges: DataFrame, requests: DataFrame, as_of=DEFAULT_AS_OF):
    r = requests.filter((F.col("target") == "exchange") & (F.col("op") == "create"))
    invalid = blank_or_long({"code": 20, "name": 200, "country": 2, "timezone": 50})
    res = resolve_creates(r, {"code": fold("code")}, {"code": exchanges.select(fold("code"))}, invalid)
    res = res.withColumn("code", F.upper("code")).withColumn("country", F.upper("country"))
    made = res.filter(F.col("outcome") == "created")
    new = exchanges.unionByName(made.select("code", "name", "country", "timezone", F.lit(True).alias("is_active"),
                                            _instant(as_of).alias("created_at")))
    return res.select("seq", "outcome", "code", "country"), new


def add_currencies(currencies: DataFrame, requests: DataFrame):
    r = requests.filter((F.col("target") == "currency") & (F.col("op") == "create"))
    invalid = blank_or_long({"code": 3, "name": 100, "symbol": 10})
    res = resolve_creates(r, {"code": fold("code")}, {"code": currencies.select(fold("code"))}, invalid)
    res = res.withColumn("code", F.upper("code"))
    made = res.filter(F.col("outcome") == "created")
    new = currencies.unionByName(made.select("code", "name", "symbol", F.lit(True).alias("is_active")))
    return res.select("seq", "outcome", "code", "symbol"), new


def add_users(users: DataFrame, requests: DataFrame, as_of=DEFAULT_AS_OF):
    """Sign-ups unique on email and on username; hash and salt pass through opaque."""
    r = requests.filter((F.col("target") == "user") & (F.col("op") == "create")).withColumn("email", F.lower("email"))
    invalid = (is_blank("email") | is_blank("username") | is_blank("password_hash") | F.col("password_salt").isNull()
               | too_long("email", 320) | too_long("username", 100) | too_long("password_hash", 512) | too_long("password_salt", 88))
    res = resolve_creates(r, {"email": fold("email"), "username": fold("username")},
                          {"email": users.select(fold("email")), "username": users.select(fold("username"))}, invalid)
    res = res.withColumn("id", _new_id("user"))
    made = res.filter(F.col("outcome") == "created")
    new = users.unionByName(made.select("id", "email", "username", "password_hash", "password_salt",
                                        F.lit(True).alias("is_active"), _instant(as_of).alias("created_at"),
                                        F.lit(None).cast("timestamp").alias("updated_at"),
                                        F.lit(None).cast("timestamp").alias("deleted_at")))
    return res.select("seq", "outcome", "id", "email", "username"), new


def open_balances(users: DataFrame, balances: DataFrame, requests: DataFrame, as_of=DEFAULT_AS_OF, signed_up: DataFrame | None = None):
    """Opening balances: one per (existing user, currency), never negative.

    ``signed_up`` has ``id`` and ``seq`` of users who exist only from that request on.
    """
    r = requests.filter((F.col("target") == "balance") & (F.col("op") == "create"))
    known = users.select(F.lower("id").alias("_uid"), F.lit(-1).cast("long").alias("_known"))
    if signed_up is not None:
        known = known.unionByName(signed_up.select(F.lower("id").alias("_uid"), F.col("seq").alias("_known")))
    known = known.groupBy("_uid").agg(F.min("_known").alias("_known"))
    r = r.withColumn("_uid", F.lower("user_id")).join(known, "_uid", "left").drop("_uid")
    amt = F.col("amount")
    invalid = blank_or_long({"currency": 3}) | amt.isNull() | (amt < 0)
    key = F.when(F.col("user_id").isNotNull() & F.col("currency").isNotNull(),
                 F.concat_ws("\u0000", F.lower("user_id"), fold("currency")))
    stored = balances.select(F.concat_ws("\u0000", F.lower("user_id"), fold("currency")).alias("k"))
    res = resolve_creates(r, {"balance": key}, {"balance": stored}, invalid,
                          not_found=F.col("_known").isNull() | (F.col("_known") > F.col("seq")))
    res = res.withColumn("id", _new_id("balance")).withColumn("currency", F.upper("currency"))
    made = res.filter(F.col("outcome") == "created")
    new = balances.unionByName(made.select("id", "user_id", "currency", F.col("amount").cast("decimal(28,8)").alias("amount"),
                                           _instant(as_of).alias("updated_at")))
    return res.select("seq", "outcome", "id", "user_id", "currency"), new


# ---------------------------------------------------------------- stock replay

_REPLAY_IN = T.StructType([
    T.StructField("_group", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("exch_key", T.StringType()),
    T.StructField("invalid", T.BooleanType()),
])
_REPLAY_OUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("outcome", T.StringType()),
])


def _replay_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Serial replay of creates and updates of one symbol, in seq order, and of deletes aimed at stocks created on the way."""
    listings = {}
    claimed = False
    for row in pdf[pdf["kind"] == "stock"].itertuples(index=False):
        listings[row.id] = row.exch_key
        claimed = True
    out_seq, out_outcome = [], []
    reqs = pdf[pdf["kind"] != "stock"].sort_values("seq")
    for row in reqs.itertuples(index=False):
        if row.kind == "create":
            if claimed:
                outcome = "conflict"
            elif row.invalid:
                outcome = "invalid"
            else:
                outcome = "created"
                claimed = True
                listings[row.id] = row.exch_key
        elif row.id not in listings:
            outcome = "not_found"
        elif row.kind == "delete":
            outcome = "deactivated"
        else:
            if row.invalid:
                outcome = "invalid"
            elif any(k != row.id and v == row.exch_key for k, v in listings.items()):
                outcome = "conflict"
            else:
                outcome = "updated"
                listings[row.id] = row.exch_key
        out_seq.append(int(row.seq))
        out_outcome.append(outcome)
    return pd.DataFrame({"seq": pd.Series(out_seq, dtype="int64"), "outcome": pd.Series(out_outcome, dtype="object")})


def apply_stock_requests(assets: DataFrame, stocks: DataFrame, requests: DataFrame, as_of=DEFAULT_AS_OF,
                         ops=("create", "update", "delete")):
    """Replay stock creates, updates and deletes in seq order.

    Returns (outcomes, new assets, new stocks). Outcomes carry seq, op,
    outcome, id (the request's, or the new id of a created stock), and for
    updates the new exchange and market identifier. A created stock can be
    updated and deleted by its new id from then on.
    """
    r = requests.filter((F.col("target") == "stock") & F.col("op").isin(*ops))
    live = stocks.join(assets.select("id"), "id", "left_semi").select(F.lower("id").alias("_lid"), F.col("id").alias("_sid"),
                                                                      F.col("symbol").alias("_ssym"), F.lit(False).alias("_is_new"))
    future_id = deterministic_uuid(F.lit("stock"), F.col("seq"), F.col("received_at"))
    future = r.filter((F.col("op") == "create") & F.col("symbol").isNotNull())
    live = live.unionByName(future.select(future_id.alias("_lid"), future_id.alias("_sid"), F.upper("symbol").alias("_ssym"), F.lit(True).alias("_is_new")))
    r = r.withColumn("_lid", F.lower("id")).join(live, "_lid", "left").drop("_lid")
    creates = r.filter(F.col("op") == "create")
    updates = r.filter(F.col("op") == "update")
    deletes = r.filter(F.col("op") == "delete")

    # No null seq: pandas would turn the column into floats, which large numbers don't fit.
    stock_rows = stocks.select(fold("symbol").alias("_group"), F.lit("stock").alias("kind"), F.lit(-1).cast("long").alias("seq"),
                               "id", fold("exchange").alias("exch_key"), F.lit(False).alias("invalid"))
    create_rows = creates.select(fold("symbol").alias("_group"), F.lit("create").alias("kind"), "seq", future_id.alias("id"),
                                 fold("exchange").alias("exch_key"), blank_or_long(STOCK_CREATE_LIMITS).alias("invalid"))
    found = updates.filter(F.col("_sid").isNotNull()).unionByName(deletes.filter("_is_new"))
    update_rows = found.select(fold("_ssym").alias("_group"), F.col("op").alias("kind"), "seq", F.col("_sid").alias("id"),
                               fold("exchange").alias("exch_key"), blank_or_long(STOCK_UPDATE_LIMITS).alias("invalid"))
    # A create with no symbol is invalid and claims nothing; it needs no group.
    null_creates = create_rows.filter(F.col("_group").isNull()).select("seq", F.lit("invalid").alias("outcome"))
    grouped = (stock_rows.unionByName(create_rows.filter(F.col("_group").isNotNull())).unionByName(update_rows)
               .groupBy("_group").applyInPandas(_replay_group, _REPLAY_OUT))
    not_found = updates.filter(F.col("_sid").isNull()).select("seq", F.lit("not_found").alias("outcome"))
    del_out = deletes.filter(~F.coalesce("_is_new", F.lit(False))).select("seq", F.when(F.col("_sid").isNull(), "not_found").otherwise("deactivated").alias("outcome"))
    outcomes = grouped.unionByName(null_creates).unionByName(not_found).unionByName(del_out)

    res = r.join(outcomes, "seq", "inner")
    created = F.col("outcome") == "created"
    updated = F.col("outcome") == "updated"
    res = res.withColumn("_new_id", F.when(created, future_id))
    res = res.withColumn("_exchange", F.upper("exchange"))
    out = res.select(
        "seq", "op", "outcome",
        F.when(F.col("op") == "create", F.col("_new_id")).otherwise(F.col("id")).alias("id"),
        F.when(updated, F.col("_exchange")).alias("exchange"),
        F.when(updated, market_identifier("_ssym", "_exchange")).alias("market_identifier"),
        F.when(created, F.upper("symbol")).alias("_c_symbol"),
        F.when(created, F.col("_exchange")).alias("_c_exchange"),
        "name", "currency", "sector", "_sid",
    )
    out = cut_lineage(out)
    new_assets, new_stocks = _replayed_state(assets, stocks, out, as_of)
    return out, new_assets, new_stocks


def _replayed_state(assets: DataFrame, stocks: DataFrame, out: DataFrame, as_of):
    from pyspark.sql import Window

    made = out.filter(F.col("outcome") == "created")
    new_assets_rows = made.select(F.col("id"), "name", "currency", F.lit(True).alias("is_active"),
                                  _instant(as_of).alias("created_at"), F.lit(None).cast("timestamp").alias("deleted_at"))
    new_stock_rows = made.select("id", F.col("_c_symbol").alias("symbol"), F.col("_c_exchange").alias("exchange"), "sector",
                                 market_identifier("_c_symbol", "_c_exchange").alias("market_identifier"))
    last = Window.partitionBy("_sid").orderBy(F.col("seq").desc())
    upd = (out.filter(F.col("outcome") == "updated").withColumn("_r", F.row_number().over(last)).filter("_r = 1")
              .select(F.col("_sid").alias("id"), F.col("name").alias("_n"), F.col("currency").alias("_c"),
                      F.col("sector").alias("_sec"), F.col("exchange").alias("_x"), F.col("market_identifier").alias("_mi")))
    dele = out.filter(F.col("outcome") == "deactivated").groupBy(F.col("_sid").alias("id")).agg(F.max(_instant(as_of)).alias("_del"))
    a = assets.unionByName(new_assets_rows).join(upd.select("id", "_n", "_c"), "id", "left").join(dele, "id", "left")
    a = a.select("id", F.coalesce("_n", "name").alias("name"), F.coalesce("_c", "currency").alias("currency"),
                 (F.col("is_active") & F.col("_del").isNull()).alias("is_active"), "created_at", F.coalesce("_del", "deleted_at").alias("deleted_at"))
    s = stocks.unionByName(new_stock_rows).join(upd, "id", "left").select(
        "id", "symbol", F.coalesce("_x", "exchange").alias("exchange"), F.coalesce("_sec", "sector").alias("sector"),
        F.coalesce("_mi", "market_identifier").alias("market_identifier"))
    return a, s


def stock_versions(assets: DataFrame, stocks: DataFrame, out: DataFrame, period: Column, as_of) -> DataFrame:
    """What each stock touched by the replayed requests ``out`` was like after every period in which it changed.

    ``period`` and ``as_of`` are expressions over ``seq``. Returns the columns of
    assets and stocks together with ``period``.
    """
    from pyspark.sql import Window

    applied = out.filter(F.col("outcome").isin("created", "updated", "deactivated")).withColumn("_id", F.when(F.col("outcome") == "created", F.col("id")).otherwise(F.col("_sid")))
    created, updated, gone = (F.col("outcome") == o for o in ("created", "updated", "deactivated"))
    given = created | updated
    changes = applied.select(
        F.col("_id").alias("id"), "seq", F.when(given, F.col("name")).alias("name"), F.when(given, F.col("currency")).alias("currency"), F.col("_c_symbol").alias("symbol"),
        F.coalesce("_c_exchange", "exchange").alias("exchange"), F.when(given, F.col("sector")).alias("sector"),
        F.coalesce(market_identifier("_c_symbol", "_c_exchange"), F.col("market_identifier")).alias("market_identifier"),
        F.when(created, True).when(gone, False).alias("is_active"), F.when(created, _instant(as_of)).alias("created_at"), F.when(gone, _instant(as_of)).alias("deleted_at"))
    stored = assets.join(stocks, "id").join(changes.select("id").distinct(), "id", "left_semi").withColumn("seq", F.lit(-1).cast("long"))
    columns = [c for c in changes.columns if c not in ("id", "seq")]
    upto = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = stored.select(*changes.columns).unionByName(changes).select("id", "seq", *(F.last(c, ignorenulls=True).over(upto).alias(c) for c in columns))
    newest = Window.partitionBy("id", "period").orderBy(F.desc("seq"))
    return states.filter("seq >= 0").withColumn("period", period).withColumn("_r", F.row_number().over(newest)).filter("_r = 1").drop("_r", "seq")


def update_stocks(assets: DataFrame, stocks: DataFrame, requests: DataFrame):
    out, a, s = apply_stock_requests(assets, stocks, requests, ops=("update",))
    return out.select("seq", "id", "outcome", "exchange", "market_identifier"), a, s


def deactivate_stocks(assets: DataFrame, stocks: DataFrame, requests: DataFrame, as_of=DEFAULT_AS_OF):
    out, a, s = apply_stock_requests(assets, stocks, requests, as_of=as_of, ops=("delete",))
    return out.select("seq", "id", "outcome"), a, s


# ---------------------------------------------------------------- seeding, schema change, deletes

def seed_if_absent(assets: DataFrame, stocks: DataFrame, seed: DataFrame):
    """Insert seed stocks idempotently: assets guarded by id, stocks by listing.

    ``seed`` holds source, key, order (requests in seq order; stored rows
    first), id, name, currency, symbol, exchange, sector. The two guards are
    separate, so an asset can be inserted without its stock.
    Returns (outcomes, new assets, new stocks).
    """
    s = seed.withColumn("_listing", F.concat_ws("\u0000", fold("symbol"), fold("exchange")))
    known_ids = assets.select("id").distinct().withColumn("_has_asset", F.lit(True))
    known_listings = (stocks.select(F.concat_ws("\u0000", fold("symbol"), fold("exchange")).alias("_listing"))
                      .distinct().withColumn("_has_stock", F.lit(True)))
    first = s.groupBy("_listing").agg(F.min("order").alias("_first"))
    j = s.join(known_ids, "id", "left").join(known_listings, "_listing", "left").join(first, "_listing", "left")
    res = j.select("*", F.col("_has_asset").isNull().alias("asset_inserted"),
                   (F.col("_has_stock").isNull() & (F.col("order") == F.col("_first"))).alias("stock_inserted"))
    res = cut_lineage(res)
    add_a = res.filter("asset_inserted").select("id", "name", "currency", F.lit(True).alias("is_active"),
                                                 F.col("created_at"), F.lit(None).cast("timestamp").alias("deleted_at"))
    add_s = res.filter("stock_inserted").select("id", F.upper("symbol").alias("symbol"), F.upper("exchange").alias("exchange"),
                                                "sector", market_identifier(F.upper("symbol"), F.upper("exchange")).alias("market_identifier"))
    outcomes = res.select("source", "key", "asset_inserted", "stock_inserted")
    return outcomes, assets.unionByName(add_a), stocks.unionByName(add_s)


def backfill_column(parts: list[DataFrame], column: str, default, dtype: str) -> DataFrame:
    """Union table parts written before and after a column was added.

    Parts lacking ``column`` get ``default`` (a value, not null); parts
    having it keep their stored values.
    """
    out = None
    for p in parts:
        if column not in p.columns:
            p = p.withColumn(column, F.lit(default).cast(dtype))
        out = p if out is None else out.unionByName(p)
    return out


def drop_column(df: DataFrame, column: str) -> DataFrame:
    """The reverse step: the table without the column."""
    return df.drop(column)


def cascade_delete(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Hard-delete inactive assets and users with their subtype rows and balances."""
    dead_assets = tables["assets"].filter(~F.col("is_active")).select("id").distinct()
    dead_users = tables["users"].filter(~F.col("is_active")).select("id").distinct()
    out = {}
    for t in ("assets", "stocks", "etfs", "cryptos"):
        out[t] = tables[t].join(dead_assets, "id", "left_anti")
    out["users"] = tables["users"].join(dead_users, "id", "left_anti")
    out["user_balances"] = tables["user_balances"].join(dead_users.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
    return out


def remaining_rows(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for t, df in tables.items():
        rows = df.select(F.lit(t).alias("table_name"), F.col("id").alias("row_key"))
        out = rows if out is None else out.unionByName(rows)
    return out


# Reference SQL (DuckDB): rows left after inactive assets and users go with their children.
REMAINING_AFTER_CASCADE_SQL = """
WITH da AS (SELECT id FROM assets WHERE NOT is_active), du AS (SELECT id FROM users WHERE NOT is_active)
SELECT 'assets' AS table_name, id AS row_key FROM assets WHERE id NOT IN (SELECT id FROM da)
UNION ALL SELECT 'stocks', id FROM stocks WHERE id NOT IN (SELECT id FROM da)
UNION ALL SELECT 'etfs', id FROM etfs WHERE id NOT IN (SELECT id FROM da)
UNION ALL SELECT 'cryptos', id FROM cryptos WHERE id NOT IN (SELECT id FROM da)
UNION ALL SELECT 'users', id FROM users WHERE id NOT IN (SELECT id FROM du)
UNION ALL SELECT 'user_balances', id FROM user_balances WHERE user_id NOT IN (SELECT id FROM du)
"""
