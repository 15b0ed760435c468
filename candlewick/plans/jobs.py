"""Runnable jobs: each takes ``(spark, base_dir)``, reads the tables of that
folder with their declared schemas, runs one operator with its default
parameters and returns the result as a DataFrame (nothing is collected).
Jobs that maintain a stored table write it under the storage root
(``candlewick.sources.storage``) and return the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import accounts as AC
from candlewick.operators import candles as C
from candlewick.operators import catalog as K
from candlewick.operators import halts as H
from candlewick.operators import integrity as I
from candlewick.operators import mutations as M
from candlewick.operators import risk as RI
from candlewick.operators import sessions as SE
from candlewick.operators import statements as ST
from candlewick.operators import timeseries as TS
from candlewick.operators import trading as TR
from candlewick.plans import lifecycle as L
from candlewick.plans.session import prepare
from candlewick.sources import ingest as ING
from candlewick.sources.storage import job_dir, run_dir, write_table
from candlewick.sources.store import TimeSeriesStore
from candlewick.sources.tables import Catalog, table_path

CATALOGUE = ["assets", "stocks", "etfs", "cryptos", "exchanges", "currencies", "users", "user_balances"]


def _candle_job(spark: SparkSession, base_dir: str, width: str, name: str) -> DataFrame:
    prepare(spark)
    cat = Catalog(spark, base_dir)
    out = f"{run_dir(spark, name)}/{name}"
    C.write_candles(C.candles(cat.price_ticks, width), out)
    return C.read_candles(spark, out).select(*C.CANDLE_COLUMNS)


def candles_1m(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute candles of all accepted ticks, written partitioned by date."""
    return _candle_job(spark, base_dir, "1 minute", "candles_1m")


def candles_5m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute candles of all accepted ticks, written partitioned by date."""
    return _candle_job(spark, base_dir, "5 minutes", "candles_5m")


def candles_1h(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly candles of all accepted ticks, written partitioned by date."""
    return _candle_job(spark, base_dir, "1 hour", "candles_1h")


def candles_1d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily (UTC) candles of all accepted ticks, written partitioned by date."""
    return _candle_job(spark, base_dir, "1 day", "candles_1d")


def candles_custom_width(spark: SparkSession, base_dir: str, width_minutes: int = 15) -> DataFrame:
    """Candles of any width dividing a day (15 minutes by default)."""
    prepare(spark)
    if (24 * 60) % width_minutes:
        raise ValueError("width must divide one day")
    return C.candles(Catalog(spark, base_dir).price_ticks, width_minutes)


def vwap_by_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly volume-weighted average price per listing."""
    return C.vwap_by_bucket(_cat(spark, base_dir).price_ticks, "1 hour")


def candle_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of empty hourly buckets inside each listing's trading span."""
    return C.candle_gaps(_cat(spark, base_dir).price_ticks, "1 hour")


def candle_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly close-to-close returns per listing."""
    return C.candle_returns(_cat(spark, base_dir).price_ticks, "1 hour")


def last_n_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest 24 closed hourly candles of every listing."""
    prepare(spark)
    return C.last_n_candles(Catalog(spark, base_dir).price_ticks)


def _cat(spark: SparkSession, base_dir: str) -> Catalog:
    prepare(spark)
    return Catalog(spark, base_dir)


def _tables(cat: Catalog, names) -> dict:
    return {n: getattr(cat, n) for n in names}


def publish_snapshot(spark: SparkSession, job: str, base_dir: str, tables: dict[str, DataFrame]) -> str:
    """Write a new catalogue state: every table under one snapshot folder, a marker last.

    Readers take the newest snapshot that has its ``_PUBLISHED`` marker, so
    an asset row and its subtype row always appear together.
    """
    import time

    root = f"{job_dir(spark, job, base_dir)}/snapshots/{time.time_ns():020d}"
    for name, df in tables.items():
        write_table(df, f"{root}/{name}.parquet")
    spark.createDataFrame([(len(tables),)], "tables int").write.mode("errorifexists").json(f"{root}/_PUBLISHED")
    return root


# ---------------------------------------------------------------- time series reads and reports

def ticks_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks of QVX on XBRV during 2025-12-30, newest first."""
    return TS.ticks_in_range(_cat(spark, base_dir).price_ticks)


def events_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Halts during December 2025, newest first."""
    return TS.events_in_range(_cat(spark, base_dir).market_events)


def latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest quote per asset at the default as-of time."""
    return TS.latest_prices(_cat(spark, base_dir).price_ticks)


def listing_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets quoted under more than one listing."""
    return TS.listing_changes(_cat(spark, base_dir).price_ticks)


def feed_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of 15 minutes or more within trading hours in which an exchange sent no tick."""
    cat = _cat(spark, base_dir)
    return SE.feed_outages(cat.price_ticks, cat.exchanges, cat.trading_hours)


def stale_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active assets without a quote for a day or more."""
    cat = _cat(spark, base_dir)
    return TS.stale_assets(cat.assets, cat.price_ticks)


def tick_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily data-quality counts per asset."""
    return TS.tick_quality_report(_cat(spark, base_dir).price_ticks)


def late_tick_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks too late for the refresh windows."""
    return TS.late_tick_report(_cat(spark, base_dir).price_ticks)


def daily_exchange_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily activity per exchange."""
    return TS.daily_exchange_summary(_cat(spark, base_dir).price_ticks)


def spread_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate spread median and 95th percentile per asset and day."""
    return TS.spread_quantiles(_cat(spark, base_dir).price_ticks)


def approx_active_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based distinct assets per exchange and day."""
    return TS.approx_active_assets(_cat(spark, base_dir).price_ticks)


def event_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields from the JSON details of market events."""
    return TS.event_details(_cat(spark, base_dir).market_events)


def halt_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Halt intervals per asset from market events."""
    return H.halt_intervals(_cat(spark, base_dir).market_events)


def halt_reopen_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Halt counts and reopen latency per exchange and UTC day."""
    return H.halt_reopen_latency(_cat(spark, base_dir).market_events)


def ticks_during_halts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks stamped while their asset was halted."""
    cat = _cat(spark, base_dir)
    return H.ticks_during_halts(cat.price_ticks, H.halt_intervals(cat.market_events))


def enrich_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted ticks with catalogue attributes."""
    from candlewick.operators.enrich import enrich_ticks as enrich

    cat = _cat(spark, base_dir)
    return enrich(cat.price_ticks, cat.assets, cat.stocks, cat.etfs, cat.cryptos)


# ---------------------------------------------------------------- catalogue reads

def stock_view(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.stock_view(cat.assets, cat.stocks)


def asset_details(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.asset_details(cat.assets, cat.etfs)


def all_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.all_assets(cat.assets, cat.stocks, cat.etfs, cat.cryptos)


def etf_by_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.etf_by_listing(cat.etfs, cat.catalogue_requests)


def etfs_by_exchange(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.etfs_by_exchange(_cat(spark, base_dir).etfs)


def crypto_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.crypto_by_symbol(cat.cryptos, cat.catalogue_requests)


def cryptos_by_network(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.cryptos_by_network(_cat(spark, base_dir).cryptos)


def exchange_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.exchange_by_code(cat.exchanges, cat.stocks, cat.etfs)


def active_exchanges(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.active_exchanges(_cat(spark, base_dir).exchanges)


def user_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.user_lookup(cat.users, cat.catalogue_requests)


def stock_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.stock_exists(cat.stocks, cat.catalogue_requests)


def key_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.key_exists(cat.etfs, cat.cryptos, cat.exchanges, cat.currencies, cat.users, cat.catalogue_requests)


def stock_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.stock_by_symbol(K.stock_view(cat.assets, cat.stocks), cat.catalogue_requests)


def stock_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.stock_by_id(K.stock_view(cat.assets, cat.stocks), cat.catalogue_requests)


def stocks_by_exchange(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.stocks_by_exchange(K.stock_view(cat.assets, cat.stocks))


def search_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.search_stocks(K.stock_view(cat.assets, cat.stocks))


def page_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.page_stocks(K.stock_view(cat.assets, cat.stocks))


def page_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.page_summary(K.stock_view(cat.assets, cat.stocks))


def users_with_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return K.users_with_balances(cat.users, cat.user_balances)


# ---------------------------------------------------------------- integrity audits

def check_required(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.check_required(_tables(_cat(spark, base_dir), CATALOGUE))


def check_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.check_lengths(_tables(_cat(spark, base_dir), CATALOGUE))


def check_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return I.check_ranges(cat.etfs, cat.cryptos, cat.user_balances)


def normalize_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes that change when normalized; the normalized tables are published as a snapshot."""
    cat = _cat(spark, base_dir)
    tables = _tables(cat, ["stocks", "etfs", "cryptos", "exchanges", "currencies", "users", "user_balances"])
    changes = I.normalize_codes(tables)
    publish_snapshot(spark, "normalize_codes", base_dir, {t: I.normalized(df, t) for t, df in tables.items()})
    return changes


def market_identifier_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return I.market_identifier_audit(cat.stocks, cat.etfs)


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return I.orphan_rows(_tables(cat, CATALOGUE + ["price_ticks", "market_events", "executions"]))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.duplicate_keys(_tables(_cat(spark, base_dir), CATALOGUE))


# ---------------------------------------------------------------- catalogue mutations

def create_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    out, a, s = M.create_stocks(cat.assets, cat.stocks, cat.catalogue_requests)
    publish_snapshot(spark, "create_stocks", base_dir, {"assets": a, "stocks": s})
    return out


def update_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    out, a, s = M.update_stocks(cat.assets, cat.stocks, cat.catalogue_requests)
    publish_snapshot(spark, "update_stocks", base_dir, {"assets": a, "stocks": s})
    return out


def deactivate_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    out, a, s = M.deactivate_stocks(cat.assets, cat.stocks, cat.catalogue_requests)
    publish_snapshot(spark, "deactivate_stocks", base_dir, {"assets": a, "stocks": s})
    return out


def apply_stock_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    out, a, s = M.apply_stock_requests(cat.assets, cat.stocks, cat.catalogue_requests)
    publish_snapshot(spark, "apply_stock_requests", base_dir, {"assets": a, "stocks": s})
    return out.select("seq", "op", "outcome", "id")


def add_etfs(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    out, a, e = M.add_etfs(cat.assets, cat.etfs, cat.catalogue_requests)
    publish_snapshot(spark, "add_etfs", base_dir, {"assets": a, "etfs": e})
    return out


def add_cryptos(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    out, a, c = M.add_cryptos(cat.assets, cat.cryptos, cat.catalogue_requests)
    publish_snapshot(spark, "add_cryptos", base_dir, {"assets": a, "cryptos": c})
    return out


def add_exchanges(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    out, x = M.add_exchanges(cat.exchanges, cat.catalogue_requests)
    publish_snapshot(spark, "add_exchanges", base_dir, {"exchanges": x})
    return out


def add_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    out, c = M.add_currencies(cat.currencies, cat.catalogue_requests)
    publish_snapshot(spark, "add_currencies", base_dir, {"currencies": c})
    return out


def add_users(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    out, u = M.add_users(cat.users, cat.catalogue_requests)
    publish_snapshot(spark, "add_users", base_dir, {"users": u})
    return out


def open_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    out, b = M.open_balances(cat.users, cat.user_balances, cat.catalogue_requests)
    publish_snapshot(spark, "open_balances", base_dir, {"user_balances": b})
    return out


def cascade_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows remaining after inactive assets and users are hard-deleted with their children."""
    cat = _cat(spark, base_dir)
    kept = M.cascade_delete(_tables(cat, ["assets", "stocks", "etfs", "cryptos", "users", "user_balances"]))
    root = publish_snapshot(spark, "cascade_delete", base_dir, kept)
    return M.remaining_rows({t: spark.read.parquet(f"{root}/{t}.parquet") for t in kept})


# ---------------------------------------------------------------- trading

def _valid(cat: Catalog) -> DataFrame:
    return TR.valid_executions(cat.executions, cat.users, cat.assets)


def validate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return TR.validation_result(TR.validate_orders(cat.executions, cat.users, cat.assets))


def positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.positions(_valid(_cat(spark, base_dir)))


def cash_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return TR.cash_balances(cat.user_balances, _valid(cat), cat.users)


def balance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-of-day cash per user and currency on each day it changed."""
    cat = _cat(spark, base_dir)
    return TR.balance_history(cat.user_balances, _valid(cat), cat.users)


def portfolio_value(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return TR.portfolio_value(_valid(cat), cat.assets, cat.price_ticks)


def settle_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every order against its user's cash and holdings; writes the accounts that result.

    The tables ``settled``, ``cash`` and ``holdings`` are in a new folder for each run.
    """
    cat, folder = _cat(spark, base_dir), run_dir(spark, "settle_orders")
    write_table(AC.settle_orders(cat.executions, cat.users, cat.assets, cat.user_balances), f"{folder}/settled")
    settled = spark.read.parquet(f"{folder}/settled")
    write_table(AC.final_cash(settled, cat.user_balances), f"{folder}/cash")
    write_table(AC.final_holdings(settled), f"{folder}/holdings")
    return settled.select("seq", "outcome", "cash_after", "holding_after")


def realized_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Realized gain of every sale, first in, first out."""
    cat = _cat(spark, base_dir)
    return AC.realized_gains(TR.valid_executions(cat.executions, cat.users, cat.assets))


def value_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-day value at risk per user and currency over the last 250 days."""
    cat = _cat(spark, base_dir)
    return RI.value_at_risk(TR.valid_executions(cat.executions, cat.users, cat.assets), cat.assets, cat.price_ticks)


def clearing_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily net obligations against the clearing house, written partitioned by date."""
    cat, folder = _cat(spark, base_dir), f"{run_dir(spark, 'clearing_run')}/obligations"
    write_table(TR.clearing_obligations(TR.valid_executions(cat.executions, cat.users, cat.assets)).repartitionByRange("date", "party", "instrument"), folder, "date")
    return spark.read.parquet(folder).select("date", "party", "kind", "instrument", "net", "trades")


def monthly_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account statements of every ended month, written partitioned by month."""
    cat, folder = _cat(spark, base_dir), f"{run_dir(spark, 'monthly_statements')}/statements"
    found = ST.monthly_statements(cat.user_balances, _valid(cat), cat.users, cat.price_ticks)
    write_table(found.repartitionByRange("month", "user_id", "currency"), folder, "month")
    return spark.read.schema(found.schema).parquet(folder).select(*found.columns)


def daily_trade_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return TR.daily_trade_summary(_valid(_cat(spark, base_dir)))


def halt_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = _cat(spark, base_dir)
    return TR.halt_exposure(_valid(cat), H.halt_intervals(cat.market_events))


# ---------------------------------------------------------------- ingest and lifecycle

def _store(spark: SparkSession, job: str, base_dir: str, table: str) -> TimeSeriesStore:
    return TimeSeriesStore(spark, f"{job_dir(spark, job, base_dir)}/{table}", table)


def _ingested(spark: SparkSession, job: str, base_dir: str, table: str) -> TimeSeriesStore:
    store = _store(spark, job, base_dir, table)
    ING.ingest(spark, ING.single_file_source(table_path(base_dir, table)), store)
    return store


def ingest_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load raw ticks once into the date-partitioned tick table and return it."""
    prepare(spark)
    return _ingested(spark, "ingest_ticks", base_dir, "price_ticks").read()


def ingest_market_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load raw market events once into the date-partitioned event table and return it."""
    prepare(spark)
    return _ingested(spark, "ingest_market_events", base_dir, "market_events").read()


def compact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact tick and event partitions older than seven days; returns the tick table."""
    prepare(spark)
    ticks = _ingested(spark, "compact_history", base_dir, "price_ticks")
    events = _ingested(spark, "compact_history", base_dir, "market_events")
    L.compact_history(ticks)
    L.compact_history(events)
    return ticks.read()


def apply_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop tick and event partitions older than two years; returns the tick table."""
    prepare(spark)
    ticks = _ingested(spark, "apply_retention", base_dir, "price_ticks")
    events = _ingested(spark, "apply_retention", base_dir, "market_events")
    L.apply_retention(ticks)
    L.apply_retention(events)
    return ticks.read()


def tier_and_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier of every tick and event partition; archive-tier partitions are exported."""
    prepare(spark)
    stores = [_ingested(spark, "tier_and_archive", base_dir, t) for t in ("price_ticks", "market_events")]
    tiers = L.partition_tiers(stores)
    L.export_archive(stores, f"{job_dir(spark, 'tier_and_archive', base_dir)}/archive")
    return tiers


def audit_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ticks of QVX in December 2023 and January 2024, after older dates were archived and dropped."""
    prepare(spark)
    stores = [_ingested(spark, "audit_ticks", base_dir, t) for t in ("price_ticks", "market_events")]
    archive = f"{job_dir(spark, 'audit_ticks', base_dir)}/archive"
    L.export_archive(stores, archive)
    for store in stores:
        L.apply_retention(store)
    return L.audit_ticks(stores[0], archive, "QVX", "2023-12-01", "2024-02-01")


def run_candle_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled run: refresh the four candle tables, compact, apply retention."""
    prepare(spark)
    ticks = _ingested(spark, "run_candle_policies", base_dir, "price_ticks")
    events = _ingested(spark, "run_candle_policies", base_dir, "market_events")
    root = job_dir(spark, "run_candle_policies", base_dir)
    return L.run_candle_policies(spark, ticks, events, f"{root}/candles")
