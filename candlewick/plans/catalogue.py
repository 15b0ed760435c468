"""The catalogue as a chain of published snapshots, one after every hour of requests.

A run applies all hours that are due and publishes one folder. It holds every
table complete: the rows that the run began with, and for each later hour the
rows that changed, in the state after that hour. So a snapshot of any of its
hours is read from one folder, by taking the newest state of each row, and
unchanged rows are not copied once an hour. A marker, written last, publishes a
folder with its log of outcomes; what a stopped run leaves behind has no marker
and is never read.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import MICROS_PER_HOUR, epoch_micros
from candlewick.operators import mutations as M
from candlewick.operators.catalog import stock_view
from candlewick.plans.session import prepare
from candlewick.sources.storage import cut_lineage, job_dir, list_partition_values, path_exists, write_table
from candlewick.sources.tables import Catalog

#: Table and accepted operations of each target.
TARGETS = {"stock": "stocks", "etf": "etfs", "crypto": "cryptos", "exchange": "exchanges", "currency": "currencies", "user": "users", "balance": "user_balances"}
TABLES = ["assets", *TARGETS.values()]

#: Requests are ordered by hour, then by number; numbers have this many bits.
NUMBER_BITS = 43

MIDDAY_DEC_30 = "2025-12-30T12:00:00"


def _hour(order: Column) -> Column:
    return F.shiftright(order, NUMBER_BITS)


def _end_of(hour: Column) -> Column:
    return F.timestamp_micros((hour + 1) * MICROS_PER_HOUR)


def published_runs(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Last hour, counted from 1970, and folder of every published run, oldest first."""
    names = sorted(list_partition_values(spark, root, "run"))
    return [(int(n.split("-")[0]), f"{root}/run={n}") for n in names if path_exists(spark, f"{root}/run={n}/_PUBLISHED")]


def read_snapshot(spark: SparkSession, root: str, table: str, hour: int | None = None) -> DataFrame | None:
    """A table as published after an hour, the newest one by default; None before anything is published."""
    runs = published_runs(spark, root)
    if not runs:
        return None
    folder = next((path for last, path in runs if hour is not None and last >= hour), runs[-1][1])
    rows = spark.read.parquet(f"{folder}/{table}.parquet")
    if hour is not None:
        rows = rows.where(F.coalesce(F.col("hour") <= hour, F.lit(True)))
    if table in ("assets", "stocks"):
        newest = F.coalesce(F.col("hour"), F.lit(-1))
        rows = rows.withColumn("_newest", F.max(newest).over(Window.partitionBy("id"))).where(newest == F.col("_newest")).drop("_newest")
    return rows.drop("hour")


def apply_due_hours(spark: SparkSession, catalog: Catalog, root: str, until=None) -> None:
    """Applies all requests of hours that are not published yet and end by ``until``, and publishes the result.

    Starts from the newest published snapshot, or from the tables of ``catalog``.
    Requests that arrive for an hour already published are left out.
    """
    runs = published_runs(spark, root)
    hour = F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_HOUR))
    due = catalog.catalogue_requests.withColumn("_hour", hour)
    if runs:
        due = due.where(F.col("_hour") > runs[-1][0])
    if until is not None:
        due = due.where((F.col("_hour") + 1) * MICROS_PER_HOUR <= epoch_micros(until))
    due = cut_lineage(due.withColumn("seq", F.shiftleft("_hour", NUMBER_BITS).bitwiseOR(F.col("seq"))))
    asked = {r.target: r.last for r in due.where(F.col("target").isin(*TARGETS)).groupBy("target").agg(F.max("_hour").alias("last")).collect()}
    if not asked:
        return
    last = max(asked.values())
    due = due.drop("_hour")
    at = _end_of(_hour(F.col("seq")))
    now = {t: getattr(catalog, t) if not runs else read_snapshot(spark, root, t) for t in TABLES}
    added: dict[str, list[DataFrame]] = {t: [] for t in TABLES}
    outcomes = []

    def record(target: str, out: DataFrame) -> DataFrame:
        out = cut_lineage(out)
        outcomes.append(out.select(F.lit(target).alias("target"), "seq", "outcome"))
        return out

    def add(out: DataFrame, key: str, **tables: DataFrame) -> None:
        """Rows that ``out`` created, in the tables that now have them."""
        created = out.where("outcome = 'created'").select(key, _hour(F.col("seq")).alias("hour"))
        for name, rows in tables.items():
            added[name].append(rows.join(created, key))

    if "stock" in asked:
        replayed = record("stock", M.apply_stock_requests(now["assets"], now["stocks"], due, at)[0])
        versions = cut_lineage(M.stock_versions(now["assets"], now["stocks"], replayed, _hour(F.col("seq")), at).withColumnRenamed("period", "hour"))
        for name in ("assets", "stocks"):
            added[name].append(versions.select(*now[name].columns, "hour"))
    if "etf" in asked:
        out, assets, rows = M.add_etfs(now["assets"], now["etfs"], due, at)
        add(record("etf", out), "id", assets=assets, etfs=rows)
    if "crypto" in asked:
        out, assets, rows = M.add_cryptos(now["assets"], now["cryptos"], due, at)
        add(record("crypto", out), "id", assets=assets, cryptos=rows)
    if "exchange" in asked:
        out, rows = M.add_exchanges(now["exchanges"], due, at)
        add(record("exchange", out), "code", exchanges=rows)
    if "currency" in asked:
        out, rows = M.add_currencies(now["currencies"], due)
        add(record("currency", out), "code", currencies=rows)
    signed_up = None
    if "user" in asked:
        out, rows = M.add_users(now["users"], due, at)
        users = record("user", out)
        add(users, "id", users=rows)
        signed_up = users.where("outcome = 'created'").select("id", "seq")
    if "balance" in asked:
        out, rows = M.open_balances(now["users"], now["user_balances"], due, at, signed_up)
        add(record("balance", out), "id", user_balances=rows)

    folder = f"{root}/run={last:09d}-{time.time_ns()}"
    for name in TABLES:
        table = now[name].withColumn("hour", F.lit(None).cast("long"))
        for rows in added[name]:
            table = table.unionByName(rows)
        write_table(table, f"{folder}/{name}.parquet")
    log = outcomes[0]
    for more in outcomes[1:]:
        log = log.unionByName(more)
    write_table(log.select("target", _hour(F.col("seq")).alias("hour"), F.col("seq").bitwiseAND((1 << NUMBER_BITS) - 1).alias("seq"), "outcome"), f"{folder}/outcomes.parquet")
    spark.createDataFrame([(last,)], "last_hour long").write.mode("errorifexists").json(f"{folder}/_PUBLISHED")


def batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests by outcome for every hour and target, and the rows of the target's table after that hour."""
    runs = published_runs(spark, root)
    log = spark.read.parquet(*(f"{folder}/outcomes.parquet" for _, folder in runs))
    count = lambda *names: F.count_if(F.col("outcome").isin(*names))
    hours = log.groupBy("hour", "target").agg(F.count(F.lit(1)).alias("requests"), count("created", "updated", "deactivated").alias("applied"), count("created").alias("_created"),
                                              *(count(name).alias(name) for name in ("conflict", "not_found", "invalid")))
    first = None
    for target, table in TARGETS.items():
        rows = spark.read.parquet(f"{runs[0][1]}/{table}.parquet").where("hour is null").agg(F.count(F.lit(1)).alias("_first")).withColumn("target", F.lit(target))
        first = rows if first is None else first.unionByName(rows)
    upto = Window.partitionBy("target").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.join(first, "target").select(F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("batch"), "target", "requests", "applied", "conflict", "not_found", "invalid",
                                              (F.col("_first") + F.sum("_created").over(upto)).alias("rows_after"))


def _published(spark: SparkSession, base_dir: str) -> str:
    """Folder of the snapshots of one catalogue, after all due hours are published."""
    prepare(spark)
    root = job_dir(spark, "catalogue_batches", base_dir)
    apply_due_hours(spark, Catalog(spark, base_dir), root)
    return root


def run_catalogue_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies the catalogue requests of every hour once, publishes the snapshots, and reports all hours so far."""
    root = _published(spark, base_dir)
    if published_runs(spark, root):
        return batch_report(spark, root)
    return spark.createDataFrame([], "batch timestamp, target string, requests long, applied long, conflict long, not_found long, invalid long, rows_after long")


def stocks_as_of(spark: SparkSession, root: str, catalog: Catalog, as_of=MIDDAY_DEC_30) -> DataFrame:
    """The stock catalogue in the newest snapshot published by ``as_of``, or as first given; applies no requests."""
    hour = epoch_micros(as_of) // MICROS_PER_HOUR - 1
    assets, stocks = (read_snapshot(spark, root, t, hour) for t in ("assets", "stocks"))
    assets, stocks = (catalog.assets, catalog.stocks) if assets is None else (assets, stocks)
    return stock_view(assets, stocks).join(assets.select("id", "deleted_at"), "id")


def catalogue_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stock catalogue as it stood at noon on 2025-12-30."""
    return stocks_as_of(spark, _published(spark, base_dir), Catalog(spark, base_dir))
