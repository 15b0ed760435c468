"""Loading raw ticks and market events into the stored tables.

Raw files are read with the declared schema, split into accepted and
rejected rows, and appended with Structured Streaming: the file source
records which files it has read in its checkpoint and the file sink commits
each micro-batch exactly once, so a rerun after a stop loads each input
file once. The same job serves a one-off load (``available_now=True``) and
a continuous feed. Rejected rows go to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import strict_json, utc_date
from candlewick.plans.session import prepare
from candlewick.sources.schemas import MARKET_EVENTS, PRICE_TICKS
from candlewick.sources.store import TimeSeriesStore

TICK_REQUIRED = ["time", "asset_id", "symbol", "exchange", "bid", "ask", "last"]
EVENT_REQUIRED = ["time", "asset_id", "symbol", "exchange", "event_type"]
DEFAULT_SOURCE = "simulator"


def _first_null(cols: list[str]) -> Column:
    expr = F.lit(None).cast("string")
    for c in reversed(cols):
        expr = F.when(F.col(c).isNull(), F.lit(f"null {c}")).otherwise(expr)
    return expr


def tick_reject_reason() -> Column:
    """Why a raw tick is rejected (the first missing required column), or null."""
    return _first_null(TICK_REQUIRED)


def event_reject_reason() -> Column:
    """Why a raw event is rejected: a missing column, or details that are not JSON."""
    bad_json = F.col("details").isNotNull() & strict_json("details").isNull()
    return F.coalesce(_first_null(EVENT_REQUIRED), F.when(bad_json, F.lit("invalid json details")))


def stored_ticks(raw: DataFrame) -> DataFrame:
    """Accepted ticks in stored form: defaults filled, UTC date added, nothing else changed."""
    return (raw.filter(tick_reject_reason().isNull())
               .withColumn("volume", F.coalesce(F.col("volume"), F.lit(0).cast("decimal(28,8)")))
               .withColumn("source", F.coalesce(F.col("source"), F.lit(DEFAULT_SOURCE)))
               .withColumn("date", utc_date("time"))
               .select(*[f.name for f in PRICE_TICKS.fields], "date"))


def rejected_ticks(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", tick_reject_reason()).filter(F.col("reason").isNotNull())


def stored_events(raw: DataFrame) -> DataFrame:
    return (raw.filter(event_reject_reason().isNull())
               .withColumn("date", utc_date("time"))
               .select(*[f.name for f in MARKET_EVENTS.fields], "date"))


def rejected_events(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", event_reject_reason()).filter(F.col("reason").isNotNull())


_KINDS = {
    "price_ticks": (PRICE_TICKS, stored_ticks, rejected_ticks),
    "market_events": (MARKET_EVENTS, stored_events, rejected_events),
}


def start_ingest(spark: SparkSession, source: str, store: TimeSeriesStore, available_now: bool = True,
                 processing_time: str = "10 seconds", max_files_per_trigger: int | None = None):
    """Start the two streaming writers (accepted rows, quarantine) for one raw source.

    Returns the started queries; with ``available_now`` they stop by
    themselves once every file present at start has been loaded.
    """
    prepare(spark)
    schema, accept, reject = _KINDS[store.table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)

    def sink(df: DataFrame, path: str, name: str, partition: str | None):
        w = (df.writeStream.format("parquet").option("path", path)
               .option("checkpointLocation", store.checkpoint(name)).outputMode("append"))
        if partition:
            w = w.partitionBy(partition)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
        return w.start()

    from candlewick.sources.store import INGESTED_AT

    accepted = accept(raw).withColumn(INGESTED_AT, F.current_timestamp())
    return [
        sink(accepted, store.live, "accepted", "date"),
        sink(reject(raw), store.quarantine, "rejected", None),
    ]


def ingest(spark: SparkSession, source: str, store: TimeSeriesStore) -> DataFrame:
    """Load every not-yet-loaded raw file of ``source`` and return the stored table."""
    for q in start_ingest(spark, source, store, available_now=True):
        q.awaitTermination()
    return store.read()


def single_file_source(path: str) -> str:
    """A file-stream source path for one Parquet file (the source needs a glob or a folder)."""
    return path if any(ch in path for ch in "*?[") else path + "*"


# Reference SQL (DuckDB) for the stored tables after one load into an empty table.
STORED_TICKS_SQL = """
SELECT time, asset_id, symbol, exchange, bid, ask, last, coalesce(volume, 0) AS volume, coalesce(source, 'simulator') AS source,
       seq, (DATE '1970-01-01' + CAST(epoch_us(time) // 86400000000 AS INTEGER)) AS date
FROM price_ticks
WHERE time IS NOT NULL AND asset_id IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
  AND bid IS NOT NULL AND ask IS NOT NULL AND last IS NOT NULL
"""

STORED_EVENTS_SQL = """
SELECT time, asset_id, symbol, exchange, event_type, details, (DATE '1970-01-01' + CAST(epoch_us(time) // 86400000000 AS INTEGER)) AS date
FROM market_events
WHERE time IS NOT NULL AND asset_id IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL AND event_type IS NOT NULL
  AND (details IS NULL OR json_valid(details))
"""
