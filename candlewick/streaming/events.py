"""Streaming jobs over the market-event feed and the execution feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.columns import utc_date
from candlewick.operators import trading as TR
from candlewick.operators.enrich import asset_attributes
from candlewick.operators.halts import START_KINDS, event_kind
from candlewick.plans.session import prepare
from candlewick.sources.schemas import EXECUTIONS, MARKET_EVENTS
from candlewick.streaming.upsert import read_or_empty, replace_partitions, upsert_partitions

ALERTS = T.StructType([
    T.StructField("time", T.TimestampType()), T.StructField("asset_id", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("exchange", T.StringType()),
    T.StructField("event_type", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("details", T.StringType()), T.StructField("known", T.BooleanType()),
    T.StructField("name", T.StringType()), T.StructField("asset_type", T.StringType()),
    T.StructField("date", T.DateType()),
])
ALERT_COLUMNS = ["time", "asset_id", "symbol", "exchange", "kind", "details", "known", "name", "asset_type"]
_EVENT_COLUMNS = [f.name for f in MARKET_EVENTS.fields]


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool, processing_time: str):
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


class StreamHaltAlerts:
    """One alert per distinct halt or circuit-breaker event, with catalogue name and type.

    Alerts are kept per UTC date; a batch rewrites the dates it touches with
    the distinct union of stored and new alerts, so repeats arriving in a
    later micro-batch (or a replayed batch) add nothing.
    """

    def __init__(self, spark: SparkSession, root: str, assets, stocks, etfs, cryptos):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attrs = (asset_attributes(assets, stocks, etfs, cryptos)
                      .select("asset_id", "known", "name", "asset_type"))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        alerts = (batch.withColumn("kind", event_kind()).filter(F.col("kind").isin(*START_KINDS))
                  .dropDuplicates(_EVENT_COLUMNS)
                  .join(self._attrs, "asset_id", "left")
                  .withColumn("known", F.coalesce("known", F.lit(False)))
                  .withColumn("date", utc_date("time")))
        upsert_partitions(alerts, f"{self.root}/alerts", "date", ALERTS,
                          lambda df: df.dropDuplicates(_EVENT_COLUMNS))

    def start(self, source: str, available_now: bool = True, processing_time: str = "10 seconds",
              max_files_per_trigger: int | None = None):
        prepare(self.spark)
        self._attrs = self.attrs
        r = self.spark.readStream.schema(MARKET_EVENTS)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return _start(r.parquet(source), self._process, f"{self.root}/_checkpoint", available_now, processing_time)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/alerts", ALERTS).select(*ALERT_COLUMNS)


VALID_EXECUTIONS = T.StructType(EXECUTIONS.fields + [T.StructField("part", T.IntegerType())])
POSITIONS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("asset_id", T.StringType()),
    T.StructField("net_quantity", T.DecimalType(38, 8)), T.StructField("net_cost", T.DecimalType(38, 8)),
    T.StructField("trades", T.LongType()), T.StructField("part", T.IntegerType()),
])


class StreamPositions:
    """Positions kept current from the execution stream, each seq counted once.

    Valid executions are stored deduplicated by seq, in hash parts of
    (user_id, asset_id); copies of one seq share that pair, so a redelivery
    in a later batch lands in the same part and is dropped there. Each batch
    then recomputes the positions of the parts it touched from the stored
    executions, which a replay leaves unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, users: DataFrame, assets: DataFrame, parts: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.users = users
        self.assets = assets
        self.parts = parts

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        v = TR.valid_executions(batch, self._users, self._assets)
        v = v.withColumn("part", F.pmod(F.hash("user_id", "asset_id"), F.lit(self.parts)).cast("int"))
        n = upsert_partitions(v.select(*[f.name for f in VALID_EXECUTIONS.fields]), f"{self.root}/executions", "part",
                              VALID_EXECUTIONS, lambda df: df.dropDuplicates(["seq"]))
        if not n:
            return
        touched = [r[0] for r in v.select("part").distinct().collect()]
        stored = read_or_empty(spark, f"{self.root}/executions", VALID_EXECUTIONS).filter(F.col("part").isin(touched))
        pos = TR.positions(stored).withColumn("part", F.pmod(F.hash("user_id", "asset_id"), F.lit(self.parts)).cast("int"))
        replace_partitions(spark, pos, f"{self.root}/positions", "part", POSITIONS)

    def start(self, source: str, available_now: bool = True, processing_time: str = "10 seconds",
              max_files_per_trigger: int | None = None):
        prepare(self.spark)
        self._users = self.users.select("id", "is_active")
        self._assets = self.assets.select("id", "is_active")
        r = self.spark.readStream.schema(EXECUTIONS)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return _start(r.parquet(source), self._process, f"{self.root}/_checkpoint", available_now, processing_time)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/positions", POSITIONS).drop("part")
