"""Date-partitioned time-series store with a live tier and a history tier.

``live/``     rows as ingested: a Structured Streaming file sink, so every
              input file lands exactly once even across restarts.
``history/``  partitions older than the compaction horizon, rewritten
              clustered by asset and newest first (zstd Parquet).
``_state/``   small JSON records naming the newest compacted date, the
              ingest time up to which live rows were folded into history,
              and the first retained date; the newest record is current.

Every live row carries the time of the micro-batch that stored it. A read
takes history for dates up to ``compacted_through``, plus live rows that
are newer than that date or arrived after the last compaction (late ticks
for old dates), all from ``retained_from`` on. The next compaction folds
such late rows into their history partitions. Compaction and retention only
write new partitions and publish a new state record; nothing is deleted,
so readers always see a whole table and storage lifecycle rules can
reclaim detached partitions separately.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.sources.schemas import STORED_EVENTS, STORED_TICKS
from candlewick.sources.storage import list_partition_values, partition_bytes, path_exists

SCHEMAS = {"price_ticks": STORED_TICKS, "market_events": STORED_EVENTS}
INGESTED_AT = "_ingested_at"


class TimeSeriesStore:
    def __init__(self, spark: SparkSession, root: str, table: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = table
        self.schema = SCHEMAS[table]
        self.live_schema = T.StructType(self.schema.fields + [T.StructField(INGESTED_AT, T.TimestampType())])

    @property
    def live(self) -> str:
        return f"{self.root}/live"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def state_dir(self) -> str:
        return f"{self.root}/_state"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    # -- state -------------------------------------------------------------
    def state(self) -> dict:
        fs, jvm = self._fs()
        p = jvm.org.apache.hadoop.fs.Path(self.state_dir)
        if not fs.exists(p):
            return {"compacted_through": None, "retained_from": None}
        names = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().endswith(".json"))
        if not names:
            return {"compacted_through": None, "retained_from": None}
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self.state_dir}/{names[-1]}"))
        try:
            data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()
        return json.loads(data.decode())

    def publish(self, **changes) -> dict:
        """Write a new state record; the newest record wins."""
        st = self.state()
        st.update({k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in changes.items()})
        fs, jvm = self._fs()
        name = f"{self.state_dir}/state-{time.time_ns():020d}.json"
        out = fs.create(jvm.org.apache.hadoop.fs.Path(name), False)
        try:
            out.write(bytearray(json.dumps(st).encode()))
        finally:
            out.close()
        return st

    # -- reads -------------------------------------------------------------
    def _read(self, path: str, schema=None) -> DataFrame | None:
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(schema or self.schema).parquet(path)

    def _pending(self, live: DataFrame, st: dict) -> DataFrame:
        """Live rows not yet folded into history."""
        through, horizon = st.get("compacted_through"), st.get("ingest_horizon")
        if not through:
            return live
        newer = F.col("date") > F.lit(dt.date.fromisoformat(through))
        if horizon:
            newer = newer | (F.unix_micros(INGESTED_AT) > horizon)
        return live.filter(newer)

    def _history(self, st: dict, dates: list[dt.date] | None = None) -> DataFrame | None:
        """Current history partitions, of some dates or all; those of unfinished or replaced compactions are never read."""
        versions = st.get("history", {})
        wanted = sorted(versions) if dates is None else [d.isoformat() for d in dates if d.isoformat() in versions]
        paths = [f"{self.history}/version={versions[d]}/date={d}" for d in wanted]
        return self.spark.read.schema(self.schema).option("basePath", self.history).parquet(*paths) if paths else None

    def read(self) -> DataFrame:
        """The stored table as of the current state."""
        st = self.state()
        through, since = st.get("compacted_through"), st.get("retained_from")
        cols = [f.name for f in self.schema.fields]
        parts = []
        live = self._read(self.live, self.live_schema)
        if live is not None:
            parts.append(self._pending(live, st).select(*cols))
        hist = self._history(st) if through else None
        if hist is not None:
            parts.append(hist.filter(F.col("date") <= F.lit(dt.date.fromisoformat(through))).select(*cols))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if since:
            out = out.filter(F.col("date") >= F.lit(dt.date.fromisoformat(since)))
        return out

    def dates(self) -> list[dt.date]:
        """Dates with rows in the current table (from partition folders, not data)."""
        st = self.state()
        through = dt.date.fromisoformat(st["compacted_through"]) if st.get("compacted_through") else None
        since = dt.date.fromisoformat(st["retained_from"]) if st.get("retained_from") else None
        live = {dt.date.fromisoformat(v) for v in list_partition_values(self.spark, self.live, "date")}
        hist = {dt.date.fromisoformat(d) for d in st.get("history", {})}
        out = {d for d in live if through is None or d > through} | {d for d in hist if through is not None and d <= through}
        return sorted(d for d in out if since is None or d >= since)

    # -- lifecycle ---------------------------------------------------------
    def compact(self, through: dt.date) -> dict:
        """Fold live rows dated up to ``through`` into history, clustered by asset, newest first.

        Touched history partitions are written whole (stored rows plus the
        newly folded ones) to a new version. The state record then names the
        version of each date, so a stop before that leaves the table as it was.
        """
        st = self.state()
        prev = dt.date.fromisoformat(st["compacted_through"]) if st.get("compacted_through") else None
        through = max(through, prev) if prev else through
        live = self._read(self.live, self.live_schema)
        if live is None:
            self.publish(compacted_through=through)
            return {"rewritten_dates": 0, "bytes_before": 0, "bytes_after": 0}
        horizon = live.agg(F.max(F.unix_micros(INGESTED_AT))).first()[0]
        cols = [f.name for f in self.schema.fields]
        fold_in = self._pending(live, st).filter(F.col("date") <= F.lit(through))
        if horizon is not None:
            fold_in = fold_in.filter(F.unix_micros(INGESTED_AT) <= horizon)
        dates = [r[0] for r in fold_in.select("date").distinct().collect()]
        live_bytes = partition_bytes(self.spark, self.live, "date")
        before = sum(live_bytes.get(d.isoformat(), 0) for d in dates)
        versions, after = st.get("history", {}), 0
        if dates:
            rows, hist = fold_in.select(*cols), self._history(st, dates)
            if hist is not None:
                rows = rows.unionByName(hist.select(*cols))
            order = [F.col("date"), F.col("asset_id"), F.col("time").desc()]
            if "seq" in cols:
                order.append(F.col("seq").desc())
            version = time.time_ns()
            written = f"{self.history}/version={version}"
            # Range partitioning splits a hot asset's day across tasks while
            # keeping files clustered by (date, asset, newest first).
            (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .write.mode("errorifexists").option("compression", "zstd").partitionBy("date").parquet(written))
            versions = {**versions, **{d.isoformat(): version for d in dates}}
            after = sum(partition_bytes(self.spark, written, "date").values())
        self.publish(compacted_through=through, ingest_horizon=horizon if horizon is not None else st.get("ingest_horizon"), history=versions)
        report = {"rewritten_dates": len(dates), "bytes_before": before, "bytes_after": after}
        self._log("compaction", through=through.isoformat(), **report)
        return report

    def retain_from(self, first_kept: dt.date) -> dict:
        """Detach every partition before ``first_kept`` from the table."""
        st = self.state()
        prev = dt.date.fromisoformat(st["retained_from"]) if st.get("retained_from") else None
        dropped = [d for d in self.dates() if d < first_kept]
        if prev is None or first_kept > prev:
            self.publish(retained_from=first_kept)
        return {"dropped_dates": len(dropped)}

    def _log(self, action: str, **fields) -> None:
        """Append one JSON record to the store's activity log."""
        fs, jvm = self._fs()
        name = f"{self.root}/_log/{action}-{time.time_ns():020d}.json"
        out = fs.create(jvm.org.apache.hadoop.fs.Path(name), False)
        try:
            out.write(bytearray(json.dumps({"action": action, **fields}).encode()))
        finally:
            out.close()

    def activity(self) -> DataFrame:
        """The activity log (compactions with bytes before and after)."""
        return self.spark.read.json(f"{self.root}/_log")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm
