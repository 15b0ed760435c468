"""Where jobs keep their tables, and how partitions are written.

Jobs write under one shared root read from the session:
``spark.candlewick.storage`` when set, else a folder beside the cluster's
``spark.checkpoint.dir``. With neither, a local session writes to
``spark.sql.warehouse.dir`` and a cluster session fails, because by default
that folder is on one machine. Nothing is ever written to a machine-local
temporary folder, and no code here deletes files:
partition replacement is Spark's dynamic partition overwrite, and dropping a
partition detaches it from the catalog table.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORAGE_CONF = "spark.candlewick.storage"

# Layout version of the folders jobs keep state in; a new layout gets new folders.
STORAGE_FORMAT = "2"


def storage_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORAGE_CONF, None)
    if not root:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if ckpt:
            root = ckpt.rstrip("/") + "/candlewick-tables"
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {STORAGE_CONF} or spark.checkpoint.dir to a folder that the whole cluster shares")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input, so reruns find their own state."""
    tag = hashlib.sha1(f"{STORAGE_FORMAT}:{source}".encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/{job}/{tag}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{storage_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one beside the storage root only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{storage_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "errorifexists") -> None:
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def gather(df: DataFrame, column: str) -> DataFrame:
    """Rows of one partition value brought together for writing: in one task if they are few, in several if not.

    So a date with far more rows than others gets several files, and no task
    sorts or writes it alone.
    """
    return df.hint("rebalance", F.col(column))


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace exactly the partitions present in ``df``; all others stay as stored."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", "zstd")
       .partitionBy(partition_by)
       .parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of one partition column present under a table folder (file listing only)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    prefix = column + "="
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def partition_bytes(spark: SparkSession, path: str, column: str) -> dict[str, int]:
    """Bytes per partition value under a table folder.

    Spark lists the files (only their paths and lengths are selected, so no
    file is opened) and sums them per partition; one small row per
    partition comes back.
    """
    if not path_exists(spark, path):
        return {}
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path).select("path", "length"))
    value = F.regexp_extract("path", f"/{column}=([^/]+)/", 1)
    rows = files.groupBy(value.alias("v")).agg(F.sum("length").alias("n")).collect()
    return {r.v: int(r.n) for r in rows if r.v}
