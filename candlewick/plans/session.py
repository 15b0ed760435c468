"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


#: Most bytes of a table's files that one task reads. Ticks are small and compress well:
#: 128 MB, Spark's default, hold five million, which a task then sorts or groups in memory.
TASK_BYTES = 32 << 20
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings every job needs.

    JSON details may repeat an object key; such text is valid JSON and the
    last occurrence wins, which Spark's variant parser only allows with
    duplicate keys enabled. A task reads at most TASK_BYTES of a table, or less if
    the session says so.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    jvm_size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    spark.conf.set(SPLIT_CONF, str(min(TASK_BYTES, jvm_size(spark.conf.get(SPLIT_CONF)))))
    return spark


def build_session(app: str = "candlewick", master: str | None = None, **conf) -> SparkSession:
    """A session with UTC time, AQE and skew handling; used by the command line."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return prepare(b.getOrCreate())
