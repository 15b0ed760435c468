"""Idempotent partition upserts for ``foreachBatch`` sinks.

A micro-batch may be replayed after a failure, so every write here is a
pure function of durable inputs: touched partitions are recomputed from
what is stored plus the batch and replaced with dynamic partition
overwrite. Replaying a batch rewrites the same partitions with the same
rows. New contents are staged first because Spark must not overwrite a
path it is reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.sources.storage import gather, overwrite_partitions, path_exists


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct partition values in a batch (bounded by the number of partitions)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def upsert_partitions(batch: DataFrame, path: str, partition_col: str, schema: T.StructType,
                      combine: Callable[[DataFrame], DataFrame]) -> int:
    """Replace each partition the batch touches with ``combine(stored rows + batch rows)``.

    ``combine`` must give the same result when the batch's rows are already
    in the stored rows (max, distinct, dedupe by key), so a replay is harmless.
    Returns the number of partitions rewritten.
    """
    spark = batch.sparkSession
    touched = touched_values(batch, partition_col)
    if not touched:
        return 0
    stored = read_or_empty(spark, path, schema).filter(F.col(partition_col).isin(touched))
    merged = combine(stored.unionByName(batch.select(*[f.name for f in schema.fields])))
    replace_partitions(spark, merged, path, partition_col, schema)
    return len(touched)


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_col: str, schema: T.StructType) -> None:
    stage = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    # Not by partition: every task would write a file, and sort its rows, for each of them.
    rows.write.mode("errorifexists").parquet(stage)
    overwrite_partitions(gather(spark.read.schema(schema).parquet(stage), partition_col), path, partition_col)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(stage)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
