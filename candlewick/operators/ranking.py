"""A global dense rank without a single-partition window.

``Window.orderBy`` with no partition sorts everything in one task. Here the
distinct sort keys are range-partitioned, numbered inside each range, and
shifted by the number of keys in earlier ranges (one small row per range).
The numbered keys are checkpointed first, so the sampled range bounds and
the per-range counts come from one materialized result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.sources.storage import cut_lineage


def dense_rank_by(df: DataFrame, order: list[Column], key_cols: list[str], out_col: str = "rank") -> DataFrame:
    """Add ``out_col``: dense rank of each row under ``order`` (over ``key_cols``), counted from 1."""
    keys = df.select(*key_cols).distinct().repartitionByRange(*order)
    keys = keys.withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part").orderBy(*order)
    keys = cut_lineage(keys.withColumn("_local", F.row_number().over(local)))
    sizes = keys.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = keys.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    ranked = ranked.select(*key_cols, (F.col("_local") + F.col("_offset")).cast("long").alias(out_col))
    return df.join(ranked, [df[c].eqNullSafe(ranked[c]) for c in key_cols]).select(df["*"], ranked[out_col])
