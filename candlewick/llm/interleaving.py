"""Shards that all have the mixture of the whole.

Rows are shuffled within their source and spread evenly over the interval from
0 to 1. Sorted by that number, every stretch of rows has the sources in their
proportions, and so has every shard cut from it. Places are counted in buckets
of bounded size, whose sizes are then added up, so that no source is sorted in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: About so many rows are numbered in one piece.
BUCKET_ROWS = 1 << 13


def _numbered(rows: DataFrame, group: list[str], bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Rows with ``name``, their place from 0 within their group, and ``<name>_of``, the size of the group.

    Buckets come one after the other; ``order`` holds within a bucket.
    """
    held = rows.withColumn("_bucket", bucket)
    sizes = held.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*group, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"), F.sum("_size").over(whole).alias(f"{name}_of"))
    within = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    return held.join(sizes, [*group, "_bucket"]).withColumn(name, F.col("_before") + within - 1).drop("_before", "_bucket")


def interleaved_shards(rows: DataFrame, shards: int = 16, source_col: str = "source", seed: int = 0) -> DataFrame:
    """All columns of ``rows`` with ``shard``, from 0, and ``slot``, the row's place in its shard, from 0 without gaps.

    Shards differ by one row at most, and each has its share of every source. A
    null source is a source of its own. The order is a shuffle by a hash of all
    columns and ``seed``: the same rows get the same places, and rows that are
    equal in every column change places at most with each other. Columns named
    ``shard`` or ``slot`` are replaced. An empty table stays empty. All columns
    travel, so leave out long ones that can be joined later.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    total = rows.count()
    buckets = F.lit(-(-total // BUCKET_ROWS) or 1)
    given = [F.col(f"`{c}`") for c in columns]
    row = rows.select(F.struct(*given).alias("_row"), F.xxhash64(F.lit(seed), *given).alias("_hash"), F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`").cast("string")), F.lit("")).alias("_source"))
    # The upper half of the hash picks the bucket.
    shuffled = _numbered(row, ["_source"], F.floor((F.shiftright("_hash", 32) + (1 << 31)) * buckets / F.lit(1 << 32)), [F.col("_hash")], "_rank")
    share = ((2 * F.col("_rank") + 1) / (2 * F.col("_rank_of"))).alias("_share")
    spread = shuffled.select("_row", "_hash", "_source", share, F.lit(0).alias("_all"))
    placed = _numbered(spread, ["_all"], F.floor(F.col("_share") * buckets), [F.col("_share"), F.col("_hash"), F.col("_source")], "_place")
    shard = F.expr(f"(_place * {shards}) div _place_of")
    start = F.expr(f"(shard * _place_of + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - start)
            .select(*(F.col("_row")[c].alias(c) for c in columns), "shard", "slot"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Writes each shard to a folder of its own, ``shard=<n>``, in files whose rows are in the order of ``slot``."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
