"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.sources.storage import cut_lineage


def _unsettled(edges: DataFrame) -> DataFrame:
    """Documents that point at several others, or point at one and are pointed at."""
    ends = edges.select(F.col("a").alias("doc_id"), F.lit(1).alias("out"), F.lit(0).alias("back")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("doc_id").agg(F.sum("out").alias("out"), F.max("back").alias("back")).where("out + back > 1")


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id in reach, of every document in ``links`` (``a``, ``b``).

    Every round ties the neighbours of a document to the smallest of them, first
    the larger ones and then the smaller ones, until all point at their smallest.
    Minima are taken before rows are shuffled, so a document with very many
    links is not gathered in one task. The number of rounds grows with the
    logarithm of the largest component.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _unsettled(edges).isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(smaller.union(least).distinct())
    roots = edges.select(F.col("b").alias("doc_id")).distinct().select("doc_id", F.col("doc_id").alias("component_id"))
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).union(roots)
