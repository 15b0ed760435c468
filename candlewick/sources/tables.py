"""Typed scans of the stored tables.

A table lives at ``<base_dir>/<name>.parquet`` (a file or a directory of
Parquet files). The declared schema is always applied, so a scan never
infers types and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table of ``base_dir`` with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


class Catalog:
    """Lazy access to the tables of one folder: ``Catalog(spark, d).assets``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def requests(self, target: str, op: str | None = None) -> DataFrame:
        """Catalogue requests of one target (and op), as submitted."""
        from pyspark.sql import functions as F

        df = self.catalogue_requests.filter(F.col("target") == target)
        if op is not None:
            df = df.filter(F.col("op") == op)
        return df
