"""Catalogue tables stored as Parquet, one dataset per entity under a common folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "storage_clusters", "drives", "segments", "sensors", "sensor_versions", "outputs",
    "file_entries", "readers", "cartridges", "journal", "device_events", "change_requests",
]


def table_path(base: str, name: str) -> str:
    """Location of one table under the catalogue folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one catalogue table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def as_rows_of(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with exactly the columns of ``table``, null where they have none."""
    return table.limit(0).unionByName(rows, allowMissingColumns=True).select(table.columns)


class Catalog:
    """Lazy access to the tables under one folder: ``Catalog(spark, base).drives``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
