"""Writing job results: whole tables to a new location, partitioned by month where the
catalogue is, and appends to the journal.

A job never replaces data that is already there: writing to an existing location fails,
so each run is given a new output folder, and appends only add files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.session import scratch_path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    """Write a new table; an existing location is an error unless another mode is asked for."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Add files to a table, never replacing what is there."""
    return write_table(df, path, partition_by, mode="append")


def stored(df: DataFrame, name: str, rows_per_file: int = 0, compression: str = "zstd") -> DataFrame:
    """Write a step to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor repeats only what follows, from files that every
    machine can read. The shuffle files behind a finished step are of no more use; Spark
    deletes them when the driver's JVM collects its garbage, which is asked for here so that
    a long job does not keep the shuffles of all its steps.

    Spark's Parquet reader holds thousands of rows of a file at once, whatever their size. Steps with
    rows of megabytes say how many a file may have (0: any number).

    Spark broadcasts what it takes for small by the size of its files. Steps full of similar paths are
    many times larger in memory than compressed; if they are joined, store them with ``none``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", compression).option("maxRecordsPerFile", rows_per_file).parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)
