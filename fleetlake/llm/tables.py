"""Reading the text tables; steps of a job are stored like those of any other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.sinks import stored
from fleetlake.sources.tables import read_table

__all__ = ["documents", "stored"]


def documents(spark: SparkSession, base: str) -> DataFrame:
    """Ids and whole texts of every document."""
    return read_table(spark, base, "documents").select("doc_id", "text")
