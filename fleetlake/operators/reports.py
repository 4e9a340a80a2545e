"""Dashboard panels over the drive catalogue, the journal and the configuration tables.

Every panel is ``filter -> partial aggregate -> shuffle on the group keys -> final
aggregate -> top-N``. The catalogue is first reduced to the current row per drive and
then cut to a look-back window ending at ``as_of`` on ``updated_at``; configuration
tables (readers, cartridges, clusters) carry no time field and ignore the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.times import seconds_since, within
from fleetlake.model import DEFAULT_AS_OF, DEFAULT_LOOKBACK_DAYS
from fleetlake.operators.current import latest
from fleetlake.operators.ranking import nested_terms, time_bucket, top_terms


def window_drives(drives: DataFrame, as_of: str = DEFAULT_AS_OF,
                  lookback_days: float | None = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Current row per drive, kept when ``as_of - lookback <= updated_at <= as_of``."""
    return latest(drives, "drive_id").filter(within(F.col("updated_at"), as_of, lookback_days))


def copying_drives(drives: DataFrame, as_of: str = DEFAULT_AS_OF,
                   lookback_days: float | None = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Drives whose current row is in state ``copying`` inside the window."""
    return window_drives(drives, as_of, lookback_days).filter(F.col("state") == "copying")


def ingest_rate(size: Column, duration: Column) -> Column:
    """Bytes per second as a double; null when the duration is 0 (unknown) or null."""
    return F.try_divide(size.cast("double"), F.nullif(duration, F.lit(0)).cast("double"))


def totals(drives: DataFrame) -> DataFrame:
    """Drives, files and bytes of the rows given."""
    return drives.agg(
        F.count(F.lit(1)).alias("drive_count"),
        F.coalesce(F.sum("file_count"), F.lit(0)).cast("bigint").alias("file_count"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_size"),
    )


def count_by(drives: DataFrame, key: str, n: int, by_key: str | None = None) -> DataFrame:
    """Drives per value of ``key``, top ``n``."""
    agg = drives.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("drive_count"))
    return top_terms(agg, key, "drive_count", n, by_key)


def size_by(drives: DataFrame, key: str, n: int) -> DataFrame:
    """Bytes per value of ``key``, top ``n``."""
    agg = drives.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_size"))
    return top_terms(agg, key, "total_size", n)


def share_of_shown(top: DataFrame) -> DataFrame:
    """Pie shares of the rows shown; the frame has at most a handful of rows."""
    return top.withColumn(
        "share", F.col("drive_count").cast("double") / F.sum("drive_count").over(Window.partitionBy())
    )


def stats_by_car(drives: DataFrame, n: int = 1000) -> DataFrame:
    """Top ``n`` cars by drives with files and bytes, plus a totals row over the kept cars."""
    agg = drives.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("drive_count"),
        F.coalesce(F.sum("file_count"), F.lit(0)).cast("bigint").alias("file_count"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_size"),
    )
    kept = top_terms(agg, "car_id", "drive_count", n)
    return kept.rollup("car_id").agg(
        F.sum("drive_count").cast("bigint").alias("drive_count"),
        F.sum("file_count").cast("bigint").alias("file_count"),
        F.sum("total_size").cast("bigint").alias("total_size"),
    )


def active_ingestion(copying: DataFrame, clusters: int = 5, stations: int = 5) -> DataFrame:
    """Copying drives: the first clusters by name, then their top stations by count."""
    by_cluster = copying.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_count"))
    kept = top_terms(by_cluster, "cluster_id", "cluster_count", clusters, by_key="asc")
    by_station = copying.join(kept.select("cluster_id"), "cluster_id", "left_semi").filter(
        F.col("ingest_station").isNotNull()
    ).groupBy("cluster_id", "ingest_station").agg(F.count(F.lit(1)).alias("drive_count"))
    top = top_terms(by_station, "ingest_station", "drive_count", stations, partition=["cluster_id"])
    return top.join(F.broadcast(kept), "cluster_id").select(
        "cluster_id", "ingest_station", "drive_count", "cluster_count")


def over_time(drives: DataFrame, interval: str = "week") -> DataFrame:
    """Rows with the start of their time bucket."""
    return drives.withColumn("bucket", time_bucket(F.col("updated_at"), interval))


def count_over_time(drives: DataFrame, interval: str = "week") -> DataFrame:
    """Rows per non-empty time bucket."""
    return over_time(drives, interval).groupBy("bucket").agg(F.count(F.lit(1)).alias("drive_count"))


def top_per_bucket(drives: DataFrame, key: str, metric: Column, name: str, n: int = 5,
                   interval: str = "week", by_key: str | None = None) -> DataFrame:
    """A metric per (bucket, key), the top ``n`` keys within each bucket."""
    agg = over_time(drives, interval).filter(F.col(key).isNotNull()).groupBy("bucket", key).agg(
        metric.alias(name))
    return top_terms(agg, key, name, n, by_key, partition=["bucket"]).select("bucket", key, name)


def tag_counts(drives: DataFrame, n: int = 20) -> DataFrame:
    """Drives per exact tag; a drive counts once per distinct tag value."""
    tags = drives.select(F.explode(F.array_distinct("tags")).alias("tag"))
    agg = tags.filter(F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("drive_count"))
    return top_terms(agg, "tag", "drive_count", n)


def progress(rows: DataFrame, levels: list[tuple[str, int, str | None]], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Nested breakdown of the largest ``updated_since`` (seconds since the last update)."""
    rows = rows.withColumn("updated_since", seconds_since(F.col("updated_at"), as_of))
    return nested_terms(rows, levels, F.max("updated_since"), "updated_since")


READER_LEVELS = [("hostname", 50, "asc"), ("port", 5, "asc"), ("device", 5, None),
                 ("mount", 5, None), ("status", 5, None), ("ingest_state", 5, None)]
USB_READER_LEVELS = [("hostname", 50, "asc"), ("port", 5, "asc"), ("device", 5, None),
                     ("mount", 5, None), ("mount_state", 5, None), ("ingest_state", 5, None)]
CARTRIDGE_LEVELS = [("cartridge_id", 5, None), ("workflow_type", 5, None), ("ingest_station", 5, None),
                    ("slot", 5, None), ("ingest_state", 5, None), ("usage_label", 5, None)]


def usage_columns(cartridges: DataFrame) -> DataFrame:
    """Usage in GB with -1 (unknown) as null, and its label: ``--`` or three decimals."""
    unknown = F.col("usage") == -1
    return cartridges.withColumn("usage_gb", F.when(~unknown, F.col("usage"))).withColumn(
        "usage_label", F.when(unknown, F.lit("--")).otherwise(F.format_string("%.3f", F.col("usage"))))


def cartridge_tracking(cartridges: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Seconds since the last update per cartridge with its labels.

    The dashboard cuts five buckets per level by the largest ``updated_since``; below the
    first level each bucket is one cartridge, so only the id level could drop rows, and a
    per-cartridge row is what the tracking table shows.
    """
    rows = usage_columns(cartridges).withColumn("updated_since", seconds_since(F.col("updated_at"), as_of))
    return rows.select(
        "cartridge_id", "workflow_type", "ingest_station", "slot", "ingest_state",
        "usage_gb", "usage_label", "updated_since")


def cluster_brief(clusters: DataFrame) -> DataFrame:
    """Average weight per cluster and availability, five each."""
    return nested_terms(clusters, [("cluster_id", 5, None), ("available", 5, None)],
                        F.avg(F.col("weight").cast("double")), "avg_weight")


def cluster_summary(clusters: DataFrame) -> DataFrame:
    """Latest update per cluster, availability, weight and hosts, five each."""
    levels = [("cluster_id", 5, "asc"), ("available", 5, None), ("weight", 5, None),
              ("nfs_host", 5, None), ("smb_host", 5, None)]
    return nested_terms(clusters, levels, F.max("updated_at"), "updated_at")


def journal_counts(journal: DataFrame, as_of: str = DEFAULT_AS_OF, lookback_days: float | None = None,
                   interval: str = "day") -> DataFrame:
    """Journal entries per non-empty bucket; without a look-back every row counts."""
    if lookback_days is not None:
        journal = journal.filter(within(F.col("updated_at"), as_of, lookback_days))
    return journal.groupBy(time_bucket(F.col("updated_at"), interval).alias("bucket")).agg(
        F.count(F.lit(1)).alias("entries"))

