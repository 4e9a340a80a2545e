"""Dashboard reports: fleet totals, per-cluster and per-station breakdowns, time series,
tags, reader and cartridge progress and cluster summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.times import seconds_since
from fleetlake.model import DEFAULT_AS_OF, DEFAULT_LOOKBACK_DAYS
from fleetlake.operators import ranking as RK
from fleetlake.operators import reports as R
from fleetlake.operators.current import latest
from fleetlake.sources.tables import read_table

AS_OF = DEFAULT_AS_OF
LOOKBACK = DEFAULT_LOOKBACK_DAYS


def _drives(spark, base, as_of, lookback_days):
    return R.window_drives(read_table(spark, base, "drives"), as_of, lookback_days)


def fleet_totals(spark: SparkSession, base: str, as_of: str = AS_OF, lookback_days: float = LOOKBACK) -> DataFrame:
    """Drives, files and bytes recorded in the look-back window."""
    return R.totals(_drives(spark, base, as_of, lookback_days))


def drive_count_by_cluster(spark: SparkSession, base: str, as_of: str = AS_OF,
                           lookback_days: float = LOOKBACK, n: int = 5) -> DataFrame:
    """Drives on each of the ``n`` clusters holding most, in the look-back window."""
    return R.count_by(_drives(spark, base, as_of, lookback_days), "cluster_id", n)


def drive_share_by_cluster(spark: SparkSession, base: str, as_of: str = AS_OF,
                           lookback_days: float = LOOKBACK, n: int = 5) -> DataFrame:
    """Each shown cluster's share of the drives shown."""
    return R.share_of_shown(drive_count_by_cluster(spark, base, as_of, lookback_days, n))


def drive_size_by_cluster(spark: SparkSession, base: str, as_of: str = AS_OF,
                          lookback_days: float = LOOKBACK, n: int = 10) -> DataFrame:
    """Bytes on each of the ``n`` clusters holding most."""
    return R.size_by(_drives(spark, base, as_of, lookback_days), "cluster_id", n)


def drive_count_by_station(spark: SparkSession, base: str, as_of: str = AS_OF,
                           lookback_days: float = LOOKBACK, n: int = 5) -> DataFrame:
    """Drives ingested by each of the ``n`` busiest stations."""
    return R.count_by(_drives(spark, base, as_of, lookback_days), "ingest_station", n)


def drive_size_by_station(spark: SparkSession, base: str, as_of: str = AS_OF,
                          lookback_days: float = LOOKBACK, n: int = 5) -> DataFrame:
    """Bytes ingested by each of the ``n`` busiest stations."""
    return R.size_by(_drives(spark, base, as_of, lookback_days), "ingest_station", n)


def drive_stats_by_car(spark: SparkSession, base: str, as_of: str = AS_OF,
                       lookback_days: float = LOOKBACK, n: int = 1000) -> DataFrame:
    """Drives, files and bytes of the ``n`` cars with most drives, and a totals row over them."""
    return R.stats_by_car(_drives(spark, base, as_of, lookback_days), n)


def active_by_cluster(spark: SparkSession, base: str, as_of: str = AS_OF,
                      lookback_days: float = LOOKBACK, n: int = 5) -> DataFrame:
    """Copying drives on the first clusters by name (not by count)."""
    return R.count_by(R.copying_drives(read_table(spark, base, "drives"), as_of, lookback_days),
                      "cluster_id", n, by_key="asc")


def active_by_station(spark: SparkSession, base: str, as_of: str = AS_OF,
                      lookback_days: float = LOOKBACK, n: int = 10) -> DataFrame:
    """Copying drives at each of the ``n`` busiest stations."""
    return R.count_by(R.copying_drives(read_table(spark, base, "drives"), as_of, lookback_days),
                      "ingest_station", n)


def active_ingestion(spark: SparkSession, base: str, as_of: str = AS_OF,
                     lookback_days: float = LOOKBACK) -> DataFrame:
    """Copying drives on the first five clusters by name, then each one's five busiest stations."""
    return R.active_ingestion(R.copying_drives(read_table(spark, base, "drives"), as_of, lookback_days))


def drive_count_by_cluster_over_time(spark: SparkSession, base: str, as_of: str = AS_OF,
                                     lookback_days: float = LOOKBACK, interval: str = "week") -> DataFrame:
    """Drives per time bucket on the five busiest clusters of that bucket."""
    return R.top_per_bucket(_drives(spark, base, as_of, lookback_days), "cluster_id",
                            F.count(F.lit(1)), "drive_count", 5, interval)


def drive_count_over_time(spark: SparkSession, base: str, as_of: str = AS_OF,
                          lookback_days: float = LOOKBACK, interval: str = "week") -> DataFrame:
    """Drives per time bucket."""
    return R.count_over_time(_drives(spark, base, as_of, lookback_days), interval)


def drive_size_by_cluster_over_time(spark: SparkSession, base: str, as_of: str = AS_OF,
                                    lookback_days: float = LOOKBACK, interval: str = "week") -> DataFrame:
    """Bytes per time bucket on the five largest clusters of that bucket."""
    return R.top_per_bucket(_drives(spark, base, as_of, lookback_days), "cluster_id",
                            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint"), "total_size", 5, interval)


def ingest_rate_by_cluster_over_time(spark: SparkSession, base: str, as_of: str = AS_OF,
                                     lookback_days: float = LOOKBACK, interval: str = "week") -> DataFrame:
    """Mean per-drive rate for the five clusters with the largest names in each bucket."""
    d = _drives(spark, base, as_of, lookback_days).withColumn(
        "rate", R.ingest_rate(F.col("size"), F.col("ingest_duration")))
    return R.top_per_bucket(d, "cluster_id", F.avg("rate"), "avg_rate", 5, interval, by_key="desc")


def ingest_rate_by_station_over_time(spark: SparkSession, base: str, as_of: str = AS_OF,
                                     lookback_days: float = LOOKBACK, interval: str = "week") -> DataFrame:
    """Mean per-drive ingest rate per time bucket for the five fastest stations."""
    d = _drives(spark, base, as_of, lookback_days).withColumn(
        "rate", R.ingest_rate(F.col("size"), F.col("ingest_duration")))
    return R.top_per_bucket(d, "ingest_station", F.avg("rate"), "avg_rate", 5, interval)


def journal_over_time(spark: SparkSession, base: str, as_of: str = AS_OF,
                      lookback_days: float | None = None, interval: str = "day") -> DataFrame:
    """Journal entries per time bucket, a UTC day by default."""
    return R.journal_counts(read_table(spark, base, "journal"), as_of, lookback_days, interval)


def tag_statistics(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Drives per exact tag, the ``n`` most used."""
    return R.tag_counts(latest(read_table(spark, base, "drives"), "drive_id"), n)


def drive_ingest_rates(spark: SparkSession, base: str) -> DataFrame:
    """Bytes per second of every current drive; null when the duration is unknown."""
    d = latest(read_table(spark, base, "drives"), "drive_id")
    return d.select("drive_id", R.ingest_rate(F.col("size"), F.col("ingest_duration")).alias("rate"))


def reader_progress(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Seconds since each reader's last update by host, port, device, mount, status and state."""
    return R.progress(read_table(spark, base, "readers"), R.READER_LEVELS, as_of)


def usb_reader_progress(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Reader progress of USB readers, by mount state instead of status."""
    rows = read_table(spark, base, "readers").filter(F.col("doc_type") == "usbreader")
    return R.progress(rows, R.USB_READER_LEVELS, as_of)


def cartridge_tracking(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Seconds since each cartridge's last update with its workflow, station, slot, state and usage."""
    return R.cartridge_tracking(read_table(spark, base, "cartridges"), as_of)


def cluster_brief(spark: SparkSession, base: str) -> DataFrame:
    """Average weight of the five heaviest clusters, by availability."""
    return R.cluster_brief(read_table(spark, base, "storage_clusters"))


def cluster_summary(spark: SparkSession, base: str) -> DataFrame:
    """Latest update of the first five clusters by name, by availability, weight and hosts."""
    return R.cluster_summary(read_table(spark, base, "storage_clusters"))


def top_terms(spark: SparkSession, base: str, table: str = "drives", key: str = "project_name", n: int = 10,
              metric: str = "count", field: str | None = None, by_key: str | None = None) -> DataFrame:
    """Top ``n`` values of ``key`` by a metric (``count``, or ``sum``/``avg``/``max`` of
    ``field``), ties to the smaller value; ``by_key`` ``asc``/``desc`` orders by the value
    itself. Null values form no bucket."""
    df = read_table(spark, base, table)
    agg = df.filter(F.col(key).isNotNull()).groupBy(key).agg(_metric(metric, field).alias("value"))
    return RK.top_terms(agg, key, "value", n, by_key)


def nested_terms(spark: SparkSession, base: str, table: str = "drives",
                 levels: list[tuple[str, int, str | None]] | None = None, metric: str = "count",
                 field: str | None = None) -> DataFrame:
    """Terms within terms: each level keeps its top ``n`` per parent bucket, ranked on the
    metric over all rows of that bucket."""
    levels = levels or [("cluster_id", 5, None), ("ingest_station", 5, None), ("state", 3, None)]
    return RK.nested_terms(read_table(spark, base, table), levels, _metric(metric, field), "value")


def date_histogram(spark: SparkSession, base: str, table: str = "journal", field: str = "updated_at",
                   interval: str = "day", key: str | None = None, n: int | None = None) -> DataFrame:
    """Rows per non-empty time bucket, optionally split by ``key`` keeping the top ``n``
    values of it within each bucket."""
    df = read_table(spark, base, table).withColumn("bucket", RK.time_bucket(F.col(field), interval))
    if key is None:
        return df.groupBy("bucket").agg(F.count(F.lit(1)).alias("value"))
    agg = df.filter(F.col(key).isNotNull()).groupBy("bucket", key).agg(F.count(F.lit(1)).alias("value"))
    return RK.top_terms(agg, key, "value", n, partition=["bucket"]) if n else agg


def _metric(metric: str, field: str | None):
    if metric == "count":
        return F.count(F.lit(1))
    fn = {"sum": F.sum, "avg": F.avg, "max": F.max, "min": F.min}[metric]
    return fn(F.col(field))


def updated_since(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Whole seconds since the last update of every reader, cartridge and cluster row."""
    parts = []
    for table, key in (("readers", "reader_id"), ("cartridges", "cartridge_id"), ("storage_clusters", "cluster_id")):
        parts.append(read_table(spark, base, table).select(
            F.lit(table).alias("table_name"), F.col(key).alias("doc_id"), "updated_at",
            seconds_since(F.col("updated_at"), as_of).alias("updated_since")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cartridge_usage(spark: SparkSession, base: str) -> DataFrame:
    """Each cartridge's usage in GB, null when unknown (-1), with its display label."""
    return R.usage_columns(read_table(spark, base, "cartridges")).select("cartridge_id", "usage_gb", "usage_label")
