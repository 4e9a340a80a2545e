"""Streams over the catalogue and the journal: hourly journal counts, the live copying
breakdown and continuous cartridge ingest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators import ingest as I
from fleetlake.operators.current import latest
from fleetlake.operators.ranking import top_terms
from fleetlake.streaming.sources import batch_folder, newest_batch, read_batches, write_batch


def journal_window_counts(journal: DataFrame, size: str = "1 hour", delay: str = "1 day") -> DataFrame:
    """Entries per tumbling window of ``updated_at``; rows later than ``delay`` behind the
    latest seen time may be dropped."""
    return journal.withWatermark("updated_at", delay).groupBy(F.window("updated_at", size)).agg(
        F.count(F.lit(1)).alias("entries")).select(F.col("window.start").alias("window_start"), "entries")


def latest_batch_rows(batches: DataFrame, key: list[str]) -> DataFrame:
    """Of rows written by several micro-batches, the one from the latest batch per key."""
    cols = [c for c in batches.columns if c not in key and c != "batch_id"]
    agg = batches.groupBy(*key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return agg.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def copying_deltas(drives: DataFrame) -> DataFrame:
    """Changes to the set of copying drives as drive updates arrive: every updated drive with the
    state, cluster and station of its newest row.

    The newest row of every drive stays in the state store, spread over the executors. Of rows with
    the same ``updated_at`` the one from the earliest micro-batch stays, and within a micro-batch the
    one with the greatest state (a missing state counts as greatest).
    """
    arrived = F.unix_micros(F.current_timestamp())  # the same for all rows of a micro-batch
    d = drives.withColumn("_earlier", -arrived).withColumn("_stateless", F.col("state").isNull())
    newest = F.max(F.struct("updated_at", "_earlier", "_stateless", "state", "cluster_id", "ingest_station"))
    return d.groupBy("drive_id").agg(newest.alias("_d")).select(
        "drive_id", "_d.state", "_d.cluster_id", "_d.ingest_station")


def breakdown_from_counts(counts: DataFrame, clusters: int = 5, stations: int = 5) -> DataFrame:
    """The copying breakdown from counts per (cluster, station): the smallest cluster ids,
    then each one's busiest stations, with the cluster's total."""
    c = counts.filter(F.col("n") > 0)
    by_cluster = c.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.sum("n").cast("bigint").alias("cluster_count"))
    kept = top_terms(by_cluster, "cluster_id", "cluster_count", clusters, by_key="asc")
    st = c.join(kept.select("cluster_id"), "cluster_id", "left_semi").filter(F.col("ingest_station").isNotNull())
    st = st.select("cluster_id", "ingest_station", F.col("n").cast("bigint").alias("drive_count"))
    top = top_terms(st, "ingest_station", "drive_count", stations, partition=["cluster_id"])
    return top.join(F.broadcast(kept), "cluster_id").select("cluster_id", "ingest_station", "drive_count",
                                                            "cluster_count")


def active_breakdown_batch(out: str):
    """``foreachBatch`` function applying a micro-batch of updated drives to the drives that were
    copying after the previous batch, and writing the drives copying now and their breakdown; both
    are replaced if the batch runs again."""
    def run(deltas: DataFrame, batch_id: int) -> None:
        spark = deltas.sparkSession
        copying_path = os.path.join(out, "copying")
        prev = newest_batch(spark, copying_path, upto=batch_id - 1)
        d = deltas
        if prev is not None:
            d = latest_batch_rows(d.withColumn("batch_id", F.lit(batch_id)).unionByName(
                prev.withColumn("batch_id", F.lit(batch_id - 1))), ["drive_id"])
        write_batch(d.filter(F.col("state") == "copying"), copying_path, batch_id)
        counts = batch_folder(spark, copying_path, batch_id).groupBy("cluster_id", "ingest_station").agg(
            F.count("*").alias("n"))
        write_batch(breakdown_from_counts(counts), os.path.join(out, "breakdown"), batch_id)
    return run


LISTING_BUCKETS = 64


def parent_bucket(parent) -> "F.Column":
    """Hash bucket of a directory path; the stored listing is partitioned by it so that a
    lookup of a few directories reads only their buckets (dynamic partition pruning)."""
    return F.pmod(F.xxhash64(parent), F.lit(LISTING_BUCKETS))


def ingest_batch(base_drives: DataFrame, clusters: DataFrame, out: str, root_prefix: str = I.CARTRIDGE_ROOTS):
    """``foreachBatch`` function registering the drive folders of each batch of listings.

    A folder whose drive is in the catalogue, or was registered by an earlier batch, is
    not registered again; a drive seen on two cartridges of one batch is registered once.

    Verification is incremental: ``pending`` holds, per registered drive, the source names
    not yet seen at its target. Each batch adds the names it lists in the source folders of
    all registered drives, then drops
    every pending name now listed at its target, looked up in the listings stored so far
    (partitioned by a hash of the directory, so only the needed buckets are read). A
    drive is verified once nothing is pending for it.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listing_path = os.path.join(out, "listing")
        write_batch(batch.withColumn("pb", parent_bucket(F.col("parent"))), listing_path, batch_id, ["pb"])
        fresh = batch_folder(spark, listing_path, batch_id).drop("pb")
        reg_path = os.path.join(out, "drives")
        before = read_batches(spark, reg_path, upto=batch_id - 1)
        catalogue = base_drives.select("drive_id", "cluster_id", "size", "file_count", "target_path")
        if before is not None:
            catalogue = catalogue.unionByName(
                before.select("drive_id", "cluster_id", "size", "file_count", "target_path"))
        reg = I.register_drives(I.cartridge_folders(fresh, root_prefix), fresh, catalogue, clusters).filter(
            F.col("outcome") == "registered")
        reg = latest(reg, "drive_id", [F.col("root").asc()])
        write_batch(reg.select("drive_id", "root", "source_path", "car_id", "project_name", "logged_at",
                               "cluster_id", "target_path", "size", "file_count"), reg_path, batch_id)
        registered = read_batches(spark, reg_path, upto=batch_id)
        names = fresh.select(F.col("parent").alias("source_path"), "name").distinct()
        pending = registered.select("drive_id", "source_path", "target_path").join(names, "source_path").drop("source_path")
        prev = newest_batch(spark, os.path.join(out, "pending"), upto=batch_id - 1)
        if prev is not None:
            pending = pending.unionByName(prev).distinct()
        pending = pending.withColumn("pb", parent_bucket(F.col("target_path")))
        listed = read_batches(spark, listing_path, upto=batch_id).select(
            F.col("parent").alias("target_path"), "name", "pb")
        still = pending.join(listed, ["pb", "target_path", "name"], "left_anti").drop("pb")
        write_batch(still, os.path.join(out, "pending"), batch_id)
    return run
