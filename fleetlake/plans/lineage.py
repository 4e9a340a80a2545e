"""Derivation jobs: cluster areas, placement, drives from folders, segments from files,
sensors, versions, outputs, scenarios and lineage checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.times import instant
from fleetlake.model import DEFAULT_AS_OF
from fleetlake.operators import lineage as L
from fleetlake.operators.current import latest
from fleetlake.operators.placement import assign
from fleetlake.sources.sinks import write_table
from fleetlake.sources.tables import as_rows_of, read_table


def derive_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Export, mount and share paths of the five storage areas of every cluster."""
    return L.cluster_areas(read_table(spark, base, "storage_clusters"))


def assign_cluster(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct drive id placed on the ring of available, weighted clusters."""
    keys = read_table(spark, base, "drives").select("drive_id").distinct()
    return assign(keys, "drive_id", read_table(spark, base, "storage_clusters")).select(
        "drive_id", "key_hash", "cluster_id")


def derive_drives(spark: SparkSession, base: str) -> DataFrame:
    """Drive rows for the folders on cartridges: parsed names, placement, target and share."""
    folders = L.drive_folders(read_table(spark, base, "file_entries"))
    d = L.derive_drives(folders, read_table(spark, base, "storage_clusters"))
    return d.select("root", "name", "drive_id", "reason", "project_name", "car_id", "logged_at", "state",
                    "flc_state", "cluster_id", "target_path", "smb_share", "source_path")


def derive_segments(spark: SparkSession, base: str) -> DataFrame:
    """Segments from the recording files at each placed drive's target, numbered by name."""
    drives = latest(read_table(spark, base, "drives"), "drive_id").filter(F.col("cluster_id").isNotNull())
    s = L.derive_segments(drives, read_table(spark, base, "file_entries"), read_table(spark, base, "storage_clusters"))
    return s.select("drive_id", "segment_id", "sequence", "reason", "perm_path", "perm_export", "perm_share",
                    "output_path", "resim_path", "tags")


def derive_sensors(spark: SparkSession, base: str, types: list[str] | None = None, out: str | None = None,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sensors of the requested types for every segment, inheriting its lineage, tags and paths.

    With ``out``, the new ones are written to ``out/sensors`` as whole catalogue rows.
    """
    sensors = read_table(spark, base, "sensors")
    s = L.derive_sensors(read_table(spark, base, "segments"), sensors, types or ["FLC", "SOD", "XX1"])
    if out:
        now = instant(as_of)
        new = s.filter("reason is null").dropDuplicates(["sensor_id"]).withColumns({
            "created_at": now, "updated_at": now, "month": F.date_format(now, "yyyy-MM"),
            "extra": F.create_map().cast("map<string,string>")})
        write_table(as_rows_of(sensors, new), os.path.join(out, "sensors"), ["month"])
    return s.select("sensor_id", "segment_id", "sensor_type", "reason", "state", "drive_id", "tags", "perm_path")


def sensors_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Sensors named by permanent sensor files, rejected when their segment is unknown."""
    s = L.sensors_from_files(read_table(spark, base, "file_entries"), read_table(spark, base, "segments"))
    return s.select("parent", "name", "sensor_id", "segment_id", "sensor_type", "reason", "drive_id")


def version_requests(sensors: DataFrame, versions: list[str]) -> DataFrame:
    """Requests ``(sensor_id, version, request_no)`` for each sensor, numbered per sensor in
    the given order."""
    arr = F.array(*[F.struct(F.lit(i + 1).alias("request_no"), F.lit(v).alias("version"))
                    for i, v in enumerate(versions)])
    return sensors.select("sensor_id", F.inline(arr)).select("sensor_id", "version", "request_no")


def derive_versions_from_requests(spark: SparkSession, base: str, requests: DataFrame) -> DataFrame:
    """Sensor versions for ``(sensor_id, version, request_no)`` requests; repeats conflict."""
    v = L.derive_versions(requests, read_table(spark, base, "sensors"), read_table(spark, base, "sensor_versions"))
    return v.select("sensor_id", "version", "request_no", "sensorversion_id", "reason", "state", "segment_id", "tags")


def versions_from_files(spark: SparkSession, base: str) -> DataFrame:
    """Sensor versions named by returned files carrying a four-digit version of a known sensor."""
    files = read_table(spark, base, "file_entries").filter(
        ~F.col("is_dir") & F.col("name").endswith(".dat")).select("parent", "name").distinct()
    v = L.versions_from_files(files, read_table(spark, base, "sensors"))
    return v.select("parent", "name", "sensorversion_id", "version", "sensor_id", "reason", "segment_id")


def register_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Result outputs with a missing share filled from host and path; an id's first registration wins."""
    o = L.first_by_key(read_table(spark, base, "outputs"), "asdmoutput_id", "created_at")
    return L.fill_share(o).select("asdmoutput_id", "smb_share")


def build_scenarios(spark: SparkSession, base: str, name: str = "rainy-city", user: str = "tester",
                    tag: str = "raining", as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Freeze the segments tagged ``tag`` into the scenario ``{name}-{user}``; flat members.

    With ``out``, the scenario row with its nested members is written, partitioned by month.
    """
    members = L.scenario_members(read_table(spark, base, "segments"), name, user, tag)
    if out:
        nested = L.nest_scenario(members, name, user, f"tags:{tag}", instant(as_of))
        write_table(nested, os.path.join(out, "scenarios"), ["month"])
    return members


def lineage_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Children whose parent id is missing from the parent table (null parents count)."""
    def orphans(child, ckey, pkey, parent, level):
        c = read_table(spark, base, child).select(F.col(ckey).alias("child_id"), F.col(pkey).alias("parent_id"))
        p = read_table(spark, base, parent).select(F.col(pkey).alias("parent_id")).distinct()
        return c.join(p, "parent_id", "left_anti").select(F.lit(level).alias("level"), "child_id", "parent_id").distinct()
    return (orphans("segments", "segment_id", "drive_id", "drives", "segment")
            .unionByName(orphans("sensors", "sensor_id", "segment_id", "segments", "sensor"))
            .unionByName(orphans("sensor_versions", "sensorversion_id", "sensor_id", "sensors", "version")))


def rebalance_plan(spark: SparkSession, base: str) -> DataFrame:
    """Drives whose stored cluster differs from the one the ring now gives, with their bytes."""
    d = latest(read_table(spark, base, "drives"), "drive_id").select(
        "drive_id", F.col("cluster_id").alias("from_cluster"), "size")
    placed = assign(d, "drive_id", read_table(spark, base, "storage_clusters"), out="to_cluster")
    return placed.filter(~F.col("from_cluster").eqNullSafe(F.col("to_cluster"))).select(
        "drive_id", "from_cluster", "to_cluster", "size")


def shared_target_paths(spark: SparkSession, base: str) -> DataFrame:
    """Raw target paths used by more than one current drive, since the path omits the project."""
    d = latest(read_table(spark, base, "drives"), "drive_id").filter(F.col("target_path").isNotNull()).select(
        "target_path", "drive_id")
    shared = d.groupBy("target_path").agg(F.count(F.lit(1)).alias("drives")).filter(F.col("drives") > 1)
    ids = d.join(shared.select("target_path"), "target_path", "left_semi").groupBy("target_path").agg(
        F.sort_array(F.collect_list("drive_id")).alias("drive_ids"))
    return shared.join(ids, "target_path").select("target_path", F.col("drives").cast("bigint"), "drive_ids")
