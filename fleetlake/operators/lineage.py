"""Catalogue derivation: clusters into area paths, drive folders into drives, files into
segments, segments into sensors, sensors into versions; outputs and scenarios.

Children copy their parent's lineage columns (project, car, drive, cluster) so that
every level can be searched without joins. Each derivation is an equi-join on the parent
key plus column expressions; clusters are a small dimension that Spark broadcasts once
it has measured it.
Rejected rows are returned with a ``reason`` instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import names as N
from fleetlake.functions.paths import area_path, area_share, join_path, sequence_dir
from fleetlake.model import AREAS, SENSOR_TYPES
from fleetlake.operators.placement import assign

EMPTY_TAGS = "array<string>"


def cluster_areas(clusters: DataFrame) -> DataFrame:
    """One row per (cluster, area) with export, mount and share paths."""
    c = clusters.select("*", F.explode(F.array(*[F.lit(a) for a in AREAS])).alias("area"))
    p = area_path(F.col("path_prefix"), F.col("cluster_id"), F.col("area"))
    return c.select("cluster_id", "area", p.alias("export"), p.alias("mount"),
                    area_share(F.col("smb_host"), F.col("area")).alias("share"), "available", "weight")


def drive_folders(entries: DataFrame, root_prefix: str = "/ingest/", ignore: list[str] | None = None) -> DataFrame:
    """Distinct directories directly under a listing root (a cartridge mount)."""
    d = entries.filter(F.col("is_dir") & (F.col("parent") == F.col("root")))
    if root_prefix:
        d = d.filter(F.col("root").startswith(root_prefix))
    if ignore:
        d = d.filter(~F.col("name").isin(*ignore))
    return d.select("root", "name").distinct()


def parse_drive(folders: DataFrame, name: str = "name") -> DataFrame:
    """Folders with the parts of their drive name and whether it parses."""
    p = N.drive_parts(F.col(name))
    return folders.withColumn("_ok", p["valid"]).withColumn("project_name", p["project"]).withColumn(
        "car_id", p["car"]).withColumn("logged_at", p["logged_at"])


def place_and_path(drives: DataFrame, clusters: DataFrame, key: str = "drive_id") -> DataFrame:
    """Place by weighted consistent hashing and add the cluster's prefix and hosts."""
    placed = assign(drives, key, clusters)
    dim = clusters.select("cluster_id", F.col("path_prefix").alias("_prefix"), F.col("smb_host").alias("_smb"),
                          F.col("nfs_host").alias("_nfs"))
    return placed.join(dim, "cluster_id", "left")


def derive_drives(folders: DataFrame, clusters: DataFrame) -> DataFrame:
    """Drive rows from folder names: parse, place, target path and share."""
    f = parse_drive(folders).withColumn("drive_id", F.when(F.col("_ok"), F.col("name")))
    ok = f.filter(F.col("_ok"))
    placed = place_and_path(ok, clusters)
    rel = N.relative_dir(F.col("car_id"), F.col("logged_at"))
    good = placed.select(
        "root", "name", "drive_id", F.lit(None).cast("string").alias("reason"), "project_name", "car_id",
        "logged_at", F.lit("created").alias("state"), F.lit("not_ready").alias("flc_state"), "cluster_id",
        F.concat(area_path(F.col("_prefix"), F.col("cluster_id"), "raw"), F.lit("/"), rel).alias("target_path"),
        F.concat(F.lit("\\\\"), F.col("_smb"), F.lit("\\raw/"), rel, F.lit("/"), F.col("name")).alias("smb_share"),
        join_path(F.col("root"), F.col("name")).alias("source_path"),
        F.col("_nfs").alias("nfs_host"), F.col("_smb").alias("smb_host"),
    )
    bad = f.filter(~F.col("_ok")).select(
        "root", "name", F.lit(None).cast("string").alias("drive_id"), F.lit("bad_name").alias("reason"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("project_name", "string"), ("car_id", "string"), ("logged_at", "timestamp"), ("state", "string"),
            ("flc_state", "string"), ("cluster_id", "string"), ("target_path", "string"), ("smb_share", "string"),
            ("source_path", "string"), ("nfs_host", "string"), ("smb_host", "string")]])
    return good.unionByName(bad)


def segment_reason(stem: Column, car: Column, project: Column) -> Column:
    """Why a file cannot be a segment of its drive: bad id, car or project mismatch."""
    p = N.segment_parts(stem)
    return (F.when(~p["valid"], "bad_id").when(p["car"] != car, "car_mismatch")
            .when(p["project"] != project, "project_mismatch"))


def number_files(files: DataFrame) -> DataFrame:
    """Number each drive's files 1, 2, ... by name in byte order."""
    w = Window.partitionBy("drive_id").orderBy("name")
    return files.withColumn("sequence", F.row_number().over(w).cast("int"))


def drive_files(drives: DataFrame, entries: DataFrame, extension: str | None = None) -> DataFrame:
    """Distinct files directly at each drive's target path."""
    wanted = drives.select(F.col("target_path").alias("parent")).filter(F.col("parent").isNotNull()).distinct()
    f = entries.join(wanted, "parent", "left_semi").filter(~F.col("is_dir"))
    if extension:
        f = f.filter(N.extension_of(F.col("name")) == extension)
    f = f.select(F.col("parent").alias("target_path"), "name").distinct()
    return drives.join(f, "target_path")


def segment_paths(df: DataFrame, areas: list[str]) -> list[Column]:
    """The three storage paths, exports and shares of accepted segments."""
    rel = sequence_dir(F.col("car_id"), F.col("logged_at"), F.col("sequence"))
    ok = F.col("reason").isNull()
    cols = []
    for a in areas:
        cols.append(F.when(ok, F.concat(area_path(F.col("_prefix"), F.col("cluster_id"), a), F.lit("/"), rel)).alias(f"{a}_path"))
        cols.append(F.when(ok, F.concat(F.lit(f"/{a}/export/"), rel)).alias(f"{a}_export"))
        cols.append(F.when(ok, F.concat(area_share(F.col("_smb"), a), F.lit("/"), rel)).alias(f"{a}_share"))
    return cols


def derive_segments(drives: DataFrame, entries: DataFrame, clusters: DataFrame,
                    extension: str | None = ".vpcap") -> DataFrame:
    """Segment rows from the files at each drive's target, numbered by name."""
    d = drives.select("drive_id", "car_id", "project_name", "logged_at", "cluster_id", "target_path")
    files = number_files(drive_files(d, entries, extension))
    dim = clusters.select("cluster_id", F.col("path_prefix").alias("_prefix"), F.col("smb_host").alias("_smb"),
                          F.col("nfs_host").alias("_nfs"))
    f = files.join(dim, "cluster_id", "left").withColumn("segment_id", N.stem_of(F.col("name")))
    f = f.withColumn("reason", segment_reason(F.col("segment_id"), F.col("car_id"), F.col("project_name")))
    p = N.segment_parts(F.col("segment_id"))
    ok = F.col("reason").isNull()
    return f.select("drive_id", F.col("name").alias("file_name"), "segment_id", "sequence", "reason",
                    F.when(ok, p["start"]).alias("started_at"), F.when(ok, p["end"]).alias("ended_at"),
                    *segment_paths(f, ["perm", "output", "resim"]),
                    F.array().cast(EMPTY_TAGS).alias("tags"), "project_name", "car_id", "cluster_id",
                    F.col("_nfs").alias("nfs_host"), F.col("_smb").alias("smb_host"))


SENSOR_INHERITED = ["project_name", "drive_id", "car_id", "cluster_id", "started_at", "ended_at", "tags",
                    "perm_path", "output_path", "resim_path"]


def derive_sensors(segments: DataFrame, sensors: DataFrame, types: list[str]) -> DataFrame:
    """One row per (segment, requested type): bad type, conflict, or a new sensor."""
    req = segments.select("segment_id", *SENSOR_INHERITED,
                          F.explode(F.array(*[F.lit(t) for t in types])).alias("sensor_type"))
    req = req.withColumn("sensor_id", F.concat(F.col("segment_id"), F.lit("_"), F.col("sensor_type")))
    have = sensors.select("sensor_id").distinct().withColumn("_exists", F.lit(True))
    r = req.join(have, "sensor_id", "left")
    reason = F.when(~F.col("sensor_type").isin(*SENSOR_TYPES), "bad_type").when(F.col("_exists"), "conflict")
    r = r.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return r.select("sensor_id", "segment_id", "sensor_type", "reason", F.when(ok, F.lit("created")).alias("state"),
                    *[F.when(ok, F.col(c)).alias(c) for c in SENSOR_INHERITED])


def sensors_from_files(entries: DataFrame, segments: DataFrame) -> DataFrame:
    """Sensors named by permanent files ``{segment}_{TYPE}.dat``; unknown segments rejected."""
    f = entries.filter(~F.col("is_dir") & F.col("name").endswith(".dat")).select("parent", "name").distinct()
    f = f.withColumn("_stem", N.stem_of(F.col("name")))
    pat = r"^(.*)_([A-Z]{2,4})$"
    f = f.filter(F.col("_stem").rlike(pat)).select(
        "parent", "name", "_stem", F.regexp_extract("_stem", pat, 1).alias("segment_id"),
        F.regexp_extract("_stem", pat, 2).alias("sensor_type"))
    seg = segments.select("segment_id", "drive_id", "car_id", "perm_path", F.lit(True).alias("_seg"))
    j = f.join(seg, "segment_id", "left")
    reason = F.when(F.col("_seg").isNull(), "no_segment").when(~F.col("sensor_type").isin(*SENSOR_TYPES), "bad_type")
    j = j.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return j.select("parent", "name", F.when(ok, F.col("_stem")).alias("sensor_id"), "segment_id", "sensor_type",
                    "reason", F.when(ok, F.col("drive_id")).alias("drive_id"),
                    F.when(ok, F.col("car_id")).alias("car_id"), F.when(ok, F.col("perm_path")).alias("perm_path"))


VERSION_INHERITED = ["segment_id", "sensor_type", "drive_id", "started_at", "ended_at", "perm_path",
                     "output_path", "resim_path", "tags"]


def derive_versions(requests: DataFrame, sensors: DataFrame, versions: DataFrame) -> DataFrame:
    """Versions from ``(sensor_id, version, request_no)`` requests; repeats conflict.

    A request conflicts when its id is already stored or an earlier request (by
    ``request_no``) created it. Car, project and cluster are not copied.
    """
    s = sensors.select("sensor_id", *VERSION_INHERITED)
    r = requests.join(s, "sensor_id", "left").withColumn(
        "sensorversion_id", F.concat(F.col("sensor_id"), F.lit("_"), F.col("version")))
    have = versions.select("sensorversion_id").distinct().withColumn("_exists", F.lit(True))
    r = r.join(have, "sensorversion_id", "left")
    first = F.row_number().over(Window.partitionBy("sensorversion_id").orderBy("request_no"))
    r = r.withColumn("reason", F.when(F.col("_exists") | (first > 1), "conflict"))
    ok = F.col("reason").isNull()
    return r.select("sensor_id", "version", "request_no", "sensorversion_id", "reason",
                    F.when(ok, F.lit("created")).alias("state"),
                    *[F.when(ok, F.col(c)).alias(c) for c in VERSION_INHERITED])


def versions_from_files(files: DataFrame, sensors: DataFrame) -> DataFrame:
    """Versions named by returned files ``{sensor_id}_{NNNN}.dat`` of existing sensors."""
    f = files.withColumn("_stem", F.regexp_replace("name", r"\.dat$", ""))
    tail = F.regexp_extract("_stem", r"_([^_]*)$", 1)
    has_v = tail.rlike(r"^[0-9]{4}$") & F.col("_stem").contains("_")
    f = f.withColumn("version", F.when(has_v, tail)).withColumn(
        "sensor_id", F.when(has_v, F.regexp_replace("_stem", r"_[^_]*$", "")))
    s = sensors.select("sensor_id", "segment_id", "sensor_type", "resim_path", F.lit(True).alias("_sensor"))
    j = f.join(s, "sensor_id", "left")
    reason = F.when(F.col("version").isNull(), "bad_version").when(F.col("_sensor").isNull(), "no_sensor")
    j = j.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return j.select("parent", "name", F.when(ok, F.col("_stem")).alias("sensorversion_id"), "version", "sensor_id",
                    "reason", F.when(ok, F.col("segment_id")).alias("segment_id"),
                    F.when(ok, F.col("sensor_type")).alias("sensor_type"),
                    F.when(ok, F.col("resim_path")).alias("resim_path"))


def fill_share(outputs: DataFrame) -> DataFrame:
    """A null or empty share becomes ``\\\\{smb_host}{path}``; null if either part is null."""
    share = F.when(F.coalesce(F.col("smb_share"), F.lit("")) != "", F.col("smb_share")).otherwise(
        F.concat(F.lit("\\\\"), F.col("smb_host"), F.col("path")))
    return outputs.withColumn("smb_share", share)


def first_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The earliest row per key by ``order``."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc(), *[F.col(c) for c in df.columns if c != key][:1])
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def scenario_members(segments: DataFrame, name: str, user: str, tag: str) -> DataFrame:
    """Flat member rows of a scenario: segments carrying ``tag`` exactly."""
    sid = f"{name}-{user}"
    m = segments.filter(F.array_contains(F.col("tags"), tag)).select("segment_id").distinct()
    return m.select(F.lit(sid).alias("scenario_id"),
                    F.concat(F.lit(sid + "-"), F.col("segment_id")).alias("member_id"),
                    "segment_id", F.lit("created").alias("state"))


def nest_scenario(members: DataFrame, name: str, user: str, query: str, as_of: Column) -> DataFrame:
    """The scenario row with its members nested, sorted by segment id."""
    return members.groupBy("scenario_id").agg(
        F.array_sort(F.collect_list(F.struct("segment_id", "member_id", "state"))).alias("scenario_segments")
    ).select("scenario_id", F.lit(name).alias("name"), F.lit(user).alias("user"), F.lit(query).alias("query"),
             F.lit("created").alias("state"), as_of.alias("created_at"), as_of.alias("updated_at"),
             "scenario_segments", F.date_format(as_of, "yyyy-MM").alias("month"))


def unnest_scenario(scenarios: DataFrame) -> DataFrame:
    """Member rows of stored scenarios."""
    return scenarios.select("scenario_id", F.inline("scenario_segments")).select(
        "scenario_id", "member_id", "segment_id", "state")
