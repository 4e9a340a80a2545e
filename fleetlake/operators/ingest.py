"""Ingest: cartridges arrive as listings; their drive folders are parsed, sized, placed on
a storage cluster, registered, copied to the raw area, verified and cut into segments.

The plan is the same at any size: listings are reduced to per-folder statistics by a
partial/final aggregate keyed on the folder path, joined once to the parsed folder
names, and placed through the placement ring. The catalogue is joined on
``drive_id`` (a shuffle join; it grows with the data and is never broadcast blindly).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import names as N
from fleetlake.functions.paths import area_path, join_path, sequence_dir
from fleetlake.model import IGNORED_DIRECTORIES
from fleetlake.operators.dimensions import checked_broadcast
from fleetlake.operators.listings import distinct_entries, entries_below, folder_stats
from fleetlake.operators.placement import assign

CARTRIDGE_ROOTS = "/ingest/"


def cartridge_folders(entries: DataFrame, root_prefix: str = CARTRIDGE_ROOTS,
                      ignore: list[str] | None = None) -> DataFrame:
    """Distinct ``(root, dir_name)`` directories directly under cartridge roots, with the
    parsed drive name: ``valid``, ``drive_id``, ``project_name``, ``car_id``, ``logged_at``."""
    ignore = IGNORED_DIRECTORIES if ignore is None else ignore
    d = entries.filter(F.col("is_dir") & (F.col("parent") == F.col("root")) & F.col("root").startswith(root_prefix))
    if ignore:
        d = d.filter(~F.col("name").isin(*ignore))
    d = d.select("root", F.col("name").alias("dir_name")).distinct()
    p = N.drive_parts(F.col("dir_name"))
    return d.select(
        "root", "dir_name", join_path(F.col("root"), F.col("dir_name")).alias("source_path"),
        p["valid"].alias("valid"), F.when(p["valid"], F.col("dir_name")).alias("drive_id"),
        p["project"].alias("project_name"), p["car"].alias("car_id"), p["logged_at"].alias("logged_at"),
    )


def station_of(root: Column, root_prefix: str = CARTRIDGE_ROOTS) -> Column:
    """The ingest station of a cartridge root ``{root_prefix}{station}/{cartridge}``."""
    return F.regexp_extract(root, "^" + re.escape(root_prefix) + "([^/]+)/", 1)


def raw_target(prefix: Column, cluster_id: Column, car: Column, logged_at: Column) -> Column:
    """``{prefix}/{cluster}/raw/{car}/{yyyyMM}/{ddTHHmmss}``: where a drive's files are copied."""
    return F.concat(area_path(prefix, cluster_id, "raw"), F.lit("/"), N.relative_dir(car, logged_at))


def register_drives(folders: DataFrame, entries: DataFrame, catalogue: DataFrame,
                    clusters: DataFrame) -> DataFrame:
    """One outcome per cartridge folder: ``bad_name``, ``known`` or ``registered``.

    ``catalogue`` holds the current row per drive. Known drives keep their stored cluster,
    size, count and target; new ones are sized from the listing, placed on the ring and
    given a raw-area target.
    """
    sized = folder_stats(folders, "source_path", entries, "src")
    good = sized.filter(F.col("valid"))
    known = catalogue.select(
        "drive_id", F.col("cluster_id").alias("_k_cluster"), F.col("size").alias("_k_size"),
        F.col("file_count").alias("_k_count"), F.col("target_path").alias("_k_target"), F.lit(True).alias("_known"))
    j = good.join(known, "drive_id", "left")
    new = j.filter(F.col("_known").isNull())
    dim = clusters.select("cluster_id", F.col("path_prefix").alias("_prefix"))
    placed = assign(new, "drive_id", clusters).join(dim, "cluster_id", "left")
    new_rows = placed.select(
        "root", "dir_name", "drive_id", F.lit("registered").alias("outcome"), "car_id", "project_name",
        "logged_at", "cluster_id",
        raw_target(F.col("_prefix"), F.col("cluster_id"), F.col("car_id"), F.col("logged_at")).alias("target_path"),
        F.col("src_size").alias("size"), F.col("src_count").cast("int").alias("file_count"), "source_path")
    old_rows = j.filter(F.col("_known")).select(
        "root", "dir_name", "drive_id", F.lit("known").alias("outcome"), "car_id", "project_name", "logged_at",
        F.col("_k_cluster").alias("cluster_id"), F.col("_k_target").alias("target_path"),
        F.col("_k_size").alias("size"), F.col("_k_count").cast("int").alias("file_count"), "source_path")
    bad = folders.filter(~F.col("valid")).select(
        "root", "dir_name", F.lit(None).cast("string").alias("drive_id"), F.lit("bad_name").alias("outcome"),
        F.lit(None).cast("string").alias("car_id"), F.lit(None).cast("string").alias("project_name"),
        F.lit(None).cast("timestamp").alias("logged_at"), F.lit(None).cast("string").alias("cluster_id"),
        F.lit(None).cast("string").alias("target_path"), F.lit(None).cast("bigint").alias("size"),
        F.lit(None).cast("int").alias("file_count"), "source_path")
    return new_rows.unionByName(old_rows).unionByName(bad)


def new_drive_rows(registered: DataFrame, clusters: DataFrame, station: Column, as_of: Column) -> DataFrame:
    """Catalogue rows for newly registered drives, state ``copying``."""
    dim = clusters.select("cluster_id", "nfs_host", "smb_host")
    # A drive found on two cartridges is one drive; its row names the first folder.
    first = F.row_number().over(Window.partitionBy("drive_id").orderBy("source_path")) == 1
    r = registered.filter(F.col("outcome") == "registered").select("*", first.alias("_first")).filter("_first").join(
        dim, "cluster_id", "left")
    rel = N.relative_dir(F.col("car_id"), F.col("logged_at"))
    return r.select(
        "drive_id", "car_id", "project_name", "cluster_id", station.alias("ingest_station"), "logged_at",
        as_of.alias("updated_at"), "nfs_host", "smb_host",
        F.concat(F.lit("\\\\"), F.col("smb_host"), F.lit("\\raw/"), rel, F.lit("/"), F.col("drive_id")).alias(
            "smb_share"),
        "source_path", "target_path", F.lit("copying").alias("state"), F.lit("not_ready").alias("flc_state"),
        F.array().cast("array<string>").alias("tags"), "size", "file_count",
        F.lit(0).alias("ingest_duration"), F.create_map().cast("map<string,string>").alias("extra"),
        F.date_format(as_of, "yyyy-MM").alias("month"),
    )


def drives_after_copy(drives: DataFrame, files: DataFrame, as_of: Column) -> DataFrame:
    """Drive rows as their copy ended: ``copied`` if the target is ``mounted`` and every file is there.

    ``files`` has ``drive_id``, ``outcome`` and ``seconds`` of each file. A drive without files has
    nothing left to copy. A finished drive adds the time that its files took to its ingest
    duration, a failed one keeps the duration it had.
    """
    per = files.groupBy("drive_id").agg(F.bool_and(F.col("outcome").isin("copied", "skipped")).alias("_there"),
                                        F.ceil(F.sum("seconds")).cast("int").alias("_seconds"))
    ok = F.col("mounted") & F.coalesce("_there", F.lit(True))
    spent = F.coalesce("_seconds", F.lit(0))
    ended = F.timestamp_add("SECOND", F.greatest(spent, F.lit(1)), as_of)
    return drives.join(per, "drive_id", "left").withColumns({
        "state": F.when(ok, "copied").otherwise("copy_failed"), "updated_at": ended,
        "ingest_duration": F.coalesce("ingest_duration", F.lit(0)) + F.when(ok, spent).otherwise(0),
        "month": F.date_format(as_of, "yyyy-MM")}).drop("_there", "_seconds")


def copy_manifest(registered: DataFrame, entries: DataFrame) -> DataFrame:
    """Every file at or below each registered or known drive folder, with its target."""
    d = registered.filter(F.col("outcome").isin("registered", "known")).select("drive_id", "source_path",
                                                                               "target_path")
    files = entries_below(d, "source_path", entries).filter(~F.col("is_dir"))
    return files.select("drive_id", join_path(F.col("parent"), F.col("name")).alias("source"),
                        join_path(F.col("target_path"), F.col("rel_path")).alias("target"), "size")


def verify(folders: DataFrame, entries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per cartridge drive folder: catalogued, names missing at the target, and sizes.

    Names are compared exactly; names only at the target do not matter.
    """
    f = folders.filter(F.col("valid")).select("root", "drive_id", "source_path")
    cat = catalogue.select("drive_id", "target_path", F.lit(True).alias("catalogued"))
    f = f.join(cat, "drive_id", "left").withColumn("catalogued", F.coalesce("catalogued", F.lit(False)))
    f = folder_stats(f, "source_path", entries, "source")
    f = folder_stats(f, "target_path", entries, "target")
    src_dirs = f.select(F.col("source_path").alias("parent")).distinct()
    tgt_dirs = f.select(F.col("target_path").alias("parent")).filter(F.col("parent").isNotNull()).distinct()
    src_e = entries.join(src_dirs, "parent", "left_semi").select("parent", "name").distinct()
    tgt_e = entries.join(tgt_dirs, "parent", "left_semi").select("parent", "name").distinct()
    src_names = f.select("root", "drive_id", "target_path", F.col("source_path").alias("parent")).join(src_e, "parent")
    at_target = tgt_e.select(F.col("parent").alias("target_path"), "name", F.lit(True).alias("_there"))
    missing = src_names.join(at_target, ["target_path", "name"], "left").groupBy("root", "drive_id").agg(
        F.count(F.when(F.col("_there").isNull(), 1)).alias("missing_count"))
    out = f.join(missing, ["root", "drive_id"], "left").withColumn(
        "missing_count", F.coalesce("missing_count", F.lit(0)).cast("bigint"))
    return out.select(
        "root", "drive_id", "catalogued", "missing_count",
        (F.col("catalogued") & (F.col("missing_count") == 0)).alias("verified"),
        "source_size", "source_count", "target_size", "target_count")


def verify_status(report: DataFrame) -> DataFrame:
    """One row: ``no_drives`` when there is nothing to verify, ``failed`` when any drive
    is not verified, else ``passed``; with the counts behind it."""
    agg = report.agg(F.count(F.lit(1)).alias("drives"),
                     F.count(F.when(~F.col("verified"), 1)).alias("failed"))
    status = F.when(F.col("drives") == 0, "no_drives").when(F.col("failed") > 0, "failed").otherwise("passed")
    return agg.select(status.alias("status"), "drives", "failed")


def recording_by_car(folders: DataFrame, entries: DataFrame) -> DataFrame:
    """Per car: drives, files and bytes found on cartridges, and the first logged time.

    A drive found on several cartridges counts once, with its largest copy. Cars are
    grouped with a partial aggregate, so a car holding a large share of the drives does
    not gather its rows in one task.
    """
    sized = folder_stats(folders.filter(F.col("valid")), "source_path", entries, "src")
    per_drive = sized.groupBy("drive_id").agg(
        F.max(F.struct("src_size", "src_count")).alias("_best"),
        F.first("car_id").alias("car_id"), F.min("logged_at").alias("logged_at"))
    return per_drive.groupBy("car_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("drives"),
        F.sum("_best.src_count").cast("bigint").alias("files"),
        F.sum("_best.src_size").cast("bigint").alias("total_size"),
        F.min("logged_at").alias("first_logged"))


def segment_files(drives: DataFrame, entries: DataFrame, clusters: DataFrame) -> DataFrame:
    """One candidate segment per file directly at each copied drive's target.

    Files are numbered by name from 1 per drive; a rejected file still takes its number.
    A drive is one recording session, so the per-drive numbering window is bounded by
    the session's file count.
    """
    d = drives.select("drive_id", "car_id", "project_name", "logged_at", "cluster_id", "target_path")
    wanted = d.select(F.col("target_path").alias("parent")).filter(F.col("parent").isNotNull()).distinct()
    files = distinct_entries(entries.join(wanted, "parent", "left_semi")).filter(~F.col("is_dir")).select(
        F.col("parent").alias("target_path"), "name")
    f = d.join(files, "target_path")
    f = f.withColumn("sequence", F.row_number().over(Window.partitionBy("drive_id").orderBy("name")).cast("int"))
    dim = clusters.select("cluster_id", F.col("path_prefix").alias("_prefix"))
    f = f.join(dim, "cluster_id", "left").withColumn("segment_id", N.stem_of(F.col("name")))
    p = N.segment_parts(F.col("segment_id"))
    reason = (F.when(~p["valid"], "bad_id").when(p["car"] != F.col("car_id"), "car_mismatch")
              .when(p["project"] != F.col("project_name"), "project_mismatch"))
    f = f.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    perm = F.concat(area_path(F.col("_prefix"), F.col("cluster_id"), "perm"), F.lit("/"),
                    sequence_dir(F.col("car_id"), F.col("logged_at"), F.col("sequence")))
    return f.select("drive_id", F.col("name").alias("file_name"), "sequence", "segment_id", "reason",
                    F.when(ok, p["start"]).alias("started_at"), F.when(ok, p["end"]).alias("ended_at"),
                    F.when(ok, perm).alias("perm_path"))


def mount_points(clusters: DataFrame) -> DataFrame:
    """``{path_prefix}/{cluster_id}`` of every available cluster."""
    return clusters.filter(F.col("available")).select(
        F.concat(F.col("path_prefix"), F.lit("/"), F.col("cluster_id")).alias("mount"))


def check_mounts(paths: DataFrame, path_col: str, mounts: DataFrame) -> DataFrame:
    """``mounted``: the path starts with some mount point (plain string prefix).

    The folder a mount point lies in is also a folder above every path that starts with it, so
    paths and mount points meet by equality on that folder before the prefix is tested.
    A null path is not mounted.
    """
    m = mounts.select("mount", F.regexp_extract("mount", "^(.*/)?", 0).alias("_folder"))
    distinct = paths.select(F.col(path_col).alias("_path")).distinct()
    parts = F.split("_path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.when(i == 0, "").otherwise(
        F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))
    found = distinct.filter(F.col("_path").isNotNull()).select("_path", F.explode(above).alias("_folder")).join(
        m, "_folder").filter(F.col("_path").startswith(F.col("mount"))).select("_path").distinct()
    found = found.withColumn("mounted", F.lit(True))
    return paths.join(found, paths[path_col] == found["_path"], "left").drop("_path").withColumn(
        "mounted", F.coalesce("mounted", F.lit(False)))


def classify_workflows(cartridges: DataFrame, entries: DataFrame, sensor_mode: bool = True,
                       ingest_dir: str = "flc_ingest") -> DataFrame:
    """``CAR`` without sensor mode; else ``FLC_INGEST`` when the cartridge's ingest folder
    holds entries, otherwise ``FLC_EGEST``."""
    inside = distinct_entries(entries, with_root=True).filter(
        F.col("parent") == F.concat(F.col("root"), F.lit("/" + ingest_dir)))
    # a cartridge's mount root is any listing root whose last component is its id
    counts = inside.groupBy(F.substring_index(F.col("root"), "/", -1).alias("cartridge_id")).agg(
        F.count(F.lit(1)).alias("entry_count"))
    c = cartridges.select("cartridge_id").distinct()
    out = c.join(counts, "cartridge_id", "left").withColumn(
        "entry_count", F.coalesce("entry_count", F.lit(0)).cast("bigint"))
    if not sensor_mode:
        wf = F.lit("CAR")
    else:
        wf = F.when(F.col("entry_count") > 0, "FLC_INGEST").otherwise("FLC_EGEST")
    return out.select("cartridge_id", wf.alias("workflow"), "entry_count")


USB_CAR_FILE = r"[A-Z]{4}[0-9]{3}_([A-Z]{3}[0-9]{3})(\s*).txt$"


def route_usb_logs(entries: DataFrame, clusters: DataFrame, cluster_id: str, as_of: Column) -> DataFrame:
    """Per device root: the car named by its log file and the log area to copy ``LOG`` to.

    With several car files the greatest name wins; a device without one fails (``no_car``).
    """
    roots = entries.select("root").distinct()
    top = entries.filter(~F.col("is_dir") & (F.col("parent") == F.col("root")) & F.col("name").rlike(USB_CAR_FILE))
    cars = top.groupBy("root").agg(F.max("name").alias("_file")).withColumn(
        "car", F.regexp_extract("_file", USB_CAR_FILE, 1))
    raw = clusters.select(F.col("cluster_id").alias("_cluster"),
                          area_path(F.col("path_prefix"), F.col("cluster_id"), "raw").alias("_raw"))
    j = roots.join(cars, "root", "left").withColumn("_cluster", F.lit(cluster_id)).join(
        raw, "_cluster", "left")
    ok = F.col("car").isNotNull()
    target = F.concat(F.col("_raw"), F.lit("/"), F.col("car"), F.lit("/melco/LOG_"), N.compact_ts(as_of))
    return j.select("root", "car", F.when(ok, "ok").otherwise("no_car").alias("status"),
                    F.when(ok, target).alias("target"))


def usb_log_manifest(routes: DataFrame, entries: DataFrame) -> DataFrame:
    """Files under each routed device's ``LOG`` folder with their destination."""
    e = distinct_entries(entries, with_root=True).filter(~F.col("is_dir"))
    r = routes.filter(F.col("status") == "ok").select(
        F.col("root").alias("_root"), F.col("target").alias("_target"),
        F.concat(F.col("root"), F.lit("/LOG")).alias("_log"))
    inside = (F.col("root") == F.col("_root")) & (
        (F.col("parent") == F.col("_log")) | F.col("parent").startswith(F.concat(F.col("_log"), F.lit("/"))))
    j = e.join(r, inside)
    rel = F.expr("substring(concat(parent, '/', name), length(_log) + 2)")
    return j.select(F.col("_root").alias("root"), join_path(F.col("parent"), F.col("name")).alias("source"),
                    F.concat(F.col("_target"), F.lit("/"), rel).alias("target"), "size")


def cartridge_ids(disks: DataFrame) -> DataFrame:
    """A cartridge id per device: its disk serials in role order joined by ``-``;
    ``NONE`` for a device whose disks report no serial.

    Roles are ordered as text (10 before 2), as in the ids that stations have given so far; disks
    of one role follow by name. Blank serials are left out and a disk reported twice counts once.
    """
    order = [c for c in ("role", "disk", "serial") if c in disks.columns]
    disks = disks.select("device", *order).withColumn("role", F.col("role").cast("string")).withColumn(
        "serial", F.trim("serial")).distinct()
    d = disks.groupBy("device").agg(
        F.sort_array(F.collect_list(F.when(F.col("serial") != "", F.struct(*order)))).alias("_disks"))
    serials = F.transform(F.col("_disks"), lambda x: x["serial"])
    return d.select("device", F.when(F.size(serials) > 0, F.array_join(serials, "-")).otherwise(
        F.lit("NONE")).alias("cartridge_id"), F.size(serials).alias("disks"))


def port_key(device_path: Column, hostname: Column) -> tuple[Column, Column]:
    """The site port key of a device path, and whether the device is on USB.

    Cartridge (SAS/SCSI) readers use the path component naming the port with ``-``,
    ``:`` and ``.`` made ``_``; USB readers use the short host name followed by the
    fifth and sixth ``/``-separated fields of the path.
    """
    comp = F.regexp_extract(device_path, r"((?:sas-phy|scsi-)[^/]*)", 1)
    sas = F.regexp_replace(comp, r"[-:.]", "_")
    parts = F.split(device_path, "/")
    short = F.substring_index(hostname, ".", 1)
    usb = F.concat(short, F.lit("_"), F.coalesce(F.get(parts, 4), F.lit("")), F.lit("_"),
                   F.coalesce(F.get(parts, 5), F.lit("")))
    is_usb = comp == ""
    return F.when(is_usb, usb).otherwise(sas), is_usb


def resolve_ports(events: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Rack slot of every reader device path.

    ``rules`` holds ``(pattern, slot, exact)``: an exact rule maps a port key, a glob rule
    (``*`` and ``?`` wildcards) matches the key with ``like``. Exact rules win over glob rules,
    the one with the highest ``rule_id`` first, and among glob rules the longest pattern wins.
    Rules with a ``hostname`` hold for that station only. Without a match, cartridge readers fall
    back to their port key and USB readers to ``Unknown``. Glob rules without a hostname are
    broadcast after a size check.
    """
    hostname = F.regexp_replace(F.col("reader_id"), r"-[^-]*$", "")
    d = events.select("reader_id", "device_path").distinct()
    key, is_usb = port_key(F.col("device_path"), hostname)
    d = d.withColumn("port_key", key).withColumn("usb", is_usb).withColumn("hostname", hostname)
    if rules is not None:
        station = [c for c in ("hostname",) if c in rules.columns]
        latest = "rule_id" if "rule_id" in rules.columns else "slot"
        exact = rules.filter(F.col("exact")).groupBy(*station, F.col("pattern").alias("port_key")).agg(
            F.max_by("slot", latest).alias("_exact"))
        like = F.regexp_replace("pattern", r"([\\%_])", r"\\$1")
        glob = rules.filter(~F.col("exact")).select(
            *station, F.translate(like, "*?", "%_").alias("_like"),
            F.length("pattern").alias("_len"), F.col("slot").alias("_glob"))
        d = d.join(exact, [*station, "port_key"], "left")
        keys = d.select("reader_id", "device_path", "port_key", "hostname")
        g = keys.join(glob, station) if station else keys.crossJoin(checked_broadcast(glob, "port rules"))
        g = g.filter("port_key like _like").groupBy("reader_id", "device_path").agg(
            F.max_by("_glob", F.struct("_len", "_glob")).alias("_glob"))
        d = d.join(g, ["reader_id", "device_path"], "left")
        mapped = F.coalesce(F.col("_exact"), F.col("_glob"))
    else:
        mapped = F.lit(None).cast("string")
    slot = F.coalesce(mapped, F.when(F.col("usb"), F.lit("Unknown")).otherwise(F.col("port_key")))
    return d.select("reader_id", "device_path", F.when(F.col("usb"), "usb").otherwise("cartridge").alias("kind"),
                    "port_key", slot.alias("slot"))


def upload_runs(events: DataFrame) -> DataFrame:
    """One row per copy run of a reader: a ``copy_start`` and the next ``copy_done`` or
    ``copy_failed`` of the same reader in ``seq`` order (null stop while still copying).

    The pairing is a ``lead`` over each reader's copy events, a sort per reader that
    spills rather than gathers; a reader's copy events number a few per cartridge.
    """
    c = events.filter(F.col("action").isin("copy_start", "copy_done", "copy_failed")).select(
        "reader_id", "seq", "ts", "action")
    w = Window.partitionBy("reader_id").orderBy("seq")
    nxt = c.withColumn("_next", F.lead(F.struct("action", "ts")).over(w))
    starts = nxt.filter(F.col("action") == "copy_start")
    ended = F.col("_next.action").isin("copy_done", "copy_failed")
    return starts.select("reader_id", F.col("seq").alias("start_seq"), F.col("ts").alias("start"),
                         F.when(ended, F.col("_next.ts")).alias("stop"),
                         F.when(ended, F.regexp_replace(F.col("_next.action"), "^copy_", "")).alias("outcome"))
