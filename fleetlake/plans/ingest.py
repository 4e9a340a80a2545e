"""Ingest jobs over cartridge and cluster listings: scans, directory statistics,
registration, verification, segmentation, copy progress, tree diffs and the per-car
recording report.

Jobs that change the catalogue take an optional ``out`` folder; with it, they write the
new rows there (drives partitioned by month), write the copy manifest and journal
entries, and return outcomes read back from what was written, so a later action does
not recompute a plan with side effects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.paths import ancestors
from fleetlake.functions.times import instant
from fleetlake.model import DEFAULT_AS_OF, IGNORED_DIRECTORIES
from fleetlake.operators.ingest import CARTRIDGE_ROOTS
from fleetlake.operators import ingest as I
from fleetlake.operators import runs as R
from fleetlake.operators import listings as L
from fleetlake.operators.current import latest
from fleetlake.operators.lineage import derive_segments
from fleetlake.sources.copy import copy_files
from fleetlake.sources.journal import journal_rows
from fleetlake.sources.sinks import append_table, write_table
from fleetlake.sources.tables import as_rows_of, read_table


def _entries(spark, base):
    return read_table(spark, base, "file_entries")


def _drives(spark, base):
    return latest(read_table(spark, base, "drives"), "drive_id")


def _cartridge_entries(spark, base, root_prefix):
    """Listing rows under cartridge roots only; the prefix test reaches the Parquet scan."""
    return _entries(spark, base).filter(F.col("root").startswith(root_prefix))


def recording_by_car(spark: SparkSession, base: str, root_prefix: str = CARTRIDGE_ROOTS) -> DataFrame:
    """How much each car recorded: drive folders on cartridges parsed, sized and totalled."""
    e = _cartridge_entries(spark, base, root_prefix)
    return I.recording_by_car(I.cartridge_folders(e, root_prefix, ignore=[]), e).select(
        "car_id", "drives", "files", "total_size", "first_logged")


def scan_directories(spark: SparkSession, base: str, ignore_directories: list[str] | None = None) -> DataFrame:
    """Immediate subdirectories of every listing root, ignored system folders dropped."""
    ignore = IGNORED_DIRECTORIES if ignore_directories is None else ignore_directories
    return L.scan_directories(_entries(spark, base), ignore)


def directory_stats(spark: SparkSession, base: str, count_dirs: bool = True) -> DataFrame:
    """Bytes of the files directly in every listed directory and its number of entries."""
    return L.directory_stats(_entries(spark, base), count_dirs)


def scan_leaf_files(spark: SparkSession, base: str, root: str = "/ifs/resim-drop") -> DataFrame:
    """Files under ``root`` whose directory has no subdirectory."""
    return L.leaf_files(_entries(spark, base), root)


def classify_names(spark: SparkSession, base: str) -> DataFrame:
    """Kind and parts of every listed name by the recording naming grammar."""
    return L.classify_names(_entries(spark, base))


def directory_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """Size, count and name-list digest of each catalogued drive's source folder."""
    d = _drives(spark, base).select("drive_id", "source_path")
    return L.fingerprint(d, "source_path", _entries(spark, base)).select("drive_id", "size", "count", "names_md5")


def copy_progress(spark: SparkSession, base: str) -> DataFrame:
    """MiB under each drive's source folder, MiB already under its target, and the share."""
    e = _entries(spark, base)
    d = _drives(spark, base).select("drive_id", "source_path", "target_path")
    src = L.recursive_sizes(d, "source_path", e, "_src")
    listed = e.select("parent").distinct().select(F.explode(ancestors(F.col("parent"))).alias("source_path")).distinct()
    src = src.join(listed, "source_path", "left_semi")
    both = L.recursive_sizes(src, "target_path", e, "_tgt")
    src_mb = (F.col("_src") / F.lit(L.MIB)).cast("double")
    tgt_mb = (F.col("_tgt") / F.lit(L.MIB)).cast("double")
    return both.select("drive_id", src_mb.alias("source_mb"), tgt_mb.alias("target_mb"),
                       F.when(F.col("_src") > 0, F.lit(100.0) * tgt_mb / src_mb).alias("percent"))


def diff_trees(spark: SparkSession, base: str) -> DataFrame:
    """Source folder against target for every catalogued drive with both listed."""
    e = _entries(spark, base)
    listed = e.select("parent").distinct().select(F.explode(ancestors(F.col("parent"))).alias("_dir")).distinct()
    d = _drives(spark, base).select("drive_id", "source_path", "target_path")
    has_src = d.join(listed.withColumnRenamed("_dir", "source_path"), "source_path", "left_semi")
    pairs = has_src.join(listed.withColumnRenamed("_dir", "target_path"), "target_path", "left_semi")
    return L.diff_trees(pairs, e)


def check_mounts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each current drive's target lies under the mount point of an available cluster."""
    d = _drives(spark, base).select("drive_id", "target_path")
    return I.check_mounts(d, "target_path", I.mount_points(read_table(spark, base, "storage_clusters")))


def classify_workflows(spark: SparkSession, base: str, sensor_mode: bool = True,
                       ingest_dir: str = "flc_ingest") -> DataFrame:
    """Each cartridge's workflow: car ingest, sensor-file ingest or sensor egest."""
    return I.classify_workflows(read_table(spark, base, "cartridges"), _entries(spark, base), sensor_mode, ingest_dir)


def ingest_drives(spark: SparkSession, base: str, out: str | None = None, as_of: str = DEFAULT_AS_OF,
                  copy: bool = False, root_prefix: str = CARTRIDGE_ROOTS) -> DataFrame:
    """Register every drive folder on the cartridges.

    With ``out``: new drive rows are written to ``out/drives`` (state ``copying``), the copy
    manifest to ``out/manifest`` and a journal entry per folder to ``out/journal``. With ``copy``, the
    files of every drive whose target lies on a mounted cluster are copied; a later row of each drive,
    ``copied`` or ``copy_failed``, is appended to ``out/drives`` and an entry to the journal. A restart
    with the written drives as catalogue finds them ``known`` and registers nothing twice.
    """
    e = _cartridge_entries(spark, base, root_prefix)
    clusters = read_table(spark, base, "storage_clusters")
    folders = I.cartridge_folders(e, root_prefix)
    reg = I.register_drives(folders, e, _drives(spark, base), clusters)
    cols = ["root", "dir_name", "drive_id", "outcome", "car_id", "project_name", "logged_at", "cluster_id",
            "target_path", "size", "file_count"]
    if not out:
        return reg.select(*cols)
    write_table(reg, os.path.join(out, "ingest_outcomes"))
    reg = spark.read.parquet(os.path.join(out, "ingest_outcomes"))
    station = I.station_of(F.col("root"), root_prefix)
    now = instant(as_of)
    write_table(I.new_drive_rows(reg, clusters, station, now), os.path.join(out, "drives"), ["month"])
    manifest = I.copy_manifest(reg, e)
    write_table(manifest, os.path.join(out, "manifest"))
    log = reg.select(
        F.when(F.col("outcome") == "bad_name", "ERROR").otherwise("INFO").alias("log_level"),
        station.alias("ingest_station"), F.lit("ingest").alias("context"),
        F.concat(F.lit("ingest "), F.col("outcome"), F.lit(": "), F.col("dir_name")).alias("message"),
        now.alias("updated_at"),
        F.array(F.concat(F.lit("root="), F.col("root")), F.concat(F.lit("action="), F.col("outcome"))).alias("pairs"))
    append_table(journal_rows(log), os.path.join(out, "journal"), ["month"])
    if copy:
        again = reg.filter("outcome = 'known'").groupBy("drive_id").agg(F.min("source_path").alias("source_path"))
        tried = I.new_drive_rows(reg, clusters, station, now).unionByName(
            _drives(spark, base).drop("source_path").join(again, "drive_id"))
        tried = I.check_mounts(tried, "target_path", I.mount_points(clusters))
        manifest = spark.read.parquet(os.path.join(out, "manifest")).join(
            tried.filter("mounted").select("drive_id"), "drive_id", "left_semi")
        write_table(copy_files(manifest), os.path.join(out, "copy_outcomes"))
        files = manifest.join(spark.read.parquet(os.path.join(out, "copy_outcomes")).select("source", "outcome", "seconds"), "source")
        ended = I.drives_after_copy(tried, files, now)
        append_table(ended.drop("mounted"), os.path.join(out, "drives"), ["month"])
        done = ended.select("drive_id", "state", "mounted").join(reg.select("drive_id", "root"), "drive_id")
        copy_log = done.select(
            F.when(F.col("state") == "copied", "INFO").otherwise("ERROR").alias("log_level"),
            station.alias("ingest_station"), F.lit("ingest").alias("context"),
            F.concat(F.lit("ingest "), F.col("state"), F.lit(": "), F.col("drive_id"),
                     F.when(F.col("mounted"), "").otherwise(", no mount point for its target")).alias("message"),
            now.alias("updated_at"),
            F.array(F.concat(F.lit("root="), F.col("root")), F.concat(F.lit("action="), F.col("state"))).alias("pairs"))
        append_table(journal_rows(copy_log), os.path.join(out, "journal"), ["month"])
    return reg.select(*cols)


def verify_ingest(spark: SparkSession, base: str, root_prefix: str = CARTRIDGE_ROOTS) -> DataFrame:
    """Every cartridge drive folder checked against its catalogued target."""
    e = _entries(spark, base)
    return I.verify(I.cartridge_folders(e, root_prefix), e, _drives(spark, base))


def verify_ingest_status(spark: SparkSession, base: str, root_prefix: str = CARTRIDGE_ROOTS) -> DataFrame:
    """The exit status of a verification: no drives, failed or passed."""
    return I.verify_status(verify_ingest(spark, base, root_prefix))


def segment_drives(spark: SparkSession, base: str, out: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One segment per top-level file at each copied drive's target.

    With ``out``, accepted segments go to ``out/segments`` and the drives that got one to
    ``out/drives`` with ``flc_state`` ready, both as whole catalogue rows.
    """
    d = _drives(spark, base).filter(F.col("state") == "copied")
    e, clusters = _entries(spark, base), read_table(spark, base, "storage_clusters")
    seg = I.segment_files(d, e, clusters)
    if out:
        now = instant(as_of)
        stamps = {"updated_at": now, "month": F.date_format(now, "yyyy-MM")}
        new = derive_segments(d, e, clusters, extension=None).filter("reason is null").withColumns(
            {"created_at": now, "state": F.lit("created"), "extra": F.create_map().cast("map<string,string>"), **stamps})
        write_table(as_rows_of(read_table(spark, base, "segments"), new), os.path.join(out, "segments"), ["month"])
        ready = d.join(new.select("drive_id"), "drive_id", "left_semi").withColumns({"flc_state": F.lit("ready"), **stamps})
        write_table(ready, os.path.join(out, "drives"), ["month"])
    return seg


def route_usb_logs(spark: SparkSession, base: str, cluster_id: str = "nlx-cl01", as_of: str = DEFAULT_AS_OF,
                   out: str | None = None, copy: bool = False) -> DataFrame:
    """Car and log target of every device root. With ``out`` the copy manifest of each
    routed device's ``LOG`` folder is written, and with ``copy`` the files are copied and
    their outcomes written beside it."""
    e = _entries(spark, base)
    routes = I.route_usb_logs(e, read_table(spark, base, "storage_clusters"), cluster_id, instant(as_of))
    if out:
        write_table(I.usb_log_manifest(routes, e), os.path.join(out, "usb_log_manifest"))
        if copy:
            done = copy_files(spark.read.parquet(os.path.join(out, "usb_log_manifest")))
            write_table(done, os.path.join(out, "usb_log_copies"))
    return routes


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Elements, copied ones, errors and the verdict of every ingest and shipping run."""
    return R.run_summary(read_table(spark, base, "run_items"))


def copy_files_plan(spark: SparkSession, base: str, dry_run: bool = True, parallelism: int | None = None,
                    root_prefix: str = CARTRIDGE_ROOTS) -> DataFrame:
    """Copy outcomes for every file of every cartridge drive folder to its raw target.

    By default this is a dry run that checks each source exists; ``dry_run=False`` copies.
    """
    e = _cartridge_entries(spark, base, root_prefix)
    reg = I.register_drives(I.cartridge_folders(e, root_prefix), e, _drives(spark, base),
                            read_table(spark, base, "storage_clusters"))
    return copy_files(I.copy_manifest(reg, e), parallelism=parallelism, dry_run=dry_run)


def resolve_ports(spark: SparkSession, base: str, rules: DataFrame | None = None) -> DataFrame:
    """Rack slot of every reader device path seen in the device events, by the stations' port rules."""
    rules = read_table(spark, base, "port_rules") if rules is None else rules
    return I.resolve_ports(read_table(spark, base, "device_events"), rules)


def cartridge_ids(spark: SparkSession, base: str) -> DataFrame:
    """Cartridge id of every ``add`` event that reported disks; ``device`` is the event's number."""
    return I.cartridge_ids(read_table(spark, base, "disks").withColumnRenamed("event_seq", "device"))


def upload_ledger(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The upload ledger of every copy run; with ``out`` written as ``:``-separated lines."""
    ledger = R.upload_ledger(*[read_table(spark, base, name) for name in ("device_events", "readers", "disks", "run_items")])
    if out:
        ledger.select("record").write.mode("errorifexists").text(os.path.join(out, "upload_ledger"))
    return ledger


def sequence_segments(spark: SparkSession, base: str) -> DataFrame:
    """Every file directly at each copied drive's target numbered from 1 by name (byte
    order), the number its segment takes."""
    d = _drives(spark, base).filter(F.col("state") == "copied")
    seg = I.segment_files(d, _entries(spark, base), read_table(spark, base, "storage_clusters"))
    return seg.select("drive_id", "file_name", "sequence")
