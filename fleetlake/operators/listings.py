"""Directory listings as a table: one row per entry ``(root, parent, name, is_dir, size,
digest)``. Scans, per-directory statistics, leaf folders, recursive sizes, tree diffs,
name classification and parsing of saved remote listings all run over that table.

Listings are large (every file of every cartridge and cluster area) and some rows are
listed twice, so every job first reduces to distinct entries and pre-aggregates per
directory before anything is joined. "At or below folder X" is turned into an equality
by exploding each *directory* (not each file) into its ancestors, so recursive sums
are hash joins on a path instead of string-prefix theta joins.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import names as N
from fleetlake.functions.paths import ancestors, dirname, join_path
from fleetlake.model import IGNORED_DIRECTORIES

MIB = 1024.0 * 1024.0


def distinct_entries(entries: DataFrame, with_root: bool = False, with_digest: bool = False) -> DataFrame:
    """One row per listed path ``(parent, name)``; a path listed twice counts once.

    Repeated listings of a path carry the same kind and size; the greatest are kept so the
    choice does not depend on partitioning. Only fixed-width values are aggregated, so
    Spark plans a hash aggregate with a map-side combine. ``with_root`` keeps the listing
    root (a function of the directory) as part of the key; ``with_digest`` keeps the
    greatest digest, which costs a sort-based aggregate, so it is meant for entries
    already cut down to the folders of interest.
    """
    keys = ["parent", "name"] + (["root"] if with_root else [])
    aggs = [F.max("is_dir").alias("is_dir"), F.max("size").alias("size")]
    if with_digest:
        aggs.append(F.max("digest").alias("digest"))
    return entries.groupBy(*keys).agg(*aggs)


def scan_directories(entries: DataFrame, ignore: list[str] | None = None,
                     root_prefix: str | None = None) -> DataFrame:
    """Immediate subdirectories of each listing root, ignored names dropped (exact match)."""
    ignore = IGNORED_DIRECTORIES if ignore is None else ignore
    d = entries.filter(F.col("is_dir") & (F.col("parent") == F.col("root")))
    if root_prefix:
        d = d.filter(F.col("root").startswith(root_prefix))
    if ignore:
        d = d.filter(~F.col("name").isin(*ignore))
    return d.select("root", F.col("name").alias("dir_name")).distinct().withColumn(
        "source_path", join_path(F.col("root"), F.col("dir_name")))


def directory_stats(entries: DataFrame, count_dirs: bool = True) -> DataFrame:
    """Size of the files directly in each directory and its number of entries.

    Every directory appears: those holding entries (each ``parent``) and listed
    directories that are empty, which get 0 and 0. ``count_dirs`` chooses whether
    subdirectories count as entries (a local listing counts them, a remote one does not).
    """
    e = distinct_entries(entries)
    counted = F.lit(1) if count_dirs else F.when(~F.col("is_dir"), 1)
    per_dir = e.groupBy(F.col("parent").alias("path")).agg(
        F.coalesce(F.sum(F.when(~F.col("is_dir"), F.col("size"))), F.lit(0)).cast("bigint").alias("size"),
        F.count(counted).cast("bigint").alias("file_count"),
    )
    listed = e.filter(F.col("is_dir")).select(join_path(F.col("parent"), F.col("name")).alias("path"))
    empty = listed.join(per_dir.select("path"), "path", "left_anti").distinct().select(
        "path", F.lit(0).cast("bigint").alias("size"), F.lit(0).cast("bigint").alias("file_count"))
    return per_dir.unionByName(empty)


def folder_stats(folders: DataFrame, path_col: str, entries: DataFrame, prefix: str,
                 count_dirs: bool = True) -> DataFrame:
    """Non-recursive size and count of the entries directly in each folder of ``folders``.

    Adds ``{prefix}_size`` and ``{prefix}_count`` (0 when the folder has no entries) and
    ``{prefix}_listed`` (whether any entry sits in it). Entries are first cut to those
    directly inside a wanted folder (a semi join, broadcast by AQE when the folder set is
    measured small), so only they are de-duplicated and aggregated.
    """
    wanted = folders.select(F.col(path_col).alias("parent")).filter(F.col("parent").isNotNull()).distinct()
    e = distinct_entries(entries.join(wanted, "parent", "left_semi"))
    counted = F.lit(1) if count_dirs else F.when(~F.col("is_dir"), 1)
    per_dir = e.groupBy(F.col("parent").alias(path_col)).agg(
        F.coalesce(F.sum(F.when(~F.col("is_dir"), F.col("size"))), F.lit(0)).cast("bigint").alias(f"{prefix}_size"),
        F.count(counted).cast("bigint").alias(f"{prefix}_count"),
    ).withColumn(f"{prefix}_listed", F.lit(True))
    j = folders.join(per_dir, path_col, "left")
    return j.withColumn(f"{prefix}_size", F.coalesce(F.col(f"{prefix}_size"), F.lit(0).cast("bigint"))).withColumn(
        f"{prefix}_count", F.coalesce(F.col(f"{prefix}_count"), F.lit(0).cast("bigint"))).withColumn(
        f"{prefix}_listed", F.coalesce(F.col(f"{prefix}_listed"), F.lit(False)))


def leaf_files(entries: DataFrame, root: str) -> DataFrame:
    """Files under ``root`` whose directory has no subdirectory.

    A directory has a subdirectory when a directory entry names it as parent, or when
    some entry lies deeper below it (a subdirectory seen only through its contents).
    Only distinct parent paths, not entries, are exploded into their ancestors.
    """
    e = distinct_entries(entries).filter(
        (F.col("parent") == root) | F.col("parent").startswith(root.rstrip("/") + "/"))
    parents = e.select("parent").distinct()
    deeper = parents.select(F.explode(ancestors(dirname(F.col("parent")))).alias("p"))
    with_subdir = e.filter(F.col("is_dir")).select(F.col("parent").alias("p")).unionByName(deeper).distinct()
    files = e.filter(~F.col("is_dir")).select("parent", "name", "size")
    return files.join(with_subdir, files.parent == with_subdir.p, "left_anti")


def classify_names(entries: DataFrame) -> DataFrame:
    """Kind and parts of every distinct listed name by the recording naming grammar.

    Kinds are tried in order: version, sensor, segment, drive (directories only), other.
    A name whose timestamps are not real times does not match that kind.
    """
    e = distinct_entries(entries).select("parent", "name", "is_dir")
    stem = F.when(F.col("is_dir"), F.col("name")).otherwise(N.stem_of(F.col("name")))
    e = e.withColumn("_stem", stem)
    v = N.version_parts(F.col("_stem"))
    s = N.sensor_parts(F.col("_stem"))
    g = N.segment_parts(F.col("_stem"))
    d = N.drive_parts(F.col("name"))
    is_drive = F.col("is_dir") & d["valid"]
    kind = (F.when(v["valid"], "version").when(s["valid"], "sensor").when(g["valid"], "segment")
            .when(is_drive, "drive").otherwise("other"))
    e = e.withColumn("kind", kind)

    def pick(version: Column | None, sensor: Column | None, segment: Column | None, drive: Column | None) -> Column:
        out = F.lit(None)
        for k, c in (("version", version), ("sensor", sensor), ("segment", segment), ("drive", drive)):
            if c is not None:
                out = F.when(F.col("kind") == k, c).otherwise(out)
        return out

    return e.select(
        "parent", "name", "kind",
        pick(v["project"], s["project"], g["project"], d["project"]).cast("string").alias("project"),
        pick(v["car"], s["car"], g["car"], d["car"]).cast("string").alias("car"),
        pick(v["start"], s["start"], g["start"], d["logged_at"]).cast("timestamp").alias("start_ts"),
        pick(v["end"], s["end"], g["end"], None).cast("timestamp").alias("end_ts"),
        pick(v["sensor_type"], s["sensor_type"], None, None).cast("string").alias("sensor_type"),
        pick(v["version"], None, None, None).cast("string").alias("version"),
        pick(v["sensor_id"], s["segment_id"], None, None).cast("string").alias("parent_id"),
    )


def name_list_text(names: Column) -> Column:
    """A sorted name list written as ``['a', 'b']``."""
    quoted = F.transform(F.array_sort(names), lambda n: F.concat(F.lit("'"), n, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


FINGERPRINT_SCHEMA = "folder string, size bigint, count bigint, names_md5 string"


def _digest_sorted_folders(batches):
    """MD5 of ``['a', 'b']`` per folder over rows sorted by (folder, name), fed name by
    name, so a folder of any size is hashed without holding its names."""
    out = []
    cur, h, size, count = None, None, 0, 0
    for pdf in batches:
        for folder, name, is_dir, sz in zip(pdf["folder"], pdf["name"], pdf["is_dir"], pdf["size"]):
            if folder != cur:
                if cur is not None:
                    h.update(b"]")
                    out.append((cur, size, count, h.hexdigest()))
                cur, h, size, count = folder, hashlib.md5(b"["), 0, 0
            h.update(((", " if count else "") + "'" + name + "'").encode("utf-8"))
            count += 1
            if not is_dir and sz is not None and not pd.isna(sz):
                size += int(sz)
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["folder", "size", "count", "names_md5"])
                out = []
    if cur is not None:
        h.update(b"]")
        out.append((cur, size, count, h.hexdigest()))
    if out:
        yield pd.DataFrame(out, columns=["folder", "size", "count", "names_md5"])


def fingerprint(folders: DataFrame, path_col: str, entries: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Size of the files directly in each folder, its entry count and the MD5 of its
    sorted name list written as ``['a', 'b']``; ``-1, -1, null`` for a folder with no
    entries.

    The entries of a folder go to one partition (hash of the folder), are sorted by name
    there, and are hashed as they stream past, so no folder's names are gathered into
    one value however many there are.
    """
    wanted = folders.select(F.col(path_col).alias("parent")).filter(F.col("parent").isNotNull()).distinct()
    e = distinct_entries(entries.join(wanted, "parent", "left_semi")).select(
        F.col("parent").alias("folder"), "name", "is_dir", "size")
    e = e.repartition(parallelism, "folder") if parallelism else e.repartition("folder")
    per = e.sortWithinPartitions("folder", "name").mapInPandas(_digest_sorted_folders, FINGERPRINT_SCHEMA)
    per = per.withColumnRenamed("folder", path_col)
    j = folders.join(per, path_col, "left")
    return j.withColumn("size", F.coalesce("size", F.lit(-1).cast("bigint"))).withColumn(
        "count", F.coalesce("count", F.lit(-1).cast("bigint")))


def recursive_sizes(folders: DataFrame, path_col: str, entries: DataFrame, out: str) -> DataFrame:
    """Total file bytes at or below each folder, as ``out`` (0 when nothing is there).

    Files are first summed per directory; only directories (far fewer than files) are
    exploded into their ancestors and equi-joined to the folders.
    """
    e = distinct_entries(entries).filter(~F.col("is_dir"))
    per_dir = e.groupBy("parent").agg(F.sum("size").alias("_bytes"))
    up = per_dir.select(F.explode(ancestors(F.col("parent"))).alias(path_col), "_bytes")
    wanted = folders.select(path_col).filter(F.col(path_col).isNotNull()).distinct()
    sums = up.join(wanted, path_col, "left_semi").groupBy(path_col).agg(F.sum("_bytes").alias(out))
    return folders.join(sums, path_col, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0)))


def folder_of_directories(folders: DataFrame, path_col: str, entries: DataFrame) -> DataFrame:
    """``(parent, folder columns...)``: every listed directory at or below each folder.

    Only distinct directories (not entries) are exploded into their ancestors before the
    equi-join on the folder path, so the explode grows with the number of directories.
    """
    dirs = entries.select("parent").distinct()
    up = dirs.select("parent", F.explode(ancestors(F.col("parent"))).alias("_folder"))
    return up.join(folders.withColumnRenamed(path_col, "_folder"), "_folder")


def entries_below(folders: DataFrame, path_col: str, entries: DataFrame) -> DataFrame:
    """Entries at or below each folder with their path relative to it (``rel_path``)."""
    where = folder_of_directories(folders, path_col, entries)
    e = distinct_entries(entries.join(where.select("parent").distinct(), "parent", "left_semi"),
                         with_digest=True).select(
        "parent", "name", "is_dir", "size", "digest")
    j = e.join(where, "parent")
    return j.withColumn("rel_path", F.expr("substring(concat(parent, '/', name), length(_folder) + 2)"))


def diff_trees(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each ``(drive_id, source_path, target_path)`` pair of trees by relative path.

    Status per relative path: ``only_source``, ``only_target``, ``differs`` (sizes differ,
    or both digests are known and differ) or ``same``.
    """
    src = entries_below(pairs.select("drive_id", F.col("source_path").alias("folder")), "folder", entries).select(
        "drive_id", "rel_path", F.col("size").alias("s_size"), F.col("digest").alias("s_digest"),
        F.lit(True).alias("_s"))
    tgt = entries_below(pairs.select("drive_id", F.col("target_path").alias("folder")), "folder", entries).select(
        "drive_id", "rel_path", F.col("size").alias("t_size"), F.col("digest").alias("t_digest"),
        F.lit(True).alias("_t"))
    j = src.join(tgt, ["drive_id", "rel_path"], "full_outer")
    differs = (~F.col("s_size").eqNullSafe(F.col("t_size"))) | (
        F.col("s_digest").isNotNull() & F.col("t_digest").isNotNull() & (F.col("s_digest") != F.col("t_digest")))
    status = (F.when(F.col("_t").isNull(), "only_source").when(F.col("_s").isNull(), "only_target")
              .when(differs, "differs").otherwise("same"))
    return j.select("drive_id", "rel_path", status.alias("status"))


LISTING_LINE = r"^(\S)\S*\s+(\S+)\s+(\S+)\s+(\S+)\s+(.*)$"


def parse_remote_listing(lines: DataFrame) -> DataFrame:
    """Entries from saved remote long listings, one text ``line`` per row with its ``parent``.

    A line starting ``d`` is a directory named by its last token (names starting ``.`` are
    skipped); a line starting ``-`` is a file whose size is the second token without
    thousands commas. Other lines are ignored.
    """
    first = F.substring(F.col("line"), 1, 1)
    tokens = F.split(F.trim(F.col("line")), r"\s+")
    last = F.element_at(tokens, -1)
    size = F.regexp_replace(F.element_at(tokens, 2), ",", "").try_cast("bigint")
    d = lines.filter((first == "d") & ~last.startswith(".")).select(
        "parent", last.alias("name"), F.lit(True).alias("is_dir"), size.alias("size"))
    f = lines.filter(first == "-").select("parent", last.alias("name"), F.lit(False).alias("is_dir"),
                                          size.alias("size"))
    return d.unionByName(f)


def remote_dir_stats(parsed: DataFrame) -> DataFrame:
    """Per parent: bytes and number of files (a remote listing does not count directories)."""
    return parsed.groupBy("parent").agg(
        F.coalesce(F.sum(F.when(~F.col("is_dir"), F.col("size"))), F.lit(0)).cast("bigint").alias("size"),
        F.count(F.when(~F.col("is_dir"), 1)).cast("bigint").alias("file_count"))
