"""The journal: append-only log entries, partitioned by the month they were written.

Two ways in. Log requests (level, station, context, message, time and ``k=v`` extras)
are appended as rows. Station log files, kept in one folder per station, are loaded back
into rows. Their entries start with ``yyyy-MM-ddTHH:mm:ss.SSSZ LEVEL `` and go on in one of
three layouts; multi-line messages are continued on following lines:

* device events: ``HOST context:udev device:DEVICE PID MESSAGE``
* other device contexts: ``HOST context:CONTEXT device:DEVICE MESSAGE``
* programs: ``CONTEXT filename:FILE line(N) MESSAGE``; the folder names the station

Loading text keeps file order without reading any file in one task: lines are numbered
within each input split, a continuation line is attached to the last entry start before
it in its split, and lines at the head of a split (continuing an entry from the previous
split) take the last entry start of the nearest earlier split of the same file, found
from a table with one row per split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.sources.sinks import append_table

LOG_START = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})Z (\S+) "
EVENT_LINE = LOG_START + r"(\S+) context:(udev) device:\S* [0-9]+ ?(.*)$"
DEVICE_LINE = LOG_START + r"(\S+) context:((?!udev ).*?) device:\S* ?(.*)$"
PROGRAM_LINE = LOG_START + r"()(.*?) ?filename:\S* line\([0-9]+\) ?(.*)$"
LOG_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def extras_from_pairs(pairs: Column) -> Column:
    """``['k=v', ...]`` to a map, splitting each pair on its first ``=`` only; a key given
    again later wins. A pair without ``=`` maps its text to null."""
    entries = F.transform(F.coalesce(pairs, F.array().cast("array<string>")), lambda p: F.struct(
        F.when(F.instr(p, "=") > 0, F.substring_index(p, "=", 1)).otherwise(p).alias("k"),
        F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p))).alias("v")))
    last = F.filter(entries, lambda x, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries) + 1), lambda y: y["k"] == x["k"]))
    return F.map_from_entries(last)


def journal_rows(requests: DataFrame) -> DataFrame:
    """Journal rows from log requests ``(log_level, ingest_station, context, message,
    updated_at, pairs)``; ``month`` is the UTC ``yyyy-MM`` of ``updated_at``. No
    de-duplication: a request given twice is logged twice."""
    return requests.select(
        "log_level", "ingest_station", "context", "message", "updated_at",
        extras_from_pairs(F.col("pairs")).alias("extra"),
        F.date_format(F.col("updated_at"), "yyyy-MM").alias("month"),
    )


def append_journal(requests: DataFrame, path: str | None = None) -> DataFrame:
    """Journal rows for the requests, appended under ``path`` partitioned by month when a
    path is given."""
    rows = journal_rows(requests)
    if path:
        append_table(rows, path, ["month"])
    return rows


def read_log_lines(spark, paths: list[str] | str) -> DataFrame:
    """Text lines with their file, split start and order within the split."""
    df = spark.read.option("recursiveFileLookup", "true").text(paths, lineSep="\n")
    return df.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line"))


def log_entries(lines: DataFrame) -> DataFrame:
    """Journal fields from numbered log lines ``(file, block, pos, line)``.

    An entry starts at a line with a timestamp; following lines without one continue its
    message. An impossible timestamp gives a null ``updated_at``; the entry is kept. A
    ``-`` station is null.

    ``reason`` is null for entries. What cannot be read comes back as ``message`` with a reason:
    ``no_layout`` (an entry in none of the layouts) or ``no_entry`` (a line before any entry).
    """
    l = lines.withColumn("_start", F.col("line").rlike(LOG_START))
    in_split = Window.partitionBy("file", "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    l = l.withColumn("_owner", F.max(F.when(F.col("_start"), F.col("pos"))).over(in_split))
    splits = l.groupBy("file", "block").agg(F.max(F.when(F.col("_start"), F.col("pos"))).alias("_last"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file", "block",
        F.last(F.when(F.col("_last").isNotNull(), F.struct(F.col("block").alias("b"), F.col("_last").alias("p"))),
               ignorenulls=True).over(before).alias("_carry"))
    l = l.join(splits, ["file", "block"], "left")
    own_block = F.when(F.col("_owner").isNotNull(), F.col("block")).otherwise(F.col("_carry.b"))
    own_pos = F.coalesce(F.col("_owner"), F.col("_carry.p"))
    l = l.withColumn("_eb", own_block).withColumn("_ep", own_pos)
    none = F.lit(None).cast("string")
    orphans = l.filter(F.col("_ep").isNull()).select(
        none.cast("timestamp").alias("updated_at"), none.alias("log_level"), none.alias("ingest_station"),
        none.alias("context"), F.col("line").alias("message"), "file", "block", "pos", F.lit("no_entry").alias("reason"))
    l = l.filter(F.col("_ep").isNotNull())
    heads = l.filter(F.col("_start")).select(
        "file", F.col("block").alias("_eb"), F.col("pos").alias("_ep"), "line")
    conts = l.filter(~F.col("_start")).groupBy("file", "_eb", "_ep").agg(
        F.array_sort(F.collect_list(F.struct("block", "pos", "line"))).alias("_more"))
    e = heads.join(conts, ["file", "_eb", "_ep"], "left")
    line = F.col("line")
    layout = F.when(line.rlike(EVENT_LINE), F.lit(EVENT_LINE)).when(line.rlike(DEVICE_LINE), F.lit(DEVICE_LINE)).when(
        line.rlike(PROGRAM_LINE), F.lit(PROGRAM_LINE))

    def part(n: int) -> Column:
        return F.coalesce(*[F.when(layout == p, F.regexp_extract(line, p, n))
                            for p in (EVENT_LINE, DEVICE_LINE, PROGRAM_LINE)])
    more = F.transform(F.coalesce(F.col("_more"), F.array()), lambda x: x["line"])
    message = F.array_join(F.concat(F.array(F.coalesce(part(5), line)), more), "\n")
    # The folder is either the station's name or, as partitioned tables have it, ``column=name``.
    folder = F.regexp_replace(F.element_at(F.split("file", "/"), -2), "^[^=]*=", "")
    station = F.when(layout == PROGRAM_LINE, F.url_decode(folder)).otherwise(part(3))
    return e.select(
        F.try_to_timestamp(F.regexp_extract(line, LOG_START, 1), F.lit(LOG_TIME)).alias("updated_at"),
        F.regexp_extract(line, LOG_START, 2).alias("log_level"),
        F.when(station != "-", station).alias("ingest_station"),
        part(4).alias("context"),
        message.alias("message"),
        F.col("file"), F.col("_eb").alias("block"), F.col("_ep").alias("pos"),
        F.when(layout.isNull(), F.lit("no_layout")).alias("reason"),
    ).unionByName(orphans)
