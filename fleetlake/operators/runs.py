"""What ingest and shipping runs came to: a verdict for each run and the ledger of uploads.

A run belongs to the ``copy_start`` event of its reader. It tries elements (folders, files or
drives) one after another, failed ones up to three times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.ingest import cartridge_ids, upload_runs

MAX_TRIES = 3


def run_summary(items: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """Elements, copied ones, errors and the verdict of every run, from its tries.

    Each element counts by its last try. Where a run stopped for lack of space, elements without
    room, and failed ones with tries left, are still ``open`` and no errors. A run with errors has
    ``failed``, one with open elements alone is ``truncated``, any other has ``passed``. Tries that
    are listed twice count once.
    """
    tries = items.dropDuplicates(["item_id"])
    last = tries.groupBy("run_seq", "mode", "element").agg(
        F.max_by("status", "item_id").alias("status"), F.count(F.when(F.col("status") == "failed", 1)).alias("failures"))
    full = tries.groupBy("run_seq").agg(F.bool_or(F.col("status") == "no_space").alias("full"))
    last = last.join(full, "run_seq")
    left_open = (F.col("status") == "no_space") | ((F.col("status") == "failed") & F.col("full") & (F.col("failures") < max_tries))
    error = F.col("status").isin("failed", "bad_name") & ~left_open
    counted = last.groupBy("run_seq", "mode").agg(
        F.count("*").alias("total"), F.count(F.when(F.col("status") == "copied", 1)).alias("processed"),
        F.count(F.when(error, 1)).alias("errors"), F.count(F.when(left_open, 1)).alias("open"),
        F.sort_array(F.collect_set(F.when(error, F.col("element")))).alias("error_elements"))
    verdict = F.when(F.col("errors") > 0, "failed").when(F.col("open") > 0, "truncated").otherwise("passed")
    return counted.withColumn("verdict", verdict)


def inserted_cartridges(events: DataFrame, disks: DataFrame) -> DataFrame:
    """``start_seq`` of every run and the ``serial`` of the cartridge that was in its reader.

    That is the one whose disks were reported when something was last added to the reader, unless it
    was removed since.
    """
    before = Window.partitionBy("reader_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moves = F.when(F.col("action").isin("add", "remove"), F.struct("action", "seq"))
    runs = events.filter(F.col("action").isin("add", "remove", "copy_start")).select("reader_id", "seq", "action").withColumn(
        "last", F.last(moves, ignorenulls=True).over(before)).filter("action = 'copy_start'")
    ids = cartridge_ids(disks.withColumnRenamed("event_seq", "device")).select(F.col("device").alias("added"), F.col("cartridge_id").alias("serial"))
    return runs.select(F.col("seq").alias("start_seq"), F.when(F.col("last.action") == "add", F.col("last.seq")).alias("added")).join(
        ids, "added", "left").select("start_seq", "serial")


def copied_megabytes(items: DataFrame) -> DataFrame:
    """``start_seq`` and ``size_mb`` of each run: what its elements take at their targets, rounded up."""
    elements = items.groupBy("run_seq", "element").agg(F.max("bytes").alias("bytes"))  # a new try goes on where the last one ended
    return elements.groupBy(F.col("run_seq").alias("start_seq")).agg(F.ceil(F.sum("bytes") / (1 << 20)).alias("size_mb"))


def upload_ledger(events: DataFrame, readers: DataFrame, disks: DataFrame, items: DataFrame) -> DataFrame:
    """One ledger record per upload: start, stop, station, port, serial and megabytes.

    ``record`` is the ledger line ``start:stop:station:port:serial:size_mb`` with times as
    ``yyyyMMdd-HHmm``; what is not known is left empty.
    """
    slots = readers.select("reader_id", F.col("hostname").alias("station"), "port")
    runs = upload_runs(events).join(slots, "reader_id").join(inserted_cartridges(events, disks), "start_seq", "left").join(
        copied_megabytes(items), "start_seq", "left")
    minute = "yyyyMMdd-HHmm"
    parts = [F.date_format("start", minute), F.date_format("stop", minute), F.col("station"), F.col("port"), F.col("serial"),
             F.col("size_mb").cast("string")]
    return runs.select("reader_id", "start", "stop", "outcome", "station", "port", "serial", "size_mb",
                       F.concat_ws(":", *[F.coalesce(part, F.lit("")) for part in parts]).alias("record"))
