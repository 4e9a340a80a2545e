"""Bulk change jobs: apply change requests to drives, versions, clusters, readers and
cartridges; deletes; upserts; journal expiry and catalogue compaction.

Each job returns its outcome table. Jobs whose result is a new table also take an
optional ``out`` folder; when given, the new table is written there (partitioned by
month where the catalogue is) before the outcomes are returned.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.model import DRIVE_STATES, VERSION_STATES
from fleetlake.operators import changes as C
from fleetlake.operators import descendants as D
from fleetlake.operators.current import current_of, latest
from fleetlake.sources.sinks import write_table
from fleetlake.sources.tables import read_table


def _drives(spark, base):
    return latest(read_table(spark, base, "drives"), "drive_id")


def _requests(spark, base):
    return read_table(spark, base, "change_requests")


def _requested_drives(spark, base, op: str | None = None):
    """Current rows of the drives that drive requests (of one operation) name."""
    r = _requests(spark, base).filter(F.col("entity") == "drive")
    if op:
        r = r.filter(F.col("op") == op)
    return current_of(read_table(spark, base, "drives"), "drive_id", r)


def apply_drive_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All queued drive requests in seq order; the new catalogue is written to ``out``."""
    # the whole catalogue only when the new one is written; outcomes need the named drives
    drives = _drives(spark, base) if out else _requested_drives(spark, base)
    new, outcomes = C.apply_drive_changes(drives, _requests(spark, base))
    if out:
        write_table(new, os.path.join(out, "drives"), ["month"])
        write_table(outcomes, os.path.join(out, "drive_change_outcomes"))
        return spark.read.parquet(os.path.join(out, "drive_change_outcomes"))
    return outcomes


def apply_catalog_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All queued drive requests but patches, applied to the segments, sensors and outputs below each drive.

    Returns one row for each request and document. The new tables are written to ``out``.
    """
    requests, segments = _requests(spark, base), latest(read_table(spark, base, "segments"), "segment_id")
    tables = {"segment": segments.withColumn(D.BELOW, F.col("drive_id"))}
    # A sensor's own drive is not always filled and an output has none, so their segments tell.
    drives = segments.select("segment_id", F.col("drive_id").alias(D.BELOW))
    for entity in ("sensor", "output"):
        docs = latest(read_table(spark, base, f"{entity}s"), D.KINDS[entity].key)
        tables[entity] = docs.join(drives, "segment_id", "left").select(*docs.columns, D.BELOW)
    judged = {entity: D.judge(requests, D.KINDS[entity], docs) for entity, docs in tables.items()}
    for entity, docs in tables.items() if out else ():
        write_table(D.changed(docs, judged[entity], entity), os.path.join(out, f"{entity}s"), ["month"])
    return reduce(DataFrame.union, [D.outcomes(docs, judged[entity], entity) for entity, docs in tables.items()])


def patch_documents(spark: SparkSession, base: str) -> DataFrame:
    """Patch requests applied alone to the current drives: the new size and duration, stamped."""
    return C.patch(_requested_drives(spark, base, "patch"), _requests(spark, base))


def set_fields(spark: SparkSession, base: str) -> DataFrame:
    """Set-fields requests: refused whole for a protected field; other names become extras."""
    return C.set_fields(_requested_drives(spark, base, "set_fields"), _requests(spark, base))


def remove_field(spark: SparkSession, base: str) -> DataFrame:
    """Remove-field requests: an extra dropped or an unprotected column emptied, without a new stamp."""
    return C.remove_field(_requested_drives(spark, base, "remove_field"), _requests(spark, base))


def add_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tags appended to drives, duplicates kept."""
    return C.tag_change(_requested_drives(spark, base, "add_tags"), _requests(spark, base), "add_tags")


def remove_tags(spark: SparkSession, base: str) -> DataFrame:
    """Every occurrence of the given tags removed from drives, other duplicates kept."""
    return C.tag_change(_requested_drives(spark, base, "remove_tags"), _requests(spark, base), "remove_tags")


def set_state(spark: SparkSession, base: str) -> DataFrame:
    """Drive states set after checking each value is a drive state."""
    return C.set_state(_requested_drives(spark, base, "set_state"), _requests(spark, base), DRIVE_STATES)


def insert_unique(spark: SparkSession, base: str) -> DataFrame:
    """Every stored version row replayed as an insert attempt in (updated_at, month) order."""
    v = read_table(spark, base, "sensor_versions").select("sensorversion_id", "updated_at", "month")
    return C.insert_unique(v, "sensorversion_id", ["updated_at", "month"])


def delete_by_id(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Drives and sensor versions deleted by id without cascading; ``out`` receives the reduced tables."""
    tables = {"drive": (read_table(spark, base, "drives"), "drive_id"),
              "sensor_version": (read_table(spark, base, "sensor_versions"), "sensorversion_id")}
    reduced, outcomes = C.delete_by_id(tables, _requests(spark, base))
    if out:
        write_table(reduced["drive"], os.path.join(out, "drives"), ["month"])
        write_table(reduced["sensor_version"], os.path.join(out, "sensor_versions"), ["month"])
    return outcomes


def delete_children(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All segments of the drives named by delete requests, one level only, counted per drive."""
    parents = _requests(spark, base).filter((F.col("entity") == "drive") & (F.col("op") == "delete"))
    remaining, report = C.delete_children(read_table(spark, base, "segments"), "drive_id", parents)
    if out:
        write_table(remaining, os.path.join(out, "segments"), ["month"])
    return report


def delete_where(spark: SparkSession, base: str, cluster_id: str = "nlx-cl04", out: str | None = None) -> DataFrame:
    """Delete every drive and segment row on one cluster; rows before, deleted and after."""
    parts = []
    for name in ("drives", "segments"):
        df = read_table(spark, base, name)
        pred = F.col("cluster_id") == cluster_id
        if out:
            write_table(C.delete_where(df, pred), os.path.join(out, name), ["month"])
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_before"),
            F.count(F.when(F.coalesce(pred, F.lit(False)), 1)).alias("rows_deleted")))
    r = parts[0].unionByName(parts[1])
    return r.withColumn("rows_after", F.col("rows_before") - F.col("rows_deleted"))


def update_versions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Sensor version updates in order: states checked, key fields ignored, stamped.

    With ``out``, a later row of every updated version is written to ``out/sensor_versions``.
    """
    reqs = _requests(spark, base).filter((F.col("entity") == "sensor_version") & (F.col("op") == "update_version"))
    v = current_of(read_table(spark, base, "sensor_versions"), "sensorversion_id", reqs)
    outcomes = C.update_versions(v, reqs, VERSION_STATES)
    if out:
        write_table(C.updated_versions(v, reqs, outcomes), os.path.join(out, "sensor_versions"), ["month"])
    return outcomes


def update_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters enabled, disabled and re-weighted by requests in order."""
    return C.update_clusters(read_table(spark, base, "storage_clusters"), _requests(spark, base))


def update_readers(spark: SparkSession, base: str) -> DataFrame:
    """Reader changes in order, an emptied processed reader falling back to idle."""
    r = C.update_readers(read_table(spark, base, "readers"), _requests(spark, base), ("status", "empty"))
    return r.select("reader_id", "status", "ingest_state", "mount_state", "message")


def update_usb_readers(spark: SparkSession, base: str) -> DataFrame:
    """USB reader mount changes in order, an unmounted processed reader falling back to idle."""
    usb = read_table(spark, base, "readers").filter(F.col("doc_type") == "usbreader")
    r = C.update_readers(usb, _requests(spark, base), ("mount_state", "unmounted"))
    return r.select("reader_id", "mount_state", "ingest_state")


CARTRIDGE_FIELDS = {"ingest_state": "string", "workflow_type": "string", "usage": "double"}


def apply_cartridge_changes(cartridges: DataFrame, changes: DataFrame) -> DataFrame:
    """Only the given fields of a cartridge change: ingest state, workflow type, usage."""
    return C.apply_given_fields(cartridges, "cartridge_id", changes, CARTRIDGE_FIELDS).select(
        "cartridge_id", "ingest_state", "workflow_type", "usage")


def expire_journal(spark: SparkSession, base: str, cutoff: str = "2024-01", out: str | None = None) -> DataFrame:
    """Journal months with their row counts and whether they are kept; ``out`` receives the kept months."""
    j = read_table(spark, base, "journal")
    if out:
        write_table(j.filter(F.col("month") >= cutoff), os.path.join(out, "journal"), ["month"])
    return C.month_counts(j, cutoff)


def compact_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ids written more than once with the month and time of the kept row; ``out`` receives compacted tables."""
    d = read_table(spark, base, "drives")
    v = read_table(spark, base, "sensor_versions")
    if out:
        write_table(latest(d, "drive_id"), os.path.join(out, "drives"), ["month"])
        write_table(latest(v, "sensorversion_id"), os.path.join(out, "sensor_versions"), ["month"])
    return C.compaction_report(d, "drive_id", "drives").unionByName(
        C.compaction_report(v, "sensorversion_id", "sensor_versions"))
