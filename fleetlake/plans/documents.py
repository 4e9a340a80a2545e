"""Document and record jobs: JSON import and export, typed extras, record validation,
journal appends and station log loading."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import documents as D
from fleetlake.operators import listings as L
from fleetlake.sources import journal as J
from fleetlake.sources.sinks import write_table
from fleetlake.sources.tables import read_table


def import_documents(spark: SparkSession, lines: DataFrame, out: str | None = None) -> DataFrame:
    """Typed drive rows from JSON lines (a ``value`` column, as ``spark.read.text`` gives).

    With ``out``, lines that are not JSON objects are written to ``out/rejected`` with
    their reason and the typed rows to ``out/drives`` by month.
    """
    parsed = D.parse_documents(lines)
    if out:
        write_table(parsed.filter(F.col("reason").isNotNull()).select("document", "reason"),
                    os.path.join(out, "rejected"))
        write_table(parsed.filter(F.col("reason").isNull()).drop("reason", "document"), os.path.join(out, "drives"),
                    ["month"])
    return parsed.filter(F.col("reason").isNull()).select(
        "drive_id", "state", "flc_state", "tags", "size", "updated_at", "extra")


def export_documents(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each segment as a flat JSON document; with ``out`` written as one set of text files."""
    docs = D.to_documents(read_table(spark, base, "segments"), "segment_id")
    if out:
        docs.select("doc").write.mode("errorifexists").text(os.path.join(out, "segments_json"))
    return docs


def type_extras_by_suffix(spark: SparkSession, base: str) -> DataFrame:
    """Every drive extra with the type its key's suffix gives and its value converted, one row per entry."""
    return D.extras_by_suffix(read_table(spark, base, "drives"), "drive_id")


def infer_extra_types(spark: SparkSession, base: str) -> DataFrame:
    """The type each unsuffixed extra key of drives, segments and journal holds over all its values."""
    return D.infer_extra_types({t: read_table(spark, base, t) for t in ("drives", "segments", "journal")})


def validate_records(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every drive, reader, cartridge and journal row with its first failing rule.

    With ``out``, rejected rows go to ``out/quarantine/{table}`` with their reason and
    valid rows to ``out/valid/{table}``.
    """
    parts = []
    for t in ("drives", "readers", "cartridges", "journal"):
        v = D.validate(read_table(spark, base, t), t)
        if out:
            write_table(v.filter(F.col("reason").isNotNull()), os.path.join(out, "quarantine", t))
            write_table(v.filter(F.col("reason").isNull()).drop("entity", "doc_id", "reason"),
                        os.path.join(out, "valid", t))
        parts.append(v.select("entity", "doc_id", "reason"))
    r = parts[0]
    for p in parts[1:]:
        r = r.unionByName(p)
    return r


def append_journal(spark: SparkSession, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Journal rows for log requests; appended by month under ``out/journal`` when given."""
    return J.append_journal(requests, os.path.join(out, "journal") if out else None)


def load_station_logs(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Journal fields of the entries in station log text files."""
    e = J.log_entries(J.read_log_lines(spark, paths)).filter(F.col("reason").isNull())
    return e.select("updated_at", "log_level", "ingest_station", "context", "message")


def rejected_log_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Station log text that is no entry: ``file``, ``message`` and ``reason``."""
    e = J.log_entries(J.read_log_lines(spark, paths))
    return e.filter(F.col("reason").isNotNull()).select("file", "message", "reason")


def read_remote_listing(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Entries parsed from saved remote listing lines ``(parent, line)``."""
    return L.parse_remote_listing(lines)


def remote_listing_stats(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Per listed directory: bytes and number of files of a remote listing."""
    return L.remote_dir_stats(L.parse_remote_listing(lines))
