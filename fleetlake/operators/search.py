"""Catalogue search: key lookups, exact-term filters, tags, tokenised text, time ranges,
children of a lineage, month partitions, saved views and top hits.

Predicates are plain ``Column`` expressions, so Catalyst pushes equality and range
filters on declared columns into the Parquet scan; map (extra) and array (tags)
predicates run right after it. Batches of ids are joined, never looped over.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]+"


def lookup(docs: DataFrame, key: str, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per requested id: ``found`` and the document's columns (null if absent)."""
    req = ids.select(F.col(id_col).alias(key)).filter(F.col(key).isNotNull()).distinct()
    hits = docs.withColumn("_hit", F.lit(True))
    return req.join(hits, key, "left").withColumn("found", F.coalesce("_hit", F.lit(False))).drop("_hit")


def field_equals(df: DataFrame, fields: Mapping[str, str | None]) -> Column:
    """AND of exact text equalities; names that are not columns read ``extra[name]``.

    A name that is neither a column nor a key of a row's extras fails for that row, so a
    misspelt field matches nothing rather than raising.
    """
    cond = F.lit(True)
    for name, value in fields.items():
        if name in df.columns and name != "extra":
            c = F.col(name).cast("string")
        else:
            c = F.col("extra").getItem(name)
        cond = cond & (c == F.lit(value)) if value is not None else cond & F.lit(False)
    return F.coalesce(cond, F.lit(False))


def tag_matches(tags: Column, tag: str) -> Column:
    """How many elements of ``tags`` equal ``tag`` exactly (repeats counted)."""
    return F.size(F.filter(F.coalesce(tags, F.array().cast("array<string>")), lambda t: t == F.lit(tag)))


def words(text: Column) -> Column:
    """Lower-cased maximal runs of letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def shared_words(text: Column, query: str) -> Column:
    """Number of distinct words that ``text`` shares with ``query``."""
    q = F.array_distinct(words(F.lit(query)))
    return F.size(F.array_intersect(F.array_distinct(words(text)), q))


def local_instant(wall: str, offset: str) -> Column:
    """A wall time in a fixed UTC offset (``+01:00``) as a UTC timestamp."""
    return F.to_timestamp(F.lit(f"{wall}{offset}"), "yyyy-MM-dd'T'HH:mm:ssXXX")


def top_hits(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``: a limited sort, top-k per partition then merged."""
    return df.orderBy(*order).limit(n)


def ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank`` from 1 in ``order``; meant for an already limited frame."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def children(drive_ids: DataFrame, segments: DataFrame, sensors: DataFrame,
             versions: DataFrame) -> DataFrame:
    """Every segment, sensor and version under the given drives, one level per join.

    Sensors are reached through their segment (their own ``drive_id`` may be null) and
    versions through their sensor, so each level is a key join on the level above.
    """
    segs = segments.select("drive_id", F.col("segment_id")).join(drive_ids, "drive_id", "left_semi")
    sens = sensors.select("segment_id", "sensor_id").join(segs, "segment_id")
    vers = versions.select("sensor_id", "sensorversion_id").join(sens, "sensor_id")
    return (
        segs.select("drive_id", F.lit("segment").alias("level"), F.col("segment_id").alias("child_id"))
        .unionByName(sens.select("drive_id", F.lit("sensor").alias("level"), F.col("sensor_id").alias("child_id")))
        .unionByName(vers.select("drive_id", F.lit("version").alias("level"),
                                 F.col("sensorversion_id").alias("child_id")))
    )


def partition_of(versions: DataFrame, key: str = "sensorversion_id") -> DataFrame:
    """The month partition holding each id: ``ok`` with one row, ``ambiguous`` with more."""
    # yyyy-MM as the integer yyyyMM keeps the aggregate buffer fixed-width (hash aggregate)
    agg = versions.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                                    F.min(F.regexp_replace("month", "-", "").cast("int")).alias("_m"))
    one = F.col("rows") == 1
    month = F.concat(F.substring(F.col("_m").cast("string"), 1, 4), F.lit("-"),
                     F.substring(F.col("_m").cast("string"), 5, 2))
    return agg.select(key, "rows", F.when(one, month).alias("month"),
                      F.when(one, F.lit("ok")).otherwise(F.lit("ambiguous")).alias("status"))


def union_entities(tables: Mapping[str, tuple[DataFrame, str]], cols: list[str]) -> DataFrame:
    """UNION ALL of several entity tables with an ``entity`` column and a common ``doc_id``."""
    out = None
    for entity, (df, key) in tables.items():
        sel = [F.lit(entity).alias("entity"), F.col(key).alias("doc_id")]
        sel += [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in cols]
        part = df.select(*sel)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def grouped_paths(rows: DataFrame, group: str, order: list[Column], limit: int) -> DataFrame:
    """Sort, keep the first ``limit`` rows, then one sorted path list per group."""
    kept = top_hits(rows, order, limit)
    return kept.groupBy(group).agg(F.sort_array(F.collect_list("path")).alias("paths"))
