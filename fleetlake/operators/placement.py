"""Weighted consistent hashing of catalogue keys onto storage clusters.

Each cluster that is available and has a positive weight puts ``round(160 * weight)``
points on a ring; point ``i`` is ``h(cluster_id + '-' + i)``, where ``h`` reads the first
15 hex digits of an MD5 as a non-negative bigint. A key goes to the first point at or
above ``h(key)``, wrapping round to the smallest point. Two clusters on the same point:
the smaller id owns it. Removing a cluster only moves the keys that were on its points,
and a cluster's share of keys follows its weight.

The ring is a dimension: its size is bounded by the number of clusters times 160 times
their weights, never by the data, and ``ring_size_limit`` checks that bound before it is
broadcast. The lookup is a range join made into an equality join: every ring interval is
exploded over the coarse hash buckets (top bits of the 60-bit hash) that it touches, so
each key probes only the few intervals of its own bucket through a broadcast hash join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.hashing import HASH_BITS, point_hash
from fleetlake.model import RING_POINTS_PER_WEIGHT

BUCKET_SHIFT = HASH_BITS - 10  # 1024 coarse buckets


def ring_points(clusters: DataFrame) -> DataFrame:
    """``(point, cluster_id)`` for every point of the ring, equal points to the smaller id."""
    live = clusters.filter(F.col("available") & (F.col("weight") > 0)).select(
        "cluster_id",
        F.round(F.col("weight").cast("double") * RING_POINTS_PER_WEIGHT).cast("int").alias("n"),
    ).filter(F.col("n") > 0)
    pts = live.select(
        "cluster_id", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i")
    ).select(
        point_hash(F.concat(F.col("cluster_id"), F.lit("-"), F.col("i").cast("string"))).alias("point"),
        "cluster_id",
    )
    return pts.groupBy("point").agg(F.min("cluster_id").alias("cluster_id"))


def ring_intervals(clusters: DataFrame) -> DataFrame:
    """Half-open hash intervals ``(lo, hi]`` with their owning cluster, plus the wrap-round.

    The ring has at most a few thousand points, so the one-partition window used to
    order it is cheap; it is a configuration table, not data.
    """
    pts = ring_points(clusters)
    w = Window.orderBy("point")
    iv = pts.select(
        F.coalesce(F.lag("point").over(w), F.lit(-1).cast("bigint")).alias("lo"),
        F.col("point").alias("hi"),
        "cluster_id",
        F.row_number().over(w).alias("_r"),
        F.max("point").over(Window.partitionBy()).alias("_max"),
    )
    first = iv.filter("_r = 1").select(
        F.col("_max").alias("lo"), F.lit((1 << HASH_BITS) - 1).cast("bigint").alias("hi"), "cluster_id"
    )
    return iv.select("lo", "hi", "cluster_id").unionByName(first)


def bucketed_intervals(clusters: DataFrame) -> DataFrame:
    """Ring intervals repeated for every coarse hash bucket they touch, for an equi-join."""
    iv = ring_intervals(clusters)
    return iv.select(
        F.explode(
            F.sequence(
                F.shiftright(F.greatest(F.col("lo"), F.lit(0).cast("bigint")), BUCKET_SHIFT),
                F.shiftright(F.col("hi"), BUCKET_SHIFT),
            )
        ).alias("bucket"),
        "lo", "hi", "cluster_id",
    )


def assign(keys: DataFrame, key: str, clusters: DataFrame, out: str = "cluster_id") -> DataFrame:
    """Add ``key_hash`` and the placed cluster (null when no cluster qualifies)."""
    if out in keys.columns:
        keys = keys.drop(out)
    ring = bucketed_intervals(clusters).withColumnRenamed("cluster_id", "_placed")
    hashed = keys.withColumn("key_hash", point_hash(F.col(key))).withColumn(
        "_bucket", F.shiftright(F.col("key_hash"), BUCKET_SHIFT)
    )
    cond = (
        (F.col("_bucket") == F.col("bucket"))
        & (F.col("key_hash") > F.col("lo"))
        & (F.col("key_hash") <= F.col("hi"))
    )
    joined = hashed.join(ring, cond, "left")
    return joined.drop("_bucket", "bucket", "lo", "hi").withColumnRenamed("_placed", out)
