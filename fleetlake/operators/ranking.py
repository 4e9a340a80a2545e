"""Top-N buckets, nested top-N and time histograms, as dashboards show them.

A bucket is one value of a grouping column; null values form no bucket. Ranks break
ties by the smaller bucket value so results do not depend on partitioning.

* ``top_terms``: aggregate, then keep N buckets by a metric (or by key).
* ``nested_terms``: the same level by level; a level keeps its top N *per parent*, each
  ranked on the metric over all rows of that bucket, not only the rows surviving below.
* ``time_bucket``: start of the bucket containing a timestamp; only non-empty buckets
  appear because buckets come from grouping the rows themselves.

Top-N is one partial/final aggregate (map-side combine, then a shuffle on the group
keys) followed by a window over the parent keys. Nested top-N computes all of its levels
with one ``rollup``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, by_key: str, key: str, metric_desc: bool = True) -> list[Column]:
    if by_key == "asc":
        return [F.col(key).asc()]
    if by_key == "desc":
        return [F.col(key).desc()]
    m = F.col(metric).desc_nulls_last() if metric_desc else F.col(metric).asc_nulls_last()
    return [m, F.col(key).asc()]


def top_terms(
    agg_df: DataFrame, key: str, metric: str, n: int, by_key: str | None = None,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Keep ``n`` rows of an aggregated frame per ``partition``.

    ``by_key`` is None (largest metric first, ties to the smaller key), ``'asc'`` or
    ``'desc'`` (by the key itself). Without a partition this is a global top-N, which
    Spark plans as a ``TakeOrderedAndProject``-like limited sort.
    """
    agg_df = agg_df.filter(F.col(key).isNotNull())
    order = _order(metric, by_key, key)
    if not partition:
        return agg_df.orderBy(*order).limit(n)
    w = Window.partitionBy(*partition).orderBy(*order)
    return agg_df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def nested_terms(
    df: DataFrame,
    levels: Sequence[tuple[str, int, str | None]],
    metric: Column,
    metric_name: str,
    keep_nulls: bool = False,
) -> DataFrame:
    """Terms within terms.

    ``levels`` is a list of ``(column, n, by_key)``; ``metric`` is an aggregate column
    computed per bucket at each level. The result has one row per leaf path with the
    leaf metric. At every level the bucket's metric is computed over all rows of that
    bucket, then the top ``n`` per parent path are kept; a path survives when every
    bucket along it survives among its siblings.

    All levels come from one ``rollup`` (a single shuffle on the level columns); the
    ranking runs on the aggregated buckets, which are few.
    """
    cols = [c for c, _, _ in levels]
    depth = len(cols)
    agg = df.rollup(*cols).agg(metric.alias(metric_name), F.grouping_id().alias("_gid"))
    kept = None
    for k, (col, n, by_key) in enumerate(levels, start=1):
        parents = cols[: k - 1]
        lvl = agg.filter(F.col("_gid") == (1 << (depth - k)) - 1).select(*cols[:k], metric_name)
        if not keep_nulls:
            lvl = lvl.filter(F.col(col).isNotNull())
        top = top_terms(lvl, col, metric_name, n, by_key, partition=parents)
        cur = top.select(*cols[:k]) if k < depth else top
        kept = cur if kept is None else cur.join(kept, parents, "left_semi")
    return kept


def time_bucket(ts: Column, interval: str = "week") -> Column:
    """Bucket start: ``date_trunc`` units (week starts Monday 00:00 UTC)."""
    return F.date_trunc(interval, ts)
