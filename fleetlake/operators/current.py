"""Reduce documents written again in later months to the current row per id.

Documents are appended, never rewritten in place, so the catalogue can hold several rows
for one id: a newer copy written in a later month, or an exact repeat. Most jobs work on
the current row, the one with the greatest ``updated_at``.

``row_number() == 1`` over a window partitioned by the key is planned by Spark as a
group limit that also runs before the shuffle, so each map task sends at most one row per
key and the shuffle is no larger than the number of distinct ids it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, key: str, order: list[str | Column] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``updated_at`` (then ``month``).

    Rows equal in key and update time are repeats of one document, so which one is kept
    does not change the result.
    """
    if order is None:
        order = [F.col("updated_at").desc()]
        if "month" in df.columns:
            order.append(F.col("month").desc())
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Listing rows that repeat count once: distinct on the given columns."""
    return df.select(*cols).dropDuplicates(cols)


def current_of(df: DataFrame, key: str, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The current row of only the ids named in ``ids``.

    Requests touch few documents, so the catalogue is first cut to their ids by a semi
    join (which Spark can broadcast, since its size follows the requests, not the
    catalogue) and only those rows are shuffled to pick the current one.
    """
    wanted = ids.select(F.col(id_col).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return latest(df.join(wanted, key, "left_semi"), key)
