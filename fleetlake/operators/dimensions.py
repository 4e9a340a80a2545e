"""Broadcasting configuration tables only after checking their size.

Clusters, mount points and site port rules are configuration: a row per cluster or per
port, not per recording. Joins on their keys are left to Spark, which broadcasts a side
it measures small. Prefix and pattern matches against them have no key, so the
configuration side is broadcast explicitly, and only after its row count is checked
against a bound; a larger table is a configuration error, not something to ship to
every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONFIG_ROW_LIMIT = 100_000


def checked_broadcast(df: DataFrame, what: str, max_rows: int = CONFIG_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast once its row count is known to be at most ``max_rows``."""
    n = df.count()
    if n > max_rows:
        raise ValueError(f"{what}: {n} rows is more than the {max_rows} a broadcast may carry")
    return F.broadcast(df)
