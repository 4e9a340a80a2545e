"""Listing mounted folders into the ``file_entries`` table, on the executors.

Each root (a cartridge mount, a cluster area, a return folder) is walked by one task;
roots are spread over ``parallelism`` tasks by hash, so many cartridges are listed at
once. Every directory and file becomes one row ``(root, parent, name, is_dir, size,
modified_at, digest, listed_at)``. Digests (MD5 of the content) are optional because
they read every byte; they are streamed in blocks, never loading a file whole.

Executors need the roots mounted at the same paths. Paths that vanish while being
walked are skipped; the walk never follows symbolic links.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

ENTRY_SCHEMA = StructType([
    StructField("root", StringType()), StructField("parent", StringType()), StructField("name", StringType()),
    StructField("is_dir", BooleanType()), StructField("size", LongType()),
    StructField("modified_at", TimestampType()), StructField("digest", StringType()),
    StructField("listed_at", TimestampType()),
])

BLOCK = 1 << 20
CHUNK = 50_000  # rows handed to Spark at a time, so a huge tree never sits in memory whole


def _md5(path: str) -> str | None:
    h = hashlib.md5()
    try:
        with open(path, "rb") as f:
            for block in iter(lambda: f.read(BLOCK), b""):
                h.update(block)
    except OSError:
        return None
    return h.hexdigest()


def _walk(root: str, with_digest: bool, now: dt.datetime):
    for parent, dirs, files in os.walk(root, followlinks=False):
        for name in dirs + files:
            path = os.path.join(parent, name)
            try:
                st = os.lstat(path)
            except OSError:
                continue
            is_dir = name in dirs
            mtime = dt.datetime.fromtimestamp(st.st_mtime, tz=dt.timezone.utc)
            digest = _md5(path) if with_digest and not is_dir else None
            yield (root, parent, name, is_dir, int(st.st_size), mtime, digest, now)


def _lister(with_digest: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = dt.datetime.now(dt.timezone.utc)
        cols = [f.name for f in ENTRY_SCHEMA.fields]
        for pdf in batches:
            for root in pdf["root"]:
                rows = []
                for row in _walk(root, with_digest, now):
                    rows.append(row)
                    if len(rows) == CHUNK:
                        yield pd.DataFrame(rows, columns=cols)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=cols)
    return run


def list_roots(roots: DataFrame, parallelism: int = 8, with_digest: bool = False) -> DataFrame:
    """Every directory and file under each ``root`` of ``roots``, one task per root at a
    time. Write the result once and read it from there: listing again may see a tree
    that has changed in the meantime."""
    r = roots.select(F.col("root").cast("string").alias("root")).distinct().repartition(parallelism, "root")
    return r.mapInPandas(_lister(with_digest), ENTRY_SCHEMA)


def list_paths(spark: SparkSession, paths: list[str], parallelism: int = 8, with_digest: bool = False) -> DataFrame:
    """``list_roots`` for a list of root paths."""
    return list_roots(spark.createDataFrame([(p,) for p in paths], "root string"), parallelism, with_digest)
