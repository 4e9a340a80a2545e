"""Copying the files of a manifest on the executors, one outcome row per file.

A manifest has ``source``, ``target`` and ``size``. It is spread over ``parallelism``
tasks by a hash of its paths, so the copy load per task is bounded and a file is always
copied by one task. Each copy goes to a temporary name beside the target's folder and is moved
into place only while the target is absent, so a task that Spark runs again (after a
lost executor, or speculatively) never leaves a partial file and never replaces a file.
A target that already holds the same file (size and modification time) is skipped, which makes a
restart resume; one holding another file is reported and left as it is.

Executors need shared access to both ends (the cartridge mount and the cluster area).
"""

from __future__ import annotations

import os
import shutil
import time
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

BYTES_PER_TASK = 64 << 30
FILES_PER_TASK = 2000

OUTCOME_SCHEMA = StructType([
    StructField("source", StringType()), StructField("target", StringType()),
    StructField("size", LongType()), StructField("outcome", StringType()),
    StructField("attempts", IntegerType()), StructField("message", StringType()),
    StructField("seconds", DoubleType()),
])


def _place(tmp: str, target: str) -> bool:
    """Move our temporary copy to ``target`` only if nothing is there; True if placed.

    A hard link fails when the target exists, so an existing file is never replaced; on
    file systems without links the rename happens only after checking the target is
    still absent.
    """
    try:
        os.link(tmp, target)
    except FileExistsError:
        return False
    except OSError:
        if os.path.exists(target):
            return False
        os.rename(tmp, target)
        return True
    os.remove(tmp)
    return True


def _same_file(source: str, target: str) -> bool:
    """Whether the target has the source's size and modification time, which a copy keeps."""
    a, b = os.stat(source), os.stat(target)
    return os.path.isfile(target) and a.st_size == b.st_size and abs(a.st_mtime - b.st_mtime) < 2


def copy_one(source: str, target: str, size: int | None, attempts: int = 3, wait: float = 2.0,
             dry_run: bool = False) -> tuple[str, int, str]:
    """Copy one file; ``(outcome, attempts used, message)``.

    Outcomes: ``copied``, ``skipped`` (target already holds a file of the source's size and time),
    ``target_differs`` (target holds another file, which is left untouched),
    ``missing_source``, ``no_target``, ``planned`` (dry run) or ``failed`` after ``attempts`` tries
    ``wait`` seconds apart. A missing source is not retried.
    """
    if target is None:
        return "no_target", 0, "no target is known"
    if source is None or not os.path.isfile(source):
        return "missing_source", 0, "no such file"
    if dry_run:
        return "planned", 0, ""
    if os.path.exists(target):
        return ("skipped", 0, "") if _same_file(source, target) else ("target_differs", 0, "target exists with another size or time")
    last = ""
    for n in range(1, attempts + 1):
        # Beside the target's folder and not in it, where what a killed task leaves would count as a recording.
        folder = os.path.dirname(os.path.abspath(target))
        tmp = os.path.join(os.path.dirname(folder), f".part-{os.path.basename(target)}-{uuid.uuid4().hex[:8]}")
        try:
            os.makedirs(os.path.dirname(target) or ".", exist_ok=True)
            shutil.copy2(source, tmp)
            if _place(tmp, target):
                return "copied", n, ""
            os.remove(tmp)
            return ("skipped", n, "") if _same_file(source, target) else ("target_differs", n, "target appeared during the copy")
        except OSError as exc:
            last = str(exc)
            if os.path.exists(tmp):
                os.remove(tmp)
            if n < attempts:
                time.sleep(wait)
    return "failed", attempts, last


def _copier(attempts: int, wait: float, dry_run: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for src, dst, size in zip(pdf["source"], pdf["target"], pdf["size"]):
                s = None if pd.isna(size) else int(size)
                started = time.monotonic()
                outcome, used, msg = copy_one(src, dst, s, attempts, wait, dry_run)
                rows.append((src, dst, s, outcome, used, msg, time.monotonic() - started))
            yield pd.DataFrame(rows, columns=[f.name for f in OUTCOME_SCHEMA.fields])
    return run


def copy_files(manifest: DataFrame, parallelism: int | None = None, attempts: int = 3, wait: float = 2.0,
               dry_run: bool = False) -> DataFrame:
    """Copy every ``source`` to its ``target``; one outcome per manifest row.

    Without ``parallelism``, the number of tasks follows the manifest's bytes and files.
    The result has side effects: write or cache it once before reading it twice.
    """
    m = manifest.select("source", "target", F.col("size").cast("bigint").alias("size"))
    if parallelism is None:
        work = m.agg(F.sum("size").alias("bytes"), F.count("*").alias("files")).first()
        parallelism = max(4, -(-(work.bytes or 0) // BYTES_PER_TASK), -(-work.files // FILES_PER_TASK))
    m = m.repartition(parallelism, "target", "source")
    return m.mapInPandas(_copier(attempts, wait, dry_run), OUTCOME_SCHEMA)
