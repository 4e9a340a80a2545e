"""Hashing used by placement: the first 15 hex digits of an MD5, as a non-negative bigint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def point_hash(text: Column) -> Column:
    """First 15 hex digits of the lower-case MD5 of the UTF-8 text, read as a bigint."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
