"""Blocked Bloom filters: sets of hashes in a fixed number of bytes, built by Spark.

Each hash sets four bits of one 64-bit block, so a lookup reads one number. A filter never misses a
member; how often it takes another hash for one depends on its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES_PER_BLOCK = 2
BITS = 4


class BlockedFilter:
    """The leading bits of a hash name its block, its last ones the bits within it."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks
        self.shift = np.uint64(64 - (len(blocks).bit_length() - 1))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        mask = np.zeros(hashes.shape, np.uint64)
        for i in range(BITS):
            mask |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
        return self.blocks[(hashes >> self.shift).astype(np.int64)] & mask == mask


def _mask(hashes: Column) -> Column:
    def bit(i: int) -> Column:
        place = F.shiftrightunsigned(hashes, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    mask = bit(0)
    for i in range(1, BITS):
        mask = mask.bitwiseOR(bit(i))
    return mask


def build_filters(hashes: DataFrame, max_blocks: int) -> dict[int, BlockedFilter]:
    """A filter for each ``shard`` of ``hashes`` (``shard int, hash long``), of few shards.

    Blocks are filled on the executors; the driver gets at most ``max_blocks`` of them a shard. A
    shard with more hashes than that suits has a fuller filter, which finds more that is not there.
    """
    sizes = {r.shard: r.n for r in hashes.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    bits = {shard: min(max(1, n // HASHES_PER_BLOCK).bit_length(), max_blocks.bit_length() - 1) for shard, n in sizes.items()}
    shift = F.create_map(*[F.lit(x) for shard, b in bits.items() for x in (shard, 64 - b)])[F.col("shard")]
    blocks = hashes.select("shard", F.call_function("shiftrightunsigned", "hash", shift).alias("block"), _mask(F.col("hash")).alias("mask"))
    rows = blocks.groupBy("shard", "block").agg(F.bit_or("mask").alias("mask")).toArrow()
    shards, at, masks = (rows[name].to_numpy() for name in ("shard", "block", "mask"))
    out = {}
    for shard, b in bits.items():
        own, filled = np.zeros(1 << b, np.uint64), shards == shard
        own[at[filled]] = masks[filled].view(np.uint64)
        out[shard] = BlockedFilter(own)
    return out
