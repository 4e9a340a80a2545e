"""Packing documents into training sequences by a grouping genetic algorithm.

Sequences are bins and documents are items. Documents are dealt at random to groups of some
thousands, which pack nearly as well as all together. In each group several islands evolve
populations of packings apart: a child takes over well-filled bins of one parent whole, drops the
bins of the other that hold any of the same documents, and best-fits the documents displaced.
Between epochs the best packing of each island migrates to the next. Bins that are still not
full are dissolved at the end, and their documents of all groups packed again together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import documents, stored
from fleetlake.llm.text import by_size
from fleetlake.llm.tokens import encoder, tokenizer_json

GROUP_PIECES = 4096
ISLANDS, EPOCHS, ROUNDS = 2, 2, 3
POPULATION, CHILDREN = 4, 8


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, fills: list[int], capacity: int) -> None:
    """Put the items of ``order``, one by one, where they leave the least room; change ``bins``, ``fills``."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0  # bit r: some bin has room r
    for i, fill in enumerate(fills):
        room[capacity - fill].append(i)
        mask |= 1 << (capacity - fill)
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = mask >> length
        if fitting:
            left = (fitting & -fitting).bit_length() - 1
            target = room[left + length].pop()
            if not room[left + length]:
                mask ^= 1 << (left + length)
            fills[target] += length
        else:
            left, target = capacity - length, len(fills)
            fills.append(length)
        bins[item] = target
        room[left].append(target)
        mask |= 1 << left


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then more unequal ones: room gathered in few bins is of use."""
    fills = np.bincount(bins, lengths)
    return -len(fills), float(((fills / capacity) ** 2).sum())


def crossover(lengths: np.ndarray, a: np.ndarray, b: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of packing ``a`` with well-filled bins of ``b`` injected whole."""
    fills = np.bincount(b, lengths)
    injected = (fills >= np.quantile(fills, 0.5)) & (rng.random(len(fills)) < 0.3)
    taken = injected[b]
    broken = np.zeros(a.max() + 1, bool)
    broken[a[taken]] = True  # these would hold a document twice
    free = broken[a] & ~taken
    worst = np.bincount(a, lengths) < capacity * 0.97
    free |= worst[a] & ~taken & ~broken[a]
    child = np.where(taken, a.max() + 1 + b, a)
    child[free] = -1
    names, kept = np.unique(child[~free], return_inverse=True)
    child[~free] = kept
    room = np.bincount(kept, lengths[~free], minlength=len(names)).astype(int).tolist()
    displaced = np.flatnonzero(free)
    best_fit(lengths, displaced[np.argsort(-lengths[displaced] * rng.uniform(0.97, 1, len(displaced)))], child, room, capacity)
    return child


def evolve(lengths: np.ndarray, seeds: list[np.ndarray], capacity: int, rng: np.random.Generator) -> np.ndarray:
    """The best packing after an epoch that starts from ``seeds`` and new best-fit packings."""
    population = list(seeds)
    while len(population) < POPULATION:
        noise = rng.uniform(1 - 0.05 * len(population), 1, len(lengths))
        bins = np.zeros(len(lengths), int)
        best_fit(lengths, np.argsort(-lengths * noise, kind="stable"), bins, [], capacity)
        population.append(bins)
    bound = -(-int(lengths.sum()) // capacity)
    scores = [fitness(lengths, bins, capacity) for bins in population]
    for _ in range(CHILDREN):
        if -max(scores)[0] <= bound:
            break
        first, second = rng.choice(len(population), 2, replace=False)
        if scores[first] < scores[second]:
            first, second = second, first
        child = crossover(lengths, population[first], population[second], capacity, rng)
        score, worst = fitness(lengths, child, capacity), scores.index(min(scores))
        if score > scores[worst]:
            population[worst], scores[worst] = child, score
    return population[scores.index(max(scores))]


PLACED = "doc_id long, piece int, length long, part long, island int, origin int, bin long"


def _epoch(capacity: int, number: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["origin", "doc_id", "piece"], kind="stable")
        each = [own for _, own in rows.groupby("origin")]
        first, island = each[0], int(rows["island"].iloc[0])
        seeds = [own["bin"].to_numpy() for own in each if own["bin"].iloc[0] >= 0]
        rng = np.random.default_rng([number, island, int(rows["part"].iloc[0])])
        return first.assign(origin=island, bin=evolve(first["length"].to_numpy(), seeds, capacity, rng))
    return run


def _elect(capacity: int, last: bool):
    """The best island's packing; bins with room to spare are dissolved (-1) unless it is the last round."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        each = [own for _, own in rows.sort_values(["doc_id", "piece"], kind="stable").groupby("island")]
        best = max(each, key=lambda own: fitness(own["length"].to_numpy(), own["bin"].to_numpy(), capacity))
        if not last:
            full = np.bincount(best["bin"], best["length"]) >= capacity * 0.999
            best = best.assign(bin=np.where(full[best["bin"]], best["bin"], -1))
        return best
    return run


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give pieces (``doc_id``, ``piece``, ``length`` up to ``capacity``) a ``sequence_id`` and ``offset``."""
    own = F.monotonically_increasing_id()
    packed = pieces.filter(F.col("length") == capacity).select(
        "doc_id", "piece", (-1 - own).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose = pieces.filter(F.col("length") < capacity).select("doc_id", "piece", F.col("length").cast("long"))
    for number in range(ROUNDS):
        parts = -(-loose.count() // GROUP_PIECES)
        if not parts:
            break
        last = number == ROUNDS - 1 or parts == 1
        rows = loose.withColumns({
            "part": F.pmod(F.xxhash64("doc_id", "piece", F.lit(number)), F.lit(parts)),
            "island": F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])), "origin": F.lit(-1),
            "bin": F.lit(-1).cast("long")})
        for epoch in range(EPOCHS):
            if epoch:
                rows = rows.withColumn("island", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)))
            rows = rows.groupBy("part", "island").applyInPandas(_epoch(capacity, number * EPOCHS + epoch), PLACED)
        rows = stored(rows.groupBy("part").applyInPandas(_elect(capacity, last), PLACED), "packed")
        sequence = F.lit(number << 58) + F.col("part") * (1 << 20) + F.col("bin")
        done = rows.filter("bin >= 0").withColumn("sequence_id", sequence)
        before = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("doc_id", "piece")) - F.col("length")
        packed = packed.union(done.select("doc_id", "piece", "sequence_id", before.alias("offset")))
        if last:
            break
        loose = rows.filter("bin < 0").select("doc_id", "piece", "length")
    return packed


def _pieces(json: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in by_size(batches, 4 << 20):
            rows = []
            texts = encoder(json).encode(batch["text"].to_pylist())
            for row, doc, ids in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), texts):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(row, doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["row", "doc_id", "piece", "start", "length", "ids_crc32"])
        encoder(json).forget()
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document's ids in sequences of at most ``capacity`` tokens.

    A document is its text's ids and then ``end_id``; null and empty texts are that id alone. Only
    documents longer than a sequence are cut: all pieces but the first are full. One row per piece:
    ``doc_id``, ``piece``, ``start`` and ``length`` in the document, ``ids_crc32``, ``sequence_id``
    and ``offset``. Every row is packed, also those that repeat an id or have none. Other columns are
    ignored; no rows give no rows.
    ``tokenizer`` is the content of a tokenizer file.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(docs.mapInArrow(_pieces(tokenizer, end_id, capacity),
                                    "row long, doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    places = pack(pieces.select(F.col("row").alias("doc_id"), "piece", "length"), capacity)
    return pieces.join(places.withColumnRenamed("doc_id", "row"), ["row", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, base), tokenizer_json("byte_bpe_50k.json"))
