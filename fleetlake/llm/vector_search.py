"""Exact top-k search by inner product with columnar branch and bound.

Vectors are stored in blocks, dimension by dimension. A block of queries is scored against a block
of vectors over a few dimensions at a time. What the other dimensions can still add is bounded by
the product of the remaining lengths, so candidates that cannot reach a query's k-th best any more
are dropped, and the survivors compacted, before the next dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored
from fleetlake.sources.tables import read_table

BLOCK_ROWS = 8192
STEP = 16  # dimensions read at a time


def _blocks(scale: int):
    """Vectors as whole numbers, in blocks of one length, stored column by column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(width: int) -> pa.RecordBatch:
            # A row that came twice would take two of the k places that a block has to give.
            ids, values = zip(*{(vec_id, own.tobytes()): (vec_id, own) for vec_id, own in held.pop(width)}.values())
            data = np.stack(values).T.astype("<f8").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([list(ids)], pa.list_(pa.int64())),
                                               pa.array([data])], ["width", "ids", "data"])
        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = np.floor(vector.values.to_numpy().astype(np.float64) * scale)
                if np.isfinite(values).all():
                    held.setdefault(len(values), []).append((vec_id, values))
                    if len(held[len(values)]) == BLOCK_ROWS:
                        yield block(len(values))
        for width in list(held):
            yield block(width)
    return run


def top_k(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """Each query's ``k`` best of ``vectors``: its number, the vectors' numbers and their scores.

    Both arrays are (dimensions, rows). Sums of products of whole numbers below 2**53 are exact.
    """
    width = len(vectors)

    def rest(x: np.ndarray) -> np.ndarray:
        """Length of what follows each step."""
        squares = np.add.reduceat(x ** 2, np.arange(0, width, STEP), axis=0) if width else np.zeros((0, x.shape[1]))
        return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(x.shape[1])]))

    rest_q, rest_v = rest(queries), rest(vectors)
    first = queries[:STEP].T @ vectors[:STEP]
    for q in range(queries.shape[1]):
        alive = np.flatnonzero(ids != query_ids[q])
        score = first[q, alive]
        for step in range(1, len(rest_v)):
            if len(alive) > k:
                slack = rest_q[step, q] * rest_v[step, alive] * (1 + 1e-9) + 1e-6
                least = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                keep = score + slack >= least
                alive, score = alive[keep], score[keep]
            part = slice(step * STEP, (step + 1) * STEP)
            if part.start < width:
                score = score + queries[part, q] @ vectors[part][:, alive]
        order = np.lexsort((ids[alive], -score))[:k]
        yield q, alive[order], score[order]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, ids = np.array(row["query_ids"]), np.array(row["ids"])
                queries, vectors = (np.frombuffer(row[c], "<f8").reshape(row["width"], -1) for c in ("queries", "data"))
                out = [(np.full(len(at), q_ids[q]), ids[at], score) for q, at, score in top_k(queries, vectors, q_ids, ids, k)]
                columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Components are scaled and rounded down; the score is their inner product. Equal scores go to
    the smaller id, and a query's own row is no candidate. Both tables hold ``vec_id`` and
    ``embedding``; rows where either is null, or a component is null or not finite, take no part,
    and vectors are only compared with others of their length. A row that came twice counts once.
    """
    columns = ["vec_id", "embedding"]
    blocks = stored(vectors.select(*columns).mapInArrow(_blocks(scale), "width int, ids array<long>, data binary"), "vectors")
    asked = queries.select(*columns).coalesce(4).mapInArrow(_blocks(scale), "width int, ids array<long>, data binary")
    asked = stored(asked.toDF("width", "query_ids", "queries"), "queries")
    # Every block of queries meets every block of vectors once.
    found = blocks.join(asked, "width").mapInArrow(_search(k), "query_id long, vec_id long, score long").distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, base, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
