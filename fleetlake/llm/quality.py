"""Text quality scored by a factorisation machine.

Features are the words of a text, hashed to a fixed number of buckets, and statistics of its
structure and size. Besides a weight, each feature has a short vector, and each pair of features
counts with the product of their vectors. The sum over all pairs is half the square of the summed
vectors less their summed squares, so scoring takes time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.language import held_out
from fleetlake.llm.text import BLANK_SPACES, by_size, split_words, text_bytes
from fleetlake.sources.tables import read_table

BUCKETS = 1024
FACTORS = 8
TRAINING_DOCUMENTS = 6000
EPOCHS = 40


def _kinds() -> np.ndarray:
    """Kinds of bytes that are counted: capitals, digits, marks, blanks, line ends, beyond ASCII."""
    kinds = np.full(256, 6)
    for i, own in enumerate((range(65, 91), range(48, 58), [c for c in range(33, 127) if not chr(c).isalnum()], [9, 32], [10, 13])):
        kinds[list(own)] = i
    kinds[128:] = 5
    return kinds


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of hashed words, then statistics scaled to about 0 to 1."""
    n, words = len(texts), split_words(texts, BLANK_SPACES)
    hashes, rows = words.hashes(), words.rows
    length = np.maximum(words.counts, 1)[:, None]
    shares = np.bincount(rows * BUCKETS + (hashes % BUCKETS).astype(np.int64), minlength=n * BUCKETS).reshape(n, BUCKETS) / length
    data, at = text_bytes(texts)
    size = np.diff(at)
    kinds = np.bincount(np.repeat(np.arange(n), size) * 7 + _kinds()[np.frombuffer(data, np.uint8)], minlength=n * 7)
    kinds = kinds.reshape(n, 7)[:, :6] / np.maximum(size, 1)[:, None]
    pairs = np.unique(rows * len(words.vocabulary) + words.codes) if len(rows) else np.zeros(0, int)
    distinct = np.bincount(pairs // max(1, len(words.vocabulary)), minlength=n)[:, None] / length
    again = np.bincount(rows[1:][(words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])], minlength=n)[:, None] / length
    stats = [kinds * 2, distinct, again, shares.max(axis=1, initial=0)[:, None], np.log1p(words.counts)[:, None] / 10,
             np.minimum(size[:, None] / length / 20, 2), (words.counts == 0)[:, None]]
    return np.hstack([shares, *stats]).astype(np.float32)


class FactorisationMachine:
    """Weights ``w`` and vectors ``v`` of the features, fitted to labels by Adam on logistic loss."""

    def __init__(self, n: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.bias, self.w = np.zeros(1, np.float32), np.zeros(n, np.float32)
        self.v = rng.normal(0, 0.1, (n, FACTORS)).astype(np.float32)

    def score(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.v) ** 2 - (x ** 2) @ (self.v ** 2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.w + pairs, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, seed: int = 1) -> "FactorisationMachine":
        rng, step = np.random.default_rng(seed), 0
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.bias, self.w, self.v)]
        for _ in range(EPOCHS):
            order = rng.permutation(len(y))
            for i in range(0, len(y), 128):
                part = order[i:i + 128]
                own, error = x[part], ((self.score(x[part]) - y[part]) / len(part)).astype(np.float32)
                squares = (own ** 2).T @ error
                gradients = (error.sum(keepdims=True), own.T @ error + 1e-5 * self.w,
                             own.T @ (error[:, None] * (own @ self.v)) - squares[:, None] * self.v + 1e-5 * self.v)
                step += 1
                for p, g, (m, s) in zip((self.bias, self.w, self.v), gradients, state):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
        return self


def _collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, 4 << 20):
        rows = [row.astype(np.float16).tobytes() for row in features(batch["text"])]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch["label"]], ["features", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit the ``label`` (0 or 1) of documents to their texts, on about ``TRAINING_DOCUMENTS`` drawn at random.

    Labels are drawn first, so that the few texts they belong to are found without moving the others.
    Labels that are null or of documents without a text have no say. Without any every text scores
    one half.
    """
    labels = labels.filter("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    drawn = F.broadcast(labels.sample(share, seed=7))
    labelled = docs.filter("text is not null").select("doc_id", "text").join(drawn, "doc_id").select("text", "label")
    rows = labelled.mapInArrow(_collected, "features binary, label int").collect()
    width = features(pa.array([""])).shape[1]
    model = FactorisationMachine(width)
    if not rows:
        model.v[:] = 0
        return model
    x = np.frombuffer(b"".join(bytes(row.features) for row in rows), np.float16).reshape(-1, width).astype(np.float32)
    return model.fit(x, np.array([row.label for row in rows], np.float32))


def _scored(model: FactorisationMachine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 4 << 20):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(features(batch["text"])), pa.float64())],
                                             ["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null texts score like empty ones."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scored(model), "doc_id long, score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learnt from the labels of those not held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs, labels.filter(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
