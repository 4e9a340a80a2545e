"""Token ids of documents as compressed binary shards with random access.

Short documents compress badly alone, and a compressed block of many has to be unpacked whole to
read one. So every document is compressed by itself, with a zstandard dictionary that is trained
once on serialized id arrays and shared. A shard holds the compressed documents back to back, the
offset index into them, and the hash of the dictionary that reads them. Shards are rows of a
Parquet table, in the order of their documents, so any store that Spark reaches can hold them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import documents, stored
from fleetlake.llm.text import by_size
from fleetlake.llm.tokens import encoder, tokenizer_json

SAMPLE_DOCUMENTS = 1000  # that the dictionary is trained on
SAMPLE_BYTES = 4000  # of each of them
DICTIONARY_BYTES = 64 << 10
SHARD_BYTES = 1 << 20
TEXT_BYTES = 4 << 20  # encoded at once

SHARDS = ("part int, start long, first_doc long, last_doc long, doc_ids array<long>, n_tokens array<long>, offsets array<long>, "
          "data binary, dictionary_sha256 string")


def _serialize(ids: bytes) -> bytes:
    """Ids as 16-bit numbers where they fit, else as 32-bit ones; the first byte tells which."""
    values = np.frombuffer(ids, "<u4")
    small = not len(values) or values.max() < 1 << 16
    return b"\x02" + values.astype("<u2").tobytes() if small else b"\x04" + ids


def _deserialize(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the ids of at most ``SAMPLE_DOCUMENTS`` documents.

    Too few or too small samples cannot be trained on; they are then the dictionary themselves.
    """
    sample = docs.filter("length(text) > 0").select(F.substring("text", 1, SAMPLE_BYTES).alias("text")).limit(SAMPLE_DOCUMENTS)
    samples = [_serialize(ids) for ids in encoder(tokenizer).encode([row.text for row in sample.collect()])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _encode(tokenizer: str, end_id: int, dictionary: bytes):
    """Each document's ids, compressed, and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        end = np.array([end_id], "<u4").tobytes()
        for batch in by_size(batches, TEXT_BYTES):
            ids = [x + end for x in encoder(tokenizer).encode(batch["text"].to_pylist())]
            frames = pa.array([pack.compress(_serialize(x)) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), frames],
                                             ["doc_id", "n_tokens", "frame"])
        encoder(tokenizer).forget()
    return run


def _write(dictionary: bytes):
    """Rows of ordered documents as shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, digest, start = TaskContext.get().partitionId(), hashlib.sha256(dictionary).hexdigest(), 0
        for batch in by_size(batches, SHARD_BYTES, "frame"):
            docs, n, frames = (batch[name].to_pylist() for name in ("doc_id", "n_tokens", "frame"))
            row = {"part": part, "start": start, "first_doc": docs[0], "last_doc": docs[-1], "doc_ids": docs,
                   "n_tokens": n, "offsets": np.cumsum([0, *map(len, frames)]).tolist(),
                   "data": b"".join(frames), "dictionary_sha256": digest}
            start += sum(n)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row.values(), kinds)], list(row))
    return run


def write_token_shards(docs: DataFrame, tokenizer: str, dictionary: bytes, end_id: int = 1) -> DataFrame:
    """Store all documents' ids, each followed by ``end_id``, in ascending order of ``doc_id``.

    Texts are encoded where they are read, and only the compressed ids are put in order. Null texts
    count as empty. Rows without an id come first; rows with the same id follow one another. Other
    columns are ignored. Returns the stored shards.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frames = stored(docs.mapInArrow(_encode(tokenizer, end_id, dictionary), "doc_id long, n_tokens long, frame binary"), "token-frames")
    ordered = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(_write(dictionary), SHARDS), "token-shards")


def _read(dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = hashlib.sha256(dictionary).hexdigest()
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for shard in batch.to_pylist():
                if shard["dictionary_sha256"] != digest:
                    raise ValueError(f"the shard needs dictionary {shard['dictionary_sha256']}")
                at, data = shard["offsets"], shard["data"]
                ids = [_deserialize(unpack.decompress(data[a:b])) for a, b in zip(at, at[1:])]
                n = np.array([len(x) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard["doc_ids"], pa.int64()), pa.array(shard["start"] + np.cumsum(n) - n), pa.array(n),
                     pa.array([x.tobytes() for x in ids], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
    return run


def read_token_shards(shards: DataFrame, dictionary: bytes, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (32-bit).

    With ``doc_ids``, only shards that may hold one of them are read.
    """
    # A shard knows how many ids come before it in its part; the parts, of which there are few, are summed here.
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    parts = shards.groupBy("part").agg(F.sum(size).alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = shards.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before")).select(
        "start", "first_doc", "last_doc", "doc_ids", "offsets", "data", "dictionary_sha256")
    if doc_ids is not None:
        wanted = F.lit(False)
        for doc_id in doc_ids:
            wanted |= F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc"))
        placed = placed.filter(wanted)
    found = placed.mapInArrow(_read(dictionary), "doc_id long, start long, n_tokens long, ids binary")
    return found if doc_ids is None else found.filter(F.col("doc_id").isin(doc_ids))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = pa.array([zlib.crc32(ids) for ids in batch["ids"].to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' ids to shards and read them back: place, length and checksum of each."""
    docs, tokenizer = documents(spark, base), tokenizer_json("word_bpe_49k.json")
    dictionary = train_dictionary(docs, tokenizer)
    return read_token_shards(write_token_shards(docs, tokenizer, dictionary), dictionary).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
