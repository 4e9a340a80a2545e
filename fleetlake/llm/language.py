"""Language identification by compression.

A text compresses best beside text in its own language. For each language a bounded sample of
labelled documents becomes a zstandard raw-content dictionary; a whole text is compressed with each
of them, block by block, and gets the language of the smallest result. If the runner-up comes too
close, the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.tables import read_table

SAMPLE_DOCUMENTS = 60  # for each language
DICTIONARY_BYTES = 110_000
BLOCK_BYTES = 1 << 16  # a dictionary helps only at the start of what is compressed
LEVEL = 3
MIN_MARGIN = 0.001
LETTER = re.compile(r"[^\W\d_]")


def learn_languages(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary per ``lang`` from about ``SAMPLE_DOCUMENTS`` of its texts; others have no say."""
    docs = docs.filter("lang is not null and length(text) > 0")
    counts = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}
    texts: dict[str, list[str]] = {lang: [] for lang in sorted(counts)}
    share = {lang: min(1.0, SAMPLE_DOCUMENTS / n) for lang, n in counts.items()}
    size = 2 * DICTIONARY_BYTES // SAMPLE_DOCUMENTS
    if counts:
        for row in docs.sampleBy("lang", share, seed=7).select("lang", F.substring("text", 1, size).alias("text")).collect():
            texts[row.lang].append(row.text)
    return {lang: "\n".join(own).encode()[:DICTIONARY_BYTES] for lang, own in texts.items() if own}


def _classify(dictionaries: dict[str, bytes], min_margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = []
        for lang, content in sorted(dictionaries.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            packers.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False).compress))
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                if not text or not packers or not LETTER.search(text):
                    found.append(("und", 0.0, True))
                    continue
                data = text.encode()
                blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
                sizes = sorted((sum(len(compress(block)) for block in blocks), lang) for lang, compress in packers)
                margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                found.append((sizes[0][1], margin, margin < min_margin))
            lang, score, rejected = zip(*found) if found else ((), (), ())
            keep = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), batch["text"], pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(rejected, pa.bool_())], [*keep, "text", "lang_pred", "score", "rejected"])
    return run


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (how much smaller the best result is, 0 to 1), ``rejected``.

    Null texts, texts without a letter, and all texts if no language is known are ``und`` and
    rejected; others are rejected when their score is below ``min_margin``. Equal sizes go to the
    language first in the alphabet. Only ``text`` is looked at; other columns pass through, but for
    ones named like the three results.
    """
    docs = docs.drop("lang_pred", "score", "rejected")
    docs = docs.select(*[c for c in docs.columns if c != "text"], "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(_classify(dictionaries, min_margin), f"{schema}, lang_pred string, score double, rejected boolean")


def held_out() -> Column:
    """A quarter of all documents, by their id, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from the labels of those not held out."""
    docs = read_table(spark, base, "documents")
    dictionaries = learn_languages(docs.filter(~held_out()).select("lang", "text"))
    return identify_languages(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
