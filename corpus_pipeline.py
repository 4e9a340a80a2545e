"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as written to the shared scratch folder,
and returns them with its own decisions applied; the last returns where each document's tokens lie
in the training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.decontamination import contamination
from fleetlake.llm.language import identify_languages, learn_languages
from fleetlake.llm.near_duplicates import near_duplicate_groups
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.substring_trees import without_repeated_passages
from fleetlake.llm.tables import stored
from fleetlake.llm.tokens import tokenizer_json
from fleetlake.sources.tables import read_table


def _keeping_columns(docs: DataFrame, names: list[str], apply: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``apply(docs)`` with the columns of ``docs``, also those that have the name of a result."""
    held = {c: f"_held_{c}" for c in docs.columns if c in names}
    return apply(docs.withColumnsRenamed(held)).select(*[F.col(held.get(c, c)).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose language can be told; the others go."""
    languages = learn_languages(docs)
    return _keeping_columns(docs, ["lang_pred", "score", "rejected"],
                            lambda own: identify_languages(own, languages).filter("not rejected"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id."""
    dropped = near_duplicate_groups(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Texts without passages that an earlier document has; documents with nothing left go."""
    def kept(own: DataFrame) -> DataFrame:
        left = without_repeated_passages(own).filter("n_removed = 0 or n_removed < n_words")
        if "n_chars" not in own.columns:
            return left
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        return left.withColumn("n_chars", n_chars.cast(own.schema["n_chars"].dataType))

    return _keeping_columns(docs, ["n_words", "n_removed", "spans", "id"], kept)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that do not give away benchmark items."""
    found = contamination(docs, read_table(spark, base, "benchmark")).filter("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048."""
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", no_repeated_passages),
    ("decontamination", no_benchmark_text),
    ("packing", training_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages in turn over the documents in the folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
