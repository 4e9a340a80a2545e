"""Phrases whose words stand together far more often than apart.

Most phrases of a corpus occur once, so they travel as fingerprints and not as text. Words become
numbers, running sums of those times powers of a base are taken once, and two sums give the
fingerprint of any phrase (Rabin and Karp). Spark adds up how often each occurs and keeps the key of
one text that holds it. Long phrases are counted only where the shorter ones they are made of may be
frequent, as a Bloom filter tells. Frequent phrases alone are then looked up in the texts they point
to. A second fingerprint with another base tells phrases apart that share the first; both are
computed again from the text that is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.filters import build_filters
from fleetlake.llm.tables import stored
from fleetlake.llm.text import LOWER, by_size, split_words, text_bytes
from fleetlake.sources.tables import read_table

MAX_WORDS = 3
MIN_COUNT = 10
WITHIN_PERCENT = 50
BEST = 2000
BREAKS = b".,;:!?\n\x0b\x0c\r"
PIECES = bytes(10 if c in BREAKS else 32 if c == 9 else LOWER[c] for c in range(256))
BASES = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
FILTER_BLOCKS = 1 << 21  # of 8 bytes
BATCH_BYTES = 2 << 20


class Pieces:
    """The words of several texts, cut into pieces at marks and line ends, with their running sums."""

    def __init__(self, texts: pa.Array, langs: pa.Array, bits: int):
        data, at = text_bytes(texts)
        plain = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data.translate(PIECES)))
        lists = pc.split_pattern(plain, "\n")
        words = split_words(lists.flatten(), PIECES)
        self.codes, self.vocabulary, self.piece = words.codes, words.vocabulary, words.rows
        self.row = np.repeat(np.arange(len(plain)), pc.list_value_length(lists).to_numpy())[self.piece]
        self.lang = pd.util.hash_array(np.asarray(langs.to_pylist(), dtype=object))
        self.mask = np.uint64((1 << 64) - (1 << (64 - bits)))
        hashes, self.sums = words.hashes(), []
        for base in BASES:
            powers, back = (np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(hashes), b, np.uint64))])
                            for b in (base, pow(base, -1, 1 << 64)))
            self.sums.append((np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)]), back))

    def starts(self, size: int) -> np.ndarray:
        """Where ``size`` words follow one another in a piece; the empty phrase is before each word."""
        size = max(size, 1)
        return np.flatnonzero(self.piece[:max(0, len(self.piece) - size + 1)] == self.piece[size - 1:])

    def prints(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The fingerprints of the ``size`` words from each place on, in the language of their text."""
        first, second = ((sums[at + size] - sums[at]) * back[at] + np.uint64(size) for sums, back in self.sums)
        lang = self.lang[self.row[at]]
        first = (first ^ (first >> np.uint64(32)) ^ lang) * np.uint64(BASES[1])
        return (first ^ (first >> np.uint64(29))) & self.mask, ((second ^ lang) >> np.uint64(32)).astype(np.uint32)


def _count(sizes: tuple[int, ...], shorter: Broadcast | None, bits: int):
    """How often each phrase occurs in a batch, with the key of a text that holds it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, BATCH_BYTES):
            pieces = Pieces(batch["text"], batch["lang"], bits)
            keys = batch["text_key"].to_numpy()
            for size in sizes:
                at = pieces.starts(size)
                for skip in (0, 1) if shorter is not None else ():
                    at = at[shorter.value.has(pieces.prints(at + skip, size - 1)[0])]
                prints, checks = pieces.prints(at, size)
                order = np.argsort(prints)
                prints, checks, at = prints[order], checks[order], at[order]
                new = np.ones(len(at), bool)
                new[1:] = (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])
                first = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), size, np.int32)), pa.array(prints[first].view(np.int64)),
                     pa.array(checks[first].view(np.int32)), pa.array(np.diff(np.append(first, len(at)))),
                     pa.array(keys[pieces.row[at[first]]])], ["words", "print", "check", "n", "text_key"])
    return run


def _phrases(sizes: range, bits: int):
    """The wanted phrases of each text, as their words with single blanks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, BATCH_BYTES):
            pieces = Pieces(batch["text"], batch["lang"], bits)
            wanted = batch["wanted"].flatten()
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["wanted"]).to_numpy())
            words, counts = wanted.field("words").to_numpy(), wanted.field("n").to_numpy()
            prints, checks = wanted.field("print").to_numpy().view(np.uint64), wanted.field("check").to_numpy().view(np.uint32)
            for size in sizes:
                own = np.flatnonzero(words == size)
                own = own[np.argsort(prints[own])]
                at = pieces.starts(size)
                found, marks = pieces.prints(at, size)
                sought = np.zeros(1 << 18, bool)  # most places are ruled out by the leading bits
                sought[prints[own] >> np.uint64(46)] = True
                may = np.flatnonzero(sought[found >> np.uint64(46)])
                at, found, marks = at[may], found[may], marks[may]
                place, hits = np.searchsorted(prints[own], found), []
                while len(at):  # once, but for phrases that share a fingerprint
                    here = np.flatnonzero(place < len(own))
                    here = here[prints[own[place[here]]] == found[here]]
                    at, found, marks, place = at[here], found[here], marks[here], place[here]
                    same = (checks[own[place]] == marks) & (row[own[place]] == pieces.row[at])
                    hits.append(np.stack([place[same], at[same]]))
                    place = place + 1
                hits = np.concatenate(hits, axis=1) if hits else np.zeros((2, 0), np.int64)
                which, first = np.unique(hits[0], return_index=True)
                start = hits[1][first]
                parts = [pieces.vocabulary.take(pa.array(pieces.codes[start + i])) for i in range(size)]
                text = pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(start), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(row[own[which]])), pa.array(np.full(len(start), size, np.int32)), text,
                     pa.array(counts[own[which]])], ["lang", "words", "phrase", "n"])
    return run


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, fingerprint_bits: int = 64) -> DataFrame:
    """``lang``, ``words`` (their number), ``phrase`` and ``n`` of all phrases that occur often enough.

    The empty phrase stands for all words of a language and is there if they are often enough.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("lang", "text"))
    frequent, shorter = None, None
    for sizes in [(0, 1, 2), *((size,) for size in range(3, max_words + 1))]:
        counted = docs.mapInArrow(_count(sizes, shorter, fingerprint_bits), "words int, print long, check int, n long, text_key long")
        found = stored(counted.groupBy("words", "print", "check").agg(F.sum("n").alias("n"), F.min("text_key").alias("text_key")).filter(
            F.col("n") >= min_count), "frequent_phrases")
        frequent = found if frequent is None else frequent.union(found)
        last = found.filter(F.col("words") == sizes[-1]).select(F.lit(0).alias("shard"), F.col("print").alias("hash"))
        filters = build_filters(last, FILTER_BLOCKS)
        if not filters:
            break
        shorter = spark.sparkContext.broadcast(filters[0])
    # The least key of all texts that hold a phrase is the same for many phrases, so few texts are read.
    wanted = stored(frequent.groupBy("text_key").agg(F.collect_list(F.struct("words", "print", "check", "n")).alias("wanted")), "wanted_phrases")
    texts = docs.join(wanted.select("text_key"), "text_key", "left_semi").groupBy("text_key").agg(
        F.first("lang").alias("lang"), F.first("text").alias("text"))
    return texts.join(wanted, "text_key").select("lang", "text", "wanted").mapInArrow(
        _phrases(range(max_words + 1), fingerprint_bits), "lang string, words int, phrase string, n long")


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its counts at the cut where its parts hold together least."""
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("n_part"))
    head = F.expr("substring_index(phrase, ' ', cut)")
    cuts = phrases.filter("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("head", head).withColumn("rest", F.expr("substr(phrase, length(head) + 2)"))
    cuts = cuts.join(part.toDF("lang", "head", "l"), ["lang", "head"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
    exact = {name: F.col(name).cast("decimal(15,0)") for name in ("n", "l", "r")}
    cuts = cuts.withColumn("square", exact["n"] * exact["n"] * F.lit(1_000_000)).withColumn("product", exact["l"] * exact["r"])
    weakest = F.min(F.struct(F.expr("square div product").alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "words", "phrase", F.col("n").alias("a")).agg(weakest).select(
        "lang", "words", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def _inner_phrases(phrases: DataFrame) -> DataFrame:
    """How often the most frequent longer phrase around each phrase of two words or more occurs."""
    words = phrases.filter("words > 2").select("lang", "n", "words", F.split("phrase", " ").alias("own"))
    words = words.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    words = words.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    return words.select("lang", "n", F.array_join(F.slice("own", F.col("start"), F.col("size")), " ").alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("n").alias("around"))


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, within_percent: int = WITHIN_PERCENT,
                 best: int = BEST, fingerprint_bits: int = 64) -> DataFrame:
    """The ``best`` collocations of each ``lang`` (null: ``und``) among phrases of 2 to ``max_words`` words.

    A phrase that occurs ``a`` times, at least ``min_count``, is cut in two parts that occur ``l`` and
    ``r`` times; its ``score`` is a * a / (l * r) in millionths, at the cut where that is least. Phrases
    found inside a longer one in at least ``within_percent`` % of cases are left out. Words are
    compared with A-Z in small letters and do not reach across marks or lines. ``n`` is the number of
    all words of the language. Ties go to the more frequent phrase, then to the first in the order of
    UTF-8. Null and empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    phrases = stored(frequent_phrases(docs, max_words, min_count, fingerprint_bits), "phrases")
    total = phrases.filter("words = 0").select("lang", F.col("n").alias("n"))
    found = weakest_cuts(phrases).join(_inner_phrases(phrases), ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("around") < within_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(read_table(spark, base, "documents").select("lang", "text"))
