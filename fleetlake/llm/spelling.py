"""Spelling variants: words that differ from a more frequent word by one letter.

Comparing all words with each other is out of the question, and so is shuffling every word that one
edit could make. Each word's possible edits are hashed instead, all of them at once from prefix and
suffix sums, and looked up in Bloom filters of the vocabulary, one for each word length. Only edits
that a filter knows become strings and meet the vocabulary in a join, which drops what is no word.

One direction is enough: shorter words come from dropping a letter, and of two words of one length
the one with the greater letter finds the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.filters import build_filters
from fleetlake.llm.tables import stored
from fleetlake.llm.text import MIX, by_size

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
LONGEST = 40  # longer words share a filter
FILTER_BLOCKS = 1 << 20  # of 8 bytes, for each length
EDITS_AT_ONCE = 1 << 21
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)


def _counts(letters: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 16 << 20):
            spaced = pc.replace_substring_regex(pc.ascii_lower(batch["text"].fill_null("")), f"[^{letters}]+", " ")
            words = pc.value_counts(pc.ascii_split_whitespace(spaced).flatten())
            yield pa.RecordBatch.from_arrays([words.field("values"), words.field("counts")], ["word", "n"])
    return run


def vocabulary(docs: DataFrame, letters: str = LETTERS, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the runs of ``letters`` in all texts, with A-Z in small letters.

    Words of fewer than ``min_length`` characters or ``min_count`` occurrences are left out.
    """
    return docs.select("text").mapInArrow(_counts(letters), "word string, n long").filter(
        F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and characters (a row each) of the words of each length."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        step = max(1, EDITS_AT_ONCE // (64 * int(length)))
        for i in range(0, len(at), step):
            part = at[i:i + step]
            text = "".join([words[k] for k in part]).encode("utf-32-le")
            yield part, np.frombuffer(text, "<u4").reshape(len(part), length)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [BASE] * (n - 1), np.uint64))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def _shard(length: int) -> int:
    return min(int(length), LONGEST)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, letters in _by_length(batch["word"].to_pylist()):
            hashes = _mixed((letters * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64))
            shards = np.full(len(part), _shard(letters.shape[1]), np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(shards), pa.array(hashes.view(np.int64))], ["shard", "hash"])


def _edits(letters: np.ndarray, alphabet: np.ndarray, filters: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Word, place and new letter of each edit that may be a word; no letter where one is dropped."""
    length = letters.shape[1]
    powers = _powers(length)
    parts = letters * powers
    whole = parts.sum(axis=1, dtype=np.uint64)[:, None]
    shorter, same = filters.get(_shard(length - 1)), filters.get(_shard(length))
    if shorter is not None and length > 1:
        before = np.cumsum(parts, axis=1, dtype=np.uint64)
        dropped = _mixed(before - parts + (whole - before) * np.uint64(INVERSE))
        again = np.zeros(letters.shape, bool)
        again[:, 1:] = letters[:, 1:] == letters[:, :-1]  # dropping either of two equal letters is one edit
        yield *np.nonzero(shorter.has(dropped) & ~again), None
    for letter in alphabet if same is not None else ():
        changed = _mixed(whole - parts + np.uint64(letter) * powers)
        word, place = np.nonzero(same.has(changed) & (letters > letter))
        yield word, place, np.full(len(word), letter)


def _candidates(alphabet: np.ndarray, filters: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            for part, letters in _by_length(words):
                rows, edited = [], []
                for found, places, new in _edits(letters, alphabet, filters.value):
                    rows.append(part[found])
                    new = [""] * len(found) if new is None else [chr(letter) for letter in new]
                    edited += [f"{words[k][:i]}{letter}{words[k][i + 1:]}" for k, i, letter in zip(part[found], places, new)]
                own = batch.take(pa.array(np.concatenate(rows))) if rows else batch.slice(0, 0)
                yield pa.RecordBatch.from_arrays([own["word"], own["n"], pa.array(edited, pa.string())], ["a", "n_a", "b"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of ``words`` (``word``, ``n``) that one edit parts, once: ``a``, ``n_a``, ``b``, ``n_b``."""
    spark = words.sparkSession
    filters = build_filters(words.select("word").mapInArrow(_hashed, "shard int, hash long"), FILTER_BLOCKS)
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).filter("letter <> ''").distinct()
    alphabet = np.array(sorted(ord(row.letter) for row in letters.collect()), np.uint64)  # at most all of Unicode
    edits = words.select("word", "n").mapInArrow(_candidates(alphabet, spark.sparkContext.broadcast(filters)), "a string, n_a long, b string")
    return edits.join(words.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b").select("a", "n_a", "b", "n_b")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where each ``word`` ends by going from ``form`` to ``form``.

    Every round doubles the steps taken, so their number is the logarithm of the longest way.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.filter("next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("next")


def spelling_variants(docs: DataFrame, letters: str = LETTERS, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      min_ratio: int = 2) -> DataFrame:
    """Every word of the texts with its near words and the form it is likely a variant of.

    ``form`` is the most frequent near word (of equal ones the first in code-point order) if it
    occurs at least ``min_ratio`` (2 or more) times as often as ``word``, and ``root`` follows the
    forms to the last. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Null
    and empty texts have no words, repeated rows count each time, and other columns are ignored.
    """
    words = stored(vocabulary(docs, letters, min_length, min_count), "vocabulary")
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("n_b").alias("n_a"), F.col("a").alias("b"), F.col("n_a").alias("n_b")))
    best = F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word")))
    near = stored(both.groupBy(F.col("a").alias("word"), F.col("n_a").alias("n")).agg(F.count("*").alias("n_near"), best.alias("best")), "near_words")
    forms = near.filter(-F.col("best.n") >= min_ratio * F.col("n")).select(
        "word", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))
    known = near.select("word", "n_near").join(forms, "word", "left").join(last_forms(forms), "word", "left")
    return words.join(known, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
