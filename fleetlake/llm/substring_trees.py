"""Removal of repeated word passages by prefix-partitioned suffix trees.

The suffix tree of a corpus does not fit anywhere, but it falls apart into subtrees below
prefixes. Suffixes are dealt by range of their leading words: the borders between ranges are
prefixes as long as it takes to give every task its share. A task reads its suffixes in order
and builds their subtree; an internal node as deep as the window, or deeper, is a passage that
occurs at each of its leaves. Only suffixes that can repeat enter a tree (see ``repeats``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.repeats import covered, shared_fragments, sorted_groups, with_open_fragments, with_spans
from fleetlake.llm.tables import documents, stored
from fleetlake.llm.text import BLANK_SPACES, by_size, split_words

GRAM_WORDS = 6
SUBTREE_SUFFIXES = 50_000
SUFFIXES = "window string, tail string, doc_id long, start int, earlier boolean"


def word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, BLANK_SPACES)
    return words.hashes(), words.counts


def _suffixes(span: int):
    """Suffixes at the windows of open fragments, up to the fragment's end.

    Of equal windows in a batch only the earliest goes to a tree; the others are settled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 8 << 20):
            first, rows = {}, []
            for doc, text, parts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "fragments"))):
                words = text.encode().translate(BLANK_SPACES).split()
                for part in parts:
                    end = part["start"] + part["n"] - 1 + span
                    for start in range(part["start"], part["start"] + part["n"]):
                        window = b" ".join(words[start:start + span])
                        row = [window, b" ".join(words[start + span:end]), doc, start, False]
                        known = first.get(window)
                        if known is None:
                            first[window] = row
                        elif (known[2], known[3]) > (doc, start):
                            known[4], first[window] = True, row
                        else:
                            row[4] = (known[2], known[3]) < (doc, start)
                        rows.append(row)
            for row in rows:
                if row[4]:
                    row[0] = row[1] = b""
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()).cast(pa.string()), pa.array(columns[1], pa.binary()).cast(pa.string()),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int32()), pa.array(columns[4], pa.bool_())],
                ["window", "tail", "doc_id", "start", "earlier"])
    return run


def internal_nodes(suffixes: list[list[str]]) -> Iterator[tuple[int, int, int]]:
    """Depth in words, first and last leaf of every internal node of the tree of sorted suffixes."""
    path: list[tuple[int, int]] = []  # depth and first leaf of the nodes above the newest leaf
    for leaf in range(1, len(suffixes) + 1):
        common = 0
        if leaf < len(suffixes):
            a, b = suffixes[leaf - 1], suffixes[leaf]
            most = min(len(a), len(b))
            while common < most and a[common] == b[common]:
                common += 1
        first = leaf - 1
        while path and path[-1][0] > common:
            depth, first = path.pop()
            yield depth, first, leaf - 1
        if common and not (path and path[-1][0] == common):
            path.append((common, first))


def _repeats(span: int):
    """Leaves below deep nodes, but for the earliest of each window: they repeat a passage."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "window", SUBTREE_SUFFIXES):
            windows, tails = table["window"].to_pylist(), table["tail"].to_pylist()
            suffixes = [w.split(" ") + t.split(" ") if t else w.split(" ") for w, t in zip(windows, tails)]
            doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
            length = np.zeros(len(doc), np.int64)  # of the longest passage that the suffix shares
            later = np.zeros(len(doc), bool)
            top = (-1, -1)
            for depth, low, high in internal_nodes(suffixes):
                if depth < span:
                    continue
                length[low:high + 1] = np.maximum(length[low:high + 1], depth)
                top = (low, high)
                places = list(zip(doc[low:high + 1].tolist(), start[low:high + 1].tolist()))
                least = min(places)
                later[low:high + 1] |= [place != least for place in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(start), pa.array(length.astype(np.int32))],
                ["doc_id", "start", "length"]).filter(pa.array(later))
    return run


def repeated_passages(docs: DataFrame, span: int = 20) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (words) of passages of ``span`` words or more that occur
    earlier: in a document with a smaller id, or before in the same one. Spans may overlap."""
    shared = shared_fragments(docs, word_symbols, span, min(GRAM_WORDS, span), 8 << 20)
    suffixes = stored(with_open_fragments(docs, shared).mapInArrow(_suffixes(span), SUFFIXES), "suffixes")
    deep = suffixes.filter("not earlier").drop("earlier").repartitionByRange("window").sortWithinPartitions(
        "window", "tail").mapInArrow(_repeats(span), "doc_id long, start int, length int")
    single = suffixes.filter("earlier").select("doc_id", "start").union(deep.select("doc_id", "start"))
    return shared.filter("earlier").select("doc_id", "start", (F.col("start") + F.col("n") - 1 + span).alias("end")).union(
        single.select("doc_id", "start", (F.col("start") + span).alias("end")))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed, counts = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            words = (text or "").encode().translate(BLANK_SPACES).split()
            gone = covered(spans, len(words))
            counts.append(len(words))
            removed.append(int(gone.sum()))
            texts.append(None if text is None else text if not removed[-1] else
                         b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode())
        keep = [batch[c] for c in batch.schema.names if c not in ("text", "spans")]
        names = [c for c in batch.schema.names if c not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*keep, pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            [*names, "text", "n_words", "n_removed"])


def without_repeated_passages(docs: DataFrame, span: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_words`` and ``n_removed``.

    A word goes if a window of ``span`` words around it occurs earlier (by document id, then by
    place); windows are judged on the texts as given. Texts that lose words come back with single
    blanks between the words; others are unchanged, null included. Rows without an id are
    unchanged and not compared. A document row that came twice is one document: both rows lose
    the same. Other columns pass through, but for ones named like the two counts.
    """
    docs = docs.drop("n_words", "n_removed", "spans", "id")
    kept = with_spans(docs, repeated_passages(docs.select("doc_id", "text"), span))
    others = [f for f in docs.schema.fields if f.name != "text"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return kept.mapInArrow(_without, f"{schema}, text string, n_words long, n_removed long")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(b" ".join((text or "").encode().translate(BLANK_SPACES).split())).hexdigest()
                   for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], batch["n_removed"], pa.array(digests)],
                                         ["doc_id", "n_words", "n_removed", "kept_sha256"])


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of what is kept."""
    return without_repeated_passages(documents(spark, base)).mapInArrow(
        _digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
