"""Benchmark passages in training documents, found through a positional inverted index.

The index is cut by documents: every segment holds the words of some megabytes of text with
the places where each occurs, sorted by word. A phrase is searched from its rarest word: that
word's places, moved back by its offset in the phrase, are where the phrase could start, and
are intersected with the moved lists of the next rarest words until none or only true matches
are left. With a slack of ``n``, each word may stand up to ``n`` words from its place, which
gives proximity matches by the same search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.tables import documents, stored
from fleetlake.llm.text import ALPHANUMERIC, by_size, split_words
from fleetlake.sources.tables import read_table

SEGMENT_BYTES = 4 << 20
SEGMENTS_PER_FILE = 8
ITEM_BLOCK_WORDS = 2_000_000

INDEX = "doc_ids array<long>, n_words array<long>, terms array<string>, term_ends binary, places binary"
FOUND = "segment long, row int, doc_id long, n_words long, passages array<struct<start:long,end:long,item:long>>"


def _segments(slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, SEGMENT_BYTES):
            words = split_words(batch["text"], ALPHANUMERIC)
            # A gap between documents keeps matches from reaching over their ends.
            place = np.arange(len(words.codes)) + words.rows * (slack + 1)
            order = np.argsort(words.codes, kind="stable")
            ends = np.cumsum(np.bincount(words.codes, minlength=len(words.vocabulary)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                 pa.array([words.counts], pa.list_(pa.int64())),
                 pa.ListArray.from_arrays([0, len(words.vocabulary)], words.vocabulary.cast(pa.string())),
                 pa.array([ends.astype("<i4").tobytes()]), pa.array([np.diff(place[order], prepend=0).astype("<i4").tobytes()])],
                ["doc_ids", "n_words", "terms", "term_ends", "places"])
    return run


def build_index(docs: DataFrame, slack: int = 0) -> DataFrame:
    """Store the postings of all words of ``docs`` (``doc_id``, ``text``) as index segments."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    segments = docs.mapInArrow(_segments(slack), INDEX)
    return stored(segments.withColumn("segment", F.monotonically_increasing_id()), "postings", SEGMENTS_PER_FILE)


def _phrases(items: list[tuple[int, str]], window: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the items: vocabulary, one row of codes each (-1 beyond its end), length, item."""
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    rows, lengths, owners = [], [], []
    start = 0
    for (item, _), n in zip(items, words.counts):
        codes, size = words.codes[start:start + n], min(window, n)
        start += n
        if n:
            each = np.lib.stride_tricks.sliding_window_view(codes, size)
            rows.append(np.pad(each, ((0, 0), (0, window - size)), constant_values=-1))
            lengths.append(np.full(len(each), size))
            owners.append(np.full(len(each), item))
    if not rows:
        return words.vocabulary, np.zeros((0, window), int), np.zeros(0, int), np.zeros(0, int)
    return words.vocabulary, np.concatenate(rows), np.concatenate(lengths), np.concatenate(owners)


def _matches(segment: dict, phrases: tuple, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and start of every match in one segment."""
    vocabulary, windows, lengths, _ = phrases
    ends = np.frombuffer(segment["term_ends"], "<i4").astype(np.int64)
    places = np.cumsum(np.frombuffer(segment["places"], "<i4"), dtype=np.int64)
    starts = np.concatenate([[0], ends])[:-1]
    span = (places.max() if len(places) else 0) + windows.shape[1] + 2 * slack + 2
    postings = np.repeat(np.arange(len(ends)), ends - starts) * span + places  # sorted by word and place
    own = pa.compute.index_in(vocabulary, segment["terms"]).fill_null(-1).to_numpy()
    known = np.append(own, -2)[windows]  # -1: not in this segment; -2: past the phrase's end
    alive = np.flatnonzero((known != -1).all(axis=1))
    known = known[alive]
    counts = np.where(known >= 0, np.append(ends - starts, 0)[known], np.iinfo(np.int64).max)
    order = np.argsort(counts, axis=1, kind="stable")
    rarest = np.take_along_axis(known, order[:, :1], axis=1)[:, 0]
    n = ends[rarest] - starts[rarest]
    phrase = np.repeat(np.arange(len(alive)), n)
    at = places[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[rarest], n)] - order[phrase, 0]
    for rank in range(1, windows.shape[1]):
        offset = order[phrase, rank]
        term = known[phrase, offset]
        wanted = term * span + np.maximum(at + offset - slack, 0)
        found = np.searchsorted(postings, wanted)
        near = postings[np.minimum(found, len(postings) - 1)] if len(postings) else wanted
        keep = (term == -2) | ((found < len(postings)) & (near <= term * span + at + offset + slack))
        phrase, at = phrase[keep], at[keep]
    return alive[phrase], at


def _search(items: list[tuple[int, str]], window: int, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _phrases(items, window)
        for batch in batches:
            for i in range(batch.num_rows):
                segment = {name: batch[name][i] for name in batch.schema.names}
                segment = {k: v.values if k in ("doc_ids", "n_words", "terms") else v.as_py() for k, v in segment.items()}
                n_words = segment["n_words"].to_numpy()
                found, at = _matches(segment, phrases, slack)
                first = np.cumsum(n_words) - n_words + np.arange(len(n_words)) * (slack + 1)
                doc = np.searchsorted(first, at, side="right") - 1
                found, at, doc = found[doc >= 0], at[doc >= 0], doc[doc >= 0]
                at = at - first[doc]
                order = np.lexsort((at, doc))
                found, at, doc = found[order], at[order], doc[order]
                cuts = np.searchsorted(doc, np.arange(len(n_words) + 1))
                fields = [pa.array(x, pa.int64()) for x in (at, at + phrases[2][found], phrases[3][found])]
                passages = pa.StructArray.from_arrays(fields, ["start", "end", "item"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n_words), segment["segment"])), pa.array(np.arange(len(n_words), dtype=np.int32)),
                     segment["doc_ids"], segment["n_words"], pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), passages)],
                    ["segment", "row", "doc_id", "n_words", "passages"])
    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of bounded size; a block is what one pass over the index takes."""
    block, size = [], 0
    for item in items.filter("item_id is not null and text is not null").toLocalIterator():
        block.append((item.item_id, item.text))
        size += len(item.text) // 4
        if size >= ITEM_BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def find_passages(index: DataFrame, items: DataFrame, window: int = 13, slack: int = 0) -> DataFrame:
    """``doc_id``, ``n_words`` and ``passages`` (start, end, item) of every indexed document.

    A passage is an occurrence of ``window`` consecutive words of an item, or of a whole item
    with fewer words; starts and ends count words, the end excluded. ``slack`` must not exceed
    the one that the index was built for. The items are searched in blocks of bounded size, one
    pass over the index each.
    """
    found = None
    for block in _blocks(items):
        part = index.mapInArrow(_search(block, window, slack), FOUND)
        found = part if found is None else found.union(part)
    return found.groupBy("segment", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("passages")).alias("passages")).drop("segment", "row")


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` for every document.

    ``n_hit`` counts the words inside any occurrence of an item's window; ``items`` are the ids of
    those items; a document is contaminated if at least ``percent`` % of its words are hit. Null
    and empty texts have no words and are clean; items without an id or words are never found.
    Repeated items count once; each repeated row of a document gives a row. An empty benchmark
    leaves all documents clean. Other columns of either table are ignored.
    """
    found = find_passages(build_index(docs), items.select("item_id", "text"), window)
    zero = F.lit(0).cast("long")
    covered = F.aggregate(
        F.array_sort("passages"), F.struct(zero.alias("n"), zero.alias("end")),
        lambda acc, x: F.struct(
            (acc["n"] + F.greatest(x["end"] - F.greatest(x["start"], acc["end"]), zero)).alias("n"),
            F.greatest(x["end"], acc["end"]).alias("end")), lambda acc: acc["n"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"),
                        F.array_distinct("passages.item").alias("items")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's share of benchmark passages, with a digest of the items found in it."""
    found = contamination(documents(spark, base), read_table(spark, base, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), "contaminated")
