"""First cut of the search for repeated passages: which stretches of text can repeat at all.

A window is ``span`` consecutive symbols (words or bytes) of one document. Every window has an
anchor: of the ``gram``-symbol runs inside it, the one with the least hash. Equal windows have
equal anchors at equal offsets, and neighbouring windows mostly share theirs, so windows travel
in fragments (all neighbours with one anchor) and only their hashes do. Fragments whose anchor
occurs nowhere else cannot repeat. Fragments equal as a whole are settled by their hash. What is
left is open: the anchor recurs in other surroundings, and the text itself must be compared.

Equal fragments of one slice of input are settled before the shuffle, so a passage that a third
of all documents share sends one row per slice and not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored
from fleetlake.llm.text import MIX, by_size, rolling_hash, sliding_min

FRAGMENTS = "anchor long, content long, doc_id long, start int, n int, seen byte"
ONLY, FIRST, LATER = 0, 1, 2


def fragments(symbols: np.ndarray, rows: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window and number of windows of every fragment."""
    anchors, windows = rolling_hash(symbols, gram), rolling_hash(symbols, span)
    if not len(windows):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    low = np.uint64(0xFFFFFFFF)
    least = sliding_min((anchors & ~low) | np.arange(len(anchors), dtype=np.uint64), span - gram + 1)
    inside = np.flatnonzero(rows[:len(windows)] == rows[span - 1:])
    at = (least[inside] & low).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    first, last = inside[new], inside[np.append(new[1:], len(at)) - 1] if len(new) else inside
    at = at[new]
    content = (windows[first] * MIX) ^ (windows[last] + ((at - first) * 65536 + last - first).astype(np.uint64))
    return anchors[at], content, first, last - first + 1


def _fragment_rows(symbols: Callable, span: int, gram: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, size):
            batch = batch.sort_by("doc_id")
            hashes, counts = symbols(batch["text"])
            rows = np.repeat(np.arange(len(counts)), counts)
            anchor, content, first, n = fragments(hashes, rows, span, gram)
            row = rows[first]
            doc = batch["doc_id"].to_numpy()[row]
            start = first - (np.cumsum(counts) - counts)[row]
            _, earliest, same = np.unique(anchor * MIX ^ content, return_index=True, return_inverse=True)
            # A row that came twice is one place and no repeat of itself.
            other = (doc != doc[earliest[same]]) | (start != start[earliest[same]])
            seen = np.where(other, LATER, ONLY).astype(np.int8)
            seen[earliest[np.unique(same[other])]] = FIRST
            own = (first.astype(np.uint64) + doc.astype(np.uint64) * MIX) * MIX
            anchor = np.where(other, own, anchor)  # settled: needs no group, so it goes anywhere
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc),
                 pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(seen)],
                ["anchor", "content", "doc_id", "start", "n", "seen"])
    return run


def shared_fragments(docs: DataFrame, symbols: Callable, span: int, gram: int, size: int) -> DataFrame:
    """Fragments that repeat or may: ``doc_id``, ``start``, ``n`` (windows), ``anchor`` and flags.

    ``earlier``: the same fragment occurs at a smaller (doc_id, start). ``repeated``: it occurs
    elsewhere. ``open``: the anchor also occurs in another fragment, and this is the earliest
    occurrence of its own. ``symbols`` turns a column of texts into symbol hashes and counts.
    """
    found = docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_fragment_rows(symbols, span, gram, size), FRAGMENTS)
    same, anchored = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    place = F.struct("doc_id", "start")
    found = found.repartition("anchor").select(
        "*", F.min(place).over(same).alias("first"), F.max(place).over(same).alias("last"),
        F.max("seen").over(same).alias("most")).select(
        "*", (F.min("content").over(anchored) < F.max("content").over(anchored)).alias("mixed"))
    earlier = (F.col("seen") == LATER) | (place > F.col("first"))
    found = found.select("doc_id", "start", "n", "anchor", earlier.alias("earlier"),
                         ((F.col("most") > ONLY) | (F.col("first") < F.col("last"))).alias("repeated"),
                         (~earlier & F.col("mixed")).alias("open"))
    return stored(found.filter("repeated or open"), "fragments")


def with_open_fragments(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """The documents that have open fragments, with the list of them."""
    wanted = shared.filter("open").groupBy(F.col("doc_id").alias("id")).agg(
        F.array_sort(F.collect_set(F.struct("start", "n", "anchor"))).alias("fragments"))
    return docs.join(wanted.hint("shuffle_hash"), docs.doc_id == wanted.id).select("doc_id", "text", "fragments")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document with the list of its removed spans (``start``, ``end``), null if it has none."""
    spans = spans.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = stored(spans, "spans")
    return docs.join(spans.hint("shuffle_hash"), docs.doc_id == spans.id, "left").drop("id")


def covered(spans: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``length`` symbols lie in any span."""
    edges = np.zeros(length + 1, np.int64)
    for span in spans or ():
        edges[min(span["start"], length)] += 1
        edges[min(span["end"], length)] -= 1
    return np.cumsum(edges)[:length] > 0


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``rows`` rows, never cutting between equal keys.

    Batches may be larger than that; they are taken in pieces.
    """
    held, n = [], 0
    for batch in (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows)):
        held.append(batch)
        n += batch.num_rows
        if n < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        values = table[key]
        cut = n - 1
        step = 1
        while cut > 0 and values[cut - 1].as_py() == values[n - 1].as_py():
            cut = max(0, cut - step)
            step *= 2
        while cut < n - 1 and values[cut].as_py() != values[n - 1].as_py():
            cut += 1
        if cut > 0:
            yield table.slice(0, cut)
        held, n = table.slice(cut).to_batches(), n - cut
    if n:
        yield pa.Table.from_batches(held).combine_chunks()
