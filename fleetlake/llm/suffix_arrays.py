"""Removal of byte passages that occur more than once, by suffix arrays.

Text that can repeat (see ``repeats``) is dealt into shards by its anchors, so that equal passages
meet. Each shard gets a suffix array by induced sorting: suffixes are classified as smaller or
larger than their successor; the leftmost of each run of smaller ones are sorted first, by names
of the substrings between them and then by doubling over those names; all others follow from them in two scans, bucket by
bucket. Common prefixes of neighbours are computed in text order, where a suffix shares at most one
byte less than the one before it, and only those that start a run are compared byte by byte.

A passage that very many documents hold in different surroundings gives more fragments with one
anchor than a shard can take. Their windows are dealt by their own hashes instead, which settle
them as they settle whole fragments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.repeats import covered, shared_fragments, sorted_groups, with_open_fragments, with_spans
from fleetlake.llm.tables import documents, stored
from fleetlake.llm.text import MIX, by_size, rolling_hash, text_bytes

GRAM_BYTES = 100
SLICE_BYTES = 1 << 20
SHARD_FRAGMENTS = 4000
OPEN_BYTES = 1 << 20  # of texts whose fragments are written at once; these overlap and take several times as much
END = 255  # never occurs in UTF-8
BYTE_HASHES = (np.arange(1, 257, dtype=np.uint64) * MIX) ^ (np.arange(1, 257, dtype=np.uint64) << np.uint64(40))


def byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(texts)
    return BYTE_HASHES[np.frombuffer(data, np.uint8)], np.diff(at)


def _smaller(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one; the empty suffix at the end is the least."""
    change = text[1:] != text[:-1]
    run = np.append(np.int32(0), np.cumsum(change, dtype=np.int32))  # of equal symbols: its last one decides
    return np.append((text[:-1] < text[1:])[change], False)[run]


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes from the sorted ``leftmost`` smaller ones."""
    n, symbols = len(text), 256
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    cuts = np.searchsorted(text[by_symbol], np.arange(symbols + 1))
    larger: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    small: list[list[np.ndarray]] = [[] for _ in range(symbols)]

    def push(found: np.ndarray, into: list, want_smaller: bool, here: int) -> np.ndarray:
        """Add the suffixes one to the left to their buckets; return those of the same bucket."""
        left = found[found > 0] - 1
        left = left[smaller[left] == want_smaller]
        own = text[left]
        order = np.argsort(own, kind="stable")
        left, own = left[order], own[order]
        edges = np.flatnonzero(np.diff(own, prepend=-1))
        same = left[:0]
        for a, b in zip(edges, np.append(edges[1:], len(own))):
            into[own[a]].append(left[a:b])
            if own[a] == here:
                same = left[a:b]
        return same

    push(np.array([n], np.int32), larger, False, -1)  # the last suffix, larger than the empty one after it
    for symbol in range(symbols):
        found = np.concatenate(larger[symbol]) if larger[symbol] else leftmost[:0]
        while len(found):
            found = push(found, larger, False, symbol)
        if cuts[symbol] < cuts[symbol + 1]:
            push(by_symbol[cuts[symbol]:cuts[symbol + 1]], larger, False, symbol)
    # Smaller suffixes are induced from the right, so their buckets fill in falling order.
    for symbol in range(symbols - 1, -1, -1):
        found = np.concatenate(small[symbol]) if small[symbol] else leftmost[:0]
        while len(found):
            found = push(found, small, True, symbol)
        if larger[symbol]:
            push(np.concatenate(larger[symbol])[::-1], small, True, symbol)
    return np.concatenate([part for symbol in range(symbols)
                           for part in (*larger[symbol], np.concatenate(small[symbol])[::-1] if small[symbol] else leftmost[:0])])


def _sorted_by_names(names: np.ndarray) -> np.ndarray:
    """Suffix array of a sequence of names, by ranks over doubling lengths."""
    rank, size, n = names.astype(np.int64), 1, len(names)
    while True:
        following = np.full(n, -1)
        following[:max(0, n - size)] = rank[size:]
        key = rank * (n + 1) + following + 1
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int64)
        new[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        if not n or new[order[-1]] == n - 1:
            return order
        rank, size = new, 2 * size


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes, under 2 GB) in order; a prefix comes before what extends it."""
    if not len(text):
        return np.zeros(0, np.int32)
    text = text.astype(np.int16)  # numpy sorts these by radix
    smaller = _smaller(text)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(leftmost) > 1:
        # A first pass from any order of the leftmost ones sorts the substrings between them.
        order = _induce(text, smaller, leftmost)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        order = order[is_leftmost[order]]
        ends = np.append(leftmost[1:], np.int32(len(text) - 1))
        length = np.zeros(len(text), np.int32)
        length[leftmost] = ends - leftmost + 1
        a, b, size = order[:-1], order[1:], length[order]
        differs = size[1:] != size[:-1]
        alive, step = np.flatnonzero(~differs), 0
        while len(alive):
            alive = alive[step < size[alive]]
            unequal = text[a[alive] + step] != text[b[alive] + step]
            differs[alive[unequal]] = True
            alive, step = alive[~unequal], step + 1
        name = np.zeros(len(text), np.int32)
        name[order] = np.concatenate([[0], np.cumsum(differs)])
        leftmost = leftmost[_sorted_by_names(name[leftmost])]
    return _induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """In text order, how many bytes each suffix shares with the one before it in ``order``."""
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    starts = before <= 0  # elsewhere, if both follow the same byte, the prefix is one less than there
    starts[1:] |= text[:-1] != text[before[1:] - 1]
    starts[:1] = True
    starts = np.flatnonzero(starts).astype(np.int32)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(n + 1, "<u8", padded, strides=(1,))  # the eight bytes at every place, not copied
    shared = np.zeros(n, np.int32)
    alive = starts[before[starts] >= 0]
    while len(alive):
        a, b = alive + shared[alive], before[alive] + shared[alive]
        inside = np.maximum(a, b) + 8 <= n
        equal = inside & (words[np.minimum(a, n)] == words[np.minimum(b, n)])
        rest = alive[~equal]
        for _ in range(8):
            a, b = rest + shared[rest], before[rest] + shared[rest]
            going = np.maximum(a, b) < n
            going[going] = text[a[going]] == text[b[going]]
            rest = rest[going]
            shared[rest] += 1
        alive = alive[equal]
        shared[alive] += 8
    run = np.repeat(starts, np.diff(starts, append=n))
    return np.maximum(shared[run] + run - np.arange(n, dtype=np.int32), 0)


def _open_texts(span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, OPEN_BYTES):
            rows = []
            for doc, text, parts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "fragments"))):
                data = text.encode()
                rows += [(p["anchor"], doc, p["start"], p["n"], data[p["start"]:p["start"] + p["n"] - 1 + span]) for p in parts]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["anchor", "doc_id", "start", "n", "data"])
    return run


def _repeated_windows(span: int):
    """Spans of windows that occur at two places of a shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "anchor", SHARD_FRAGMENTS):
            parts = table["data"].to_pylist()
            text = np.frombuffer(bytes([END]).join(parts) + bytes([END]), np.uint8)
            length = np.array([len(part) for part in parts])
            at = np.cumsum(length + 1) - length - 1
            order = suffix_array(text)
            shared = common_prefixes(text, order)
            repeated = shared >= span
            repeated[order[:-1]] |= shared[order[1:]] >= span
            n = table["n"].to_numpy()
            owner = np.repeat(np.arange(len(parts)), n)
            window = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            hit = repeated[at[owner] + window]
            owner, window = owner[hit], window[hit]
            new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(window, prepend=-2) != 1))
            last = np.append(new[1:], len(owner))[:len(new)] - 1
            start = table["start"].to_numpy().astype(np.int64)[owner[new]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(table["doc_id"].to_numpy()[owner[new]]), pa.array(start + window[new]),
                 pa.array(start + window[last] + span)], ["doc_id", "start", "end"])
    return run


def _window_rows(span: int):
    """Hash and place of every window of the fragments.

    Of equal windows in a slice only one keeps its hash; the others are settled and need no group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, SLICE_BYTES):
            symbols, counts = byte_symbols(batch["text"])
            parts = batch["fragments"].flatten()
            n = parts.field("n").to_numpy().astype(np.int64)
            row = np.repeat(np.repeat(np.arange(batch.num_rows), batch["fragments"].value_lengths().to_numpy()), n)
            start = np.repeat(parts.field("start").to_numpy(), n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            window = rolling_hash(symbols, span)[(np.cumsum(counts) - counts)[row] + start]
            doc = batch["doc_id"].to_numpy()[row]
            _, one, same = np.unique(window, return_index=True, return_inverse=True)
            other = (doc != doc[one[same]]) | (start != start[one[same]])
            repeated = other.copy()
            repeated[one[same[other]]] = True
            own = (start.astype(np.uint64) + doc.astype(np.uint64) * MIX) * MIX
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(other, own, window).view(np.int64)), pa.array(doc), pa.array(start), pa.array(repeated)],
                ["window", "doc_id", "start", "repeated"])
    return run


def _crowded_windows(docs: DataFrame, fragments: DataFrame, span: int) -> DataFrame:
    """Spans of windows of ``fragments`` that occur at two places, without gathering an anchor's text."""
    windows = with_open_fragments(docs, fragments).mapInArrow(
        _window_rows(span), "window long, doc_id long, start long, repeated boolean")
    same, place = Window.partitionBy("window"), F.struct("doc_id", "start")
    found = windows.select("doc_id", "start", (F.max("repeated").over(same) | (
        F.min(place).over(same) < F.max(place).over(same))).alias("repeated")).filter("repeated")
    return found.select("doc_id", "start", (F.col("start") + span).alias("end"))


def repeated_bytes(docs: DataFrame, span: int = 400, shard: int = SHARD_FRAGMENTS) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of UTF-8 byte passages of at least ``span`` bytes that also
    occur elsewhere, in the same document or another. Spans may overlap. No suffix array gets more
    than ``shard`` fragments of one anchor."""
    shared = shared_fragments(docs, byte_symbols, span, min(GRAM_BYTES, span), SLICE_BYTES)
    whole = shared.filter("repeated").select("doc_id", F.col("start").cast("long").alias("start"),
                                             (F.col("start") + F.col("n") - 1 + span).cast("long").alias("end"))
    crowded = stored(shared.filter("open").groupBy("anchor").count().filter(F.col("count") > shard).select("anchor"), "anchors")
    if not crowded.isEmpty():
        whole = whole.union(_crowded_windows(docs, shared.join(crowded, "anchor", "left_semi"), span))
        shared = shared.join(crowded, "anchor", "left_anti")
    texts = with_open_fragments(docs, shared).mapInArrow(
        _open_texts(span), "anchor long, doc_id long, start int, n int, data binary")
    found = texts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(
        _repeated_windows(span), "doc_id long, start long, end long")
    return whole.union(found)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, SLICE_BYTES):
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            data = np.frombuffer((text or "").encode(), np.uint8)
            gone = covered(spans, len(data))
            runs = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), runs))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def without_repeated_bytes(docs: DataFrame, span: int = 400) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed).

    Every byte inside a ``span``-byte string that also starts anywhere else is removed, the first
    occurrence included; strings are judged on the texts as given and never cross documents. What
    is left may end inside a character. Null texts count as empty. Rows without an id are unchanged
    and not compared; a row that came twice is one document and both rows lose the same. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_spans(docs, repeated_bytes(docs, span)).mapInArrow(
        _without, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """How many bytes of every document repeat elsewhere, and a digest of what is kept."""
    kept = without_repeated_bytes(documents(spark, base))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
