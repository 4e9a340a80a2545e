"""Words of whole columns of text as arrays of numbers, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x09\x0a\x0b\x0c\x0d"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BLANK_SPACES = bytes(32 if c in SPACES else c for c in range(256))
LOWER_BLANK_SPACES = bytes(BLANK_SPACES[c] for c in LOWER)
# After lower-casing A-Z, words are runs of digits, a-z and everything beyond ASCII.
ALPHANUMERIC = bytes(LOWER[c] if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of several texts: vocabulary codes in reading order, and how many each text has."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.counts)

    @property
    def rows(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, the same for the same word everywhere."""
        if not len(self.codes):
            return np.zeros(0, np.uint64)
        own = pd.util.hash_array(np.asarray(self.vocabulary.to_pylist(), dtype=object), categorize=False)
        return own[self.codes]


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset of each; null counts as empty."""
    texts = texts.fill_null("")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return (data.to_pybytes()[at[0]:at[-1]] if data is not None else b""), at - at[0]


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Words between blanks, after each byte is replaced as ``table`` says."""
    data, at = text_bytes(texts)
    plain = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data.translate(table)))
    lists = pc.ascii_split_whitespace(plain)
    words = lists.flatten()
    filled = pc.not_equal(words, "")
    rows = np.repeat(np.arange(len(plain)), pc.list_value_length(lists).to_numpy())
    rows = rows[filled.to_numpy(zero_copy_only=False)]
    coded = words.filter(filled).dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, np.bincount(rows, minlength=len(plain)))


def by_size(batches: Iterator[pa.RecordBatch], size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``size`` bytes of text, never less than a row.

    After the last one, Arrow gives back what it keeps for later: a Python worker stays, and the next
    task in it may do other work.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()


def rolling_hash(symbols: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive symbols, joined from runs of doubling length."""
    if len(symbols) < k:
        return np.zeros(0, np.uint64)
    run, size = symbols, 1
    out, have = None, 0
    while True:
        if k & size:
            if out is None:
                out, have = run, size
            else:
                out = out[:len(run) - have] * (MIX + np.uint64(2 * size)) + run[have:]
                out ^= out >> np.uint64(29)
                have += size
        if 2 * size > k:
            return out[:len(symbols) - k + 1]
        run = run[:-size] * (MIX + np.uint64(4 * size)) + run[size:]
        run ^= run >> np.uint64(31)
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values
