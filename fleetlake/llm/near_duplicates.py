"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct word shingles. One hash of every shingle is enough for
a whole signature: the hash's leading bits choose a bin and each bin keeps its least value.
Bins left empty copy a filled one, chosen by hashing the bin and the attempt ("optimal
densification"), so that two documents copy alike. Consecutive bins form bands; documents that
agree in a band are candidates. A bucket is never paired out: it gives links from two of its
members (the lowest id, and another that differs by band) to all others, so its links grow
with its size and not with its square. Candidates are then confirmed on their full sets.

Members that a star's centre does not resemble may still resemble each other. Buckets whose
members are not yet all connected are dealt into stars again, around a new centre, for as long as
most pairs turn out to be links. Stars connect large groups cheaply but miss small ones, so an
exact join follows. With all shingles in one order, rare ones first, two sets that resemble each
other share several of their first few; documents of different components that do are compared, unless
the places of those shingles in both sets leave too few others to share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.filters import build_filters
from fleetlake.llm.tables import documents, stored
from fleetlake.llm.text import LOWER_BLANK_SPACES, MIX, by_size, rolling_hash, split_words

BINS = 128
ROWS_PER_BAND = 4
FREQUENCY_CELLS = 1 << 21
COMMON = 4
SHARED_OF = 100
FILTER_BLOCKS = 1 << 21  # of 8 bytes


def by_owner(order: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """``order`` with what belongs to one text put together; small numbers are sorted by their digits."""
    owner = owner.astype(np.min_scalar_type(int(owner.max(initial=0))))
    return order[np.argsort(owner[order], kind="stable")]


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted by text and hash, with each one's text.

    A text with fewer words than a shingle has is one shingle; one without words has none.
    """
    split = split_words(texts, LOWER_BLANK_SPACES)
    hashes, rows = split.hashes(), split.rows
    shingles = rolling_hash(hashes, words)
    whole = rows[:len(shingles)] == rows[words - 1:]
    shingles, owner = shingles[whole], rows[:len(shingles)][whole]
    for row in np.flatnonzero((split.counts > 0) & (split.counts < words)):
        own = hashes[split.ends[row] - split.counts[row]:split.ends[row]]
        shingles = np.append(shingles, rolling_hash(own, len(own)) + np.uint64(len(own)))
        owner = np.append(owner, row)
    shingles = (shingles ^ (shingles >> np.uint64(32))) * MIX
    order = by_owner(np.argsort(shingles), owner)
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], owner[new]


def signatures(shingles: np.ndarray, owner: np.ndarray, n: int, bins: int) -> np.ndarray:
    """One row of ``bins`` least hashes per text; texts without shingles get zeros."""
    shift = np.uint64(64 - int(bins).bit_length() + 1)
    cell = owner * bins + (shingles >> shift).astype(np.int64)
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]  # shingles are sorted, so a bin's first is its least
    flat, filled = np.zeros(n * bins, np.uint64), np.zeros(n * bins, bool)
    flat[cell[first]], filled[cell[first]] = shingles[first], True
    out, filled = flat.reshape(n, bins), filled.reshape(n, bins)
    source, has = out.copy(), filled.copy()
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        pick = (column.astype(np.uint64) * np.uint64(0x100000001B3) + np.uint64(attempt)) * MIX
        pick = (pick >> shift).astype(np.int64)
        found = has[row, pick]
        out[row[found], column[found]] = source[row[found], pick[found]]
        row, column = row[~found], column[~found]
    return out


def _sketch(words: int, bins: int, band: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 4 << 20):
            shingles, owner = shingle_sets(batch["text"], words)
            counts = np.bincount(owner, minlength=batch.num_rows)
            signature = signatures(shingles, owner, batch.num_rows, bins)
            keys = np.zeros((batch.num_rows, bins // band), np.uint64)
            for i in range(band):
                keys = (keys ^ signature[:, i::band]) * (MIX + np.uint64(2 * i))
                keys ^= keys >> np.uint64(31)
            keys += np.arange(bins // band, dtype=np.uint64)
            total, mixed = np.zeros(batch.num_rows, np.uint64), np.zeros(batch.num_rows, np.uint64)
            np.add.at(total, owner, shingles)
            np.add.at(mixed, owner, (shingles ^ (shingles >> np.uint64(29))) * MIX)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), bins // band)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts), pa.array(total.view(np.int64)), pa.array(mixed.view(np.int64)),
                 keys.cast(pa.list_(pa.int64()))], ["doc_id", "n_shingles", "sum1", "sum2", "bands"])
    return run


def _resembles(words: int, percent: int):
    """Pairs of texts whose sets' intersection is at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(by_size([batch], 4 << 20, "text_a"), 4 << 20, "text_b"):
                coded = part["text_a"].dictionary_encode()  # a centre's text is repeated for its members
                a, a_row = shingle_sets(coded.dictionary, words)
                b, b_row = shingle_sets(part["text_b"], words)
                starts = np.searchsorted(a_row, np.arange(len(coded.dictionary) + 1))
                ends = np.searchsorted(b_row, np.arange(part.num_rows + 1))
                keep = np.zeros(part.num_rows, bool)
                for i, k in enumerate(coded.indices.to_pylist()):
                    x, y = a[starts[k]:starts[k + 1]], b[ends[i]:ends[i + 1]]
                    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)) or not len(x):
                        continue
                    at = np.searchsorted(x, y)
                    both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                    keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
                yield part.filter(pa.array(keep)).select(["a", "b"])
    return run


def _confirmed(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    named = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    named = named.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return named.select("a", "b", "text_a", "text_b").mapInArrow(_resembles(words, percent), "a long, b long")


def _stars(placed: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs of a few centres of each bucket with its members in other components.

    Pairs whose sizes alone rule the similarity out are left out.
    """
    member = F.struct("doc", "component", "n_shingles")
    if turn == 0:
        # Not drawn by bucket: the many buckets of one group then name the same pairs.
        centres = [F.min(member), F.min_by(member, F.xxhash64("doc"))]
    else:
        # Drawn by component, so that one document left beside a large group is soon the centre
        # and is then compared with all of the bucket.
        centres = [F.min_by(member, F.xxhash64("component", "bucket", F.lit(turn)))]
    centres = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                           F.array_distinct(F.array(*centres)).alias("centres"))
    centres = centres.filter("low < high").select("bucket", F.explode("centres").alias("centre"))
    sizes = F.col("n_shingles"), F.col("centre.n_shingles")
    close = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    return placed.join(centres, "bucket").filter("component <> centre.component").filter(close).select(
        F.least("doc", "centre.doc").alias("a"), F.greatest("doc", "centre.doc").alias("b")).distinct()


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(FREQUENCY_CELLS)).astype(np.int32)


def _cell_counts(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_CELLS, np.int64)
        for batch in by_size(batches, 4 << 20):
            np.add.at(counts, _cells(shingle_sets(batch["text"], words)[0]), 1)
        cells = np.flatnonzero(counts >= COMMON)  # the others count as rare
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts[cells])], ["cell", "n"])
    return run


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each cell are, as the logarithm of their number.

    Shingles are dealt into a fixed number of cells, so the table does not grow with the documents.
    It only sets the order of shingles, which any pair of texts shares, and so need not be exact.
    """
    cells = docs.select("text").mapInArrow(_cell_counts(words), "cell int, n long").groupBy("cell").agg(
        F.least(F.floor(4 * F.log2(F.sum("n"))), F.lit(255)).cast("short").alias("level")).filter("level > 0").toArrow()
    levels = np.zeros(FREQUENCY_CELLS, np.uint8)
    levels[cells["cell"].to_numpy()] = cells["level"].to_numpy()
    return levels


def _rare_shingles(words: int, percent: int, levels: Broadcast, shared: Broadcast | None):
    """The first shingles of each text, rare ones first: as many as it takes for any set that
    resembles the text's to have 1 in ``SHARED_OF`` of them, and one more.

    Beside a larger set fewer are enough, as more of a smaller set has to be shared; these are
    ``leading``. With ``shared`` only shingles that it may hold are returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 4 << 20):
            shingles, owner = shingle_sets(batch["text"], words)
            sums = np.zeros(batch.num_rows, np.uint64)
            np.add.at(sums, owner, shingles)
            order = by_owner(np.argsort(levels.value[_cells(shingles)], kind="stable"), owner)
            shingles = shingles[order]
            n = np.bincount(owner, minlength=batch.num_rows)
            place = np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
            more = n + n // SHARED_OF
            first = place <= (more - -(-percent * n // 100))[owner]
            leading = place <= (more - -(-2 * percent * n // (100 + percent)))[owner]
            if shared is not None:
                first &= shared.value.has(shingles)
            own = owner[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[first].view(np.int64)), batch["doc"].take(pa.array(own)), pa.array(sums[own].view(np.int64)),
                 pa.array(n[own].astype(np.int32)), pa.array(place[first].astype(np.int32)), pa.array(leading[first])],
                ["shingle", "doc", "set", "n", "place", "leading"])
    return run


def _pairs_left(docs: DataFrame, placed: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs of documents in different components that can still resemble each other.

    ``placed`` has the ``doc`` and ``component`` of each document to compare.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")
    context, schema = docs.sparkSession.sparkContext, "shingle long, doc long, set long, n int, place int, leading boolean"
    levels = context.broadcast(_frequencies(docs, words))

    # Most shingles belong to one set only. Two numbers a shingle tell which do not, and the texts
    # are read again for those.
    mixed = texts.mapInArrow(_rare_shingles(words, percent, levels, None), schema).groupBy("shingle").agg(
        F.min("set").alias("low"), F.max("set").alias("high"), F.bool_or("leading").alias("leading"))
    mixed = stored(mixed.filter("low < high and leading").select("shingle"), "shared_shingles")
    filters = build_filters(mixed.select(F.lit(0).alias("shard"), F.col("shingle").alias("hash")), FILTER_BLOCKS)
    if not filters:
        return placed.select(F.col("doc").alias("a"), F.col("doc").alias("b")).filter("false")
    rare = texts.mapInArrow(_rare_shingles(words, percent, levels, context.broadcast(filters[0])), schema).drop("set")
    rare = stored(rare.join(placed, "doc"), "rare_shingles")

    # Members of one component need no comparison with each other, so those of the largest one of
    # each shingle meet only the others.
    sizes = rare.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                           F.count("*").alias("components")).filter("components > 1").select("shingle", "largest")
    rare = rare.join(largest, "shingle").withColumn("outside", F.expr("component <> largest")).drop("largest")
    smaller, larger = rare.filter("leading").alias("a"), rare.alias("b")
    needed = F.expr(f"1 + a.n div {SHARED_OF}")
    enough = (100 + percent) * (F.expr("least(a.n - a.place, b.n - b.place)") + needed - 1) >= percent * F.expr("a.n + b.n")
    ordered = F.expr("a.shingle = b.shingle and a.component <> b.component and (a.n < b.n or a.n = b.n and a.doc < b.doc)")
    overlap = F.ceil(percent * F.expr("a.n + b.n") / (100 + percent))
    found = [one.join(other, ordered & enough).select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b"), F.least(needed, overlap).alias("needed"))
             for one, other in ((smaller.filter("outside"), larger), (smaller.filter("not outside"), larger.filter("outside")))]
    pairs = found[0].union(found[1]).groupBy("a", "b", "needed").count().filter("count >= needed")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _joined(groups: DataFrame | None, links: DataFrame) -> DataFrame:
    return connected_components(links if groups is None else links.union(groups.toDF("a", "b")))


def _placed(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``members`` with the component of each ``doc``, which is its own id until it is linked."""
    if groups is None:
        return members.withColumn("component", F.col("doc"))
    return members.join(groups.toDF("doc", "component"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets' intersection is at least ``percent`` % of the union;
    ``component_id`` is the least id reachable over links and ``kept`` marks that document.
    Texts without words (null, empty, only blanks) link with nothing. Documents with a null id
    are kept and have no component. Repeated rows of one id come back as often as they came,
    alike. Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    sketch = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sketch(shingle_words, BINS, ROWS_PER_BAND),
        "doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>")
    sketch = stored(sketch, "signatures")
    known = sketch.filter("doc_id is not null and n_shingles > 0")

    # Of equal sets only the document with the least id goes on.
    same = ["n_shingles", "sum1", "sum2"]
    sets = known.groupBy(*same).agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("first"))
    members = sets.select(F.col("first").alias("doc"), "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = stored(members.join(shared, "bucket"), "buckets")

    alone = sets.select(F.col("first").alias("doc"))
    tested, groups, turn, linking = None, None, 0, True
    while linking:
        pairs = _stars(_placed(members, groups), turn, percent)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, "candidates")
        links = stored(_confirmed(docs, pairs, shingle_words, percent), "links")
        tested = pairs if tested is None else tested.union(pairs)
        found = links.count()
        groups = _joined(groups, links) if found else groups
        linking = found and 2 * found >= pairs.count()
        turn += 1
    pairs = _pairs_left(docs, _placed(alone, groups), shingle_words, percent)
    pairs = stored(pairs.join(tested, ["a", "b"], "left_anti"), "candidates")
    links = stored(_confirmed(docs, pairs, shingle_words, percent), "links")
    groups = groups if links.isEmpty() else _joined(groups, links)
    first = known.select("doc_id", *same).distinct().join(sets.select("first", *same), same).select("doc_id", "first")
    if groups is not None:
        first = first.join(groups.toDF("first", "component"), "first", "left").select(
            "doc_id", F.coalesce("component", "first").alias("first"))
    component = F.coalesce("first", "doc_id")
    return sketch.select("doc_id", "n_shingles").join(first, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents, compared by shingles of two words."""
    return near_duplicate_groups(documents(spark, base), shingle_words=2)
