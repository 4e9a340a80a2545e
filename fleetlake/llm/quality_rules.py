"""Quality rules on texts and on the lines that documents of one host share.

The first rules look at one text: too few words, or too much of it said twice. The others look
across documents. Lines are compared by a hash of their normalised form; a line that stands in more
documents of a host than the limit (menus, notices, footers) is removed from all of them, and a
document that loses most of its text that way is rejected. All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored
from fleetlake.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
BLANKS = "\t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
MAX_DOCUMENTS = 10  # of one host that may share a line
MIN_LEFT_PERCENT = 50  # of its characters that a document must keep


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words between blanks, as they stand; none for null."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS)), " "), lambda word: word != "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of words that occurs at least twice.

    Windows whose hashes all differ are different, which settles most texts. Those of the others are
    sorted with their places, so that equal ones come to lie side by side.
    """
    def each_start(own: Column, use: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(own) - window), use)

    def repeats(own: Column) -> Column:
        hashes = each_start(own, lambda at: F.xxhash64(*[own[at + i] for i in range(window)]))
        return F.size(F.array_distinct(hashes)) <= F.size(own) - window

    def starts(ordered: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(1), F.size(ordered) - 1), lambda i: F.when(
            ordered[i - 1]["text"] == ordered[i]["text"], F.array(ordered[i - 1]["at"], ordered[i]["at"])))
        return F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))

    def covered(own: Column) -> Column:
        windows = each_start(own, lambda at: F.struct(F.concat_ws(" ", *[own[at + i] for i in range(window)]).alias("text"), at.alias("at")))
        found = _with(F.sort_array(windows), starts)
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda at: F.array(*[at + i for i in range(window)])))))

    return _with(words, lambda own: F.when((F.size(own) > window) & repeats(own), covered(own)).otherwise(0))


def text_statistics(text: Column) -> Column:
    """Counts of one text as a struct: words, their characters, symbols, lines and words said again."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^ {BLANKS}]"))
    counts = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _with(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"))
    return _with(words_of(text), counts)


def _lines(text: Column) -> Column:
    """Normalised lines in order: small letters, every number a zero, no blanks around."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[0-9]+", "0")
    return F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" " + BLANKS)))


def common_lines(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``host``, ``line`` (hash) and ``documents`` of each line that too many documents of a host have."""
    lines = F.array_distinct(F.filter(_lines(F.col("text")), lambda line: line != ""))
    return docs.select(F.col(host).alias("host"), F.explode(F.transform(lines, lambda line: F.xxhash64(line))).alias("line")).groupBy(
        "host", "line").agg(F.count("*").alias("documents")).filter(F.col("documents") > max_documents)


def without_common_lines(docs: DataFrame, common: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` with the ``common`` lines taken out of ``text``, and ``n_lines_removed`` and ``n_chars_removed``.

    Other columns pass through, but for any named like the two counts. Null texts stay null. A null
    host is a host like any other. Every row counts as a document of its own when lines are counted;
    rows that are alike lose the same lines.
    """
    docs = docs.drop("n_lines_removed", "n_chars_removed")
    own = [F.col("doc_id").alias("_id"), F.col(host).alias("_host"), F.xxhash64("text").alias("_text")]
    lines = docs.select(*own, F.posexplode(_lines(F.col("text"))).alias("at", "text")).filter("text <> ''").select(
        "_id", "_host", "_text", "at", F.xxhash64("text").alias("_line"), F.length("text").alias("chars"))
    found = lines.join(common.select("host", "line"), F.col("_host").eqNullSafe(F.col("host")) & (F.col("_line") == F.col("line")))
    gone = found.groupBy("_id", "_host", "_text").agg(F.collect_set(F.struct("at", "chars")).alias("_gone"))

    def kept_lines(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone.at"))
        return F.array_join(F.transform(kept, lambda at: lines[at]), "\n")

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col(host).eqNullSafe(F.col("_host")) & (F.col("_own") == F.col("_text"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(_with(F.split("text", "\n"), kept_lines))
    # The hash is a column before the join, so that texts travel only where they are asked for.
    return docs.withColumn("_own", F.xxhash64("text")).join(gone, same, "left").select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_lines_removed"),
        F.aggregate(F.coalesce(F.col("_gone.chars"), F.array().cast("array<int>")), F.lit(0).cast("long"),
                    lambda total, chars: total + chars).alias("n_chars_removed"))


def apply_quality_rules(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
                        min_left_percent: int = MIN_LEFT_PERCENT) -> DataFrame:
    """``docs`` without common lines, with the statistics of the whole texts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are short or repeat themselves; ``kept`` documents did not fail
    and keep at least ``min_left_percent`` of their characters. Null texts have no words and fail. Columns
    of ``docs`` that have the name of a result are replaced. An empty table gives an empty result.
    """
    docs = docs.withColumn("_statistics", text_statistics(F.col("text")))
    names = docs.schema["_statistics"].dataType.names
    docs = docs.withColumns({name: F.col(f"_statistics.{name}") for name in names}).drop("_statistics")
    common = stored(common_lines(docs, host, max_documents), "common_lines")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = 100 * F.col("n_chars_removed") <= (100 - min_left_percent) * F.col("_length")
    docs = without_common_lines(docs.withColumn("_length", F.length("text")), common, host)
    return docs.withColumn("base_failed", failed).withColumn("kept", ~failed & left).drop("_length")


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict of every document, with the lines of each source compared."""
    return apply_quality_rules(read_table(spark, base, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines_removed", "n_chars_removed")
