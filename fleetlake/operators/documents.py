"""Catalogue documents: JSON text in and out, typing of free-form extras, and record checks.

A stored document is a flat JSON object: the declared fields of its entity plus every
extra field at the top level. Reading one back applies the model's defaults, parses
dates leniently and keeps unknown keys as extras; writing one splices the extras back to
the top level. Both directions are per-row column expressions (``from_json`` and
``to_json``), so they run inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampType,
)

from fleetlake.model import (
    DRIVE_FIELDS, DRIVE_STATES, FLC_STATES, INGEST_STATES, LOG_LEVELS, MOUNT_STATES, READER_STATUS, WORKFLOW_TYPES,
)

DRIVE_SCHEMA = StructType([
    StructField("drive_id", StringType()), StructField("car_id", StringType()),
    StructField("project_name", StringType()), StructField("cluster_id", StringType()),
    StructField("ingest_station", StringType()), StructField("logged_at", TimestampType()),
    StructField("updated_at", TimestampType()), StructField("nfs_host", StringType()),
    StructField("smb_host", StringType()), StructField("smb_share", StringType()),
    StructField("source_path", StringType()), StructField("target_path", StringType()),
    StructField("state", StringType()), StructField("flc_state", StringType()),
    StructField("tags", ArrayType(StringType())), StructField("size", LongType()),
    StructField("file_count", IntegerType()), StructField("ingest_duration", IntegerType()),
    StructField("extra", MapType(StringType(), StringType())), StructField("month", StringType()),
])

# Fields a stored drive document carries at its top level besides its extras.
DOCUMENT_FIELDS = DRIVE_FIELDS + ["month"]

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssXXX"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def iso_text(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in the session zone (UTC gives ``Z``), with a
    fraction only when the time has one."""
    whole = F.unix_micros(ts) % 1_000_000 == 0
    return F.when(whole, F.date_format(ts, ISO_SECONDS)).otherwise(F.date_format(ts, ISO_MICROS))


def lenient_timestamp(text: Column) -> Column:
    """ISO-8601 text with or without an offset, or ``yyyyMMddTHHmmss``, read as UTC."""
    return F.coalesce(F.try_to_timestamp(text), F.try_to_timestamp(text, F.lit("yyyyMMdd'T'HHmmss")))


def parse_documents(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Typed drive rows from JSON text, one document per row, with ``reason`` for lines
    that are not JSON objects (``not_object``) and null reason otherwise.

    Defaults: state ``created``, flc_state ``not_ready``, tags empty, size, file_count and
    ingest_duration 0. Keys that are not document fields become extras; non-string values
    keep their JSON text.
    """
    text = F.col(text_col)
    as_map = F.from_json(text, MapType(StringType(), StringType()))
    is_obj = F.coalesce(F.ltrim(text).startswith("{") & as_map.isNotNull(), F.lit(False))
    d = lines.withColumn("_m", F.when(is_obj, as_map)).withColumn(
        "reason", F.when(~is_obj, F.lit("not_object")))
    m = F.col("_m")

    def s(name: str) -> Column:
        return m.getItem(name)

    cols = []
    for f in DRIVE_SCHEMA.fields:
        n = f.name
        if n == "extra":
            cols.append(F.map_filter(m, lambda k, v: ~k.isin(*DOCUMENT_FIELDS)).alias("extra"))
        elif n == "tags":
            cols.append(F.coalesce(F.from_json(s("tags"), ArrayType(StringType())),
                                   F.array().cast("array<string>")).alias("tags"))
        elif isinstance(f.dataType, TimestampType):
            cols.append(lenient_timestamp(s(n)).alias(n))
        elif n in ("size", "file_count", "ingest_duration"):
            number = s(n).try_cast("decimal(38,6)").try_cast(f.dataType)  # also reads 12.0 and 1.5E9
            cols.append(F.coalesce(number, F.lit(0).cast(f.dataType)).alias(n))
        elif n == "state":
            cols.append(F.coalesce(s(n), F.lit(DRIVE_STATES[0])).alias(n))
        elif n == "flc_state":
            cols.append(F.coalesce(s(n), F.lit(FLC_STATES[0])).alias(n))
        else:
            cols.append(s(n).alias(n))
    return d.select(*cols, "reason", F.col(text_col).alias("document"))


def to_documents(df: DataFrame, key: str) -> DataFrame:
    """``(key, doc)``: each row as a flat JSON object.

    Declared columns with a non-null value are written (timestamps as ISO-8601 text in
    UTC), then every extra whose key is not a declared column, as a string.
    """
    declared = [c for c in df.columns if c != "extra"]
    times = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)}
    fields = [iso_text(F.col(c)).alias(c) if c in times else F.col(c) for c in declared]
    base = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    if "extra" not in df.columns:
        return df.select(key, base.alias("doc"))
    extras = F.map_filter(F.coalesce(F.col("extra"), F.create_map().cast("map<string,string>")),
                          lambda k, v: ~k.isin(*declared))
    head = F.expr("substring(_base, 1, length(_base) - 1)")
    tail = F.expr("substring(_ex, 2)")
    d = df.select(key, base.alias("_base"), F.to_json(extras).alias("_ex"), F.size(extras).alias("_n"))
    return d.select(key, F.when(F.col("_n") == 0, F.col("_base")).otherwise(
        F.concat(head, F.lit(","), tail)).alias("doc"))


# Typing rules for extra keys by suffix: suffix -> Spark type.
SUFFIX_TYPES = [
    ("_long", "bigint"), ("_integer", "int"), ("_int", "int"), ("_short", "smallint"), ("_byte", "tinyint"),
    ("_float", "float"), ("_double", "double"), ("_date", "timestamp"), ("_boolean", "boolean"),
    ("_bool", "boolean"), ("_keyword", "string"), ("_kw", "string"), ("_text", "string"),
]


def suffix_type(key: Column) -> Column:
    """The Spark type name given by a key's suffix, or null when it has none."""
    out = F.lit(None).cast("string")
    for suffix, t in reversed(SUFFIX_TYPES):
        out = F.when(key.endswith(suffix), F.lit(t)).otherwise(out)
    return out


def typed_text(value: Column, type_name: Column) -> Column:
    """The value converted to the named type, written back as canonical text (null when
    it does not convert)."""
    out = value
    for t in ("bigint", "int", "smallint", "tinyint", "float", "double", "boolean"):
        out = F.when(type_name == t, value.try_cast(t).cast("string")).otherwise(out)
    return F.when(type_name == "timestamp", lenient_timestamp(value).cast("string")).otherwise(out)


def extras_by_suffix(df: DataFrame, key: str) -> DataFrame:
    """Long form of typed extras: ``(key, extra key, spark_type, value_typed)`` per entry;
    keys without a typing suffix stay strings."""
    e = df.select(F.col(key), F.explode("extra").alias("k", "v"))
    t = F.coalesce(suffix_type(F.col("k")), F.lit("string"))
    return e.select(key, F.col("k").alias("key"), t.alias("spark_type"),
                    typed_text(F.col("v"), t).alias("value_typed"))


def promote_extras(df: DataFrame, keys: list[str]) -> DataFrame:
    """Wide form: one typed column per named extra key, typed by its suffix."""
    cols = []
    for k in keys:
        t = next((tn for sfx, tn in SUFFIX_TYPES if k.endswith(sfx)), "string")
        v = F.col("extra").getItem(k)
        cols.append((lenient_timestamp(v) if t == "timestamp" else v.try_cast(t)).alias(k))
    return df.select("*", *cols)


INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def infer_extra_types(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, unsuffixed extra key): ``bigint`` if every value is an integer within
    64 bits, else ``double`` if every value is a finite decimal number, else ``string``.

    Each entry is classified where it is read and only three flags per (table, key) are
    combined, so a key present in every row is a partial aggregate, not a gathered list.
    """
    out = None
    for name, df in tables.items():
        e = df.select(F.explode("extra").alias("key", "value")).filter(suffix_type(F.col("key")).isNull())
        v = F.col("value")
        is_int = v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()
        dbl = v.try_cast("double")
        is_num = v.rlike(DECIMAL_TEXT) & dbl.isNotNull() & ~F.isnan(dbl) & (F.abs(dbl) != float("inf"))
        agg = e.groupBy("key").agg(
            F.bool_and(F.coalesce(is_int, F.lit(True)) | v.isNull()).alias("_int"),
            F.bool_and(F.coalesce(is_num, F.lit(True)) | v.isNull()).alias("_num"),
            F.count("value").alias("values"), F.count_distinct("value").alias("distinct_values"),
        )
        t = F.when(F.col("_int"), "bigint").when(F.col("_num"), "double").otherwise("string")
        part = agg.select(F.lit(name).alias("table_name"), "key", t.alias("inferred_type"),
                          F.col("values").cast("bigint"), F.col("distinct_values").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _outside(c: Column, values: list[str], null_ok: bool = False) -> Column:
    bad = ~c.isin(*values)
    return F.coalesce(bad, F.lit(not null_ok))


def validation_rules(entity: str) -> tuple[Column | None, list[tuple[str, Column]]]:
    """``(doc_id, [(reason, failing condition), ...])`` for one catalogue table, in order."""
    if entity == "drives":
        return F.col("drive_id"), [
            ("empty_id", _blank(F.col("drive_id"))),
            ("bad_enum", _outside(F.col("state"), DRIVE_STATES) | _outside(F.col("flc_state"), FLC_STATES)),
        ]
    if entity == "readers":
        return F.col("reader_id"), [
            ("empty_id", _blank(F.col("reader_id")) | _blank(F.col("hostname")) | _blank(F.col("device"))),
            ("bad_enum", _outside(F.col("status"), READER_STATUS) | _outside(F.col("ingest_state"), INGEST_STATES)
             | _outside(F.col("mount_state"), MOUNT_STATES, null_ok=True)),
        ]
    if entity == "cartridges":
        return F.col("cartridge_id"), [
            ("empty_id", _blank(F.col("cartridge_id")) | _blank(F.col("ingest_station")) | _blank(F.col("device"))),
            ("bad_enum", _outside(F.col("workflow_type"), WORKFLOW_TYPES)
             | _outside(F.col("ingest_state"), INGEST_STATES)),
            ("bad_usage", F.coalesce(F.isnan(F.col("usage")), F.lit(False))),
        ]
    if entity == "journal":
        return None, [
            ("empty_id", _blank(F.col("ingest_station"))),
            ("bad_enum", _outside(F.col("log_level"), LOG_LEVELS)),
        ]
    raise ValueError(f"no validation rules for {entity!r}")


def validate(df: DataFrame, entity: str) -> DataFrame:
    """Every row with ``entity``, ``doc_id`` and the first failing rule as ``reason``
    (null when valid); the original columns follow so valid and rejected rows can be
    written on."""
    doc_id, rules = validation_rules(entity)
    reason = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    did = (doc_id if doc_id is not None else F.lit(None)).cast("string")
    return df.select(F.lit(entity).alias("entity"), did.alias("doc_id"), reason.alias("reason"), "*")
