"""Bulk changes to catalogue tables as pure functions ``(table, requests) -> (table, outcomes)``.

A request names an entity, a document id, an operation, a ``fields`` map (a key mapped to
null means "set to null", or for ``remove_field`` names the field to drop) and, for tag
operations, a ``tags`` list. Outcomes are ``ok``, ``not_found``, ``protected``,
``invalid`` or ``conflict``; a refused request changes nothing.

When several requests hit one id they apply in ``seq`` order, each seeing the previous
ones. That order matters only through three things, each computed set-at-a-time:

* existence: a document is gone for every request after the first delete of it;
* fields: each field ends with the value of the last accepted request that set it, so
  requests are exploded to ``(id, field)`` events and reduced with ``max_by(.., seq)``;
* tags: appends and removals do not commute, so they are folded per id in ``seq`` order
  with the ``aggregate`` higher-order function over that id's tag edits only.

Everything shuffles on the document id; no request passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from fleetlake.model import DRIVE_FIELDS, DRIVE_PROTECTED, DRIVE_STATES, VERSION_KEY_FIELDS
from fleetlake.operators.current import latest

STAMPING_OPS = ["patch", "set_fields", "add_tags", "remove_tags", "set_state"]


def _lit_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def keys_of(fields: Column) -> Column:
    """The field names of a request, empty when it has none."""
    return F.coalesce(F.map_keys(fields), F.array().cast("array<string>"))


def any_protected(fields: Column, protected: list[str]) -> Column:
    """Whether a request names any protected field."""
    return F.arrays_overlap(keys_of(fields), _lit_array(protected)) & (F.size(keys_of(fields)) > 0)


def typed(value: Column, dtype: DataType) -> Column:
    """Text to a column type; null when it does not convert. Lists and maps are read as
    JSON text."""
    if isinstance(dtype, (ArrayType, MapType)):
        return F.from_json(value, dtype)
    return value.try_cast(dtype)


def bad_casts(fields: Column, schema: dict[str, DataType]) -> Column:
    """True when a given declared field has a value that does not convert to its type."""
    bad = F.lit(False)
    for name, dtype in schema.items():
        v = fields.getItem(name)
        bad = bad | (v.isNotNull() & typed(v, dtype).isNull())
    return bad


def with_current(requests: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """Requests with ``_found`` and the current document's columns prefixed ``old_``."""
    old = docs.select(F.col(key).alias("doc_id"), *[F.col(c).alias(f"old_{c}") for c in docs.columns if c != key],
                      F.lit(True).alias("_found"))
    return requests.join(old, "doc_id", "left").withColumn("_found", F.coalesce("_found", F.lit(False)))


def drive_outcome(op: Column, fields: Column, found: Column, check_state_first: bool,
                  schema: dict[str, DataType]) -> Column:
    """Outcome of a drive request: not_found, invalid, protected or ok."""
    state = fields.getItem("state")
    bad_state = (op == "set_state") & (state.isNull() | ~state.isin(*DRIVE_STATES))
    new_key = F.coalesce(F.map_contains_key(fields, F.lit("drive_id")), F.lit(False))
    invalid = bad_state | ((op == "patch") & (new_key | bad_casts(fields, schema)))
    protected = op.isin("set_fields", "remove_field") & any_protected(fields, DRIVE_PROTECTED)
    known = op.isin("patch", "set_fields", "remove_field", "add_tags", "remove_tags", "set_state", "delete")
    out = F.when(~found, "not_found").when(~known, "invalid").when(protected, "protected").when(
        invalid, "invalid").otherwise("ok")
    if check_state_first:
        out = F.when(bad_state, "invalid").otherwise(out)
    return out


def field_events(ok_requests: DataFrame, declared: list[str]) -> DataFrame:
    """``(doc_id, seq, name, value, removed, declared)`` for every field an accepted request touches."""
    e = ok_requests.filter(F.col("op").isin("patch", "set_fields", "remove_field", "set_state")).select(
        "doc_id", "seq", "op", F.explode(F.col("fields")).alias("name", "value"))
    e = e.filter((F.col("op") != "set_state") | (F.col("name") == "state"))
    return e.select(
        "doc_id", "seq", "name",
        F.when(F.col("op") == "remove_field", F.lit(None).cast("string")).otherwise(F.col("value")).alias("value"),
        (F.col("op") == "remove_field").alias("removed"),
        F.col("name").isin(*declared).alias("declared"),
    )


def last_values(events: DataFrame) -> DataFrame:
    """Per id: map of declared field -> last text value, and map of extra key -> last
    (value, removed) change."""
    last = events.groupBy("doc_id", "name", "declared").agg(
        F.max_by(F.struct("value", "removed"), "seq").alias("v"))
    return last.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("declared"), F.struct("name", F.col("v.value"))))).alias("_set"),
        F.map_from_entries(F.collect_list(F.when(~F.col("declared"), F.struct("name", "v")))).alias("_extra"),
    )


def fold_tags(old: Column, edits: Column) -> Column:
    """Apply ``(seq, op, tags)`` edits sorted by seq: append keeping duplicates, remove every
    element equal to a given tag while keeping other duplicates, or (patch) replace them all."""
    def step(acc, x):
        gone = F.coalesce(x["tags"], F.array().cast("array<string>"))
        return F.when(x["op"] == "add_tags", F.concat(acc, gone)).when(x["op"] == "patch", gone).otherwise(
            F.filter(acc, lambda t: ~F.coalesce(F.array_contains(gone, t), F.lit(False))))
    return F.aggregate(edits, F.coalesce(old, F.array().cast("array<string>")), step)


def add_tags(old: Column, new: Column) -> Column:
    """Tags followed by the new ones, duplicates kept."""
    return F.concat(F.coalesce(old, F.array().cast("array<string>")), F.coalesce(new, F.array().cast("array<string>")))


def remove_tags(old: Column, gone: Column) -> Column:
    """Tags without any element equal to a removed one."""
    g = F.coalesce(gone, F.array().cast("array<string>"))
    return F.filter(F.coalesce(old, F.array().cast("array<string>")),
                    lambda t: ~F.coalesce(F.array_contains(g, t), F.lit(False)))


def put_extras(extra: Column, changes: Column) -> Column:
    """Extras with ``changes`` (key -> struct(value, removed)) applied."""
    ch = F.coalesce(changes, F.create_map().cast("map<string,struct<value:string,removed:boolean>>"))
    base = F.map_filter(F.coalesce(extra, F.create_map().cast("map<string,string>")),
                        lambda k, v: ~F.map_contains_key(ch, k))
    added = F.transform_values(F.map_filter(ch, lambda k, v: ~v["removed"]), lambda k, v: v["value"])
    return F.map_concat(base, added)


def apply_drive_changes(drives: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply drive requests in ``seq`` order per id; returns (new catalogue, outcomes).

    ``drives`` holds one current row per drive.
    """
    schema = {f.name: f.dataType for f in drives.schema.fields if f.name in DRIVE_FIELDS and f.name != "drive_id"}
    reqs = requests.filter(F.col("entity") == "drive")
    first_delete = reqs.filter(F.col("op") == "delete").groupBy("doc_id").agg(F.min("seq").alias("_del"))
    present = drives.select(F.col("drive_id").alias("doc_id"), F.lit(True).alias("_exists"))
    r = reqs.join(present, "doc_id", "left").join(first_delete, "doc_id", "left")
    alive = F.coalesce(F.col("_exists"), F.lit(False)) & (F.col("_del").isNull() | (F.col("seq") <= F.col("_del")))
    r = r.withColumn("outcome", drive_outcome(F.col("op"), F.col("fields"), alive, False, schema))
    outcomes = r.select("seq", "doc_id", "op", "outcome")

    ok = r.filter(F.col("outcome") == "ok")
    vals = last_values(field_events(ok, list(schema)))
    patched = (F.col("op") == "patch") & F.map_contains_key("fields", F.lit("tags"))
    given = F.when(patched, typed(F.col("fields").getItem("tags"), ArrayType(StringType()))).otherwise(F.col("tags"))
    tag_edits = ok.filter(F.col("op").isin("add_tags", "remove_tags") | patched).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "op", given.alias("tags")))).alias("_tags"))
    stamp = ok.filter(F.col("op").isin(*STAMPING_OPS)).groupBy("doc_id").agg(
        F.max_by("requested_at", "seq").alias("_stamp"))
    deleted = ok.filter(F.col("op") == "delete").select("doc_id").distinct()

    d = drives.join(deleted, drives.drive_id == deleted.doc_id, "left_anti")
    d = (d.join(vals.withColumnRenamed("doc_id", "drive_id"), "drive_id", "left")
         .join(tag_edits.withColumnRenamed("doc_id", "drive_id"), "drive_id", "left")
         .join(stamp.withColumnRenamed("doc_id", "drive_id"), "drive_id", "left"))
    cols = []
    for c in drives.columns:
        if c in schema and c not in ("tags", "updated_at"):
            cols.append(F.when(F.map_contains_key(F.coalesce("_set", F.create_map().cast("map<string,string>")), F.lit(c)),
                               typed(F.col("_set").getItem(c), schema[c])).otherwise(F.col(c)).alias(c))
        elif c == "tags":
            cols.append(F.when(F.col("_tags").isNotNull(), fold_tags(F.col("tags"), F.col("_tags"))).otherwise(
                F.col("tags")).alias("tags"))
        elif c == "updated_at":
            cols.append(F.coalesce("_stamp", "updated_at").alias("updated_at"))
        elif c == "extra":
            cols.append(F.when(F.size("_extra") > 0, put_extras(F.col("extra"), F.col("_extra"))).otherwise(
                F.col("extra")).alias("extra"))
        else:
            cols.append(F.col(c))
    return d.select(*cols), outcomes


def single_drive_requests(drives: DataFrame, requests: DataFrame, op: str) -> DataFrame:
    """Requests of one operation, each joined alone to the current drive row."""
    reqs = requests.filter((F.col("entity") == "drive") & (F.col("op") == op))
    return with_current(reqs, drives, "drive_id")


def patch(drives: DataFrame, requests: DataFrame) -> DataFrame:
    """Overwrite given declared fields (text converted to the column type) and stamp."""
    schema = {f.name: f.dataType for f in drives.schema.fields if f.name in DRIVE_FIELDS and f.name != "drive_id"}
    r = single_drive_requests(drives, requests, "patch")
    r = r.withColumn("outcome", drive_outcome(F.col("op"), F.col("fields"), F.col("_found"), False, schema))
    ok = F.col("outcome") == "ok"

    def new(c):
        given = F.map_contains_key(F.col("fields"), F.lit(c))
        return F.when(ok, F.when(given, typed(F.col("fields").getItem(c), schema[c])).otherwise(F.col(f"old_{c}")))
    return r.select("seq", "doc_id", "outcome", new("size").alias("size"),
                    new("ingest_duration").alias("ingest_duration"),
                    F.when(ok, F.col("requested_at")).alias("updated_at"))


def set_fields(drives: DataFrame, requests: DataFrame) -> DataFrame:
    """Set unprotected fields; any protected key refuses the whole request; others go to extra."""
    r = single_drive_requests(drives, requests, "set_fields")
    r = r.withColumn("outcome", F.when(~F.col("_found"), "not_found").when(
        any_protected(F.col("fields"), DRIVE_PROTECTED), "protected").otherwise("ok"))
    ok = F.col("outcome") == "ok"
    f = F.col("fields")

    def declared(c):
        return F.when(ok, F.when(F.map_contains_key(f, F.lit(c)), f.getItem(c)).otherwise(F.col(f"old_{c}")))
    extras = F.map_filter(f, lambda k, v: ~k.isin(*DRIVE_FIELDS))
    new_extra = F.map_concat(
        F.map_filter(F.coalesce("old_extra", F.create_map().cast("map<string,string>")),
                     lambda k, v: ~F.map_contains_key(extras, k)), extras)
    return r.select("seq", "doc_id", "outcome", declared("flc_state").alias("flc_state"),
                    declared("ingest_station").alias("ingest_station"), F.when(ok, new_extra).alias("extra"))


def remove_field(drives: DataFrame, requests: DataFrame) -> DataFrame:
    """Drop an unprotected field: remove the extra key or null the column; no stamp."""
    r = single_drive_requests(drives, requests, "remove_field")
    r = r.withColumn("outcome", F.when(~F.col("_found"), "not_found").when(
        any_protected(F.col("fields"), DRIVE_PROTECTED), "protected").otherwise("ok"))
    ok = F.col("outcome") == "ok"
    gone = keys_of(F.col("fields"))
    new_extra = F.map_filter(F.coalesce("old_extra", F.create_map().cast("map<string,string>")),
                             lambda k, v: ~F.array_contains(gone, k))
    return r.select("seq", "doc_id", "outcome", F.when(ok, new_extra).alias("extra"),
                    F.when(ok, F.col("old_updated_at")).alias("updated_at"))


def tag_change(drives: DataFrame, requests: DataFrame, op: str) -> DataFrame:
    """Add-tags or remove-tags requests, each applied alone to the current drive."""
    r = single_drive_requests(drives, requests, op)
    r = r.withColumn("outcome", F.when(F.col("_found"), "ok").otherwise("not_found"))
    new = add_tags(F.col("old_tags"), F.col("tags")) if op == "add_tags" else remove_tags(F.col("old_tags"), F.col("tags"))
    return r.select("seq", "doc_id", "outcome", F.when(F.col("_found"), new).alias("tags"))


def set_state(drives: DataFrame, requests: DataFrame, states: list[str] = DRIVE_STATES) -> DataFrame:
    """Enum check first, then existence; accepted requests set the state and stamp."""
    r = single_drive_requests(drives, requests, "set_state")
    s = F.col("fields").getItem("state")
    r = r.withColumn("outcome", F.when(s.isNull() | ~s.isin(*states), "invalid").when(
        ~F.col("_found"), "not_found").otherwise("ok"))
    return r.select("seq", "doc_id", "outcome", F.when(F.col("outcome") == "ok", s).alias("state"))


def delete_by_id(tables: dict[str, tuple[DataFrame, str]], requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete every row of each requested id, no cascade; one outcome per request."""
    outs = None
    reduced = {}
    for entity, (df, key) in tables.items():
        reqs = requests.filter((F.col("op") == "delete") & (F.col("entity") == entity))
        named = reqs.select(F.col("doc_id").alias(key)).distinct()
        counts = df.join(named, key, "left_semi").groupBy(F.col(key).alias("doc_id")).agg(
            F.count(F.lit(1)).alias("rows_removed"))
        o = reqs.join(counts, "doc_id", "left").select(
            "seq", "entity", "doc_id",
            F.when(F.col("rows_removed").isNotNull(), "ok").otherwise("not_found").alias("outcome"),
            F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"))
        outs = o if outs is None else outs.unionByName(o)
        reduced[entity] = df.join(reqs.select(F.col("doc_id").alias(key)), key, "left_anti")
    return reduced, outs


def delete_children(children: DataFrame, parent_key: str, parent_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete one level of children of the given parents; count per parent (0 allowed)."""
    ids = parent_ids.select(F.col("doc_id").alias(parent_key)).distinct()
    counts = children.join(ids, parent_key, "left_semi").groupBy(parent_key).agg(F.count(F.lit(1)).alias("deleted"))
    report = ids.join(counts, parent_key, "left").select(
        parent_key, F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted"))
    return children.join(ids, parent_key, "left_anti"), report


def delete_where(df: DataFrame, pred: Column) -> DataFrame:
    """Rows for which the predicate is not true (a null predicate keeps the row)."""
    return df.filter(~F.coalesce(pred, F.lit(False)))


def ordered_last(value: Column, given: Column, key: str = "doc_id") -> Column:
    """Running last given value per key in seq order (null until one is given)."""
    w = Window.partitionBy(key).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(F.when(given, value), ignorenulls=True).over(w)


def update_versions(versions: DataFrame, requests: DataFrame, states: list[str]) -> DataFrame:
    """Per id in seq order: not_found, invalid state, or ok; the state after each request."""
    reqs = requests.filter((F.col("entity") == "sensor_version") & (F.col("op") == "update_version"))
    r = with_current(reqs, versions.select("sensorversion_id", "state"), "sensorversion_id")
    s = F.col("fields").getItem("state")
    has = F.map_contains_key(F.col("fields"), F.lit("state"))
    r = r.withColumn("outcome", F.when(~F.col("_found"), "not_found").when(
        has & (s.isNull() | ~s.isin(*states)), "invalid").otherwise("ok"))
    set_now = (F.col("outcome") == "ok") & has
    r = r.withColumn("_last", ordered_last(s, set_now))
    return r.select("seq", "doc_id", "outcome",
                    F.when(F.col("_found"), F.coalesce("_last", "old_state")).alias("state"))


def updated_versions(versions: DataFrame, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The new row of every version that accepted requests update, stamped and dated by the last one.

    ``versions`` has one current row per id. Each field gets the value given last; key fields stay, names
    that are no column become extras, and text that does not fit its column leaves the old value.
    """
    fixed = [*VERSION_KEY_FIELDS, "month"]
    types = {f.name: f.dataType for f in versions.schema.fields if f.name not in [*fixed, "extra", "updated_at"]}
    given = F.map_filter("fields", lambda name, value: ~name.isin(*fixed, "updated_at"))
    ok = requests.join(outcomes.filter("outcome = 'ok'").select("seq"), "seq", "left_semi").select(
        "doc_id", "seq", F.lit("patch").alias("op"), given.alias("fields"), "requested_at")
    stamps = ok.groupBy("doc_id").agg(F.max_by("requested_at", "seq").alias("_stamp"))
    values = stamps.join(last_values(field_events(ok, list(types))), "doc_id", "left")

    def new(c: str) -> Column:
        value = F.col("_set").getItem(c)
        fits = F.map_contains_key("_set", F.lit(c)) & (value.isNull() | typed(value, types[c]).isNotNull())
        return F.when(fits, typed(value, types[c])).otherwise(F.col(c))

    v = versions.join(values.withColumnRenamed("doc_id", "sensorversion_id"), "sensorversion_id")
    extra = F.when(F.size("_extra") > 0, put_extras(F.col("extra"), F.col("_extra"))).otherwise(F.col("extra"))
    changed = {c: new(c) for c in types} | {"extra": extra, "updated_at": F.col("_stamp"), "month": F.date_format("_stamp", "yyyy-MM")}
    return v.withColumns(changed).select(versions.columns)


def weight_value(text: Column) -> Column:
    """A weight from text: a finite number >= 0, else null."""
    v = text.try_cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")) & (v >= 0), v)


def update_clusters(clusters: DataFrame, requests: DataFrame) -> DataFrame:
    """Enable, disable and re-weight clusters; one row per cluster with applied ok count."""
    reqs = requests.filter(F.col("entity") == "cluster")
    known = clusters.select(F.col("cluster_id").alias("doc_id"), F.lit(True).alias("_found"))
    r = reqs.join(known, "doc_id", "left")
    w = weight_value(F.col("fields").getItem("weight"))
    r = r.withColumn("outcome", F.when(F.col("_found").isNull(), "not_found").when(
        (F.col("op") == "set_weight") & w.isNull(), "invalid").when(
        ~F.col("op").isin("enable", "disable", "set_weight"), "invalid").otherwise("ok")).withColumn("_w", w)
    ok = r.filter(F.col("outcome") == "ok")
    agg = ok.groupBy("doc_id").agg(
        F.max_by(F.col("op") == "enable", F.when(F.col("op").isin("enable", "disable"), F.col("seq"))).alias("_avail"),
        F.max_by("_w", F.when(F.col("op") == "set_weight", F.col("seq"))).alias("_weight"),
        F.count(F.lit(1)).alias("applied"),
    )
    c = clusters.join(agg.withColumnRenamed("doc_id", "cluster_id"), "cluster_id", "left")
    return c.select("cluster_id", F.coalesce("_avail", "available").alias("available"),
                    F.coalesce(F.col("_weight").cast("float"), F.col("weight")).alias("weight"),
                    F.coalesce("applied", F.lit(0)).cast("bigint").alias("applied"))


def update_readers(readers: DataFrame, requests: DataFrame, idle_when: tuple[str, str]) -> DataFrame:
    """Apply reader changes in seq order with the idle reset.

    After a change that gives no ingest state, a reader whose ``idle_when`` field (status,
    or mount state for USB readers) holds the "emptied" value while its ingest state is
    ``processed`` falls back to ``idle``. The final ingest state therefore depends only on
    the last change that gave one and on whether a later change left the reader emptied,
    so running last-value windows per reader answer it without a per-reader loop.
    """
    field, emptied = idle_when
    cols = ["status", "ingest_state", "mount_state", "message"]
    w = Window.partitionBy("doc_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = requests.filter((F.col("entity") == "reader") & (F.col("op") == "update_reader")).join(
        readers.select(F.col("reader_id").alias("doc_id"), *[F.col(c).alias(f"old_{c}") for c in cols]), "doc_id")
    f = F.col("fields")
    for c in cols:
        given = F.map_contains_key(f, F.lit(c))
        last = F.last(F.when(given, F.struct(f.getItem(c).alias("v"))), ignorenulls=True).over(w)
        r = r.withColumn(f"_g_{c}", given).withColumn(f"_s_{c}", last).withColumn(
            f"_after_{c}", F.when(F.col(f"_s_{c}").isNotNull(), F.col(f"_s_{c}.v")).otherwise(F.col(f"old_{c}")))
    r = r.withColumn("_k", F.max(F.when(F.col("_g_ingest_state"), F.col("seq"))).over(Window.partitionBy("doc_id")))
    emptied_later = ((F.col("_k").isNull() | (F.col("seq") > F.col("_k")))
                     & (F.col(f"_after_{field}") == emptied)).cast("int")
    per = r.groupBy("doc_id").agg(
        *[F.max_by(F.col(f"_after_{c}"), "seq").alias(f"_fin_{c}") for c in cols],
        F.max(emptied_later).alias("_reset"),
    )
    out = readers.join(per.withColumnRenamed("doc_id", "reader_id"), "reader_id", "left")
    changed = F.col("_reset").isNotNull()
    res = {c: F.when(changed, F.col(f"_fin_{c}")).otherwise(F.col(c)) for c in cols}
    res["ingest_state"] = F.when(changed & (F.col("_reset") == 1) & (F.col("_fin_ingest_state") == "processed"),
                                 F.lit("idle")).otherwise(res["ingest_state"])
    return out.select("reader_id", "doc_type", *[res[c].alias(c) for c in cols])


def apply_given_fields(table: DataFrame, key: str, changes: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Per key, each field takes the value of the last change (by seq) that gives it; fields
    not given keep their values. ``fields`` maps field name to its type."""
    ch = changes.select("seq", F.col("doc_id").alias(key), F.explode("fields").alias("name", "value")).filter(
        F.col("name").isin(*fields))
    last = ch.groupBy(key).agg(*[
        F.max_by("value", F.when(F.col("name") == n, F.col("seq"))).alias(f"_v_{n}") for n in fields] + [
        F.max(F.when(F.col("name") == n, F.lit(True))).alias(f"_g_{n}") for n in fields])
    t = table.join(last, key, "left")
    cols = [F.when(F.coalesce(F.col(f"_g_{c}"), F.lit(False)), F.col(f"_v_{c}").try_cast(fields[c])).otherwise(
        F.col(c)).alias(c) if c in fields else F.col(c) for c in table.columns]
    return t.select(*cols)


def upsert(base: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Whole-row replace, newest wins: the newest incoming row for an id, else the base row.

    ``inserted`` tells whether the id was new to the base.
    """
    new = latest(incoming, key)
    old = latest(base, key)
    seen = old.select(key).withColumn("_in_base", F.lit(True))
    merged = new.unionByName(old.join(new.select(key), key, "left_anti"))
    return merged.join(seen, key, "left").withColumn("inserted", F.col("_in_base").isNull()).drop("_in_base")


def insert_unique(attempts: DataFrame, key: str, order: list[str], existing: DataFrame | None = None) -> DataFrame:
    """Insert attempts in ``order``: the first attempt of a new id is ``inserted``; later
    attempts, and any attempt at an id already stored, are ``conflict``.

    Attempts are counted per id first (a hash aggregate); only ids attempted more than
    once are ranked, so the ordering window touches the repeats, not the whole table.
    """
    counts = attempts.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    a = attempts.join(counts, key)
    single = a.filter(F.col("_c") == 1).withColumn("_n", F.lit(1))
    w = Window.partitionBy(key).orderBy(*order)
    multi = a.filter(F.col("_c") > 1).withColumn("_n", F.row_number().over(w))
    a = single.unionByName(multi).drop("_c")
    if existing is not None:
        a = a.join(existing.select(key).distinct().withColumn("_old", F.lit(True)), key, "left")
    else:
        a = a.withColumn("_old", F.lit(None).cast("boolean"))
    return a.withColumn("outcome", F.when((F.col("_n") == 1) & F.col("_old").isNull(), "inserted").otherwise(
        "conflict")).drop("_n", "_old")


def month_counts(journal: DataFrame, cutoff: str) -> DataFrame:
    """Rows per month partition and whether it is kept (``month >= cutoff``)."""
    return journal.groupBy("month").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "kept", F.col("month") >= F.lit(cutoff))


def compaction_report(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Ids written more than once: all their rows and the month and time of the kept one
    (greatest ``updated_at``, then ``month``).

    Rows are counted per id with a hash aggregate; only the ids with repeats go on to pick
    their kept row.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    kept = latest(df.select(key, "updated_at", "month").join(counts.select(key), key, "left_semi"), key)
    return counts.join(kept, key).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("doc_id"), F.col("rows").cast("bigint"),
        F.col("month").alias("kept_month"), F.col("updated_at").alias("kept_updated_at"))
