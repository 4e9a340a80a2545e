"""Search jobs over the catalogue: lookups, filters, tags, text, time ranges, lineage,
partitions, saved views and path lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.times import instant, minus_seconds
from fleetlake.operators import search as S
from fleetlake.operators.current import current_of, latest
from fleetlake.sources.tables import read_table

DEFAULT_FIELDS = {"project_name": "Z4", "state": "copied", "catalog_sw_version": "1.0"}


def _current_drives(spark, base):
    return latest(read_table(spark, base, "drives"), "drive_id")


def get_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Drives for the batch of ids named by drive change requests; absent ids reported."""
    ids = read_table(spark, base, "change_requests").filter(F.col("entity") == "drive")
    docs = current_of(read_table(spark, base, "drives"), "drive_id", ids).select("drive_id", "state", "tags")
    return S.lookup(docs, "drive_id", ids).select("drive_id", "found", "state", "tags")


def find_by_fields(spark: SparkSession, base: str, fields: dict | None = None) -> DataFrame:
    """Current drives whose fields all equal the given values exactly; other names read the extras."""
    d = _current_drives(spark, base)
    return d.filter(S.field_equals(d, DEFAULT_FIELDS if fields is None else fields)).select("drive_id", "car_id", "updated_at")


def find_by_tag(spark: SparkSession, base: str, tag: str = "raw") -> DataFrame:
    """Current drives carrying ``tag`` exactly, with how many of their tags equal it."""
    d = _current_drives(spark, base).select("drive_id", S.tag_matches(F.col("tags"), tag).alias("matches"))
    return d.filter(F.col("matches") > 0).select("drive_id", F.col("matches").cast("int"))


def match_text(spark: SparkSession, base: str, text: str = "rsync failed") -> DataFrame:
    """Journal entries sharing a lower-cased word with ``text``, with the number of words shared."""
    j = read_table(spark, base, "journal").select(
        "updated_at", "message", S.shared_words(F.col("message"), text).alias("shared_tokens"))
    return j.filter(F.col("shared_tokens") > 0).select("updated_at", "message", F.col("shared_tokens").cast("int"))


def search_segments(spark: SparkSession, base: str, project_name: str = "Z4", weather: str = "rain",
                    velocity_min: float = 30, velocity_max: float = 100,
                    start_lo: str = "2023-06-01T00:00:00Z", start_hi: str = "2024-01-01T00:00:00Z",
                    version_state: str = "completed") -> DataFrame:
    """Segments of a project by weather, a speed band, a start window and a version in a given state."""
    seg = read_table(spark, base, "segments").filter(
        (F.col("project_name") == project_name) & (F.col("Weather") == weather)
        & (F.col("VelocityMax") >= velocity_min) & (F.col("VelocityMax") < velocity_max)
        & (F.col("started_at") >= instant(start_lo)) & (F.col("started_at") < instant(start_hi))
    )
    done = read_table(spark, base, "sensor_versions").filter(F.col("state") == version_state).select("segment_id")
    return seg.join(done, "segment_id", "left_semi").select("segment_id", "drive_id", "perm_path", "started_at")


def time_range(spark: SparkSession, base: str, lo: str = "2024-03-01T00:00:00",
               hi: str = "2024-04-01T00:00:00", offset: str = "+01:00") -> DataFrame:
    """Current drives logged in ``[lo, hi)``, the bounds given as wall times in ``offset``."""
    d = _current_drives(spark, base)
    return d.filter((F.col("logged_at") >= S.local_instant(lo, offset))
                    & (F.col("logged_at") < S.local_instant(hi, offset))).select("drive_id", "logged_at")


def find_children(spark: SparkSession, base: str, car_id: str = "HVK208") -> DataFrame:
    """Every segment, sensor and sensor version under the drives of one car."""
    parents = read_table(spark, base, "drives").filter(F.col("car_id") == car_id).select("drive_id").distinct()
    return S.children(parents, read_table(spark, base, "segments"), read_table(spark, base, "sensors"),
                      read_table(spark, base, "sensor_versions"))


def locate_partition(spark: SparkSession, base: str) -> DataFrame:
    """The month partition holding each sensor version; ``ambiguous`` when stored more than once."""
    return S.partition_of(read_table(spark, base, "sensor_versions"))


def _journal_columns():
    return [F.col("updated_at"), F.col("extra").getItem("action").alias("action"), F.col("log_level"),
            F.col("extra").getItem("device").alias("device"), F.col("message")]


def saved_searches(spark: SparkSession, base: str, view: str = "journal_errors") -> DataFrame:
    """The seven saved views, newest first (clusters in no particular order)."""
    if view == "drives":
        return read_table(spark, base, "drives").orderBy(F.col("updated_at").desc())
    if view == "copying_drives":
        return read_table(spark, base, "drives").filter(F.col("state") == "copying").orderBy(
            F.col("updated_at").desc())
    if view == "clusters":
        return read_table(spark, base, "storage_clusters")
    if view == "usb_readers":
        return read_table(spark, base, "readers").filter(F.col("doc_type") == "usbreader").orderBy(
            F.col("updated_at").desc())
    j = read_table(spark, base, "journal")
    if view == "journal":
        return j.select(*_journal_columns()).orderBy(F.col("updated_at").desc())
    if view == "journal_errors":
        return j.filter(F.col("log_level") == "ERROR").select(*_journal_columns()).orderBy(F.col("updated_at").desc())
    if view == "journal_cartridges":
        return j.select("updated_at", F.col("extra").getItem("cartridge_id").alias("cartridge_id"), "log_level",
                        "ingest_station", "message").orderBy(F.col("updated_at").desc())
    raise ValueError(f"unknown view {view!r}")


def journal_drilldown(spark: SparkSession, base: str, as_of: str = "2024-12-30T00:00:00Z",
                      cartridge_id: str | None = None) -> DataFrame:
    """Errors of the last hour and one cartridge's entries of the last seven days.

    Without a cartridge id, the cartridge with most entries is used; it is found by an
    aggregate and joined back as a one-row frame, so nothing passes through the Spark driver.
    """
    j = read_table(spark, base, "journal").withColumn("cartridge_id", F.col("extra").getItem("cartridge_id"))
    now = instant(as_of)
    errors = j.filter((F.col("log_level") == "ERROR") & (F.col("updated_at") >= minus_seconds(now, 3600))
                      & (F.col("updated_at") < now)).withColumn("kind", F.lit("error"))
    if cartridge_id is None:
        pick = S.top_hits(
            j.filter(F.col("cartridge_id").isNotNull()).groupBy("cartridge_id").agg(F.count(F.lit(1)).alias("n")),
            [F.col("n").desc(), F.col("cartridge_id").asc()], 1).select(F.col("cartridge_id").alias("_pick"))
    else:
        pick = spark.range(1).select(F.lit(cartridge_id).alias("_pick"))
    week = j.join(F.broadcast(pick), F.col("cartridge_id") == F.col("_pick")).drop("_pick").filter(
        (F.col("updated_at") >= minus_seconds(now, 7 * 86400)) & (F.col("updated_at") < now)
    ).withColumn("kind", F.lit("cartridge"))
    cols = ["kind", "updated_at", "log_level", "message", "cartridge_id"]
    return errors.select(*cols).unionByName(week.select(*cols)).orderBy(F.col("updated_at").desc())


def recent_segments(spark: SparkSession, base: str, project_name: str = "K7", n: int = 100) -> DataFrame:
    """The ``n`` most recently updated segments of a project, ranked from 1."""
    seg = read_table(spark, base, "segments").filter(F.col("project_name") == project_name)
    order = [F.col("updated_at").desc(), F.col("segment_id").asc()]
    return S.ranked(S.top_hits(seg.select("segment_id", "updated_at"), order, n), order).select(
        "rank", "segment_id", "updated_at")


def search_across_entities(spark: SparkSession, base: str, cluster_id: str = "nlx-cl01") -> DataFrame:
    """Drives, segments, sensors and versions stored on one cluster, as one list."""
    u = S.union_entities({
        "drive": (read_table(spark, base, "drives"), "drive_id"),
        "segment": (read_table(spark, base, "segments"), "segment_id"),
        "sensor": (read_table(spark, base, "sensors"), "sensor_id"),
        "sensorversion": (read_table(spark, base, "sensor_versions"), "sensorversion_id"),
    }, ["updated_at", "cluster_id"])
    return u.filter(F.col("cluster_id") == cluster_id).select("entity", "doc_id", "updated_at")


def paths_by_drive(spark: SparkSession, base: str, lo: str = "2024-01-01T00:00:00Z",
                   hi: str = "2024-02-01T00:00:00Z", limit: int = 5000) -> DataFrame:
    """Raw segment files started in ``[lo, hi)``, sorted by drive, cut to ``limit``, listed per drive."""
    seg = read_table(spark, base, "segments").filter(
        (F.col("started_at") >= instant(lo)) & (F.col("started_at") < instant(hi))).select("segment_id", "drive_id")
    d = _current_drives(spark, base).select("drive_id", "target_path")
    rows = seg.join(d, "drive_id").select(
        "drive_id", F.concat(F.col("target_path"), F.lit("/"), F.col("segment_id"), F.lit(".vpcap")).alias("path"))
    return S.grouped_paths(rows, "drive_id", [F.col("drive_id"), F.col("path")], limit)


def paths_by_segment(spark: SparkSession, base: str, tag: str = "raining", limit: int = 100) -> DataFrame:
    """Permanent files of sensors tagged ``tag``, cut to ``limit``, listed per segment."""
    s = read_table(spark, base, "sensors").filter(F.array_contains(F.col("tags"), tag)).select(
        "segment_id", F.concat(F.col("perm_path"), F.lit("/"), F.col("sensor_id"), F.lit(".dat")).alias("path"))
    return S.grouped_paths(s, "segment_id", [F.col("segment_id"), F.col("path")], limit)


def scan_catalog(spark: SparkSession, base: str, table: str = "segments") -> DataFrame:
    """Every stored document of one entity, across all month partitions, unordered."""
    return read_table(spark, base, table)


def search(spark: SparkSession, base: str, table: str = "segments",
           where: str = "project_name = 'Z4' AND Weather = 'rain' AND VelocityMax >= 30",
           columns: list[str] | None = None) -> DataFrame:
    """Any predicate over one entity with a projection; the predicate is a SQL boolean
    expression or a ``Column`` and reaches the Parquet scan where it names plain columns."""
    df = read_table(spark, base, table)
    pred = F.expr(where) if isinstance(where, str) else where
    return df.filter(pred).select(*(columns or ["segment_id", "drive_id", "perm_path", "started_at"]))


def top_hits(spark: SparkSession, base: str, table: str = "segments", order: str = "updated_at",
             descending: bool = True, key: str = "segment_id", n: int = 100) -> DataFrame:
    """The first ``n`` rows of a table in one column's order, ties broken by its id; the
    limited sort keeps only ``n`` rows per task before merging."""
    col = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_last()
    return S.top_hits(read_table(spark, base, table), [col, F.col(key).asc()], n)
