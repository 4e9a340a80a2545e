"""Operators checked on small rows built here, odd cases included, against brute force or
exact round trips."""

import datetime as dt
import hashlib
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import changes as C
from fleetlake.operators import documents as D
from fleetlake.operators import ingest as I
from fleetlake.operators import runs as R
from fleetlake.operators import listings as L
from fleetlake.sources import journal as J
from fleetlake.sources.copy import copy_files

UTC = dt.timezone.utc


def test_copy_files_copies_skips_and_reports_missing(spark, tmp_path):
    # made-up recording files for the test
    src = tmp_path / "src"
    src.mkdir()
    (src / "one.vpcap").write_bytes(b"x" * 10)
    (src / "empty").write_bytes(b"")
    dst = tmp_path / "dst"
    m = spark.createDataFrame([
        (str(src / "one.vpcap"), str(dst / "a" / "one.vpcap"), 10),
        (str(src / "empty"), str(dst / "empty"), 0),
        (str(src / "gone"), str(dst / "gone"), 3),
    ], "source string, target string, size bigint")
    first = {os.path.basename(r.source): r.outcome for r in copy_files(m, parallelism=2, wait=0).collect()}
    assert first == {"one.vpcap": "copied", "empty": "copied", "gone": "missing_source"}
    assert (dst / "a" / "one.vpcap").read_bytes() == b"x" * 10
    again = {os.path.basename(r.source): r.outcome for r in copy_files(m, parallelism=2, wait=0).collect()}
    assert again == {"one.vpcap": "skipped", "empty": "skipped", "gone": "missing_source"}
    assert sorted(os.listdir(dst)) == ["a", "empty"]


def test_log_text_reassembles_entries_across_splits(spark, tmp_path):
    # made-up station log lines for the test
    entries = []
    for i in range(300):
        msg = f"event {i}" if i % 7 else f"Traceback {i}\n  File x, line {i}\n\nValueError: bad = {i}"
        entries.append((dt.datetime(2024, 5, 1, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=i), "ERROR" if i % 7 == 0
                        else "INFO", "-" if i % 5 == 0 else "ingest-0001", "ingest", msg))
    text = "".join(f"{t:%Y-%m-%dT%H:%M:%S}.000Z {lvl} {host} context:{ctx} device:sdb {msg}\n" for t, lvl, host, ctx, msg in entries)
    text = ("orphan line before any entry\n" + text
            + "2024-02-30T10:00:00.000Z INFO ingest-0002 context:ctx device:sdb impossible day\n")
    path = tmp_path / "station.log"
    path.write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = J.read_log_lines(spark, str(path))
        assert lines.select("block").distinct().count() > 5
        got = J.log_entries(lines).collect()
        assert [(r.message, r.reason) for r in got if r.reason] == [("orphan line before any entry", "no_entry")]
        got = [r for r in got if not r.reason]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(entries) + 1
    by_msg = {r.message: r for r in got}
    for t, lvl, host, ctx, msg in entries:
        r = by_msg[msg]
        assert (r.log_level, r.ingest_station, r.context) == (lvl, None if host == "-" else host, ctx)
        assert r.updated_at.replace(tzinfo=None) == t.replace(tzinfo=None)
    assert by_msg["impossible day"].updated_at is None


def test_station_log_layouts(spark, tmp_path):
    # made-up station log lines for the test
    start = "2024-05-01T00:00:00.123Z"
    folder = tmp_path / "ingest-0003"
    folder.mkdir()
    (folder / "a.log").write_text(
        f"{start} INFO ingest-0001 context:udev device:sdb 4711 12 disks added\n"
        f"{start} ERROR - context:reader device:sdc 7 files lost\nmore\n"
        f"{start} DEBUG egest filename:worker.py line(12) context: none\n{start} INFO what is this\n")
    got = J.log_entries(J.read_log_lines(spark, str(tmp_path))).orderBy("pos").collect()
    assert [(r.log_level, r.ingest_station, r.context, r.message, r.reason) for r in got] == [
        ("INFO", "ingest-0001", "udev", "12 disks added", None), ("ERROR", None, "reader", "7 files lost\nmore", None),
        ("DEBUG", "ingest-0003", "egest", "context: none", None),
        ("INFO", None, None, f"{start} INFO what is this", "no_layout")]
    assert {r.updated_at.microsecond for r in got} == {123000}


def test_extras_split_on_first_equals_and_last_key_wins(spark):
    req = spark.createDataFrame([(["a=b=c", "k=1", "k=2", "flag", "empty="],)], "pairs array<string>")
    got = req.select(J.extras_from_pairs(F.col("pairs")).alias("m")).first().m
    assert got == {"a": "b=c", "k": "2", "flag": None, "empty": ""}


def test_documents_round_trip_and_rejects(spark):
    # made-up drive documents for the test
    rows = [("d1", "Z4", dt.datetime(2024, 1, 2, 3, 4, 5, 123456), ["raw", "raw", " Raw"], 10, {"x_long": "5"}, "2024-01"),
            ("d2", None, dt.datetime(2024, 2, 1), [], 0, {}, "2024-02")]
    df = spark.createDataFrame(rows, "drive_id string, project_name string, updated_at timestamp, tags array<string>, "
                                     "size bigint, extra map<string,string>, month string")
    docs = D.to_documents(df, "drive_id")
    parsed = {json.loads(r.doc)["drive_id"]: json.loads(r.doc) for r in docs.collect()}
    assert parsed["d1"]["x_long"] == "5" and "project_name" not in parsed["d2"]
    lines = docs.select(F.col("doc").alias("value")).unionByName(
        spark.createDataFrame([("[1, 2]",), ("not json",), ('{"drive_id": "d3", "updated_at": "20240102T030405", '
                                                             '"n": 7, "o": {"a": 1}}',),
                                ('{"drive_id": "d4", "size": 12.0, "file_count": 1.5E3}',)], "value string"))
    parsed_rows = D.parse_documents(lines).collect()
    assert [r.reason for r in parsed_rows if r.drive_id is None] == ["not_object", "not_object"]
    back = {r.drive_id: r for r in parsed_rows if r.drive_id is not None}
    d1 = back["d1"]
    assert list(d1.tags) == ["raw", "raw", " Raw"] and d1.size == 10 and d1.extra == {"x_long": "5"}
    assert d1.updated_at.replace(tzinfo=None) == dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert (back["d4"].size, back["d4"].file_count) == (12, 1500)
    d3 = back["d3"]
    assert (d3.state, d3.flc_state, list(d3.tags), d3.size, d3.ingest_duration) == ("created", "not_ready", [], 0, 0)
    assert d3.extra == {"n": "7", "o": '{"a":1}'}
    assert d3.updated_at.replace(tzinfo=None) == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_leaf_files_see_subdirectories_only_implied_by_deeper_entries(spark):
    e = spark.createDataFrame([
        ("/r", "/r/a", "f.dat", False, 1), ("/r", "/r/a/x/y", "g.dat", False, 2),
        ("/r", "/r/b", "h.dat", False, 3), ("/r", "/r/b", "h.dat", False, 3), ("/r", "/r/c", "sub", True, 0),
        ("/r", "/r/c", "i.dat", False, 4), ("/other", "/other", "j.dat", False, 5),
    ], "root string, parent string, name string, is_dir boolean, size bigint").withColumn("digest", F.lit(None).cast("string"))
    got = sorted((r.parent, r.name) for r in L.leaf_files(e, "/r").collect())
    assert got == [("/r/a/x/y", "g.dat"), ("/r/b", "h.dat")]


def test_name_grammar_kinds_and_impossible_times(spark):
    seg = "Z4_MLB090_CONT_20170823T073004-20170823T073504"
    names = [(seg + "_FLC_0011.dat", False), (seg + "_FLC.dat", False), (seg + ".vpcap", False),
             ("Z4_MLB090__CONT_20170823T073004_extra", True), ("Z4_MLB090_CONT_20170823T073004", False),
             ("Z4_MLB090_CONT_20171323T073004", True), ("Z4_MLB090_CONT_20170823T073004-20170230T000000.vpcap", False),
             (seg + "_FLCXY.dat", False), (".hidden", False)]
    e = spark.createDataFrame([("/r", "/r", n, d, 0, None) for n, d in names],
                              "root string, parent string, name string, is_dir boolean, size bigint, digest string")
    got = {r.name: r for r in L.classify_names(e).collect()}
    assert got[seg + "_FLC_0011.dat"].kind == "version" and got[seg + "_FLC_0011.dat"].parent_id == seg + "_FLC"
    assert got[seg + "_FLC.dat"].kind == "sensor" and got[seg + "_FLC.dat"].parent_id == seg
    assert got[seg + ".vpcap"].kind == "segment"
    assert got["Z4_MLB090__CONT_20170823T073004_extra"].kind == "drive"
    assert got["Z4_MLB090_CONT_20170823T073004"].kind == "other"
    assert got["Z4_MLB090_CONT_20171323T073004"].kind == "other"
    assert got["Z4_MLB090_CONT_20170823T073004-20170230T000000.vpcap"].kind == "other"
    assert got[seg + "_FLCXY.dat"].kind == "other"
    assert got[seg + ".vpcap"].start_ts.replace(tzinfo=None) == dt.datetime(2017, 8, 23, 7, 30, 4)


def test_fingerprint_digest_of_sorted_names(spark):
    e = spark.createDataFrame([
        ("/c", "/c/d", "b.vpcap", False, 5), ("/c", "/c/d", "a.vpcap", False, 7), ("/c", "/c/d", "logs", True, 4096),
        ("/c", "/c/d", "a.vpcap", False, 7),
    ], "root string, parent string, name string, is_dir boolean, size bigint").withColumn("digest", F.lit(None).cast("string"))
    f = spark.createDataFrame([("x", "/c/d"), ("y", "/c/none")], "drive_id string, source_path string")
    got = {r.drive_id: r for r in L.fingerprint(f, "source_path", e).collect()}
    expected = hashlib.md5(str(sorted(["b.vpcap", "a.vpcap", "logs"])).encode()).hexdigest()
    assert (got["x"]["size"], got["x"]["count"], got["x"]["names_md5"]) == (12, 3, expected)
    assert (got["y"]["size"], got["y"]["count"], got["y"]["names_md5"]) == (-1, -1, None)


def test_remote_listing_lines(spark):
    lines = spark.createDataFrame([
        ("/p", "drwxr-xr-x 4,096 2024/01/02 10:00:00 ."), ("/p", "drwxr-xr-x 4,096 2024/01/02 10:00:00 sub"),
        ("/p", "-rw-r--r-- 1,234,567 2024/01/02 10:00:00 f.vpcap"), ("/p", "-rw-r--r-- 0 2024/01/02 10:00:00 .dot"),
        ("/p", "drwxr-xr-x 4,096 2024/01/02 10:00:00 .git"), ("/p", "total 12"), ("/p", "lrwxrwxrwx 7 x y"),
    ], "parent string, line string")
    got = sorted((r.name, r.is_dir, r.size) for r in L.parse_remote_listing(lines).collect())
    assert got == [(".dot", False, 0), ("f.vpcap", False, 1234567), ("sub", True, 4096)]
    stats = L.remote_dir_stats(L.parse_remote_listing(lines)).first()
    assert (stats.size, stats.file_count) == (1234567, 2)


def test_ports_from_rules_with_fallbacks(spark):
    # made-up device paths and site rules for the test
    ev = spark.createDataFrame([
        ("ingest-0000-md0", "/devices/pci0000:00/sas-phy0/host0/md0"),
        ("ingest-0000-md1", "/devices/pci0000:00/sas-phy1/host1/md1"),
        ("asupload1-sde", "/devices/pci0000:00/0000:00:14.0/usb3/3-1"),
        ("ingest-0001-sdf", "/devices/pci0000:00/usb-3/host7/sdf"),
    ], "reader_id string, device_path string")
    rules = spark.createDataFrame([("sas_phy0", "rack1_unit1", True), ("asupload1_usb*_*-1", "pv16_port1", False),
                                   ("asupload1_*", "catch_all", False)], "pattern string, slot string, exact boolean")
    got = {r.reader_id: (r.kind, r.port_key, r.slot) for r in I.resolve_ports(ev, rules).collect()}
    assert got["ingest-0000-md0"] == ("cartridge", "sas_phy0", "rack1_unit1")
    assert got["ingest-0000-md1"] == ("cartridge", "sas_phy1", "sas_phy1")
    assert got["asupload1-sde"] == ("usb", "asupload1_usb3_3-1", "pv16_port1")
    assert got["ingest-0001-sdf"] == ("usb", "ingest-0001_host7_sdf", "Unknown")


def test_cartridge_ids_in_role_order(spark):
    # made-up disk serials for the test
    disks = spark.createDataFrame([("md0", 2, "S3"), ("md0", 0, "S1"), ("md0", 1, "S2"), ("md1", 0, None)],
                                  "device string, role int, serial string")
    got = {r.device: r.cartridge_id for r in I.cartridge_ids(disks).collect()}
    assert got == {"md0": "S1-S2-S3", "md1": "NONE"}


@pytest.mark.parametrize("count_dirs,expected", [(True, 3), (False, 2)])
def test_directory_stats_counts_and_empty_dirs(spark, count_dirs, expected):
    e = spark.createDataFrame([
        ("/r", "/r", "a", False, 1), ("/r", "/r", "b", False, 2), ("/r", "/r", "e", True, 4096),
        ("/r", "/r", "a", False, 1),
    ], "root string, parent string, name string, is_dir boolean, size bigint").withColumn("digest", F.lit(None).cast("string"))
    got = {r.path: (r.size, r.file_count) for r in L.directory_stats(e, count_dirs).collect()}
    assert got == {"/r": (3, expected), "/r/e": (0, 0)}


def test_copy_files_never_replaces_a_different_target(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    (src / "a.vpcap").write_bytes(b"new content")
    dst = tmp_path / "dst"
    dst.mkdir()
    (dst / "a.vpcap").write_bytes(b"old")
    m = spark.createDataFrame([(str(src / "a.vpcap"), str(dst / "a.vpcap"), 11)], "source string, target string, size bigint")
    assert [r.outcome for r in copy_files(m, wait=0).collect()] == ["target_differs"]
    assert (dst / "a.vpcap").read_bytes() == b"old"


def test_upload_runs_pair_each_start_with_the_next_end(spark):
    # made-up reader events, readers and cartridges for the test
    t = [dt.datetime(2024, 3, 1, 10, m) for m in range(8)]
    ev = spark.createDataFrame([
        (1, t[0], "h-md0", "add"), (2, t[1], "h-md0", "copy_start"), (3, t[2], "h-md0", "healthy"),
        (4, t[3], "h-md0", "copy_done"), (5, t[4], "h-md0", "copy_start"), (6, t[5], "h-md0", "copy_failed"),
        (7, t[6], "h-md0", "copy_start"), (8, t[7], "h-md1", "copy_done"),
    ], "seq long, ts timestamp, reader_id string, action string")
    runs = {r.start_seq: (r.outcome, r.stop) for r in I.upload_runs(ev).collect()}
    assert runs == {2: ("done", t[3]), 5: ("failed", t[5]), 7: (None, None)}
    readers = spark.createDataFrame([("h-md0", "h", "sas-phy0", "/dev/md0")],
                                    "reader_id string, hostname string, port string, device string")
    disks = spark.createDataFrame([(1, "/dev/sda", 0, "S1"), (1, "/dev/sdb", 1, "S2"), (1, "/dev/sdb", 1, "S2")],
                                  "event_seq long, disk string, role int, serial string")
    items = spark.createDataFrame([(2, "d1", 3 << 20), (2, "d1", 5 << 20), (2, "d2", 1), (7, "d3", 0)],
                                  "run_seq long, element string, bytes long")
    ledger = {r.start: r for r in R.upload_ledger(ev, readers, disks, items).collect()}
    assert (ledger[t[1]].serial, ledger[t[1]].size_mb) == ("S1-S2", 6)
    assert ledger[t[1]].record == "20240301-1001:20240301-1003:h:sas-phy0:S1-S2:6"
    assert (ledger[t[4]].serial, ledger[t[4]].size_mb) == ("S1-S2", None)
    removed = ev.withColumn("action", F.when(F.col("seq") == 3, "remove").otherwise(F.col("action")))
    ledger = {r.start: r for r in R.upload_ledger(removed, readers, disks, items).collect()}
    assert (ledger[t[6]].serial, ledger[t[6]].record) == (None, "20240301-1006::h:sas-phy0::0")


def test_exported_segments_parse_back_to_their_rows(spark, base):
    from fleetlake.plans.documents import export_documents
    segs = {r.segment_id: r.asDict() for r in spark.read.parquet(os.path.join(base, "segments.parquet")).collect()}
    for r in export_documents(spark, base).collect():
        doc = json.loads(r.doc)
        row = segs[r.segment_id]
        extra = dict(row.pop("extra") or {})
        expected = {k: v for k, v in row.items() if v is not None}
        assert set(doc) == set(expected) | {k for k in extra if k not in row}
        for k, v in expected.items():
            if isinstance(v, dt.datetime):
                assert dt.datetime.fromisoformat(doc[k].replace("Z", "+00:00")) == v.astimezone(UTC), k
            elif isinstance(v, float):
                assert doc[k] == pytest.approx(v, rel=1e-6), k
            else:
                assert doc[k] == (list(v) if isinstance(v, list) else v), k
        for k, v in extra.items():
            if k not in row:
                assert doc[k] == v


def test_reingest_registers_nothing_twice(spark, base, tmp_path):
    from fleetlake.plans import ingest as PI
    first_out = str(tmp_path / "first")
    first = PI.ingest_drives(spark, base, out=first_out)
    registered = first.filter(F.col("outcome") == "registered").select("drive_id").distinct().count()
    assert registered > 0
    # the catalogue after the first run: the stored drives plus the rows it wrote
    cat = str(tmp_path / "catalogue")
    os.makedirs(cat)
    for t in ("file_entries", "storage_clusters"):
        os.symlink(os.path.join(base, f"{t}.parquet"), os.path.join(cat, f"{t}.parquet"))
    old = spark.read.parquet(os.path.join(base, "drives.parquet"))
    new = spark.read.parquet(os.path.join(first_out, "drives"))
    old.unionByName(new.select(*old.columns)).write.parquet(os.path.join(cat, "drives.parquet"))
    second = PI.ingest_drives(spark, cat)
    assert second.filter(F.col("outcome") == "registered").count() == 0
    assert second.count() == first.count()


def test_validation_splits_every_row_once(spark, base, tmp_path):
    from fleetlake.plans import documents as PD
    out = str(tmp_path / "checked")
    got = PD.validate_records(spark, base, out=out)
    for t in ("drives", "readers", "cartridges", "journal"):
        n = spark.read.parquet(os.path.join(base, f"{t}.parquet")).count()
        valid = spark.read.parquet(os.path.join(out, "valid", t)).count()
        rejected = spark.read.parquet(os.path.join(out, "quarantine", t)).count()
        assert valid + rejected == n == got.filter(F.col("entity") == t).count()


def test_copy_sees_a_changed_file_of_equal_size_and_a_missing_target(spark, tmp_path):
    source, target = tmp_path / "in" / "a", tmp_path / "out" / "drive" / "a"
    source.parent.mkdir()
    source.write_text("old")
    m = spark.createDataFrame([(str(source), str(target), 3), (str(source), None, 3)], "source string, target string, size long")
    assert sorted(r.outcome for r in copy_files(m, wait=0).collect()) == ["copied", "no_target"]
    source.write_text("new")
    os.utime(source, (1, 1))
    assert sorted(r.outcome for r in copy_files(m, wait=0).collect()) == ["no_target", "target_differs"]


def test_manifest_reaches_into_subfolders(spark):
    from fleetlake.operators.ingest import copy_manifest
    drives = spark.createDataFrame([("d", "/in/s/c/d", "/raw/d", "registered")],
                                   "drive_id string, source_path string, target_path string, outcome string")
    rows = [("/in/s/c", "d", True), ("/in/s/c/d", "a", False), ("/in/s/c/d", "logs", True), ("/in/s/c/d/logs", "run.log", False),
            ("/in/s/c/dd", "other", False)]
    entries = spark.createDataFrame([("/in", *r, 1, None, None, None) for r in rows],
                                    "root string, parent string, name string, is_dir boolean, size long, "
                                    "modified_at timestamp, digest string, listed_at timestamp")
    assert {(r.source, r.target) for r in copy_manifest(drives, entries).collect()} == {
        ("/in/s/c/d/a", "/raw/d/a"), ("/in/s/c/d/logs/run.log", "/raw/d/logs/run.log")}


def test_scenario_nests_and_unpacks_to_its_members(spark, base, tmp_path):
    from fleetlake.operators import lineage as LN
    from fleetlake.plans import lineage as PLN
    out = str(tmp_path / "scenario")
    members = PLN.build_scenarios(spark, base, out=out)
    nested = spark.read.parquet(os.path.join(out, "scenarios"))
    assert nested.count() == 1
    inner = [m.segment_id for m in nested.first().scenario_segments]
    assert inner == sorted(inner)
    assert sorted(rows_of(LN.unnest_scenario(nested))) == sorted(rows_of(members))


def rows_of(df):
    return [tuple(r) for r in df.select("scenario_id", "member_id", "segment_id", "state").collect()]


def test_segment_drives_writes_segments_and_ready_drives(spark, base, tmp_path):
    from fleetlake.plans import ingest as PI
    out = str(tmp_path / "segmented")
    seg = PI.segment_drives(spark, base, out=out)
    accepted = seg.filter(F.col("reason").isNull())
    written = spark.read.parquet(os.path.join(out, "segments"))
    assert written.count() == accepted.count() > 0
    ready = {r.drive_id for r in spark.read.parquet(os.path.join(out, "drives")).collect()}
    assert ready == {r.drive_id for r in accepted.select("drive_id").distinct().collect()}
    assert {r.flc_state for r in spark.read.parquet(os.path.join(out, "drives")).collect()} == {"ready"}


def test_copy_that_keeps_failing_is_retried_then_failed(spark, tmp_path):
    from fleetlake.sources.copy import copy_one
    # made-up recording file for the test; its target folder is blocked by a plain file
    src = tmp_path / "a.vpcap"
    src.write_bytes(b"abc")
    blocker = tmp_path / "blocked"
    blocker.write_bytes(b"")
    outcome, attempts, message = copy_one(str(src), str(blocker / "a.vpcap"), 3, attempts=3, wait=0)
    assert (outcome, attempts) == ("failed", 3) and message
    assert sorted(p.name for p in tmp_path.iterdir()) == ["a.vpcap", "blocked"]


def test_import_writes_rejected_lines_and_typed_rows(spark, tmp_path):
    from fleetlake.plans.documents import import_documents
    # made-up document lines for the test, one of them not a JSON object
    lines = spark.createDataFrame([('{"drive_id": "d1", "updated_at": "2024-03-01T00:00:00Z", "month": "2024-03"}',),
                                   ("[1, 2]",)], "value string")
    out = str(tmp_path / "imported")
    got = import_documents(spark, lines, out=out).collect()
    assert [r.drive_id for r in got] == ["d1"]
    rejected = spark.read.parquet(os.path.join(out, "rejected")).collect()
    assert [(r.document, r.reason) for r in rejected] == [("[1, 2]", "not_object")]
    assert spark.read.parquet(os.path.join(out, "drives")).select("month").first().month == "2024-03"


def test_expiry_and_compaction_write_what_they_keep(spark, base, tmp_path):
    from fleetlake.plans import changes as PC
    out = str(tmp_path / "expired")
    months = {r.month: r.kept for r in PC.expire_journal(spark, base, cutoff="2024-01", out=out).collect()}
    written = {r.month for r in spark.read.parquet(os.path.join(out, "journal")).select("month").distinct().collect()}
    assert written == {m for m, kept in months.items() if kept} and written
    out = str(tmp_path / "compacted")
    PC.compact_catalog(spark, base, out=out).collect()
    for table, key in (("drives", "drive_id"), ("sensor_versions", "sensorversion_id")):
        d = spark.read.parquet(os.path.join(out, table))
        assert d.count() == d.select(key).distinct().count() == spark.read.parquet(
            os.path.join(base, f"{table}.parquet")).select(key).distinct().count()


def test_deletes_write_the_remaining_rows(spark, base, tmp_path):
    from fleetlake.plans import changes as PC
    out = str(tmp_path / "deleted")
    gone = {r.doc_id for r in PC.delete_by_id(spark, base, out=out).filter(F.col("entity") == "drive").collect()}
    left = {r.drive_id for r in spark.read.parquet(os.path.join(out, "drives")).select("drive_id").distinct().collect()}
    assert gone and not (gone & left)
    out = str(tmp_path / "where")
    report = {r.table_name: r for r in PC.delete_where(spark, base, cluster_id="nlx-cl04", out=out).collect()}
    for table in ("drives", "segments"):
        rest = spark.read.parquet(os.path.join(out, table))
        assert rest.count() == report[table].rows_after
        assert rest.filter(F.col("cluster_id") == "nlx-cl04").count() == 0


def test_remaining_written_outputs(spark, base, tmp_path):
    from fleetlake.plans import changes as PC
    from fleetlake.plans import documents as PD
    from fleetlake.plans import ingest as PI
    out = str(tmp_path / "children")
    report = PC.delete_children(spark, base, out=out)
    removed = report.agg(F.sum("deleted")).first()[0]
    segs = spark.read.parquet(os.path.join(base, "segments.parquet")).count()
    assert spark.read.parquet(os.path.join(out, "segments")).count() == segs - removed
    out = str(tmp_path / "export")
    n = PD.export_documents(spark, base, out=out).count()
    assert spark.read.text(os.path.join(out, "segments_json")).count() == n
    out = str(tmp_path / "ledger")
    m = PI.upload_ledger(spark, base, out=out).count()
    assert spark.read.text(os.path.join(out, "upload_ledger")).count() == m
    out = str(tmp_path / "journal")
    req = spark.read.parquet(os.path.join(base, "journal.parquet")).select(
        "log_level", "ingest_station", "context", "message", "updated_at",
        F.transform(F.map_entries("extra"), lambda e: F.concat(e["key"], F.lit("="), e["value"])).alias("pairs"))
    k = PD.append_journal(spark, req, out=out).count()
    assert spark.read.parquet(os.path.join(out, "journal")).count() == k


def test_mounts_match_as_plain_prefixes(spark):
    paths = ["/mnt/c1/a", "/mnt/c10/a", "/mnt/c2", "/mnt", "mnt/c1", "", None, "/mnt/c1/a", "/data/", "/data", "rel"]
    mounts = ["/mnt/c1", "/mnt/c2/", "/data/", "re", "/mnt/c1"]
    got = I.check_mounts(spark.createDataFrame([(p,) for p in paths], "target string"), "target",
                       spark.createDataFrame([(m,) for m in mounts], "mount string")).collect()
    key = lambda r: (r[0] is None, r[0] or "")
    assert sorted(map(tuple, got), key=key) == sorted(
        [(p, p is not None and any(p.startswith(m) for m in mounts)) for p in paths], key=key)


def test_patched_tags_replace_earlier_ones_and_keys_stay(spark):
    # made-up drives and requests for the test
    drives = spark.createDataFrame([("a", "created", ["old"], None, None)], "drive_id string, state string, "
                                   "tags array<string>, updated_at timestamp, extra map<string,string>")
    requests = spark.createDataFrame([
        (1, "add_tags", None, ["x"]), (2, "patch", {"tags": '["p", "q"]'}, None), (3, "add_tags", None, ["y"]),
        (4, "patch", {"drive_id": "b"}, None)], "seq long, op string, fields map<string,string>, tags array<string>")
    requests = requests.selectExpr("*", "'drive' as entity", "'a' as doc_id", "timestamp'2024-01-01' as requested_at")
    new, outcomes = C.apply_drive_changes(drives, requests)
    assert [(r.drive_id, r.tags, r.extra) for r in new.collect()] == [("a", ["p", "q", "y"], None)]
    assert [r.outcome for r in outcomes.orderBy("seq").collect()] == ["ok", "ok", "ok", "invalid"]
