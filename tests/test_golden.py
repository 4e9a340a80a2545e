"""Known cases of the catalogue model: drive and segment names, paths, lineage, and the
outcomes of single changes, on one cluster ``amst-cl01`` under ``/ifs/z1``."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators import changes as C
from fleetlake.operators import lineage as LN
from fleetlake.operators import search as SR
from fleetlake.plans.lineage import version_requests

T0 = dt.datetime(2017, 8, 23, 7, 30, 4)
SEGMENT = "Z1_21YD3_CONT_20170823T073004-20170823T073520"


def _cluster(spark):
    # made-up cluster for the test
    return spark.createDataFrame(
        [("amst-cl01", 1.0, True, "nfs-1", "cluster-smb-1", "/ifs/z1")],
        "cluster_id string, weight float, available boolean, nfs_host string, smb_host string, path_prefix string")


def _entries(spark, rows):
    return spark.createDataFrame([(r, p, n, d, s, None) for r, p, n, d, s in rows],
                                 "root string, parent string, name string, is_dir boolean, size bigint, digest string")


def test_drive_names_parse_place_and_share(spark):
    root = "/ingest/st-1/crt-1"
    # made-up cartridge folders for the test
    e = _entries(spark, [(root, root, n, True, 4096) for n in (
        "Z1_MLB090_CONT_20170823T073004", "Z1_MLB090__CONT_20170823T073004", "INVALID_FOLDER_NAME")])
    got = {r.name: r for r in LN.derive_drives(LN.drive_folders(e), _cluster(spark)).collect()}
    for name in ("Z1_MLB090_CONT_20170823T073004", "Z1_MLB090__CONT_20170823T073004"):
        d = got[name]
        assert (d.drive_id, d.project_name, d.car_id, d.state, d.flc_state, d.reason) == (
            name, "Z1", "MLB090", "created", "not_ready", None)
        assert d.logged_at.replace(tzinfo=None) == T0
        assert d.cluster_id == "amst-cl01"
        assert d.target_path == "/ifs/z1/amst-cl01/raw/MLB090/201708/23T073004"
        assert d.smb_share.endswith("raw/MLB090/201708/23T073004/" + name)
    assert got["INVALID_FOLDER_NAME"].reason == "bad_name" and got["INVALID_FOLDER_NAME"].drive_id is None


def _drive(spark):
    return spark.createDataFrame([("Z1_21YD3_CONT_20170823T073004", "21YD3", "Z1", T0, "amst-cl01", "/t/d")],
                                 "drive_id string, car_id string, project_name string, logged_at timestamp, "
                                 "cluster_id string, target_path string")


def test_segment_paths_and_times(spark):
    e = _entries(spark, [("/t", "/t/d", SEGMENT + ".vpcap", False, 10)])
    s = LN.derive_segments(_drive(spark), e, _cluster(spark)).first()
    assert (s.segment_id, s.sequence, s.reason) == (SEGMENT, 1, None)
    assert s.started_at.replace(tzinfo=None) == T0
    assert s.ended_at.replace(tzinfo=None) == dt.datetime(2017, 8, 23, 7, 35, 20)
    assert s.perm_path == "/ifs/z1/amst-cl01/perm/21YD3/201708/23T073004/0001"
    for area in ("perm", "output", "resim"):
        assert getattr(s, f"{area}_path").endswith("/21YD3/201708/23T073004/0001")
        assert getattr(s, f"{area}_export").endswith("/21YD3/201708/23T073004/0001")
        assert getattr(s, f"{area}_share").endswith("/21YD3/201708/23T073004/0001")
    assert list(s.tags) == []


def test_segment_rejections(spark):
    names = {"Z1_21YD9_CONT_20170823T073004-20171222T121829": "car_mismatch",
             "Z2_21YD3_CONT_20170823T073004-20171222T121829": "project_mismatch",
             "Z1_21YD3_CONT_20170823T073004-0004": "bad_id"}
    e = _entries(spark, [("/t", "/t/d", n + ".vpcap", False, 10) for n in names])
    got = {r.segment_id: r.reason for r in LN.derive_segments(_drive(spark), e, _cluster(spark)).collect()}
    assert got == names


def _segments(spark, n=1, tag="raining"):
    rows = [(f"Z1_21YD3_CONT_20170823T073004-20170823T0735{i:02d}", "Z1_21YD3_CONT_20170823T073004", "Z1", "21YD3",
             "amst-cl01", T0, T0, ["test", tag], "/p", "/o", "/r") for i in range(n)]
    return spark.createDataFrame(rows, "segment_id string, drive_id string, project_name string, car_id string, "
                                       "cluster_id string, started_at timestamp, ended_at timestamp, "
                                       "tags array<string>, perm_path string, output_path string, resim_path string")


def test_sensor_from_segment_inherits(spark):
    none = spark.createDataFrame([], "sensor_id string")
    s = LN.derive_sensors(_segments(spark), none, ["FSRL"]).first()
    assert s.sensor_id == _segments(spark).first().segment_id + "_FSRL"
    assert (s.state, list(s.tags), s.perm_path, s.drive_id) == ("created", ["test", "raining"], "/p",
                                                                 "Z1_21YD3_CONT_20170823T073004")


def _sensors(spark):
    seg = _segments(spark).first()
    return spark.createDataFrame(
        [(seg.segment_id + "_FLC", seg.segment_id, "FLC", seg.drive_id, T0, T0, "/p", "/o", "/r", ["test"])],
        "sensor_id string, segment_id string, sensor_type string, drive_id string, started_at timestamp, "
        "ended_at timestamp, perm_path string, output_path string, resim_path string, tags array<string>")


def test_versions_inherit_and_repeat_conflicts(spark):
    sensors = _sensors(spark)
    none = spark.createDataFrame([], "sensorversion_id string")
    got = LN.derive_versions(version_requests(sensors, ["0145", "0011", "0011"]), sensors, none).collect()
    by = {(r.version, r.request_no): r for r in got}
    sid = sensors.first().sensor_id
    assert by[("0145", 1)].sensorversion_id == sid + "_0145" and by[("0145", 1)].state == "created"
    assert list(by[("0145", 1)].tags) == ["test"] and by[("0145", 1)].perm_path == "/p"
    assert by[("0011", 2)].reason is None and by[("0011", 3)].reason == "conflict"


def test_version_from_file_name(spark):
    sensors = _sensors(spark)
    sid = sensors.first().sensor_id
    files = spark.createDataFrame([("/ret", sid + "_0023.dat"), ("/ret", sid + ".dat")], "parent string, name string")
    got = {r.name: r for r in LN.versions_from_files(files, sensors).collect()}
    assert got[sid + "_0023.dat"].version == "0023" and got[sid + "_0023.dat"].reason is None
    assert got[sid + ".dat"].reason == "bad_version"


def test_scenario_of_tagged_segments(spark):
    got = LN.scenario_members(_segments(spark, 20, "abcdef"), "s", "u", "abcdef")
    assert got.count() == 20


def _drives(spark):
    # made-up drive rows for the test
    return spark.createDataFrame(
        [("d1", "CAR1", "Z4", "copied", "not_ready", "st-1", ["test", "raining", "test"], 10, 0, {}, T0)],
        "drive_id string, car_id string, project_name string, state string, flc_state string, ingest_station string, "
        "tags array<string>, size bigint, ingest_duration int, extra map<string,string>, updated_at timestamp")


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "drive", doc, op, fields, tags, T0) for i, (doc, op, fields, tags) in enumerate(rows)],
        "seq bigint, entity string, doc_id string, op string, fields map<string,string>, tags array<string>, "
        "requested_at timestamp")


def test_misspelt_field_finds_nothing(spark):
    d = _drives(spark)
    assert d.filter(SR.field_equals(d, {"projekt_name": "Z4"})).count() == 0
    assert d.filter(SR.field_equals(d, {"project_name": "Z4"})).count() == 1


def test_single_changes(spark):
    d = _drives(spark)
    r = _requests(spark, [("d1", "set_fields", {"car_id": "X"}, None), ("d1", "add_tags", {}, ["tag-1", "tag-2"]),
                          ("d1", "remove_tags", {}, ["test", "raining"]), ("d1", "set_state", {"state": "fake-state"}, None),
                          ("nope", "set_state", {"state": "copied"}, None)])
    assert C.set_fields(d, r).first().outcome == "protected"
    assert list(C.tag_change(d, r, "add_tags").first().tags) == ["test", "raining", "test", "tag-1", "tag-2"]
    assert list(C.tag_change(d, r, "remove_tags").first().tags) == []
    states = {x.doc_id: x.outcome for x in C.set_state(d, r).collect()}
    assert states == {"d1": "invalid", "nope": "not_found"}


def test_deleting_children_of_an_unknown_drive_removes_nothing(spark):
    seg = _segments(spark, 3)
    req = spark.createDataFrame([("unknown",), ("Z1_21YD3_CONT_20170823T073004",)], "doc_id string")
    remaining, report = C.delete_children(seg, "drive_id", req)
    assert {r.drive_id: r.deleted for r in report.collect()} == {"unknown": 0, "Z1_21YD3_CONT_20170823T073004": 3}
    assert remaining.count() == 0
    assert report.filter(F.col("deleted") < 0).count() == 0
