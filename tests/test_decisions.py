"""Behaviours chosen where the recorded system was ambiguous or inconsistent."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators import changes as C
from fleetlake.operators import ingest as I
from fleetlake.operators import runs as R
from fleetlake.operators import lineage as LN
from fleetlake.operators.reports import ingest_rate

T0 = dt.datetime(2017, 8, 23, 7, 30, 4)


def test_rejected_files_still_take_their_number(spark):
    drives = spark.createDataFrame([("Z1_CAR1_CONT_20170823T073004", "CAR1", "Z1", T0, "cl", "/t/d")],
                                   "drive_id string, car_id string, project_name string, logged_at timestamp, "
                                   "cluster_id string, target_path string")
    names = ["Z1_CAR1_CONT_20170823T073004-20170823T073504.vpcap", "Z1_CAR1_CONT_20170823T073004-2017.vpcap",
             "Z1_CAR1_CONT_20170823T073504-20170823T074004.vpcap", "drive_info.json"]
    e = spark.createDataFrame([("/t", "/t/d", n, False, 1, None) for n in names],
                              "root string, parent string, name string, is_dir boolean, size bigint, digest string")
    clusters = spark.createDataFrame([("cl", "/ifs")], "cluster_id string, path_prefix string")
    got = {r.file_name: (r.sequence, r.reason) for r in I.segment_files(drives, e, clusters).collect()}
    # numbered in byte order of the names: "-2017.vpcap" sorts before "-20170823T073504.vpcap"
    assert got == {names[1]: (1, "bad_id"), names[0]: (2, None), names[2]: (3, None), names[3]: (4, "bad_id")}


def test_a_run_that_ran_out_of_space_is_truncated_not_failed(spark):
    # made-up tries of four runs
    tries = [(1, "a", "copied"), (1, "b", "failed"), (1, "c", "no_space"), (2, "a", "bad_name"), (2, "b", "copied"),
             (3, "a", "failed"), (3, "a", "copied"), (3, "lost+found", "ignored"), (4, "a", "failed"), (4, "a", "failed"),
             (4, "a", "failed"), (4, "b", "no_space"), (5, "a", "failed")]
    rows = [(i, run, "CAR", element, status) for i, (run, element, status) in enumerate(tries)]
    items = spark.createDataFrame(rows + rows[:1], "item_id long, run_seq long, mode string, element string, status string")
    got = {r.run_seq: (r.total, r.processed, r.errors, r.open, r.error_elements, r.verdict) for r in R.run_summary(items).collect()}
    assert got == {1: (3, 1, 0, 2, [], "truncated"), 2: (2, 1, 1, 0, ["a"], "failed"), 3: (2, 1, 0, 0, [], "passed"),
                   4: (2, 0, 1, 1, ["a"], "failed"), 5: (1, 0, 1, 0, ["a"], "failed")}


def test_weights_accept_any_number_from_zero(spark):
    clusters = spark.createDataFrame([("a", 1.0, True), ("b", 1.0, True)],
                                     "cluster_id string, weight float, available boolean")
    t = dt.datetime(2024, 1, 1)
    reqs = spark.createDataFrame([
        (1, "cluster", "a", "set_weight", {"weight": "0.5"}, t), (2, "cluster", "b", "set_weight", {"weight": "-1"}, t),
        (3, "cluster", "b", "set_weight", {"weight": "heavy"}, t), (4, "cluster", "a", "disable", {}, t),
        (5, "cluster", "a", "set_weight", {"weight": "0"}, t), (6, "cluster", "zz", "enable", {}, t),
    ], "seq bigint, entity string, doc_id string, op string, fields map<string,string>, requested_at timestamp")
    got = {r.cluster_id: (r.available, r.weight, r.applied) for r in C.update_clusters(clusters, reqs).collect()}
    assert got == {"a": (False, 0.0, 3), "b": (True, 1.0, 0)}


def test_unknown_duration_gives_no_rate(spark):
    df = spark.createDataFrame([(100, 0), (100, None), (100, 4)], "size bigint, d int")
    got = [r.rate for r in df.select(ingest_rate(F.col("size"), F.col("d")).alias("rate")).collect()]
    assert got == [None, None, 25.0]


def test_missing_host_or_path_leaves_the_share_empty(spark):
    o = spark.createDataFrame([("o1", None, "h", "/p"), ("o2", "", None, "/p"), ("o3", "", "h", None),
                               ("o4", "\\\\x\\y", "h", "/p"), ("o5", "", "h", "/p")],
                              "asdmoutput_id string, smb_share string, smb_host string, path string")
    got = {r.asdmoutput_id: r.smb_share for r in LN.fill_share(o).collect()}
    assert got == {"o1": "\\\\h/p", "o2": None, "o3": None, "o4": "\\\\x\\y", "o5": "\\\\h/p"}


def test_configuration_broadcast_refuses_a_large_table(spark):
    import pytest

    from fleetlake.operators.dimensions import checked_broadcast
    rules = spark.range(11).withColumnRenamed("id", "pattern")
    assert checked_broadcast(rules, "port rules", max_rows=11).count() == 11
    with pytest.raises(ValueError):
        checked_broadcast(rules, "port rules", max_rows=10)


def test_station_comes_from_the_cartridge_root(spark):
    df = spark.createDataFrame([("/ingest/st-7/crt-1",), ("/mnt/cart/st.8/crt-2",), ("/elsewhere/x",)], "root string")
    got = [r.s for r in df.select(I.station_of(F.col("root"), "/ingest/").alias("s")).collect()]
    assert got == ["st-7", "", ""]
    got = [r.s for r in df.select(I.station_of(F.col("root"), "/mnt/cart/").alias("s")).collect()]
    assert got == ["", "st.8", ""]
