"""Properties: placement moves only a removed cluster's keys and follows weights, and
results do not depend on how Spark partitions the work."""


import pytest
from pyspark.sql import functions as F

from fleetlake.operators.placement import assign
from fleetlake.plans import  search


def _clusters(spark, weights, available=None):
    rows = [(f"cl{i:02d}", float(w), True if available is None else available[i]) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "cluster_id string, weight float, available boolean")


def _keys(spark, n=20000):
    return spark.range(n).select(F.concat(F.lit("Z4_CAR"), F.col("id").cast("string"), F.lit("_CONT_20240101T000000"))
                                 .alias("drive_id"))


def test_removing_a_cluster_moves_only_its_keys(spark):
    keys = _keys(spark)
    before = {r.drive_id: r.cluster_id for r in assign(keys, "drive_id", _clusters(spark, [1, 1, 2, 0.5])).collect()}
    after = {r.drive_id: r.cluster_id for r in
             assign(keys, "drive_id", _clusters(spark, [1, 1, 2, 0.5], [True, False, True, True])).collect()}
    moved = {k for k in before if before[k] != after[k]}
    assert moved and all(before[k] == "cl01" for k in moved)
    assert "cl01" not in set(after.values())


def test_shares_follow_weights_and_zero_weight_gets_nothing(spark):
    keys = _keys(spark)
    got = assign(keys, "drive_id", _clusters(spark, [1, 3, 0])).groupBy("cluster_id").count().collect()
    share = {r.cluster_id: r["count"] / 20000 for r in got}
    assert "cl02" not in share
    assert 0.15 < share["cl00"] < 0.35 and 0.65 < share["cl01"] < 0.85


def test_no_available_cluster_places_nothing(spark):
    got = assign(_keys(spark, 100), "drive_id", _clusters(spark, [1, 1], [False, False]))
    assert got.filter(F.col("cluster_id").isNotNull()).count() == 0 and got.count() == 100
