"""Ordered change application checked against a request-by-request Python replay."""

import datetime as dt
import os

import pandas as pd

from fleetlake.model import DRIVE_FIELDS, DRIVE_PROTECTED, DRIVE_STATES
from fleetlake.plans import changes as P


def _read(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _current(df, key):
    return df.sort_values(["updated_at", "month"]).groupby(key).tail(1).set_index(key)


def _replay_drives(base):
    drives = _current(_read(base, "drives"), "drive_id")
    state = {k: dict(r) for k, r in drives.iterrows()}
    reqs = _read(base, "change_requests")
    reqs = reqs[reqs.entity == "drive"].sort_values("seq")
    out = {}
    for _, r in reqs.iterrows():
        fields = dict(r.fields) if r.fields is not None else {}
        doc = state.get(r.doc_id)
        if doc is None:
            out[r.seq] = "not_found"
            continue
        op = r.op
        if op in ("set_fields", "remove_field") and any(k in DRIVE_PROTECTED for k in fields):
            out[r.seq] = "protected"
            continue
        if op == "set_state" and fields.get("state") not in DRIVE_STATES:
            out[r.seq] = "invalid"
            continue
        if op == "patch":
            bad = False
            for k, v in fields.items():
                if k in ("size", "ingest_duration", "file_count") and v is not None:
                    try:
                        int(v)
                    except ValueError:
                        bad = True
            if bad:
                out[r.seq] = "invalid"
                continue
        out[r.seq] = "ok"
        if op == "delete":
            del state[r.doc_id]
        elif op == "add_tags":
            doc["tags"] = list(doc["tags"]) + list(r.tags)
        elif op == "remove_tags":
            doc["tags"] = [t for t in doc["tags"] if t not in set(r.tags)]
        elif op in ("patch", "set_fields", "set_state"):
            extra = dict(doc["extra"] or [])
            for k, v in fields.items():
                if k in DRIVE_FIELDS:
                    doc[k] = int(v) if k in ("size", "ingest_duration", "file_count") and v is not None else v
                else:
                    extra[k] = v
            doc["extra"] = list(extra.items())
        elif op == "remove_field":
            extra = dict(doc["extra"] or [])
            for k in fields:
                if k in DRIVE_FIELDS:
                    doc[k] = None
                extra.pop(k, None)
            doc["extra"] = list(extra.items())
        if op not in ("remove_field", "delete"):
            doc["updated_at"] = r.requested_at
    return out, state


def test_apply_drive_changes_matches_replay(spark, base, tmp_path):
    expected, state = _replay_drives(base)
    out = str(tmp_path / "applied")
    got = {r.seq: r.outcome for r in P.apply_drive_changes(spark, base, out=out).collect()}
    assert got == expected
    new = {r.drive_id: r for r in spark.read.parquet(os.path.join(out, "drives")).collect()}
    assert set(new) == set(state)
    for k, doc in state.items():
        row = new[k]
        assert list(row.tags) == list(doc["tags"]), k
        assert row.state == doc["state"] and row.flc_state == doc["flc_state"], k
        assert row.ingest_station == doc["ingest_station"], k
        assert dict(row.extra or {}) == dict(doc["extra"] or []), k
        assert pd.Timestamp(row.updated_at, tz="UTC") == pd.Timestamp(doc["updated_at"]).tz_convert("UTC"), k


def _replay_readers(base, usb):
    readers = _read(base, "readers")
    if usb:
        readers = readers[readers.doc_type == "usbreader"]
    state = {r.reader_id: dict(r) for _, r in readers.iterrows()}
    reqs = _read(base, "change_requests")
    reqs = reqs[(reqs.entity == "reader") & (reqs.op == "update_reader")].sort_values("seq")
    field, emptied = ("mount_state", "unmounted") if usb else ("status", "empty")
    for _, r in reqs.iterrows():
        doc = state.get(r.doc_id)
        if doc is None:
            continue
        fields = dict(r.fields)
        doc.update(fields)
        if "ingest_state" not in fields and doc[field] == emptied and doc["ingest_state"] == "processed":
            doc["ingest_state"] = "idle"
    return state


def test_update_readers_matches_replay(spark, base):
    state = _replay_readers(base, usb=False)
    for r in P.update_readers(spark, base).collect():
        doc = state[r.reader_id]
        assert (r.status, r.ingest_state, r.mount_state, r.message) == (
            doc["status"], doc["ingest_state"], doc["mount_state"], doc["message"]), r.reader_id


def test_update_usb_readers_matches_replay(spark, base):
    state = _replay_readers(base, usb=True)
    rows = P.update_usb_readers(spark, base).collect()
    assert len(rows) == len(state)
    for r in rows:
        doc = state[r.reader_id]
        assert (r.mount_state, r.ingest_state) == (doc["mount_state"], doc["ingest_state"]), r.reader_id


def test_version_updates_write_a_later_row_of_each_version(spark, tmp_path):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 5)
    base, out = str(tmp_path / "base"), str(tmp_path / "out")
    spark.createDataFrame(
        [(f"s{i}_0300", f"s{i}", "0300", "requested", "/perm", old, ["t"], {"a": "1"}, "2024-01") for i in range(4)],
        "sensorversion_id string, sensor_id string, version string, state string, perm_path string, updated_at timestamp, "
        "tags array<string>, extra map<string,string>, month string").write.parquet(f"{base}/sensor_versions.parquet")
    requests = [(1, "s0_0300", {"state": "started", "sensor_id": "other"}), (2, "s0_0300", {"perm_path": "/new", "note": "x"}),
                (3, "s1_0300", {"state": "lost"}), (4, "gone", {"state": "failed"}), (5, "s2_0300", {"perm_path": None, "tags": "no list"}),
                (6, "s0_0300", {"state": "completed"})]
    spark.createDataFrame([(seq, "sensor_version", i, "update_version", f, new + dt.timedelta(days=seq)) for seq, i, f in requests],
                          "seq long, entity string, doc_id string, op string, fields map<string,string>, requested_at timestamp"
                          ).write.parquet(f"{base}/change_requests.parquet")
    outcomes = {r.seq: r.outcome for r in P.update_versions(spark, base, out=out).collect()}
    assert outcomes == {1: "ok", 2: "ok", 3: "invalid", 4: "not_found", 5: "ok", 6: "ok"}
    rows = {r.sensorversion_id: r for r in spark.read.parquet(f"{out}/sensor_versions").collect()}
    assert set(rows) == {"s0_0300", "s2_0300"}
    r = rows["s0_0300"]
    assert (r.sensor_id, r.state, r.perm_path, r.extra, r.month) == ("s0", "completed", "/new", {"a": "1", "note": "x"}, "2024-03")
    assert r.updated_at == new + dt.timedelta(days=6)
    assert (rows["s2_0300"].perm_path, rows["s2_0300"].tags, rows["s2_0300"].state) == (None, ["t"], "requested")
