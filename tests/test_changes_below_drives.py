"""Drive requests carried to the documents below, against a replay of one request after another."""

import os

import pandas as pd
import pytest

from fleetlake.model import SEGMENT_ANNOTATIONS, SEGMENT_STATES, SENSOR_STATES
from fleetlake.plans import changes as P
from tests.conftest import data_dir

KEYS = {"segment": "segment_id", "sensor": "sensor_id", "output": "asdmoutput_id"}
FREE = {"segment": ["sequence", *SEGMENT_ANNOTATIONS], "sensor": ["started_at", "ended_at"], "output": []}
STATES = {"segment": (SEGMENT_STATES, "completed"), "sensor": (SENSOR_STATES, "shipped"), "output": ([], None)}
NUMBERS = {"sequence", "Temperature", "SpeedLimit"}


def _replay(spark, base):
    """Outcomes by request and document, and what is left of each document."""
    read = lambda name: [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(base, f"{name}.parquet")).collect()]
    requests = sorted({r["seq"]: r for r in read("change_requests")}.values(), key=lambda r: r["seq"])
    requests = [r for r in requests if r["entity"] == "drive" and r["op"] != "patch"]
    outcomes, left, drive_of = {}, {}, {}
    for entity, key in KEYS.items():
        docs = {}
        for row in sorted(read(f"{entity}s"), key=lambda r: (r["updated_at"], r["month"])):
            docs[row[key]] = row
        if entity == "segment":
            drive_of = {doc: row["drive_id"] for doc, row in docs.items()}
        states, processed = STATES[entity]
        for doc, row in docs.items():
            columns, gone = set(row), False
            for r in (r for r in requests if r["doc_id"] is not None and r["doc_id"] == drive_of.get(row["segment_id"])):
                fields, op = r["fields"] or {}, r["op"]
                state = processed if fields.get("state") == "processed" else fields.get("state")
                if op in ("set_fields", "remove_field") and any(f in columns and f not in FREE[entity] for f in fields):
                    outcome = "protected"
                elif op not in ("set_state", "set_fields", "remove_field", "add_tags", "remove_tags", "delete"):
                    outcome = "invalid"
                elif op in ("set_state", "add_tags", "remove_tags") and not states or op == "set_state" and state not in states:
                    outcome = "invalid"
                elif op == "set_fields" and any(f in NUMBERS & columns and v is not None and not v.isdigit() for f, v in fields.items()):
                    outcome = "invalid"
                else:
                    outcome = "not_found" if gone else "ok"
                if outcome == "ok":
                    if op == "delete":
                        gone = True
                    elif op == "set_state":
                        row["state"] = state
                    elif op == "add_tags":
                        row["tags"] = [*row["tags"], *(r["tags"] or [])]
                    elif op == "remove_tags":
                        row["tags"] = [t for t in row["tags"] if t not in (r["tags"] or [])]
                    for name, value in fields.items() if op in ("set_fields", "remove_field") else ():
                        if name in columns:
                            row[name] = float(value) if op == "set_fields" and value is not None else None
                        elif op == "set_fields":
                            row["extra"] = {**(row["extra"] or {}), name: value}
                        else:
                            row["extra"] = {k: v for k, v in (row["extra"] or {}).items() if k != name}
                    if op != "remove_field":
                        row["updated_at"] = r["requested_at"]
                shown = outcome == "ok" and op != "delete" and states
                outcomes[r["seq"], entity, doc] = (op, outcome, row["state"] if shown else None, list(row["tags"]) if shown else None)
            if not gone:
                left[entity, doc] = row
    return outcomes, left


def _check(spark, base, out):
    outcomes, left = _replay(spark, base)
    rows = P.apply_catalog_changes(spark, base, out).collect()
    assert len(rows) == len(outcomes)
    assert {(r.seq, r.entity, r.doc_id): (r.op, r.outcome, r.state, r.tags) for r in rows} == outcomes
    for entity, key in KEYS.items():
        new = {r[key]: r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(out, f"{entity}s")).collect()}
        expected = {doc: row for (kind, doc), row in left.items() if kind == entity}
        assert new.keys() == expected.keys()
        for doc, row in expected.items():
            assert {k: v for k, v in new[doc].items() if k != "month"} == {k: v for k, v in row.items() if k != "month"}
    return {outcome for _, outcome, _, _ in outcomes.values()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requests_reach_all_documents_below(spark, tmp_path, folder):
    _check(spark, data_dir(folder), str(tmp_path / "out"))


def test_every_rule_of_every_kind(spark, tmp_path):
    """Made-up requests for the drives with the most segments, so that all rules meet."""
    base = data_dir("sf0.01")
    segments = pd.read_parquet(os.path.join(base, "segments.parquet"))
    drives = segments.groupby("drive_id").size().sort_values().index[-4:].tolist()
    steps = [("add_tags", {}, ["x", "y"]), ("set_state", {"state": "processed"}, None), ("remove_tags", {}, ["x"]),
             ("set_fields", {"sequence": "7", "Weather": None, "own": "1"}, None), ("add_tags", {}, ["x"]),
             ("set_fields", {"Temperature": "warm"}, None), ("set_fields", {"tags": "[]"}, None), ("remove_field", {"own": None}, None),
             ("set_state", {"state": "created"}, None), ("set_state", {"state": "shipped"}, None), ("remove_field", {"SpeedLimit": None}, None),
             ("archive", {}, None), ("set_fields", {"own": "2"}, None), ("delete", {}, None), ("add_tags", {}, ["z"])]
    when = pd.Timestamp("2024-12-01", tz="UTC")
    rows = [(100 * i + k, "drive", drive, op, fields, tags, (when + pd.Timedelta(minutes=100 * i + k)).to_pydatetime())
            for i, drive in enumerate(drives) for k, (op, fields, tags) in enumerate(steps[:len(steps) - 2 * i])]
    made = tmp_path / "base"
    made.mkdir()
    for name in ("segments", "sensors", "outputs"):
        (made / f"{name}.parquet").symlink_to(os.path.join(base, f"{name}.parquet"))
    spark.createDataFrame(rows, "seq long, entity string, doc_id string, op string, fields map<string,string>, tags array<string>, "
                                "requested_at timestamp").write.parquet(str(made / "change_requests.parquet"))
    assert _check(spark, str(made), str(tmp_path / "out")) == {"ok", "protected", "invalid", "not_found"}
