"""Pipelines end to end on real files in a scratch folder: a cartridge is ingested,
copied and verified twice; ready drives ship their sensor files to an egest mount."""

import datetime as dt
import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq

from fleetlake.operators.current import latest
from fleetlake.plans import ingest as PI

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 6, 1, tzinfo=UTC)


def _listing(*roots):
    """Entries of every folder under the given roots, as a directory listing lists them."""
    rows = []
    for root in roots:
        for parent, dirs, files in os.walk(root):
            for d in dirs:
                rows.append((root, parent, d, True, 4096, NOW, None, NOW))
            for f in files:
                p = os.path.join(parent, f)
                with open(p, "rb") as fh:
                    digest = hashlib.md5(fh.read()).hexdigest()
                rows.append((root, parent, f, False, os.path.getsize(p), NOW, digest, NOW))
    names = ["root", "parent", "name", "is_dir", "size", "modified_at", "digest", "listed_at"]
    return pa.table(list(zip(*rows)) if rows else [[] for _ in names], names=names)


def _write(base, name, table):
    os.makedirs(base, exist_ok=True)
    pq.write_table(table, os.path.join(base, f"{name}.parquet"))


def _clusters(prefix):
    return pa.table({"cluster_id": ["cl-a"], "weight": pa.array([1.0], pa.float32()), "available": [True],
                     "nfs_host": ["nfs-a"], "smb_host": ["smb-a"], "path_prefix": [prefix], "updated_at": [NOW]})


def _drive_table(rows):
    cols = ["drive_id", "car_id", "project_name", "cluster_id", "ingest_station", "logged_at", "updated_at",
            "nfs_host", "smb_host", "smb_share", "source_path", "target_path", "state", "flc_state", "tags", "size",
            "file_count", "ingest_duration", "extra", "month"]
    types = [pa.string()] * 5 + [pa.timestamp("us", "UTC")] * 2 + [pa.string()] * 7 + [
        pa.list_(pa.string()), pa.int64(), pa.int32(), pa.int32(), pa.map_(pa.string(), pa.string()), pa.string()]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=cols)


def test_cartridge_ingested_copied_and_verified_twice(spark, tmp_path):
    # made-up cartridge with four drive folders of three files each
    cart = tmp_path / "ingest" / "st-1" / "crt-1"
    for d in range(4):
        folder = cart / f"Z1_CAR{d}_CONT_20240101T0{d}0000"
        folder.mkdir(parents=True)
        for i in range(3):
            (folder / f"Z1_CAR{d}_CONT_20240101T0{d}0000-20240101T0{d}0{i}00.vpcap").write_bytes(os.urandom(64 + i))
    (cart / "lost+found").mkdir()
    ifs = tmp_path / "ifs"
    base = str(tmp_path / "catalogue")
    _write(base, "storage_clusters", _clusters(str(ifs)))
    _write(base, "drives", _drive_table([]))
    _write(base, "file_entries", _listing(str(cart)))
    run1 = str(tmp_path / "run1")
    prefix = str(tmp_path / "ingest") + "/"
    out1 = {r.dir_name: r for r in PI.ingest_drives(spark, base, out=run1, copy=True, root_prefix=prefix).collect()}
    assert {r.outcome for r in out1.values()} == {"registered"} and len(out1) == 4
    copies = spark.read.parquet(os.path.join(run1, "copy_outcomes"))
    assert copies.count() == 12 and {r.outcome for r in copies.collect()} == {"copied"}
    drives = latest(spark.read.parquet(os.path.join(run1, "drives")), "drive_id").collect()
    assert [(r.state, r.flc_state, r.ingest_duration > 0) for r in drives] == [("copied", "not_ready", True)] * 4
    log = [r.message for r in spark.read.parquet(os.path.join(run1, "journal")).collect()]
    assert sum(m.startswith("ingest registered") for m in log) == 4 and sum(m.startswith("ingest copied") for m in log) == 4

    # the next catalogue holds the new drives, and the targets are listed too
    base = str(tmp_path / "catalogue2")
    _write(base, "storage_clusters", _clusters(str(ifs)))
    _write(base, "file_entries", _listing(str(cart), str(ifs)))
    new = spark.read.parquet(os.path.join(run1, "drives"))
    new.write.parquet(os.path.join(base, "drives.parquet"))
    checked = PI.verify_ingest(spark, base, prefix).collect()
    assert len(checked) == 4 and all(r.verified and r.source_count == 3 == r.target_count for r in checked)
    assert PI.verify_ingest_status(spark, base, prefix).first().status == "passed"

    run2 = str(tmp_path / "run2")
    out2 = PI.ingest_drives(spark, base, out=run2, copy=True, root_prefix=prefix).collect()
    assert {r.outcome for r in out2} == {"known"}
    assert {r.outcome for r in spark.read.parquet(os.path.join(run2, "copy_outcomes")).collect()} == {"skipped"}
    assert all(r.verified for r in PI.verify_ingest(spark, base, prefix).collect())


def test_listing_roots_on_executors_matches_a_plain_walk(spark, tmp_path):
    from fleetlake.sources.listing import list_paths
    # made-up cartridge trees for the test
    for c in ("crt-1", "crt-2"):
        d = tmp_path / "ingest" / "st-1" / c / "Z1_CAR1_CONT_20240101T000000" / "logs"
        d.mkdir(parents=True)
        (d.parent / "a.vpcap").write_bytes(b"abc")
        (d / "run.log").write_bytes(b"")
    roots = [str(tmp_path / "ingest" / "st-1" / c) for c in ("crt-1", "crt-2")]
    got = list_paths(spark, roots, parallelism=2, with_digest=True).collect()
    expected = _listing(*roots).to_pylist()
    files = {(r.parent, r.name): (r.size, r.digest) for r in got if not r.is_dir}
    assert files == {(r["parent"], r["name"]): (r["size"], r["digest"]) for r in expected if not r["is_dir"]}
    dirs = {(r.parent, r.name) for r in got if r.is_dir}
    assert dirs == {(r["parent"], r["name"]) for r in expected if r["is_dir"]}


def test_usb_logs_are_routed_to_the_car_log_area(spark, tmp_path):
    # made-up USB device with a car log file and a LOG folder
    dev = tmp_path / "usb" / "sdf"
    (dev / "LOG" / "sub").mkdir(parents=True)
    (dev / "ABCD123_XYZ789.txt").write_bytes(b"")
    (dev / "LOG" / "a.log").write_bytes(b"one")
    (dev / "LOG" / "sub" / "b.log").write_bytes(b"two")
    ifs = tmp_path / "ifs"
    base = str(tmp_path / "catalogue")
    _write(base, "storage_clusters", _clusters(str(ifs)))
    _write(base, "file_entries", _listing(str(dev)))
    out = str(tmp_path / "routed")
    from fleetlake.plans import ingest as PI2
    routes = PI2.route_usb_logs(spark, base, cluster_id="cl-a", as_of="2024-06-01T12:00:00Z", out=out, copy=True)
    r = routes.first()
    assert (r.car, r.status) == ("XYZ789", "ok")
    assert r.target == f"{ifs}/cl-a/raw/XYZ789/melco/LOG_20240601T120000"
    assert (ifs / "cl-a" / "raw" / "XYZ789" / "melco" / "LOG_20240601T120000" / "sub" / "b.log").read_bytes() == b"two"
    assert {x.outcome for x in spark.read.parquet(os.path.join(out, "usb_log_copies")).collect()} == {"copied"}
