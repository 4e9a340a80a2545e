"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "storage_clusters", "drives", "disks", "port_rules", "segments", "sensors", "sensor_versions", "outputs",
    "file_entries", "readers", "cartridges", "journal", "device_events", "change_requests", "run_items",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not isinstance(v, tuple):
            return tuple(sorted((str(k), _norm(x)) for k, x in items))
        return tuple(_norm(x) for x in items)
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x.asDict(recursive=True) if hasattr(x, "asDict") else x) for x in r))
    return out


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def same(a: list[tuple], b: list[tuple]) -> bool:
    key = lambda r: tuple("" if x is None else repr(x) for x in r)
    return sorted(a, key=key) == sorted(b, key=key)
