"""The recording naming grammar as Spark column expressions.

Drive      ``P_C_CONT_TS``            (anchored at the start only; any suffix stays in the id)
Segment    ``P_C_CONT_TS-TS``         (anchored at both ends)
Sensor     ``{segment}_{TYPE}``       (TYPE is 2-4 capital letters)
Version    ``{sensor}_{NNNN}``        (4 digits)

P (project) and C (car) are ASCII alphanumeric, one or two underscores may precede
``CONT`` and TS is ``yyyyMMdd'T'HHmmss`` in UTC. A TS must also be a real time, so
month 13 or 30 February make the name invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_PATTERN = "yyyyMMdd'T'HHmmss"
_TS = r"([0-9]{8}T[0-9]{6})"
_PC = r"([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_"

DRIVE_RE = "^" + _PC + _TS
SEGMENT_BODY = _PC + _TS + "-" + _TS
SEGMENT_RE = "^" + SEGMENT_BODY + "$"
# groups: 1 segment id, 2 project, 3 car, 4 start, 5 end, 6 sensor type
SENSOR_RE = "^(" + SEGMENT_BODY + ")_([A-Z]{2,4})$"
# groups: 1 sensor id, 2 segment id, 3 project, 4 car, 5 start, 6 end, 7 sensor type, 8 version
VERSION_RE = "^((" + SEGMENT_BODY + ")_([A-Z]{2,4}))_([0-9]{4})$"


def parse_ts(text: Column) -> Column:
    """``yyyyMMddTHHmmss`` text to a UTC timestamp; null when it is not a real time."""
    return F.try_to_timestamp(text, F.lit(TS_PATTERN))


def _group(col: Column, pattern: str, idx: int) -> Column:
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, idx))


def drive_parts(name: Column) -> dict[str, Column]:
    """Project, car and logged time of a drive folder name, plus a validity flag."""
    ts = parse_ts(_group(name, DRIVE_RE, 3))
    ok = name.rlike(DRIVE_RE) & ts.isNotNull()
    return {
        "valid": F.coalesce(ok, F.lit(False)),
        "project": F.when(ok, F.regexp_extract(name, DRIVE_RE, 1)),
        "car": F.when(ok, F.regexp_extract(name, DRIVE_RE, 2)),
        "logged_at": F.when(ok, ts),
    }


def segment_parts(stem: Column) -> dict[str, Column]:
    """Project, car, start and end of a segment id, plus a validity flag."""
    start = parse_ts(_group(stem, SEGMENT_RE, 3))
    end = parse_ts(_group(stem, SEGMENT_RE, 4))
    ok = stem.rlike(SEGMENT_RE) & start.isNotNull() & end.isNotNull()
    return {
        "valid": F.coalesce(ok, F.lit(False)),
        "project": F.when(ok, F.regexp_extract(stem, SEGMENT_RE, 1)),
        "car": F.when(ok, F.regexp_extract(stem, SEGMENT_RE, 2)),
        "start": F.when(ok, start),
        "end": F.when(ok, end),
    }


def sensor_parts(stem: Column) -> dict[str, Column]:
    """Parts of a sensor id ``{segment}_{TYPE}``; both segment times must be real."""
    start = parse_ts(_group(stem, SENSOR_RE, 4))
    end = parse_ts(_group(stem, SENSOR_RE, 5))
    ok = stem.rlike(SENSOR_RE) & start.isNotNull() & end.isNotNull()
    return {
        "valid": F.coalesce(ok, F.lit(False)),
        "segment_id": F.when(ok, F.regexp_extract(stem, SENSOR_RE, 1)),
        "project": F.when(ok, F.regexp_extract(stem, SENSOR_RE, 2)),
        "car": F.when(ok, F.regexp_extract(stem, SENSOR_RE, 3)),
        "start": F.when(ok, start),
        "end": F.when(ok, end),
        "sensor_type": F.when(ok, F.regexp_extract(stem, SENSOR_RE, 6)),
    }


def version_parts(stem: Column) -> dict[str, Column]:
    """Parts of a sensor version id ``{sensor}_{NNNN}``; both segment times must be real."""
    start = parse_ts(_group(stem, VERSION_RE, 5))
    end = parse_ts(_group(stem, VERSION_RE, 6))
    ok = stem.rlike(VERSION_RE) & start.isNotNull() & end.isNotNull()
    return {
        "valid": F.coalesce(ok, F.lit(False)),
        "sensor_id": F.when(ok, F.regexp_extract(stem, VERSION_RE, 1)),
        "segment_id": F.when(ok, F.regexp_extract(stem, VERSION_RE, 2)),
        "project": F.when(ok, F.regexp_extract(stem, VERSION_RE, 3)),
        "car": F.when(ok, F.regexp_extract(stem, VERSION_RE, 4)),
        "start": F.when(ok, start),
        "end": F.when(ok, end),
        "sensor_type": F.when(ok, F.regexp_extract(stem, VERSION_RE, 7)),
        "version": F.when(ok, F.regexp_extract(stem, VERSION_RE, 8)),
    }


def stem_of(name: Column) -> Column:
    """File name without its last extension (names without a dot are kept whole)."""
    return F.when(name.contains("."), F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)


def extension_of(name: Column) -> Column:
    """Last extension including the dot, or empty text."""
    return F.regexp_extract(name, r"(\.[^.]*)$", 1)


def compact_ts(ts: Column) -> Column:
    """A timestamp written back in the ``yyyyMMddTHHmmss`` form."""
    return F.date_format(ts, TS_PATTERN)


def relative_dir(car: Column, logged_at: Column) -> Column:
    """``{car}/{yyyyMM}/{ddTHHmmss}``: where a drive's files live inside a storage area."""
    return F.concat(
        car, F.lit("/"), F.date_format(logged_at, "yyyyMM"), F.lit("/"),
        F.date_format(logged_at, "dd'T'HHmmss"),
    )
