"""The naming grammar as Spark expressions agrees with a plain Python reading of it on
generated names, valid and broken."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlake.operators import listings as L

ALNUM = st.text(alphabet="ABCZaz09", min_size=1, max_size=4)
STAMP = st.builds(lambda y, mo, d, h, mi, s: f"{y:04d}{mo:02d}{d:02d}T{h:02d}{mi:02d}{s:02d}",
                  st.integers(2015, 2026), st.integers(1, 13), st.integers(1, 31), st.integers(0, 24),
                  st.integers(0, 59), st.integers(0, 59))
SEP = st.sampled_from(["_", "__", "___"])


def _ts(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%dT%H%M%S")
    except ValueError:
        return None


SEG = r"([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})-([0-9]{8}T[0-9]{6})"


def _kind(name, is_dir):
    stem = name if is_dir or "." not in name else name[: name.rindex(".")]
    m = re.fullmatch("((" + SEG + ")_([A-Z]{2,4}))_([0-9]{4})", stem)
    if m and _ts(m.group(5)) and _ts(m.group(6)):
        return "version"
    m = re.fullmatch("(" + SEG + ")_([A-Z]{2,4})", stem)
    if m and _ts(m.group(4)) and _ts(m.group(5)):
        return "sensor"
    m = re.fullmatch(SEG, stem)
    if m and _ts(m.group(3)) and _ts(m.group(4)):
        return "segment"
    m = re.match(r"([A-Za-z0-9]+)_([A-Za-z0-9]+)__?CONT_([0-9]{8}T[0-9]{6})", name)
    if is_dir and m and _ts(m.group(3)):
        return "drive"
    return "other"


NAMES = st.builds(
    lambda p, sep, c, t1, t2, tail, ext: f"{p}_{c}{sep}CONT_{t1}{tail.format(t2=t2)}{ext}",
    ALNUM, SEP, ALNUM, STAMP, STAMP,
    st.sampled_from(["", "-{t2}", "-{t2}_FLC", "-{t2}_FLC_0012", "-{t2}_SODA_12", "-{t2}_F", "_x", "-{t2}_FSRL_0001"]),
    st.sampled_from(["", ".dat", ".vpcap", ".tar.gz"]))


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(NAMES, st.booleans()), min_size=20, max_size=80))
def test_kinds_match_plain_python(spark, names):
    rows = [("/r", "/r", n, d, 0, None) for n, d in dict(names).items()]
    e = spark.createDataFrame(rows, "root string, parent string, name string, is_dir boolean, size bigint, digest string")
    got = {r.name: r.kind for r in L.classify_names(e).select("name", "kind").collect()}
    assert got == {n: _kind(n, d) for _, _, n, d, _, _ in rows}
