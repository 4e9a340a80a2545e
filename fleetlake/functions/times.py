"""Report clock helpers: an ``as_of`` instant, look-back windows and elapsed seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.model import DEFAULT_AS_OF


def instant(text: str | None = None) -> Column:
    """An ISO-8601 instant (offset allowed) as a timestamp literal."""
    return F.to_timestamp(F.lit(text or DEFAULT_AS_OF))


def within(ts: Column, as_of: str | None, lookback_days: float | None) -> Column:
    """``as_of - lookback <= ts <= as_of``; no look-back means no lower bound."""
    hi = instant(as_of)
    cond = ts <= hi
    if lookback_days is not None:
        seconds = int(round(lookback_days * 86400))
        cond = cond & (ts >= hi - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds)))
    return cond


def seconds_since(ts: Column, as_of: str | None = None) -> Column:
    """Whole seconds from ``ts`` to ``as_of``: millisecond difference divided by 1000, floored."""
    diff = F.unix_millis(instant(as_of)) - F.unix_millis(ts)
    return F.floor(diff / F.lit(1000)).cast("bigint")


def minus_seconds(ts: Column, seconds: int) -> Column:
    """A timestamp moved back by whole seconds."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
