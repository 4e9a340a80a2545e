"""Storage paths of clusters, drives and segments, and path arithmetic on listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.names import relative_dir


def area_path(prefix: Column, cluster_id: Column, area: str | Column) -> Column:
    """``{prefix}/{cluster_id}/{area}``: export and mount path of a cluster's storage area."""
    a = F.lit(area) if isinstance(area, str) else area
    return F.concat(prefix, F.lit("/"), cluster_id, F.lit("/"), a)


def area_share(smb_host: Column, area: str | Column) -> Column:
    """``\\\\{smb_host}\\{area}``: the network share of a storage area."""
    a = F.lit(area) if isinstance(area, str) else area
    return F.concat(F.lit("\\\\"), F.coalesce(smb_host, F.lit("")), F.lit("\\"), a)


def sequence_dir(car: Column, logged_at: Column, sequence: Column) -> Column:
    """``{car}/{yyyyMM}/{ddTHHmmss}/{NNNN}``: where a segment's files live in an area."""
    return F.concat(relative_dir(car, logged_at), F.lit("/"), F.format_string("%04d", sequence))


def join_path(parent: Column, name: Column) -> Column:
    """``parent/name``."""
    return F.concat(parent, F.lit("/"), name)


def ancestors(path: Column) -> Column:
    """Every prefix of an absolute path, itself included: ``/a/b`` -> ``[/a, /a/b]``.

    Turns "entry lies at or below folder X" into an equality on X, so listings join to
    folders by hash instead of by a string-prefix theta join.
    """
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.transform(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                       lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def dirname(path: Column) -> Column:
    """A path without its last component."""
    return F.regexp_replace(path, "/[^/]*$", "")
