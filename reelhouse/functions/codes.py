"""Viewer ids, device codes and consumption type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: Column | str) -> Column:
    """True for NULL and for the export's "NA" marker."""
    x = _col(c)
    return x.isNull() | (x == F.lit("NA"))


def present(c: Column | str) -> Column:
    """The value, or NULL when it is NULL or "NA"."""
    x = _col(c)
    return F.when(~missing(x), x)


def device_of(device_id: Column | str, device_udid: Column | str) -> Column:
    """device_id unless NULL or "NA", else device_udid."""
    return F.coalesce(present(device_id), _col(device_udid))


def viewer_id(device_id: Column | str, device_udid: Column | str) -> Column:
    """Device id (UDID when missing) with every "^^^" separator replaced by "_"."""
    return F.replace(device_of(device_id, device_udid), F.lit("^^^"), F.lit("_"))


def code_from_labels(c: Column | str, codes: Mapping[str, int]) -> Column:
    """Exact-text lookup of a label's code; anything else, NULL included, gives 0."""
    x = _col(c)
    expr = None
    for label, code in codes.items():
        expr = (F.when(x == F.lit(label), F.lit(code)) if expr is None
                else expr.when(x == F.lit(label), F.lit(code)))
    return (expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)).cast("bigint")


def consumption_type(media_type: Column | str) -> Column:
    """The session's media type, with "epg" read as CATCHUP."""
    x = _col(media_type)
    return F.when(x == F.lit("epg"), F.lit("CATCHUP")).otherwise(x)
