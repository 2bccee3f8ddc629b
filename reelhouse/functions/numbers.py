"""Lenient numeric reading of export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Digits with an optional sign, fraction and exponent; no type suffix, "NaN" or "Infinity".
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def as_double(c: Column | str) -> Column:
    """Number text to double; "NA" or any non-numeric text gives NULL."""
    return F.when(_col(c).rlike(NUMBER_PATTERN), _col(c).try_cast("double"))


def as_long(c: Column | str) -> Column:
    """Whole-number text to bigint; anything else gives NULL."""
    return _col(c).try_cast("bigint")


def seconds_to_ms(c: Column | str, default: int | None = 0) -> Column:
    """Seconds (number or text) to milliseconds as bigint; missing gives `default`."""
    ms = _col(c).try_cast("bigint") * F.lit(1000)
    return F.coalesce(ms, F.lit(default).cast("bigint")) if default is not None else ms
