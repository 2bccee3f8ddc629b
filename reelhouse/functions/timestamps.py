"""Parsing of export time text and the warehouse date keys.

Feeds mix `2021-12-01 9:05:03`, zero-padded ISO, ISO with a fraction, day-first
`1/12/2021 9:05:03` and date-only text.  A regex guard accepts exactly these shapes,
day-first text is reordered into ISO order, and `try_cast` to TIMESTAMP_NTZ does the rest:
the result never depends on the session time zone, impossible dates (31 February) give
NULL instead of an error, and the expression stays small enough to run cheaply even where
Catalyst inlines it into a pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"( \d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,9})?)?"
ISO_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}" + _TIME + r"\z"
DAY_FIRST_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}" + _TIME + r"\z"
_DAY_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso_order(s: Column) -> Column:
    return F.regexp_replace(s, _DAY_FIRST_DATE, "$3-$2-$1")


def parse_timestamp(c: Column | str) -> Column:
    """Export time text to TIMESTAMP_NTZ; "NA", NULL and any other text give NULL."""
    s = _col(c)
    text = F.when(s.rlike(ISO_PATTERN), s).when(s.rlike(DAY_FIRST_PATTERN), _iso_order(s))
    return text.try_cast("timestamp_ntz")


def parse_day_first(c: Column | str) -> Column:
    """`d/M/yyyy` text with an optional `H:mm:ss` part to TIMESTAMP_NTZ (catalogue dates)."""
    s = _col(c)
    return F.when(s.rlike(DAY_FIRST_PATTERN), _iso_order(s)).try_cast("timestamp_ntz")


# Keys and durations are built from calendar fields (year, month, day, hour, minute,
# second), which TIMESTAMP_NTZ carries without a zone, so no result depends on the
# session time zone or its daylight-saving gaps.

def _ymd(ts: Column) -> Column:
    return F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)


def day_key(ts: Column | str) -> Column:
    """yyyyMMdd as int."""
    return _ymd(_col(ts)).cast("int")


def _digits(n: Column, width: int) -> Column:
    return F.lpad(n.cast("string"), width, "0")


def hour_key(ts: Column | str) -> Column:
    """yyyyMMddHH text."""
    t = _col(ts)
    return _digits(_ymd(t).cast("bigint") * 100 + F.hour(t), 10)


def month_key(ts: Column | str) -> Column:
    """yyyyMM01 text."""
    t = _col(ts)
    return _digits(F.year(t) * 10000 + F.month(t) * 100 + 1, 8)


def year_key(ts: Column | str) -> Column:
    """yyyy0101 text."""
    return _digits(F.year(_col(ts)) * 10000 + 101, 8)


def keys_from_day_key(daydate: Column | str) -> dict[str, Column]:
    """Hour, month and year keys cut from a yyyyMMdd day key; the hour is the constant 01."""
    text = _col(daydate).cast("string")
    return {
        "hourdate": F.concat(text, F.lit("01")),
        "monthdate": F.concat(F.substring(text, 1, 6), F.lit("01")),
        "yeardate": F.concat(F.substring(text, 1, 4), F.lit("0101")),
    }


def _epoch_day() -> Column:
    return F.lit("1970-01-01").cast("date")


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, as bigint."""
    t = _col(ts)
    return F.datediff(F.to_date(t), _epoch_day()).cast("bigint") * F.lit(86400) + _second_of_day(t)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """end minus start in whole epoch seconds (fractions dropped on each side); negative kept."""
    return epoch_seconds(end) - epoch_seconds(start)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, as bigint."""
    t = _col(ts)
    whole = F.datediff(F.to_date(t), _epoch_day()).cast("bigint") * F.lit(86400) + F.hour(t) * 3600 + F.minute(t) * 60
    return whole * F.lit(1_000_000) + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint")


def from_epoch_micros(us: Column) -> Column:
    """TIMESTAMP_NTZ from microseconds since 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", us, ntz_literal("1970-01-01 00:00:00"))


def to_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_col(ts))


def day_key_to_date(daydate: Column | str) -> Column:
    """yyyyMMdd int to a DATE, NULL when it names no real day."""
    d = _col(daydate)
    text = _digits(d, 8)
    iso = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(d.between(1, 99991231), iso).try_cast("date")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or text, independent of any time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
