"""Building blocks for the DuckDB statements that state what a job returns.

The statements run over the raw feeds registered as views under their feed names and
serve as independent checks of the Spark jobs; they are never used to compute results.
"""

from __future__ import annotations

_TIME = r"( \d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,9})?)?"


def ts(c: str) -> str:
    """Export time text to TIMESTAMP, NULL for "NA" and any other text."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}{_TIME}') THEN "
        f"coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S.%f'), try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d')) "
        f"WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}{_TIME}') THEN "
        f"coalesce(try_strptime({c}, '%d/%m/%Y %H:%M:%S.%f'), try_strptime({c}, '%d/%m/%Y %H:%M:%S'), try_strptime({c}, '%d/%m/%Y')) "
        f"END)"
    )


def day_first(c: str) -> str:
    """Day-first catalogue date text to TIMESTAMP."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}{_TIME}') THEN "
        f"coalesce(try_strptime({c}, '%d/%m/%Y %H:%M:%S.%f'), try_strptime({c}, '%d/%m/%Y %H:%M:%S'), try_strptime({c}, '%d/%m/%Y')) END)"
    )


def day_key(t: str) -> str:
    return f"CAST(strftime({t}, '%Y%m%d') AS INTEGER)"


def hour_key(t: str) -> str:
    return f"strftime({t}, '%Y%m%d%H')"


def month_key(t: str) -> str:
    return f"strftime({t}, '%Y%m') || '01'"


def year_key(t: str) -> str:
    return f"strftime({t}, '%Y') || '0101'"


def secs_between(s: str, e: str) -> str:
    return f"CAST(epoch(date_trunc('second', {e})) - epoch(date_trunc('second', {s})) AS BIGINT)"


def num(c: str) -> str:
    return f"TRY_CAST({c} AS DOUBLE)"


def device_type(c: str) -> str:
    return (f"CAST(CASE {c} WHEN 'Smart Phone' THEN 1 WHEN 'STB' THEN 2 WHEN 'PC/MAC' THEN 5 "
            f"WHEN 'Game Consoles' THEN 6 ELSE 0 END AS BIGINT)")


def device_brand(c: str) -> str:
    return (f"CAST(CASE {c} WHEN 'iPhone' THEN 1 WHEN 'Samsung Galaxy S' THEN 2 WHEN 'PC/MAC' THEN 22 "
            f"WHEN 'XBox' THEN 24 WHEN 'Android' THEN 31 WHEN 'Kaon' THEN 34 ELSE 0 END AS BIGINT)")


def device(device_id: str, device_udid: str) -> str:
    return f"coalesce(CASE WHEN {device_id} <> 'NA' THEN {device_id} END, {device_udid})"


def meta(name: str) -> str:
    return f"list_filter(structure.metas.meta, lambda m: m._name = '{name}')[1].container[1].value._VALUE"


def valid_sessions() -> str:
    """Distinct session rows with parsed start and end, end not before start, and a household."""
    return (
        f"(SELECT *, {ts('start_timestamp')} AS st, {ts('end_timestamp')} AS et FROM "
        f"(SELECT DISTINCT * FROM playback_sessions) "
        f"WHERE household_id IS NOT NULL AND household_id <> 'NA') "
    )


def valid_sessions_filtered() -> str:
    return f"(SELECT * FROM {valid_sessions()} WHERE st IS NOT NULL AND et IS NOT NULL AND et >= st)"
