"""DuckDB statements stating what the quality checks return (one SELECT per rule)."""

from __future__ import annotations

from reelhouse.plans.catalogue_sql import FACT_CATALOGUE_SQL
from reelhouse.plans.lifecycle_sql import FACT_USERACTIVITY_SQL
from reelhouse.plans.viewing_sql import PLAYBACK_ACTIVITY_SQL
from reelhouse.quality import rules as R
from reelhouse.quality.checks import DEFAULT_NA_COLUMNS, PLAYBACK_NON_EMPTY_COLUMNS, PLAYBACK_NON_NEGATIVE_COLUMNS
from reelhouse.quality.contracts import CATALOGUE, PLAYBACK_ACTIVITY, USERACTIVITY, TableContract


def _t(c: str) -> str:
    return f"CAST({c} AS VARCHAR)"


def _real_day(t: str) -> str:
    return f"try_strptime(substr({t}, 1, 8), '%Y%m%d') IS NOT NULL"


_PRED = {
    "notNull": lambda c: f"{c} IS NULL",
    "nonEmpty": lambda c: f"regexp_matches({_t(c)}, '^\\s*$')",
    "nonNegative": lambda c: f"{c} < 0",
    "formatUUID": lambda c: f"NOT regexp_matches({_t(c)}, '{R.UUID_PATTERN}')",
    "formatContentId": lambda c: f"NOT regexp_matches({_t(c)}, '{R.CONTENT_ID_PATTERN}')",
    "formatCountryCode": lambda c: f"NOT regexp_matches({_t(c)}, '{R.COUNTRY_CODE_PATTERN}')",
    "formatRegionCode": lambda c: f"NOT ({_t(c)} = 'NA' OR regexp_matches({_t(c)}, '{R.REGION_CODE_PATTERN}'))",
    "formatYearDate": lambda c: f"NOT regexp_matches({_t(c)}, '{R.YEAR_KEY_PATTERN}')",
    "formatMonthDate": lambda c: f"NOT regexp_matches({_t(c)}, '{R.MONTH_KEY_PATTERN}')",
    "formatDayDate": lambda c: f"{c} IS NOT NULL AND NOT coalesce(regexp_matches({_t(c)}, '^[0-9]{{8}}$') AND {_real_day(_t(c))}, false)",
    "formatHourDate": lambda c: (f"{c} IS NOT NULL AND NOT coalesce(regexp_matches({_t(c)}, '^[0-9]{{10}}$') AND "
                                 f"{_real_day(_t(c))} AND CAST(substr({_t(c)}, 9, 2) AS INTEGER) <= 23, false)"),
    "pattern": lambda c: f"NOT regexp_matches({_t(c)}, '{R.UPPER_WORDS_PATTERN}')",
    "conditionalPattern": lambda c: f"{c} IS NULL OR NOT regexp_matches({c}, '{R.EPISODE_TITLE_PATTERN}')",
    "milliseconds": lambda c: f"{c} % 1000 <> 0",
}


def _one(table: str, name: str, rule: str, pred: str, examined: str = "true") -> str:
    return (f"SELECT '{name}' AS column_name, '{rule}' AS rule, "
            f"CAST(count(*) FILTER (WHERE {examined}) AS BIGINT) AS checked, "
            f"CAST(count(*) FILTER (WHERE ({examined}) AND coalesce({pred}, false)) AS BIGINT) AS violations, "
            f"count(*) FILTER (WHERE ({examined}) AND coalesce({pred}, false)) = 0 AS passed FROM ({table})")


def _fixed(name: str, rule: str, checked: int, violations: int) -> str:
    return (f"SELECT '{name}' AS column_name, '{rule}' AS rule, CAST({checked} AS BIGINT) AS checked, "
            f"CAST({violations} AS BIGINT) AS violations, {violations} = 0 AS passed")


def _rules(table: str, pairs: list[tuple[str, str]]) -> str:
    parts = []
    for c, rule in pairs:
        if rule == "conditionalPattern":
            types = ", ".join(f"'{t}'" for t in R.EPISODE_LIKE_TYPES)
            parts.append(_one(table, c, rule, _PRED[rule](c), f"coalesce(contenttype IN ({types}), false)"))
        else:
            parts.append(_one(table, c, rule, _PRED[rule](c)))
    return "\nUNION ALL\n".join(parts)


def _contract(table: str, contract: TableContract, produced: list[str]) -> str:
    parts = []
    for c, spec in contract.columns.items():
        if c not in produced:
            parts.append(_fixed(c, "present", 0, 1))
            continue
        for rule in spec.rules:
            parts.append(_one(table, c, rule, _PRED[rule](c)))
        if spec.contained_in:
            values = ", ".join(f"'{v}'" for v in spec.contained_in)
            parts.append(_one(table, c, "containedIn", f"{c} NOT IN ({values})"))
        if spec.pattern:
            parts.append(_one(table, c, "pattern", _PRED["pattern"](c)))
        if spec.episode_pattern:
            parts.append(_rules(table, [(c, "conditionalPattern")]))
    parts += [_fixed(c, "covered", 0, 1) for c in produced if c not in contract.columns]
    return "\nUNION ALL\n".join(parts)


_UA_COLUMNS = [
    "brandid", "userid", "hourdate", "status", "eventtype", "event", "cancellationtype", "producttype",
    "daydate", "monthdate", "yeardate", "paymentmethod", "subscriptionid", "origin", "countrycode", "gender",
    "birth", "city", "regioncode", "neighborhood", "zipcode", "email", "genderinferred", "operator",
]
_PA_COLUMNS = list(PLAYBACK_ACTIVITY.columns)
_CAT_COLUMNS = [
    "contentid", "epg_identifier", "contenttype", "title", "contentduration", "network", "genres",
    "brandid", "daydate", "consumptiontype", "serietitle", "season", "episode", "fulltitle",
    "countrycode", "regioncode",
]

USERACTIVITY_CONTRACT_REPORT_SQL = _contract(FACT_USERACTIVITY_SQL, USERACTIVITY, _UA_COLUMNS)
PLAYBACK_ACTIVITY_CONTRACT_REPORT_SQL = _contract(PLAYBACK_ACTIVITY_SQL, PLAYBACK_ACTIVITY, _PA_COLUMNS)
CATALOGUE_CONTRACT_REPORT_SQL = _contract(FACT_CATALOGUE_SQL, CATALOGUE, _CAT_COLUMNS)

PLAYBACK_NOT_NULL_CHECK_SQL = _rules(PLAYBACK_ACTIVITY_SQL, [(c, "notNull") for c in PLAYBACK_ACTIVITY.columns])
PLAYBACK_NON_EMPTY_CHECK_SQL = _rules(PLAYBACK_ACTIVITY_SQL, [(c, "nonEmpty") for c in PLAYBACK_NON_EMPTY_COLUMNS])
PLAYBACK_NON_NEGATIVE_CHECK_SQL = _rules(PLAYBACK_ACTIVITY_SQL, [(c, "nonNegative") for c in PLAYBACK_NON_NEGATIVE_COLUMNS])
PLAYBACK_ID_FORMAT_CHECK_SQL = _rules(PLAYBACK_ACTIVITY_SQL, [
    ("brandid", "formatUUID"), ("userid", "formatUUID"), ("contentid", "formatContentId"),
    ("countrycode", "formatCountryCode"), ("regioncode", "formatRegionCode"),
])
PLAYBACK_DATE_KEY_CHECK_SQL = _rules(PLAYBACK_ACTIVITY_SQL, [
    ("yeardate", "formatYearDate"), ("monthdate", "formatMonthDate"), ("daydate", "formatDayDate"),
    ("hourdate", "formatHourDate"),
])
MILLISECONDS_CHECK_SQL = _rules(PLAYBACK_ACTIVITY_SQL, [("playbacktime", "milliseconds"), ("contentduration", "milliseconds")])
EPISODE_TITLE_CHECK_SQL = _rules(FACT_CATALOGUE_SQL, [("fulltitle", "conditionalPattern")])

USERACTIVITY_ALLOWED_VALUES_CHECK_SQL = "\nUNION ALL\n".join(
    _one(FACT_USERACTIVITY_SQL, c, "containedIn", f"{c} NOT IN ({', '.join(repr(v) for v in spec.contained_in)})")
    for c, spec in USERACTIVITY.columns.items() if spec.contained_in
)

ORIGIN_PATTERN_CHECK_SQL = (
    _one(PLAYBACK_ACTIVITY_SQL, "playback_activity.origin", "pattern", _PRED["pattern"]("origin"))
    + "\nUNION ALL\n" + _fixed("fact_catalogue.origin", "present", 0, 1)
)


def _schema_rows() -> str:
    types = {c: ("integer" if c == "daydate" else "string") for c in _UA_COLUMNS}
    parts = []
    for c, spec in USERACTIVITY.columns.items():
        parts.append(_fixed(c, "present", 1, 0 if c in types else 1))
        if c in types:
            parts.append(_fixed(c, "typed", 1, 0 if types[c] == spec.type else 1))
    for c in _UA_COLUMNS:
        parts.append(_fixed(c, "covered", 1, 0 if c in USERACTIVITY.columns else 1))
        parts.append(_fixed(c, "nameFormat", 1, 0 if c.isalnum() and c.lower() == c else 1))
    return "\nUNION ALL\n".join(parts)


USERACTIVITY_SCHEMA_CHECK_SQL = _schema_rows()

DEFAULT_VALUE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 'defaults' AS rule, CAST(count(*) AS BIGINT) AS checked, "
    f"CAST(count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$')) AS BIGINT) AS violations, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$')) = 0 AS passed, "
    f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} = 'NA') / count(*) END AS default_share "
    f"FROM ({PLAYBACK_ACTIVITY_SQL})"
    for c in DEFAULT_NA_COLUMNS
)
