"""Rule definitions: each rule is a violation predicate over one column.

A NULL value violates only notNull (and the conditional title pattern, where a missing
title is a failure); every other rule treats NULL as passing.  Predicates are built from
built-in functions, so a whole contract evaluates inside one codegen'd aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifier and key shapes the contracts name.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
CONTENT_ID_PATTERN = r"^\S+\z"
COUNTRY_CODE_PATTERN = r"^[A-Z]{2}\z"
REGION_CODE_PATTERN = r"^[A-Z]{2}-[A-Z0-9]{1,3}\z"
YEAR_KEY_PATTERN = r"^[0-9]{4}0101\z"
MONTH_KEY_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])01\z"
UPPER_WORDS_PATTERN = r"^[A-Z]([A-Z\s]*[A-Z])?\z"
# Episode-like titles: "<Show> S-<n> E-<m> <Title>".
EPISODE_TITLE_PATTERN = r"[a-zA-Z0-9]\WS-[0-9]+\WE-[0-9]+\W[a-zA-Z0-9]"
EPISODE_LIKE_TYPES = ("Episode", "Podcast", "Documental", "episode")


@dataclass(frozen=True)
class Rule:
    """One (column, rule) check: rows where `examined` holds are checked; `violation` marks failures."""

    column_name: str
    rule: str
    violation: Column
    examined: Column | None = None


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _real_day(text: Column) -> Column:
    """True when eight-digit text names a real calendar day."""
    return F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).try_cast("int"), F.substring(text, 5, 2).try_cast("int"),
        F.substring(text, 7, 2).try_cast("int"), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
    ).isNotNull()


def not_null(c: str) -> Rule:
    return Rule(c, "notNull", F.col(c).isNull())


def non_empty(c: str) -> Rule:
    return Rule(c, "nonEmpty", _text(c).rlike(r"^\s*\z"))


def non_negative(c: str) -> Rule:
    return Rule(c, "nonNegative", F.col(c) < F.lit(0))


def contained_in(c: str, values: tuple[str, ...]) -> Rule:
    return Rule(c, "containedIn", F.col(c).isNotNull() & ~F.col(c).isin(*values))


def matches(c: str, rule: str, pattern: str) -> Rule:
    return Rule(c, rule, ~_text(c).rlike(pattern))


def format_uuid(c: str) -> Rule:
    return matches(c, "formatUUID", UUID_PATTERN)


def format_content_id(c: str) -> Rule:
    return matches(c, "formatContentId", CONTENT_ID_PATTERN)


def format_country_code(c: str) -> Rule:
    return matches(c, "formatCountryCode", COUNTRY_CODE_PATTERN)


def format_region_code(c: str) -> Rule:
    t = _text(c)
    return Rule(c, "formatRegionCode", ~((t == F.lit("NA")) | t.rlike(REGION_CODE_PATTERN)))


def format_year_date(c: str) -> Rule:
    return matches(c, "formatYearDate", YEAR_KEY_PATTERN)


def format_month_date(c: str) -> Rule:
    return matches(c, "formatMonthDate", MONTH_KEY_PATTERN)


def format_day_date(c: str) -> Rule:
    t = _text(c)
    ok = t.rlike(r"^[0-9]{8}\z") & _real_day(t)
    return Rule(c, "formatDayDate", F.col(c).isNotNull() & ~F.coalesce(ok, F.lit(False)))


def format_hour_date(c: str) -> Rule:
    t = _text(c)
    ok = t.rlike(r"^[0-9]{10}\z") & _real_day(t) & (F.substring(t, 9, 2).try_cast("int") <= F.lit(23))
    return Rule(c, "formatHourDate", F.col(c).isNotNull() & ~F.coalesce(ok, F.lit(False)))


def upper_words(c: str, column_name: str | None = None) -> Rule:
    return Rule(column_name or c, "pattern", ~_text(c).rlike(UPPER_WORDS_PATTERN))


def episode_title(c: str = "fulltitle", by: str = "contenttype", types: tuple[str, ...] = EPISODE_LIKE_TYPES) -> Rule:
    examined = F.coalesce(F.col(by).isin(*types), F.lit(False))
    violation = F.col(c).isNull() | ~F.col(c).rlike(EPISODE_TITLE_PATTERN)
    return Rule(c, "conditionalPattern", violation, examined)


def whole_milliseconds(c: str) -> Rule:
    return Rule(c, "milliseconds", F.col(c) % F.lit(1000) != F.lit(0))


def blank_instead_of_default(c: str) -> Rule:
    return Rule(c, "defaults", _text(c).rlike(r"^\s*\z"))


RULE_BUILDERS = {
    "notNull": not_null,
    "nonEmpty": non_empty,
    "nonNegative": non_negative,
    "formatUUID": format_uuid,
    "formatContentId": format_content_id,
    "formatCountryCode": format_country_code,
    "formatRegionCode": format_region_code,
    "formatYearDate": format_year_date,
    "formatMonthDate": format_month_date,
    "formatDayDate": format_day_date,
    "formatHourDate": format_hour_date,
}
