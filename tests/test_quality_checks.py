"""Quality checks compared with per-rule DuckDB statements over the same exports."""

import pytest

from reelhouse import jobs
from reelhouse.quality import checks_sql
from tests.oracle import assert_same, duck

NAMES = [
    "useractivity_contract_report",
    "playback_activity_contract_report",
    "catalogue_contract_report",
    "useractivity_schema_check",
    "playback_not_null_check",
    "playback_non_empty_check",
    "playback_non_negative_check",
    "useractivity_allowed_values_check",
    "origin_pattern_check",
    "playback_id_format_check",
    "playback_date_key_check",
    "episode_title_check",
    "default_value_check",
    "milliseconds_check",
]


@pytest.mark.parametrize("name", NAMES)
def test_check_matches_duckdb_on_odd_rows(spark, odd_folder, name):
    assert_same(getattr(jobs, name)(spark, odd_folder), duck(odd_folder), getattr(checks_sql, name.upper() + "_SQL"))


def test_empty_table_passes_with_zero_checked(spark):
    from reelhouse.quality.checks import playback_not_null_check
    from reelhouse.plans.viewing import PLAYBACK_ACTIVITY_COLUMNS
    schema = ", ".join(
        f"{c} {'bigint' if c in ('playbacktime', 'contentduration', 'devicetype', 'device') else 'int' if c == 'daydate' else 'string'}"
        for c in PLAYBACK_ACTIVITY_COLUMNS
    )
    rows = playback_not_null_check(spark.createDataFrame([], schema)).collect()
    assert len(rows) == 28
    assert all(r.checked == 0 and r.violations == 0 and r.passed for r in rows)


def test_rules_flag_invented_values(spark):
    from reelhouse.quality import rules as R
    from reelhouse.quality.report import evaluate
    # Invented keys: valid and broken date keys, an upper-case label and a mixed-case one.
    df = spark.createDataFrame(
        [("20230231", "2023010124", "DIALOG", "Show S-1 E-2 Title", "Episode"),
         ("20230228", "2023010123", "Dialog", "Plain title", "Episode"),
         (None, None, None, None, "Movie")],
        "daydate string, hourdate string, origin string, fulltitle string, contenttype string",
    )
    got = {(r.column_name, r.rule): (r.checked, r.violations) for r in evaluate(df, [
        R.format_day_date("daydate"), R.format_hour_date("hourdate"), R.upper_words("origin"),
        R.episode_title(), R.not_null("origin"),
    ]).collect()}
    assert got[("daydate", "formatDayDate")] == (3, 1)
    assert got[("hourdate", "formatHourDate")] == (3, 1)
    assert got[("origin", "pattern")] == (3, 1)
    assert got[("fulltitle", "conditionalPattern")] == (2, 1)
    assert got[("origin", "notNull")] == (3, 1)
