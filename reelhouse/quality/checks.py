"""Named quality checks over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.quality import rules as R
from reelhouse.quality.contracts import CATALOGUE, PLAYBACK_ACTIVITY, USERACTIVITY
from reelhouse.quality.report import contract_report, default_value_report, evaluate, schema_check, schema_row

PLAYBACK_NON_EMPTY_COLUMNS = [
    "subscriptionid", "producttype", "yeardate", "monthdate", "hourdate", "daydate", "contentid", "contenttype",
    "consumptiontype", "countrycode", "regioncode", "title", "channel", "operator", "serietitle", "season",
    "episode", "genres", "origin", "network", "viewerid",
]
PLAYBACK_NON_NEGATIVE_COLUMNS = ["contentduration", "playbacktime", "device", "devicetype"]
DEFAULT_NA_COLUMNS = ["serietitle", "season", "episode", "operator", "regioncode", "subscriptionid", "producttype"]


def useractivity_contract_report(useractivity: DataFrame) -> DataFrame:
    return contract_report(useractivity, USERACTIVITY)


def playback_activity_contract_report(activity: DataFrame) -> DataFrame:
    return contract_report(activity, PLAYBACK_ACTIVITY)


def catalogue_contract_report(catalogue: DataFrame) -> DataFrame:
    return contract_report(catalogue, CATALOGUE)


def useractivity_schema_check(useractivity: DataFrame) -> DataFrame:
    return schema_check(useractivity, USERACTIVITY)


def playback_not_null_check(activity: DataFrame) -> DataFrame:
    return evaluate(activity, [R.not_null(c) for c in PLAYBACK_ACTIVITY.columns])


def playback_non_empty_check(activity: DataFrame) -> DataFrame:
    return evaluate(activity, [R.non_empty(c) for c in PLAYBACK_NON_EMPTY_COLUMNS])


def playback_non_negative_check(activity: DataFrame) -> DataFrame:
    return evaluate(activity, [R.non_negative(c) for c in PLAYBACK_NON_NEGATIVE_COLUMNS])


def useractivity_allowed_values_check(useractivity: DataFrame) -> DataFrame:
    rules = [R.contained_in(c, spec.contained_in) for c, spec in USERACTIVITY.columns.items() if spec.contained_in]
    return evaluate(useractivity, rules)


def origin_pattern_check(activity: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The origin label must be upper-case words, in playback activity and the catalogue."""
    def one(df: DataFrame, table: str) -> DataFrame:
        name = f"{table}.origin"
        if "origin" not in df.columns:
            return evaluate(df, [], [schema_row(name, "present", 0, True)])
        return evaluate(df, [R.upper_words("origin", name)])
    return one(activity, "playback_activity").unionByName(one(catalogue, "fact_catalogue"))


def playback_id_format_check(activity: DataFrame) -> DataFrame:
    return evaluate(activity, [
        R.format_uuid("brandid"), R.format_uuid("userid"), R.format_content_id("contentid"),
        R.format_country_code("countrycode"), R.format_region_code("regioncode"),
    ])


def playback_date_key_check(activity: DataFrame) -> DataFrame:
    return evaluate(activity, [
        R.format_year_date("yeardate"), R.format_month_date("monthdate"),
        R.format_day_date("daydate"), R.format_hour_date("hourdate"),
    ])


def episode_title_check(catalogue: DataFrame) -> DataFrame:
    return evaluate(catalogue, [R.episode_title()])


def default_value_check(activity: DataFrame, max_share: float | None = None) -> DataFrame:
    return default_value_report(activity, DEFAULT_NA_COLUMNS, "NA", max_share)


def milliseconds_check(activity: DataFrame) -> DataFrame:
    return evaluate(activity, [R.whole_milliseconds("playbacktime"), R.whole_milliseconds("contentduration")])
