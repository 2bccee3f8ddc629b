"""Viewing layers: sessions to enriched sessions, playback facts and hourly playback activity.

Shuffles in the chain, at any scale:
  1. sessions left-join plans on (household_id, export day)  - hash shuffle, AQE splits the
     hot household's partition (skew join) instead of sending it to one task;
  2. one distinct of the mapped playback rows, on the session's own columns;
  3. the hourly sum on the same columns, with partial aggregation before its shuffle;
  4. the result left-joins the latest catalogue on media id - broadcast when Spark's size
     estimate is under the threshold, else a shuffle with skew splitting for hot titles.
Title columns follow from the content id alone, so joining them last gives the same rows
and keeps their text out of the distinct and the sum.  The distinct of enriched sessions is
not repeated: mapping is a function of the row, so distinct(map(distinct(x))) equals
distinct(map(x)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.codes import code_from_labels, consumption_type, viewer_id
from reelhouse.functions.timestamps import (
    day_key, hour_key, month_key, ntz_literal, parse_timestamp, whole_seconds_between, year_key,
)
from reelhouse.operators.relational import desc, first_per_key
from reelhouse.settings import DEFAULT, Settings

ENRICHED_SESSION_COLUMNS = [
    "user_id", "household_id", "device_id", "device_external_id", "start_timestamp", "end_timestamp",
    "session_end_reason", "media_id", "epg_id", "media_type", "device_udid", "session_start_reason",
    "media_type_category", "device_family_name", "device_brand_name", "brandid", "daydate",
    "playbacktime",
]

FACT_PLAYBACK_COLUMNS = [
    "userid", "viewerid", "subscriptionid", "producttype", "hourdate", "monthdate", "yeardate",
    "countrycode", "regioncode", "contentid", "consumptiontype", "title", "channel", "serietitle",
    "season", "episode", "fulltitle", "genres", "playbacktime", "contentduration", "origin", "operator",
    "devicetype", "device", "contenttype", "network", "brandid", "daydate", "householdtype",
]

PLAYBACK_ACTIVITY_COLUMNS = [c for c in FACT_PLAYBACK_COLUMNS if c != "householdtype"]

#: What a session and its plan decide; all other columns follow from the content or the run.
SESSION_FACT_KEYS = [
    "userid", "viewerid", "subscriptionid", "producttype", "hourdate", "monthdate", "yeardate", "contentid",
    "consumptiontype", "devicetype", "device", "contenttype", "brandid", "daydate",
]


def completed_sessions(sessions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sessions started after the cutoff that ended as completed, with viewer id and duration.

    Rows keep one per input row; rows without a household are dropped here because
    they are dropped from every table built on top.
    """
    start = parse_timestamp("start_timestamp")
    end = parse_timestamp("end_timestamp")
    parsed = sessions.withColumns({"start_timestamp": start, "end_timestamp": end})
    return parsed.where(
        (F.col("start_timestamp") > ntz_literal(settings.session_cutoff))
        & F.col("session_end_reason").isin(*settings.completed_reasons)
        & F.col("household_id").isNotNull()
    ).select(
        "user_id", "household_id", "device_id",
        viewer_id("device_id", "device_udid").alias("device_external_id"),
        "start_timestamp", "end_timestamp", "session_end_reason", "media_id", "epg_id", "media_type",
        "device_udid", "session_start_reason", "media_type_category", "device_family_name",
        "device_brand_name", "brandid", "daydate",
        (whole_seconds_between("start_timestamp", "end_timestamp") * F.lit(1000)).alias("playbacktime"),
    )


def plan_lookup(entitlements: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct plans per household and export day, without plans named like the excluded text."""
    return (
        entitlements.where(
            F.col("module_name").isNotNull()
            & ~F.col("module_name").contains(settings.excluded_plan_text)
            & F.col("household_id").isNotNull()
        )
        .select("household_id", "module_type", "module_name", "daydate")
        .distinct()
    )


def sessions_with_plans(sessions: DataFrame, entitlements: DataFrame, settings: Settings) -> DataFrame:
    return completed_sessions(sessions, settings).join(
        plan_lookup(entitlements, settings), ["household_id", "daydate"], "left"
    )


def enriched_sessions(sessions: DataFrame, entitlements: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Completed sessions after the cutoff with the household's plans on the export day.

    n matching plans give n rows; none gives one row with NULL plan columns.  Identical
    rows are kept once.
    """
    return (
        sessions_with_plans(sessions, entitlements, settings)
        .select(*ENRICHED_SESSION_COLUMNS, "module_type", "module_name")
        .distinct()
    )


def session_facts(sessions_with_plans: DataFrame, settings: Settings) -> DataFrame:
    """Distinct playback rows with event-day keys and device codes, still without title columns."""
    start = F.col("start_timestamp")
    return sessions_with_plans.select(
        F.col("household_id").alias("userid"),
        F.col("device_external_id").alias("viewerid"),
        F.col("module_name").alias("subscriptionid"),
        F.col("module_type").alias("producttype"),
        hour_key(start).alias("hourdate"),
        month_key(start).alias("monthdate"),
        year_key(start).alias("yeardate"),
        F.col("media_id").alias("contentid"),
        consumption_type("media_type").alias("consumptiontype"),
        code_from_labels("device_family_name", settings.device_type_codes).alias("devicetype"),
        code_from_labels("device_brand_name", settings.device_brand_codes).alias("device"),
        F.col("media_type_category").alias("contenttype"),
        "brandid",
        day_key(start).alias("daydate"),
        "playbacktime",
    ).dropDuplicates()


def hourly_sums(facts: DataFrame) -> DataFrame:
    """Viewing time per household, device, plan, content and start hour.

    NULL keys form their own groups; the sum ignores NULL durations.
    """
    return facts.groupBy(*SESSION_FACT_KEYS).agg(F.sum("playbacktime").alias("playbacktime"))


def with_titles(rows: DataFrame, latest_catalogue: DataFrame, settings: Settings) -> DataFrame:
    """Add the columns of the latest catalogue (one row for each content id) and the run's constants."""
    titles = latest_catalogue.select(
        F.col("contentid").alias("__cid"),
        F.col("epg_identifier").alias("channel"),
        "title", "fulltitle", "serietitle", "season", "episode", "genres", "network",
        "contentduration", "countrycode", "regioncode",
    )
    return rows.join(titles, F.col("contentid") == F.col("__cid"), "left").withColumns({
        "origin": F.lit(settings.origin), "operator": F.lit("NA"), "householdtype": F.lit("NA"),
    })


def fact_playbacks(
    sessions: DataFrame, entitlements: DataFrame, latest_catalogue: DataFrame, settings: Settings = DEFAULT,
    facts: DataFrame | None = None,
) -> DataFrame:
    """One row per completed session and plan, with catalogue fields, codes and event-day keys.

    `facts` are the session facts, where a run has them stored; else they are worked out.
    """
    if facts is None:
        facts = session_facts(sessions_with_plans(sessions, entitlements, settings), settings)
    return with_titles(facts, latest_catalogue, settings).select(*FACT_PLAYBACK_COLUMNS)


def playback_activity(
    sessions: DataFrame, entitlements: DataFrame, latest_catalogue: DataFrame, settings: Settings = DEFAULT,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Hourly viewing time per household, device, plan and content, with catalogue fields.

    `facts` are the session facts, where a run has them stored; else they are worked out.
    """
    if facts is None:
        facts = session_facts(sessions_with_plans(sessions, entitlements, settings), settings)
    return with_titles(hourly_sums(facts), latest_catalogue, settings).select(*PLAYBACK_ACTIVITY_COLUMNS)


def series_activity(activity: DataFrame, content_types: tuple[str, ...] = ("episode",), label: str = "SERIES") -> DataFrame:
    """Daily viewing time per household and series from playback activity on episodes."""
    return (
        activity.where(F.col("contenttype").isin(*content_types))
        .groupBy("brandid", "userid", "serietitle", "daydate")
        .agg(F.sum("playbacktime").alias("playbacktime"))
        .select("brandid", "userid", "serietitle", "daydate", F.lit(label).alias("contenttype"), "playbacktime")
    )


def enriched_playback_logs(logs: DataFrame, devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Player log events with the device's latest family and brand and the matching plan's name.

    Both lookups are reduced to one row per join key before joining, so the log side
    keeps exactly one output row per input row.
    """
    dev = devices.where(F.col("device_id").isNotNull()).withColumn("__upd", parse_timestamp("update_date"))
    latest_dev = first_per_key(
        dev, ["device_id"],
        [desc("daydate"), desc("__upd"), desc("device_family_name"), desc("device_brand_name")],
    ).select(
        F.col("device_id").alias("__dev"),
        "device_family_name", "device_brand_name",
    )
    plans = first_per_key(
        changes.where(F.col("module_id").isNotNull() & F.col("household_id").isNotNull()),
        ["household_id", "module_id"],
        [desc("daydate"), desc("module_name")],
    ).select(
        F.col("household_id").alias("__hh"), F.col("module_id").alias("__mid"), "module_name",
    )
    out = (
        logs.withColumn("event_time", parse_timestamp("event_timestamp"))
        .join(latest_dev, F.col("device_id") == F.col("__dev"), "left")
        .join(plans, (F.col("business_model_id") == F.col("__mid")) & (F.col("household_id") == F.col("__hh")), "left")
    )
    return out.select(
        "event_time", "user_id", "household_id", "device_id", "play_action", "media_id", "media_position",
        "epg_id", "media_type", "file_id", "business_model_type", "business_model_id", "device_udid",
        "device_family_name", "device_brand_name", "module_name", "brandid", "daydate",
    )
