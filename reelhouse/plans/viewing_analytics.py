"""Viewing analytics over raw sessions: audience, titles, devices, genres and sharing.

All of them start from `valid_sessions`: exact repeated rows once, parsed start and end,
end not before start, and a known household.  The event day is the day of the parsed
start, never the export day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.codes import code_from_labels, device_of
from reelhouse.functions.timestamps import month_key, parse_timestamp, to_day, whole_seconds_between
from reelhouse.operators.intervals import peak_overlap
from reelhouse.operators.relational import distinct_rows, first_per_key
from reelhouse.operators.sampling import bernoulli_sample
from reelhouse.settings import DEFAULT, Settings


def valid_sessions(sessions: DataFrame, *columns: str) -> DataFrame:
    """Distinct sessions with parsed `st`/`et`, end not before start, and a household.

    They keep only `columns` of the feed, or `device`; by default all of these.  The fewer
    columns, the less each task holds to find repeated rows.

    The parsed times are grouping keys of the de-duplicating aggregate, so each time text
    is parsed once, on the map side.  The time comparison is guarded by the aggregate's
    copy count, which keeps Catalyst from pushing it below the aggregate and inlining the
    parse into the filter again.
    """
    known = sessions.where(F.col("household_id").isNotNull() & (F.col("household_id") != F.lit("NA")))
    times = parse_timestamp("start_timestamp").alias("st"), parse_timestamp("end_timestamp").alias("et")
    device = device_of("device_id", "device_udid").alias("device")
    if columns:
        distinct = distinct_rows(known, *(device if c == "device" else c for c in columns), *times)
    else:
        distinct = known.groupBy(*sessions.columns, *times).agg(F.count(F.lit(1)).alias("copies")).select("*", device)
    return distinct.where(F.when(F.col("copies") > 0, F.col("et") >= F.col("st"))).drop("copies").withColumns({
        "day": to_day("st"),
        "watch_seconds": whole_seconds_between("st", "et"),
    })


def daily_active_households(sessions: DataFrame) -> DataFrame:
    """Distinct households and devices that watched on each event day, per tenant."""
    return valid_sessions(sessions, "brandid", "household_id", "device").groupBy("brandid", "day").agg(
        F.count_distinct("household_id").alias("households"),
        F.count_distinct("device").alias("devices"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("watch_seconds").alias("watch_seconds"),
    )


def top_titles_daily(sessions: DataFrame, latest_catalogue: DataFrame, k: int = 10) -> DataFrame:
    """The k most watched titles per tenant and event day by total watch time."""
    per_title = valid_sessions(sessions, "brandid", "media_id").groupBy("brandid", "day", "media_id").agg(
        F.sum("watch_seconds").alias("watch_seconds"), F.count(F.lit(1)).alias("sessions")
    )
    w = Window.partitionBy("brandid", "day").orderBy(F.col("watch_seconds").desc(), F.col("media_id").asc_nulls_first())
    top = per_title.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    titles = latest_catalogue.select(F.col("contentid").alias("__cid"), "title")
    return top.join(titles, F.col("media_id") == F.col("__cid"), "left").select(
        "brandid", "day", F.col("rank").cast("int").alias("rank"), "media_id", "title", "watch_seconds", "sessions"
    )


def hourly_viewing_by_device_type(sessions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Watch time per start hour of day and device type code, per tenant and month."""
    return valid_sessions(sessions, "brandid", "device_family_name").groupBy(
        "brandid", month_key("st").alias("monthdate"), F.hour("st").cast("int").alias("hour"),
        code_from_labels("device_family_name", settings.device_type_codes).alias("devicetype"),
    ).agg(F.count(F.lit(1)).alias("sessions"), F.sum("watch_seconds").alias("watch_seconds"))


def completion_rate_by_content(sessions: DataFrame, latest_catalogue: DataFrame) -> DataFrame:
    """Share of each title's sessions finished, and mean watched fraction of its duration."""
    durations = latest_catalogue.where(F.col("contentduration") > 0).select(
        F.col("contentid").alias("__cid"), (F.col("contentduration") / F.lit(1000.0)).alias("__dur")
    )
    joined = valid_sessions(sessions, "brandid", "media_id", "session_end_reason").join(durations, F.col("media_id") == F.col("__cid"))
    finished = F.col("session_end_reason") == F.lit("MEDIA_FINISHED")
    return (
        joined.groupBy("brandid", "media_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(finished).alias("finished"),
            F.avg(F.least(F.col("watch_seconds") / F.col("__dur"), F.lit(1.0))).alias("mean_watched_fraction"),
        )
        .withColumn("completion_rate", F.col("finished") / F.col("sessions"))
        .select("brandid", "media_id", "sessions", "finished", "completion_rate", "mean_watched_fraction")
    )


def household_viewing_profile(sessions: DataFrame, latest_catalogue: DataFrame) -> DataFrame:
    """Per household: watch time, distinct titles and devices, first and last viewing, favourite genre."""
    valid = valid_sessions(sessions, "brandid", "household_id", "media_id", "device")
    profile = valid.groupBy("brandid", "household_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("watch_seconds").alias("watch_seconds"),
        F.count_distinct("media_id").alias("titles"),
        F.count_distinct("device").alias("devices"),
        F.min("st").alias("first_start"),
        F.max("st").alias("last_start"),
    )
    genres = latest_catalogue.where(F.col("genres").isNotNull()).select(F.col("contentid").alias("__cid"), "genres")
    per_genre = (
        valid.join(genres, F.col("media_id") == F.col("__cid"))
        .groupBy("brandid", "household_id", "genres")
        .agg(F.sum("watch_seconds").alias("__ws"))
    )
    top = first_per_key(per_genre, ["brandid", "household_id"], [F.col("__ws").desc(), F.col("genres").asc()]).select(
        "brandid", "household_id", F.col("genres").alias("top_genre")
    )
    return profile.join(top, ["brandid", "household_id"], "left")


def genre_share_monthly(sessions: DataFrame, latest_catalogue: DataFrame) -> DataFrame:
    """Each genre's share of watch time per tenant and month ("unknown" when not catalogued)."""
    genres = latest_catalogue.select(F.col("contentid").alias("__cid"), F.col("genres").alias("__g"))
    per = (
        valid_sessions(sessions, "brandid", "media_id")
        .join(genres, F.col("media_id") == F.col("__cid"), "left")
        .groupBy("brandid", month_key("st").alias("monthdate"), F.coalesce("__g", F.lit("unknown")).alias("genre"))
        .agg(F.sum("watch_seconds").alias("watch_seconds"))
    )
    total = F.sum("watch_seconds").over(Window.partitionBy("brandid", "monthdate"))
    return per.withColumn("share", F.when(total != 0, F.col("watch_seconds") / total))


def concurrent_streams_peak(sessions: DataFrame) -> DataFrame:
    """Greatest number of simultaneous sessions per household and start day, with devices at the peak.

    The peak is counted for each hour among the sessions that touch it, so a busy household's
    day is spread over tasks, and the day takes its greatest hour.  Hours after the start day
    are left out: a peak is always reached as some session starts.
    """
    valid = valid_sessions(sessions, "brandid", "household_id", "device").where(F.col("et") > F.col("st"))
    last_hour = F.when(to_day("et") > F.col("day"), 23).otherwise(F.hour("et"))
    keys = ["brandid", "household_id", "day"]
    by_hour = valid.select(*keys, "st", "et", "device", F.explode(F.sequence(F.hour("st"), last_hour)).alias("hour"))
    hours = peak_overlap(by_hour, [*keys, "hour"], "st", "et", payload="device")
    best = F.min(F.struct((-F.col("peak")).alias("falling"), "peak_at", "peak_payloads")).alias("best")
    return hours.groupBy(*keys).agg(best).select(
        *keys, (-F.col("best.falling")).cast("bigint").alias("peak"), F.col("best.peak_payloads").cast("bigint").alias("peak_devices")
    )


def approx_distinct_viewers(sessions: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct households and devices per title and event day.

    The sketches start small and grow to 2^`precision` registers only for large groups, so
    small groups are counted almost exactly.
    """
    def estimate(column: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)), F.lit(0)).cast("double")

    return valid_sessions(sessions, "brandid", "media_id", "household_id", "device").groupBy("brandid", "media_id", "day").agg(
        estimate("household_id").alias("households_est"),
        estimate("device").alias("devices_est"),
        F.count(F.lit(1)).alias("sessions"),
    )


def approx_watch_time_quantiles(sessions: DataFrame, settings: Settings = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of watch time per tenant and device type."""
    q = F.percentile_approx("watch_seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        valid_sessions(sessions, "brandid", "device_family_name")
        .groupBy("brandid", code_from_labels("device_family_name", settings.device_type_codes).alias("devicetype"))
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("__q"))
        .select(
            "brandid", "devicetype", "sessions",
            F.col("__q")[0].cast("double").alias("p50"),
            F.col("__q")[1].cast("double").alias("p90"),
            F.col("__q")[2].cast("double").alias("p99"),
        )
    )


def approx_heavy_titles(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Titles holding at least `min_share` of a month's sessions, per tenant.

    Counts per title are exact here: the per-title aggregation is pre-combined on every
    map task, so its cost grows with distinct titles, not with sessions.
    """
    per = valid_sessions(sessions, "brandid", "media_id").groupBy("brandid", month_key("st").alias("monthdate"), "media_id").agg(
        F.count(F.lit(1)).alias("__n")
    )
    totals = per.groupBy("brandid", "monthdate").agg(F.sum("__n").alias("month_sessions"))
    return (
        per.join(totals, ["brandid", "monthdate"])
        .where(F.col("__n") >= F.lit(min_share) * F.col("month_sessions"))
        .select("brandid", "monthdate", "media_id", F.col("__n").cast("double").alias("sessions_est"), "month_sessions")
    )


def title_retention(sessions: DataFrame) -> DataFrame:
    """Share of a title's first-month viewers who watch it again in the following month.

    Titles whose following month lies after the latest session have no share yet.
    """
    month = (F.year("st") * 12 + F.month("st") - 1).alias("month")
    viewed = valid_sessions(sessions, "brandid", "media_id", "household_id").where(F.col("media_id").isNotNull() & (F.col("media_id") != F.lit("NA"))).select(
        "brandid", "media_id", "household_id", month).distinct()
    last = valid_sessions(sessions, "brandid").agg(F.max(month).alias("month")).first()["month"]
    debut = viewed.groupBy("brandid", "media_id").agg(F.min("month").alias("debut"))
    per_viewer = viewed.join(debut, ["brandid", "media_id"]).where(F.col("month") <= F.col("debut") + 1).groupBy(
        "brandid", "media_id", "debut", "household_id"
    ).agg(F.min("month").alias("from_month"), F.max("month").alias("to_month")).where(F.col("from_month") == F.col("debut"))
    known = F.col("debut") < F.lit(last)
    return per_viewer.groupBy("brandid", "media_id", "debut").agg(
        F.count(F.lit(1)).alias("first_viewers"), F.count_if(F.col("to_month") > F.col("debut")).alias("back")
    ).select(
        "brandid", "media_id",
        (F.floor(F.col("debut") / 12) * 10000 + (F.col("debut") % 12 + 1) * 100 + 1).cast("string").alias("monthdate"),
        "first_viewers", F.when(known, F.col("back")).alias("returned"),
        F.when(known, F.col("back") / F.col("first_viewers")).alias("retention"),
    )


SAMPLE_COLUMNS = [
    "user_id", "household_id", "device_id", "start_timestamp", "end_timestamp", "media_id",
    "session_end_reason", "brandid", "daydate",
]


def stratified_session_sample(sessions: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct valid session kept independently with probability `fraction`.

    The decision hashes the session's own values with the seed, so every stratum
    (tenant, event day) is sampled at the same rate and the sample does not depend on
    partitioning or task retries.
    """
    valid = valid_sessions(sessions)
    raw = [c for c in sessions.columns]
    return bernoulli_sample(valid, fraction, seed, raw).select(*SAMPLE_COLUMNS)


def unmapped_device_labels(sessions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Device labels that the exact code mapping sends to 0, with a suggested mapped label."""
    def one(column: str, labels: list[str]) -> DataFrame:
        counted = sessions.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        norm = F.lower(F.regexp_replace(F.col("value"), r"^\s+|\s+$", ""))
        suggestion = None
        for label in labels:
            cond = norm == F.lit(label.lower())
            suggestion = F.when(cond, F.lit(label)) if suggestion is None else suggestion.when(cond, F.lit(label))
        return counted.where(F.col("value").isNull() | ~F.col("value").isin(*labels)).select(
            F.lit(column).alias("column_name"), "value", "rows", suggestion.alias("suggested")
        )
    return one("device_family_name", list(settings.device_type_codes)).unionByName(
        one("device_brand_name", list(settings.device_brand_codes))
    )
