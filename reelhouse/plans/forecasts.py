"""What is likely to be watched next: session starts by hour, and titles by household.

Both learn only from rows exported up to a given day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import parse_timestamp, to_day
from reelhouse.operators.relational import distinct_rows, first_per_key
from reelhouse.plans.refresh import day_key

#: Days to learn hourly load from, and after how many of them a day counts half.
HISTORY_DAYS = 364
HALF_LIFE = 84.0
#: How many weeks of its hour's average over all weekdays are added to what an hour of the week has shown.
HOUR_WEIGHT = 8.0
#: How many households with average taste are added to those that share a favourite genre.
TASTE_WEIGHT = 500.0
TITLES = 10


def viewing_load_forecast(sessions: DataFrame, day: dt.date) -> DataFrame:
    """Expected and actual session starts per tenant for each hour of the seven days after `day`.

    The forecast is the hour's average on that weekday, recent weeks weighing more, drawn
    towards its average on all days as long as few weeks are known.  `day` itself is left out
    of it, as most of its sessions are exported on the day after.
    """
    at = parse_timestamp("start_timestamp")
    # The test on copies keeps the filter above the aggregate, so that times are parsed once.
    started = distinct_rows(sessions, "brandid", "daydate", at.alias("at")).where("if(copies > 0, at is not null, false)")
    hourly = started.groupBy("brandid", to_day("at").alias("day"), F.hour("at").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("daydate") <= day_key(day)).alias("known"))

    # Every hour from a tenant's first known day on, so that quiet hours count too.
    first, last = F.lit(day - dt.timedelta(days=HISTORY_DAYS)), F.lit(day + dt.timedelta(days=7))
    tenants = hourly.where("known > 0").groupBy("brandid").agg(F.least(F.greatest(F.min("day"), first), F.lit(day)).alias("begun"))
    hours = tenants.select("brandid", F.explode(F.sequence("begun", last)).alias("day")).select(
        "brandid", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), F.lit(True).alias("listed"))
    every = hourly.unionByName(hours, allowMissingColumns=True).groupBy("brandid", "day", "hour").agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions"), F.coalesce(F.sum("known"), F.lit(0)).alias("known"),
        F.max("listed").alias("listed")).where("listed")

    weight = F.when(F.col("day") < F.lit(day), F.pow(F.lit(0.5), F.date_diff(F.lit(day), "day") / HALF_LIFE)).otherwise(0.0)
    # Days in order, so that equal rows give equal sums to the last digit.
    in_order = lambda *keys: Window.partitionBy("brandid", "hour", *keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weekly, daily = in_order(F.weekday("day")), in_order()
    every = every.withColumn("weight", weight).withColumn("seen", F.col("weight") * F.col("known"))
    usual = F.coalesce(F.try_divide(F.sum("seen").over(daily), F.sum("weight").over(daily)), F.lit(0.0))
    expected = (F.sum("seen").over(weekly) + HOUR_WEIGHT * usual) / (F.sum("weight").over(weekly) + HOUR_WEIGHT)
    return every.withColumn("expected_sessions", expected).where(F.col("day") > F.lit(day)).select(
        "brandid", F.timestamp_add("HOUR", "hour", F.col("day").cast("timestamp_ntz")).alias("hour"), "expected_sessions", "sessions")


def _join(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join on `columns`, where NULL equals NULL."""
    right = right.withColumnsRenamed({c: f"__{c}" for c in columns})
    same = F.lit(True)
    for c in columns:
        same &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    return left.join(right, same, how).drop(*(f"__{c}" for c in columns))


def rank_titles(watched: DataFrame, tastes: DataFrame) -> DataFrame:
    """Titles of each tenant by how many households of each taste watched them: place (from 1) and score.

    `watched` has one row per household and title with the household's taste, `tastes` the number
    of households of each.  The score is the share of households that watched the title; few
    households of a taste are drawn towards the share among all of the tenant's.
    """
    counts = watched.groupBy("brandid", "media_id", "taste").agg(F.count(F.lit(1)).alias("own"))
    tenants = tastes.groupBy("brandid").agg(F.collect_list(F.struct("taste", "households")).alias("tastes"), F.sum("households").alias("all"))
    titles = _join(counts.groupBy("brandid", "media_id").agg(F.sum("own").alias("viewers")), tenants, ["brandid"])
    each = titles.select("brandid", "media_id", (F.col("viewers") / F.col("all")).alias("share"), F.inline("tastes"))
    each = _join(each, counts, ["brandid", "media_id", "taste"], "left")
    score = (F.coalesce("own", F.lit(0)) + TASTE_WEIGHT * F.col("share")) / (F.col("households") + TASTE_WEIGHT)
    order = Window.partitionBy("brandid", "taste").orderBy(F.desc("score"), "media_id")
    return each.select("brandid", "taste", "media_id", score.alias("score")).withColumn("place", F.row_number().over(order))


def title_recommendations(sessions: DataFrame, latest_catalogue: DataFrame, day: dt.date, titles: int = TITLES) -> DataFrame:
    """For each household the titles that most households of its taste watched and it did not.

    Taste is the genre of most titles that a household watched.  A household meets only the
    places of titles it knows: the gaps between these are what it has not seen, and the first
    `titles` of them are looked up in the ranking.  Households never meet all titles.
    """
    start, end = parse_timestamp("start_timestamp"), parse_timestamp("end_timestamp")
    known = sessions.where(F.col("daydate") <= day_key(day)).where("household_id <> 'NA'").where(end >= start)
    genres = latest_catalogue.select("contentid", F.coalesce("genres", F.lit("")).alias("genre"))
    seen = known.select("brandid", "household_id", "media_id").distinct().join(genres, F.col("media_id") == F.col("contentid"), "left")
    household = ["brandid", "household_id"]
    liked = seen.groupBy(*household, "genre").agg(F.count("genre").alias("n"))
    taste = first_per_key(liked, household, [F.desc("n"), F.col("genre").asc_nulls_last()]).select(*household, F.coalesce("genre", F.lit("")).alias("taste"))
    watched = _join(seen.where("genre is not null").select(*household, "media_id"), taste, household)
    ranked = rank_titles(watched, taste.groupBy("brandid", "taste").agg(F.count(F.lit(1)).alias("households")))

    places = _join(watched, ranked.select("brandid", "taste", "media_id", "place"), ["brandid", "taste", "media_id"])
    ends = taste.withColumn("place", F.lit(2**31 - 1))  # beyond every title, so that the last gap has an end
    order = Window.partitionBy(*household).orderBy("place")
    gaps = places.select(*household, "taste", "place").unionByName(ends).select(
        *household, "taste", "place", F.coalesce(F.lag("place").over(order), F.lit(0)).alias("before"), F.row_number().over(order).alias("n"))
    passed = F.col("before") - F.col("n") + 1  # unseen titles in earlier gaps
    gaps = gaps.withColumn("passed", passed).where((F.col("passed") < titles) & (F.col("place") > F.col("before") + 1))
    stop = F.least(F.col("place") - 1, F.col("before") + titles - F.col("passed"))
    unseen = gaps.select(*household, "taste", "before", "passed", F.explode(F.sequence(F.col("before") + 1, stop)).alias("place"))
    unseen = unseen.select(*household, "taste", "place", (F.col("place") - F.col("before") + F.col("passed")).alias("rank"))
    return _join(unseen, ranked, ["brandid", "taste", "place"]).select(*household, "rank", "media_id", "score")
