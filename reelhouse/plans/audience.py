"""Who watched what, with which right, and for how long households stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import month_key, parse_timestamp
from reelhouse.plans.lifecycle import households_first_seen
from reelhouse.plans.subscriptions import subscription_spans


def unentitled_viewing(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """Households that watch subscription content on days without any subscription, per month.

    `sessions` are valid sessions.  They are summed by household and day first; then one pass
    over a household's days and plans in time order carries the latest end of the plans begun
    so far.  A household's sessions never meet its plans one by one, so many of both stay cheap.
    """
    viewed = sessions.where(F.col("business_model_type") == "SUBSCRIPTION").groupBy("brandid", "household_id", "day").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("watch_seconds").alias("seconds"))
    # A plan covers its last day too; one without an end covers every day from its start on.
    plans = subscription_spans(history).where("start_day is not null").groupBy("household_id", F.col("start_day").alias("day")).agg(
        F.max(F.coalesce("end_day", F.lit("9999-12-31").cast("date"))).alias("until"))
    events = viewed.unionByName(plans, allowMissingColumns=True)
    so_far = Window.partitionBy("household_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    bare = F.coalesce(F.max("until").over(so_far) < F.col("day"), F.lit(True))
    judged = events.withColumn("bare", bare).where("sessions is not null")
    return judged.groupBy("brandid", "household_id", month_key("day").alias("monthdate")).agg(
        F.sum("sessions").alias("sessions"),
        F.sum(F.when(F.col("bare"), F.col("sessions"))).alias("uncovered_sessions"),
        F.sum(F.when(F.col("bare"), F.col("seconds"))).alias("uncovered_seconds"),
    ).where("uncovered_sessions > 0")


def title_audience_curve(sessions: DataFrame, latest_catalogue: DataFrame) -> DataFrame:
    """How many households watched each minute of each title, and their share of its viewers.

    Of sessions that a household began in one minute of a title only the longest matters, and
    what overlaps is merged, so a household adds one entry and one exit for each part it
    watched.  Running sums of these give every minute's audience.  Unknown titles and minutes
    past a title's end are left out.
    """
    whole = lambda c: F.when(F.col(c).rlike("^[0-9]+$"), F.col(c).try_cast("decimal(38,0)"))
    minute = lambda c: F.floor(F.least(c, F.lit(10**12)) / 60).cast("long")
    shown = sessions.where("household_id is not null and household_id <> 'NA' and media_id is not null").select(
        "brandid", "media_id", "household_id", whole("start_media_position").alias("p"), whole("end_media_position").alias("q"),
    ).where("p < q").select("brandid", "media_id", "household_id", minute(F.col("p")).alias("first"), (minute(F.col("q") - 1) + 1).alias("stop"))
    longest = shown.groupBy("brandid", "media_id", "household_id", "first").agg(F.max("stop").alias("stop"))
    minutes = latest_catalogue.where("contentduration > 0").select(
        F.col("contentid").alias("media_id"), F.ceil(F.col("contentduration") / 60_000).cast("long").alias("minutes"))
    watched = longest.join(minutes, "media_id").where("first < minutes").withColumn("stop", F.least("stop", "minutes"))

    before = Window.partitionBy("brandid", "media_id", "household_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max("stop").over(before), F.lit(-1))
    fresh = watched.select("brandid", "media_id", F.greatest("first", reach).alias("first"), "stop", (reach < 0).alias("new")).where("first < stop")
    change = fresh.select("brandid", "media_id", F.explode(F.array(
        F.struct(F.col("first").alias("minute"), F.lit(1).alias("step"), F.col("new").alias("new")),
        F.struct(F.col("stop").alias("minute"), F.lit(-1).alias("step"), F.lit(False).alias("new")))).alias("e"))
    change = change.select("brandid", "media_id", "e.*").groupBy("brandid", "media_id", "minute").agg(F.sum("step").alias("step"), F.sum(F.col("new").cast("long")).alias("new"))
    title = Window.partitionBy("brandid", "media_id")
    spans = change.select(
        "brandid", "media_id", "minute", F.lead("minute").over(title.orderBy("minute")).alias("next"),
        F.sum("step").over(title.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)).alias("households"), F.sum("new").over(title).alias("all"))
    return spans.where("households > 0").select(
        "brandid", "media_id", F.explode(F.sequence(F.col("minute").cast("int"), F.col("next").cast("int") - 1)).alias("minute"),
        "households", (F.col("households") / F.col("all")).alias("share"))


def registration_cohorts(households: DataFrame, sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """How many households of each registration month still watch and still pay in every later month, per tenant.

    A household's viewing and payments shrink to one row for each month before they meet its cohort.
    """
    named = "household_id is not null and household_id <> 'NA' and household_id rlike '\\\\S'"
    first = households_first_seen(households).where(named).where("create_date is not null").select(
        "household_id", "brandid", F.trunc("create_date", "month").alias("cohort"))
    start, end = parse_timestamp("start_timestamp"), parse_timestamp("end_timestamp")
    views = sessions.select("household_id", start.alias("at"), (end >= start).alias("ok")).where("ok")
    paid = transactions.where("module_type = 'SUBSCRIPTION' and billing_state = 'SUCCESS'").select("household_id", parse_timestamp("create_date").alias("at"))
    by_month = lambda rows, views: rows.where("at is not null").select(
        "household_id", F.trunc("at", "month").alias("month"), F.lit(views).alias("views"), F.lit(1 - views).alias("pays"))
    active = by_month(views, 1).unionByName(by_month(paid, 0)).groupBy("household_id", "month").agg(
        F.max("views").alias("views"), F.max("pays").alias("pays"))
    counts = first.join(active, "household_id").where("month >= cohort").groupBy("brandid", "cohort", "month").agg(
        F.sum("views").alias("viewers"), F.sum("pays").alias("payers"))
    sizes = first.groupBy("brandid", "cohort").agg(F.count(F.lit(1)).alias("households"))
    sizes = sizes.select(F.col("brandid").alias("b"), F.col("cohort").alias("c"), "households")
    found = counts.join(sizes, F.col("brandid").eqNullSafe(F.col("b")) & (F.col("cohort") == F.col("c")))
    return found.select(
        "brandid", month_key("cohort").alias("cohort_month"), month_key("month").alias("monthdate"),
        F.months_between("month", "cohort").cast("int").alias("months_since"), "households", "viewers", "payers",
        (F.col("viewers") / F.col("households")).alias("viewer_share"), (F.col("payers") / F.col("households")).alias("payer_share"))
