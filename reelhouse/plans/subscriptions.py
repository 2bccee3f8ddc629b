"""Subscription analytics over the entitlement history: actives, churn, spells, reactivations.

A subscription key is (household_id, module_id, parsed create_date); rows without a
household are dropped.  A key starts on its create day and ends on the earliest of its
parsed cancellation dates and, for INACTIVE rows, end dates, over all of its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import day_key_to_date
from reelhouse.operators.intervals import island_starts

KEY = ["household_id", "module_id", "create_date"]


def subscription_spans(history: DataFrame) -> DataFrame:
    """One row per subscription key: start_day, end_day (NULL while open), brandid and module_name.

    brandid and module_name come from the key's latest export (ties: greatest module_name, then brandid).
    """
    ended = F.least(F.min("cancellation_date"), F.min(F.when(F.col("status") == F.lit("INACTIVE"), F.col("end_date"))))
    latest = F.max(F.struct("daydate", "module_name", "brandid"))
    keys = history.where(F.col("household_id").isNotNull()).groupBy(*KEY).agg(ended.alias("__end"), latest.alias("__latest"))
    return keys.select(
        *KEY, "__latest.brandid", "__latest.module_name",
        F.to_date("create_date").alias("start_day"), F.to_date("__end").alias("end_day"))


def _segments(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Running totals of +/- deltas per key, as constant segments [seg_start, seg_end)."""
    w = Window.partitionBy(*keys).orderBy("d")
    summed = deltas.groupBy(*keys, "d").agg(F.sum("delta").alias("delta"))
    return summed.withColumns({
        "active": F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "seg_end": F.lead("d").over(w),
    })


def active_subscriptions_daily(history: DataFrame, from_day: dt.date, to_day: dt.date) -> DataFrame:
    """Subscriptions active on each day from `from_day` to `to_day`, per tenant and plan.

    Keys become +1/-1 changes at their first and last active day; a running sum per plan
    gives constant segments, and only segments with active keys are expanded into days.
    Work grows with keys and output rows, never with keys times days.
    """
    lo, hi = F.lit(from_day), F.lit(to_day)
    spans = subscription_spans(history).where(
        F.col("start_day").isNotNull() & (F.col("start_day") <= hi)
        & (F.col("end_day").isNull() | (F.col("end_day") > F.greatest(F.col("start_day"), lo)))
    )
    first_day = F.greatest(F.col("start_day"), lo)
    stop = F.least(F.coalesce(F.col("end_day"), F.date_add(hi, 1)), F.date_add(hi, 1))
    deltas = spans.select("brandid", "module_name", first_day.alias("d"), F.lit(1).alias("delta")).unionByName(
        spans.select("brandid", "module_name", stop.alias("d"), F.lit(-1).alias("delta"))
    )
    segs = _segments(deltas, ["brandid", "module_name"]).where((F.col("active") > 0) & F.col("seg_end").isNotNull())
    return segs.select(
        F.explode(F.sequence(F.col("d"), F.date_sub(F.col("seg_end"), 1))).alias("day"),
        "brandid", "module_name", F.col("active").cast("bigint").alias("active"),
    )


def monthly_churn(history: DataFrame, from_month: dt.date, to_month: dt.date) -> DataFrame:
    """Keys active at each month's start, how many of them end within it, and new keys, per tenant."""
    m0 = F.lit(from_month.replace(day=1))
    m1 = F.lit(to_month.replace(day=1))
    spans = subscription_spans(history).where(F.col("start_day").isNotNull())
    # Months whose first day the key is active on: first month start after (or on) start_day.
    first_open = F.when(F.dayofmonth("start_day") == 1, F.col("start_day")).otherwise(
        F.add_months(F.trunc("start_day", "month"), 1))
    last_open = F.when(F.col("end_day").isNull(), m1).otherwise(
        F.when(F.dayofmonth("end_day") == 1, F.add_months(F.col("end_day"), -1)).otherwise(F.trunc("end_day", "month")))
    lo = F.greatest(first_open, m0)
    hi = F.least(last_open, m1)
    opening = spans.where(lo <= hi).select(
        "brandid", "end_day", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month")
    ).groupBy("brandid", "month").agg(
        F.count(F.lit(1)).alias("opening"),
        F.count_if(F.col("end_day").isNotNull() & (F.trunc("end_day", "month") == F.col("month"))).alias("ended"),
    )
    started = spans.select("brandid", F.trunc("start_day", "month").alias("month")).where(
        F.col("month").between(m0, m1)
    ).groupBy("brandid", "month").agg(F.count(F.lit(1)).alias("started"))
    tenants = history.select("brandid").distinct()
    grid = tenants.select("brandid", F.explode(F.sequence(m0, m1, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    out = grid.join(opening, ["brandid", "month"], "left").join(started, ["brandid", "month"], "left")
    opening_n = F.coalesce("opening", F.lit(0))
    return out.select(
        "brandid", F.date_format("month", "yyyyMM'01'").alias("monthdate"),
        opening_n.cast("bigint").alias("opening"),
        F.coalesce("started", F.lit(0)).cast("bigint").alias("started"),
        F.coalesce("ended", F.lit(0)).cast("bigint").alias("ended"),
        F.when(opening_n > 0, F.coalesce("ended", F.lit(0)) / opening_n).alias("churn_rate"),
    )


def subscription_spells(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Continuous periods in which a household held any plan; overlapping or touching plans merge."""
    spans = subscription_spans(history).where(F.col("start_day").isNotNull()).select(
        "brandid", "household_id", "module_id", "start_day",
        F.coalesce(F.col("end_day"), F.lit(as_of)).alias("stop"),
    ).where(F.col("stop") > F.col("start_day"))
    islands = island_starts(spans, ["brandid", "household_id"], "start_day", "stop")
    return islands.groupBy("brandid", "household_id", F.col("island_start").alias("spell_start")).agg(
        F.max("stop").alias("spell_end"),
        F.count_distinct("module_id").alias("plans"),
    ).withColumn("open", F.col("spell_end") >= F.lit(as_of))


REACTIVATION_DAYS = 90


def subscription_reactivations(history: DataFrame, within_days: int = REACTIVATION_DAYS) -> DataFrame:
    """Ended keys whose household starts another key within `within_days` of the end.

    The successor is the household's next key by create day on or after the end day (ties:
    smallest module_id).  It is found with running values over a window, not a self-join:
    starts and ends are bucketed into `within_days`-wide slices and every start is copied
    into the slice before its own, so each window holds at most two slices of one household.
    """
    spans = subscription_spans(history)
    epoch = F.lit(dt.date(1970, 1, 1))

    def slice_of(c: str):
        return F.floor(F.datediff(F.col(c), epoch) / F.lit(within_days))

    ends = spans.where(F.col("end_day").isNotNull()).select(
        "household_id", slice_of("end_day").alias("__slice"), F.col("end_day").alias("__d"), F.lit(0).alias("__kind"),
        F.col("module_id").alias("__mid"), F.col("create_date").alias("__cd"),
        "module_id", "create_date", "end_day",
    )
    starts = spans.where(F.col("start_day").isNotNull()).select(
        "household_id", F.explode(F.array(slice_of("start_day"), slice_of("start_day") - 1)).alias("__slice"),
        F.col("start_day").alias("__d"), F.lit(1).alias("__kind"),
        F.col("module_id").alias("__mid"), F.col("create_date").alias("__cd"),
        F.lit(None).cast("string").alias("module_id"), F.lit(None).cast("timestamp_ntz").alias("create_date"),
        F.lit(None).cast("date").alias("end_day"),
    )
    w = (
        Window.partitionBy("household_id", "__slice")
        .orderBy(F.desc("__d"), F.desc("__kind"), F.col("__mid").desc_nulls_last(), F.col("__cd").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cand = F.when(F.col("__kind") == 1, F.struct(F.col("__d").alias("d"), F.col("__mid").alias("mid"), F.col("__cd").alias("cd")))
    # Rows come latest first: the last start passed is the next one, and carries the one after it.
    second = F.last(cand, ignorenulls=True).over(w)
    both = F.when(F.col("__kind") == 1, F.struct(cand.alias("c1"), F.col("__second").alias("c2")))
    found = (
        ends.unionByName(starts).withColumn("__second", second)
        .withColumn("__both", F.last(both, ignorenulls=True).over(w))
        .where(F.col("__kind") == 0)
        .withColumns({"__c1": F.col("__both.c1"), "__c2": F.col("__both.c2")})
    )

    def is_self(c: str):
        return F.col(c)["mid"].eqNullSafe(F.col("module_id")) & F.col(c)["cd"].eqNullSafe(F.col("create_date"))

    nxt = F.when(F.col("__c1").isNotNull() & ~is_self("__c1"), F.col("__c1")).otherwise(F.col("__c2"))
    out = found.withColumn("__n", nxt).where(
        F.col("__n").isNotNull() & (F.datediff(F.col("__n")["d"], F.col("end_day")) <= within_days)
    )
    return out.select(
        "household_id",
        F.col("module_id").alias("ended_module_id"),
        F.col("create_date").alias("ended_create_date"),
        "end_day",
        F.col("__n")["mid"].alias("next_module_id"),
        F.col("__n")["d"].alias("next_start_day"),
        F.datediff(F.col("__n")["d"], F.col("end_day")).cast("int").alias("gap_days"),
        F.col("__n")["mid"].eqNullSafe(F.col("module_id")).alias("same_plan"),
    )


def viewing_per_plan_month(activity: DataFrame) -> DataFrame:
    """Watch time per plan and month from playback activity, with households and hours per household."""
    return (
        activity.groupBy("brandid", "monthdate", "subscriptionid", "producttype")
        .agg(F.sum("playbacktime").alias("watch_ms"), F.count_distinct("userid").alias("households"))
        .withColumn("hours_per_household", F.col("watch_ms") / F.lit(3600000.0) / F.col("households"))
    )


def export_day_span(*feeds: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last real export day over the given feeds (one tiny aggregate per feed)."""
    days = [
        f.agg(F.min(day_key_to_date("daydate")).alias("a"), F.max(day_key_to_date("daydate")).alias("b")).first()
        for f in feeds
    ]
    lows = [r["a"] for r in days if r["a"] is not None]
    highs = [r["b"] for r in days if r["b"] is not None]
    if not lows:
        today = dt.date.today()
        return today, today
    return min(lows), max(highs)


CHURN_WINDOW_DAYS = 28


def viewing_before_churn(history: DataFrame, valid_sessions: DataFrame, days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Household viewing in the `days` before each subscription ended, against the `days` before that.

    Viewing is first reduced to one row per household and day; each ended key is expanded
    into its 2 x `days` preceding days only, so the join grows with keys times a constant,
    never with a household's full history.
    """
    daily = valid_sessions.groupBy("household_id", "day").agg(F.sum("watch_seconds").alias("__ws"))
    ended = subscription_spans(history).where(F.col("end_day").isNotNull())
    offsets = ended.select(
        "household_id", "module_id", "create_date", "brandid", "module_name", "end_day",
        F.explode(F.sequence(F.lit(1), F.lit(2 * days))).alias("__back"),
    ).withColumn("day", F.date_sub(F.col("end_day"), F.col("__back")))
    joined = offsets.join(daily, ["household_id", "day"], "left")
    recent = F.col("__back") <= F.lit(days)
    out = joined.groupBy("household_id", "module_id", "create_date", "brandid", "module_name", "end_day").agg(
        F.coalesce(F.sum(F.when(recent, F.col("__ws"))), F.lit(0)).cast("bigint").alias("last_seconds"),
        F.coalesce(F.sum(F.when(~recent, F.col("__ws"))), F.lit(0)).cast("bigint").alias("prior_seconds"),
    )
    return out.withColumn(
        "viewing_change", F.when(F.col("prior_seconds") > 0, F.col("last_seconds") / F.col("prior_seconds"))
    )


def plan_moves(history: DataFrame, slice_days: int = 31) -> DataFrame:
    """Moves from one plan to the household's next plan, counted per tenant, month and plan pair.

    A household's subscription keys are ordered by create date (then plan id); each key
    after the first is a move from the previous key's plan, dated by its create month.
    Renewals of the same plan are no moves.  Keys are ordered within slices of `slice_days`,
    and the first of a slice follows the last of the household's slice before.
    """
    spans = subscription_spans(history).where(F.col("start_day").isNotNull()).withColumn(
        "__slice", F.floor(F.unix_date("start_day") / F.lit(slice_days)))
    w = Window.partitionBy("household_id", "__slice").orderBy("create_date", F.col("module_id").asc_nulls_first())
    last = spans.groupBy("household_id", "__slice").agg(
        F.max(F.struct("create_date", "module_id", "module_name")).alias("__last"))
    earlier = last.select(
        "household_id", "__slice", F.lag("__last").over(Window.partitionBy("household_id").orderBy("__slice")).alias("__before"))
    ranked = spans.withColumns({"__previous": F.lag("module_name").over(w), "__rank": F.row_number().over(w)}).join(
        earlier, ["household_id", "__slice"])
    first = F.col("__rank") == 1
    moves = ranked.where(~first | F.col("__before").isNotNull()).withColumn(
        "from_plan", F.when(first, F.col("__before.module_name")).otherwise(F.col("__previous"))
    ).where(~F.col("from_plan").eqNullSafe(F.col("module_name")))
    return moves.groupBy(
        "brandid", F.date_format("start_day", "yyyyMM'01'").alias("monthdate"), "from_plan",
        F.col("module_name").alias("to_plan"),
    ).agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("household_id").alias("households"))
