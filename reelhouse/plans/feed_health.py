"""Feed health: repeated rows, late exports, orphan references, tenants and shared accounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import day_key_to_date, parse_timestamp, to_day
from reelhouse.operators.components import connected_components
from reelhouse.operators.relational import union_all


def repeated_feed_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per feed and export day (NULL equals NULL, text exact)."""
    parts = []
    for name, df in feeds.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            copies.groupBy("daydate").agg(
                F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(F.lit(name).alias("feed"), "daydate", "rows", "distinct_rows")
        )
    return union_all(parts).withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def late_arrivals(feeds: Mapping[str, tuple[DataFrame, str]], window_days: int = 0) -> DataFrame:
    """Rows exported later than the refresh look-back allows, per feed, tenant and export day.

    `feeds` maps a feed name to (frame, event-time column).  Lag is the export day minus
    the event's day, in days; a row is late when the lag exceeds window_days + 1 (exports
    normally arrive the day after the event).
    """
    parts = []
    for name, (df, time_col) in feeds.items():
        t = parse_timestamp(time_col)
        lag = F.datediff(day_key_to_date("daydate"), to_day(t))
        parts.append(
            df.select("brandid", "daydate", lag.alias("__lag"), t.isNull().alias("__unparsed"))
            .groupBy("brandid", "daydate")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("__lag") > F.lit(window_days + 1)).alias("late_rows"),
                F.max("__lag").cast("int").alias("max_lag"),
                F.count_if("__unparsed").alias("unparsed"),
            )
            .select(F.lit(name).alias("feed"), "brandid", "daydate", "rows", "late_rows", "max_lag", "unparsed")
        )
    return union_all(parts)


def orphan_sessions(sessions: DataFrame, households: DataFrame, devices: DataFrame, assets: DataFrame) -> DataFrame:
    """Distinct session rows that name a household, device or title no other feed knows."""
    def known(df: DataFrame, col: str, alias: str) -> DataFrame:
        return df.where(F.col(col).isNotNull()).select(F.col(col).alias(alias)).distinct().withColumn(f"{alias}_known", F.lit(True))

    s = (
        sessions.distinct()
        .join(known(households, "household_id", "__hh"), F.col("household_id") == F.col("__hh"), "left")
        .join(known(devices, "device_id", "__dev"), F.col("device_id") == F.col("__dev"), "left")
        .join(known(assets, "_media_id", "__media"), F.col("media_id") == F.col("__media"), "left")
    )
    def unknown(col: str, alias: str, strict: bool) -> F.Column:
        absent = F.col(f"{alias}_known").isNull()
        if strict:
            return F.col(col).isNotNull() & (F.col(col) != F.lit("NA")) & absent
        return absent
    flags = s.select(
        "household_id", "device_id", "media_id", "start_timestamp", "brandid", "daydate",
        unknown("household_id", "__hh", True).alias("unknown_household"),
        unknown("device_id", "__dev", True).alias("unknown_device"),
        unknown("media_id", "__media", False).alias("unknown_media"),
    )
    return flags.where(F.col("unknown_household") | F.col("unknown_device") | F.col("unknown_media"))


def _usable_household(col: str = "household_id") -> F.Column:
    c = F.col(col)
    return c.isNotNull() & (c != F.lit("NA")) & (F.trim(c) != F.lit(""))


def cross_tenant_households(households: DataFrame, sessions: DataFrame) -> DataFrame:
    """Household ids seen under more than one tenant in the household log or the session feed."""
    def tenants(df: DataFrame, feed: str) -> DataFrame:
        return (
            df.where(_usable_household() & (F.regexp_replace("household_id", r"\s", "") != F.lit("")))
            .select("household_id", "brandid", F.lit(feed).alias("feed"))
            .distinct()
        )
    both = tenants(households, "households").unionByName(tenants(sessions, "sessions"))
    per = both.groupBy("household_id").agg(
        F.sort_array(F.collect_set("brandid")).alias("tenants"),
        F.count_distinct(F.when(F.col("feed") == "households", F.col("brandid"))).alias("__h"),
        F.count_distinct(F.when(F.col("feed") == "sessions", F.col("brandid"))).alias("__s"),
    )
    return per.select(
        "household_id", "tenants", F.size("tenants").cast("int").alias("tenant_count"),
        (F.col("__h") > 1).alias("in_households"), (F.col("__s") > 1).alias("in_sessions"),
    ).where(F.col("tenant_count") >= 2)


def shared_account_groups(sessions: DataFrame, devices: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Households linked through shared users or devices, grouped as connected components.

    The graph is bipartite: household nodes link to user and device nodes, so a user
    shared by many households adds one edge per household rather than one per pair.
    """
    def links(df: DataFrame, attr: str, kind: str) -> DataFrame:
        a = F.col(attr)
        return df.where(
            F.col("household_id").isNotNull() & (F.col("household_id") != F.lit("NA"))
            & (F.trim("household_id") != F.lit("")) & (F.regexp_replace("household_id", r"\s", "") != F.lit(""))
            & a.isNotNull() & (a != F.lit("NA"))
        ).select(
            F.concat(F.lit("h:"), F.col("household_id")).alias("u"), F.concat(F.lit(kind), a).alias("v")
        )
    edges = union_all([
        links(sessions, "user_id", "u:"), links(entitlements, "user_id", "u:"),
        links(sessions, "device_udid", "d:"), links(devices, "device_udid", "d:"),
    ]).distinct()
    comp = connected_components(edges)
    households = comp.where(F.col("node").startswith("h:")).select(
        F.expr("substring(node, 3)").alias("household_id"), "component"
    )
    groups = households.groupBy("component").agg(
        F.min("household_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return households.join(groups, "component").where(F.col("group_size") >= 2).select(
        "household_id", "group_id", "group_size"
    )
