"""Erasure of deleted households from the stored feeds.

A feed is a plain Parquet table partitioned by tenant and day.  Only partitions that hold rows
of such households are written again, so a run that stopped midway is finished by the next,
and one without anything to erase writes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import parse_timestamp
from reelhouse.schemas import schema_of
from reelhouse.session import scratch_path, side_by_side
from reelhouse.sources.sinks import PARTITION_COLUMNS, empty_partitions, overwrite_partitions

HOUSEHOLD_FEEDS = ("households", "playback_sessions", "playback_logs", "entitlements", "entitlement_cancellations",
                   "transactions", "device_inventory")
#: Up to so many deleted households are sent to every task; more are joined by a shuffle.
SENT_HOUSEHOLDS = 500_000
REPORT = "feed string, brandid string, rows_before long, rows_erased long, rows_after long"


def deleted_households(households: DataFrame) -> DataFrame:
    """brandid and household_id of households whose latest change is their deletion."""
    named = "household_id is not null and household_id <> 'NA' and household_id rlike '\\\\S'"
    changed = parse_timestamp("update_date")
    latest = households.where(named).groupBy("brandid", "household_id").agg(
        F.max(changed).alias("latest"), F.max(F.when(F.col("action") == "DELETED", changed)).alias("deleted"))
    return latest.where("deleted = latest").select("brandid", "household_id")


def _any_of(partitions: list[tuple[str, int]]) -> Column:
    """A filter on partition columns, so that only these folders are read."""
    days: dict[str, list[int]] = {}
    for tenant, day in partitions:
        days.setdefault(tenant, []).append(day)
    return reduce(Column.__or__, ((F.col("brandid") == tenant) & F.col("daydate").isin(found) for tenant, found in days.items()))


def _erase(spark: SparkSession, table: str, feed: str, erased: DataFrame, sent: bool) -> list[tuple]:
    """Erase from one feed and report rows before, erased and after for each tenant.

    Where the households are `sent` to the tasks, each task writes the files that it reads
    again, and no row is shuffled.
    """
    rows = spark.read.schema(schema_of(feed)).parquet(table)
    columns = rows.columns
    erased = erased.withColumn("erased", F.lit(True))
    marked = rows.join(F.broadcast(erased) if sent else erased, ["brandid", "household_id"], "left")
    # The deletions themselves stay, so that rows exported later are caught too.
    gone = F.coalesce(F.col("erased"), F.lit(False))
    gone = gone & ~F.coalesce(F.col("action") == "DELETED", F.lit(False)) if feed == "households" else gone
    counts = marked.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"), F.count_if(gone).alias("erased")).collect()
    touched = [(r["brandid"], r["daydate"]) for r in counts if r["erased"]]
    if touched:
        overwrite_partitions(marked.where(_any_of(touched)).where(~gone).select(*columns), table, *PARTITION_COLUMNS, grouped=sent)
        empty_partitions(spark, table, [(r["brandid"], r["daydate"]) for r in counts if r["erased"] == r["rows"]])
    after = {r["brandid"]: r["count"] for r in spark.read.schema(schema_of(feed)).parquet(table).groupBy("brandid").count().collect()}
    report = []
    for tenant in {r["brandid"] for r in counts}:
        own = [r for r in counts if r["brandid"] == tenant]
        report.append((feed, tenant, sum(r["rows"] for r in own), sum(r["erased"] for r in own), after.get(tenant, 0)))
    return report


def erase_deleted_households(spark: SparkSession, store: str) -> DataFrame:
    """Erase deleted households from the seven feeds stored below `store`, one folder each.

    A household is known by tenant and id.  All its rows go, except its DELETED changes; all
    other rows stay as they are.  Partition columns must not be NULL.  Returns how many rows
    each feed held before, lost and holds now, for each tenant; these counts are read back.
    """
    path = scratch_path(spark, "deleted-households")
    deleted_households(spark.read.schema(schema_of("households")).parquet(f"{store}/households")).write.parquet(path)
    erased = spark.read.schema("brandid string, household_id string").parquet(path)
    sent = erased.count() <= SENT_HOUSEHOLDS
    erase = lambda feed: _erase(spark, f"{store}/{feed}", feed, erased, sent)
    report = side_by_side(spark, erase, [feed for feed in HOUSEHOLD_FEEDS if feed != "households"])
    # Households come last: until then their rows tell a run that starts again what to erase.
    report.append(erase("households"))
    return spark.createDataFrame([row for rows in report for row in rows], REPORT)
