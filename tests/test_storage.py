"""Typed feeds, comma-separated round trips, partitioned writes and merges."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import dimensions, lifecycle, storage_sql
from reelhouse.plans.refresh import history_horizon, refresh_days
from reelhouse.schemas import schema_of
from reelhouse.settings import Settings
from reelhouse.sources import csv, typed
from reelhouse.sources.feeds import Feeds
from reelhouse.sources.sinks import read_table, replace_rows
from tests.oracle import assert_same, duck

NAMES = [
    "tenant_session_scan",
    "typed_session_feed",
    "typed_transaction_feed",
    "typed_household_feed",
    "vendor_document_load",
    "history_horizon",
    "household_dimension_history",
    "subscription_state_upsert",
    "device_latest_state",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_on_odd_rows(spark, odd_folder, name):
    assert_same(getattr(jobs, name)(spark, odd_folder), duck(odd_folder), getattr(storage_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("loader,feed", [
    (typed.typed_sessions, "playback_sessions"), (typed.typed_transactions, "transactions"),
    (typed.typed_households, "households"), (typed.vendor_documents, "vendor_documents"),
])
def test_valid_plus_quarantined_is_input(spark, odd_folder, loader, feed):
    raw = getattr(Feeds(spark, odd_folder), feed)
    valid, bad = loader(raw)
    assert valid.count() + bad.count() == raw.count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_rejected_rows_have_every_reason_and_can_be_restored(spark, odd_folder):
    feeds = Feeds(spark, odd_folder)
    found = jobs.feed_quarantine(spark, odd_folder).cache()
    for feed, loader in jobs.TYPED_LOADERS.items():
        raw, own = getattr(feeds, feed), found.where(F.col("feed") == feed)
        _, bad = loader(raw)
        restored = own.select(F.from_json("record", raw.schema).alias("r")).select("r.*")
        assert sorted(map(repr, restored.collect())) == sorted(map(repr, bad.drop("reason").collect()))
    # Made-up rows that break several rules at once.
    row = spark.createDataFrame([(None, " ", "soon")], "brandid string, household_id string, create_date string").select(
        *(F.col(c) if c in ("household_id", "create_date") else F.lit(None).cast(t).alias(c) for c, t in feeds.households.dtypes))
    assert typed.rejected_rows(row, "households").first()["reasons"] == "household_id,dates"


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    # Made-up session rows with separators, quotes, blanks, line breaks and non-Latin text.
    cols = [c.split()[0] for c in schema_of("playback_sessions").split(", ")]
    base = {c: f"v-{c}" for c in cols}
    odd_values = ["a,b", 'say "hi"', "", " padded ", "tab\there", "line1\nline2", "crlf\r\nend", "ü 日本", "back\\", None]
    rows = []
    for i, v in enumerate(odd_values):
        r = dict(base)
        r["device_udid"] = v
        r["media_id"] = odd_values[(i + 3) % len(odd_values)]
        r["file_id"] = None if i % 3 == 0 else i
        r["daydate"] = 20220101 + i
        rows.append(tuple(r[c] for c in cols))
    rows.append(rows[0])
    df = spark.createDataFrame(rows, schema_of("playback_sessions"))
    path = os.path.join(scratch_dir, "csv")
    csv.write_csv(df.repartition(3), path)
    back = csv.read_csv(spark, path, schema_of("playback_sessions"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_round_trip_of_feed(spark, odd_folder, scratch_dir):
    got = jobs.csv_feed_roundtrip(spark, odd_folder, path=os.path.join(scratch_dir, "csv"))
    assert_same(got, duck(odd_folder), storage_sql.CSV_FEED_ROUNDTRIP_SQL)


def test_partition_manifest_is_repeatable(spark, odd_folder, scratch_dir):
    target = os.path.join(scratch_dir, "billing")
    first = jobs.billing_partition_manifest(spark, odd_folder, target=target)
    assert_same(first, duck(odd_folder), storage_sql.BILLING_PARTITION_MANIFEST_SQL)
    again = jobs.billing_partition_manifest(spark, odd_folder, target=target)
    assert_same(again, duck(odd_folder), storage_sql.BILLING_PARTITION_MANIFEST_SQL)


def test_resumed_refresh_after_a_stop(spark, odd_folder, scratch_dir):
    target = os.path.join(scratch_dir, "billing")
    fact = jobs.fact_billing(spark, odd_folder)
    # An older finished run with a day that is no longer produced, then a run that stopped
    # after some partitions, with the staging folder of its unfinished job left behind.
    replace_rows(fact.withColumn("daydate", F.lit(20010101)), target)
    fact.where(F.col("daydate") < 20211201).write.mode("append").partitionBy("brandid", "daydate").parquet(target)
    os.makedirs(os.path.join(target, "_temporary", "0", "brandid=x", "daydate=1"))
    got = jobs.resumed_billing_refresh(spark, odd_folder, target=target)
    assert_same(got, duck(odd_folder), storage_sql.RESUMED_BILLING_REFRESH_SQL)


def test_household_merge_equals_rebuild(spark, odd_folder):
    hh = Feeds(spark, odd_folder).households
    cut = 20211201
    merged = dimensions.merge_household_dimension(
        dimensions.household_dimension(hh.where(F.col("daydate") < cut)), hh.where(F.col("daydate") >= cut)
    )
    full = dimensions.household_dimension(hh)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_subscription_upsert_day_by_day_equals_one_build(spark, small_folder):
    f = Feeds(spark, small_folder)
    history = lifecycle.entitlement_history(f.entitlements, f.entitlement_cancellations).cache()
    days = sorted(r[0] for r in history.select("daydate").distinct().collect())
    cuts = days[:: max(len(days) // 4, 1)][1:] + [days[-1] + 1]
    state = dimensions.subscription_state(history.where(F.col("daydate") < cuts[0]))
    lo = cuts[0]
    for hi in cuts[1:]:
        state = dimensions.upsert_subscription_state(state, history.where((F.col("daydate") >= lo) & (F.col("daydate") < hi)))
        state = state.cache()
        lo = hi
    full = dimensions.subscription_state(history)
    assert sorted(map(tuple, state.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


@pytest.mark.parametrize("name", ["household_dimension_history", "subscription_state_upsert"])
def test_merges_into_a_stored_table_equal_one_build(spark, odd_folder, scratch_dir, name):
    job, target = getattr(jobs, name), os.path.join(scratch_dir, "table")
    job(spark, odd_folder, target=target, last_day=20211130)
    job(spark, odd_folder, target=target, first_day=20211201, last_day=20220115)
    for _ in range(2):  # the last range once more, as after a retry
        got = job(spark, odd_folder, target=target, first_day=20220116)
        assert_same(got, duck(odd_folder), getattr(storage_sql, name.upper() + "_SQL"))
    assert spark.read.parquet(target).count() == got.count()


def test_a_small_merge_rewrites_few_files(spark, odd_folder, scratch_dir):
    households = Feeds(spark, odd_folder).households
    dimensions.store_household_dimension(households, scratch_dir)
    before = set(spark.read.parquet(scratch_dir).inputFiles())
    one = households.where("household_id like 'HH%'").limit(1)
    dimensions.store_household_dimension(one, scratch_dir)
    assert len(before - set(spark.read.parquet(scratch_dir).inputFiles())) == 1


def test_refresh_replaces_only_the_window(spark, scratch_dir):
    target = os.path.join(scratch_dir, "activity")
    # Made-up table rows for two tenants over four days.
    prior = spark.createDataFrame(
        [("t1", 20220101, 1), ("t1", 20220102, 2), ("t1", 20220103, 3), ("t2", 20220102, 9)],
        "brandid string, daydate int, playbacktime bigint",
    )
    replace_rows(prior, target)
    fresh = spark.createDataFrame(
        [("t1", 20220102, 20), ("t1", 20220105, 50), ("t2", 20220102, 99)],
        "brandid string, daydate int, playbacktime bigint",
    )
    for _ in range(2):
        out = refresh_days(fresh, target, "t1", dt.date(2022, 1, 2), dt.date(2022, 1, 3))
        got = sorted((r.brandid, r.daydate, r.playbacktime) for r in out.collect())
        assert got == [("t1", 20220101, 1), ("t1", 20220102, 20), ("t2", 20220102, 9)]


def test_history_horizon_uses_calendar_months(spark):
    df = spark.createDataFrame([(20200229,), (20200301,), (20220228,), (20220301,), (None,)], "daydate int")
    got = sorted(r.daydate for r in history_horizon(df, dt.date(2022, 2, 28), 24).collect())
    assert got == [20200229, 20200301, 20220228]


def test_full_run_of_a_tenant_leaves_no_stale_days(spark, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    # Made-up rows; the second run of t1 no longer has its first day, the third has no rows at all.
    make = lambda rows: spark.createDataFrame(rows, "brandid string, daydate int, n int")
    replace_rows(make([("t1", 20220101, 1), ("t1", None, 2), ("t2", 20220101, 3), (None, 20220101, 4)]), target)
    got = replace_rows(make([("t1", 20220102, 5)]), target, "t1").collect()
    assert sorted(r.n for r in got) == [3, 4, 5]
    assert sorted(r.n for r in replace_rows(make([]), target, "t1").collect()) == [3, 4]
    assert replace_rows(make([]), target).count() == 0
    assert read_table(spark, target, "n int, brandid string, daydate int").count() == 0


def test_typed_feed_stores_its_quarantine(spark, odd_folder, scratch_dir):
    valid = jobs.typed_session_feed(spark, odd_folder, target=scratch_dir)
    bad = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert bad.where("reason is null").count() == 0 < bad.count()
    assert valid.count() + bad.count() == Feeds(spark, odd_folder).playback_sessions.count()


@pytest.mark.parametrize("export_format", ["csv", "json"])
def test_activity_from_text_exports_equals_parquet(spark, odd_folder, scratch_dir, export_format):
    f = Feeds(spark, odd_folder)
    for feed in ("playback_sessions", "entitlements"):
        path = os.path.join(scratch_dir, f"{feed}.{export_format}")
        csv.write_csv(getattr(f, feed), path) if export_format == "csv" else getattr(f, feed).write.json(path)
    f.catalogue_assets.write.json(os.path.join(scratch_dir, "catalogue_assets.json"))
    got = jobs.playback_activity(spark, scratch_dir, Settings(export_format=export_format, multi_line=export_format == "csv"))
    want = jobs.playback_activity(spark, odd_folder)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_text_exports_are_cut_into_files_that_tasks_can_share(spark, scratch_dir):
    path, rows = f"{scratch_dir}/text", spark.range(10).selectExpr("cast(id as string) as id", "'two\\nlines' as text").coalesce(1)
    csv.write_csv(rows, path, file_rows=4)
    assert len(glob.glob(f"{path}/*.csv")) == 3
    assert sorted(map(tuple, csv.read_csv(spark, path, "id string, text string").collect())) == [(str(i), "two\nlines") for i in range(10)]
