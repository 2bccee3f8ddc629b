"""Whole runs over stored tables: the warehouse build and the erasure of deleted households."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import erasure, viewing
from reelhouse.plans.erasure import HOUSEHOLD_FEEDS, erase_deleted_households
from reelhouse.plans.erasure_sql import HOUSEHOLD_ERASURE_SQL
from reelhouse.schemas import schema_of
from reelhouse.settings import Settings
from reelhouse.sources import feeds as scans
from reelhouse.sources.csv import write_csv
from reelhouse.sources.feeds import Feeds
from reelhouse.sources.sinks import replace_rows
from tests.oracle import assert_same, duck


def _files(spark, path):
    return set(spark.read.parquet(path).inputFiles())


def test_erasure_rewrites_only_partitions_concerned(spark, odd_folder, scratch_dir):
    feeds = Feeds(spark, odd_folder)
    for feed in HOUSEHOLD_FEEDS:
        getattr(feeds, feed).coalesce(1).write.partitionBy("brandid", "daydate").parquet(f"{scratch_dir}/{feed}")
    before = _files(spark, f"{scratch_dir}/playback_sessions")
    report = erase_deleted_households(spark, scratch_dir)
    assert_same(report, duck(odd_folder), HOUSEHOLD_ERASURE_SQL)
    erased = sum(r["rows_erased"] for r in report.where("feed = 'playback_sessions'").collect())
    after = _files(spark, f"{scratch_dir}/playback_sessions")
    assert 0 < len(before - after) <= erased and before & after
    again = erase_deleted_households(spark, scratch_dir).collect()
    assert {r["rows_erased"] for r in again} == {0} and _files(spark, f"{scratch_dir}/playback_sessions") == after


def _change(household, action, update, brand="t1", day=20220101):
    return (household, None, None, "2021-01-01 00:00:00", update, action, brand, day)


def test_who_is_erased(spark, scratch_dir):
    # Made-up households: deleted, deleted and restored, deleted under one tenant only, and ids that name nobody.
    rows = [_change("H1", "CREATED", "2021-01-01"), _change("H1", "DELETED", "2021-05-01"),
            _change("H2", "DELETED", "2021-05-01"), _change("H2", "UPDATED", "2021-05-02"),
            _change("H1", "CREATED", "2021-01-01", "t2"), _change("NA", "DELETED", "2021-05-01"), _change("H3", "DELETED", "NA")]
    feeds = Feeds(spark, scratch_dir)
    for feed in HOUSEHOLD_FEEDS:
        table = spark.createDataFrame(rows if feed == "households" else [], schema_of(feed))
        if feed == "device_inventory":
            household = F.explode(F.array(*map(F.lit, ("H1", "H2", "NA"))))
            table = spark.range(1).select(*(household.alias(c) if c == "household_id" else F.lit({"brandid": "t1", "daydate": 20220102}.get(c)).cast(t).alias(c)
                                            for c, t in spark.createDataFrame([], schema_of(feed)).dtypes))
        table.write.partitionBy("brandid", "daydate").parquet(f"{scratch_dir}/{feed}")
    report = {(r["feed"], r["brandid"]): tuple(r)[2:] for r in erase_deleted_households(spark, scratch_dir).collect()}
    assert report == {("households", "t1"): (6, 1, 5), ("households", "t2"): (1, 0, 1), ("device_inventory", "t1"): (3, 1, 2)}


@pytest.mark.parametrize("most, files", [(1, 2), (0, 1)])
def test_files_are_written_again_as_they_lie(spark, scratch_dir, monkeypatch, most, files):
    # Made-up devices of two households, one of them deleted, in two files of one partition.
    monkeypatch.setattr(erasure, "SENT_HOUSEHOLDS", most)
    for feed in HOUSEHOLD_FEEDS:
        table = spark.createDataFrame([_change("H1", "DELETED", "2021-05-01")] if feed == "households" else [], schema_of(feed))
        if feed == "device_inventory":
            known = {"household_id": F.concat(F.lit("H"), F.col("id") % 2), "brandid": F.lit("t1"), "daydate": F.lit(20220102)}
            table = spark.range(0, 4, numPartitions=2).select(*(known.get(c, F.lit(None)).cast(t).alias(c) for c, t in table.dtypes))
        table.write.partitionBy("brandid", "daydate").parquet(f"{scratch_dir}/{feed}")
    report = {(r["feed"], r["brandid"]): tuple(r)[2:] for r in erase_deleted_households(spark, scratch_dir).collect()}
    assert report == {("households", "t1"): (1, 0, 1), ("device_inventory", "t1"): (4, 2, 2)}
    assert len(_files(spark, f"{scratch_dir}/device_inventory")) == files


def test_text_exports_are_parsed_once(spark, scratch_dir, monkeypatch):
    parsed, read = Counter(), scans.read_csv
    monkeypatch.setattr(scans, "read_csv", lambda spark, path, *options: parsed.update([os.path.basename(path)]) or read(spark, path, *options))
    text = ("playback_sessions", "entitlements", "entitlement_cancellations", "households", "transactions")
    for feed in text:
        write_csv(spark.createDataFrame([], schema_of(feed)), f"{scratch_dir}/{feed}.csv")
    spark.createDataFrame([], schema_of("catalogue_assets")).write.json(f"{scratch_dir}/catalogue_assets.json")
    assert jobs.warehouse_build(spark, scratch_dir, Settings(export_format="csv", multi_line=True)).count() == 0
    assert parsed == {f"{feed}.csv": 1 for feed in text}


def test_session_facts_are_worked_out_once(spark, odd_folder, scratch_dir, monkeypatch):
    built, facts = [], viewing.session_facts
    monkeypatch.setattr(viewing, "session_facts", lambda *given: built.append(facts(*given)) or built[-1])
    first = dt.date(2022, 3, 1)
    jobs.warehouse_build(spark, odd_folder, target=scratch_dir, start=first)
    assert len(built) == 1
    last = Feeds(spark, odd_folder).playback_sessions.agg(F.max("daydate")).first()[0]
    for name in ("fact_playbacks", "playback_activity"):
        want = getattr(jobs, name)(spark, odd_folder).where(F.col("daydate").between(20220301, last))
        got = spark.read.schema(want.schema).parquet(f"{scratch_dir}/{name}").select(*want.columns)
        assert want.count() and not want.exceptAll(got).count() and not got.exceptAll(want).count()


def test_warehouse_build_from_text_over_a_stale_store(spark, odd_folder, scratch_dir):
    feeds, exports, store = Feeds(spark, odd_folder), f"{scratch_dir}/exports", f"{scratch_dir}/store"
    for feed in ("playback_sessions", "entitlements", "entitlement_cancellations", "households", "transactions"):
        write_csv(getattr(feeds, feed), f"{exports}/{feed}.csv")
    feeds.catalogue_assets.write.json(f"{exports}/catalogue_assets.json")
    text = Settings(export_format="csv", multi_line=True)
    # Made-up rows on days that no export yields.
    stale = jobs.fact_billing(spark, odd_folder).limit(5).withColumn("daydate", F.lit(20220329)).withColumn("brandid", F.lit("gone"))
    replace_rows(stale, f"{store}/fact_billing")
    last = feeds.playback_sessions.agg(F.max("daydate")).first()[0]
    first = last - 20000  # two years
    want = Counter()
    for name in ("fact_catalogue", "fact_playbacks", "playback_activity", "fact_billing", "fact_useractivity"):
        rows = getattr(jobs, name)(spark, odd_folder)
        rows = rows if name == "fact_catalogue" else rows.where(F.col("daydate").between(first, last))
        want.update({(name, r["brandid"], r["daydate"], r["count"]): 1 for r in rows.groupBy("brandid", "daydate").count().collect()})
    for _ in range(2):
        got = jobs.warehouse_build(spark, exports, text, target=store).collect()
        assert Counter(map(tuple, got)) == want
    part = jobs.warehouse_build(spark, exports, text, target=store, start=dt.date(2022, 3, 1)).collect()
    assert Counter(map(tuple, part)) == want
    assert all(spark.read.parquet(os.path.join(store, name)).count() for name in os.listdir(store))
