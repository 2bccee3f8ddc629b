"""Properties that hold whatever the data: tenant runs, partitioning, totals and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.settings import Settings
from reelhouse.sources import nested
from reelhouse.sources.feeds import Feeds


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _tenants(spark, folder):
    return [r[0] for r in Feeds(spark, folder).playback_sessions.select("brandid").distinct().collect()]


@pytest.mark.parametrize("name", ["fact_billing", "fact_useractivity", "fact_catalogue", "registration_events"])
def test_tenant_run_equals_tenant_rows_of_all_tenant_run(spark, odd_folder, name):
    everything = getattr(jobs, name)(spark, odd_folder)
    for tenant in _tenants(spark, odd_folder):
        one = getattr(jobs, name)(spark, odd_folder, Settings(tenant=tenant))
        if "brandid" in everything.columns:
            assert _rows(one) == _rows(everything.where(F.col("brandid") == tenant))
        else:
            assert one.count() > 0


@pytest.mark.parametrize("name", ["playback_activity", "subscription_events", "household_viewing_profile",
                                  "subscription_reactivations", "payment_retry_recovery", "concurrent_streams_peak"])
def test_partitioning_does_not_change_results(spark, odd_folder, name):
    base = _rows(getattr(jobs, name)(spark, odd_folder))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _rows(getattr(jobs, name)(spark, odd_folder)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_hourly_activity_keeps_total_viewing(spark, mid_folder):
    fact = jobs.fact_playbacks(spark, mid_folder).agg(F.sum("playbacktime")).first()[0]
    activity = jobs.playback_activity(spark, mid_folder).agg(F.sum("playbacktime")).first()[0]
    assert fact == activity


def test_starts_and_state_changes_pair_up(spark, odd_folder):
    counts = {r.eventtype: r["count"] for r in jobs.subscription_events(spark, odd_folder).groupBy("eventtype").count().collect()}
    assert counts["Start"] == counts["StateChange"]


def test_plans_stay_on_the_jvm(spark, small_folder):
    for name in ["playback_activity", "fact_useractivity", "fact_billing", "playback_activity_contract_report",
                 "concurrent_streams_peak", "subscription_reactivations", "shared_account_groups"]:
        plan = getattr(jobs, name)(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_contract_report_scans_once(spark, small_folder):
    plan = jobs.catalogue_contract_report(spark, small_folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_tenant_filter_reaches_the_scan(spark, small_folder):
    tenant = _tenants(spark, small_folder)[0]
    plan = jobs.tenant_session_scan(spark, small_folder, tenant=tenant)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(brandid), EqualTo(brandid," in plan


def test_documents_round_trip_through_json(spark, odd_folder, scratch_dir):
    docs = Feeds(spark, odd_folder).vendor_documents
    path = os.path.join(scratch_dir, "docs")
    nested.write_documents(docs, path)
    back = nested.read_documents(spark, path)
    assert _rows(back) == _rows(docs)
