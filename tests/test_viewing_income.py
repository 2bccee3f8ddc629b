"""Complete viewing and provider income against DuckDB, and their edge cases on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators.intervals import mark_overlapped
from reelhouse.plans import complete_viewing, viewing_income_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["complete_viewings", "provider_revenue_share"])
@pytest.mark.parametrize("folder", ["odd_folder", "small_folder"])
def test_matches_duckdb(spark, request, folder, name):
    folder = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder), getattr(viewing_income_sql, f"{name.upper()}_SQL"))


def test_lost_session_exports_come_back_from_the_logs(spark, small_folder):
    rows = jobs.complete_viewings(spark, small_folder)
    assert {r["source"] for r in rows.select("source").distinct().collect()} == {"session", "log"}


def test_repeated_and_incomplete_log_rows(spark):
    # Made-up events: one comes twice, some name no device, title, time or household.
    rows = [("h", "d", "m", "2022-01-01 10:00:00"), ("h", "d", "m", "2022-01-01 10:00:00"), ("h", "d", "m", "2022-01-01 10:20:00"),
            ("h", None, None, "2022-01-01 23:50:00"), ("h", None, None, "2022-01-02 00:10:00"), ("h", "d", "m", "NA"), ("h", "d", "m", None),
            ("NA", "d", "m", "2022-01-01 10:00:00"), (None, "d", "m", "2022-01-01 10:00:00")]
    known = ("household_id", "device_id", "media_id", "event_timestamp")
    logs = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in known)).withColumns(
        {"brandid": F.lit("b"), "play_action": F.lit("PLAY")})
    found = complete_viewing.logged_viewings(logs)
    assert sorted((r["media_id"] or "", r["device_id"], str(r["start_time"]), r["watched_seconds"]) for r in found.collect()) == [
        ("", None, "2022-01-01 23:50:00", 1200), ("m", "d", "2022-01-01 10:00:00", 1200)]


def test_overlap_across_days_and_at_single_instants(spark):
    at = lambda hours: dt.datetime(2022, 1, 1) + dt.timedelta(hours=hours)
    spans = [("a", 50, 51), ("a", 101, 102), ("a", 100, 100), ("b", 5, 6), ("c", 1, 2), (None, 1, 2), ("d", 3, 4)]
    others = [("a", 0, 100), ("a", 1, 2), ("b", 6, 7), ("c", 3, 4), (None, 1, 2)]
    table = lambda rows: spark.createDataFrame([(k, at(s), at(e)) for k, s, e in rows], "k string, s timestamp_ntz, e timestamp_ntz")
    got = {(r["k"], r["s"]): r["overlapped"] for r in mark_overlapped(table(spans), table(others), ["k"], "s", "e").collect()}
    want = {(k, at(s)): any(k is not None and k == o and a <= e and b >= s for o, a, b in others) for k, s, e in spans}
    assert got == want and sum(want.values()) == 3
    assert mark_overlapped(table(spans), table([]), ["k"], "s", "e").where("overlapped").count() == 0
