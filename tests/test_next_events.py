"""Retries, reactivations, retention and text parsing on small rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.numbers import as_double
from reelhouse.functions.timestamps import parse_timestamp
from reelhouse.plans.subscriptions import subscription_reactivations
from reelhouse.plans.viewing_analytics import title_retention
from reelhouse.quality.rules import CONTENT_ID_PATTERN
from reelhouse.schemas import schema_of


def _rows(spark, feed, rows):
    names = [c.split()[0] for c in schema_of(feed).split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema_of(feed))


def _payment(state, time, **more):
    return {"household_id": "H", "module_id": "P", "billing_state": state, "create_date": time, "brandid": "B", "daydate": 20220101, **more}


def test_reactivation_skips_the_ended_key_and_needs_no_create_date(spark):
    day = dt.datetime
    rows = [
        ("H", "A", None, day(2022, 1, 10)), ("H", "B", day(2022, 1, 12), None),
        ("G", "C", day(2022, 1, 5), day(2022, 1, 5)), ("G", "D", day(2022, 1, 5), None),
        ("F", "E", day(2021, 1, 5), day(2021, 2, 5)), ("F", "E", day(2022, 1, 5), None),
    ]
    history = spark.createDataFrame(
        [(*r, None, None, "B", r[1], 20220101) for r in rows],
        "household_id string, module_id string, create_date timestamp_ntz, cancellation_date timestamp_ntz, "
        "end_date timestamp_ntz, status string, brandid string, module_name string, daydate int")
    got = {(r.household_id, r.ended_module_id, r.next_module_id, r.gap_days) for r in subscription_reactivations(history).collect()}
    assert got == {("H", "A", "B", 2), ("G", "C", "D", 0)}


def test_retention_of_first_month_viewers(spark):
    def seen(title, household, day):
        return {"media_id": title, "household_id": household, "start_timestamp": f"{day} 10:00:00", "end_timestamp": f"{day} 11:00:00", "brandid": "B", "daydate": 20220101}

    rows = [seen("M", "1", "2021-12-30"), seen("M", "2", "2021-12-31"), seen("M", "1", "2022-01-02"), seen("M", "3", "2022-01-03"),
            seen("N", "1", "2022-01-05"), seen("NA", "1", "2022-01-05")]
    got = {r.media_id: tuple(r)[2:] for r in title_retention(_rows(spark, "playback_sessions", rows + rows[:1])).collect()}
    assert got == {"M": ("20211201", 2, 1, 0.5), "N": ("20220101", 1, None, None)}


def test_line_breaks_and_suffixes_are_not_accepted(spark):
    rows = spark.createDataFrame([("4.99d", "2022-01-01\n", "ab\n"), ("NaN", "2022-01-01 ", "a b"), ("4.99", "2022-01-01", "ab")], "n string, t string, i string")
    got = rows.select(as_double("n"), parse_timestamp("t").isNotNull(), F.col("i").rlike(CONTENT_ID_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(None, False, False), (None, False, False), (4.99, True, True)]
