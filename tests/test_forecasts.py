"""Forecasts against simple guesses, and without any influence of later exports."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import catalogue, forecasts
from reelhouse.plans.viewing_analytics import valid_sessions
from reelhouse.sources.feeds import Feeds

DAY = dt.date(2022, 3, 1)


def _later_days_change_nothing(job, sessions, columns):
    early = sessions.where(f"daydate <= {DAY:%Y%m%d}")
    every, known = ({tuple(r) for r in job(rows).select(*columns).collect()} for rows in (sessions, early))
    assert every == known and every


def test_load_forecast_beats_the_true_mean(spark, mid_folder):
    tenants = defaultdict(list)
    for r in jobs.viewing_load_forecast(spark, mid_folder, day=DAY).collect():
        tenants[r["brandid"]].append(r)
    first = dt.datetime(2022, 3, 2)
    own = constant = 0.0
    for rows in tenants.values():
        assert sorted(r["hour"] for r in rows) == [first + dt.timedelta(hours=i) for i in range(168)]
        mean = sum(r["sessions"] for r in rows) / 168
        own += sum((r["expected_sessions"] - r["sessions"]) ** 2 for r in rows)
        constant += sum((mean - r["sessions"]) ** 2 for r in rows)
    assert len(tenants) == 3 and own < constant


@pytest.mark.parametrize("day", [DAY, dt.date(2001, 1, 1)])
def test_load_counts_every_start_once(spark, odd_folder, day):
    sessions = Feeds(spark, odd_folder).playback_sessions
    if day == DAY:
        _later_days_change_nothing(lambda s: forecasts.viewing_load_forecast(s, DAY), sessions, ["brandid", "hour", "expected_sessions"])
    rows = forecasts.viewing_load_forecast(sessions, day)
    assert rows.where("expected_sessions is null or expected_sessions < 0 or sessions is null").count() == 0
    assert rows.count() == 168 * sessions.where(f"daydate <= {day:%Y%m%d}").select("brandid").distinct().count()


def _popular(seen, titles):
    """Titles of each tenant by the number of households that watched them."""
    viewers = defaultdict(lambda: defaultdict(int))
    for (brand, _), watched in seen.items():
        for title in watched & titles:
            viewers[brand][title] += 1
    return {brand: sorted(found, key=lambda t: (-found[t], t)) for brand, found in viewers.items()}


@pytest.mark.parametrize("folder", ["mid_folder", "odd_folder"])
def test_recommendations_are_new_complete_and_as_good_as_popular_titles(spark, request, folder):
    feeds = Feeds(spark, request.getfixturevalue(folder))
    seen, later = defaultdict(set), set()
    for r in valid_sessions(feeds.playback_sessions).select("brandid", "household_id", "media_id", "daydate", "day").collect():
        if r["daydate"] is not None and r["daydate"] <= 20220301:
            seen[r["brandid"], r["household_id"]].add(r["media_id"])
        if r["day"] > DAY:
            later.add(tuple(r)[:3])
    titles = {r[0] for r in feeds.catalogue_assets.select("_media_id").collect()} - {None}
    popular, found = _popular(seen, titles), defaultdict(list)
    latest = catalogue.latest_catalogue(feeds.catalogue_assets)
    job = lambda sessions: forecasts.title_recommendations(sessions, latest, DAY)
    for r in job(feeds.playback_sessions).orderBy("rank").collect():
        found[r["brandid"], r["household_id"]].append(r)
    own = constant = 0
    for (brand, household), watched in seen.items():
        unseen = [t for t in popular.get(brand, []) if t not in watched]
        rows = found[brand, household]
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(unseen)) + 1))
        assert len({r["media_id"] for r in rows}) == len(rows) and {r["media_id"] for r in rows} <= set(unseen)
        assert [r["score"] for r in rows] == sorted((r["score"] for r in rows), reverse=True)
        own += sum((brand, household, r["media_id"]) in later for r in rows)
        constant += sum((brand, household, t) in later for t in unseen[:10])
    assert len(found) == len(seen) or folder == "odd_folder"
    assert own >= 0.9 * constant
    if folder == "odd_folder":
        _later_days_change_nothing(job, feeds.playback_sessions, ["brandid", "household_id", "rank", "media_id", "score"])


def test_taste_moves_titles_up(spark):
    # Made-up viewing: two tastes that share nothing but the most popular title.
    counted = [("t", taste, f"{taste}{i}") for taste in "ab" for i in range(3) for _ in range(400 - i)] + [("t", "a", "all")] * 600 + [("t", "b", "all")] * 600
    watched = spark.createDataFrame(counted, "brandid string, taste string, media_id string")
    sizes = spark.createDataFrame([("t", "a", 1000), ("t", "b", 1000)], "brandid string, taste string, households long")
    ranked = forecasts.rank_titles(watched, sizes).where(F.col("place") <= 4).orderBy("taste", "place").collect()
    assert [r["media_id"] for r in ranked] == ["all", "a0", "a1", "a2", "all", "b0", "b1", "b2"]
