"""Analytics compared with DuckDB statements, or with brute-force Python where no exact statement exists."""

from collections import Counter, defaultdict

import pytest

from reelhouse import jobs
from reelhouse.operators.relational import distinct_rows
from reelhouse.plans import analytics_sql, audience_sql
from reelhouse.plans import viewing_analytics as va
from reelhouse.sources.feeds import Feeds
from tests.oracle import assert_same, duck

NAMES = [
    "daily_active_households",
    "top_titles_daily",
    "hourly_viewing_by_device_type",
    "completion_rate_by_content",
    "household_viewing_profile",
    "genre_share_monthly",
    "concurrent_streams_peak",
    "approx_heavy_titles",
    "unmapped_device_labels",
    "viewing_per_plan_month",
    "active_subscriptions_daily",
    "monthly_churn",
    "subscription_spells",
    "subscription_reactivations",
    "repeated_feed_rows",
    "late_arrivals",
    "orphan_sessions",
    "cross_tenant_households",
    "viewing_before_churn",
    "plan_moves",
    "unentitled_viewing",
    "title_audience_curve",
    "registration_cohorts",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_on_odd_rows(spark, odd_folder, name):
    assert_same(getattr(jobs, name)(spark, odd_folder), duck(odd_folder), {**vars(analytics_sql), **vars(audience_sql)}[name.upper() + "_SQL"])


def _valid(spark, folder):
    return va.valid_sessions(Feeds(spark, folder).playback_sessions)


def test_distinct_estimates_within_five_percent(spark, small_folder):
    from pyspark.sql import functions as F
    exact = {
        (r.brandid, r.media_id, r.day): (r.h, r.d, r.n)
        for r in _valid(spark, small_folder).groupBy("brandid", "media_id", "day").agg(
            F.count_distinct("household_id").alias("h"), F.count_distinct("device").alias("d"),
            F.count(F.lit(1)).alias("n")).collect()
    }
    got = jobs.approx_distinct_viewers(spark, small_folder).collect()
    assert len(got) == len(exact)
    for r in got:
        h, d, n = exact[(r.brandid, r.media_id, r.day)]
        assert abs(r.households_est - h) <= 0.05 * h
        assert abs(r.devices_est - d) <= 0.05 * max(d, 1)
        assert r.sessions == n


def test_quantiles_rank_within_one_percent(spark, small_folder):
    from reelhouse.functions.codes import code_from_labels
    from reelhouse.settings import DEFAULT
    groups = defaultdict(list)
    for r in _valid(spark, small_folder).select(
        "brandid", code_from_labels("device_family_name", DEFAULT.device_type_codes).alias("t"), "watch_seconds"
    ).collect():
        groups[(r.brandid, r.t)].append(r.watch_seconds)
    for r in jobs.approx_watch_time_quantiles(spark, small_folder).collect():
        values = sorted(groups[(r.brandid, r.devicetype)])
        n = len(values)
        assert r.sessions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "estimate must be an observed watch time"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_near_fraction(spark, small_folder):
    a = jobs.stratified_session_sample(spark, small_folder, fraction=0.3, seed=7)
    b = jobs.stratified_session_sample(spark, small_folder, fraction=0.3, seed=7)
    rows_a, rows_b = Counter(map(tuple, a.collect())), Counter(map(tuple, b.repartition(3).collect()))
    assert rows_a == rows_b
    assert max(rows_a.values()) == 1
    strata = Counter((r.brandid, r.day) for r in _valid(spark, small_folder).select("brandid", "day").collect())
    kept = Counter((r.brandid, r.day) for r in a.join(
        _valid(spark, small_folder).select(*va.SAMPLE_COLUMNS, "day"), va.SAMPLE_COLUMNS).collect())
    for key, n in strata.items():
        assert abs(kept.get(key, 0) - 0.3 * n) <= 4 * (0.3 * 0.7 * n) ** 0.5 + 1


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return groups


def test_shared_account_groups_match_union_find(spark, small_folder):
    f = Feeds(spark, small_folder)
    pairs = []
    for df, attr, kind in ((f.playback_sessions, "user_id", "u"), (f.entitlements, "user_id", "u"),
                           (f.playback_sessions, "device_udid", "d"), (f.device_inventory, "device_udid", "d")):
        for r in df.select("household_id", attr).collect():
            h, a = r[0], r[1]
            if h is None or h == "NA" or h.strip() == "" or a is None or a == "NA":
                continue
            pairs.append((("h", h), (kind, a)))
    want = {}
    for members in _union_find_groups(pairs).values():
        hh = sorted(m[1] for m in members if m[0] == "h")
        if len(hh) >= 2:
            for h in hh:
                want[h] = (hh[0], len(hh))
    got = {r.household_id: (r.group_id, r.group_size) for r in jobs.shared_account_groups(spark, small_folder).collect()}
    assert got == want


def test_components_join_a_chain(spark):
    from reelhouse.operators.components import connected_components
    # A chain of made-up ids: every link must end in one component.
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x1", "x2")], "u string, v string")
    comp = {r.node: r.component for r in connected_components(edges).collect()}
    assert {comp[f"n{i:03d}"] for i in range(41)} == {"n000"}
    assert comp["x2"] == "x1"


@pytest.mark.parametrize("name", ["approx_distinct_viewers", "approx_watch_time_quantiles", "viewing_load_forecast", "concurrent_streams_peak"])
def test_repeated_sessions_are_found_without_holding_whole_rows(spark, small_folder, name):
    plan = getattr(jobs, name)(spark, small_folder)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("session_start_reason" in line for line in grouped)


def test_row_digests_tell_rows_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("", "ab"), ("a:1", "b"), ("a", "1:b"), ("a", "b")]
    found = distinct_rows(spark.createDataFrame(rows, "x string, y string"), "x").collect()
    assert sorted((r.x or "", r.copies) for r in found) == [("", 1), ("", 1), ("a", 1), ("a", 2), ("a:1", 1), ("ab", 1), ("ab", 1)]
