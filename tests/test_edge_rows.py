"""Edge cases on small invented rows."""

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.functions.codes import code_from_labels, consumption_type, viewer_id
from reelhouse.functions.timestamps import (
    day_key, epoch_seconds, hour_key, keys_from_day_key, month_key, parse_day_first, parse_timestamp,
    whole_seconds_between, year_key,
)
from reelhouse.plans import catalogue, lifecycle, viewing
from reelhouse.schemas import schema_of
from reelhouse.settings import DEFAULT


def _row(schema: str, **values):
    names = [c.split()[0] for c in schema.split(", ")]
    return tuple(values.get(n) for n in names)


def test_every_export_time_format_parses(spark):
    texts = ["2021-12-01 9:05:03", "2021-12-01 09:05:03", "2021-12-01 09:05:03.000000", "1/12/2021 9:05:03",
             "2021-12-01", "NA", None, "31/02/2021 1:00:00", "2021-13-01 00:00:00", "yesterday", " 2021-12-01"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "s string").select(parse_timestamp("s")).collect()]
    want = [dt.datetime(2021, 12, 1, 9, 5, 3)] * 4 + [dt.datetime(2021, 12, 1)] + [None] * 6
    assert got == want


def test_catalogue_dates_are_day_first(spark):
    df = spark.createDataFrame([("15/4/2015 9:34:35",), ("2015-04-15",), ("31/6/2015",)], "s string")
    assert [r[0] for r in df.select(day_key(parse_day_first("s"))).collect()] == [20150415, None, None]


def test_date_keys_and_whole_seconds(spark):
    df = spark.createDataFrame([("2021-12-31 23:59:59.900000", "2022-01-01 0:00:00.100000")], "a string, b string")
    r = df.select(
        hour_key(parse_timestamp("a")), month_key(parse_timestamp("a")), year_key(parse_timestamp("a")),
        day_key(parse_timestamp("a")), whole_seconds_between(parse_timestamp("a"), parse_timestamp("b")),
        epoch_seconds(parse_timestamp("b")),
    ).first()
    assert tuple(r) == ("2021123123", "20211201", "20210101", 20211231, 1, 1640995200)
    keys = spark.createDataFrame([(20220105,), (None,)], "d int").select(*keys_from_day_key("d").values()).collect()
    assert tuple(keys[0]) == ("2022010501", "20220101", "20220101") and tuple(keys[1]) == (None, None, None)


def test_viewer_ids_and_device_codes(spark):
    # Made-up device ids and labels, including a trailing tab and lower-case variants.
    df = spark.createDataFrame(
        [("STB^^^1", "x"), ("NA", "Mobile^^^2"), (None, "PC^^^3"), (None, None)], "device_id string, udid string"
    )
    assert [r[0] for r in df.select(viewer_id("device_id", "udid")).collect()] == ["STB_1", "Mobile_2", "PC_3", None]
    fam = spark.createDataFrame([("Smart Phone",), ("STB",), ("stb",), ("Smart Phone\t",), (None,), ("Game Consoles",)], "f string")
    assert [r[0] for r in fam.select(code_from_labels("f", DEFAULT.device_type_codes)).collect()] == [1, 2, 0, 0, 0, 6]
    mt = spark.createDataFrame([("epg",), ("VOD",), (None,)], "m string")
    assert [r[0] for r in mt.select(consumption_type("m")).collect()] == ["CATCHUP", "VOD", None]


def test_household_with_two_plans_doubles_its_sessions(spark):
    s = schema_of("playback_sessions")
    sessions = spark.createDataFrame([
        _row(s, household_id="H1", device_id="NA", device_udid="STB^^^9", start_timestamp="2022-01-05 10:00:00",
             end_timestamp="2022-01-05 10:30:00", session_end_reason="MEDIA_FINISHED", media_id="M1", brandid="b",
             daydate=20220106, media_type="epg"),
        _row(s, household_id="H1", device_id="D1", start_timestamp="2021-12-19 10:00:00",
             end_timestamp="2021-12-19 10:30:00", session_end_reason="MEDIA_FINISHED", media_id="M1", brandid="b",
             daydate=20211220),
        _row(s, household_id="H2", device_id="D2", start_timestamp="2022-01-05 10:00:00",
             end_timestamp="2022-01-05 09:59:00", session_end_reason="USER PAUSED", media_id="M1", brandid="b",
             daydate=20220106),
    ], s)
    e = schema_of("entitlements")
    ents = spark.createDataFrame([
        _row(e, household_id="H1", module_type="SUBSCRIPTION", module_name="Basic", daydate=20220106),
        _row(e, household_id="H1", module_type="SUBSCRIPTION", module_name="Sports", daydate=20220106),
        _row(e, household_id="H1", module_type="SUBSCRIPTION", module_name="Mobile only", daydate=20220106),
        _row(e, household_id="H1", module_type="SUBSCRIPTION", module_name="Basic", daydate=20220106),
    ], e)
    rows = viewing.enriched_sessions(sessions, ents).collect()
    assert sorted(r.module_name for r in rows) == ["Basic", "Sports"]
    assert {(r.device_external_id, r.playbacktime) for r in rows} == {("STB_9", 1800000)}
    empty_catalogue = catalogue.latest_catalogue(spark.createDataFrame([], schema_of("catalogue_assets")))
    fact = viewing.fact_playbacks(sessions, ents, empty_catalogue)
    assert {(r.consumptiontype, r.daydate, r.hourdate, r.title) for r in fact.collect()} == {("CATCHUP", 20220105, "2022010510", None)}
    assert viewing.playback_activity(sessions, ents, empty_catalogue).agg(F.sum("playbacktime")).first()[0] == 3600000


def test_cancellation_labels_and_end_de_duplication(spark):
    c = schema_of("entitlement_cancellations")
    changes = spark.createDataFrame([
        _row(c, household_id="H1", module_id="1", module_type="SUBSCRIPTION", module_name="Basic",
             create_date="2021-01-01 00:00:00", status="INACTIVE", end_date="2021-06-01", cancellation_reason="FORCE CANCEL",
             cancellation_date="2021-06-01", brandid="b", daydate=20210901),
        _row(c, household_id="H1", module_id="1", module_type="SUBSCRIPTION", module_name="Basic",
             create_date="2021-01-01 00:00:00", status="INACTIVE", end_date="2021-06-01", cancellation_reason="FORCE CANCEL",
             cancellation_date="2021-06-01", brandid="b", daydate=20210902),
        _row(c, household_id="H2", module_id="1", module_type="SUBSCRIPTION", module_name="Basic",
             create_date="2021-02-01", status="ACTIVE", cancellation_reason="PAYMENT FAILED",
             cancellation_date="2021-07-01", brandid="b", daydate=20210901),
        _row(c, household_id="H3", module_id="1", module_type="SUBSCRIPTION", module_name="Basic",
             create_date="2021-02-01", status="ACTIVE", cancellation_reason="NA", brandid="b", daydate=20210901),
        _row(c, household_id=None, module_id="1", create_date="2021-02-01", status="INACTIVE", end_date="2021-03-01",
             brandid="b", daydate=20210901),
    ], c)
    history = lifecycle.entitlement_history(spark.createDataFrame([], schema_of("entitlements")), changes)
    ends = sorted((r.userid, r.cancellationtype, r.daydate) for r in lifecycle.subscription_end_events(history).collect())
    assert ends == [("H1", "User", 20210601), ("H2", "Service", 20210701)]
    starts = lifecycle.subscription_starts(history).collect()
    assert sorted((r.userid, r.eventtype) for r in starts) == sorted(
        [(h, t) for h in ("H1", "H2", "H3") for t in ("Start", "StateChange")])


def test_keys_and_durations_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([("2022-03-13 02:30:00", "2022-03-13 03:30:00"), ("2021-11-07 01:30:00", "2021-11-07 02:30:00")],
                               "a string, b string")
    a, b = parse_timestamp("a"), parse_timestamp("b")
    cols = [hour_key(a), day_key(a), whole_seconds_between(a, b), epoch_seconds(a)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = [tuple(r) for r in df.select(*cols).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shifted == [("2022031302", 20220313, 3600, 1647138600), ("2021110701", 20211107, 3600, 1636248600)]


def test_islands_cross_slices_like_a_plain_merge(spark):
    import random

    from reelhouse.operators.intervals import island_starts
    rng = random.Random(5)
    rows = []
    base = dt.date(2021, 1, 1)
    # Made-up intervals for three keys, many crossing the two-day slices used below.
    for key in ("a", "b", "c"):
        for _ in range(40):
            s = base + dt.timedelta(days=rng.randint(0, 120))
            rows.append((key, s, s + dt.timedelta(days=rng.randint(1, 9))))
    df = spark.createDataFrame(rows, "k string, s date, e date")
    got = sorted((r.k, r.s, r.e, r.island_start) for r in island_starts(df, ["k"], "s", "e", slice_days=2).collect())
    want = []
    for key in ("a", "b", "c"):
        spans = sorted((s, e) for k, s, e in rows if k == key)
        start, reach = None, None
        for s, e in spans:
            if reach is None or s > reach:
                start, reach = s, e
            reach = max(reach, e)
            want.append((key, s, e, start))
    assert got == sorted(want)


def test_concurrent_streams_cross_hours_and_midnight(spark):
    import random

    from reelhouse.plans.viewing_analytics import concurrent_streams_peak
    rng, schema = random.Random(3), schema_of("playback_sessions")
    base = dt.datetime(2021, 1, 1)
    # Made-up sessions of two households over two days, many of them longer than an hour.
    spans = [(house, s := base + dt.timedelta(seconds=rng.randint(0, 172_000)), s + dt.timedelta(seconds=rng.randint(1, 30_000)), f"D{rng.randint(1, 4)}")
             for house in ("H1", "H2") for _ in range(60)]
    sessions = spark.createDataFrame([
        _row(schema, household_id=h, device_id=d, start_timestamp=str(s), end_timestamp=str(e), brandid="b", daydate=20210103)
        for h, s, e, d in spans], schema)
    got = {(r.household_id, r.day): (r.peak, r.peak_devices) for r in concurrent_streams_peak(sessions).collect()}
    want = {}
    for house, day in {(h, s.date()) for h, s, _, _ in spans}:
        own = [(s, e, d) for h, s, e, d in spans if h == house and s.date() == day]
        peak, at = max(((sum(s <= t < e for s, e, _ in own), t) for t, _, _ in own), key=lambda x: (x[0], base - x[1]))
        want[house, day] = peak, len({d for s, e, d in own if s <= at < e})
    assert got == want
