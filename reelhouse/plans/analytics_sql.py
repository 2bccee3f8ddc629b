"""DuckDB statements stating what the viewing, subscription and feed-health analytics return."""

from reelhouse.plans.billing_sql import ENTITLEMENT_HISTORY_TEXT
from reelhouse.plans.catalogue_sql import LATEST_CATALOGUE_SQL
from reelhouse.plans.duckdb_text import device, device_type, month_key, secs_between, ts, valid_sessions_filtered
from reelhouse.plans.viewing_sql import PLAYBACK_ACTIVITY_SQL

_V = valid_sessions_filtered()

DAILY_ACTIVE_HOUSEHOLDS_SQL = f"""
SELECT brandid, CAST(st AS DATE) AS day, count(DISTINCT household_id) AS households,
  count(DISTINCT {device('device_id', 'device_udid')}) AS devices, count(*) AS sessions,
  CAST(sum({secs_between('st', 'et')}) AS BIGINT) AS watch_seconds
FROM {_V} GROUP BY ALL
"""

TOP_TITLES_DAILY_SQL = f"""
WITH t AS (
  SELECT brandid, CAST(st AS DATE) AS day, media_id, CAST(sum({secs_between('st', 'et')}) AS BIGINT) AS watch_seconds,
    count(*) AS sessions FROM {_V} GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY brandid, day ORDER BY watch_seconds DESC, media_id NULLS FIRST) AS INTEGER) AS rank FROM t
)
SELECT r.brandid, r.day, r.rank, r.media_id, c.title, r.watch_seconds, r.sessions
FROM r LEFT JOIN ({LATEST_CATALOGUE_SQL}) c ON r.media_id = c.contentid WHERE r.rank <= 10
"""

HOURLY_VIEWING_BY_DEVICE_TYPE_SQL = f"""
SELECT brandid, {month_key('st')} AS monthdate, CAST(hour(st) AS INTEGER) AS hour,
  {device_type('device_family_name')} AS devicetype, count(*) AS sessions,
  CAST(sum({secs_between('st', 'et')}) AS BIGINT) AS watch_seconds
FROM {_V} GROUP BY ALL
"""

COMPLETION_RATE_BY_CONTENT_SQL = f"""
SELECT v.brandid, v.media_id, count(*) AS sessions,
  count(*) FILTER (WHERE session_end_reason = 'MEDIA_FINISHED') AS finished,
  count(*) FILTER (WHERE session_end_reason = 'MEDIA_FINISHED') / count(*) AS completion_rate,
  avg(least({secs_between('st', 'et')} / (c.contentduration / 1000.0), 1.0)) AS mean_watched_fraction
FROM {_V} v JOIN ({LATEST_CATALOGUE_SQL}) c ON v.media_id = c.contentid
WHERE c.contentduration > 0 GROUP BY ALL
"""

HOUSEHOLD_VIEWING_PROFILE_SQL = f"""
WITH v AS (SELECT *, {secs_between('st', 'et')} AS ws, {device('device_id', 'device_udid')} AS dev FROM {_V}),
p AS (
  SELECT brandid, household_id, count(*) AS sessions, CAST(sum(ws) AS BIGINT) AS watch_seconds,
    count(DISTINCT media_id) AS titles, count(DISTINCT dev) AS devices, min(st) AS first_start, max(st) AS last_start
  FROM v GROUP BY ALL
), g AS (
  SELECT v.brandid, v.household_id, c.genres, sum(ws) AS gws FROM v JOIN ({LATEST_CATALOGUE_SQL}) c
  ON v.media_id = c.contentid WHERE c.genres IS NOT NULL GROUP BY ALL
), t AS (
  SELECT brandid, household_id, genres AS top_genre FROM (
    SELECT *, row_number() OVER (PARTITION BY brandid, household_id ORDER BY gws DESC, genres) rn FROM g) WHERE rn = 1
)
SELECT p.*, t.top_genre FROM p LEFT JOIN t ON p.brandid = t.brandid AND p.household_id = t.household_id
"""

GENRE_SHARE_MONTHLY_SQL = f"""
WITH g AS (
  SELECT v.brandid, {month_key('v.st')} AS monthdate, coalesce(c.genres, 'unknown') AS genre,
    CAST(sum({secs_between('v.st', 'v.et')}) AS BIGINT) AS watch_seconds
  FROM {_V} v LEFT JOIN ({LATEST_CATALOGUE_SQL}) c ON v.media_id = c.contentid GROUP BY ALL
)
SELECT *, CASE WHEN sum(watch_seconds) OVER (PARTITION BY brandid, monthdate) <> 0
  THEN watch_seconds / sum(watch_seconds) OVER (PARTITION BY brandid, monthdate) END AS share FROM g
"""

CONCURRENT_STREAMS_PEAK_SQL = f"""
WITH v AS (SELECT *, CAST(st AS DATE) AS day, {device('device_id', 'device_udid')} AS dev FROM {_V} WHERE et > st),
c AS (
  SELECT a.brandid, a.household_id, a.day, a.st AS t, count(*) AS n
  FROM (SELECT DISTINCT brandid, household_id, day, st FROM v) a JOIN v b ON a.brandid = b.brandid AND a.household_id = b.household_id AND a.day = b.day
   AND b.st <= a.st AND b.et > a.st
  GROUP BY ALL
), p AS (
  SELECT brandid, household_id, day, max(n) AS peak FROM c GROUP BY ALL
), f AS (
  SELECT c.brandid, c.household_id, c.day, p.peak, min(c.t) AS peak_at FROM c JOIN p USING (brandid, household_id, day)
  WHERE c.n = p.peak GROUP BY ALL
)
SELECT f.brandid, f.household_id, f.day, CAST(f.peak AS BIGINT) AS peak,
  (SELECT count(DISTINCT v.dev) FROM v WHERE v.brandid = f.brandid AND v.household_id = f.household_id
    AND v.day = f.day AND v.st <= f.peak_at AND v.et > f.peak_at) AS peak_devices
FROM f
"""

APPROX_HEAVY_TITLES_SQL = f"""
WITH t AS (SELECT brandid, {month_key('st')} AS monthdate, media_id, count(*) AS n FROM {_V} GROUP BY ALL),
m AS (SELECT *, sum(n) OVER (PARTITION BY brandid, monthdate) AS month_sessions FROM t)
SELECT brandid, monthdate, media_id, CAST(n AS DOUBLE) AS sessions_est, CAST(month_sessions AS BIGINT) AS month_sessions
FROM m WHERE n >= 0.01 * month_sessions
"""

UNMAPPED_DEVICE_LABELS_SQL = """
SELECT 'device_family_name' AS column_name, device_family_name AS value, count(*) AS rows,
  CASE lower(regexp_replace(device_family_name, '^\\s+|\\s+$', '', 'g'))
    WHEN 'smart phone' THEN 'Smart Phone' WHEN 'stb' THEN 'STB' WHEN 'pc/mac' THEN 'PC/MAC'
    WHEN 'game consoles' THEN 'Game Consoles' END AS suggested
FROM playback_sessions WHERE device_family_name IS NULL
  OR device_family_name NOT IN ('Smart Phone', 'STB', 'PC/MAC', 'Game Consoles') GROUP BY ALL
UNION ALL
SELECT 'device_brand_name', device_brand_name, count(*),
  CASE lower(regexp_replace(device_brand_name, '^\\s+|\\s+$', '', 'g'))
    WHEN 'iphone' THEN 'iPhone' WHEN 'samsung galaxy s' THEN 'Samsung Galaxy S' WHEN 'pc/mac' THEN 'PC/MAC'
    WHEN 'xbox' THEN 'XBox' WHEN 'android' THEN 'Android' WHEN 'kaon' THEN 'Kaon' END
FROM playback_sessions WHERE device_brand_name IS NULL
  OR device_brand_name NOT IN ('iPhone', 'Samsung Galaxy S', 'PC/MAC', 'XBox', 'Android', 'Kaon') GROUP BY ALL
"""

VIEWING_PER_PLAN_MONTH_SQL = f"""
SELECT brandid, monthdate, subscriptionid, producttype, CAST(sum(playbacktime) AS BIGINT) AS watch_ms,
  count(DISTINCT userid) AS households, sum(playbacktime) / 3600000.0 / count(DISTINCT userid) AS hours_per_household
FROM ({PLAYBACK_ACTIVITY_SQL}) GROUP BY ALL
"""

SUBSCRIPTION_DAYS = f"""
(WITH h AS (
  SELECT user_id, household_id, module_type, module_id, module_name, status, brandid, daydate,
    {ts('create_date')} AS create_date, {ts('end_date')} AS end_date, {ts('cancellation_date')} AS cancellation_date
  FROM ({ENTITLEMENT_HISTORY_TEXT}) WHERE household_id IS NOT NULL
), e AS (
  SELECT household_id, module_id, create_date,
    least(min(cancellation_date), min(CASE WHEN status = 'INACTIVE' THEN end_date END)) AS e
  FROM h GROUP BY ALL
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY household_id, module_id, create_date
    ORDER BY daydate DESC NULLS LAST, module_name DESC NULLS LAST, brandid DESC NULLS LAST) rn FROM h) WHERE rn = 1
)
SELECT l.household_id, l.module_id, l.create_date, l.brandid, l.module_name,
  CAST(l.create_date AS DATE) AS start_day, CAST(e.e AS DATE) AS end_day
FROM l JOIN e ON l.household_id = e.household_id AND l.module_id IS NOT DISTINCT FROM e.module_id
  AND l.create_date IS NOT DISTINCT FROM e.create_date)
"""

_DAYS = """
(SELECT min(strptime(CAST(daydate AS VARCHAR), '%Y%m%d'))::DATE AS lo, max(strptime(CAST(daydate AS VARCHAR), '%Y%m%d'))::DATE AS hi
 FROM (SELECT daydate FROM entitlements UNION ALL SELECT daydate FROM entitlement_cancellations))
"""

ACTIVE_SUBSCRIPTIONS_DAILY_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM {_DAYS})
SELECT d.day, s.brandid, s.module_name, count(*) AS active
FROM d JOIN {SUBSCRIPTION_DAYS} s ON s.start_day <= d.day AND (s.end_day IS NULL OR d.day < s.end_day)
GROUP BY ALL
"""

MONTHLY_CHURN_SQL = f"""
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE) AS month FROM {_DAYS}),
b AS (SELECT DISTINCT brandid FROM (SELECT brandid FROM entitlements UNION ALL SELECT brandid FROM entitlement_cancellations)),
s AS (SELECT * FROM {SUBSCRIPTION_DAYS} WHERE start_day IS NOT NULL),
g AS (
  SELECT b.brandid, m.month,
    (SELECT count(*) FROM s WHERE s.brandid = b.brandid AND s.start_day <= m.month AND (s.end_day IS NULL OR m.month < s.end_day)) AS opening,
    (SELECT count(*) FROM s WHERE s.brandid = b.brandid AND date_trunc('month', s.start_day) = m.month) AS started,
    (SELECT count(*) FROM s WHERE s.brandid = b.brandid AND s.start_day <= m.month AND (s.end_day IS NULL OR m.month < s.end_day)
       AND date_trunc('month', s.end_day) = m.month) AS ended
  FROM b, m
)
SELECT brandid, strftime(month, '%Y%m') || '01' AS monthdate, CAST(opening AS BIGINT) AS opening,
  CAST(started AS BIGINT) AS started, CAST(ended AS BIGINT) AS ended,
  CASE WHEN opening > 0 THEN ended / opening END AS churn_rate
FROM g
"""

SUBSCRIPTION_SPELLS_SQL = f"""
WITH s AS (
  SELECT brandid, household_id, module_id, start_day, coalesce(end_day, (SELECT hi + 1 FROM {_DAYS})) AS stop
  FROM {SUBSCRIPTION_DAYS} WHERE start_day IS NOT NULL
), s2 AS (SELECT * FROM s WHERE stop > start_day),
o AS (
  SELECT *, (SELECT max(x.stop) FROM s2 x WHERE x.brandid = s2.brandid AND x.household_id = s2.household_id
    AND x.start_day < s2.start_day) AS reach FROM s2
), i AS (
  SELECT *, (SELECT max(y.start_day) FROM o y WHERE y.brandid = o.brandid AND y.household_id = o.household_id
    AND y.start_day <= o.start_day AND (y.reach IS NULL OR y.start_day > y.reach)) AS isl FROM o
)
SELECT brandid, household_id, min(start_day) AS spell_start, max(stop) AS spell_end, count(DISTINCT module_id) AS plans,
  max(stop) >= (SELECT hi + 1 FROM {_DAYS}) AS open
FROM i GROUP BY brandid, household_id, isl
"""

SUBSCRIPTION_REACTIVATIONS_SQL = f"""
WITH s AS (SELECT * FROM {SUBSCRIPTION_DAYS}),
c AS (
  SELECT a.household_id, a.module_id AS ended_module_id, a.create_date AS ended_create_date, a.end_day,
    b.module_id AS next_module_id, b.start_day AS next_start_day,
    row_number() OVER (PARTITION BY a.household_id, a.module_id, a.create_date
      ORDER BY b.start_day, b.module_id NULLS FIRST, b.create_date NULLS FIRST) AS rn
  FROM s a JOIN s b ON a.household_id = b.household_id AND b.start_day >= a.end_day
   AND NOT (a.module_id IS NOT DISTINCT FROM b.module_id AND a.create_date IS NOT DISTINCT FROM b.create_date)
  WHERE a.end_day IS NOT NULL
)
SELECT household_id, ended_module_id, ended_create_date, end_day, next_module_id, next_start_day,
  CAST(next_start_day - end_day AS INTEGER) AS gap_days, ended_module_id IS NOT DISTINCT FROM next_module_id AS same_plan
FROM c WHERE rn = 1 AND next_start_day - end_day <= 90
"""


def _repeated(feed: str) -> str:
    return (f"SELECT '{feed}' AS feed, daydate, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, "
            f"CAST(sum(n) - count(*) AS BIGINT) AS repeated FROM (SELECT *, count(*) AS n FROM {feed} GROUP BY ALL) GROUP BY daydate")


REPEATED_FEED_ROWS_SQL = "\nUNION ALL\n".join(_repeated(f) for f in [
    "playback_sessions", "playback_logs", "entitlements", "entitlement_cancellations", "households", "transactions",
    "device_inventory"])


def _late(feed: str, col: str) -> str:
    lag = f"date_diff('day', CAST({ts(col)} AS DATE), try_strptime(CAST(daydate AS VARCHAR), '%Y%m%d')::DATE)"
    return (f"SELECT '{feed}' AS feed, brandid, daydate, count(*) AS rows, count(*) FILTER (WHERE {lag} > 1) AS late_rows, "
            f"CAST(max({lag}) AS INTEGER) AS max_lag, count(*) FILTER (WHERE {ts(col)} IS NULL) AS unparsed "
            f"FROM {feed} GROUP BY ALL")


LATE_ARRIVALS_SQL = "\nUNION ALL\n".join([
    _late("playback_sessions", "start_timestamp"), _late("playback_logs", "event_timestamp"),
    _late("transactions", "create_date")])

ORPHAN_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM playback_sessions),
f AS (
  SELECT household_id, device_id, media_id, start_timestamp, brandid, daydate,
    household_id IS NOT NULL AND household_id <> 'NA' AND household_id NOT IN (SELECT household_id FROM households WHERE household_id IS NOT NULL) AS unknown_household,
    device_id IS NOT NULL AND device_id <> 'NA' AND device_id NOT IN (SELECT device_id FROM device_inventory WHERE device_id IS NOT NULL) AS unknown_device,
    coalesce(media_id NOT IN (SELECT _media_id FROM catalogue_assets WHERE _media_id IS NOT NULL), true) AS unknown_media
  FROM s
)
SELECT * FROM f WHERE unknown_household OR unknown_device OR unknown_media
"""

CROSS_TENANT_HOUSEHOLDS_SQL = """
WITH u AS (
  SELECT DISTINCT household_id, brandid, 'h' AS feed FROM households
  WHERE household_id IS NOT NULL AND household_id <> 'NA' AND regexp_replace(household_id, '\\s', '', 'g') <> ''
  UNION
  SELECT DISTINCT household_id, brandid, 's' FROM playback_sessions
  WHERE household_id IS NOT NULL AND household_id <> 'NA' AND regexp_replace(household_id, '\\s', '', 'g') <> ''
)
SELECT household_id, list_sort(list(DISTINCT brandid)) AS tenants, CAST(count(DISTINCT brandid) AS INTEGER) AS tenant_count,
  count(DISTINCT brandid) FILTER (WHERE feed = 'h') > 1 AS in_households,
  count(DISTINCT brandid) FILTER (WHERE feed = 's') > 1 AS in_sessions
FROM u GROUP BY household_id HAVING count(DISTINCT brandid) >= 2
"""


VIEWING_BEFORE_CHURN_SQL = f"""
WITH d AS (
  SELECT household_id, CAST(st AS DATE) AS day, sum({secs_between('st', 'et')}) AS ws FROM {_V} GROUP BY ALL
), e AS (SELECT * FROM {SUBSCRIPTION_DAYS} WHERE end_day IS NOT NULL)
SELECT e.household_id, e.module_id, e.create_date, e.brandid, e.module_name, e.end_day,
  CAST(coalesce(sum(d.ws) FILTER (WHERE d.day >= e.end_day - 28), 0) AS BIGINT) AS last_seconds,
  CAST(coalesce(sum(d.ws) FILTER (WHERE d.day < e.end_day - 28), 0) AS BIGINT) AS prior_seconds,
  CASE WHEN coalesce(sum(d.ws) FILTER (WHERE d.day < e.end_day - 28), 0) > 0
    THEN coalesce(sum(d.ws) FILTER (WHERE d.day >= e.end_day - 28), 0)
       / sum(d.ws) FILTER (WHERE d.day < e.end_day - 28) END AS viewing_change
FROM e LEFT JOIN d ON d.household_id = e.household_id AND d.day >= e.end_day - 56 AND d.day < e.end_day
GROUP BY e.household_id, e.module_id, e.create_date, e.brandid, e.module_name, e.end_day
"""

PLAN_MOVES_SQL = f"""
WITH s AS (
  SELECT *, lag(module_name) OVER w AS from_plan, row_number() OVER w AS rk
  FROM {SUBSCRIPTION_DAYS} WHERE start_day IS NOT NULL
  WINDOW w AS (PARTITION BY household_id ORDER BY create_date, module_id NULLS FIRST)
)
SELECT brandid, strftime(start_day, '%Y%m') || '01' AS monthdate, from_plan, module_name AS to_plan,
  count(*) AS moves, count(DISTINCT household_id) AS households
FROM s WHERE rk > 1 AND from_plan IS DISTINCT FROM module_name GROUP BY ALL
"""
