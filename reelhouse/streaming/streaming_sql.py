"""DuckDB statements stating the final tables of the streaming jobs once every row is processed."""

from reelhouse.plans.duckdb_text import secs_between, ts
from reelhouse.plans.lifecycle_sql import SUBSCRIPTION_STARTS_SQL
from reelhouse.plans.viewing_sql import PLAYBACK_ACTIVITY_SQL

STREAMING_PLAYBACK_ACTIVITY_SQL = PLAYBACK_ACTIVITY_SQL

STREAMING_SUBSCRIPTION_STARTS_SQL = f"SELECT * FROM ({SUBSCRIPTION_STARTS_SQL}) WHERE eventtype = 'Start'"

_TX = ("create_date, user_id, household_id, device_id, payment_number, module_type, module_id, module_name, asset_id, "
       "catalog_price, catalog_currency_code, transaction_currency_code, coupon_code, paid, payment_method, "
       "billing_provider_reference, billing_state, failed_reason, brandid")

STREAMING_BILLING_DEDUP_SQL = f"SELECT {_TX}, min(daydate) AS daydate FROM transactions GROUP BY {_TX}"

_KEY = "brandid, household_id, device_id, media_id"

STREAMING_LOG_SESSIONS_SQL = f"""
WITH e AS (
  SELECT *, epoch_us(t) AS us FROM (
    SELECT DISTINCT *, {ts('event_timestamp')} AS t FROM playback_logs)
  WHERE t IS NOT NULL AND household_id IS NOT NULL
), p AS (
  SELECT *, max(us) OVER (PARTITION BY {_KEY} ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM e
), n AS (
  SELECT *, max(CASE WHEN prev IS NULL OR play_action = 'FIRST_PLAY' OR us - prev > 1800000000 THEN us END)
    OVER (PARTITION BY {_KEY} ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM p
)
SELECT brandid, household_id, device_id, media_id, make_timestamp(s) AS session_start, max(t) AS session_end,
  count(*) AS events, coalesce(bool_or(play_action = 'FINISH'), false) AS finished,
  {secs_between('make_timestamp(s)', 'max(t)')} AS watched_seconds
FROM n GROUP BY brandid, household_id, device_id, media_id, s
"""

STREAMING_CONCURRENT_VIEWERS_SQL = f"""
WITH v AS (
  SELECT brandid, household_id, {ts('start_timestamp')} AS st, {ts('end_timestamp')} AS et
  FROM (SELECT DISTINCT * FROM playback_sessions)
  WHERE household_id IS NOT NULL AND household_id <> 'NA'
), w AS (
  SELECT brandid, household_id,
    unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, st), et - INTERVAL 1 MICROSECOND, INTERVAL 5 MINUTE)) AS window_start
  FROM v WHERE st IS NOT NULL AND et IS NOT NULL AND et > st
)
SELECT brandid, window_start, count(DISTINCT household_id) AS households, count(*) AS sessions FROM w GROUP BY ALL
"""

STREAMING_FEED_QUALITY_SQL = f"""
WITH c AS (SELECT *, count(*) AS n FROM playback_sessions GROUP BY ALL),
f AS (
  SELECT *, household_id IS NULL AS nh, {ts('start_timestamp')} IS NULL AS us,
    try_strptime(CAST(daydate AS VARCHAR), '%Y%m%d') IS NULL OR length(CAST(daydate AS VARCHAR)) <> 8 AS bd FROM c
)
SELECT brandid, daydate, CAST(sum(n) AS BIGINT) AS rows,
  CAST(coalesce(sum(n) FILTER (WHERE nh OR us OR bd), 0) AS BIGINT) AS invalid,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated,
  CAST(coalesce(sum(n) FILTER (WHERE nh), 0) AS BIGINT) AS null_household,
  CAST(coalesce(sum(n) FILTER (WHERE us), 0) AS BIGINT) AS unparsed_start
FROM f GROUP BY ALL
"""
