"""DuckDB statements that say what the jobs on complete viewing and on provider income return."""

from reelhouse.plans.catalogue_sql import LATEST_CATALOGUE_SQL
from reelhouse.plans.duckdb_text import month_key, num, secs_between, ts, valid_sessions_filtered
from reelhouse.streaming.streaming_sql import STREAMING_LOG_SESSIONS_SQL

COMPLETE_VIEWINGS_SQL = f"""
WITH s AS (
  SELECT brandid, household_id, device_id, media_id, st AS start_time, et AS end_time, {secs_between('st', 'et')} AS watched_seconds
  FROM {valid_sessions_filtered()}
), l AS (
  SELECT brandid, household_id, device_id, media_id, session_start AS start_time, session_end AS end_time, watched_seconds
  FROM ({STREAMING_LOG_SESSIONS_SQL}) WHERE household_id <> 'NA'
)
SELECT 'session' AS source, * FROM s
UNION ALL
SELECT 'log' AS source, * FROM l WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.brandid = l.brandid AND s.household_id = l.household_id AND s.media_id = l.media_id
    AND s.start_time <= l.end_time AND s.end_time >= l.start_time)
"""

PROVIDER_REVENUE_SHARE_SQL = f"""
WITH p AS (
  SELECT brandid, household_id, {month_key(ts('create_date'))} AS monthdate, transaction_currency_code AS currency, {num('paid')} AS paid
  FROM (SELECT DISTINCT * FROM transactions)
  WHERE household_id <> 'NA' AND module_type = 'SUBSCRIPTION' AND billing_state = 'SUCCESS' AND {ts('create_date')} IS NOT NULL AND {num('paid')} > 0
), w AS (
  SELECT v.brandid, household_id, {month_key('st')} AS monthdate, network, sum(epoch_us(et) - epoch_us(st)) AS time
  FROM {valid_sessions_filtered()} v LEFT JOIN ({LATEST_CATALOGUE_SQL}) c ON v.media_id = c.contentid
  WHERE business_model_type = 'SUBSCRIPTION' AND et > st GROUP BY ALL
), t AS (SELECT brandid, household_id, monthdate, sum(time) AS total FROM w GROUP BY ALL)
SELECT p.brandid, p.monthdate, network, currency, sum(paid * coalesce(time / total, 1)) AS amount
FROM p LEFT JOIN t ON p.brandid IS NOT DISTINCT FROM t.brandid AND p.household_id = t.household_id AND p.monthdate = t.monthdate
LEFT JOIN w ON t.brandid IS NOT DISTINCT FROM w.brandid AND t.household_id = w.household_id AND t.monthdate = w.monthdate
GROUP BY ALL
"""
