"""DuckDB statements that say what the audience jobs return."""

from reelhouse.plans.analytics_sql import SUBSCRIPTION_DAYS
from reelhouse.plans.catalogue_sql import LATEST_CATALOGUE_SQL
from reelhouse.plans.duckdb_text import month_key, secs_between, ts, valid_sessions_filtered
from reelhouse.plans.lifecycle_sql import HOUSEHOLDS_FIRST_SEEN_SQL

UNENTITLED_VIEWING_SQL = f"""
WITH s AS (
  SELECT brandid, household_id, {month_key('st')} AS monthdate, {secs_between('st', 'et')} AS seconds,
    EXISTS (SELECT 1 FROM {SUBSCRIPTION_DAYS} p WHERE p.household_id = v.household_id AND p.start_day <= CAST(v.st AS DATE)
      AND (p.end_day IS NULL OR p.end_day >= CAST(v.st AS DATE))) AS covered
  FROM {valid_sessions_filtered()} v WHERE business_model_type = 'SUBSCRIPTION'
)
SELECT brandid, household_id, monthdate, count(*) AS sessions, count(*) FILTER (NOT covered) AS uncovered_sessions,
  CAST(sum(seconds) FILTER (NOT covered) AS BIGINT) AS uncovered_seconds
FROM s GROUP BY ALL HAVING count(*) FILTER (NOT covered) > 0
"""

TITLE_AUDIENCE_CURVE_SQL = f"""
WITH s AS (
  SELECT DISTINCT brandid, media_id, household_id, CAST(start_media_position AS BIGINT) AS p, CAST(end_media_position AS BIGINT) AS q
  FROM playback_sessions WHERE household_id <> 'NA' AND regexp_full_match(start_media_position, '[0-9]+') AND regexp_full_match(end_media_position, '[0-9]+')
), m AS (
  SELECT DISTINCT s.brandid, media_id, household_id, unnest(generate_series(p // 60, least((q - 1) // 60, (contentduration - 1) // 60000))) AS minute
  FROM s JOIN ({LATEST_CATALOGUE_SQL}) c ON s.media_id = c.contentid WHERE p < q AND contentduration > 0
), t AS (SELECT brandid, media_id, count(DISTINCT household_id) AS n FROM m GROUP BY ALL)
SELECT m.brandid, m.media_id, CAST(minute AS INTEGER) AS minute, count(*) AS households, count(*) / any_value(n) AS share
FROM m JOIN t ON m.media_id = t.media_id AND m.brandid IS NOT DISTINCT FROM t.brandid GROUP BY ALL
"""

REGISTRATION_COHORTS_SQL = f"""
WITH h AS (
  SELECT household_id, brandid, date_trunc('month', create_date) AS c FROM ({HOUSEHOLDS_FIRST_SEEN_SQL})
  WHERE create_date IS NOT NULL AND household_id <> 'NA' AND regexp_matches(household_id, '\\S')
), a AS (
  SELECT household_id, date_trunc('month', {ts('start_timestamp')}) AS m, 1 AS v, 0 AS p FROM playback_sessions
  WHERE {ts('end_timestamp')} >= {ts('start_timestamp')}
  UNION ALL SELECT household_id, date_trunc('month', {ts('create_date')}), 0, 1 FROM transactions
  WHERE module_type = 'SUBSCRIPTION' AND billing_state = 'SUCCESS' AND {ts('create_date')} IS NOT NULL
), n AS (SELECT brandid, c, count(*) AS households FROM h GROUP BY ALL)
SELECT h.brandid, {month_key('h.c')} AS cohort_month, {month_key('m')} AS monthdate, CAST(date_diff('month', h.c, m) AS INTEGER) AS months_since,
  households, count(DISTINCT a.household_id) FILTER (v = 1) AS viewers, count(DISTINCT a.household_id) FILTER (p = 1) AS payers,
  viewers / households AS viewer_share, payers / households AS payer_share
FROM h JOIN a ON h.household_id = a.household_id AND m >= h.c JOIN n ON n.brandid IS NOT DISTINCT FROM h.brandid AND n.c = h.c
GROUP BY h.brandid, h.c, m, households
"""
