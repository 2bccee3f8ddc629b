"""DuckDB statements stating what the viewing jobs return."""

from reelhouse.plans.catalogue_sql import LATEST_CATALOGUE_SQL
from reelhouse.plans.duckdb_text import (
    day_key, device_brand, device_type, hour_key, month_key, secs_between, ts, year_key,
)

ENRICHED_SESSIONS_SQL = f"""
WITH s AS (
  SELECT user_id, household_id, device_id,
    replace(coalesce(CASE WHEN device_id <> 'NA' THEN device_id END, device_udid), '^^^', '_') AS device_external_id,
    {ts('start_timestamp')} AS start_timestamp, {ts('end_timestamp')} AS end_timestamp,
    session_end_reason, media_id, epg_id, media_type, device_udid, session_start_reason,
    media_type_category, device_family_name, device_brand_name, brandid, daydate
  FROM playback_sessions
  WHERE session_end_reason IN ('MEDIA_FINISHED', 'TERMINATED')
), p AS (
  SELECT DISTINCT household_id, module_type, module_name, daydate FROM entitlements
  WHERE module_name IS NOT NULL AND NOT contains(module_name, 'Mobile')
)
SELECT DISTINCT s.user_id, s.household_id, s.device_id, s.device_external_id, s.start_timestamp, s.end_timestamp,
  s.session_end_reason, s.media_id, s.epg_id, s.media_type, s.device_udid, s.session_start_reason,
  s.media_type_category, s.device_family_name, s.device_brand_name, s.brandid, s.daydate,
  {secs_between('s.start_timestamp', 's.end_timestamp')} * 1000 AS playbacktime,
  p.module_type, p.module_name
FROM s LEFT JOIN p ON s.household_id = p.household_id AND s.daydate = p.daydate
WHERE s.start_timestamp > TIMESTAMP '2021-12-20 00:00:00' AND s.household_id IS NOT NULL
"""

FACT_PLAYBACKS_SQL = f"""
WITH e AS ({ENRICHED_SESSIONS_SQL}), c AS ({LATEST_CATALOGUE_SQL})
SELECT DISTINCT e.household_id AS userid, e.device_external_id AS viewerid, e.module_name AS subscriptionid,
  e.module_type AS producttype, {hour_key('e.start_timestamp')} AS hourdate, {month_key('e.start_timestamp')} AS monthdate,
  {year_key('e.start_timestamp')} AS yeardate, c.countrycode, c.regioncode, e.media_id AS contentid,
  CASE WHEN e.media_type = 'epg' THEN 'CATCHUP' ELSE e.media_type END AS consumptiontype,
  c.title, c.epg_identifier AS channel, c.serietitle, c.season, c.episode, c.fulltitle, c.genres,
  e.playbacktime, c.contentduration, 'DIALOG' AS origin, 'NA' AS operator,
  {device_type('e.device_family_name')} AS devicetype, {device_brand('e.device_brand_name')} AS device,
  e.media_type_category AS contenttype, c.network, e.brandid, {day_key('e.start_timestamp')} AS daydate,
  'NA' AS householdtype
FROM e LEFT JOIN c ON e.media_id = c.contentid
"""

_KEYS = ("userid, viewerid, subscriptionid, producttype, hourdate, monthdate, yeardate, countrycode, regioncode, "
         "contentid, consumptiontype, title, channel, serietitle, season, episode, fulltitle, genres")
_KEYS2 = "contentduration, origin, operator, devicetype, device, contenttype, network, brandid, daydate"

PLAYBACK_ACTIVITY_SQL = f"""
SELECT {_KEYS}, CAST(sum(playbacktime) AS BIGINT) AS playbacktime, {_KEYS2}
FROM ({FACT_PLAYBACKS_SQL}) GROUP BY ALL
"""

SERIES_ACTIVITY_SQL = f"""
SELECT brandid, userid, serietitle, daydate, 'SERIES' AS contenttype, CAST(sum(playbacktime) AS BIGINT) AS playbacktime
FROM ({PLAYBACK_ACTIVITY_SQL}) WHERE contenttype = 'episode' GROUP BY brandid, userid, serietitle, daydate
"""

ENRICHED_PLAYBACK_LOGS_SQL = f"""
WITH d AS (
  SELECT device_id AS dev, device_family_name, device_brand_name FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY daydate DESC NULLS LAST,
      {ts('update_date')} DESC NULLS LAST, device_family_name DESC NULLS LAST, device_brand_name DESC NULLS LAST) rn
    FROM device_inventory WHERE device_id IS NOT NULL) WHERE rn = 1
), p AS (
  SELECT household_id AS hh, module_id AS mid, module_name FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id, module_id ORDER BY daydate DESC NULLS LAST,
      module_name DESC NULLS LAST) rn
    FROM entitlement_cancellations WHERE module_id IS NOT NULL AND household_id IS NOT NULL) WHERE rn = 1
)
SELECT {ts('l.event_timestamp')} AS event_time, l.user_id, l.household_id, l.device_id, l.play_action, l.media_id,
  l.media_position, l.epg_id, l.media_type, l.file_id, l.business_model_type, l.business_model_id, l.device_udid,
  d.device_family_name, d.device_brand_name, p.module_name, l.brandid, l.daydate
FROM playback_logs l LEFT JOIN d ON l.device_id = d.dev
LEFT JOIN p ON l.business_model_id = p.mid AND l.household_id = p.hh
"""
