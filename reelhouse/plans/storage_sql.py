"""DuckDB statements stating what the typed-feed, storage and dimension jobs return."""

from reelhouse.plans.billing_sql import ENTITLEMENT_HISTORY_TEXT, FACT_BILLING_SQL
from reelhouse.plans.duckdb_text import device_brand, device_type, ts
from reelhouse.plans.viewing_sql import PLAYBACK_ACTIVITY_SQL

_REAL_DAY = "try_strptime(CAST(daydate AS VARCHAR), '%Y%m%d') IS NOT NULL AND length(CAST(daydate AS VARCHAR)) = 8"

TENANT_SESSION_SCAN_SQL = """
SELECT * FROM playback_sessions
WHERE brandid = (SELECT brandid FROM playback_sessions GROUP BY brandid ORDER BY count(*) DESC, brandid LIMIT 1)
"""

TYPED_SESSION_FEED_SQL = f"""
SELECT user_id, household_id, device_id, {ts('start_timestamp')} AS start_timestamp, {ts('end_timestamp')} AS end_timestamp,
  TRY_CAST(start_media_position AS BIGINT) AS start_media_position, TRY_CAST(end_media_position AS BIGINT) AS end_media_position,
  session_end_reason, media_id, epg_id, media_type, file_id, business_model_type, business_model_id, device_udid,
  session_start_reason, media_type_category, device_family_name, device_brand_name, brandid, daydate
FROM playback_sessions
WHERE household_id IS NOT NULL AND {ts('start_timestamp')} IS NOT NULL AND {_REAL_DAY}
"""

TYPED_TRANSACTION_FEED_SQL = f"""
SELECT {ts('create_date')} AS create_date, user_id, household_id, device_id, payment_number, module_type, module_id,
  module_name, asset_id, TRY_CAST(catalog_price AS DOUBLE) AS catalog_price, catalog_currency_code,
  transaction_currency_code, coupon_code, TRY_CAST(paid AS DOUBLE) AS paid, payment_method, billing_provider_reference,
  billing_state, failed_reason, brandid, daydate
FROM transactions
WHERE {ts('create_date')} IS NOT NULL AND household_id IS NOT NULL AND module_type IS NOT NULL AND {_REAL_DAY}
"""

TYPED_HOUSEHOLD_FEED_SQL = f"""
SELECT household_id, household_external_id, suspension_profile_id, {ts('create_date')} AS create_date,
  {ts('update_date')} AS update_date, action, brandid, daydate
FROM households
WHERE household_id IS NOT NULL AND regexp_replace(household_id, '\\s', '', 'g') <> ''
  AND ({ts('create_date')} IS NOT NULL OR {ts('update_date')} IS NOT NULL)
"""

VENDOR_DOCUMENT_LOAD_SQL = """
SELECT contentObject.metadata.ids[1] AS contentid, contentObject.metadata.objectType AS objecttype,
  contentObject.metadata.title AS title, brandid, daydate
FROM vendor_documents
WHERE contentObject.metadata.ids[1] IS NOT NULL AND (
  (contentObject.metadata.objectType = 'tvShowEpisode' AND contentObject.tvShowEpisode IS NOT NULL)
  OR (contentObject.metadata.objectType = 'video' AND contentObject.video IS NOT NULL))
"""

CSV_FEED_ROUNDTRIP_SQL = "SELECT * FROM playback_sessions"

BILLING_PARTITION_MANIFEST_SQL = f"SELECT brandid, daydate, count(*) AS rows FROM ({FACT_BILLING_SQL}) GROUP BY ALL"

RESUMED_BILLING_REFRESH_SQL = f"""
SELECT brandid, daydate, monthdate, userid, subscriptionid, paymentmethod, amountpublishercurrency, amountsubscribercurrency
FROM ({FACT_BILLING_SQL})
"""

HISTORY_HORIZON_SQL = f"""
WITH e AS (SELECT max(try_strptime(CAST(daydate AS VARCHAR), '%Y%m%d'))::DATE AS d FROM playback_sessions)
SELECT userid, contentid, hourdate, playbacktime, brandid, daydate FROM ({PLAYBACK_ACTIVITY_SQL}), e
WHERE daydate IS NOT NULL AND strptime(CAST(daydate AS VARCHAR), '%Y%m%d')::DATE BETWEEN e.d - INTERVAL 24 MONTH AND e.d
"""

HOUSEHOLD_DIMENSION_HISTORY_SQL = f"""
WITH s AS (
  SELECT brandid, household_id, {ts('update_date')} AS valid_from, household_external_id, suspension_profile_id,
    {ts('create_date')} AS create_date, action, daydate
  FROM (SELECT DISTINCT * FROM households)
  WHERE household_id IS NOT NULL AND regexp_replace(household_id, '\\s', '', 'g') <> '' AND {ts('update_date')} IS NOT NULL
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY brandid, household_id, valid_from ORDER BY daydate DESC NULLS LAST,
    action DESC NULLS LAST, household_external_id DESC NULLS LAST, suspension_profile_id DESC NULLS LAST,
    create_date DESC NULLS LAST) rn FROM s) WHERE rn = 1
)
SELECT brandid, household_id, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
  coalesce(action = 'DELETED', false) AS is_deleted, household_external_id, suspension_profile_id, create_date, action
FROM one WINDOW w AS (PARTITION BY brandid, household_id ORDER BY valid_from)
"""

SUBSCRIPTION_STATE_UPSERT_SQL = f"""
WITH h AS (
  SELECT household_id, module_id, {ts('create_date')} AS create_date, status, {ts('end_date')} AS end_date,
    cancellation_reason, {ts('cancellation_date')} AS cancellation_date, module_name, brandid, daydate
  FROM ({ENTITLEMENT_HISTORY_TEXT}) WHERE household_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY household_id, module_id, create_date ORDER BY daydate DESC NULLS LAST,
    coalesce(status = 'INACTIVE', false) DESC, cancellation_reason IS NOT NULL DESC, module_name DESC NULLS LAST,
    status DESC NULLS LAST, end_date DESC NULLS LAST, cancellation_reason DESC NULLS LAST,
    cancellation_date DESC NULLS LAST, brandid DESC NULLS LAST) rn,
    min(daydate) OVER (PARTITION BY household_id, module_id, create_date) AS first_seen,
    max(daydate) OVER (PARTITION BY household_id, module_id, create_date) AS last_seen
  FROM h
)
SELECT household_id, module_id, create_date, status, end_date, cancellation_reason, cancellation_date, module_name,
  brandid, first_seen, last_seen FROM r WHERE rn = 1
"""

DEVICE_LATEST_STATE_SQL = f"""
SELECT device_id, household_id, device_udid, device_family_name, device_brand_name, action,
  coalesce(action = 'DELETED', false) AS is_deleted, {device_type('device_family_name')} AS devicetype,
  {device_brand('device_brand_name')} AS device, daydate
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY daydate DESC NULLS LAST, {ts('update_date')} DESC NULLS LAST,
  action DESC NULLS LAST, household_id DESC NULLS LAST, device_udid DESC NULLS LAST, device_family_name DESC NULLS LAST,
  device_brand_name DESC NULLS LAST) rn FROM device_inventory WHERE device_id IS NOT NULL)
WHERE rn = 1
"""
