"""DuckDB statements stating what the billing jobs return."""

from reelhouse.plans.catalogue_sql import LATEST_CATALOGUE_SQL
from reelhouse.plans.duckdb_text import day_key, month_key, num, ts

BILLING_CLEAN_SQL = """
SELECT household_id, module_type, module_name, catalog_price, paid, payment_method, catalog_currency_code,
       transaction_currency_code, create_date, brandid, daydate
FROM transactions WHERE module_type = 'SUBSCRIPTION' AND billing_state = 'SUCCESS'
"""

FACT_BILLING_SQL = f"""
SELECT DISTINCT brandid, {day_key(ts('create_date'))} AS daydate, {month_key(ts('create_date'))} AS monthdate,
  'NA' AS countrycode, 'NA' AS regioncode, household_id AS userid, module_type AS producttype,
  module_name AS subscriptionid, coalesce(payment_method, 'NA') AS paymentmethod,
  {num('catalog_price')} AS amountpublishercurrency, {num('paid')} AS amountsubscribercurrency,
  catalog_currency_code AS publishercurrency, transaction_currency_code AS subscribercurrency
FROM ({BILLING_CLEAN_SQL}) WHERE module_name IS NOT NULL
"""

MONTHLY_BILLING_TOTALS_SQL = f"""
SELECT brandid, monthdate, subscriptionid, subscribercurrency, count(*) AS payments,
  count(DISTINCT userid) AS paying_households, sum(amountsubscribercurrency) AS amount,
  count(*) FILTER (WHERE amountsubscribercurrency IS NULL) AS unpriced
FROM ({FACT_BILLING_SQL}) GROUP BY ALL
"""

PAYMENT_FAILURE_RATES_SQL = f"""
WITH a AS (
  SELECT *, {ts('create_date')} AS t FROM (SELECT DISTINCT * FROM transactions)
), g AS (
  SELECT brandid, {month_key('t')} AS monthdate, coalesce(payment_method, 'NA') AS payment_method,
    count(*) AS attempts,
    count(*) FILTER (WHERE billing_state = 'SUCCESS') AS succeeded,
    count(*) FILTER (WHERE billing_state = 'FAILED') AS failed,
    count(*) FILTER (WHERE billing_state IS NULL OR billing_state NOT IN ('SUCCESS', 'FAILED')) AS other
  FROM a WHERE t IS NOT NULL GROUP BY ALL
), rc AS (
  SELECT brandid, {month_key('t')} AS monthdate, coalesce(payment_method, 'NA') AS payment_method, failed_reason,
    count(*) AS n
  FROM a WHERE t IS NOT NULL AND billing_state = 'FAILED' AND failed_reason IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT brandid, monthdate, payment_method, failed_reason AS top_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY brandid, monthdate, payment_method ORDER BY n DESC, failed_reason) AS rn
    FROM rc) WHERE rn = 1
)
SELECT g.brandid, g.monthdate, g.payment_method, attempts, succeeded, failed, other,
  failed / attempts AS failure_rate, r.top_reason
FROM g LEFT JOIN r ON g.brandid = r.brandid AND g.monthdate IS NOT DISTINCT FROM r.monthdate
  AND g.payment_method = r.payment_method
"""

PAYMENT_RETRY_RECOVERY_SQL = f"""
WITH r AS (
  SELECT *, {ts('create_date')} AS t FROM (SELECT DISTINCT * FROM transactions)
), f AS (
  SELECT row_number() OVER () AS fid, * FROM r WHERE t IS NOT NULL AND household_id IS NOT NULL AND billing_state = 'FAILED'
), s AS (
  SELECT household_id, module_id, t FROM r WHERE t IS NOT NULL AND household_id IS NOT NULL AND billing_state = 'SUCCESS'
), m AS (
  SELECT f.fid, min(epoch(date_trunc('second', s.t)) - epoch(date_trunc('second', f.t))) AS gap
  FROM f JOIN s ON f.household_id = s.household_id AND f.module_id = s.module_id
   AND date_trunc('second', s.t) > date_trunc('second', f.t)
   AND epoch(date_trunc('second', s.t)) - epoch(date_trunc('second', f.t)) <= 7 * 86400
  GROUP BY f.fid
)
SELECT brandid, {month_key('t')} AS monthdate, count(*) AS failed, count(gap) AS recovered,
  count(gap) / count(*) AS recovery_rate, avg(gap) / 3600.0 AS mean_hours
FROM f LEFT JOIN m USING (fid) GROUP BY ALL
"""

PPV_PURCHASES_BY_TITLE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM transactions WHERE module_type = 'PPV' AND billing_state = 'SUCCESS'),
g AS (
  SELECT brandid, asset_id, {month_key(ts('create_date'))} AS monthdate, transaction_currency_code,
    count(*) AS purchases, count(DISTINCT household_id) AS buyers, sum({num('paid')}) AS amount
  FROM p GROUP BY ALL
), c AS ({LATEST_CATALOGUE_SQL})
SELECT g.brandid, g.asset_id, g.monthdate, g.transaction_currency_code, c.title, g.purchases, g.buyers, g.amount
FROM g LEFT JOIN c ON g.asset_id = c.contentid
"""

ENTITLEMENT_HISTORY_TEXT = """
SELECT 'snapshot' AS source, user_id, household_id, module_type, module_id, module_name, catalog_price,
  catalog_currency_code, create_date, status, end_date, NULL::VARCHAR AS cancellation_reason,
  NULL::VARCHAR AS cancellation_date, NULL::VARCHAR AS action, brandid, daydate FROM entitlements
UNION ALL
SELECT 'changes', user_id, household_id, module_type, module_id, module_name, catalog_price,
  catalog_currency_code, create_date, status, end_date, cancellation_reason, cancellation_date, action,
  brandid, daydate FROM entitlement_cancellations
"""

BILLING_ENTITLEMENT_RECONCILIATION_SQL = f"""
WITH p AS (
  SELECT *, {ts('create_date')} AS t FROM
  (SELECT DISTINCT * FROM transactions WHERE module_type = 'SUBSCRIPTION' AND billing_state = 'SUCCESS')
), h AS (
  SELECT household_id, module_id, min({ts('create_date')}) AS first_created
  FROM ({ENTITLEMENT_HISTORY_TEXT}) WHERE household_id IS NOT NULL AND module_id IS NOT NULL
  GROUP BY ALL
)
SELECT p.brandid, {month_key('p.t')} AS monthdate, count(*) AS payments,
  count(*) FILTER (WHERE NOT coalesce(p.t IS NOT NULL AND h.first_created <= p.t, false)) AS unexplained
FROM p LEFT JOIN h ON p.household_id = h.household_id AND p.module_id = h.module_id
GROUP BY ALL
"""
