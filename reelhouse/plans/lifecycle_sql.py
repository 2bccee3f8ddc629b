"""DuckDB statements stating what the lifecycle jobs return."""

from reelhouse.plans.billing_sql import ENTITLEMENT_HISTORY_TEXT
from reelhouse.plans.duckdb_text import day_key, ts

HOUSEHOLDS_FIRST_SEEN_SQL = f"""
SELECT household_id, create_date, update_date, brandid FROM (
  SELECT household_id, {ts('create_date')} AS create_date, {ts('update_date')} AS update_date, brandid,
    row_number() OVER (PARTITION BY household_id ORDER BY daydate NULLS FIRST, {ts('update_date')} NULLS FIRST,
                       {ts('create_date')} NULLS FIRST, brandid NULLS FIRST) AS rn
  FROM households WHERE household_id IS NOT NULL AND action IS NOT NULL AND action <> 'DELETED'
) WHERE rn = 1
"""

ENTITLEMENT_HISTORY_SQL = f"""
SELECT source, user_id, household_id, module_type, module_id, module_name, catalog_price, catalog_currency_code,
  {ts('create_date')} AS create_date, status, {ts('end_date')} AS end_date, cancellation_reason,
  {ts('cancellation_date')} AS cancellation_date, action, brandid, daydate
FROM ({ENTITLEMENT_HISTORY_TEXT})
"""


def _first(where: str, dated_by: str, tenant_key: str = "") -> str:
    return f"""
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {tenant_key} household_id, module_id, create_date
      ORDER BY daydate NULLS FIRST, module_type NULLS FIRST, module_name NULLS FIRST, {dated_by} NULLS FIRST,
               cancellation_reason NULLS FIRST) AS rn
    FROM ({ENTITLEMENT_HISTORY_SQL}) WHERE household_id IS NOT NULL AND ({where})
  ) WHERE rn = 1"""


ENTITLEMENTS_FIRST_SEEN_SQL = f"""
SELECT household_id, module_id, create_date, cancellation_date, cancellation_reason FROM ({_first('true', 'cancellation_date')})
"""

ENTITLEMENTS_INCREMENTAL_SQL = f"""
SELECT c.*, h.create_date AS household_create_date
FROM (SELECT DISTINCT * FROM entitlement_cancellations) c
LEFT JOIN ({HOUSEHOLDS_FIRST_SEEN_SQL}) h ON c.household_id = h.household_id
"""


def _registration(tenant_key: str = "", with_brand: bool = False) -> str:
    b = ", brandid" if with_brand else ""
    return f"""
WITH h AS (SELECT *, {ts('create_date')} AS c, {ts('update_date')} AS u FROM households WHERE household_id IS NOT NULL),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {tenant_key} household_id ORDER BY daydate NULLS FIRST, c NULLS FIRST) rn
      FROM h WHERE action IS NOT NULL AND action <> 'DELETED') WHERE rn = 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {tenant_key} household_id ORDER BY daydate NULLS FIRST, u NULLS FIRST) rn
      FROM h WHERE action = 'DELETED') WHERE rn = 1)
SELECT household_id AS userid, 'NA' AS status, 'Start' AS eventtype, 'Registration' AS event, 'NA' AS cancellationtype,
  'NA' AS producttype, 'NA' AS subscriptionid, {day_key('c')} AS daydate{b} FROM s
UNION ALL
SELECT household_id, 'NA', 'End', 'Registration', 'NA', 'NA', 'NA', {day_key('u')}{b} FROM e
"""


REGISTRATION_EVENTS_SQL = _registration()


def _starts(tenant_key: str = "", with_brand: bool = False) -> str:
    b = ", brandid" if with_brand else ""
    f = _first("true", "create_date", tenant_key)
    return f"""
SELECT household_id AS userid, 'PayingSubscription' AS status, 'Start' AS eventtype, 'Subscription' AS event,
  'NA' AS cancellationtype, module_type AS producttype, module_name AS subscriptionid, {day_key('create_date')} AS daydate{b}
FROM ({f})
UNION ALL
SELECT household_id, 'PayingSubscription', 'StateChange', 'PayingSubscription', 'NA', module_type, module_name,
  {day_key('create_date')}{b} FROM ({f})
"""


SUBSCRIPTION_STARTS_SQL = _starts()


def _ptc(tenant_key: str = "", with_brand: bool = False) -> str:
    b = ", brandid" if with_brand else ""
    return f"""
SELECT userid, status, 'ProductTypeChange' AS eventtype, producttype AS event, cancellationtype, producttype,
  subscriptionid, daydate{b} FROM (
  SELECT *, row_number() OVER (PARTITION BY {tenant_key} userid, producttype ORDER BY daydate NULLS FIRST, subscriptionid NULLS FIRST) rn
  FROM ({_starts(tenant_key, with_brand)}) WHERE eventtype = 'Start'
) WHERE rn = 1
"""


PRODUCT_TYPE_CHANGES_SQL = _ptc()


def _ends(tenant_key: str = "", with_brand: bool = False) -> str:
    b = ", brandid" if with_brand else ""
    return f"""
SELECT household_id AS userid, 'PayingSubscription' AS status, 'End' AS eventtype, 'Subscription' AS event,
  'User' AS cancellationtype, module_type AS producttype, module_name AS subscriptionid, {day_key('end_date')} AS daydate{b}
FROM ({_first("status = 'INACTIVE'", 'end_date', tenant_key)})
UNION
SELECT household_id, 'PayingSubscription', 'End', 'Subscription',
  CASE WHEN cancellation_reason = 'FORCE CANCEL' THEN 'User' ELSE 'Service' END, module_type, module_name,
  {day_key('cancellation_date')}{b}
FROM ({_first("cancellation_reason IS NOT NULL AND cancellation_reason <> 'NA'", 'cancellation_date', tenant_key)})
"""


SUBSCRIPTION_END_EVENTS_SQL = _ends()

SUBSCRIPTION_EVENTS_SQL = f"""
SELECT * FROM ({SUBSCRIPTION_STARTS_SQL}) UNION ALL SELECT * FROM ({PRODUCT_TYPE_CHANGES_SQL})
UNION ALL SELECT * FROM ({_ends()})
"""

FACT_USERACTIVITY_SQL = f"""
WITH ev AS (
  {_registration('brandid,', True)}
  UNION ALL {_starts('brandid,', True)}
  UNION ALL {_ptc('brandid,', True)}
  UNION ALL SELECT * FROM ({_ends('brandid,', True)})
)
SELECT brandid, userid, CAST(daydate AS VARCHAR) || '01' AS hourdate, status, eventtype, event, cancellationtype,
  producttype, daydate, substr(CAST(daydate AS VARCHAR), 1, 6) || '01' AS monthdate,
  substr(CAST(daydate AS VARCHAR), 1, 4) || '0101' AS yeardate, 'NA' AS paymentmethod, subscriptionid,
  'DIALOG' AS origin, 'NA' AS countrycode, 'NA' AS gender, 'NA' AS birth, 'NA' AS city, 'NA' AS regioncode,
  'NA' AS neighborhood, 'NA' AS zipcode, 'NA' AS email, 'NA' AS genderinferred, 'NA' AS operator
FROM ev
"""
