"""A DuckDB statement that says what the erasure of deleted households reports."""

from reelhouse.plans.duckdb_text import ts

_FEEDS = ("households", "playback_sessions", "playback_logs", "entitlements", "entitlement_cancellations", "transactions", "device_inventory")


def _report(feed: str) -> str:
    kept = " AND action IS DISTINCT FROM 'DELETED'" if feed == "households" else ""
    return f"""SELECT '{feed}' AS feed, brandid, count(*) AS rows_before,
  count(*) FILTER ((brandid, household_id) IN (SELECT (brandid, household_id) FROM e){kept}) AS rows_erased, rows_before - rows_erased AS rows_after
FROM {feed} GROUP BY brandid"""


HOUSEHOLD_ERASURE_SQL = f"""
WITH e AS (
  SELECT brandid, household_id FROM households WHERE household_id <> 'NA' AND regexp_matches(household_id, '\\S') GROUP BY ALL
  HAVING max({ts('update_date')}) FILTER (action = 'DELETED') = max({ts('update_date')})
)
{" UNION ALL ".join(map(_report, _FEEDS))}
"""
