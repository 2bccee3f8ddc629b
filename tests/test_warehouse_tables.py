"""Warehouse tables compared with independent DuckDB statements over the same exports."""

import pytest

from reelhouse import jobs
from reelhouse.plans import billing_sql, catalogue_sql, lifecycle_sql, viewing_sql
from tests.oracle import assert_same, duck

CASES = [
    ("enriched_catalogue", catalogue_sql.ENRICHED_CATALOGUE_SQL),
    ("fact_catalogue", catalogue_sql.FACT_CATALOGUE_SQL),
    ("latest_catalogue", catalogue_sql.LATEST_CATALOGUE_SQL),
    ("catalogue_change_log", catalogue_sql.CATALOGUE_CHANGE_LOG_SQL),
    ("series_catalogue", catalogue_sql.SERIES_CATALOGUE_SQL),
    ("enriched_sessions", viewing_sql.ENRICHED_SESSIONS_SQL),
    ("fact_playbacks", viewing_sql.FACT_PLAYBACKS_SQL),
    ("playback_activity", viewing_sql.PLAYBACK_ACTIVITY_SQL),
    ("series_activity", viewing_sql.SERIES_ACTIVITY_SQL),
    ("enriched_playback_logs", viewing_sql.ENRICHED_PLAYBACK_LOGS_SQL),
    ("billing_clean", billing_sql.BILLING_CLEAN_SQL),
    ("fact_billing", billing_sql.FACT_BILLING_SQL),
    ("monthly_billing_totals", billing_sql.MONTHLY_BILLING_TOTALS_SQL),
    ("payment_failure_rates", billing_sql.PAYMENT_FAILURE_RATES_SQL),
    ("payment_retry_recovery", billing_sql.PAYMENT_RETRY_RECOVERY_SQL),
    ("ppv_purchases_by_title", billing_sql.PPV_PURCHASES_BY_TITLE_SQL),
    ("billing_entitlement_reconciliation", billing_sql.BILLING_ENTITLEMENT_RECONCILIATION_SQL),
    ("households_first_seen", lifecycle_sql.HOUSEHOLDS_FIRST_SEEN_SQL),
    ("entitlement_history", lifecycle_sql.ENTITLEMENT_HISTORY_SQL),
    ("entitlements_first_seen", lifecycle_sql.ENTITLEMENTS_FIRST_SEEN_SQL),
    ("entitlements_incremental", lifecycle_sql.ENTITLEMENTS_INCREMENTAL_SQL),
    ("registration_events", lifecycle_sql.REGISTRATION_EVENTS_SQL),
    ("subscription_starts", lifecycle_sql.SUBSCRIPTION_STARTS_SQL),
    ("product_type_changes", lifecycle_sql.PRODUCT_TYPE_CHANGES_SQL),
    ("subscription_end_events", lifecycle_sql.SUBSCRIPTION_END_EVENTS_SQL),
    ("subscription_events", lifecycle_sql.SUBSCRIPTION_EVENTS_SQL),
    ("fact_useractivity", lifecycle_sql.FACT_USERACTIVITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_folder, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_folder), duck(odd_folder), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_at_small_scale(spark, small_folder, name, sql):
    assert_same(getattr(jobs, name)(spark, small_folder), duck(small_folder), sql)
