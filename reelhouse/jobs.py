"""Job entry points: each reads the raw feeds of one export folder and builds one table.

Every function takes `(spark, folder)` plus keyword parameters and returns a DataFrame.
`folder` holds one `<feed>.parquet` per feed (or .csv or .json, see `Settings`).  Most jobs are
lazy; streaming jobs, those that store tables, connected groups and those that look up the
span of export days start work at once.
"""

from __future__ import annotations

import datetime as dt
import secrets
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import audience, billing, churn, complete_viewing, forecasts, pseudonyms, royalties
from reelhouse.plans import catalogue as cat
from reelhouse.plans import lifecycle
from reelhouse.plans import dimensions, feed_health, refresh, subscriptions, viewing, viewing_analytics as va, warehouse
from reelhouse.quality import checks
from reelhouse.settings import DEFAULT, Settings
from reelhouse.schemas import schema_of
from reelhouse.session import scratch_path, side_by_side
from reelhouse.sources import csv, typed
from reelhouse.sources.feeds import Feeds, feed_path, for_tenant, read_feed
from reelhouse.sources.sinks import partition_manifest, replace_rows
from reelhouse.streaming import jobs as streams
from reelhouse.streaming.runner import feed_path_glob


def _feeds(spark: SparkSession, folder: str, settings: Settings) -> Feeds:
    return Feeds(spark, folder, settings.tenant, settings.export_format, settings.multi_line)


def _every_tenant(spark: SparkSession, folder: str, settings: Settings) -> Feeds:
    return _feeds(spark, folder, replace(settings, tenant=None))


# -- catalogue -----------------------------------------------------------------------------

def enriched_catalogue(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return cat.enriched_catalogue(_feeds(spark, folder, settings).catalogue_assets)


def fact_catalogue(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return cat.fact_catalogue(_feeds(spark, folder, settings).catalogue_assets, settings)


def latest_catalogue(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return cat.latest_catalogue(_feeds(spark, folder, settings).catalogue_assets, settings)


def catalogue_change_log(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return cat.catalogue_change_log(_feeds(spark, folder, settings).catalogue_assets, settings)


def series_catalogue(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return cat.series_catalogue(_feeds(spark, folder, settings).vendor_documents)


# -- viewing -------------------------------------------------------------------------------

def enriched_sessions(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _feeds(spark, folder, settings)
    return viewing.enriched_sessions(f.playback_sessions, f.entitlements, settings)


def _viewing_inputs(spark: SparkSession, folder: str, settings: Settings) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sessions, plans and the latest catalogue, which is read for every tenant: a title's latest export is global."""
    f = _feeds(spark, folder, settings)
    assets = _every_tenant(spark, folder, settings).catalogue_assets
    return f.playback_sessions, f.entitlements, cat.latest_catalogue(assets, settings)


def fact_playbacks(spark: SparkSession, folder: str, settings: Settings = DEFAULT, facts: DataFrame | None = None) -> DataFrame:
    return viewing.fact_playbacks(*_viewing_inputs(spark, folder, settings), settings, facts)


def playback_activity(spark: SparkSession, folder: str, settings: Settings = DEFAULT, facts: DataFrame | None = None) -> DataFrame:
    return viewing.playback_activity(*_viewing_inputs(spark, folder, settings), settings, facts)


def series_activity(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return viewing.series_activity(playback_activity(spark, folder, settings))


def enriched_playback_logs(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _feeds(spark, folder, settings)
    return viewing.enriched_playback_logs(f.playback_logs, f.device_inventory, f.entitlement_cancellations)


# -- billing -------------------------------------------------------------------------------

def billing_clean(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return billing.billing_clean(_feeds(spark, folder, settings).transactions)


def fact_billing(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return billing.fact_billing(_feeds(spark, folder, settings).transactions)


def monthly_billing_totals(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return billing.monthly_billing_totals(fact_billing(spark, folder, settings))


def payment_failure_rates(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return billing.payment_failure_rates(_feeds(spark, folder, settings).transactions)


def payment_retry_recovery(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return billing.payment_retry_recovery(_feeds(spark, folder, settings).transactions)


def ppv_purchases_by_title(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return billing.ppv_purchases_by_title(
        _feeds(spark, folder, settings).transactions, latest_catalogue(spark, folder, replace(settings, tenant=None))
    )


def billing_entitlement_reconciliation(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return billing.billing_entitlement_reconciliation(
        _feeds(spark, folder, settings).transactions, entitlement_history(spark, folder, settings)
    )


# -- lifecycle -----------------------------------------------------------------------------

def households_first_seen(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return lifecycle.households_first_seen(_feeds(spark, folder, settings).households)


def entitlement_history(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _feeds(spark, folder, settings)
    return lifecycle.entitlement_history(f.entitlements, f.entitlement_cancellations)


def entitlements_first_seen(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return lifecycle.entitlements_first_seen(entitlement_history(spark, folder, settings))


def entitlements_incremental(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _feeds(spark, folder, settings)
    return lifecycle.entitlements_incremental(f.entitlement_cancellations, f.households)


def registration_events(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return lifecycle.registration_events(_feeds(spark, folder, settings).households)


def subscription_starts(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return lifecycle.subscription_starts(entitlement_history(spark, folder, settings))


def product_type_changes(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return lifecycle.product_type_changes(subscription_starts(spark, folder, settings))


def subscription_end_events(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return lifecycle.subscription_end_events(entitlement_history(spark, folder, settings))


def subscription_events(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return lifecycle.subscription_events(entitlement_history(spark, folder, settings))


def fact_useractivity(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _feeds(spark, folder, settings)
    return lifecycle.fact_useractivity(f.households, entitlement_history(spark, folder, settings), settings)


# -- quality -------------------------------------------------------------------------------

def useractivity_contract_report(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.useractivity_contract_report(fact_useractivity(spark, folder, settings))


def playback_activity_contract_report(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.playback_activity_contract_report(playback_activity(spark, folder, settings))


def catalogue_contract_report(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.catalogue_contract_report(fact_catalogue(spark, folder, settings))


def useractivity_schema_check(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.useractivity_schema_check(fact_useractivity(spark, folder, settings))


def playback_not_null_check(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.playback_not_null_check(playback_activity(spark, folder, settings))


def playback_non_empty_check(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.playback_non_empty_check(playback_activity(spark, folder, settings))


def playback_non_negative_check(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.playback_non_negative_check(playback_activity(spark, folder, settings))


def useractivity_allowed_values_check(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.useractivity_allowed_values_check(fact_useractivity(spark, folder, settings))


def origin_pattern_check(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.origin_pattern_check(playback_activity(spark, folder, settings), fact_catalogue(spark, folder, settings))


def playback_id_format_check(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.playback_id_format_check(playback_activity(spark, folder, settings))


def playback_date_key_check(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.playback_date_key_check(playback_activity(spark, folder, settings))


def episode_title_check(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.episode_title_check(fact_catalogue(spark, folder, settings))


def default_value_check(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                        max_share: float | None = None) -> DataFrame:
    return checks.default_value_check(playback_activity(spark, folder, settings), max_share)


def milliseconds_check(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return checks.milliseconds_check(playback_activity(spark, folder, settings))


# -- viewing analytics ---------------------------------------------------------------------

def _sessions(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    return _feeds(spark, folder, settings).playback_sessions


def _titles(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    return cat.latest_catalogue(_every_tenant(spark, folder, settings).catalogue_assets)


def daily_active_households(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.daily_active_households(_sessions(spark, folder, settings))


def top_titles_daily(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.top_titles_daily(_sessions(spark, folder, settings), _titles(spark, folder, settings))


def hourly_viewing_by_device_type(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.hourly_viewing_by_device_type(_sessions(spark, folder, settings), settings)


def completion_rate_by_content(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.completion_rate_by_content(_sessions(spark, folder, settings), _titles(spark, folder, settings))


def household_viewing_profile(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.household_viewing_profile(_sessions(spark, folder, settings), _titles(spark, folder, settings))


def genre_share_monthly(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.genre_share_monthly(_sessions(spark, folder, settings), _titles(spark, folder, settings))


def concurrent_streams_peak(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.concurrent_streams_peak(_sessions(spark, folder, settings))


def title_retention(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.title_retention(_sessions(spark, folder, settings))


def approx_distinct_viewers(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.approx_distinct_viewers(_sessions(spark, folder, settings))


def approx_watch_time_quantiles(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.approx_watch_time_quantiles(_sessions(spark, folder, settings), settings)


def approx_heavy_titles(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.approx_heavy_titles(_sessions(spark, folder, settings))


def stratified_session_sample(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                              fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return va.stratified_session_sample(_sessions(spark, folder, settings), fraction, seed)


def unmapped_device_labels(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return va.unmapped_device_labels(_sessions(spark, folder, settings), settings)


def viewing_per_plan_month(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return subscriptions.viewing_per_plan_month(playback_activity(spark, folder, settings))


# -- subscription analytics ----------------------------------------------------------------

def _span(spark: SparkSession, folder: str, settings: Settings) -> tuple[dt.date, dt.date]:
    f = _feeds(spark, folder, settings)
    return subscriptions.export_day_span(f.entitlements, f.entitlement_cancellations)


def active_subscriptions_daily(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                               from_day: dt.date | None = None, to_day: dt.date | None = None) -> DataFrame:
    if from_day is None or to_day is None:
        lo, hi = _span(spark, folder, settings)
        from_day, to_day = from_day or lo, to_day or hi
    return subscriptions.active_subscriptions_daily(entitlement_history(spark, folder, settings), from_day, to_day)


def monthly_churn(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                  from_month: dt.date | None = None, to_month: dt.date | None = None) -> DataFrame:
    if from_month is None or to_month is None:
        lo, hi = _span(spark, folder, settings)
        from_month, to_month = from_month or lo, to_month or hi
    return subscriptions.monthly_churn(entitlement_history(spark, folder, settings), from_month, to_month)


def subscription_spells(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                        as_of: dt.date | None = None) -> DataFrame:
    if as_of is None:
        as_of = _span(spark, folder, settings)[1] + dt.timedelta(days=1)
    return subscriptions.subscription_spells(entitlement_history(spark, folder, settings), as_of)


def subscription_reactivations(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return subscriptions.subscription_reactivations(entitlement_history(spark, folder, settings))


def viewing_before_churn(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return subscriptions.viewing_before_churn(
        entitlement_history(spark, folder, settings), va.valid_sessions(_sessions(spark, folder, settings), "household_id")
    )


def plan_moves(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return subscriptions.plan_moves(entitlement_history(spark, folder, settings))


def unentitled_viewing(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Plans of every tenant count; `settings.tenant` restricts the sessions."""
    sessions = va.valid_sessions(_sessions(spark, folder, settings), "brandid", "household_id", "business_model_type")
    return audience.unentitled_viewing(
        sessions, entitlement_history(spark, folder, replace(settings, tenant=None)))


def title_audience_curve(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return audience.title_audience_curve(_sessions(spark, folder, settings), _titles(spark, folder, settings))


def churn_risk_scores(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                      day: dt.date = dt.date(2022, 3, 1)) -> DataFrame:
    f = _feeds(spark, folder, settings)
    return churn.churn_risk_scores(entitlement_history(spark, folder, settings), f.transactions, f.playback_sessions, day)


def registration_cohorts(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Viewing and payments count in any tenant; `settings.tenant` restricts the households."""
    every = _every_tenant(spark, folder, settings)
    return audience.registration_cohorts(_feeds(spark, folder, settings).households, every.playback_sessions, every.transactions)


def complete_viewings(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Exported viewing, and what only the player logs show."""
    f = _feeds(spark, folder, settings)
    sessions = va.valid_sessions(f.playback_sessions, "brandid", "household_id", "device_id", "media_id")
    return complete_viewing.complete_viewings(sessions, f.playback_logs)


def provider_revenue_share(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Subscription income per content provider, by the time that paying households watched."""
    f = _feeds(spark, folder, settings)
    sessions = va.valid_sessions(f.playback_sessions, "brandid", "household_id", "media_id", "business_model_type")
    return royalties.provider_revenue_share(f.transactions, sessions, _titles(spark, folder, settings))


def viewing_load_forecast(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                          day: dt.date = dt.date(2022, 3, 1)) -> DataFrame:
    """Session starts to expect in each hour of the week after `day`."""
    return forecasts.viewing_load_forecast(_sessions(spark, folder, settings), day)


def title_recommendations(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                          day: dt.date = dt.date(2022, 3, 1)) -> DataFrame:
    """Ten titles for each household that it has not watched by `day`."""
    return forecasts.title_recommendations(_sessions(spark, folder, settings), _titles(spark, folder, settings), day)


# -- feed health ---------------------------------------------------------------------------

RAW_FEEDS = ["playback_sessions", "playback_logs", "entitlements", "entitlement_cancellations", "households",
             "transactions", "device_inventory"]


def repeated_feed_rows(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _feeds(spark, folder, settings)
    return feed_health.repeated_feed_rows({name: getattr(f, name) for name in RAW_FEEDS})


def late_arrivals(spark: SparkSession, folder: str, settings: Settings = DEFAULT, window_days: int = 0) -> DataFrame:
    f = _feeds(spark, folder, settings)
    return feed_health.late_arrivals({
        "playback_sessions": (f.playback_sessions, "start_timestamp"),
        "playback_logs": (f.playback_logs, "event_timestamp"),
        "transactions": (f.transactions, "create_date"),
    }, window_days)


def orphan_sessions(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    f, every = _feeds(spark, folder, settings), _every_tenant(spark, folder, settings)
    return feed_health.orphan_sessions(f.playback_sessions, every.households, every.device_inventory, every.catalogue_assets)


def cross_tenant_households(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _every_tenant(spark, folder, settings)
    return feed_health.cross_tenant_households(f.households, f.playback_sessions)


def shared_account_groups(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    f = _every_tenant(spark, folder, settings)
    return feed_health.shared_account_groups(f.playback_sessions, f.device_inventory, f.entitlements)


# -- typed feeds, storage and refresh ------------------------------------------------------

def _largest_tenant(df: DataFrame) -> str | None:
    """The tenant holding most rows (ties: smallest id); one tiny aggregate."""
    row = df.groupBy("brandid").count().orderBy(F.col("count").desc(), F.col("brandid").asc_nulls_last()).first()
    return None if row is None else row["brandid"]


def tenant_session_scan(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                        tenant: str | None = None) -> DataFrame:
    """Every session row of one tenant, as each per-tenant run reads it (default: the largest tenant)."""
    sessions = _every_tenant(spark, folder, settings).playback_sessions
    return for_tenant(sessions, tenant or settings.tenant or _largest_tenant(sessions))


TYPED_LOADERS = {
    "playback_sessions": typed.typed_sessions,
    "transactions": typed.typed_transactions,
    "households": typed.typed_households,
    "vendor_documents": typed.vendor_documents,
}


def load_typed_feed(spark: SparkSession, folder: str, feed: str, settings: Settings = DEFAULT,
                    target: str | None = None) -> DataFrame:
    """Type one raw feed, store valid rows in `<target>/valid` and the others, with the reason, in `<target>/quarantine`.

    Returns the stored valid rows.  Without a target both tables go below the checkpoint folder.
    """
    target = target or scratch_path(spark, f"typed-{feed}")
    valid, bad = TYPED_LOADERS[feed](getattr(_feeds(spark, folder, settings), feed))
    replace_rows(bad, f"{target}/quarantine", settings.tenant)
    return replace_rows(valid, f"{target}/valid", settings.tenant)


def typed_session_feed(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                       target: str | None = None) -> DataFrame:
    return load_typed_feed(spark, folder, "playback_sessions", settings, target)


def typed_transaction_feed(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                           target: str | None = None) -> DataFrame:
    return load_typed_feed(spark, folder, "transactions", settings, target)


def typed_household_feed(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                         target: str | None = None) -> DataFrame:
    return load_typed_feed(spark, folder, "households", settings, target)


def vendor_document_load(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                         target: str | None = None) -> DataFrame:
    return load_typed_feed(spark, folder, "vendor_documents", settings, target)


def feed_quarantine(spark: SparkSession, folder: str, settings: Settings = DEFAULT, target: str | None = None) -> DataFrame:
    """Store what the typed loads reject, with every reason, in one table to repair and load again from."""
    feeds = _feeds(spark, folder, settings)
    found = reduce(DataFrame.unionByName, (typed.rejected_rows(getattr(feeds, feed), feed) for feed in typed.QUARANTINED_FEEDS))
    stored = replace_rows(found, target or scratch_path(spark, "feed-quarantine"), settings.tenant)
    return stored.select("feed", "brandid", "daydate", "reasons", "record")


def pseudonymised_feeds(spark: SparkSession, folder: str, settings: Settings = DEFAULT, target: str | None = None,
                        secret: str | None = None) -> DataFrame:
    """Store copies of the seven household feeds with pseudonyms for all personal ids.

    `target` must not exist yet; it becomes an export folder that every job can read, once the
    catalogues are put beside the copies.  Runs with the same secret give the same pseudonyms.
    Without one a random secret is used and forgotten, so no other copy can be linked to this one.
    """
    target, secret = target or scratch_path(spark, "pseudonymised"), secret or secrets.token_hex(32)
    feeds, found = _feeds(spark, folder, settings), []
    for name in RAW_FEEDS:
        # Pseudonyms are hex digits, which zstd packs into about half the space.
        pseudonyms.pseudonymised(getattr(feeds, name), secret).write.option("compression", "zstd").parquet(feed_path(target, name))
        copy = read_feed(spark, target, name)
        ids = [F.col(c) if c in copy.columns else F.lit(None).cast("string").alias(c) for c in ("household_id", "user_id", "device_id", "device_udid")]
        found.append(copy.select(F.lit(name).alias("feed"), "brandid", "daydate", *ids))
    return reduce(DataFrame.unionByName, found)


def csv_feed_roundtrip(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                       path: str | None = None) -> DataFrame:
    """Session exports written as comma-separated text and read back under the declared schema."""
    path = path or scratch_path(spark, "sessions-csv")
    csv.write_csv(_feeds(spark, folder, settings).playback_sessions, path)
    return csv.read_csv(spark, path, schema_of("playback_sessions"))


def billing_partition_manifest(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                               target: str | None = None) -> DataFrame:
    """Write the billing fact partitioned by tenant and day; return row counts per partition as stored."""
    target = target or scratch_path(spark, "fact-billing")
    return partition_manifest(replace_rows(fact_billing(spark, folder, settings), target, settings.tenant))


RESUMED_BILLING_COLUMNS = ["brandid", "daydate", "monthdate", "userid", "subscriptionid", "paymentmethod",
                           "amountpublishercurrency", "amountsubscribercurrency"]


def resumed_billing_refresh(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                            target: str | None = None) -> DataFrame:
    """Write the billing fact for all days and read it back.

    One that is stopped midway and started again with the same parameters ends with the same table.
    """
    target = target or scratch_path(spark, "fact-billing")
    return replace_rows(fact_billing(spark, folder, settings), target, settings.tenant).select(*RESUMED_BILLING_COLUMNS)


def history_horizon(spark: SparkSession, folder: str, settings: Settings = DEFAULT,
                    end: dt.date | None = None, months: int = 24) -> DataFrame:
    """Playback activity limited to `months` before the run's end date (default: last export day)."""
    if end is None:
        end = subscriptions.export_day_span(_feeds(spark, folder, settings).playback_sessions)[1]
    return refresh.history_horizon(playback_activity(spark, folder, settings), end, months).select(
        "userid", "contentid", "hourdate", "playbacktime", "brandid", "daydate"
    )


WAREHOUSE_FEEDS = ("playback_sessions", "entitlements", "entitlement_cancellations", "households", "transactions", "catalogue_assets")


def _parsed_once(spark: SparkSession, folder: str, settings: Settings) -> tuple[str, Settings]:
    """A Parquet copy of text exports, as several tables read each feed, and the settings to read it."""
    if settings.export_format == "parquet":
        return folder, settings
    feeds, copy = _every_tenant(spark, folder, settings), scratch_path(spark, "parsed-exports")
    side_by_side(spark, lambda feed: getattr(feeds, feed).write.parquet(feed_path(copy, feed)), WAREHOUSE_FEEDS)
    return copy, replace(settings, export_format="parquet")


def _stored_session_facts(spark: SparkSession, folder: str, settings: Settings, end: dt.date, months: int,
                          start: dt.date | None) -> DataFrame:
    """The run's days of the session facts, from which both viewing tables are built."""
    f, path = _feeds(spark, folder, settings), scratch_path(spark, "session-facts")
    facts = viewing.session_facts(viewing.sessions_with_plans(f.playback_sessions, f.entitlements, settings), settings)
    warehouse.days_of_run(facts, end, months, start).write.parquet(path)
    return spark.read.schema(facts.schema).parquet(path)


def warehouse_build(spark: SparkSession, folder: str, settings: Settings = DEFAULT, target: str | None = None,
                    end: dt.date | None = None, months: int = 24, start: dt.date | None = None) -> DataFrame:
    """Build the five warehouse tables from one folder of exports and store them below `target`.

    Facts keep `months` of history before `end` (default: the last export day of the sessions).
    With `start` only the days from there on are replaced.  Returns rows per table, tenant and day.
    """
    folder, settings = _parsed_once(spark, folder, settings)
    if end is None:
        end = subscriptions.export_day_span(_feeds(spark, folder, settings).playback_sessions)[1]
    facts = _stored_session_facts(spark, folder, settings, end, months, start)
    tables = {job.__name__: job(spark, folder, settings) for job in (fact_catalogue, fact_billing, fact_useractivity)}
    tables |= {job.__name__: job(spark, folder, settings, facts) for job in (fact_playbacks, playback_activity)}
    return warehouse.store_tables(tables, target or scratch_path(spark, "warehouse"), end, months, settings.tenant, start)


INCREMENTAL_COLUMNS = ["userid", "viewerid", "subscriptionid", "producttype", "hourdate", "contentid",
                       "playbacktime", "brandid", "daydate"]


def incremental_playback_refresh(spark: SparkSession, folder: str, target: str, tenant: str,
                                 start: dt.date, end: dt.date, window_days: int = 0,
                                 settings: Settings = DEFAULT) -> DataFrame:
    """Date-range refresh of a stored playback activity table for one tenant."""
    rows = playback_activity(spark, folder, replace(settings, tenant=tenant))
    table = refresh.refresh_days(rows, target, tenant, start, end, window_days)
    return table.select(*INCREMENTAL_COLUMNS)


# -- dimensions and state ------------------------------------------------------------------

def _exported(rows: DataFrame, first_day: int | None, last_day: int | None) -> DataFrame:
    """Rows exported from first_day to last_day (yyyyMMdd); those without a day come before all others."""
    day = F.coalesce("daydate", F.lit(0))
    if first_day is not None:
        rows = rows.where(day >= first_day)
    return rows if last_day is None else rows.where(day <= last_day)


def household_dimension_history(spark: SparkSession, folder: str, settings: Settings = DEFAULT, target: str | None = None,
                                first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Merge the household exports of a range of days into the dimension stored at `target` (default: a new one)."""
    exports = _exported(_feeds(spark, folder, settings).households, first_day, last_day)
    table = dimensions.store_household_dimension(exports, target or scratch_path(spark, "household-dimension"))
    return table.select(*dimensions.HOUSEHOLD_DIMENSION_COLUMNS)


def subscription_state_upsert(spark: SparkSession, folder: str, settings: Settings = DEFAULT, target: str | None = None,
                              first_day: int | None = None, last_day: int | None = None) -> DataFrame:
    """Merge the entitlement exports of a range of days into the state table stored at `target` (default: a new one)."""
    exports = _exported(entitlement_history(spark, folder, settings), first_day, last_day)
    return dimensions.store_subscription_state(exports, target or scratch_path(spark, "subscription-state"))


def device_latest_state(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return dimensions.device_latest_state(_feeds(spark, folder, settings).device_inventory, settings)


# -- streaming -----------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/checkpoint", f"{root}/table"


def streaming_playback_activity(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    ck, sink = _stream_dirs(spark, "playback-activity-stream")
    f = _feeds(spark, folder, settings)
    return streams.playback_activity_stream(
        spark, feed_path_glob(folder, "playback_sessions"), f.entitlements, _every_tenant(spark, folder, settings).catalogue_assets,
        ck, sink, settings,
    )


def streaming_log_sessions(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    ck, sink = _stream_dirs(spark, "log-sessions-stream")
    return streams.log_sessions_stream(spark, feed_path_glob(folder, "playback_logs"), ck, sink, settings.tenant)


def streaming_billing_dedup(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    ck, sink = _stream_dirs(spark, "billing-dedup-stream")
    return streams.billing_dedup_stream(spark, feed_path_glob(folder, "transactions"), ck, sink, settings.tenant)


def streaming_subscription_starts(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    ck, sink = _stream_dirs(spark, "subscription-starts-stream")
    return streams.subscription_starts_stream(
        spark, feed_path_glob(folder, "entitlements"), feed_path_glob(folder, "entitlement_cancellations"), ck, sink,
        settings.tenant,
    )


def streaming_concurrent_viewers(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    ck, sink = _stream_dirs(spark, "concurrent-viewers-stream")
    return streams.concurrent_viewers_stream(spark, feed_path_glob(folder, "playback_sessions"), ck, sink, settings.tenant)


def streaming_feed_quality(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    ck, sink = _stream_dirs(spark, "feed-quality-stream")
    return streams.feed_quality_stream(spark, feed_path_glob(folder, "playback_sessions"), ck, sink, settings.tenant)
