"""Declared schemas of the raw feeds.

Exports are untyped text except where a column is declared numeric here; the
jobs parse text themselves.  Reading under a declared schema avoids inference
passes over large inputs and keeps types stable from one export to the next.
"""

from __future__ import annotations


PLAYBACK_SESSIONS = (
    "user_id string, household_id string, device_id string, start_timestamp string, "
    "end_timestamp string, start_media_position string, end_media_position string, "
    "session_end_reason string, media_id string, epg_id string, media_type string, file_id bigint, "
    "business_model_type string, business_model_id string, device_udid string, "
    "session_start_reason string, media_type_category string, device_family_name string, "
    "device_brand_name string, brandid string, daydate int"
)

PLAYBACK_LOGS = (
    "event_timestamp string, user_id string, household_id string, device_id string, "
    "play_action string, media_id string, media_position string, epg_id string, media_type string, "
    "file_id bigint, business_model_type string, business_model_id string, device_udid string, "
    "brandid string, daydate int"
)

ENTITLEMENTS = (
    "user_id string, household_id string, module_type string, module_id string, module_name string, "
    "module_external_id string, asset_id string, catalog_price string, catalog_currency_code string, "
    "create_date string, status string, end_date string, brandid string, daydate int"
)

ENTITLEMENT_CANCELLATIONS = (
    "user_id string, household_id string, module_type string, module_id string, module_name string, "
    "module_external_id string, asset_id string, catalog_price string, catalog_currency_code string, "
    "create_date string, status string, end_date string, cancellation_reason string, "
    "cancellation_date string, action string, brandid string, daydate int"
)

HOUSEHOLDS = (
    "household_id string, household_external_id string, suspension_profile_id string, "
    "create_date string, update_date string, action string, brandid string, daydate int"
)

TRANSACTIONS = (
    "create_date string, user_id string, household_id string, device_id string, payment_number int, "
    "module_type string, module_id string, module_name string, asset_id string, catalog_price string, "
    "catalog_currency_code string, transaction_currency_code string, coupon_code string, paid string, "
    "payment_method string, billing_provider_reference string, billing_state string, "
    "failed_reason string, brandid string, daydate int"
)

DEVICE_INVENTORY = (
    "device_id string, device_external_id string, household_id string, device_udid string, "
    "device_family_name string, device_brand_name string, create_date string, update_date string, "
    "action string, brandid string, daydate int"
)

_LANG_TEXT = "struct<value: struct<_VALUE: string, _lang: string>>"

CATALOGUE_ASSETS = (
    "_media_id string, "
    "basic struct<dates: struct<catalog_start: string>, epg_identifier: string, media_type: string, "
    f"name: {_LANG_TEXT}, description: {_LANG_TEXT}>, "
    "files struct<file: array<struct<_id: bigint, _assetDuration: bigint>>>, "
    "structure struct<metas: struct<meta: array<struct<_name: string, "
    "container: array<struct<value: struct<_VALUE: string, _lang: string>>>>>>>, "
    "brandid string, daydate int"
)

_VIDEO_DETAILS = "struct<duration: string, genres: array<string>>"

VENDOR_DOCUMENTS = (
    "contentObject struct<metadata: struct<ids: array<string>, objectType: string, subtype: string, "
    "title: string, description: string, availability: struct<availableFromDate: string, "
    "availableUntilDate: string, releaseDate: string>>, "
    f"tvShowEpisode: struct<episodeNumber: bigint, tvShowId: string, tvShowSeasonId: string, videoDetails: {_VIDEO_DETAILS}>, "
    f"video: struct<videoDetails: {_VIDEO_DETAILS}>>, "
    "embeddedObjects struct<tvShow: struct<metadata: struct<ids: array<string>, title: string>>, "
    "tvShowSeason: struct<tvShowSeason: struct<seasonNumber: bigint>>>, "
    "brandid string, daydate int"
)

FEEDS: dict[str, str] = {
    "playback_sessions": PLAYBACK_SESSIONS,
    "playback_logs": PLAYBACK_LOGS,
    "entitlements": ENTITLEMENTS,
    "entitlement_cancellations": ENTITLEMENT_CANCELLATIONS,
    "households": HOUSEHOLDS,
    "transactions": TRANSACTIONS,
    "device_inventory": DEVICE_INVENTORY,
    "catalogue_assets": CATALOGUE_ASSETS,
    "vendor_documents": VENDOR_DOCUMENTS,
}


def schema_of(feed: str) -> str:
    """Declared schema of a feed as DDL text, accepted by every Spark reader."""
    return FEEDS[feed]
