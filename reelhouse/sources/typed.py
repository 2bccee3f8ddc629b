"""Typed loading of raw feeds with a quarantine of invalid rows.

Each loader makes one pass: it types the columns and computes a `reason` (NULL for a
valid row).  Valid rows are returned typed; invalid rows keep their raw text plus the
reason, so returned plus quarantined rows always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.numbers import as_double, as_long
from reelhouse.functions.timestamps import day_key_to_date, parse_timestamp


def _reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, text in checks:
        expr = F.when(failed, F.lit(text)) if expr is None else expr.when(failed, F.lit(text))
    return expr


def _split(raw: DataFrame, typed: dict[str, Column], checks: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    marked = raw.withColumn("__reason", _reason(checks))
    valid = marked.where(F.col("__reason").isNull()).select(
        *[typed.get(c, F.col(c)).alias(c) for c in raw.columns]
    )
    quarantine = marked.where(F.col("__reason").isNotNull()).select(*raw.columns, F.col("__reason").alias("reason"))
    return valid, quarantine


def _bad_day() -> Column:
    return day_key_to_date("daydate").isNull()


def _blank(column: str) -> Column:
    return F.col(column).isNull() | (F.regexp_replace(column, r"\s", "") == F.lit(""))


def _broken_rules(feed: str) -> dict[str, Column]:
    """What makes a row of a feed invalid; no rule yields NULL where it is broken."""
    unread = lambda column: parse_timestamp(column).isNull()
    if feed == "playback_sessions":
        return {"household_id": F.col("household_id").isNull(), "start_timestamp": unread("start_timestamp"), "daydate": _bad_day()}
    if feed == "transactions":
        return {"create_date": unread("create_date"), "household_id": F.col("household_id").isNull(),
                "module_type": F.col("module_type").isNull(), "daydate": _bad_day()}
    if feed == "households":
        return {"household_id": _blank("household_id"), "dates": unread("create_date") & unread("update_date")}
    if feed == "vendor_documents":
        kind, body = F.col("contentObject.metadata.objectType"), F.col("contentObject")
        known = ((kind == "tvShowEpisode") & body["tvShowEpisode"].isNotNull()) | ((kind == "video") & body["video"].isNotNull())
        return {"ids": F.get("contentObject.metadata.ids", F.lit(0)).isNull(), "object": ~F.coalesce(known, F.lit(False))}
    raise ValueError(f"no typed load for {feed!r}")


QUARANTINED_FEEDS = ("playback_sessions", "transactions", "households", "vendor_documents")


def rejected_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Rows that the typed load of a feed rejects, each with every rule it breaks and the whole row as JSON.

    `from_json` with the feed's schema restores a record, NULLs included.  Repeated rows are kept.
    """
    reasons = F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in _broken_rules(feed).items())))
    record = F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"})
    marked = raw.select(F.lit(feed).alias("feed"), "brandid", "daydate", F.array_join(reasons, ",").alias("reasons"), record.alias("record"))
    return marked.where("reasons <> ''")


def typed_sessions(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Session exports typed: times parsed, media positions as whole numbers."""
    typed = {
        "start_timestamp": parse_timestamp("start_timestamp"),
        "end_timestamp": parse_timestamp("end_timestamp"),
        "start_media_position": as_long("start_media_position"),
        "end_media_position": as_long("end_media_position"),
    }
    return _split(sessions, typed, [
        (F.col("household_id").isNull(), "missing household_id"),
        (parse_timestamp("start_timestamp").isNull(), "unparseable start_timestamp"),
        (_bad_day(), "invalid daydate"),
    ])


def typed_transactions(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payment exports typed: create_date parsed, amounts as doubles."""
    typed = {
        "create_date": parse_timestamp("create_date"),
        "catalog_price": as_double("catalog_price"),
        "paid": as_double("paid"),
    }
    return _split(transactions, typed, [
        (parse_timestamp("create_date").isNull(), "unparseable create_date"),
        (F.col("household_id").isNull(), "missing household_id"),
        (F.col("module_type").isNull(), "missing module_type"),
        (_bad_day(), "invalid daydate"),
    ])


def typed_households(households: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Household change log typed; blank rows and rows without any readable date are invalid."""
    typed = {"create_date": parse_timestamp("create_date"), "update_date": parse_timestamp("update_date")}
    blank_id = F.col("household_id").isNull() | (F.regexp_replace("household_id", r"\s", "") == F.lit(""))
    return _split(households, typed, [
        (blank_id, "blank household_id"),
        (parse_timestamp("create_date").isNull() & parse_timestamp("update_date").isNull(), "no readable date"),
    ])


def vendor_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Second vendor's documents: well-formed ones flattened to id, type and title; others quarantined."""
    meta = F.col("contentObject.metadata")
    kind = meta["objectType"]
    first_id = F.get(meta["ids"], 0)
    well_formed = first_id.isNotNull() & (
        ((kind == F.lit("tvShowEpisode")) & F.col("contentObject.tvShowEpisode").isNotNull())
        | ((kind == F.lit("video")) & F.col("contentObject.video").isNotNull())
    )
    reason = (
        F.when(first_id.isNull(), F.lit("missing id"))
        .when(~F.coalesce(kind.isin("tvShowEpisode", "video"), F.lit(False)), F.lit("unknown objectType"))
        .when(~well_formed, F.lit("missing body for objectType"))
    )
    marked = documents.withColumn("__reason", reason)
    valid = marked.where(F.col("__reason").isNull()).select(
        first_id.alias("contentid"), kind.alias("objecttype"), meta["title"].alias("title"), "brandid", "daydate"
    )
    quarantine = marked.where(F.col("__reason").isNotNull()).select(*documents.columns, F.col("__reason").alias("reason"))
    return valid, quarantine
