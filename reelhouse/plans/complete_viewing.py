"""All viewing from both playback feeds, so that lost session exports lower no figure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import parse_timestamp
from reelhouse.operators.intervals import mark_overlapped
from reelhouse.streaming.jobs import sessions_from_events

VIEWING = ["brandid", "household_id", "device_id", "media_id", "start_time", "end_time", "watched_seconds"]


def logged_viewings(logs: DataFrame) -> DataFrame:
    """Viewings that the player's events show: each lasts from its first event to its last.

    Repeated events move neither, so they need not be found.
    """
    events = logs.where("household_id <> 'NA'").withColumn("event_time", parse_timestamp("event_timestamp"))
    found = sessions_from_events(events.where("event_time is not null"))
    return found.withColumnsRenamed({"session_start": "start_time", "session_end": "end_time"}).select(*VIEWING)


def complete_viewings(sessions: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per exported viewing, and per logged one that no exported viewing of the same
    household and title overlaps or touches.

    `sessions` are valid sessions.  `source` tells where a row comes from: session or log.
    """
    exported = sessions.withColumnsRenamed({"st": "start_time", "et": "end_time", "watch_seconds": "watched_seconds"}).select(*VIEWING)
    marked = mark_overlapped(logged_viewings(logs), exported, ["brandid", "household_id", "media_id"], "start_time", "end_time")
    lost = marked.where("not overlapped")
    return exported.select(F.lit("session").alias("source"), *VIEWING).unionByName(lost.select(F.lit("log").alias("source"), *VIEWING))
