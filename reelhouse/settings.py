"""Run parameters shared by the warehouse jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Device family labels and their warehouse codes (devicetype).
DEVICE_TYPE_CODES = {
    "Smart Phone": 1,
    "STB": 2,
    "PC/MAC": 5,
    "Game Consoles": 6,
}

# Device brand labels and their warehouse codes (device).
DEVICE_BRAND_CODES = {
    "iPhone": 1,
    "Samsung Galaxy S": 2,
    "PC/MAC": 22,
    "XBox": 24,
    "Android": 31,
    "Kaon": 34,
}


@dataclass(frozen=True)
class Settings:
    """Parameters of one warehouse run.

    tenant: restrict every input to one brandid; None processes all tenants at once,
        keyed by brandid, which gives the same rows as one run per tenant.
    export_format: parquet, csv or json; with csv the nested feeds are JSON.
    multi_line: whether comma-separated values may hold line breaks (slower: such files
        cannot be split).
    origin: label stamped on playback and user-activity facts.
    country: country code stamped on catalogue rows.
    session_cutoff: sessions must start strictly after this instant.
    excluded_plan_text: plans whose name contains this text are not joined to sessions.
    completed_reasons: session end reasons that count as a completed viewing.
    """

    tenant: str | None = None
    export_format: str = "parquet"
    multi_line: bool = False
    origin: str = "DIALOG"
    country: str = "LK"
    session_cutoff: dt.datetime = dt.datetime(2021, 12, 20, 0, 0, 0)
    excluded_plan_text: str = "Mobile"
    completed_reasons: tuple[str, ...] = ("MEDIA_FINISHED", "TERMINATED")
    device_type_codes: dict = field(default_factory=lambda: dict(DEVICE_TYPE_CODES))
    device_brand_codes: dict = field(default_factory=lambda: dict(DEVICE_BRAND_CODES))


DEFAULT = Settings()
