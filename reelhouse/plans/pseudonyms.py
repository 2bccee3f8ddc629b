"""Copies of the household feeds in which nobody can be recognised."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that name a person, a household, a device or a payment account.
PERSONAL_IDS = ("user_id", "household_id", "household_external_id", "device_id", "device_external_id", "device_udid",
                "billing_provider_reference")
_BLOCK = 64


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under `secret`, in hex; NULL, "NA" and blank text stay as they are.

    Equal texts give equal pseudonyms in every column, feed and run with the same secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.encode(value, "utf-8")), 256)
    named = value.rlike(r"\S") & (value != "NA")
    return F.when(named, F.sha2(F.concat(outer, F.unhex(digest)), 256)).otherwise(value)


def pseudonymised(feed: DataFrame, secret: str) -> DataFrame:
    """The feed with its personal ids replaced; all other columns, and repeated rows, stay.

    The keys derived from the secret are part of the query's plan, so whoever reads the event
    log of a run could recompute pseudonyms.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    return feed.withColumns({c: pseudonym(F.col(c), secret) for c in PERSONAL_IDS if c in feed.columns})
