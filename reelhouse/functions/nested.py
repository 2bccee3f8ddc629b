"""Lookups inside nested catalogue documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def meta_value(meta: Column, name: str) -> Column:
    """First value text of the first metadata entry whose name is exactly `name`.

    `meta` is an array of struct<_name, container array<struct<value struct<_VALUE>>>>.
    Later entries of the same name are ignored; an absent entry or value gives NULL.
    """
    hit = F.get(F.filter(meta, lambda m: m["_name"] == F.lit(name)), 0)
    return F.get(hit["container"], 0)["value"]["_VALUE"]


def first_element(arr: Column) -> Column:
    """First element of an array; NULL when the array is NULL or empty."""
    return F.get(arr, 0)
