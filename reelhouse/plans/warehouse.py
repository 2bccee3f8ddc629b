"""One run that builds and stores the warehouse tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans.refresh import day_key, history_horizon
from reelhouse.session import side_by_side
from reelhouse.sources.sinks import partition_manifest, replace_rows

#: Its day is when a title became available, not when something happened, so no history limit applies.
UNLIMITED = ("fact_catalogue",)


def days_of_run(rows: DataFrame, end: dt.date, months: int, start: dt.date | None = None) -> DataFrame:
    """Rows of the `months` before `end`, with `start` only those from there on."""
    rows = history_horizon(rows, end, months)
    return rows if start is None else rows.where(F.col("daydate") >= day_key(start))


def store_tables(tables: dict[str, DataFrame], store: str, end: dt.date, months: int, tenant: str | None = None,
                 start: dt.date | None = None) -> DataFrame:
    """Store each table below `store` and return its rows per tenant and day, as read back.

    Rows older than `months` before `end`, or later than it, are left out.  With `start` only
    days from there to `end` are replaced, else all; partitions that a table no longer yields
    are emptied.
    """
    def store_table(name: str) -> DataFrame:
        rows = tables[name]
        if name in UNLIMITED:
            stored = replace_rows(rows, f"{store}/{name}", tenant)
        else:
            days = () if start is None else (day_key(start), day_key(end))
            stored = replace_rows(days_of_run(rows, end, months, start), f"{store}/{name}", tenant, *days)
        return partition_manifest(stored).select(F.lit(name).alias("table_name"), "brandid", "daydate", "rows")

    return reduce(DataFrame.unionByName, side_by_side(next(iter(tables.values())).sparkSession, store_table, tables))
