"""Incremental refresh of warehouse tables and history bounds.

Export day is not event day, and first-row windows need all history, so a refresh always
computes from the full feed and filters the *output* to the event days being replaced.
Only the run's tenant and day range change in the stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import day_key_to_date
from reelhouse.sources.sinks import replace_rows


def day_key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def refresh_days(new_rows: DataFrame, table: str, tenant: str, start: dt.date, end: dt.date,
                 window_days: int = 0) -> DataFrame:
    """Replace `tenant`'s event days in [start - window_days, end] of the stored table.

    `new_rows` is the tenant's table built from all input; rows outside the range are
    ignored.  Days in range that now have no rows end up empty.  Other tenants and days stay
    as they were, and running the refresh again changes nothing.  Returns the stored table.
    """
    return replace_rows(new_rows, table, tenant, day_key(start - dt.timedelta(days=window_days)), day_key(end))


def history_horizon(table: DataFrame, end: dt.date, months: int = 24) -> DataFrame:
    """Rows whose daydate lies from `end` minus `months` calendar months through `end`.

    A read-side filter on the partition column, so the scan prunes partitions; nothing is
    deleted from storage.
    """
    first = F.add_months(F.lit(end), -months)
    day = day_key_to_date("daydate")
    return table.where(F.col("daydate").isNotNull() & (day >= first) & (day <= F.lit(end)))
