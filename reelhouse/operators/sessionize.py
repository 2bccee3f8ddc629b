"""Gap-based sessionization that never sorts a whole key in one task.

Events of a key are ordered within (key, day) slices and reduced there to runs: sessions as
the day alone shows them.  Only a day's first and last run can belong to a session that goes on
past midnight, so only these are ordered across days.  A key holding a third of all events is
therefore spread over as many tasks as it has days, and each event is shuffled once.

RANGE frames over the event instant make events at the same instant share one answer, so
results do not depend on how ties happen to be ordered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import epoch_micros


def _last_rows(rows: DataFrame, window: WindowSpec, group: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """The last row of each `group`, whose last column rises along `window`, with the group's `sums`.

    `__next` is that column's next value, NULL at the window's end.
    """
    rows = rows.withColumn("__next", F.lead(group[-1]).over(window))
    rows = rows.withColumns({name: F.sum(name).over(Window.partitionBy(*group)) for name in sums})
    return rows.where(F.col("__next").isNull() | (F.col("__next") != F.col(group[-1])))


def sessionize(events: DataFrame, keys: Sequence[str], time_col: str, starts_session: Column,
               gap_seconds: int, sums: Mapping[str, Column]) -> DataFrame:
    """One row per session: the keys, `first_us` and `last_us` of its events, and `sums` over them.

    A session starts at a key's first event, at every event where `starts_session` holds,
    and after a silence longer than `gap_seconds`.  NULL keys equal each other; times must
    not be NULL.
    """
    keys, gap = list(keys), F.lit(gap_seconds * 1_000_000)
    ev = events.select(
        *keys, epoch_micros(time_col).alias("last_us"), F.to_date(F.col(time_col)).alias("__day"),
        F.coalesce(starts_session, F.lit(False)).alias("__starts"), *(c.alias(name) for name, c in sums.items()),
    )
    silent = F.col("__previous").isNull() | (F.col("last_us") - F.col("__previous") > gap)
    in_day = Window.partitionBy(*keys, "__day").orderBy("last_us")
    upto = in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("__previous", F.max("last_us").over(in_day.rangeBetween(Window.unboundedPreceding, -1)))
    ev = ev.withColumns({
        "__run": F.max(F.when(silent | F.col("__starts"), F.col("last_us"))).over(upto),
        "__day_first": F.min("last_us").over(upto),
        "__day_starts": F.max(F.col("__previous").isNull() & F.col("__starts")).over(upto),
    })
    runs = _last_rows(ev, in_day, [*keys, "__day", "__run"], list(sums))
    later = F.col("__run") > F.col("__day_first")
    # A run between others of its day is a session of its own; the others share NULL.
    runs = runs.withColumns({"__between": F.when(later & F.col("__next").isNotNull(), F.col("__run")),
                             "__starts": later | F.col("__day_starts")})
    across = Window.partitionBy(*keys, "__between").orderBy("__run")
    runs = runs.withColumn("__previous", F.lag("last_us").over(across))
    silent = F.col("__previous").isNull() | (F.col("__run") - F.col("__previous") > gap)
    runs = runs.withColumn("first_us", F.max(F.when(silent | F.col("__starts"), F.col("__run"))).over(across))
    return _last_rows(runs, across, [*keys, "__between", "first_us"], list(sums)).select(*keys, "first_us", "last_us", *sums)
