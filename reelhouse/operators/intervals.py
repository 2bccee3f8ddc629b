"""Interval operators: merging into islands, peak overlap and overlap with others, written with windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_overlap(df: DataFrame, keys: Sequence[str], start: str, end: str, payload: str | None = None) -> DataFrame:
    """Per key: the greatest number of [start, end) intervals covering one instant.

    A sweep over +1/-1 events (ends sort before starts at the same instant, so touching
    intervals do not overlap).  Returns keys, `peak`, `peak_at` (the first instant reaching
    the peak) and, when `payload` is given, `peak_payloads`: distinct payload values among
    the intervals covering `peak_at`.  Every step is a window over the same partitioning,
    so the whole operator costs one shuffle.
    """
    cols = [*keys, F.col(start).alias("__s"), F.col(end).alias("__e")]
    cols.append((F.col(payload) if payload else F.lit(None)).alias("__p"))
    # One pass over the intervals emits both sweep events.
    edges = F.explode(F.array(
        F.struct(F.col("__s").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("__e").alias("t"), F.lit(-1).alias("d")),
    ))
    ev = df.select(*cols).select("*", edges.alias("__ev")).select(
        *keys, F.col("__ev.t").alias("__t"), F.col("__ev.d").alias("__d"), "__s", "__e", "__p"
    )
    group = Window.partitionBy(*keys)
    sweep = group.orderBy("__t", "__d").rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumn("__open", F.sum("__d").over(sweep))
    ev = ev.withColumn("peak", F.max("__open").over(group))
    ev = ev.withColumn("peak_at", F.min(F.when(F.col("__open") == F.col("peak"), F.col("__t"))).over(group))
    covering = (F.col("__d") == 1) & (F.col("__s") <= F.col("peak_at")) & (F.col("__e") > F.col("peak_at"))
    ev = ev.withColumn("peak_payloads", F.size(F.collect_set(F.when(covering, F.col("__p"))).over(group)))
    first = ev.withColumn("__rn", F.row_number().over(group.orderBy("__t", "__d"))).where(F.col("__rn") == 1)
    return first.select(*keys, "peak", "peak_at", *(["peak_payloads"] if payload else []))


def island_starts(df: DataFrame, keys: Sequence[str], start: str, end: str, slice_days: int = 31) -> DataFrame:
    """Each [start, end) date interval (with all its columns) plus `island_start`: the first
    day of its island of overlapping or touching intervals.

    A sweep of +1/-1 events ordered within (key, time slice): a start that finds no interval
    open opens an island.  The open count and the latest island start are carried into each
    slice from per-slice summaries (a few rows per key and slice), so a key holding a third
    of all intervals is spread over as many tasks as it has slices.  At equal days starts
    sort before ends, so touching intervals join one island.  Start events carry the
    interval's columns, so no join back to the input is needed.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    edges = F.explode(F.array(
        F.struct(F.col(start).alias("d"), F.lit(1).alias("delta")),
        F.struct(F.col(end).alias("d"), F.lit(-1).alias("delta")),
    ))
    ev = df.select(*keys, *payload, edges.alias("__e")).select(
        *keys, *payload, F.col("__e.d").alias("__d"), F.col("__e.delta").alias("__delta")
    ).withColumn("__slice", F.floor(F.unix_date(F.col("__d")) / F.lit(slice_days)))
    by_slice = Window.partitionBy(*keys).orderBy("__slice")
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    net = ev.groupBy(*keys, "__slice").agg(F.sum("__delta").alias("__net"))
    net = net.withColumn("__open_in", F.coalesce(F.sum("__net").over(before), F.lit(0)))
    ev = _join_slice(ev, net, keys, ["__open_in"])
    local = Window.partitionBy(*keys, "__slice").orderBy(F.col("__d"), F.col("__delta").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    ev = ev.withColumn("__open", F.col("__open_in") + F.sum("__delta").over(local))
    ev = ev.withColumn("__opens", (F.col("__delta") == 1) & (F.col("__open") - F.col("__delta") == 0))
    ev = ev.withColumn("__local_start", F.max(F.when(F.col("__opens"), F.col("__d"))).over(local))
    last = ev.groupBy(*keys, "__slice").agg(F.max(F.when(F.col("__opens"), F.col("__d"))).alias("__last_open"))
    last = last.withColumn("__carried", F.max("__last_open").over(before))
    ev = _join_slice(ev, last, keys, ["__carried"])
    return ev.where(F.col("__delta") == 1).select(
        *keys, *payload, F.coalesce(F.col("__local_start"), F.col("__carried")).alias("island_start")
    )


def mark_overlapped(df: DataFrame, others: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Add `overlapped`: whether an interval of `others` with equal keys shares an instant with the row's.

    Both inputs have the keys and the time columns `start` and `end`; touching is enough, and
    NULL keys equal nothing.  An interval is overlapped if, among those begun by its end, the
    latest end is not before its start.  That is a running maximum, so intervals never meet in
    pairs.  It runs within (key, day) slices, with the maximum of earlier days carried in.
    """
    keys = list(keys)
    asked = df.withColumns({"__at": F.col(end), "__reach": F.lit(None).cast(df.schema[end].dataType), "__asked": F.lit(True)})
    given = others.select(*keys, F.col(start).alias("__at"), F.col(end).alias("__reach"))
    ev = asked.unionByName(given, allowMissingColumns=True).withColumn("__slice", F.to_date("__at"))
    days = ev.groupBy(*keys, "__slice").agg(F.max("__reach").alias("__reach"))
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    # Most days have no earlier one that carries anything in, and need not be joined.
    days = days.select(*keys, "__slice", F.max("__reach").over(earlier).alias("__carried")).where("__carried is not null")
    so_far = Window.partitionBy(*keys, "__slice").orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("__latest", F.max("__reach").over(so_far)).where("__asked")
    reach = F.greatest("__latest", "__carried")
    named = F.lit(True)
    for k in keys:
        named &= F.col(k).isNotNull()
    return _join_slice(ev, days, keys, ["__carried"]).select(
        *df.columns, (named & F.coalesce(reach >= F.col(start), F.lit(False))).alias("overlapped"))


def _join_slice(rows: DataFrame, summary: DataFrame, keys: Sequence[str], take: Sequence[str]) -> DataFrame:
    renamed = summary.select(*[F.col(k).alias(f"__j{i}") for i, k in enumerate(keys)],
                             F.col("__slice").alias("__jslice"), *take)
    cond = F.col("__slice") == F.col("__jslice")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"__j{i}"))
    return rows.join(renamed, cond, "left").drop(*[f"__j{i}" for i in range(len(keys))], "__jslice")
