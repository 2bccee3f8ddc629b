"""Ranking and unions.

`first_per_key` is written as `row_number() == 1`; Catalyst turns it into a
partial and final WindowGroupLimit, so each map task keeps only its best row
per key before the shuffle and a key holding a third of all rows never reaches
one task whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Iterable[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under `order` (give explicit null ordering in `order`)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, told apart from each other and from NULL by their lengths."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = (part for text in texts for part in (F.coalesce(F.octet_length(text), F.lit(-1)).cast("string"), text))
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))


def distinct_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """`columns` once for each distinct row of `df`, and `copies`, how often that row comes.

    Rows are told apart by their digest, so a task holds and shuffles only the columns asked for.
    """
    return df.groupBy(row_digest(df.columns).alias("__row"), *columns).agg(F.count(F.lit(1)).alias("copies")).drop("__row")
