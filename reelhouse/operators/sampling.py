"""Reproducible Bernoulli sampling that does not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_63 = float(2**63)


def uniform_from_row(cols: Sequence[str], seed: int) -> Column:
    """A value in [0, 1) that is a pure function of the row's values and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    # xxhash64 is a signed 64-bit value; shift it into [0, 2^64) and scale.
    return (h.cast("double") + F.lit(_TWO_63)) / F.lit(2 * _TWO_63)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability `fraction`, decided by hashing its values."""
    cols = list(key_cols or df.columns)
    return df.where(uniform_from_row(cols, seed) < F.lit(fraction))
