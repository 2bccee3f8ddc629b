"""Hashes of all runs of consecutive values in an array, and sliding minima over them."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0xD6E8FEB86659FD93
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * _MIX
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD1342543DE82EF95)
    return x ^ (x >> np.uint64(29))


class RunHashes:
    """Hashes of all runs of consecutive values, from running sums of value times power."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        bits = max(16, n.bit_length())
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, bits)[:n], out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 1 << 64), bits)

    def of(self, length: int) -> np.ndarray:
        """One hash for each start of a run of `length` values."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.empty(0, np.uint64)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for the values from each start up to, but not including, its end."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.concatenate([values, np.full(-len(values) % width, values.max())]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
