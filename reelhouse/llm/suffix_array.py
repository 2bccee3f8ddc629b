"""Suffix arrays by two-stage sorting, and the common prefixes of neighbours in them.

Only suffixes smaller than their successors are sorted directly.  The others follow from one
scan over the buckets of first characters: whenever a suffix takes its place, the longer
suffix that starts one character earlier takes the next place of its own bucket.
"""

from __future__ import annotations

import numpy as np


def _rises(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; the last one is not."""
    n = len(text)
    differs = np.append(text[:-1] != text[1:], True)
    at = np.where(differs, np.arange(n), n)
    decided = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(text[:-1] < text[1:], False)[decided]


def _refine(ranks: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Split groups of equal rank by `key`; a rank is the number of elements in smaller groups."""
    order = np.lexsort((key, ranks))
    old, key, place = ranks[order], key[order], np.arange(len(order))
    group = np.concatenate([[True], old[1:] != old[:-1]])
    part = group | np.concatenate([[True], key[1:] != key[:-1]])
    out = np.empty(len(order), np.int64)
    out[order] = old + np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
    return out


def _sort_rising(text: np.ndarray, rises: np.ndarray, depth: int) -> np.ndarray:
    """Positions of the rising suffixes in order of at least their first `depth` characters."""
    at = np.flatnonzero(rises)
    if not len(at):
        return at
    # Name the stretch from each to the next one by its characters and their kinds, six at a time.
    gap = np.append(at[1:], len(text) - 1) - at + 1
    symbols = np.concatenate([(text.astype(np.int64) + 1) * 2 + rises, np.zeros(6, np.int64)])
    packed = np.zeros(len(text), np.int64)
    for i in range(6):
        packed = packed << 10 | symbols[i : i + len(text)]
    ranks = np.zeros(len(at), np.int64)
    left, offset = np.arange(len(at)), 0
    while len(left):
        beyond = 10 * np.maximum(0, 6 - (gap[left] - offset))
        key = packed[at[left] + offset] >> beyond << beyond
        ranks[left] = _refine(ranks[left], key)
        offset += 6
        sizes = np.bincount(ranks[left])
        left = left[(gap[left] > offset) & (sizes[ranks[left]] > 1)]
    ranks += 1
    # Double the length compared until all differ or enough characters are covered.
    length = 1
    order = np.argsort(ranks, kind="stable")
    while length < depth:
        ahead = np.zeros(len(ranks), np.int64)
        ahead[:-length] = ranks[length:] if length < len(ranks) else 0
        key = ranks << 32 | ahead
        order = np.argsort(key, kind="stable")
        step = np.concatenate([[True], key[order][1:] != key[order][:-1]])
        ranks[order] = np.cumsum(step)
        if step.all():
            break
        length *= 2
    return at[order]


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in order; with `depth`, of that many characters at least.

    `text` holds small non-negative integers (up to 500).  The end counts as smallest.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    rises = _rises(text)
    direct = _sort_rising(text, rises, depth or n)
    ends = np.cumsum(np.bincount(text, minlength=1))
    out = np.empty(n, np.int64)
    counts = np.bincount(text[direct], minlength=len(ends))
    begin = np.concatenate([[0], np.cumsum(counts)])
    head = np.concatenate([[0], ends[:-1]])
    start = head.copy()
    out[head[text[-1]]] = n - 1
    head[text[-1]] += 1
    for c in np.flatnonzero(np.bincount(text)):
        scanned = start[c]
        while scanned < head[c]:  # runs of the same character follow one another
            fresh = out[scanned : head[c]]
            scanned = head[c]
            fresh = fresh[fresh > 0] - 1
            fresh = fresh[text[fresh] == c]
            out[scanned : scanned + len(fresh)] = fresh
            head[c] += len(fresh)
        out[ends[c] - counts[c] : ends[c]] = direct[begin[c] : begin[c + 1]]
        before = out[start[c] : ends[c]]
        before = before[before > 0] - 1
        before = before[text[before] > c]
        chars = text[before]
        order = np.argsort(chars, kind="stable")
        sizes = np.bincount(chars, minlength=len(ends))
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(head, sizes)
        out[place] = before[order]
        head += sizes
    return out


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each place of the suffix array the prefix shared with the place before, up to about `most`.

    Most neighbours continue those of the position before, so only ends of such stretches are compared.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    other = np.full(n, n)
    other[suffixes[1:]] = suffixes[:-1]
    padded = np.append(text, 0)
    same = (text == padded[other]) & (other < n)
    tail = np.append(other[1:] != other[:-1] + 1, True)
    tails = np.flatnonzero(tail)
    length = np.zeros(len(tails), np.int64)
    left = np.flatnonzero(other[tails] < n)
    raw = np.ascontiguousarray(np.concatenate([text.astype(np.uint16), np.full(4, 0xFFFF, np.uint16)]))
    words = np.ndarray((n + 1,), np.uint64, raw.data, strides=(2,))  # four characters from each position
    while len(left):
        a, b = tails[left] + length[left], other[tails[left]] + length[left]
        alike = (np.maximum(a, b) <= n - 4) & (length[left] < most)
        alike[alike] = words[a[alike]] == words[b[alike]]
        length[left[alike]] += 4
        done = left[~alike]
        for _ in range(3):
            a, b = tails[done] + length[done], other[tails[done]] + length[done]
            ok = np.maximum(a, b) < n
            ok[ok] = text[a[ok]] == text[b[ok]]
            done = done[ok]
            length[done] += 1
        left = left[alike]
    next_tail = np.searchsorted(tails, np.arange(n))
    at = np.where(same, n, np.arange(n))
    miss = np.minimum.accumulate(at[::-1])[::-1]
    end = tails[next_tail]
    return np.where(miss <= end, miss - np.arange(n), end - np.arange(n) + length[next_tail])[suffixes]
