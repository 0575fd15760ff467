"""Sorting stretches of a text by prefix hashes.

Polynomial hashes of all prefixes give the hash of any stretch in constant time, and a
binary search over them the length two stretches have in common. A mergesort with this
comparison sorts many groups side by side. Stretches that come out equal are compared
byte by byte at the end, so a hash collision cannot join different ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@lru_cache(maxsize=2)
def _powers(base: np.uint64, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, dtype=np.uint64), np.full(size, base, dtype=np.uint64)]))


class PrefixHashes:
    """Hashes of every stretch of ``text`` (an array of bytes)."""

    def __init__(self, text: np.ndarray):
        self.text = np.concatenate([text, np.zeros(1, dtype=np.uint8)])
        size = 1 << len(text).bit_length()  # few different sizes, so that powers are reused
        terms = (text.astype(np.uint64) + np.uint64(1)) * _powers(_INVERSE, size)[:len(text)]
        self._sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.add.accumulate(terms)])
        self._shift = _powers(_BASE, size)

    def common(self, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        """How many bytes the stretches at ``a`` and ``b`` share, ``size`` at most."""
        from_a, from_b, shift_a, shift_b = self._sums[a], self._sums[b], self._shift[a], self._shift[b]
        out = np.full(len(a), size, dtype=np.int64)
        rest = np.flatnonzero((self._sums[a + size] - from_a) * shift_a != (self._sums[b + size] - from_b) * shift_b)
        if not len(rest):
            return out
        a, b, from_a, from_b, shift_a, shift_b = (v[rest] for v in (a, b, from_a, from_b, shift_a, shift_b))
        low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), size - 1, dtype=np.int64)
        for _ in range(int(size - 1).bit_length()):
            middle = (low + high + 1) // 2
            same = (self._sums[a + middle] - from_a) * shift_a == (self._sums[b + middle] - from_b) * shift_b
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        out[rest] = low
        return out

    def whole(self, starts: np.ndarray, size: int) -> np.ndarray:
        """The hash of each stretch of ``size`` bytes, the same wherever it stands."""
        return (self._sums[starts + size] - self._sums[starts]) * self._shift[starts]

    def start_keys(self, starts: np.ndarray) -> np.ndarray:
        """The first eight bytes of each stretch as one number."""
        key = np.zeros(len(starts), dtype=np.uint64)
        for i in range(8):
            key = key << np.uint64(8) | self.text[starts + i]
        return key

    def before(self, a: np.ndarray, b: np.ndarray, size: int, ties: np.ndarray) -> np.ndarray:
        """Whether the stretch at ``a`` sorts before that at ``b``; ``ties`` for equal ones."""
        shared = self.common(a, b, size)
        return np.where(shared == size, ties, self.text[a + shared % size] < self.text[b + shared % size])


def sort_groups(hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorts stretches within their group: the order, and a class number of equal stretches.

    ``groups`` must be sorted. The classes number the sorted stretches from 0.
    """
    n = len(starts)
    order = np.arange(n)
    first = np.concatenate([[True], groups[1:] != groups[:-1]]) if n else np.zeros(0, dtype=bool)
    begin = np.flatnonzero(first)[np.cumsum(first) - 1] if n else order
    length = np.diff(np.append(np.flatnonzero(first), n))[np.cumsum(first) - 1] if n else order
    width = 1
    while n and width < length.max():
        at = np.flatnonzero(length > width)  # places in groups that are not one run yet
        local = at - begin[at]
        run = local // width
        other = (run ^ 1) * width  # the run each place merges with
        low = np.minimum(other, length[at])
        floor, high = low.copy(), np.minimum(other + width, length[at])
        later = run % 2 == 1
        mine = starts[order[at]]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            theirs = starts[order[begin[at[open_]] + middle]]
            # Of equal stretches those of the left run come first, which keeps the sort stable.
            right = hashes.before(theirs, mine[open_], size, later[open_])
            low[open_] = np.where(right, middle + 1, low[open_])
            high[open_] = np.where(right, high[open_], middle)
        place = begin[at] + (run // 2) * 2 * width + (local - run * width) + (low - floor)
        merged = order.copy()
        merged[place] = order[at]
        order, width = merged, 2 * width
    new = np.ones(n, dtype=bool)
    if n > 1:
        a, b = starts[order[:-1]], starts[order[1:]]
        same = np.flatnonzero((groups[1:] == groups[:-1]) & (hashes.common(a, b, size) == size))
        for part in np.array_split(same, len(same) // 100_000 + 1):  # verified byte by byte
            reach = np.arange(size)
            equal = (hashes.text[a[part][:, None] + reach] == hashes.text[b[part][:, None] + reach]).all(axis=1)
            new[part[equal] + 1] = False
    return order, np.cumsum(new) - 1
