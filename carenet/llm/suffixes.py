"""Sort suffixes of a byte buffer by comparing hashes.

Prefix sums of a polynomial give the hash of any stretch of the buffer in
constant time, so a binary search finds how far two suffixes agree, and one
comparison costs the logarithm of the depth.  It is left out where the
hashes of all bytes are equal.  A merge sort built on it runs
over all groups of suffixes at once: each pass merges neighbouring runs by
finding every suffix's rank in the other run.
"""

from __future__ import annotations

import numpy as np

from carenet.llm.recurring import powers

VALUES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Suffixes:
    """Suffixes of ``buffer`` (bytes as numbers), compared on their first ``depth`` bytes."""

    def __init__(self, buffer: np.ndarray, depth: int):
        self.buffer = np.append(buffer, np.zeros(depth + 1, np.uint8))
        self.depth = depth
        n = len(self.buffer)
        up, self.inverses = powers(n + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(VALUES[self.buffer] * up[:n]))

    def whole(self, a: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Hashes of the stretches of ``size`` bytes from ``a``."""
        return (self.sums[a + size] - self.sums[a]) * self.inverses[a]

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common, ``depth`` at most."""
        common, step = np.zeros(len(a), np.int64), 1 << (self.depth.bit_length() - 1)
        base_a, base_b, unit_a, unit_b = self.sums[a], self.sums[b], self.inverses[a], self.inverses[b]
        while step:
            to = np.minimum(common + step, self.depth)
            same = (self.sums[a + to] - base_a) * unit_a == (self.sums[b + to] - base_b) * unit_b
            common = np.where(same, to, common)
            step //= 2
        return common

    def leading(self, a: np.ndarray) -> np.ndarray:
        """The first 8 bytes of the suffixes as numbers in the same order, to sort by before the rest; 0 if fewer count."""
        if self.depth < 8:
            return np.zeros(len(a), np.uint64)
        return np.ndarray(len(self.buffer) - 7, ">u8", self.buffer, strides=(1,))[a].astype(np.uint64)

    def order(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The order of the suffixes at ``starts`` within each group; ``groups`` must be sorted. Equal ones keep their order."""
        n, whole = len(starts), self.whole(starts, self.depth)

        def before(i, j):
            """Whether suffix i comes before suffix j; of equal ones neither does."""
            out, differ = np.zeros(len(i), bool), np.flatnonzero(whole[i] != whole[j])
            a, b = starts[i[differ]], starts[j[differ]]
            common = self.agree(a, b)
            out[differ] = self.buffer[a + common] < self.buffer[b + common]
            return out

        first = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if n else np.zeros(0, np.int64)
        sizes = np.diff(np.append(first, n))
        begin, size = np.repeat(first, sizes), np.repeat(sizes, sizes)
        place = np.arange(n) - begin
        order, level = np.arange(n), 0
        while len(slots := np.flatnonzero(size > (width := 1 << level))):  # smaller groups are in order
            # Neighbouring runs are merged unless the second starts where the first ends, or later.
            second = slots[place[slots] & (2 * width - 1) == width]
            merge = np.zeros(n, bool)
            merge[second - width] = before(order[second], order[second - 1])
            slots = slots[merge[slots - (place[slots] & (2 * width - 1))]]
            run, inside, start, mine = place[slots] >> level, place[slots] & (width - 1), begin[slots], order[slots]
            other = run ^ 1
            at = start + other * width
            high = np.clip(size[slots] - other * width, 0, width)
            low = np.zeros(len(slots), np.int64)
            active = np.arange(len(slots))
            while len(active):
                middle = (low[active] + high[active]) // 2
                own, met, right = mine[active], order[at[active] + middle], run[active] % 2 == 1
                passed = before(np.where(right, own, met), np.where(right, met, own)) ^ right  # equal ones keep their order
                low[active] = np.where(passed, middle + 1, low[active])
                high[active] = np.where(passed, high[active], middle)
                active = active[low[active] < high[active]]
            merged = order.copy()
            merged[start + np.minimum(run, other) * width + inside + low] = mine
            order, level = merged, level + 1
        return order

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the suffixes agree on all ``depth`` bytes: by hash, then by the bytes themselves."""
        same = self.agree(a, b) >= self.depth
        at = np.flatnonzero(same)
        size = 8 if self.depth >= 8 else 1  # bytes compared at a time
        parts = np.ndarray(len(self.buffer) - size + 1, f"u{size}", self.buffer, strides=(1,))
        for k in [*range(0, self.depth - size, size), self.depth - size]:
            at = at[parts[a[at] + k] == parts[b[at] + k]]
        same[:] = False
        same[at] = True
        return same
