"""A minimal perfect hash that stores its keys, so strangers are told from members."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def hashes(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each key; the first equals Spark's ``xxhash64``."""
    return tuple(np.fromiter((xxhash.xxh64_intdigest(k, seed) for k in keys), np.uint64, len(keys)) for seed in (42, 7))


class PerfectHash:
    """Gives each of n distinct keys its own slot from 0 to n - 1 (levels of bit arrays, as in BBHash).

    A key takes the place in the first level where no other key falls on it; the rest go on to the next level. A
    key's slot is the number of places taken before its own.
    """

    SPACE = 2  # places for each key that a level meets

    def __init__(self, keys: list[bytes]):
        one, two = hashes(keys)
        rest, self.taken = np.arange(len(keys)), []
        while len(rest):
            at = self._places(one[rest], two[rest], len(self.taken), self.SPACE * len(rest))
            hits = np.bincount(at, minlength=self.SPACE * len(rest))
            self.taken.append(np.packbits(hits == 1))
            rest = rest[hits[at] > 1]
        self._count()
        slots = self._slots(one, two)
        order = np.empty(len(keys), np.int64)
        order[slots] = np.arange(len(keys))
        self.keys = pa.array(keys, pa.binary()).take(pa.array(order))

    @staticmethod
    def _places(one: np.ndarray, two: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (one + np.uint64(level + 1) * two) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _count(self) -> None:
        """Places taken before each byte of the levels, which lie one after the other."""
        bits = [np.bitwise_count(level) for level in self.taken]
        sums = np.cumsum(np.concatenate([[0], *bits]).astype(np.int64))
        starts = np.cumsum([0] + [len(level) for level in self.taken])
        self.before = [sums[a:b] for a, b in zip(starts, starts[1:])]

    def _slots(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The slot of each key, if it is a member; -1 where no level has a place for it."""
        slots, rest, met = np.full(len(one), -1), np.arange(len(one)), len(self)
        for level, (taken, before) in enumerate(zip(self.taken, self.before)):
            at = self._places(one[rest], two[rest], level, self.SPACE * met)
            byte, bit = at >> 3, (at & 7).astype(np.uint8)
            here = (taken[byte] >> (7 - bit)) & 1 == 1
            earlier = np.bitwise_count(taken[byte] >> (7 - bit)).astype(np.int64) - 1
            slots[rest[here]] = (before[byte] + earlier)[here]
            rest, met = rest[~here], met - int(np.bitwise_count(taken).sum())
        return slots

    def __len__(self) -> int:
        return sum(int(np.bitwise_count(level).sum()) for level in self.taken)

    def find(self, keys: list[bytes], one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Slots of ``keys`` with the given :func:`hashes`; -1 for those that are not members."""
        slots = self._slots(one, two)
        likely = np.flatnonzero(slots >= 0)
        stored = self.keys.take(pa.array(slots[likely]))
        same = pc.equal(stored, pa.array([keys[i] for i in likely], pa.binary())).to_numpy(zero_copy_only=False)
        slots[likely[~same.astype(bool)]] = -1
        return slots
