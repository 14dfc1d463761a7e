"""A cuckoo filter: a compact set of 64-bit hashes that supports removal."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; every hash may lie in either of two buckets.

    ``contains`` never misses a hash that was added and not removed; it is wrong about a
    foreign hash with a probability of about 8 / 65536.  Only hashes that were added may be
    removed.  The table doubles when it is full: ``add`` then returns False and the owner
    builds a larger filter from its exact records.
    """

    def __init__(self, buckets: int):
        self.table = [0] * (buckets * SLOTS)
        self.mask = buckets - 1

    @classmethod
    def of(cls, hashes: list[int]) -> CuckooFilter:
        """A filter of the given distinct hashes, about half to four fifths full."""
        buckets = 1 << max(1, (int(len(hashes) / SLOTS / 0.8)).bit_length())
        while True:
            made = cls(buckets)
            if all(map(made.add, hashes)):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        made = cls(1)
        made.table = np.frombuffer(data, dtype="<u2").tolist()
        made.mask = len(made.table) // SLOTS - 1
        return made

    def to_bytes(self) -> bytes:
        return np.array(self.table, dtype="<u2").tobytes()

    def _places(self, h: int) -> tuple[int, int, int]:
        mark = h & 0xFFFF or 1
        home = (h >> 16) & self.mask
        return mark, home, home ^ (mark * 0x5BD1E995 & self.mask)

    def _put(self, bucket: int, mark: int) -> bool:
        for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if not self.table[slot]:
                self.table[slot] = mark
                return True
        return False

    def add(self, h: int) -> bool:
        mark, home, other = self._places(h)
        if self._put(home, mark) or self._put(other, mark):
            return True
        bucket = other
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + move % SLOTS
            mark, self.table[slot] = self.table[slot], mark
            bucket ^= mark * 0x5BD1E995 & self.mask
            if self._put(bucket, mark):
                return True
        return False

    def remove(self, h: int) -> bool:
        mark, home, other = self._places(h)
        for bucket in (home, other):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.table[slot] == mark:
                    self.table[slot] = 0
                    return True
        return False


def contains(data: bytes, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes a filter in bytes may hold."""
    table = np.frombuffer(data, dtype="<u2").reshape(-1, SLOTS)
    mask = np.uint64(len(table) - 1)
    mark = hashes & np.uint64(0xFFFF)
    mark[mark == 0] = 1
    home = (hashes >> np.uint64(16)) & mask
    other = home ^ (mark * np.uint64(0x5BD1E995) & mask)
    mark = mark.astype(np.uint16)[:, None]
    return (table[home] == mark).any(axis=1) | (table[other] == mark).any(axis=1)
