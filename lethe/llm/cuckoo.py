"""A cuckoo filter: set membership in about two bytes a key, with deletion."""

from __future__ import annotations

import struct

import numpy as np

SLOTS = 4
KICKS = 500
_MIX = 0x9E3779B97F4A7C15
_HEAD = struct.Struct("<QQ")


class CuckooFilter:
    """Fingerprints of 16 bits in buckets of four. ``contains`` never misses an inserted key
    and is wrong for about one other key in 8,000. Keys are 64-bit hashes.

    A key whose two buckets are full after ``KICKS`` moves leaves a fingerprint in ``spill``,
    which is searched as well, so an overfull filter gets slower but stays right.
    """

    def __init__(self, capacity: int):
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, capacity) / (0.9 * SLOTS)))))
        self.table = np.zeros((buckets, SLOTS), np.uint16)
        self.spill: list[tuple[int, int]] = []

    def _places(self, key: int) -> tuple[int, int, int]:
        mask = len(self.table) - 1
        mark = (key >> 48) or 1
        first = key & mask
        return mark, first, first ^ self._step(mark)

    def _step(self, mark: int) -> int:
        return ((mark * _MIX & 0xFFFFFFFFFFFFFFFF) >> 20) & (len(self.table) - 1)

    def insert(self, key: int) -> None:
        mark, first, second = self._places(key)
        for at in (first, second):
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return
        at = second
        for kick in range(KICKS):
            slot = (mark + kick) % SLOTS
            moved = int(self.table[at, slot])
            self.table[at, slot] = mark
            mark, at = moved, at ^ self._step(moved)
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return
        self.spill.append((mark, min(at, at ^ self._step(mark))))

    def delete(self, key: int) -> None:
        """Remove one copy of a key that was inserted before."""
        mark, first, second = self._places(key)
        for at in (first, second):
            found = np.flatnonzero(self.table[at] == mark)
            if len(found):
                self.table[at, found[0]] = 0
                return
        if (mark, min(first, second)) in self.spill:
            self.spill.remove((mark, min(first, second)))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of the uint64 ``keys`` may have been inserted."""
        mask = np.uint64(len(self.table) - 1)
        marks = np.maximum(keys >> np.uint64(48), np.uint64(1))
        first = keys & mask
        second = first ^ ((marks * np.uint64(_MIX)) >> np.uint64(20) & mask)
        small = marks.astype(np.uint16)[:, None]
        found = (self.table[first] == small).any(axis=1) | (self.table[second] == small).any(axis=1)
        for mark, at in self.spill:
            found |= (marks == mark) & (np.minimum(first, second) == at)
        return found

    def to_bytes(self) -> bytes:
        spill = np.array(self.spill, np.uint64).tobytes()
        return _HEAD.pack(len(self.table), len(self.spill)) + spill + self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        buckets, spilled = _HEAD.unpack_from(data)
        own = cls.__new__(cls)
        end = _HEAD.size + 16 * spilled
        own.spill = [(int(a), int(b)) for a, b in np.frombuffer(data[_HEAD.size : end], np.uint64).reshape(-1, 2)]
        own.table = np.frombuffer(data[end:], np.uint16).reshape(buckets, SLOTS).copy()
        return own
