"""A growing hash table from integers to integers that looks up whole arrays at once."""

from __future__ import annotations

import numpy as np

MISSING = -1


class IntTable:
    """Open addressing with linear probing. Keys and values are at least 0."""

    def __init__(self, bits: int = 16):
        self._resize(bits)

    def _resize(self, bits: int) -> None:
        self.bits, self.used = bits, 0
        self.keys = np.full(1 << bits, MISSING, np.int64)
        self.values = np.full(1 << bits, MISSING, np.int32)

    def __len__(self) -> int:
        return self.used

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or ``MISSING``."""
        slots = self._slots(keys)
        there = self.keys[slots]
        out = self.values[slots]
        clash = np.flatnonzero((there != keys) & (there != MISSING))
        while clash.size:
            slots[clash] = (slots[clash] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots[clash]]
            out[clash] = self.values[slots[clash]]
            clash = clash[(there != keys[clash]) & (there != MISSING)]
        return out

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Adds distinct keys that the table does not hold yet."""
        if (self.used + len(keys)) * 2 > 1 << self.bits:
            held = self.keys != MISSING
            keys = np.concatenate([self.keys[held], keys])
            values = np.concatenate([self.values[held], values])
            self._resize(max(self.bits + 1, int(len(keys) * 2).bit_length()))
        self.used += len(keys)
        keys, values = np.asarray(keys, np.int64), np.asarray(values, np.int32)
        slots = self._slots(keys)
        while keys.size:
            free = self.keys[slots] == MISSING
            self.keys[slots[free]] = keys[free]  # of keys that want one slot, the last gets it
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], slots[~placed]
            slots = (slots + 1) & ((1 << self.bits) - 1)
