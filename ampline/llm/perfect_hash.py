"""Minimal perfect hashes: every key of a fixed set gets a slot of its own, and no slot stays empty."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bits of a level for each key that it has to place.
ROOM = 2


def _hashes(keys: pa.Array) -> np.ndarray:
    """Two 64-bit hashes of each key."""
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.cast(pa.large_binary()).to_pylist()))
    return np.frombuffer(digests, ">u8").astype(np.uint64).reshape(-1, 2)


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = hashes[:, 0] + np.uint64(2 * level + 1) * hashes[:, 1]
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16)) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """Levels of bits, in which a key's slot is the number of bits set before its own; and the keys by slot.

    A key that shares its bit with another one moves on to the next level.
    """

    sizes: list[int]
    bits: np.ndarray
    keys: pa.Array

    def __post_init__(self):
        self._slot_of_bit = np.cumsum(self.bits) - 1

    @classmethod
    def of(cls, keys: pa.Array) -> PerfectHash:
        """The hash of distinct keys."""
        hashes, waiting = _hashes(keys), np.arange(len(keys))
        sizes, levels, order = [], [], []
        while waiting.size:
            size = ROOM * len(waiting) + 1
            places = _place(hashes[waiting], len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            placed = alone[places]
            order.append(waiting[placed][np.argsort(places[placed])])
            waiting = waiting[~placed]
            sizes.append(size)
            levels.append(alone)
        take = np.concatenate([*order, np.array([], np.int64)])
        return cls(sizes, np.concatenate([*levels, np.array([], bool)]), keys.take(pa.array(take)))

    def slots(self, keys: pa.Array) -> np.ndarray:
        """The slot of each key, or -1 for one that is not in the set."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        hashes, slots, waiting, start = _hashes(keys), np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            places = start + _place(hashes[waiting], level, size)
            hit = self.bits[places]
            slots[waiting[hit]] = self._slot_of_bit[places[hit]]
            waiting, start = waiting[~hit], start + size
        # A key outside the set can meet a bit too, so the stored keys decide.
        same = pc.equal(self.keys.take(pa.array(np.maximum(slots, 0))), keys.cast(self.keys.type))
        return np.where(same.to_numpy(zero_copy_only=False), slots, -1)
