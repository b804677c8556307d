"""Vectorised 64-bit hashing: strings inside one flat array, and lookups by hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class RangeHash:
    """Hashes of any ranges of an integer array, each in constant time.

    A range's hash depends on its content alone, not on where it lies.
    """

    def __init__(self, codes: np.ndarray) -> None:
        scattered = mix(codes.astype(np.uint64) + np.uint64(1)) * _powers(BASE, codes.size)
        self.sums = np.zeros(codes.size + 1, np.uint64)
        np.cumsum(scattered, out=self.sums[1:])
        self.back = _powers(INVERSE, codes.size + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]

    def windows(self, width: int, stop: int) -> np.ndarray:
        """Hashes of all ranges of ``width`` items that end at or before ``stop``, in order."""
        last = stop + 1 - width
        return (self.sums[width : stop + 1] - self.sums[:last]) * self.back[:last]


def text_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    data = values.buffers()[2]
    chars = np.frombuffer(data, np.uint8)[: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return RangeHash(chars).of(offsets[:-1], offsets[1:])


class HashIndex:
    """Places of known 64-bit keys: an open hash table searched for many keys at once."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(10, (4 * keys.size).bit_length())
        self.shift, self.size = np.uint64(64 - bits), 1 << bits
        self.keys, self.places = np.zeros(self.size, np.uint64), np.full(self.size, -1, np.int32)
        for place, (key, slot) in enumerate(zip(keys.tolist(), self._slots(keys).tolist(), strict=True)):
            while self.places[slot] >= 0:
                slot = (slot + 1) % self.size
            self.keys[slot], self.places[slot] = key, place

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(BASE)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in the list given at the start, or -1."""
        slots = self._slots(keys)
        places = self.places[slots]
        going = np.flatnonzero((places >= 0) & (self.keys[slots] != keys))
        places[going] = -1
        while going.size:
            slots[going] = (slots[going] + 1) % self.size
            found = self.places[slots[going]]
            same = self.keys[slots[going]] == keys[going]
            places[going[same & (found >= 0)]] = found[same & (found >= 0)]
            going = going[~same & (found >= 0)]
        return places
