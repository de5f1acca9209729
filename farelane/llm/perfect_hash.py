"""A minimal perfect hash: distinct keys get the numbers from 0 on, in about three bits each."""

from __future__ import annotations

import numpy as np

from farelane.llm.words import mix

#: Bits per key that a level starts with.
SPACE = 2
_STEP = 0x9E3779B97F4A7C15
_WORD = 64


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * _STEP & ((1 << 64) - 1))
    return mix(keys[:, 0] ^ mix(keys[:, 1] + seed)) % np.uint64(size)


class PerfectHash:
    """Levels of bits. A key belongs to the first level where no other key left over has its slot.

    Keys are rows of two unsigned 64-bit numbers. ``sizes`` holds the bits of each level
    (whole words) and ``bits`` all levels in a row; the number of a key is the count of
    bits set before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._set = np.unpackbits(bits, bitorder="little").astype(bool)
        self._before = np.append(0, np.cumsum(self._set.reshape(-1, _WORD).sum(axis=1)))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """The function of distinct ``keys``."""
        sizes, levels = [], []
        while len(keys):
            size = -(-SPACE * len(keys) // _WORD) * _WORD
            slots = _slots(keys, len(sizes), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[slots]]
        return cls(np.array(sizes, dtype=np.int64), np.concatenate(levels) if levels else np.zeros(0, dtype=np.uint8))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key. A key that the function wasn't built of gets -1 or the number of another."""
        found, left, start = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            places = _slots(keys[left], level, size).astype(np.int64) + start
            here = self._set[places]
            found[left[here]] = self._rank(places[here])
            left, start = left[~here], start + int(size)
        return found

    def _rank(self, places: np.ndarray) -> np.ndarray:
        words = places // _WORD
        inside = self._set.reshape(-1, _WORD)[words] & (np.arange(_WORD) < (places % _WORD)[:, None])
        return self._before[words] + inside.sum(axis=1)
