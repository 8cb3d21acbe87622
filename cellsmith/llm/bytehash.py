"""Hashes of many stretches of one byte array, from a single running sum."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: A random number for each byte value.
VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that their low bits serve as well as their high ones."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class StretchHash:
    """Hashes of data[start:end]; equal bytes give equal hashes wherever they stand."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(self.powers):
            size = 1 << int(len(data)).bit_length()
            for name, base in (("powers", BASE), ("inverses", INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(StretchHash, name, np.cumprod(table, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * self.powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes, by start."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * self.inverses[:count]
