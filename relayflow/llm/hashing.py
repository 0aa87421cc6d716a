"""Hashes of many slices of an array at once."""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x2545F4914F6CDD1D
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range, one to one."""
    values = values * SPREAD
    values ^= values >> np.uint64(31)
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


@functools.lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.cumprod(np.r_[1, np.full(n, BASE)].astype(np.uint64), dtype=np.uint64)
    down = np.cumprod(np.r_[1, np.full(n, pow(BASE, -1, 1 << 64))].astype(np.uint64), dtype=np.uint64)
    return up, down


class SliceHasher:
    """Hashes of slices of ``values``; equal slices have equal hashes wherever they stand.

    A slice's hash is a polynomial of its values modulo 2**64, taken from prefix sums.
    """

    def __init__(self, values: np.ndarray):
        up, self.down = _powers(1 << max(16, len(values).bit_length()))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
