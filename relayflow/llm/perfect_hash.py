"""Minimal perfect hashing of 64-bit keys: n keys get the places 0 to n - 1, without gaps.

Keys fall into small buckets.  Each bucket, largest first, gets the first number under
which its keys fall on free places; buckets of one key take the places left over.
Only one number for each bucket is stored.  Keys that were not hashed get some place
as well, so a reader compares what is stored there.
"""

from __future__ import annotations

import numpy as np

from relayflow.llm.hashing import SPREAD, scramble

#: Keys for each bucket, on average.
BUCKET = 3
#: Numbers tried at once.
TRIES = np.arange(64, dtype=np.int64)


def places(keys: np.ndarray, numbers: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Where keys fall under their buckets' numbers; a negative number names the place itself."""
    mixed = scramble(keys + (numbers + 1).astype(np.uint64) * SPREAD)
    return np.where(numbers < 0, -numbers - 1, (mixed % np.asarray(size, np.uint64)).astype(np.int64))


def n_buckets(size):
    return size // BUCKET + 1


def build(keys: np.ndarray) -> np.ndarray:
    """The numbers of all buckets for some distinct keys."""
    size = len(keys)
    numbers, free = np.zeros(n_buckets(size), np.int64), np.ones(size, bool)
    if len(np.unique(keys)) < size:
        raise ValueError("keys must be distinct")
    bucket = (keys % np.uint64(len(numbers))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    counts = np.bincount(bucket, minlength=len(numbers))
    starts = np.cumsum(counts) - counts
    by_size = np.argsort(-counts, kind="stable")
    for b in by_size[counts[by_size] > 1]:
        own = keys[order[starts[b]:starts[b] + counts[b]]]
        first = 0
        while True:
            tried = np.sort(places(own[None, :], (first + TRIES)[:, None], size), axis=1)
            good = free[tried].all(axis=1) & (tried[:, 1:] != tried[:, :-1]).all(axis=1)
            if good.any():
                break
            first += len(TRIES)
        numbers[b] = first + good.argmax()
        free[tried[good.argmax()]] = False
    numbers[counts == 1] = -np.flatnonzero(free) - 1
    return numbers
