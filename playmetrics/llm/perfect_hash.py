"""Minimal perfect hashing: n distinct keys map to the slots 0..n-1 without a collision."""

from __future__ import annotations

import numpy as np

PER_BUCKET = 3


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; one-to-one, so distinct keys stay distinct."""
    x = np.asarray(x).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slot(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    return (mix(hashes + seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)


def build(hashes: np.ndarray) -> np.ndarray:
    """One seed per bucket of keys; ``slots`` turns them into places.

    Buckets are placed from the largest on: each takes the first seed that sends all its keys to free slots. A bucket
    of one key takes any free slot, kept as a negative number. Raises if two hashes are equal.
    """
    hashes = np.asarray(hashes, dtype=np.uint64)
    n = len(hashes)
    if n == 0:
        return np.zeros(0, np.int64)
    if len(np.unique(hashes)) < n:
        raise ValueError("keys must be distinct")
    buckets = max(1, n // PER_BUCKET)
    owner = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    sizes = np.bincount(owner, minlength=buckets)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    seeds = np.zeros(buckets, np.int64)
    taken = np.zeros(n, bool)
    by_size = np.argsort(-sizes, kind="stable")
    for bucket in by_size[sizes[by_size] > 1]:
        keys = hashes[order[starts[bucket]: starts[bucket] + sizes[bucket]]]
        first, tries = 0, 16
        while True:
            trial = np.arange(first, first + tries)
            slots = np.sort(_slot(keys[None, :], trial[:, None], n), axis=1)
            good = ~taken[slots].any(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
            if good.any():
                at = int(np.argmax(good))
                seeds[bucket] = trial[at]
                taken[slots[at]] = True
                break
            first, tries = first + tries, min(4 * tries, 4096)
    single = by_size[sizes[by_size] == 1]
    seeds[single] = -1 - np.flatnonzero(~taken)
    return seeds


def slots(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key. A key that was not in ``build`` gets the slot of another: compare what is stored there."""
    hashes = np.asarray(hashes, dtype=np.uint64)
    if n == 0 or len(hashes) == 0:
        return np.zeros(len(hashes), np.int64)
    seed = seeds[(hashes % np.uint64(len(seeds))).astype(np.int64)]
    return np.where(seed < 0, -1 - seed, _slot(hashes, np.maximum(seed, 0), n))
