"""Keyed permutations of the numbers 0 to n-1, computed number by number.

A Feistel network permutes the numbers of an even count of bits, whatever its
round function.  Results of n or more are permuted again until they fall below n
(cycle-walking), which leaves a permutation of 0 to n-1.  No table is kept, so any
task can place any row.
"""

from __future__ import annotations

import numpy as np

from aerolake.llm.words import mixed

ROUNDS = 6


def permuted(numbers: np.ndarray, sizes, keys) -> np.ndarray:
    """Place of each number in the permutation of ``0..size-1`` chosen by its key.

    ``sizes`` and ``keys`` are single values or one per number; each number must be below its size.
    """
    values = np.array(numbers, np.uint64)
    sizes = np.broadcast_to(np.asarray(sizes, np.uint64), values.shape)
    keys = np.broadcast_to(np.asarray(keys, np.int64).astype(np.uint64), values.shape)
    half = np.maximum(np.ceil(np.log2(np.maximum(sizes, 2).astype(float)) / 2 + 1e-9), 1).astype(np.uint64)
    left = np.arange(len(values))
    while len(left):
        values[left] = _feistel(values[left], half[left], keys[left])
        left = left[values[left] >= sizes[left]]
    return values.astype(np.int64)


def _feistel(values: np.ndarray, half: np.ndarray, keys: np.ndarray) -> np.ndarray:
    mask = (np.uint64(1) << half) - np.uint64(1)
    high, low = values >> half, values & mask
    for turn in range(ROUNDS):
        high, low = low, high ^ (mixed(low + mixed(keys + np.uint64(turn))) & mask)
    return high << half | low
