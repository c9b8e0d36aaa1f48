"""64-bit hashes of words and runs of words, equal in all tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd multipliers of two independent families of run hashes.
MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """A 64-bit hash per word, equal in all tasks; ``known`` is the task's memory."""
    if len(known) > 300_000:
        known.clear()
    for w in set(words).difference(known):
        known[w] = xxh3_64_intdigest(w)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int, mix: np.uint64) -> np.ndarray:
    """A hash of the ``size`` words from each position on, by doubling."""
    total, have = words * mix, 1
    result, done = None, 0
    left = size
    while left:
        if left & 1:
            if result is None:
                result = total
            else:
                n = len(words) - done - have + 1
                result = paired(result[:n], total[done : done + n], mix)
            done += have
        left >>= 1
        if left:
            n = len(words) - 2 * have + 1
            total = paired(total[: max(n, 0)], total[have : have + max(n, 0)], mix)
            have *= 2
    return result


def paired(a: np.ndarray, b: np.ndarray, mix: np.uint64) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(31))) * mix + b
    return (mixed ^ (mixed >> np.uint64(29))) * mix
