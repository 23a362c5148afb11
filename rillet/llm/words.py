"""Words of raw UTF-8 text and 64-bit hashes of them and of their runs.

A word is a run of bytes without space, tab, newline, vertical tab, form feed or carriage return,
which is what ``bytes.split()`` yields.
"""

from __future__ import annotations

import numpy as np
import xxhash

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` consecutive words; empty when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * GOLDEN + hashes[i:i + n]
    return mixed(total)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased word shingles.

    With fewer words than `size` the whole sequence is the only shingle; without words the set is
    empty.
    """
    hashes = word_hashes((text or b"").lower().split())
    if len(hashes) == 0:
        return hashes
    return np.unique(run_hashes(hashes, min(size, len(hashes))))
