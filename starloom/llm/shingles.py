"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

from starloom.llm.rolling_hash import hash_between, mix, prefix_hashes

SIZE = 5
# ASCII capitals in lower case; all other bytes as they are.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_IS_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_NEXT = np.uint64(0xBF58476D1CE4E5B9)


def shingle_hashes(text: str | None, size: int = SIZE) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``size`` words.

    A text with fewer words is one shingle; without any word it has none.
    """
    if not text:
        return np.empty(0, dtype=np.uint64)
    data = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.diff(inside)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(start):
        return np.empty(0, dtype=np.uint64)
    found = hash_between(prefix_hashes(data), start, end)
    n = min(size, len(found))
    total = np.full(len(found) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        total = total * _NEXT + found[k:len(found) - n + 1 + k]
    return np.unique(mix(total))
