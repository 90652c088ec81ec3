"""Words and word shingles of many texts at once, as 64-bit names.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Equal words get equal names on every machine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_NAMES = np.random.default_rng(20250101).integers(1, 2**63, 256, np.uint64)
_LOWER_NAMES = _BYTE_NAMES.copy()
_LOWER_NAMES[65:91] = _BYTE_NAMES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(2)
def powers(n: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i < n; ``base`` is odd."""
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass
class Words:
    """Word names of a run of texts; text ``i`` owns ``names[at[i]:at[i + 1]]``.

    ``starts`` and ``ends`` are byte positions in ``data``, the joined texts.
    """

    names: np.ndarray
    at: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray


def words_of(texts: list[str], fold_case: bool = False) -> Words:
    """Words of each text; ``fold_case`` reads A-Z as a-z."""
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n" + b"\n".join(coded) + b"\n"
    raw = np.frombuffer(data, np.uint8)
    blank = _SPACE[raw]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    bounds = np.cumsum([1, *(len(c) + 1 for c in coded)])
    table = _LOWER_NAMES if fold_case else _BYTE_NAMES
    names = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = powers(1 << max(20, (high - low).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[raw[low:high]] * up[: high - low], out=sums[1:])
        names[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return Words(mix(names + (ends - starts).astype(np.uint64)), np.searchsorted(starts, bounds), data, starts, ends)


def shingle_names(names: np.ndarray, k: int) -> np.ndarray:
    """Names of all runs of ``k`` consecutive words; of the whole sequence as
    one when it has fewer words; none for no words."""
    if not len(names):
        return names
    k = min(k, len(names))
    total = np.full(len(names) - k + 1, k, np.uint64)
    for j in range(k):
        total *= np.uint64(_BASE)
        total += names[j : len(names) - k + 1 + j]
        total ^= total >> np.uint64(29)
    return mix(total)
