"""Recompression of word sequences into symbols that equal passages share.

A round joins each run of one symbol, and each pair of neighbours whose first
symbol is on the left side and whose second is on the right side of the
alphabet; a hash with the round's number decides the sides. What comes out is
named by its content, so equal passages get equal symbols everywhere, except
near their ends, where a symbol depends on words outside. Every symbol therefore
carries its reach: the words that decided it. A symbol whose reach lies inside a
passage appears wherever that passage does.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lethe.llm.words import Words, mix, powers

ROUNDS = 5
_A, _B = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)
_SIDES = mix(np.arange(ROUNDS, dtype=np.uint64))


@dataclass
class Level:
    """Symbols after a round: their names, texts, and reaches in words."""

    names: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray


def levels(names: np.ndarray, text: np.ndarray) -> list[Level]:
    """The symbols after each round; ``text[i]`` numbers the text of word ``i``."""
    at = np.arange(len(names))
    out = [Level(names, text, at, at + 1)]
    for number in range(ROUNDS):
        old = out[-1]
        n = len(old.names)
        # Runs of one symbol inside one text.
        new = np.append(True, (old.names[1:] != old.names[:-1]) | (old.text[1:] != old.text[:-1]))
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, n)).astype(np.uint64)
        base, own = old.names[first], old.text[first]
        runs = np.where(length > 1, mix(base * _A + length), base)
        # Neighbours, left side before right side. The side is that of the repeated symbol.
        right = (mix(base ^ _SIDES[number]) & np.uint64(1)).astype(bool)
        joined = np.append(~right[:-1] & right[1:] & (own[1:] == own[:-1]), False)
        follows = np.append(False, joined[:-1])
        start = np.flatnonzero(~follows)
        pair = joined[start]
        last = start + pair
        found = np.where(pair, mix(runs[start] * _A + runs[last] * _B), runs[start])
        # A symbol's ends are decided by the old symbols next to it.
        before = np.maximum(first[start] - 1, 0)
        after = np.minimum(np.append(first, n)[last + 1], n - 1)
        low = np.where(first[start] > 0, old.low[before], -1)
        high = np.where(np.append(first, n)[last + 1] < n, old.high[after], len(names) + 1)
        out.append(Level(found, own[start], low, high))
    return out


def span_names(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Names of the word sequences ``[low, high)``."""
    up, down = powers(1 << max(20, len(names).bit_length()))
    sums = np.zeros(len(names) + 1, np.uint64)
    np.cumsum(names * up[: len(names)], out=sums[1:])
    return mix((sums[high] - sums[low]) * down[low] + (high - low).astype(np.uint64))


def _least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of ``values[first..last]`` for each pair of positions, last included."""
    span = last - first + 1
    power = np.frexp(span)[1] - 1
    out = np.empty(len(first), np.uint64)
    table = values
    for k in range(int(power.max()) + 1 if len(power) else 0):
        own = power == k
        out[own] = np.minimum(table[first[own]], table[last[own] - (1 << k) + 1])
        if len(table) > 1 << k:
            table = np.minimum(table[: len(table) - (1 << k)], table[1 << k :])
    return out


@dataclass
class Windows:
    """All runs of ``size`` words inside one text: first words, texts, anchors, names."""

    start: np.ndarray
    text: np.ndarray
    anchor: np.ndarray
    name: np.ndarray


def windows_of(words: Words, size: int) -> Windows:
    """Every window with an anchor: the name of the reach of one of its symbols.

    The anchor is the smallest such name on the highest level that has any
    inside the window, so equal windows have equal anchors. A window whose every
    reach leaves it is its own anchor.
    """
    counts = np.diff(words.at)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(max(0, len(text) - size + 1))
    start = start[text[start] == text[start + size - 1]] if len(start) else start
    name = span_names(words.names, start, start + size)
    anchor = name.copy()
    open_ = np.arange(len(start))
    for level in reversed(levels(words.names, text)[1:]) if len(start) else ():
        inside = np.flatnonzero((level.low >= 0) & (level.high <= len(text)) & (level.high - level.low <= size))
        if not len(inside):
            continue
        low, high = level.low[inside], level.high[inside]
        names = span_names(words.names, low, high)
        at = start[open_]
        # Reaches start and end in the order of their symbols.
        first = np.searchsorted(low, at, "left")
        last = np.searchsorted(high, at + size, "right") - 1
        has = first <= last
        anchor[open_[has]] = _least(names, first[has], last[has])
        open_ = open_[~has]
    return Windows(start, text[start] if len(start) else start, anchor, name)
