"""Hashes of words and other byte spans of many documents at once, with NumPy.

A span's hash depends on its bytes alone, not on where it lies or what surrounds
it, so it names the same word in every batch, task and run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from stridelake.llm.utf8 import RUN_BYTES, runs

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers; different numbers stay different."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n + 1, base)
    p[0] = 1
    return np.cumprod(p)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``: a polynomial in a fixed base that begins anew at each start."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values))[:-1])))
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(values))[starts] + (ends - starts).astype(np.uint64))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of hashes."""
    return mix(left * _BASE + right)


def edges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, none of which crosses a document's end."""
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    before[cuts] = False
    after[cuts - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def pieces(text: np.ndarray, offsets: np.ndarray, inside: Callable[[np.ndarray], np.ndarray],
           limit: int = RUN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Offsets that also cut documents over ``limit`` bytes between words, and the document of each piece.

    ``inside`` tells which bytes belong to words. A word longer than ``limit`` stays whole.
    """
    cuts = [offsets]
    for row in np.flatnonzero(np.diff(offsets) > limit):
        at, end = int(offsets[row]) + limit, int(offsets[row + 1])
        while at < end:
            gap = np.flatnonzero(~inside(text[at:min(at + limit, end)]))
            if len(gap):
                cuts.append([at + int(gap[0])])
                at = cuts[-1][0]
            at += limit
    found = np.sort(np.concatenate(cuts)) if len(cuts) > 1 else offsets
    return found, np.searchsorted(offsets, found[:-1], side="right") - 1 if len(cuts) > 1 else np.arange(len(offsets) - 1)


def word_runs(text: np.ndarray, offsets: np.ndarray, inside: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Document, hash, start and end of every word, in order, for one run of bounded size after the other."""
    at, owner = pieces(text, offsets, inside)
    for i, j in runs(at):
        part, near = text[at[i]:at[j]], at[i:j + 1] - at[i]
        starts, ends = edges(inside(part), near)
        yield owner[i + np.searchsorted(near, starts, side="right") - 1], span_hashes(part, starts, ends), starts + at[i], ends + at[i]


def all_words(text: np.ndarray, offsets: np.ndarray, inside: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash, start and end of every word of all documents."""
    none = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(none, *word_runs(text, offsets, inside))))
