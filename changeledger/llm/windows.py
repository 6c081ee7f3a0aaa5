"""Windows of words that stand more than once in their own document."""

from __future__ import annotations

import numpy as np

from changeledger.llm.words import Words, mix

_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def word_counts(words: Words) -> np.ndarray:
    """Number of words of each document."""
    return np.diff(words.first)


def repeated_windows(words: Words, size: int) -> np.ndarray:
    """For every word, whether the ``size`` words from there on occur again in the same document.

    ``size`` is a power of two.  Windows are compared by 64-bit hashes and never reach into another document.
    """
    n = len(words.hashes)
    found = np.zeros(n, bool)
    if n < size:
        return found
    counts = word_counts(words)
    document = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    window, width = words.hashes + document * _SPREAD, 1
    while width < size:  # two windows of half the width make one
        left = window[:-width] * _SPREAD
        left ^= left >> np.uint64(29)
        window = mix(left + window[width:])
        width *= 2
    inside = np.arange(len(window)) + size <= words.first[1:][document[:len(window)].astype(np.int64)]
    ordered = np.sort(window[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        at = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
        found[:len(window)] = inside & (twice[at] == window)
    return found


def covered(starts: np.ndarray, size: int) -> np.ndarray:
    """For every word, whether a marked window of ``size`` words contains it."""
    edges = np.zeros(len(starts) + size, np.int32)
    edges[:len(starts)] += starts
    edges[size:] -= starts
    return np.cumsum(edges[:len(starts)]) > 0
