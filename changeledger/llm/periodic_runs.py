"""Runs of periodic text: stretches that repeat the same words over and over.

A run is a stretch of words with smallest period q, at least three periods and ``LEAST_WORDS`` long, that no
neighbouring word extends.  Collapsing a run keeps its first period only.

Runs are found from a document's suffixes.  Suffixes are put into classes by the length of their common prefix
(LCP), longest first, with a union-find whose classes are ordered sets of positions.  Two positions that become
neighbours in a class when it is made at length l, and lie at most l apart, begin a periodic stretch: their
distance is its period, and it ends l words after the second.  The first position found for a period and an end
is where the run begins.  A run of the required length shows as a common prefix of 16 words at least.  So only
documents where 16 words in a row occur twice are searched, and classes with shorter prefixes are never made.

Documents are independent, so they need no shuffle, whatever their sources or copies.  Words are compared by
64-bit hashes.  Rows: NULL and empty texts have no words.  Ids may repeat or be NULL.  An empty table gives an
empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changeledger.llm.windows import repeated_windows, word_counts
from changeledger.llm.words import SPACED, scan_texts, small_batches, text_column

#: Shorter runs do not count; neither do runs of fewer than ``LEAST_PERIODS``.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words that two suffixes of a run share at least: 24 - q for periods up to 8, and 2 q from there on.
LEAST_PREFIX = 16

_COLLAPSED = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


class OrderedPositions:
    """A set of positions that finds the neighbours of a new one; kept in short sorted blocks."""

    BLOCK = 512

    def __init__(self, position: int):
        self.blocks, self.last, self.size = [[position]], [position], 1

    def __iter__(self) -> Iterator[int]:
        for block in self.blocks:
            yield from block

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Add a position that is not in the set; return the ones before and after it."""
        at = min(bisect_left(self.last, position), len(self.blocks) - 1)
        block = self.blocks[at]
        k = bisect_left(block, position)
        before = block[k - 1] if k else self.last[at - 1] if at else None
        after = block[k] if k < len(block) else None  # only the last block can end before the position
        insort(block, position)
        self.last[at] = block[-1]
        self.size += 1
        if len(block) > self.BLOCK:
            half = len(block) // 2
            self.blocks[at:at + 1] = [block[:half], block[half:]]
            self.last[at:at + 1] = [block[half - 1], block[-1]]
        return before, after


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a sequence in order, and the common prefix of each with the one before it."""
    n = len(words)
    levels = [np.unique(words, return_inverse=True)[1] + 1]  # classes of 1, 2, 4, ... words from each position
    width = 1
    while width < n and levels[-1].max() < n:
        after = np.zeros(n, np.int64)
        after[:n - width] = levels[-1][width:]
        levels.append(np.unique(levels[-1] * (n + 1) + after, return_inverse=True)[1] + 1)
        width *= 2
    order = np.argsort(levels[-1], kind="stable")
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        level = np.append(levels[k], 0)  # no class stands for the end of the text
        same = (level[left] == level[right]) & (left < n) & (right < n)
        common[1:][same] += 1 << k
        left, right = np.minimum(left + same * (1 << k), n), np.minimum(right + same * (1 << k), n)
    return order, common


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a sequence of word hashes, by start and then by period."""
    order, common = suffix_order(words)
    joins = np.flatnonzero(common >= LEAST_PREFIX)
    joins = joins[np.argsort(-common[joins], kind="stable")]
    suffixes, prefixes = order.tolist(), common[joins].tolist()
    parent = {int(k): int(k) for k in np.union1d(joins, joins - 1)}
    classes = {k: OrderedPositions(suffixes[k]) for k in parent}
    starts: dict[tuple[int, int], int] = {}

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    def seed(first: int, second: int, prefix: int) -> None:
        period = second - first
        if prefix + period >= max(LEAST_WORDS, LEAST_PERIODS * period):
            key = (period, second + prefix)
            starts[key] = min(first, starts.get(key, first))

    for k, prefix in zip(joins.tolist(), prefixes, strict=True):
        small, large = sorted((root(k - 1), root(k)), key=lambda r: classes[r].size)
        into = classes[large]
        joining = list(classes.pop(small))
        # Two positions that come from the same class are no new neighbours.
        for previous, position, following in zip([None, *joining[:-1]], joining, [*joining[1:], None], strict=True):
            before, after = into.add(position)
            if before is not None and before != previous:
                seed(before, position, prefix)
            if after is not None and (following is None or after < following):
                seed(position, after, prefix)
        parent[small] = large
    return sorted((start, end - start, period) for (period, end), start in starts.items())


def surplus_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """For every word, whether it lies in a run behind that run's first period."""
    edges = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:n]) > 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row's number of words, its runs, and the words left when each run keeps one period.

    Words left are joined by one space.
    """
    run = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, runs, texts = [], [], []
            for words in scan_texts(text_column(batch, "text"), SPACED):
                suspects = np.concatenate([[0], np.cumsum(repeated_windows(words, LEAST_PREFIX))])[words.first]
                counts += word_counts(words).tolist()
                ends = np.append(words.origin[1:], len(words.data))
                for k in range(words.documents()):
                    low, high = words.first[k], words.first[k + 1]
                    found = find_runs(words.hashes[low:high]) if suspects[k + 1] > suspects[k] else []
                    kept = words.data[words.origin[k]:ends[k]].tobytes().split()
                    if found:
                        gone = surplus_words(high - low, found)
                        kept = [w for w, out in zip(kept, gone, strict=True) if not out]
                    runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
                    texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, run), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "text"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(collapse, _COLLAPSED)
