"""Benchmark passages in training texts, found by an FM-index of each shard.

A shard is a few megabytes of neighbouring documents.  Its words are numbered by the vocabulary of the
benchmark, and everything else is a gap that no phrase can cross.  The index is the Burrows-Wheeler transform
of those numbers with a wavelet matrix for ranks.  All phrases are searched backwards at once, and sampled
suffix positions tell where they occur.  Overlapping occurrences merge into spans to remove.

A phrase is a window of ``window`` consecutive words of an item; an item with fewer words is one phrase.
Words are runs of letters, digits and characters beyond ASCII, with A-Z as a-z.

Rows: NULL and empty texts have no words and hold no phrase; items without words match nothing.  Repeated
items count once by their id, and a NULL item id reads as the empty string.  Repeated documents are each
reported.  An empty table of documents gives an empty result, an empty benchmark no hits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.llm.words import ALPHANUMERIC_FOLDED, Words, scan_texts, small_batches, text_column
from changeledger.session import new_work_dir

#: Words in a phrase.
WINDOW = 10
#: Benchmark text that one pass over the documents searches; a larger benchmark takes more passes.
BENCHMARK_BYTES = 16 << 20
#: Every so many positions of a shard keep their place in it.
SAMPLE_EVERY = 8

_HITS = "row long, doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class WaveletMatrix:
    """Ranks of symbols in a sequence: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        self.bits = max(1, int(size - 1).bit_length())
        for shift in reversed(range(self.bits)):
            ones = (symbols >> shift) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((shift, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        low = np.zeros_like(position)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            position = np.where(one, zeros + ones[position], position - ones[position])
        return position - low


class FMIndex:
    """Search in a sequence of symbols; symbol 0 is a gap that no pattern contains."""

    def __init__(self, symbols: np.ndarray, size: int, sample_every: int = SAMPLE_EVERY):
        order = _suffixes(symbols)
        before = symbols[order - 1]  # position 0 is always a gap
        self.ranks = WaveletMatrix(before, size)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))])
        # A walk to the left ends at a sampled place or behind a gap.
        self.sampled = (order % sample_every == 0) | (before == 0)
        self.places = np.where(self.sampled, order, -1)
        self.before = before

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of all patterns (rows of equal length), from their last symbol to the first."""
        low = self.first[patterns[:, -1]].copy()
        high = self.first[patterns[:, -1] + 1].copy()
        for k in range(patterns.shape[1] - 2, -1, -1):
            live = np.flatnonzero(low < high)
            if not len(live):
                break
            symbol = patterns[live, k]
            low[live] = self.first[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.ranks.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of some rows of the sorted suffixes."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[rows])):
            symbol = self.before[rows[walking]]
            rows[walking] = self.first[symbol] + self.ranks.rank(symbol, rows[walking])
            steps[walking] += 1
        return self.places[rows] + steps


def _suffixes(symbols: np.ndarray) -> np.ndarray:
    """The order of all suffixes, each compared up to its first gap, by prefix doubling."""
    n = len(symbols)
    gaps = symbols == 0
    # Gaps are told apart by position, so the comparison of two suffixes ends there.
    rank = np.where(gaps, np.cumsum(gaps) - 1, symbols.astype(np.int64) + gaps.sum())
    width = 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:n - width] = rank[width:] + 1
        _, fresh = np.unique(rank * (max(n, int(rank.max())) + 2) + ahead, return_inverse=True)
        rank = fresh.astype(np.int64)
        if rank.max() == n - 1:
            order = np.empty(n, np.int64)
            order[rank] = np.arange(n)
            return order
        width *= 2


@dataclass
class Phrases:
    """The phrases of some benchmark items, over a vocabulary sorted by word hash."""

    vocabulary: np.ndarray
    #: For each length, the phrases as rows of word numbers, and the items that hold each.
    by_length: list[tuple[np.ndarray, list[list[int]]]]
    item_ids: list[str]

    @staticmethod
    def of(items: list[tuple[str, str | None]], window: int = WINDOW) -> Phrases:
        ids = sorted({i for i, _ in items})
        number = {i: k for k, i in enumerate(ids)}
        rows = [(number[i], t) for i, t in items]
        hashes: list[tuple[int, np.ndarray]] = []
        for words in scan_texts(pa.array([t or "" for _, t in rows], pa.large_string()), ALPHANUMERIC_FOLDED):
            for k in range(words.documents()):
                hashes.append((rows[words.row + k][0], words.hashes[words.first[k]:words.first[k + 1]]))
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h in hashes)]))
        found: dict[int, dict[tuple, set[int]]] = {}
        for item, h in hashes:
            codes = np.searchsorted(vocabulary, h) + 1
            width = min(window, len(codes))
            for start in range(len(codes) - width + 1 if width else 0):
                found.setdefault(width, {}).setdefault(tuple(codes[start:start + width]), set()).add(item)
        return Phrases(vocabulary, [(np.array(list(p), np.int64), [sorted(x) for x in p.values()])
                                    for _, p in sorted(found.items())], ids)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1, and 0 for words that no item holds."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        # Most words are foreign; a bitmap of hash prefixes settles nearly all of them.
        seen = np.zeros(1 << 20, bool)
        seen[self.vocabulary >> np.uint64(44)] = True
        codes = np.zeros(len(hashes), np.int64)
        likely = np.flatnonzero(seen[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes[likely]
        codes[likely[known]] = at[known] + 1
        return codes


def _index_shard(words: Words, phrases: Phrases) -> tuple[FMIndex, np.ndarray] | None:
    """Index the runs of benchmark words that are long enough for a phrase.

    Also returns the word position of every indexed symbol.
    """
    shortest = min((p.shape[1] for p, _ in phrases.by_length), default=0)
    codes = phrases.number(words.hashes)
    if not shortest or not codes.any():
        return None
    # A run ends at a foreign word and at the end of a document.
    starts_document = np.zeros(len(codes) + 1, bool)
    starts_document[words.first] = True
    breaks = np.concatenate([[True], (codes[1:] == 0) != (codes[:-1] == 0)]) | starts_document[:-1]
    run_starts = np.flatnonzero(breaks)
    lengths = np.diff(np.append(run_starts, len(codes)))
    good = (codes[run_starts] != 0) & (lengths >= shortest)
    run_starts, lengths = run_starts[good], lengths[good]
    if not len(run_starts):
        return None
    # Lay the runs one after another with a gap before each.
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    positions = np.full(offsets[-1], -1, np.int64)
    inside = np.ones(offsets[-1], bool)
    inside[offsets[:-1]] = False
    positions[inside] = np.repeat(run_starts - np.concatenate([[0], np.cumsum(lengths)])[:-1], lengths) + np.arange(lengths.sum())
    symbols = np.where(inside, codes[positions], 0)
    return FMIndex(symbols, len(phrases.vocabulary) + 1), positions


def find_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and item of every occurrence in a shard."""
    none = np.zeros(0, np.int64)
    shard = _index_shard(words, phrases)
    if shard is None:
        return none, none, none
    index, positions = shard
    starts, widths, items = [none], [none], [none]
    for patterns, holders in phrases.by_length:
        low, high = index.search(patterns)
        for p in np.flatnonzero(low < high):
            places = positions[index.locate(np.arange(low[p], high[p]))]
            for item in holders[p]:
                starts.append(places)
                widths.append(np.full(len(places), patterns.shape[1]))
                items.append(np.full(len(places), item))
    return np.concatenate(starts), np.concatenate(widths), np.concatenate(items)


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist(), strict=True)):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _searcher(shared):
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in small_batches(batches):
            texts = text_column(batch, "text")
            n_words = np.zeros(len(texts), np.int64)
            spans: list[list] = [[] for _ in range(len(texts))]
            items: list[list] = [[] for _ in range(len(texts))]
            for words in scan_texts(texts, ALPHANUMERIC_FOLDED):
                n_words[words.row:words.row + words.documents()] = np.diff(words.first)
                starts, widths, found = find_phrases(words, phrases)
                owner = np.searchsorted(words.first, starts, side="right") - 1
                for doc in np.unique(owner):
                    mine = owner == doc
                    begin = starts[mine] - words.first[doc]
                    spans[words.row + doc] = _merged(begin, begin + widths[mine])
                    items[words.row + doc] = [phrases.item_ids[i] for i in np.unique(found[mine])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_words), pa.array(spans, spans_type), pa.array(items, pa.list_(pa.string()))],
                names=["row", "doc_id", "n_words", "spans", "items"])

    return search


def merge_spans(spans: Column) -> Column:
    """Overlapping and touching spans of an array as one each."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"), add)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   benchmark_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """Where documents hold benchmark phrases: ``doc_id, n_words, spans, items``.

    ``spans`` are word positions, ends exclusive.  The phrases go to every task, so their size is checked
    first: a benchmark above ``benchmark_bytes`` is searched in several passes, whose results are merged by row.
    """
    spark = docs.sparkSession
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / benchmark_bytes))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    if passes > 1:  # stored, so that a row has the same number in every pass
        path = f"{new_work_dir(spark, 'numbered-texts')}/texts"
        texts.write.parquet(path)
        texts = spark.read.parquet(path)
    found = []
    for k in range(passes):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        phrases = Phrases.of([(r["item_id"], r["text"]) for r in block.collect()], window)
        found.append(texts.mapInArrow(_searcher(spark.sparkContext.broadcast(phrases)), _HITS))
    if passes == 1:
        return found[0].drop("row")
    merged = found[0]
    for other in found[1:]:
        merged = merged.unionByName(other)
    return merged.groupBy("row", "doc_id", "n_words").agg(
        merge_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).drop("row")


def remove_phrases(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without those that hold a benchmark phrase; all columns stay.

    Every row is judged by its text, named by a hash, so ids may be NULL or repeat.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaking = benchmark_hits(texts, benchmark, window).where(F.size("spans") > 0).select(F.col("doc_id").alias("leaking_text")).distinct()
    return docs.join(leaking, F.xxhash64(docs["text"]) == leaking["leaking_text"], "left_anti")
