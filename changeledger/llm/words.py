"""Words of whole Arrow text columns as NumPy arrays: where they lie and a 64-bit hash of each.

The functions work on the UTF-8 bytes of many documents at once.  Every byte that can separate words is
ASCII, so no character is ever cut.  Hashes are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; bounds the working memory, whatever the length of a text.
BLOCK_BYTES = 1 << 20
#: Bytes of text handed out as one ``Words`` (more if a single text is longer).
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15 | 3


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK_BYTES, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 2**64))


class Alphabet:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self.codes = mix(codes + np.uint64(0x1234567))


#: Words are what stands between blanks, tabs and line breaks.
SPACED = Alphabet(b" \t\n\x0b\x0c\r", fold_case=False)
SPACED_FOLDED = Alphabet(b" \t\n\x0b\x0c\r", fold_case=True)
#: Words are letters, digits and anything beyond ASCII.
ALPHANUMERIC_FOLDED = Alphabet(
    bytes(b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha())), fold_case=True)


@dataclass
class Words:
    """The words of some consecutive documents.

    ``first[i]:first[i + 1]`` are the words of document ``row + i`` of the column; ``starts`` and ``ends``
    are byte positions in ``data``, and ``origin[i]`` is where that document begins.
    """

    row: int
    data: np.ndarray
    origin: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def documents(self) -> int:
        return len(self.first) - 1


def _scan(data: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in bytes that end with a separator."""
    inside = alphabet.inside[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    if len(starts) and (ends - starts).max() >= BLOCK_BYTES:
        # A word longer than a block: hash words one by one, in pieces.
        hashes = np.array([_long_hash(data[s:e], alphabet) for s, e in zip(starts, ends, strict=True)], np.uint64)
        return starts, ends, mix(hashes)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        part = data[low:ends[to - 1]]
        np.cumsum(alphabet.codes[part] * _POWERS[:len(part)], out=sums[1:len(part) + 1])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[e] - sums[s]) * _INVERSES[s]
        at = to
    return starts, ends, mix(hashes)


def _long_hash(word: np.ndarray, alphabet: Alphabet) -> int:
    total, scale = 0, 1
    for low in range(0, len(word), BLOCK_BYTES):
        part = word[low:low + BLOCK_BYTES]
        total += scale * int(np.sum(alphabet.codes[part] * _POWERS[:len(part)], dtype=np.uint64))
        scale = scale * int(_POWERS[-1]) * _BASE % 2**64
    return total % 2**64


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time, so that a worker holds little text and what it makes of it."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A string column with NULL read as the empty text."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(name)).cast(pa.large_string()), "")


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some whole texts at a time: number of the first, their bytes with a line break after each, and starts."""
    if not len(texts):
        return
    joined = pc.binary_join_element_wise(texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type))
    if isinstance(joined, pa.ChunkedArray):
        joined = joined.combine_chunks()
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, data[offsets[row]:offsets[to]], offsets[row:to] - offsets[row]
        row = to


def scan_texts(texts: pa.Array, alphabet: Alphabet) -> Iterator[Words]:
    """The words of every text, some whole documents at a time."""
    for row, data, origin in text_slices(texts):
        starts, ends, hashes = _scan(data, alphabet)
        yield Words(row, data, origin, starts, ends, hashes, np.searchsorted(starts, np.append(origin, len(data))))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; shorter sequences are one shingle, none is empty."""
    n = len(hashes)
    if not n:
        return hashes
    width = min(size, n)
    out = hashes[:n - width + 1].copy()
    for k in range(1, width):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
        out += hashes[k:n - width + 1 + k]
    return mix(out + np.uint64(width))
