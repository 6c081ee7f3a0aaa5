"""Secrets in texts: known shapes, and random strings that a tokenizer vocabulary exposes.

Three shapes are always reported: values assigned to names such as ``password`` or ``token``, cloud access
keys, and long runs of hexadecimal digits.  Beyond them, a token-efficiency test looks at every long run of
key characters: common strings take few tokens of a byte-pair vocabulary, random ones take many.  A run with
few characters a token is reported as ``random`` unless it is a digest of known length, a UUID, a plain
number or a name made of words.

Positions are code points, ends exclusive.  Rows: a NULL text counts as empty and holds no secret.  Ids may
repeat or be NULL.  An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.llm.words import small_batches

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_NAMES = ("pass", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Shorter runs give too few tokens to judge.
RANDOM_LENGTH = 20
#: Random letters and digits take about 1.7 characters a token; words and names take 2.5 or more.
CHARS_PER_TOKEN = 2.1
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{RANDOM_LENGTH},}}")
_DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
_DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_NAME = re.compile(r"([A-Za-z]?[a-z]+|[A-Z]+|[0-9]{1,4})([-_/+=]+([A-Za-z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[-_/+=]*")

#: How the vocabulary splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"


@lru_cache(maxsize=2)
def load_vocabulary(rank_file: str):
    """A tiktoken encoding from a file of byte strings and their ranks."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def looks_random(run: str, vocabulary) -> bool:
    """Whether a run of key characters takes more tokens than digests, numbers and names excuse."""
    if run.isdigit() or run.isalpha() or _UUID.fullmatch(run) or _NAME.fullmatch(run):
        return False
    if len(run) in _DIGEST_LENGTHS and _DIGEST.fullmatch(run):
        return False
    if not any(c.isdigit() for c in run) and (run.islower() or run.isupper()):
        return False
    return len(run) < CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(run))


def find_secrets(text: str, vocabulary) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret in a text, by start and then by kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = list(found)
    for m in _RUN.finditer(text):
        start, end = m.span()
        if not any(s < end and start < e for _, s, e in taken) and looks_random(m[0], vocabulary):
            found.append(("random", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secret_spans(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(rank_file)
        for batch in small_batches(batches):
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t or "", vocabulary)]
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, _SPANS)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, rank_file: str, mask: str = "[secret]") -> DataFrame:
    """``doc_id`` and the text with every secret replaced by ``mask``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(rank_file)
        for batch in small_batches(batches):
            out = []
            for text in batch.column(1).to_pylist():
                parts, at = [], 0
                for _, start, end in find_secrets(text or "", vocabulary):
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = max(at, end)
                out.append(None if text is None else "".join([*parts, text[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string())], names=["doc_id", "text"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, "doc_id long, text string")
