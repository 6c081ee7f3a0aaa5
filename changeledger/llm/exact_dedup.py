"""Exact duplicates by an extendible-hash index kept in shared files.

A text's key is a 64-bit hash.  A directory maps the leading bits of keys to buckets: it doubles until no
bucket holds more than its share, and only overfull buckets split.  Every bucket has one owner task, which
goes through its keys in order; different texts with the same key form a chain and are told apart byte by
byte.  Copies within an input partition are combined before they travel, so a text that fills a third of
the corpus reaches its owner as a few rows.

Rows: a NULL text counts as empty, and empty texts are equal.  Of equal texts the row with the largest id
stays; NULL ids are the smallest.  Repeated rows with the same id are copies of each other that are all
reported as kept, since the id stays.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.llm.words import small_batches
from changeledger.session import new_work_dir

#: Different keys in a bucket before it splits.
BUCKET_KEYS = 4_096
#: Buckets of an index, about.  Beyond that many times ``BUCKET_KEYS``, buckets grow instead of the directory.
MOST_BUCKETS = 1 << 16
#: Leading bits by which keys are counted; the driver gets one count for each of their patterns at most.
MOST_BITS = 20
#: Bytes of different texts that a task holds while it combines copies.
COMBINE_BYTES = 32 << 20

_POSTING = "bucket int, hash_key long, body string, top_id long, copies long"
_ENTRY = "bucket int, hash_key long, chain int, text_sha256 string, keep_id long, group_size long"


def build_directory(cells: dict[int, int], depth: int, bucket_keys: int) -> np.ndarray:
    """The bucket of every leading bit pattern of a key.

    ``cells`` counts keys by their first ``depth`` bits.  Starting from one bucket, overfull buckets split on
    their next bit; the directory is as deep as the deepest bucket.  Returns an array of 2**g bucket numbers.
    """
    counts = np.zeros(1 << depth, np.int64)
    for cell, n in cells.items():
        counts[cell] = n
    sums = np.concatenate([[0], np.cumsum(counts)])
    leaves, open_buckets = [], [(0, 0)]
    while open_buckets:
        prefix, bits = open_buckets.pop()
        width = 1 << (depth - bits)
        if bits < depth and sums[(prefix + 1) * width] - sums[prefix * width] > bucket_keys:
            open_buckets += [(2 * prefix + 1, bits + 1), (2 * prefix, bits + 1)]
        else:
            leaves.append((prefix, bits))
    deepest = max(bits for _, bits in leaves)
    return np.concatenate([np.full(1 << (deepest - bits), number, np.int32)
                           for number, (_, bits) in enumerate(leaves)])


def _directory(keys: DataFrame, bucket_keys: int) -> np.ndarray:
    """Count the stored keys by leading bits, more bits each time a single cell is still overfull."""
    total = keys.count()
    bucket_keys = max(bucket_keys, math.ceil(total / MOST_BUCKETS))
    depth = max(1, math.ceil(math.log2(max(total, 1) / bucket_keys)) + 3)
    while True:
        cell = F.shiftrightunsigned("hash_key", 64 - depth)
        cells = {r["cell"]: r["count"] for r in keys.groupBy(cell.alias("cell")).count().collect()}
        if max(cells.values(), default=0) <= bucket_keys or depth >= MOST_BITS:
            return build_directory(cells, depth, bucket_keys)
        depth += 1


def _combiner(directory: np.ndarray):
    bits = int(math.log2(len(directory)))

    def rows(held: dict) -> pa.RecordBatch:
        keys = np.array([key for key, _ in held], np.int64)
        prefixes = keys.view(np.uint64) >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.int64)
        tops, copies = [v[0] for v in held.values()], [v[1] for v in held.values()]
        return pa.RecordBatch.from_arrays(
            [pa.array(directory[prefixes.astype(np.int64)]), pa.array(keys), pa.array([body for _, body in held], pa.string()),
             pa.array(tops, pa.int64()), pa.array(copies, pa.int64())],
            names=["bucket", "hash_key", "body", "top_id", "copies"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, str], list] = {}
        size = 0
        for batch in small_batches(batches):
            columns = (batch.column(i).to_pylist() for i in range(3))
            for doc_id, key, body in zip(*columns, strict=True):
                found = held.get((key, body))
                if found is None:
                    held[key, body] = [doc_id, 1]
                    size += len(body)
                    if size >= COMBINE_BYTES:
                        yield rows(held)
                        held, size = {}, 0
                else:
                    found[1] += 1
                    if doc_id is not None and (found[0] is None or doc_id > found[0]):
                        found[0] = doc_id
        if held:
            yield rows(held)

    return combine


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the postings of some buckets, which come in the order of their keys."""
    chain: dict[str, list] = {}
    current = None
    out: list[tuple] = []

    def close() -> None:
        for place, (body, (top, copies)) in enumerate(chain.items()):
            out.append((*current, place, hashlib.sha256(body.encode()).hexdigest(), top, copies))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
        names = ["bucket", "hash_key", "chain", "text_sha256", "keep_id", "group_size"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    for batch in batches:
        columns = [batch.column(i).to_pylist() for i in range(5)]
        for bucket, key, body, top, copies in zip(*columns, strict=True):
            if (bucket, key) != current:
                if current is not None:
                    close()
                chain, current = {}, (bucket, key)
            found = chain.get(body)  # equal hash first, then equal bytes
            if found is None:
                chain[body] = [top, copies]
            else:
                found[1] += copies
                if top is not None and (found[0] is None or top > found[0]):
                    found[0] = top
        if len(out) >= 10_000:
            yield batch_of(out)
            out.clear()
    if current is not None:
        close()
    if out:
        yield batch_of(out)


def build_index(docs: DataFrame, path: str, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Write the index of all texts of ``docs`` to ``path`` and return its entries.

    Entries hold ``bucket, hash_key, chain, text_sha256, keep_id, group_size``: one for each different text.
    """
    spark = docs.sparkSession
    body = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(body).alias("hash_key"), body.alias("body"))
    keyed.select("hash_key").distinct().write.parquet(f"{path}/keys")
    directory = _directory(spark.read.parquet(f"{path}/keys"), bucket_keys)
    (keyed.mapInArrow(_combiner(directory), _POSTING)
     .repartition("bucket").sortWithinPartitions("bucket", "hash_key")
     .mapInArrow(_own, _ENTRY)
     .write.parquet(f"{path}/entries"))
    return spark.read.parquet(f"{path}/entries")


def exact_duplicates(docs: DataFrame, bucket_keys: int = BUCKET_KEYS, index_path: str | None = None) -> DataFrame:
    """For every row: the id that stays for its text, the number of copies, and whether this row stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    entries = build_index(docs, index_path or new_work_dir(docs.sparkSession, "text-index"), bucket_keys)
    body = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(body).alias("hash_key"), F.sha2(body, 256).alias("text_sha256"))
    return (rows.join(entries.drop("bucket", "chain"), ["hash_key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
