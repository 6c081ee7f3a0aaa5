"""Repeated passages, found through super-k-mers.

A window is 50 consecutive words.  Its minimiser is the smallest hash among its eight-word runs.  Neighbouring
windows mostly share their minimiser, so they travel together as one packed string to the bucket of that
minimiser, where all windows with the same words meet.  Sorting the windows of a bucket shows the first
document of each.  A word goes when a window over it also starts in a document with a smaller id.

Minimisers that occur in one document only cannot belong to a repeated window; their text never travels.
Equal strings are combined before they travel, so a text copied a million times arrives once from each task.
A bucket with very many different strings is dealt out again by single windows.

Rows: NULL and empty texts have no words, and texts with fewer than 50 words have no window; both stay as
they are.  Rows with a NULL id neither lose words nor make others lose them.  Repeated rows with the same id
share their result.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.llm.words import SPACED, scan_texts, shingle_hashes, small_batches, text_column
from changeledger.session import new_work_dir

WINDOW = 50
MINIMISER_WORDS = 8
#: Different strings in a bucket above which its windows are dealt out one by one.
BUCKET_STRINGS = 20_000

_PROFILE = "doc_id long, text_key long, n_words long, words_sha256 string, runs array<struct<minimiser:long,start:int,windows:int>>"
_RUNS = pa.list_(pa.struct([("minimiser", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())]))
_STRING = "minimiser long, doc_id long, text_key long, start int, packed string"
_FIRST = "minimiser long, string_key long, first_window int, windows int, first_id long"


def _sha(words: bytes) -> str:
    return hashlib.sha256(words).hexdigest()


def window_minimisers(hashes: np.ndarray, window: int = WINDOW, size: int = MINIMISER_WORDS) -> np.ndarray:
    """The smallest hash of ``size`` consecutive words within each window; empty for shorter texts."""
    if len(hashes) < window:
        return np.zeros(0, np.uint64)
    smallest, width, target = shingle_hashes(hashes, size), 1, window - size + 1
    while 2 * width <= target:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    rest = target - width
    return np.minimum(smallest[:-rest], smallest[rest:]) if rest else smallest


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = text_column(batch, "text")
        counts, digests, lengths = [], [], [0]
        columns: list[list[np.ndarray]] = [[], [], []]
        for words in scan_texts(texts, SPACED):
            ends = np.append(words.origin[1:], len(words.data))
            for k in range(words.documents()):
                counts.append(int(words.first[k + 1] - words.first[k]))
                digests.append(_sha(b" ".join(words.data[words.origin[k]:ends[k]].tobytes().split())))
                smallest = window_minimisers(words.hashes[words.first[k]:words.first[k + 1]])
                starts = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1])) if len(smallest) else np.zeros(0, int)
                for column, part in zip(columns, (smallest[starts].view(np.int64), starts,
                                                  np.diff(np.append(starts, len(smallest)))), strict=True):
                    column.append(part)
                lengths.append(lengths[-1] + len(starts))
        kinds = (np.int64, np.int32, np.int32)
        flat = [pa.array(np.concatenate([np.zeros(0, t), *c]).astype(t)) for c, t in zip(columns, kinds, strict=True)]
        runs = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.StructArray.from_arrays(flat, fields=list(_RUNS.value_type)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(digests, pa.string()), runs],
                                         names=["doc_id", "text_key", "n_words", "words_sha256", "runs"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the strings of shared minimisers out of their documents, words joined by one space."""
    for batch in small_batches(batches):
        rows: list[tuple[int, int, int, int, str]] = []
        for doc_id, text_key, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = text.encode().split()
            for run in runs:
                last = run["start"] + run["windows"] + WINDOW - 1
                rows.append((run["minimiser"], doc_id, text_key, run["start"], b" ".join(words[run["start"]:last]).decode()))
        columns = zip(*rows, strict=True) if rows else ((),) * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         names=["minimiser", "doc_id", "text_key", "start", "packed"])


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches that end where a bucket ends, from batches ordered by bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(0)[-1].as_py() != keys[0]):
            yield from pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks().to_batches()
            held = []
        held.append(batch.slice(last))
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place in its string of every window of the packed strings."""
    none = np.zeros(0, np.int64)
    hashes, rows, places = [none.astype(np.uint64)], [none], [none]
    for words in scan_texts(text_column(batch, "packed"), SPACED):
        for k in range(words.documents()):
            found = shingle_hashes(words.hashes[words.first[k]:words.first[k + 1]], WINDOW)
            hashes.append(found)
            rows.append(np.full(len(found), words.row + k))
            places.append(np.arange(len(found)))
    return np.concatenate(hashes), np.concatenate(rows), np.concatenate(places)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the windows of each bucket, and tell every string which document first has each of its windows.

    Windows that no later document repeats through this string are left out.
    """
    for batch in _whole_buckets(batches):
        hashes, rows, places = _windows(batch)
        first_id, last_id = (batch.column(i).to_numpy() for i in (2, 3))
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])) if len(order) else order
        lowest = np.empty(len(order), np.int64)
        if len(order):
            lowest[order] = np.repeat(np.minimum.reduceat(first_id[rows[order]], starts), np.diff(np.append(starts, len(order))))
        useful = np.flatnonzero(lowest < last_id[rows])
        rows, places, lowest = rows[useful], places[useful], lowest[useful]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (places[1:] != places[:-1] + 1) | (lowest[1:] != lowest[:-1])
        at = np.flatnonzero(new)
        take = pa.array(rows[at])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(take), batch.column(1).take(take), pa.array(places[at].astype(np.int32)),
             pa.array(np.diff(np.append(at, len(rows))).astype(np.int32)), pa.array(lowest[at])],
            names=["minimiser", "string_key", "first_window", "windows", "first_id"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, rows, places = _windows(batch)
        take = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), *(batch.column(i).take(take) for i in range(4)), pa.array(places.astype(np.int32))],
            names=["window_key", "minimiser", "string_key", "first_id", "last_id", "first_window"])


def _first_documents(strings: DataFrame, path: str, bucket_strings: int) -> DataFrame:
    """For the windows of every string, the smallest id among all documents that have them."""
    spark = strings.sparkSession
    strings.groupBy("minimiser").count().where(F.col("count") > bucket_strings).select("minimiser").write.parquet(f"{path}/crowded")
    crowded = spark.read.parquet(f"{path}/crowded")
    counted = (strings.join(crowded, "minimiser", "left_anti").repartition("minimiser").sortWithinPartitions("minimiser")
               .mapInArrow(_count, _FIRST))
    if crowded.isEmpty():
        return counted
    (strings.join(crowded, "minimiser", "left_semi")
     .mapInArrow(_single_windows, "window_key long, minimiser long, string_key long, first_id long, last_id long, first_window int")
     .write.parquet(f"{path}/windows"))
    windows = spark.read.parquet(f"{path}/windows")
    windows.groupBy("window_key").agg(F.min("first_id").alias("lowest")).write.parquet(f"{path}/first-windows")
    dealt = (windows.join(spark.read.parquet(f"{path}/first-windows"), "window_key").where("lowest < last_id")
             .select("minimiser", "string_key", "first_window", F.lit(1).alias("windows"), F.col("lowest").alias("first_id")))
    return counted.unionByName(dealt)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        removed, kept = [], []
        for text, spans in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            words = text.encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            begins = np.array([s["begin"] for s in spans])
            ends = np.array([s["end"] for s in spans])
            np.add.at(gone, begins, 1)
            np.add.at(gone, ends, -1)
            stays = np.cumsum(gone)[:-1] == 0
            removed.append(int(len(words) - stays.sum()))
            kept.append(b" ".join([words[i] for i in np.flatnonzero(stays)]).decode())
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         names=["doc_id", "text_key", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, bucket_strings: int = BUCKET_STRINGS) -> tuple[DataFrame, DataFrame]:
    """Two tables: all documents, and those that lose words.

    The first has ``doc_id, text_key, n_words, words_sha256`` (of the words joined by one space), the second
    ``doc_id, text_key, n_removed, kept_text``.  ``text_key`` is a hash of the text, since ids may repeat.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "repeated-passages")
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) text_key", "text")
    texts.mapInArrow(_profile, _PROFILE).write.parquet(f"{path}/profiles")
    profiles = spark.read.parquet(f"{path}/profiles")

    row = ["doc_id", "text_key"]
    runs = profiles.where("doc_id is not null").select(*row, F.explode("runs").alias("run")).select(*row, "run.*")
    (runs.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
     .where("low < high").select("minimiser").write.parquet(f"{path}/shared"))
    # Merge joins throughout: the same plan at every size, and skewed partitions can be split.
    shared = (runs.join(spark.read.parquet(f"{path}/shared").hint("merge"), "minimiser")
              .groupBy(*row).agg(F.collect_list(F.struct("minimiser", "start", "windows")).alias("runs")))
    texts.join(shared.hint("merge"), row).select(*row, "text", "runs").write.parquet(f"{path}/sharing")
    sharing = spark.read.parquet(f"{path}/sharing")
    sharing.mapInArrow(_pack, _STRING).withColumn("string_key", F.xxhash64("packed")).write.parquet(f"{path}/strings")
    found = spark.read.parquet(f"{path}/strings")

    strings = found.groupBy("minimiser", "string_key", "packed").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    _first_documents(strings.select("minimiser", "string_key", "first_id", "last_id", "packed"), path, bucket_strings) \
        .write.parquet(f"{path}/first")
    begin = F.col("start") + F.col("first_window")
    spans = (found.select("minimiser", "string_key", *row, "start")
             .join(spark.read.parquet(f"{path}/first").hint("merge"), ["minimiser", "string_key"]).where("first_id < doc_id")
             .groupBy(*row).agg(F.collect_list(F.struct(begin.alias("begin"), (begin + F.col("windows") + WINDOW - 1).alias("end"))).alias("spans")))
    cut = (sharing.select(*row, "text").dropDuplicates(row).join(spans.hint("merge"), row).select(*row, "text", "spans")
           .mapInArrow(_remove, "doc_id long, text_key long, n_removed long, kept_text string"))
    return profiles.select(*row, "n_words", "words_sha256"), cut
