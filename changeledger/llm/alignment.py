"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both vocabularies cut the same bytes.  Where tokens of both end at the same byte, the text falls into groups,
the smallest stretches that both encode with whole tokens.  Two tokens are linked if they share a group, and a
pair of ids counts once for each document that links it.

Documents with the same text have the same tokens.  So rows are shuffled by their full text, each distinct
text is encoded and aligned once, and its pairs count as often as the text occurs.  The measures of a text then
go back to the rows that hold it.  Ids of the pairs that most documents share are looked up from a broadcast
table of at most ``BROADCAST_PAIRS`` rows, other pairs through a shuffle.

Rows: NULL and empty texts have no tokens, nor have texts that a vocabulary does not give back byte for byte
(one that merges spaces, for example).  Ids may repeat or be NULL.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.llm.secrets import load_vocabulary
from changeledger.llm.words import small_batches
from changeledger.session import new_work_dir

#: Pairs of ids in the broadcast table at most, the most frequent first.
BROADCAST_PAIRS = 500_000
#: Texts that make up more than one in so many rows are looked up from a broadcast table; there are fewer than that.
FREQUENT_TEXTS = 5000
#: Groups with more links than this are reduced to distinct ids before they are multiplied out.
LINKS_AT_ONCE = 4096

_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, a array<int>, b array<int>, links array<long>"


class Vocabulary:
    """Bytes of every id, and how ids are written in a list of groups."""

    def __init__(self, encode, tokens: list[bytes], last: str):
        self.encode, self.tokens = encode, tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.written = np.array([[f"{i},", f"{i}{last}"] for i in range(len(tokens))], object)


@lru_cache(maxsize=1)
def vocabularies(rank_file: str, piece_file: str) -> tuple[Vocabulary, Vocabulary]:
    """The byte-level vocabulary of a rank file and the pieces of a sentencepiece model."""
    import sentencepiece

    ranks = load_vocabulary(rank_file)
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)

    def piece_bytes(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    ranked = [ranks.decode_single_token_bytes(i) for i in range(ranks.n_vocab)]
    return (Vocabulary(lambda text: ranks.encode_ordinary(" " + text), ranked, "|"),
            Vocabulary(lambda text: pieces.encode(text, num_threads=1), [piece_bytes(i) for i in range(len(pieces))], ";"))


def _product(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of the ids of one large group, and how often each is linked."""
    (a, times_a), (b, times_b) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    return (a[:, None] << 32 | b).ravel(), np.outer(times_a, times_b).ravel()


def align(a: np.ndarray, b: np.ndarray, first: Vocabulary, second: Vocabulary) -> tuple:
    """Counts of tokens, groups and links, the groups as text, and the distinct pairs with their links."""
    ends_a, ends_b = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])
    shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
    size_a, size_b = np.bincount(group_a), np.bincount(group_b)
    start_a, start_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b

    # In the written list, a group's tokens of the first vocabulary stand before those of the second.
    written = np.empty(len(a) + len(b), object)
    written[np.arange(len(a)) + start_b[group_a]] = first.written[a, (np.append(group_a[1:], -1) != group_a).astype(int)]
    written[np.arange(len(b)) + (start_a + size_a)[group_b]] = second.written[b, (np.append(group_b[1:], -1) != group_b).astype(int)]

    links = size_a * size_b
    large = links > LINKS_AT_ONCE
    times = np.where(large, 0, size_b)[group_a]  # partners of each token
    partner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(start_b[group_a], times)
    pairs, counts = [np.repeat(a, times) << 32 | b[partner]], [np.ones(len(partner), np.int64)]
    for g in np.flatnonzero(large):
        more, n = _product(a[start_a[g]:start_a[g] + size_a[g]], b[start_b[g]:start_b[g] + size_b[g]])
        pairs.append(more)
        counts.append(n)
    distinct, which = np.unique(np.concatenate(pairs), return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, which, np.concatenate(counts))
    return len(a), len(b), len(shared), int(links.sum()), "".join(written.tolist())[:-1], distinct >> 32, distinct & 0xFFFFFFFF, totals


def aligned_texts(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Every distinct text's digest, number of ``copies``, counts, ``groups`` and linked pairs.

    ``groups`` lists the ids like ``a1,a2|b1;a3|b2,b3``; ``a``, ``b`` and ``links`` are the distinct pairs.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).groupBy("text").agg(F.count("*").alias("copies"))
    nothing = (0, 0, 0, 0, "", [], [], [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = vocabularies(rank_file, piece_file)
        types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
        for batch in small_batches(batches, 256):
            found = []
            for text in batch.column(2).to_pylist():
                data, a, b = b" " + text.encode(), first.encode(text), second.encode(text)
                whole = text and all(b"".join(map(v.tokens.__getitem__, ids)) == data for v, ids in ((first, a), (second, b)))
                found.append(align(np.array(a), np.array(b), first, second) if whole else nothing)
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns],
                                             names=["digest", "copies", *_MEASURES, "groups", "a", "b", "links"])

    return (texts.select(F.sha2("text", 256).alias("digest"), "copies", "text")
            .mapInArrow(encode, f"digest string, copies long, {_ALIGNED}"))


def pair_counts(texts: DataFrame) -> DataFrame:
    """``a, b, documents``: in how many documents each pair of ids is linked."""
    pair = F.explode(F.arrays_zip("a", "b")).alias("pair")
    return texts.select("copies", pair).groupBy("pair.a", "pair.b").agg(F.sum("copies").alias("documents"))


def _with_counts(links: DataFrame, pairs: DataFrame, broadcast_pairs: int, path: str) -> DataFrame:
    """Every link beside the count of its pair; links without a pair stay."""
    if pairs.count() <= broadcast_pairs:
        return links.join(F.broadcast(pairs), ["a", "b"], "left")
    pairs.orderBy(F.desc("documents"), "a", "b").limit(broadcast_pairs).write.parquet(f"{path}/frequent-pairs")
    looked_up = links.join(F.broadcast(links.sparkSession.read.parquet(f"{path}/frequent-pairs")), ["a", "b"], "left")
    rare = F.col("a").isNotNull() & F.col("documents").isNull()
    return looked_up.where(~rare).unionByName(looked_up.where(rare).drop("documents", "best").join(pairs.hint("merge"), ["a", "b"]))


def align_documents(docs: DataFrame, rank_file: str, piece_file: str, broadcast_pairs: int = BROADCAST_PAIRS,
                    frequent_texts: int = FREQUENT_TEXTS) -> DataFrame:
    """Measures of every row of ``docs``.

    ``n_best`` counts links whose pair is the most frequent one of its first id, ``count_sum`` adds up the counts
    of all links, and ``groups_sha256`` is a digest of the groups.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "alignment")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(os.path.join(path, name))
        return spark.read.parquet(os.path.join(path, name))

    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    texts = stored(aligned_texts(docs, rank_file, piece_file).select("digest", "copies", *_MEASURES, groups, "a", "b", "links"), "texts")
    counts = stored(pair_counts(texts), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))  # a row for each id of the vocabulary
    pairs = stored(counts.join(F.broadcast(highest), "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best")), "pairs")

    measures = ["copies", *_MEASURES, "groups_sha256"]
    links = (texts.select("digest", *measures, F.explode_outer(F.arrays_zip("a", "b", "links")).alias("link"))
             .select("digest", *measures, "link.a", "link.b", "link.links"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    by_text = (_with_counts(links, pairs, broadcast_pairs, path).groupBy("digest", *measures)
               .agg(total(F.when(F.col("best"), F.col("links"))).alias("n_best"), total(F.col("links") * F.col("documents")).alias("count_sum")))
    by_text = stored(by_text, "measures")

    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")), "rows")
    frequent: Column = F.col("copies") * frequent_texts > rows.count()
    hot = rows.join(F.broadcast(by_text.where(frequent)), "digest")  # fewer than ``frequent_texts`` rows
    others = rows.join(F.broadcast(by_text.where(frequent).select("digest")), "digest", "left_anti").join(by_text.where(~frequent), "digest")
    return hot.unionByName(others).select("doc_id", *_MEASURES, "n_best", "count_sum", "groups_sha256")
