"""Each operator applied to its whole table in a folder of tables, with digests for its long results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.llm import (
    alignment, bpe, decontamination, exact_dedup, language, near_dedup, quality, quality_rules, repeated_passages, secrets, sharding,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of equal documents stays, for every document."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document, and whether the quality sample draws it."""
    report, _ = quality.sample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return report


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known shapes, and all spans."""
    found = secrets.secret_spans(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(of_kind, secrets.KINDS[:3]), F.sha2(secrets.listed(base), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document loses because a passage of 50 words stands in an earlier one."""
    every, cut = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"))
    cut = cut.select("doc_id", "text_key", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
    return every.join(cut, ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    return bpe.encoding_digests(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a benchmark phrase, and the items that the phrases come from."""
    hits = decontamination.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                       (F.size("spans") > 0).alias("contaminated"))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predicted = language.identify(docs, language.fit(docs.where(~F.coalesce(held_out, F.lit(False))).select("doc_id", "lang", "text")))
    return predicted.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def text_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether fixed limits and the usual texts of its group let it stay."""
    return quality_rules.apply_rules(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, weighted by the whole corpus."""
    return alignment.align_documents(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"), _vocabulary("piece_bpe_32k.model"))
