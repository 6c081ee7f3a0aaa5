"""From raw documents to encoded training text: five stages, each reading what the one before it kept.

A stage takes the session, its documents and the folder of tables, and returns a table.  All but the last
return the columns of the documents.  ``run`` writes every stage's result to the shared folder and reads it
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.llm import bpe, decontamination, exact_dedup, near_dedup, quality
from changeledger.session import new_work_dir


#: Documents that share this part of their shingles, in percent, are near copies.
NEAR_PERCENT = 80


def _digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _only(docs: DataFrame, stays: DataFrame) -> DataFrame:
    """The documents whose id and text are in ``stays`` (``staying_id, staying_text``), each of them once.

    Ids may be NULL or repeat, so an id alone does not tell which row is meant.
    """
    rows = docs.withColumn("text_digest", _digest())
    same = rows["doc_id"].eqNullSafe(stays["staying_id"]) & (rows["text_digest"] == stays["staying_text"])
    return rows.join(stays.distinct().hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "text_digest"]).drop("text_digest")


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look like rejected text."""
    _, kept = quality.sample(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return kept


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    decisions = exact_dedup.exact_duplicates(docs).where("kept")
    return _only(docs, decisions.select(F.col("doc_id").alias("staying_id"), F.col("text_sha256").alias("staying_text")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id.

    Groups are made of texts, named by a hash, so that rows with a NULL or repeated id are judged by their own.
    """
    key = F.xxhash64("text")
    groups = (near_dedup.near_duplicates(docs.select(key.alias("doc_id"), "text"), similarity=NEAR_PERCENT)
              .select(F.col("doc_id").alias("key"), "component_id").distinct())
    rows = docs.select(key.alias("key"), F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", _digest().alias("text")).alias("row"))
    first = rows.join(groups, "key").groupBy("component_id").agg(F.min("row").alias("row"))
    return _only(docs, first.select(F.col("row.doc_id").alias("staying_id"), F.col("row.text").alias("staying_text")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.remove_phrases(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("decoded")


STAGES = [
    ("quality classifier", select_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
