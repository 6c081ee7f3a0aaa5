"""Quality selection by importance resampling.

Two generative models of hashed n-grams are compared: one of target text, fitted on documents labelled good,
and one of the raw corpus, fitted on all of it.  The log ratio of the two is a document's importance weight.
Sampling without replacement by these weights is a top-k of weight plus Gumbel noise.  The noise comes from a
hash of the row, so a repeated run and a retried task draw the same sample.

N-grams are three bytes long, so they see symbols, capitals and layout as well as spelling.  ``k`` is the
number of documents that look more like the target than like rejected text: those above the weight that
best parts the labelled documents.

Rows: NULL and empty texts have no n-grams and are never drawn.  NULL labels teach nothing, and without
labels of both kinds every text with n-grams stays.  Repeated rows draw the same noise and share their fate.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.llm.words import small_batches, text_column, text_slices
from changeledger.session import new_work_dir

BUCKETS = 1 << 16
#: Labelled documents that the target model and the threshold are fitted on, at most.
LABELLED_DOCUMENTS = 10_000
#: The log ratio of a mean n-gram counts as that of so many independent ones.
EVIDENCE = 100
#: N-grams of neutral text added to every document, so that a few letters do not decide.
PRIOR_GRAMS = 20
#: A labelled good document that is lost weighs as much as so many rejected ones that stay.
CARE = 5


@dataclass
class QualityModel:
    log_ratio: np.ndarray
    threshold: float


def _grams(data: np.ndarray) -> np.ndarray:
    codes = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << 8 | data[2:].astype(np.uint32) << 16
    return (codes * np.uint32(2654435761)) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of all texts and of good ones, summed over the partition."""
    totals = np.zeros((2, BUCKETS), np.int64)
    for batch in small_batches(batches):
        good = batch.column(1).to_numpy(zero_copy_only=False)
        for row, data, origin in text_slices(text_column(batch, "text")):
            totals[0] += np.bincount(_grams(data), minlength=BUCKETS)
            ends = np.append(origin[1:], len(data))
            for k in np.flatnonzero(good[row:row + len(origin)]):
                totals[1] += np.bincount(_grams(data[origin[k]:ends[k]]), minlength=BUCKETS)
    for kind in (0, 1):
        at = np.flatnonzero(totals[kind])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), kind, np.int32)), pa.array(at.astype(np.int32)), pa.array(totals[kind][at])],
                                         names=["kind", "bucket", "n"])


def weights(texts: pa.Array, log_ratio: np.ndarray) -> np.ndarray:
    """Importance weight of every text; NaN for those without n-grams."""
    out = np.full(len(texts), np.nan)
    for row, data, origin in text_slices(texts):
        ends = np.append(origin[1:], len(data)) - 3  # the last n-grams would reach into the next text
        sums = np.concatenate([[0], np.cumsum(log_ratio[_grams(data)])])
        counts = np.maximum(ends - origin, 0)
        found = (sums[np.maximum(ends, origin)] - sums[origin]) / (counts + PRIOR_GRAMS) * EVIDENCE
        out[row:row + len(origin)] = np.where(counts > 0, found, np.nan)
    return out


def _best_threshold(labelled: list[tuple[float, bool]]) -> float:
    """The weight that parts good documents from rejected ones at the least cost."""
    good = np.sort([w for w, ok in labelled if ok])
    poor = np.sort([w for w, ok in labelled if not ok])
    if not len(good) or not len(poor):
        return -np.inf
    cuts = np.unique(np.concatenate([good, poor]))
    cost = CARE * np.searchsorted(good, cuts) + len(poor) - np.searchsorted(poor, cuts)
    best = np.flatnonzero(cost == cost.min())
    lower = cuts[best[0] - 1] if best[0] else cuts[0] - 1
    return float((cuts[best[0]] + lower) / 2)


def _labelled_rows(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Add ``good`` (NULL without a label) from a sample of at most ``most`` labels, chosen by hash."""
    sample = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
              .orderBy(F.xxhash64(F.lit("quality sample"), "doc_id")).limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")  # at most ``most`` rows


def fit(docs: DataFrame, labels: DataFrame, labelled_documents: int = LABELLED_DOCUMENTS) -> QualityModel:
    """Fit on all texts of ``docs`` and on the labelled ones among them (``doc_id``, ``quality`` 0 or 1)."""
    spark = docs.sparkSession
    rows = _labelled_rows(docs, labels, labelled_documents)
    counts = np.zeros((2, BUCKETS))
    for r in (rows.select("text", F.coalesce("good", F.lit(False)).alias("good"))
              .mapInArrow(_count, "kind int, bucket int, n long").groupBy("kind", "bucket").agg(F.sum("n").alias("n")).collect()):
        counts[r["kind"], r["bucket"]] = r["n"]
    raw, target = ((c + 1) / (c.sum() + BUCKETS) for c in counts)
    if not counts[1].any():
        return QualityModel(np.zeros(BUCKETS), -np.inf)
    log_ratio = np.log(target) - np.log(raw)
    shared = spark.sparkContext.broadcast(log_ratio)
    judged = _with_weights(rows.where("good is not null").select("good", "text"), shared, "weight").where("not isnan(weight)")
    return QualityModel(log_ratio, _best_threshold([(r["weight"], r["good"]) for r in judged.select("weight", "good").collect()]))


def _with_weights(docs: DataFrame, shared, name: str) -> DataFrame:
    """All columns and the importance weight of ``text``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = pa.array(weights(text_column(batch, "text"), shared.value))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, name])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(add, f"{fields}, `{name}` double")


def gumbel(*columns: str) -> Column:
    """Gumbel noise that depends on the given columns alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), *columns), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest number of a stored column, by ever finer histograms."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return np.inf
    bins, above = 4096, 0
    while True:
        inside = values.where(F.col(column).between(low, high))
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            return low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = {r["bin"]: r for r in inside.groupBy(place.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()}
        for b in sorted(counts, reverse=True):
            if above + counts[b]["n"] >= k:
                break
            above += counts[b]["n"]
        else:
            return low
        low, high = counts[b]["low"], counts[b]["high"]
        if above + counts[b]["n"] == k:
            return low


def sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Draw the sample: ``doc_id, log_weight, kept`` of every row, and the rows of ``docs`` that are kept."""
    spark = docs.sparkSession
    model = fit(docs, labels)
    shared = spark.sparkContext.broadcast(model.log_ratio)
    name = "weight"
    while name in docs.columns:
        name += "_"
    weighed = _with_weights(docs, shared, name)
    key = F.col(name) + gumbel("doc_id", "text")
    path = f"{new_work_dir(spark, 'quality-weights')}/weights"
    weighed.select("doc_id", F.col(name).alias("log_weight"), key.alias("draw")).write.parquet(path)
    drawn = spark.read.parquet(path)
    usable = drawn.where("not isnan(log_weight)")
    k = usable.where(F.col("log_weight") >= model.threshold).count()
    least = kth_largest(usable, "draw", k)
    stays = lambda c: ~F.isnan(c) & (c >= least)
    report = drawn.select("doc_id", F.when(~F.isnan("log_weight"), F.col("log_weight")).alias("log_weight"), stays(F.col("draw")).alias("kept"))
    return report, weighed.where(stays(key)).select(docs.columns)
