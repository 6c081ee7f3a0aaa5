"""Language identification by words first, character n-grams second.

Known words score by their log frequency in each language.  A word that training never saw backs off: at each
of its letters the longest known character n-gram counts, from four letters down to one.  A text gets the
language with the highest sum, and its probability against the others.

The model is fitted on a bounded sample of the labelled documents of each language, chosen by a hash, so rare
languages are learned too.  It keeps a bounded number of words and n-grams.  Prediction reads whole texts and nothing else.

Rows: a text that is NULL, empty or without letters is ``und`` with score 0, and so is every text if nothing
was labelled.  Ids may repeat or be NULL.  Rows with a NULL language or text teach nothing.  An empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.llm.words import small_batches
from changeledger.session import new_work_dir

UNKNOWN = "und"
#: Labelled documents of each language that the model is fitted on, about; all of them if there are fewer.
SAMPLE_DOCUMENTS = 8_000
KNOWN_WORDS = 50_000
KNOWN_GRAMS = 50_000
GRAM_LETTERS = 4
#: Scored spellings that a worker remembers.
SPELLINGS_HELD = 200_000

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies: one row of ``*_scores`` for each word or n-gram, one column for each language."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}
    for batch in small_batches(batches):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts.setdefault(lang, Counter()).update(_LETTERS.findall(text.lower()))
    for lang, words in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.string()),
                                          pa.array(list(words.values()), pa.int64())], names=["lang", "word", "n"])


def _log_frequencies(rows: list, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Smoothed log frequencies from rows of a string and its counts by language."""
    column = {lang: k for k, lang in enumerate(languages)}
    index, counts = {}, np.zeros((len(rows), len(languages)), np.float64)
    for k, (string, by_language) in enumerate(rows):
        index[string] = k
        for lang, n in by_language:
            counts[k, column[lang]] += n
    return index, np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * max(len(rows), 1))).astype(np.float32)


def fit(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit a model on rows of ``doc_id, lang, text``; about ``sample_documents`` of each language are read."""
    spark = labelled.sparkSession
    usable = labelled.where("lang is not null and text is not null")
    shares = usable.groupBy("lang").agg((sample_documents / F.count(F.lit(1))).alias("share"))
    place = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id", "text"), F.lit(1 << 40)) / F.lit(1 << 40)
    path = new_work_dir(spark, "language-words")
    (usable.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text").mapInArrow(_count_words, "lang string, word string, n long")
     .groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(f"{path}/words"))
    words = spark.read.parquet(f"{path}/words")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())

    padded = F.concat(F.lit("<"), "word", F.lit(">"))
    places = F.sequence(F.lit(1), F.length(padded))
    grams = words.select("lang", "n", F.explode(F.flatten(F.array(
        *[F.transform(places, lambda i, k=k: F.substring(padded, i, F.lit(k))) for k in range(1, GRAM_LETTERS + 1)]))).alias("gram"))

    def most_frequent(counts: DataFrame, string: str, most: int) -> list[tuple[str, list]]:
        by_language = counts.groupBy(string, "lang").agg(F.sum("n").alias("n"))
        top = (by_language.groupBy(string).agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("counts"))
               .where("total > 1").orderBy(F.desc("total"), string).limit(most))
        return [(r[string], [(c["lang"], c["n"]) for c in r["counts"]]) for r in top.collect()]

    return LanguageModel(languages, *_log_frequencies(most_frequent(words, "word", KNOWN_WORDS), languages),
                         *_log_frequencies(most_frequent(grams, "gram", KNOWN_GRAMS), languages))


class LanguageScorer:
    """Scores texts, and remembers the scores of spellings it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        # Words and n-grams as rows of one matrix; n-grams come second.
        self.table = np.concatenate([model.word_scores, model.gram_scores])
        self.grams = {gram: at + len(model.words) for gram, at in model.grams.items()}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((SPELLINGS_HELD, len(self.model.languages)), np.float32)
        self.filled = 1  # row 0 is for what has no letters

    def _back_off(self, word: str) -> list[int]:
        """Rows of the longest known n-gram at each letter."""
        padded, grams, found = f"<{word}>", self.grams, []
        for start in range(len(padded)):
            for end in range(start + GRAM_LETTERS, start, -1):
                gram = grams.get(padded[start:end])
                if gram is not None:
                    found.append(gram)
                    break
        return found

    def _learn(self, spellings: list[str]) -> None:
        """Score new spellings together: known words count in full, n-grams as their mean."""
        rows, shares, starts = [], [], []
        known_word = self.model.words.get
        for spelling in spellings:
            words = _LETTERS.findall(spelling.lower())
            if not words:
                self.known[spelling] = 0
                continue
            self.known[spelling] = self.filled + len(starts)
            starts.append(len(rows))
            for word in words:
                at = known_word(word)
                found = self._back_off(word) if at is None else [at]
                rows += found
                shares += [1 / len(found)] * len(found) if found else []
            if len(rows) == starts[-1]:  # letters that training never saw tell nothing
                rows.append(0)
                shares.append(0.0)
        if starts and len(self.table):
            weighted = self.table[rows] * np.array(shares, np.float32)[:, None]
            self.scores[self.filled:self.filled + len(starts)] = np.add.reduceat(weighted, starts, axis=0)
        self.filled += len(starts)

    def predict(self, text: str) -> tuple[str, float]:
        spellings = text.split()
        total, letters = np.zeros(len(self.model.languages)), False
        for start in range(0, len(spellings), 20_000):
            part = spellings[start:start + 20_000]
            if len(self.known) + len(part) >= SPELLINGS_HELD:
                self._forget()
            rows = list(map(self.known.get, part))
            if None in rows:
                self._learn(list(dict.fromkeys([s for s, r in zip(part, rows, strict=True) if r is None])))
                rows = list(map(self.known.get, part))
            rows = np.array(rows)
            letters = letters or bool(rows.any())
            total += self.scores[rows].sum(axis=0, dtype=np.float64)
        if not letters or not len(total):
            return UNKNOWN, 0.0
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by KNOWN_WORDS and KNOWN_GRAMS

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = LanguageScorer(shared.value)
        for batch in small_batches(batches):
            found = [scorer.predict(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
