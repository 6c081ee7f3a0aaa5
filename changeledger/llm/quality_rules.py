"""Quality rules for texts: fixed limits, and outliers among texts of the same language and source.

Every text gets counts of words, characters, symbols, repeated lines and repeated words.  A text fails the
fixed limits if it has few words or repeats too many of them.  Beyond that, five shares made of these counts
form a vector, and a text is rejected if its vector lies far from what is usual in its language and source.

"Usual" is a minimum-covariance-determinant estimate: centre and covariance of the three quarters of a group
that lie closest together, so that junk does not widen the limits that should catch it.  It starts at medians
and repeats concentration steps, each of which takes the closest three quarters anew.  A step is one pass over
the stored counts of all texts, for all groups together; it sums moments for narrow bands of distance, so a
group of any size comes down to a few hundred rows.

Rows: a NULL or empty text has no words and fails the limits.  NULL languages and sources are groups of their
own.  Sources with too few texts in a language are judged together; where these are still too few, only the
fixed limits count.  Ids may repeat or be NULL, every row gets its own verdict.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.llm.windows import covered, repeated_windows, word_counts
from changeledger.llm.words import SPACED, Alphabet, Words, scan_texts, small_batches, text_column
from changeledger.session import new_work_dir

#: Fixed limits: a text needs so many words, and at most this part of them may lie in repeated windows.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEATED_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

#: Groups with fewer texts are judged together.
LEAST_GROUP = 200
#: Part of a group that centre and covariance are taken from.
CORE = 0.75
#: Covariance of normal data divided by that of its closest three quarters, in five dimensions.
CORE_TO_ALL = 1.4121
#: Squared distance that one in a million texts exceeds if the statistics are normal, in five dimensions.
FARTHEST = 35.89
#: Concentration steps at most; a step that moves no centre by more than ``STILL`` deviations is the last one.
STEPS = 12
STILL = 0.01

#: Mean word length, and shares of capitals, punctuation, symbols and repeated words.
SHARES = ("word_length", "capitals", "punctuation", "symbols", "repetition")
#: Differences below these are never unusual, however alike a group's texts are.
FINEST = np.array([0.05, 0.03, 0.03, 0.03, 0.08])
#: Characters of usual text added to each text, so that a few words do not make it an outlier.
PRIOR_CHARS = 200
_USUAL = {"word_length": 5.2, "capitals": 0.018, "punctuation": 0.03, "symbols": 0.0, "repetition": 0.0}

_LINES = Alphabet(b"\n", fold_case=False)
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BANDS = 16  # bands of distance for each doubling

_PAIRS = [(i, j) for i in range(len(SHARES)) for j in range(i, len(SHARES))]


def _class(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_IS_SYMBOL = _class(SYMBOLS)
_IS_CAPITAL = _class(bytes(range(65, 91)))
_IS_PUNCTUATION = _class(bytes(b for b in range(33, 127) if not chr(b).isalnum()))
#: Bytes of words that begin a character.
_BEGINS_CHARACTER = SPACED.inside & (np.arange(256) & 0xC0 != 0x80)


def _per_document(words: Words, marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marked bytes or words of each document."""
    return np.diff(np.concatenate([[0], np.cumsum(marked)])[bounds])


def _repeated_lines(words: Words, lines: Words) -> np.ndarray:
    """Lines of each document that hold a word and equal an earlier one."""
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    document = np.repeat(np.arange(lines.documents()), word_counts(lines))[has_word]
    order = np.lexsort((lines.hashes[has_word], document))
    document, content = document[order], lines.hashes[has_word][order]
    again = (document[1:] == document[:-1]) & (content[1:] == content[:-1])
    return np.bincount(document[1:][again], minlength=lines.documents())


def _statistics(words: Words, lines: Words) -> np.ndarray:
    """Counts and shares of some documents, a row for each."""
    edges = np.append(words.origin, len(words.data))
    of_bytes = lambda table: _per_document(words, table[words.data], edges)
    n_words, chars, symbols = word_counts(words), of_bytes(_BEGINS_CHARACTER), of_bytes(_IS_SYMBOL)
    repeats = _per_document(words, covered(repeated_windows(words, REPEATED_WINDOW), REPEATED_WINDOW), words.first)
    share = lambda n, name: np.sqrt((n + PRIOR_CHARS * _USUAL[name]) / (chars + PRIOR_CHARS))
    usual_words = PRIOR_CHARS / _USUAL["word_length"]
    return np.column_stack([
        n_words, chars, symbols, _repeated_lines(words, lines), repeats,
        np.log((chars + PRIOR_CHARS) / (n_words + usual_words)), share(of_bytes(_IS_CAPITAL), "capitals"),
        share(of_bytes(_IS_PUNCTUATION), "punctuation"), share(symbols, "symbols"),
        np.sqrt(repeats / (n_words + usual_words))])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, the counts and the shares of every text."""
    names = [*_COUNTS, *SHARES]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = text_column(batch, "text")
            rows = [_statistics(w, s) for w, s in zip(scan_texts(texts, SPACED), scan_texts(texts, _LINES), strict=True)]
            table = np.concatenate(rows) if rows else np.empty((0, len(names)))
            columns = [pa.array(table[:, k].astype(np.int64) if k < len(_COUNTS) else table[:, k]) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], names=["doc_id", "lang", "source", *names])

    schema = ", ".join(["doc_id long, lang string, source string", *[f"{c} long" for c in _COUNTS], *[f"{c} double" for c in SHARES]])
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(lang as string) lang", "cast(source as string) source", "text").mapInArrow(measure, schema)


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's shares from the centre beside them."""
    away = [F.col(c) - F.col("centre")[i] for i, c in enumerate(SHARES)]
    return sum(((1 if i == j else 2) * away[i] * away[j] * F.col("precision")[k] for k, (i, j) in enumerate(_PAIRS)), F.lit(0.0))


def _with_centres(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Every row beside the centre of its group.  Spark broadcasts the stored centres only while they are small."""
    centres = centres.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    return rows.join(centres, rows["lang"].eqNullSafe(centres["of_lang"]) & rows["source"].eqNullSafe(centres["of_source"]), "left")


def _upper(matrix: np.ndarray) -> list[float]:
    return [float(matrix[i, j]) for i, j in _PAIRS]


def _concentrate(moments: pd.DataFrame) -> pd.DataFrame:
    """Centre and inverse covariance of the core of one group, from its moments by band of distance."""
    moments = moments.sort_values("band")
    size = moments["n"].sum()
    core = moments[moments["n"].cumsum().shift(fill_value=0) < CORE * size].drop(columns=["grouping", "band", "old"]).sum()
    centre = np.array([core[c] for c in SHARES]) / core["n"]
    spread = np.zeros((len(SHARES), len(SHARES)))
    for i, j in _PAIRS:
        spread[i, j] = spread[j, i] = core[f"m{i}{j}"] / core["n"] - centre[i] * centre[j]
    precision = np.linalg.inv(CORE_TO_ALL * spread + np.diag(FINEST**2))
    moved = float(np.max(np.abs(centre - moments["old"].iloc[0]) / FINEST))
    return pd.DataFrame({"grouping": moments["grouping"].iloc[:1], "centre": [centre.tolist()], "precision": [_upper(precision)], "moved": [moved]})


def usual_texts(spark: SparkSession, rows: DataFrame, path: str, least_group: int = LEAST_GROUP) -> DataFrame:
    """Centre and inverse covariance for every language and source in ``rows``; NULL where texts are too few.

    Estimates of each step are written below ``path``.
    """
    name = lambda *parts: F.to_json(F.struct(*parts))
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    grouping = F.when(F.col("n") >= least_group, name("lang", "source")).otherwise(name("lang"))
    sizes.select("lang", "source", grouping.alias("grouping")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    def store(centres: DataFrame, step: int) -> DataFrame:
        groups.join(centres, "grouping", "left").write.parquet(f"{path}/centres-{step}")
        return spark.read.parquet(f"{path}/centres-{step}")

    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in SHARES]
    spread = [F.pow((F.col(c)[2] - F.col(c)[0]) / 1.349, 2) + float(FINEST[i]**2) for i, c in enumerate(SHARES)]
    medians = (_with_centres(rows, groups).groupBy("grouping").agg(F.count("*").alias("n"), *quartiles).where(F.col("n") >= least_group)
               .select("grouping", F.array(*[F.col(c)[1] for c in SHARES]).alias("centre"),
                       F.array(*[1 / spread[i] if i == j else F.lit(0.0) for i, j in _PAIRS]).alias("precision")))
    centres = store(medians, 0)
    sums = [F.sum(c).alias(c) for c in SHARES] + [F.sum(F.col(SHARES[i]) * F.col(SHARES[j])).alias(f"m{i}{j}") for i, j in _PAIRS]
    band = F.floor(F.log2(_distance() + 1e-6) * _BANDS).cast("int")
    for step in range(1, STEPS + 1):
        moments = (_with_centres(rows, centres).where("centre is not null").groupBy("grouping", band.alias("band"))
                   .agg(F.count("*").alias("n"), F.first("centre").alias("old"), *sums))
        fitted = moments.groupBy("grouping").applyInPandas(_concentrate, "grouping string, centre array<double>, precision array<double>, moved double")
        centres = store(fitted, step)
        if (centres.agg(F.max("moved")).first()[0] or 0.0) <= STILL:
            break
    return centres


def apply_rules(docs: DataFrame, least_group: int = LEAST_GROUP) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (``doc_id, text, lang, source``).

    Adds ``base_failed`` (a fixed limit is broken), ``distance`` (squared, from what is usual in the group; NULL
    where texts are too few) and ``kept``.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "quality-rules")
    text_statistics(docs).write.parquet(f"{path}/statistics")
    rows = spark.read.parquet(f"{path}/statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    # Texts that break a limit are out already and say nothing about usual ones.
    centres = usual_texts(spark, rows.where(~failed), path, least_group)
    judged = _with_centres(rows, centres).select("doc_id", "lang", "source", *_COUNTS, failed.alias("base_failed"), _distance().alias("distance"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= FARTHEST, F.lit(True)))
