"""Stages of the corpus pipeline on rows whose ids are NULL or repeat."""

import random

import corpus_pipeline


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_exact_dedup_judges_rows_by_id_and_text(spark):
    a, b, c, d = map(prose, range(4))
    docs = table(spark, [(None, a, "x"), (None, b, "x"), (None, b, "x"), (7, c, "x"), (7, d, "x"), (7, d, "x"), (8, d, "x")])
    assert kept(corpus_pipeline.drop_exact_copies(spark, docs, "")) == sorted([(None, a), (None, b), (7, c), (8, d)], key=str)


def test_near_dedup_judges_rows_by_id_and_text(spark):
    a, b, c, d = (prose(k, 200) for k in range(4))
    docs = table(spark, [(None, a, "x"), (None, b, "x"), (7, c, "x"), (7, d, "x"), (3, d + " end", "x"), (None, a + " end", "x")])
    found = kept(corpus_pipeline.drop_near_copies(spark, docs, ""))
    assert len(found) == 4 and {(None, b), (7, c), (3, d + " end")} < set(found)


def test_near_dedup_drops_copies_from_four_fifths_on(spark):
    words = prose(1, 204).split()  # 200 shingles
    copy = " ".join([*words[:-18], *prose(2, 18).split()])  # 182 of them in common: 182 / 218 = 0.83
    docs = table(spark, [(1, " ".join(words), "x"), (2, copy, "x")])
    assert kept(corpus_pipeline.drop_near_copies(spark, docs, "")) == [(1, " ".join(words))]


def test_decontamination_judges_rows_by_text(spark, scratch):
    a, b, c = map(prose, range(3))
    spark.createDataFrame([("item", a)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = table(spark, [(None, a, "x"), (None, b, "x"), (7, a, "x"), (7, c, "x")])
    assert kept(corpus_pipeline.drop_contaminated(spark, docs, scratch)) == sorted([(None, b), (7, c)], key=str)
