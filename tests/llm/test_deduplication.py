"""Exact and near duplicates against brute force over small made-up documents."""

import hashlib
import random
from collections import Counter

import pytest

from changeledger.llm import exact_dedup, near_dedup, queries, repeated_passages

SCHEMA = "doc_id long, text string, hash_key string, kept string"  # the last two clash with the operators' own names


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts, ids=None):
    rows = [(i, t, "x", "y") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def changed(words, places):
    out = list(words)
    for p in places:
        out[p] = "changed"
    return out


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 400)
    near = [" ".join(changed(base, range(7 * k, 7 * k + 5))) for k in range(30)]
    chain = [" ".join(base[k:k + 300]) for k in range(0, 90, 15)]
    odd = [None, "", " \t\n", "one two", "ONE two", "one  two", " ".join(prose(2, 30_000)), "Ünïcode ß \U0001F600"]
    return [" ".join(base), *near, *chain, *odd, *odd, *[" ".join(prose(9, 60))] * 40, *[" ".join(prose(s, 80)) for s in range(20, 60)]]


@pytest.mark.parametrize("bucket_keys", [4, 4_096])
def test_exact_duplicates(spark, texts, bucket_keys):
    rows = exact_dedup.exact_duplicates(table(spark, texts), bucket_keys=bucket_keys).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_directory_splits_only_overfull_buckets():
    directory = exact_dedup.build_directory({0: 90, 1: 80, 5: 3, 7: 2}, 3, 100)
    assert directory.tolist() == [0, 1, 2, 2, 3, 3, 3, 3] or len(set(directory.tolist())) == 4
    assert exact_dedup.build_directory({}, 3, 100).tolist() == [0]


def test_buckets_grow_once_the_directory_is_large(spark, scratch, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_BUCKETS", 4)
    entries = exact_dedup.build_index(table(spark, [f"text {k}" for k in range(400)]), scratch, bucket_keys=1)
    assert entries.count() == 400 and 4 <= entries.select("bucket").distinct().count() <= 16


def test_texts_with_the_same_hash_are_told_apart():
    import pyarrow as pa
    rows = pa.RecordBatch.from_arrays([pa.array([0, 0, 0], pa.int32()), pa.array([7, 7, 7]), pa.array(["a", "b", "a"]),
                                       pa.array([1, 2, 3]), pa.array([1, 1, 1])], names=["bucket", "hash_key", "body", "top_id", "copies"])
    entries = [r for b in exact_dedup._own(iter([rows])) for r in b.to_pylist()]
    assert [(e["keep_id"], e["group_size"], e["chain"]) for e in entries] == [(3, 2, 0), (2, 1, 1)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def groups_by_brute_force(texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and b:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return sets, [root(i) for i in range(len(texts))]


@pytest.mark.parametrize("node_size", [8, 2048])
def test_near_duplicates(spark, texts, node_size):
    sets, groups = groups_by_brute_force(texts)
    rows = near_dedup.near_duplicates(table(spark, texts), node_size=node_size).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(sets[i]), groups[i], groups[i] == i) for i in range(len(texts))]


def test_altered_copies_are_linked_through_an_original_with_any_id(spark):
    base, words = prose(5, 300), random.Random(6)
    # Each copy alters its own four places: about 0.88 like the original, and less than 0.85 like another copy.
    copies = [" ".join(f"{w}{k}" if p in places else w for p, w in enumerate(base))
              for k in range(400) for places in [set(words.sample(range(10, 290), 4))]]
    rows = near_dedup.near_duplicates(table(spark, [*copies, " ".join(base)]), node_size=32).collect()
    assert {r.component_id for r in rows} == {0}


def removed_by_brute_force(texts):
    words, first = [(t or "").split() for t in texts], {}
    for i, w in enumerate(words):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    gone = [{p for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for p in range(k, k + 50)} for i, w in enumerate(words)]
    return words, gone


@pytest.mark.parametrize("bucket_strings", [1, 20_000])
def test_repeated_passages(spark, bucket_strings):
    passage = prose(3, 70)
    texts = [" ".join([*prose(s, 40), *passage, *prose(s + 100, 30)]) for s in range(12)]
    texts += [None, "", "a b", " ".join(passage[:49]), "\n".join(passage[:50]), " ".join(["same"] * 120), " ".join(["same"] * 51), texts[0]]
    words, gone = removed_by_brute_force(texts)
    every, cut = repeated_passages.remove_repeats(table(spark, texts), bucket_strings=bucket_strings)
    assert {r.doc_id: r.n_words for r in every.collect()} == {i: len(w) for i, w in enumerate(words)}
    assert {r.doc_id: (r.n_removed, r.kept_text) for r in cut.collect()} == {
        i: (len(g), " ".join(w for k, w in enumerate(words[i]) if k not in g)) for i, g in enumerate(gone) if g}


def test_empty_tables_and_rows_without_ids(spark):
    none = table(spark, [])
    assert exact_dedup.exact_duplicates(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert all(t.count() == 0 for t in repeated_passages.remove_repeats(none))
    same = " ".join(prose(4, 60))
    nameless = table(spark, [same, same, same, same], [None, None, 5, 5])
    assert Counter(r.keep_id for r in exact_dedup.exact_duplicates(nameless).collect()) == {5: 4}
    assert sorted((r.component_id or 0, r.kept) for r in near_dedup.near_duplicates(nameless).collect()) == [(0, True)] * 2 + [(5, True)] * 2
    assert repeated_passages.remove_repeats(nameless)[1].count() == 0


def test_passages_are_removed_by_row_where_ids_repeat(spark, scratch):
    passage, other = prose(1, 60), prose(2, 70)
    table(spark, [" ".join(passage), " ".join(passage), " ".join(other), None], [1, 2, 2, None]).write.parquet(f"{scratch}/documents.parquet")
    sha = lambda words: hashlib.sha256(" ".join(words).encode()).hexdigest()
    rows = {tuple(r) for r in queries.repeated_passage_removal(spark, scratch).collect()}
    assert rows == {(1, 60, 0, sha(passage)), (2, 60, 60, sha([])), (2, 70, 0, sha(other)), (None, 0, 0, sha([]))}


def test_pages_of_one_template_are_linked_only_to_their_own_copies(spark):
    template, words = prose(7, 240), random.Random(8)

    def page(k):  # about 0.8 like any other page
        return [*template[:120], *prose(1000 + k, 14), *template[120:], *prose(5000 + k, 14)]

    pages = [page(k) for k in range(600)]
    copies = [changed(p, [words.randrange(5, 260), words.randrange(5, 260)]) for p in pages[::10]]
    texts = [" ".join(p) for p in [*pages, *copies]]
    sets, groups = groups_by_brute_force(texts)
    rows = near_dedup.near_duplicates(table(spark, texts), node_size=64).collect()
    assert len({g for g in groups}) >= 600
    wrong = [r for r in rows if r.component_id != groups[r.doc_id]]
    assert not wrong


def test_clusters_of_long_texts_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CLUSTER_SHINGLES", 500)
    base = prose(11, 300)
    texts = [" ".join(changed(base, [9 * k])) for k in range(12)]
    assert {r.component_id for r in near_dedup.near_duplicates(table(spark, texts)).collect()} == {0}
