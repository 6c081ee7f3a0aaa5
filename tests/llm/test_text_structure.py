"""Quality rules, token alignment and periodic runs against plain Python, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np

from changeledger.llm import alignment, periodic_runs, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, distance string, copies string"
ODD = [None, "", " \n\t", "a\x00b é", "﻿日本語 \U0001F469", "<|endoftext|> ok", "x" * 30_000, "▁a", "a  b", "ha" * 9000]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, texts, langs=("en", None)):
    """The last columns clash with names that the operators use."""
    return spark.createDataFrame([(i, t, langs[i % len(langs)], "web", "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(n))


def counts_of(text):
    words, text = words_of(text), text or ""
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    repeated = {k + i for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for i in range(8)}
    lines = Counter(line for line in text.split("\n") if words_of(line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated))


def test_text_counts_and_fixed_limits(spark):
    line = prose(1, 12)
    texts = [*ODD, f"{line}\n{line}\n \n \n{prose(2, 30)} #|<", f"{line}\r\n{line}\n{line}\n{line}", prose(3, 19), prose(3, 20), "a b " * 300]
    rows = {r.doc_id: r for r in quality_rules.apply_rules(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r, want = rows[i], counts_of(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept == (not r.base_failed) and r.distance is None  # too few texts to say what is usual


def test_outliers_are_rejected_within_their_group(spark):
    usual = [prose(s, 60 + s % 40) for s in range(300)]
    shouting = [prose(s, 60).upper().replace(" ", "!! ") for s in range(300, 360)]  # made-up junk, a sixth of the group
    rows = quality_rules.apply_rules(table(spark, usual + shouting, langs=("en",)), least_group=100).collect()
    kept = {r.doc_id for r in rows if r.kept}
    assert len(kept & set(range(300))) >= 295 and not kept - set(range(300))
    assert quality_rules.apply_rules(table(spark, usual).limit(0)).count() == 0


def aligned(text, first, second):
    """Groups of both tokenizers' ids, found by walking along the text."""
    text = text or ""
    a, b = first.encode(text), second.encode(text)
    if not text or any(b"".join(v.tokens[i] for i in ids) != b" " + text.encode() for v, ids in ((first, a), (second, b))):
        return None
    groups, ends, taken, pending = [], [0, 0], [0, 0], ([], [])
    while taken[0] < len(a) or taken[1] < len(b):
        side = int(ends[1] < ends[0])
        token = (a, b)[side][taken[side]]
        pending[side].append(token)
        taken[side] += 1
        ends[side] += len((first, second)[side].tokens[token])
        if ends[0] == ends[1]:
            groups.append(pending)
            pending = ([], [])
    return groups


def test_alignment_equals_counting_every_link(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    texts = [*ODD[:-1], *[prose(s, 200) for s in (1, 1, 1, 2, 3)], "ha" * 40, "New York, 2024.\nÉté à l'hôtel", "x" * 40]
    first, second = alignment.vocabularies(*files)
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    groups = [aligned(t, first, second) for t in texts]
    links = [[(x, y) for a, b in g or [] for x in a for y in b] for g in groups]
    count = Counter(pair for found in links for pair in set(found))
    highest = Counter()
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    for limits in ({}, {"broadcast_pairs": 50, "frequent_texts": 4}):
        rows = {r.doc_id: r for r in alignment.align_documents(table(spark, texts), *files, **limits).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups[i] or [])
            n_a, n_b = (sum(len(g[k]) for g in groups[i] or []) for k in (0, 1))
            assert tuple(rows[i]) == (
                i, n_a, n_b, len(groups[i] or []), len(links[i]), sum(count[p] == highest[p[0]] for p in links[i]),
                sum(count[p] for p in links[i]), hashlib.sha256(written.encode()).hexdigest() if written else "")
            assert first.encode(text or "") == plain.encode(" " + (text or ""), add_special_tokens=False).ids
    assert alignment.align_documents(table(spark, texts).limit(0), *files).count() == 0


def test_large_groups_are_reduced_to_distinct_ids(spark):
    letters = alignment.Vocabulary(None, [b"ab", b"a", b"b"], "|")
    pieces = alignment.Vocabulary(None, [b"ba", b"a", b"b"], ";")
    a, b = np.array([0] * 500), np.array([1, *[0] * 499, 2])  # ends meet only at the end of the text
    n_a, n_b, n_groups, n_links, _, firsts, seconds, links = alignment.align(a, b, letters, pieces)
    assert (n_a, n_b, n_groups, n_links) == (500, 501, 1, 500 * 501)
    assert list(zip(firsts.tolist(), seconds.tolist(), links.tolist())) == [(0, 0, 500 * 499), (0, 1, 500), (0, 2, 500)]


def runs_of(words):
    """Every maximal run of smallest period, by trying all periods."""
    n, runs = len(words), []
    for period in range(1, n // 3 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            part = words[start:start + length]
            if length >= max(24, 3 * period) and not any(part[p:] == part[:-p] for p in range(1, period)):
                runs.append((start, length, period))
            i += 1
    return sorted(runs)


def test_runs_equal_trying_all_periods():
    rng = random.Random(3)
    for _ in range(400):
        words = [rng.randint(1, rng.choice((1, 2, 3, 60))) for _ in range(rng.randint(1, 140))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(len(words)), rng.randint(1, 20)
            for k in range(start + period, min(len(words), start + rng.randint(1, 90))):
                words[k] = words[k - period]
        assert periodic_runs.find_runs(np.array(words, np.uint64)) == runs_of(words)


def test_collapsed_runs_keep_one_period(spark):
    texts = [*ODD, prose(1, 40), f"{prose(2, 30)}\n{'spam and eggs ' * 12}{prose(3, 9)}", "no " * 24, "no " * 23, f"{prose(4, 700)} " * 3]
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        runs = runs_of(words)
        surplus = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs and rows[i].n_words == len(words)
        assert rows[i].text == " ".join(w for k, w in enumerate(words) if k not in surplus)
    assert periodic_runs.collapse_runs(table(spark, texts).limit(0)).count() == 0
