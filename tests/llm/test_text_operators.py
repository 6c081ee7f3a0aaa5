"""Encoding, phrase search, secrets, shards, languages, quality and tool calls on small made-up rows."""

import json
import os
import random
import re
import zlib

import pytest

from changeledger.llm import bpe, chat, decontamination, language, quality, secrets, sharding

SCHEMA = "doc_id long, text string, weight string, spans string"  # the last two clash with the operators' own names
ODD = [None, "", " \n\t", "it's  DON'T 12 3.4$$$ a\x00b", "<|endoftext|> a<|STARTOFTEXT|>b", "x" * 30_000, "é" * 5000 + " ok",
       "a). b).. c's. x|.| é. ß, µ. ÷.", "İ Σς ǅ \x85 d \U0001F469‍\U0001F469"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return [rng.choice(letters) + rng.choice(letters) for _ in range(n)]


def test_chunked_encoding_equals_encoding_whole_texts(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    texts = [*ODD, *[" ".join(prose(s, 3000)) for s in (1, 1, 2)]]
    rows = {r.doc_id: r for r in bpe.encode_documents(table(spark, texts), vocabulary("word_bpe_49k.json")).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids and rows[i].n_tokens == len(ids)
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    with pytest.raises(ValueError, match="word by word|one by one"):
        bpe.ChunkEncoder(vocabulary("byte_bpe_50k.json"))


@pytest.mark.parametrize("benchmark_bytes", [200, 1 << 24])
def test_benchmark_phrases_are_found_where_they_stand(spark, benchmark_bytes):
    items = [("1", " ".join(prose(5, 25))), ("2", "short One"), ("3", None), (None, "..."), ("1", " ".join(prose(6, 12))), ("4", " ".join(prose(5, 25)[8:22]))]
    texts = [*ODD, " ".join(prose(7, 50)), "x, ".join(["", " ".join(prose(5, 25)), " ".join(prose(5, 25)[3:14])]), "a short one. Short, ONE!",
             " ".join([*prose(8, 9), *prose(6, 12), *prose(5, 25)]).upper(), " ".join(prose(5, 9))]
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {}
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[k:k + 10]), set()).add(item or "")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_hits(table(spark, texts), benchmark, benchmark_bytes=benchmark_bytes).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, hit, holders = words_of(text), set(), set()
        for phrase, ids in phrases.items():
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k:k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    holders |= ids
        assert found[i].n_words == len(words) and set(found[i]["items"]) == holders
        assert {k for s in found[i].spans for k in range(s.start, s.end)} == hit
    assert decontamination.remove_phrases(table(spark, texts), benchmark).count() == sum(not r.spans for r in found.values())
    assert decontamination.benchmark_hits(table(spark, []), benchmark).count() == 0


def test_rows_with_the_same_id_are_reported_each_in_any_number_of_passes(spark):
    first, second = (" ".join(prose(s, 12)) for s in (71, 72))
    docs = spark.createDataFrame([(None, first), (None, second), (None, second), (4, first), (4, second)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", first), ("b", second)], "item_id string, text string")
    found = [sorted((r.doc_id or 0, *r["items"]) for r in decontamination.benchmark_hits(docs, benchmark, benchmark_bytes=size).collect())
             for size in (1 << 20, 20)]
    assert found == [[(0, "a"), (0, "b"), (0, "b"), (4, "a"), (4, "b")]] * 2


def test_secrets(spark):
    """The credentials are made up for the test."""
    key = "q7Zr2LxVb94TnKc81WmYs5Jd0HfGpE3u"
    texts = [*ODD, "é password = 'hunter22+x' token: short api-key=1", "AKIAABCDEFGH2345 AKIAshort", "x " + "0123456789abcdef" * 2,
             f"see {key} now", "A" + "0123456789ABCDEF" * 4 + " 123e4567-e89b-12d3-a456-426614174000 some_long_variable_name_here ABCDEF0123456789ABCDEF0123456789"]
    rows = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans]
            for r in secrets.secret_spans(table(spark, texts), vocabulary("byte_bpe_50k.tiktoken")).collect()}
    n = len(ODD)
    assert not any(rows[i] for i in range(n))
    assert rows[n] == [("assign", "password = 'hunter22+x")]
    assert rows[n + 1] == [("access", "AKIAABCDEFGH2345")]
    assert rows[n + 2] == [("hex", "0123456789abcdef" * 2)]
    assert rows[n + 3] == [("random", key)]
    assert "ABCDEF0123456789ABCDEF0123456789" not in dict(rows[n + 4]).values()
    clean = secrets.redact(table(spark, texts), vocabulary("byte_bpe_50k.tiktoken")).where(f"doc_id = {n + 3}").first()
    assert clean.text == "see [secret] now"


def test_shards_hold_equal_bytes_and_rebalance_moves_little(spark):
    texts = [*ODD[:5], *[" ".join(prose(s, 5 + s % 90)) for s in range(600)]] + ["same"] * 300
    rows = sharding.shard_documents(table(spark, texts), shards=5).collect()
    held = {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
        held.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in rs) for rs in held.values()]
    assert len(rows) == len(texts) and len(sizes) == 5 and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r.slot for r in rs) == list(range(len(rs))) for rs in held.values())
    weights = {s: 10 + s % 7 for s in range(1000)}
    before = sharding.build_map(weights, 5, 1000)
    after = sharding.rebalance(before, weights, 6)
    assert all(a == 5 for a, b in zip(after, before, strict=True) if a != b)
    moved = sum(w for s, w in weights.items() if after[s] == 5)
    assert abs(moved - sum(weights.values()) / 6) < 0.03 * sum(weights.values()) / 6
    assert set(sharding.rebalance(after, weights, 4)) == {0, 1, 2, 3}


def test_map_versions(spark, scratch):
    path = os.path.join(scratch, "maps")
    sharding.save_map(spark, path, 1, [0, 1, 0])
    sharding.save_map(spark, path, 2, [0, 1, 2])
    assert sharding.load_map(spark, path) == [0, 1, 2] and sharding.load_map(spark, path, 1) == [0, 1, 0]


def test_languages_of_held_out_texts(spark):
    rows = [(i, lang, " ".join(prose(i, 40, letters))) for i in range(80) for lang, letters in (("aa", "abcdef"), ("zz", "uvwxyz"))]
    model = language.fit(spark.createDataFrame([*rows, (1, None, "q"), (2, "aa", None)], "doc_id long, lang string, text string"))
    texts = [None, "", "12 ... 3", "abcabc fedfed", "Zyxwv, uvuvu!", " ".join(prose(500, 30_000, "uvwxyz")), "中文"]
    found = {r.doc_id: r for r in language.identify(table(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["und", "und", "und", "aa", "zz", "zz"]
    assert all(0 <= r.score <= 1 for r in found.values())
    untaught = language.fit(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert {r.lang_pred for r in language.identify(table(spark, texts), untaught).collect()} == {"und"}


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    common = [(k, "aa", " ".join(prose(k, 20))) for k in range(3_000)]
    rare = [(5_000 + k, "zz", " ".join(prose(k, 20, "stuvwxyz"))) for k in range(2)]
    labelled = spark.createDataFrame([*common, *rare], "doc_id long, lang string, text string")
    assert language.fit(labelled, sample_documents=30).languages == ["aa", "zz"]


def test_quality_sample_keeps_text_like_the_target(spark):
    good = [" ".join(prose(s, 60)) for s in range(200)]
    poor = [" ".join(w.upper() + "###" for w in prose(s, 60)) for s in range(60)]
    docs = table(spark, [*good, *poor, None, "", good[0]])
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 260, 3)] + [(None, 1), (1, None), (9999, 0)], "doc_id long, quality int")
    report, kept = quality.sample(docs, labels)
    stays = {r.doc_id: r.kept for r in report.collect()}
    assert len(stays) == 263 and sum(stays[i] for i in range(200)) >= 198 and not any(stays[i] for i in range(200, 262))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, ok in stays.items() if ok}
    unlabelled, _ = quality.sample(docs, labels.limit(0))
    assert unlabelled.where("kept").count() == 261
    assert quality.sample(docs.limit(0), labels)[0].count() == 0


def test_kth_largest(spark):
    values = [float(v) for v in random.Random(3).choices(range(1000), k=5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 17, 2500, 5000):
        assert quality.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_tool_calls_are_linked_checked_and_ordered(spark):
    """The turns and calls are made up for the test."""
    calls = "array<struct<id:string,name:string,arguments:string>>"
    rows = [("c", 0, "user", "hi", None, None),
            ("c", 1, "assistant", None, [("b", "add", '{"y": {"$result": "a"}, "x": 1}'), ("a", "add", '{"x": 2}')], None),
            ("c", 2, "tool", "two", None, "b"), ("c", 3, "tool", "one", None, "a"), ("c", 4, "tool", "lost", None, "zzz"),
            ("c", 5, "assistant", "", [("p", "add", '{"x": {"$result": "q"}}'), ("q", "none", '{"x": {"$result": "p"}}'), ("a", "add", '{"x": "no"}'), (None, "add", "{")], None),
            ("d", 0, None, None, None, None)]
    messages = spark.createDataFrame(rows, f"conv_id string, turn int, role string, text string, tool_calls {calls}, tool_call_id string")
    tools = spark.createDataFrame([("add", '{"type":"object","required":["x"],"properties":{"x":{"type":"integer"}}}')], "name string, parameters string")
    found = sorted(chat.format_messages(messages, tools).where("conv_id = 'c'").collect(), key=lambda r: tuple(r.position))
    told = [(r.status, r.call_id, r.valid) for r in found]
    first = [t for t in told if t[0] in ("answered", "result")]
    assert first == [("answered", "a", True), ("result", "a", None), ("answered", "b", True), ("result", "b", None)]
    assert ("orphan", "zzz", None) in told and ("repeated", "a", False) in told and ("unanswered", None, False) in told
    assert ("cyclic", "p", True) in told and ("cyclic", "q", False) in told
    assert found[1].message == '{"role":"assistant","tool_call":{"arguments":{"x":2},"id":"a","name":"add"}}'
    assert chat.format_messages(messages.limit(0), tools).count() == 0


def test_odd_arguments_and_schemas_make_calls_invalid(spark):
    """All calls are made up for the test."""
    deep = '{"a":' * 1000 + "1" + "}" * 1000
    sound, odd = '{"type":"object"}', ["null", "not json", None, '{"type":"thing"}', '{"type":5}', '{"minimum":"x","properties":{"a":{"minimum":"x"}}}', deep]
    arguments = ['{"a":1}', deep, '{"a":"\\ud800"}', '{"a":NaN}', '{"a":1e999}', "[1]", "", None, '{"a":"\\ud83d\\ude00"}']
    tools = spark.createDataFrame([("sound", sound), *[(f"odd{i}", schema) for i, schema in enumerate(odd)]], "name string, parameters string")
    calls = [(f"c{i}", "sound", a) for i, a in enumerate(arguments)] + [(f"d{i}", f"odd{i}", '{"a":1}') for i in range(len(odd))]
    messages = spark.createDataFrame([("c", 0, "assistant", None, calls, None)],
                                     "conv_id string, turn int, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    rows = {r.call_id: r for r in chat.format_messages(messages, tools).collect()}
    assert {k for k, r in rows.items() if r.valid} == {"c0", "c8"} and len(rows) == len(calls)
    assert all(json.loads(r.message)["tool_call"]["id"] == k for k, r in rows.items())
    assert json.loads(rows["c3"].message)["tool_call"]["arguments"] == '{"a":NaN}'
