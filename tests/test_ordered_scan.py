"""The split per-key scan against a plain Python computation, with one dominant key."""

import dataclasses
import os
import random
from collections import Counter, defaultdict

import pytest

from changeledger.operators import changes
from changeledger.operators.ordered import OrderedRows, ScanOutputs, ordered_scan
from changeledger.plans import tables
from changeledger.plans.presets import CUSTOMER_SPEC
from tests.helpers import assert_same_bag, spark_rows


def brute_force(rows):
    by_key = defaultdict(list)
    for k, s, v in rows:
        by_key[k].append((s, v))
    out = []
    for k, items in by_key.items():
        items.sort()
        running = 0
        for i, (s, v) in enumerate(items):
            running += 1 if v is not None and v % 3 == 0 else 0
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            prev_v = items[i - 1][1] if i > 0 else None
            later = next((w for _, w in items[i + 1:] if w is not None), None)
            out.append((k, s, v, i + 1, nxt, prev_v, running, later))
    return out


@pytest.mark.parametrize("ranges, bursty", [(90, 0), (20, 0), (None, 0), (90, 1), (20, 1), (90, 2)])
def test_split_scan_equals_brute_force(spark, ranges, bursty):
    rnd = random.Random(ranges or 1)
    rows = []
    # One key holds most rows; a bursty key has most of them packed into a narrow range,
    # and a doubly bursty key has a burst inside the burst.
    if bursty == 2:
        seqs = (rnd.sample(range(0, 700), 600) + rnd.sample(range(700, 200_000), 200)
                + rnd.sample(range(10_000_000, 20_000_000), 100))
    elif bursty == 1:
        seqs = rnd.sample(range(0, 3000), 800) + rnd.sample(range(10_000, 20_000_000), 100)
    else:
        seqs = rnd.sample(range(-500, 5000), 900)
    for s in seqs:
        rows.append(("hot", s, rnd.choice([None, rnd.randint(0, 50)])))
    for k in range(40):
        for s in rnd.sample(range(0, 100), rnd.randint(1, 6)):
            rows.append((f"k{k}", s, rnd.choice([None, rnd.randint(0, 50)])))
    rows.append((None, 3, 4))  # a NULL key is a key of its own
    df = spark.createDataFrame(rows, "k string, s long, v int")
    df = df.withColumn("m", (df.v % 3 == 0).cast("int"))
    out = ordered_scan(df, ["k"], ["s"], ScanOutputs(position="pos", lead={"nxt": "s"}, lag={"prev_v": "v"},
                                                      running_sum={"run": "m"}, next_non_null={"later": "v"}),
                       ranges=ranges)
    got = spark_rows(out.select("k", "s", "v", "pos", "nxt", "prev_v",
                                out.run.cast("long").alias("run"), "later"))
    expected = brute_force(rows)
    from collections import Counter
    assert_same_bag(got, Counter(expected))


@pytest.mark.parametrize("query", ["customer_scd2_history", "sequenced_events", "scd2_track_history",
                                   "scd2_apply_onto_history"])
def test_split_and_plain_agree_on_the_feed(spark, data_root, query, monkeypatch):
    tables_dir = os.path.join(data_root, "odd")
    plain = spark_rows(getattr(tables, query)(spark, tables_dir))
    split_spec = dataclasses.replace(CUSTOMER_SPEC, ranges=40)
    monkeypatch.setattr(tables, "CUSTOMER_SPEC", split_spec)
    split = spark_rows(getattr(tables, query)(spark, tables_dir))
    assert_same_bag(split, plain)


def test_split_history_has_no_overlaps(spark, data_root):
    spec = dataclasses.replace(CUSTOMER_SPEC, ranges=40)
    hist = changes.apply_scd2(tables.customer_events(spark, os.path.join(data_root, "odd")), spec)
    rows = hist.select("customer_id", "__START_AT", "__END_AT").collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append((r[1], r[2]))
    for versions in by_key.values():
        versions.sort()
        assert sum(1 for _, e in versions if e is None) <= 1
        for (s1, e1), (s2, _) in zip(versions, versions[1:]):
            assert e1 is not None and s1 < e1 <= s2


def test_null_first_order_values_stay_first(spark):
    rows = [("h", None, 1), ("h", None, 2)] + [("h", s, 3) for s in range(50)]
    df = spark.createDataFrame(rows, "k string, s long, v int")
    out = ordered_scan(df, ["k"], ["s", "v"], ScanOutputs(position="pos"), ranges=8)
    got = {(r.s, r.v): r.pos for r in out.collect()}
    assert got[(None, 1)] == 1 and got[(None, 2)] == 2 and got[(0, 3)] == 3 and got[(49, 3)] == 52


def test_next_rows_come_from_the_start_of_the_next_range(spark):
    rows = [(k, s) for k in (None, "a", "hot") for s in range(60 if k == "hot" else 3)]
    stored = OrderedRows.store(spark.createDataFrame(rows, "k string, s long"), ["k"], ["s"], 12)
    stored = dataclasses.replace(stored, edge_rows=stored.edge_rows.limit(0))  # a plain lead needs no other rows
    got = spark_rows(stored.scan(ScanOutputs(lead={"nxt": "s"})).result().select("k", "s", "nxt"))
    assert_same_bag(got, Counter((k, s, s + 1 if (k, s + 1) in rows else None) for k, s in rows))
