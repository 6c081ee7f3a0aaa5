"""Bag difference, snapshot comparison, merging into a base state and continuing a history.

Customers, names and emails below are made up for the tests.
"""

import dataclasses
import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeledger.operators import changes
from changeledger.plans.presets import CUSTOMER_SPEC, SNAPSHOT_SPEC

B = ["customer_id", "first_name", "last_name", "email", "city", "state"]
B_DDL = ", ".join(f"{c} string" for c in B)


def snap(date, cid, city, first="Ann"):
    return (dt.date.fromisoformat(date), cid, first, "Lee", "ann@example.com", city, "TX")


def test_snapshot_changes_and_history(spark):
    rows = [snap("2026-01-31", "A", "x"), snap("2026-01-31", "B", "y"), snap("2026-01-31", "B", "y"),
            snap("2026-02-28", "A", "x"), snap("2026-02-28", "C", "z"), snap("2026-02-28", None, "q"),
            snap("2026-03-31", "A", "w"), snap("2026-03-31", "B", "y"), snap("2026-03-31", "B", "v", first="Zoe")]
    df = spark.createDataFrame(rows, f"snapshot_date date, {B_DDL}")
    ev = changes.snapshot_changes(df, ["customer_id"], "snapshot_date", B)
    got = sorted((r.customer_id, r.operation, str(r.snapshot_date), r.city) for r in ev.collect())
    assert got == [("A", "INSERT", "2026-01-31", "x"), ("A", "UPDATE", "2026-03-31", "w"),
                   ("B", "DELETE", "2026-02-28", "y"), ("B", "INSERT", "2026-01-31", "y"),
                   ("B", "INSERT", "2026-03-31", "v"), ("C", "DELETE", "2026-03-31", "z"),
                   ("C", "INSERT", "2026-02-28", "z")]
    hist = changes.apply_scd2(ev, SNAPSHOT_SPEC)
    got = sorted((r["customer_id"], r["city"], str(r["__START_AT"]), str(r["__END_AT"])) for r in hist.collect())
    assert got == [("A", "w", "2026-03-31", "None"), ("A", "x", "2026-01-31", "2026-03-31"),
                   ("B", "v", "2026-03-31", "None"), ("B", "y", "2026-01-31", "2026-02-28"),
                   ("C", "z", "2026-02-28", "2026-03-31")]


EV_DDL = f"{B_DDL}, operation string, sequence_num long"


def event(cid, op, seq, city):
    return (cid, "Ann", "Lee", "ann@example.com", city, "TX", op, seq)


def test_merge_into_base(spark):
    base = spark.createDataFrame([("A", "Ann", "Lee", "a@x.org", "base", "TX"), ("B", "Bo", "Li", "b@x.org", "base", "TX"),
                                  ("C", "Cy", "Ma", "c@x.org", "base", "TX")], B_DDL)
    feed = spark.createDataFrame([event("A", "UPDATE", 5, "new"), event("B", "DELETE", 1, None),
                                  event("D", "INSERT", 2, "d")], EV_DDL)
    got = sorted((r.customer_id, r.city) for r in changes.merge_into_base(base, feed, CUSTOMER_SPEC).collect())
    assert got == [("A", "new"), ("C", "base"), ("D", "d")]


def test_continue_history(spark):
    hdr = f"{B_DDL}, __START_AT long, __END_AT long"
    legacy = spark.createDataFrame([
        ("A", "Ann", "Lee", "e", "old", "TX", 1, None), ("A", "Ann", "Lee", "e", "old", "TX", 1, None),
        ("B", "Bo", "Li", "e", "closed", "TX", 1, 3), ("C", "Cy", "Ma", "e", "open", "TX", 5, None),
        (None, "N", "N", "e", "nokey", "TX", 1, None)], hdr)
    feed = spark.createDataFrame([event("A", "UPDATE", 1, "same-start"), event("A", "DELETE", 4, None),
                                  event("A", "INSERT", 9, "again"), event("C", "UPDATE", 2, "earlier")], EV_DDL)
    got = sorted(((r["customer_id"], r["city"], r["__START_AT"], r["__END_AT"])
                  for r in changes.continue_history(legacy, feed, CUSTOMER_SPEC).collect()), key=repr)
    assert got == sorted([("A", "old", 1, 4), ("B", "closed", 1, 3), ("C", "open", 5, None),
                          ("A", "same-start", 1, 4), ("A", "again", 9, None), ("C", "earlier", 2, None)], key=repr)


EVENTS = f"{B_DDL}, operation string, sequence_num long"


def change(cid, city, op, seq):
    return (cid, "Ann", "Lee", "ann@example.com", city, "TX", op, seq)


@pytest.mark.parametrize("ranges", [None, 6])
def test_rows_get_the_version_that_was_valid(spark, ranges):
    spec = dataclasses.replace(CUSTOMER_SPEC, ranges=ranges)
    events = [change("A", "x", "INSERT", 10), change("A", "y", "UPDATE", 20), change("A", None, "DELETE", 30), change("A", "z", "INSERT", 40)]
    events += [change("hot", f"c{n}", "UPDATE", 10 * n) for n in range(1, 60)]
    asked = [("A", 9), ("A", 10), ("A", 10), ("A", 19), ("A", 20), ("A", 30), ("A", 39), ("A", 99), ("B", 50), (None, 50), ("A", None)]
    asked += [("hot", n) for n in range(5, 600, 7)]
    rows = spark.createDataFrame(asked, "customer_id string, at long")
    found = changes.join_version_at(rows, F.col("at"), spark.createDataFrame(events, EVENTS), spec)
    assert found.columns == ["customer_id", "at", "first_name", "last_name", "email", "city", "state", "__START_AT"]
    by_hand = {("A", 10): ("x", 10), ("A", 19): ("x", 10), ("A", 20): ("y", 20), ("A", 99): ("z", 40)}
    by_hand |= {("hot", n): (f"c{n // 10}", n // 10 * 10) for n in range(10, 600)}
    assert Counter((r.customer_id, r["at"], r.city, r["__START_AT"]) for r in found.collect()) == Counter((*a, *by_hand.get(a, (None, None))) for a in asked)


def test_repaired_versions_are_unique_and_do_not_overlap(spark):
    version = lambda cid, city, start, end: (cid, "Ann", "Lee", "ann@example.com", city, "TX", start, end)
    rows = [version("A", "x", 10, 40), version("A", "y", 10, None), version("A", "z", 20, 25), version("A", "w", 30, 30), version("B", "x", 5, None),
            version("B", "x", 5, None), version("B", "y", 9, 7)]
    schema = f"{B_DDL}, __START_AT long, __END_AT long"
    repaired = changes.repair_history(spark.createDataFrame(rows, schema), CUSTOMER_SPEC)
    found = {(r.customer_id, r.city, r["__START_AT"], r["__END_AT"]) for r in repaired.collect()}
    assert found == {("A", "y", 10, 20), ("A", "z", 20, 25), ("A", "w", 30, None), ("B", "x", 5, 9), ("B", "y", 9, None)}
    assert set(changes.repair_history(repaired, CUSTOMER_SPEC).collect()) == set(repaired.collect())
