"""Type-1 and type-2 application on small hand-built feeds and on random feeds against a Python model.

Customers, names and emails below are made up for the tests.
"""

import dataclasses

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeledger.operators import changes
from changeledger.plans.presets import CUSTOMER_SPEC

COLS = "customer_id string, first_name string, last_name string, email string, city string, state string, " \
       "operation string, sequence_num long"


def ev(key, op, seq, city=None, state="TX", first="Ann"):
    return (key, first, "Lee", "ann@example.com", city, state, op, seq)


def scd1(spark, rows, spec=CUSTOMER_SPEC):
    df = spark.createDataFrame(rows, COLS)
    return sorted(((r.customer_id, r.city) for r in changes.apply_scd1(df, spec).collect()), key=repr)


def scd2(spark, rows, spec=CUSTOMER_SPEC):
    df = spark.createDataFrame(rows, COLS)
    return sorted(((r["customer_id"], r["city"], r["__START_AT"], r["__END_AT"])
                   for r in changes.apply_scd2(df, spec).collect()), key=repr)


EDGE_CASES = [
    # events, type-1 result, type-2 result
    ([ev("K", "INSERT", 1, "A"), ev("K", "DELETE", 2), ev("K", "INSERT", 3, "A")],
     [("K", "A")], [("K", "A", 1, 2), ("K", "A", 3, None)]),
    ([ev("K", "DELETE", 5), ev("K", "UPDATE", 4, "A")], [], [("K", "A", 4, 5)]),
    ([ev("K", "DELETE", 1)], [], []),
    ([ev("K", "INSERT", 1, "A"), ev("K", "UPDATE", 2, "A"), ev("K", "UPDATE", 3, "B")],
     [("K", "B")], [("K", "A", 1, 2), ("K", "A", 2, 3), ("K", "B", 3, None)]),
    ([ev("K", "INSERT", 1, "A"), ev("K", "UPDATE", 2, None)], [("K", None)], [("K", "A", 1, 2), ("K", None, 2, None)]),
    ([ev("K", "INSERT", 1, "A"), ev("K", "DELETE", 2), ev("K", "DELETE", 3)], [], [("K", "A", 1, 2)]),
    ([ev("K", "INSERT", 1, "A"), ev("K", "UPDATE", 2, "B"), ev("K", "DELETE", 2)], [], [("K", "A", 1, 2)]),
    ([ev("K", "INSERT", 1, "B"), ev("K", "UPDATE", 1, "A")], [("K", "B")], [("K", "B", 1, None)]),
    ([ev("K", "INSERT", 1, "A"), ev("K", "UPDATE", None, "B")], [("K", "A")], [("K", "A", 1, None)]),
    # NULL key left out; '' is a key; keys compare exactly (case and spaces matter)
    ([ev(None, "INSERT", 1, "A"), ev("", "INSERT", 1, "E"), ev("k", "INSERT", 1, "L"), ev("k ", "INSERT", 2, "S")],
     [("", "E"), ("k", "L"), ("k ", "S")], [("", "E", 1, None), ("k", "L", 1, None), ("k ", "S", 2, None)]),
    # operation other than exactly DELETE is an upsert, NULL included
    ([ev("K", "INSERT", 1, "A"), ev("K", "delete", 2, "B"), ev("K", None, 3, "C")],
     [("K", "C")], [("K", "A", 1, 2), ("K", "B", 2, 3), ("K", "C", 3, None)]),
]


def test_edge_cases(spark):
    for rows, want1, want2 in EDGE_CASES:
        assert scd1(spark, rows) == sorted(want1, key=repr), rows
        assert scd2(spark, rows) == sorted(want2, key=repr), rows


def test_edge_cases_with_split_keys(spark):
    spec = dataclasses.replace(CUSTOMER_SPEC, ranges=20)
    for rows, want1, want2 in EDGE_CASES:
        assert scd2(spark, rows, spec) == sorted(want2, key=repr), rows


def test_tie_prefers_delete_then_greatest_payload(spark):
    rows = [ev("K", "UPDATE", 7, "B", first="Zed"), ev("K", "UPDATE", 7, "C", first="Amy"),
            ev("K", "UPDATE", 7, None, first="Zed"), ev("K", "UPDATE", 7, "A", first=None)]
    assert scd1(spark, rows) == [("K", "B")]
    assert scd1(spark, rows + [ev("K", "DELETE", 7, "Z")]) == []


# --- random feeds against a plain Python model ----------------------------------------------

KEYS = st.sampled_from([None, "", "a", "A", "a ", "é", "é"])
OPS = st.sampled_from([None, "INSERT", "UPDATE", "DELETE", "delete", "DELETE ", "UPSERT"])
CITIES = st.sampled_from([None, "", "x", "X", "y"])
EVENT = st.tuples(KEYS, OPS, st.one_of(st.none(), st.integers(0, 6)), CITIES)


def low(v):
    return (0,) if v is None else (1, v)


def model(events):
    best = {}
    for key, op, seq, city in events:
        if key is None or seq is None:
            continue
        rank = (op == "DELETE", low("Ann"), low("Lee"), low("ann@example.com"), low(city), low("TX"), low(op))
        cur = best.get((key, seq))
        if cur is None or rank > cur[0]:
            best[(key, seq)] = (rank, op == "DELETE", city)
    per_key = {}
    for (key, seq), (_, is_del, city) in best.items():
        per_key.setdefault(key, []).append((seq, is_del, city))
    s1, s2 = [], []
    for key, items in per_key.items():
        items.sort()
        if not items[-1][1]:
            s1.append((key, items[-1][2]))
        for i, (seq, is_del, city) in enumerate(items):
            if not is_del:
                s2.append((key, city, seq, items[i + 1][0] if i + 1 < len(items) else None))
    return sorted(s1, key=repr), sorted(s2, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENT, max_size=25))
def test_random_feeds_match_model(spark, events):
    rows = [ev(k, op, seq, city) for k, op, seq, city in events]
    want1, want2 = model(events)
    assert scd1(spark, rows) == want1
    assert scd2(spark, rows) == want2
    # Any order, and every event delivered twice, give the same answer.
    doubled = list(reversed(rows)) + rows
    assert scd1(spark, doubled) == want1
    assert scd2(spark, doubled, dataclasses.replace(CUSTOMER_SPEC, ranges=10)) == want2
