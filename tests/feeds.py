"""Small change feeds the tests write as JSON-lines files (all values are made up for the tests)."""

from __future__ import annotations

import json
import os

NAMES = {"C001": ("Alice", "Nguyen"), "C002": ("Bob", "Carter"), "C003": ("Carol", "Diaz"), "C004": ("Dan", "Lee")}

# customer_id, city, state, operation, sequence_num, in file order.
GOLDEN = [
    ("C001", "Chicago", "IL", "INSERT", 1000),
    ("C002", "Austin", "TX", "INSERT", 1001),
    ("C003", "Denver", "CO", "INSERT", 1002),
    ("C001", "Houston", "TX", "UPDATE", 1005),
    ("C002", "Dallas", "TX", "UPDATE", 1004),
    ("C001", "Dallas", "TX", "UPDATE", 1003),
    ("C003", "Boulder", "CO", "UPDATE", 1006),
    ("C002", None, None, "DELETE", 1010),
    ("C004", "Seattle", "WA", "INSERT", 1011),
    ("C004", None, None, "DELETE", 1012),
]


def event(cid, city, state, op, seq):
    first, last = NAMES.get(cid, ("X", "Y"))
    return {"customer_id": cid, "first_name": first, "last_name": last,
            "email": f"{first.lower()}.{last.lower()}@example.com", "city": city, "state": state,
            "operation": op, "sequence_num": seq}


def write_feed(folder: str, name: str, rows) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        for r in rows:
            fh.write(json.dumps(event(*r) if isinstance(r, tuple) else r) + "\n")
    return path


GOLDEN_GOLD = {("C001", "Alice", "Nguyen", "alice.nguyen@example.com", "Houston", "TX"),
               ("C003", "Carol", "Diaz", "carol.diaz@example.com", "Boulder", "CO")}

GOLDEN_HISTORY = {("C001", "Chicago", 1000, 1003), ("C001", "Dallas", 1003, 1005), ("C001", "Houston", 1005, None),
                  ("C002", "Austin", 1001, 1004), ("C002", "Dallas", 1004, 1010),
                  ("C003", "Denver", 1002, 1006), ("C003", "Boulder", 1006, None),
                  ("C004", "Seattle", 1011, 1012)}
