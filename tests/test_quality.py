"""Rule evaluation, splitting, metrics and rule-set checks on small hand-built tables.

Names, emails and keys below are made up for the tests; some are deliberately malformed.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeledger.functions import patterns
from changeledger.operators import quality
from changeledger.operators.quality import Rule

COLS = "customer_id string, first_name string, last_name string, email string, city string, state string, " \
       "operation string, sequence_num long"


def row(cid="C1", email="a@b.co", op="INSERT", seq=1, first="Ann", last="Lee"):
    return (cid, first, last, email, "X", "TX", op, seq)


def names(issues):
    return [i["name"] for i in issues]


@pytest.mark.parametrize("bad, problem", [
    (Rule("r", "fatal", "is_not_null", column="c"), "criticality"),
    (Rule("r", "error", "is_valid_email", column="c"), "unknown check"),
    (Rule("r", "error", "regex_match", column="c"), "needs a regex"),
    (Rule("r", "error", "is_unique"), "non-empty list"),
    (Rule("r", "error", "is_unique", columns=("a", None)), "non-empty list"),
    (Rule(None, "error", "is_not_null", column="c"), "without a name"),
    (Rule("r", "warn", "sql_expression"), "needs an expression"),
])
def test_malformed_rules_are_refused(bad, problem):
    with pytest.raises(ValueError, match=problem):
        quality.check_rule_set([bad])


def test_repeated_rule_names_are_refused():
    with pytest.raises(ValueError, match="more than once"):
        quality.check_rule_set([Rule("a", "error", "is_not_null", column="x"), Rule("a", "warn", "is_not_null", column="y")])


def test_rule_set_report_agrees_with_python_checks(spark):
    args = "struct<column:string,columns:array<string>,regex:string,expression:string,msg:string>"
    rows = [
        ("good", 1, "a", "error", "is_not_null", ("c", None, None, None, None)),
        ("good", 2, "b", "warn", "is_unique", (None, ["c", "d"], None, None, None)),
        ("dup", 1, "a", "error", "is_not_null", ("c", None, None, None, None)),
        ("dup", 2, "a", "warn", "is_not_null", ("d", None, None, None, None)),
        ("nullname", 1, None, "error", "is_not_null", ("c", None, None, None, None)),
        ("noargs", 1, "a", "error", "regex_match", None),
        ("emptycols", 1, "a", "error", "is_unique", (None, [], None, None, None)),
    ]
    dq = spark.createDataFrame(rows, f"rule_set string, rule_order int, name string, criticality string, "
                                     f"function string, arguments {args}")
    report = {r.rule_set: (r.rule_count, r.valid) for r in quality.rule_set_report(dq).collect()}
    assert report == {"good": (2, True), "dup": (2, False), "nullname": (1, False), "noargs": (1, False),
                      "emptycols": (1, False)}
    for name, (_, valid) in report.items():
        assert (not quality.rule_set_problems(quality.rules_from_table(dq, name))) == valid



RULE_FILE = r"""
- name: customer_id_required
  criticality: error
  check:
    function: is_not_null_and_not_empty
    arguments:
      column: customer_id

- name: email_format
  criticality: warn
  check:
    function: regex_match
    arguments:
      column: email
      regex: '^[^@\s]+@[^@\s]+\.[^@\s]+\z'
"""


def test_heavy_keys_and_rows_without_keys_are_marked_without_a_shuffle_of_their_own(spark, monkeypatch):
    rows = [("hot", 1)] * 40 + [("warm", 1)] * 3 + [("one", 1), ("hot", None)] + [(None, 2)] * 30
    df = spark.createDataFrame(rows, "`a.b` string, n int").repartition(6)
    df = df.select(F.col("`a.b`").alias("k"), "n", F.lit("x").alias("odd.name"))
    for heavy in (quality.HEAVY_KEY_ROWS, 10):
        monkeypatch.setattr(quality, "HEAVY_KEY_ROWS", heavy)
        found = quality.annotate(df, [Rule("u", "error", "is_unique", columns=("k", "n"))])
        assert found.columns == ["k", "n", "odd.name", "_errors", "_warnings"]
        assert Counter((r.k, r.n, len(r["_errors"])) for r in found.collect()) == {
            ("hot", 1, 1): 40, ("warm", 1, 1): 3, ("one", 1, 0): 1, ("hot", None, 0): 1, (None, 2, 0): 30}


def test_a_line_break_at_the_end_is_part_of_the_value(spark):
    values = spark.createDataFrame([("a@b.co", "TX"), ("a@b.co\n", "TX\n")], "email string, state string")
    for column, pattern in (("email", patterns.EMAIL_LOOSE), ("email", patterns.EMAIL_STRICT), ("state", patterns.STATE_CODE)):
        assert [r[0] for r in values.select(F.col(column).rlike(pattern)).collect()] == [True, False]


@pytest.mark.parametrize("rows", [[("a", 1), (None, 2), ("", 3), ("a", 1)], []])
def test_metrics_counted_during_the_write_equal_those_of_the_written_rows(spark, scratch, rows):
    rule_set = [Rule("named", "error", "is_not_null", column="k"), Rule("filled", "warn", "is_not_null_and_not_empty", column="k"),
                Rule("once", "error", "is_unique", columns=("k", "n"))]
    annotated = quality.annotate(spark.createDataFrame(rows, "k string, n int"), rule_set)
    counted = quality.write_counted(annotated, f"{scratch}/rows", "t", "r1", rule_set)
    stored = quality.metrics(spark.read.parquet(f"{scratch}/rows"), "t", "r1", rule_set)
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, stored.collect()))
    assert {r.metric: r.value for r in counted.collect()}["rule:once"] == (2 if rows else 0)
