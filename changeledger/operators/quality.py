"""Declarative data-quality rules: annotate, split and measure a table.

A rule names a check, a criticality (``error`` or ``warn``) and the check's
arguments.  Five checks exist:

========================== ==================================================
``is_not_null``            fails when the column is NULL
``is_not_null_and_not_empty`` fails when the column is NULL or ``''``
``regex_match``            fails when a non-NULL value does not match
``sql_expression``         fails when the expression is FALSE (NULL passes)
``is_unique``              fails every row whose column tuple, free of NULLs,
                           occurs on two or more rows
========================== ==================================================

:func:`annotate` adds ``_errors`` and ``_warnings`` (lists of ``{name,
message}`` in rule order) to every row in one projection; uniqueness is
decided by a map-side combined count per key tuple joined back to the rows.
:func:`split` gives the valid side (no error; warnings allowed) and the
quarantine (any error or warning), so a row with only warnings is in both.
Validation audits and never drops input: callers decide whether to gate.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from changeledger.functions.columns import all_not_null

CHECKS = ("is_not_null", "is_not_null_and_not_empty", "regex_match", "sql_expression", "is_unique")
CRITICALITIES = ("error", "warn")
ISSUE_TYPE = "array<struct<name:string,message:string>>"
ERRORS, WARNINGS = "_errors", "_warnings"
METRICS = ("input_rows", "error_rows", "warning_rows", "valid_rows", "quarantined_rows")


@dataclass(frozen=True)
class Rule:
    name: str | None
    criticality: str | None
    function: str | None
    column: str | None = None
    columns: tuple[str | None, ...] | None = None
    regex: str | None = None
    expression: str | None = None
    msg: str | None = None

    @classmethod
    def from_mapping(cls, item: Mapping) -> "Rule":
        """A rule from its file form: name, criticality, check.function, check.arguments."""
        check = item.get("check") or {}
        args = check.get("arguments") or {}
        cols = args.get("columns")
        return cls(name=item.get("name"), criticality=item.get("criticality"), function=check.get("function"),
                   column=args.get("column"), columns=tuple(cols) if cols is not None else None,
                   regex=args.get("regex"), expression=args.get("expression"), msg=args.get("msg"))

    def problems(self) -> list[str]:
        """What makes this rule unusable, if anything."""
        out = []
        if self.name is None:
            out.append("rule without a name")
        if self.criticality not in CRITICALITIES:
            out.append(f"rule {self.name!r}: criticality must be error or warn, not {self.criticality!r}")
        if self.function not in CHECKS:
            out.append(f"rule {self.name!r}: unknown check {self.function!r}")
        if self.function in ("is_not_null", "is_not_null_and_not_empty", "regex_match") and self.column is None:
            out.append(f"rule {self.name!r}: {self.function} needs a column")
        if self.function == "regex_match" and self.regex is None:
            out.append(f"rule {self.name!r}: regex_match needs a regex")
        if self.function == "sql_expression" and self.expression is None:
            out.append(f"rule {self.name!r}: sql_expression needs an expression")
        if self.function == "is_unique" and (not self.columns or any(c is None for c in self.columns)):
            out.append(f"rule {self.name!r}: is_unique needs a non-empty list of columns")
        return out

    def message(self) -> str:
        if self.function == "sql_expression" and self.msg is not None:
            return self.msg
        if self.function == "is_not_null":
            return f"Column '{self.column}' value is null"
        if self.function == "is_not_null_and_not_empty":
            return f"Column '{self.column}' value is null or empty"
        if self.function == "regex_match":
            return f"Column '{self.column}' does not match pattern '{self.regex}'"
        if self.function == "is_unique":
            return f"Value of columns [{', '.join(self.columns)}] is not unique"
        return f"Value is not matching expression: {self.expression}"


def rule_set_problems(rules: Sequence[Rule]) -> list[str]:
    """Every problem of a rule set; an empty list means it is well formed."""
    out = [p for r in rules for p in r.problems()]
    names = [r.name for r in rules if r.name is not None]
    out += [f"rule name {n!r} is used more than once" for n in sorted({n for n in names if names.count(n) > 1})]
    return out


def check_rule_set(rules: Sequence[Rule]) -> list[Rule]:
    """Raise ``ValueError`` for a malformed rule set; return it otherwise."""
    problems = rule_set_problems(rules)
    if problems:
        raise ValueError("invalid rule set: " + "; ".join(problems))
    return list(rules)


def rules_from_yaml(text: str) -> list[Rule]:
    """Rules from a YAML list of ``name``, ``criticality`` and ``check`` (function and arguments)."""
    import yaml

    items = yaml.safe_load(text) or []
    if not isinstance(items, list):
        raise ValueError("a rule file holds a list of rules")
    return [Rule.from_mapping(item) for item in items]


def load_rules(path: str) -> list[Rule]:
    """Read and check a rule file; a malformed file raises before any data is read."""
    with open(path, encoding="utf-8") as fh:
        return check_rule_set(rules_from_yaml(fh.read()))


def rules_from_table(dq_rules: DataFrame, rule_set: str) -> list[Rule]:
    """Read one stored rule set, in rule order.  Rule sets are small configuration."""
    rows = (dq_rules.where(F.col("rule_set") == rule_set).dropDuplicates(["rule_set", "rule_order"])
            .orderBy("rule_order").collect())
    if not rows:
        raise ValueError(f"no rule set is named {rule_set!r}")
    rules = []
    for row in rows:
        a = row["arguments"]
        a = a.asDict() if a is not None else {}
        cols = a.get("columns")
        rules.append(Rule(name=row["name"], criticality=row["criticality"], function=row["function"],
                          column=a.get("column"), columns=tuple(cols) if cols is not None else None,
                          regex=a.get("regex"), expression=a.get("expression"), msg=a.get("msg")))
    return rules


def rule_set_report(dq_rules: DataFrame) -> DataFrame:
    """One row per stored rule set: its rule count and whether it is well formed.

    The same conditions as :meth:`Rule.problems`, evaluated as DataFrame
    expressions so any number of stored sets is checked in one job.
    """
    a = F.col("arguments")
    fn = F.col("function")
    needs_column = fn.isin("is_not_null", "is_not_null_and_not_empty", "regex_match")
    cols = a.getField("columns")
    rule_ok = (F.col("name").isNotNull()
               & F.coalesce(F.col("criticality").isin(*CRITICALITIES), F.lit(False))
               & F.coalesce(fn.isin(*CHECKS), F.lit(False))
               & (~needs_column | a.getField("column").isNotNull())
               & ((fn != "regex_match") | a.getField("regex").isNotNull())
               & ((fn != "sql_expression") | a.getField("expression").isNotNull())
               & ((fn != "is_unique") | (cols.isNotNull() & (F.size(cols) > 0)
                                         & F.forall(cols, lambda c: c.isNotNull()))))
    rules = dq_rules.dropDuplicates(["rule_set", "rule_order"])
    name_use = F.count(F.lit(1)).over(Window.partitionBy("rule_set", "name"))
    per_rule = rules.select("rule_set", F.coalesce(rule_ok, F.lit(False)).alias("_ok"),
                            (F.col("name").isNull() | (name_use == 1)).alias("_unique_name"))
    return (per_rule.groupBy("rule_set")
            .agg(F.count(F.lit(1)).alias("rule_count"),
                 F.bool_and(F.col("_ok") & F.col("_unique_name")).alias("valid")))


def _failure(rule: Rule, dup_flags: Mapping[str, str]) -> Column:
    f = rule.function
    if f == "is_not_null":
        return F.col(rule.column).isNull()
    if f == "is_not_null_and_not_empty":
        c = F.col(rule.column)
        return c.isNull() | (c.cast("string") == F.lit(""))
    if f == "regex_match":
        return F.coalesce(~F.col(rule.column).cast("string").rlike(rule.regex), F.lit(False))
    if f == "sql_expression":
        return F.coalesce(~F.expr(rule.expression), F.lit(False))
    if f == "is_unique":
        return F.coalesce(F.col(dup_flags[rule.name]), F.lit(False))
    raise ValueError(f"unknown check {f!r}")


def _issues(rules: Iterable[Rule], dup_flags: Mapping[str, str]) -> Column:
    entries = [F.when(_failure(r, dup_flags), F.struct(F.lit(r.name).alias("name"), F.lit(r.message()).alias("message")))
               for r in rules]
    if not entries:
        return F.array().cast(ISSUE_TYPE)
    return F.array_compact(F.array(*entries)).cast(ISSUE_TYPE)


#: Keys with more rows than this find out that they repeat from a broadcast table.  Of a billion rows these are
#: a thousand keys at most.
HEAVY_KEY_ROWS = 1_000_000


def _mark_repeated(rows: DataFrame, columns: Sequence[str], flag: str) -> DataFrame:
    """Add ``flag``: TRUE where the key tuple is free of NULLs and occurs on two or more rows, else NULL.

    Counting is combined map-side.  Rows of heavy keys, and rows without a key, are not shuffled, so none of them
    meet in one task, however many or alike they are.
    """
    has_key = all_not_null(columns)
    repeated = rows.where(has_key).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    marked = lambda keys: keys.select(*columns, F.lit(True).alias(flag))
    looked_up = rows.join(F.broadcast(marked(repeated.where(F.col("_n") > HEAVY_KEY_ROWS))), list(columns), "left")
    settled = F.col(flag).isNotNull() | ~has_key
    others = looked_up.where(~settled).drop(flag).join(marked(repeated.where(F.col("_n") <= HEAVY_KEY_ROWS)), list(columns), "left")
    return looked_up.where(settled).unionByName(others)


def annotate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every input row with ``_errors`` and ``_warnings`` added, in rule order."""
    rules = check_rule_set(rules)
    out = df
    dup_flags: dict[str, str] = {}
    for i, rule in enumerate(r for r in rules if r.function == "is_unique"):
        flag = f"_dq_dup_{i}"
        out = _mark_repeated(out, rule.columns, flag)
        dup_flags[rule.name] = flag
    errors = _issues([r for r in rules if r.criticality == "error"], dup_flags)
    warnings = _issues([r for r in rules if r.criticality == "warn"], dup_flags)
    return out.select(*[f"`{c}`" for c in df.columns],
                      errors.alias(ERRORS), warnings.alias(WARNINGS))


def valid_rows(annotated: DataFrame) -> DataFrame:
    """Rows without errors (warnings allowed), without the rule metadata."""
    return annotated.where(F.size(ERRORS) == 0).drop(ERRORS, WARNINGS)


def valid_keyed_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Valid rows without a NULL in the columns of the set's one ``is_unique`` error rule.

    Rows that are alone under their key come out of one aggregate, combined map-side, so repeated keys need
    not be looked up by a join.
    """
    rules = check_rule_set(rules)
    [unique] = [r for r in rules if r.function == "is_unique" and r.criticality == "error"]
    values = F.struct(*[c for c in df.columns if c not in unique.columns])
    alone = (df.where(all_not_null(unique.columns)).groupBy(*unique.columns)
             .agg(F.count(F.lit(1)).alias("_n"), F.first(values).alias("_row")).where(F.col("_n") == 1))
    rows = alone.select(*[F.col(c) if c in unique.columns else F.col("_row")[c].alias(c) for c in df.columns])
    return valid_rows(annotate(rows, [r for r in rules if r.criticality == "error" and r is not unique]))


def quarantined_rows(annotated: DataFrame) -> DataFrame:
    """Rows with any error or warning, keeping the rule metadata."""
    return annotated.where((F.size(ERRORS) + F.size(WARNINGS)) > 0)


def split(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine) for a table under a rule set."""
    annotated = annotate(df, rules)
    return valid_rows(annotated), quarantined_rows(annotated)


def _long_form(wide_aggs: Sequence[Column], names: Sequence[str], df: DataFrame,
               name_col: str, value_col: str) -> DataFrame:
    """Aggregate once, then turn the one wide row into one row per named value."""
    slots = [f"_m{i}" for i in range(len(names))]
    wide = df.agg(*[c.alias(s) for c, s in zip(wide_aggs, slots)])
    long = wide.unpivot([], slots, "_slot", "_value")
    label = F.create_map(*[x for s, n in zip(slots, names) for x in (F.lit(s), F.lit(n))])
    return long.select(label[F.col("_slot")].alias(name_col), F.col("_value").cast("bigint").alias(value_col))


def summary_counts() -> list[Column]:
    has_err = F.size(ERRORS) > 0
    has_warn = F.size(WARNINGS) > 0
    return [F.count(F.lit(1)).alias("input_rows"),
            F.count_if(has_err).alias("error_rows"),
            F.count_if(has_warn).alias("warning_rows"),
            F.count_if(~has_err).alias("valid_rows"),
            F.count_if(has_err | has_warn).alias("quarantined_rows")]


def _named(name: str):
    return lambda issue: issue.getField("name") == F.lit(name)


def rule_counts(rules: Sequence[Rule]) -> list[Column]:
    out = []
    for r in rules:
        arr = ERRORS if r.criticality == "error" else WARNINGS
        out.append(F.count_if(F.exists(arr, _named(r.name))))
    return out


def metric_columns(rules: Sequence[Rule] | None = None, rule_prefix: str = "rule:") -> dict[str, Column]:
    """The counts of one run over annotated rows by metric name, with ``rules`` also each rule's failing rows."""
    counts = dict(zip(METRICS, summary_counts(), strict=True))
    if rules:
        counts |= {f"{rule_prefix}{r.name}": count for r, count in zip(rules, rule_counts(rules), strict=True)}
    return counts


def metrics(annotated: DataFrame, run_name: str, run_id: str,
            rules: Sequence[Rule] | None = None, rule_prefix: str = "rule:") -> DataFrame:
    """Row-level quality counts of one run, in long form (run_name, run_id, metric, value).

    With ``rules``, one more metric per rule (``rule:<name>``) counts its failing rows.
    All counts come from a single aggregate.
    """
    counts = metric_columns(rules, rule_prefix)
    long = _long_form(list(counts.values()), list(counts), annotated, "metric", "value")
    return long.select(F.lit(run_name).alias("run_name"), F.lit(run_id).alias("run_id"), "metric", "value")


def write_counted(annotated: DataFrame, path: str, run_name: str, run_id: str, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Write annotated rows and return what ``metrics`` gives for them, counted during the write."""
    counts, seen = metric_columns(rules), Observation()
    slots = [count.alias(f"_m{i}") for i, count in enumerate(counts.values())]
    annotated.observe(seen, *slots).write.parquet(path)
    values = [(run_name, run_id, name, seen.get[f"_m{i}"]) for i, name in enumerate(counts)]
    return annotated.sparkSession.createDataFrame(values, "run_name string, run_id string, metric string, value bigint")


def per_rule_failures(annotated: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule_name, criticality and failed_rows (0 when it never fails)."""
    long = _long_form(rule_counts(rules), [r.name for r in rules], annotated, "rule_name", "failed_rows")
    crit = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.lit(r.criticality))])
    return long.select("rule_name", crit[F.col("rule_name")].alias("criticality"), "failed_rows")
