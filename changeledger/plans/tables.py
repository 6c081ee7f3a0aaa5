"""Batch queries over a folder of Parquet tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; nothing is collected.
Inputs are read with only the columns a query needs, so the Parquet scan
prunes the rest and receives the NULL filters.
"""

from __future__ import annotations

import datetime as dt
import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeledger.operators import changes, projections, quality, setops
from changeledger.operators.ordered import ScanOutputs, ordered_scan
from changeledger.plans.presets import CONTACT_SPEC, CUSTOMER_SPEC, SNAPSHOT_SPEC
from changeledger.plans.rulesets import BRONZE_RULES, GOLD_RULES, SILVER_SCD1_RULES, SILVER_SCD2_RULES, rules
from changeledger.plans.validation import validate_named_tables, validate_stored_rule_set, validate_table
from changeledger.session import new_work_dir, table_path
from changeledger.sources.schemas import (CONTACT_COLUMNS, CUSTOMER_COLUMNS, END_COLUMN, EVENT_COLUMNS,
                                          START_COLUMN)
from changeledger.sources.tables import register_view, safe_name, write_overwrite
from changeledger.streaming.published_changes import publish_daily_changes

# 2026-02-15 00:00 UTC in the customer feed's sequence units (epoch seconds x 10^8).
DEFAULT_AS_OF_SEQUENCE = 177111360000000000

# The year-end snapshot that seeds the customer master before the feed starts.
DEFAULT_BASE_SNAPSHOT = dt.date(2025, 12, 31)

HISTORY_COLUMNS = CUSTOMER_COLUMNS + [START_COLUMN, END_COLUMN]


def read(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def customer_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer change feed's eight event fields."""
    return read(spark, tables_dir, "cdc_events", EVENT_COLUMNS)


def contact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "contact_cdc", CONTACT_COLUMNS + ["op", "changed_at"])


# --- type 1 and type 2 over the customer feed -------------------------------------------

def customer_scd1_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state per customer: the highest-sequence event wins; deleted keys are absent."""
    return changes.apply_scd1(customer_events(spark, tables_dir), CUSTOMER_SPEC)


def customer_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full version history per customer with half-open [__START_AT, __END_AT) intervals."""
    return changes.apply_scd2(customer_events(spark, tables_dir), CUSTOMER_SPEC)


def sequenced_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per (customer, sequence), numbered 1..n in sequence order within each customer."""
    out = changes.sequence_events(customer_events(spark, tables_dir), CUSTOMER_SPEC)
    return out.select(*EVENT_COLUMNS, "event_position")


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest event per customer, deletes included as ordinary rows."""
    return changes.latest_per_key(customer_events(spark, tables_dir), CUSTOMER_SPEC).select(*EVENT_COLUMNS)


def version_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event, deletes included, with [start_at, end_at) up to its customer's next event."""
    out = changes.version_intervals(customer_events(spark, tables_dir), CUSTOMER_SPEC)
    return out.select(*EVENT_COLUMNS, "start_at", "end_at")


def valid_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose operation is exactly INSERT, UPDATE or DELETE; repeats kept."""
    return projections.valid_operations(customer_events(spark, tables_dir))


def quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with a strict email-validity flag and a completeness flag."""
    return projections.quality_flags(customer_events(spark, tables_dir))


def scd2_track_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history that opens a version only when city or state changes."""
    return changes.track_history(customer_events(spark, tables_dir), CUSTOMER_SPEC, ["city", "state"])


def scd2_track_state_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history that opens a version only when state changes."""
    return changes.track_history(customer_events(spark, tables_dir), CUSTOMER_SPEC, ["state"])


def scd2_as_of(spark: SparkSession, tables_dir: str, at: int = DEFAULT_AS_OF_SEQUENCE) -> DataFrame:
    """Customers as they were at one sequence value.

    The versions of the type-2 history valid at ``at`` are exactly the type-1
    state over the events up to ``at``; computing the latter needs one
    aggregate and lets the sequence filter reach the Parquet scan.
    """
    return changes.scd1_as_of(customer_events(spark, tables_dir), CUSTOMER_SPEC, at)


def history_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open versions of the legacy type-2 dimension, as stored (no repair)."""
    hist = read(spark, tables_dir, "dim_history", HISTORY_COLUMNS)
    return projections.gold_from_scd2(hist)


def scd2_apply_onto_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy type-2 dimension continued with the feed: open versions closed, new versions appended."""
    hist = read(spark, tables_dir, "dim_history", HISTORY_COLUMNS)
    return changes.continue_history(hist, customer_events(spark, tables_dir), CUSTOMER_SPEC)


# --- contact points --------------------------------------------------------------------

def contact_scd1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contact points per (customer, channel)."""
    return changes.apply_scd1(contact_events(spark, tables_dir), CONTACT_SPEC)


def contact_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact-point history per (customer, channel) with timestamp validity intervals."""
    return changes.apply_scd2(contact_events(spark, tables_dir), CONTACT_SPEC)


# --- gated application: only events that pass the bronze error rules -------------------

def _gated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.valid_keyed_rows(customer_events(spark, tables_dir), rules(BRONZE_RULES))


def gated_scd1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-1 state from the events without bronze errors."""
    return changes.apply_scd1(_gated_events(spark, tables_dir), CUSTOMER_SPEC)


def gated_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history from the events without bronze errors."""
    return changes.apply_scd2(_gated_events(spark, tables_dir), CUSTOMER_SPEC)


# --- snapshots ------------------------------------------------------------------------

def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "customer_snapshots", ["snapshot_date"] + CUSTOMER_COLUMNS)


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT, UPDATE and DELETE events from consecutive monthly snapshots."""
    return changes.snapshot_changes(snapshots(spark, tables_dir), ["customer_id"], "snapshot_date",
                                    CUSTOMER_COLUMNS)


def snapshot_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history from snapshots, valid between snapshot dates."""
    events = snapshot_changes(spark, tables_dir)
    return changes.apply_scd2(events, SNAPSHOT_SPEC)


def _unique_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer snapshots with one row per date and customer, the greatest."""
    payload = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    return (snapshots(spark, tables_dir).where(F.col("customer_id").isNotNull()).groupBy("snapshot_date", "customer_id")
            .agg(F.max(F.struct(*payload)).alias("_r"))
            .select("snapshot_date", "customer_id", *[F.col("_r").getField(c).alias(c) for c in payload]))


def snapshot_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the customers kept from the feed disagree with the source's later full extracts.

    The earliest extract and the feed give the customers expected at the end of each later extract's day.
    """
    actual = _unique_snapshots(spark, tables_dir)
    first, *later = [r[0] for r in actual.select("snapshot_date").distinct().orderBy("snapshot_date").collect()] or [None]
    if not later:
        nothing = actual.select("snapshot_date", "customer_id", F.lit("").alias("status"), F.array().cast("array<string>").alias("different_columns"))
        return nothing.limit(0)
    day_end = lambda day: ((day - dt.date(1970, 1, 1)).days + 1) * DAY_SEQUENCE
    base = actual.where(F.col("snapshot_date") == F.lit(first)).drop("snapshot_date")
    expected = changes.states_before(base, customer_events(spark, tables_dir), CUSTOMER_SPEC, {d: day_end(d) for d in later}, "snapshot_date")
    return setops.row_differences(actual.where(F.col("snapshot_date") > F.lit(first)), expected, ["snapshot_date", "customer_id"],
                                  [c for c in CUSTOMER_COLUMNS if c != "customer_id"])


def contact_changes_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact change beside the customer version that was valid when it was made."""
    contacts = read(spark, tables_dir, "contact_cdc", ["customer_id", "channel", "address", "op", "changed_at"])
    made_at = F.unix_micros("changed_at") * (DAY_SEQUENCE // 86_400_000_000)
    return changes.join_version_at(contacts, made_at, customer_events(spark, tables_dir), CUSTOMER_SPEC)


def customer_contact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One type-2 dimension of customers with the contact points valid at the time.

    A customer version is cut wherever one of the customer's contact versions starts or ends.  Each piece takes the
    customer version, then the version of each of the customer's channels, that was valid at its start, so versions
    are never joined by overlap and a busy customer spreads over several tasks.
    """
    feed, contacts = customer_events(spark, tables_dir), contact_events(spark, tables_dir)
    per_micro = DAY_SEQUENCE // 86_400_000_000
    versions = changes.apply_scd2(contacts, CONTACT_SPEC)
    bounds = versions.select("customer_id", F.explode(F.array(START_COLUMN, END_COLUMN)).alias("at")).where("at is not null")
    cuts = (feed.where("customer_id is not null and sequence_num is not null").select("customer_id", F.col("sequence_num").alias("at"))
            .unionByName(bounds.select("customer_id", (F.unix_micros("at") * per_micro).alias("at"))).distinct())
    pieces = ordered_scan(cuts, ["customer_id"], ["at"], ScanOutputs(lead={"until": "at"}))
    pieces = changes.join_version_at(pieces, F.col("at"), feed, CUSTOMER_SPEC).where(F.col(START_COLUMN).isNotNull()).drop(START_COLUMN)

    channels = contacts.select("customer_id", "channel").distinct()
    points = pieces.select("customer_id", F.struct(*pieces.columns).alias("piece")).join(channels, "customer_id", "left")
    valid = changes.join_version_at(points, F.timestamp_micros(F.expr(f"piece.at div {per_micro}")), contacts, CONTACT_SPEC)
    point = F.when(F.col(START_COLUMN).isNotNull(), F.struct("channel", "address"))
    return (valid.groupBy("customer_id", F.col("piece.at").alias("at"))  # one row for each channel
            .agg(F.first("piece").alias("piece"), F.sort_array(F.collect_list(point)).alias("contact_points"))
            .select(*[F.col(f"piece.{c}").alias(c) for c in CUSTOMER_COLUMNS], F.col("at").alias(START_COLUMN),
                    F.col("piece.until").alias(END_COLUMN), "contact_points"))


def scd1_merge_into_snapshot(spark: SparkSession, tables_dir: str,
                             base_date: dt.date = DEFAULT_BASE_SNAPSHOT) -> DataFrame:
    """The feed upserted into a snapshot taken as the initial customer state."""
    base = _unique_snapshots(spark, tables_dir).where(F.col("snapshot_date") == F.lit(base_date)).drop("snapshot_date")
    return changes.merge_into_base(base, customer_events(spark, tables_dir), CUSTOMER_SPEC)


# --- quality over the customer layers --------------------------------------------------

def bronze_rules_annotate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its bronze rule failures, split by severity."""
    return quality.annotate(customer_events(spark, tables_dir), rules(BRONZE_RULES))


def bronze_rules_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events without bronze errors (warnings allowed)."""
    return quality.valid_rows(bronze_rules_annotate(spark, tables_dir))


def bronze_rules_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with any bronze error or warning, with the failure metadata."""
    return quality.quarantined_rows(bronze_rules_annotate(spark, tables_dir))


def bronze_rules_metrics(spark: SparkSession, tables_dir: str, run_name: str = "bronze",
                         run_id: str = "run-1") -> DataFrame:
    """Row-level counts of one bronze validation run."""
    return quality.metrics(bronze_rules_annotate(spark, tables_dir), run_name, run_id)


def bronze_rules_per_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure count of every bronze rule, zero included."""
    return quality.per_rule_failures(bronze_rules_annotate(spark, tables_dir), rules(BRONZE_RULES))


def scd1_silver_rules_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the type-1 silver table under its rule set."""
    silver = customer_scd1_current(spark, tables_dir)
    return quality.quarantined_rows(quality.annotate(silver, rules(SILVER_SCD1_RULES)))


def gold_rules_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the customer gold table under the gold rule set."""
    gold = projections.gold_from_scd1(customer_scd1_current(spark, tables_dir))
    return quality.quarantined_rows(quality.annotate(gold, rules(GOLD_RULES)))


def scd2_silver_rules_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the legacy type-2 dimension under the type-2 silver rule set."""
    hist = read(spark, tables_dir, "dim_history", HISTORY_COLUMNS)
    return quality.quarantined_rows(quality.annotate(hist, rules(SILVER_SCD2_RULES)))


def snapshot_rules_split(spark: SparkSession, tables_dir: str, rule_set: str = "snapshot_current") -> DataFrame:
    """Quarantine of the customer snapshots under a rule set stored in dq_rules."""
    stored = quality.check_rule_set(quality.rules_from_table(read(spark, tables_dir, "dq_rules"), rule_set))
    return quality.quarantined_rows(quality.annotate(snapshots(spark, tables_dir), stored))


def rule_set_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored rule sets are well formed, with their rule counts."""
    return quality.rule_set_report(read(spark, tables_dir, "dq_rules"))


def unique_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(customer, sequence) pairs on two or more events, with row and distinct-event counts.

    Two map-side combined aggregates: first per distinct event, then per pair.
    """
    ev = customer_events(spark, tables_dir).where(
        F.col("customer_id").isNotNull() & F.col("sequence_num").isNotNull())
    per_event = ev.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (per_event.groupBy("customer_id", "sequence_num")
            .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_events"))
            .where(F.col("row_count") > 1))


# --- quality jobs that save their outputs --------------------------------------------------

def table_validation_job(spark: SparkSession, tables_dir: str, table: str = "contact_cdc",
                         rule_set: str = "contact_feed", out_dir: str | None = None,
                         run_id: str = "run-1") -> DataFrame:
    """Check one table against a stored rule set; save valid rows, quarantine and metrics.

    Returns the saved quarantine.  A malformed rule set raises before the table is read.
    """
    out_dir = out_dir or new_work_dir(spark, "table_validation")
    dq_rules = read(spark, tables_dir, "dq_rules")
    outs = validate_stored_rule_set(spark, read(spark, tables_dir, table), dq_rules, rule_set, out_dir, table, run_id)
    return spark.read.parquet(outs.quarantine)


def dq_metrics_accumulate(spark: SparkSession, tables_dir: str, run_ids: tuple[str, ...] = ("run-1", "run-2"),
                          out_dir: str | None = None) -> DataFrame:
    """Validate the change feed once per run id; metrics accumulate, outputs are replaced."""
    out_dir = out_dir or new_work_dir(spark, "bronze_metrics")
    outs = None
    for run_id in run_ids:
        outs = validate_table(customer_events(spark, tables_dir), rules(BRONZE_RULES), out_dir, "cdc_events",
                              run_name="bronze", run_id=run_id, per_rule_metrics=False)
    return spark.read.parquet(outs.metrics)


def _repaired_operation() -> Column:
    """INSERT, UPDATE or DELETE where the operation is one apart from ASCII case and surrounding spaces."""
    upper = F.translate(F.trim("operation"), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(upper.isin(*projections.VALID_OPERATIONS), upper).otherwise(F.col("operation"))


def quarantine_release_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair change events that break an error rule, and release those that then pass.

    Copies of an event count once when the rules are checked again.  Saves ``quarantine`` (the events that stay),
    ``silver`` and ``gold`` (customers from the valid and the released events).  Returns every repaired event with
    the number of rows it stands for, whether it was released, and the names of the rules it still breaks.
    """
    out_dir = out_dir or new_work_dir(spark, "quarantine-release")
    errors = [r for r in rules(BRONZE_RULES) if r.criticality == "error"]
    checked = f"{new_work_dir(spark, 'annotated')}/rows"
    quality.annotate(customer_events(spark, tables_dir), errors).write.parquet(checked)
    annotated = spark.read.parquet(checked)
    repaired = (annotated.where(F.size(quality.ERRORS) > 0).withColumn("operation", _repaired_operation())
                .groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    names = F.transform(quality.ERRORS, lambda issue: issue["name"])
    write_overwrite(quality.annotate(repaired, errors).select(
        *EVENT_COLUMNS, "copies", (F.size(quality.ERRORS) == 0).alias("released"), names.alias("error_rules")), f"{out_dir}/events")
    events = spark.read.parquet(f"{out_dir}/events")
    write_overwrite(events.where("not released").drop("released"), f"{out_dir}/quarantine")
    applied = quality.valid_rows(annotated).unionByName(events.where("released").select(*EVENT_COLUMNS))
    write_overwrite(changes.apply_scd1(applied, CUSTOMER_SPEC), f"{out_dir}/silver")
    write_overwrite(projections.gold_from_scd1(spark.read.parquet(f"{out_dir}/silver")), f"{out_dir}/gold")
    return events


def gold_change_feed_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each day's deliveries inserted, updated or deleted in the gold customer table.

    A file lands on the UTC day of its earliest arrival.  Run again with the same ``out_dir``, the job adds the
    days that landed since.
    """
    rows = read(spark, tables_dir, "cdc_events", [*EVENT_COLUMNS, "source_file", "arrived_at"])
    landed = F.floor(F.unix_micros(F.min("arrived_at")) / 86_400_000_000).cast("int")
    files = rows.groupBy("source_file").agg(F.date_from_unix_date(landed).alias("run_day"))
    events = rows.join(files, "source_file").select(*EVENT_COLUMNS, "run_day")
    return publish_daily_changes(events, out_dir or new_work_dir(spark, "gold-changes"), CUSTOMER_SPEC, "run_day")


# --- monitoring -------------------------------------------------------------------------------

def history_rules_quarantine(spark: SparkSession, tables_dir: str, rule_set: str = "history_versions") -> DataFrame:
    """Quarantine of the legacy type-2 dimension under a rule set stored in dq_rules."""
    stored = quality.check_rule_set(quality.rules_from_table(read(spark, tables_dir, "dq_rules"), rule_set))
    hist = read(spark, tables_dir, "dim_history", HISTORY_COLUMNS)
    return quality.quarantined_rows(quality.annotate(hist, stored))


def history_repair_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the legacy type-2 dimension: unique, ordered versions without overlaps.

    Versions without a customer or a start cannot be placed; they are saved in ``dim_history__unplaced``.
    """
    out_dir = out_dir or new_work_dir(spark, "history-repair")
    history = read(spark, tables_dir, "dim_history", HISTORY_COLUMNS)
    placed = F.coalesce(F.col("customer_id") != "", F.lit(False)) & F.col(START_COLUMN).isNotNull()
    write_overwrite(history.where(~placed), f"{out_dir}/dim_history__unplaced")
    return changes.repair_history(history.where(placed), CUSTOMER_SPEC)


def stored_tables_validation_job(spark: SparkSession, tables_dir: str, run_id: str = "run-1") -> DataFrame:
    """Check the tables that have a stored rule set, by name, and save valid rows, quarantine and metrics of each.

    The tables are registered in a database of this run.  Returns the saved metrics.
    """
    database = safe_name(os.path.basename(new_work_dir(spark, "stored_tables")))
    rule_sets = {"contact_cdc": "contact_feed", "customer_snapshots": "snapshot_current", "dim_history": "history_versions"}
    for table in rule_sets:
        register_view(spark, database, table, "As delivered.", f"SELECT * FROM parquet.`{table_path(tables_dir, table)}`")
    by_name = {f"{database}.{table}": rule_set for table, rule_set in rule_sets.items()}
    return validate_named_tables(spark, by_name, read(spark, tables_dir, "dq_rules"), run_id)


def daily_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events per arrival day (UTC) and operation as delivered, with the landing files they came in.

    Two map-side combined aggregates: per (day, operation, file), then per (day, operation),
    so a day or a file holding most of the feed is reduced before it is shuffled.
    """
    ev = read(spark, tables_dir, "cdc_events", ["operation", "source_file", "arrived_at"])
    # The UTC calendar day of the arrival instant, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("arrived_at")) / 86_400_000_000).cast("int"))
    per_file = (ev.groupBy(day.alias("arrival_date"), "operation", "source_file")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_file.groupBy("arrival_date", "operation")
            .agg(F.sum("_n").cast("bigint").alias("events"), F.count(F.lit(1)).alias("files")))


# An instant for point-in-time contact reads: 2026-02-15 00:00 UTC.
DEFAULT_CONTACT_AS_OF = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def contact_scd2_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_CONTACT_AS_OF) -> DataFrame:
    """Contact points as they were at one instant, from the changes up to it."""
    return changes.scd1_as_of(contact_events(spark, tables_dir), CONTACT_SPEC, at).select(*CONTACT_COLUMNS)


def scd2_history_rules_valid(spark: SparkSession, tables_dir: str, rule_set: str = "history_versions") -> DataFrame:
    """Versions of the legacy type-2 dimension that break no error rule of its stored rule set."""
    stored = quality.check_rule_set(quality.rules_from_table(read(spark, tables_dir, "dq_rules"), rule_set))
    return quality.valid_rows(quality.annotate(read(spark, tables_dir, "dim_history", HISTORY_COLUMNS), stored))


def contact_feed_metrics(spark: SparkSession, tables_dir: str, run_id: str = "run-1") -> DataFrame:
    """Metrics that the validation job saves for the contact feed, with a count for every rule."""
    out_dir = new_work_dir(spark, "contact_feed_metrics")
    outs = validate_stored_rule_set(spark, read(spark, tables_dir, "contact_cdc"), read(spark, tables_dir, "dq_rules"),
                                    "contact_feed", out_dir, "contact_cdc", run_id)
    return spark.read.parquet(outs.metrics)


#: A day in the feed's sequence units, hundredths of a microsecond.
DAY_SEQUENCE = 86_400_000_000 * 100


def daily_customers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live customers per state at the end of every UTC day.

    Each version adds one customer on the first day whose end it sees and takes it away on the day it ends.
    Summing these changes per state and day leaves a small table, over which the running totals are taken.
    """
    history = customer_scd2_history(spark, tables_dir)
    day_of = lambda c: F.expr(f"`{c}` div {DAY_SEQUENCE}")
    change = F.explode(F.array(F.struct(day_of(START_COLUMN).alias("day"), F.lit(1).alias("n")),
                               F.struct(day_of(END_COLUMN).alias("day"), F.lit(-1).alias("n")))).alias("change")
    changed = (history.select("state", change).where("change.day is not null")
               .groupBy("state", "change.day").agg(F.sum("change.n").alias("n")))
    last = history.agg(F.max(day_of(START_COLUMN)).alias("last"))
    by_day = Window.partitionBy("state").orderBy("day")
    totals = changed.select("state", "day", F.sum("n").over(by_day).alias("customers"), F.lead("day").over(by_day).alias("next"))
    until = F.least(F.col("next") - 1, F.col("last"))  # the last change holds to the last day
    return (totals.crossJoin(F.broadcast(last)).where((F.col("customers") > 0) & (F.col("day") <= until))  # one row
            .select(F.explode(F.sequence("day", until)).alias("day"), "state", "customers")
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "state", F.col("customers").cast("bigint").alias("customers")))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day, the events that landed after a newer event of their customer, and by how much.

    The earliest landing of any newer event is a running minimum from the customer's last sequence back.  It is
    taken within days of sequence and, over a small table, across them, so a hot customer is spread by day.
    """
    rows = read(spark, tables_dir, "cdc_events", [*EVENT_COLUMNS, "arrived_at"])
    events = (rows.where("customer_id is not null and sequence_num is not null")
              .groupBy(*EVENT_COLUMNS).agg(F.min("arrived_at").alias("landed"))
              .select("customer_id", "sequence_num", "landed", F.expr(f"sequence_num div {DAY_SEQUENCE}").alias("slice")))
    newer_slices = Window.partitionBy("customer_id").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = (events.groupBy("customer_id", "slice").agg(F.min("landed").alias("first"))
              .select("customer_id", "slice", F.min("first").over(newer_slices).alias("later_slices")))
    newer = Window.partitionBy("customer_id", "slice").orderBy(F.desc("sequence_num")).rangeBetween(Window.unboundedPreceding, -1)
    ahead = F.least(F.min("landed").over(newer), F.col("later_slices"))
    timed = events.join(slices, ["customer_id", "slice"]).select("landed", ahead.alias("ahead"))
    late = F.col("ahead") < F.col("landed")
    delay = F.when(late, F.unix_micros("landed") - F.unix_micros("ahead"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("landed") / 86_400_000_000).cast("int"))
    return timed.groupBy(day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("landed_events"), F.count_if(late).alias("late_events"),
        (F.sum(delay) / F.count(delay) / 1e6).alias("mean_delay_seconds"),
        (F.max(delay) / 1e6).alias("max_delay_seconds"))
