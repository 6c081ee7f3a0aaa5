"""Reference SQL for the batch queries, written for DuckDB over the same tables.

Each file in ``sql/`` states, in plain SQL, what one query returns; the test
suite runs it over the tables registered as views and compares the rows with
the Spark result.  The SQL is a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Batch query -> the SQL file stating its result.
QUERY_SQL = {
    "customer_scd1_current": "current_customers",
    "customer_scd2_history": "customer_history",
    "sequenced_events": "sequenced_events",
    "latest_per_key": "latest_event_per_customer",
    "version_intervals": "event_intervals",
    "valid_operations": "known_operations",
    "quality_flags": "event_quality_flags",
    "scd2_track_history": "history_on_city_state",
    "scd2_track_state_only": "history_on_state",
    "scd2_as_of": "customers_as_of",
    "history_current_rows": "legacy_current_rows",
    "contact_scd1": "current_contacts",
    "contact_scd2": "contact_history",
    "gated_scd1": "gated_current_customers",
    "gated_scd2": "gated_customer_history",
    "scd2_apply_onto_history": "legacy_history_continued",
    "contact_changes_with_customer": "contact_changes_with_customer",
    "customer_contact_history": "customers_with_contact_points",
    "history_repair_job": "repaired_history",
    "snapshot_reconciliation_job": "snapshot_disagreements",
    "snapshot_changes": "snapshot_change_events",
    "snapshot_scd2": "snapshot_history",
    "scd1_merge_into_snapshot": "snapshot_merged_customers",
    "bronze_rules_annotate": "bronze_annotated_events",
    "bronze_rules_valid": "bronze_valid_events",
    "bronze_rules_quarantine": "bronze_quarantined_events",
    "bronze_rules_metrics": "bronze_run_metrics",
    "bronze_rules_per_rule": "bronze_rule_failures",
    "unique_key_violations": "repeated_event_keys",
    "rule_set_check": "rule_set_validity",
    "table_validation_job": "contact_feed_quarantine",
    "dq_metrics_accumulate": "bronze_metrics_two_runs",
    "history_rules_quarantine": "history_version_quarantine",
    "daily_change_counts": "daily_change_counts",
    "snapshot_rules_split": "snapshot_rule_quarantine",
    "contact_scd2_as_of": "contacts_as_of",
    "late_arrival_report": "late_arrivals_by_day",
    "quarantine_release_job": "repaired_quarantine",
    "gold_change_feed_job": "daily_customer_changes",
    "daily_customers_by_state": "live_customers_by_day",
}


def sql_for(query: str) -> str:
    return (SQL_DIR / f"{QUERY_SQL[query]}.sql").read_text()
