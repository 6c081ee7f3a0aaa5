"""Physical plans: no Python evaluation, and type 1 with a single shuffle."""

import contextlib
import io
import os

import pytest

from changeledger.plans import tables

BATCH = ["customer_scd1_current", "customer_scd2_history", "sequenced_events", "latest_per_key",
         "version_intervals", "valid_operations", "quality_flags", "scd2_track_history", "scd2_as_of",
         "contact_scd1", "contact_scd2", "gated_scd1", "scd2_apply_onto_history", "snapshot_changes",
         "scd1_merge_into_snapshot", "bronze_rules_annotate", "bronze_rules_metrics", "unique_key_violations"]


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", BATCH)
def test_no_python_in_plans(spark, data_root, query):
    text = plan(getattr(tables, query)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_type1_shuffles_once_and_prunes_the_scan(spark, data_root):
    text = plan(tables.customer_scd1_current(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("Exchange hashpartitioning") + text.count("Exchange (") >= 1
    assert sum(1 for line in text.splitlines() if line.strip().startswith("+- Exchange")
               or line.strip().startswith(":- Exchange")) == 1
    assert "ReadSchema: struct<customer_id:string,first_name:string,last_name:string,email:string,city:string," \
           "state:string,operation:string,sequence_num:bigint>" in text
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(sequence_num)]" in text


def test_as_of_filter_reaches_the_scan(spark, data_root):
    text = plan(tables.scd2_as_of(spark, os.path.join(data_root, "sf0.001")))
    assert "LessThanOrEqual(sequence_num,177111360000000000)" in text
