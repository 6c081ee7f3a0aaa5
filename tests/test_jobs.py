"""The customer jobs end to end on the ten-event feed, plus late and repeated files."""

import os
import threading

import pytest

from changeledger.operators import projections
from changeledger.plans import jobs
from tests.feeds import GOLDEN, GOLDEN_GOLD, GOLDEN_HISTORY, write_feed


def gold_set(df):
    return {tuple(r) for r in df.collect()}


def history_set(df):
    return {(r["customer_id"], r["city"], r["__START_AT"], r["__END_AT"]) for r in df.collect()}


def test_late_and_redelivered_files_splice_history(spark, scratch):
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "job")
    # Deliver the feed one event per file and run after each file, in a shuffled order.
    order = [3, 9, 0, 7, 5, 1, 8, 2, 6, 4]
    for i, idx in enumerate(order):
        write_feed(landing, f"part-{i:02d}.jsonl", [GOLDEN[idx]])
        jobs.customer_job(spark, landing, root, 2)
    write_feed(landing, "part-redelivered.jsonl", GOLDEN[:5])
    gold = jobs.customer_job(spark, landing, root, 2)
    assert gold_set(gold) == GOLDEN_GOLD
    layout = jobs.JobLayout(root)
    assert history_set(layout.silver(spark)) == GOLDEN_HISTORY
    assert spark.read.parquet(layout.bronze).count() == 15


def test_late_older_update_never_overwrites_a_newer_state(spark, scratch):
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "job")
    write_feed(landing, "a.jsonl", [("C001", "Houston", "TX", "UPDATE", 1005), ("C002", None, None, "DELETE", 1010)])
    jobs.customer_job(spark, landing, root, 1)
    write_feed(landing, "b.jsonl", [("C001", "Chicago", "IL", "INSERT", 1000), ("C002", "Austin", "TX", "INSERT", 1001)])
    gold = jobs.customer_job(spark, landing, root, 1)
    assert {(r.customer_id, r.city) for r in gold.collect()} == {("C001", "Houston")}


def test_full_refresh_rebuilds_without_duplicates(spark, scratch):
    landing = os.path.join(scratch, "landing")
    write_feed(landing, "customer_cdc.jsonl", GOLDEN)
    root = os.path.join(scratch, "job")
    jobs.customer_job(spark, landing, root, 2)
    layout = jobs.full_refresh(spark, landing, root, 2)
    assert gold_set(layout.gold(spark)) == GOLDEN_GOLD
    assert spark.read.parquet(layout.bronze).count() == 10
    assert history_set(layout.silver(spark)) == GOLDEN_HISTORY


def test_runs_after_a_refresh_continue_the_refreshed_tables(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    write_feed(landing, "a.jsonl", GOLDEN[:6])
    jobs.customer_job(spark, landing, root, 1)
    refreshed = jobs.full_refresh(spark, landing, root, 1)
    write_feed(landing, "b.jsonl", GOLDEN[6:])
    assert gold_set(jobs.customer_job(spark, landing, root, 1)) == GOLDEN_GOLD
    assert jobs.current_layout(spark, root) == refreshed
    assert spark.read.parquet(refreshed.bronze).count() == 10


def files_below(*folders):
    return {os.path.join(at, name) for folder in folders for at, _, names in os.walk(folder) for name in names}


def test_gold_takes_over_only_changed_keys(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    write_feed(landing, "a.jsonl", [(f"C{n}", "Austin", "TX", "INSERT", n) for n in range(1000)])
    jobs.customer_job(spark, landing, root, 2)
    before = files_below(os.path.join(root, "gold"))
    write_feed(landing, "b.jsonl", [("C7", "Dallas", "TX", "UPDATE", 2000), ("C8", None, None, "DELETE", 2001), ("C9", "Reno", "NV", "INSERT", 1)])
    gold = jobs.customer_job(spark, landing, root, 2)
    layout = jobs.JobLayout(root)
    assert before < files_below(os.path.join(root, "gold"))
    assert layout.gold_table(spark).changed_since(0).count() == 2  # the late event changes no current row
    assert gold_set(gold) == gold_set(projections.gold_from_scd2(layout.silver(spark))) and gold.count() == 999


def test_readers_see_the_old_tables_until_a_refresh_is_complete(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    for k, event in enumerate(GOLDEN):
        write_feed(landing, f"{k}.jsonl", [event])
    jobs.customer_job(spark, landing, root, 2, database="polled")
    write_feed(landing, "more.jsonl", [("C005", "Reno", "NV", "INSERT", 1020)])
    count = lambda: tuple(spark.table(f"polled.{layer}").count() for layer in ("bronze", "silver", "gold"))
    old, done, seen = count(), threading.Event(), []

    def refresh():
        try:
            jobs.full_refresh(spark, landing, root, 2, database="polled", max_files_per_trigger=4)
        finally:
            done.set()

    writer = threading.Thread(target=refresh)
    writer.start()
    while not done.is_set():
        seen.append(spark.table("polled.silver").count())
    writer.join()
    assert old == (10, 8, 2) and count() == (11, 9, 3)
    assert len(seen) > 2 and seen == sorted(seen) and set(seen) <= {8, 9}
