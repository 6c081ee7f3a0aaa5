"""Stateful dimensions: retried batches, restarts and late events."""

import datetime as dt
import os

import pytest

from changeledger.operators.changes import ChangeSpec
from changeledger.operators.ordered import OrderedRows
from changeledger.plans.presets import CUSTOMER_SPEC
from changeledger.sources.schemas import EVENT_COLUMNS
from changeledger.streaming import changed_rows, scd
from changeledger.streaming.published_changes import publish_daily_changes
from changeledger.streaming.scd import LatestStateStream, StatefulDimension
from tests.feeds import GOLDEN, GOLDEN_GOLD, GOLDEN_HISTORY, event

COLS = "customer_id string, first_name string, last_name string, email string, city string, state string, " \
       "operation string, sequence_num long"


def batch(spark, rows):
    return spark.createDataFrame([tuple(event(*r).values()) for r in rows], COLS)


def history(df):
    return {(r["customer_id"], r["city"], r["__START_AT"], r["__END_AT"]) for r in df.collect()}


def test_retry_and_restart_give_the_batch_answer(spark, scratch):
    root = os.path.join(scratch, "dim")
    parts = [GOLDEN[5:], GOLDEN[:3], GOLDEN[3:5], GOLDEN[:5]]  # late events and a redelivery
    dim = StatefulDimension(spark, CUSTOMER_SPEC, root, 2, EVENT_COLUMNS)
    dim.apply(batch(spark, parts[0]), 0)
    dim.apply(batch(spark, parts[1]), 1)
    dim.apply(batch(spark, parts[1]), 1)  # the same batch retried
    restarted = StatefulDimension(spark, CUSTOMER_SPEC, root, 2, EVENT_COLUMNS)
    restarted.apply(batch(spark, parts[2]), 2)
    restarted.apply(batch(spark, parts[3]), 3)
    assert history(restarted.silver()) == GOLDEN_HISTORY


def test_type1_keeps_tombstones_against_older_upserts(spark, scratch):
    dim = StatefulDimension(spark, CUSTOMER_SPEC, os.path.join(scratch, "dim1"), 1, EVENT_COLUMNS)
    dim.apply(batch(spark, [("C002", None, None, "DELETE", 1010), ("C001", "Dallas", "TX", "UPDATE", 1003)]), 0)
    dim.apply(batch(spark, [("C002", "Austin", "TX", "INSERT", 1001), ("C001", "Chicago", "IL", "INSERT", 1000)]), 1)
    assert sorted((r.customer_id, r.city) for r in dim.silver().collect()) == [("C001", "Dallas")]


def test_state_store_type1_stream_over_files(spark, scratch):
    from changeledger.sources.schemas import EVENT_SCHEMA
    from changeledger.streaming.scd import LatestStateStream
    from tests.feeds import GOLDEN_GOLD, write_feed

    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "dim")
    dim = LatestStateStream(spark, CUSTOMER_SPEC, root, EVENT_COLUMNS)

    def run():
        return dim.run(spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", "1").json(landing))

    write_feed(landing, "a.jsonl", GOLDEN[5:])  # later events first
    run()
    write_feed(landing, "b.jsonl", GOLDEN[:5])
    write_feed(landing, "c.jsonl", GOLDEN[:3])  # a redelivery
    run()
    assert {tuple(r) for r in dim.silver().collect()} == GOLDEN_GOLD
    run()  # nothing new: silver stays as it is
    assert {tuple(r) for r in dim.silver().collect()} == GOLDEN_GOLD

    # Publishing the same changes for the same batch again gives the same silver.
    changed = dim.winners(batch(spark, GOLDEN[:5]))
    dim.publish(changed, 7)
    first = {tuple(r) for r in dim.silver().collect()}
    dim.publish(changed, 7)
    assert {tuple(r) for r in dim.silver().collect()} == first


def test_small_batches_can_use_a_state_of_few_parts(spark, scratch):
    from changeledger.sources.schemas import EVENT_SCHEMA
    from tests.feeds import write_feed

    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "dim")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    for name, rows in (("a", GOLDEN[5:]), ("b", GOLDEN[:5])):  # the second run goes on with the same state
        write_feed(landing, f"{name}.jsonl", rows)
        dim = LatestStateStream(spark, CUSTOMER_SPEC, root, EVENT_COLUMNS, state_parts=3)
        dim.run(spark.readStream.schema(EVENT_SCHEMA).json(landing))
    assert {tuple(r) for r in dim.silver().collect()} == GOLDEN_GOLD
    assert len([d for d in os.listdir(f"{root}/checkpoint/state/0") if d.isdigit()]) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == parts


def test_the_state_has_a_few_parts_for_each_core_however_many_a_shuffle_has(spark, scratch):
    from changeledger.sources.schemas import EVENT_SCHEMA
    from changeledger.streaming.scd import STATE_PARTS_PER_CORE
    from tests.feeds import write_feed

    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "dim")
    write_feed(landing, "a.jsonl", GOLDEN)
    most = STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(2 * most))
    try:
        dim = LatestStateStream(spark, CUSTOMER_SPEC, root, EVENT_COLUMNS)
        dim.run(spark.readStream.schema(EVENT_SCHEMA).json(landing))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert {tuple(r) for r in dim.silver().collect()} == GOLDEN_GOLD
    assert len([d for d in os.listdir(f"{root}/checkpoint/state/0") if d.isdigit()]) == most


def stored_rows(spark, dim, batch_id):
    """Rows that one batch wrote."""
    return spark.read.parquet(f"{dim.root}/rows").where(f"_batch = {batch_id}").count()


@pytest.mark.parametrize("scd_type", [1, 2])
def test_a_batch_writes_only_the_rows_it_changes(spark, scratch, scd_type):
    dim = StatefulDimension(spark, CUSTOMER_SPEC, os.path.join(scratch, "dim"), scd_type, EVENT_COLUMNS)
    keys = [f"C{n:05d}" for n in range(20_000)]
    dim.apply(batch(spark, [(k, "Austin", "TX", "INSERT", 10) for k in keys]), 0)
    dim.apply(batch(spark, [(k, "Dallas", "TX", "UPDATE", 20) for k in keys[:500]]), 1)
    dim.apply(batch(spark, [(k, "Dallas", "TX", "UPDATE", 20) for k in keys[:500]]), 2)  # a redelivery
    dim.apply(batch(spark, [(k, "Houston", "TX", "UPDATE", 15) for k in keys[:100]]), 3)  # late events
    # Type 2 writes each new version and the one before it.
    assert [stored_rows(spark, dim, b) for b in range(4)] == ([20_000, 500, 0, 0] if scd_type == 1 else [20_000, 1000, 0, 200])
    assert dim.silver().count() == (20_000 if scd_type == 1 else 20_600)
    assert dim.silver().columns[:2] == ["customer_id", "first_name"]


def test_compaction_keeps_silver_and_the_files_of_earlier_readers(spark, scratch):
    dim = StatefulDimension(spark, CUSTOMER_SPEC, os.path.join(scratch, "dim"), 2, EVENT_COLUMNS)
    for batch_id, n in enumerate((0, 3, 6)):
        dim.apply(batch(spark, GOLDEN[n:n + 3]), batch_id)
    opened = dim.silver()
    before = history(opened)
    assert dim.table.compact(at=0.1) and not dim.table.compact(at=0.1)
    assert history(dim.silver()) == history(opened) == before
    dim.apply(batch(spark, GOLDEN[9:]), 3)
    assert history(dim.silver()) == GOLDEN_HISTORY


@pytest.mark.parametrize("kind", ["type1 in the state store", "type2"])
def test_a_long_stream_keeps_few_folders_and_the_same_silver(spark, scratch, monkeypatch, kind):
    monkeypatch.setattr(changed_rows, "MANY_FOLDERS", 4)
    root = os.path.join(scratch, "dim")
    dim = (StatefulDimension(spark, CUSTOMER_SPEC, root, 2, EVENT_COLUMNS) if kind == "type2"
           else LatestStateStream(spark, CUSTOMER_SPEC, root, EVENT_COLUMNS))
    for batch_id, row in enumerate(GOLDEN):
        if kind == "type2":
            dim.apply(batch(spark, [row]), batch_id)
        else:  # the state store would emit the winner of all events so far
            dim.publish(dim.winners(batch(spark, [r for r in GOLDEN[:batch_id + 1] if r[0] == row[0]])), batch_id)
        assert len(dim.table._finished()) < 4
    if kind == "type2":
        assert history(dim.silver()) == GOLDEN_HISTORY
    else:
        assert {tuple(r) for r in dim.silver().collect()} == GOLDEN_GOLD


def test_few_events_are_sequenced_without_storing_them(spark, scratch, monkeypatch):
    def no_store(*args, **kwargs):
        raise AssertionError("a small batch was stored to be sequenced")

    monkeypatch.setattr(OrderedRows, "store", no_store)
    dim = StatefulDimension(spark, CUSTOMER_SPEC, os.path.join(scratch, "dim"), 2, EVENT_COLUMNS)
    dim.apply(batch(spark, GOLDEN[4:]), 0)
    dim.apply(batch(spark, GOLDEN[:4]), 1)
    assert history(dim.silver()) == GOLDEN_HISTORY


def test_many_events_are_sequenced_in_one_pass_if_no_key_has_many(spark, scratch, monkeypatch):
    def no_store(*args, **kwargs):
        raise AssertionError("a batch of small keys was stored to be sequenced")

    monkeypatch.setattr(OrderedRows, "store", no_store)
    monkeypatch.setattr(scd, "FEW_EVENTS", 5)
    dim = StatefulDimension(spark, CUSTOMER_SPEC, os.path.join(scratch, "dim"), 2, EVENT_COLUMNS)
    dim.apply(batch(spark, GOLDEN[4:]), 0)
    dim.apply(batch(spark, GOLDEN[:4]), 1)
    assert history(dim.silver()) == GOLDEN_HISTORY
    dim.apply(batch(spark, GOLDEN[:4]), 2)  # known events change no stored row
    assert dim.table.changed_since(1).count() == 0


def test_an_unfinished_batch_is_not_seen_and_is_replaced(spark, scratch):
    dim = StatefulDimension(spark, CUSTOMER_SPEC, os.path.join(scratch, "dim"), 2, EVENT_COLUMNS)
    dim.apply(batch(spark, GOLDEN[:5]), 0)
    before = history(dim.silver())
    dim.apply(batch(spark, GOLDEN[5:8]), 1)
    os.remove(f"{dim.root}/rows/_generation=0/_batch=1/_SUCCESS")  # as if the writer had died before this file
    assert history(dim.silver()) == before
    dim.apply(batch(spark, GOLDEN[5:]), 1)
    assert history(dim.silver()) == GOLDEN_HISTORY
    with pytest.raises(ValueError, match="older than the dimension"):
        dim.apply(batch(spark, GOLDEN), 0)


def test_events_without_keys_leave_silver_empty_and_versions_can_vanish(spark, scratch):
    dim = StatefulDimension(spark, CUSTOMER_SPEC, os.path.join(scratch, "dim"), 2, EVENT_COLUMNS)
    dim.apply(batch(spark, [(None, "Austin", "TX", "INSERT", 1)]), 0)
    assert dim.silver().collect() == []
    dim.apply(batch(spark, [("C001", "Austin", "TX", "INSERT", 1)]), 1)
    assert dim.silver().count() == 1
    for batch_id in (2, 3):  # a delete of the same sequence wins over the insert
        dim.apply(batch(spark, [("C001", None, None, "DELETE", 1)]), batch_id)
        assert dim.silver().collect() == []


def test_readers_keep_their_silver_while_the_next_batch_is_written(spark, scratch):
    dim = StatefulDimension(spark, CUSTOMER_SPEC, os.path.join(scratch, "dim"), 2, EVENT_COLUMNS)
    dim.apply(batch(spark, GOLDEN[:5]), 0)
    opened = dim.silver()
    before = history(opened)
    dim.apply(batch(spark, GOLDEN[5:]), 1)
    assert history(opened) == before  # the files that the reader opened are still there
    assert history(dim.silver()) == GOLDEN_HISTORY


def test_each_batch_reads_its_source_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def count(rows):
        for part in rows:
            read.add(len(part))
            yield part

    dim = StatefulDimension(spark, CUSTOMER_SPEC, os.path.join(scratch, "dim"), 2, EVENT_COLUMNS)
    dim.apply(batch(spark, GOLDEN).mapInPandas(count, COLS), 0)
    assert read.value == len(GOLDEN)


def test_registered_silver_follows_the_last_batch(spark, scratch):
    from changeledger.sources.tables import table_comment

    dim = StatefulDimension(spark, CUSTOMER_SPEC, os.path.join(scratch, "dim"), 1, EVENT_COLUMNS)
    dim.table.register_shown("following", "silver", "Customers")  # no batch yet: nothing happens
    for batch_id, n in ((0, 3), (1, 9)):
        dim.apply(batch(spark, GOLDEN[:n]), batch_id)
        dim.table.register_shown("following", "silver", "Customers")
        assert {tuple(r) for r in spark.table("following.silver").collect()} == {tuple(r) for r in dim.silver().collect()}
    assert table_comment(spark, "following.silver") == "Customers"


def test_daily_changes_are_published_once_and_lead_to_the_current_table(spark, scratch):
    schema = "customer_id string, city string, operation string, sequence_num long, day date"
    spec = ChangeSpec(("customer_id",), "sequence_num", ("customer_id", "city"), ("city",), "operation = 'DELETE'")
    d = lambda n: dt.date(2026, 1, n)
    events = [("a", "X", "INSERT", 1, d(1)), ("b", None, "INSERT", 2, d(1)), ("a", "X", "INSERT", 1, d(2)), ("a", "Y", "UPDATE", 5, d(3)),
              ("b", None, "DELETE", 6, d(3)), ("a", "Z", "UPDATE", 4, d(4)), ("b", "W", "INSERT", 7, d(5)), (None, "N", "INSERT", 8, d(5))]
    expected = {(d(1), "insert", "a", "X"), (d(1), "insert", "b", None), (d(3), "update", "a", "Y"), (d(3), "delete", "b", None),
                (d(5), "insert", "b", "W")}
    for last in (0, 2, 3, 5, 5):
        landed = spark.createDataFrame([e for e in events if e[-1].day <= last], schema)
        rows = [tuple(r) for r in publish_daily_changes(landed, f"{scratch}/feed", spec, "day").collect()]
        assert len(rows) == len(set(rows)) and set(rows) == {e for e in expected if e[0].day <= last}
