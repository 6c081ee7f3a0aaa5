"""Type-1 and type-2 dimensions kept up to date across micro-batches.

Published silver lacks what a late event needs (deletes, and for type 1 the
sequence), so a dimension is stored with them and readers get a view of it:

* type 1: each key's winning event;
* type 2: every event after tie reduction, deletes included, with its interval.

A micro-batch adds the rows that it changed (see ``changed_rows``): for type 1
those of its keys, for type 2 new versions and the ones they close.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeledger.operators import changes
from changeledger.operators.changes import DELETE_FLAG, ChangeSpec
from changeledger.streaming.changed_rows import ChangedRows

_REST = "_rest"  # event columns that silver does not show
_STORED = "_stored"  # for an event that comes from a stored row, the row's end; NULL for a new event
_SHUFFLE_PARTS = "spark.sql.shuffle.partitions"

#: A batch whose keys have at most this many events each is sequenced in one pass: any of them fits a task.
FEW_EVENTS = 500_000
#: Every task of a stateful stream reports on all parts of its state, so what the driver gets grows with their square.
#: More parts than this for each core would only add to that.
STATE_PARTS_PER_CORE = 4


class DimensionTable(ChangedRows):
    """Stored rows, deletes among them, and the table that readers see."""

    def shown(self) -> DataFrame | None:
        """The rows for readers as the last finished batch left them; None before the first one."""
        rows = self.current()
        return None if rows is None else rows.where(~F.col(DELETE_FLAG)).drop(DELETE_FLAG, _REST)

    def register_shown(self, database: str, name: str, comment: str) -> None:
        """Let a view show the rows for readers as the last finished batch left them."""
        shown = self.shown()
        if shown is not None:
            self.register(database, name, comment, shown.columns, f"NOT {DELETE_FLAG}")


class _Dimension:
    """What both kinds of streams share."""

    def __init__(self, spark: SparkSession, spec: ChangeSpec, root: str, event_columns: Sequence[str]):
        self.spark, self.spec, self.root = spark, spec, root
        self.event_columns = list(event_columns)
        self.table = DimensionTable(spark, root)
        self.after_batch: Callable[[], None] = lambda: None

    def _events(self, rows: DataFrame) -> DataFrame:
        events = changes.clean_events(rows.select(*self.event_columns), self.spec)
        return events.withColumn(DELETE_FLAG, self.spec.is_delete())

    def _is_retry(self, batch_id: int) -> bool:
        """Whether the batch is stored already.  Older numbers mean that the stream lost its progress."""
        last = self.table.last_batch()
        if last is not None and batch_id < last:
            raise ValueError(f"batch {batch_id} is older than the dimension in {self.root}, which has batch {last}")
        return batch_id == last

    def silver(self) -> DataFrame | None:
        return self.table.shown()

    def _run(self, writer, checkpoint: str | None, state_parts: int | None = None) -> int:
        writer = writer.option("checkpointLocation", checkpoint or os.path.join(self.root, "checkpoint")).trigger(availableNow=True)
        session_parts = self.spark.conf.get(_SHUFFLE_PARTS)
        try:  # a stream keeps the settings that it is started with
            self.spark.conf.set(_SHUFFLE_PARTS, str(state_parts or session_parts))
            query = writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTS, session_parts)
        query.awaitTermination()
        return len(query.recentProgress)


class StatefulDimension(_Dimension):
    """Applies micro-batches of change events to a type-1 or type-2 dimension."""

    def __init__(self, spark: SparkSession, spec: ChangeSpec, root: str, scd_type: int, event_columns: Sequence[str]):
        if scd_type not in (1, 2):
            raise ValueError("scd_type must be 1 or 2")
        super().__init__(spark, spec, root, event_columns)
        self.scd_type = scd_type

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._is_retry(batch_id):
            return
        spec = self.spec
        row_key = spec.keys if self.scd_type == 1 else (*spec.keys, spec.start_column)
        events = self._events(batch).persist()  # read several times below, its source only once
        most = self._most_events(events)
        end = F.col(spec.end_column) if self.scd_type == 2 else F.lit(None)
        stored = F.struct(end.cast(events.schema[spec.sequence_by].dataType).alias("end"))
        met = events.withColumn(_STORED, F.when(F.lit(False), F.struct(F.col(spec.sequence_by).alias("end"))))
        old = self._old_rows(events)
        if old is not None:
            old = old.select(*spec.columns, f"{_REST}.*", DELETE_FLAG, stored.alias(_STORED)).persist()
            most += self._most_events(old)
            met = met.unionByName(old)
        rows = self._recompute(met, most <= FEW_EVENTS)
        # Of equal events the stored one wins, so a winner that was stored has changed in its end at most.
        same = F.col(_STORED).isNotNull()
        if self.scd_type == 2:
            same = same & F.col(_STORED)["end"].eqNullSafe(F.col(spec.end_column))
        self.table.add(batch_id, rows.where(~same).drop(_STORED), row_key)
        if old is not None:
            old.unpersist()
        events.unpersist()
        self.table.compact_many()
        self.after_batch()

    def _most_events(self, events: DataFrame) -> int:
        """An upper bound for the events of one key: their total if that is small, else the exact number."""
        total = events.count()
        return total if total <= FEW_EVENTS // 2 else events.groupBy(*self.spec.keys).count().agg(F.max("count")).first()[0]

    def _old_rows(self, events: DataFrame) -> DataFrame | None:
        """Stored rows that the events may change.

        For type 2 these are a key's versions that are still open at its earliest new event, or begin after it.
        """
        spec = self.spec
        touched = events.groupBy(*spec.keys).agg(F.min(spec.sequence_by).alias("_earliest"))
        old = self.table.of(touched.select(*spec.keys))
        if old is None or self.scd_type == 1:
            return old
        end = F.col(spec.end_column)
        return old.join(touched, list(spec.keys)).where(end.isNull() | (end > F.col("_earliest"))).drop("_earliest")

    def _recompute(self, events: DataFrame, few: bool) -> DataFrame:
        """Rows to store that follow from events; ``few`` says that a task can hold those of any key."""
        spec = replace(self.spec, ranges=1) if few else self.spec
        shown = list(spec.columns)
        if self.scd_type == 1:
            rows = changes.latest_per_key(events, spec)
        else:
            rows = changes.version_intervals(events, spec, start=spec.start_column, end=spec.end_column)
            shown += [spec.start_column, spec.end_column]
        rest = F.struct(*[c for c in self.event_columns if c not in spec.columns]).alias(_REST)
        return rows.select(*shown, DELETE_FLAG, rest, _STORED)

    def run(self, stream: DataFrame, checkpoint: str | None = None) -> int:
        """Process everything available on ``stream`` and stop; return the number of progress reports."""
        return self._run(stream.writeStream.foreachBatch(self.apply), checkpoint)


class LatestStateStream(_Dimension):
    """A type-1 dimension whose per-key state lives in Spark's state store.

    The stream is aggregated with ``max(struct(sequence, delete flag, tie
    columns))`` per key in update mode: Spark keeps one winning event per key in
    its checkpointed state store, touches only the keys of each micro-batch, and
    emits the keys it touched.  A late event older than the stored winner changes
    nothing; a delete stays in the state as a tombstone.

    Every batch loads and commits all parts of the state, however few keys it has.  ``state_parts`` sets their
    number for a new stream; one for each core suits small batches.  By default it is that of the session's shuffles,
    but at most ``STATE_PARTS_PER_CORE`` for each core.
    """

    def __init__(self, spark: SparkSession, spec: ChangeSpec, root: str, event_columns: Sequence[str], state_parts: int | None = None):
        super().__init__(spark, spec, root, event_columns)
        self.state_parts = state_parts

    def winners(self, stream: DataFrame) -> DataFrame:
        events = self._events(stream)
        ranking = self.spec.ranking_columns(events)
        best = F.max(F.struct(F.col(self.spec.sequence_by), F.col(DELETE_FLAG), *[F.col(c) for c in ranking]))
        return events.groupBy(*self.spec.keys).agg(best.alias("_best"))

    def publish(self, changed: DataFrame, batch_id: int) -> None:
        if self._is_retry(batch_id):
            changed.write.format("noop").mode("overwrite").save()  # the state store still has to commit
        else:
            columns = [F.col(c) if c in self.spec.keys else F.col("_best")[c].alias(c) for c in self.spec.columns]
            self.table.add(batch_id, changed.select(*columns, F.col("_best")[DELETE_FLAG].alias(DELETE_FLAG)), self.spec.keys)
            self.table.compact_many()
        self.after_batch()

    def run(self, stream: DataFrame, checkpoint: str | None = None) -> int:
        """Process everything available on ``stream`` and stop; return the number of progress reports."""
        most = STATE_PARTS_PER_CORE * self.spark.sparkContext.defaultParallelism
        parts = self.state_parts or min(int(self.spark.conf.get(_SHUFFLE_PARTS)), most)
        return self._run(self.winners(stream).writeStream.outputMode("update").foreachBatch(self.publish), checkpoint, parts)
