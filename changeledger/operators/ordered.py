"""Per-key ordered scans that stay balanced when one key holds much of the data.

Type-2 history, event positions and change tracking all need, for every row,
something about its neighbours in key order: the next row's sequence, the
previous row's values, the row's rank or a running sum.  The textbook form is
a window ``PARTITION BY key ORDER BY seq``.  That sends every row of a key to a
single task, so a key holding a third of the feed (a shared guest account, a
bot) turns one task into a third of the job.

Here the rows are first cut into ranges of about equal size along
``(keys, order)`` and stored with the number of their range.  A window then runs
over ``(range, keys)``, so a task never holds more of a key than one range.
Only the first and the last key of a range can go on in another one.  For those,
at most two per range, a small table carries counts, sums and neighbouring rows
from range to range.

The caller must make ``(keys, order)`` unique, so the order within a key is total.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeledger.session import new_work_dir

_RANGE = "_range"


@dataclass
class ScanOutputs:
    """What to compute for every row, each as output-name -> source column."""

    position: str | None = None  # 1-based rank within the key
    lead: Mapping[str, str] = field(default_factory=dict)  # next row's value
    lag: Mapping[str, str] = field(default_factory=dict)  # previous row's value
    running_sum: Mapping[str, str] = field(default_factory=dict)  # inclusive running sum, NULL as 0
    next_non_null: Mapping[str, str] = field(default_factory=dict)  # nearest later non-NULL value
    last_non_null: Mapping[str, str] = field(default_factory=dict)  # nearest earlier non-NULL value


def _values(sources: Mapping[str, str]) -> Column:
    return F.struct(*[F.col(source).alias(out) for out, source in sources.items()])


@dataclass(frozen=True)
class OrderedRows:
    """Rows stored in ranges of ``(keys, order)``; scans of them share one stored copy."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    rows: DataFrame
    edge_rows: DataFrame  # those of ``rows`` whose key is the first or the last of its range

    @classmethod
    def store(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], ranges: int | None = None) -> OrderedRows:
        """Write ``df`` once to the shared checkpoint folder; Spark sizes the ranges unless their number is given."""
        path = f"{new_work_dir(df.sparkSession, 'ordered-rows')}/rows"
        cut = df.repartitionByRange(*([ranges] if ranges else []), *keys, *order)
        cut.withColumn(_RANGE, F.spark_partition_id()).write.parquet(path)
        rows = df.sparkSession.read.parquet(path)
        key = F.struct(*keys)
        ends = rows.groupBy(_RANGE).agg(F.array_distinct(F.array(F.min(key), F.max(key))).alias("_keys"))
        ends = ends.select(_RANGE, F.explode("_keys").alias("_key")).select(_RANGE, "_key.*")
        return cls(tuple(keys), tuple(order), rows, cls._join(rows, ends, keys, "left_semi"))

    @staticmethod
    def _join(rows: DataFrame, ends: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        """Join on range and key; ``ends`` has at most two rows for each range, so it can be broadcast."""
        on = [_RANGE, *keys]
        ends = ends.withColumnsRenamed({c: f"_end_{c}" for c in on})
        joined = rows.join(F.broadcast(ends), [F.col(c).eqNullSafe(F.col(f"_end_{c}")) for c in on], how)
        return joined.drop(*[f"_end_{c}" for c in on])

    def map(self, step: Callable[[DataFrame], DataFrame]) -> OrderedRows:
        """Apply a row-by-row step, such as new columns."""
        return replace(self, rows=step(self.rows), edge_rows=step(self.edge_rows))

    def scan(self, outputs: ScanOutputs) -> OrderedRows:
        """Add per-key ordered values to every row."""
        carried = self._carried(outputs)
        return self.map(lambda rows: self._add(rows, carried, outputs))

    def result(self) -> DataFrame:
        return self.rows.drop(_RANGE)

    def _carried(self, outputs: ScanOutputs) -> DataFrame:
        """What earlier and later ranges add to the first and the last key of each range."""
        if outputs == ScanOutputs(lead=outputs.lead):
            return self._following(outputs)
        place = F.struct(*self.order)
        sums = {out: F.sum(F.coalesce(F.col(source), F.lit(0))) for out, source in outputs.running_sum.items()}
        summary = self.edge_rows.groupBy(_RANGE, *self.keys).agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by(_values(outputs.lead), place).alias("_first"),
            F.max_by(_values(outputs.lag), place).alias("_last"),
            *[total.alias(f"_sum_{out}") for out, total in sums.items()],
            *[F.min_by(source, F.when(F.col(source).isNotNull(), place)).alias(f"_later_{out}")
              for out, source in outputs.next_non_null.items()],
            *[F.max_by(source, F.when(F.col(source).isNotNull(), place)).alias(f"_earlier_{out}")
              for out, source in outputs.last_non_null.items()])
        by_range = Window.partitionBy(*self.keys).orderBy(_RANGE)
        before = by_range.rowsBetween(Window.unboundedPreceding, -1)
        after = by_range.rowsBetween(1, Window.unboundedFollowing)
        return summary.select(
            _RANGE, *self.keys,
            F.sum("_n").over(before).alias("_n"),
            F.lead("_first").over(by_range).alias("_first"),
            F.lag("_last").over(by_range).alias("_last"),
            *[F.sum(f"_sum_{out}").over(before).alias(f"_sum_{out}") for out in outputs.running_sum],
            *[F.first(f"_later_{out}", ignorenulls=True).over(after).alias(f"_later_{out}") for out in outputs.next_non_null],
            *[F.last(f"_earlier_{out}", ignorenulls=True).over(before).alias(f"_earlier_{out}") for out in outputs.last_non_null])

    def _following(self, outputs: ScanOutputs) -> DataFrame:
        """The row that follows each range, which is the first of the next one; one row for each range."""
        first = F.min_by(F.struct(*self.keys, _values(outputs.lead).alias("_first")), F.struct(*self.keys, *self.order))
        starts = self.rows.groupBy(_RANGE).agg(first.alias("_start"))
        following = starts.select(_RANGE, F.lead("_start").over(Window.orderBy(_RANGE)).alias("_start"))
        return following.where(F.col("_start").isNotNull()).select(_RANGE, "_start.*")

    def _add(self, rows: DataFrame, carried: DataFrame | None, outputs: ScanOutputs) -> DataFrame:
        forward = Window.partitionBy(_RANGE, *self.keys).orderBy(*self.order)
        backward = Window.partitionBy(_RANGE, *self.keys).orderBy(*[F.desc(c) for c in self.order])
        so_far = forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        earlier = forward.rowsBetween(Window.unboundedPreceding, -1)
        later = backward.rowsBetween(Window.unboundedPreceding, -1)  # a growing frame is cheaper than a shrinking one
        # Values within the range, then what other ranges add to them.
        local, total = {}, {}
        if outputs.position:
            local["_at"] = F.row_number().over(forward)
            total[outputs.position] = F.col("_at") + F.coalesce("_n", F.lit(0).cast("long"))
        if outputs.lead:
            local["_next"] = F.lead(_values(outputs.lead)).over(forward)
            total |= {out: F.coalesce("_next", "_first")[out] for out in outputs.lead}
        if outputs.lag:
            local["_previous"] = F.lag(_values(outputs.lag)).over(forward)
            total |= {out: F.coalesce("_previous", "_last")[out] for out in outputs.lag}
        for out, source in outputs.running_sum.items():
            local[f"_run_{out}"] = F.sum(F.coalesce(F.col(source), F.lit(0))).over(so_far)
            total[out] = F.col(f"_run_{out}") + F.coalesce(f"_sum_{out}", F.lit(0))
        for out, source in outputs.next_non_null.items():
            local[f"_near_{out}"] = F.last(source, ignorenulls=True).over(later)
            total[out] = F.coalesce(f"_near_{out}", f"_later_{out}")
        for out, source in outputs.last_non_null.items():
            local[f"_near_{out}"] = F.last(source, ignorenulls=True).over(earlier)
            total[out] = F.coalesce(f"_near_{out}", f"_earlier_{out}")
        scanned = rows.select("*", *[value.alias(name) for name, value in local.items()])
        joined = self._join(scanned, carried, self.keys, "left") if carried is not None else scanned.withColumns({
            name: F.lit(None) for name in ("_n", "_first", "_last", *[f"_sum_{out}" for out in outputs.running_sum],
                                           *[f"_later_{out}" for out in outputs.next_non_null],
                                           *[f"_earlier_{out}" for out in outputs.last_non_null])})
        return joined.select(
            *rows.columns, *[value.alias(out) for out, value in total.items()])


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], outputs: ScanOutputs,
                 ranges: int | None = None) -> DataFrame:
    """Add per-key ordered values to every row of ``df``.

    ``ranges=1`` suits few rows: nothing is stored, and all rows of a key meet in one task.
    """
    if ranges == 1:
        rows = df.withColumn(_RANGE, F.lit(0))
        return OrderedRows(tuple(keys), tuple(order), rows, rows)._add(rows, None, outputs).drop(_RANGE)
    return OrderedRows.store(df, keys, order, ranges).scan(outputs).result()
