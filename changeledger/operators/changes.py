"""Change application: turn a feed of change events into dimension tables.

A :class:`ChangeSpec` says how to read a feed: which columns form the key, which
column orders the events, which events are deletes, which columns the target
keeps and how to break ties between events with the same key and sequence.
Every function here is a plain DataFrame-to-DataFrame transformation, the same
for batch input and for a micro-batch of a stream.

Semantics shared by all of them:

* Events with a NULL key column or a NULL sequence are left out.
* Arrival order never matters.  Exact repeats count once.
* Events sharing key and sequence reduce to one: a delete if there is one,
  then the greatest value of ``tie_order``, column by column, NULL lowest.
* Type 1 keeps the highest-sequence event per key; a key whose winning event is
  a delete is absent.
* Type 2 opens a version ``[seq, next event's seq)`` for every upsert; deletes
  only close the open version and add no row.

Per-key winners are computed with a map-side combined aggregate of
``max(struct(...))``, so a key holding a large share of the feed never lands
whole in one task.  Per-key neighbours (the next event's sequence) use
:mod:`changeledger.operators.ordered`, which splits hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeledger.functions.columns import all_not_null, null_safe_differs, predicate
from changeledger.operators.ordered import OrderedRows, ScanOutputs, ordered_scan
from changeledger.sources.schemas import END_COLUMN, START_COLUMN

DELETE_FLAG = "_is_delete"


@dataclass(frozen=True)
class ChangeSpec:
    """How to apply one change feed to a dimension."""

    keys: tuple[str, ...]
    sequence_by: str
    columns: tuple[str, ...]  # columns of the target, keys included
    tie_order: tuple[str, ...] = ()  # compared in order to pick one event per key and sequence
    delete_when: str | None = None  # SQL predicate that marks a delete; NULL means not a delete
    ranges: int | None = None  # ranges that per-key scans cut the events into; None lets Spark size them
    start_column: str = START_COLUMN
    end_column: str = END_COLUMN

    def is_delete(self) -> Column:
        return predicate(self.delete_when)

    def event_columns(self, df: DataFrame) -> list[str]:
        """Columns of an event: the input's columns in input order."""
        return [c for c in df.columns if c != DELETE_FLAG]

    def ranking_columns(self, df: DataFrame) -> list[str]:
        """Every event column, tie columns first, so the kept event is fully determined."""
        rest = [c for c in self.event_columns(df)
                if c not in self.tie_order and c not in self.keys and c != self.sequence_by]
        return list(self.tie_order) + rest


def clean_events(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Leave out events whose key or sequence is NULL (they stay visible in bronze)."""
    return df.where(all_not_null(list(spec.keys) + [spec.sequence_by]))


def _flagged(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    if DELETE_FLAG in df.columns:
        return df
    return df.withColumn(DELETE_FLAG, spec.is_delete())


def reduce_ties(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One event per (key, sequence): a delete first, then the greatest tie columns.

    Returns the kept events with their columns and a ``_is_delete`` flag.
    """
    df = _flagged(clean_events(df, spec), spec)
    ranking = spec.ranking_columns(df)
    best = F.max(F.struct(F.col(DELETE_FLAG), *[F.col(c) for c in ranking])).alias("_best")
    grouped = df.groupBy(*spec.keys, spec.sequence_by).agg(best)
    names = spec.event_columns(df)
    picked = {c: F.col("_best").getField(c) for c in ranking}
    out = [picked.get(c, F.col(c)).alias(c) for c in names]
    return grouped.select(*out, F.col("_best").getField(DELETE_FLAG).alias(DELETE_FLAG))


def latest_per_key(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Top-1 event per key by sequence, with ties resolved; deletes are ordinary rows.

    Returns the event's columns and a ``_is_delete`` flag.
    """
    df = _flagged(clean_events(df, spec), spec)
    ranking = spec.ranking_columns(df)
    best = F.max(F.struct(F.col(spec.sequence_by), F.col(DELETE_FLAG), *[F.col(c) for c in ranking]))
    grouped = df.groupBy(*spec.keys).agg(best.alias("_best"))
    names = spec.event_columns(df)
    out = [F.col(c) if c in spec.keys else F.col("_best").getField(c).alias(c) for c in names]
    return grouped.select(*out, F.col("_best").getField(DELETE_FLAG).alias(DELETE_FLAG))


def apply_scd1(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type-1 dimension: the latest event per key, deleted keys removed."""
    latest = latest_per_key(df, spec)
    return latest.where(~F.col(DELETE_FLAG)).select(*spec.columns)


def version_intervals(df: DataFrame, spec: ChangeSpec, start: str = "start_at",
                      end: str = "end_at", keep_deletes: bool = True) -> DataFrame:
    """Give every event an interval from its sequence to the next event's sequence in its key.

    With ``keep_deletes`` the result has one row per (key, sequence) after tie
    reduction, deletes included, plus the ``_is_delete`` flag.
    """
    events = reduce_ties(df, spec)
    scanned = ordered_scan(events, spec.keys, [spec.sequence_by],
                           ScanOutputs(lead={end: spec.sequence_by}), ranges=spec.ranges)
    scanned = scanned.withColumn(start, F.col(spec.sequence_by))
    if not keep_deletes:
        scanned = scanned.where(~F.col(DELETE_FLAG))
    return scanned


def apply_scd2(df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type-2 dimension: one version per upsert, closed by the key's next event."""
    scanned = version_intervals(df, spec, start=spec.start_column, end=spec.end_column, keep_deletes=False)
    return scanned.select(*spec.columns, spec.start_column, spec.end_column)


def sequence_events(df: DataFrame, spec: ChangeSpec, position: str = "event_position") -> DataFrame:
    """The feed cleaned for application, each event numbered 1..n within its key."""
    events = reduce_ties(df, spec)
    return ordered_scan(events, spec.keys, [spec.sequence_by], ScanOutputs(position=position),
                        ranges=spec.ranges)


def versions_as_of(history: DataFrame, at, spec: ChangeSpec) -> DataFrame:
    """Versions of a type-2 dimension valid at one sequence value."""
    start, end = F.col(spec.start_column), F.col(spec.end_column)
    return history.where((start <= F.lit(at)) & (end.isNull() | (end > F.lit(at))))


def scd1_as_of(df: DataFrame, spec: ChangeSpec, at) -> DataFrame:
    """Type-1 state as it was at one sequence value, straight from the feed.

    Equal to :func:`versions_as_of` over :func:`apply_scd2`, but needs one
    aggregate and lets the sequence filter reach the file scan.
    """
    return apply_scd1(df.where(F.col(spec.sequence_by) <= F.lit(at)), spec)


def track_history(df: DataFrame, spec: ChangeSpec, tracked: Sequence[str]) -> DataFrame:
    """Type-2 dimension that opens a version only when a tracked column changes.

    An upsert opens a version when it is the key's first event, follows a
    delete, or carries tracked values that differ from the previous upsert's
    (NULL equal to NULL).  Other upserts extend the open version, whose
    untracked columns take the values of its last upsert.  A version ends at the
    next opening upsert or delete.
    """
    tracked = list(tracked)
    seq = spec.sequence_by
    events = OrderedRows.store(reduce_ties(df, spec), spec.keys, [seq], spec.ranges)
    lagged = events.scan(ScanOutputs(lag={"_prev_seq": seq, "_prev_del": DELETE_FLAG,
                                          **{f"_prev_{c}": c for c in tracked}}))
    changed = null_safe_differs([F.col(c) for c in tracked], [F.col(f"_prev_{c}") for c in tracked])
    opens = ~F.col(DELETE_FLAG) & (F.col("_prev_seq").isNull() | F.col("_prev_del") | changed)
    # Every opening upsert and every delete starts a segment; a segment ends where the next one starts.
    starts = lagged.map(lambda rows: rows.withColumns({
        "_seg_start": (opens | F.col(DELETE_FLAG)).cast("int"),
        "_start_seq": F.when(opens | F.col(DELETE_FLAG), F.col(seq)),
    }))
    numbered = starts.scan(ScanOutputs(running_sum={"_seg": "_seg_start"}, next_non_null={"_next_start": "_start_seq"})).result()
    untracked = [c for c in spec.columns if c not in spec.keys and c not in tracked]
    segments = numbered.groupBy(*spec.keys, "_seg").agg(
        F.max(DELETE_FLAG).alias(DELETE_FLAG),
        F.min(F.struct(F.col(seq), F.col("_next_start"), *[F.col(c) for c in tracked])).alias("_open"),
        F.max(F.struct(F.col(seq), *[F.col(c) for c in untracked])).alias("_last"))
    values = {c: F.col("_open").getField(c) for c in tracked}
    values.update({c: F.col("_last").getField(c) for c in untracked})
    out = [F.col(c) if c in spec.keys else values[c].alias(c) for c in spec.columns]
    return segments.where(~F.col(DELETE_FLAG)).select(
        *out, F.col("_open").getField(seq).alias(spec.start_column),
        F.col("_open").getField("_next_start").alias(spec.end_column))


def join_version_at(rows: DataFrame, at: Column, events: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Every row beside the version of its key that was valid at ``at``, a value in the feed's sequence units.

    Adds the version's columns other than the key, and its start; they are NULL where no version was valid.
    Rows and events are merged in key and sequence order and each row takes the last event before it, so no row
    meets more than one version and a key of any size spreads over several tasks.
    """
    keys, payload = list(spec.keys), [c for c in spec.columns if c not in spec.keys]
    shown = F.struct(*payload, F.col(spec.sequence_by).alias(spec.start_column), DELETE_FLAG)
    versions = reduce_ties(events, spec).select(*keys, F.col(spec.sequence_by).alias("_at"), F.lit(0).alias("_kind"), shown.alias("_version"))
    asked = rows.select(F.struct("*").alias("_row"), *keys, at.cast(events.schema[spec.sequence_by].dataType).alias("_at"), F.lit(1).alias("_kind"))
    known = all_not_null([*keys, "_at"])
    merged = versions.unionByName(asked.where(known), allowMissingColumns=True)
    found = (ordered_scan(merged, keys, ["_at", "_kind"], ScanOutputs(last_non_null={"_valid": "_version"}), ranges=spec.ranges)
             .where("_kind = 1").select("_row", F.when(~F.col("_valid")[DELETE_FLAG], F.col("_valid")).alias("_valid")))
    unknown = asked.where(~known).select("_row")
    return (found.unionByName(unknown, allowMissingColumns=True)
            .select("_row.*", *[F.col("_valid")[c].alias(c) for c in [*payload, spec.start_column]]))


def _upon_base(base: DataFrame, df: DataFrame, spec: ChangeSpec) -> tuple[DataFrame, Column]:
    """Feed events and base rows together, and what orders them: each base row counts as an upsert before all events."""
    feed = _flagged(clean_events(df, spec), spec)
    ranking = [c for c in spec.ranking_columns(feed) if c in spec.columns or c in spec.tie_order]
    rest = [c for c in ranking if c not in spec.keys]
    feed_rows = feed.select(*spec.keys, F.lit(1).alias("_src"), F.col(spec.sequence_by).alias("_seq"), DELETE_FLAG, *rest)
    base_rows = base.where(all_not_null(spec.keys)).select(
        *spec.keys, F.lit(0).alias("_src"), F.lit(None).cast(feed.schema[spec.sequence_by].dataType).alias("_seq"),
        F.lit(False).alias(DELETE_FLAG),
        *[(F.col(c) if c in base.columns else F.lit(None).cast(feed.schema[c].dataType)).alias(c) for c in rest])
    return feed_rows.unionByName(base_rows), F.struct("_src", "_seq", DELETE_FLAG, *rest)


def _from_best(rows: DataFrame, spec: ChangeSpec, *others: str) -> DataFrame:
    """The target's columns of each key's winning row in ``_best``; keys that a delete won are left out."""
    return (rows.where(~F.col("_best")[DELETE_FLAG])
            .select(*others, *[F.col(c) if c in spec.keys else F.col("_best")[c].alias(c) for c in spec.columns]))


def merge_into_base(base: DataFrame, df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type-1 upsert of a feed into an initial state.

    Every base row counts as an upsert ordered before all feed events, so a
    key without feed events keeps its base row.  ``base`` must be unique on the key.
    """
    both, order = _upon_base(base, df, spec)
    return _from_best(both.groupBy(*spec.keys).agg(F.max(order).alias("_best")), spec)


def states_before(base: DataFrame, df: DataFrame, spec: ChangeSpec, limits: Mapping, name: str) -> DataFrame:
    """Type-1 states at several points of a feed that continues an initial state.

    ``limits`` maps each point to the sequence that its events lie below; the points come back in column ``name``.
    The feed is read and aggregated once: events reduce to one winner for each key and stretch between two limits,
    and every state takes the last winner before it.
    """
    points = sorted(limits.items(), key=lambda item: item[1])
    both, order = _upon_base(base, df, spec)
    stretch = sum((F.when(F.col("_seq") >= F.lit(limit), 1).otherwise(0) for _, limit in points), F.lit(0))
    winners = (both.withColumn("_stretch", stretch).where(F.col("_stretch") < len(points))
               .groupBy(*spec.keys, "_stretch").agg(F.max(order).alias("_best")))
    # At most one winner for each stretch, whatever the size of the key.
    by_key = winners.groupBy(*spec.keys).agg(F.collect_list(F.struct("_stretch", "_best")).alias("_winners"))
    point = F.explode(F.array(*[F.struct(F.lit(k).alias("_stretch"), F.lit(value).alias(name)) for k, (value, _) in enumerate(points)]))
    before = F.array_max(F.filter("_winners", lambda w: w["_stretch"] <= F.col("_point._stretch")))
    states = by_key.withColumn("_point", point).select(*spec.keys, F.col(f"_point.{name}").alias(name), before["_best"].alias("_best"))
    return _from_best(states.where(F.col("_best").isNotNull()), spec, name)


def continue_history(legacy: DataFrame, df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Append a feed's type-2 versions to an existing type-2 dimension.

    Existing rows with a NULL key or start are left out and exact repeats count
    once; their windows are otherwise kept as they are.  Each open existing
    version is closed at the first feed event of its key (deletes included)
    whose sequence is greater than the version's start.

    One ordered scan over the feed's events and the open existing versions does
    both jobs: for a feed event the nearest later feed event ends its version,
    and for an open existing version it is the event that closes it.
    """
    start, end = spec.start_column, spec.end_column
    cols = list(spec.columns) + [start, end]
    old = legacy.select(*cols).where(all_not_null(list(spec.keys) + [start])).distinct()
    open_rows = old.where(F.col(end).isNull())
    closed_rows = old.where(F.col(end).isNotNull())

    events = reduce_ties(df, spec)
    seq_type = events.schema[spec.sequence_by].dataType
    payload = [c for c in spec.columns if c not in spec.keys]
    markers = open_rows.select(*spec.keys, F.col(start).cast(seq_type).alias("_o"), F.lit(1).alias("_kind"),
                               F.lit(None).cast(seq_type).alias("_feed_seq"), F.lit(False).alias(DELETE_FLAG),
                               *payload)
    feed = events.select(*spec.keys, F.col(spec.sequence_by).alias("_o"), F.lit(0).alias("_kind"),
                         F.col(spec.sequence_by).alias("_feed_seq"), F.col(DELETE_FLAG), *payload)
    # Feed events sort before an existing version starting at the same sequence,
    # so only strictly later events close it.
    scanned = ordered_scan(markers.unionByName(feed), spec.keys, ["_o", "_kind", *payload],
                           ScanOutputs(next_non_null={"_next": "_feed_seq"}), ranges=spec.ranges)
    versions = (scanned.where((F.col("_kind") == 1) | ~F.col(DELETE_FLAG))
                .select(*spec.columns, F.col("_o").alias(start), F.col("_next").alias(end)))
    typed = closed_rows.select(*spec.columns, F.col(start).cast(seq_type).alias(start),
                               F.col(end).cast(seq_type).alias(end))
    return typed.unionByName(versions)


def repair_history(history: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Make the versions of a type-2 dimension unique, ordered and free of overlaps.

    Of versions with the same key and start the greatest row stays.  An end that is not after its start counts as
    open, and each version ends at the latest where the key's next one starts.  Gaps stay.  Keys and starts must
    not be NULL.
    """
    start, end = spec.start_column, spec.end_column
    payload = [c for c in spec.columns if c not in spec.keys]
    unique = (history.groupBy(*spec.keys, start).agg(F.max(F.struct(*payload, end)).alias("_row"))
              .select(*spec.keys, start, "_row.*"))
    scanned = ordered_scan(unique, spec.keys, [start], ScanOutputs(lead={"_next": start}), ranges=spec.ranges)
    own_end = F.when(F.col(end) > F.col(start), F.col(end))
    return scanned.select(*spec.columns, start, F.least(own_end, "_next").alias(end))


def snapshot_changes(snapshots: DataFrame, keys: Sequence[str], date_column: str,
                     columns: Sequence[str], operation: str = "operation") -> DataFrame:
    """Compare consecutive full snapshots and emit INSERT, UPDATE and DELETE events.

    Rows with a NULL key are left out; a key listed twice in one snapshot keeps
    its greatest row.  Each snapshot is compared with the previous date's (the
    first with an empty one) by one full outer join on (key, date): the older
    snapshot's rows are moved forward to the next snapshot date, so every key
    meets its own previous row and no key is ever gathered in one task.
    Deletes carry the older row's values and the newer snapshot's date.
    """
    keys = list(keys)
    payload = [c for c in columns if c not in keys]
    rows = (snapshots.where(all_not_null(keys))
            .groupBy(date_column, *keys)
            .agg(F.max(F.struct(*[F.col(c) for c in payload])).alias("_row")))
    # The list of snapshot dates has one entry per snapshot taken: small and bounded.
    dates = sorted(r[0] for r in rows.select(date_column).distinct().collect())
    if not dates:
        return rows.select(*[F.lit(None).cast("string").alias(c) for c in columns],
                           F.lit(None).cast("string").alias(operation), F.col(date_column)).limit(0)
    pairs = [item for d, nxt in zip(dates, dates[1:]) for item in (F.lit(d), F.lit(nxt))]
    next_date = F.create_map(*pairs)[F.col(date_column)] if pairs else F.lit(None).cast(rows.schema[date_column].dataType)
    new = rows.select(*[F.col(k) for k in keys], F.col(date_column), F.col("_row").alias("_new"))
    old = (rows.select(*[F.col(k) for k in keys], next_date.alias(date_column), F.col("_row").alias("_old"))
           .where(F.col(date_column).isNotNull()))
    joined = new.join(old, [*keys, date_column], "full_outer")
    new_vals = [F.col("_new").getField(c) for c in payload]
    old_vals = [F.col("_old").getField(c) for c in payload]
    op = (F.when(F.col("_old").isNull(), F.lit("INSERT"))
          .when(F.col("_new").isNull(), F.lit("DELETE"))
          .when(null_safe_differs(new_vals, old_vals), F.lit("UPDATE")))
    src = F.when(F.col("_new").isNull(), F.col("_old")).otherwise(F.col("_new"))
    out = [F.col(c) if c in keys else src.getField(c).alias(c) for c in columns]
    return joined.select(*out, op.alias(operation), F.col(date_column)).where(F.col(operation).isNotNull())
