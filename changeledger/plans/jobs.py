"""End-to-end jobs: landing files to bronze, silver and gold.

A job run processes whatever landed since the previous run and stops, so it
can be scheduled as often as files arrive.  All progress is in checkpoints and
state under the job's root folder; running again with no new files changes
nothing, and a run stopped half way resumes where it stopped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeledger.operators.changes import DELETE_FLAG, ChangeSpec
from changeledger.plans.presets import CUSTOMER_SPEC
from changeledger.sources.schemas import END_COLUMN, EVENT_SCHEMA
from changeledger.sources.tables import read_if_exists, read_table_stream, register_view, write_append
from changeledger.streaming import bronze as bronze_stream
from changeledger.streaming.scd import DimensionTable, LatestStateStream, StatefulDimension

COMMENTS = {
    "bronze": "Raw customer change events, one row per delivered event, cast to the declared schema.",
    "silver_scd1": "Current customer records (type 1), kept by customer_id in sequence order.",
    "silver_scd2": "Customer history (type 2): one row per version, valid on [__START_AT, __END_AT).",
    "gold": "Current customers with business columns only, following the changes of silver.",
}


@dataclass(frozen=True)
class JobLayout:
    """Where one job keeps its tables, checkpoints and state."""

    root: str

    @property
    def bronze(self) -> str:
        return os.path.join(self.root, "bronze")

    @property
    def bronze_checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "bronze")

    @property
    def inferred_schema(self) -> str:
        return os.path.join(self.root, "_inferred_schema")

    @property
    def schema_checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "schema")

    @property
    def dimension(self) -> str:
        return os.path.join(self.root, "dimension")

    @property
    def silver_checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "silver")

    def gold_table(self, spark: SparkSession) -> DimensionTable:
        return DimensionTable(spark, os.path.join(self.root, "gold"))

    def silver(self, spark: SparkSession) -> DataFrame | None:
        """Silver as the last finished batch left it; ask again after every run."""
        return DimensionTable(spark, self.dimension).shown()

    def gold(self, spark: SparkSession) -> DataFrame | None:
        """Gold as the last refresh left it; ask again after every run."""
        return self.gold_table(spark).shown()


def current_layout(spark: SparkSession, root: str) -> JobLayout:
    """The job's live tables: the latest generation, or ``root`` itself before any refresh."""
    generations = read_if_exists(spark, os.path.join(root, "_generations"))
    latest = generations.agg(F.max(F.struct("number", "folder"))).first()[0] if generations is not None else None
    return JobLayout(os.path.join(root, latest["folder"]) if latest else root)


def gold_changes(changed: DataFrame, scd_type: int, columns: Sequence[str]) -> DataFrame:
    """What changed silver rows, deletes among them, mean for gold.

    A type-2 row without an end is its key's last event, so it decides on the key alone.
    """
    if scd_type == 2:
        changed = changed.where(F.col(END_COLUMN).isNull())
    return changed.select(*columns, DELETE_FLAG)


def refresh_gold(spark: SparkSession, layout: JobLayout, keys: Sequence[str], changes: Callable[[DataFrame], DataFrame]) -> None:
    """Carry the rows that silver changed since the last refresh over to gold."""
    silver, gold = DimensionTable(spark, layout.dimension), layout.gold_table(spark)
    changed = silver.changed_since(gold.last_batch())
    if changed is not None:
        gold.add(silver.last_batch(), changes(changed), keys)


def register_layers(spark: SparkSession, layout: JobLayout, scd_type: int, database: str) -> None:
    """Let the views ``bronze``, ``silver`` and ``gold`` show this layout's tables; each switches at once."""
    if read_if_exists(spark, layout.bronze) is not None:
        register_view(spark, database, "bronze", COMMENTS["bronze"], f"SELECT * FROM parquet.`{layout.bronze}`")
    DimensionTable(spark, layout.dimension).register_shown(database, "silver", COMMENTS[f"silver_scd{scd_type}"])
    layout.gold_table(spark).register_shown(database, "gold", COMMENTS["gold"])


def update_dimension(spark: SparkSession, bronze: str, layout: JobLayout, dimension: StatefulDimension | LatestStateStream,
                     changes: Callable[[DataFrame], DataFrame], schema: StructType = EVENT_SCHEMA,
                     files_per_trigger: int | None = None, gold_every_batch: bool = False) -> None:
    """Apply what bronze gained since the last run to a dimension and to its gold.

    Several dimensions can follow one bronze table, each with a layout of its own.
    """
    refresh = lambda: refresh_gold(spark, layout, dimension.spec.keys, changes)
    if gold_every_batch:
        dimension.after_batch = refresh
    dimension.run(read_table_stream(spark, bronze, schema, files_per_trigger), layout.silver_checkpoint)
    refresh()
    dimension.table.compact()
    layout.gold_table(spark).compact()


def dimension_stream(spark: SparkSession, layout: JobLayout, scd_type: int, spec: ChangeSpec = CUSTOMER_SPEC,
                     schema: StructType = EVENT_SCHEMA, small_batches: bool = False) -> StatefulDimension | LatestStateStream:
    """Type 1 keeps each key's winner in Spark's state store, type 2 keeps every event in the dimension's table."""
    if scd_type == 1:
        state_parts = spark.sparkContext.defaultParallelism if small_batches else None
        return LatestStateStream(spark, spec, layout.dimension, schema.fieldNames(), state_parts)
    return StatefulDimension(spark, spec, layout.dimension, scd_type, schema.fieldNames())


def run_change_job(spark: SparkSession, source_dir: str, layout: JobLayout, scd_type: int,
                   spec: ChangeSpec = CUSTOMER_SPEC, schema: StructType = EVENT_SCHEMA,
                   read_schema: StructType | None = None, lenient: bool = False,
                   max_files_per_trigger: int | None = None, database: str | None = None,
                   gold_every_batch: bool = False, silver_files_per_trigger: int | None = None) -> JobLayout:
    """One run of a files -> bronze -> silver -> gold job.

    Bronze is an append-only file-sink stream over the landing folder, silver a stateful stream over bronze.
    Gold takes over the rows that silver changed, at the end of the run (and after every silver batch with
    ``gold_every_batch``).  ``max_files_per_trigger`` bounds the landing files of a bronze batch,
    ``silver_files_per_trigger`` the bronze files of a silver one.  With a ``database`` views with comments show
    the three layers as the run left them.
    """
    bronze_stream.ingest(spark, source_dir, layout.bronze, layout.bronze_checkpoint, schema=schema,
                         read_schema=read_schema, max_files_per_trigger=max_files_per_trigger, lenient=lenient)
    if read_if_exists(spark, layout.bronze) is not None:
        dimension = dimension_stream(spark, layout, scd_type, spec, schema, small_batches=silver_files_per_trigger is not None)
        update_dimension(spark, layout.bronze, layout, dimension,
                         lambda changed: gold_changes(changed, scd_type, spec.columns), schema, silver_files_per_trigger, gold_every_batch)
    if database:
        register_layers(spark, layout, scd_type, database)
    return layout


def customer_job(spark: SparkSession, source_dir: str, root: str, scd_type: int, **options) -> DataFrame | None:
    """Run the customer job once and return its gold table; None before any file has landed."""
    return run_change_job(spark, source_dir, current_layout(spark, root), scd_type, **options).gold(spark)


def start_generation(root: str) -> JobLayout:
    """Empty tables, state and progress for a rebuild of the job in ``root``."""
    return JobLayout(os.path.join(root, f"generation-{uuid.uuid4().hex[:8]}"))


def make_current(spark: SparkSession, root: str, layout: JobLayout) -> None:
    """Let later runs of the job in ``root`` go on with a rebuilt generation."""
    generations = os.path.join(root, "_generations")
    earlier = read_if_exists(spark, generations)
    number = earlier.count() + 1 if earlier is not None else 1
    write_append(spark.createDataFrame([(number, os.path.basename(layout.root))], "number int, folder string"), generations)


def full_refresh(spark: SparkSession, source_dir: str, root: str, scd_type: int, database: str | None = None, **options) -> JobLayout:
    """Rebuild every layer from the first landing file.

    The rebuild starts a new generation under ``root`` with empty checkpoints and state, so nothing of the
    previous one is read or appended to.  Readers keep the previous tables until it is complete.  Then it becomes
    the generation that ``customer_job`` continues, and the views of ``database`` switch to it.  The folders of
    the previous one are left for the caller to drop.
    """
    layout = run_change_job(spark, source_dir, start_generation(root), scd_type, **options)
    make_current(spark, root, layout)
    if database:
        register_layers(spark, layout, scd_type, database)
    return layout


def partner_job(spark: SparkSession, source_dir: str, root: str, **options) -> DataFrame:
    """Partner files with inferred types to bronze, type-1 silver and gold.

    A stream needs a declared schema, so the job keeps the inferred one between
    runs and first widens it by the new files.  Bronze then casts to the eight
    event fields, turning values that cannot be cast into NULL instead of failing.
    """
    layout = JobLayout(root)
    inferred = bronze_stream.widen_schema(spark, source_dir, layout.inferred_schema, layout.schema_checkpoint)
    run_change_job(spark, source_dir, layout, 1, read_schema=inferred, lenient=True, **options)
    return layout.gold(spark)


def partner_stream_read(spark: SparkSession, source_dir: str, sink_path: str, checkpoint: str,
                        schema: StructType, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Read new partner files as a stream with a declared schema into a Parquet table."""
    bronze_stream.copy_stream(spark, source_dir, sink_path, checkpoint, schema, max_files_per_trigger)
    return spark.read.parquet(sink_path)

