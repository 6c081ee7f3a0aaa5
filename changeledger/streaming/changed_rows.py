"""A table kept by its changes: a batch adds the rows it changed, and the newest row of each key counts.

The table is plain Parquet.  Each batch writes a folder of its own below ``rows``, named by its number, and
nothing is ever written again, so readers keep what they opened for as long as they like.  A folder counts once
Spark has marked its write as complete.  ``compact`` writes the newest rows as one folder of a new generation,
which later readers and batches go on with; older generations stay for the caller to drop.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeledger.sources.tables import finished_writes, folder_bytes, folder_names, register_view

#: A table is compacted when its changes take this part of the space of its first folder.
COMPACT_AT = 0.5
#: While a stream runs, a table of this many folders is compacted when changes take this smaller part.  The table
#: grows by it from one compaction to the next, so all of them together write a multiple of the table.
MANY_FOLDERS, COMPACT_MANY_AT = 32, 0.1

_GENERATION, _BATCH = "_generation", "_batch"
_ROW_KEY = "row_key"


class ChangedRows:
    """Rows with a unique key, stored under ``root`` as the changes of numbered batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.rows = spark, os.path.join(root, "rows")
        self._schema: StructType | None = None

    def _folder(self, generation: int, batch: int) -> str:
        return os.path.join(self.rows, f"{_GENERATION}={generation}", f"{_BATCH}={batch}")

    def _finished(self) -> list[tuple[int, int]]:
        """Generation and batch of the folders that readers see, oldest first."""
        number = lambda name: int(name.rsplit("=", 1)[1])
        for generation in sorted(map(number, folder_names(self.spark, f"{self.rows}/{_GENERATION}=*")), reverse=True):
            if batches := finished_writes(self.spark, self._folder(generation, "*")):
                return sorted((generation, number(batch)) for batch in batches)
        return []

    def _read(self, folders: list[tuple[int, int]]) -> DataFrame:
        """Rows of some folders; all have one schema, which the first one gives."""
        read = self.spark.read.option("basePath", self.rows)
        if self._schema is None:
            self._schema = read.parquet(self._folder(*folders[0])).schema
        return read.schema(self._schema).parquet(*[self._folder(*f) for f in folders]).drop(_GENERATION)

    @staticmethod
    def _key(rows: DataFrame) -> list[str]:
        """The columns that ``add`` marked as the row's key, in the stored schema."""
        return [f.name for f in rows.schema.fields if f.metadata.get(_ROW_KEY)]

    @classmethod
    def _newest(cls, rows: DataFrame) -> DataFrame:
        key = cls._key(rows)
        rest = [c for c in rows.columns if c not in (*key, _BATCH)]
        newest = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), _BATCH).alias("_newest"))
        return newest.select(*[F.col(c) if c in key else F.col("_newest")[c].alias(c) for c in rows.columns if c != _BATCH])

    def current(self) -> DataFrame | None:
        """All rows as the last finished batch left them; None before the first one.

        Only the changes since the last compaction are compared; other rows are read as they lie.
        """
        finished = self._finished()
        if not finished:
            return None
        first = self._read(finished[:1]).drop(_BATCH)
        if len(finished) == 1:
            return first
        later = self._newest(self._read(finished[1:]))
        return first.join(later, self._key(first), "left_anti").select(*first.columns).unionByName(later)

    def of(self, keys: DataFrame) -> DataFrame | None:
        """Current rows whose values in the columns of ``keys`` occur there."""
        finished = self._finished()
        return self._newest(self._read(finished).join(keys, keys.columns, "left_semi")) if finished else None

    def changed_since(self, batch: int | None) -> DataFrame | None:
        """Current rows that batches after ``batch`` wrote, NULL meaning all; None if there is no such batch.

        A compaction since then counts as a change of every row.
        """
        later = [f for f in self._finished() if batch is None or f[1] > batch]
        return self._newest(self._read(later)) if later else None

    def last_batch(self) -> int | None:
        finished = self._finished()
        return finished[-1][1] if finished else None

    def _write(self, generation: int, batch: int, rows: DataFrame, key: Sequence[str]) -> None:
        """Write one folder.  A retry replaces what an unfinished try left."""
        marked = [F.col(c).alias(c, metadata={_ROW_KEY: True} if c in key else {}) for c in rows.columns]
        rows.select(*marked).write.mode("overwrite").parquet(self._folder(generation, batch))

    def add(self, batch: int, rows: DataFrame, key: Sequence[str]) -> None:
        """Write the rows that a batch changed."""
        finished = self._finished()
        self._write(finished[-1][0] if finished else 0, batch, rows, key)

    def compact(self, at: float = COMPACT_AT) -> bool:
        """Merge all changes if they have grown to ``at`` of the table; run it between batches."""
        finished = self._finished()
        if len(finished) < 2:
            return False
        first, *later = (folder_bytes(self.spark, self._folder(*f)) for f in finished)
        if sum(later) < at * first:
            return False
        generation, batch = finished[-1]
        self._write(generation + 1, batch, self.current(), self._key(self._read(finished[:1])))
        return True

    def compact_many(self) -> None:
        """Keep the number of folders low during a long stream; run it between batches."""
        if len(self._finished()) >= MANY_FOLDERS:
            self.compact(COMPACT_MANY_AT)

    def register(self, database: str, name: str, comment: str, columns: Sequence[str], where: str) -> None:
        """Let a view show ``columns`` of the rows that meet ``where``, as the last finished batch left them."""
        finished = self._finished()
        if not finished:
            return
        rows = self._read(finished)
        key, listed = self._key(rows), lambda names: ", ".join(f"`{c}`" for c in names)
        rest = [c for c in rows.columns if c not in (*key, _BATCH)]
        register_view(self.spark, database, name, comment, f"""
            SELECT {listed(columns)} FROM (
              SELECT {listed(key)}, newest.* FROM (
                SELECT {listed(key)}, max_by(struct({listed(rest)}), {_BATCH}) AS newest
                FROM parquet.`{self.rows}/{_GENERATION}={finished[0][0]}`
                WHERE {_BATCH} <= {finished[-1][1]} GROUP BY {listed(key)}))
            WHERE {where}""")
