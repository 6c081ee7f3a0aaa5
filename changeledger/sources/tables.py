"""Layer tables: Parquet folders registered in the catalog with a comment."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def safe_name(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", name)


def register_table(spark: SparkSession, database: str, name: str, path: str, comment: str,
                   schema_ddl: str | None = None) -> str:
    """Register a Parquet folder as ``database.name`` with a table comment."""
    database, name = safe_name(database), safe_name(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    cols = f"({schema_ddl}) " if schema_ddl else ""
    spark.sql(f"CREATE TABLE `{database}`.`{name}` {cols}USING parquet COMMENT {_quote(comment)} "
              f"LOCATION {_quote(path)}")
    return f"`{database}`.`{name}`"


def register_view(spark: SparkSession, database: str, name: str, comment: str, query: str) -> None:
    """Register a query as ``database.name``; an existing view switches to it at once."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{safe_name(database)}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{safe_name(database)}`.`{safe_name(name)}` COMMENT {_quote(comment)} AS {query}")


def table_comment(spark: SparkSession, qualified: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect():
        if row[0] == "Comment":
            return row[1]
    return None


def read_table_stream(spark: SparkSession, path: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a Parquet table, as a stream (a file-sink table is read through its commit log)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replace a table's contents (a retry writes the same result)."""
    df.write.mode("overwrite").parquet(path)


def write_append(df: DataFrame, path: str) -> None:
    """Add one set of rows to a table."""
    df.write.mode("append").parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished_writes(spark: SparkSession, folders: str) -> list[str]:
    """Location of the folders that match a pattern and hold a complete write.

    Spark puts an empty ``_SUCCESS`` file into a folder when all tasks of a write have committed.
    """
    done, files = _hadoop_path(spark, f"{folders}/_SUCCESS")
    return [status.getPath().getParent().toString() for status in files.globStatus(done) or []]


def folder_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that match a pattern."""
    at, files = _hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in files.globStatus(at) or []]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files in a folder."""
    at, files = _hadoop_path(spark, folder)
    return files.getContentSummary(at).getLength()


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet folder at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
