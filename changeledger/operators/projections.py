"""Row-level transformations of change feeds and dimension layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeledger.functions.patterns import EMAIL_STRICT
from changeledger.sources.schemas import CUSTOMER_COLUMNS, END_COLUMN, EVENT_SCHEMA

VALID_OPERATIONS = ("INSERT", "UPDATE", "DELETE")


def bronze_cast(df: DataFrame, schema: StructType = EVENT_SCHEMA, lenient: bool = False) -> DataFrame:
    """Select exactly the declared columns, cast to their declared types.

    Extra columns are dropped and missing ones become NULL.  By default a value
    that cannot be cast fails the job (ANSI casts); ``lenient`` turns it into NULL.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            src = F.col(f.name)
            cols.append((src.try_cast(f.dataType) if lenient else src.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def business_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the listed columns; by default the six customer columns."""
    return df.select(*(columns or CUSTOMER_COLUMNS))


def current_rows(df: DataFrame, end_column: str = END_COLUMN) -> DataFrame:
    """Open versions of a type-2 table."""
    return df.where(F.col(end_column).isNull())


def valid_operations(df: DataFrame, operation_column: str = "operation",
                     allowed: Sequence[str] = VALID_OPERATIONS) -> DataFrame:
    """Keep events whose operation is exactly one of the allowed values (NULL dropped)."""
    return df.where(F.col(operation_column).isin(*allowed))


def flag_valid_email(df: DataFrame, email_column: str = "email", name: str = "is_valid_email") -> DataFrame:
    """Add whether the email matches the strict pattern over its whole value; NULL for a NULL email."""
    return df.withColumn(name, F.col(email_column).rlike(EMAIL_STRICT))


def flag_complete(df: DataFrame, required: Sequence[str] = ("customer_id", "first_name", "last_name"),
                  name: str = "is_complete") -> DataFrame:
    """Add whether every required column is non-NULL; empty strings count as present."""
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    return df.withColumn(name, complete)


def quality_flags(df: DataFrame, email_column: str = "email",
                  required: Sequence[str] = ("customer_id", "first_name", "last_name")) -> DataFrame:
    """Add ``is_valid_email`` and ``is_complete`` to every row."""
    return flag_complete(flag_valid_email(df, email_column), required)


def gold_from_scd1(silver: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Gold view of a type-1 dimension: its business columns."""
    return business_columns(silver, columns)


def gold_from_scd2(silver: DataFrame, columns: Sequence[str] | None = None,
                   end_column: str = END_COLUMN) -> DataFrame:
    """Gold view of a type-2 dimension: business columns of its open versions."""
    return business_columns(current_rows(silver, end_column), columns)
