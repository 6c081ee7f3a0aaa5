"""Small column expressions used across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: str | Column) -> Column:
    """A SQL expression string or a Column, as a Column."""
    return F.expr(value) if isinstance(value, str) else value


def predicate(value: str | Column | None) -> Column:
    """A Boolean expression where NULL counts as false."""
    if value is None:
        return F.lit(False)
    return F.coalesce(as_column(value), F.lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond
