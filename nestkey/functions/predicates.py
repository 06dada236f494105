"""Predicates with the missing-value behaviour of the material rules.

Allow-lists and equalities reject a missing value; deny-lists and inequalities keep it. All
comparisons are exact: case, spaces and leading zeros count. Each function returns a Column,
so a rule is one ``filter`` that Catalyst can push into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_in(column: str | Column, values: Iterable[str]) -> Column:
    """Allow-list membership; NULL fails."""
    return F.coalesce(_col(column).isin(list(values)), F.lit(False))


def not_in_keep_null(column: str | Column, values: Iterable[str]) -> Column:
    """Deny-list: true when the value is NULL or not listed."""
    c = _col(column)
    return c.isNull() | ~c.isin(list(values))


def not_equal_keep_null(column: str | Column, value: str) -> Column:
    """Inequality that keeps NULL."""
    return ~_col(column).eqNullSafe(F.lit(value))


def not_blank(*columns: str | Column) -> Column:
    """Rejects the exact empty string in any column; NULL and whitespace pass."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~_col(c).eqNullSafe(F.lit(""))
    return cond
