"""Scalar conversions of source text: blanks, sentinels, dates, numbers and name stamps.

All are built-in Spark expressions, so they stay inside whole-stage code generation. Parsers
come in pairs: one returns the typed value (NULL when unreadable), the other flags text that
is present but unreadable, so a load can reject the document instead of silently losing data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted date shapes: ISO date, compact date, ISO timestamp (its date part is used).
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE = r"^[0-9]{8}\z"
ISO_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
# Accepted number shapes: whole numbers and decimals with a point, optionally negative.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(column: str | Column) -> Column:
    """The exact empty string becomes NULL; any other text is unchanged."""
    return F.nullif(_col(column), F.lit(""))


def blanks_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """These columns of ``df``, all texts, with every ``''`` turned into NULL."""
    return df.selectExpr(*[f"nullif(`{c}`, '') AS `{c}`" for c in columns])


def blanks_to_null_except(df: DataFrame, kept: Sequence[str]) -> DataFrame:
    """``df``, all texts but the ``kept`` columns, with every ``''`` turned into NULL outside these.

    Done on the inputs of a join, it costs nothing per joined row. At the end, over all columns of a
    wide product, the generated projection is too long for the JVM to compile and gets interpreted.
    """
    return df.selectExpr(*[f"`{c}`" if c in kept else f"nullif(`{c}`, '') AS `{c}`" for c in df.columns])


def null_to_text(column: str | Column, text: str = "NULL") -> Column:
    """A missing value becomes a sentinel text, so it can take part in a unique key."""
    return F.coalesce(_col(column), F.lit(text))


def parse_date(column: str | Column) -> Column:
    """Date from ``yyyy-MM-dd``, ``yyyyMMdd`` or an ISO timestamp; NULL when unreadable.

    Calendar checks apply, so ``2021-13-01`` and ``0000-00-00`` are unreadable.
    """
    c = _col(column)
    return (
        F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(COMPACT_DATE), F.try_to_date(c, "yyyyMMdd"))
        .when(c.rlike(ISO_TIMESTAMP), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
    )


def is_bad_date(column: str | Column) -> Column:
    """True for text that is present but not a readable date. NULL and ``''`` are not bad."""
    c = _col(column)
    return F.coalesce(
        c.isNotNull() & (c != F.lit("")) & parse_date(c).isNull(), F.lit(False))


def parse_number(column: str | Column) -> Column:
    """Double from whole or point-decimal text; NULL for anything else (``1,5`` included)."""
    c = _col(column)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def is_bad_number(column: str | Column) -> Column:
    """True for text that is present but not a whole or point-decimal number."""
    c = _col(column)
    return F.coalesce(c.isNotNull() & (c != F.lit("")) & ~c.rlike(DECIMAL_TEXT), F.lit(False))


def name_stamp(file_name: str | Column) -> Column:
    """Timestamp read from the 14 digits between the last ``_`` and ``.json`` of a file name.

    NULL when the name has no such stamp or it is not a valid ``yyyyMMddHHmmss`` time.
    """
    stamp = F.regexp_extract(_col(file_name), r"_([^_]*)\.json\z", 1)
    # The appended zone makes the reading UTC whatever the session time zone is.
    return F.when(
        stamp.rlike(r"^[0-9]{14}\z"),
        F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMddHHmmssX")),
    )


def base_name(path: str | Column) -> Column:
    """The text after the last ``/``."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
