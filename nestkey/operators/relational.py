"""Joins, unions and de-duplication on the material key.

Every join of the loads is an equi-join on (document, K) in which NULL key parts match each
other. ``eqNullSafe`` keeps that an equi-join to Catalyst, so it still plans as a hash or
sort-merge join partitioned on the key, never as a nested loop. Left and inner joins keep the
left's key columns; full outer joins merge the two sides' keys into one set of columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FULL = {"full", "outer", "fullouter", "full_outer"}
_RIGHT = {"right", "rightouter", "right_outer"}
_SEMI = {"left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"}


def _right_name(k: str) -> str:
    return f"__right_{k}"


def quoted(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _named(name: str, new_name: str) -> str:
    return f"{quoted(name)} AS {quoted(new_name)}"


def join_on_key(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on ``keys`` with NULLs equal.

    Non-key columns present on both sides are renamed with ``suffixes``. For ``full`` and
    ``right`` joins each key column is the coalesce of both sides, which is exact because
    matched keys are equal part by part.
    """
    keys = list(keys)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        left = left.selectExpr(*[_named(c, c + suffixes[0] if c in clash else c)
                                 for c in left.columns])
    right = right.selectExpr(*[
        _named(c, _right_name(c) if c in keys else c + suffixes[1] if c in clash else c)
        for c in right.columns])
    # Names are unique across both sides now, so the condition and the result go by name.
    cond = F.expr(" AND ".join(f"{quoted(k)} <=> {quoted(_right_name(k))}" for k in keys))
    joined = left.join(right, cond, how)
    mode = how.lower()
    if mode in _SEMI:
        return joined
    if mode in _FULL:
        key_cols = [f"coalesce({quoted(k)}, {quoted(_right_name(k))}) AS {quoted(k)}" for k in keys]
    elif mode in _RIGHT:
        key_cols = [_named(_right_name(k), k) for k in keys]
    else:
        key_cols = [quoted(k) for k in keys]
    renamed = {_right_name(k) for k in keys}
    rest = [quoted(c) for c in [*left.columns, *right.columns] if c not in keys and c not in renamed]
    return joined.selectExpr(*key_cols, *rest)


def semi_join_on_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key (NULLs equal) occurs in ``right``."""
    return join_on_key(left, right.select(*keys), keys, "left_semi")


def anti_join_on_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key (NULLs equal) does not occur in ``right``."""
    return join_on_key(left, right.select(*keys), keys, "left_anti")


def union_all(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_missing_columns(*frames: DataFrame) -> DataFrame:
    """Append frames with different columns, filling the gaps with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Append, then remove whole-row duplicates (NULLs equal)."""
    return union_all(*frames).distinct()


def select_distinct(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Collapse a frame to the grain of ``columns``."""
    return df.select(*columns).distinct()


def key_array(keys: Sequence[str]) -> Column:
    """The key values in key order as an array of strings, NULL parts kept."""
    return F.array(*[F.col(k).cast("string") for k in keys])
