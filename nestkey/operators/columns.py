"""Projection helpers: rename, drop, order and add columns in one ``select`` each."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Bulk rename in one projection; names absent from ``df`` are ignored.

    Unlike chained renames, ``a->b, b->c`` renames each original column once.
    """
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the listed columns; an absent name is an error, so typos do not pass silently."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns: {missing}")
    return df.drop(*names)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Fix the column order of a layout."""
    return df.select(*names)


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add literal columns (NULL for ``None``, typed as string)."""
    return df.withColumns({
        name: (F.lit(None).cast("string") if value is None else F.lit(value))
        for name, value in values.items()})


def project_if_present(df: DataFrame, probe: str, add: Mapping[str, object],
                       drop: Sequence[str]) -> DataFrame:
    """When ``probe`` is a column, add constant columns and drop others; else unchanged.

    The test runs on the schema while the plan is built, never on data.
    """
    if probe not in df.columns:
        return df
    return add_constants(df, add).drop(*drop)


def source_filename(df: DataFrame, column: str = "filename") -> DataFrame:
    """Tag rows read from files with the base name of their file, from the scan metadata."""
    return df.withColumn(column, F.col("_metadata.file_name"))


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turn nested structs into columns named by their joined path; arrays stay whole.

    The schema is walked while the plan is built and the result is one ``select``, so it
    costs nothing at run time and works on child rows as well as on headers.
    """
    def leaves(field_type, path):
        if isinstance(field_type, T.StructType):
            for f in field_type.fields:
                yield from leaves(f.dataType, path + [f.name])
        else:
            yield path

    columns = []
    for field in df.schema.fields:
        for path in leaves(field.dataType, [field.name]):
            col = F.col(f"`{path[0]}`")
            for name in path[1:]:
                col = col.getField(name)
            columns.append(col.alias(sep.join(path)))
    return df.select(*columns)
