"""Reading the stored tables of a data folder: the feed, the landing objects and the targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Path of a stored table for a file stream, be it one file or a folder of parts.

    A stream takes a path without wildcards for a folder, so the last letter is written as one.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columnar feed: one row per material element of a landed document."""
    return read_table(spark, data_dir, "material_feed")


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects under the landing prefix, with their raw bodies."""
    return read_table(spark, data_dir, "landing_files")


def read_targets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three current target tables, by target name."""
    return {
        "material": read_table(spark, data_dir, "material_target"),
        "sales": read_table(spark, data_dir, "sales_org_target"),
        "uom": read_table(spark, data_dir, "uom_target"),
    }
