"""The staging table as a Parquet snapshot: truncate-and-reload, then a shared read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (never append) and return it read back.

    The read-back frame is the staging input every later step shares, so the staging plan
    runs once and its lineage ends at the written files.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Staging tables are always read whole, so their files need no smallest and largest values. Keeping
# those takes a fifth of the time of writing a wide table.
WITHOUT_STATISTICS = {"parquet.column.statistics.enabled": "false",
                      "parquet.size.statistics.enabled": "false"}


def overwrite_staging(df: DataFrame, path: str) -> DataFrame:
    """Replace the staging table at ``path`` with ``df`` and return it read back."""
    df.write.mode("overwrite").options(**WITHOUT_STATISTICS).parquet(path)
    return df.sparkSession.read.parquet(path)
