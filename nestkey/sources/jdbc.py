"""Bulk loads into an existing relational table over JDBC.

Connection URL, table and credentials are always parameters; nothing is stored in code.
Replacing the contents truncates the table (keeping its definition, keys and grants) and
inserts in parallel batches, one connection per partition. JDBC writes are not atomic across
partitions, so use this for staging, and publish targets with ``plans.publish``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def replace_table_contents(df: DataFrame, url: str, table: str,
                           properties: Mapping[str, str], batch_size: int = 10000,
                           writers: int | None = None) -> None:
    """Empty the existing ``table`` and insert every row of ``df``."""
    out = df if writers is None else df.repartition(writers)
    (out.write.mode("overwrite")
     .option("truncate", "true")
     .option("batchsize", str(batch_size))
     .jdbc(url, table, properties=dict(properties)))


def read_table(spark: SparkSession, url: str, table: str,
               properties: Mapping[str, str]) -> DataFrame:
    """The rows of a relational table."""
    return spark.read.jdbc(url, table, properties=dict(properties))
