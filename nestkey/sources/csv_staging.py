"""Staging rows handed through headed CSV files and read back by column position.

Writing keeps every character: fields are quoted when needed with ``"`` doubled inside,
outer spaces are not trimmed, and text may span lines. Empty strings and NULLs are both
written as empty fields, and empty fields read back as NULL, which is how a staging load
turns ``''`` into NULL. Reading binds columns by position against a fixed string schema and
skips each file's header line, so the CSV header names are never trusted.

Staging rows repeat most of their text, so the files are compressed. Texts that span lines keep
Spark from splitting a CSV file anyway, so this costs no parallel reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nestkey.schema import STAGING_SCHEMA

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "compression": "gzip",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_staging_csv(df: DataFrame, path: str) -> None:
    """Write rows as headed CSV files with no index column, replacing ``path``."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_staging_csv(spark: SparkSession, path: str,
                     schema: T.StructType = STAGING_SCHEMA) -> DataFrame:
    """Read headed CSV files by position into ``schema``; empty fields become NULL."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
