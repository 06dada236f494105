"""Staging tables are written without column statistics, which nothing reads."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from documents import base_material, doc_name, feed

from nestkey.plans.curated import curated_staging_rows
from nestkey.sources.snapshot import overwrite_staging


def test_staging_files_hold_all_rows_but_no_statistics(spark, work_dir):
    path = f"{work_dir}/staging"
    overwrite_staging(spark.createDataFrame([("old",)], "code string"), path)
    back = overwrite_staging(spark.createDataFrame([("a",), (None,), ("a",)], "code string"), path)
    assert sorted(r[0] or "" for r in back.collect()) == ["", "a", "a"]
    groups = [pq.ParquetFile(f).metadata for f in Path(path).glob("*.parquet")]
    columns = [m.row_group(i).column(0) for m in groups for i in range(m.num_row_groups)]
    assert columns and not any(c.is_stats_set and c.statistics.has_min_max for c in columns)


def test_staging_rows_are_built_by_as_many_tasks_as_shuffles_have(spark):
    records = feed(spark, {doc_name("20240101000000", 1): [base_material(str(n)) for n in range(40)]})
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to broadcast
    try:
        rows = curated_staging_rows(records)
        assert rows.count() == 40
        assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set(threshold, usual)
