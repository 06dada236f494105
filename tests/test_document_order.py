"""Document order at a size where range boundaries are sampled, and streams over part files."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from nestkey import jobs
from nestkey.operators.ordering import processing_order


def test_ranks_of_many_documents_have_no_gap_or_tie(spark):
    n = 400_000
    docs = spark.range(0, n, 1, 16).select(
        F.concat(F.lit("doc-"), "id").alias("file_name"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(10**9))).alias("landed"))
    began = time.time()
    ranked = processing_order(docs)
    got = ranked.agg(F.count("*"), F.count_distinct("load_order"), F.min("load_order"),
                     F.max("load_order"), F.sum(F.col("late").cast("int"))).first()
    assert tuple(got) == (n, n, 1, n, 0)
    assert time.time() - began < 60


def test_late_documents_match_a_plain_calculation(spark):
    rows = [(f"m_2021010100{i % 7:02d}{i:02d}.json", (i * 37) % 50) for i in range(50)]
    docs = spark.createDataFrame(rows, "file_name string, s long").select(
        "file_name", F.timestamp_seconds("s").alias("landed"))
    got = {r["file_name"]: r["late"] for r in processing_order(docs, partitions=4).collect()}
    stamp = {name: name[2:16] for name, _ in rows}
    assert got == {name: any(stamp[o] > stamp[name] and t < s for o, t in rows)
                   for name, s in rows}


def test_streams_read_tables_of_several_files(spark, data_root, work_dir):
    source = f"{data_root}/sf0.001"
    for name in ("material_feed", "material_target", "sales_org_target", "uom_target"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(
            f"{work_dir}/{name}.parquet")
    state = f"{work_dir}/state"
    streamed = jobs.incremental_staging_rows(spark, work_dir, state_dir=state)
    batch = jobs.curated_staging_rows(spark, work_dir)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch.select(*streamed.columns)).isEmpty()
    again = jobs.incremental_staging_rows(spark, work_dir, state_dir=state)
    assert again.count() == batch.count()
