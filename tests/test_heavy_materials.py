"""Materials whose children multiply to very many staging rows are built by several tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from documents import base_material, doc_name, feed
from pyspark.sql import functions as F
from nestkey.plans import curated


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """One material with many children of each kind, sent twice, beside usual ones and one without
    descriptions."""
    def several(name, field, n):
        base = base_material()[name][0]
        return [{**base, field: v} for v in ("", None, *map(str, range(n)))]

    classes = [{**base_material()["classifications"][0], "status": str(n)} for n in range(5)]
    heavy = base_material("1", classifications=classes,
                          materialDescriptions=several("materialDescriptions", "description", 3),
                          unitsOfMeasure=several("unitsOfMeasure", "alternateUnitOfMeasure", 4))
    silent = {**heavy, "materialNumber": "2", "materialDescriptions": None}
    plain = {**heavy, "materialNumber": None, "sales": None, "unitsOfMeasure": []}
    frame = feed(spark, {doc_name("20240101000000"): [heavy, heavy, silent, plain],
                         doc_name("20240102000000", 2): [base_material("1")]})
    path = str(tmp_path_factory.mktemp("heavy") / "feed")
    frame.write.parquet(path)
    return spark.read.parquet(path)


def test_spreading_leaves_curated_rows_equal(documents):
    usual = Counter(curated.curated_staging_rows(documents).collect())
    assert usual.total() > 5000
    for limit in (1, 300):  # every material is heavy; only the largest one is
        spread = curated.curated_staging_rows(documents, rows_per_task=limit)
        assert Counter(spread.collect()) == usual


def test_one_heavy_material_reaches_many_tasks(documents):
    spread = curated.curated_staging_rows(documents, rows_per_task=300).where("materialNumber = '1'")
    tasks = spread.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 20 and max(t["count"] for t in tasks) < 0.2 * sum(t["count"] for t in tasks)
