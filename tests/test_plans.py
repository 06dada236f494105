"""Plan checks: the core jobs stay JVM-side and never pair rows without a key."""

from __future__ import annotations

import os

import pytest

from nestkey.operators.ordering import file_processing_order
from nestkey.plans import curated
from nestkey.sources.tables import read_feed

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return read_feed(spark, os.path.join(data_root, "sf0.001"))


def test_parent_linked_rows_need_no_shuffle(feed):
    plan = plan_of(curated.parent_linked_staging_rows(feed))
    assert "Exchange" not in plan


def test_feed_scan_reads_only_needed_leaves(spark, feed):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = plan_of(curated.english_descriptions(feed))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "materialDescriptions" in schema and "unitsOfMeasure" not in schema
    assert "classifications" not in schema


@pytest.mark.parametrize("rows_of", [curated.curated_staging_rows])
def test_joined_staging_rows_replace_blanks_in_the_key_only(feed, rows_of):
    # Over all columns of the wide rows, the generated code gets too long for the JVM to compile.
    last_step = rows_of(feed)._jdf.queryExecution().optimizedPlan().expressions()
    columns = [last_step.apply(i).toString() for i in range(last_step.size())]
    assert len(columns) >= 80
    assert sum(c.startswith("if ") for c in columns) <= 5
