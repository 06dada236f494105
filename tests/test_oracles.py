"""Reports compared with their DuckDB statements on the stored tables."""

from __future__ import annotations

import os

import pytest
from oracle_compare import compare, duck

from nestkey import jobs
from nestkey.oracles import ORACLE_SQL

# Reports that write and re-read large outputs are covered at the smallest scale only.
SCALES = ("sf0.001", "odd")
HEAVY = {"outer_staging_rows", "incremental_outer_staging_rows", "incremental_master_load",
         "incremental_staging_rows", "staging_csv_round_trip", "staging_snapshot_export",
         "curated_master_load"}


@pytest.fixture(scope="module")
def connections(data_root):
    return {s: duck(os.path.join(data_root, s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_statement(spark, data_root, connections, name, scale):
    if name in HEAVY and scale != "sf0.001":
        pytest.skip("covered at the smallest scale")
    data_dir = os.path.join(data_root, scale)
    problem = compare(getattr(jobs, name)(spark, data_dir), connections[scale], ORACLE_SQL[name])
    assert problem is None, problem
