"""Landing objects (selection, validation, token text) and the CSV staging hand-off."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from nestkey.operators.nested import material_headers
from nestkey.sources.csv_staging import read_staging_csv, write_staging_csv

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
P = "landing/materials/in/"


def objects(spark, items):
    rows = [(k, len(b.encode()), T, b) for k, b in items]
    return spark.createDataFrame(rows, "object_key string, size_bytes long, modified_at timestamp, body string")


def test_csv_hand_off_keeps_text_and_reads_blanks_as_null(spark, work_dir):
    # Made-up texts with the characters a CSV hand-off tends to damage.
    texts = ["a,b", 'say "hi"', "line1\nline2", "  padded  ", "Müller हिंदी", "", None, "\\", "NULL"]
    df = spark.createDataFrame([(t, str(i)) for i, t in enumerate(texts)], "v string, i string")
    write_staging_csv(df, f"{work_dir}/csv")
    back = {r["i"]: r["v"] for r in read_staging_csv(spark, f"{work_dir}/csv", df.schema).collect()}
    for i, t in enumerate(texts):
        assert back[str(i)] == (None if t == "" else t)


def test_csv_hand_off_stores_repeated_text_in_little_room(spark, work_dir):
    df = spark.range(20000).selectExpr("repeat('the same text ', 10) AS v", "'1' AS i").coalesce(1)
    write_staging_csv(df, f"{work_dir}/csv")
    assert sum(p.stat().st_size for p in Path(f"{work_dir}/csv").glob("part-*")) < 20000 * 140 / 10
    assert read_staging_csv(spark, f"{work_dir}/csv", df.schema).distinct().count() == 1


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
