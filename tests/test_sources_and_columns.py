"""Landing zone read from files, and the generic struct flattener."""

from __future__ import annotations

import os

import pytest

from nestkey.operators.columns import drop_columns, flatten_structs, project_if_present
from nestkey.operators.relational import union_missing_columns


def test_flatten_structs_walks_nested_structs_and_keeps_arrays(spark):
    df = spark.createDataFrame(
        [({"a": {"b": "x", "c": None}, "d": "y"}, [1, 2], "k")],
        "s struct<a: struct<b: string, c: string>, d: string>, arr array<int>, k string")
    flat = flatten_structs(df)
    assert flat.columns == ["s.a.b", "s.a.c", "s.d", "arr", "k"]
    row = flat.collect()[0]
    assert (row[0], row[1], row[2], row[3]) == ("x", None, "y", [1, 2])


def test_layouts_that_differ_are_dropped_filled_and_appended(spark):
    with_texts = spark.createDataFrame([("a", "x", 1)], "org string, salesTexts string, line int")
    plain = spark.createDataFrame([("b",)], "org string")
    shaped = project_if_present(with_texts, "salesTexts", {"text": ""}, ["salesTexts", "line"])
    assert project_if_present(plain, "salesTexts", {"text": ""}, []).columns == ["org"]
    both = union_missing_columns(shaped, plain)
    assert sorted(map(tuple, both.collect())) == [("a", ""), ("b", None)]
    assert drop_columns(both, ["text"]).columns == ["org"]
    with pytest.raises(ValueError):
        drop_columns(both, ["absent"])
