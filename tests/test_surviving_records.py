"""Loads store the records that reach staging once and build everything else from them."""

from __future__ import annotations

from collections import Counter

import pytest
from documents import base_material, doc_name, feed, general

from nestkey.plans import targets as tg
from nestkey.plans.curated import curated_staging_rows, surviving_records


@pytest.fixture(scope="module")
def records(spark):
    """Materials whose children lie in other records or under elements that are not kept."""
    whole = base_material("1")
    lists = ("classifications", "sales", "materialDescriptions", "unitsOfMeasure")
    bare = {**base_material("2"), **dict.fromkeys(lists)}
    lender = general(base_material("2"), materialType="HALB")
    odd_class = {**whole["classifications"][0], "name": "OTHER"}
    odd_sales = {**whole["sales"][0], "salesOrg": "DE01"}
    pooled = base_material(
        "3", classifications=[odd_class, None, {"name": "YCS_SMT", "type": None, "status": "2"}],
        sales=[odd_sales, {"salesOrg": "IN07", "distributionChains": None}, None])
    return feed(spark, {
        doc_name("20240101000000", 1): [
            whole, whole, bare, lender, pooled,
            base_material(materialNumber=None, sales=[], unitsOfMeasure=[None]),
            base_material("", materialDescriptions=[{"language": "EN", "description": ""}, None])],
        doc_name("20240102000000", 2): [
            bare, base_material("4", classifications=[odd_class]), lender,
            base_material("5", materialDescriptions=[{"language": "en", "description": "x"}])]})


def test_staging_and_target_rows_are_those_of_the_whole_feed(records):
    kept = surviving_records(records)
    assert {r["materialNumber"] for r in kept.collect()} == {"1", "2", "3", None, ""}
    usual = Counter(curated_staging_rows(records).collect())
    assert usual.total() >= 9 and Counter(curated_staging_rows(kept).collect()) == usual
    for target in tg.TARGETS:
        rows = Counter(tg.target_rows(records, target, "2024-01-01").collect())
        assert Counter(tg.target_rows(kept, target, "2024-01-01").collect()) == rows, target
