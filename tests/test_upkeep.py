"""Withdrawals, repairs and purges of the targets, similar materials and codes, on made-up documents."""

from __future__ import annotations

import datetime as dt
import re

from documents import base_material, doc_name, feed, general
from nestkey.plans import codes
from nestkey.plans.load import TARGET_TABLES
from nestkey.plans.publish import read_published

FIRST, SECOND, THIRD = (doc_name(f"20240{m}01000000", m) for m in (1, 2, 3))
LANDED = {name: dt.datetime(2024, month, 1, 8, tzinfo=dt.timezone.utc)
          for name, month in ((FIRST, 1), (SECOND, 2), (THIRD, 3))}


def day(month: int) -> dt.date:
    return dt.date(2024, month, 1)


def test_codes_lost_or_gained_by_spelling(spark):
    lower = general(base_material("1"), materialType="fert ")
    twice = general(base_material("2", materialDescriptions=[{"language": "en", "description": "d"}]),
                    materialType="Fert")
    denied = general(base_material("3"), materialGroup=" gs010\t")
    kept = base_material("4")
    found = codes.spelling_losses(feed(spark, {FIRST: [lower, lower, twice, denied, kept]}))
    assert {(r["materialNumber"], r["change"], tuple(r["fields"])) for r in found.collect()} == {
        ("1", "gained", ("materialType",)), ("2", "gained", ()), ("3", "lost", ("materialGroup",))}


def test_current_text_of_a_code(spark):
    def brand(name, code="B1"):
        return base_material(attributes={"brandCode": code, "brandName": name})

    docs = feed(spark, {FIRST: [brand("old"), brand("x", "b1"), brand(None, "B2")],
                        SECOND: [brand("Zeta"), brand("Eta"), brand("Eta"), brand("Zeta"), brand("Alpha")],
                        THIRD: [brand(""), brand("y", "")]}, LANDED)
    found = codes.code_texts(docs).where("field = 'brandCode'")
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("B1", "Eta", SECOND, 4, 3), ("b1", "x", FIRST, 1, 1), ("B2", None, None, 0, 1)}


def test_code_texts_are_not_grouped_by_long_document_names(spark):
    frame = feed(spark, {doc_name("20240101000000"): [base_material()]})
    plan = codes.code_texts(frame)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"keys=\[[^\]]*code#", plan)
    assert not re.search(r"keys=\[[^\]]*code#[^\]]*file_name#", plan)
