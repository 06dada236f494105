"""Target projections, conflicts, merges, the whole load and publishing, on made-up rows."""

from __future__ import annotations

from collections import Counter

import datetime as dt

import pytest
from documents import base_material, doc_name, feed, general
from pyspark.sql import functions as F

from nestkey.operators.ordering import file_processing_order
from nestkey.plans import history, load, publish
from nestkey.plans import targets as tg
from nestkey.schema import (MATERIAL_TARGET_COLUMNS, SALES_TARGET_COLUMNS, UOM_TARGET_COLUMNS,
                            ddl)

D1 = dt.date(2024, 1, 1)
D2 = dt.date(2024, 1, 2)
FIRST = doc_name("20240101000000", 1)
SECOND = doc_name("20240102000000", 2)


def empty_targets(spark):
    return {"material": spark.createDataFrame([], ddl(MATERIAL_TARGET_COLUMNS)),
            "sales": spark.createDataFrame([], ddl(SALES_TARGET_COLUMNS)),
            "uom": spark.createDataFrame([], ddl(UOM_TARGET_COLUMNS))}


def upsert(spark, f, target, stored, load_date):
    return tg.upsert_target(f, stored, target, file_processing_order(f), load_date)


def test_sentinels_and_division_position(spark):
    m = general(base_material(), division="")
    m["sales"].append({"salesOrg": "US01", "distributionChains": []})
    f = feed(spark, {FIRST: [m]})
    sales = tg.target_rows(f, "sales", D1).collect()
    assert len(sales) == 1
    row = sales[0]
    assert row["division"] == "NULL" and row["salestexts_text"] == "NULL"
    assert row["sales_org"] == "IN01" and row["sales_materialgroupfivedescription"] == "NULL"


def test_material_without_units_matches_its_null_unit_row_on_reload(spark):
    m = base_material(unitsOfMeasure=[])
    f = feed(spark, {FIRST: [m]})
    once = upsert(spark, f, "uom", empty_targets(spark)["uom"], D1)
    twice = upsert(spark, f, "uom", once, D2).collect()
    assert len(twice) == 1
    assert twice[0]["alternateunitofmeasure"] is None
    assert twice[0]["created_date"] == D1 and twice[0]["last_updated_date"] == D2


def test_later_document_wins_nulls_overwrite_and_created_date_stays(spark):
    first = base_material()
    later = base_material(materialDescriptions=[{"language": "EN", "description": "Renamed"}],
                          attributes={"brandName": None, "brandCode": "B1"})
    f1 = feed(spark, {FIRST: [first]})
    stored = upsert(spark, f1, "material", empty_targets(spark)["material"], D1)
    stored = stored.withColumn("businessownerapproved", F.lit("Y"))
    f2 = feed(spark, {SECOND: [later], FIRST: [first]})
    merged = upsert(spark, f2, "material", stored, D2).collect()
    assert len(merged) == 1
    row = merged[0]
    assert row["materialdescription"] == "Renamed" and row["branddescription"] is None
    assert row["filename"] == SECOND and row["created_date"] == D1 and row["updateddate"] == D2
    assert row["businessownerapproved"] is None
    assert row["packagesize"] == "L" and row["quantitypershippingunit"] == 12.0


def test_late_landing_with_older_stamp_does_not_win(spark):
    newer = base_material(materialDescriptions=[{"language": "EN", "description": "Newer"}])
    older = base_material(materialDescriptions=[{"language": "EN", "description": "Older"}])
    landed = {SECOND: dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc),
              FIRST: dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)}
    f = feed(spark, {SECOND: [newer], FIRST: [older]}, landed)
    order = {r["file_name"]: r for r in file_processing_order(f).collect()}
    assert order[FIRST]["load_order"] == 1 and order[FIRST]["late"] is True
    assert order[SECOND]["late"] is False
    merged = upsert(spark, f, "material", empty_targets(spark)["material"], D1).collect()
    assert merged[0]["materialdescription"] == "Newer"


def test_two_english_descriptions_reject_the_document(spark):
    m = base_material(materialDescriptions=[{"language": "EN", "description": "One"},
                                            {"language": "EN", "description": "Two"}])
    f = feed(spark, {FIRST: [m]})
    conflicts = tg.key_conflicts(f).collect()
    assert [(c["target"], c["reason"]) for c in conflicts] == [("material", "key_conflict")]
    merged = upsert(spark, f, "material", empty_targets(spark)["material"], D1)
    assert merged.count() == 0
    assert upsert(spark, f, "uom", empty_targets(spark)["uom"], D1).count() == 0


def test_unparsable_values_are_reported(spark):
    m = general(base_material(), materialRecordCreateDate="31/02/2021")
    m["dimensions"] = {"weightNet": "1,5"}
    f = feed(spark, {FIRST: [m]})
    details = {tuple(c["detail"]) for c in tg.key_conflicts(f).collect()}
    assert details == {("materialrecordcreatedate", "31/02/2021"), ("dimensions_weightnet", "1,5")}
    assert tg.target_rows(f, "material", D1).count() == 0


def test_rows_that_differ_only_in_unparsable_texts_conflict(spark):
    records = [general(base_material(), materialRecordCreateDate=d) for d in ("soon", "later")]
    conflicts = tg.key_conflicts(feed(spark, {FIRST: records})).collect()
    found = [(c["reason"], c["detail"][-1]) for c in conflicts if c["target"] == "material"]
    assert sorted(found) == [("bad_value", "later"), ("bad_value", "soon"), ("key_conflict", "IN")]


def test_absent_materials_stay_in_target(spark):
    f1 = feed(spark, {FIRST: [base_material("1"), base_material("2")]})
    stored = upsert(spark, f1, "material", empty_targets(spark)["material"], D1)
    f2 = feed(spark, {SECOND: [base_material("1")]})
    merged = upsert(spark, f2, "material", stored, D2).collect()
    assert sorted(r["materialnumber"] for r in merged) == ["1", "2"]


def test_whole_load_reports_and_reruns_idempotently(spark, work_dir):
    bad = base_material("2", materialDescriptions=[{"language": "EN", "description": "a"},
                                                   {"language": "EN", "description": "b"}])
    f = feed(spark, {FIRST: [base_material("1")], SECOND: [bad]})
    first = load.curated_master_load(f, empty_targets(spark), f"{work_dir}/a", D1)
    report = {r["file_name"]: r for r in first.report.collect()}
    assert report[FIRST]["status"] == "loaded" and report[SECOND]["reason"] == "key_conflict"
    assert report[SECOND]["material_rows"] == 2 and report[FIRST]["staging_rows"] == 1
    targets = publish.read_published(spark, f"{work_dir}/a/targets",
                                      list(load.TARGET_TABLES.values()))
    again = load.curated_master_load(
        f, {t: targets[name] for t, name in load.TARGET_TABLES.items()}, f"{work_dir}/b", D1)
    rerun = publish.read_published(spark, f"{work_dir}/b/targets", list(load.TARGET_TABLES.values()))
    for name in load.TARGET_TABLES.values():
        assert Counter(targets[name].collect()) == Counter(rerun[name].collect())
    assert again.report.count() == 2


def test_failed_publish_leaves_previous_run_visible(spark, work_dir):
    root = f"{work_dir}/targets"
    good = spark.createDataFrame([(1,)], "x int")
    publish.publish_tables({"a": good, "b": good}, root)
    failing = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("x")).select(
        F.raise_error(F.lit("write failed on purpose")).alias("x"))
    with pytest.raises(Exception):
        publish.publish_tables({"a": good.union(good), "b": failing}, root)
    visible = publish.read_published(spark, root, ["a", "b"])
    assert visible["a"].count() == 1


def test_merged_targets_become_visible_together(spark, work_dir):
    stored = empty_targets(spark)
    stored["material"] = upsert(spark, feed(spark, {FIRST: [base_material("1"), base_material("9")]}),
                                "material", stored["material"], D1)
    f = feed(spark, {SECOND: [base_material("1"), base_material("2", unitsOfMeasure=[])]})
    report = load.publish_merged(f, stored, f"{work_dir}/targets", D2).collect()
    assert {r["target"]: (r["previous_rows"], r["rows"], r["loaded_rows"]) for r in report} == {
        "material": (2, 3, 2), "sales": (0, 2, 2), "uom": (0, 2, 2)}


def test_rejected_rows_are_shown_side_by_side(spark):
    two_names = base_material(materialDescriptions=[{"language": "EN", "description": "One"},
                                                    {"language": "EN", "description": "Two"}])
    same_date = general(two_names, materialRecordCreateDate="20220930")
    unreadable = general(base_material("2"), materialRecordCreateDate="soon")
    f = feed(spark, {FIRST: [two_names, same_date], SECOND: [unreadable, base_material("3")]})
    rows = {(r["file_name"], r["target"], r["reason"], r["key"][0], *r["fields"], *r["texts"])
            for r in history.rejected_document_samples(f).collect()}
    assert rows == {
        (FIRST, "material", "key_conflict", "000000000000000001", "materialdescription", "One"),
        (FIRST, "material", "key_conflict", "000000000000000001", "materialdescription", "Two"),
        (SECOND, "material", "bad_value", "2", "materialrecordcreatedate", "soon")}
