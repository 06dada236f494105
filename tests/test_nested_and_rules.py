"""Unnesting, eligibility and the curated pairing on small made-up documents."""

from __future__ import annotations

from documents import base_material, doc_name, feed, general

from nestkey.operators import nested, rules
from nestkey.plans import curated

DOC = doc_name("20240101000000")


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_null_and_empty_children_give_no_rows(spark):
    m = base_material(classifications=None, sales=[], materialDescriptions=[None],
                      unitsOfMeasure=[None, {"alternateUnitOfMeasure": "BOX"}])
    f = feed(spark, {DOC: [m]})
    assert nested.material_classes(f).count() == 0
    assert nested.material_sales_orgs(f).count() == 0
    assert nested.material_descriptions(f).count() == 0
    assert [r["alternateUnitOfMeasure"] for r in rows(nested.material_units(f))] == ["BOX"]
    counts = rows(nested.nested_child_counts(f))[0]
    assert (counts["classes"], counts["sales_orgs"], counts["descriptions"], counts["units"]) == (0, 0, 0, 1)


def test_missing_values_pass_deny_lists_but_fail_allow_lists(spark):
    kept = general(base_material("1"), materialGroup=None)
    denied = general(base_material("2"), materialGroup="GS010")
    bc_null = general(base_material("3", source="BC"), materialType="YK",
                      crossPlantMaterialStatus="4", baseUnitOfMeasure=None,
                      productHierarchyLevel5=None)
    bc_piece = general(base_material("4", source="BC"), materialType="YK",
                       crossPlantMaterialStatus="4", baseUnitOfMeasure="ST")
    bc_no_status = general(base_material("5", source="BC"), materialType="YK",
                           crossPlantMaterialStatus=None)
    case_variant = general(base_material("6"), materialType="fert")
    f = feed(spark, {DOC: [kept, denied, bc_null, bc_piece, bc_no_status, case_variant]})
    got = {r["materialNumber"]: r["rule"] for r in rows(rules.eligible_materials(f))}
    assert got == {"1": "08", "3": "BC"}
    audit = {r["materialNumber"]: r["failed"] for r in rows(rules.eligibility_audit(f))}
    assert audit["2"] == ["group"] and audit["4"] == ["base_unit"]
    assert audit["5"] == ["status"] and audit["6"] == ["type"]


def test_empty_class_status_removes_but_null_status_keeps(spark):
    empty = base_material("1", classifications=[{"name": "YCS_SMT", "type": "001", "status": "",
                                                 "characteristics": [{"name": "YCS_BRAND",
                                                                      "description": "d"}]}])
    null = base_material("2", classifications=[{"name": "YCS_SMT", "type": "001", "status": None,
                                                "characteristics": [{"name": "YCS_BRAND",
                                                                     "description": "d"}]}])
    f = feed(spark, {DOC: [empty, null]})
    assert [r["materialNumber"] for r in rows(curated.surviving_materials(f))] == ["2"]


def test_key_only_pairing_multiplies_rows(spark):
    # A second class with another characteristic, a second organisation out of scope with a
    # chain of channel 84, and a second unit: the key-only pairing crosses everything.
    m = base_material()
    m["classifications"].append({"name": "UNLISTED", "type": "001", "status": "1",
                                 "characteristics": [{"name": "SG_BRAND", "description": "d2"}]})
    m["sales"].append({"salesOrg": "US01", "distributionChains": [
        {"distributionChannel": "84", "materialGroupFive": "G5", "unitOfMeasure": "KG",
         "salesTexts": [{"language": "EN", "text": "other"}]}]})
    m["unitsOfMeasure"].append({"alternateUnitOfMeasure": "BOX", "conversionFactor": "6"})
    f = feed(spark, {DOC: [m]})
    staged = rows(curated.curated_staging_rows(f))
    # class pairs: YCS_SMT x {YCS_BRAND, SG_BRAND} = 2; sales: IN01 x {91, 84} = 2; units 2.
    assert len(staged) == 8
    assert {(r["salesOrg"], r["distributionChannel"]) for r in staged} == {("IN01", "91"), ("IN01", "84")}
    assert curated.parent_linked_staging_rows(f).count() == 2
    assert all(r["sales_text"] is None for r in staged)
    spurious = rows(curated.spurious_class_pairs(f))[0]
    assert (spurious["key_only_pairs"], spurious["parent_pairs"], spurious["spurious_pairs"]) == (4, 2, 2)


def test_null_material_id_still_joins_children(spark):
    m = base_material(materialId=None)
    f = feed(spark, {DOC: [m]})
    staged = rows(curated.curated_staging_rows(f))
    assert len(staged) == 1 and staged[0]["materialId"] is None
    assert staged[0]["material_desc"] == "English name"


def test_children_never_pool_across_documents(spark):
    with_desc = base_material()
    without_desc = base_material(materialDescriptions=[])
    f = feed(spark, {doc_name("20240101000000", 1): [with_desc],
                     doc_name("20240102000000", 2): [without_desc]})
    assert curated.curated_staging_rows(f).count() == 1


def test_blank_becomes_null_in_staging_only(spark):
    m = general(base_material(), division="", traitCode="  ")
    f = feed(spark, {DOC: [m]})
    staged = curated.curated_staging_rows(f).collect()[0]
    assert staged["division"] is None and staged["traitCode"] == "  "
    header = nested.material_headers(f).collect()[0]
    assert header["division"] == ""
