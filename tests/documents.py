"""Small material documents built in tests, as feed rows. All values are made up."""

from __future__ import annotations

import copy
import datetime as dt

from nestkey.schema import FEED_SCHEMA

LANDED = dt.datetime(2024, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def base_material(number: str = "000000000000000001", source: str = "08", **changes) -> dict:
    """The base case: eligible source 08 finished good with one kept class pair, one sales
    org with one in-scope chain and text, one English description and one unit."""
    m = {
        "materialId": f"ID{number[-4:]}", "materialNumber": number, "source": source,
        "name": "Made-up product",
        "generalData": {"materialType": "FERT", "materialGroup": "G1", "baseUnitOfMeasure": "KG",
                        "crossPlantMaterialStatus": "4", "productHierarchyLevel5": "1000",
                        "division": "10", "materialRecordCreateDate": "2022-09-30",
                        "materialRecordChangedDate": "20220930"},
        "dimensions": {"weightUnit": "KG", "weightNet": "1.5", "weightGross": "2"},
        "groupData": {"packing": {"unitOfMeasureForPrimaryPackaging": "L",
                                  "quantityPerShippingUnit": "12"}},
        "attributes": {"brandName": "Brand", "brandCode": "B1", "productName": "Product"},
        "classifications": [{"name": "YCS_SMT", "type": "001", "status": "1",
                             "characteristics": [{"name": "YCS_BRAND", "value": "v",
                                                  "description": "desc"}]}],
        "sales": [{"salesOrg": "IN01", "distributionChains": [
            {"distributionChannel": "91", "materialGroupFive": "G5", "unitOfMeasure": "KG",
             "salesTexts": [{"language": "EN", "text": "text one", "lineNumber": "1"}]}]}],
        "materialDescriptions": [{"language": "EN", "description": "English name"}],
        "unitsOfMeasure": [{"alternateUnitOfMeasure": "KG", "conversionFactor": "1",
                            "eanInfo": {"internationalArticleNumber": "4000000000001"},
                            "volume": {"volume": "1.0", "volumeUnit": "L"},
                            "weight": {"grossWeight": "1.2", "weightUnit": "KG"}}],
    }
    m = copy.deepcopy(m)
    for key, value in changes.items():
        m[key] = value
    return m


def general(m: dict, **fields) -> dict:
    m = copy.deepcopy(m)
    m["generalData"] = {**m["generalData"], **fields}
    return m


def feed_rows(documents: dict[str, list[dict]], landed: dict[str, dt.datetime] | None = None):
    rows = []
    for name, materials in documents.items():
        when = (landed or {}).get(name, LANDED)
        for m in materials:
            rows.append({"file_name": name, "file_modified": when, **m})
    return rows


def feed(spark, documents: dict[str, list[dict]], landed=None):
    """A feed DataFrame with the full nested schema; absent fields are NULL."""
    return spark.createDataFrame(feed_rows(documents, landed), FEED_SCHEMA)


def doc_name(stamp: str, n: int = 1) -> str:
    return f"Materials_00000000-0000-0000-0000-{n:012d}_{stamp}.json"
