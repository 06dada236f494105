"""One nested product document per current material, for applications that use the targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkey.operators.relational import join_on_key

KEY = ("materialnumber", "country_code")  # sales and unit rows carry no source


def material_documents(material: DataFrame, sales: DataFrame, units: DataFrame) -> DataFrame:
    """Every material row with all its sales and unit rows nested in it; NULL where it has none."""
    def nested(rows: DataFrame, name: str) -> DataFrame:
        row = F.struct(*[c for c in rows.columns if c not in KEY])
        return rows.groupBy(*KEY).agg(F.collect_list(row).alias(name))

    documents = join_on_key(material, nested(sales, "sales"), KEY, "left")
    return join_on_key(documents, nested(units, "units"), KEY, "left")


def codes(rows: str, field: str) -> Column:
    """Distinct values of a field of nested rows in order, without NULL and the text 'NULL'."""
    values = F.filter(F.transform(rows, lambda r: r[field]), lambda v: v != "NULL")
    return F.coalesce(F.array_sort(F.array_distinct(values)), F.array().cast("array<string>"))


def catalogue_overview(documents: DataFrame) -> DataFrame:
    """Names of each material, and where and in which units it is sold."""
    return documents.select(
        "materialnumber", "source", "country_code", "materialdescription", "branddescription",
        "productname", codes("sales", "sales_org").alias("sales_orgs"),
        codes("sales", "sales_distributionchannel").alias("channels"),
        codes("units", "alternateunitofmeasure").alias("units"),
        codes("units", "internationalarticlenumber").alias("article_numbers"))
