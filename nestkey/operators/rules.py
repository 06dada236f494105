"""Eligibility and scope rules of the country load, as configurable profiles.

A profile is a frozen dataclass, so another country is another profile. The defaults are the
India load's values. Every rule is a Column built from the null-keeping predicates, applied
with one ``filter`` so it is pushed towards the scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkey.functions.predicates import is_in, not_blank, not_equal_keep_null, not_in_keep_null
from nestkey.schema import DOC, KEY


@dataclass(frozen=True)
class Rules:
    country_code: str = "IN"
    # Source 08: finished goods whose material group is not denied.
    source_08: str = "08"
    type_08: str = "FERT"
    denied_groups_08: tuple[str, ...] = (
        "F0000014", "F0000015", "70141702", "GS010", "GI010", "GU010", "GFP50", "GF010",
        "GT010", "GCP50")
    # Source BC: allowed status and type, no piece base unit, two hierarchy codes denied.
    source_bc: str = "BC"
    statuses_bc: tuple[str, ...] = ("4", "7", "8", "9")
    types_bc: tuple[str, ...] = ("YBIO", "YK", "YV")
    denied_base_unit_bc: str = "ST"
    denied_level5_bc: tuple[str, ...] = ("5800", "0128")
    # Classification allow-lists of the curated load.
    class_names: tuple[str, ...] = (
        "YCS_SMT", "YCS_BRAND_REPORT", "Z09_MATERIAL_IN", "SG_CORN", "CROP_CHEM_PRODUCTS")
    characteristic_names: tuple[str, ...] = (
        "YCS_BRAND", "YCS_SMT_BRAND_NAME", "Z09_IN_MATERIAL_GROUP", "SG_PACKAGESIZE",
        "SG_BRAND", "SG_ACRONYMNAME", "CROP_PRIMARY_PACKAGE_CONTENTS", "CROP_PRODUCT_NAME",
        "SG_PACKAGETYPE", "CROP_PRIMARY_PACKAGE_TYPE")
    # Sales scope of the country.
    sales_orgs: tuple[str, ...] = ("IN01", "IN07", "IN09", "IN81")
    distribution_channels: tuple[str, ...] = ("91", "84", "27", "50", "80")
    # Descriptions kept by the loads.
    description_language: str = "EN"


DEFAULT_RULES = Rules()


def _general(field: str) -> Column:
    return F.col("generalData").getField(field)


def sent_code(field: str) -> Column:
    """``source`` or a rule field of a feed row, as sent."""
    return F.col("source") if field == "source" else _general(field)


def source_08_condition(rules: Rules = DEFAULT_RULES,
                        code: Callable[[str], Column] = sent_code) -> Column:
    return (
        is_in(code("source"), (rules.source_08,))
        & is_in(code("materialType"), (rules.type_08,))
        & not_in_keep_null(code("materialGroup"), rules.denied_groups_08)
    )


def source_bc_condition(rules: Rules = DEFAULT_RULES,
                        code: Callable[[str], Column] = sent_code) -> Column:
    return (
        is_in(code("source"), (rules.source_bc,))
        & is_in(code("crossPlantMaterialStatus"), rules.statuses_bc)
        & is_in(code("materialType"), rules.types_bc)
        & not_equal_keep_null(code("baseUnitOfMeasure"), rules.denied_base_unit_bc)
        & not_in_keep_null(code("productHierarchyLevel5"), rules.denied_level5_bc)
    )


def eligibility_rule(rules: Rules = DEFAULT_RULES,
                     code: Callable[[str], Column] = sent_code) -> Column:
    """'08' or 'BC' for the rule that admits a feed row, else NULL. The rules are disjoint.

    ``code`` gives the tested value of ``source`` and each rule field.
    """
    return (F.when(source_08_condition(rules, code), F.lit(rules.source_08))
            .when(source_bc_condition(rules, code), F.lit(rules.source_bc)))


RULE_FIELDS = ("materialType", "materialGroup", "crossPlantMaterialStatus",
               "baseUnitOfMeasure", "productHierarchyLevel5")


def _rule_projection(feed: DataFrame) -> list[Column]:
    return [F.col(DOC), *[F.col(k) for k in KEY],
            *[_general(f).alias(f) for f in RULE_FIELDS]]


def eligible_source_08(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Feed rows admitted by the source-08 rule, with the five rule fields."""
    return feed.filter(source_08_condition(rules)).select(*_rule_projection(feed))


def eligible_source_bc(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Feed rows admitted by the source-BC rule, with the five rule fields."""
    return feed.filter(source_bc_condition(rules)).select(*_rule_projection(feed))


def eligible_materials(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Union of both rules in one pass: the two sources are disjoint, so one OR filter
    equals appending two filtered copies, without scanning the feed twice."""
    tagged = feed.withColumn("rule", eligibility_rule(rules))
    return (tagged.filter(F.col("rule").isNotNull())
            .select(*_rule_projection(tagged), F.col("rule")))


def eligible_records(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The eligible feed rows themselves, nested columns kept, tagged with their rule."""
    return feed.withColumn("rule", eligibility_rule(rules)).filter(F.col("rule").isNotNull())


def eligibility_audit(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per feed row: eligible, and the names of the rule conditions it fails, in rule order."""
    src = F.col("source")
    is08 = src.eqNullSafe(F.lit(rules.source_08))
    isbc = src.eqNullSafe(F.lit(rules.source_bc))
    mtype = _general("materialType")
    checks = [
        F.when(~is08 & ~isbc, F.lit("source")),
        F.when(is08 & ~F.coalesce(mtype == F.lit(rules.type_08), F.lit(False)), F.lit("type")),
        F.when(is08 & ~not_in_keep_null(_general("materialGroup"), rules.denied_groups_08),
               F.lit("group")),
        F.when(isbc & ~is_in(_general("crossPlantMaterialStatus"), rules.statuses_bc),
               F.lit("status")),
        F.when(isbc & ~is_in(mtype, rules.types_bc), F.lit("type")),
        F.when(isbc & ~not_equal_keep_null(_general("baseUnitOfMeasure"),
                                           rules.denied_base_unit_bc), F.lit("base_unit")),
        F.when(isbc & ~not_in_keep_null(_general("productHierarchyLevel5"),
                                        rules.denied_level5_bc), F.lit("level5")),
    ]
    failed = F.array_compact(F.array(*checks))
    return feed.select(F.col(DOC), *[F.col(k) for k in KEY],
                       eligibility_rule(rules).isNotNull().alias("eligible"),
                       failed.alias("failed"))


def class_condition(rules: Rules = DEFAULT_RULES) -> Column:
    """Kept classes: allow-listed name, type and status not exactly ''."""
    return is_in("clsfic_name", rules.class_names) & not_blank("clsfic_type", "clsfic_status")


def characteristic_condition(rules: Rules = DEFAULT_RULES) -> Column:
    """Kept characteristics: allow-listed name, description not exactly ''. Value untested."""
    return is_in("clsfic_char_name", rules.characteristic_names) & not_blank("clsfic_char_desc")


def sales_org_condition(rules: Rules = DEFAULT_RULES) -> Column:
    return is_in("salesOrg", rules.sales_orgs)


def chain_condition(rules: Rules = DEFAULT_RULES) -> Column:
    """In-scope chains: allowed channel and materialGroupFive not exactly '' (NULL passes)."""
    return is_in("distributionChannel", rules.distribution_channels) & not_blank("materialGroupFive")


def language_condition(column: str = "language", rules: Rules = DEFAULT_RULES) -> Column:
    """Exactly the configured language: 'en', 'EN ' and NULL do not match 'EN'."""
    return F.coalesce(F.col(column) == F.lit(rules.description_language), F.lit(False))
