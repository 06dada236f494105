"""Normalisation of nested material records: header flattening and child unnesting.

Every child collection becomes its own DataFrame carrying the document and the material key.
A NULL or empty list, or a NULL element, gives no rows (``array_compact`` before ``explode``).
The parent-linked variants use ``explode_outer`` instead, so a parent without children keeps
one row with NULL child fields.

All of it is narrow: generators and projections on each feed row, no shuffle. Nested column
pruning lets the Parquet scan read only the leaves a child needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkey.schema import DOC, HEADER_LEAVES, KEY, OUTER_HEADER_LEAVES

CARRY = (DOC, *KEY)


def leaf(path: Sequence[str], base: Column | None = None) -> Column:
    """Field at a dotted path of structs; a NULL struct on the way gives NULL."""
    if base is None:
        return F.col(".".join(path))
    c = base.getField(path[0])
    for name in path[1:]:
        c = c.getField(name)
    return c


def header_columns(leaves=HEADER_LEAVES) -> list[Column]:
    return [leaf(path).alias(name) for name, path in leaves]


def material_headers(feed: DataFrame, leaves=HEADER_LEAVES) -> DataFrame:
    """One row per feed row: document, K and the flattened header leaves, values unchanged."""
    return feed.select(*[F.col(c) for c in CARRY], *header_columns(leaves))


def outer_headers(feed: DataFrame) -> DataFrame:
    """Header leaves in the layout of the outer extract (plain dimension names, no cluster)."""
    return material_headers(feed, OUTER_HEADER_LEAVES)


def unnest(df: DataFrame, path: Sequence[str], fields: dict[str, Sequence[str]],
           carry: Sequence[str] = CARRY, outer: bool = False) -> DataFrame:
    """One row per element reached through the array fields of ``path``.

    ``fields`` maps output names to paths inside the deepest element. Only ``carry`` columns
    of the parent rows come along, so deeper levels carry the key but no middle-level field.
    With ``outer``, a parent whose list is NULL, empty or all NULL keeps one row of NULLs.
    """
    gen = F.explode_outer if outer else F.explode
    cur = df.select(*carry, gen(F.array_compact(F.col(path[0]))).alias("_e0"))
    for depth, name in enumerate(path[1:], start=1):
        cur = cur.select(*carry, gen(F.array_compact(F.col(f"_e{depth - 1}").getField(name)))
                         .alias(f"_e{depth}"))
    last = F.col(f"_e{len(path) - 1}")
    return cur.select(*carry, *[leaf(p, last).alias(n) for n, p in fields.items()])


CLASS_FIELDS = {"clsfic_name": ("name",), "clsfic_type": ("type",), "clsfic_status": ("status",)}
CHARACTERISTIC_FIELDS = {"clsfic_char_name": ("name",), "clsfic_char_value": ("value",),
                         "clsfic_char_desc": ("description",)}
CHAIN_FIELDS = {"distributionChannel": ("distributionChannel",),
                "materialGroupFive": ("materialGroupFive",),
                "unitOfMeasure": ("unitOfMeasure",)}
TEXT_FIELDS = {"language": ("language",), "text": ("text",)}
DESCRIPTION_FIELDS = {"language": ("language",), "description": ("description",)}
UNIT_FIELDS = {
    "alternateUnitOfMeasure": ("alternateUnitOfMeasure",),
    "conversionFactor": ("conversionFactor",),
    "category": ("category",),
    "displayUnitOfMeasure": ("displayUnitOfMeasure",),
    "eanInfo_internationalArticleNumber": ("eanInfo", "internationalArticleNumber"),
    "eanInfo_articleNumberCategory": ("eanInfo", "articleNumberCategory"),
    "uom_volume": ("volume", "volume"),
    "uom_volumeunit": ("volume", "volumeUnit"),
    "uom_displayvolumeunit": ("volume", "displayVolumeUnit"),
    "grossweight": ("weight", "grossWeight"),
    "weightunit": ("weight", "weightUnit"),
    "displayweightunit": ("weight", "displayWeightUnit"),
}


def material_classes(feed: DataFrame) -> DataFrame:
    return unnest(feed, ["classifications"], CLASS_FIELDS)


def material_characteristics(feed: DataFrame) -> DataFrame:
    """Characteristics of every class, carrying K only, not their class."""
    return unnest(feed, ["classifications", "characteristics"], CHARACTERISTIC_FIELDS)


def material_sales_orgs(feed: DataFrame) -> DataFrame:
    return unnest(feed, ["sales"], {"salesOrg": ("salesOrg",)})


def material_distribution_chains(feed: DataFrame) -> DataFrame:
    """Chains of every sales organisation, carrying K only, not their organisation."""
    return unnest(feed, ["sales", "distributionChains"], CHAIN_FIELDS)


def material_sales_texts(feed: DataFrame) -> DataFrame:
    """Texts three levels down, carrying K only; text kept byte for byte."""
    return unnest(feed, ["sales", "distributionChains", "salesTexts"], TEXT_FIELDS)


def material_descriptions(feed: DataFrame) -> DataFrame:
    return unnest(feed, ["materialDescriptions"], DESCRIPTION_FIELDS)


def material_units(feed: DataFrame) -> DataFrame:
    """Units with their article, volume and weight leaves flattened."""
    return unnest(feed, ["unitsOfMeasure"], UNIT_FIELDS)


def parent_linked_characteristics(feed: DataFrame) -> DataFrame:
    """Each characteristic with the class that contains it; a class without characteristics
    keeps one row with NULL characteristic fields. A record without classes gives no rows."""
    classes = feed.select(*CARRY, F.explode(F.array_compact("classifications")).alias("_c"))
    pairs = classes.select(
        *CARRY, *[leaf(p, F.col("_c")).alias(n) for n, p in CLASS_FIELDS.items()],
        F.explode_outer(F.array_compact(F.col("_c").getField("characteristics"))).alias("_ch"))
    return pairs.select(
        *CARRY, *CLASS_FIELDS,
        *[leaf(p, F.col("_ch")).alias(n) for n, p in CHARACTERISTIC_FIELDS.items()])


def parent_linked_sales_texts(feed: DataFrame) -> DataFrame:
    """Each text with its own chain and organisation; a chain without texts, or an
    organisation without chains, keeps one row with NULL lower-level fields."""
    orgs = feed.select(*CARRY, F.explode(F.array_compact("sales")).alias("_s"))
    chains = orgs.select(
        *CARRY, F.col("_s").getField("salesOrg").alias("salesOrg"),
        F.explode_outer(F.array_compact(F.col("_s").getField("distributionChains"))).alias("_d"))
    texts = chains.select(
        *CARRY, "salesOrg",
        *[leaf(p, F.col("_d")).alias(n) for n, p in CHAIN_FIELDS.items()],
        F.explode_outer(F.array_compact(F.col("_d").getField("salesTexts"))).alias("_t"))
    return texts.select(*CARRY, "salesOrg", *CHAIN_FIELDS,
                        *[leaf(p, F.col("_t")).alias(n) for n, p in TEXT_FIELDS.items()])


def _count(arr: Column) -> Column:
    """Non-NULL elements of a list; a NULL list counts 0 whatever the size-of-NULL setting."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(F.array_compact(arr))).cast("bigint")


def _sum_over(arr: Column, inner) -> Column:
    """Sum of ``inner(element)`` over the non-NULL elements of ``arr``; 0 for NULL lists."""
    return F.coalesce(
        F.aggregate(F.array_compact(arr), F.lit(0).cast("bigint"),
                    lambda acc, e: acc + inner(e)),
        F.lit(0).cast("bigint"))


def nested_child_counts(feed: DataFrame) -> DataFrame:
    """Children per record at every level. NULL lists and NULL elements count 0."""
    def chains_of(s: Column) -> Column:
        return _count(s.getField("distributionChains"))

    def texts_of(s: Column) -> Column:
        return _sum_over(s.getField("distributionChains"),
                         lambda d: _count(d.getField("salesTexts")))

    return feed.select(
        *CARRY,
        _count(F.col("classifications")).alias("classes"),
        _sum_over(F.col("classifications"),
                  lambda c: _count(c.getField("characteristics"))).alias("characteristics"),
        _count(F.col("sales")).alias("sales_orgs"),
        _sum_over(F.col("sales"), chains_of).alias("chains"),
        _sum_over(F.col("sales"), texts_of).alias("sales_texts"),
        _count(F.col("materialDescriptions")).alias("descriptions"),
        _count(F.col("unitsOfMeasure")).alias("units"),
    )
