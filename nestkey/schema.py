"""Layouts of the material documents, the staging extracts and the three target tables.

Every code and measure is kept as text exactly as sent, so leading zeros, ``''``, NULL and
stray spaces stay apart. The target tables type a few columns (dates, doubles) at merge time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Material key K: one material as sent by one source system.
KEY = ("materialId", "materialNumber", "source")

# Document key: a landed file holds many materials.
DOC = "file_name"

# generalData leaves that reach the outputs, in output order.
GENERAL_DATA_FIELDS = (
    "baseUnitOfMeasure", "materialGroup", "materialGroupDescription",
    "materialGroupDescriptionLong", "materialType", "materialProductHierarchy",
    "materialRecordCreateDate", "materialRecordChangedDate", "division", "traitCode",
    "crossPlantMaterialStatus", "industryStandardDescription", "productionInspectionMemo",
    "deleted", "productGroup",
    "productHierarchyLevel1", "productHierarchyLevel1Text",
    "productHierarchyLevel2", "productHierarchyLevel2Text",
    "productHierarchyLevel3", "productHierarchyLevel3Text",
    "productHierarchyLevel4", "productHierarchyLevel4Text",
    "productHierarchyLevel5", "productHierarchyLevel5Text",
    "productHierarchyLevel6", "productHierarchyLevel6Text",
)

DIMENSION_FIELDS = ("weightUnit", "weightNet", "weightGross", "volume", "volumeUnit", "sizeDimensions")

PACKING_FIELDS = (
    "packagingCode", "quantityPerShippingUnit", "primaryPackagingMaterial",
    "unitOfMeasureForPrimaryPackaging", "uNCoding", "stackingFactor",
)

ATTRIBUTE_FIELDS = (
    "commercialName", "cropName", "cropCode", "brandName", "brandCode", "manufacturingName",
    "manufacturingTraitVersion", "lexiconProductPubkey", "businessGroup", "lineOfBusiness",
    "productName",
)


def _curated_header_leaves() -> tuple[tuple[str, tuple[str, ...]], ...]:
    leaves = [(f, ("generalData", f)) for f in GENERAL_DATA_FIELDS]
    leaves += [(f"dim_{f}", ("dimensions", f)) for f in DIMENSION_FIELDS]
    leaves += [("globalcluster", ("groupData", "general", "globalCluster")),
               ("lifecyclephase", ("groupData", "general", "lifeCyclePhase"))]
    leaves += [(f, ("groupData", "packing", f)) for f in PACKING_FIELDS]
    leaves += [(f, ("attributes", f)) for f in ATTRIBUTE_FIELDS]
    return tuple(leaves)


def _outer_header_leaves() -> tuple[tuple[str, tuple[str, ...]], ...]:
    leaves = [(f, ("generalData", f)) for f in GENERAL_DATA_FIELDS]
    leaves += [(f, ("dimensions", f)) for f in DIMENSION_FIELDS]
    leaves += [(f, ("groupData", "packing", f)) for f in PACKING_FIELDS]
    leaves += [(f, ("attributes", f)) for f in ATTRIBUTE_FIELDS]
    return tuple(leaves)


# (output column, path inside a feed row): the 52 header leaves of the curated layout.
HEADER_LEAVES = _curated_header_leaves()
HEADER_COLUMNS = tuple(name for name, _ in HEADER_LEAVES)

# The outer extract drops the cluster and life-cycle leaves and keeps plain dimension names.
OUTER_HEADER_LEAVES = _outer_header_leaves()
OUTER_HEADER_COLUMNS = tuple(name for name, _ in OUTER_HEADER_LEAVES)

# Child columns of the staging layouts.
CLASS_PAIR_COLUMNS = (
    "clsfic_name", "clsfic_type", "clsfic_status",
    "clsfic_char_name", "clsfic_char_value", "clsfic_char_desc",
)
SALES_PAIR_COLUMNS = ("salesOrg", "distributionChannel", "materialGroupFive", "unitOfMeasure")
UNIT_COLUMNS = (
    "alternateUnitOfMeasure", "conversionFactor", "category", "displayUnitOfMeasure",
    "eanInfo_internationalArticleNumber", "eanInfo_articleNumberCategory",
    "uom_volume", "uom_volumeunit", "uom_displayvolumeunit",
    "grossweight", "weightunit", "displayweightunit",
)
CURATION_FLAGS = ("businessownerapproved", "approvedformanualexclusion", "hybridvalue")

# The 86 curated staging columns, in load order.
STAGING_COLUMNS = (
    *KEY, *HEADER_COLUMNS, *CLASS_PAIR_COLUMNS,
    "salesOrg", "distributionChannel", "materialGroupFive", "sales_text", "sales_language",
    "sales_uom", "material_desc", "material_language", *UNIT_COLUMNS, *CURATION_FLAGS,
    "filename", "country_code",
)

# The staging columns shown in reports (the header leaves are written but not shown).
STAGING_SHOWN_COLUMNS = tuple(c for c in STAGING_COLUMNS if c not in HEADER_COLUMNS)

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STAGING_COLUMNS])

# The 80 columns of the de-duplicated full-outer extract.
OUTER_UNIT_COLUMNS = (
    "alternateUnitOfMeasure", "conversionFactor", "category", "displayUnitOfMeasure",
    "eanInfo_internationalArticleNumber", "eanInfo_articleNumberCategory",
    "uom_volume", "uom_volumeunit", "uom_displayvolumeunit",
    "uom_grossweight", "uom_weightunit", "uom_displayweightunit",
)
OUTER_COLUMNS = (
    DOC, *KEY, *OUTER_HEADER_COLUMNS, *CLASS_PAIR_COLUMNS,
    "salesOrg", "distributionChannel", "materialGroupFive", "sales_text", "sales_language",
    "unitOfMeasure", "description", "materiallanguage", *OUTER_UNIT_COLUMNS,
)
OUTER_SHOWN_COLUMNS = tuple(c for c in OUTER_COLUMNS if c not in OUTER_HEADER_COLUMNS)

# Target tables: (column, type), in table order.
MATERIAL_TARGET_COLUMNS = (
    ("materialid", "string"), ("materialnumber", "string"), ("source", "string"),
    ("materialdescription", "string"), ("baseunitofmeasure", "string"),
    ("materialgroup", "string"), ("materialgroupdescription", "string"),
    ("materialgroupdescriptionlong", "string"), ("materialtype", "string"),
    ("materialproducthierarchy", "string"), ("materialrecordcreatedate", "date"),
    ("materialrecordchangeddate", "date"), ("traitcode", "string"),
    ("crossplantmaterialstatus", "string"), ("industrystandarddescription", "string"),
    ("productioninspectionmemo", "string"), ("deleted", "string"), ("productgroup", "string"),
    ("producthierarchylevel1", "string"), ("producthierarchylevel1text", "string"),
    ("producthierarchylevel2", "string"), ("producthierarchylevel2text", "string"),
    ("producthierarchylevel3", "string"), ("producthierarchylevel3text", "string"),
    ("producthierarchylevel4", "string"), ("producthierarchylevel4text", "string"),
    ("producthierarchylevel5", "string"), ("producthierarchylevel5text", "string"),
    ("producthierarchylevel6", "string"), ("producthierarchylevel6text", "string"),
    ("globalcluster", "string"), ("lifecyclephase", "string"), ("packagesize", "string"),
    ("brandcode", "string"), ("branddescription", "string"), ("hybridvalue", "string"),
    ("approvedformanualexclusion", "string"), ("businessownerapproved", "string"),
    ("filename", "string"), ("country_code", "string"), ("created_date", "date"),
    ("updateddate", "date"), ("productname", "string"), ("quantitypershippingunit", "double"),
    ("businessgroup", "string"), ("lineofbusiness", "string"), ("packagingcode", "string"),
)

SALES_TARGET_COLUMNS = (
    ("materialnumber", "string"), ("sales_org", "string"),
    ("sales_distributionchannel", "string"), ("sales_unitofmeasure", "string"),
    ("salestexts_text", "string"), ("division", "string"), ("salestexts_language", "string"),
    ("filename", "string"), ("country_code", "string"), ("created_date", "date"),
    ("sales_materialgroupfive", "string"), ("sales_materialgroupfivedescription", "string"),
    ("last_updated_date", "date"),
)

UOM_TARGET_COLUMNS = (
    ("materialnumber", "string"), ("alternateunitofmeasure", "string"),
    ("conversionfactor", "double"), ("category", "string"), ("displayunitofmeasure", "string"),
    ("internationalarticlenumber", "string"), ("articlenumbercategory", "string"),
    ("uom_volume", "double"), ("uom_volumeunit", "string"), ("uom_displayvolumeunit", "string"),
    ("grossweight", "double"), ("uom_weightunit", "string"), ("displayweightunit", "string"),
    ("dimensions_weightunit", "string"), ("dimensions_weightnet", "double"),
    ("dimensions_weightgross", "double"), ("dimensions_volume", "double"),
    ("dimensions_volumeunit", "string"), ("dimensions_sizedimensions", "string"),
    ("filename", "string"), ("country_code", "string"), ("created_date", "date"),
    ("last_updated_date", "date"),
)


def column_names(columns: tuple[tuple[str, str], ...]) -> tuple[str, ...]:
    return tuple(name for name, _ in columns)


def ddl(columns: tuple[tuple[str, str], ...]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns)


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _struct(*fields: T.StructField) -> T.StructType:
    return T.StructType(list(fields))


def _array(element: T.DataType) -> T.ArrayType:
    return T.ArrayType(element, True)


# The nested layout of one material element, every leaf a string. Used to parse raw JSON
# documents into the same shape as the columnar feed.
MATERIAL_ELEMENT_SCHEMA = _struct(
    *_strings(*KEY, "name"),
    T.StructField("generalData", _struct(*_strings(
        *GENERAL_DATA_FIELDS, "markedForDeletion", "temperatureConditions"))),
    T.StructField("dimensions", _struct(*_strings(*DIMENSION_FIELDS))),
    T.StructField("groupData", _struct(
        T.StructField("general", _struct(*_strings(
            "globalCluster", "lifeCyclePhase", "successorMaterial"))),
        T.StructField("packing", _struct(*_strings(*PACKING_FIELDS))),
        T.StructField("productLifeCycle", _struct(*_strings(
            "gotoMarketDate", "lastProducedDate", "lastSalesDate"))),
        *_strings("authorizationGroupPmd"),
    )),
    T.StructField("attributes", _struct(*_strings(*ATTRIBUTE_FIELDS))),
    T.StructField("environment", _struct(*_strings(
        "highlyViscous", "inBulkLiquid", "dangerousGoods", "unpackedGoodsNumber",
        "referencePackagingMaterial"))),
    T.StructField("registrations", _array(_struct(*_strings("country", "registrationNumber")))),
    T.StructField("internationalArticles", _array(_struct(*_strings("number", "category")))),
    T.StructField("classifications", _array(_struct(
        *_strings("name", "type", "status", "longTexts"),
        T.StructField("characteristics", _array(_struct(*_strings("name", "value", "description")))),
    ))),
    T.StructField("sales", _array(_struct(
        *_strings("salesOrg"),
        T.StructField("distributionChains", _array(_struct(
            *_strings("distributionChannel", "materialGroupFive", "unitOfMeasure",
                      "materialGroupOne", "materialGroupTwo", "materialGroupThree",
                      "materialGroupFour", "deleted"),
            T.StructField("salesTexts", _array(_struct(*_strings("language", "text", "lineNumber")))),
        ))),
    ))),
    T.StructField("materialDescriptions", _array(_struct(*_strings("language", "description")))),
    T.StructField("unitsOfMeasure", _array(_struct(
        *_strings("alternateUnitOfMeasure", "conversionFactor", "category", "displayUnitOfMeasure"),
        T.StructField("eanInfo", _struct(*_strings("internationalArticleNumber", "articleNumberCategory"))),
        T.StructField("volume", _struct(*_strings("volume", "volumeUnit", "displayVolumeUnit"))),
        T.StructField("weight", _struct(*_strings("grossWeight", "weightUnit", "displayWeightUnit"))),
        *_strings("lowerLevelUnitOfMeasure", "sortNumber"),
        T.StructField("dimensions", _struct(*_strings(
            "length", "width", "height", "unitOfDimension", "displayUnitOfDimension"))),
    ))),
    T.StructField("created", _struct(*_strings("clientId", "userId", "time"))),
    T.StructField("updated", _struct(*_strings("clientId", "userId", "time"))),
    T.StructField("deleted", _struct(*_strings("clientId", "userId", "time"))),
)

# One landed JSON document: an envelope around the materials array.
DOCUMENT_SCHEMA = _struct(
    *_strings("messageId"),
    T.StructField("materials", _array(MATERIAL_ELEMENT_SCHEMA)),
)

# The columnar feed: one row per material element, tagged with its document.
FEED_SCHEMA = T.StructType(
    [T.StructField(DOC, T.StringType(), False),
     T.StructField("file_modified", T.TimestampType(), False)]
    + list(MATERIAL_ELEMENT_SCHEMA.fields)
)
