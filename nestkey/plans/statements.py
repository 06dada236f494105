"""DuckDB statements of what the reports return, written on flat relations.

They restate each report independently of the Spark plans (explicit unnesting, NULL-equal
joins with ``IS NOT DISTINCT FROM``), over views named like the stored tables. Tests run them
against the same tables and compare results as multisets. Loads use ``current_date`` as the
load date, like the jobs' default.
"""

from __future__ import annotations

# Eligibility rule values, as in ``operators.rules.Rules``.
_DENIED_GROUPS_08 = ("'F0000014','F0000015','70141702','GS010','GI010','GU010','GFP50',"
                     "'GF010','GT010','GCP50'")
_CLASS_NAMES = "'YCS_SMT','YCS_BRAND_REPORT','Z09_MATERIAL_IN','SG_CORN','CROP_CHEM_PRODUCTS'"
_CHAR_NAMES = ("'YCS_BRAND','YCS_SMT_BRAND_NAME','Z09_IN_MATERIAL_GROUP','SG_PACKAGESIZE',"
               "'SG_BRAND','SG_ACRONYMNAME','CROP_PRIMARY_PACKAGE_CONTENTS','CROP_PRODUCT_NAME',"
               "'SG_PACKAGETYPE','CROP_PRIMARY_PACKAGE_TYPE'")
_ORGS = "'IN01','IN07','IN09','IN81'"
_CHANNELS = "'91','84','27','50','80'"

K = "file_name, materialId, materialNumber, source"


def _same_key(a: str, b: str) -> str:
    return (f"{a}.file_name = {b}.file_name"
            f" AND {a}.materialId IS NOT DISTINCT FROM {b}.materialId"
            f" AND {a}.materialNumber IS NOT DISTINCT FROM {b}.materialNumber"
            f" AND {a}.source IS NOT DISTINCT FROM {b}.source")


_HEADER_SELECT = """
  g.baseUnitOfMeasure, g.materialGroup, g.materialGroupDescription, g.materialGroupDescriptionLong,
  g.materialType, g.materialProductHierarchy, g.materialRecordCreateDate, g.materialRecordChangedDate,
  g.division, g.traitCode, g.crossPlantMaterialStatus, g.industryStandardDescription,
  g.productionInspectionMemo, g.deleted, g.productGroup,
  g.productHierarchyLevel1, g.productHierarchyLevel1Text, g.productHierarchyLevel2,
  g.productHierarchyLevel2Text, g.productHierarchyLevel3, g.productHierarchyLevel3Text,
  g.productHierarchyLevel4, g.productHierarchyLevel4Text, g.productHierarchyLevel5,
  g.productHierarchyLevel5Text, g.productHierarchyLevel6, g.productHierarchyLevel6Text,
  d.weightUnit AS dim_weightUnit, d.weightNet AS dim_weightNet, d.weightGross AS dim_weightGross,
  d.volume AS dim_volume, d.volumeUnit AS dim_volumeUnit, d.sizeDimensions AS dim_sizeDimensions,
  gd.general.globalCluster AS globalcluster, gd.general.lifeCyclePhase AS lifecyclephase,
  gd.packing.packagingCode AS packagingCode,
  gd.packing.quantityPerShippingUnit AS quantityPerShippingUnit,
  gd.packing.primaryPackagingMaterial AS primaryPackagingMaterial,
  gd.packing.unitOfMeasureForPrimaryPackaging AS unitOfMeasureForPrimaryPackaging,
  gd.packing.uNCoding AS uNCoding, gd.packing.stackingFactor AS stackingFactor,
  a.commercialName, a.cropName, a.cropCode, a.brandName, a.brandCode, a.manufacturingName,
  a.manufacturingTraitVersion, a.lexiconProductPubkey, a.businessGroup, a.lineOfBusiness,
  a.productName"""

HEADER_NAMES = [line.split(" AS ")[-1].split(".")[-1].strip()
                for line in _HEADER_SELECT.replace("\n", " ").split(",")]

BASE = f"""
WITH
feed AS (
  SELECT *, generalData AS g, dimensions AS d, groupData AS gd, attributes AS a,
    CASE
      WHEN source = '08' AND generalData.materialType = 'FERT'
        AND (generalData.materialGroup IS NULL
             OR generalData.materialGroup NOT IN ({_DENIED_GROUPS_08})) THEN '08'
      WHEN source = 'BC' AND generalData.crossPlantMaterialStatus IN ('4','7','8','9')
        AND generalData.materialType IN ('YBIO','YK','YV')
        AND (generalData.baseUnitOfMeasure IS NULL OR generalData.baseUnitOfMeasure <> 'ST')
        AND (generalData.productHierarchyLevel5 IS NULL
             OR generalData.productHierarchyLevel5 NOT IN ('5800','0128')) THEN 'BC'
    END AS rule
  FROM material_feed),
headers AS (SELECT {K}, {_HEADER_SELECT}, rule FROM feed),
elig AS (SELECT * FROM headers WHERE rule IS NOT NULL),
cls0 AS (SELECT {K}, unnest(classifications) AS c FROM material_feed),
cls AS (SELECT {K}, c.name AS clsfic_name, c.type AS clsfic_type, c.status AS clsfic_status,
               c.characteristics AS chars FROM cls0 WHERE c IS NOT NULL),
chr0 AS (SELECT {K}, unnest(chars) AS ch FROM cls),
chr AS (SELECT {K}, ch.name AS clsfic_char_name, ch.value AS clsfic_char_value,
               ch.description AS clsfic_char_desc FROM chr0 WHERE ch IS NOT NULL),
org0 AS (SELECT {K}, unnest(sales) AS s FROM material_feed),
org AS (SELECT {K}, s.salesOrg AS salesOrg, s.distributionChains AS chains
        FROM org0 WHERE s IS NOT NULL),
chn0 AS (SELECT {K}, unnest(chains) AS dc FROM org),
chn AS (SELECT {K}, dc.distributionChannel AS distributionChannel,
               dc.materialGroupFive AS materialGroupFive, dc.unitOfMeasure AS unitOfMeasure,
               dc.salesTexts AS texts FROM chn0 WHERE dc IS NOT NULL),
txt0 AS (SELECT {K}, unnest(texts) AS t FROM chn),
txt AS (SELECT {K}, t.language AS language, t.text AS text FROM txt0 WHERE t IS NOT NULL),
dsc0 AS (SELECT {K}, unnest(materialDescriptions) AS x FROM material_feed),
dsc AS (SELECT {K}, x.language AS language, x.description AS description
        FROM dsc0 WHERE x IS NOT NULL),
uom0 AS (SELECT {K}, unnest(unitsOfMeasure) AS u FROM material_feed),
uom AS (SELECT {K}, u.alternateUnitOfMeasure AS alternateUnitOfMeasure,
          u.conversionFactor AS conversionFactor, u.category AS category,
          u.displayUnitOfMeasure AS displayUnitOfMeasure,
          u.eanInfo.internationalArticleNumber AS eanInfo_internationalArticleNumber,
          u.eanInfo.articleNumberCategory AS eanInfo_articleNumberCategory,
          u.volume.volume AS uom_volume, u.volume.volumeUnit AS uom_volumeunit,
          u.volume.displayVolumeUnit AS uom_displayvolumeunit,
          u.weight.grossWeight AS grossweight, u.weight.weightUnit AS weightunit,
          u.weight.displayWeightUnit AS displayweightunit
        FROM uom0 WHERE u IS NOT NULL),
ccp AS (SELECT c.file_name, c.materialId, c.materialNumber, c.source,
          c.clsfic_name, c.clsfic_type, c.clsfic_status,
          h.clsfic_char_name, h.clsfic_char_value, h.clsfic_char_desc
        FROM cls c LEFT JOIN chr h ON {_same_key('c', 'h')}),
cur AS (SELECT * FROM ccp
        WHERE clsfic_name IN ({_CLASS_NAMES}) AND clsfic_char_name IN ({_CHAR_NAMES})
          AND clsfic_type IS DISTINCT FROM '' AND clsfic_status IS DISTINCT FROM ''
          AND clsfic_char_desc IS DISTINCT FROM ''),
ssp AS (SELECT o.file_name, o.materialId, o.materialNumber, o.source, o.salesOrg,
          c.distributionChannel, c.materialGroupFive, c.unitOfMeasure
        FROM org o LEFT JOIN chn c ON {_same_key('o', 'c')}
        WHERE o.salesOrg IN ({_ORGS}) AND c.distributionChannel IN ({_CHANNELS})
          AND c.materialGroupFive IS DISTINCT FROM ''),
en AS (SELECT * FROM dsc WHERE language = 'EN')
"""

ELIGIBLE_MATERIALS = BASE + """
SELECT file_name, materialId, materialNumber, source, materialType, materialGroup,
  crossPlantMaterialStatus, baseUnitOfMeasure, productHierarchyLevel5, rule
FROM elig"""

ELIGIBLE_SOURCE_08 = BASE + """
SELECT file_name, materialId, materialNumber, source, materialType, materialGroup,
  crossPlantMaterialStatus, baseUnitOfMeasure, productHierarchyLevel5
FROM elig WHERE rule = '08'"""

ELIGIBLE_SOURCE_BC = BASE + """
SELECT file_name, materialId, materialNumber, source, materialType, materialGroup,
  crossPlantMaterialStatus, baseUnitOfMeasure, productHierarchyLevel5
FROM elig WHERE rule = 'BC'"""

ELIGIBILITY_AUDIT = BASE + f"""
SELECT file_name, materialId, materialNumber, source, rule IS NOT NULL AS eligible,
  list_filter([
    CASE WHEN source IS NULL OR source NOT IN ('08', 'BC') THEN 'source' END,
    CASE WHEN source = '08' AND (materialType IS NULL OR materialType <> 'FERT') THEN 'type' END,
    CASE WHEN source = '08' AND materialGroup IN ({_DENIED_GROUPS_08}) THEN 'group' END,
    CASE WHEN source = 'BC' AND (crossPlantMaterialStatus IS NULL
         OR crossPlantMaterialStatus NOT IN ('4','7','8','9')) THEN 'status' END,
    CASE WHEN source = 'BC' AND (materialType IS NULL
         OR materialType NOT IN ('YBIO','YK','YV')) THEN 'type' END,
    CASE WHEN source = 'BC' AND baseUnitOfMeasure = 'ST' THEN 'base_unit' END,
    CASE WHEN source = 'BC' AND productHierarchyLevel5 IN ('5800','0128') THEN 'level5' END
  ], lambda x: x IS NOT NULL) AS failed
FROM headers"""

MATERIAL_HEADERS = BASE + f"""
SELECT file_name, materialId, materialNumber, source, {", ".join(HEADER_NAMES)} FROM headers"""

MATERIAL_CLASSES = BASE + f"SELECT {K}, clsfic_name, clsfic_type, clsfic_status FROM cls"
MATERIAL_CHARACTERISTICS = BASE + f"SELECT {K}, clsfic_char_name, clsfic_char_value, clsfic_char_desc FROM chr"
MATERIAL_SALES_ORGS = BASE + f"SELECT {K}, salesOrg FROM org"
MATERIAL_DISTRIBUTION_CHAINS = BASE + f"SELECT {K}, distributionChannel, materialGroupFive, unitOfMeasure FROM chn"
MATERIAL_SALES_TEXTS = BASE + f"SELECT {K}, language, text FROM txt"
MATERIAL_DESCRIPTIONS = BASE + f"SELECT {K}, language, description FROM dsc"
MATERIAL_UNITS = BASE + f"SELECT * FROM uom"
ENGLISH_DESCRIPTIONS = BASE + f"SELECT {K}, language, description FROM en"
CLASS_CHARACTERISTIC_PAIRS = BASE + "SELECT * FROM ccp"
CURATED_CLASS_PAIRS = BASE + "SELECT * FROM cur"
SCOPED_SALES_PAIRS = BASE + "SELECT * FROM ssp"

PARENT_PAIRS_CTE = f"""
, pl AS (SELECT {K}, clsfic_name, clsfic_type, clsfic_status,
           unnest(CASE WHEN len(list_filter(chars, lambda x: x IS NOT NULL)) > 0
                  THEN list_filter(chars, lambda x: x IS NOT NULL) ELSE [NULL] END) AS ch
         FROM cls)
"""

PARENT_LINKED_CHARACTERISTICS = BASE + PARENT_PAIRS_CTE + f"""
SELECT {K}, clsfic_name, clsfic_type, clsfic_status, ch.name AS clsfic_char_name,
  ch.value AS clsfic_char_value, ch.description AS clsfic_char_desc FROM pl"""

PARENT_LINKED_SALES_TEXTS = BASE + f"""
, po AS (SELECT {K}, salesOrg,
           unnest(CASE WHEN len(list_filter(chains, lambda x: x IS NOT NULL)) > 0
                  THEN list_filter(chains, lambda x: x IS NOT NULL) ELSE [NULL] END) AS dc
         FROM org),
pt AS (SELECT {K}, salesOrg, dc.distributionChannel AS distributionChannel,
          dc.materialGroupFive AS materialGroupFive, dc.unitOfMeasure AS unitOfMeasure,
          unnest(CASE WHEN len(list_filter(dc.salesTexts, lambda x: x IS NOT NULL)) > 0
                 THEN list_filter(dc.salesTexts, lambda x: x IS NOT NULL) ELSE [NULL] END) AS t
       FROM po)
SELECT {K}, salesOrg, distributionChannel, materialGroupFive, unitOfMeasure,
  t.language AS language, t.text AS text FROM pt"""

NESTED_CHILD_COUNTS = """
SELECT f.file_name, f.materialId, f.materialNumber, f.source,
  coalesce(len(list_filter(classifications, lambda x: x IS NOT NULL)), 0)::BIGINT AS classes,
  coalesce(list_sum(list_transform(list_filter(classifications, lambda x: x IS NOT NULL),
      lambda x: coalesce(len(list_filter(x.characteristics, lambda y: y IS NOT NULL)), 0))), 0)::BIGINT
      AS characteristics,
  coalesce(len(list_filter(sales, lambda x: x IS NOT NULL)), 0)::BIGINT AS sales_orgs,
  coalesce(list_sum(list_transform(list_filter(sales, lambda x: x IS NOT NULL),
      lambda x: coalesce(len(list_filter(x.distributionChains, lambda y: y IS NOT NULL)), 0))), 0)::BIGINT
      AS chains,
  coalesce(list_sum(list_transform(list_filter(sales, lambda x: x IS NOT NULL),
      lambda x: coalesce(list_sum(list_transform(list_filter(x.distributionChains, lambda y: y IS NOT NULL),
          lambda y: coalesce(len(list_filter(y.salesTexts, lambda z: z IS NOT NULL)), 0))), 0))), 0)::BIGINT
      AS sales_texts,
  coalesce(len(list_filter(materialDescriptions, lambda x: x IS NOT NULL)), 0)::BIGINT AS descriptions,
  coalesce(len(list_filter(unitsOfMeasure, lambda x: x IS NOT NULL)), 0)::BIGINT AS units
FROM material_feed f"""

SALES_HIERARCHY_CTE = f"""
, sh_o AS (SELECT DISTINCT {K}, salesOrg FROM org WHERE salesOrg IN ({_ORGS})),
sh_c AS (SELECT DISTINCT {K}, distributionChannel, materialGroupFive, unitOfMeasure FROM chn
      WHERE materialGroupFive IS DISTINCT FROM '' AND distributionChannel IN ({_CHANNELS})),
sh_t AS (SELECT DISTINCT {K}, text AS sales_text, language AS sales_language FROM txt),
sh AS (SELECT DISTINCT o.file_name, o.materialId, o.materialNumber, o.source, o.salesOrg,
  c.distributionChannel, c.materialGroupFive, c.unitOfMeasure, t.sales_text, t.sales_language
  FROM sh_o o JOIN sh_c c ON {_same_key('o', 'c')} LEFT JOIN sh_t t ON {_same_key('o', 't')})
"""

OUTER_SALES_HIERARCHY = BASE + SALES_HIERARCHY_CTE + "SELECT * FROM sh"

_STAGING_SHOWN = """materialId, materialNumber, source, clsfic_name, clsfic_type, clsfic_status,
  clsfic_char_name, clsfic_char_value, clsfic_char_desc, salesOrg, distributionChannel,
  materialGroupFive, sales_text, sales_language, sales_uom, material_desc, material_language,
  alternateUnitOfMeasure, conversionFactor, category, displayUnitOfMeasure,
  eanInfo_internationalArticleNumber, eanInfo_articleNumberCategory, uom_volume, uom_volumeunit,
  uom_displayvolumeunit, grossweight, weightunit, displayweightunit, businessownerapproved,
  approvedformanualexclusion, hybridvalue, filename, country_code"""


def _nullif_all(cols: str) -> str:
    return ", ".join(f"nullif({c.strip()}, '') AS {c.strip()}" for c in cols.split(","))


STAGING_CTE = f"""
, staged_raw AS (
  SELECT e.*, p.clsfic_name, p.clsfic_type, p.clsfic_status, p.clsfic_char_name,
    p.clsfic_char_value, p.clsfic_char_desc, s.salesOrg, s.distributionChannel,
    s.materialGroupFive, NULL::VARCHAR AS sales_text, NULL::VARCHAR AS sales_language,
    s.unitOfMeasure AS sales_uom, n.description AS material_desc, n.language AS material_language,
    u.alternateUnitOfMeasure, u.conversionFactor, u.category, u.displayUnitOfMeasure,
    u.eanInfo_internationalArticleNumber, u.eanInfo_articleNumberCategory, u.uom_volume,
    u.uom_volumeunit, u.uom_displayvolumeunit, u.grossweight, u.weightunit, u.displayweightunit,
    '' AS businessownerapproved, '' AS approvedformanualexclusion, '' AS hybridvalue,
    e.file_name AS filename, 'IN' AS country_code
  FROM elig e
  JOIN cur p ON {_same_key('e', 'p')}
  JOIN en n ON {_same_key('e', 'n')}
  LEFT JOIN ssp s ON {_same_key('e', 's')}
  LEFT JOIN uom u ON {_same_key('e', 'u')}),
staged AS (SELECT file_name, {_nullif_all("materialId, materialNumber, source, " + ", ".join(HEADER_NAMES) + ", " + _STAGING_SHOWN.replace("materialId, materialNumber, source,", ""))}
  FROM staged_raw)
"""

CURATED_STAGING_ROWS = BASE + STAGING_CTE + f"SELECT {_STAGING_SHOWN} FROM staged"

PARENT_LINKED_STAGING_ROWS = BASE + f"""
, rec AS (SELECT row_number() OVER () AS rid, * FROM feed WHERE rule IS NOT NULL),
pc0 AS (SELECT rid, unnest(classifications) AS c FROM rec),
pc1 AS (SELECT rid, c, unnest(c.characteristics) AS ch FROM pc0 WHERE c IS NOT NULL),
pc AS (SELECT rid, c.name AS clsfic_name, c.type AS clsfic_type, c.status AS clsfic_status,
          ch.name AS clsfic_char_name, ch.value AS clsfic_char_value,
          ch.description AS clsfic_char_desc
       FROM pc1 WHERE ch IS NOT NULL AND c.name IN ({_CLASS_NAMES})
         AND ch.name IN ({_CHAR_NAMES}) AND c.type IS DISTINCT FROM ''
         AND c.status IS DISTINCT FROM '' AND ch.description IS DISTINCT FROM ''),
ps0 AS (SELECT rid, unnest(sales) AS s FROM rec),
ps1 AS (SELECT rid, s.salesOrg AS salesOrg, unnest(s.distributionChains) AS dc
        FROM ps0 WHERE s IS NOT NULL),
ps2 AS (SELECT rid, salesOrg, dc,
          unnest(CASE WHEN len(list_filter(dc.salesTexts, lambda x: x IS NOT NULL)) > 0
                 THEN list_filter(dc.salesTexts, lambda x: x IS NOT NULL) ELSE [NULL] END) AS t
        FROM ps1 WHERE dc IS NOT NULL),
ps AS (SELECT rid, salesOrg, dc.distributionChannel AS distributionChannel,
          dc.materialGroupFive AS materialGroupFive, dc.unitOfMeasure AS sales_uom,
          t.text AS sales_text, t.language AS sales_language
       FROM ps2 WHERE salesOrg IN ({_ORGS}) AND dc.distributionChannel IN ({_CHANNELS})
         AND dc.materialGroupFive IS DISTINCT FROM ''),
pd0 AS (SELECT rid, unnest(materialDescriptions) AS x FROM rec),
pd AS (SELECT rid, x.description AS material_desc, x.language AS material_language
       FROM pd0 WHERE x IS NOT NULL AND x.language = 'EN'),
pu0 AS (SELECT rid, unnest(unitsOfMeasure) AS u FROM rec),
pu AS (SELECT rid, u.alternateUnitOfMeasure AS alternateUnitOfMeasure,
          u.conversionFactor AS conversionFactor, u.category AS category,
          u.displayUnitOfMeasure AS displayUnitOfMeasure,
          u.eanInfo.internationalArticleNumber AS eanInfo_internationalArticleNumber,
          u.eanInfo.articleNumberCategory AS eanInfo_articleNumberCategory,
          u.volume.volume AS uom_volume, u.volume.volumeUnit AS uom_volumeunit,
          u.volume.displayVolumeUnit AS uom_displayvolumeunit,
          u.weight.grossWeight AS grossweight, u.weight.weightUnit AS weightunit,
          u.weight.displayWeightUnit AS displayweightunit
       FROM pu0 WHERE u IS NOT NULL),
joined AS (
  SELECT r.materialId, r.materialNumber, r.source, pc.clsfic_name, pc.clsfic_type,
    pc.clsfic_status, pc.clsfic_char_name, pc.clsfic_char_value, pc.clsfic_char_desc,
    ps.salesOrg, ps.distributionChannel, ps.materialGroupFive, ps.sales_text, ps.sales_language,
    ps.sales_uom, pd.material_desc, pd.material_language, pu.alternateUnitOfMeasure,
    pu.conversionFactor, pu.category, pu.displayUnitOfMeasure,
    pu.eanInfo_internationalArticleNumber, pu.eanInfo_articleNumberCategory, pu.uom_volume,
    pu.uom_volumeunit, pu.uom_displayvolumeunit, pu.grossweight, pu.weightunit,
    pu.displayweightunit, NULL AS businessownerapproved, NULL AS approvedformanualexclusion,
    NULL AS hybridvalue, r.file_name AS filename, 'IN' AS country_code
  FROM rec r JOIN pc ON pc.rid = r.rid JOIN pd ON pd.rid = r.rid
  LEFT JOIN ps ON ps.rid = r.rid LEFT JOIN pu ON pu.rid = r.rid)
SELECT {_nullif_all(_STAGING_SHOWN)} FROM joined"""

SURVIVING_MATERIALS = BASE + f"""
SELECT DISTINCT e.file_name, e.materialId, e.materialNumber, e.source FROM elig e
WHERE EXISTS (SELECT 1 FROM cur p WHERE {_same_key('e', 'p')})
  AND EXISTS (SELECT 1 FROM en n WHERE {_same_key('e', 'n')})"""

ELIGIBLE_ENGLISH_DESCRIPTIONS = BASE + f"""
SELECT e.file_name, e.materialId, e.materialNumber, e.source, e.rule,
  n.description AS material_desc
FROM elig e JOIN en n ON {_same_key('e', 'n')}"""

MISSING_ENGLISH_DESCRIPTIONS = BASE + f"""
, k AS (SELECT DISTINCT {K} FROM elig)
SELECT k.file_name, k.materialId, k.materialNumber, k.source,
  coalesce((SELECT list_sort(list(DISTINCT d.language)) FROM dsc d
            WHERE {_same_key('k', 'd')} AND d.language IS NOT NULL), []) AS languages
FROM k WHERE NOT EXISTS (SELECT 1 FROM en n WHERE {_same_key('k', 'n')})"""

STAGING_FANOUT_PER_MATERIAL = BASE + STAGING_CTE + f"""
, keys AS (SELECT DISTINCT {K} FROM staged),
c AS (SELECT k.*,
  (SELECT count(*) FROM elig x WHERE {_same_key('k', 'x')}) AS records,
  (SELECT count(*) FROM cur x WHERE {_same_key('k', 'x')}) AS class_pairs,
  (SELECT count(*) FROM ssp x WHERE {_same_key('k', 'x')}) AS sales_pairs,
  (SELECT count(*) FROM en x WHERE {_same_key('k', 'x')}) AS en_descriptions,
  (SELECT count(*) FROM uom x WHERE {_same_key('k', 'x')}) AS units,
  (SELECT count(*) FROM staged x WHERE {_same_key('k', 'x')}) AS staging_rows
  FROM keys k)
SELECT * FROM c"""

SPURIOUS_CLASS_PAIRS = BASE + PARENT_PAIRS_CTE + f"""
, keys AS (SELECT DISTINCT {K} FROM cls),
c AS (SELECT k.file_name, k.materialId, k.materialNumber, k.source,
  (SELECT count(*) FROM ccp x WHERE {_same_key('k', 'x')}) AS key_only_pairs,
  (SELECT count(*) FROM pl x WHERE {_same_key('k', 'x')}) AS parent_pairs FROM keys k)
SELECT *, greatest(key_only_pairs - parent_pairs, 0) AS spurious_pairs FROM c"""

_OUTER_SHOWN = """file_name materialId materialNumber source clsfic_name clsfic_type clsfic_status
  clsfic_char_name clsfic_char_value clsfic_char_desc salesOrg distributionChannel materialGroupFive
  sales_text sales_language unitOfMeasure description materiallanguage alternateUnitOfMeasure
  conversionFactor category displayUnitOfMeasure eanInfo_internationalArticleNumber
  eanInfo_articleNumberCategory uom_volume uom_volumeunit uom_displayvolumeunit uom_grossweight
  uom_weightunit uom_displayweightunit""".split()

OUTER_STAGING_ROWS = BASE + SALES_HIERARCHY_CTE + f"""
, hdr AS (SELECT DISTINCT {K}, g.baseUnitOfMeasure, g.materialGroup, g.materialGroupDescription,
   g.materialGroupDescriptionLong, g.materialType, g.materialProductHierarchy,
   g.materialRecordCreateDate, g.materialRecordChangedDate, g.division, g.traitCode,
   g.crossPlantMaterialStatus, g.industryStandardDescription, g.productionInspectionMemo,
   g.deleted, g.productGroup, g.productHierarchyLevel1, g.productHierarchyLevel1Text,
   g.productHierarchyLevel2, g.productHierarchyLevel2Text, g.productHierarchyLevel3,
   g.productHierarchyLevel3Text, g.productHierarchyLevel4, g.productHierarchyLevel4Text,
   g.productHierarchyLevel5, g.productHierarchyLevel5Text, g.productHierarchyLevel6,
   g.productHierarchyLevel6Text, d.weightUnit, d.weightNet, d.weightGross, d.volume,
   d.volumeUnit, d.sizeDimensions, gd.packing.packagingCode AS packagingCode,
   gd.packing.quantityPerShippingUnit AS quantityPerShippingUnit,
   gd.packing.primaryPackagingMaterial AS primaryPackagingMaterial,
   gd.packing.unitOfMeasureForPrimaryPackaging AS unitOfMeasureForPrimaryPackaging,
   gd.packing.uNCoding AS uNCoding, gd.packing.stackingFactor AS stackingFactor,
   a.commercialName, a.cropName, a.cropCode, a.brandName, a.brandCode, a.manufacturingName,
   a.manufacturingTraitVersion, a.lexiconProductPubkey, a.businessGroup, a.lineOfBusiness,
   a.productName FROM feed WHERE rule IS NOT NULL),
cc AS (SELECT DISTINCT * FROM ccp),
ds AS (SELECT DISTINCT {K}, description, language AS materiallanguage FROM dsc),
us AS (SELECT DISTINCT {K}, alternateUnitOfMeasure, conversionFactor, category,
  displayUnitOfMeasure, eanInfo_internationalArticleNumber, eanInfo_articleNumberCategory,
  uom_volume, uom_volumeunit, uom_displayvolumeunit, grossweight AS uom_grossweight,
  weightunit AS uom_weightunit, displayweightunit AS uom_displayweightunit FROM uom),
j1 AS (SELECT coalesce(h.file_name, c.file_name) AS file_name,
         coalesce(h.materialId, c.materialId) AS materialId,
         coalesce(h.materialNumber, c.materialNumber) AS materialNumber,
         coalesce(h.source, c.source) AS source,
         h.* EXCLUDE (file_name, materialId, materialNumber, source),
         c.* EXCLUDE (file_name, materialId, materialNumber, source)
       FROM hdr h FULL JOIN cc c ON {_same_key('h', 'c')}),
j2 AS (SELECT coalesce(a.file_name, b.file_name) AS file_name,
         coalesce(a.materialId, b.materialId) AS materialId,
         coalesce(a.materialNumber, b.materialNumber) AS materialNumber,
         coalesce(a.source, b.source) AS source,
         a.* EXCLUDE (file_name, materialId, materialNumber, source),
         b.* EXCLUDE (file_name, materialId, materialNumber, source)
       FROM j1 a FULL JOIN sh b ON {_same_key('a', 'b')}),
j3 AS (SELECT coalesce(a.file_name, b.file_name) AS file_name,
         coalesce(a.materialId, b.materialId) AS materialId,
         coalesce(a.materialNumber, b.materialNumber) AS materialNumber,
         coalesce(a.source, b.source) AS source,
         a.* EXCLUDE (file_name, materialId, materialNumber, source),
         b.* EXCLUDE (file_name, materialId, materialNumber, source)
       FROM j2 a FULL JOIN ds b ON {_same_key('a', 'b')}),
j3e AS (SELECT DISTINCT * FROM j3 WHERE materiallanguage = 'EN'),
j4 AS (SELECT coalesce(a.file_name, b.file_name) AS file_name,
         coalesce(a.materialId, b.materialId) AS materialId,
         coalesce(a.materialNumber, b.materialNumber) AS materialNumber,
         coalesce(a.source, b.source) AS source,
         a.* EXCLUDE (file_name, materialId, materialNumber, source),
         b.* EXCLUDE (file_name, materialId, materialNumber, source)
       FROM j3e a FULL JOIN us b ON {_same_key('a', 'b')}),
fin AS (SELECT DISTINCT * FROM j4)
SELECT {", ".join(f"nullif({c}, '') AS {c}" for c in _OUTER_SHOWN)} FROM fin"""

LANDING_FILE_MANIFEST = BASE + """
SELECT file_name, min(file_modified) AS landed, count(*) AS records,
  count(DISTINCT (materialId, materialNumber, source)) AS distinct_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM material_feed m2
                                    WHERE m2.file_name = m.file_name)) AS repeated_rows,
  count(*) FILTER (WHERE rule IS NOT NULL) AS eligible_records
FROM feed m GROUP BY file_name"""

REPEATED_MATERIAL_RECORDS = f"""
SELECT {K}, sum(n)::BIGINT AS rows, count(*) AS distinct_rows FROM (
  SELECT *, count(*) AS n FROM material_feed GROUP BY ALL) GROUP BY {K}
HAVING sum(n) >= 2"""

CROSS_SOURCE_NUMBER_COLLISIONS = BASE + """
SELECT file_name, materialNumber, list_sort(list(DISTINCT source)) AS sources,
  coalesce(list_sort(list(DISTINCT source) FILTER (WHERE rule IS NOT NULL)), []) AS eligible_sources
FROM feed WHERE materialNumber IS NOT NULL AND source IS NOT NULL
GROUP BY file_name, materialNumber HAVING count(DISTINCT source) >= 2"""

DISTINCT_FEED_RECORDS = """
SELECT file_name, file_modified, materialId, materialNumber, source, name, copies
FROM (SELECT *, count(*) AS copies FROM material_feed GROUP BY ALL)"""

FILE_PROCESSING_ORDER = """
WITH docs AS (
  SELECT file_name, min(file_modified) AS landed,
    CASE WHEN regexp_extract(file_name, '_([^_]*)\\.json$', 1) SIMILAR TO '[0-9]{14}'
         THEN try_strptime(regexp_extract(file_name, '_([^_]*)\\.json$', 1) || '+0000',
                           '%Y%m%d%H%M%S%z') END AS name_stamp
  FROM material_feed GROUP BY file_name),
timed AS (SELECT *, coalesce(name_stamp, landed) AS sort_time FROM docs)
SELECT file_name, name_stamp, landed, sort_time,
  row_number() OVER (ORDER BY sort_time, file_name) AS load_order,
  EXISTS (SELECT 1 FROM timed u WHERE u.sort_time > timed.sort_time
          AND u.landed < timed.landed) AS late
FROM timed"""

_DATE = """CASE
  WHEN {c} SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN try_strptime({c}, '%Y-%m-%d')::DATE
  WHEN {c} SIMILAR TO '[0-9]{{8}}' THEN try_strptime({c}, '%Y%m%d')::DATE
  WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}')
    THEN try_strptime(left({c}, 10), '%Y-%m-%d')::DATE END"""


def _date(c: str) -> str:
    return _DATE.format(c=c)


def _bad_date(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND ({_date(c)}) IS NULL)"


MATERIAL_RECORD_DATES = f"""
SELECT file_name, materialId, materialNumber, source,
  generalData.materialRecordCreateDate AS create_text,
  generalData.materialRecordChangedDate AS change_text,
  {_date('generalData.materialRecordCreateDate')} AS create_date,
  {_date('generalData.materialRecordChangedDate')} AS change_date,
  NOT {_bad_date('generalData.materialRecordCreateDate')}
    AND NOT {_bad_date('generalData.materialRecordChangedDate')} AS parse_ok
FROM material_feed"""

FIELD_FILL_RATES = BASE + f"""
, long AS (SELECT source AS src,
  unnest([{", ".join("'" + h + "'" for h in HEADER_NAMES)}]) AS field,
  unnest([{", ".join(HEADER_NAMES)}]) AS value FROM headers)
SELECT src AS source, field, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE value = '') AS blanks,
  count(*) FILTER (WHERE value <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded,
  count(*) FILTER (WHERE value = 'NULL') AS null_text
FROM long GROUP BY ALL"""

MEASURE_TOKEN_AUDIT = BASE + """
, v AS (SELECT 'dim_weightNet' AS field, dim_weightNet AS value FROM headers
  UNION ALL SELECT 'dim_weightGross', dim_weightGross FROM headers
  UNION ALL SELECT 'dim_volume', dim_volume FROM headers
  UNION ALL SELECT 'quantityPerShippingUnit', quantityPerShippingUnit FROM headers
  UNION ALL SELECT 'stackingFactor', stackingFactor FROM headers
  UNION ALL SELECT 'conversionFactor', conversionFactor FROM uom
  UNION ALL SELECT 'uom_volume', uom_volume FROM uom
  UNION ALL SELECT 'grossweight', grossweight FROM uom)
SELECT field,
  count(*) FILTER (WHERE regexp_matches(value, '^-?[0-9]+$')) AS whole,
  count(*) FILTER (WHERE regexp_matches(value, '^-?[0-9]+\\.[0-9]+$')) AS decimal,
  count(*) FILTER (WHERE regexp_matches(value, '^-?[0-9]+,[0-9]+$')) AS comma,
  count(*) FILTER (WHERE value = '') AS blank,
  count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE value <> '' AND NOT regexp_matches(value, '^-?[0-9]+([.,][0-9]+)?$'))
    AS other
FROM v GROUP BY field"""


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^-?[0-9]+(\\.[0-9]+)?$') THEN {c}::DOUBLE END"


def _bad_num(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND NOT regexp_matches({c}, '^-?[0-9]+(\\.[0-9]+)?$'))"


TARGET_ROWS_CTE = STAGING_CTE + f"""
, mat_raw AS (SELECT DISTINCT file_name, materialId AS materialid, materialNumber AS materialnumber,
    source, material_desc AS materialdescription, baseUnitOfMeasure AS baseunitofmeasure,
    materialGroup AS materialgroup, materialGroupDescription AS materialgroupdescription,
    materialGroupDescriptionLong AS materialgroupdescriptionlong, materialType AS materialtype,
    materialProductHierarchy AS materialproducthierarchy,
    materialRecordCreateDate AS create_text, materialRecordChangedDate AS change_text,
    traitCode AS traitcode, crossPlantMaterialStatus AS crossplantmaterialstatus,
    industryStandardDescription AS industrystandarddescription,
    productionInspectionMemo AS productioninspectionmemo, deleted, productGroup AS productgroup,
    productHierarchyLevel1 AS producthierarchylevel1,
    productHierarchyLevel1Text AS producthierarchylevel1text,
    productHierarchyLevel2 AS producthierarchylevel2,
    productHierarchyLevel2Text AS producthierarchylevel2text,
    productHierarchyLevel3 AS producthierarchylevel3,
    productHierarchyLevel3Text AS producthierarchylevel3text,
    productHierarchyLevel4 AS producthierarchylevel4,
    productHierarchyLevel4Text AS producthierarchylevel4text,
    productHierarchyLevel5 AS producthierarchylevel5,
    productHierarchyLevel5Text AS producthierarchylevel5text,
    productHierarchyLevel6 AS producthierarchylevel6,
    productHierarchyLevel6Text AS producthierarchylevel6text,
    globalcluster, lifecyclephase, unitOfMeasureForPrimaryPackaging AS packagesize,
    brandCode AS brandcode, brandName AS branddescription, hybridvalue,
    approvedformanualexclusion, businessownerapproved, filename, country_code,
    productName AS productname, quantityPerShippingUnit AS qty_text,
    businessGroup AS businessgroup, lineOfBusiness AS lineofbusiness,
    packagingCode AS packagingcode FROM staged),
mat_typed AS (SELECT DISTINCT materialid, materialnumber, source, materialdescription,
    baseunitofmeasure, materialgroup, materialgroupdescription, materialgroupdescriptionlong,
    materialtype, materialproducthierarchy, {_date('create_text')} AS materialrecordcreatedate,
    {_date('change_text')} AS materialrecordchangeddate, traitcode, crossplantmaterialstatus,
    industrystandarddescription, productioninspectionmemo, deleted, productgroup,
    producthierarchylevel1, producthierarchylevel1text, producthierarchylevel2,
    producthierarchylevel2text, producthierarchylevel3, producthierarchylevel3text,
    producthierarchylevel4, producthierarchylevel4text, producthierarchylevel5,
    producthierarchylevel5text, producthierarchylevel6, producthierarchylevel6text,
    globalcluster, lifecyclephase, packagesize, brandcode, branddescription, hybridvalue,
    approvedformanualexclusion, businessownerapproved, filename, country_code,
    current_date AS created_date, current_date AS updateddate, productname,
    {_num('qty_text')} AS quantitypershippingunit, businessgroup, lineofbusiness, packagingcode,
    [CASE WHEN {_bad_date('create_text')} THEN create_text END,
     CASE WHEN {_bad_date('change_text')} THEN change_text END,
     CASE WHEN {_bad_num('qty_text')} THEN qty_text END] AS bad_texts
    FROM mat_raw),
mat_bad AS (SELECT DISTINCT file_name, 'material' AS target, 'bad_value' AS reason,
    [col, txt] AS detail FROM (
      SELECT file_name, 'materialrecordcreatedate' AS col, create_text AS txt FROM mat_raw
        WHERE {_bad_date('create_text')}
      UNION ALL SELECT file_name, 'materialrecordchangeddate', change_text FROM mat_raw
        WHERE {_bad_date('change_text')}
      UNION ALL SELECT file_name, 'quantitypershippingunit', qty_text FROM mat_raw
        WHERE {_bad_num('qty_text')})),
sal_typed AS (SELECT DISTINCT materialNumber AS materialnumber,
    coalesce(salesOrg, 'NULL') AS sales_org,
    coalesce(distributionChannel, 'NULL') AS sales_distributionchannel,
    coalesce(sales_uom, 'NULL') AS sales_unitofmeasure,
    coalesce(sales_text, 'NULL') AS salestexts_text, coalesce(division, 'NULL') AS division,
    coalesce(sales_language, 'NULL') AS salestexts_language, filename, country_code,
    current_date AS created_date, coalesce(materialGroupFive, 'NULL') AS sales_materialgroupfive,
    'NULL' AS sales_materialgroupfivedescription, current_date AS last_updated_date
    FROM staged),
uom_raw AS (SELECT DISTINCT file_name, materialNumber AS materialnumber,
    alternateUnitOfMeasure AS alternateunitofmeasure, conversionFactor AS cf_text,
    category, displayUnitOfMeasure AS displayunitofmeasure,
    eanInfo_internationalArticleNumber AS internationalarticlenumber,
    eanInfo_articleNumberCategory AS articlenumbercategory, uom_volume AS vol_text,
    uom_volumeunit, uom_displayvolumeunit, grossweight AS gw_text, weightunit AS uom_weightunit,
    displayweightunit, dim_weightUnit AS dimensions_weightunit, dim_weightNet AS wn_text,
    dim_weightGross AS wg_text, dim_volume AS dv_text, dim_volumeUnit AS dimensions_volumeunit,
    dim_sizeDimensions AS dimensions_sizedimensions, filename, country_code FROM staged),
uom_typed AS (SELECT DISTINCT file_name, materialnumber, alternateunitofmeasure,
    {_num('cf_text')} AS conversionfactor, category, displayunitofmeasure,
    internationalarticlenumber, articlenumbercategory, {_num('vol_text')} AS uom_volume,
    uom_volumeunit, uom_displayvolumeunit, {_num('gw_text')} AS grossweight, uom_weightunit,
    displayweightunit, dimensions_weightunit, {_num('wn_text')} AS dimensions_weightnet,
    {_num('wg_text')} AS dimensions_weightgross, {_num('dv_text')} AS dimensions_volume,
    dimensions_volumeunit, dimensions_sizedimensions, filename, country_code,
    current_date AS created_date, current_date AS last_updated_date,
    [CASE WHEN {_bad_num('cf_text')} THEN cf_text END,
     CASE WHEN {_bad_num('vol_text')} THEN vol_text END,
     CASE WHEN {_bad_num('gw_text')} THEN gw_text END,
     CASE WHEN {_bad_num('wn_text')} THEN wn_text END,
     CASE WHEN {_bad_num('wg_text')} THEN wg_text END,
     CASE WHEN {_bad_num('dv_text')} THEN dv_text END] AS bad_texts FROM uom_raw),
uom_bad AS (SELECT DISTINCT file_name, 'uom' AS target, 'bad_value' AS reason,
    [col, txt] AS detail FROM (
      SELECT file_name, 'conversionfactor' AS col, cf_text AS txt FROM uom_raw WHERE {_bad_num('cf_text')}
      UNION ALL SELECT file_name, 'uom_volume', vol_text FROM uom_raw WHERE {_bad_num('vol_text')}
      UNION ALL SELECT file_name, 'grossweight', gw_text FROM uom_raw WHERE {_bad_num('gw_text')}
      UNION ALL SELECT file_name, 'dimensions_weightnet', wn_text FROM uom_raw WHERE {_bad_num('wn_text')}
      UNION ALL SELECT file_name, 'dimensions_weightgross', wg_text FROM uom_raw WHERE {_bad_num('wg_text')}
      UNION ALL SELECT file_name, 'dimensions_volume', dv_text FROM uom_raw WHERE {_bad_num('dv_text')})),
mat_conf AS (SELECT filename AS file_name, 'material' AS target, 'key_conflict' AS reason,
    [materialnumber, source, country_code] AS detail FROM mat_typed
    GROUP BY filename, materialnumber, source, country_code HAVING count(*) > 1),
sal_conf AS (SELECT filename AS file_name, 'sales' AS target, 'key_conflict' AS reason,
    [materialnumber, sales_org, sales_distributionchannel, sales_unitofmeasure, salestexts_text,
     division, salestexts_language, country_code, sales_materialgroupfive] AS detail
    FROM sal_typed GROUP BY ALL HAVING count(*) > 1),
uom_conf AS (SELECT file_name, 'uom' AS target, 'key_conflict' AS reason,
    [materialnumber, alternateunitofmeasure, country_code] AS detail FROM uom_typed
    GROUP BY file_name, materialnumber, alternateunitofmeasure, country_code HAVING count(*) > 1),
conflicts AS (SELECT * FROM mat_bad UNION ALL SELECT * FROM uom_bad
    UNION ALL SELECT * FROM mat_conf UNION ALL SELECT * FROM sal_conf UNION ALL SELECT * FROM uom_conf),
rejected AS (SELECT DISTINCT file_name FROM conflicts),
mat_rows AS (SELECT * EXCLUDE (bad_texts) FROM mat_typed WHERE filename NOT IN (SELECT file_name FROM mat_bad)),
uom_rows AS (SELECT * EXCLUDE (file_name, bad_texts) FROM uom_typed
             WHERE file_name NOT IN (SELECT file_name FROM uom_bad))
"""

MATERIAL_TARGET_ROWS = BASE + TARGET_ROWS_CTE + "SELECT * FROM mat_rows"
SALES_ORG_TARGET_ROWS = BASE + TARGET_ROWS_CTE + "SELECT * FROM sal_typed"
UOM_TARGET_ROWS = BASE + TARGET_ROWS_CTE + "SELECT * FROM uom_rows"
KEY_CONFLICTS = BASE + TARGET_ROWS_CTE + "SELECT * FROM conflicts"

ORDER_CTE = FILE_PROCESSING_ORDER.replace("WITH docs AS", ", docs AS", 1).replace(
    "\nSELECT file_name, name_stamp, landed, sort_time,", "\n, ord AS (SELECT file_name, name_stamp, landed, sort_time,", 1
) + ")\n"

_WIN = """
, {name}_win AS (
  SELECT r.*, o.load_order FROM {rows} r JOIN ord o ON o.file_name = r.filename
  WHERE r.filename NOT IN (SELECT file_name FROM rejected)
  QUALIFY row_number() OVER (PARTITION BY {partition} ORDER BY o.load_order DESC) = 1)
"""

_MAT_KEY_EQ = ("t.materialnumber IS NOT DISTINCT FROM w.materialnumber AND "
               "t.source IS NOT DISTINCT FROM w.source AND "
               "t.country_code IS NOT DISTINCT FROM w.country_code")

def _merged_select(columns: list[str], keys: list[str], update: list[str],
                   insert_only: list[str]) -> str:
    parts = []
    for c in columns:
        if c in keys:
            parts.append(f"CASE WHEN w.__hit THEN w.{c} ELSE t.{c} END AS {c}")
        elif c in update:
            parts.append(f"CASE WHEN w.__hit THEN w.{c} ELSE t.{c} END AS {c}")
        else:
            parts.append(f"CASE WHEN t.__hit THEN t.{c} ELSE w.{c} END AS {c}")
    return ",\n  ".join(parts)


def _upsert_sql(rows: str, table: str, columns: list[str], keys: list[str],
                update: list[str], insert_only: list[str]) -> str:
    eq = " AND ".join(f"t.{k} IS NOT DISTINCT FROM w.{k}" for k in keys)
    partition = ", ".join(keys)
    return (BASE + TARGET_ROWS_CTE + ORDER_CTE + _WIN.format(
        name="x", rows=rows, partition=partition) + f"""
, w AS (SELECT *, true AS __hit FROM x_win),
t AS (SELECT *, true AS __hit FROM {table})
SELECT {_merged_select(columns, keys, update, insert_only)}
FROM t FULL JOIN w ON {eq}""")


_MATERIAL_COLS = [
    "materialid", "materialnumber", "source", "materialdescription", "baseunitofmeasure",
    "materialgroup", "materialgroupdescription", "materialgroupdescriptionlong", "materialtype",
    "materialproducthierarchy", "materialrecordcreatedate", "materialrecordchangeddate",
    "traitcode", "crossplantmaterialstatus", "industrystandarddescription",
    "productioninspectionmemo", "deleted", "productgroup", "producthierarchylevel1",
    "producthierarchylevel1text", "producthierarchylevel2", "producthierarchylevel2text",
    "producthierarchylevel3", "producthierarchylevel3text", "producthierarchylevel4",
    "producthierarchylevel4text", "producthierarchylevel5", "producthierarchylevel5text",
    "producthierarchylevel6", "producthierarchylevel6text", "globalcluster", "lifecyclephase",
    "packagesize", "brandcode", "branddescription", "hybridvalue", "approvedformanualexclusion",
    "businessownerapproved", "filename", "country_code", "created_date", "updateddate",
    "productname", "quantitypershippingunit", "businessgroup", "lineofbusiness", "packagingcode"]
_SALES_COLS = [
    "materialnumber", "sales_org", "sales_distributionchannel", "sales_unitofmeasure",
    "salestexts_text", "division", "salestexts_language", "filename", "country_code",
    "created_date", "sales_materialgroupfive", "sales_materialgroupfivedescription",
    "last_updated_date"]
_UOM_COLS = [
    "materialnumber", "alternateunitofmeasure", "conversionfactor", "category",
    "displayunitofmeasure", "internationalarticlenumber", "articlenumbercategory", "uom_volume",
    "uom_volumeunit", "uom_displayvolumeunit", "grossweight", "uom_weightunit",
    "displayweightunit", "dimensions_weightunit", "dimensions_weightnet",
    "dimensions_weightgross", "dimensions_volume", "dimensions_volumeunit",
    "dimensions_sizedimensions", "filename", "country_code", "created_date", "last_updated_date"]
_MAT_KEY = ["materialnumber", "source", "country_code"]
_SALES_KEY = ["materialnumber", "sales_org", "sales_distributionchannel", "sales_unitofmeasure",
              "salestexts_text", "division", "salestexts_language", "country_code",
              "sales_materialgroupfive"]
_UOM_KEY = ["materialnumber", "alternateunitofmeasure", "country_code"]

MATERIAL_TARGET_UPSERT = _upsert_sql(
    "mat_rows", "material_target", _MATERIAL_COLS, _MAT_KEY,
    [c for c in _MATERIAL_COLS if c not in _MAT_KEY and c != "created_date"], ["created_date"])
SALES_ORG_TARGET_UPSERT = _upsert_sql(
    "sal_typed", "sales_org_target", _SALES_COLS, _SALES_KEY,
    ["filename", "last_updated_date"],
    ["created_date", "sales_materialgroupfivedescription"])
UOM_TARGET_UPSERT = _upsert_sql(
    "uom_rows", "uom_target", _UOM_COLS, _UOM_KEY,
    [c for c in _UOM_COLS if c not in _UOM_KEY and c != "created_date"], ["created_date"])

_COMPARED = sorted(c for c in _MATERIAL_COLS
                   if c not in _MAT_KEY and c not in ("filename", "created_date", "updateddate"))

MATERIAL_TARGET_CHANGES = BASE + TARGET_ROWS_CTE + ORDER_CTE + _WIN.format(
    name="x", rows="mat_rows", partition="materialnumber, source, country_code") + f"""
, j AS (SELECT coalesce(t.materialnumber, w.materialnumber) AS materialnumber,
    coalesce(t.source, w.source) AS source, coalesce(t.country_code, w.country_code) AS country_code,
    t.materialnumber IS NOT NULL OR t.country_code IS NOT NULL AS in_t,
    w.load_order IS NOT NULL AS in_w,
    list_filter([{", ".join(f"CASE WHEN t.{c} IS DISTINCT FROM w.{c} THEN '{c}' END" for c in _COMPARED)}],
                lambda x: x IS NOT NULL) AS diffs
  FROM material_target t FULL JOIN x_win w ON {_MAT_KEY_EQ})
SELECT materialnumber, source, country_code,
  CASE WHEN NOT in_t THEN 'insert' WHEN NOT in_w THEN 'keep'
       WHEN len(diffs) > 0 THEN 'update' ELSE 'unchanged' END AS action,
  CASE WHEN in_t AND in_w AND len(diffs) > 0 THEN diffs ELSE []::VARCHAR[] END AS changed
FROM j"""

STALE_TARGET_MATERIALS = BASE + TARGET_ROWS_CTE + f"""
SELECT t.materialnumber, t.source, t.country_code, t.filename, t.updateddate
FROM material_target t WHERE NOT EXISTS (
  SELECT 1 FROM mat_rows w WHERE w.filename NOT IN (SELECT file_name FROM rejected)
    AND {_MAT_KEY_EQ})"""

CURATION_FLAGS_RESET = BASE + TARGET_ROWS_CTE + f"""
SELECT t.materialnumber, t.source, t.country_code, t.hybridvalue, t.approvedformanualexclusion,
  t.businessownerapproved
FROM material_target t
WHERE (t.hybridvalue IS NOT NULL OR t.approvedformanualexclusion IS NOT NULL
       OR t.businessownerapproved IS NOT NULL)
  AND EXISTS (SELECT 1 FROM mat_rows w WHERE w.filename NOT IN (SELECT file_name FROM rejected)
              AND {_MAT_KEY_EQ})"""

TARGET_KEY_AUDIT = """
WITH m AS (SELECT *, count(*) AS n FROM material_target GROUP BY ALL),
s AS (SELECT *, count(*) AS n FROM sales_org_target GROUP BY ALL),
u AS (SELECT *, count(*) AS n FROM uom_target GROUP BY ALL)
SELECT 'material' AS target, [materialnumber, source, country_code] AS key,
  sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM m GROUP BY materialnumber, source, country_code HAVING sum(n) > 1
UNION ALL
SELECT 'sales', [materialnumber, sales_org, sales_distributionchannel, sales_unitofmeasure,
  salestexts_text, division, salestexts_language, country_code, sales_materialgroupfive],
  sum(n)::BIGINT, count(*)
FROM s GROUP BY materialnumber, sales_org, sales_distributionchannel, sales_unitofmeasure,
  salestexts_text, division, salestexts_language, country_code, sales_materialgroupfive
HAVING sum(n) > 1
UNION ALL
SELECT 'uom', [materialnumber, alternateunitofmeasure, country_code], sum(n)::BIGINT, count(*)
FROM u GROUP BY materialnumber, alternateunitofmeasure, country_code HAVING sum(n) > 1"""

LATEST_MATERIAL_RECORDS = BASE + ORDER_CTE.replace(", docs AS", ", docs AS", 1) + f"""
, pres AS (SELECT h.materialId, h.materialNumber, h.source, max(o.load_order) AS latest,
     count(DISTINCT h.file_name) AS documents
   FROM headers h JOIN ord o USING (file_name) GROUP BY h.materialId, h.materialNumber, h.source)
SELECT DISTINCT h.* EXCLUDE (rule), p.documents FROM headers h JOIN ord o USING (file_name)
JOIN pres p ON h.materialId IS NOT DISTINCT FROM p.materialId
  AND h.materialNumber IS NOT DISTINCT FROM p.materialNumber
  AND h.source IS NOT DISTINCT FROM p.source AND o.load_order = p.latest"""

CURATED_MASTER_LOAD = BASE + TARGET_ROWS_CTE + ORDER_CTE + """
, reasons AS (SELECT file_name, CASE WHEN bool_or(reason = 'key_conflict') THEN 'key_conflict'
                                     ELSE 'bad_value' END AS reason
              FROM conflicts GROUP BY file_name)
SELECT o.file_name, o.load_order,
  CASE WHEN r.reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status, r.reason,
  (SELECT count(*) FROM staged s WHERE s.file_name = o.file_name) AS staging_rows,
  (SELECT count(*) FROM mat_rows s WHERE s.filename = o.file_name) AS material_rows,
  (SELECT count(*) FROM sal_typed s WHERE s.filename = o.file_name) AS sales_rows,
  (SELECT count(*) FROM uom_rows s WHERE s.filename = o.file_name) AS uom_rows
FROM ord o LEFT JOIN reasons r USING (file_name)"""

_VERSION_COLS = [c for c in _MATERIAL_COLS if c not in (
    "created_date", "updateddate", "hybridvalue", "approvedformanualexclusion",
    "businessownerapproved")]
_STATE = ", ".join(c for c in _VERSION_COLS if c not in (*_MAT_KEY, "filename"))

MATERIAL_TARGET_HISTORY = BASE + TARGET_ROWS_CTE + ORDER_CTE + f"""
, placed AS (
  SELECT r.*, o.sort_time, row_number() OVER w AS place,
    row({_STATE}) IS DISTINCT FROM lag(row({_STATE})) OVER w AS starts
  FROM mat_rows r JOIN ord o ON o.file_name = r.filename
  WHERE r.filename NOT IN (SELECT file_name FROM rejected)
  WINDOW w AS (PARTITION BY {", ".join(_MAT_KEY)} ORDER BY o.load_order)),
versioned AS (
  SELECT *, count(*) FILTER (starts OR place = 1)
    OVER (PARTITION BY {", ".join(_MAT_KEY)} ORDER BY place) AS version FROM placed),
spans AS (
  SELECT {", ".join(_MAT_KEY)}, version, count(*) AS documents, min(place) AS place
  FROM versioned GROUP BY ALL)
SELECT {", ".join("v." + c for c in _VERSION_COLS)}, v.version, s.documents,
  v.sort_time AS valid_from,
  lead(v.sort_time) OVER (PARTITION BY v.materialnumber, v.source, v.country_code
                          ORDER BY v.version) AS valid_to
FROM versioned v JOIN spans s ON s.version = v.version AND s.place = v.place
  AND {" AND ".join(f"s.{k} IS NOT DISTINCT FROM v.{k}" for k in _MAT_KEY)}"""


def _lineage_sql(target: str, rows: str, table: str, keys: list[str], shown: list[str],
                 columns: list[str]) -> str:
    same_key = " AND ".join(f"t.{k} IS NOT DISTINCT FROM p.{k}" for k in keys)
    held = f"EXISTS (SELECT 1 FROM {table} t WHERE {same_key}"
    changes = ", ".join(
        f"CASE WHEN p.place > 1 AND p.{c} IS DISTINCT FROM p.old_{c} OR p.place = 1 AND {held}"
        f" AND t.{c} IS DISTINCT FROM p.{c}) THEN '{c}' END" for c in columns) or "NULL"
    previous = "".join(f", lag(r.{c}) OVER w AS old_{c}" for c in columns)
    return f"""
SELECT target, key, step, file_name, load_order,
  CASE WHEN NOT held THEN 'insert' WHEN len(changed) > 0 THEN 'update' ELSE 'refresh' END AS action,
  CASE WHEN held THEN changed ELSE [] END AS changed
FROM (SELECT '{target}' AS target, [{", ".join("p." + k for k in shown)}] AS key, p.place AS step,
        p.filename AS file_name, p.load_order, p.place > 1 OR {held}) AS held,
        list_filter([{changes}], lambda x: x IS NOT NULL)::VARCHAR[] AS changed
      FROM (SELECT r.*, o.load_order, row_number() OVER w AS place{previous}
            FROM {rows} r JOIN ord o ON o.file_name = r.filename
            WHERE r.filename NOT IN (SELECT file_name FROM rejected)
            WINDOW w AS (PARTITION BY {", ".join("r." + k for k in keys)} ORDER BY o.load_order)) p)"""


_UOM_COMPARED = sorted(c for c in _UOM_COLS if c not in (
    *_UOM_KEY, "filename", "created_date", "last_updated_date"))
DOCUMENT_LINEAGE_HISTORY = BASE + TARGET_ROWS_CTE + ORDER_CTE + " UNION ALL ".join([
    _lineage_sql("material", "mat_rows", "material_target", _MAT_KEY, _MAT_KEY, _COMPARED),
    _lineage_sql("uom", "uom_rows", "uom_target", _UOM_KEY, _UOM_KEY, _UOM_COMPARED),
    _lineage_sql("sales", "sal_typed", "sales_org_target", _SALES_KEY, [
        "materialnumber", "country_code", "sales_org", "sales_distributionchannel",
        "sales_unitofmeasure", "salestexts_text", "division", "salestexts_language",
        "sales_materialgroupfive"], [])])

MATERIAL_LOAD_OUTCOMES = BASE + TARGET_ROWS_CTE + ORDER_CTE + f"""
, taken AS (SELECT r.materialnumber, r.source, max(o.load_order) AS load_order,
    arg_max(r.filename, o.load_order) AS filename
  FROM mat_rows r JOIN ord o ON o.file_name = r.filename
  WHERE r.filename NOT IN (SELECT file_name FROM rejected) GROUP BY ALL),
sent AS (SELECT DISTINCT {K} FROM material_feed)
SELECT s.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM feed f WHERE f.rule IS NOT NULL AND {_same_key('f', 's')})
      THEN 'ineligible'
    WHEN NOT EXISTS (SELECT 1 FROM cur c WHERE {_same_key('c', 's')}) THEN 'no_class_pair'
    WHEN NOT EXISTS (SELECT 1 FROM en e WHERE {_same_key('e', 's')}) THEN 'no_english_description'
    WHEN s.file_name IN (SELECT file_name FROM rejected) THEN 'document_rejected'
    WHEN t.load_order > o.load_order THEN 'superseded' ELSE 'current' END AS outcome,
  coalesce(t.filename, (SELECT any_value(m.filename) FROM material_target m
    WHERE m.country_code = 'IN' AND m.materialnumber IS NOT DISTINCT FROM nullif(s.materialNumber, '')
      AND m.source IS NOT DISTINCT FROM nullif(s.source, ''))) AS target_file
FROM sent s JOIN ord o ON o.file_name = s.file_name
LEFT JOIN taken t ON t.materialnumber IS NOT DISTINCT FROM nullif(s.materialNumber, '')
  AND t.source IS NOT DISTINCT FROM nullif(s.source, '')"""

# Paths of up to 50 links; the tables hold no longer ones.
MATERIAL_SUCCESSORS = BASE.replace("WITH", "WITH RECURSIVE", 1) + ORDER_CTE + """
, held AS (SELECT m.materialNumber AS number, groupData.general.successorMaterial AS next,
    dense_rank() OVER (PARTITION BY m.materialNumber ORDER BY o.load_order DESC) AS age
  FROM material_feed m JOIN ord o ON o.file_name = m.file_name WHERE m.materialNumber IS NOT NULL),
links AS (SELECT DISTINCT number, next FROM held WHERE age = 1 AND next <> ''),
paths AS (SELECT number, next, 1 AS links FROM links
  UNION SELECT p.number, l.next, p.links + 1 FROM paths p JOIN links l ON l.number = p.next
  WHERE p.links < 50),
finals AS (SELECT number, next AS final_material, min(links)::BIGINT AS links FROM paths
  WHERE next NOT IN (SELECT number FROM links) GROUP BY ALL)
SELECT DISTINCT l.number AS materialNumber, f.final_material, f.links,
  coalesce(f.final_material IN (SELECT materialnumber FROM material_target), false) AS in_target
FROM links l LEFT JOIN finals f ON f.number = l.number"""


def _codes_sql(table: str, column: str) -> str:
    return (f"(SELECT coalesce(list_sort(list(DISTINCT x.{column})), []) FROM {table} x"
            f" WHERE x.materialnumber IS NOT DISTINCT FROM m.materialnumber"
            f" AND x.country_code IS NOT DISTINCT FROM m.country_code AND x.{column} <> 'NULL')")


MATERIAL_CATALOGUE_EXPORT = f"""
WITH merged AS MATERIALIZED ({MATERIAL_TARGET_UPSERT}),
merged_sales AS MATERIALIZED ({SALES_ORG_TARGET_UPSERT}),
merged_units AS MATERIALIZED ({UOM_TARGET_UPSERT})
SELECT m.materialnumber, m.source, m.country_code, m.materialdescription, m.branddescription,
  m.productname, {_codes_sql("merged_sales", "sales_org")} AS sales_orgs,
  {_codes_sql("merged_sales", "sales_distributionchannel")} AS channels,
  {_codes_sql("merged_units", "alternateunitofmeasure")} AS units,
  {_codes_sql("merged_units", "internationalarticlenumber")} AS article_numbers
FROM merged m"""
