"""DuckDB statements of what the jobs on upkeep and on codes return, for the tests.

They judge every key and pair of rows by itself, where the jobs aggregate.
"""

from __future__ import annotations

from nestkey.plans.statements import (
    _CHAR_NAMES, _CLASS_NAMES, _DENIED_GROUPS_08, _MAT_KEY, _MATERIAL_COLS, _SALES_KEY, _UOM_KEY, BASE, K,
    MATERIAL_TARGET_CHANGES, MATERIAL_TARGET_UPSERT, ORDER_CTE, SALES_ORG_TARGET_UPSERT, TARGET_ROWS_CTE,
    UOM_TARGET_UPSERT)


def _same(a: str, b: str, keys: list[str]) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)


# ---------------------------------------------------------------- codes

_CODE_FIELDS = [("g.materialGroup", "g.materialGroupDescription"),
                *[(f"g.productHierarchyLevel{n}", f"g.productHierarchyLevel{n}Text") for n in range(1, 7)],
                ("a.brandCode", "a.brandName"), ("a.cropCode", "a.cropName")]

CODE_TEXT_LOOKUP = BASE + ORDER_CTE + ", sent AS (" + " UNION ALL ".join(
    f"SELECT file_name, '{code[2:]}' AS field, {code} AS code, nullif({text}, '') AS text"
    f" FROM feed WHERE {code} <> ''" for code, text in _CODE_FIELDS) + """),
counted AS (SELECT s.*, o.load_order, count(*) AS n FROM sent s JOIN ord o USING (file_name)
            WHERE text IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM counted
  QUALIFY row_number() OVER (PARTITION BY field, code ORDER BY load_order DESC, n DESC, text) = 1)
SELECT s.field, s.code, any_value(b.text) AS text, any_value(b.file_name) AS text_file,
  count(DISTINCT s.text) AS texts, count(DISTINCT s.file_name) AS documents
FROM sent s LEFT JOIN best b ON b.field = s.field AND b.code = s.code GROUP BY s.field, s.code"""

_SPELT = ["baseUnitOfMeasure", "clsfic_char_name", "clsfic_name", "crossPlantMaterialStatus", "language",
          "materialGroup", "materialType", "productHierarchyLevel5", "source"]


def _survivors(cleaned: list[str]) -> str:
    """Materials that survive when these codes are clean."""
    def code(field: str, at: str | None = None) -> str:
        sent = at or f"generalData.{field}"
        return rf"upper(regexp_replace({sent}, '^\s+|\s+$', '', 'g'))" if field in cleaned else sent

    source, kind = code("source", "source"), code("materialType")
    group, level5 = code("materialGroup"), code("productHierarchyLevel5")
    return f"""SELECT {K} FROM material_feed GROUP BY ALL HAVING
  bool_or({source} = '08' AND {kind} = 'FERT' AND ({group} IS NULL OR {group} NOT IN ({_DENIED_GROUPS_08}))
    OR {source} = 'BC' AND {kind} IN ('YBIO','YK','YV')
      AND {code("crossPlantMaterialStatus")} IN ('4','7','8','9')
      AND {code("baseUnitOfMeasure")} IS DISTINCT FROM 'ST'
      AND ({level5} IS NULL OR {level5} NOT IN ('5800','0128')))
  AND bool_or(len(list_filter(classifications, lambda c: {code("clsfic_name", "c.name")} IN ({_CLASS_NAMES})
    AND c.type IS DISTINCT FROM '' AND c.status IS DISTINCT FROM '')) > 0)
  AND bool_or(len(list_filter(flatten(list_transform(classifications, lambda c: c.characteristics)),
    lambda h: {code("clsfic_char_name", "h.name")} IN ({_CHAR_NAMES})
      AND h.description IS DISTINCT FROM '')) > 0)
  AND bool_or(len(list_filter(materialDescriptions,
    lambda d: {code("language", "d.language")} = 'EN')) > 0)"""


_K = K.split(", ")
CODE_SPELLING_LOSSES = (
    f"WITH sent AS ({_survivors([])}), clean AS ({_survivors(_SPELT)}), "
    + ", ".join(f"only_{f} AS ({_survivors([f])})" for f in _SPELT)
    + f""", changed AS (
  SELECT *, 'lost' AS change FROM (SELECT * FROM sent EXCEPT SELECT * FROM clean)
  UNION ALL SELECT *, 'gained' FROM (SELECT * FROM clean EXCEPT SELECT * FROM sent))
SELECT {K}, change, list_filter([""" + ", ".join(
        f"CASE WHEN (change = 'lost') <> EXISTS (SELECT 1 FROM only_{f} o WHERE {_same('o', 'x', _K)})"
        f" THEN '{f}' END" for f in _SPELT)
    + "], lambda f: f IS NOT NULL) AS fields FROM changed x")

# ---------------------------------------------------------------- upkeep


def _withdrawn_sql(target: str, rows: str, table: str, keys: list[str], shown: list[str]) -> str:
    return f"""
SELECT '{target}' AS target, [{", ".join("l." + k for k in shown)}] AS key, l.withdrawn_file,
  CASE WHEN l.restored_file IS NOT NULL THEN 'document'
       WHEN EXISTS (SELECT 1 FROM {table} t WHERE {_same("t", "l", keys)}) THEN 'stored'
       ELSE 'removed' END AS action, l.restored_file
FROM (SELECT {", ".join("r." + k for k in keys)}, arg_max(r.filename, o.load_order) AS withdrawn_file,
        arg_max(o.bad, o.load_order) AS bad,
        arg_max(r.filename, o.load_order) FILTER (NOT o.bad) AS restored_file
      FROM {rows} r JOIN dated o ON o.file_name = r.filename
      WHERE r.filename NOT IN (SELECT file_name FROM rejected) GROUP BY ALL) l
WHERE l.bad"""


# Documents that landed from July to September 2024.
WITHDRAW_DOCUMENTS = BASE + TARGET_ROWS_CTE + ORDER_CTE + """
, dated AS (SELECT file_name, load_order,
    CAST(landed AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2024-09-30' AS bad FROM ord)
""" + " UNION ALL ".join([
    _withdrawn_sql("material", "mat_rows", "material_target", _MAT_KEY, _MAT_KEY),
    _withdrawn_sql("uom", "uom_rows", "uom_target", _UOM_KEY, _UOM_KEY),
    _withdrawn_sql("sales", "sal_typed", "sales_org_target", _SALES_KEY, [
        "materialnumber", "country_code", "sales_org", "sales_distributionchannel",
        "sales_unitofmeasure", "salestexts_text", "division", "salestexts_language",
        "sales_materialgroupfive"])])

_REPAIRED = [c for c in _MATERIAL_COLS if c not in ("created_date", "updateddate")]
_FILLED = [c for c in _REPAIRED if c not in _MAT_KEY]

MATERIAL_TARGET_REPAIR = BASE + TARGET_ROWS_CTE + ORDER_CTE + f"""
, merged AS ({MATERIAL_TARGET_UPSERT}),
earlier AS (
  SELECT {", ".join(_REPAIRED)}, 0 AS place FROM material_target
  UNION ALL SELECT {", ".join("r." + c for c in _REPAIRED)}, o.load_order
  FROM mat_rows r JOIN ord o ON o.file_name = r.filename
  WHERE r.filename NOT IN (SELECT file_name FROM rejected)),
known AS (SELECT {", ".join(_MAT_KEY)}, max(place) > 0 AS loaded, {", ".join(
    f"arg_max({c}, place) FILTER ({c}::VARCHAR <> '') AS {c}" for c in _FILLED)} FROM earlier GROUP BY ALL)
SELECT {", ".join(f"m.{c}" if c in _MAT_KEY else f"coalesce(m.{c}, k.{c}) AS {c}" for c in _REPAIRED)},
  list_sort(list_filter([{", ".join(
    f"CASE WHEN k.loaded AND m.{c} IS NULL AND k.{c} IS NOT NULL THEN '{c}' END" for c in _FILLED)}],
    lambda c: c IS NOT NULL)) AS restored
FROM merged m JOIN known k ON {_same("m", "k", _MAT_KEY)}"""

DELETED_MATERIAL_PURGE = BASE + TARGET_ROWS_CTE + ORDER_CTE + f"""
, merged AS MATERIALIZED ({MATERIAL_TARGET_UPSERT}),
merged_sales AS MATERIALIZED ({SALES_ORG_TARGET_UPSERT}),
merged_units AS MATERIALIZED ({UOM_TARGET_UPSERT}),
records AS (SELECT nullif(f.materialNumber, '') AS number, nullif(f.source, '') AS source,
    nullif(f.deleted.time, '') AS time,
    dense_rank() OVER (PARTITION BY nullif(f.materialNumber, ''), nullif(f.source, '')
                       ORDER BY o.load_order DESC) AS age
  FROM material_feed f JOIN ord o USING (file_name)
  WHERE f.file_name NOT IN (SELECT file_name FROM rejected)),
deleted AS (SELECT number, source, max(time) AS time FROM records WHERE age = 1
  GROUP BY number, source HAVING count(*) = count(time)),
marked AS MATERIALIZED (SELECT m.materialnumber, m.source, m.country_code, d.time FROM merged m
  LEFT JOIN deleted d ON d.number IS NOT DISTINCT FROM m.materialnumber
    AND d.source IS NOT DISTINCT FROM m.source)
SELECT x.materialnumber, x.source, x.country_code, x.time AS deleted_time, """ + ", ".join(
    f"""CASE WHEN EXISTS (SELECT 1 FROM marked o WHERE o.time IS NULL
      AND {_same("o", "x", ["materialnumber", "country_code"])}) THEN 0
    ELSE (SELECT count(*) FROM {table} r WHERE {_same("r", "x", ["materialnumber", "country_code"])})
  END AS {name}""" for table, name in (("merged_sales", "sales_rows"), ("merged_units", "uom_rows"))
) + " FROM marked x WHERE x.time IS NOT NULL"

NEW_MATERIAL_DUPLICATE_CHECK = f"""
WITH merged AS MATERIALIZED ({MATERIAL_TARGET_UPSERT}),
changes AS MATERIALIZED ({MATERIAL_TARGET_CHANGES}),
known AS MATERIALIZED (SELECT materialnumber, source, country_code, materialdescription,
  list_distinct(regexp_extract_all(lower(coalesce(materialdescription, '')),
                                   '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS words FROM merged),
new AS (SELECT k.* FROM known k JOIN changes c ON c.action = 'insert' AND {_same("k", "c", _MAT_KEY)}),
pairs AS (SELECT n.materialnumber, n.source, n.country_code, k.materialnumber AS number, k.source AS src,
    k.materialdescription AS description, len(list_intersect(n.words, k.words))::DOUBLE
      / len(list_distinct(list_concat(n.words, k.words))) AS similarity
  FROM new n JOIN known k ON k.country_code IS NOT DISTINCT FROM n.country_code
    AND k.materialnumber IS DISTINCT FROM n.materialnumber AND len(n.words) > 0 AND len(k.words) > 0),
best AS (SELECT * FROM pairs WHERE similarity >= 0.5
  QUALIFY row_number() OVER (PARTITION BY materialnumber, source, country_code
    ORDER BY similarity DESC, number NULLS LAST, src NULLS LAST) = 1)
SELECT n.materialnumber, n.source, n.country_code, b.number AS similar_materialnumber,
  b.src AS similar_source, b.description AS similar_description, b.similarity
FROM new n LEFT JOIN best b ON {_same("n", "b", _MAT_KEY)}"""
