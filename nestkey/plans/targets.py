"""From curated staging to the three target tables: projections, conflicts and upserts.

Projections. Each target takes distinct rows of a projection of a document's staging rows.
Classes, and for two targets sales and units too, only decide whether rows exist, so the rows
are derived straight from the eligible headers of surviving materials joined to the one child
the target needs. This equals projecting the full staging product without building it.

Merges. Documents apply in processing order and the last one holding a key wins. The winner
per key is one partial aggregation (``max_by`` on the load order), so a material present in
every document costs one small row per map task, not a group in one task. The merge itself is
one full outer join of the stored target with the winners, with presence markers, because a
NULL incoming value must overwrite (``coalesce`` would keep the old value).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkey.functions.values import (
    blanks_to_null, is_bad_date, is_bad_number, null_to_text, parse_date, parse_number)
from nestkey.operators import nested
from nestkey.operators.nested import CARRY
from nestkey.operators.relational import anti_join_on_key, join_on_key, key_array, semi_join_on_key
from nestkey.operators.rules import DEFAULT_RULES, Rules
from nestkey.plans.curated import (
    DOC_KEY, eligible_headers, english_descriptions, scoped_sales_pairs, survivor_filter,
    surviving_records)
from nestkey.schema import (
    HEADER_COLUMNS, MATERIAL_TARGET_COLUMNS, SALES_TARGET_COLUMNS, UOM_TARGET_COLUMNS, column_names)
from nestkey.session import scratch_dir
from nestkey.sources.snapshot import overwrite_table

MATERIAL_KEY = ("materialnumber", "source", "country_code")
SALES_CODES = ("sales_org", "sales_distributionchannel", "sales_unitofmeasure",
               "salestexts_text", "division", "salestexts_language", "sales_materialgroupfive")
SALES_KEY = ("materialnumber", "sales_org", "sales_distributionchannel", "sales_unitofmeasure",
             "salestexts_text", "division", "salestexts_language", "country_code",
             "sales_materialgroupfive")
UOM_KEY = ("materialnumber", "alternateunitofmeasure", "country_code")

TARGETS = ("material", "sales", "uom")
# A document's sales rows never differ in more than their key, and hold no dates or numbers.
CONFLICTING_TARGETS = ("material", "uom")
TARGET_KEYS = {"material": MATERIAL_KEY, "sales": SALES_KEY, "uom": UOM_KEY}
TARGET_COLUMNS = {"material": MATERIAL_TARGET_COLUMNS, "sales": SALES_TARGET_COLUMNS,
                  "uom": UOM_TARGET_COLUMNS}

# Target column <- staging column where the names differ beyond case.
MATERIAL_SOURCES = {
    "materialdescription": "material_desc",
    "packagesize": "unitOfMeasureForPrimaryPackaging",
    "branddescription": "brandName",
}
SALES_SOURCES = {
    "sales_org": "salesOrg", "sales_distributionchannel": "distributionChannel",
    "sales_unitofmeasure": "sales_uom", "salestexts_text": "sales_text",
    "salestexts_language": "sales_language", "sales_materialgroupfive": "materialGroupFive",
}
UOM_SOURCES = {
    "internationalarticlenumber": "eanInfo_internationalArticleNumber",
    "articlenumbercategory": "eanInfo_articleNumberCategory",
    "uom_weightunit": "weightunit",
    "dimensions_weightunit": "dim_weightUnit", "dimensions_weightnet": "dim_weightNet",
    "dimensions_weightgross": "dim_weightGross", "dimensions_volume": "dim_volume",
    "dimensions_volumeunit": "dim_volumeUnit", "dimensions_sizedimensions": "dim_sizeDimensions",
}
LOAD_DATE_COLUMNS = {
    "material": ("created_date", "updateddate"),
    "sales": ("created_date", "last_updated_date"),
    "uom": ("created_date", "last_updated_date"),
}
SOURCES = {"material": MATERIAL_SOURCES, "sales": SALES_SOURCES, "uom": UOM_SOURCES}


def load_date_column(load_date: dt.date | str | None) -> Column:
    """The load date as a literal, or today's date when none is given."""
    if load_date is None:
        return F.current_date()
    return F.lit(load_date).cast("date") if isinstance(load_date, str) else F.lit(load_date)


def _staging_lookup(staged: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in staged.columns}


def project_target(staged: DataFrame, target: str, load_date=None) -> DataFrame:
    """Project staged rows (blank already NULL) onto a target's columns, typed, with
    ``file_name`` for lineage and ``__raw_<col>`` texts of every parsed column."""
    lookup = _staging_lookup(staged)
    sources = SOURCES[target]
    date = load_date_column(load_date)
    cols, raws = [F.col("file_name")], []
    for name, kind in TARGET_COLUMNS[target]:
        if name in LOAD_DATE_COLUMNS[target]:
            cols.append(date.alias(name))
            continue
        if target == "sales" and name == "sales_materialgroupfivedescription":
            cols.append(F.lit("NULL").alias(name))
            continue
        src = F.col(sources.get(name, lookup.get(name, name)))
        if target == "sales" and name in SALES_CODES:
            cols.append(null_to_text(src).alias(name))
        elif kind == "date":
            cols.append(parse_date(src).alias(name))
            raws.append(src.alias(f"__raw_{name}"))
        elif kind == "double":
            cols.append(parse_number(src).alias(name))
            raws.append(src.alias(f"__raw_{name}"))
        else:
            cols.append(src.alias(name))
    return staged.select(*cols, *raws)


def parsed_columns(target: str) -> list[tuple[str, str]]:
    return [(n, k) for n, k in TARGET_COLUMNS[target] if k in ("date", "double")
            and n not in LOAD_DATE_COLUMNS[target]]


def _bad_value(name: str, kind: str) -> Column:
    raw = F.col(f"__raw_{name}")
    return is_bad_date(raw) if kind == "date" else is_bad_number(raw)


def typed_rows(projected: DataFrame, target: str) -> DataFrame:
    """Distinct typed rows per document. An unparsable text is NULL in its column and kept in
    ``__bad_texts``, so rows that differ only there stay different."""
    texts = [F.when(_bad_value(n, k), F.col(f"__raw_{n}")) for n, k in parsed_columns(target)]
    return projected.select("file_name", *column_names(TARGET_COLUMNS[target]),
                            F.array(*texts).cast("array<string>").alias("__bad_texts")).distinct()


# ---------------------------------------------------------------- staged rows per target


def surviving_headers(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible header rows of (document, K) with a kept class pair and an exact-language
    description: exactly the records that produce staging rows."""
    return survivor_filter(eligible_headers(feed, rules).drop("rule"), feed, rules)


def staged_for_material(feed: DataFrame, heads: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged columns the material target reads: header leaves and the description."""
    desc = english_descriptions(feed, rules).select(
        *CARRY, F.col("description").alias("material_desc"))
    rows = join_on_key(heads, desc, DOC_KEY, "inner")
    rows = rows.withColumns({f: F.lit(None).cast("string") for f in
                             ("hybridvalue", "approvedformanualexclusion",
                              "businessownerapproved")})
    rows = rows.withColumns({"filename": F.col("file_name"),
                             "country_code": F.lit(rules.country_code)})
    return blanks_to_null(rows, rows.columns)


def staged_for_sales(feed: DataFrame, heads: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged columns the sales target reads: key, division and the in-scope sales part
    (NULL when the material has none); curated texts and languages are always NULL."""
    heads = heads.select(*CARRY, "division")
    sales = scoped_sales_pairs(feed, rules).select(
        *CARRY, "salesOrg", "distributionChannel", "materialGroupFive",
        F.col("unitOfMeasure").alias("sales_uom"))
    rows = join_on_key(heads, sales, DOC_KEY, "left")
    rows = rows.withColumns({"sales_text": F.lit(None).cast("string"),
                             "sales_language": F.lit(None).cast("string"),
                             "filename": F.col("file_name"),
                             "country_code": F.lit(rules.country_code)})
    return blanks_to_null(rows, rows.columns)


def staged_for_uom(feed: DataFrame, heads: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged columns the unit target reads: header dimensions and each unit (or NULLs)."""
    heads = heads.select(*CARRY, *[c for c in HEADER_COLUMNS if c.startswith("dim_")])
    rows = join_on_key(heads, nested.material_units(feed), DOC_KEY, "left")
    rows = rows.withColumns({"filename": F.col("file_name"),
                             "country_code": F.lit(rules.country_code)})
    return blanks_to_null(rows, rows.columns)


def staged_for(feed: DataFrame, target: str, rules: Rules = DEFAULT_RULES,
               heads: DataFrame | None = None) -> DataFrame:
    """Staged columns a target reads; ``heads`` are the surviving headers, if known already."""
    builders = {"material": staged_for_material, "sales": staged_for_sales,
                "uom": staged_for_uom}
    return builders[target](feed, surviving_headers(feed, rules) if heads is None else heads,
                            rules)


@dataclass(frozen=True)
class PreparedTarget:
    """One target's incoming side: distinct typed rows per document, with unparsable texts."""
    target: str
    typed: DataFrame

    @classmethod
    def of(cls, projected: DataFrame, target: str) -> "PreparedTarget":
        return cls(target, typed_rows(projected, target))

    def bad_values(self) -> DataFrame:
        """Distinct (document, column, text) whose text does not parse."""
        names = F.array(*[F.lit(n) for n, _ in parsed_columns(self.target)]).cast("array<string>")
        found = self.typed.select("file_name", F.posexplode("__bad_texts").alias("at", "text"))
        return (found.where("text is not null")
                .select("file_name", names[F.col("at")].alias("column"), "text").distinct())

    def rows(self) -> DataFrame:
        """Distinct typed rows per document, leaving out documents with an unparsable value."""
        bad_docs = (self.typed.where(F.exists("__bad_texts", lambda t: t.isNotNull()))
                    .select("file_name").distinct())
        return self.typed.drop("__bad_texts").join(bad_docs, "file_name", "left_anti")

    def conflicts(self) -> DataFrame:
        """Keys held by two different rows of one document, and unparsable texts."""
        keys = TARGET_KEYS[self.target]
        dupes = (self.typed.groupBy("file_name", *keys).agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") > 1)
                 .select("file_name", F.lit(self.target).alias("target"),
                         F.lit("key_conflict").alias("reason"),
                         key_array(keys).alias("detail")))
        bad = self.bad_values().select(
            "file_name", F.lit(self.target).alias("target"), F.lit("bad_value").alias("reason"),
            F.array(F.col("column"), F.col("text")).alias("detail"))
        return dupes.unionByName(bad)


@dataclass(frozen=True)
class Incoming:
    """What the documents of a feed bring to the targets, computed once and stored.

    ``conflicts`` lists why documents are rejected and ``rejected`` has a row for each of them.
    """
    prepared: dict[str, PreparedTarget]
    conflicts: DataFrame
    rejected: DataFrame

    def accepted(self, target: str) -> DataFrame:
        """The rows of one target, without those of rejected documents."""
        return accepted_rows(self.prepared[target].typed.drop("__bad_texts"), self.rejected)


def incoming_rows(feed: DataFrame, load_date=None, rules: Rules = DEFAULT_RULES,
                  targets: Sequence[str] = TARGETS, folder: str | None = None,
                  records: DataFrame | None = None) -> Incoming:
    """Store what ``feed`` brings to ``targets``, under ``folder`` or a new scratch folder.

    Surviving records are found once for all targets, unless ``records`` gives them already stored.
    Conflict checks, merges and reports then
    read narrow typed tables, and a lost executor costs no earlier step. Targets whose rows can
    conflict are always prepared, as a document loads into all targets or into none.
    """
    spark = feed.sparkSession
    folder = folder or scratch_dir(spark, "incoming")
    if records is None:
        records = overwrite_table(surviving_records(feed, rules), f"{folder}/records")
    heads = eligible_headers(records, rules).drop("rule")
    prepared = {}
    for t in TARGETS:
        if t in targets or t in CONFLICTING_TARGETS:
            rows = typed_rows(project_target(staged_for(records, t, rules, heads), t, load_date), t)
            prepared[t] = PreparedTarget(t, overwrite_table(rows, f"{folder}/{t}"))
    conflicts = overwrite_table(all_conflicts(prepared), f"{folder}/conflicts")
    return Incoming(prepared, conflicts, rejected_documents(conflicts))


def target_rows_from_projection(projected: DataFrame, target: str) -> DataFrame:
    """Distinct typed rows per document, leaving out documents with an unparsable value."""
    return PreparedTarget.of(projected, target).rows()


def target_rows(feed: DataFrame, target: str, load_date=None,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A target's incoming rows per document (with ``file_name``), before merging."""
    projected = project_target(staged_for(feed, target, rules), target, load_date)
    return target_rows_from_projection(projected, target)


# ---------------------------------------------------------------- conflicts


def all_conflicts(prepared: dict[str, PreparedTarget]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b),
                  [prepared[t].conflicts() for t in CONFLICTING_TARGETS])


def key_conflicts(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Documents a merge must reject, with the target, the reason and its detail."""
    return incoming_rows(feed, None, rules, CONFLICTING_TARGETS).conflicts


def rejected_documents(conflicts: DataFrame) -> DataFrame:
    """One row per rejected document with its reason: key conflicts take precedence."""
    return conflicts.groupBy("file_name").agg(
        F.when(F.max((F.col("reason") == "key_conflict").cast("int")) == 1,
               F.lit("key_conflict")).otherwise(F.lit("bad_value")).alias("reason"))


# ---------------------------------------------------------------- merges

WRITTEN_BY = "__written_by"


def winners(rows: DataFrame, order: DataFrame, target: str,
            order_col: str = "load_order") -> DataFrame:
    """Per target key, the incoming row of the latest document in processing order.

    ``rows`` holds each accepted document's distinct rows (one per key); ``order`` has
    ``file_name`` and ``order_col`` (any comparable type). Winner selection is a partial
    aggregation, so a key present in every document never gathers in one task. The winning
    document's order value is kept as ``__order``.
    """
    return latest_rows(
        rows.join(order.select("file_name", F.col(order_col).alias("__order")), "file_name"), target)


def latest_rows(ranked: DataFrame, target: str) -> DataFrame:
    """``winners`` of rows that already carry their document's order as ``__order``."""
    keys = list(TARGET_KEYS[target])
    cols = [c for c in column_names(TARGET_COLUMNS[target]) if c not in keys]
    best = ranked.groupBy(*keys).agg(
        F.max_by(F.struct(*cols, "__order"), F.col("__order")).alias("__w"))
    return best.select(*keys, *[F.col("__w")[c].alias(c) for c in cols],
                       F.col("__w")["__order"].alias("__order"))


def upsert(target: DataFrame, incoming: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str], insert_only_cols: Sequence[str],
           columns: Sequence[str], newer: Column | None = None) -> DataFrame:
    """Merge ``incoming`` (one row per key) into ``target`` on ``keys`` with NULLs equal.

    Matched target rows (all of them, when the target holds a key twice) take
    ``update_cols`` from incoming, NULLs included, and keep everything else; new keys are
    inserted whole; target rows without an incoming key stay as they are. ``newer``, an
    expression over the joined columns, can veto updates of matched rows.
    """
    extra_t = [c for c in target.columns if c.startswith("__") and c not in columns]
    extra_i = [c for c in incoming.columns if c.startswith("__") and c not in columns]
    t = target.select(*columns, *extra_t, F.lit(True).alias("__in_target"))
    i = incoming.select(*columns, *extra_i, F.lit(True).alias("__incoming"))
    joined = join_on_key(t, i, keys, "full", suffixes=("__t", "__i"))
    in_target = F.col("__in_target").isNotNull()
    takes_incoming = F.col("__incoming").isNotNull()
    if newer is not None:
        takes_incoming = takes_incoming & (~in_target | F.coalesce(newer, F.lit(True)))
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(takes_incoming, F.col(f"{c}__i")).otherwise(F.col(f"{c}__t")).alias(c))
        elif c in insert_only_cols:
            out.append(F.when(in_target, F.col(f"{c}__t")).otherwise(F.col(f"{c}__i")).alias(c))
        else:
            raise ValueError(f"column {c} is neither key, updated nor insert-only")
    return joined.select(*out)


def merge_target(target_table: DataFrame, winning: DataFrame, target: str,
                 load_date=None, keep_order: bool = False) -> DataFrame:
    """Apply winning incoming rows to a stored target with that target's update rules.

    With ``keep_order`` the result carries ``WRITTEN_BY``, the order of the document that wrote
    each row, and a stored row written by a document that sorts after the incoming one is left
    as it is. Documents may then arrive in any order and still end where processing order says.
    Rows that no merge has written yet have no order and give way.
    """
    columns = column_names(TARGET_COLUMNS[target])
    keys = TARGET_KEYS[target]
    date = load_date_column(load_date)
    if target == "sales":
        update = ("filename", "last_updated_date")
        insert_only = [c for c in columns if c not in keys and c not in update]
    else:
        insert_only = ("created_date",)
        update = [c for c in columns if c not in keys and c not in insert_only]
    stamp = LOAD_DATE_COLUMNS[target][1]
    incoming = winning.withColumns({"created_date": date, stamp: date})
    newer = None
    if keep_order:
        incoming = incoming.withColumn(WRITTEN_BY, F.col("__order"))
        if WRITTEN_BY not in target_table.columns:
            order_type = incoming.schema[WRITTEN_BY].dataType
            target_table = target_table.withColumn(WRITTEN_BY, F.lit(None).cast(order_type))
        columns, update = [*columns, WRITTEN_BY], [*update, WRITTEN_BY]
        newer = F.col(f"{WRITTEN_BY}__i") >= F.col(f"{WRITTEN_BY}__t")
    return upsert(target_table, incoming, keys, update, insert_only, columns, newer)


def accepted_rows(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    return rows.join(rejected.select("file_name"), "file_name", "left_anti")


def upsert_target(feed: DataFrame, target_table: DataFrame, target: str, order: DataFrame,
                  load_date=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge every accepted document's rows of one target into the stored target."""
    rows = incoming_rows(feed, load_date, rules, (target,)).accepted(target)
    return merge_target(target_table, winners(rows, order, target), target, load_date)


def incoming_material_winners(feed: DataFrame, order: DataFrame, load_date=None,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    rows = incoming_rows(feed, load_date, rules, ("material",)).accepted("material")
    return winners(rows, order, "material")


COMPARED_EXCLUDED = ("filename", "created_date", "updateddate")


def material_target_changes(target_table: DataFrame, winning: DataFrame) -> DataFrame:
    """Per key in the target or incoming: insert, keep, update or unchanged, and which
    compared columns change (sorted by name)."""
    keys = list(MATERIAL_KEY)
    compared = sorted(c for c in column_names(MATERIAL_TARGET_COLUMNS)
                      if c not in keys and c not in COMPARED_EXCLUDED)
    t = target_table.select(*keys, *compared, F.lit(True).alias("__t"))
    i = winning.select(*keys, *compared, F.lit(True).alias("__i"))
    j = join_on_key(t, i, keys, "full", suffixes=("__old", "__new"))
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"{c}__old").eqNullSafe(F.col(f"{c}__new")), F.lit(c)) for c in compared]))
    action = (F.when(F.col("__t").isNull(), F.lit("insert"))
              .when(F.col("__i").isNull(), F.lit("keep"))
              .when(F.size(diffs) > 0, F.lit("update"))
              .otherwise(F.lit("unchanged")))
    return j.select(*keys, action.alias("action"),
                    F.when(action == "update", diffs)
                    .otherwise(F.array().cast("array<string>")).alias("changed"))


def stale_target_materials(target_table: DataFrame, accepted_material_rows: DataFrame) -> DataFrame:
    """Stored materials that no accepted document mentions; merges leave them untouched."""
    keys = list(MATERIAL_KEY)
    return anti_join_on_key(target_table, accepted_material_rows.select(*keys), keys).select(
        *keys, "filename", "updateddate")


def curation_flags_reset(target_table: DataFrame, winning: DataFrame) -> DataFrame:
    """Stored materials with a hand-set curation flag that the next merge overwrites."""
    keys = list(MATERIAL_KEY)
    flags = ("hybridvalue", "approvedformanualexclusion", "businessownerapproved")
    flagged = target_table.filter(reduce(lambda a, b: a | b,
                                         [F.col(f).isNotNull() for f in flags]))
    return semi_join_on_key(flagged, winning, keys).select(*keys, *flags)


def target_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys held by more than one row in each stored target, with row and distinct counts."""
    out = []
    for target, table in tables.items():
        keys = list(TARGET_KEYS[target])
        whole = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = whole.groupBy(*keys).agg(
            F.sum("__copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        out.append(per_key.filter(F.col("rows") > 1).select(
            F.lit(target).alias("target"), key_array(keys).alias("key"), "rows",
            "distinct_rows"))
    return reduce(lambda a, b: a.unionByName(b), out)

