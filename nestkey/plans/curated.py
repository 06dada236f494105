"""The curated load: eligible materials crossed with their kept children, in staging layout.

Children of a material pool over all records of its key K within one document, never across
documents, so every join is on (document, K) with NULLs equal. Filters stay on their own side
of each join: classes, characteristics, organisations and chains are filtered before they
meet, descriptions are kept only in the exact language, and units are optional.

Plan shape: the child frames are narrow projections of the feed (generators, no shuffle). The
joins are sort-merge or broadcast joins on the same key expressions, so the growing left side
is shuffled once and later joins only move the child side. Row-count questions (survivors,
fan-out) are answered from per-key counts, without building the product.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkey.functions.predicates import is_in
from nestkey.functions.values import blank_to_null, blanks_to_null, blanks_to_null_except
from nestkey.operators import nested
from nestkey.operators.nested import CARRY, leaf
from nestkey.operators.relational import anti_join_on_key, join_on_key, semi_join_on_key
from nestkey.operators.rules import (
    DEFAULT_RULES, Rules, chain_condition, characteristic_condition, class_condition,
    eligibility_rule, eligible_records, language_condition, sales_org_condition)
from nestkey.operators.spread import NUMBER, heavy_keys, numbered_rows, spread_join
from nestkey.schema import (
    CLASS_PAIR_COLUMNS, CURATION_FLAGS, HEADER_COLUMNS, STAGING_COLUMNS, UNIT_COLUMNS)
from nestkey.session import scratch_dir
from nestkey.sources.snapshot import overwrite_table

DOC_KEY = list(CARRY)


def keeps_class(c: Column, rules: Rules) -> Column:
    """Whether the curated load keeps a class, given as its struct."""
    return (F.coalesce(c["name"].isin(list(rules.class_names)), F.lit(False))
            & ~c["type"].eqNullSafe("") & ~c["status"].eqNullSafe(""))


def keeps_characteristic(c: Column, rules: Rules) -> Column:
    """Whether the curated load keeps a characteristic, given as its struct."""
    return (F.coalesce(c["name"].isin(list(rules.characteristic_names)), F.lit(False))
            & ~c["description"].eqNullSafe(""))


def keeps_language(d: Column, rules: Rules) -> Column:
    """Whether a description, given as its struct, has exactly the configured language."""
    return F.coalesce(d["language"] == F.lit(rules.description_language), F.lit(False))


def keeps_chain(c: Column, rules: Rules) -> Column:
    """Whether the curated load keeps a distribution chain, given as its struct."""
    return (is_in(c["distributionChannel"], rules.distribution_channels)
            & ~c["materialGroupFive"].eqNullSafe(""))


def class_characteristic_pairs(feed: DataFrame) -> DataFrame:
    """Every class of K paired with every characteristic of K in the same document, whatever
    class the characteristic sits under; a class gets NULL characteristic fields when K has
    none. Repeated records multiply rows."""
    return join_on_key(nested.material_classes(feed), nested.material_characteristics(feed),
                       DOC_KEY, "left")


def curated_class_pairs(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Class pairs the curated load keeps. Filtering each side before an inner join equals
    filtering the left-joined pairs: a NULL characteristic fails the allow-list."""
    classes = nested.material_classes(feed).filter(class_condition(rules))
    chars = nested.material_characteristics(feed).filter(characteristic_condition(rules))
    return join_on_key(classes, chars, DOC_KEY, "inner")


def scoped_sales_pairs(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every organisation of K paired with every chain of K in the document, kept when both
    are in the country scope. A NULL chain fails the channel allow-list, so the pairing is an
    inner join of the two filtered sides."""
    orgs = nested.material_sales_orgs(feed).filter(sales_org_condition(rules))
    chains = nested.material_distribution_chains(feed).filter(chain_condition(rules))
    return join_on_key(orgs, chains, DOC_KEY, "inner")


def english_descriptions(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Descriptions whose language is exactly the configured one; repeats kept."""
    return nested.material_descriptions(feed).filter(language_condition("language", rules))


def eligible_headers(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible feed rows flattened to the 52 header leaves, tagged with their rule."""
    return eligible_records(feed, rules).select(
        *CARRY, *nested.header_columns(), F.col("rule"))


def eligible_english_descriptions(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each eligible record paired with each exact-language description of its K."""
    elig = eligible_records(feed, rules).select(*CARRY, "rule")
    desc = english_descriptions(feed, rules).select(
        *CARRY, F.col("description").alias("material_desc"))
    return join_on_key(elig, desc, DOC_KEY, "inner")


def _distinct_keys(df: DataFrame) -> DataFrame:
    return df.select(*DOC_KEY).distinct()


def survivor_filter(df: DataFrame, feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows of ``df`` whose (document, K) has a kept class pair and an exact-language
    description. K has a kept pair exactly when it has a kept class and a kept
    characteristic, so existence is tested on those two key sets, never on their product."""
    classes = nested.material_classes(feed).filter(class_condition(rules))
    chars = nested.material_characteristics(feed).filter(characteristic_condition(rules))
    out = semi_join_on_key(df, classes, DOC_KEY)
    out = semi_join_on_key(out, chars, DOC_KEY)
    return semi_join_on_key(out, english_descriptions(feed, rules), DOC_KEY)


def surviving_materials(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(document, K) that reach curated staging: an eligible record, at least one kept class
    pair and at least one exact-language description."""
    elig = _distinct_keys(eligible_records(feed, rules).select(*CARRY))
    return survivor_filter(elig, feed, rules)


def _fields_of(element: Column, *names: str) -> list[Column]:
    return [element[n].alias(n) for n in names]


def surviving_records(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The feed's records of every (document, K) that reaches curated staging, in the feed's layout
    but with only the columns and list elements that curated staging takes from them.

    Curated staging and the target rows are the same built from these records as from the whole feed.
    Stored once, they spare each step another pass over all nested lists of the feed.
    """
    classes = F.transform(F.array_compact("classifications"), lambda c: F.struct(
        *_fields_of(c, "name", "type", "status"),
        F.filter(c["characteristics"], lambda ch: keeps_characteristic(ch, rules))
        .alias("characteristics")))
    sales = F.transform(F.array_compact("sales"), lambda s: F.struct(
        s["salesOrg"].alias("salesOrg"),
        F.transform(F.filter(s["distributionChains"], lambda c: keeps_chain(c, rules)),
                    lambda c: F.struct(*_fields_of(
                        c, "distributionChannel", "materialGroupFive", "unitOfMeasure")))
        .alias("distributionChains")))
    eligible = eligibility_rule(rules).isNotNull()
    # A record that is not eligible only lends its lists to the others of its K. An element that is
    # not kept itself stays if it holds kept ones, which pool over K too.
    records = feed.select(
        *DOC_KEY, *[F.when(eligible, F.col(c)).alias(c)
                    for c in ("generalData", "dimensions", "groupData", "attributes")],
        "unitsOfMeasure",
        F.filter(classes, lambda c: keeps_class(c, rules) | (element_count(c["characteristics"]) > 0))
        .alias("classifications"),
        F.filter(sales, lambda s: is_in(s["salesOrg"], rules.sales_orgs)
                 | (element_count(s["distributionChains"]) > 0)).alias("sales"),
        F.filter("materialDescriptions", lambda d: keeps_language(d, rules))
        .alias("materialDescriptions"))
    needed = {
        "record": eligible,
        "class": F.exists("classifications", lambda c: keeps_class(c, rules)),
        "characteristic": F.exists("classifications", lambda c: F.exists(
            c["characteristics"], lambda ch: keeps_characteristic(ch, rules))),
        "description": F.exists("materialDescriptions", lambda d: keeps_language(d, rules))}
    found = (feed.select(*DOC_KEY, *[F.coalesce(test, F.lit(False)).alias(n) for n, test in needed.items()])
             .groupBy(*DOC_KEY).agg(*[F.bool_or(n).alias(n) for n in needed]))
    return semi_join_on_key(records, found.where(" AND ".join(needed)), DOC_KEY)


def finish_staging(rows: DataFrame, rules: Rules = DEFAULT_RULES,
                   sales_text: Column | None = None,
                   sales_language: Column | None = None) -> DataFrame:
    """Add the constant and lineage columns and fix the 86-column layout.

    Every ``''`` becomes NULL at the end, as a CSV hand-off to the staging table does.
    """
    null = F.lit(None).cast("string")
    rows = rows.withColumns({
        "sales_text": null if sales_text is None else sales_text,
        "sales_language": null if sales_language is None else sales_language,
        **{flag: null for flag in CURATION_FLAGS},
        "filename": F.col("file_name"),
        "country_code": F.lit(rules.country_code),
    })
    return blanks_to_null(rows, STAGING_COLUMNS)


def element_count(array: Column) -> Column:
    """How many elements other than NULL an array has; 0 for a NULL array."""
    return F.coalesce(F.size(F.array_compact(array)), F.lit(0))


def inner_elements(array: str, field: str) -> Column:
    """The elements of the lists that the elements of ``array`` hold in ``field``."""
    return F.flatten(F.transform(F.array_compact(array), lambda e: F.coalesce(e[field], F.array())))


def _heavy_materials(feed: DataFrame, rules: Rules, limit: int) -> DataFrame:
    """(document, K) that would bring more than ``limit`` staging rows."""
    def kept(array: Column, test) -> Column:
        return F.size(F.filter(F.array_compact(array), test))

    return heavy_keys(feed, DOC_KEY, [
        eligibility_rule(rules).isNotNull().cast("int"),
        kept(F.col("classifications"), lambda c: keeps_class(c, rules)),
        kept(inner_elements("classifications", "characteristics"),
             lambda c: keeps_characteristic(c, rules)),
        kept(F.col("materialDescriptions"), lambda d: keeps_language(d, rules)),
        kept(F.col("sales"), lambda s: is_in(s["salesOrg"], rules.sales_orgs)),
        kept(inner_elements("sales", "distributionChains"),
             lambda c: is_in(c["distributionChannel"], rules.distribution_channels)),
        element_count(F.col("unitsOfMeasure"))], limit)


def split_heavy(feed: DataFrame, heavy: DataFrame, label: str) -> tuple[DataFrame, DataFrame | None]:
    """``feed`` without the records of heavy (document, K), and those records, None without any."""
    heavy = overwrite_table(heavy, f"{scratch_dir(feed.sparkSession, label)}/heavy")
    if heavy.isEmpty():
        return feed, None
    return anti_join_on_key(feed, heavy, DOC_KEY), semi_join_on_key(feed, heavy, DOC_KEY)


def _staging_product(feed: DataFrame, rules: Rules, join: Callable[..., DataFrame],
                     side: Callable[[DataFrame], DataFrame],
                     first: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Eligible headers joined with their kept children by ``join``; ``side`` prepares each input,
    and ``first`` the headers before the joins.

    Inner joins (class pairs, descriptions) come first so the product only grows for
    survivors; sales and units are left joins, giving NULL parts when K has none. What an input
    brings travels in one struct, so a joined row copies a few values instead of one per column.
    """
    classes = side(nested.material_classes(feed).filter(class_condition(rules)))
    chars = side(nested.material_characteristics(feed).filter(characteristic_condition(rules)))
    desc = side(english_descriptions(feed, rules).select(
        *CARRY, F.col("description").alias("material_desc"),
        F.col("language").alias("material_language")))
    orgs = side(nested.material_sales_orgs(feed).filter(sales_org_condition(rules)))
    chains = side(nested.material_distribution_chains(feed).filter(chain_condition(rules))
                  .withColumnRenamed("unitOfMeasure", "sales_uom"))
    parts = [(side(eligible_headers(feed, rules).drop("rule")), ""),
             (join(classes, chars, DOC_KEY, "inner"), "inner"),
             (desc, "inner"),
             (join(orgs, chains, DOC_KEY, "inner"), "left"),
             (side(nested.material_units(feed)), "left")]
    rows, fields = None, []
    for i, (part, how) in enumerate(parts):
        name, inner = f"__part_{i}", [c for c in part.columns if c not in (*DOC_KEY, NUMBER)]
        fields += [F.col(name)[c].alias(c) for c in inner]
        part = part.select(F.struct(*DOC_KEY).alias("__key"), F.struct(*inner).alias(name),
                           *[c for c in part.columns if c == NUMBER])
        rows = first(part) if rows is None else join(rows, part, ["__key"], how)
    return rows.select("__key.*", *fields, *[c for c in rows.columns if c == NUMBER])


def _evenly_dealt(rows: DataFrame) -> DataFrame:
    """Rows dealt by ``__key`` to as many tasks as shuffles are set to.

    Adaptive execution would merge them by the size of the inputs, which is a small part of what
    the joins build from them, and leave a few long tasks.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "__key")


def _join_on_struct(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on struct columns or on the parts of the key, NULL parts equal."""
    return left.join(right, keys, how) if keys == ["__key"] else join_on_key(left, right, keys, how)


# Staging rows of one (document, K) that one task may build.
ROWS_PER_TASK = 1_000_000


def _staged_rows(feed: DataFrame, rules: Rules, rows_per_task: int,
                 text: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The joined staging rows, with ``file_name`` for lineage; ``text`` prepares the texts of each
    input. A (document, K) that would bring more than ``rows_per_task`` rows is spread over tasks."""
    usual, heavy = split_heavy(feed, _heavy_materials(feed, rules, rows_per_task), "curated-staging")
    rows = _staging_product(usual, rules, _join_on_struct, text, _evenly_dealt)
    if heavy is not None:
        # Stored, so that a task run again numbers its rows as before.
        heavy = overwrite_table(heavy, f"{scratch_dir(feed.sparkSession, 'heavy-materials')}/records")
        rows = rows.unionByName(_staging_product(
            heavy, rules, spread_join, lambda df: text(numbered_rows(df))).drop(NUMBER))
    null = F.lit(None).cast("string")
    return rows.withColumns({"sales_text": null, "sales_language": null, "filename": F.col("file_name"),
                             "country_code": F.lit(rules.country_code)})


def curated_staging_raw(feed: DataFrame, rules: Rules = DEFAULT_RULES,
                        rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Curated staging rows before blanks become NULL, with ``file_name`` kept for lineage."""
    rows = _staged_rows(feed, rules, rows_per_task, lambda df: df)
    return (rows.withColumns({flag: F.lit("") for flag in CURATION_FLAGS})
            .select("file_name", *STAGING_COLUMNS))


def curated_staging_rows(feed: DataFrame, rules: Rules = DEFAULT_RULES,
                         rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The 86 staging columns of the curated load; '' becomes NULL, repeats are kept.

    Blanks are replaced in the inputs of the joins, except in the key, where '' and NULL differ.
    """
    rows = _staged_rows(feed, rules, rows_per_task,
                        lambda df: blanks_to_null_except(df, [*DOC_KEY, NUMBER]))
    rows = rows.withColumns({flag: F.lit(None).cast("string") for flag in CURATION_FLAGS})
    shown_key = {*DOC_KEY, "filename"}
    return rows.select(*[blank_to_null(c).alias(c) if c in shown_key else c for c in STAGING_COLUMNS])


def _counts(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*DOC_KEY).agg(F.count(F.lit(1)).alias(name))


def staging_fanout_per_material(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per surviving (document, K): the factors of its staging row count and the count.

    staging_rows = records x class_pairs x max(1, sales_pairs) x en_descriptions x
    max(1, units), which is how the joins multiply; computed from per-key counts, so a
    material with a huge fan-out never materialises its rows here.
    """
    recs = _counts(eligible_records(feed, rules).select(*CARRY), "records")
    pairs = _counts(curated_class_pairs(feed, rules), "class_pairs")
    desc = _counts(english_descriptions(feed, rules), "en_descriptions")
    sales = _counts(scoped_sales_pairs(feed, rules), "sales_pairs")
    units = _counts(nested.material_units(feed), "units")
    out = join_on_key(recs, pairs, DOC_KEY, "inner")
    out = join_on_key(out, desc, DOC_KEY, "inner")
    out = join_on_key(out, sales, DOC_KEY, "left")
    out = join_on_key(out, units, DOC_KEY, "left")
    out = out.fillna(0, subset=["sales_pairs", "units"])
    product = (F.col("records") * F.col("class_pairs") * F.greatest(F.col("sales_pairs"), F.lit(1))
               * F.col("en_descriptions") * F.greatest(F.col("units"), F.lit(1)))
    return out.select(*DOC_KEY, "records", "class_pairs", "sales_pairs", "en_descriptions",
                      "units", product.cast("bigint").alias("staging_rows"))


def staging_rows_per_document(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Curated staging rows per document, summed from the per-key fan-out."""
    return (staging_fanout_per_material(feed, rules).groupBy("file_name")
            .agg(F.sum("staging_rows").cast("bigint").alias("staging_rows")))


def missing_english_descriptions(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible (document, K) without an exact-language description, with the languages
    their descriptions do carry (distinct, non-NULL, sorted by code point)."""
    elig = _distinct_keys(eligible_records(feed, rules).select(*CARRY))
    desc = nested.material_descriptions(feed)
    langs = desc.groupBy(*DOC_KEY).agg(
        F.array_sort(F.collect_set("language")).alias("languages"),
        F.max(language_condition("language", rules).cast("int")).alias("_has"))
    out = join_on_key(elig, langs, DOC_KEY, "left")
    return (out.filter(F.coalesce(F.col("_has"), F.lit(0)) == 0)
            .select(*DOC_KEY, F.coalesce(F.col("languages"), F.array().cast("array<string>"))
                    .alias("languages")))


def spurious_class_pairs(feed: DataFrame) -> DataFrame:
    """Per (document, K) with a class: pairs made on the key alone versus pairs from real
    nesting. Key-only pairs are class occurrences x max(1, characteristic occurrences) over
    K's records; parent pairs are, per class, max(1, its characteristics). Both come from
    per-record counts, so no pair is built."""
    def chars_of(c: Column) -> Column:
        chars = c["characteristics"]
        return F.when(chars.isNull(), F.lit(0)).otherwise(F.size(F.array_compact(chars)))

    classes = F.array_compact("classifications")
    per_record = feed.select(
        *CARRY,
        F.coalesce(F.size(classes), F.lit(0)).cast("bigint").alias("classes"),
        F.coalesce(F.aggregate(classes, F.lit(0).cast("bigint"),
                               lambda acc, c: acc + chars_of(c)), F.lit(0)).alias("chars"),
        F.coalesce(F.aggregate(classes, F.lit(0).cast("bigint"),
                               lambda acc, c: acc + F.greatest(chars_of(c), F.lit(1))),
                   F.lit(0)).alias("parent_pairs"))
    per_key = per_record.groupBy(*DOC_KEY).agg(
        F.sum("classes").alias("classes"), F.sum("chars").alias("chars"),
        F.sum("parent_pairs").alias("parent_pairs"))
    key_only = F.col("classes") * F.greatest(F.col("chars"), F.lit(1))
    return (per_key.filter(F.col("classes") > 0)
            .select(*DOC_KEY, key_only.cast("bigint").alias("key_only_pairs"),
                    F.col("parent_pairs").cast("bigint"),
                    F.greatest(key_only - F.col("parent_pairs"), F.lit(0)).cast("bigint")
                    .alias("spurious_pairs")))


def _staged_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*[c.alias(n) for n, c in fields.items()])


def _or_empty(arr: Column) -> Column:
    return F.when(arr.isNull(), F.array()).otherwise(arr)


def parent_linked_staging_rows(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Curated staging rows where every child comes from the eligible record's own nesting.

    Each record's kept class pairs, kept sales parts (organisation, chain, text) and
    exact-language descriptions are built as arrays with higher-order functions, then
    exploded; so the whole plan is narrow (no join, no shuffle) and scales with the feed.
    """
    rec = eligible_records(feed, rules)
    pairs = F.flatten(F.transform(
        F.filter(_or_empty(F.array_compact("classifications")), lambda c: keeps_class(c, rules)),
        lambda c: F.transform(
            F.filter(_or_empty(F.array_compact(c["characteristics"])),
                     lambda ch: keeps_characteristic(ch, rules)),
            lambda ch: _staged_struct({
                "clsfic_name": c["name"], "clsfic_type": c["type"], "clsfic_status": c["status"],
                "clsfic_char_name": ch["name"], "clsfic_char_value": ch["value"],
                "clsfic_char_desc": ch["description"]}))))

    def keep_chain(d: Column) -> Column:
        return (F.coalesce(d["distributionChannel"].isin(list(rules.distribution_channels)),
                           F.lit(False))
                & ~d["materialGroupFive"].eqNullSafe(""))

    def texts_or_one_null(d: Column) -> Column:
        texts = F.array_compact(d["salesTexts"])
        return F.when(F.coalesce(F.size(texts), F.lit(0)) > 0, texts).otherwise(F.array(F.lit(None)))

    org_ok = lambda s: F.coalesce(s["salesOrg"].isin(list(rules.sales_orgs)), F.lit(False))
    sales_parts = F.flatten(F.transform(
        F.filter(_or_empty(F.array_compact("sales")), org_ok),
        lambda s: F.flatten(F.transform(
            F.filter(_or_empty(F.array_compact(s["distributionChains"])), keep_chain),
            lambda d: F.transform(texts_or_one_null(d), lambda t: _staged_struct({
                "salesOrg": s["salesOrg"], "distributionChannel": d["distributionChannel"],
                "materialGroupFive": d["materialGroupFive"], "sales_uom": d["unitOfMeasure"],
                "sales_text": t["text"], "sales_language": t["language"]}))))))

    en = F.filter(F.array_compact("materialDescriptions"), lambda d: keeps_language(d, rules))
    rows = rec.select(
        *CARRY, *nested.header_columns(),
        F.explode(pairs).alias("_p"), F.col("materialDescriptions"), F.col("sales"),
        F.col("unitsOfMeasure"))
    rows = rows.select("*", F.explode(en).alias("_d")).drop("materialDescriptions")
    rows = rows.select("*", F.explode_outer(sales_parts).alias("_s")).drop("sales")
    rows = rows.select("*", F.explode_outer(F.array_compact("unitsOfMeasure")).alias("_u"))
    rows = rows.select(
        *CARRY, *HEADER_COLUMNS,
        *[F.col("_p")[c].alias(c) for c in CLASS_PAIR_COLUMNS],
        *[F.col("_s")[c].alias(c) for c in ("salesOrg", "distributionChannel",
                                              "materialGroupFive", "sales_uom")],
        F.col("_s")["sales_text"].alias("_text"), F.col("_s")["sales_language"].alias("_lang"),
        F.col("_d")["description"].alias("material_desc"),
        F.col("_d")["language"].alias("material_language"),
        *[leaf(p, F.col("_u")).alias(n) for n, p in nested.UNIT_FIELDS.items()])
    return finish_staging(rows, rules, sales_text=F.col("_text"), sales_language=F.col("_lang"))


__all__ = [
    "class_characteristic_pairs", "curated_class_pairs", "scoped_sales_pairs",
    "english_descriptions", "eligible_headers", "eligible_english_descriptions",
    "surviving_materials", "curated_staging_raw", "curated_staging_rows",
    "staging_fanout_per_material", "staging_rows_per_document", "missing_english_descriptions",
    "spurious_class_pairs", "parent_linked_staging_rows", "finish_staging", "UNIT_COLUMNS",
]
