"""Data-quality profiles of the feed: fill rates, code cardinalities, fan-out, repeats.

These answer the questions a load team asks before and after a run: which fields arrive empty
or padded, how many distinct codes a lookup must hold, how skewed the child lists are, and
which documents repeat or contradict a material. All are aggregations with map-side partial
aggregation; wide per-field profiles unpivot first so one shuffle covers every field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkey.functions.values import is_bad_date, parse_date
from nestkey.operators import nested
from nestkey.operators.nested import CARRY
from nestkey.operators.ordering import file_processing_order
from nestkey.operators.relational import join_on_key
from nestkey.operators.rules import DEFAULT_RULES, Rules, eligibility_rule, eligible_records
from nestkey.schema import DOC, HEADER_COLUMNS, KEY

DOC_KEY = list(CARRY)


def field_fill_rates(feed: DataFrame) -> DataFrame:
    """Per (source, header field): rows, NULLs, exact '', values padded with an outer space,
    and the exact text 'NULL'. Source is taken as sent; NULL is its own group."""
    headers = nested.material_headers(feed)
    long = headers.select("source", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in HEADER_COLUMNS
    ])).alias("f")).select("source", "f.field", "f.value")
    v = F.col("value")
    return long.groupBy("source", "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v == "").alias("blanks"),
        F.count_if((v != "") & (v.startswith(" ") | v.endswith(" "))).alias("padded"),
        F.count_if(v == "NULL").alias("null_text"),
    )


def approx_distinct_codes(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of the main code fields over every occurrence.

    HyperLogLog++ sketches merge map-side, so the estimate costs one small shuffle.
    """
    g = F.col("generalData")
    header_fields = {
        "materialNumber": F.col("materialNumber"),
        "materialType": g["materialType"], "materialGroup": g["materialGroup"],
        "crossPlantMaterialStatus": g["crossPlantMaterialStatus"],
        "baseUnitOfMeasure": g["baseUnitOfMeasure"],
        "productHierarchyLevel5": g["productHierarchyLevel5"], "division": g["division"],
    }
    head = feed.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), c.alias("value")) for n, c in header_fields.items()
    ])).alias("f")).select("f.field", "f.value")
    orgs = nested.material_sales_orgs(feed).select(
        F.lit("salesOrg").alias("field"), F.col("salesOrg").alias("value"))
    chains = nested.material_distribution_chains(feed).select(
        F.lit("distributionChannel").alias("field"), F.col("distributionChannel").alias("value"))
    units = nested.material_units(feed).select(
        F.lit("alternateUnitOfMeasure").alias("field"),
        F.col("alternateUnitOfMeasure").alias("value"))
    values = head.unionByName(orgs).unionByName(chains).unionByName(units)
    return values.groupBy("field").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"))


COLLECTIONS = ("classes", "characteristics", "sales_orgs", "chains", "sales_texts",
               "descriptions", "units")


def approx_child_count_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 and the exact max of children per record per collection."""
    counts = nested.nested_child_counts(feed)
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("collection"), F.col(c).alias("n")) for c in COLLECTIONS
    ])).alias("c")).select("c.collection", "c.n")
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return long.groupBy("collection").agg(q.alias("q"), F.max("n").alias("max")).select(
        "collection", F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max").cast("bigint"))


HEADER_MEASURES = ("dim_weightNet", "dim_weightGross", "dim_volume",
                   "quantityPerShippingUnit", "stackingFactor")
UNIT_MEASURES = ("conversionFactor", "uom_volume", "grossweight")


def measure_token_audit(feed: DataFrame) -> DataFrame:
    """How each numeric field is written: whole, point decimal, comma decimal, '', NULL or
    other text a numeric column would reject."""
    headers = nested.material_headers(feed)
    units = nested.material_units(feed)

    def long(df: DataFrame, fields) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields
        ])).alias("m")).select("m.field", "m.value")

    values = long(headers, HEADER_MEASURES).unionByName(long(units, UNIT_MEASURES))
    v = F.col("value")
    whole = v.rlike(r"^-?[0-9]+\z")
    decimal = v.rlike(r"^-?[0-9]+\.[0-9]+\z")
    comma = v.rlike(r"^-?[0-9]+,[0-9]+\z")
    return values.groupBy("field").agg(
        F.count_if(whole).alias("whole"), F.count_if(decimal).alias("decimal"),
        F.count_if(comma).alias("comma"), F.count_if(v == "").alias("blank"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v.isNotNull() & (v != "") & ~whole & ~decimal & ~comma).alias("other"))


def material_record_dates(feed: DataFrame) -> DataFrame:
    """Create and change dates of every record, parsed from their mixed text formats."""
    g = F.col("generalData")
    created, changed = g["materialRecordCreateDate"], g["materialRecordChangedDate"]
    return feed.select(
        *CARRY, created.alias("create_text"), changed.alias("change_text"),
        parse_date(created).alias("create_date"), parse_date(changed).alias("change_date"),
        (~is_bad_date(created) & ~is_bad_date(changed)).alias("parse_ok"))


def _whole_row_counts(feed: DataFrame) -> DataFrame:
    """Distinct whole feed rows (nested values compared whole, NULLs equal) with copies."""
    return feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))


def distinct_feed_records(feed: DataFrame) -> DataFrame:
    """One row per distinct feed record with its number of identical copies; every column of
    the record is kept unchanged."""
    return _whole_row_counts(feed)


def repeated_material_records(feed: DataFrame) -> DataFrame:
    """(document, K) sent more than once: how many rows and how many distinct rows."""
    per_key = _whole_row_counts(feed).groupBy(*DOC_KEY).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    return per_key.filter(F.col("rows") >= 2)


def landing_file_manifest(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per document: landing time, records, distinct keys, exact repeats, eligible records."""
    whole = _whole_row_counts(feed).select(DOC, *KEY, "copies", "file_modified")
    per_key = whole.groupBy(*DOC_KEY).agg(F.sum("copies").alias("rows"),
                                          F.count(F.lit(1)).alias("distinct_rows"),
                                          F.min("file_modified").alias("landed"))
    per_doc = per_key.groupBy(DOC).agg(
        F.min("landed").alias("landed"),
        F.sum("rows").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated_rows"))
    eligible = (eligible_records(feed, rules).groupBy(DOC)
                .agg(F.count(F.lit(1)).cast("bigint").alias("eligible_records")))
    return (per_doc.join(eligible, DOC, "left")
            .select(DOC, "landed", "records", "distinct_keys", "repeated_rows",
                    F.coalesce("eligible_records", F.lit(0)).cast("bigint")
                    .alias("eligible_records")))


def cross_source_number_collisions(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Material numbers sent under two or more sources in one document, with the sources
    (sorted by code point) and those held by an eligible record."""
    tagged = (feed.filter(F.col("materialNumber").isNotNull() & F.col("source").isNotNull())
              .withColumn("rule", eligibility_rule(rules)))
    per_number = tagged.groupBy(DOC, "materialNumber").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_set(F.when(F.col("rule").isNotNull(), F.col("source"))))
        .alias("eligible_sources"))
    return per_number.filter(F.size("sources") >= 2)


def latest_material_records(feed: DataFrame) -> DataFrame:
    """Per K across all documents: its distinct header rows in the latest document (by
    processing order) that contains it, and in how many documents it appears."""
    order = file_processing_order(feed).select(DOC, "load_order")
    present = feed.select(DOC, *KEY).distinct().join(order, DOC)
    latest = present.groupBy(*KEY).agg(
        F.max_by(DOC, "load_order").alias(DOC),
        F.count(F.lit(1)).cast("bigint").alias("documents"))
    headers = nested.material_headers(feed)
    rows = join_on_key(headers, latest, DOC_KEY, "inner").distinct()
    return rows.select(DOC, *KEY, *HEADER_COLUMNS, "documents")
