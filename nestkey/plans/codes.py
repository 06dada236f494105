"""Codes in the material feed: their current texts, and materials lost to how codes are spelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkey.functions.values import blank_to_null
from nestkey.operators.nested import CARRY
from nestkey.operators.ordering import file_processing_order
from nestkey.operators.relational import join_on_key
from nestkey.operators.rules import DEFAULT_RULES, RULE_FIELDS, Rules, eligibility_rule, sent_code
from nestkey.plans.curated import keeps_characteristic, keeps_class, keeps_language

# Code field -> field with its text.
CODE_TEXTS = {
    "generalData.materialGroup": "generalData.materialGroupDescription",
    **{f"generalData.productHierarchyLevel{n}": f"generalData.productHierarchyLevel{n}Text"
       for n in range(1, 7)},
    "attributes.brandCode": "attributes.brandName",
    "attributes.cropCode": "attributes.cropName",
}


def code_texts(feed: DataFrame) -> DataFrame:
    """Every code with its text in the last document that gives one, that document, and how many
    texts and documents it ever had. Within a document the text of most records wins.

    Documents go by their number in processing order and fields by their position, as their names
    would be most of what is sorted; the few results get the names back.
    """
    order = file_processing_order(feed).select("file_name", "load_order")
    pairs = F.array(*[F.struct(F.lit(at).cast("tinyint").alias("at"), F.col(code).alias("code"),
                               blank_to_null(F.col(text)).alias("text"))
                      for at, (code, text) in enumerate(CODE_TEXTS.items())])
    coded = feed.select("file_name", F.filter(pairs, lambda p: p["code"] != "").alias("pairs"))
    sent = (coded.join(order, "file_name").select("load_order", F.explode("pairs").alias("p"))
            .select("load_order", "p.*").groupBy("at", "code", "load_order", "text")
            .agg(F.count(F.lit(1)).alias("records")))
    rank = F.when(F.col("text").isNotNull(), F.struct(-F.col("records"), F.col("text")))
    per_document = sent.groupBy("at", "code", "load_order").agg(F.min_by("text", rank).alias("text"))
    last = per_document.groupBy("at", "code").agg(
        F.max_by(F.struct("text", "load_order"),
                 F.when(F.col("text").isNotNull(), F.col("load_order"))).alias("last"),
        F.count(F.lit(1)).alias("documents"))
    texts = sent.groupBy("at", "code").agg(F.count_distinct("text").alias("texts"))
    fields = F.array(*[F.lit(code.split(".")[-1]) for code in CODE_TEXTS])
    return (last.join(texts, ["at", "code"]).withColumn("load_order", F.col("last.load_order"))
            .join(order, "load_order", "left").select(
                fields[F.col("at")].alias("field"), "code", "last.text",
                F.col("file_name").alias("text_file"), "texts", "documents"))


def clean_code(code: Column) -> Column:
    """A code in upper case, without white space at either end."""
    return F.upper(F.regexp_replace(code, r"(?U)^\s+|\s+\z", ""))


def spelling_losses(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Materials of a document that reach curated staging only as sent ('lost' once codes are clean)
    or only with clean codes ('gained'), and each code that alone makes the difference.

    A material survives if it has an eligible record, a kept class, a kept characteristic and a kept
    description, in any of its records. All spellings are tested in one pass over the feed.
    """
    def eligible(cleaned: tuple[str, ...]) -> Column:
        return eligibility_rule(
            rules, lambda f: clean_code(sent_code(f)) if f in cleaned else sent_code(f)).isNotNull()

    def renamed(element: Column, field: str) -> Column:
        return element.withField(field, clean_code(element[field]))

    header_codes = ("source", *RULE_FIELDS)
    classes = F.array_compact("classifications")
    characteristics = F.array_compact(F.flatten(F.transform(
        classes, lambda c: F.coalesce(c["characteristics"], F.array()))))
    descriptions = F.array_compact("materialDescriptions")
    # Part that a code takes effect in -> the part as sent, and with clean codes.
    parts = {
        "clsfic_name": (F.exists(classes, lambda c: keeps_class(c, rules)),
                        F.exists(classes, lambda c: keeps_class(renamed(c, "name"), rules))),
        "clsfic_char_name": (
            F.exists(characteristics, lambda c: keeps_characteristic(c, rules)),
            F.exists(characteristics, lambda c: keeps_characteristic(renamed(c, "name"), rules))),
        "language": (F.exists(descriptions, lambda d: keeps_language(d, rules)),
                     F.exists(descriptions, lambda d: keeps_language(renamed(d, "language"), rules))),
        "header": (eligible(()), eligible(header_codes)),
    }
    tests = {f"{name}_{state}": test for name, pair in parts.items()
             for state, test in zip(("sent", "clean"), pair)}
    tests |= {f"header_{f}": eligible((f,)) for f in header_codes}
    found = feed.groupBy(*CARRY).agg(*[
        F.bool_or(F.coalesce(test, F.lit(False))).alias(name) for name, test in tests.items()])

    def survives(**states: str) -> Column:
        kept = F.lit(True)
        for part in parts:
            kept = kept & F.col(f"{part}_{states.get(part, 'sent')}")
        return kept

    alone = {f: survives(header=f) for f in header_codes}
    alone |= {f: survives(**{f: "clean"}) for f in parts if f != "header"}
    as_sent, clean = survives(), survives(**dict.fromkeys(parts, "clean"))
    fields = F.array_compact(F.array(*[F.when(alone[f] != as_sent, F.lit(f)) for f in sorted(alone)]))
    return found.where(as_sent != clean).select(
        *CARRY, F.when(clean, "gained").otherwise("lost").alias("change"), fields.alias("fields"))
