"""What documents did to materials over time: versions, lineage, losses, conflicts, successors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkey.functions.values import blank_to_null
from nestkey.operators.nested import CARRY
from nestkey.operators.ordering import application_order, file_processing_order, in_sequence
from nestkey.operators.relational import join_on_key, key_array, semi_join_on_key, union_all
from nestkey.operators.rules import DEFAULT_RULES, Rules, eligibility_rule
from nestkey.plans.curated import keeps_characteristic, keeps_class, keeps_language
from nestkey.plans.targets import (
    LOAD_DATE_COLUMNS, MATERIAL_KEY, SALES_CODES, TARGET_COLUMNS, TARGET_KEYS, TARGETS, UOM_KEY,
    incoming_rows, parsed_columns, project_target, staged_for, winners)
from nestkey.schema import CURATION_FLAGS, column_names
from nestkey.session import scratch_dir
from nestkey.sources.snapshot import overwrite_table

SHOWN_KEYS = {"material": MATERIAL_KEY, "uom": UOM_KEY,
              "sales": ("materialnumber", "country_code", *SALES_CODES)}


def compared_columns(target: str) -> list[str]:
    """Columns that a merge overwrites, other than file name and load dates."""
    if target == "sales":
        return []
    left_out = (*TARGET_KEYS[target], "filename", *LOAD_DATE_COLUMNS[target])
    return sorted(c for c in column_names(TARGET_COLUMNS[target]) if c not in left_out)


def material_history(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every version of every material: documents in a row that agree on all its values.

    A version shows its values, first document, how many documents it spans, and from when to when
    it was valid. Rejected documents are left out. A state that comes back is a new version.
    """
    dropped = (*LOAD_DATE_COLUMNS["material"], *CURATION_FLAGS)
    rows = incoming_rows(feed, None, rules, ("material",)).accepted("material").drop(*dropped)
    state = F.struct(*[c for c in compared_columns("material") if c not in dropped])
    placed = in_sequence(rows.join(application_order(feed), "file_name"), MATERIAL_KEY,
                         "load_order", state)
    starts = placed.where((F.col("place") == 1) | ~F.col("before").eqNullSafe(state))
    starts = starts.select(*rows.columns, "load_order", F.col("place").alias("begins"),
                           F.col("total").alias("ends"))
    begun = F.struct(F.col("begins").alias("place"), F.col("load_order.sort_time").alias("time"))
    versions = in_sequence(starts, MATERIAL_KEY, "load_order", begun)
    return versions.select(
        *[c for c in rows.columns if c != "file_name"], F.col("place").cast("long").alias("version"),
        (F.coalesce(F.col("after.place"), F.col("ends") + 1) - F.col("begins")).cast("long")
        .alias("documents"),
        F.col("load_order.sort_time").alias("valid_from"), F.col("after.time").alias("valid_to"))


def _stored_values(stored: DataFrame, target: str) -> DataFrame:
    """Per key: the smallest and largest stored value of each compared column and how many rows
    have one. Enough to tell whether all rows of the key already hold a given value."""
    aggregates = [F.count(F.lit(1)).alias("__rows")]
    for c in compared_columns(target):
        aggregates += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"),
                       F.count(c).alias(f"__count_{c}")]
    return stored.groupBy(*TARGET_KEYS[target]).agg(*aggregates)


def _holds_already(c: str) -> Column:
    same = (F.col(f"__min_{c}") == F.col(c)) & (F.col(f"__max_{c}") == F.col(c))
    return F.when(F.col(c).isNull(), F.col(f"__count_{c}") == 0).otherwise(
        F.coalesce(same & (F.col(f"__count_{c}") == F.col("__rows")), F.lit(False)))


def document_lineage(feed: DataFrame, stored: dict[str, DataFrame],
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per target key, every document with a row of it in processing order, and what it did there:
    'insert', 'update' with the changed columns, or 'refresh'. Rejected documents did nothing."""
    incoming = incoming_rows(feed, None, rules)
    order = overwrite_table(file_processing_order(feed).select("file_name", "load_order"),
                            f"{scratch_dir(feed.sparkSession, 'lineage')}/order")
    out = []
    for target in TARGETS:
        columns, keys = compared_columns(target), TARGET_KEYS[target]
        rows = incoming.accepted(target).select("file_name", *keys, *columns).join(order, "file_name")
        placed = in_sequence(rows, keys, "load_order", F.struct(F.lit(1).alias("__"), *columns))
        later = placed.where("place > 1").withColumn("changed", F.array_compact(F.array(*[
            F.when(~F.col(f"before.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in columns])
            .cast("array<string>")))
        first = join_on_key(placed.where("place = 1"), _stored_values(stored[target], target), keys,
                            "left")
        first = first.withColumn("changed", F.when(F.col("__rows").isNotNull(), F.array_compact(
            F.array(*[F.when(~_holds_already(c), F.lit(c)) for c in columns]).cast("array<string>"))))
        for part in (first, later):
            out.append(part.select(
                F.lit(target).alias("target"), key_array(SHOWN_KEYS[target]).alias("key"),
                F.col("place").cast("long").alias("step"), "file_name", "load_order",
                F.when(F.col("changed").isNull(), F.lit("insert"))
                .when(F.size("changed") > 0, F.lit("update")).otherwise(F.lit("refresh"))
                .alias("action"),
                F.coalesce("changed", F.array().cast("array<string>")).alias("changed")))
    return union_all(*out)


def material_load_outcomes(feed: DataFrame, stored: DataFrame,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per document and material key sent in it: the first step that lost it, or 'current', and the
    document that the material target names for it after the load."""
    def any_of(condition: Column) -> Column:
        return F.bool_or(F.coalesce(condition, F.lit(False)))

    characteristics = F.flatten(F.transform(F.array_compact("classifications"),
                                            lambda c: F.coalesce(c["characteristics"], F.array())))
    sent = feed.groupBy(*CARRY).agg(
        any_of(eligibility_rule(rules).isNotNull()).alias("eligible"),
        any_of(F.exists(F.array_compact("classifications"), lambda c: keeps_class(c, rules)))
        .alias("classed"),
        any_of(F.exists(F.array_compact(characteristics), lambda c: keeps_characteristic(c, rules)))
        .alias("characterised"),
        any_of(F.exists(F.array_compact("materialDescriptions"), lambda d: keeps_language(d, rules)))
        .alias("described"))
    incoming = incoming_rows(feed, None, rules, ("material",))
    order = application_order(feed)
    last = winners(incoming.accepted("material"), order, "material").select(
        *MATERIAL_KEY, F.col("__order").alias("last"), F.col("filename").alias("new_file"))
    current = join_on_key(last, stored.select(*MATERIAL_KEY, F.col("filename").alias("old_file"))
                          .distinct(), MATERIAL_KEY, "full")
    current = (current.where(F.col("country_code") == rules.country_code)
               .select(F.col("materialnumber").alias("__number"), F.col("source").alias("__source"),
                       "last", F.coalesce("new_file", "old_file").alias("target_file")))
    sent = (sent.join(order, "file_name").join(incoming.rejected, "file_name", "left")
            .withColumns({"__number": blank_to_null("materialNumber"),
                          "__source": blank_to_null("source")}))
    found = join_on_key(sent, current, ("__number", "__source"), "left")
    outcome = (F.when(~F.col("eligible"), "ineligible")
               .when(~F.col("classed") | ~F.col("characterised"), "no_class_pair")
               .when(~F.col("described"), "no_english_description")
               .when(F.col("reason").isNotNull(), "document_rejected")
               .when(F.col("last") > F.col("load_order"), "superseded").otherwise("current"))
    return found.select(*CARRY, outcome.alias("outcome"), "target_file")


def rejected_document_samples(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rows for which documents are rejected, as they were sent: rows of one key side by side in
    the columns where they differ, and the texts that are no date or number."""
    conflicts = incoming_rows(feed, None, rules, ()).conflicts
    reported = conflicts.where("reason = 'key_conflict'").select("file_name", "target", "detail")
    out = []
    for target in ("material", "uom"):
        keys, columns = TARGET_KEYS[target], compared_columns(target)
        parsed = [c for c, _ in parsed_columns(target)]
        rows = project_target(staged_for(feed, target, rules), target)
        text = {c: F.col(f"__raw_{c}" if c in parsed else c) for c in columns}
        # Equal values are equal whatever their text; an unreadable text stands for itself.
        value = {c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), text[c]) for c in columns}
        rows = rows.select("file_name", key_array(keys).alias("key"),
                           F.array(*[text[c] for c in columns]).alias("texts"),
                           F.array(*[value[c] for c in columns]).alias("values"),
                           F.array(*[F.col(c).isNull() & text[c].isNotNull() if c in parsed
                                     else F.lit(False) for c in columns]).alias("bad")).distinct()
        names = F.array(*[F.lit(c) for c in columns])

        def shown(chosen: Column) -> list[Column]:
            def pick(values: Column) -> Column:
                return F.filter(F.transform(values, lambda v, i: F.struct(v.alias("v"), i.alias("i"))),
                                lambda x: F.get(chosen, x["i"]))
            return [F.transform(pick(names), lambda x: x["v"]).alias("fields"),
                    F.transform(pick(F.col("texts")), lambda x: x["v"]).alias("texts")]

        bad = rows.where(F.exists("bad", lambda b: b)).select(
            "file_name", F.lit(target).alias("target"), F.lit("bad_value").alias("reason"), "key",
            *shown(F.col("bad")))
        listed = reported.where(F.col("target") == target).select("file_name", F.col("detail").alias("key"))
        clashing = semi_join_on_key(rows, listed, ("file_name", "key"))
        at = [F.get("values", F.lit(i)) for i in range(len(columns))]
        differing = clashing.groupBy("file_name", "key").agg(F.array(*[
            ~F.min(v).eqNullSafe(F.max(v)) | F.count(v).between(1, F.count(F.lit(1)) - 1)
            for v in at]).alias("differs"))
        beside = join_on_key(clashing, differing, ("file_name", "key"), "inner").select(
            "file_name", F.lit(target).alias("target"), F.lit("key_conflict").alias("reason"), "key",
            *shown(F.col("differs")))
        out += [bad.distinct(), beside.distinct()]
    return union_all(*out)


def material_successors(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """For every replaced material number, each final successor and the fewest steps to it.

    Successors are those named in the last document that holds the number. Final numbers pass
    themselves back to what they replace, one step a turn, so a turn costs what it finds and loops
    end by themselves. A number that only leads into loops has no final one.
    """
    spark = feed.sparkSession
    folder = scratch_dir(spark, "successors")
    named = F.col("groupData.general.successorMaterial")
    rows = (feed.where("materialNumber is not null")
            .select("file_name", "materialNumber", named.alias("successor")).distinct()
            .join(application_order(feed), "file_name"))
    last = rows.groupBy("materialNumber").agg(F.max("load_order").alias("load_order"))
    links = overwrite_table(
        rows.join(last, ["materialNumber", "load_order"]).where("successor <> ''")
        .select("materialNumber", "successor").distinct(), f"{folder}/links")
    replaced = links.select("materialNumber").distinct()
    ends = links.select("successor").distinct().join(
        replaced, F.col("successor") == F.col("materialNumber"), "left_anti")
    reached = overwrite_table(ends.select(F.col("successor").alias("number"),
                                          F.col("successor").alias("final_material"),
                                          F.lit(0).cast("long").alias("links")), f"{folder}/reached/0")
    turns = [reached]
    while not turns[-1].isEmpty():
        found = reduce(DataFrame.union, turns).select(
            F.col("number").alias("materialNumber"), "final_material")
        step = (links.join(turns[-1], F.col("successor") == F.col("number"))
                .select("materialNumber", "final_material").distinct()
                .join(found, ["materialNumber", "final_material"], "left_anti"))
        turns.append(overwrite_table(
            step.select(F.col("materialNumber").alias("number"), "final_material",
                        F.lit(len(turns)).cast("long").alias("links")),
            f"{folder}/reached/{len(turns)}"))
    finals = reduce(DataFrame.union, turns).where("links > 0").withColumnRenamed("number", "materialNumber")
    known = stored.select(F.col("materialnumber").alias("__known")).distinct()
    return (replaced.join(finals, "materialNumber", "left")
            .join(known, F.col("final_material") == F.col("__known"), "left")
            .select("materialNumber", "final_material", "links",
                    F.col("__known").isNotNull().alias("in_target")))
