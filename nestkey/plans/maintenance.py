"""Upkeep of the three targets: taking documents back out, restoring lost values, purging.

Merges only ever add to the targets. These jobs undo what a merge can't: a bad delivery, values
that later documents blanked out, and materials that their source system has deleted. All of them
publish the three targets in one step, or write to a new place, and leave the stored ones as they are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkey.functions.values import blank_to_null
from nestkey.operators.ordering import application_order, documents
from nestkey.operators.relational import anti_join_on_key, join_on_key, key_array, union_all
from nestkey.operators.rules import DEFAULT_RULES, Rules
from nestkey.plans.history import SHOWN_KEYS
from nestkey.plans.load import TARGET_TABLES, merged_targets
from nestkey.plans.publish import latest_run, publish_tables
from nestkey.plans.targets import (
    LOAD_DATE_COLUMNS, MATERIAL_KEY, TARGET_KEYS, TARGETS, Incoming, accepted_rows, incoming_rows)
from nestkey.schema import MATERIAL_TARGET_COLUMNS
from nestkey.session import scratch_dir
from nestkey.sources.snapshot import overwrite_table

WITHDRAWN = "withdrawn_documents"

# ---------------------------------------------------------------- withdrawal


def withdrawn_documents(feed: DataFrame, root: str) -> DataFrame:
    """Names of all documents withdrawn so far from the targets published under ``root``."""
    run_dir = latest_run(feed.sparkSession, root)
    if run_dir is None:
        return feed.select("file_name").limit(0)
    return feed.sparkSession.read.parquet(f"{run_dir}/{WITHDRAWN}")


def valid_documents(feed: DataFrame, root: str) -> DataFrame:
    """``feed`` without withdrawn documents: what any later load of these targets should take."""
    return feed.join(withdrawn_documents(feed, root), "file_name", "left_anti")


def withdraw_documents(feed: DataFrame, stored: dict[str, DataFrame], root: str,
                       first_day: dt.date, last_day: dt.date, load_date=None,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Publish the targets under ``root`` without the documents that landed on these UTC days.

    ``stored`` are the targets from before any document of ``feed``. Earlier withdrawals stay in
    force, and the list of all withdrawn documents is published with the targets. Returns the keys
    whose last document is withdrawn, with the document or stored row that now holds instead.
    """
    spark = feed.sparkSession
    begin = dt.datetime.combine(first_day, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last_day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    bad = documents(feed).where((F.col("landed") >= F.lit(begin)) & (F.col("landed") < F.lit(end)))
    bad = overwrite_table(
        bad.select("file_name").union(withdrawn_documents(feed, root)).distinct(),
        f"{scratch_dir(spark, 'withdrawal')}/documents")
    incoming, order = incoming_rows(feed, load_date, rules), application_order(feed)
    # Documents are rejected for what they hold themselves, so leaving some out changes no other.
    remaining = Incoming(incoming.prepared, incoming.conflicts,
                         incoming.rejected.select("file_name").union(bad).distinct())
    publish_tables({**merged_targets(remaining, stored, order, load_date), WITHDRAWN: bad}, root)

    marked = order.join(bad.withColumn("withdrawn", F.lit(True)), "file_name", "left")
    changed = []
    for target in TARGETS:
        keys = list(TARGET_KEYS[target])
        last = (incoming.accepted(target).select("file_name", *keys).join(marked, "file_name")
                .groupBy(*keys).agg(
                    F.max_by(F.struct("file_name", "withdrawn"), "load_order").alias("last"),
                    F.max_by("file_name", F.when(F.col("withdrawn").isNull(), F.col("load_order")))
                    .alias("restored_file"))
                .where("last.withdrawn"))
        held = stored[target].select(*keys, F.lit(True).alias("held")).distinct()
        changed.append(join_on_key(last, held, keys, "left").select(
            F.lit(target).alias("target"), key_array(SHOWN_KEYS[target]).alias("key"),
            F.col("last.file_name").alias("withdrawn_file"),
            F.when(F.col("restored_file").isNotNull(), "document").when(F.col("held"), "stored")
            .otherwise("removed").alias("action"), "restored_file"))
    return union_all(*changed)


# ---------------------------------------------------------------- repair


def repaired_materials(feed: DataFrame, stored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The merged material target with every missing value taken from the latest earlier row of its
    key that has one; ``restored`` names the columns filled so.

    Earlier rows are the stored one and those of all accepted documents. Keys that no document holds
    stay as stored. Load dates are left out.
    """
    columns = [(n, k) for n, k in MATERIAL_TARGET_COLUMNS if n not in LOAD_DATE_COLUMNS["material"]]
    filled = [n for n, _ in columns if n not in MATERIAL_KEY]
    rows = incoming_rows(feed, None, rules, ("material",)).accepted("material")
    ranked = rows.join(application_order(feed), "file_name")
    known = ranked.groupBy(*MATERIAL_KEY).agg(
        F.max_by(F.array(*[F.col(c).isNull() for c in filled]), "load_order").alias("__missing"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("load_order"))).alias(c) for c in filled])
    merged = join_on_key(stored.select(*[n for n, _ in columns]), known, MATERIAL_KEY, "full",
                         suffixes=("__old", "__new"))
    loaded = F.col("__missing").isNotNull()

    def value(name: str, kind: str) -> Column:
        if name in MATERIAL_KEY:
            return F.col(name)
        old, new = F.col(f"{name}__old"), F.col(f"{name}__new")
        known_old = blank_to_null(old) if kind == "string" else old
        return F.when(loaded, F.coalesce(new, known_old)).otherwise(old).alias(name)

    shown = merged.select(*[value(n, k) for n, k in columns], "__missing")
    restored = F.array_compact(F.array(*[
        F.when(F.get("__missing", F.lit(i)) & F.col(c).isNotNull(), F.lit(c))
        for i, c in enumerate(filled)]))
    return shown.withColumn("restored", F.array_sort(restored)).drop("__missing")


# ---------------------------------------------------------------- purge


@dataclass(frozen=True)
class Purge:
    kept: dict[str, DataFrame]
    removed: dict[str, DataFrame]


def deleted_at_source(feed: DataFrame, rejected: DataFrame) -> DataFrame:
    """(materialnumber, source) whose records in the last accepted document holding any are all
    marked as deleted, with the greatest deletion time given there."""
    pair = [blank_to_null("materialNumber").alias("materialnumber"), blank_to_null("source").alias("source")]
    time = blank_to_null(F.col("deleted.time"))
    per_document = accepted_rows(
        feed.groupBy("file_name", *pair).agg(F.bool_and(time.isNotNull()).alias("gone"),
                                             F.max(time).alias("deleted_time")), rejected)
    last = (per_document.join(application_order(feed), "file_name").groupBy("materialnumber", "source")
            .agg(F.max_by(F.struct("gone", "deleted_time"), "load_order").alias("last")))
    return last.where("last.gone").select("materialnumber", "source", "last.deleted_time")


def split_deleted(merged: dict[str, DataFrame], deleted: DataFrame) -> Purge:
    """Merged targets split into rows to keep and rows to remove.

    Sales and unit rows name no source, so they go only when the last material with their number and
    country goes.
    """
    area = ["materialnumber", "country_code"]
    materials = join_on_key(merged["material"], deleted, ("materialnumber", "source"), "left")
    gone = materials.where("deleted_time is not null")
    stays = materials.where("deleted_time is null").drop("deleted_time")
    areas = anti_join_on_key(gone.select(*area).distinct(), stays, area).withColumn("__gone", F.lit(True))
    kept, removed = {"material": stays}, {"material": gone}
    for target in ("sales", "uom"):
        marked = join_on_key(merged[target], areas, area, "left")
        kept[target] = marked.where("__gone is null").drop("__gone")
        removed[target] = marked.where("__gone").drop("__gone")
    return Purge(kept, removed)


def purge_deleted_materials(feed: DataFrame, stored: dict[str, DataFrame], root: str, load_date=None,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge ``feed`` and publish the targets under ``root`` without materials deleted at their source.

    What is removed is published in the same step, as ``removed_<table>``, so a row is always in one
    of the two. Returns the removed materials with how many sales and unit rows went with them.
    """
    spark = feed.sparkSession
    incoming = incoming_rows(feed, load_date, rules)
    folder = scratch_dir(spark, "purge")
    tables = merged_targets(incoming, stored, application_order(feed), load_date)
    merged = {t: overwrite_table(tables[name], f"{folder}/{name}") for t, name in TARGET_TABLES.items()}
    deleted = overwrite_table(deleted_at_source(feed, incoming.rejected), f"{folder}/deleted")
    purge = split_deleted(merged, deleted)
    run_dir = publish_tables(
        {**{TARGET_TABLES[t]: rows for t, rows in purge.kept.items()},
         **{f"removed_{TARGET_TABLES[t]}": rows for t, rows in purge.removed.items()}}, root)
    area = ("materialnumber", "country_code")
    shown = spark.read.parquet(f"{run_dir}/removed_material_target").select(*MATERIAL_KEY, "deleted_time")
    for target in ("sales", "uom"):
        rows = spark.read.parquet(f"{run_dir}/removed_{TARGET_TABLES[target]}")
        counts = rows.groupBy(*area).agg(F.count(F.lit(1)).alias(f"{target}_rows"))
        shown = join_on_key(shown, counts, area, "left")
    return shown.select(*MATERIAL_KEY, "deleted_time",
                        *[F.coalesce(f"{t}_rows", F.lit(0)).cast("long").alias(f"{t}_rows")
                          for t in ("sales", "uom")])
