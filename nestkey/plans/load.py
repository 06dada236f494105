"""The whole curated load: feed to staging, three merged targets and a per-document report.

Steps, each a Spark job over the whole batch (no file loop):

1. Store the records that reach staging, build their curated staging rows and overwrite the
   staging table (truncate and reload).
2. Store the rows that each document brings to the three targets. They come from the headers
   and one child list each of the same records, not from the wide staging product.
3. Find the documents a merge must reject (key conflicts, unparsable values) and record them.
4. Merge the accepted documents into the three targets in processing order.
5. Publish the three new targets together; the previous ones stay readable until then.

A rerun of the same batch with the same load date leaves the targets unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestkey.operators.ordering import (
    application_order, file_processing_order, processing_order)
from nestkey.operators.relational import semi_join_on_key, union_all
from nestkey.operators.rules import DEFAULT_RULES, Rules
from nestkey.plans.curated import curated_staging_rows, surviving_records
from nestkey.plans.publish import publish_tables, visible_tables
from nestkey.plans.targets import (
    TARGET_KEYS, TARGETS, Incoming, incoming_rows, merge_target, winners)
from nestkey.sources.landing import (
    DEFAULT_PREFIX, classify_landing_objects, parse_documents, quarantine_invalid)
from nestkey.sources.snapshot import overwrite_staging, overwrite_table

TARGET_TABLES = {"material": "material_target", "sales": "sales_org_target", "uom": "uom_target"}

COUNT_COLUMNS = ("staging_rows", "material_rows", "sales_rows", "uom_rows")
REPORT_COLUMNS = ("file_name", "load_order", "status", "reason", *COUNT_COLUMNS)


@dataclass(frozen=True)
class LoadResult:
    report: DataFrame
    run_dir: str
    staging_path: str
    rejections_path: str


def merged_targets(incoming: Incoming, targets: dict[str, DataFrame], order: DataFrame,
                   load_date=None) -> dict[str, DataFrame]:
    """The three targets after all accepted documents, by table name."""
    return {TARGET_TABLES[t]: merge_target(targets[t], winners(incoming.accepted(t), order, t), t,
                                           load_date)
            for t in TARGETS}


def document_report(order: DataFrame, staging_rows: DataFrame, incoming: Incoming,
                    kept: Sequence[str]) -> DataFrame:
    """Per document of ``order``: its ``kept`` columns, load status, reason and row counts."""
    counts = staging_rows
    for t, p in incoming.prepared.items():
        counts = counts.join(
            p.rows().groupBy("file_name").agg(F.count(F.lit(1)).alias(f"{t}_rows")),
            "file_name", "left")
    return (order.join(counts, "file_name", "left").join(incoming.rejected, "file_name", "left")
            .select(*kept,
                    F.when(F.col("reason").isNull(), F.lit("loaded"))
                    .otherwise(F.lit("rejected")).alias("status"), "reason",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in COUNT_COLUMNS]))


def curated_master_load(feed: DataFrame, targets: dict[str, DataFrame], out_dir: str,
                        load_date=None, rules: Rules = DEFAULT_RULES,
                        order: DataFrame | None = None) -> LoadResult:
    """Load every document of ``feed``: staging under ``out_dir/staging``, rejected documents
    under ``out_dir/incoming/conflicts``, targets published under ``out_dir/targets``.

    ``order`` gives ``file_name`` and ``load_order`` of every document, if known already.
    """
    staging_path = f"{out_dir}/staging"
    records = overwrite_table(surviving_records(feed, rules), f"{out_dir}/records")
    staged = overwrite_staging(curated_staging_rows(records, rules), staging_path)
    order = file_processing_order(feed) if order is None else order
    order = overwrite_table(order.select("file_name", "load_order"), f"{out_dir}/order")
    incoming = incoming_rows(feed, load_date, rules, folder=f"{out_dir}/incoming", records=records)
    run_dir = publish_tables(merged_targets(incoming, targets, order, load_date),
                             f"{out_dir}/targets")
    staging_rows = (staged.groupBy(F.col("filename").alias("file_name"))
                    .agg(F.count(F.lit(1)).alias("staging_rows")))
    report = overwrite_table(
        document_report(order, staging_rows, incoming, ("file_name", "load_order")),
        f"{out_dir}/report")
    return LoadResult(report, run_dir, staging_path, f"{out_dir}/incoming/conflicts")


def publish_merged(feed: DataFrame, stored: dict[str, DataFrame], root: str, load_date=None,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge ``feed`` into the stored targets and publish all three under ``root`` in one step.

    Until then, and after a failed write, ``visible_tables`` still gives the stored ones. Returns
    per target its rows before and after, and how many of those after hold a key that an accepted
    document brought.
    """
    incoming = incoming_rows(feed, load_date, rules)
    publish_tables(merged_targets(incoming, stored, application_order(feed), load_date), root)
    visible = visible_tables(feed.sparkSession, root,
                             {TARGET_TABLES[t]: table for t, table in stored.items()})
    counts = []
    for t, name in TARGET_TABLES.items():
        loaded = semi_join_on_key(visible[name], incoming.accepted(t), TARGET_KEYS[t])
        counts += [frame.select(F.lit(t).alias("target"), F.lit(column).alias("counted"))
                   for frame, column in ((stored[t], "previous_rows"), (visible[name], "rows"),
                                         (loaded, "loaded_rows"))]
    return (union_all(*counts).groupBy("target")
            .agg(*[F.count_if(F.col("counted") == c).alias(c)
                   for c in ("previous_rows", "rows", "loaded_rows")]))


def object_entries(classified: DataFrame, entries: DataFrame) -> DataFrame:
    """Per landing object: 'ignored', 'rejected' before parsing (reason 'malformed' or
    'no_envelope'), or its document's load status, reason and counts."""
    doc = entries.select("file_name", F.col("status").alias("__s"),
                         F.col("reason").alias("__r"), *COUNT_COLUMNS)
    ok = F.col("status") == "ok"
    joined = classified.join(doc, "file_name", "left")
    return joined.select(
        "object_key", "file_name", "modified_at",
        F.when(F.col("status") == "ignored", F.lit("ignored"))
        .when(ok, F.coalesce("__s", F.lit("loaded"))).otherwise(F.lit("rejected"))
        .alias("status"),
        F.when(ok, F.col("__r")).when(F.col("status") != "ignored", F.col("status"))
        .alias("reason"),
        *[F.when(ok, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
          for c in COUNT_COLUMNS])


def selected_order(objects: DataFrame) -> DataFrame:
    """Processing order of the selected objects, by name stamp or landing time, then name."""
    selected = objects.filter(F.col("status") != "ignored")
    return processing_order(selected.select("file_name", F.col("modified_at").alias("landed")))


def landing_report(objects: DataFrame) -> DataFrame:
    """Per landing object: processing order among selected objects, status and counts."""
    order = selected_order(objects)
    return objects.join(order.select("file_name", "load_order"), "file_name", "left").select(
        "object_key",
        F.when(F.col("status") != "ignored", F.col("load_order")).alias("load_order"),
        "status", "reason", *COUNT_COLUMNS, "file_name")


def landing_zone_master_load(landing: DataFrame, targets: dict[str, DataFrame], out_dir: str,
                             load_date=None, rules: Rules = DEFAULT_RULES,
                             prefix: str = DEFAULT_PREFIX) -> LoadResult:
    """The curated load from raw landing objects: select and validate objects, quarantine the
    bad ones under ``out_dir/quarantine``, parse the rest and load them like the feed."""
    classified = classify_landing_objects(landing, prefix).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine_invalid(classified, f"{out_dir}/quarantine")
    feed = overwrite_table(parse_documents(classified), f"{out_dir}/parsed")
    objects = classified.select("object_key", "file_name", "modified_at", "status")
    order = selected_order(objects)
    result = curated_master_load(feed, targets, out_dir, load_date, rules, order=order)
    report = landing_report(object_entries(objects, result.report))
    report_path = f"{out_dir}/objects"
    report.write.mode("overwrite").parquet(report_path)
    classified.unpersist()
    return LoadResult(landing.sparkSession.read.parquet(report_path), result.run_dir,
                      result.staging_path, result.rejections_path)
