"""Runnable jobs over a data folder: one function per report or load, ``(spark, data_dir)``.

``data_dir`` holds the stored tables as ``<name>.parquet``: ``material_feed``,
``landing_files`` and the three targets. Jobs that write (staging, targets, quarantine,
stream state) write into a new folder under the session's ``spark.checkpoint.dir`` and return
what they wrote, read back. Loads take ``load_date`` (default: today).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestkey.operators import nested, rules as rule_ops
from nestkey.operators.ordering import application_order
from nestkey.operators.ordering import file_processing_order as processing_order_of
from nestkey.plans import (
    catalogue, codes, curated, duplicates, history, load, maintenance, outer, profiling, targets as tg)
from nestkey.plans.backfill import monthly_backfill
from nestkey.plans.publish import publish_tables, read_published
from nestkey.schema import OUTER_SHOWN_COLUMNS, STAGING_COLUMNS, STAGING_SHOWN_COLUMNS
from nestkey.session import scratch_dir
from nestkey.sources import landing as landing_src
from nestkey.sources.csv_staging import read_staging_csv, write_staging_csv
from nestkey.sources.snapshot import overwrite_staging, overwrite_table
from nestkey.sources.tables import read_feed, read_landing, read_table, read_targets, stream_path
from nestkey.streaming import incremental as inc

# ---------------------------------------------------------------- landing objects


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landing object; malformed and envelope-less ones are quarantined."""
    # Kept once classified, so each body is inspected once for the quarantine and the report.
    objects = landing_src.classify_landing_objects(read_landing(spark, data_dir)).persist(
        StorageLevel.MEMORY_AND_DISK)
    landing_src.quarantine_invalid(objects, f"{scratch_dir(spark, 'quarantine')}/objects")
    return objects.select("object_key", "file_name", "status",
                          F.col("materials").cast("bigint"))


def landing_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers of every material in the valid landing documents, parsed with a fixed schema."""
    objects = landing_src.classify_landing_objects(read_landing(spark, data_dir))
    return nested.material_headers(landing_src.parse_documents(objects))


def document_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_src.document_field_inventory(read_landing(spark, data_dir))


# ---------------------------------------------------------------- normalised children


def material_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.material_headers(read_feed(spark, data_dir))


def material_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.material_classes(read_feed(spark, data_dir))


def material_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.material_characteristics(read_feed(spark, data_dir))


def material_sales_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.material_sales_orgs(read_feed(spark, data_dir))


def material_distribution_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.material_distribution_chains(read_feed(spark, data_dir))


def material_sales_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.material_sales_texts(read_feed(spark, data_dir))


def material_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.material_descriptions(read_feed(spark, data_dir))


def material_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.material_units(read_feed(spark, data_dir))


def parent_linked_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.parent_linked_characteristics(read_feed(spark, data_dir))


def parent_linked_sales_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.parent_linked_sales_texts(read_feed(spark, data_dir))


def nested_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.nested_child_counts(read_feed(spark, data_dir))


# ---------------------------------------------------------------- rules and pairings


def eligible_source_08(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_ops.eligible_source_08(read_feed(spark, data_dir))


def eligible_source_bc(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_ops.eligible_source_bc(read_feed(spark, data_dir))


def eligible_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_ops.eligible_materials(read_feed(spark, data_dir))


def eligibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_ops.eligibility_audit(read_feed(spark, data_dir))


def class_characteristic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated.class_characteristic_pairs(read_feed(spark, data_dir))


def curated_class_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated.curated_class_pairs(read_feed(spark, data_dir))


def scoped_sales_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated.scoped_sales_pairs(read_feed(spark, data_dir))


def outer_sales_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return outer.outer_sales_hierarchy(read_feed(spark, data_dir))


def english_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated.english_descriptions(read_feed(spark, data_dir))


def missing_english_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated.missing_english_descriptions(read_feed(spark, data_dir))


def eligible_english_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated.eligible_english_descriptions(read_feed(spark, data_dir))


def surviving_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated.surviving_materials(read_feed(spark, data_dir))


def staging_fanout_per_material(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated.staging_fanout_per_material(read_feed(spark, data_dir))


def spurious_class_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated.spurious_class_pairs(read_feed(spark, data_dir))


# ---------------------------------------------------------------- staging extracts


def curated_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated staging rows, all 86 columns written to a staging table; shown without the 52
    header leaves they also carry."""
    table = f"{scratch_dir(spark, 'curated-staging')}/staging"
    written = overwrite_staging(curated.curated_staging_rows(read_feed(spark, data_dir)), table)
    return written.select(*STAGING_SHOWN_COLUMNS)


def parent_linked_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-linked staging rows, all 86 columns written; shown without the header leaves."""
    table = f"{scratch_dir(spark, 'parent-linked-staging')}/staging"
    written = overwrite_table(curated.parent_linked_staging_rows(read_feed(spark, data_dir)),
                              table)
    return written.select(*STAGING_SHOWN_COLUMNS)


def outer_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outer extract, written over the outer staging table and read back."""
    table = f"{scratch_dir(spark, 'outer-staging')}/staging"
    written = overwrite_staging(outer.outer_staging_rows(read_feed(spark, data_dir)), table)
    return written.select(*OUTER_SHOWN_COLUMNS)


def staging_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated staging rows (blanks still '') through headed CSV, read back by position."""
    path = f"{scratch_dir(spark, 'staging-csv')}/csv"
    raw = curated.curated_staging_raw(read_feed(spark, data_dir)).select(*STAGING_COLUMNS)
    write_staging_csv(raw, path)
    return read_staging_csv(spark, path).select(*STAGING_SHOWN_COLUMNS)


def staging_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated staging rows written over the staging table and read back."""
    path = f"{scratch_dir(spark, 'staging')}/staging"
    rows = curated.curated_staging_rows(read_feed(spark, data_dir))
    return overwrite_staging(rows, path).select(*STAGING_SHOWN_COLUMNS)


# ---------------------------------------------------------------- targets


def file_processing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return processing_order_of(read_feed(spark, data_dir))


def material_target_rows(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    return tg.target_rows(read_feed(spark, data_dir), "material", load_date).drop("file_name")


def sales_org_target_rows(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    return tg.target_rows(read_feed(spark, data_dir), "sales", load_date).drop("file_name")


def uom_target_rows(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    return tg.target_rows(read_feed(spark, data_dir), "uom", load_date).drop("file_name")


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tg.key_conflicts(read_feed(spark, data_dir))


def _upsert(spark: SparkSession, data_dir: str, target: str, load_date) -> DataFrame:
    feed = read_feed(spark, data_dir)
    stored = read_targets(spark, data_dir)[target]
    return tg.upsert_target(feed, stored, target, application_order(feed), load_date)


def material_target_upsert(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    """The merged material target, written to a new committed run; the stored target it was
    merged from stays readable and unchanged."""
    root = f"{scratch_dir(spark, 'material-upsert')}/targets"
    publish_tables({"material_target": _upsert(spark, data_dir, "material", load_date)}, root)
    return read_published(spark, root, ["material_target"])["material_target"]


def sales_org_target_upsert(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    return _upsert(spark, data_dir, "sales", load_date)


def uom_target_upsert(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    return _upsert(spark, data_dir, "uom", load_date)


def material_target_changes(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    feed = read_feed(spark, data_dir)
    winning = tg.incoming_material_winners(feed, application_order(feed), load_date)
    return tg.material_target_changes(read_table(spark, data_dir, "material_target"), winning)


def stale_target_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tg.incoming_rows(read_feed(spark, data_dir), targets=("material",)).accepted("material")
    return tg.stale_target_materials(read_table(spark, data_dir, "material_target"), rows)


def curation_flags_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_feed(spark, data_dir)
    winning = tg.incoming_material_winners(feed, application_order(feed))
    return tg.curation_flags_reset(read_table(spark, data_dir, "material_target"), winning)


def target_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return tg.target_key_audit(read_targets(spark, data_dir))


def atomic_target_publish(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    """Merge all three targets and make them visible as one run; per target, its rows before
    and after, and those that the documents inserted or matched."""
    feed, stored = read_feed(spark, data_dir), read_targets(spark, data_dir)
    return load.publish_merged(feed, stored, f"{scratch_dir(spark, 'publish')}/targets", load_date)


def material_catalogue_export(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    """One JSON document per material of the merged targets, written out; shown in short."""
    feed = read_feed(spark, data_dir)
    merged = load.merged_targets(tg.incoming_rows(feed, load_date), read_targets(spark, data_dir),
                                 application_order(feed), load_date)
    documents = catalogue.material_documents(*[merged[name] for name in load.TARGET_TABLES.values()])
    path = f"{scratch_dir(spark, 'catalogue')}/documents"
    documents.write.json(path)
    return catalogue.catalogue_overview(spark.read.schema(documents.schema).json(path))


# ---------------------------------------------------------------- history


def material_target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that the documents gave each material, written to a table and read back."""
    table = f"{scratch_dir(spark, 'material-history')}/versions"
    return overwrite_table(history.material_history(read_feed(spark, data_dir)), table)


def document_lineage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.document_lineage(read_feed(spark, data_dir), read_targets(spark, data_dir))


def material_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.material_load_outcomes(read_feed(spark, data_dir),
                                          read_table(spark, data_dir, "material_target"))


def rejected_document_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rejected_document_samples(read_feed(spark, data_dir))


def material_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.material_successors(read_feed(spark, data_dir),
                                       read_table(spark, data_dir, "material_target"))


# ---------------------------------------------------------------- upkeep


def withdraw_documents(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2024, 7, 1),
                       last_day: dt.date = dt.date(2024, 9, 30), load_date=None) -> DataFrame:
    """Publish the targets without the documents that landed from ``first_day`` to ``last_day``."""
    return maintenance.withdraw_documents(
        read_feed(spark, data_dir), read_targets(spark, data_dir),
        f"{scratch_dir(spark, 'withdrawal')}/targets", first_day, last_day, load_date)


def material_target_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged material target with lost values restored, written to a new table."""
    repaired = maintenance.repaired_materials(read_feed(spark, data_dir),
                                              read_table(spark, data_dir, "material_target"))
    return overwrite_table(repaired, f"{scratch_dir(spark, 'repair')}/material_target")


def deleted_material_purge(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    """Publish the merged targets without materials that their source deleted; what was removed."""
    return maintenance.purge_deleted_materials(
        read_feed(spark, data_dir), read_targets(spark, data_dir),
        f"{scratch_dir(spark, 'purge')}/targets", load_date)


def new_material_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar known or new material for every material that the next merge inserts."""
    feed, stored = read_feed(spark, data_dir), read_table(spark, data_dir, "material_target")
    winning = overwrite_table(tg.incoming_material_winners(feed, application_order(feed)),
                              f"{scratch_dir(spark, 'winning-materials')}/rows")
    return duplicates.new_material_duplicates(stored, winning,
                                              tg.merge_target(stored, winning, "material"))


def code_spelling_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return codes.spelling_losses(read_feed(spark, data_dir))


def code_text_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return codes.code_texts(read_feed(spark, data_dir))


# ---------------------------------------------------------------- whole loads


def curated_master_load(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    """Whole curated load of the feed; returns the per-document report."""
    result = load.curated_master_load(read_feed(spark, data_dir), read_targets(spark, data_dir),
                                      scratch_dir(spark, "curated-load"), load_date)
    return result.report


def monthly_backfill_load(spark: SparkSession, data_dir: str,
                          state_dir: str | None = None) -> DataFrame:
    """The feed loaded month by month, resuming in ``state_dir``; what each month changed."""
    return monthly_backfill(read_feed(spark, data_dir), read_targets(spark, data_dir),
                            state_dir or scratch_dir(spark, "backfill-state"))


def landing_zone_master_load(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    """Whole curated load from raw landing objects; returns the per-object report."""
    result = load.landing_zone_master_load(
        read_landing(spark, data_dir), read_targets(spark, data_dir),
        scratch_dir(spark, "landing-load"), load_date)
    return result.report


def load_landing_folder(spark: SparkSession, folder: str, targets: dict[str, DataFrame],
                        load_date=None) -> DataFrame:
    """Whole curated load from the JSON files of a landing folder; the merged material target.

    Bad files are set aside with their reason, and the three targets are published together.
    """
    result = load.landing_zone_master_load(landing_src.read_landing_zone(spark, folder), targets,
                                           scratch_dir(spark, "folder-load"), load_date)
    return spark.read.parquet(f"{result.run_dir}/material_target")


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's files as they land."""
    return inc.file_stream(spark, stream_path(data_dir, "material_feed"),
                           read_feed(spark, data_dir).schema)


def incremental_staging_rows(spark: SparkSession, data_dir: str,
                             state_dir: str | None = None) -> DataFrame:
    """Staging rows appended as the feed's files land; ``state_dir`` resumes an earlier run."""
    work = state_dir or scratch_dir(spark, "incremental-staging")
    inc.run_to_end(inc.stream_curated_staging(
        _feed_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint",
        whole=lambda: read_feed(spark, data_dir)))
    return inc.read_appended(spark, f"{work}/table", "filename").select(*STAGING_SHOWN_COLUMNS)


def incremental_outer_staging_rows(spark: SparkSession, data_dir: str,
                                   state_dir: str | None = None) -> DataFrame:
    """Outer extract appended as the feed's files land; ``state_dir`` resumes an earlier run."""
    work = state_dir or scratch_dir(spark, "incremental-outer")
    inc.run_to_end(inc.stream_outer_staging(
        _feed_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint",
        whole=lambda: read_feed(spark, data_dir)))
    return inc.read_appended(spark, f"{work}/table").select(*OUTER_SHOWN_COLUMNS)


def incremental_master_load(spark: SparkSession, data_dir: str, load_date=None,
                            state_dir: str | None = None) -> DataFrame:
    """Feed documents applied as a stream; returns the material target it ends with.

    With ``state_dir`` a later call resumes there and applies only what has landed since.
    """
    work = state_dir or scratch_dir(spark, "incremental-load")
    inc.run_to_end(inc.stream_master_load(
        _feed_stream(spark, data_dir), f"{work}/state", f"{work}/checkpoint",
        read_targets(spark, data_dir), load_date, whole=lambda: read_feed(spark, data_dir)))
    return inc.read_state(spark, f"{work}/state")["material_target"]


def landing_zone_incremental_load(spark: SparkSession, data_dir: str,
                                  load_date=None, state_dir: str | None = None) -> DataFrame:
    """Landing objects loaded as a stream, resuming in ``state_dir``; the per-object report."""
    work = state_dir or scratch_dir(spark, "incremental-landing")
    stream = inc.file_stream(spark, stream_path(data_dir, "landing_files"),
                             read_landing(spark, data_dir).schema)
    inc.run_to_end(inc.stream_landing_load(
        stream, f"{work}/state", f"{work}/checkpoint", f"{work}/quarantine",
        read_targets(spark, data_dir), load_date))
    return load.landing_report(inc.read_state(spark, f"{work}/state")[inc.OBJECTS])


# ---------------------------------------------------------------- profiles


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.landing_file_manifest(read_feed(spark, data_dir))


def repeated_material_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.repeated_material_records(read_feed(spark, data_dir))


def cross_source_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cross_source_number_collisions(read_feed(spark, data_dir))


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.field_fill_rates(read_feed(spark, data_dir))


def approx_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_codes(read_feed(spark, data_dir))


def approx_child_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_child_count_quantiles(read_feed(spark, data_dir))


def distinct_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed records kept whole (all columns and their copy count) in a table; the
    scalar columns of what was kept are shown."""
    table = f"{scratch_dir(spark, 'distinct-records')}/records"
    kept = overwrite_table(profiling.distinct_feed_records(read_feed(spark, data_dir)), table)
    return kept.select(
        "file_name", "file_modified", "materialId", "materialNumber", "source", "name",
        F.col("copies").cast("bigint"))


def measure_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.measure_token_audit(read_feed(spark, data_dir))


def material_record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.material_record_dates(read_feed(spark, data_dir))


def latest_material_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.latest_material_records(read_feed(spark, data_dir))


def staging_rows_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated staging rows each document would stage, from per-key counts."""
    return curated.staging_rows_per_document(read_feed(spark, data_dir))
