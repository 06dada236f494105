"""DuckDB statements of what the reports return, keyed by report name."""

from nestkey.plans import statements as st
from nestkey.plans import upkeep_statements as upkeep

ORACLE_SQL: dict[str, str] = {
    "eligible_source_08": st.ELIGIBLE_SOURCE_08,
    "eligible_source_bc": st.ELIGIBLE_SOURCE_BC,
    "eligible_materials": st.ELIGIBLE_MATERIALS,
    "eligibility_audit": st.ELIGIBILITY_AUDIT,
    "material_headers": st.MATERIAL_HEADERS,
    "material_classes": st.MATERIAL_CLASSES,
    "material_characteristics": st.MATERIAL_CHARACTERISTICS,
    "material_sales_orgs": st.MATERIAL_SALES_ORGS,
    "material_distribution_chains": st.MATERIAL_DISTRIBUTION_CHAINS,
    "material_sales_texts": st.MATERIAL_SALES_TEXTS,
    "material_descriptions": st.MATERIAL_DESCRIPTIONS,
    "material_units": st.MATERIAL_UNITS,
    "english_descriptions": st.ENGLISH_DESCRIPTIONS,
    "class_characteristic_pairs": st.CLASS_CHARACTERISTIC_PAIRS,
    "curated_class_pairs": st.CURATED_CLASS_PAIRS,
    "scoped_sales_pairs": st.SCOPED_SALES_PAIRS,
    "parent_linked_characteristics": st.PARENT_LINKED_CHARACTERISTICS,
    "parent_linked_sales_texts": st.PARENT_LINKED_SALES_TEXTS,
    "nested_child_counts": st.NESTED_CHILD_COUNTS,
    "outer_sales_hierarchy": st.OUTER_SALES_HIERARCHY,
    "curated_staging_rows": st.CURATED_STAGING_ROWS,
    "staging_csv_round_trip": st.CURATED_STAGING_ROWS,
    "staging_snapshot_export": st.CURATED_STAGING_ROWS,
    "incremental_staging_rows": st.CURATED_STAGING_ROWS,
    "parent_linked_staging_rows": st.PARENT_LINKED_STAGING_ROWS,
    "surviving_materials": st.SURVIVING_MATERIALS,
    "eligible_english_descriptions": st.ELIGIBLE_ENGLISH_DESCRIPTIONS,
    "missing_english_descriptions": st.MISSING_ENGLISH_DESCRIPTIONS,
    "staging_fanout_per_material": st.STAGING_FANOUT_PER_MATERIAL,
    "spurious_class_pairs": st.SPURIOUS_CLASS_PAIRS,
    "outer_staging_rows": st.OUTER_STAGING_ROWS,
    "incremental_outer_staging_rows": st.OUTER_STAGING_ROWS,
    "landing_file_manifest": st.LANDING_FILE_MANIFEST,
    "repeated_material_records": st.REPEATED_MATERIAL_RECORDS,
    "cross_source_number_collisions": st.CROSS_SOURCE_NUMBER_COLLISIONS,
    "distinct_feed_records": st.DISTINCT_FEED_RECORDS,
    "file_processing_order": st.FILE_PROCESSING_ORDER,
    "material_record_dates": st.MATERIAL_RECORD_DATES,
    "field_fill_rates": st.FIELD_FILL_RATES,
    "measure_token_audit": st.MEASURE_TOKEN_AUDIT,
    "material_target_rows": st.MATERIAL_TARGET_ROWS,
    "sales_org_target_rows": st.SALES_ORG_TARGET_ROWS,
    "uom_target_rows": st.UOM_TARGET_ROWS,
    "key_conflicts": st.KEY_CONFLICTS,
    "material_target_upsert": st.MATERIAL_TARGET_UPSERT,
    "sales_org_target_upsert": st.SALES_ORG_TARGET_UPSERT,
    "uom_target_upsert": st.UOM_TARGET_UPSERT,
    "incremental_master_load": st.MATERIAL_TARGET_UPSERT,
    "material_target_changes": st.MATERIAL_TARGET_CHANGES,
    "stale_target_materials": st.STALE_TARGET_MATERIALS,
    "curation_flags_reset": st.CURATION_FLAGS_RESET,
    "target_key_audit": st.TARGET_KEY_AUDIT,
    "latest_material_records": st.LATEST_MATERIAL_RECORDS,
    "material_target_history": st.MATERIAL_TARGET_HISTORY,
    "document_lineage_history": st.DOCUMENT_LINEAGE_HISTORY,
    "material_load_outcomes": st.MATERIAL_LOAD_OUTCOMES,
    "material_successors": st.MATERIAL_SUCCESSORS,
    "material_catalogue_export": st.MATERIAL_CATALOGUE_EXPORT,
    "withdraw_documents": upkeep.WITHDRAW_DOCUMENTS,
    "material_target_repair": upkeep.MATERIAL_TARGET_REPAIR,
    "deleted_material_purge": upkeep.DELETED_MATERIAL_PURGE,
    "new_material_duplicate_check": upkeep.NEW_MATERIAL_DUPLICATE_CHECK,
    "code_spelling_losses": upkeep.CODE_SPELLING_LOSSES,
    "code_text_lookup": upkeep.CODE_TEXT_LOOKUP,
    "curated_master_load": st.CURATED_MASTER_LOAD,
}
