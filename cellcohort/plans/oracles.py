"""The reference SQL of each job, by job name, for checks against DuckDB."""

from __future__ import annotations

from cellcohort.plans import loading_sql, sheets_sql, warehouse_sql


def oracle_sql() -> dict[str, str]:
    """Job name to DuckDB SQL over the tables registered as views under their names."""
    s, w, l = sheets_sql, warehouse_sql, loading_sql
    return {
        "relative_frequencies": s.RELATIVE_FREQUENCIES_SQL,
        "csv_roundtrip": s.RELATIVE_FREQUENCIES_SQL,
        "total_counts": s.TOTAL_COUNTS_SQL,
        "wide_percentages": s.WIDE_PERCENTAGES_SQL,
        "unpivot_counts": s.UNPIVOT_COUNTS_SQL,
        "cohort_filter": s.COHORT_FILTER_SQL,
        "group_moments": s.GROUP_MOMENTS_SQL,
        "two_sample_t_test": s.TWO_SAMPLE_T_TEST_SQL,
        "compare_counts": s.COMPARE_COUNTS_SQL,
        "run_analysis": s.COMPARE_COUNTS_SQL,
        "compare_percentages": s.COMPARE_PERCENTAGES_SQL,
        "response_cutoffs": s.RESPONSE_CUTOFFS_SQL,
        "compare_counts_per_subject": s.COMPARE_COUNTS_PER_SUBJECT_SQL,
        "compare_percentages_per_subject": s.COMPARE_PERCENTAGES_PER_SUBJECT_SQL,
        "compare_all_cohorts": s.COMPARE_ALL_COHORTS_SQL,
        "screen_cohorts": s.SCREEN_COHORTS_SQL,
        "compare_by_project": s.COMPARE_BY_PROJECT_SQL,
        "compare_by_timepoint": s.COMPARE_BY_TIMEPOINT_SQL,
        "box_summary": s.BOX_SUMMARY_SQL,
        "box_summary_percentages": s.BOX_SUMMARY_PERCENTAGES_SQL,
        "box_points": s.BOX_POINTS_SQL,
        "responder_share_by_treatment": s.RESPONDER_SHARE_BY_TREATMENT_SQL,
        "frequency_summary": s.FREQUENCY_SUMMARY_SQL,
        "baseline_from_sheet": s.BASELINE_FROM_SHEET_SQL,
        "frequency_change_from_baseline": s.FREQUENCY_CHANGE_FROM_BASELINE_SQL,
        "deduplicate_sheet": s.DEDUPLICATE_SHEET_SQL,
        "subjects_per_condition": w.SUBJECTS_PER_CONDITION_SQL,
        "subjects_per_condition_by_project": w.SUBJECTS_PER_CONDITION_BY_PROJECT_SQL,
        "samples_per_subject": w.SAMPLES_PER_SUBJECT_SQL,
        "baseline_samples": w.BASELINE_SAMPLES_SQL,
        "baseline_by_project": w.BASELINE_BY_PROJECT_SQL,
        "baseline_by_response": w.BASELINE_BY_RESPONSE_SQL,
        "baseline_by_sex": w.BASELINE_BY_SEX_SQL,
        "warehouse_wide": w.WAREHOUSE_WIDE_SQL,
        "warehouse_relative_frequencies": w.WAREHOUSE_RELATIVE_FREQUENCIES_SQL,
        "compare_counts_warehouse": w.COMPARE_COUNTS_WAREHOUSE_SQL,
        "compare_baseline_cohort": w.COMPARE_BASELINE_COHORT_SQL,
        "check_unique": w.CHECK_UNIQUE_SQL,
        "check_not_null": w.CHECK_NOT_NULL_SQL,
        "check_foreign_keys": w.CHECK_FOREIGN_KEYS_SQL,
        "check_domains": w.CHECK_DOMAINS_SQL,
        "migrate_warehouse": w.MIGRATE_WAREHOUSE_SQL,
        "samples_count_rows": w.SAMPLES_COUNT_ROWS_SQL,
        "cascade_delete_projects": w.CASCADE_DELETE_PROJECTS_SQL,
        "cascade_delete_subjects": w.CASCADE_DELETE_SUBJECTS_SQL,
        "cascade_delete_samples": w.CASCADE_DELETE_SAMPLES_SQL,
        "delete_treatments_set_null": w.DELETE_TREATMENTS_SET_NULL_SQL,
        "harmonize_sheet": l.HARMONIZE_SHEET_SQL,
        "normalize_projects": l.NORMALIZE_PROJECTS_SQL,
        "normalize_treatments": l.NORMALIZE_TREATMENTS_SQL,
        "normalize_subjects": l.NORMALIZE_SUBJECTS_SQL,
        "normalize_samples": l.NORMALIZE_SAMPLES_SQL,
        "normalize_cell_counts": l.NORMALIZE_CELL_COUNTS_SQL,
        "catalog_load": l.CATALOG_LOAD_SQL,
        "surrogate_keys": l.SURROGATE_KEYS_SQL,
        "stored_name_matches": l.STORED_NAME_MATCHES_SQL,
        "batch_violations": l.BATCH_VIOLATIONS_SQL,
        "subject_conflicts": l.SUBJECT_CONFLICTS_SQL,
        "sample_name_collisions": l.SAMPLE_NAME_COLLISIONS_SQL,
        "category_profile": l.CATEGORY_PROFILE_SQL,
        "sheet_quality_report": l.SHEET_QUALITY_REPORT_SQL,
        "cohort_sizes": l.COHORT_SIZES_SQL,
    }
