"""Every job with a SQL statement of its result gives exactly the SQL's rows."""

from __future__ import annotations

import pytest

from dentlake import jobs
from dentlake.operators import audits_sql, cleaning_sql, history_sql, reporting_sql
from dentlake.plans import incremental_sql, shards_sql
from dentlake.sources import shard_text_sql

from conftest import assert_same_rows, data_dir

CASES = {
    "deduplicate": (jobs.deduplicate, cleaning_sql.DISTINCT_RAW_ROWS),
    "row_count_audit": (jobs.row_count_audit, cleaning_sql.CLEANSE_COUNTS),
    "row_null_count": (jobs.row_null_count, cleaning_sql.RAW_ROWS_WITH_NULL_COUNT),
    "null_threshold_filter": (jobs.null_threshold_filter, cleaning_sql.RAW_ROWS_WITHIN_NULL_THRESHOLD),
    "sort_by_null_count": (jobs.sort_by_null_count, cleaning_sql.RAW_ROWS_BY_NULL_COUNT),
    "non_empty_filter": (jobs.non_empty_filter, cleaning_sql.RAW_ROWS_WITH_LABELS_AND_YEAR),
    "min_year_filter": (jobs.min_year_filter, cleaning_sql.RAW_ROWS_FROM_MIN_YEAR),
    "fill_missing": (jobs.fill_missing, cleaning_sql.FILLED_AMOUNTS),
    "sparse_row_quarantine": (jobs.sparse_row_quarantine, cleaning_sql.SPARSE_DISTINCT_ROWS),
    "cleanse_vehicles": (jobs.cleanse_vehicles, cleaning_sql.CLEANSED_ROWS),
    "cleansed_by_year_layout": (jobs.cleansed_by_year_layout, cleaning_sql.CLEANSED_ROWS_OF_2016),
    "parquet_sink": (jobs.parquet_sink, "SELECT * FROM damage_raw"),
    "rejected_rows_report": (jobs.rejected_rows_report, audits_sql.REJECTED_BY_REASON),
    "column_null_profile": (jobs.column_null_profile, audits_sql.COLUMN_NULL_PROFILE),
    "duplicate_groups": (jobs.duplicate_groups, audits_sql.DUPLICATE_GROUPS),
    "shard_row_audit": (jobs.shard_row_audit, audits_sql.SHARD_ROW_COUNTS),
    "label_spelling_variants": (jobs.label_spelling_variants, audits_sql.LABEL_SPELLINGS),
    "strip_spaces_and_dots": (jobs.strip_spaces_and_dots, audits_sql.LABELS_STRIPPED_OF_SPACES_AND_DOTS),
    "lowercase": (jobs.lowercase_labels, audits_sql.LABELS_LOWERCASED),
    "strip_symbols": (jobs.strip_symbols_labels, audits_sql.LABELS_STRIPPED_OF_SYMBOLS),
    "normalize_labels": (jobs.normalize_labels, audits_sql.LABELS_NORMALIZED),
    "lenient_int_cast": (jobs.lenient_int_cast, audits_sql.YEARS_AS_INT),
    "lenient_double_cast": (jobs.lenient_double_cast, audits_sql.AMOUNTS_AS_DOUBLE),
    "damage_report": (jobs.damage_report, reporting_sql.DAMAGE_REPORT),
    "csv_sink": (jobs.csv_sink, reporting_sql.DAMAGE_REPORT),
    "grouped_average": (jobs.grouped_average, reporting_sql.RAW_GROUP_AVERAGES),
    "grouped_average_with_counts": (jobs.grouped_average_with_counts, reporting_sql.REPORT_WITH_COUNTS),
    "year_slice": (jobs.year_slice, reporting_sql.REPORT_YEAR_SLICE),
    "rank_in_group": (jobs.rank_in_group, reporting_sql.RANK_IN_COUNTRY),
    "top_n_per_group": (jobs.top_n_per_group, reporting_sql.TOP_TEN_OF_2016),
    "top_damage_by_country": (jobs.top_damage_by_country, reporting_sql.TOP_TEN_OF_2016),
    "top_n_all_years": (jobs.top_n_all_years, reporting_sql.TOP_TEN_ALL_YEARS),
    "top_n_every_year": (jobs.top_n_every_year, reporting_sql.TOP_TEN_EVERY_YEAR),
    "preview": (jobs.preview, reporting_sql.REPORT_PREVIEW),
    "mart_length_validation": (jobs.mart_length_validation, reporting_sql.OVERLONG_REPORT_ROWS),
    "csv_scan": (jobs.csv_scan, shard_text_sql.SHARD_RECORDS),
    "ragged_line_report": (jobs.ragged_line_report, shard_text_sql.RAGGED_LINES),
    "shard_header_check": (jobs.shard_header_check, shard_text_sql.HEADER_CHECK),
    "missing_shard_check": (jobs.missing_shard_check, shards_sql.MISSING_SHARDS),
    "resume_stopped_run": (jobs.resume_stopped_run, shards_sql.SHARDS_TO_RESUME),
    "mart_bulk_load": (jobs.mart_bulk_load, reporting_sql.DAMAGE_REPORT),
    "mart_view": (jobs.mart_view, reporting_sql.TOP_TEN_OF_2016),
    "mart_year_overwrite": (jobs.mart_year_overwrite, incremental_sql.REPORT_OF_UNION),
    "cleanse_new_shards": (jobs.cleanse_new_shards, incremental_sql.CLEANSED_ROWS_OF_UNION),
    "report_incremental_merge": (jobs.report_incremental_merge, incremental_sql.REPORT_OF_UNION),
    "daily_scheduled_run": (jobs.daily_scheduled_run, incremental_sql.TOP_TEN_OF_2016_OF_UNION),
    "late_row_audit": (jobs.late_row_audit, audits_sql.LATE_ROWS_PER_SHARD),
    "shard_row_reconciliation": (jobs.shard_row_reconciliation, shards_sql.ROW_RECONCILIATION),
    "country_spelling_variants": (jobs.country_spelling_variants, audits_sql.COUNTRY_SPELLING_VARIANTS),
    "land_pending_shards": (jobs.land_pending_shards, shards_sql.LANDING_ATTEMPTS),
    "republished_shards_refresh": (jobs.republished_shards_refresh, incremental_sql.REPORT_WITH_DELIVERY),
    "top_damage_evidence": (jobs.top_damage_evidence, history_sql.EVIDENCE),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    tables = data_dir(folder)
    assert_same_rows(job(spark, tables), tables, sql)
