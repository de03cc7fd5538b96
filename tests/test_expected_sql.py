"""Each job's rows equal those of its expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from loadsmith.plans import enrich, enrich_sql, feed_jobs, feed_sql, single_view, suites, suites_sql
from oracle import compare, duckdb_rows

CASES = {
    "resolved_students": (feed_jobs.resolved_students, feed_sql.RESOLVED_STUDENTS),
    "students_with_department": (feed_jobs.students_with_department, feed_sql.STUDENTS_WITH_DEPARTMENT),
    "base_without_delta": (feed_jobs.base_without_delta, feed_sql.BASE_WITHOUT_DELTA),
    "base_upserted_with_delta": (feed_jobs.base_upserted_with_delta, feed_sql.BASE_UPSERTED_WITH_DELTA),
    "base_and_delta_rows": (feed_jobs.base_and_delta_rows, feed_sql.BASE_AND_DELTA_ROWS),
    "feed_row_count": (feed_jobs.feed_row_count, feed_sql.FEED_ROW_COUNT),
    "feed_with_flat_address": (feed_jobs.feed_with_flat_address, feed_sql.FEED_WITH_FLAT_ADDRESS),
    "feed_by_enrolment": (feed_jobs.feed_by_enrolment, feed_sql.FEED_BY_ENROLMENT),
    "feed_flattened": (feed_jobs.feed_flattened, feed_sql.FEED_FLATTENED),
    "feed_without_lists": (feed_jobs.feed_without_lists, feed_sql.FEED_WITHOUT_LISTS),
    "batch_zero_through_view": (feed_jobs.batch_zero_through_view, feed_sql.BATCH_ZERO_ROWS),
    "unknown_departments": (feed_jobs.unknown_departments, feed_sql.UNKNOWN_DEPARTMENTS),
    "lost_updates": (feed_jobs.lost_updates, feed_sql.LOST_UPDATES),
    "load_change_summary": (feed_jobs.load_change_summary, feed_sql.LOAD_CHANGE_SUMMARY),
    "first_delta_diff": (feed_jobs.first_delta_diff, feed_sql.FIRST_DELTA_DIFF),
    "duplicate_feed_records": (feed_jobs.duplicate_feed_records, feed_sql.DUPLICATE_FEED_RECORDS),
    "newest_record_target": (feed_jobs.newest_record_target, feed_sql.NEWEST_RECORD_TARGET),
    "validate_and_quarantine": (feed_jobs.validate_and_quarantine, feed_sql.FEED_VALIDATION),
    "student_history": (feed_jobs.student_history, feed_sql.STUDENT_HISTORY),
    "replay_feed": (feed_jobs.replay_feed, feed_sql.REPLAYED_TARGET),
    "replay_and_publish": (feed_jobs.replay_and_publish, feed_sql.REPLAYED_TARGET),
    "target_without_faulty_batch": (feed_jobs.target_without_faulty_batch, feed_sql.TARGET_WITHOUT_FAULTY_BATCH),
    "earlier_version": (feed_jobs.earlier_version, feed_sql.FIRST_VERSION),
    "publish_two_batches": (feed_jobs.publish_two_batches, feed_sql.SECOND_PUBLISHED_BATCH),
    "replay_versions": (feed_jobs.replay_versions, feed_sql.REPLAY_VERSION_ROWS),
    "enrich_and_save": (enrich.enrich_and_save, enrich_sql.ENRICHED_CUSTOMERS),
    "enrichment_coverage": (enrich.enrichment_coverage, enrich_sql.ENRICHMENT_COVERAGE),
    "label_conflicts": (enrich.label_conflicts, enrich_sql.LABEL_CONFLICTS),
    "enrich_then_refresh": (enrich.enrich_then_refresh, enrich_sql.REFRESHED_ENRICHMENT),
    "profile_rows_with_entity": (enrich.profile_rows_with_entity, enrich_sql.PROFILE_WITH_ENTITY),
    "profile_rows_with_account": (enrich.profile_rows_with_account, enrich_sql.PROFILE_WITH_ACCOUNT),
    "profile_rows_with_segment_label": (enrich.profile_rows_with_segment_label,
                                        enrich_sql.PROFILE_WITH_SEGMENT_LABEL),
    "entity_id_text": (enrich.entity_id_text, enrich_sql.ENTITY_ID_TEXT),
    "entity_lineage_digits": (enrich.entity_lineage_digits, enrich_sql.ENTITY_LINEAGE_DIGITS),
    "profile_priority_duns": (enrich.profile_priority_duns, enrich_sql.PROFILE_PRIORITY_DUNS),
    "profile_derived_columns": (enrich.profile_derived_columns, enrich_sql.PROFILE_DERIVED_COLUMNS),
    "distinct_segment_pairs": (enrich.distinct_segment_pairs, enrich_sql.DISTINCT_SEGMENT_PAIRS),
    "refresh_diff": (enrich.refresh_diff, enrich_sql.REFRESH_DIFF),
    "enrichment_priority_conflicts": (enrich.enrichment_priority_conflicts, enrich_sql.PRIORITY_CONFLICTS),
    "save_single_view": (single_view.save_single_view, single_view.SINGLE_VIEW),
    "near_misses": (single_view.near_misses, single_view.NEAR_MISSES),
    "recorded_run_summary": (suites.recorded_run_summary, suites_sql.RUN_SUMMARY),
    "latest_case_outcomes": (suites.latest_case_outcomes, suites_sql.LATEST_CASE_OUTCOMES),
    "flaky_test_cases": (suites.flaky_test_cases, suites_sql.FLAKY_CASES),
    "results_and_monthly_history": (suites.results_and_monthly_history, suites_sql.RESULTS_AND_HISTORY),
    "check_count_trend": (suites.check_count_trend, suites_sql.COUNT_TREND),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, data_dir, name, scale):
    tables_dir = os.path.join(data_dir, scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    ok, message = compare(job(spark, tables_dir).collect(), duckdb_rows(tables_dir, sql))
    assert ok, message
