"""Profiling jobs against their reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from ledgerlift.jobs import profiles as jobs

from .conftest import assert_matches_sql

CASES = [
    (jobs.table_overview, jobs.TABLE_OVERVIEW_SQL, ["table_name", "column_name"]),
    (jobs.missing_report, jobs.MISSING_REPORT_SQL, ["table_name", "column_name"]),
    (jobs.top_missing_columns, jobs.TOP_MISSING_COLUMNS_SQL, ["rank"]),
    (jobs.distinct_key_counts, jobs.DISTINCT_KEY_COUNTS_SQL, ["table_name", "column_name"]),
    (jobs.describe_numeric, jobs.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (jobs.target_class_balance, jobs.TARGET_CLASS_BALANCE_SQL, ["TARGET"]),
    (jobs.refusal_reason_counts, jobs.REFUSAL_REASON_COUNTS_SQL, ["CODE_REJECT_REASON"]),
    (jobs.rejections_per_client_distribution, jobs.REJECTIONS_PER_CLIENT_DISTRIBUTION_SQL, ["n_rejections"]),
    (jobs.categorical_profile, jobs.CATEGORICAL_PROFILE_SQL, ["table_name", "column_name", "value"]),
    (jobs.history_status_counts, jobs.HISTORY_STATUS_COUNTS_SQL, ["table_name", "NAME_CONTRACT_STATUS"]),
    (jobs.large_amount_share, jobs.LARGE_AMOUNT_SHARE_SQL, ["column_name"]),
    (jobs.target_rate_by_cohort, jobs.TARGET_RATE_BY_COHORT_SQL, ["cohort", "TARGET"]),
    (jobs.amount_quantiles, jobs.AMOUNT_QUANTILES_SQL, ["column_name", "q"]),
    (jobs.iqr_outlier_report, jobs.IQR_OUTLIER_REPORT_SQL, ["column_name"]),
    (jobs.correlation_matrix, jobs.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    (jobs.top_correlated_pairs, jobs.TOP_CORRELATED_PAIRS_SQL, ["rank"]),
    (jobs.decision_age_histogram, jobs.DECISION_AGE_HISTOGRAM_SQL, ["bin"]),
    (jobs.density_by_target, jobs.DENSITY_BY_TARGET_SQL, ["TARGET", "point"]),
    (jobs.box_stats, jobs.BOX_STATS_SQL, ["column_name", "TARGET"]),
    (jobs.joint_distribution, jobs.JOINT_DISTRIBUTION_SQL, ["income_bin", "credit_bin"]),
    (jobs.income_below_quantile, jobs.INCOME_BELOW_QUANTILE_SQL, ["SK_ID_CURR"]),
    (jobs.bureau_balance_preview, jobs.BUREAU_BALANCE_PREVIEW_SQL, ["row_number"]),
    (jobs.credits_per_client_stats, jobs.CREDITS_PER_CLIENT_STATS_SQL, None),
    (jobs.bureau_key_coverage, jobs.BUREAU_KEY_COVERAGE_SQL, None),
    (jobs.loan_history_coverage, jobs.LOAN_HISTORY_COVERAGE_SQL, ["history_table"]),
    (jobs.sparse_column_report, jobs.SPARSE_COLUMN_REPORT_SQL, ["column_name"]),
    (jobs.feature_auc_scan, jobs.FEATURE_AUC_SCAN_SQL, ["column_name"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, duck, job, sql, keys):
    assert_matches_sql(job(spark, tables_dir), duck, sql, keys, rel=1e-8, abs_tol=1e-9)
