"""Feature and rollup jobs against their reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from ledgerlift.jobs import features as jobs

from .conftest import assert_matches_sql

CASES = [
    (jobs.application_features, jobs.APPLICATION_FEATURES_SQL, ["SK_ID_CURR"]),
    (jobs.affordability_features, jobs.AFFORDABILITY_FEATURES_SQL, ["SK_ID_CURR"]),
    (jobs.clean_application, jobs.CLEAN_APPLICATION_SQL, ["SK_ID_CURR"]),
    (jobs.cleaning_report, jobs.CLEANING_REPORT_SQL, ["column_name"]),
    (jobs.bureau_credit_features, jobs.BUREAU_CREDIT_FEATURES_SQL, ["SK_ID_BUREAU"]),
    (jobs.bureau_balance_rollup, jobs.BUREAU_BALANCE_ROLLUP_SQL, ["SK_ID_BUREAU"]),
    (jobs.previous_application_features, jobs.PREVIOUS_APPLICATION_FEATURES_SQL, ["SK_ID_PREV"]),
    (jobs.installment_features, jobs.INSTALLMENT_FEATURES_SQL, None),
    (jobs.installments_rollup, jobs.INSTALLMENTS_ROLLUP_SQL, ["SK_ID_CURR", "SK_ID_PREV"]),
    (jobs.card_features, jobs.CARD_FEATURES_SQL, None),
    (jobs.credit_card_rollup, jobs.CREDIT_CARD_ROLLUP_SQL, ["SK_ID_CURR", "SK_ID_PREV"]),
    (jobs.pos_cash_rollup, jobs.POS_CASH_ROLLUP_SQL, ["SK_ID_CURR", "SK_ID_PREV"]),
    (jobs.late_payment_profile, jobs.LATE_PAYMENT_PROFILE_SQL, ["SK_ID_CURR"]),
    (jobs.payment_volatility, jobs.PAYMENT_VOLATILITY_SQL, ["SK_ID_CURR"]),
    (jobs.rejected_count, jobs.REJECTED_COUNT_SQL, ["SK_ID_CURR"]),
    (jobs.high_utilization_share, jobs.HIGH_UTILIZATION_SHARE_SQL, ["SK_ID_CURR"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, duck, job, sql, keys):
    assert_matches_sql(job(spark, tables_dir), duck, sql, keys)
