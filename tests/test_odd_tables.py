"""Jobs over the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerlift.jobs import encoding, features, profiles
from ledgerlift.sources.tables import CREDIT_TABLES

from .conftest import assert_matches_sql, data_root


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for name in CREDIT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    yield con
    con.close()


CASES = [
    (features.late_payment_profile, features.LATE_PAYMENT_PROFILE_SQL, ["SK_ID_CURR"]),
    (features.installments_rollup, features.INSTALLMENTS_ROLLUP_SQL, ["SK_ID_CURR", "SK_ID_PREV"]),
    (features.bureau_balance_rollup, features.BUREAU_BALANCE_ROLLUP_SQL, ["SK_ID_BUREAU"]),
    (features.pos_cash_rollup, features.POS_CASH_ROLLUP_SQL, ["SK_ID_CURR", "SK_ID_PREV"]),
    (features.credit_card_rollup, features.CREDIT_CARD_ROLLUP_SQL, ["SK_ID_CURR", "SK_ID_PREV"]),
    (features.clean_application, features.CLEAN_APPLICATION_SQL, ["SK_ID_CURR"]),
    (profiles.missing_report, profiles.MISSING_REPORT_SQL, ["table_name", "column_name"]),
    (profiles.describe_numeric, profiles.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (profiles.categorical_profile, profiles.CATEGORICAL_PROFILE_SQL, ["table_name", "column_name", "value"]),
    (profiles.bureau_key_coverage, profiles.BUREAU_KEY_COVERAGE_SQL, None),
    (profiles.feature_auc_scan, profiles.FEATURE_AUC_SCAN_SQL, ["column_name"]),
    (profiles.box_stats, profiles.BOX_STATS_SQL, ["column_name", "TARGET"]),
    (encoding.category_vocabulary, encoding.CATEGORY_VOCABULARY_SQL, ["column_name", "level_index"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_sql(spark, odd_dir, odd_duck, job, sql, keys):
    assert_matches_sql(job(spark, odd_dir), odd_duck, sql, keys, rel=1e-8, abs_tol=1e-9)


def test_feature_table_one_row_per_applicant(spark, odd_dir):
    out = features.build_feature_table(spark, odd_dir)
    n = out.count()
    assert n == out.select("SK_ID_CURR").distinct().count()
    assert n == spark.read.parquet(f"{odd_dir}/application.parquet").count()
