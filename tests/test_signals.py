"""Default-signal reports and the wide-table profile: SQL, a hand-made case, and a brute-force check."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pytest

from ledgerlift.jobs import signals
from ledgerlift.jobs.common import tables
from ledgerlift.sources.tables import CREDIT_TABLES, SCHEMAS

from .conftest import assert_matches_sql, data_root

SQL_CASES = [
    (signals.bureau_status_mix_by_target, signals.BUREAU_STATUS_MIX_BY_TARGET_SQL, ["TARGET", "STATUS"]),
    (signals.card_utilization_by_target, signals.CARD_UTILIZATION_BY_TARGET_SQL, ["TARGET"]),
    (signals.late_payment_share_by_target, signals.LATE_PAYMENT_SHARE_BY_TARGET_SQL, ["TARGET"]),
    (signals.previous_outcome_mix_by_target, signals.PREVIOUS_OUTCOME_MIX_BY_TARGET_SQL, ["TARGET", "NAME_CONTRACT_STATUS"]),
]


@pytest.mark.parametrize("job,sql,keys", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, tables_dir, duck, job, sql, keys):
    assert_matches_sql(job(spark, tables_dir), duck, sql, keys, rel=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("job,sql,keys", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_odd_tables_match_sql(spark, job, sql, keys):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    con = duckdb.connect()
    for name in CREDIT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    assert_matches_sql(job(spark, odd), con, sql, keys, rel=1e-9, abs_tol=1e-12)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def _app_row(key, target):
    return {f.name: None for f in SCHEMAS["application"].fields} | {"SK_ID_CURR": key, "TARGET": target}


def test_status_mix_by_hand(spark):
    folder = tempfile.mkdtemp(prefix="status-mix-", dir="/tmp")
    _write(spark, folder, "application", [_app_row(1, 0), _app_row(2, 1)])
    blank = {f.name: None for f in SCHEMAS["bureau"].fields}
    _write(spark, folder, "bureau", [
        blank | {"SK_ID_CURR": 1, "SK_ID_BUREAU": 10},
        blank | {"SK_ID_CURR": 1, "SK_ID_BUREAU": 10},   # repeated credit row: counts once
        blank | {"SK_ID_CURR": 2, "SK_ID_BUREAU": 20},
        blank | {"SK_ID_CURR": 3, "SK_ID_BUREAU": 30},   # client without an application
    ])
    _write(spark, folder, "bureau_balance", [
        {"SK_ID_BUREAU": 10, "MONTHS_BALANCE": 0, "STATUS": "0"},
        {"SK_ID_BUREAU": 10, "MONTHS_BALANCE": -1, "STATUS": "0"},
        {"SK_ID_BUREAU": 10, "MONTHS_BALANCE": -2, "STATUS": "C"},
        {"SK_ID_BUREAU": 20, "MONTHS_BALANCE": 0, "STATUS": "1"},
        {"SK_ID_BUREAU": 20, "MONTHS_BALANCE": -1, "STATUS": None},
        {"SK_ID_BUREAU": 30, "MONTHS_BALANCE": 0, "STATUS": "5"},
        {"SK_ID_BUREAU": 99, "MONTHS_BALANCE": 0, "STATUS": "X"},   # history of an unknown credit
    ])
    got = {(r["TARGET"], r["STATUS"]): (r["n_rows"], r["n_credits"], r["share"])
           for r in signals.bureau_status_mix_by_target(spark, folder).collect()}
    assert got == {
        (0, "0"): (2, 1, 2 / 3), (0, "C"): (1, 1, 1 / 3),
        (1, "1"): (1, 1, 0.5), (1, None): (1, 1, 0.5),
    }


def test_late_shares_by_hand(spark):
    folder = tempfile.mkdtemp(prefix="late-shares-", dir="/tmp")
    _write(spark, folder, "application", [_app_row(k, 0) for k in range(1, 6)])
    blank = {f.name: None for f in SCHEMAS["installments_payments"].fields}
    paid = lambda client, late, rows: [blank | {"SK_ID_CURR": client, "SK_ID_PREV": 1, "DAYS_INSTALMENT": -9.0,
                                                "DAYS_ENTRY_PAYMENT": -8.0 if i < late else -9.0} for i in range(rows)]
    missed = blank | {"SK_ID_CURR": 5, "SK_ID_PREV": 1, "DAYS_INSTALMENT": -9.0}
    _write(spark, folder, "installments_payments", [*paid(1, 0, 3), *paid(2, 1, 10), *paid(3, 1, 5), *paid(4, 1, 2), missed])
    row, = signals.late_payment_share_by_target(spark, folder).collect()
    assert (row["n_clients"], row["min"], row["max"]) == (4, 0.0, 0.5)
    assert (row["q25"], row["median"], row["mean"]) == pytest.approx((0.075, 0.15, 0.2))


def test_feature_table_profile_builds_the_table_once(spark, small_dir, monkeypatch):
    read, report = [], signals.prof.missing_report
    monkeypatch.setattr(signals.prof, "missing_report", lambda wide, *a, **k: read.extend(wide.inputFiles()) or report(wide, *a, **k))
    signals.feature_table_profile(spark, small_dir)
    assert read and not any("application" in file for file in read)
