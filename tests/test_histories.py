"""Ledgers, monthly series, look-back features and training sets: SQL over two sets of tables, and hand-worked rows."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from ledgerlift.jobs import histories as jobs
from ledgerlift.plans import histories as hist
from ledgerlift.sources.tables import CREDIT_TABLES, SCHEMAS

from .conftest import assert_matches_sql, data_root

CASES = [
    (jobs.instalment_ledger, jobs.INSTALMENT_LEDGER_SQL, ["SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER"]),
    (jobs.client_monthly_panel, jobs.CLIENT_MONTHLY_PANEL_SQL, ["SK_ID_CURR", "MONTHS_BALANCE"]),
    (jobs.credit_status_transitions, jobs.CREDIT_STATUS_TRANSITIONS_SQL, ["from_status", "to_status"]),
    (jobs.planned_applicant_features, jobs.PLANNED_APPLICANT_FEATURES_SQL, ["SK_ID_CURR"]),
    (jobs.recent_behaviour_features, jobs.RECENT_BEHAVIOUR_FEATURES_SQL, ["SK_ID_CURR"]),
    (jobs.past_loan_training_set, jobs.PAST_LOAN_TRAINING_SET_SQL, ["SK_ID_PREV"]),
    (jobs.loan_vintage_curves, jobs.LOAN_VINTAGE_CURVES_SQL, ["years_ago", "month_on_book"]),
    (jobs.income_correlations, jobs.INCOME_CORRELATIONS_SQL, ["column_name"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, keys):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    for name in CREDIT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    assert_matches_sql(job(spark, path), con, sql, keys, rel=1e-9, abs_tol=1e-8)


def _rows(spark, name, *rows):
    blank = {f.name: None for f in SCHEMAS[name].fields}
    return spark.createDataFrame([blank | row for row in rows], SCHEMAS[name])


def test_part_payments_of_an_instalment(spark):
    due = {"SK_ID_CURR": 1, "SK_ID_PREV": 2, "NUM_INSTALMENT_NUMBER": 3, "DAYS_INSTALMENT": -30.0, "AMT_INSTALMENT": 100.0}
    row, = hist.instalment_ledger(_rows(
        spark, "installments_payments", due | {"AMT_PAYMENT": 60.0, "DAYS_ENTRY_PAYMENT": -32.0},
        due | {"AMT_PAYMENT": 40.0, "DAYS_ENTRY_PAYMENT": -25.0}, due | {"NUM_INSTALMENT_NUMBER": None, "AMT_PAYMENT": 7.0})).collect()
    assert (row["n_payments"], row["amt_paid"], row["amt_open"], row["days_late"]) == (2, 100.0, 0.0, 5.0)


def test_transitions_do_not_bridge_gaps(spark):
    months = [(-4, "0"), (-3, "0"), (-2, "1"), (-1, None), (0, "C")]
    rows = _rows(spark, "bureau_balance", *[{"SK_ID_BUREAU": 1, "MONTHS_BALANCE": m, "STATUS": s} for m, s in months + months[:2]])
    assert {tuple(r) for r in hist.credit_status_transitions(rows).collect()} == {("0", "0", 1, 0.5), ("0", "1", 1, 0.5)}


def test_loans_leave_the_curve_at_their_age(spark):
    loans = _rows(spark, "previous_application", *[{"SK_ID_CURR": 1, "SK_ID_PREV": k, "DAYS_DECISION": -100} for k in (1, 2)])
    cards = _rows(spark, "credit_card_balance", *[{"SK_ID_CURR": 1, "SK_ID_PREV": 1, "MONTHS_BALANCE": m, "SK_DPD": 40 if m == -2 else 0}
                                                  for m in (-4, -3, -2, -1)])
    sales = _rows(spark, "pos_cash_balance", {"SK_ID_CURR": 1, "SK_ID_PREV": 2, "MONTHS_BALANCE": -2})
    curve = hist.loan_vintage_curves(loans, cards, sales).orderBy("month_on_book").collect()
    assert [(r["n_loans"], r["n_arrears"]) for r in curve] == [(2, 0), (2, 0), (1, 1), (1, 1)]


def test_what_happens_later_is_not_known(spark):
    client = {"SK_ID_CURR": 1}
    loans = [client | {"SK_ID_PREV": 1, "DAYS_DECISION": -500, "NAME_CONTRACT_STATUS": "Approved"},
             client | {"SK_ID_PREV": 2, "DAYS_DECISION": -100, "NAME_CONTRACT_STATUS": "Approved"}]
    paid = [client | {"SK_ID_PREV": k, "DAYS_INSTALMENT": d, "DAYS_ENTRY_PAYMENT": d + 2} for k, d in ((1, -400.0), (2, -50.0))]
    credits = [client | {"SK_ID_BUREAU": 1, "DAYS_CREDIT": -600, "DAYS_ENDDATE_FACT": -300.0}]
    known = lambda loans, paid, credits: {r["SK_ID_PREV"]: tuple(r)[4:] for r in hist.past_loan_training_set(
        _rows(spark, "previous_application", *loans), _rows(spark, "installments_payments", *paid), _rows(spark, "bureau", *credits)).collect()}
    want = {1: (0, 0, 0, None, 1), 2: (1, 0, 1, 2.0, 0)}
    assert known(loans, paid, credits) == want
    later = client | {"DAYS_DECISION": -100, "SK_ID_PREV": 3, "NAME_CONTRACT_STATUS": "Refused"}
    assert known([*loans, later], [*paid, client | {"SK_ID_PREV": 9, "DAYS_INSTALMENT": -300.0, "DAYS_ENTRY_PAYMENT": -100.0}],
                 [*credits, client | {"SK_ID_BUREAU": 2, "DAYS_CREDIT": -100}]) == want


def test_boxes_before_and_after_cleaning(spark, tables_dir):
    got = jobs.cleaning_box_stats(spark, tables_dir).toPandas().set_index(["column_name", "stage"])
    assert len(got) == 22
    same = got.loc["DAYS_EMPLOYED"]
    assert same.loc["before"].equals(same.loc["after"])
    income = spark.read.parquet(f"{tables_dir}/application.parquet").select("AMT_INCOME_TOTAL").dropna().toPandas().to_numpy()[:, 0]
    row = got.loc[("AMT_INCOME_TOTAL", "before")]
    q1, median, q3 = np.quantile(income, [0.25, 0.5, 0.75])
    high = q3 + 1.5 * (q3 - q1)
    assert (row["q1"], row["median"], row["q3"], row["whisker_high"]) == pytest.approx((q1, median, q3, income[income <= high].max()))
    assert row["n_outliers"] == ((income > high) | (income < q1 - 1.5 * (q3 - q1))).sum()
    assert row["n_values"] == got.loc[("AMT_INCOME_TOTAL", "after"), "n_values"] == len(income)
