"""Hand-worked cases for the feature formulas, rollups and reports.

Each case builds a few rows by hand, including missing values, zero
denominators and ties, and checks the exact expected numbers.
"""

from __future__ import annotations

import pytest

from ledgerlift.functions.columns import sanitize_name, unique_clean_names
from ledgerlift.operators.distributions import histogram
from ledgerlift.operators.encoding import fit_vocabulary, one_hot
from ledgerlift.operators.profiling import correlation_matrix, iqr_outlier_report
from ledgerlift.operators.quantiles import exact_quantiles


def test_one_hot_levels(spark):
    df = spark.createDataFrame([("b",), ("a",)], "c string")
    out = one_hot(df, fit_vocabulary(df))
    assert out.columns == ["c_a", "c_b", "c_nan"]
    assert [tuple(r) for r in out.collect()] == [(0, 1, 0), (1, 0, 0)]


def test_names():
    assert sanitize_name("PREV_X_a / b (c)_MEAN") == "PREV_X_a_b_c__MEAN"
    assert unique_clean_names(["a b", "a_b", "A_B"]) == ["a_b", "a_b_2", "A_B_3"]


def test_quantiles_fences_and_outliers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = {r["q"]: r["value"] for r in exact_quantiles(df, ["x"], [0.5, 0.9999]).collect()}
    assert q[0.5] == 2.5 and q[0.9999] == pytest.approx(9.9979)
    r = iqr_outlier_report(df, ["x"]).first()
    assert (r["lower"], r["upper"], r["n_outliers"], r["pct_outliers"]) == (-2.75, 9.25, 1, 25.0)
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, ["x"], [0.5]).first()["value"] is None


def test_correlation_pairs(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 7.0), (2.0, 1.0, 7.0), (3.0, 7.0, 7.0), (None, 4.0, 7.0), (5.0, None, 7.0)], "a double, b double, c double"
    )
    got = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.777714, abs=1e-6) and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    rows = histogram(df, "x", 2).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 3]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram(const, "x", 2).orderBy("bin").collect()
    assert (rows[0]["lower"], rows[-1]["upper"]) == (2.5, 3.5) and sum(r["n"] for r in rows) == 2
