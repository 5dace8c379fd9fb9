"""Correlations over gaps against pandas, and bands of scores against a plain sort."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgerlift.operators import profiling as prof


def test_correlations_respect_gaps_in_every_pair(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(1e6, 1, (4000, 5))
    values[:, 1] += values[:, 0]
    values[:, 2] = np.exp(4 * rng.normal(size=4000))
    values[rng.random(values.shape) < 0.3] = np.nan
    values[:, 3] = np.where(np.isnan(values[:, 0]), values[:, 3], 0.1)  # constant wherever column 0 is present
    values[:, 4] = np.nan
    frame = pd.DataFrame(values, columns=list("abcde"))
    rows = [[None if math.isnan(v) else v for v in row] for row in values.tolist()]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(7)
    got = {(r["col_a"], r["col_b"]): (r["r"], r["n_pairs"]) for r in prof.correlation_matrix(df, list("abcde")).collect()}
    assert len(got) == 25
    for (a, b), (r, n) in got.items():
        both = frame[[a, b]].dropna() if a != b else frame[[a]].dropna()
        assert n == len(both)
        if n < 2 or (both.nunique() == 1).any():
            assert r is None, (a, b)
        else:
            assert r == pytest.approx(both[a].corr(both[b]), rel=1e-9, abs=1e-9) and r == got[b, a][0], (a, b)


def test_label_correlation_of_expressions(spark):
    df = spark.createDataFrame([(1, "x", 0), (2, "y", 1), (4, "x", 0), (None, "y", 1)], "v int, s string, t int")
    got = {r["feature"]: (r["r"], r["n"]) for r in prof.label_correlation(
        df, {"v": F.col("v"), "is_y": (F.col("s") == "y").cast("int"), "one": F.lit(1)}, "t").collect()}
    assert got["v"] == (pytest.approx(np.corrcoef([1, 2, 4], [0, 1, 0])[0, 1]), 3)
    assert got["is_y"] == (pytest.approx(1.0), 4) and got["one"] == (None, 4)
