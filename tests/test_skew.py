"""Results stay exact when one key or one value holds a third of the rows."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerlift.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("accuracy", [10000, 50])
def test_hot_value_quantiles_are_exact(spark, accuracy):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=6000), np.full(3000, 0.25), rng.uniform(-3, 3, size=300)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    qs = [0.0, 0.1, 0.3333, 0.5, 0.6667, 0.9, 0.9999, 1.0]
    got = {r["q"]: r["value"] for r in exact_quantiles(df, ["x"], qs, accuracy=accuracy).collect()}
    for q in qs:
        assert got[q] == pytest.approx(float(np.quantile(values, q)), abs=1e-12)
