"""Operators whose work per task stays bounded on long columns and large vocabularies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlift.operators.distributions import kernel_density
from ledgerlift.operators.encoding import index_by_dictionary, level_dictionary
from ledgerlift.operators.quantiles import quantiles_of_long


@pytest.mark.parametrize("few_groups", [True, False])
def test_narrowed_brackets_keep_quantiles_exact(spark, few_groups):
    rng = np.random.default_rng(3)
    groups = {"spread": rng.normal(size=20_000), "hot": np.concatenate([np.full(9_000, 0.5), rng.uniform(size=11_000)]),
              "two": np.repeat([1.0, 2.0], 5_000), "one": np.array([4.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    long = spark.createDataFrame(rows, "g string, value double").repartition(5)
    qs = [0.0, 0.25, 0.5, 0.9999, 1.0]
    got = quantiles_of_long(long, ["g"], qs, accuracy=1000, few_groups=few_groups, max_bracket=20).collect()
    assert len(got) == len(groups) * len(qs)
    for r in got:
        assert r["value"] == pytest.approx(float(np.quantile(groups[r["g"]], r["q"])), abs=1e-12), r


def test_large_vocabularies_are_indexed_in_order(spark):
    # Made-up names: 30,000 rare levels, one that holds a third of the rows, and gaps.
    name = F.when(F.col("id") % 3 == 0, "common é").when(F.col("id") % 50 == 1, None).otherwise(
        F.concat(F.lit("n"), F.col("id") % 30_000))
    df = spark.range(60_000).select("id", name.alias("name"), F.when(F.col("id") % 2 == 0, "b").otherwise("a").alias("index_0"),
                                    F.lit(None).cast("string").alias("void"))
    cols = ["name", "index_0", "void"]
    out = index_by_dictionary(df, level_dictionary(df, cols), cols)
    assert out.columns == df.columns
    got = out.toPandas().set_index("id").sort_index()
    want = df.toPandas().set_index("id").sort_index()
    for c in cols:
        levels = {v: i for i, v in enumerate(sorted(want[c].dropna().unique()))}
        assert got[c].tolist() == [levels.get(v, len(levels)) for v in want[c]], c
    assert out.schema["name"].metadata["ml_attr"]["num_vals"] == want["name"].nunique() + 1


def test_densities_equal_the_sum_of_all_kernels(spark):
    rng = np.random.default_rng(8)
    groups = {1: rng.normal(size=3_000), 2: np.concatenate([rng.exponential(size=500), [60.0, 1_000.0]]), 3: np.array([1.0, 2.0])}
    long = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g int, value double")
    got = kernel_density(long, ["g"]).toPandas()
    assert len(got) == 600
    for g, rows in got.groupby("g"):
        v = groups[g]
        h = v.std(ddof=1) * len(v) ** -0.2
        z = (rows["x"].to_numpy()[:, None] - v) / h
        want = np.exp(-0.5 * z * z).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(rows["density"], want, rtol=1e-8, atol=1e-12)
