"""Properties of the splits, preprocessing, AUC and model fits."""

from __future__ import annotations

import math
import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlift.jobs import models
from ledgerlift.ml import tuning
from ledgerlift.ml.preprocessing import FeatureSpec, class_weights, fit_medians, fit_preprocessor, fit_standardizer
from ledgerlift.ml.splits import stratified_folds, stratified_split, holdout_quotas
from ledgerlift.ml.tuning import (
    cross_validate, fit_trials, holdout_scores, prepare_folds, propose_trials, tune_and_evaluate, tune_families,
)
from ledgerlift.sources.tables import read_table


def test_holdout_quotas_largest_remainder():
    assert holdout_quotas({0: 690, 1: 60}, 0.2) == {0: 138, 1: 12}
    q = holdout_quotas({0: 7, 1: 3}, 0.25)   # T = 3: floors 1 and 0, remainders .75 and .75
    assert sum(q.values()) == 3 and q == {0: 2, 1: 1}


def test_split_is_exact_and_order_free(spark, tables_dir):
    app = read_table(spark, tables_dir, "application").select("SK_ID_CURR", "TARGET")
    a = stratified_split(app, "SK_ID_CURR", "TARGET")
    b = stratified_split(app.repartition(5).orderBy(F.rand(3)), "SK_ID_CURR", "TARGET")
    ra = {r["SK_ID_CURR"]: r["is_test"] for r in a.collect()}
    rb = {r["SK_ID_CURR"]: r["is_test"] for r in b.collect()}
    assert ra == rb
    counts = {}
    for r in a.collect():
        counts.setdefault(r["TARGET"], [0, 0])[int(r["is_test"])] += 1
    n = sum(sum(v) for v in counts.values())
    quotas = holdout_quotas({k: sum(v) for k, v in counts.items()}, 0.2)
    assert sum(v[1] for v in counts.values()) == math.ceil(0.2 * n)
    assert {k: v[1] for k, v in counts.items()} == quotas


def test_folds_balanced(spark, tables_dir):
    app = read_table(spark, tables_dir, "application").select("SK_ID_CURR", "TARGET")
    folds = stratified_folds(app, "SK_ID_CURR", "TARGET", 5).collect()
    per = {}
    for r in folds:
        per.setdefault(r["TARGET"], [0] * 5)[r["fold"]] += 1
    for counts in per.values():
        assert max(counts) - min(counts) <= 1
    totals = [sum(per[c][k] for c in per) for k in range(5)]
    assert max(totals) - min(totals) <= 2
    again = {r["SK_ID_CURR"]: r["fold"] for r in stratified_folds(app.repartition(3), "SK_ID_CURR", "TARGET", 5).collect()}
    assert again == {r["SK_ID_CURR"]: r["fold"] for r in folds}


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_medians_ignore_test_rows(spark, tables_dir):
    app = read_table(spark, tables_dir, "application")
    split = stratified_split(app, "SK_ID_CURR", "TARGET")
    train = split.where(~F.col("is_test"))
    tampered = split.withColumn(
        "AMT_CREDIT", F.when(F.col("is_test"), F.lit(1e12)).otherwise(F.col("AMT_CREDIT"))
    ).where(~F.col("is_test"))
    assert fit_medians(train, ["AMT_CREDIT"]) == fit_medians(tampered, ["AMT_CREDIT"])
    pdf = train.select("AMT_CREDIT").toPandas()
    assert fit_medians(train, ["AMT_CREDIT"])["AMT_CREDIT"] == pytest.approx(float(pdf["AMT_CREDIT"].median()))


def test_trials_are_seeded_and_in_bounds():
    a = propose_trials("lightgbm", 5, seed=42)
    assert a == propose_trials("lightgbm", 5, seed=42)
    assert a != propose_trials("lightgbm", 5, seed=1)
    for t in a:
        assert 20 <= t["num_leaves"] <= 150 and 0.01 <= t["learning_rate"] <= 0.3
        assert 1e-8 <= t["reg_alpha"] <= 10 and 1e-8 <= t["reg_lambda"] <= 10
    with pytest.raises(ValueError):
        propose_trials("perceptron", 1)


def test_standardizer_of_known_columns(spark):
    df = spark.createDataFrame([(1.0, 0.1, 0.0), (2.0, 0.1, 0.0), (6.0, 0.1, 1.0)], "a double, b double, c double")
    found = fit_standardizer(df, ["a", "b", "c"])
    assert found["a"] == pytest.approx((3.0, math.sqrt(14 / 3), math.sqrt(14 / 3)))
    assert found["b"] == pytest.approx((0.1, 0.0, 1.0))
    assert found["c"] == pytest.approx((1 / 3, math.sqrt(2) / 3, math.sqrt(2) / 3))
    assert fit_standardizer(df.limit(0), ["a"]) == {"a": (0.0, 0.0, 1.0)}


def test_class_weights_balance_the_classes(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "y int")
    assert class_weights(df, "y") == {0: pytest.approx(8 / 12), 1: pytest.approx(2.0)}


def _labelled(spark, rows=400):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(rows, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(size=rows) > 0.5).astype(int)
    return spark.createDataFrame([(i, int(t), *map(float, v)) for i, (t, v) in enumerate(zip(y, x))], "id int, y int, a double, b double, c double")


def test_tuning_returns_test_rows_and_predictions(spark):
    result = tune_and_evaluate(spark, _labelled(spark), FeatureSpec("id", "y", ("a", "b", "c"), ()), "logistic", n_trials=2, n_folds=2)
    rows = [(r["y"], r["prob_default"]) for r in result.predictions.collect()]
    assert len(rows) == result.n_test == result.test.count() == 80
    assert result.test_auc == pytest.approx(_brute_auc(rows), abs=1e-12)
    assert all(not fold.fit_data.storageLevel.useMemory for fold in result.search.folds)


def test_families_tuned_together_score_like_alone(spark):
    df, spec = _labelled(spark, 200), FeatureSpec("id", "y", ("a", "b", "c"), ())
    both = tune_families(spark, df, spec, {"xgboost": 2, "lightgbm": 1}, n_folds=2)
    alone = tune_and_evaluate(spark, df, spec, "lightgbm", n_trials=1, n_folds=2)
    assert [r.family for r in both] == ["xgboost", "lightgbm"]
    assert (both[1].cv_auc, both[1].test_auc) == (alone.cv_auc, alone.test_auc)


def test_a_failing_fold_scores_zero(spark):
    df = _labelled(spark, 100)
    folds = prepare_folds(spark, df, FeatureSpec("id", "y", ("a", "no such column"), ()), "logistic", 2)
    found = cross_validate(folds, "logistic", {"C": 1.0})
    assert [(r["auc"], r["status"], r["n_fit"] + r["n_valid"]) for r in found] == [(0.0, "failed", 100)] * 2
    assert all(r["error"] for r in found)


def test_holdout_rows_are_scored_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def chance(number):
        scored.add(1)
        return number / 100

    class Model:
        pre = SimpleNamespace(spec=SimpleNamespace(label="y"))

        def predict(self, df, keep):
            return df.select("y", *keep, chance("id").alias("prob_default"))

    rows = spark.range(100).select("id", (F.col("id") >= 50).cast("int").alias("y"))
    n_train, n_test, train_auc, test_auc = holdout_scores(Model(), rows.where("id < 80"), rows.where("id >= 80"))
    assert (n_train, n_test, train_auc, test_auc) == (80, 20, 1.0, None)
    assert scored.value == 100


def test_variants_with_the_same_features_are_prepared_once(spark, small_dir, monkeypatch):
    prepared, prepare = [], tuning.fit_preprocessor
    monkeypatch.setattr(tuning, "fit_preprocessor", lambda *a, **k: prepared.append(a) or prepare(*a, **k))
    for family in ("random_forest", "gradient_boosting"):
        monkeypatch.setitem(tuning.BASELINE_PARAMS, family, {"n_estimators": 2, "max_depth": 2})
    rows = models.compare_variants(spark, small_dir).collect()
    assert len(prepared) == 3
    assert {tuple(r)[:4] for r in rows} == set(models.VARIANTS)
    sizes = {tuple(r)[1:3]: r["n_features"] for r in rows}
    assert sizes["app", True] < sizes["app", False] < sizes["app_bureau", False]
