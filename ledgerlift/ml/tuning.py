"""Holdout evaluation, cross-validation and seeded hyper-parameter search.

Trial parameters are proposed by a seeded generator (so a seed always proposes
the same trials), each trial is scored by cross-validated ROC-AUC, and the best
trial is refit on all training rows.

All trials and folds are fitted together. The folds are fixed; the preprocessing
of each is fitted once on its fitting rows, and the feature arrays are written.
Logistic regressions then share their passes over the rows, tree ensembles share
binned rows, and one ranking scores every trial of every fold.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.encoding import Vocabulary
from ..session import materialize, run_folder
from .boosting import BinnedRows, Fit, TreeEnsemble, bin_rows, fit_binning, fit_ensembles, score
from .evaluation import roc_auc
from .logistic import LogisticFit, fit_together, logistic_score
from .models import FittedModel, fit_model
from .preprocessing import FAMILIES, NATIVE_CATEGORY_FAMILIES, FeatureSpec, FittedPreprocessor, class_weights, fit_preprocessor
from .splits import stratified_folds, stratified_split
from .trees import TreeParams

SEED = 42

# Search spaces: (kind, low, high) with kind int, float, log (log-uniform) or
# choice (high is None, low lists the options). Bounds are inclusive.
SEARCH_SPACES: dict[str, dict[str, tuple]] = {
    "logistic": {
        "C": ("log", 1e-4, 10.0),
        "class_weight": ("choice", (None, "balanced"), None),
    },
    "random_forest": {
        "n_estimators": ("int", 50, 300),
        "max_depth": ("int", 3, 20),
        "min_samples_split": ("int", 2, 20),
        "min_samples_leaf": ("int", 1, 10),
        "class_weight": ("choice", (None, "balanced"), None),
    },
    "gradient_boosting": {
        "n_estimators": ("int", 50, 200),
        "max_depth": ("int", 2, 8),
        "learning_rate": ("log", 0.01, 0.3),
        "subsample": ("float", 0.6, 1.0),
        "min_samples_split": ("int", 2, 20),
    },
    "xgboost": {
        "n_estimators": ("int", 50, 300),
        "max_depth": ("int", 2, 10),
        "learning_rate": ("log", 0.01, 0.3),
        "subsample": ("float", 0.6, 1.0),
        "colsample_bytree": ("float", 0.6, 1.0),
        "reg_alpha": ("log", 1e-8, 10.0),
        "reg_lambda": ("log", 1e-8, 10.0),
        "scale_pos_weight": ("float", 1.0, 15.0),
    },
    "lightgbm": {
        "n_estimators": ("int", 50, 300),
        "max_depth": ("int", 2, 15),
        "learning_rate": ("log", 0.01, 0.3),
        "num_leaves": ("int", 20, 150),
        "subsample": ("float", 0.6, 1.0),
        "colsample_bytree": ("float", 0.6, 1.0),
        "reg_alpha": ("log", 1e-8, 10.0),
        "reg_lambda": ("log", 1e-8, 10.0),
        "scale_pos_weight": ("float", 1.0, 15.0),
    },
}

# Fixed baseline parameters per family.
BASELINE_PARAMS: dict[str, dict[str, Any]] = {
    "logistic": {"C": 1.0, "max_iter": 1000},
    "random_forest": {"n_estimators": 100, "max_depth": 10},
    "gradient_boosting": {"n_estimators": 100, "max_depth": 5, "learning_rate": 0.1, "subsample": 1.0},
    "xgboost": {"n_estimators": 100, "max_depth": 5, "learning_rate": 0.1, "subsample": 0.8,
                "colsample_bytree": 0.8, "scale_pos_weight": 1.0},
    "lightgbm": {"n_estimators": 100, "max_depth": 5, "num_leaves": 31, "learning_rate": 0.1,
                 "subsample": 0.8, "colsample_bytree": 0.8, "scale_pos_weight": 1.0},
}


def propose_trials(family: str, n_trials: int, seed: int = SEED) -> list[dict[str, Any]]:
    """``n_trials`` parameter sets drawn from the family's space by a seeded generator."""
    if family not in SEARCH_SPACES:
        raise ValueError(f"unknown model family {family!r}")
    rng = np.random.default_rng(seed)
    trials = []
    for _ in range(n_trials):
        params: dict[str, Any] = {}
        for name, (kind, lo, hi) in SEARCH_SPACES[family].items():
            if kind == "int":
                params[name] = int(rng.integers(lo, hi + 1))
            elif kind == "float":
                params[name] = float(rng.uniform(lo, hi))
            elif kind == "log":
                params[name] = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
            else:
                params[name] = lo[int(rng.integers(0, len(lo)))]
        if family == "logistic":
            params["max_iter"] = 1000
        trials.append(params)
    return trials


@dataclass
class PreparedFold:
    """Rows of one fold as feature arrays; ``error`` says why its preprocessing failed."""

    fold: int
    n_fit: int
    n_valid: int
    pre: FittedPreprocessor | None = None
    fit_data: DataFrame | None = None      # key, label, features
    valid_data: DataFrame | None = None
    class_weights: tuple[float, float] = (1.0, 1.0)
    binned: BinnedRows | None = None
    error: str | None = None


def prepare_fold(
    fold: PreparedFold, rows: DataFrame, spec: FeatureSpec, family: str, path: str,
    vocab: Vocabulary | None = None, scale: bool | None = None, binned: bool = False,
) -> PreparedFold:
    """Fit preprocessing on the ``rows`` of other folds and write the arrays of all at ``path``.

    ``binned`` also bins the fitting rows, which tree families need.
    """
    fit_rows = rows.where(F.col("fold") != fold.fold)
    fold.pre = fit_preprocessor(fit_rows, spec, family, scale=scale, vocab=vocab)
    both = materialize(fold.pre.arrays(rows, keep=["fold"]), path)
    fold.fit_data, fold.valid_data = both.where(F.col("fold") != fold.fold), both.where(F.col("fold") == fold.fold)
    weights = class_weights(fit_rows, spec.label)
    fold.class_weights = weights.get(0, 1.0), weights.get(1, 1.0)
    if binned:
        binning = fit_binning(fold.fit_data, "features", fold.pre.categories())
        fold.binned = bin_rows(fold.fit_data, spec.key, spec.label, "features", binning)
    return fold


def prepare_folds(
    spark: SparkSession,
    train: DataFrame,
    spec: FeatureSpec,
    family: str,
    n_folds: int,
    seed: int = SEED,
    vocab: Vocabulary | None = None,
    scale: bool | None = None,
    folder: str | None = None,
) -> list[PreparedFold]:
    """Fold assignment plus, per fold, preprocessing fitted on the other folds and written once.

    A fold whose preprocessing fails is kept with its error; all its fits then fail.
    """
    folder = folder or run_folder(spark, "folds")
    with_folds = materialize(stratified_folds(train, spec.key, spec.label, n_folds, seed), f"{folder}/rows")
    sizes = {r["fold"]: r["count"] for r in with_folds.groupBy("fold").count().collect()}

    def prepare(k: int) -> PreparedFold:
        fold = PreparedFold(k, sum(sizes.values()) - sizes.get(k, 0), sizes.get(k, 0))
        try:
            prepare_fold(fold, with_folds, spec, family, f"{folder}/fold={k}", vocab, scale, binned=family != "logistic")
        except Exception as problem:  # a failing fold is a scored outcome, not a crash
            fold.error = f"{type(problem).__name__}: {problem}"[:500]
        return fold

    with ThreadPoolExecutor(n_folds) as pool:
        return list(pool.map(prepare, range(n_folds)))


def fit_trials(folds: Sequence[PreparedFold], family: str, trials: Sequence[Mapping[str, Any]]) -> list[list[Fit | LogisticFit]]:
    """``[fold][trial]``: every trial fitted on the fitting rows of every fold, all together."""

    def weights(fold: PreparedFold, params: Mapping[str, Any]) -> tuple[float, float]:
        balanced = params.get("class_weight") == "balanced"
        return fold.class_weights if balanced else (1.0, float(params.get("scale_pos_weight", 1.0)))

    good = [f for f in folds if not f.error]
    if family == "logistic":
        fits = {f.fold: [LogisticFit(f.fold, float(p.get("C", 1.0)), weights(f, p)) for p in trials] for f in good}
        # Folds differ in their vocabularies; shorter arrays are filled up with zeros, which no coefficient follows.
        width = max((len(f.pre.feature_names) for f in good), default=0)
        filled = F.concat("features", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("features")))
        rows = [f.fit_data.select(F.lit(f.fold).alias("table"), F.col(f.pre.spec.label).cast("double").alias("y"), filled.alias("features")) for f in good]
        if rows:
            fit_together(reduce(DataFrame.unionByName, rows), [x for own in fits.values() for x in own], width)
        for f in good:
            for fit in fits[f.fold]:
                if fit.coefficients is not None:
                    fit.coefficients = np.append(fit.coefficients[: len(f.pre.feature_names)], fit.coefficients[-1])
    else:
        fits = {f.fold: [Fit(place, TreeParams.of(family, p, weights(f, p))) for p in trials] for place, f in enumerate(good)}
        fit_ensembles([f.binned for f in good], [x for own in fits.values() for x in own])
    failed = Fit if family != "logistic" else LogisticFit
    return [fits.get(f.fold) or [failed(0, TreeParams() if failed is Fit else 1.0, error=f.error) for _ in trials] for f in folds]


def trial_aucs(folds: Sequence[PreparedFold], family: str, fits: Sequence[Sequence[Fit | LogisticFit]]) -> dict[tuple[int, int], float | None]:
    """``{(trial, fold): AUC}`` of all ``fits`` that succeeded, on the validation rows of their fold."""
    scored = []
    for fold, own in zip(folds, fits):
        done = [t for t, fit in enumerate(own) if not fit.error]
        if done:
            if family == "logistic":
                chances = logistic_score(F.col("features"), [own[t].coefficients for t in done])
            else:
                chances = score(F.col("features"), [TreeEnsemble(tuple(own[t].trees), fold.binned.binning, own[t].params) for t in done])
            cells = fold.valid_data.select(F.col(fold.pre.spec.label).alias("y"), F.posexplode(chances).alias("place", "p"))
            scored.append(cells.select(F.lit(fold.fold).alias("fold"), F.get(F.array(*map(F.lit, done)), "place").alias("trial"), "y", "p"))
    if not scored:
        return {}
    rows = materialize(reduce(DataFrame.unionByName, scored), run_folder(scored[0].sparkSession, "trial-scores"))
    return {(r["trial"], r["fold"]): r["auc"] for r in roc_auc(rows, "p", "y", by=["fold", "trial"]).collect()}


def score_trials(folds: Sequence[PreparedFold], family: str, trials: Sequence[Mapping[str, Any]]) -> list[list[dict[str, Any]]]:
    """``[trial][fold]``: size of both parts of the fold, exact AUC on its validation rows, status and error.

    A fit that fails, or a fold that cannot be prepared, scores 0.0.
    """
    fits = fit_trials(folds, family, trials)
    aucs = trial_aucs(folds, family, fits)
    return [[{"fold": fold.fold, "n_fit": fold.n_fit, "n_valid": fold.n_valid, "auc": float(aucs.get((t, fold.fold)) or 0.0),
              "status": "failed" if own[t].error else "ok", "error": own[t].error} for fold, own in zip(folds, fits)]
            for t in range(len(trials))]


FOLD_SCHEMA = "fold int, n_fit long, n_valid long, auc double, status string"


def cross_validate(folds: Sequence[PreparedFold], family: str, params: Mapping[str, Any]) -> list[dict[str, Any]]:
    """One parameter set scored on every fold."""
    return score_trials(folds, family, [params])[0]


TRIALS_SCHEMA = T.StructType([
    T.StructField("trial", T.IntegerType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("cv_auc", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("seconds", T.DoubleType()),
])


@dataclass
class SearchResult:
    family: str
    trials: list[dict[str, Any]]
    folds: list[PreparedFold] = field(default_factory=list)

    def best(self) -> dict[str, Any]:
        done = [t for t in self.trials if t["state"] in ("ok", "failed")]
        if not done or all(t["state"] == "failed" for t in done):
            raise RuntimeError("every trial failed")
        return max(done, key=lambda t: (t["cv_auc"], -t["trial"]))

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (t["trial"], self.family, json.dumps(t["params"], sort_keys=True), t["cv_auc"], t["state"], t["error"], t["seconds"])
            for t in self.trials
        ]
        return spark.createDataFrame(rows, TRIALS_SCHEMA)


def search_hyperparameters(
    spark: SparkSession,
    train: DataFrame,
    spec: FeatureSpec,
    family: str,
    n_trials: int = 50,
    n_folds: int = 5,
    timeout: float | None = None,
    seed: int = SEED,
    wave: int = 8,
    vocab: Vocabulary | None = None,
    folds: list[PreparedFold] | None = None,
) -> SearchResult:
    """Score seeded trials by mean fold AUC under a trial budget and a time budget.

    A trial with a failed fit scores 0.0 with state ``failed``. Under a
    ``timeout``, trials go ``wave`` at a time, and those not started within so
    many seconds are recorded as ``skipped``; otherwise all go together.
    """
    if family not in FAMILIES:
        raise ValueError(f"unknown model family {family!r}")
    proposals = propose_trials(family, n_trials, seed)
    folds = folds or prepare_folds(spark, train, spec, family, n_folds, seed, vocab=vocab)
    start = time.monotonic()
    trials: list[dict[str, Any]] = []
    size = max(1, wave if timeout is not None else n_trials)
    for first in range(0, n_trials, size):
        group, begun = proposals[first : first + size], time.monotonic()
        if timeout is not None and begun - start > timeout:
            trials += [{"params": p, "cv_auc": None, "state": "skipped", "error": None, "seconds": 0.0} for p in group]
            continue
        for params, parts in zip(group, score_trials(folds, family, group)):
            errors = [r["error"] for r in parts if r["status"] != "ok"]
            trials.append({"params": params, "cv_auc": 0.0 if errors else float(np.mean([r["auc"] for r in parts])),
                           "state": "failed" if errors else "ok", "error": errors[0] if errors else None,
                           "seconds": time.monotonic() - begun})
    return SearchResult(family, [{"trial": i, **t} for i, t in enumerate(trials)], folds)


def holdout(
    spark: SparkSession, df: DataFrame, spec: FeatureSpec, test_size: float = 0.2, seed: int = SEED
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The split frame (written once), its training rows and its test rows."""
    split = materialize(stratified_split(df, spec.key, spec.label, test_size, seed), f"{run_folder(spark, 'split')}/rows")
    return split, split.where(~F.col("is_test")), split.where(F.col("is_test"))


def holdout_scores(
    model: FittedModel, train: DataFrame, test: DataFrame
) -> tuple[int, int, float | None, float | None]:
    """``(n_train, n_test, train_auc, test_auc)`` from one scoring pass over both parts."""
    label = model.pre.spec.label
    both = train.withColumn("_part", F.lit(0)).unionByName(test.withColumn("_part", F.lit(1)))
    # The AUC reads the scores twice, and scoring costs far more than reading.
    scored = materialize(model.predict(both, keep=["_part"]), run_folder(both.sparkSession, "holdout-scores"))
    sizes = {r["_part"]: r["n"] for r in scored.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    aucs = {r["_part"]: r["auc"] for r in roc_auc(scored, "prob_default", label, by=["_part"]).collect()}
    return sizes.get(0, 0), sizes.get(1, 0), aucs.get(0), aucs.get(1)


@dataclass
class HoldoutResult:
    family: str
    params: Mapping[str, Any]
    model: FittedModel
    n_train: int
    n_test: int
    train_auc: float | None
    test_auc: float | None
    n_features: int


def fit_and_evaluate(
    train: DataFrame, test: DataFrame, spec: FeatureSpec, family: str, params: Mapping[str, Any],
    vocab: Vocabulary | None = None, scale: bool | None = None,
) -> HoldoutResult:
    """Fit preprocessing and model on training rows; exact AUC on both parts.

    Both parts are scored in one pass over their union, tagged by part, and
    one grouped AUC computation serves both.
    """
    pre = fit_preprocessor(train, spec, family, scale=scale, vocab=vocab)
    model = fit_model(pre, train, family, params)
    n_train, n_test, train_auc, test_auc = holdout_scores(model, train, test)
    return HoldoutResult(family, dict(params), model, n_train, n_test, train_auc, test_auc, len(pre.feature_names))


def refit_best(train: DataFrame, spec: FeatureSpec, result: SearchResult, vocab: Vocabulary | None = None) -> FittedModel:
    """Rebuild the best trial's preprocessing and model and fit them on all training rows."""
    best = result.best()
    pre = fit_preprocessor(train, spec, result.family, vocab=vocab)
    return fit_model(pre, train, result.family, best["params"])


@dataclass
class TuneResult:
    family: str
    search: SearchResult
    best_params: Mapping[str, Any]
    cv_auc: float
    model: FittedModel
    train_auc: float | None
    test_auc: float | None
    n_train: int
    n_test: int
    test: DataFrame
    predictions: DataFrame


def tune_and_evaluate(
    spark: SparkSession,
    df: DataFrame,
    spec: FeatureSpec,
    family: str = "logistic",
    n_trials: int = 50,
    n_folds: int = 5,
    test_size: float = 0.2,
    timeout: float | None = None,
    seed: int = SEED,
    wave: int = 8,
    vocab: Vocabulary | None = None,
) -> TuneResult:
    """Split, search on training rows, refit the best trial, and score both parts.

    The result also holds the test rows and the predicted probability of each.
    """
    return tune_families(spark, df, spec, {family: n_trials}, n_folds, test_size, timeout, seed, wave, vocab)[0]


def tune_families(
    spark: SparkSession,
    df: DataFrame,
    spec: FeatureSpec,
    families: Mapping[str, int],
    n_folds: int = 5,
    test_size: float = 0.2,
    timeout: float | None = None,
    seed: int = SEED,
    wave: int = 8,
    vocab: Vocabulary | None = None,
) -> list[TuneResult]:
    """:func:`tune_and_evaluate` for several families, each with its number of trials.

    All share one split; families with the same preprocessing share their folds.
    """
    _, train, test = holdout(spark, df, spec, test_size, seed)
    kinds: dict[str, list[str]] = {}
    for family in families:
        kind = "native" if family in NATIVE_CATEGORY_FAMILIES else "scaled" if family == "logistic" else "filled"
        kinds.setdefault(kind, []).append(family)

    def tune(family: str, folds: list[PreparedFold]) -> TuneResult:
        result = search_hyperparameters(spark, train, spec, family, families[family], n_folds, timeout, seed, wave, vocab, folds)
        best = result.best()
        model = refit_best(train, spec, result, vocab=vocab)
        n_train, n_test, train_auc, test_auc = holdout_scores(model, train, test)
        return TuneResult(family, result, best["params"], best["cv_auc"], model, train_auc, test_auc, n_train, n_test,
                          test, model.predict(test))

    def tune_kind(same: list[str]) -> list[TuneResult]:
        folds = prepare_folds(spark, train, spec, same[0], n_folds, seed, vocab=vocab)
        with ThreadPoolExecutor(len(same)) as pool:
            return list(pool.map(lambda family: tune(family, folds), same))

    with ThreadPoolExecutor(len(kinds)) as pool:
        found = {result.family: result for results in pool.map(tune_kind, kinds.values()) for result in results}
    return [found[family] for family in families]
