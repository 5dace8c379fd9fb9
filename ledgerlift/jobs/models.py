"""Model jobs: splits, fitted preprocessing constants, baselines, scoring, CV and tuning.

All jobs read the application table (and, where stated, the history
tables), split applicants with the seeded stratified split, fit on
training rows only and report exact ROC-AUC.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import numeric_columns
from ..ml import tuning
from ..ml.evaluation import permutation_importance, score_bands
from ..ml.preprocessing import FeatureSpec, fit_medians
from ..ml.splits import stratified_folds as folds_of
from ..ml.splits import stratified_split as split_of
from ..operators.encoding import fit_vocabulary
from ..operators.filtering import sparse_columns
from ..operators.quantiles import exact_quantiles
from ..plans.bureau import bureau_features
from ..plans.feature_table import build_feature_table
from ..session import materialize, run_folder
from ..sources.tables import CREDIT_TABLES
from .common import table, tables

KEY, LABEL = "SK_ID_CURR", "TARGET"
HOLDOUT_SCHEMA = "model_type string, n_train long, n_test long, train_auc double, test_auc double"


def _application(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "application")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 holdout of applicants keeping the default share in both parts."""
    return split_of(_application(spark, tables_dir).select(KEY, LABEL), KEY, LABEL, 0.2, 42)


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    app = _application(spark, tables_dir)
    split = split_of(app.select(KEY, LABEL), KEY, LABEL, 0.2, 42)
    return app.join(split.where(~F.col("is_test")).select(KEY), KEY, "left_semi")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded stratified assignment of training applicants to five folds."""
    train = _train(spark, tables_dir).select(KEY, LABEL)
    return folds_of(train, KEY, LABEL, 5, 42)


def impute_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of every numeric applicant feature over training rows."""
    train = _train(spark, tables_dir)
    cols = numeric_columns(train, exclude=(KEY, LABEL))
    q = exact_quantiles(train, cols, [0.5])
    return q.where(F.col("value").isNotNull()).select("column_name", F.col("value").alias("median"))


def standardize_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, population deviation and scale of each median-filled numeric feature over training rows."""
    train = _train(spark, tables_dir)
    cols = numeric_columns(train, exclude=(KEY, LABEL))
    medians = fit_medians(train, cols)
    filled = train.select(*[F.coalesce(F.col(c).cast("double"), F.lit(m)).alias(c) for c, m in medians.items()])
    names = list(medians)
    agg = filled.agg(*[e for i, c in enumerate(names) for e in (F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}"))])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                F.when(F.col(f"s{i}") > 0, F.col(f"s{i}")).otherwise(F.lit(1.0)).alias("scale"),
            )
            for i, c in enumerate(names)
        ]
    )
    return agg.select(F.inline(rows))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights ``N / (2 n)`` of the default label over training rows."""
    train = _train(spark, tables_dir)
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(LABEL, "n", (total / (2.0 * F.col("n"))).alias("weight"))


def _holdout_job(spark: SparkSession, tables_dir: str, family: str, params: Mapping[str, Any] | None = None,
                 model_type: str | None = None) -> DataFrame:
    app = _application(spark, tables_dir)
    spec = FeatureSpec.from_frame(app, KEY, LABEL)
    vocab = fit_vocabulary(app, spec.categorical)
    _, train, test = tuning.holdout(spark, app, spec)
    scale = True if family in ("logistic", "random_forest", "gradient_boosting") else None
    res = tuning.fit_and_evaluate(train, test, spec, family, params or tuning.BASELINE_PARAMS[family], vocab=vocab, scale=scale)
    return spark.createDataFrame(
        [(model_type or family, res.n_train, res.n_test, res.train_auc, res.test_auc)], HOLDOUT_SCHEMA
    )


def logistic_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout AUC of L2 logistic regression (C = 1) on the one-hot, filled, standardised table."""
    return _holdout_job(spark, tables_dir, "logistic")


def random_forest_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout AUC of a random forest of 100 trees of depth 10."""
    return _holdout_job(spark, tables_dir, "random_forest")


def gradient_boosting_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout AUC of boosted trees: 100 trees, depth 5, learning rate 0.1."""
    return _holdout_job(spark, tables_dir, "gradient_boosting")


def weighted_boosting_model(spark: SparkSession, tables_dir: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Boosted trees on unfilled numerics and category indices, with subsampling and a positive weight.

    ``params`` overrides the defaults (100 trees, depth 5, rate 0.1, row and
    column sampling 0.8, positive weight 1) within the ``xgboost`` search space.
    """
    return _holdout_job(spark, tables_dir, "xgboost", {**tuning.BASELINE_PARAMS["xgboost"], **(params or {})})


def leaf_limited_boosting_model(spark: SparkSession, tables_dir: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """As the weighted boosting model, under a budget of leaves per tree (31 by default)."""
    return _holdout_job(spark, tables_dir, "lightgbm", {**tuning.BASELINE_PARAMS["lightgbm"], **(params or {})})


def score_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default probability of every applicant from the logistic baseline fitted on training rows."""
    app = _application(spark, tables_dir)
    spec = FeatureSpec.from_frame(app, KEY, LABEL)
    split, train, _ = tuning.holdout(spark, app, spec)
    pre = tuning.fit_preprocessor(train, spec, "logistic", scale=True)
    model = tuning.fit_model(pre, train, "logistic", tuning.BASELINE_PARAMS["logistic"])
    scored = model.predict(app)
    return scored.join(split.select(KEY, "is_test"), KEY).select(KEY, LABEL, "is_test", "prob_default")


def score_band_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenth of the test applicants by predicted risk: defaults caught, good applicants lost, defaults expected."""
    return score_bands(score_applicants(spark, tables_dir).where("is_test"), "prob_default", LABEL, KEY)


def cross_validate_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold CV AUC of the logistic model, refitting all preprocessing inside each fold."""
    app = _application(spark, tables_dir)
    spec = FeatureSpec.from_frame(app, KEY, LABEL)
    _, train, _ = tuning.holdout(spark, app, spec)
    folds = tuning.prepare_folds(spark, train, spec, "logistic", 5)
    rows = tuning.cross_validate(folds, "logistic", tuning.BASELINE_PARAMS["logistic"])
    return spark.createDataFrame(
        [(r["fold"], r["n_fit"], r["n_valid"], r["auc"], r["status"]) for r in rows], tuning.FOLD_SCHEMA
    )


def search_hyperparameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded search over the logistic space: 10 trials scored by 3-fold CV AUC."""
    app = _application(spark, tables_dir)
    spec = FeatureSpec.from_frame(app, KEY, LABEL)
    _, train, _ = tuning.holdout(spark, app, spec)
    return tuning.search_hyperparameters(spark, train, spec, "logistic", n_trials=10, n_folds=3).frame(spark)


TUNE_SCHEMA = (
    "model_type string, n_trials int, best_C double, best_balanced boolean, cv_auc double, train_auc double, test_auc double"
)


def _tune_logistic(spark: SparkSession, tables_dir: str) -> tuning.TuneResult:
    app = _application(spark, tables_dir)
    spec = FeatureSpec.from_frame(app, KEY, LABEL)
    return tuning.tune_and_evaluate(spark, app, spec, "logistic", n_trials=10, n_folds=3)


def tune_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune logistic regression by 3-fold CV over 10 trials, refit the best, report CV, train and test AUC."""
    res = _tune_logistic(spark, tables_dir)
    done = sum(1 for t in res.search.trials if t["state"] in ("ok", "failed"))
    return spark.createDataFrame(
        [("logistic", done, float(res.best_params["C"]), res.best_params.get("class_weight") == "balanced",
          res.cv_auc, res.train_auc, res.test_auc)],
        TUNE_SCHEMA,
    )


def tuned_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default probability of every test applicant by the tuned and refitted logistic model."""
    return _tune_logistic(spark, tables_dir).predictions


def full_model_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the full feature table, ranked by how much a boosted model relies on it.

    The model is fitted on training applicants; a column's importance is the
    test AUC that is lost when its values alone are shuffled.
    """
    folder = run_folder(spark, "importance")
    full = materialize(build_feature_table(tables(spark, tables_dir, CREDIT_TABLES)), folder)
    spec = FeatureSpec.from_frame(full, KEY, LABEL)
    _, train, test = tuning.holdout(spark, full, spec)
    model = tuning.fit_model(tuning.fit_preprocessor(train, spec, "xgboost"), train, "xgboost", tuning.BASELINE_PARAMS["xgboost"])
    # One row per column of the table.
    order = Window.orderBy(F.desc_nulls_last("auc_drop"), "feature")
    return permutation_importance(model, test).select(F.row_number().over(order).alias("rank"), "feature", "auc_drop")


def refit_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the best logistic trial on all training rows and describe the fitted model."""
    res = _tune_logistic(spark, tables_dir)
    m = res.model
    coefs = m.model.coefficients.toArray().tolist()
    return spark.createDataFrame(
        [("logistic", json.dumps(res.best_params, sort_keys=True), res.n_train, len(m.pre.feature_names),
          float(m.model.intercept), float(sum(abs(c) for c in coefs)), res.train_auc)],
        "model_type string, params string, n_train long, n_features int, intercept double, coef_l1 double, train_auc double",
    )


VARIANTS_SCHEMA = "model_type string, feature_set string, drop_sparse boolean, balanced boolean, n_features int, test_auc double"

# (model, feature set, drop sparse columns, balanced class weights)
VARIANTS = (
    ("logistic", "app", False, False),
    ("logistic", "app", False, True),
    ("logistic", "app", True, False),
    ("logistic", "app", True, True),
    ("random_forest", "app", False, False),
    ("random_forest", "app", False, True),
    ("gradient_boosting", "app", False, False),
    ("logistic", "app_bureau", False, False),
    ("random_forest", "app_bureau", False, False),
    ("gradient_boosting", "app_bureau", False, False),
)


def compare_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout AUC of the baseline models across weighting, sparse-column dropping and the bureau block.

    Variants with the same features share their preprocessing, arrays and bins,
    and those of one family are fitted together.
    """
    t = tables(spark, tables_dir, ["application", "bureau", "bureau_balance"])
    folder = run_folder(spark, "variants")
    split, _, _ = tuning.holdout(spark, t["application"], FeatureSpec.from_frame(t["application"], KEY, LABEL))
    # Test rows are the one fold that is held out.
    marked = split.withColumn("fold", F.when(F.col("is_test"), 0).otherwise(1)).drop("is_test")

    def run(features: tuple[str, bool]) -> dict[tuple, tuple]:
        fset, drop = features
        own = [v for v in VARIANTS if (v[1], v[2]) == features]
        df = marked
        if fset == "app_bureau":
            df = materialize(marked.join(bureau_features(t["bureau"], t["bureau_balance"]), KEY, "left"), f"{folder}/with_bureau")
        plain = df.drop("fold")
        dropped = [r["column_name"] for r in sparse_columns(plain, 0.5, keep=(KEY, LABEL)).where("dropped").collect()] if drop else []
        spec = FeatureSpec.from_frame(plain, KEY, LABEL, drop=dropped)
        fold = tuning.prepare_fold(tuning.PreparedFold(0, 0, 0), df, spec, own[0][0], f"{folder}/{fset}_{drop}".lower(),
                                   fit_vocabulary(plain, spec.categorical), scale=True, binned=any(v[0] != "logistic" for v in own))

        def fit(family: str) -> dict[tuple, tuple]:
            same = [v for v in own if v[0] == family]
            fits = tuning.fit_trials([fold], family, [
                {**tuning.BASELINE_PARAMS[family], **({"class_weight": "balanced"} if balanced else {})} for *_, balanced in same])
            failed = next((f.error for f in fits[0] if f.error), None)
            if failed:
                raise RuntimeError(failed)
            aucs = tuning.trial_aucs([fold], family, fits)
            return {v: (*v, len(fold.pre.feature_names), aucs.get((i, 0))) for i, v in enumerate(same)}

        families = list(dict.fromkeys(v[0] for v in own))
        with ThreadPoolExecutor(len(families)) as pool:
            return {v: row for found in pool.map(fit, families) for v, row in found.items()}

    tables_of_features = list(dict.fromkeys((v[1], v[2]) for v in VARIANTS))
    with ThreadPoolExecutor(len(tables_of_features)) as pool:
        found = {v: row for rows in pool.map(run, tables_of_features) for v, row in rows.items()}
    return spark.createDataFrame([found[v] for v in VARIANTS], VARIANTS_SCHEMA)


LEADERBOARD_SCHEMA = (
    "experiment string, model_type string, rank_in_experiment int, cv_auc double, train_auc double, test_auc double"
)

# Trials of each family in both experiments, all scored on three folds.
LEADERBOARD_TRIALS = {
    "BASELINE": {"logistic": 10, "random_forest": 10, "gradient_boosting": 10, "xgboost": 30, "lightgbm": 30},
    "FULL": {"xgboost": 15, "lightgbm": 15},
}


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune every family on the application table, and the boosted ones on the full feature table."""
    def run(experiment: str) -> list[tuple]:
        df = _application(spark, tables_dir)
        if experiment == "FULL":
            df = materialize(build_feature_table(tables(spark, tables_dir, CREDIT_TABLES)), f"{run_folder(spark, 'leaderboard')}/full")
        results = tuning.tune_families(spark, df, FeatureSpec.from_frame(df, KEY, LABEL), LEADERBOARD_TRIALS[experiment], n_folds=3)
        return [(experiment, r.family, r.cv_auc, r.train_auc, r.test_auc) for r in results]

    with ThreadPoolExecutor(2) as pool:
        rows = [row for found in pool.map(run, LEADERBOARD_TRIALS) for row in found]
    frame = spark.createDataFrame(rows, "experiment string, model_type string, cv_auc double, train_auc double, test_auc double")
    w = Window.partitionBy("experiment").orderBy(F.col("test_auc").desc_nulls_last(), F.col("model_type"))
    return frame.select("experiment", "model_type", F.row_number().over(w).cast("int").alias("rank_in_experiment"),
                        "cv_auc", "train_auc", "test_auc")
