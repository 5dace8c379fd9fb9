"""Preprocessing fitted on training rows and applied to any rows.

Every fitted object holds a few scalars per column (a vocabulary, medians,
means and scales), computed by one aggregate and applied as a
single projection, so test rows never influence them and scoring is
row-wise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import unique_clean_names
from ..operators.encoding import Vocabulary, fit_vocabulary, index_columns, nominal_metadata, one_hot_columns
from ..operators.quantiles import quantile_lookup

ONE_HOT_FAMILIES = ("logistic", "random_forest", "gradient_boosting")
NATIVE_CATEGORY_FAMILIES = ("xgboost", "lightgbm")
FAMILIES = ONE_HOT_FAMILIES + NATIVE_CATEGORY_FAMILIES


def fit_medians(train: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Exact medians of the non-NULL training values; all-NULL columns are left out."""
    found = quantile_lookup(train, list(cols), [0.5])
    return {c: found[(c, 0.5)] for c in cols if found[(c, 0.5)] is not None}


def fit_standardizer(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float, float]]:
    """``{column: (mean, std, scale)}`` with the population deviation; scale 1 for constants.

    The columns hold no missing values, as after filling. One pass summarises
    all of them as a vector.
    """
    if not cols:
        return {}
    cells = VectorAssembler(inputCols=list(cols), outputCol="__cells", handleInvalid="error").transform(train.select(*cols))
    summary = Summarizer.metrics("mean", "variance", "count").summary(F.col("__cells"))
    found = cells.groupBy(F.lit("all")).agg(summary.alias("s")).select("s.*").first()
    if found is None:
        return {c: (0.0, 0.0, 1.0) for c in cols}
    spread = np.sqrt(found["variance"].toArray() * (found["count"] - 1) / found["count"])
    return {c: (m, s, s if s > 0 else 1.0) for c, m, s in zip(cols, found["mean"].toArray().tolist(), spread.tolist())}


def class_weights(train: DataFrame, label: str) -> dict[int, float]:
    """Balanced weights ``N / (k * n_c)`` for the ``k`` classes present."""
    counts = {r[label]: int(r["n"]) for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    return {c: total / (len(counts) * n) for c, n in counts.items()}


def weight_column(label: str, weights: Mapping[int, float]) -> "F.Column":
    expr = F.lit(1.0)
    for c, w in weights.items():
        expr = F.when(F.col(label) == F.lit(c), F.lit(float(w))).otherwise(expr)
    return expr


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns are the key, the label, numeric inputs and string inputs."""

    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @staticmethod
    def from_frame(df: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET", drop: Sequence[str] = ()) -> "FeatureSpec":
        from ..functions.columns import numeric_columns, string_columns

        skip = {key, label, *drop}
        return FeatureSpec(key, label, tuple(numeric_columns(df, skip)), tuple(string_columns(df, skip)))


@dataclass(frozen=True)
class FittedPreprocessor:
    """Encoding, filling and scaling constants for one family, fitted on training rows."""

    spec: FeatureSpec
    family: str
    vocab: Vocabulary
    medians: Mapping[str, float] = field(default_factory=dict)
    scales: Mapping[str, tuple[float, float, float]] = field(default_factory=dict)
    feature_names: tuple[str, ...] = ()

    def raw_features(self) -> list[tuple[str, "F.Column"]]:
        """``(readable name, expression)`` of every feature before scaling."""
        spec = self.spec
        cols = []
        if self.family in NATIVE_CATEGORY_FAMILIES:
            cols += [(c, F.coalesce(F.col(c).cast("double"), F.lit(float("nan")))) for c in spec.numeric]
            for c, expr, _ in index_columns(self.vocab):
                cols.append((f"{c}__idx", expr.cast("double")))
        else:
            for c in spec.numeric:
                if c in self.medians:
                    cols.append((c, F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))))
            cols += [(n, e.cast("double")) for n, e in one_hot_columns(self.vocab, null_level=True)]
        return cols

    def features(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Key, label, ``keep`` and the feature columns (safe names), all non-NULL doubles; NaN is a gap left open."""
        spec = self.spec
        cats = {f"{c}__idx": k for c, _, k in index_columns(self.vocab)} if self.family in NATIVE_CATEGORY_FAMILIES else {}
        cols = []
        for (raw, expr), name in zip(self.raw_features(), self.feature_names):
            if name in self.scales:
                mean, _, scale = self.scales[name]
                expr = (expr - F.lit(mean)) / F.lit(scale)
            if raw in cats:
                cols.append(expr.alias(name, metadata=nominal_metadata(name, cats[raw])))
            else:
                cols.append(expr.alias(name))
        return df.select(spec.key, spec.label, *keep, *cols)

    def categories(self) -> list[int]:
        """Of each feature the number of its categories, or 0 for a number."""
        if self.family not in NATIVE_CATEGORY_FAMILIES:
            return [0] * len(self.feature_names)
        return [0] * len(self.spec.numeric) + [k for _, _, k in index_columns(self.vocab)]

    def arrays(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Key, label, ``keep`` and all ``features`` as one array of doubles."""
        cells = [F.col(name) for name in self.feature_names]
        return self.features(df, keep).select(self.spec.key, self.spec.label, *keep, F.array(*cells).cast("array<double>").alias("features"))

    def transform(self, df: DataFrame, vector: str = "features", keep: Sequence[str] = ()) -> DataFrame:
        """Key, label, ``keep`` and one assembled feature vector."""
        feats = self.features(df, keep)
        asm = VectorAssembler(inputCols=list(self.feature_names), outputCol=vector, handleInvalid="error")
        return asm.transform(feats).select(self.spec.key, self.spec.label, *keep, vector)


def fit_preprocessor(
    train: DataFrame,
    spec: FeatureSpec,
    family: str,
    scale: bool | None = None,
    vocab: Vocabulary | None = None,
) -> FittedPreprocessor:
    """Fit the preprocessing of a model family on training rows.

    One-hot families: vocabulary (unless given), medians of the numeric
    inputs, and, when ``scale`` (default: logistic only), population means
    and deviations of every feature after filling. Native-category
    families: vocabulary for category indices; numeric inputs keep their gaps,
    which each tree split sends the better way.
    """
    if family not in FAMILIES:
        raise ValueError(f"unknown model family {family!r}")
    vocab = vocab if vocab is not None else fit_vocabulary(train, spec.categorical)
    if family in NATIVE_CATEGORY_FAMILIES:
        pre = FittedPreprocessor(spec, family, vocab)
        return FittedPreprocessor(spec, family, vocab, feature_names=tuple(unique_clean_names(n for n, _ in pre.raw_features())))
    medians = fit_medians(train, spec.numeric)
    pre = FittedPreprocessor(spec, family, vocab, medians=medians)
    names = unique_clean_names(n for n, _ in pre.raw_features())
    pre = FittedPreprocessor(spec, family, vocab, medians=medians, feature_names=tuple(names))
    if scale is None:
        scale = family == "logistic"
    if scale:
        filled = pre.features(train)
        scales = fit_standardizer(filled, names)
        pre = FittedPreprocessor(spec, family, vocab, medians=medians, scales=scales, feature_names=tuple(names))
    return pre
