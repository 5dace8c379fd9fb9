"""Categorical encoding jobs: vocabularies, one-hot, category indices, clean names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import sanitize_name_column, string_columns, unique_clean_names
from ..operators.encoding import (
    fit_vocabulary, index_by_dictionary, level_dictionary, one_hot, split_label, vocabulary_table,
)
from ..operators.filtering import drop_sparse_columns
from ..sources.tables import SCHEMAS
from .common import table


def _strings(name: str) -> list[str]:
    return [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, T.StringType)]


def _q(c: str) -> str:
    return f'"{c}"'


CATEGORY_VOCABULARY_SQL = (
    "SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level NULLS LAST) - 1 AS INTEGER) "
    "AS level_index, CASE WHEN level IS NULL THEN column_name || '_nan' ELSE column_name || '_' || level END AS indicator_name, "
    "CAST(sum(n) AS BIGINT) AS n FROM (\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, {_q(c)} AS level, count(*) AS n FROM application GROUP BY {_q(c)} "
        f"UNION ALL SELECT '{c}', NULL, 0"
        for c in _strings("application")
    )
    + "\n) GROUP BY column_name, level"
)


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted levels of every applicant string column, with their index and indicator name."""
    app = table(spark, tables_dir, "application")
    return vocabulary_table(app, string_columns(app))


def one_hot_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application table with each string column replaced by 0/1 level indicators plus ``_nan``.

    Indicator names are sanitised (letters, digits, underscores) and made
    unique, so the frame is safe to select from by name.
    """
    app = table(spark, tables_dir, "application")
    encoded = one_hot(app, fit_vocabulary(app), null_level=True)
    return encoded.toDF(*unique_clean_names(encoded.columns))


INDEX_CATEGORICALS_SQL = (
    "WITH "
    + ",\n".join(
        f"l{i} AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS i "
        f"FROM (SELECT DISTINCT {_q(c)} AS v FROM application WHERE {_q(c)} IS NOT NULL))"
        for i, c in enumerate(_strings("application"))
    )
    + "\nSELECT a.SK_ID_CURR, "
    + ", ".join(
        f"CAST(COALESCE(l{i}.i, (SELECT count(*) FROM l{i})) AS INTEGER) AS {_q(c)}"
        for i, c in enumerate(_strings("application"))
    )
    + "\nFROM application a "
    + " ".join(f"LEFT JOIN l{i} ON a.{_q(c)} = l{i}.v" for i, c in enumerate(_strings("application")))
)


def index_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each applicant string column as an integer index of its sorted levels (NULL gets the next index)."""
    app = table(spark, tables_dir, "application")
    cols = string_columns(app)
    return index_by_dictionary(app.select("SK_ID_CURR", *cols), level_dictionary(app, cols), cols, with_metadata=False)


SANITIZED_FEATURE_NAMES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, v AS value, '{c}_' || v AS raw_name, "
    f"trim(regexp_replace('{c}_' || v, '[^A-Za-z0-9_]+', '_', 'g'), '_') AS clean_name "
    f"FROM (SELECT DISTINCT {_q(c)} AS v FROM previous_application WHERE {_q(c)} IS NOT NULL)"
    for c in _strings("previous_application")
)


def sanitized_feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot column names of earlier applications, cleaned to letters, digits and underscores."""
    prev = table(spark, tables_dir, "previous_application")
    cols = string_columns(prev)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    levels = prev.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    raw = F.concat_ws("_", F.col("column_name"), F.col("value"))
    return levels.select("column_name", "value", raw.alias("raw_name"), sanitize_name_column(raw).alias("clean_name"))


def prepare_features(
    df: DataFrame, key: str = "SK_ID_CURR", label: str = "TARGET", drop: bool = False,
    threshold: float = 0.5, encode: bool = True,
) -> tuple[DataFrame, list[str]]:
    """A model matrix: optional sparse-column drop, then one-hot or category-index encoding.

    Returns the frame (key, label, features) and the feature names. Key and
    label are never dropped.
    """
    src = drop_sparse_columns(df, threshold, keep=(key, label)) if drop else df
    cols = string_columns(src, exclude=(key, label))
    if encode:
        out = one_hot(src, fit_vocabulary(src, cols), null_level=True)
        out = out.toDF(*unique_clean_names(out.columns))
    else:
        out = index_by_dictionary(src, level_dictionary(src, cols), cols)
    return split_label(out, label, key)


def prepare_application_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The application table as a one-hot model matrix (no sparse-column drop)."""
    out, _ = prepare_features(table(spark, tables_dir, "application"))
    return out
