"""Encoding jobs against their reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from ledgerlift.jobs import encoding as jobs

from .conftest import assert_matches_sql

CASES = [
    (jobs.category_vocabulary, jobs.CATEGORY_VOCABULARY_SQL, ["column_name", "level_index"]),
    (jobs.index_categoricals, jobs.INDEX_CATEGORICALS_SQL, ["SK_ID_CURR"]),
    (jobs.sanitized_feature_names, jobs.SANITIZED_FEATURE_NAMES_SQL, ["column_name", "value"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, duck, job, sql, keys):
    assert_matches_sql(job(spark, tables_dir), duck, sql, keys)


def test_one_hot_indicators_sum_to_one(spark, tables_dir):
    from pyspark.sql import functions as F

    from ledgerlift.operators.encoding import fit_vocabulary, one_hot_columns
    from ledgerlift.sources.tables import read_table

    app = read_table(spark, tables_dir, "application")
    vocab = fit_vocabulary(app)
    for col in vocab.levels:
        inds = [e for n, e in one_hot_columns(vocab) if n.startswith(col + "_")]
        own = [e for n, e in one_hot_columns(Vocab1(col, vocab))]
        total = sum(own[1:], own[0])
        bad = app.where(total != 1).count()
        assert bad == 0, col
        assert len(inds) >= len(own)


class Vocab1:
    """A one-column view of a fitted vocabulary."""

    def __init__(self, col, vocab):
        self.levels = {col: vocab.levels[col]}
        self.counts = {col: vocab.counts[col]}


def test_prepare_features_keeps_key_and_label(spark, tables_dir):
    from ledgerlift.jobs.encoding import prepare_features
    from ledgerlift.sources.tables import read_table

    app = read_table(spark, tables_dir, "application")
    dense, names = prepare_features(app, drop=True)
    assert "SK_ID_CURR" in dense.columns and "TARGET" in dense.columns
    assert "COMMONAREA_AVG" not in dense.columns  # about 70 percent missing
    assert dense.count() == app.count()
    indexed, _ = prepare_features(app, encode=False)
    assert dict(indexed.dtypes)["OCCUPATION_TYPE"] == "int"
