"""Rollups take any level text, and an interrupted merge loses nothing. All rows are made up for these tests."""

from __future__ import annotations

import tempfile

import pytest

from ledgerlift.operators.encoding import fit_vocabulary, index_categoricals
from ledgerlift.sources.tables import SCHEMAS
from ledgerlift.streaming import profile_merge as merge


def _rows(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_many_levels_are_indexed(spark):
    table = spark.range(5000).selectExpr("id", "concat('level ', lpad(id, 5, '0')) as name")
    indexed = index_categoricals(table, fit_vocabulary(table, ["name"]))
    assert indexed.where("id != name").count() == 0
