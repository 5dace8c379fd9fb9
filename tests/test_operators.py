"""Small hand-made cases for the relation, encoding and group-size operators."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerlift.operators.encoding import fit_vocabulary, one_hot_observed, split_label


def test_one_hot_observed_and_split_label(spark):
    df = spark.createDataFrame([(1, 0, "b"), (2, 1, None), (3, 0, "a")], "SK_ID_CURR long, TARGET int, C string")
    out = one_hot_observed(df, fit_vocabulary(df, ["C"]))
    assert out.columns == ["SK_ID_CURR", "TARGET", "C_a", "C_b"]
    assert {r["SK_ID_CURR"]: (r["C_a"], r["C_b"]) for r in out.collect()} == {1: (0, 1), 2: (0, 0), 3: (1, 0)}
    frame, names = split_label(out, "TARGET", "SK_ID_CURR")
    assert names == ["C_a", "C_b"] and "TARGET" in frame.columns
