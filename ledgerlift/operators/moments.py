"""Sums behind correlations of many columns, over tables with gaps.

Every task keeps one matrix of sums and multiplies its rows into it a batch at
a time, so what leaves a task is one row per pair of columns however many rows
it read. Sums are centred on the means of the rows they cover and merged with a
correction for the distance of those means, which keeps their digits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SUMS = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy", "low_x", "high_x", "low_y", "high_y")


def _values(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Values, 0 where missing, and 1.0 or 0.0 for present or missing; one row per record."""
    flat = column.flatten()
    return (flat.fill_null(0.0).to_numpy(zero_copy_only=False).reshape(-1, width),
            flat.is_valid().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64))


def _range(x: np.ndarray, has_x: np.ndarray, has_y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value of each column of ``x`` on the rows where each column of ``y`` is present too."""
    low, high = (np.empty((x.shape[1], has_y.shape[1])) for _ in range(2))
    for i in range(x.shape[1]):
        both, own = (has_x[:, i, None] * has_y) > 0, x[:, i, None]
        low[i] = np.where(both, own, np.inf).min(0)
        high[i] = np.where(both, own, -np.inf).max(0)
    return low, high


def block_moments(x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray) -> np.ndarray:
    """The sums named in ``_SUMS`` for every column of ``x`` with every column of ``y``, on the rows that have both."""
    n = has_x.T @ has_y
    rows = np.maximum(n, 1)
    pivot_x, pivot_y = (v.sum(0) / np.maximum(h.sum(0), 1) for v, h in ((x, has_x), (y, has_y)))
    own, other = (x - pivot_x) * has_x, (y - pivot_y) * has_y
    sum_x, sum_y = own.T @ has_y, has_x.T @ other
    low_x, high_x = _range(x, has_x, has_y)
    low_y, high_y = (side.T for side in _range(y, has_y, has_x))
    return np.stack([
        n, pivot_x[:, None] + sum_x / rows, pivot_y + sum_y / rows, (own**2).T @ has_y - sum_x**2 / rows,
        has_x.T @ other**2 - sum_y**2 / rows, own.T @ other - sum_x * sum_y / rows, low_x, high_x, low_y, high_y])


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sums of two sets of rows together."""
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1)
    dx, dy, weight = b[1] - a[1], b[2] - a[2], a[0] * share
    return np.stack([n, a[1] + dx * share, a[2] + dy * share, a[3] + b[3] + dx * dx * weight, a[4] + b[4] + dy * dy * weight,
                     a[5] + b[5] + dx * dy * weight, np.minimum(a[6], b[6]), np.maximum(a[7], b[7]), np.minimum(a[8], b[8]),
                     np.maximum(a[9], b[9])])


def pair_moments(df: DataFrame, left: Mapping[str, Column], right: Mapping[str, Column] | None = None) -> DataFrame:
    """``(col_a, col_b, n_pairs, sxx, syy, sxy)`` for every left column with every right one (by default, left again).

    Each pair uses the rows where both are present. A column that is constant
    on them has a sum of exactly 0. A NaN spoils all sums of its column. A table
    without rows gives none.
    """
    alike = right is None
    names, others = list(left), list(left if alike else right)
    cells = lambda columns: F.array(*[c.cast("double") for c in columns.values()])
    both = df.select(cells(left).alias("x"), *([] if alike else [cells(right).alias("y")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _values(batch.column("x"), len(names))
                block = block_moments(*x, *(x if alike else _values(batch.column("y"), len(others))))
                total = block if total is None else merged(total, block)
        if total is not None:
            a, b = np.divmod(np.arange(len(names) * len(others)), len(others))
            yield pa.record_batch([pa.array(names).take(pa.array(a)), pa.array(others).take(pa.array(b)), *map(pa.array, total.reshape(len(_SUMS), -1))],
                                  names=["col_a", "col_b", *_SUMS])

    parts = both.mapInArrow(run, "col_a string, col_b string, " + ", ".join(f"{c} double" for c in _SUMS))
    # One row per pair and task; the window finds the common means, the grouping after it needs no further shuffle.
    pair = Window.partitionBy("col_a", "col_b")
    off = lambda mean: F.col(mean) - F.try_divide(F.sum(F.col("n") * F.col(mean)).over(pair), F.sum("n").over(pair))
    parts = parts.withColumns({"dx": off("mean_x"), "dy": off("mean_y")})
    spread = lambda side, own: F.when(F.max(f"high_{side}") > F.min(f"low_{side}"), F.sum(F.col(own) + F.col("n") * F.col(f"d{side}") ** 2)).otherwise(0.0)
    return parts.groupBy("col_a", "col_b").agg(
        F.sum("n").cast("long").alias("n_pairs"), spread("x", "sxx").alias("sxx"), spread("y", "syy").alias("syy"),
        F.sum(F.col("sxy") + F.col("n") * F.col("dx") * F.col("dy")).alias("sxy"))
