"""Whitening of embeddings from exact integer statistics.

Entries become integers on a fixed grid, so sums over rows are exact and do not
depend on how the rows are stored. Each task turns a block of rows into bit
planes: for every dimension and bit, one bit per row, packed into 64-bit words.
The number of rows that have bit ``b`` of one dimension and bit ``c`` of another
is the bit count of two planes joined by AND; weighted by ``2**(b + c)``, these
counts give the cross-products. Only sums over a task's rows leave it, one row
per pair of dimensions. The covariance is centred in integers before any
rounding, and small enough for the driver to find its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read_corpus_table, stage

#: Steps of the grid per unit, and what is added so that usual entries are positive.
GRID, OFFSET = 1024, 100_000
COMPONENTS = 8
BLOCK_ROWS = 1 << 14
#: Entries beyond this count as not finite: their grid values would not fit 64 bits once summed.
LARGEST = 2.0**40


def on_grid(vector: str) -> F.Column:
    return F.transform(vector, lambda c: (F.floor(c.cast("double") * GRID) + OFFSET).cast("long"))


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite, and the length that most vectors have.

    All columns are held in ``record``, beside the grid values ``x``.
    """
    vector = F.col(f"`{vector_col}`")
    good = vectors.select(F.struct("*").alias("record"), vector.alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False))))
    sizes = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return good.where(F.size("vector") == (sizes[0]["size"] if sizes else 0)).select("record", on_grid("vector").alias("x"))


def rows_of(arrays: pa.Array) -> np.ndarray:
    """An Arrow array of equally long lists as a matrix."""
    return arrays.flatten().to_numpy().reshape(len(arrays), -1) if len(arrays) else np.empty((0, 0), np.int64)


def bit_planes(block: np.ndarray) -> np.ndarray:
    """``planes[b, d]``: bit ``b`` of column ``d``, packed over the rows; values are not negative."""
    depth = max(1, int(block.max()).bit_length())
    padded = np.zeros((block.shape[1], -len(block) % 64 + len(block)), np.int64)
    padded[:, : len(block)] = block.T
    bits = [np.packbits((padded >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(depth)]
    return np.stack(bits)


def cross_products(block: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of every two columns, as Python integers."""
    planes = bit_planes(block)
    depth, width, _ = planes.shape
    total = np.zeros((width, width), object)
    for b in range(depth):
        for c in range(b, depth):
            counts = np.stack([np.bitwise_count(plane & planes[c]).sum(1, dtype=np.int64) for plane in planes[b]])
            total += (counts if b == c else counts + counts.T).astype(object) << b + c
    return total


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row count, column sums and cross-products of a task, as cells of one symmetric matrix.

    Column 0 stands for a constant 1, so cell (0, 0) counts rows and (0, d) sums dimension ``d - 1``.
    """
    total = None
    for batch in batches:
        rows = rows_of(batch.column("x"))
        for first in range(0, len(rows), BLOCK_ROWS):
            block = rows[first : first + BLOCK_ROWS]
            # Counted from the block's least values the planes are few; the shift is undone in exact integers.
            least = block.min(0)
            block = block - least
            n, sums, least = len(block), block.sum(0).astype(object), least.astype(object)
            cells = np.zeros((len(least) + 1,) * 2, object)
            cells[1:, 1:] = cross_products(block) + np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)
            cells[0, 1:] = cells[1:, 0] = sums + n * least
            cells[0, 0] = n
            total = cells if total is None else total + cells
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                               pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))], names=["i", "j", "cell"])


@dataclass(frozen=True)
class Whitening:
    """Count, sums and leading eigenvectors (rows of ``axes``) of fitted vectors on the grid."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        return [float(v / self.total_variance) if self.total_variance > 0 else 0.0 for v in self.variances]


def fit_whitening(x: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of ``x`` (column ``x``: equally long arrays of integers)."""
    cells = (x.select("x").mapInArrow(_partial_sums, "i int, j int, cell decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("cell").cast("decimal(38,0)").alias("cell")).collect())
    if not cells:
        return Whitening(0, (), np.empty((0, 0)), np.empty(0), 0.0)
    width = max(r["i"] for r in cells)
    matrix = np.zeros((width + 1, width + 1), object)
    for r in cells:
        matrix[r["i"], r["j"]] = matrix[r["j"], r["i"]] = int(r["cell"])
    n, sums = matrix[0, 0], matrix[0, 1:]
    centred = n * matrix[1:, 1:] - np.outer(sums, sums)
    covariance = np.vectorize(lambda v: v / (n * n), otypes=[float])(centred)
    variances, axes = np.linalg.eigh(covariance)
    leading = np.argsort(variances)[::-1][:components]
    total = float(np.trace(covariance))
    # What is left of a direction without variance is rounding.
    variances = np.where(variances > total * width * np.finfo(float).eps, variances, 0.0)
    return Whitening(n, tuple(sums.tolist()), axes[:, leading].T.copy(), variances[leading], total)


def _squares(rows: np.ndarray) -> list[int]:
    """Exact sum of squares of each row of 64-bit integers."""
    size = np.abs(rows).view(np.uint64)
    limbs = [(size >> np.uint64(s) & np.uint64((1 << 22) - 1)).astype(np.int64) for s in (0, 22, 44)]
    return [sum(int(v) << 22 * k for k, v in enumerate(sums)) for sums in zip(*(
        sum((limbs[a] * limbs[k - a]).sum(1) for a in range(3) if 0 <= k - a < 3).tolist() for k in range(5)))]


def whitened(x: F.Column, fit: Whitening) -> F.Column:
    """Of each row: ``whitened``, its place along every component, and ``deviation``.

    ``deviation`` is the exact square of the distance to the mean, times ``n``
    squared, and null beyond 38 digits. A component without variance has no
    scale and gives null.
    """
    sums, axes, spread = fit.sums, fit.axes, np.sqrt(fit.variances)

    @F.arrow_udf("struct<whitened array<double>, deviation decimal(38,0)>")
    def run(arrays: pa.Array) -> pa.Array:
        rows = rows_of(arrays)
        if len(rows) == 0:
            return pa.array([], pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.decimal128(38, 0))]))
        fits = fit.n * int(np.abs(rows).max()) + max(map(abs, sums)) < 1 << 63
        if fits:
            apart = rows * fit.n - np.array(sums, np.int64)
            squares = _squares(apart)
        else:
            apart = rows.astype(object) * fit.n - np.array(sums, object)
            squares = (apart * apart).sum(1)
        with np.errstate(divide="ignore", invalid="ignore"):
            places = (apart.astype(float) / fit.n) @ axes.T / spread
        flat = pa.array(places.ravel(), mask=np.tile(spread == 0, len(rows)))
        squares = [Decimal(v) if v < 10**38 else None for v in squares]
        lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(spread), flat)
        return pa.StructArray.from_arrays([lists, pa.array(squares, pa.decimal128(38, 0))], names=["whitened", "deviation"])

    return run(x)


def identity_error(places: DataFrame, vector_col: str, components: int) -> float | None:
    """Greatest difference between the covariance of whitened rows and the identity.

    Null components are left out; without any others the result is null.
    """
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    cells = [F.covar_pop(F.col(vector_col)[i], F.col(vector_col)[j]).alias(f"c{i}_{j}") for i, j in pairs]
    found = places.agg(*cells).first() if cells else []
    return max((abs(v - (i == j)) for v, (i, j) in zip(found, pairs) if v is not None), default=None)


def whiten_embeddings(vectors: DataFrame, vector_col: str = "embedding",
                      components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float | None]:
    """All usable rows with their columns in ``record``, ``whitened`` and ``deviation``; the fit; its identity error.

    Rows are left out if their vector is null or empty, holds a null or
    non-finite entry, or is not as long as most. Repeated rows all count.
    """
    rows = usable_vectors(vectors, vector_col)
    fit = fit_whitening(rows, components)
    done = stage(rows.select("record", whitened(F.col("x"), fit).alias("w")).select("record", "w.*"), "whitened")
    return done, fit, identity_error(done, "whitened", len(fit.variances))


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along the eight leading components of the whitened space, one row per component."""
    done, fit, error = whiten_embeddings(read_corpus_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return done.select(F.col("record.vec_id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
