"""Numbers behind distribution charts: histograms, 2-D grids, kernel densities.

All work on long frames ``(name, value)`` so that several distributions are
computed by one aggregate. Bin parameters are one row per name and are
broadcast; counts are pre-aggregated map-side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import quantile_lookup

CELLS_PER_BANDWIDTH = 32
SERIES_TERMS = 6


def _bin_index(v: Column, lo: Column, hi: Column, step: Column, bins: Column) -> Column:
    """1-based equal-width bin of ``v``: ``[edge_k, edge_k+1)``, the last bin closed.

    Edges are ``lo + k * step`` with the last edge exactly ``hi``. The index
    from the division is corrected against those edges, so membership
    follows the edges even where the division rounds.
    """
    b = F.floor((v - lo) / step).cast("int")
    b = F.least(F.greatest(b, F.lit(0)), bins - 1)

    def edge(k: Column) -> Column:
        return F.when(k >= bins, hi).otherwise(lo + k.cast("double") * step)

    b = F.when(v < edge(b), b - 1).otherwise(b)
    b = F.when((b < bins - 1) & (v >= edge(b + 1)), b + 1).otherwise(b)
    return b + 1


def bin_parameters(long: DataFrame, keys: Sequence[str], bins: Column | int) -> DataFrame:
    """``(keys..., _nb, lo, hi, step, n)``: min to max, widened by 0.5 each way when constant."""
    bins_c = F.lit(bins) if isinstance(bins, int) else bins
    stats = long.groupBy(*keys).agg(
        F.min("value").alias("vmin"), F.max("value").alias("vmax"), F.count(F.lit(1)).alias("n"),
        *([] if isinstance(bins, int) else [F.first(bins_c).alias("_bins")]),
    )
    nb = F.lit(bins) if isinstance(bins, int) else F.col("_bins")
    same = F.col("vmin") == F.col("vmax")
    lo = F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin"))
    hi = F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax"))
    return stats.select(
        *keys, nb.cast("int").alias("_nb"), lo.alias("lo"), hi.alias("hi"),
        ((hi - lo) / nb).alias("step"), "n",
    )


def histogram_long(long: DataFrame, keys: Sequence[str], bins: int | Column) -> DataFrame:
    """Equal-width histogram per key: ``(keys..., bin, lower, upper, n)``, empty bins included.

    ``long`` has the key columns and ``value`` (NULLs are ignored). A key
    without values produces no rows.
    """
    keys = list(keys)
    vals = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    params = bin_parameters(vals, keys, bins)
    idx = _bin_index(F.col("value"), F.col("lo"), F.col("hi"), F.col("step"), F.col("_nb"))
    counts = (
        vals.select(*keys, "value").join(F.broadcast(params.select(*keys, "_nb", "lo", "hi", "step")), keys)
        .groupBy(*keys, idx.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    k = F.col("bin")
    grid = params.select(*keys, "_nb", "lo", "hi", "step", F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    grid = grid.select(
        *keys,
        k.alias("bin"),
        (F.col("lo") + (k - 1).cast("double") * F.col("step")).alias("lower"),
        F.when(k == F.col("_nb"), F.col("hi")).otherwise(F.col("lo") + k.cast("double") * F.col("step")).alias("upper"),
    )
    return grid.join(counts, keys + ["bin"], "left").select(
        *keys, F.col("bin").cast("int").alias("bin"), "lower", "upper",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def auto_bin_count(n: int, lo: float, hi: float, iqr: float) -> int:
    """Number of equal-width bins by the automatic rule.

    Width is the smaller of the Sturges width and the Freedman-Diaconis
    width, the latter not below half the square-root-rule width; a range of
    zero gives one bin.
    """
    span = hi - lo
    if n <= 0 or span <= 0:
        return 1
    sturges = span / (math.log2(n) + 1.0)
    fd = 2.0 * iqr * n ** (-1.0 / 3.0)
    sqrt_rule = span / math.sqrt(n)
    width = min(max(fd, sqrt_rule / 2.0), sturges)
    return max(1, int(math.ceil(span / width))) if width > 0 else 1


def histogram(
    df: DataFrame, column: Column | str, bins: int | str, where: Column | None = None
) -> DataFrame:
    """Histogram of one column: ``(bin, lower, upper, n)``.

    ``bins`` is a count or ``"auto"`` (:func:`auto_bin_count`, from one
    aggregate of count, range and exact quartiles).
    """
    src = df if where is None else df.where(where)
    value = F.col(column) if isinstance(column, str) else column
    long = src.select(value.cast("double").alias("value"))
    if bins == "auto":
        vals = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
        stats = vals.agg(F.count(F.lit(1)), F.min("value"), F.max("value")).first()
        if not stats[0]:
            bins = 1
        else:
            q = quantile_lookup(vals, ["value"], [0.25, 0.75])
            bins = auto_bin_count(int(stats[0]), stats[1], stats[2], q[("value", 0.75)] - q[("value", 0.25)])
    return histogram_long(long.withColumn("_h", F.lit(0)), ["_h"], bins).drop("_h")


def joint_histogram(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Counts on a ``bins`` x ``bins`` grid of non-NULL pairs: ``(x_bin, y_bin, n)``, non-empty cells.

    The axis ranges are four fitted scalars (one aggregate), applied as literals.
    """
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    r = pairs.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if r is None or r[0] is None:
        return pairs.select(F.lit(0).alias("x_bin"), F.lit(0).alias("y_bin"), F.lit(0).cast("long").alias("n")).limit(0)
    nb = F.lit(bins)

    def axis(lo: float, hi: float) -> tuple[Column, Column, Column]:
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        return F.lit(lo), F.lit(hi), F.lit((hi - lo) / bins)

    xb = _bin_index(F.col("x"), *axis(r[0], r[1]), nb)
    yb = _bin_index(F.col("y"), *axis(r[2], r[3]), nb)
    return pairs.groupBy(xb.cast("int").alias("x_bin"), yb.cast("int").alias("y_bin")).agg(
        F.count(F.lit(1)).alias("n")
    )


def kernel_density(long: DataFrame, keys: Sequence[str], grid: int = 200, extend: float = 3.0) -> DataFrame:
    """Gaussian kernel density per key, normalised to integrate to one.

    Bandwidth ``h = s * n^(-1/5)`` with ``s`` the sample deviation. The grid
    has ``grid`` points from ``min - extend h`` to ``max + extend h``.
    Keys with fewer than two values or no spread give no rows.
    Values are gathered in cells of a 32nd of the bandwidth, each with the
    power sums of its values' distances from its centre. A cell adds the
    kernels of all its values at a grid point by their series around the
    centre, exact to about ten digits. So only cells meet the grid points, and
    their number depends on the spread of the values, hardly on their count.
    Returns ``(keys..., point, x, density)``.
    """
    keys = list(keys)
    vals = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    params = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    params = params.select(*keys, "n", h.alias("h"), "vmin", "vmax")
    params = params.select(
        *keys, "n", "h",
        (F.col("vmin") - extend * F.col("h")).alias("g0"),
        (F.col("vmax") + extend * F.col("h")).alias("g1"),
    ).select(*keys, "n", "h", "g0", "g1", ((F.col("g1") - F.col("g0")) / (grid - 1)).alias("gs"))
    centre = F.col("g0") + (F.col("cell") + 0.5) * F.col("h") / CELLS_PER_BANDWIDTH
    placed = vals.join(F.broadcast(params), keys).withColumn(
        "cell", F.floor((F.col("value") - F.col("g0")) * CELLS_PER_BANDWIDTH / F.col("h")))
    u = (F.col("value") - centre) / F.col("h")
    powers = [F.lit(1.0)]
    for _ in range(SERIES_TERMS - 1):
        powers.append(powers[-1] * u)
    cells = placed.groupBy(*keys, "n", "h", "g0", "g1", "gs", "cell").agg(
        *[F.sum(p / math.factorial(j)).alias(f"m{j}") for j, p in enumerate(powers)])
    point = F.col("point")
    x = F.when(point == grid, F.col("g1")).otherwise(F.col("g0") + (point - 1).cast("double") * F.col("gs"))
    z = F.col("z")
    # Hermite polynomials: exp(-(z-u)^2/2) = exp(-z^2/2) * sum over j of He_j(z) u^j / j!
    hermite = [F.lit(1.0), z]
    for j in range(1, SERIES_TERMS - 1):
        hermite.append(z * hermite[j] - j * hermite[j - 1])
    series = sum((p * F.col(f"m{j}") for j, p in enumerate(hermite)), F.lit(0.0))
    contrib = (
        cells.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(grid)))).withColumn("x", x)
        .withColumn("z", (F.col("x") - centre) / F.col("h"))
        .select(*keys, "n", "h", "point", "x", (F.exp(-0.5 * z * z) * series).alias("k"))
    )
    sqrt_2pi = 2.5066282746310002
    return contrib.groupBy(*keys, "point", "x", "n", "h").agg(F.sum("k").alias("ksum")).select(
        *keys, F.col("point").cast("int").alias("point"), "x",
        (F.greatest("ksum", F.lit(0.0)) / (F.col("n") * F.col("h") * sqrt_2pi)).alias("density"),
    )
