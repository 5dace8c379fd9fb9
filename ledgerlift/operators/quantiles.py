"""Exact, linearly interpolated quantiles that scale past one task's memory.

Spark's ``percentile`` is exact but keeps every distinct value of a group in
one aggregation buffer, and ``percentile_approx`` does not interpolate. The
operator here combines the two:

1. One grouped aggregate computes ``count`` and ``percentile_approx`` at
   ``q - m`` and ``q + m``; the sketch's rank error is ``n / accuracy``, and
   the margin ``m`` is five times that, so the two approximate values
   bracket the exact values at zero-based ranks ``floor(q (n - 1))`` and the
   next one.
2. A second pass (a broadcast join with the bracket bounds, which hold one
   row per group and quantile) counts the values below the bracket and
   collapses the values inside it to ``(value, count)`` pairs with a
   map-side partial aggregate. Ties on a hot value collapse to one pair.
3. A window over those few pairs per group finds the values at the two
   ranks and interpolates between them.

Where a bracket may still hold more than ``MAX_BRACKET`` values, further
passes sketch only the values inside it and draw it closer, so what one task
orders in step 3 stays bounded however long the column is.

Groups small enough that the margin is under three ranks use their whole
range as the bracket, so they are exact without relying on the sketch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, run_folder

DEFAULT_ACCURACY = 10000
MAX_BRACKET = 1_000_000


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(by..., column_name, value)`` for the non-NULL, non-NaN values of ``columns``."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            for c in columns
        ]
    )
    out = df.select(*by, F.inline(pairs))
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _narrow(long: DataFrame, keys: Sequence[str], bounds: DataFrame, accuracy: int) -> DataFrame:
    """``bounds`` drawn closer around their ranks, by a sketch of the values strictly between them.

    Copies of the bracket's own ends are counted, never sketched, so a hot
    value can't keep a bracket wide.
    """
    steps = max(12, accuracy // 10)
    v, lo, hi, r = F.col("value"), F.col("lo"), F.col("hi"), F.col("r")
    between = (v > lo) & (v < hi)
    seen = long.join(bounds.drop("inner"), list(keys)).groupBy(*keys, "n", "q", "r", "frac", "lo", "hi").agg(
        F.count_if(v <= lo).alias("upto"), F.count_if(between).alias("inner"),
        F.percentile_approx(F.when(between, v), [i / steps for i in range(steps + 1)], accuracy).alias("marks"),
    )

    def mark(rank: Column) -> Column:
        return (rank - F.col("upto")) * steps / F.greatest("inner", F.lit(1))

    below = F.least(F.floor(mark(r)) - 1, F.lit(steps)).cast("int")
    above = F.greatest(F.ceil(mark(r + 1)) + 1, F.lit(0)).cast("int")
    return seen.select(
        *keys, "n", "q", "r", "frac", F.coalesce(F.get("marks", below), lo).alias("lo"),
        F.coalesce(F.get("marks", above), hi).alias("hi"), F.ceil(F.col("inner") * 5 / steps).alias("inner"),
    )


def quantiles_of_long(
    long: DataFrame,
    keys: Sequence[str],
    qs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    few_groups: bool = True,
    max_bracket: int = MAX_BRACKET,
) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys`` group: ``(keys..., q, value, n)``.

    Groups without values produce no rows. ``few_groups`` says the number of
    groups is bounded by the schema (columns, classes), so the bracket table
    may be broadcast. The brackets are found when this is called.
    """
    keys = list(keys)
    margin = 5.0 / accuracy
    probs: list[float] = []
    for q in qs:
        probs += [max(0.0, q - margin), min(1.0, q + margin)]

    stats = long.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", probs, accuracy).alias("approx"),
    )
    qrows = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.lit(i).alias("i")) for i, q in enumerate(qs)])
    bounds = stats.select(*keys, "n", "approx", F.inline(qrows))
    pos = F.col("q") * (F.col("n") - 1)
    whole = F.col("n") * F.lit(margin) < 3
    bounds = bounds.select(
        *keys,
        "n",
        "q",
        F.floor(pos).cast("long").alias("r"),
        (pos - F.floor(pos)).alias("frac"),
        F.when(whole | (F.col("q") - margin <= 0), F.lit(float("-inf")))
        .otherwise(F.get("approx", F.col("i") * 2))
        .alias("lo"),
        F.when(whole | (F.col("q") + margin >= 1), F.lit(float("inf")))
        .otherwise(F.get("approx", F.col("i") * 2 + 1))
        .alias("hi"),
        F.when(whole, F.col("n")).otherwise(F.ceil(F.col("n") * (3 * margin))).alias("inner"),
    )

    def settled(found: DataFrame) -> tuple[DataFrame, int]:
        """The brackets, computed, and the most values that one may hold."""
        if few_groups:
            rows = found.collect()
            return F.broadcast(long.sparkSession.createDataFrame(rows, found.schema)), max((r["inner"] for r in rows), default=0)
        found = materialize(found, run_folder(long.sparkSession, "quantile-brackets"))
        return found, found.agg(F.max("inner")).first()[0] or 0

    bounds, most = settled(bounds)
    while most > max_bracket:
        bounds, now = settled(_narrow(long, keys, bounds, accuracy))
        if now >= most:
            break
        most = now

    v = F.col("value")
    inside = (v >= F.col("lo")) & (v <= F.col("hi"))
    part = (
        long.join(bounds.drop("inner"), keys)
        .groupBy(*keys, "q", "n", "r", "frac", F.when(inside, v).alias("bv"))
        .agg(F.count("*").alias("cnt"), F.count_if(v < F.col("lo")).alias("below"))
    )
    grp = Window.partitionBy(*keys, "q")
    ordered = grp.orderBy("bv").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = part.select(
        *keys,
        "q",
        "n",
        "r",
        "frac",
        "bv",
        (
            F.sum("below").over(grp)
            + F.sum(F.when(F.col("bv").isNotNull(), F.col("cnt")).otherwise(0)).over(ordered)
        ).alias("upto"),
    )
    bv = F.col("bv")
    v_r = F.min(F.when(bv.isNotNull() & (F.col("upto") > F.col("r")), bv))
    v_r1 = F.min(F.when(bv.isNotNull() & (F.col("upto") > F.col("r") + 1), bv))
    res = ranked.groupBy(*keys, "q", "n", "r", "frac").agg(v_r.alias("v_r"), v_r1.alias("v_r1"))
    value = (
        F.when((F.col("frac") == 0) | F.col("v_r1").isNull(), F.col("v_r"))
        .otherwise(F.col("v_r") + F.col("frac") * (F.col("v_r1") - F.col("v_r")))
    )
    return res.select(*keys, "q", value.alias("value"), "n")


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    qs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    few_groups: bool = True,
) -> DataFrame:
    """Exact interpolated quantiles of ``columns``: ``(by..., column_name, q, value, n)``.

    The quantile at ``q`` interpolates linearly between the sorted non-NULL
    values at zero-based position ``q (n - 1)``. With no ``by``, every
    requested ``(column_name, q)`` is present, NULL when the column has no
    values.
    """
    long = long_values(df, columns, by)
    res = quantiles_of_long(long, list(by) + ["column_name"], qs, accuracy, few_groups)
    if by:
        return res
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(c, float(q)) for c in columns for q in qs], "column_name string, q double"
    )
    return grid.join(res, ["column_name", "q"], "left").select(
        "column_name", "q", "value", F.coalesce("n", F.lit(0)).alias("n")
    )


def quantile_lookup(
    df: DataFrame, columns: Sequence[str], qs: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> dict[tuple[str, float], float | None]:
    """Fitted quantiles as driver-side scalars, ``{(column, q): value}``.

    The result holds one value per column and quantile, so its size is fixed
    by the schema, not the data.
    """
    rows = exact_quantiles(df, columns, qs, accuracy=accuracy).collect()
    return {(r["column_name"], float(r["q"])): r["value"] for r in rows}


def approx_quantiles(
    df: DataFrame, columns: Iterable[str], qs: Sequence[float], rank_error: float = 0.001
) -> DataFrame:
    """Approximate quantiles within ``rank_error`` in rank: ``(column_name, q, value)``.

    Each value is one of the column's values. One pass, bounded memory.
    """
    columns = list(columns)
    accuracy = max(int(1.0 / rank_error) * 2, 1)
    long = long_values(df, columns)
    res = long.groupBy("column_name").agg(
        F.percentile_approx("value", list(qs), accuracy).alias("vals")
    )
    qarr = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.lit(i).alias("i")) for i, q in enumerate(qs)])
    res = res.select("column_name", "vals", F.inline(qarr)).select(
        "column_name", "q", F.get("vals", F.col("i")).alias("value")
    )
    grid = df.sparkSession.createDataFrame(
        [(c, float(q)) for c in columns for q in qs], "column_name string, q double"
    )
    return grid.join(res, ["column_name", "q"], "left")
