"""Table profiles as small long-format DataFrames.

Each report covers many columns per pass: one aggregate with an expression
per column, reshaped to rows with ``inline``. Quantiles come from
:mod:`ledgerlift.operators.quantiles`, so they are exact and interpolated
without holding a column in one task. Fitted bounds (fences, cuts) are
scalars per column, collected to the driver and applied as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import numeric_columns
from .moments import pair_moments
from .quantiles import exact_quantiles, long_values, quantile_lookup, quantiles_of_long


def _rows(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def table_overview(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, position, data_type, n_rows, n_non_null)``."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    return _rows(
        agg,
        [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_n").alias("n_rows"),
                F.col(f"c{i}").alias("n_non_null"),
            )
            for i, f in enumerate(fields)
        ],
    )


def missing_report(df: DataFrame, table_name: str, only_missing: bool = True) -> DataFrame:
    """``(table_name, column_name, n_missing, pct_missing)``; only columns with gaps by default."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    out = _rows(
        agg,
        [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"m{i}").alias("n_missing"),
                F.try_divide(F.col(f"m{i}") * 100.0, F.col("_n")).alias("pct_missing"),
                F.lit(i).alias("position"),
            )
            for i, c in enumerate(cols)
        ],
    )
    if only_missing:
        out = out.where(F.col("n_missing") > 0)
    return out


def top_missing_columns(df: DataFrame, table_name: str, k: int = 10) -> DataFrame:
    """The ``k`` columns with the most NULLs, ties by name; ``(rank, column_name, n_missing, pct_missing)``."""
    rep = missing_report(df, table_name, only_missing=False)
    top = rep.orderBy(F.col("n_missing").desc(), F.col("column_name").asc()).limit(k)
    w = Window.orderBy(F.col("n_missing").desc(), F.col("column_name").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "column_name", "n_missing", "pct_missing"
    )


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per numeric column.

    Long form: one ``(column, value)`` row per non-NULL cell, grouped by
    column, so a wide table costs one small aggregate, not one buffer per
    column and statistic.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = long_values(df, cols)
    v = F.col("value")
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    qw = q.groupBy("column_name").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("q50"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q75"),
    )
    grid = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return grid.join(basic, "column_name", "left").join(qw, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def distinct_counts(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """``(table_name, column_name, n_rows, n_distinct)``: exact distinct non-NULL values."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(cols)]
    )
    return _rows(
        agg,
        [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("_n").alias("n_rows"),
                F.col(f"d{i}").alias("n_distinct"),
            )
            for i, c in enumerate(cols)
        ],
    )


def approx_distinct_counts(
    df: DataFrame, table_name: str, cols: Sequence[str], rsd: float = 0.01
) -> DataFrame:
    """Like :func:`distinct_counts` with HyperLogLog++ estimates (relative deviation ``rsd``)."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(cols)],
    )
    return _rows(
        agg,
        [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("_n").alias("n_rows"),
                F.col(f"d{i}").cast("long").alias("n_distinct_approx"),
            )
            for i, c in enumerate(cols)
        ],
    )


def value_counts(df: DataFrame, col: str, where: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., col, n, share)`` over non-NULL values; shares add to 1 per ``by`` group."""
    src = df if where is None else df.where(where)
    counts = src.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*by)
    return counts.select(*by, col, "n", (F.col("n") / F.sum("n").over(w)).alias("share"))


def categorical_profile(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Value counts of every listed string column: ``(table_name, column_name, value, n, share)``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    long = df.select(F.inline(pairs))
    vc = value_counts(long, "value", by=["column_name"])
    return vc.select(F.lit(table_name).alias("table_name"), "column_name", "value", "n", "share")


def threshold_share(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """``(column_name, limit, n_above, n_rows, pct_above)``: values strictly above a limit, over all rows."""
    items = list(limits.items())
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c) > F.lit(v)).alias(f"a{i}") for i, (c, v) in enumerate(items)],
    )
    return _rows(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(float(v)).alias("limit"),
                F.col(f"a{i}").alias("n_above"),
                F.col("_n").alias("n_rows"),
                F.try_divide(F.col(f"a{i}") * 100.0, F.col("_n")).alias("pct_above"),
            )
            for i, (c, v) in enumerate(items)
        ],
    )


def rate_by_cohort(df: DataFrame, cohorts: Mapping[str, Column], label: str) -> DataFrame:
    """``(cohort, label, n, pct)``: the label mix inside named, possibly overlapping cohorts."""
    names = F.array(*[F.when(pred, F.lit(name)) for name, pred in cohorts.items()])
    tagged = df.select(F.explode(F.filter(names, lambda x: x.isNotNull())).alias("cohort"), F.col(label))
    counts = tagged.groupBy("cohort", label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("cohort")
    return counts.select(
        "cohort", label, "n", (F.col("n") * 100.0 / F.sum("n").over(w)).alias("pct")
    )


def iqr_outlier_report(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartile fences and the values strictly outside them, per column.

    ``(column_name, n_values, q1, q3, lower, upper, n_outliers, pct_outliers)``.
    """
    cols = list(cols)
    qs = quantile_lookup(df, cols, [0.25, 0.75])
    fences = {}
    for c in cols:
        q1, q3 = qs[(c, 0.25)], qs[(c, 0.75)]
        if q1 is None or q3 is None:
            fences[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            fences[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    exprs = []
    for i, c in enumerate(cols):
        q1, q3, lo, hi = fences[c]
        v = F.col(c).cast("double")
        outside = (v < F.lit(lo)) | (v > F.lit(hi)) if lo is not None else F.lit(False)
        exprs += [F.count(v).alias(f"n{i}"), F.count_if(outside).alias(f"o{i}")]
    agg = df.agg(*exprs)
    dbl = T.DoubleType()
    return _rows(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("n_values"),
                F.lit(fences[c][0]).cast(dbl).alias("q1"),
                F.lit(fences[c][1]).cast(dbl).alias("q3"),
                F.lit(fences[c][2]).cast(dbl).alias("lower"),
                F.lit(fences[c][3]).cast(dbl).alias("upper"),
                F.when(F.col(f"n{i}") > 0, F.col(f"o{i}")).alias("n_outliers"),
                F.try_divide(F.col(f"o{i}") * 100.0, F.col(f"n{i}")).alias("pct_outliers"),
            )
            for i, c in enumerate(cols)
        ],
    )


def box_stats(df: DataFrame, cols: Sequence[str], by: str, k: float = 1.5) -> DataFrame:
    """Box-plot numbers per column and group.

    ``(column_name, by, n_values, q1, median, q3, whisker_low, whisker_high, n_outliers)``.
    Whiskers are the most extreme values inside the ``k`` IQR fences.
    """
    long = long_values(df, cols, [by])
    keys = [by, "column_name"]
    q = quantiles_of_long(long, keys, [0.25, 0.5, 0.75])
    wide = q.groupBy(*keys).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = wide.select(
        *keys, "q1", "median", "q3",
        (F.col("q1") - k * iqr).alias("lo_f"),
        (F.col("q3") + k * iqr).alias("hi_f"),
    )
    v = F.col("value")
    stats = long.join(F.broadcast(fences), keys).groupBy(*keys, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min(F.when(v >= F.col("lo_f"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("hi_f"), v)).alias("whisker_high"),
        F.count_if((v < F.col("lo_f")) | (v > F.col("hi_f"))).alias("n_outliers"),
    )
    return stats.select(
        "column_name", by, "n_values", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def pearson(sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson r from centred sums; NULL when either side has no spread."""
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair, each on the rows where both are present.

    ``(col_a, col_b, r, n_pairs)``, diagonal included. Each unordered pair is
    computed once and mirrored.
    """
    cols = list(cols)
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    stats = pair_moments(df, {c: F.col(c) for c in cols}).where(order[F.col("col_a")] <= order[F.col("col_b")])
    r = F.when(
        F.col("col_a") == F.col("col_b"),
        F.when((F.col("n_pairs") >= 2) & (F.col("sxx") > 0), F.lit(1.0)),
    ).otherwise(pearson(F.col("sxx"), F.col("syy"), F.col("sxy")))
    both = F.array(F.struct("col_a", "col_b"), F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b")))
    ways = F.when(F.col("col_a") == F.col("col_b"), F.slice(both, 1, 1)).otherwise(both)
    return stats.select(F.inline(ways), r.alias("r"), "n_pairs")


def top_correlated_pairs(corr: DataFrame, cols: Sequence[str], k: int = 15) -> DataFrame:
    """The ``k`` strongest unordered pairs, by ``|r|``; NULL r last, ties by column order."""
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    ranked = corr.select(
        "col_a", "col_b", "r",
        F.abs("r").alias("abs_r"),
        pos[F.col("col_a")].alias("pa"),
        pos[F.col("col_b")].alias("pb"),
    ).where(F.col("pa") < F.col("pb"))
    # Equal magnitudes computed along different paths can differ in the last
    # bits; rank on 12 significant digits so such ties fall to column order.
    key = F.round(F.col("abs_r"), 12)
    ordering = [key.desc_nulls_last(), F.col("pa"), F.col("pb")]
    top = ranked.orderBy(*ordering).limit(k)
    w = Window.orderBy(*ordering)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "col_a", "col_b", "r", "abs_r")


def label_correlation(df: DataFrame, features: Mapping[str, Column], label: str) -> DataFrame:
    """``(feature, r, n)``: Pearson r of each feature expression with the label."""
    stats = pair_moments(df, features, {label: F.col(label)})
    return stats.select(F.col("col_a").alias("feature"), pearson(F.col("sxx"), F.col("syy"), F.col("sxy")).alias("r"),
                        F.col("n_pairs").alias("n"))


def top_by_abs(df: DataFrame, value: str, name: str, k: int) -> DataFrame:
    """``(rank, name, value, abs_value)`` of the ``k`` largest ``|value|``, ties by name."""
    key = F.round(F.abs(value), 12)
    ordering = [key.desc(), F.col(name).asc()]
    top = df.where(F.col(value).isNotNull()).orderBy(*ordering).limit(k)
    w = Window.orderBy(*ordering)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), name, value, F.abs(value).alias(f"abs_{value}")
    )


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order, numbered from 1 (a top-k, not a full sort)."""
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).cast("int").alias("row_number"), *df.columns)
