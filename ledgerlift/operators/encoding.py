"""Categorical encodings with a fitted vocabulary.

The output schema of a one-hot encoding depends on the data (one column per
observed level), so the vocabulary is fitted first by one small distinct
job, then applied as a static projection. Name the columns to encode where a
table has identifier-like text: each level adds a column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import string_columns
from ..session import materialize, run_folder


@dataclass(frozen=True)
class Vocabulary:
    """Sorted levels per column (by Unicode code point), with their row counts."""

    levels: Mapping[str, tuple[str, ...]]
    counts: Mapping[str, Mapping[str | None, int]]

    def columns(self) -> list[str]:
        return list(self.levels)


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, level, n)`` for every level of ``cols``, NULL as its own level."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols]
    )
    return df.select(F.inline(pairs)).groupBy("column_name", "level").agg(F.count("*").alias("n"))


def fit_vocabulary(df: DataFrame, cols: Iterable[str] | None = None) -> Vocabulary:
    """Distinct levels of each string column, exact (no trimming or case folding).

    Every level becomes a part of the output schema or of an expression, so
    all of them come to the driver.
    """
    cols = list(cols) if cols is not None else string_columns(df)
    if not cols:
        return Vocabulary({}, {})
    rows = level_counts(df, cols).collect()
    counts: dict[str, dict[str | None, int]] = {c: {} for c in cols}
    for r in rows:
        counts[r["column_name"]][r["level"]] = int(r["n"])
    levels = {c: tuple(sorted(l for l in counts[c] if l is not None)) for c in cols}
    return Vocabulary(levels, counts)


def indicator_name(column: str, level: str | None) -> str:
    return f"{column}_nan" if level is None else f"{column}_{level}"


def one_hot_columns(vocab: Vocabulary, null_level: bool = True) -> list[tuple[str, Column]]:
    """``(name, expression)`` of every indicator: 1 when the value equals the level exactly."""
    out = []
    for c, levels in vocab.levels.items():
        col = F.col(c)
        for level in levels:
            out.append((indicator_name(c, level), F.coalesce((col == F.lit(level)).cast("int"), F.lit(0))))
        if null_level:
            out.append((indicator_name(c, None), col.isNull().cast("int")))
    return out


def one_hot(
    df: DataFrame, vocab: Vocabulary, null_level: bool = True, keep_source: bool = False
) -> DataFrame:
    """Replace each vocabulary column by ``<col>_<level>`` indicators (plus ``<col>_nan``).

    Indicators follow the other columns, in vocabulary column order and
    sorted level order. Levels unseen when fitting give all zeros.
    """
    encoded = set(vocab.levels)
    kept = [c for c in df.columns if keep_source or c not in encoded]
    inds = one_hot_columns(vocab, null_level)
    return df.select(*kept, *[e.alias(n) for n, e in inds])


def one_hot_observed(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One-hot indicators of observed levels only: a missing value gives all zeros."""
    return one_hot(df, vocab, null_level=False)


def split_label(df: DataFrame, label: str = "TARGET", key: str | None = None) -> tuple[DataFrame, list[str]]:
    """The frame with the label kept beside the features, and the feature names (neither key nor label)."""
    return df, [c for c in df.columns if c not in (key, label)]


def index_columns(vocab: Vocabulary) -> list[tuple[str, Column, int]]:
    """``(column, index expression, number of categories)`` per vocabulary column.

    The index is the level's position in sorted order; NULL and unseen
    levels map to the number of levels.
    """
    out = []
    for c, levels in vocab.levels.items():
        k = len(levels)
        if levels:
            mapping = F.create_map(*[x for i, l in enumerate(levels) for x in (F.lit(l), F.lit(i))])
            expr = F.coalesce(F.try_element_at(mapping, F.col(c)), F.lit(k))
        else:
            expr = F.lit(k)
        out.append((c, expr.cast("int"), k + 1))
    return out


def nominal_metadata(name: str, num_values: int) -> dict:
    """MLlib attribute metadata marking a column as categorical with ``num_values`` levels."""
    return {"ml_attr": {"type": "nominal", "name": name, "num_vals": int(num_values)}}


def index_categoricals(df: DataFrame, vocab: Vocabulary, with_metadata: bool = True) -> DataFrame:
    """Replace each vocabulary column, in place, by its integer category index."""
    exprs = {}
    for c, expr, k in index_columns(vocab):
        exprs[c] = expr.alias(c, metadata=nominal_metadata(c, k)) if with_metadata else expr.alias(c)
    return df.select(*[exprs.get(c, F.col(c)) for c in df.columns])


def level_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, level, level_index, n)``: each column's non-null levels, numbered in code-point order.

    Levels are sorted by range partitions and numbered from each partition's
    place in the whole, so neither one task nor Spark's driver holds a column's
    levels. The table is written once, as numbers hang on the partitions.
    """
    spark = df.sparkSession
    ordered = (
        level_counts(df, cols).where(F.col("level").isNotNull())
        .repartitionByRange("column_name", "level").sortWithinPartitions("column_name", "level")
        .withColumn("place", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered, run_folder(spark, "levels")).withColumn("part", F.shiftright("place", 33))
    parts = ordered.groupBy("column_name", "part").agg(F.count("*").alias("size"), F.min("place").alias("first"))
    before = F.sum("size").over(Window.partitionBy("column_name").orderBy("part")) - F.col("size")
    parts = parts.select("column_name", "part", (before - F.col("first")).alias("shift"))
    return ordered.join(parts, ["column_name", "part"]).select(
        "column_name", "level", (F.col("place") + F.col("shift")).alias("level_index"), "n")


def index_by_dictionary(
    df: DataFrame, dictionary: DataFrame, cols: Sequence[str], with_metadata: bool = True, most_literal: int = 200
) -> DataFrame:
    """Replace ``cols``, in place, by the index of their level in ``dictionary``.

    NULL and levels that the dictionary lacks map to the column's number of
    levels. Columns of up to ``most_literal`` levels are looked up in an
    expression. So are, in longer ones, the levels that hold more than one row
    in ``most_literal`` (there can't be more of them than that); only the rest
    is joined, and rows that need no look-up are spread by a hash of the row.
    """
    cols = list(cols)
    if not cols:
        return df
    sizes = dictionary.groupBy("column_name").agg(F.count("*").alias("levels"), F.sum("n").alias("rows"))
    levels = {r["column_name"]: r["levels"] for r in sizes.collect()}
    frequent = dictionary.join(F.broadcast(sizes), "column_name").where(
        (F.col("levels") <= most_literal) | (F.col("n") * most_literal > F.col("rows")))
    known: dict[str, dict[str, int]] = {c: {} for c in cols}
    for r in frequent.collect():
        if r["column_name"] in known:
            known[r["column_name"]][r["level"]] = r["level_index"]

    def literal(c: str) -> Column:
        if not known[c]:
            return F.lit(None).cast("long")
        pairs = [x for level, i in known[c].items() for x in (F.lit(level), F.lit(i).cast("long"))]
        return F.try_element_at(F.create_map(*pairs), F.col("row")[c])

    out = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    out = out.select("row", *[literal(c).alias(f"index_{i}") for i, c in enumerate(cols)])
    for i, c in enumerate(cols):
        if levels.get(c, 0) <= most_literal:
            continue
        wanted = F.when(F.col(f"index_{i}").isNull(), F.col("row")[c])
        out = out.withColumn("wanted", wanted).withColumn(
            "spread", F.when(F.col("wanted").isNull(), F.xxhash64("row")).otherwise(F.lit(0)))
        found = dictionary.where(F.col("column_name") == c).select(
            F.col("level").alias("wanted"), F.lit(0).cast("long").alias("spread"), F.col("level_index").alias("found"))
        out = out.join(found, ["wanted", "spread"], "left").withColumn(
            f"index_{i}", F.coalesce(f"index_{i}", "found")).drop("wanted", "spread", "found")

    def encoded(c: str) -> Column:
        if c not in known:
            return F.col("row")[c].alias(c)
        k = levels.get(c, 0)
        index = F.coalesce(F.col(f"index_{cols.index(c)}"), F.lit(k)).cast("int")
        return index.alias(c, metadata=nominal_metadata(c, k + 1)) if with_metadata else index.alias(c)

    return out.select(*map(encoded, df.columns))


def vocabulary_table(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, level, level_index, indicator_name, n)`` with the NULL level last.

    Computed in Spark: levels are ranked per column by their code-point
    order, so the table grows with the number of levels, never the rows.
    """
    cols = list(cols) if cols is not None else string_columns(df)
    counts = level_counts(df, cols)
    # Spark orders strings by UTF-8 bytes, which is Unicode code-point order.
    w = Window.partitionBy("column_name").orderBy(F.col("level").asc_nulls_last())
    nulls = df.sparkSession.createDataFrame(
        [(c, None, 0) for c in cols], "column_name string, level string, n long"
    )
    # Every column gets its NULL level, with 0 rows when it has no gaps.
    merged = (
        counts.unionByName(nulls)
        .groupBy("column_name", "level")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    return merged.select(
        "column_name",
        "level",
        (F.row_number().over(w) - 1).cast("int").alias("level_index"),
        F.when(F.col("level").isNull(), F.concat(F.col("column_name"), F.lit("_nan")))
        .otherwise(F.concat_ws("_", F.col("column_name"), F.col("level")))
        .alias("indicator_name"),
        "n",
    )
