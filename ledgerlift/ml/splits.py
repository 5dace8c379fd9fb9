"""Seeded, exactly stratified holdout splits and cross-validation folds.

Membership is a fixed function of the seed and the key: rows are ordered
within their class by ``xxhash64(seed, salt, key)`` (ties by key), so the
same input in any order or partitioning gives the same assignment.

Ranking a whole class with one window would put each class in one task.
Instead the hash's top ten bits cut every class into 1024 buckets of about
equal size (the hash is uniform and keys are unique); the small table of
bucket counts gives each bucket's offset, and a window partitioned by
``(class, bucket)`` ranks inside the bucket.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def class_ranks(df: DataFrame, key: str, label: str, seed: int, salt: str) -> DataFrame:
    """``df`` with ``_rank``: the zero-based position of the row within its class."""
    h = F.xxhash64(F.lit(f"{seed}:{salt}"), F.col(key))
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned("_h", 64 - BUCKET_BITS))
    counts = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(label, "_b").orderBy("_h", key)
    # The offsets table has at most (classes x 1024) rows.
    ranked = tagged.join(F.broadcast(offsets), [label, "_b"])
    return ranked.withColumn("_rank", F.col("_off") + F.row_number().over(inside) - 1).drop("_h", "_b", "_off")


def holdout_quotas(class_counts: dict, test_size: float) -> dict:
    """Test rows per class: ``T = ceil(test_size * n)`` shared by largest remainder.

    Each class gets ``floor(T * n_c / n)``; the remaining units go to the
    classes with the largest fractional parts, ties to the smaller label.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    total = math.ceil(Fraction(str(test_size)) * n)
    base = {c: (total * k) // n for c, k in class_counts.items()}
    rema = {c: (total * k) % n for c, k in class_counts.items()}
    left = total - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-rema[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(
    df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """``df`` with a boolean ``is_test`` column; class shares are kept in both parts."""
    counts = {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = holdout_quotas(counts, test_size)
    ranked = class_ranks(df, key, label, seed, "split")
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    return ranked.withColumn("is_test", F.col("_rank") < quota[F.col(label)]).drop("_rank")


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = 42
) -> DataFrame:
    """``df`` with an int ``fold`` in ``0 .. n_folds-1``.

    Within each class the fold sizes differ by at most one (rank modulo
    ``n_folds``), so the fold totals differ by at most the number of classes.
    """
    ranked = class_ranks(df, key, label, seed, "folds")
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(n_folds)).cast("int")).drop("_rank")
