"""Buckets of candidates that are compared within one task, and what keeps them bounded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_crowded(filed: DataFrame, item: str, bucket_rows: int) -> DataFrame:
    """``key`` and ``item`` of ``filed``, with new keys where over ``bucket_rows`` items share one.

    Those are dealt into parts, and every two parts get a key of their own, so
    any two items that shared a key still do.
    """
    crowded = (filed.groupBy("key").count().where(F.col("count") > bucket_rows)
               .select("key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64(item), F.col("parts")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), part)
    meetings = F.when(F.col("parts").isNull(), F.array(F.col("key"))).otherwise(
        F.transform(others, lambda o: F.xxhash64("key", F.least(o, part), F.greatest(o, part))))
    return filed.join(crowded, "key", "left").select(F.explode(meetings).alias("key"), item)


def whole_keys(batches: Iterator[pa.RecordBatch], rows: int, most_bytes: float = float("inf")) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, regrouped to about ``rows`` rows or ``most_bytes`` so that no key is cut in two."""
    held: list[pa.RecordBatch] = []
    size = weight = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        weight += batch.nbytes
        if size >= rows or weight >= most_bytes:
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held, size = table.slice(cut).to_batches(), len(keys) - cut
            weight = sum(b.nbytes for b in held)
    if size:
        yield pa.Table.from_batches(held)


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b``, pair by pair; ``root`` names each node's group by its least node."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]
