"""Versioned tables with an idempotent upsert, for stream sinks and batch merges.

A table lives in one folder: each committed version is a Parquet folder
``v=<n>``, and a small append-only ``_commits`` table records which
versions are complete (a Spark write becomes visible only when its job
commits, so a version without a commit row is ignored and overwritten on
retry). Readers take the highest committed version.

Upserting a batch of keyed rows writes version ``n`` from version
``n - 1`` minus the batch's keys, plus the batch. Re-running version
``n`` after a failure, or replaying it, rewrites the same content, so a
sink that upserts absolute values (not increments) is exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS_SCHEMA = "version long, batch string"


def _commits(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMITS_SCHEMA).parquet(f"{table_dir}/_commits")
    except AnalysisException:
        return None


def committed_versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """``{version: batch label}`` of the committed versions (a small table)."""
    c = _commits(spark, table_dir)
    if c is None:
        return {}
    return {int(r["version"]): r["batch"] for r in c.collect()}


def latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> int | None:
    versions = [v for v in committed_versions(spark, table_dir) if below is None or v < below]
    return max(versions) if versions else None


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/v={version:012d}")


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    v = latest_version(spark, table_dir)
    if v is None:
        return spark.createDataFrame([], schema) if schema else None
    return read_version(spark, table_dir, v)


def commit_version(spark: SparkSession, table_dir: str, df: DataFrame, version: int, batch: str) -> None:
    """Write ``df`` as version ``version`` and then record the commit."""
    df.write.mode("overwrite").parquet(f"{table_dir}/v={version:012d}")
    spark.createDataFrame([(version, batch)], COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{table_dir}/_commits"
    )


def upsert(
    spark: SparkSession, table_dir: str, changes: DataFrame, keys: Sequence[str], version: int, batch: str | None = None
) -> bool:
    """Make version ``version`` = the previous version with ``changes`` merged by ``keys``.

    Returns False (and does nothing) when that version is already committed.
    """
    if version in committed_versions(spark, table_dir):
        return False
    prev = latest_version(spark, table_dir, below=version)
    if prev is None:
        merged = changes
    else:
        old = read_version(spark, table_dir, prev)
        merged = old.join(changes.select(*keys), list(keys), "left_anti").unionByName(changes)
    commit_version(spark, table_dir, merged, version, batch if batch is not None else str(version))
    return True


def batch_labels(spark: SparkSession, table_dir: str) -> set[str]:
    return set(committed_versions(spark, table_dir).values())


def union_committed(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """All committed versions of an append-style table (one version per batch), unioned."""
    versions = sorted(committed_versions(spark, table_dir))
    if not versions:
        return spark.createDataFrame([], schema)
    paths = [f"{table_dir}/v={v:012d}" for v in versions]
    return spark.read.schema(schema).parquet(*paths)


def with_batch_column(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("_batch", F.lit(batch_id))
