"""Shared helpers for job entry points."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table


def tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read the named tables from ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return {n: read_table(spark, tables_dir, n) for n in names}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
