"""Schema-driven column selection and column-name cleaning."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME_JUNK = re.compile(r"[^A-Za-z0-9_]+")

# The same rule as a Java regular expression, for use inside Spark.
NAME_JUNK_PATTERN = "[^A-Za-z0-9_]+"


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip
    ]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in skip
    ]


def select_by_type(df: DataFrame, kind: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep the numeric or the categorical (string) columns, minus ``exclude``."""
    if kind == "numeric":
        cols = numeric_columns(df, exclude)
    elif kind in ("categorical", "string"):
        cols = string_columns(df, exclude)
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return df.select(*cols)


def sanitize_name(name: str) -> str:
    """Replace each run of characters outside ``A-Za-z0-9_`` by ``_`` and trim outer ``_``."""
    return _NAME_JUNK.sub("_", name).strip("_")


def sanitize_name_column(raw: Column) -> Column:
    """:func:`sanitize_name` as a Spark expression."""
    return F.regexp_replace(F.regexp_replace(raw, NAME_JUNK_PATTERN, "_"), "^_+|_+$", "")


def unique_clean_names(names: Iterable[str]) -> list[str]:
    """Sanitised names, made unique case-insensitively with ``_2``, ``_3`` suffixes.

    Spark resolves column names case-insensitively, so two names differing
    only in case would be ambiguous.
    """
    seen: set[str] = set()
    out = []
    for name in names:
        base = sanitize_name(name) or "col"
        cand, k = base, 1
        while cand.lower() in seen:
            k += 1
            cand = f"{base}_{k}"
        seen.add(cand.lower())
        out.append(cand)
    return out


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`unique_clean_names`."""
    return df.toDF(*unique_clean_names(df.columns))
