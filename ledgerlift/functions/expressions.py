"""Column helpers with the missing-value semantics the credit features need.

* A NULL operand gives NULL, and so does a zero denominator (``try_divide``),
  instead of an error under ANSI mode or an infinity.
* Flooring keeps NULL: ``greatest`` would skip it and make a missed payment
  look on time, so ``when`` is used.
* Flags are never NULL: a comparison with a missing value counts as false,
  or as ``if_null`` when the caller says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _d(x: ColumnOrName) -> Column:
    return _c(x).cast("double")


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b``; NULL when either is NULL or ``b`` is 0."""
    return F.try_divide(_d(a), _d(b))


def smoothed_ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / (b + 1)``; NULL when an operand is NULL or ``b + 1`` is 0."""
    return F.try_divide(_d(a), _d(b) + F.lit(1.0))


def guarded_ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` with a denominator of exactly 0 replaced by 1."""
    den = _d(b)
    return _d(a) / F.when(den == 0, F.lit(1.0)).otherwise(den)


def floor_at_zero(x: ColumnOrName) -> Column:
    """``x`` floored at 0; NULL stays NULL."""
    v = _c(x)
    return F.when(v < 0, F.lit(0.0)).otherwise(v).cast("double")


def positive_gap(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a - b`` floored at 0; NULL when either is NULL."""
    return floor_at_zero(_d(a) - _d(b))


def flag(predicate: Column, if_null: int = 0) -> Column:
    """The predicate as a never-NULL 0/1 integer."""
    return F.coalesce(predicate.cast("int"), F.lit(if_null))


def offset_to_years(c: ColumnOrName, unit: str = "days") -> Column:
    """Age of a relative offset in years: days as ``-c / 365``, months as ``|c| / 12``."""
    if unit == "days":
        return -_d(c) / F.lit(365.0)
    if unit == "months":
        return F.abs(_d(c)) / F.lit(12.0)
    raise ValueError(f"unknown unit {unit!r}")
