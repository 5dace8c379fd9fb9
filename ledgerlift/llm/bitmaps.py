"""A filter of fixed size for hashes that later steps need; false hits only cost work."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import shuffles_freed

FILTER_BITS = 25
#: Large filters have 8 to 16 bits for each hash, up to 128 MB.
BITS_PER_HASH, MOST_BITS = 8, 30


def fitting_bits(hashes: int, least: int = FILTER_BITS) -> int:
    """Binary logarithm of the size of a filter in which at most an eighth of all other hashes seem to be."""
    return min(max(least, (hashes * BITS_PER_HASH).bit_length()), MOST_BITS)


def bitmap_of(hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of 2**``bits`` bits, 4 MB by default whatever the input, with a bit set for every value of ``column``."""
    slot = f"shiftrightunsigned(`{column}`, {64 - bits})"
    with shuffles_freed(hashes.sparkSession):
        words = (hashes.groupBy(F.expr(f"shiftright({slot}, 6)").alias("word"))
                 .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({slot} & 63 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(1 << bits - 6, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def may_hold(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """True for every value in the bitmap, and for few others."""
    bits = 5 + len(bitmap).bit_length()
    slot = values.view(np.uint64) >> np.uint64(64 - bits)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
