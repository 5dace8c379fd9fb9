"""Hashes of words and word shingles, computed for many texts at once with numpy.

A word's hash is a polynomial over its bytes in 64-bit arithmetic. Prefix sums
give that of any stretch of text, so the cost is a few array operations a byte.
A-Z count as lower case and ASCII white space parts words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_STEP = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_PLACES = np.random.default_rng(21).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _STEP, np.uint64), np.full(size, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of texts that lie end to end in ``data``: each word's start, end, text number and hash."""
    space = _SPACE[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[1:], after[:-1] = space[:-1], space[1:]
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = after[bounds[1:][filled] - 1] = True
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1, hashes


def _pieces(text: bytes) -> Iterator[bytes]:
    at = 0
    while len(text) - at > SLICE_BYTES:
        gap = re.compile(rb"[ \t-\r]").search(text, at + SLICE_BYTES)
        upto = gap.end() if gap else len(text)
        yield text[at:upto]
        at = upto
    yield text[at:]


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as ``(first, end, row of each word, hash of each word)``; long texts come alone."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2], np.uint8) if values.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(values):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        part = data[offsets[first] : offsets[end]]
        if len(part) > SLICE_BYTES:
            hashes = np.concatenate([_hash_words(np.frombuffer(p, np.uint8), np.array([0, len(p)]))[3]
                                     for p in _pieces(part.tobytes())])
            yield first, end, np.full(len(hashes), first), hashes
        else:
            _, _, rows, hashes = _hash_words(part, offsets[first : end + 1] - offsets[first])
            yield first, end, rows + first, hashes
        first = end


def shingle_hashes(rows: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle of ``size`` words; a row of fewer words is one shingle."""
    count = max(0, len(words) - size + 1)
    whole = rows[:count] == rows[size - 1 :] if count else np.empty(0, bool)
    total = np.zeros(count, np.uint64)
    for place in range(size if count else 0):
        total += words[place : place + count] * _PLACES[place]
    starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1]))) if len(rows) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(rows)))
    short = sizes < size
    starts, sizes = starts[short], sizes[short]
    brief = sizes.astype(np.uint64) * _PLACES[-1]
    for place in range(size - 1):
        reach = sizes > place
        brief[reach] += words[starts[reach] + place] * _PLACES[place]
    found = np.concatenate((rows[:count][whole], rows[starts]))
    order = np.argsort(found, kind="stable")
    return found[order], mixed(np.concatenate((total[whole], brief)))[order]
