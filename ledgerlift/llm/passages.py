"""Passages that several documents share, as paragraphs or inside running text.

Paragraphs are the lines of a text and its blocks of lines between blank ones,
whole and of any length. For passages inside running text, stretches of a fixed
number of words count as paragraphs too. Those start where a shingle hash is the
smallest among its neighbours, so a passage yields the same stretches in
whatever text it stands. MinHash bands, tuned for recall,
bring similar paragraphs together; colliding ones are joined and verified by
the exact Jaccard similarity of their shingles, and connected components form
the classes from which one occurrence stays. Each other occurrence is compared
with that one word by word beyond its ends, so that passages are returned whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bitmaps import bitmap_of, may_hold
from .buckets import merge_roots, split_crowded, whole_keys
from .common import keyed_texts, read_corpus_table, stage
from .components import connected_components
from .shingles import _PLACES, SLICE_BYTES, mixed, word_hashes

SHINGLE_WORDS = 5
PARAGRAPH_WORDS = 24
#: Any 50 words in a row hold a whole paragraph: its start lies within the first 26 shingles.
START_WINDOW = 26
SIMILARITY = 0.8
RECALL = 0.95
ROWS_A_BAND = 2
BUCKET_ROWS = 20_000
CHUNK_ROWS = 1 << 16
CHUNK_BYTES = 1 << 24
PAIRS_A_STEP = 1 << 15
#: Buckets are compared in so many shares, one after the other, as the shingles of all at once would fill the disks.
SHARES = 3
#: Sets of up to so many shingles are compared place by place, longer ones by search.
SHORT_SET = 32
#: So many pairs found too different are kept in mind, to spare comparing them again.
REMEMBERED = 1 << 16
#: Similar stretches may differ in so many of their first and last words, which count only if the texts agree there.
EDGE_WORDS = 2
#: Passages are followed so many words past the paragraphs found. In verbatim copies 49 would do: 50 hold a further paragraph.
REACH = 100
#: Words passed over on either side where copies differ, fewest first.
_SKIPS = sorted(((i, j) for i in range(6) for j in range(6) if i + j), key=lambda s: (max(s), -min(s)))


def bands_for(similarity: float, recall: float, rows: int = ROWS_A_BAND) -> int:
    """The fewest bands that catch a pair of this similarity with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows) - 1e-9))


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` of every ``size`` values in a row, by doubling."""
    width = 1
    while 2 * width <= size:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def paragraph_starts(shingles: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
    """Positions where a paragraph of ``length`` shingles starts; every row long enough has one."""
    first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    sizes = np.diff(np.append(first, len(rows)))
    chosen = np.zeros(len(shingles), bool)
    if len(shingles) >= START_WINDOW:
        least = _sliding(shingles, START_WINDOW, np.minimum)
        least[rows[: len(least)] != rows[START_WINDOW - 1 :]] = 0
        padded = np.concatenate((np.zeros(START_WINDOW - 1, np.uint64), least, np.zeros(START_WINDOW - 1, np.uint64)))
        chosen = _sliding(padded, START_WINDOW, np.maximum) == shingles
        chosen[1:] &= (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    chosen[first[sizes < START_WINDOW + length]] = True
    room = np.repeat(first + sizes, sizes) - np.arange(len(rows))
    return np.flatnonzero(chosen & (room >= length))


def _lined_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, line and hash of each word, for runs of whole texts."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_BYTES, side="right")))
        lines = pc.split_pattern(texts.slice(first, end - first), "\n")
        line, words = (np.concatenate(part) for part in zip(*((r, w) for _, _, r, w in word_hashes(lines.flatten()))))
        yield pc.list_parent_indices(lines).to_numpy()[line] + first, line, words
        first = end


def _lines_and_blocks(rows: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each line, and of each block of several lines without a blank one between."""
    step = np.diff(lines, prepend=-2)
    line, block = np.flatnonzero(step), np.flatnonzero((step > 1) | (np.diff(rows, prepend=-1) != 0))
    line_end, block_end = np.append(line[1:], len(rows)), np.append(block[1:], len(rows))
    several = lines[block] != lines[block_end - 1]
    return np.concatenate((line, block[several])), np.concatenate((line_end, block_end[several]))


def _paragraphs_of(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, first word in it and number of words of each paragraph; all shingles; where each paragraph's start and end.

    A paragraph of fewer words than a shingle is one shingle.
    """
    for rows, lines, words in _lined_words(texts):
        if not len(words):
            continue
        count = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = mixed(sum((words[i : i + count] * _PLACES[i] for i in range(SHINGLE_WORDS)), np.zeros(count, np.uint64)))
        whole = np.flatnonzero(rows[:count] == rows[len(rows) - count :])
        inside = whole[paragraph_starts(shingles[whole], rows[whole], length)] if len(whole) else whole
        start, end = _lines_and_blocks(rows, lines)
        size = end - start
        brief = np.flatnonzero(size < SHINGLE_WORDS)
        names = size[brief].astype(np.uint64) * _PLACES[-1]
        for place in range(SHINGLE_WORDS - 1):
            reach = size[brief] > place
            names[reach] += words[start[brief[reach]] + place] * _PLACES[place]
        first, last = start.copy(), end - SHINGLE_WORDS + 1
        first[brief] = count + np.arange(len(brief))
        last[brief] = first[brief] + 1
        start = np.concatenate((start, inside + EDGE_WORDS))
        size = np.concatenate((size, np.full(len(inside), length + SHINGLE_WORDS - 1 - 2 * EDGE_WORDS)))
        first, last = np.concatenate((first, inside)), np.concatenate((last, inside + length))
        order = np.argsort(first, kind="stable")
        start = start[order]
        yield (rows[start], start - np.searchsorted(rows, rows[start]), size[order],
               np.concatenate((shingles, mixed(names), np.zeros(1, np.uint64))), first[order], last[order])


def _content_names(shingles: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles))))
    return mixed(sums[last] - sums[first])


def _paragraphs(bands: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.random.default_rng(8).integers(1, 1 << 63, bands * ROWS_A_BAND, dtype=np.uint64)
        for batch in batches:
            for rows, starts, sizes, shingles, first, last in _paragraphs_of(batch.column("text"), length):
                bounds = np.stack((first, last), axis=1).ravel()
                least = [np.minimum.reduceat(mixed(shingles ^ s), bounds)[::2] for s in seeds]
                keys = np.stack([mixed(sum(h * _PLACES[i] for i, h in enumerate(least[b * ROWS_A_BAND : (b + 1) * ROWS_A_BAND])))
                                 + np.uint64(b) for b in range(bands)], axis=1)
                origin = pa.array(rows)
                yield pa.record_batch(
                    [batch.column("doc").take(origin), batch.column("row").take(origin), pa.array(starts.astype(np.int32)),
                     pa.array(sizes.astype(np.int32)), pa.array(_content_names(shingles, first, last).view(np.int64)),
                     pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64()))],
                    names=["doc", "row", "start", "words", "content", "bands"])

    return run


def _shingle_sets(shingles: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[pa.ListArray]:
    """The different shingles, 32 bits of each in order, from each ``first`` up to its ``last``; many sets at a time."""
    sizes = last - first
    for run in np.split(np.arange(len(first)), np.flatnonzero(np.diff(np.cumsum(sizes) >> 20)) + 1):
        owner = np.repeat(np.arange(len(run)), sizes[run])
        at = np.arange(len(owner)) + np.repeat(first[run] - np.cumsum(sizes[run]) + sizes[run], sizes[run])
        marks = np.sort(owner << 32 | (shingles[at] >> np.uint64(32)).astype(np.int64))
        marks = marks[np.diff(marks, prepend=-1) != 0]
        ends = np.cumsum(np.bincount(marks >> 32, minlength=len(run)))
        yield pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(marks.astype(np.uint32).view(np.int32)))


def _contents(bitmap: Broadcast, length: int):
    """Shingles of the paragraphs whose content the bitmap may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, shingles, first, last in _paragraphs_of(batch.column("text"), length):
                names, at = np.unique(_content_names(shingles, first, last), return_index=True)
                asked = may_hold(bitmap.value, names)
                sets, names = _shingle_sets(shingles, first[at[asked]], last[at[asked]]), names[asked].view(np.int64)
                done = 0
                for some in sets:
                    yield pa.record_batch([pa.array(names[done : done + len(some)]), some], names=["content", "shingles"])
                    done += len(some)

    return run


def _colliding(bitmap: Broadcast):
    """Content and band of each band that the bitmap may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = batch.column("bands")
            keys, origin = bands.flatten().to_numpy(), pc.list_parent_indices(bands)
            kept = pa.array(may_hold(bitmap.value, keys))
            yield pa.record_batch([batch.column("content").take(origin.filter(kept)), pa.array(keys).filter(kept)], names=["content", "key"])

    return run


def _shared_shingles(sets: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many shingles the sets ``a`` and ``b`` (row numbers of ``sets``) have in common, pair by pair."""
    shared = np.zeros(len(a), np.int64)
    for first in range(0, len(a), PAIRS_A_STEP):
        step = slice(first, first + PAIRS_A_STEP)
        own, others = sets[a[step]], sets[b[step]]
        for place in range(sets.shape[1]):
            shared[step] += (others == own[:, place, None]).any(1) & (place < sizes[a[step]])
    return shared


def _shared_by_search(marks: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The same for sets of any size; ``marks`` has the number of each set above its shingles, in order."""
    shared, starts = np.zeros(len(a), np.int64), np.cumsum(sizes) - sizes
    steps = np.flatnonzero(np.diff(np.cumsum(sizes[a]) >> 20)) + 1
    for pairs in np.split(np.arange(len(a)), steps):
        own = sizes[a[pairs]]
        pair = np.repeat(np.arange(len(pairs)), own)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(own) - own, own)
        asked = marks[starts[a[pairs]][pair] + place] & 0xFFFFFFFF | b[pairs][pair] << 32
        found = marks[np.minimum(np.searchsorted(marks, asked), len(marks) - 1)] == asked
        shared[pairs] = np.bincount(pair[found], minlength=len(pairs))
    return shared


def _parities(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """256 bits for each set, of which every shingle flips one, so two sets differ in at least as many shingles as bits."""
    flips, word = np.uint64(1) << (values & 63).astype(np.uint64), values >> 6 & 3
    starts = np.cumsum(sizes) - sizes
    return np.stack([np.bitwise_xor.reduceat(np.where(word == w, flips, np.uint64(0)), starts) for w in range(4)], axis=1)


def _still_open(token: np.ndarray, root: np.ndarray, shift: int) -> np.ndarray:
    """Which entries of the sorted ``token`` stand in a run that is longer than ``shift`` and not yet of one root."""
    if not len(token):
        return np.zeros(0, bool)
    first = np.flatnonzero(np.diff(token, prepend=-1))
    size = np.diff(np.append(first, len(token)))
    return np.repeat((size > shift) & (np.minimum.reduceat(root, first) != np.maximum.reduceat(root, first)), size)


def similar_in_buckets(keys: np.ndarray, contents: np.ndarray, shingles: pa.Array, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all contents that share a key and are similar enough; keys come sorted.

    Two similar sets differ in few shingles, so they share one of the few that
    are rarest in the bucket. Only sets that do are compared, only while no
    link joins them yet, so links never outnumber contents, and only if bits that
    bound their difference from below allow it.
    """
    sizes = shingles.value_lengths().to_numpy()
    values = shingles.flatten().to_numpy()
    owner = np.repeat(np.arange(len(keys)), sizes)
    inside = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    short = inside < SHORT_SET
    sets = np.full((len(keys), min(SHORT_SET, sizes.max(initial=0))), 1 << 40)
    sets[owner[short], inside[short]] = values[short]
    marks = owner << 32 | values.view(np.uint32)

    tokens = mixed(keys.view(np.uint64)[owner] ^ mixed(values.astype(np.uint64)))
    _, token, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    rarity = np.empty(len(counts), np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    rare = np.sort(owner * len(counts) + rarity[token])[inside < (sizes - np.ceil(similarity * sizes - 1e-9) + 1)[owner]]
    row, token = np.divmod(rare, max(1, len(counts)))
    token, row = np.divmod(np.sort(token * len(keys) + row), max(1, len(keys)))
    sketches, most_apart = _parities(values, sizes), (1 - similarity) / (1 + similarity)

    names, node = np.unique(contents, return_inverse=True)
    root = np.arange(len(names))
    refused = np.zeros(0, np.int64)
    shift = 1
    while True:
        if shift & shift - 1 == 0:
            kept = _still_open(token, root[node[row]], shift)
            token, row = token[kept], row[kept]
        if len(token) <= shift:
            break
        alike = np.flatnonzero(token[shift:] == token[:-shift])
        a, b = row[alike], row[alike + shift]
        apart = root[node[a]] != root[node[b]]
        apart &= np.minimum(sizes[a], sizes[b]) >= similarity * np.maximum(sizes[a], sizes[b]) - 1e-9
        a, b = a[apart], b[apart]
        near = np.bitwise_count(sketches[a] ^ sketches[b]).sum(1) <= most_apart * (sizes[a] + sizes[b]) + 1e-9
        # Long sets that are not quite similar meet again under many of their shingles.
        pairs = np.unique(a[near] * len(keys) + b[near])
        pairs = pairs[~np.isin(pairs, refused)]
        a, b = np.divmod(pairs, len(keys))
        brief = np.maximum(sizes[a], sizes[b]) <= SHORT_SET
        shared = np.zeros(len(a), np.int64)
        shared[brief] = _shared_shingles(sets, sizes, a[brief], b[brief])
        shared[~brief] = _shared_by_search(marks, sizes, a[~brief], b[~brief])
        near = shared >= similarity * (sizes[a] + sizes[b] - shared) - 1e-9
        merge_roots(root, node[a[near]], node[b[near]])
        refused = np.concatenate((refused[-REMEMBERED:], pairs[~near]))
        shift += 1
    tied = np.flatnonzero(root != np.arange(len(names)))
    return names[tied], names[root[tied]]


def _link_similar(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in whole_keys(batches, CHUNK_ROWS, CHUNK_BYTES):
            a, b = similar_in_buckets(bucket["key"].to_numpy(), bucket["content"].to_numpy(), bucket["shingles"].combine_chunks(), similarity)
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def similar_contents(texts: DataFrame, paragraphs: DataFrame, similarity: float, length: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join all different contents that share a band and are similar enough.

    Buckets of over ``bucket_rows`` contents are dealt into parts, and every two
    parts meet in a task of their own.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast
    buckets = stage(paragraphs.select("content", F.explode("bands").alias("key")).groupBy("key")
                    .agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low != high").select("key"), "passage-buckets")
    filed = paragraphs.select("content", "bands").mapInArrow(_colliding(broadcast(bitmap_of(buckets, "key"))), "content long, key long")
    filed = stage(filed.distinct().join(buckets, "key", "left_semi"), "passage-bands")
    links = []
    for share in range(SHARES):
        own = filed.where(F.pmod("key", F.lit(SHARES)) == share)
        asked = broadcast(bitmap_of(own, "content"))
        contents = texts.mapInArrow(_contents(asked, length), "content long, shingles array<int>").dropDuplicates(["content"])
        dealt = split_crowded(own, "content", bucket_rows).join(contents, "content").select("key", "content", "shingles")
        links.append(stage(dealt.repartition("key").sortWithinPartitions("key").mapInArrow(_link_similar(similarity), "a long, b long"),
                           "passage-links"))
    return reduce(DataFrame.union, links)


def common_reach(a: bytes, b: bytes, shared: int, similarity: float) -> tuple[int, int]:
    """How many words of ``a`` and of ``b`` continue a passage of ``shared`` shingles; words are 4 bytes each.

    Differing words are passed over where a shingle matches behind them and the
    passage stays similar enough.
    """
    i = j = lost = 0
    reached = (0, 0)
    while True:
        begun = i
        while i < len(a) and a[i : i + 4] == b[j : j + 4]:
            i, j = i + 4, j + 4
        shared += (i - begun) // 4
        if i > begun and shared >= similarity * (shared + lost) - 1e-9:
            reached = (i // 4, j // 4)
        for x, y in _SKIPS:
            ahead = a[i + 4 * x : i + 4 * (x + SHINGLE_WORDS)]
            if len(ahead) == 4 * SHINGLE_WORDS and ahead == b[j + 4 * y : j + 4 * (y + SHINGLE_WORDS)]:
                break
        else:
            return reached
        i, j = i + 4 * x, j + 4 * y
        shared -= SHINGLE_WORDS - 1
        lost += x + y + 2 * (SHINGLE_WORDS - 1)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words before each span of a text, nearest first, and those after it."""
    for batch in batches:
        for rows, _, words in _lined_words(batch.column("text")):
            brief = (words >> np.uint64(32)).astype(np.uint32)
            texts, first = np.unique(rows, return_index=True)
            found = [(row, span["start"], span["end"], brief[max(low, low + span["start"] - REACH) : low + span["start"]][::-1].tobytes(),
                      brief[low + span["end"] : min(high, low + span["end"] + REACH)].tobytes())
                     for text, low, high in zip(texts.tolist(), first.tolist(), [*first[1:].tolist(), len(rows)])
                     for row in (batch.column("row")[text].as_py(),) for span in batch.column("spans")[text].as_py()]
            if found:
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                                      names=["row", "start", "end", "before", "after"])


def _extended(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, end, kept_start, kept_end = (batch.column(c).to_numpy() for c in ("start", "end", "kept_start", "kept_end"))
            shingles = np.maximum(end - start - SHINGLE_WORDS + 1, 1).tolist()
            sides = [np.array([common_reach(a, b, n, similarity) for a, b, n in zip(
                batch.column(side).to_pylist(), batch.column(f"kept_{side}").to_pylist(), shingles)], np.int32).reshape(-1, 2)
                for side in ("before", "after")]
            yield pa.record_batch(
                [*(batch.column(c) for c in ("doc", "row", "keeper", "kept_row")), pa.array(kept_start), pa.array(start - sides[0][:, 0]),
                 pa.array(end + sides[1][:, 0]), pa.array(kept_start - sides[0][:, 1]), pa.array(kept_end + sides[1][:, 1])],
                names=["doc", "row", "keeper", "kept_row", "at", "start", "end", "kept_start", "kept_end"])

    return run


def _numbered(spans: DataFrame, *within: str, gap: int = 0, parted=None) -> DataFrame:
    """``spans`` with a column ``span`` that is equal for those that touch, or lie at most ``gap`` words apart."""
    order = Window.partitionBy(*within).orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)) + gap
    apart = apart if parted is None else apart | parted(order)
    return (spans.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("apart"))


def whole_passages(texts: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """The passages that the paragraphs ``found`` belong to, from end to end.

    Paragraphs in a row that match paragraphs in a row are taken together, and
    their surroundings are compared with those of the occurrence that stays.
    """
    kept = (found.where("doc = keeper").groupBy("passage").agg(F.min(F.struct("row", "start", "end")).alias("kept"))
            .select("passage", F.col("kept.row").alias("kept_row"), F.col("kept.start").alias("kept_start"), F.col("kept.end").alias("kept_end")))
    pairs = (found.join(kept, "passage").where("not (doc <=> keeper and row = kept_row and start = kept_start and end = kept_end)")
             .drop("passage").distinct())
    shifted = lambda order: F.col("start") - F.col("kept_start") != F.lag(F.col("end") - F.col("kept_end")).over(order)
    pairs = _numbered(pairs, "doc", "row", "keeper", "kept_row", gap=START_WINDOW - PARAGRAPH_WORDS + 2 * EDGE_WORDS, parted=shifted)
    pairs = stage(pairs.groupBy("doc", "row", "keeper", "kept_row", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("kept_start").alias("kept_start"), F.max("kept_end").alias("kept_end"))
        .drop("span"), "passage-pairs")

    asked = pairs.select("row", "start", "end").union(pairs.select("kept_row", "kept_start", "kept_end")).distinct()
    asked = asked.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    around = stage(texts.select("row", "text").dropDuplicates(["row"]).join(asked, "row").mapInArrow(
        _surroundings, "row long, start int, end int, before binary, after binary"), "passage-surroundings")
    kept_around = around.toDF("kept_row", "kept_start", "kept_end", "kept_before", "kept_after")
    kind = pairs.schema["doc"].dataType
    # A stretch that overlaps a similar one of its own text would be followed along itself.
    itself = F.expr("doc <=> keeper and row = kept_row and start < kept_end and kept_start < end")
    sides = pairs.join(around, ["row", "start", "end"]).join(kept_around, ["kept_row", "kept_start", "kept_end"]).withColumns(
        {side: F.when(itself, F.lit(b"")).otherwise(F.col(side)) for side in ("before", "after")})
    whole = stage(sides.mapInArrow(
        _extended(similarity), T.StructType([T.StructField("doc", kind), T.StructField("row", T.LongType()), T.StructField("keeper", kind),
                                             T.StructField("kept_row", T.LongType()),
                                             *(T.StructField(c, T.IntegerType()) for c in ("at", "start", "end", "kept_start", "kept_end"))])),
        "whole-passages")

    stays = _numbered(whole.groupBy("keeper", "kept_row", "at").agg(F.min("kept_start").alias("start"), F.max("kept_end").alias("end")),
                      "keeper", "kept_row").withColumn("passage", F.xxhash64("keeper", "kept_row", "span"))
    others = whole.select("doc", "row", "start", "end", "keeper", "kept_row", "at").join(
        stays.select("keeper", "kept_row", "at", "passage"), ["keeper", "kept_row", "at"])
    others = _numbered(others, "doc", "row", "keeper", "passage")
    both = stays.select(F.col("keeper").alias("doc"), F.col("kept_row").alias("row"), "keeper", "passage", "span", "start", "end").union(
        others.select("doc", "row", "keeper", "passage", "span", "start", "end"))
    return both.groupBy("doc", "row", "keeper", "passage", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                    recall: float = RECALL, paragraph_words: int = PARAGRAPH_WORDS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``doc``, ``row``, ``start``, ``words``, ``passage`` and ``stays`` of each passage found in several documents.

    ``start`` counts words. Of each passage the occurrence in the smallest
    document ``stays``. ``paragraph_words`` is the length of
    those inside running text. Blank and null texts have none; rows that repeat an id count as one document.
    """
    length = paragraph_words - SHINGLE_WORDS + 1
    texts, bands = keyed_texts(docs, id_col, text_col), bands_for(similarity, recall)
    paragraphs = stage(texts.mapInArrow(_paragraphs(bands, length), T.StructType([
        T.StructField("doc", docs.schema[id_col].dataType), T.StructField("row", T.LongType()), T.StructField("start", T.IntegerType()),
        T.StructField("words", T.IntegerType()), T.StructField("content", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])), "paragraphs")
    roots = connected_components(similar_contents(texts, paragraphs, similarity, length, bucket_rows))
    contents = (paragraphs.groupBy("content").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
                .join(roots.withColumnRenamed("node", "content"), "content", "left").withColumn("passage", F.coalesce("root", "content")))
    classes = contents.groupBy("passage").agg(F.min("low").alias("keeper"), F.max("high").alias("last")).where("keeper != last")
    repeated = contents.select("content", "passage").join(classes.select("passage", "keeper"), "passage")
    found = stage(paragraphs.join(repeated, "content").select(
        "doc", "row", "start", (F.col("start") + F.col("words")).alias("end"), "passage", "keeper"), "passage-paragraphs")
    return whole_passages(texts, found, similarity).select(
        "doc", "row", "start", (F.col("end") - F.col("start")).alias("words"), "passage", F.col("doc").eqNullSafe(F.col("keeper")).alias("stays"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents share: where they stand, which are the same, and which document keeps it."""
    return shared_passages(read_corpus_table(spark, tables_dir, "documents")).select(
        F.col("doc").alias("doc_id"), "start", "words", "passage", "stays")
