"""Near-duplicate documents by SimHash fingerprints.

Documents are reduced to 64-bit fingerprints and equal fingerprints to one.
Two fingerprints within the radius agree on some of a few groups of bits, so
each is filed under every choice of that many groups and compared only with
those filed alike. A comparison works on bit planes: plane ``b`` holds bit
``b`` of many fingerprints, one XOR gives that bit's difference for 64 pairs
at once, and carry-save counters add the planes up. Blocks of pairs that have
all passed the radius are abandoned before the remaining planes are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .buckets import merge_roots, split_crowded, whole_keys
from .common import keyed_texts, read_corpus_table, same, stage
from .components import connected_components

SHINGLE_WORDS = 4
RADIUS = 4
BIT_GROUPS = 6
BUCKET_ROWS = 20_000
CHUNK_ROWS = 1 << 17
BLOCK_WORDS = 16
PLANES_A_STEP = 8
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included.

    A-Z count as lower case and ASCII white space parts words. A text of fewer
    words is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in
                       zip(starts[: len(words) - last].tolist(), ends[last:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SLICE):
        part = hashes[at : at + _SLICE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("doc"), batch.column("row"), pa.array(prints)],
                                  names=["doc", "row", "print"])

    return run


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows; bit ``i`` of row ``b``, counted over its words, is bit ``b`` of fingerprint ``i``."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _beyond(counters: list[np.ndarray], overflow: np.ndarray, radius: int) -> np.ndarray:
    """Pairs whose count, held in bit-sliced counters, is over the radius."""
    over, equal = overflow.copy(), ~overflow
    for level in range(len(counters) - 1, -1, -1):
        if radius >> level & 1:
            equal = equal & counters[level]
        else:
            over |= equal & counters[level]
            equal = equal & ~counters[level]
    return over


def near_at_shift(planes: np.ndarray, shift: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Rows ``i`` with ``wanted[i]`` whose fingerprint lies within ``radius`` of that of row ``i + shift``."""
    words, bits = divmod(shift, 64)
    width = planes.shape[1]
    todo = np.zeros(-(-width // BLOCK_WORDS) * BLOCK_WORDS * 64, bool)
    todo[: len(wanted)] = wanted
    todo = np.packbits(todo, bitorder="little").view("<u8").reshape(-1, BLOCK_WORDS)
    live = np.flatnonzero(todo.any(1))
    todo = todo[live]
    columns = live[:, None] * BLOCK_WORDS + np.arange(BLOCK_WORDS)
    here, there = np.minimum(columns, width - 1), np.minimum(columns + words, width - 1)
    beyond = np.minimum(columns + words + 1, width - 1)
    counters = [np.zeros(todo.shape, "<u8") for _ in range(radius.bit_length())]
    overflow = np.zeros(todo.shape, "<u8")
    for first in range(0, 64, PLANES_A_STEP):
        for plane in planes[first : first + PLANES_A_STEP]:
            other = plane[there]
            if bits:
                other = other >> np.uint64(bits) | plane[beyond] << np.uint64(64 - bits)
            carry = plane[here] ^ other
            for counter in counters:
                counter ^= carry
                carry &= ~counter
            overflow |= carry
        left = todo & ~_beyond(counters, overflow, radius)
        alive = left.any(1)
        if not alive.all():
            live, todo, overflow = live[alive], left[alive], overflow[alive]
            here, there, beyond = here[alive], there[alive], beyond[alive]
            counters = [c[alive] for c in counters]
        else:
            todo = left
        if not len(live):
            return np.empty(0, np.int64)
    blocks, at = np.nonzero(np.unpackbits(todo.view(np.uint8), axis=1, bitorder="little"))
    return live[blocks] * BLOCK_WORDS * 64 + at


def link_buckets(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``radius`` of each other and under one key; keys come sorted.

    Each fingerprint is tied to the least of its group here, so links never
    outnumber fingerprints however dense a group is.
    """
    names, node = np.unique(prints, return_inverse=True)
    root = np.arange(len(names))
    shift = 1
    while True:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        kept = np.repeat(sizes > shift, sizes)
        keys, prints, node = keys[kept], prints[kept], node[kept]
        if not len(keys):
            break
        planes, upto = bit_planes(prints), 2 * shift
        while shift < upto and (wanted := keys[shift:] == keys[:-shift]).any():
            a = near_at_shift(planes, shift, wanted, radius)
            merge_roots(root, node[a], node[a + shift])
            shift += 1
        shift = upto if shift == upto else len(keys)
    tied = np.flatnonzero(root != np.arange(len(names)))
    return names[tied], names[root[tied]]


def _link_sorted(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in whole_keys(batches, CHUNK_ROWS):
            a, b = link_buckets(bucket["key"].to_numpy(), bucket["print"].to_numpy().view(np.uint64), radius)
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return run


def near_links(prints: DataFrame, radius: int = RADIUS, bit_groups: int = BIT_GROUPS,
               bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join every two fingerprints of column ``print`` within ``radius`` bits.

    ``print`` holds distinct values. ``radius`` differing bits leave at least
    ``bit_groups - radius`` groups of bits alike, so some choice of that many
    groups files both under one key. Keys with over ``bucket_rows`` rows are
    dealt into parts, and every two parts meet in a task of their own.
    """
    if not radius < bit_groups <= 64:
        raise ValueError("bit_groups must be over radius and at most 64")
    edges = [round(64 * i / bit_groups) for i in range(bit_groups + 1)]
    masks = [sum(1 << b for g in chosen for b in range(edges[g], edges[g + 1]))
             for chosen in combinations(range(bit_groups), bit_groups - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = prints.select("print", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("key"))
    return (split_crowded(filed, "print", bucket_rows).repartition("key").sortWithinPartitions("key", "print")
            .mapInArrow(_link_sorted(radius), "a long, b long"))


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc``, ``row``, ``fingerprint`` (16 hex digits) and ``component`` for every row of ``docs``.

    ``component`` is the smallest id that links of at most ``radius``
    differing bits reach. Null texts count as empty; all texts without words
    share fingerprint 0. A component whose ids are all null is null.
    """
    prints = stage(keyed_texts(docs, id_col, text_col).mapInArrow(_fingerprints(shingle_words), T.StructType([
        T.StructField("doc", docs.schema[id_col].dataType), T.StructField("row", T.LongType()),
        T.StructField("print", T.LongType())])), "fingerprints")
    groups = stage(prints.groupBy("print").agg(F.min("doc").alias("least")), "fingerprint-groups")
    roots = connected_components(near_links(groups.select("print"), radius)).withColumnRenamed("node", "print")
    groups = groups.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    component = groups.groupBy("root").agg(F.min("least").alias("component"))
    named = groups.join(component, "root").select("print", "component")
    return prints.join(named, "print").select(
        "doc", "row", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id left of each group of near copies.

    Rows that repeat an id count as one document. Rows without an id stay.
    """
    found = simhash_components(docs, id_col, text_col)
    keepers = found.where(F.col("doc") == F.col("component")).groupBy("doc").agg(F.min("row").alias("row"))
    named = docs.withColumn("__row", F.xxhash64(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))
    ours = named[id_col].eqNullSafe(keepers["doc"]) & (named["__row"] == keepers["row"])
    kept = named.join(keepers, ours, "left_semi").dropDuplicates([id_col, "__row"])
    return kept.drop("__row").unionByName(docs.where(F.col(f"`{id_col}`").isNull()))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its group of near copies."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return simhash_components(docs).select(F.col("doc").alias("doc_id"), "fingerprint",
                                           F.col("component").alias("component_id"))
