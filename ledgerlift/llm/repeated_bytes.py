"""Removal of byte strings that an earlier document already holds.

The strings of a text outnumber its words many times, so they travel in
stretches: neighbouring strings that share the smallest short hash within them.
Equal strings share that hash too, whatever text they stand in. A stretch that
an earlier document holds in full goes as one row. Where stretches share the
hash but differ, as at the edges of a copied passage, each different one is cut
again by a longer hash, and only strings that still share that are named and
compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bitmaps import FILTER_BITS, bitmap_of, fitting_bits, may_hold
from .common import Steps, keyed_texts, read_corpus_table, same
from .passages import _sliding
from .shingles import _powers, mixed

STRING_BYTES = 50
#: Share of a string's length that the first and the second hash cover.
SHORT, LONG = 0.4, 0.84
CHUNK_BYTES = 1 << 18
#: Repetitive text would make endless stretches; they are cut after so many strings.
STRETCH_STRINGS = 64
#: The first filter sees every stretch of the corpus, so it gets 16 MB at least.
FIRST_FILTER_BITS = 27
_BYTES = np.random.default_rng(22).integers(1, 1 << 63, 256, dtype=np.uint64)


class Stretches(NamedTuple):
    """Text number, first byte, number of strings, smallest hash and name of neighbouring stretches."""

    text: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    least: np.ndarray
    stretch: np.ndarray


def stretches(texts: pa.Array, length: int, hashed: int) -> Iterator[Stretches]:
    """The strings of all texts, cut where the smallest hash of ``hashed`` bytes changes.

    They come a chunk at a time, however long a text is; a chunk's edge may cut
    a stretch in two.
    """
    values = texts.cast(pa.large_binary())
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    whole = np.frombuffer(values.buffers()[2], np.uint8) if values.buffers()[2] else np.empty(0, np.uint8)
    past = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    up, down = _powers(1 << 21)
    for first in range(bounds[0], bounds[-1] - length + 1, CHUNK_BYTES):
        data = whole[first : min(first + CHUNK_BYTES + length - 1, bounds[-1])]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
        least = _sliding(mixed((sums[hashed:] - sums[:-hashed]) * down[: len(data) - hashed + 1]), length - hashed + 1, np.minimum)
        opens = np.concatenate(([True], least[1:] != least[:-1]))
        for edges in (bounds, past):
            opens[edges[np.searchsorted(edges, first) : np.searchsorted(edges, first + len(least))] - first] = True
        at = np.flatnonzero(opens)
        if np.diff(at, append=len(least)).max() > STRETCH_STRINGS:
            places = np.arange(len(least))
            at = np.flatnonzero((places - np.maximum.accumulate(np.where(opens, places, 0))) % STRETCH_STRINGS == 0)
        strings = np.diff(at, append=len(least))
        text = np.searchsorted(bounds, at + first, side="right") - 1
        inside = at + first < past[text]
        at, strings, text = at[inside], strings[inside], text[inside]
        yield Stretches(text, at + first - bounds[text], strings, mixed(least[at]),
                        mixed((sums[at + strings + length - 1] - sums[at]) * down[at]))


def _integers(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int32))


def _least_hashes(text_col: str, doc_col: str, length: int, hashed: int) -> Callable:
    """The smallest hash of each stretch, with its document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in stretches(batch.column(text_col), length, hashed):
                yield pa.record_batch([_integers(part.least), batch.column(doc_col).take(pa.array(part.text))], names=["least", "doc"])

    return run


def _places(shared: Broadcast, length: int, hashed: int) -> Callable:
    """Where the stretches stand whose smallest hash the bitmap may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in stretches(batch.column("text"), length, hashed):
                part = Stretches(*(column[may_hold(shared.value, part.least)] for column in part))
                origin = pa.array(part.text)
                yield pa.record_batch([_integers(part.least), _integers(part.stretch), batch.column("doc").take(origin),
                                       batch.column("row").take(origin), _integers(part.start), _integers(part.strings)],
                                      names=["least", "stretch", "doc", "row", "start", "strings"])

    return run


def _contents(shared: Broadcast, varied: Broadcast, length: int, hashed: int) -> Callable:
    """The bytes of each stretch that both bitmaps may hold, once a chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for part in stretches(texts, length, hashed):
                kept = np.flatnonzero(may_hold(shared.value, part.least) & may_hold(varied.value, part.least))
                names, first = np.unique(part.stretch[kept], return_index=True)
                kept = np.sort(kept[first])
                held, content = -1, []
                for text, start, strings in zip(part.text[kept], part.start[kept], part.strings[kept]):
                    if text != held:
                        held, data = text, texts[int(text)].as_py()
                    content.append(data[start : start + strings + length - 1])
                yield pa.record_batch([_integers(part.stretch[kept]), pa.array(content, pa.binary())], names=["stretch", "content"])

    return run


def _names(alike: Broadcast, length: int, hashed: int) -> Callable:
    """Names of the strings whose smallest longer hash the bitmap may hold; equal neighbours share a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("content")
            for part, single in zip(stretches(texts, length, hashed), stretches(texts, length, length)):
                asked = np.repeat(may_hold(alike.value, part.least), part.strings)
                single = Stretches(*(column[asked[np.cumsum(single.strings) - single.strings]] for column in single))
                origin = pa.array(single.text)
                yield pa.record_batch([batch.column("stretch").take(origin), batch.column("low").take(origin), _integers(single.least),
                                       _integers(single.start), _integers(single.strings)],
                                      names=["stretch", "low", "name", "at", "strings"])

    return run


def _in_several(rows: DataFrame, key: str, doc: str) -> DataFrame:
    """``key`` and smallest ``doc``, as ``first``, of the keys that stand in several documents."""
    return rows.groupBy(key).agg(F.min(doc).alias("first"), F.max(doc).alias("last")).where("first != last").drop("last")


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = STRING_BYTES) -> DataFrame:
    """``doc``, ``row`` and ``ranges``: first start and number of neighbouring strings that a smaller id also holds."""
    texts, steps = keyed_texts(docs, id_col, text_col), Steps(docs.sparkSession)

    def filter_of(hashes: DataFrame, least_bits: int = FILTER_BITS) -> Broadcast:
        hashes = steps.write(hashes.select("least"), "repeated-hashes")
        bitmap = bitmap_of(hashes, "least", fitting_bits(hashes.count(), least_bits))
        steps.drop(hashes)
        return docs.sparkSession.sparkContext.broadcast(bitmap)

    short, long, id_type = int(length * SHORT), int(length * LONG), docs.schema[id_col].dataType.simpleString()
    least = f"least long, doc {id_type}"
    repeated = _in_several(texts.mapInArrow(_least_hashes("text", "doc", length, short), least), "least", "doc")
    shared = filter_of(repeated, FIRST_FILTER_BITS)
    places = steps.write(texts.mapInArrow(_places(shared, length, short),
                                    f"least long, stretch long, doc {id_type}, row long, start int, strings int"), "stretch-places")
    known = steps.write(places.groupBy("least", "stretch").agg(F.min("doc").alias("low"), F.max("doc").alias("high")), "stretches")

    varied = filter_of(_in_several(known, "least", "stretch"))
    contents = steps.write(texts.mapInArrow(_contents(shared, varied, length, short), "stretch long, content binary")
                     .dropDuplicates(["stretch"]).join(known.select("stretch", "low"), "stretch"), "stretch-contents")
    alike = filter_of(_in_several(contents.mapInArrow(_least_hashes("content", "low", length, long), least), "least", "doc"))
    named = steps.write(contents.mapInArrow(_names(alike, length, long), f"stretch long, low {id_type}, name long, at int, strings int"),
                        "string-names")
    steps.drop(contents)
    earlier = (named.join(_in_several(named, "name", "low"), "name").where("first < low")
               .groupBy("stretch").agg(F.collect_list(F.struct("at", "strings")).alias("earlier")))

    marks = steps.write(known.join(earlier, "stretch", "left").where("low != high OR earlier IS NOT NULL").select("stretch", "low", "earlier"),
                        "stretch-marks")
    steps.drop(known, named)
    whole = F.array(F.struct("start", "strings"))
    parts = F.transform("earlier", lambda e: F.struct((F.col("start") + e["at"]).alias("start"), e["strings"].alias("strings")))
    repeats = places.drop("least").join(marks, "stretch").where("doc > low OR (doc = low AND earlier IS NOT NULL)")
    ranges = F.flatten(F.collect_list(F.when(F.col("doc") > F.col("low"), whole).otherwise(parts)))
    found = steps.write(repeats.groupBy("doc", "row").agg(ranges.alias("ranges")), "repeated-ranges")
    steps.drop(places, marks)
    return found


CUT = T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


def _cut(length: int):
    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        removed, spans, kept = [], [], []
        for text, found in zip(texts.cast(pa.binary()).to_pylist(), ranges):
            if found.is_valid:
                edges = np.zeros(len(text) + 1, np.int32)
                start, strings = (found.values.field(name).to_numpy() for name in ("start", "strings"))
                np.add.at(edges, start, 1)
                np.add.at(edges, start + strings + length - 1, -1)
                covered = np.cumsum(edges)[:-1] > 0
                spans.append(int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum()))
                removed.append(int(covered.sum()))
                text = np.frombuffer(text, np.uint8)[~covered].tobytes()
            else:
                spans.append(0)
                removed.append(0)
            kept.append(text)
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                          names=["n_removed", "n_spans", "kept"])

    return cut


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = STRING_BYTES) -> DataFrame:
    """``doc``, ``text`` and ``cut`` (bytes removed, runs removed, bytes kept) of every row.

    A byte goes if a string of ``length`` bytes that covers it also starts in a
    document with a smaller id. A null text counts as empty. Rows without an
    id keep all bytes; rows with equal ids never remove each other's.
    """
    texts, ranges = keyed_texts(docs, id_col, text_col), repeated_ranges(docs, id_col, text_col, length)
    return texts.join(ranges, same(texts, ranges, "doc", "row"), "left").select(
        texts["doc"], "text", _cut(length)("text", "ranges").alias("cut"))


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per document, those removed as repeats of earlier documents, and a digest of what stays."""
    done = remove_repeated_bytes(read_corpus_table(spark, tables_dir, "documents"))
    return done.select(F.col("doc").alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
                       F.sha2("cut.kept", 256).alias("kept_sha256"))
