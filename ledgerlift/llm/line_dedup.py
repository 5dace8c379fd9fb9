"""Removal of lines that many documents share.

Line hashes are range-partitioned and sorted by hash, then by document from
the largest id down, then by position. One pass over each partition streams
the first document of a hash past and marks the lines of all others. Only
hashes and positions are shuffled for this; the outcome is one compressed
bitmap per document that lost lines, which is then applied to the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import keyed_texts, read_corpus_table, same, stage

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, origin, lines = [], [], []
            for at, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for number, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip()
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        origin.append(at)
                        lines.append(number)
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            origin = pa.array(origin, pa.int32())
            yield pa.record_batch(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc").take(origin),
                 batch.column("row").take(origin), pa.array(lines, pa.int32())],
                names=["hash_a", "hash_b", "doc", "row", "line"])

    return run


def _stream_marks(min_documents: int):
    """Mark lines to drop in a partition sorted by hash and descending document.

    The first and the last hash of a partition may continue in its neighbours.
    A line seen after ``min_documents`` documents, or before a larger one, is
    settled even there; the few left are returned as ``open`` with what is
    known of their hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        current, waiting, seen, first_run = None, [], 0, True

        def close(edge: bool) -> None:
            if edge:
                many = seen >= min_documents
                for rank, row in waiting:
                    if rank == 1 or not many:
                        out.append((*current, *row, True, many))

        def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[] for _ in schema]
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        schema, last_doc = None, None
        for batch in batches:
            schema = schema or pa.schema([*batch.schema, ("open", pa.bool_()), ("many", pa.bool_())])
            for a, b, doc, row, line in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != current:
                    if current is not None:
                        close(first_run)
                        first_run = False
                    current, waiting, seen = (a, b), [], 0
                if seen == 0 or doc != last_doc:
                    seen, last_doc = seen + 1, doc
                    if seen == min_documents:
                        out.extend((a, b, *r, False, True) for rank, r in waiting if rank > 1)
                        waiting = [w for w in waiting if w[0] == 1]
                if seen == 1 or seen < min_documents:
                    waiting.append((seen, (doc, row, line)))
                else:
                    out.append((a, b, doc, row, line, False, True))
            yield batch_of(out, schema)
            out.clear()
        if current is not None:
            close(True)
            yield batch_of(out, schema)

    return run


def _pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for dropped in batch.column("dropped").to_pylist():
            keep = np.ones((max(dropped) // 8 + 1) * 8, np.uint8)
            keep[dropped] = 0
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.record_batch([batch.column("doc"), batch.column("row"), pa.array(maps, pa.binary())],
                              names=["doc", "row", "keep"])


def line_keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc``, ``row`` and ``keep`` for each document that loses lines.

    A line counts without surrounding white space and in lower case (A-Z).
    Lines of at least ``min_chars`` characters found in ``min_documents`` or
    more documents stay only in the document with the largest id. ``keep`` is
    a zlib-compressed bitmap, most significant bit first; lines beyond its end
    stay. A null id sorts below all others.
    """
    texts = keyed_texts(docs, id_col, text_col)
    id_type = texts.schema["doc"].dataType
    place = [T.StructField("hash_a", T.LongType()), T.StructField("hash_b", T.LongType()),
             T.StructField("doc", id_type), T.StructField("row", T.LongType()), T.StructField("line", T.IntegerType())]
    order = ["hash_a", "hash_b", F.desc("doc"), "row", "line"]
    hashed = stage(texts.mapInArrow(_hash_lines(min_chars), T.StructType(place)), "line-hashes")
    flags = [T.StructField("open", T.BooleanType()), T.StructField("many", T.BooleanType())]
    marks = stage(
        hashed.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_stream_marks(min_documents), T.StructType(place + flags)), "line-marks")

    waiting = marks.where("open")
    whole = (waiting.groupBy("hash_a", "hash_b")
             .agg(F.max("doc").alias("largest"), F.max("many").alias("many"),
                  (F.count_distinct("doc") + F.max(F.col("doc").isNull().cast("int"))).alias("documents"))
             .where(F.col("many") | (F.col("documents") >= min_documents)))
    settled = (waiting.join(whole.drop("many"), ["hash_a", "hash_b"])
               .where(~F.col("doc").eqNullSafe(F.col("largest"))))
    dropped = marks.where("not open").select("doc", "row", "line").unionByName(settled.select("doc", "row", "line"))
    return (dropped.groupBy("doc", "row").agg(F.collect_set("line").alias("dropped"))
            .mapInArrow(_pack_bitmaps, T.StructType([*place[2:4], T.StructField("keep", T.BinaryType())])))


APPLIED = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()),
                        T.StructField("n_dropped", T.LongType())])


@F.arrow_udf(APPLIED)
def _apply_bitmap(texts: pa.Array, keeps: pa.Array) -> pa.Array:
    kept, total, lost = [], [], []
    for text, keep in zip(texts.to_pylist(), keeps.to_pylist()):
        n_lines, n_dropped = text.count("\n") + 1, 0
        if keep is not None:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:n_lines]
            lines = text.split("\n")
            dropped = np.flatnonzero(bits == 0)
            last = dropped[-1] + 1
            text = "\n".join([lines[i] for i in np.flatnonzero(bits[:last])] + lines[last:])
            n_dropped = len(dropped)
        kept.append(text)
        total.append(n_lines)
        lost.append(n_dropped)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(lost, pa.int64())],
        names=["text", "n_lines", "n_dropped"])


def apply_line_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", result: str = "deduplicated") -> DataFrame:
    """``docs`` with a struct ``result``: the text left, its lines before, and the lines dropped."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    left = docs.select(F.struct("*").alias("record"), F.col(f"`{id_col}`").alias("doc"), text.alias("text"),
                       F.xxhash64(text).alias("row"))
    return (left.join(bitmaps, same(left, bitmaps, "doc", "row"), "left")
            .select("record.*", _apply_bitmap(left["text"], bitmaps["keep"]).alias(result)))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shared lines removed from the text; every row and column stays.

    A null text becomes empty. Repeated rows are treated alike.
    """
    result = "__deduplicated"
    done = apply_line_bitmaps(docs, line_keep_bitmaps(docs, id_col, text_col), id_col, text_col, result)
    return done.select(*[F.col(f"{result}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document before shared lines go, how many go, and a digest of what stays."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    done = apply_line_bitmaps(docs, line_keep_bitmaps(docs))
    return done.select("doc_id", "deduplicated.n_lines", "deduplicated.n_dropped",
                       F.sha2(F.col("deduplicated.text"), 256).alias("kept_sha256"))
