"""Packing of tokenised documents into fixed-length training sequences.

Each source is a queue of documents. In each round of deficit round-robin a
queue's counter grows by its share of a window of tokens, and the queue sends
whole documents while the counter covers them; what is left over is carried on.
So a document is sent in the first round whose counter has reached the
document's end in its queue. That round follows from the document's place in
its queue alone, and all partitions pack at the same time. Rounds follow each
other without gaps, across windows and partitions, and are cut into sequences;
only the last sequence needs padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import read_corpus_table, stage

SEQUENCE_TOKENS = 1024
WINDOW_TOKENS = 1 << 16
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The pattern that splits text before byte pairs are merged, and the id of the end-of-text token in a text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def _tokenize(path: str, end_id: int):
    """Token ids of each document, and where they start in what this task has of their source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, served = load_tokenizer(path).encode, {}
        part = TaskContext.get().partitionId()
        for batch in batches:
            starts, sizes, ids = [], [], []
            for text, source in zip(batch.column("text").to_pylist(), batch.column("source").to_pylist()):
                tokens = np.array([*encode(text, allowed_special="all"), end_id], "<u2")
                starts.append(served.get(source, 0))
                sizes.append(len(tokens))
                ids.append(tokens.tobytes())
                served[source] = starts[-1] + len(tokens)
            yield pa.record_batch([batch.column("doc"), batch.column("source"), pa.array([part] * len(ids), pa.int32()),
                                   pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                                  names=["doc", "source", "part", "start", "size", "ids"])

    return run


def _line_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, with the number of tokens that this task has before each."""
    task, upto = TaskContext.get().partitionId(), 0
    for batch in batches:
        sent = batch.column("sent").to_numpy()
        ends = upto + np.cumsum(sent)
        upto = int(ends[-1]) if len(ends) else upto
        yield pa.record_batch([batch.column("round"), batch.column("source"), pa.array(np.full(len(ends), task, np.int32)),
                               pa.array(ends - sent), batch.column("sent"), batch.column("first")],
                              names=["round", "source", "task", "ahead", "sent", "first"])


def _cut(sequence: int):
    """Pieces of each document, one for each sequence that it touches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, size = batch.column("place").to_numpy(), batch.column("size").to_numpy()
            first = place // sequence
            pieces = (place + size - 1) // sequence - first + 1
            row = np.repeat(np.arange(len(place)), pieces)
            number = first[row] + np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]
            begin = np.maximum(number * sequence, place[row])
            length = np.minimum((number + 1) * sequence, (place + size)[row]) - begin
            start = begin - place[row]
            ids = batch.column("ids")
            own = [np.frombuffer(ids[r].as_buffer(), "<u2", n, 2 * at).astype("<u4").tobytes()
                   for r, at, n in zip(row.tolist(), start.tolist(), length.tolist())]
            yield pa.record_batch([batch.column("doc").take(pa.array(row)), pa.array(start), pa.array(length), pa.array(own, pa.binary()),
                                   pa.array(size[row]), pa.array(number), pa.array(begin - number * sequence)],
                                  names=["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return run


def with_rounds(tokens: DataFrame, window: int, weights: Mapping[str, float] | None) -> DataFrame:
    """``tokens`` with the ``round`` in which each document is sent."""
    shares = tokens.groupBy("source", "part").agg(F.sum("size").alias("own"))
    queues = shares.groupBy("source").agg(F.sum("own").alias("length"))
    total = queues.agg(F.sum("length")).first()[0] or 1
    weight = F.col("length") / total
    if weights:
        given = F.create_map(*[F.lit(x) for s, w in weights.items() for x in (s, float(w))])
        weight = F.coalesce(F.try_element_at(given, "source"), weight * float(sum(weights.values())))
    queues = queues.select("source", weight.alias("weight"))
    every = queues.agg(F.sum("weight")).first()[0] or 1.0
    quantum = F.greatest(F.col("weight") * (window / every), F.lit(1e-6))
    before = F.sum("own").over(Window.partitionBy("source").orderBy("part")) - F.col("own")
    # Written first, so that Spark knows the table's size when it picks the join: tokens shouldn't be shuffled for it.
    places = stage(shares.withColumn("before", before).join(queues, "source")
                   .select("source", "part", "before", quantum.alias("quantum")), "queue-places")
    end = F.col("before") + F.col("start") + F.col("size")
    return tokens.join(places, ["source", "part"]).withColumn("round", F.ceil(end / F.col("quantum")))


def with_places(sent: DataFrame) -> DataFrame:
    """How far each turn of a source is moved from its place in the queue (``queued``) to that among all tokens.

    What a source sends in a round lies together in its queue and stays
    together, so only turns are put in order, never the documents.
    """
    turns = sent.groupBy("round", "source").agg(F.sum("size").alias("sent"), F.min("queued").alias("first"))
    lined_up = stage(turns.repartitionByRange("round", "source").sortWithinPartitions("round", "source").mapInArrow(
        _line_up, "round long, source string, task int, ahead long, sent long, first long"), "packing-order")
    tasks = lined_up.groupBy("task").agg(F.sum("sent").alias("own"))
    before = F.sum("own").over(Window.orderBy("task")) - F.col("own")  # one row for each task
    return lined_up.join(F.broadcast(tasks.select("task", before.alias("before"))), "task").select(
        "round", "source", (F.col("before") + F.col("ahead") - F.col("first")).alias("shift"))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   tokenizer: str | None = None, sequence: int = SEQUENCE_TOKENS, window: int = WINDOW_TOKENS,
                   weights: Mapping[str, float] | None = None, end_id: int = 0) -> DataFrame:
    """Pieces of documents, each with its place in a sequence and its token ids.

    Every document ends with ``end_id``; a null text is empty, and repeated
    rows are packed one by one. ``weights`` gives sources their share of a
    window. Without it, each source has its share of all tokens, so that every
    queue lasts to the end; with it, sources that it doesn't name share the
    total weight once more by their tokens. Each source has a queue of its own,
    and a document is cut only where a sequence ends. A queue that runs out
    leaves its turn to the others. A null source counts as ``""``.

    Returns ``doc``, ``start``, ``length``, ``ids`` (32-bit little-endian),
    ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = docs.select(F.col(f"`{id_col}`").alias("doc"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
                        F.coalesce(F.col(f"`{source_col}`").cast("string"), F.lit("")).alias("source"))
    id_field, ids_field = T.StructField("doc", texts.schema["doc"].dataType), T.StructField("ids", T.BinaryType())
    long = lambda *names: [T.StructField(n, T.LongType()) for n in names]
    tokens = stage(texts.mapInArrow(_tokenize(path, end_id), T.StructType([
        id_field, T.StructField("source", T.StringType()), T.StructField("part", T.IntegerType()),
        *long("start", "size"), ids_field])), "tokens")

    sent = with_rounds(tokens, window, weights).withColumn("queued", F.col("before") + F.col("start"))
    # There are as many turns as the corpus is long, so both sides are shuffled and merged, whatever its size.
    turns = stage(with_places(sent), "packing-turns")
    return sent.join(turns.hint("merge"), ["round", "source"]).select("doc", (F.col("shift") + F.col("queued")).alias("place"), "size", "ids").mapInArrow(
        _cut(sequence), T.StructType([id_field, *long("start", "length"), ids_field, *long("doc_tokens", "sequence_id", "offset")]))


def packed_digest(pieces: DataFrame) -> DataFrame:
    """The pieces of :func:`pack_documents` with a checksum in place of their token ids."""
    return pieces.select(F.col("doc").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def corpus_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packed_digest(pack_documents(read_corpus_table(spark, tables_dir, "documents")))
