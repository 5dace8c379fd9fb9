"""Benchmark items that occur inside training documents.

Items are partitioned by size. From an item, the smallest shingle hashes
(a MinHash sketch of one permutation) are looked up among the shingles of each
document. The sketch of a size class is larger than the number of shingles
that an item of the class may lack, so every item contained to the asked
degree shares at least one, however long the document is. Those found are
verified by counting all their shingles in the document.

Items travel to the documents in blocks of bounded size; texts are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from .common import keyed_texts, read_corpus_table
from .shingles import shingle_hashes, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_BYTES = 8 << 20


class ItemIndex:
    """Shingles and size-partitioned sketches of a block of items."""

    def __init__(self, texts: list[str], containment: float, shingle_words: int) -> None:
        self.containment, self.shingle_words = containment, shingle_words
        self.shingles = [np.empty(0, np.uint64)] * len(texts)
        for _, _, rows, words in word_hashes(pa.array(texts, pa.large_string())):
            rows, hashes = shingle_hashes(rows, words, shingle_words)
            for row in np.unique(rows):
                self.shingles[row] = np.unique(hashes[np.searchsorted(rows, row) : np.searchsorted(rows, row, "right")])
        sketches = [s[: self._sketch_size(len(s))] for s in self.shingles]
        hashes = np.concatenate([np.empty(0, np.uint64), *sketches])
        items = np.repeat(np.arange(len(texts)), [len(s) for s in sketches])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], items[order]
        self.present = np.zeros(1 << 20, bool)
        self.present[self.hashes >> np.uint64(44)] = True

    def _sketch_size(self, size: int) -> int:
        largest = (1 << size.bit_length()) - 1
        return largest - math.ceil(self.containment * largest - 1e-9) + 1

    def search(self, texts: pa.Array) -> tuple[list[int], list[int], list[int]]:
        """Row, item and number of shared shingles for each item contained in a row."""
        found: tuple[list[int], list[int], list[int]] = ([], [], [])
        for _, _, rows, words in word_hashes(texts):
            rows, hashes = shingle_hashes(rows, words, self.shingle_words)
            maybe = np.flatnonzero(self.present[hashes >> np.uint64(44)])
            low, high = (np.searchsorted(self.hashes, hashes[maybe], side) for side in ("left", "right"))
            hits = {(int(rows[at]), int(i)) for at, a, b in zip(maybe, low, high) if a < b for i in self.items[a:b]}
            of_row, own = -1, hashes[:0]
            for row, item in sorted(hits):
                if row != of_row:
                    of_row, own = row, np.unique(hashes[np.searchsorted(rows, row) : np.searchsorted(rows, row, "right")])
                shared = int(np.isin(self.shingles[item], own, assume_unique=True).sum())
                if shared >= self.containment * len(self.shingles[item]) - 1e-9:
                    for values, value in zip(found, (row, item, shared)):
                        values.append(value)
        return found


def _blocks(items: DataFrame, item_id: str, item_text: str, block_bytes: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of all items, in blocks of about ``block_bytes``."""
    items = items.select(F.col(f"`{item_id}`").alias("id"), F.col(f"`{item_text}`").alias("text")).where("text is not null")
    items = items.distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield [r["id"] for r in rows], [r["text"] for r in rows]


def find_contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id: str = "item_id", item_text: str = "text", containment: float = CONTAINMENT,
                         shingle_words: int = SHINGLE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc``, ``item``, ``shared``, ``shingles`` and ``containment`` of each item that a document contains.

    An item is contained if the document has at least ``containment`` of its
    distinct word shingles. An item of fewer words than a shingle is found
    only as a whole document. Null or blank items and texts match nothing.
    """
    texts = keyed_texts(docs, id_col, text_col)
    item_type = items.schema[item_id].dataType
    schema = T.StructType([T.StructField("doc", texts.schema["doc"].dataType), T.StructField("item", item_type),
                           T.StructField("shared", T.LongType()), T.StructField("shingles", T.LongType())])
    item_arrow = to_arrow_type(item_type)
    found = None
    for ids, contents in _blocks(items, item_id, item_text, block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(contents, containment, shingle_words))

        def run(batches: Iterator[pa.RecordBatch], index=index, ids=ids) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, own, shared = index.value.search(batch.column("text"))
                yield pa.record_batch(
                    [batch.column("doc").take(pa.array(rows, pa.int32())), pa.array([ids[i] for i in own], item_arrow),
                     pa.array(shared, pa.int64()), pa.array([len(index.value.shingles[i]) for i in own], pa.int64())],
                    names=["doc", "item", "shared", "shingles"])

        part = texts.mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.withColumn("containment", F.col("shared") / F.col("shingles"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                      item_text: str = "text", containment: float = CONTAINMENT,
                      shingle_words: int = SHINGLE_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the documents that contain an item; see :func:`find_contained_items`."""
    schema = docs.schema
    for _, contents in _blocks(items, item_id, item_text, block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(contents, containment, shingle_words))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[index.value.search(batch.column(text_col))[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item that a document contains, with the share of its shingles found there."""
    found = find_contained_items(read_corpus_table(spark, tables_dir, "documents"),
                                 read_corpus_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "shared", "shingles", "containment")
