"""Prepares a text corpus for training: filtered, deduplicated, decontaminated and packed.

Each stage takes the documents that the one before it kept. All but the last
return documents with the columns of the input table; the last returns the
pieces of the training sequences, with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.llm.common import read_corpus_table, stage
from ledgerlift.llm.decontamination import drop_contaminated
from ledgerlift.llm.line_dedup import drop_shared_lines
from ledgerlift.llm.packing import pack_documents
from ledgerlift.llm.quality import keep_good
from ledgerlift.llm.simhash import keep_one_of_each


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good(docs, read_corpus_table(spark, tables_dir, "labels"))


def shared_lines_removed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_shared_lines(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def benchmarks_removed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_documents(docs).withColumnRenamed("doc", "doc_id")


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", shared_lines_removed),
    ("near-duplicate removal", near_copies_removed),
    ("benchmark decontamination", benchmarks_removed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    result = read_corpus_table(spark, tables_dir, "documents")
    for number, (_, apply) in enumerate(STAGES, 1):
        result = apply(spark, result, tables_dir)
        if number < len(STAGES):
            result = stage(result, "corpus")
    return result
