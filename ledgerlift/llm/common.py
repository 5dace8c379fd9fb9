"""What the corpus operators share: reading, staging and row identity."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as it ends.

    For results that are written or collected once: nothing reads those files
    again, yet by default they fill the disks until the driver collects garbage.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps then read files that every executor sees, so a lost executor
    never costs more than reading them again, and no step runs twice.
    """
    path = run_folder(df.sparkSession, job)
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Steps written in one run, each deleted as soon as no later one reads it.

    Kept to the end, they would need several times the disk of the largest.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, {}

    def write(self, df: DataFrame, job: str) -> DataFrame:
        path = run_folder(self._spark, job)
        with shuffles_freed(self._spark):
            df.write.option("compression", "zstd").parquet(path)
        written = self._spark.read.schema(df.schema).parquet(path)
        self._made[id(written)] = written, path
        return written

    def drop(self, *written: DataFrame) -> None:
        """Delete steps that :meth:`write` of this object gave, and nothing else."""
        for df in written:
            _, made = self._made.pop(id(df))
            path = self._spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc``, ``text`` (never null) and ``row``, a hash of the text.

    Ids may repeat, so ``(doc, row)`` names a row up to identical copies,
    which every operator treats alike.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return docs.select(F.col(f"`{id_col}`").alias("doc"), text.alias("text"), F.xxhash64(text).alias("row"))


def same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Null-safe equality on several columns of the same names."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition
