"""Ingestion jobs: typed tables with quarantine, and orphan-history separation.

Outputs are written under a fresh run folder below the shared root the
cluster names in ``spark.checkpoint.dir`` (see :mod:`ledgerlift.session`).
The returned report is computed from the written tables, so it states
what was actually stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relations import drop_orphans, orphans
from ..session import run_folder
from ..sources.tables import CREDIT_TABLES, REQUIRED_COLUMNS, SCHEMAS, normalise_missing, read_table

INGEST_SCHEMA = "table_name string, rows_in long, rows_written long, rows_quarantined long, repeated_rows long"


def validity(name: str, df: DataFrame) -> F.Column:
    """True when every promised column is filled and, for applicants, the label is 0 or 1."""
    ok = F.lit(True)
    for c in REQUIRED_COLUMNS[name]:
        if c in df.columns:
            ok = ok & F.col(c).isNotNull()
    if name == "application" and "TARGET" in df.columns:
        ok = ok & F.col("TARGET").isin(0, 1)
    return F.coalesce(ok, F.lit(False))


def ingest_table(spark: SparkSession, source_dir: str, name: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema, normalise missing values, and split valid from invalid rows.

    Valid rows go to ``<out>/tables/<name>``, invalid ones to
    ``<out>/quarantine/<name>`` tagged with ``table_name``. Repeated rows
    are kept, as the source keeps them. Returns the one-row report.
    """
    raw = read_table(spark, source_dir, name, schema=SCHEMAS[name], fmt=fmt)
    typed = normalise_missing(raw).withColumn("_valid", validity(name, raw))
    typed.where("_valid").drop("_valid").write.mode("overwrite").parquet(f"{out_dir}/tables/{name}")
    typed.where(~F.col("_valid")).drop("_valid").withColumn("table_name", F.lit(name)).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine/{name}")
    written = spark.read.parquet(f"{out_dir}/tables/{name}")
    quarantined = spark.read.parquet(f"{out_dir}/quarantine/{name}")
    n_in = typed.agg(
        F.count(F.lit(1)).alias("rows_in")
    )
    distinct_rows = typed.drop("_valid").distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    w = written.agg(F.count(F.lit(1)).alias("rows_written"))
    q = quarantined.agg(F.count(F.lit(1)).alias("rows_quarantined"))
    one = F.lit(1).alias("_one")
    parts = [x.select("*", one) for x in (n_in, w, q, distinct_rows)]
    # Four one-row aggregates, joined on a constant key.
    report = reduce(lambda a, b: a.join(b, "_one"), parts)
    return report.select(
        F.lit(name).alias("table_name"), "rows_in", "rows_written", "rows_quarantined",
        (F.col("rows_in") - F.col("n_distinct")).alias("repeated_rows"),
    )


def ingest_credit_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the seven raw tables with declared schemas, validate, write typed tables and quarantine."""
    out = run_folder(spark, "ingest")
    reports = [ingest_table(spark, tables_dir, n, out) for n in CREDIT_TABLES]
    rows = [r for rep in reports for r in rep.collect()]
    return spark.createDataFrame(rows, INGEST_SCHEMA)


QUARANTINE_SCHEMA = "outcome string, n_rows long, n_credits long"


def split_history(spark: SparkSession, bb: DataFrame, bureau: DataFrame, out_dir: str) -> DataFrame:
    """Write history rows whose credit exists and orphan rows apart; count both from the written tables.

    The semi- and anti-joins shuffle history rows by credit key; adaptive
    execution splits a credit with a huge history, or broadcasts the key
    set when its measured size allows.
    """
    keys = bureau.select("SK_ID_BUREAU").where(F.col("SK_ID_BUREAU").isNotNull())
    drop_orphans(bb, keys, ["SK_ID_BUREAU"]).write.mode("overwrite").parquet(f"{out_dir}/kept")
    orphans(bb, keys, ["SK_ID_BUREAU"]).write.mode("overwrite").parquet(f"{out_dir}/orphans")
    kept = spark.read.parquet(f"{out_dir}/kept")
    orph = spark.read.parquet(f"{out_dir}/orphans")

    def count(df: DataFrame, outcome: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("SK_ID_BUREAU").alias("n_credits")).select(
            F.lit(outcome).alias("outcome"), "n_rows", "n_credits"
        )

    return count(kept, "kept").unionByName(count(orph, "orphan"))


def orphan_history_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate monthly credit history of known credits from orphan rows, write both, and count them."""
    bb = read_table(spark, tables_dir, "bureau_balance")
    bureau = read_table(spark, tables_dir, "bureau")
    return split_history(spark, bb, bureau, run_folder(spark, "history_split"))
