"""Ingestion: missing tokens and NaN become NULL, invalid rows go to quarantine, repeats are kept."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ledgerlift.jobs.ingest import ingest_table, split_history
from ledgerlift.sources.tables import SCHEMAS, read_table


def test_ingest_quarantines_and_normalises(spark, small_dir):
    src = tempfile.mkdtemp(prefix="ingest-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="ingest-out-", dir="/tmp")
    app = read_table(spark, small_dir, "application")
    good = app.limit(20)
    # Made-up rows: a missing key, a label outside 0/1, missing tokens, NaN, and a repeat.
    bad_key = good.limit(1).withColumn("SK_ID_CURR", F.lit(None).cast("long"))
    bad_label = good.limit(1).withColumn("SK_ID_CURR", F.lit(1).cast("long")).withColumn("TARGET", F.lit(2))
    tokens = (good.limit(1).withColumn("SK_ID_CURR", F.lit(2).cast("long"))
              .withColumn("CODE_GENDER", F.lit("NA")).withColumn("OCCUPATION_TYPE", F.lit("nan"))
              .withColumn("NAME_TYPE_SUITE", F.lit("XNA")).withColumn("EXT_SOURCE_1", F.lit(float("nan"))))
    repeat = good.limit(1)
    good.unionByName(bad_key).unionByName(bad_label).unionByName(tokens).unionByName(repeat).write.parquet(
        f"{src}/application.parquet"
    )
    report = ingest_table(spark, src, "application", out).first()
    assert (report["rows_in"], report["rows_quarantined"], report["rows_written"], report["repeated_rows"]) == (24, 2, 22, 1)
    written = spark.read.parquet(f"{out}/tables/application")
    assert written.schema == SCHEMAS["application"] or [f.name for f in written.schema] == SCHEMAS["application"].fieldNames()
    row = written.where(F.col("SK_ID_CURR") == 2).first()
    assert row["CODE_GENDER"] is None and row["OCCUPATION_TYPE"] is None and row["EXT_SOURCE_1"] is None
    assert row["NAME_TYPE_SUITE"] == "XNA"
    quarantined = spark.read.parquet(f"{out}/quarantine/application")
    assert quarantined.count() == 2 and {r["table_name"] for r in quarantined.collect()} == {"application"}


def test_history_split_is_a_partition_of_the_input(spark, small_dir):
    out = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    bb = read_table(spark, small_dir, "bureau_balance")
    bureau = read_table(spark, small_dir, "bureau")
    counts = {r["outcome"]: r for r in split_history(spark, bb, bureau, out).collect()}
    kept, orphans = spark.read.parquet(f"{out}/kept"), spark.read.parquet(f"{out}/orphans")
    assert counts["kept"]["n_rows"] + counts["orphan"]["n_rows"] == bb.count()
    assert kept.unionByName(orphans).exceptAll(bb).count() == 0 and bb.exceptAll(kept.unionByName(orphans)).count() == 0
