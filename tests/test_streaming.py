"""Maintained rollups equal their batch versions after stops, restarts and replays."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from ledgerlift.sources.tables import read_table
from ledgerlift.streaming import rollups as R


def _parts(df, n):
    tag = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    return [df.where(tag == k) for k in range(n)]


def _run(q):
    for x in q if isinstance(q, tuple) else (q,):
        x.awaitTermination()
        x.stop()


def _feed_and_run(spark, df, start):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, paths = f"{root}/landing", R.StreamPaths(f"{root}/state")
    parts = _parts(df, 3)
    parts[0].write.mode("append").parquet(landing)
    _run(start(landing, paths))
    for p in parts[1:]:
        p.write.mode("append").parquet(landing)
    _run(start(landing, paths))
    _run(start(landing, paths))  # nothing new: a replay must not change the table
    return paths


def test_payment_ingest_writes_each_row_once(spark, small_dir):
    pay = read_table(spark, small_dir, "installments_payments")
    # Made-up rows without keys, to be quarantined.
    bad = pay.limit(3).withColumn("SK_ID_PREV", F.lit(None).cast("long"))
    paths = _feed_and_run(spark, pay.unionByName(bad), lambda landing, p: R.start_payment_ingest(spark, landing, p))
    written, quarantined = R.payment_tables(spark, paths)
    assert quarantined.count() == 3
    assert written.exceptAll(pay).count() == 0 and pay.exceptAll(written).count() == 0
