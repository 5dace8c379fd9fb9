"""Session-level helpers: where jobs write, and how lineage is cut."""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings that suit these jobs. The client rollups are single hash
# aggregates with a few hundred output columns; Spark turns whole-stage code
# generation off above ``spark.sql.codegen.maxFields`` (100 by default), which
# roughly halves their throughput, so the limit is raised. Spark still falls
# back per stage when a generated method grows too large to JIT-compile.
# Adaptive execution re-plans joins from actual sizes, coalesces small
# shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.maxFields": "1000",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """``builder`` with :data:`RECOMMENDED_CONF` applied."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_root(spark: SparkSession) -> str:
    """Shared folder for tables this library writes.

    The cluster names it in ``spark.checkpoint.dir``. Only a session that runs
    on one machine may leave that unset; it then uses the SQL warehouse folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/ledgerlift/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    This cuts the lineage: later stages (model fits with many passes, trial
    loops) re-read the written table instead of recomputing the plan, and a
    lost executor only costs re-reading files.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
