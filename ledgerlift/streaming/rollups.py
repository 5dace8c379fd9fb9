"""Incremental rollups with Structured Streaming.

Each stream reads new Parquet files from a landing folder with the table's
declared schema. Progress (source offsets) and aggregation state live in the
query's checkpoint, so a restart resumes where the last committed
micro-batch ended: replayed files are not counted twice, and repeated rows
inside the input count each time, as in batch.

Aggregations run in ``update`` mode: each micro-batch emits the changed
keys with their full current values, and a ``foreachBatch`` sink upserts
them into a versioned table (:mod:`ledgerlift.streaming.tables`), which
makes the sink idempotent per batch id. All aggregates are the algebraic
ones of the batch rollups, so the state holds a few numbers per key and
the final table equals the batch result regardless of arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from ..functions.expressions import flag, positive_gap
from ..plans.bureau import CREDIT_KEY, status_columns
from ..plans.previous import HIGH_UTILIZATION, LOAN_KEYS, utilization
from ..sources.tables import SCHEMAS, missing_to_null
from . import tables as vt


@dataclass(frozen=True)
class StreamPaths:
    """Where a maintained rollup keeps its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.root}/quarantine_checkpoint"


def read_landing(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of table ``name`` under ``source_dir``, as a stream, with NaN as NULL.

    Text stays as stored, so the status ``NA`` is a level here as in a batch read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_dir)
    return raw.select(*[f.name if isinstance(f.dataType, StringType) else missing_to_null(f) for f in SCHEMAS[name].fields])


def _upsert_sink(table_dir: str, keys: list[str]):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in vt.committed_versions(spark, table_dir):
            return
        held = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            vt.upsert(spark, table_dir, held, keys, batch_id)
        finally:
            held.unpersist()

    return sink


def _start(agg: DataFrame, paths: StreamPaths, keys: list[str], available_now: bool, name: str) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_upsert_sink(paths.table, keys))
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def installments_rollup_stream(payments: DataFrame) -> DataFrame:
    """The per-loan payment rollup of :func:`ledgerlift.plans.previous.installments_rollup`, on a stream."""
    rows = payments.where(F.col("SK_ID_CURR").isNotNull() & F.col("SK_ID_PREV").isNotNull()).select(
        *LOAN_KEYS,
        positive_gap("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT").alias("DPD"),
        positive_gap("AMT_INSTALMENT", "AMT_PAYMENT").alias("AMT_GAP"),
        F.col("DAYS_ENTRY_PAYMENT").cast("double").alias("DAYS_ENTRY_PAYMENT"),
    )
    return rows.groupBy(*LOAN_KEYS).agg(
        F.max("DPD").alias("PAY_DPD_MAX"),
        F.avg("DPD").alias("PAY_DPD_MEAN"),
        F.coalesce(F.sum("AMT_GAP"), F.lit(0.0)).alias("PAY_AMT_GAP_SUM"),
        F.stddev_samp("DAYS_ENTRY_PAYMENT").alias("PAY_DAYS_ENTRY_PAYMENT_STD"),
    )


def start_installments_rollup(
    spark: SparkSession, source_dir: str, paths: StreamPaths, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the per-loan payment rollup table at ``paths.table`` from payment files."""
    src = read_landing(spark, source_dir, "installments_payments", max_files_per_trigger)
    return _start(installments_rollup_stream(src), paths, list(LOAN_KEYS), available_now, "installments_rollup")


def card_danger_zone_stream(cards: DataFrame, high: float = HIGH_UTILIZATION) -> DataFrame:
    """Per client: mean of the high-utilisation flag over all card months seen so far."""
    hot = flag(utilization() > F.lit(high)).cast("double")
    return cards.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").agg(
        F.avg(hot).alias("CC_DANGER_ZONE_FREQ")
    )


def start_card_danger_zone(
    spark: SparkSession, source_dir: str, paths: StreamPaths, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    src = read_landing(spark, source_dir, "credit_card_balance", max_files_per_trigger)
    return _start(card_danger_zone_stream(src), paths, ["SK_ID_CURR"], available_now, "card_danger_zone")


# Status key for history rows without a status: kept in state so that the
# month span and size count them.
NO_STATUS = "\u0000"


def history_status_stream(history: DataFrame, bureau: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(state stream, orphan stream)`` for the per-credit history rollup.

    The state is kept per ``(credit, status)``: month min, max and row
    count, so any status level can appear later without changing the state
    schema; the wide rollup is a grouped read of the maintained table.
    Orphan rows (credit missing from ``bureau``) are split off by a
    stream-static anti-join and never reach the state.
    """
    # The static side is re-evaluated for every micro-batch unless kept, so
    # the distinct key set is computed once and held.
    keys = bureau.select(CREDIT_KEY).where(F.col(CREDIT_KEY).isNotNull()).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    rows = history.where(F.col(CREDIT_KEY).isNotNull())
    kept = rows.join(keys, CREDIT_KEY, "left_semi")
    orphans = rows.join(keys, CREDIT_KEY, "left_anti")
    state = kept.groupBy(CREDIT_KEY, F.coalesce(F.col("STATUS"), F.lit(NO_STATUS)).alias("STATUS_KEY")).agg(
        F.min("MONTHS_BALANCE").alias("m_min"), F.max("MONTHS_BALANCE").alias("m_max"), F.count(F.lit(1)).alias("n")
    )
    return state, orphans


def start_bureau_balance_rollup(
    spark: SparkSession, source_dir: str, bureau: DataFrame, paths: StreamPaths, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries over the history stream: the per-credit state table and the orphan quarantine."""
    src = read_landing(spark, source_dir, "bureau_balance", max_files_per_trigger)
    state, orphans = history_status_stream(src, bureau)
    q1 = _start(state, paths, [CREDIT_KEY, "STATUS_KEY"], available_now, "bureau_balance_state")
    writer = (
        orphans.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", paths.quarantine_checkpoint)
        .option("path", paths.quarantine)
        .queryName("bureau_balance_orphans")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return q1, writer.start()


def bureau_balance_rollup_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The wide per-credit rollup from the maintained ``(credit, status)`` table."""
    state = vt.read_latest(spark, paths.table, "SK_ID_BUREAU long, STATUS_KEY string, m_min long, m_max long, n long")
    levels = sorted(
        r["STATUS_KEY"] for r in state.select("STATUS_KEY").distinct().collect() if r["STATUS_KEY"] != NO_STATUS
    )
    size = F.sum("n")
    aggs = [F.min("m_min").alias("BB_MONTHS_BALANCE_MIN"), F.max("m_max").alias("BB_MONTHS_BALANCE_MAX"),
            size.alias("BB_MONTHS_BALANCE_SIZE")]
    for i, level in enumerate(levels):
        aggs.append(F.coalesce(F.sum(F.when(F.col("STATUS_KEY") == level, F.col("n"))), F.lit(0)).cast("long").alias(f"n{i}"))
    wide = state.groupBy(CREDIT_KEY).agg(*aggs)
    cols = [CREDIT_KEY, "BB_MONTHS_BALANCE_MIN", "BB_MONTHS_BALANCE_MAX", "BB_MONTHS_BALANCE_SIZE"]
    shares = [c for i in range(len(levels)) for c in (F.col(f"n{i}") / F.col("BB_MONTHS_BALANCE_SIZE"), F.col(f"n{i}"))]
    return wide.select(*cols, *shares).toDF(*cols, *status_columns(levels))


PAYMENT_KEYS = ("SK_ID_PREV", "SK_ID_CURR")


def _ingest_sink(paths: StreamPaths):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done_valid = batch_id in vt.committed_versions(spark, paths.table)
        done_bad = batch_id in vt.committed_versions(spark, paths.quarantine)
        if done_valid and done_bad:
            return
        held = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ok = F.col(PAYMENT_KEYS[0]).isNotNull() & F.col(PAYMENT_KEYS[1]).isNotNull()
            if not done_valid:
                vt.commit_version(spark, paths.table, held.where(ok), batch_id, str(batch_id))
            if not done_bad:
                vt.commit_version(spark, paths.quarantine, held.where(~ok), batch_id, str(batch_id))
        finally:
            held.unpersist()

    return sink


def start_payment_ingest(
    spark: SparkSession, source_dir: str, paths: StreamPaths, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each new payment row once: keyed rows to the payments table, the rest to quarantine.

    Each micro-batch becomes one committed version of each table; a
    replayed batch id finds its versions committed and writes nothing.
    """
    src = read_landing(spark, source_dir, "installments_payments", max_files_per_trigger)
    writer = (
        src.writeStream.outputMode("append").option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_ingest_sink(paths)).queryName("payment_ingest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def payment_tables(spark: SparkSession, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """The written payments and quarantined rows (all committed batches)."""
    schema = SCHEMAS["installments_payments"]
    return vt.union_committed(spark, paths.table, schema), vt.union_committed(spark, paths.quarantine, schema)
