"""Merging new payment batches into a stored per-applicant late-payment profile.

State kept between runs (all versioned tables, see
:mod:`ledgerlift.streaming.tables`):

* ``loans``   - per loan ``(SK_ID_CURR, SK_ID_PREV)``: worst days past due
  and total shortfall over the payments merged so far. Both are
  algebraic, so a batch updates a loan by combining its old values with
  the batch's own per-loan rollup; raw payments are not kept.
* ``profile`` - one row per applicant: the label, the worst per-loan days
  past due and the mean per-loan shortfall over earlier applications.

A run touches only the loans that received rows and the applicants who own
them, and merges those applicants by ``SK_ID_CURR``. Applicants not yet in
the profile are inserted with NULL values, so after every run the profile
equals the batch profile over the merged payments. Each run is one new
version labelled with the batch name; a batch name already merged makes
the run a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import positive_gap
from ..plans.previous import LOAN_KEYS
from . import tables as vt

LOANS_SCHEMA = "SK_ID_CURR long, SK_ID_PREV long, DPD_MAX double, GAP_SUM double"
PROFILE_SCHEMA = "SK_ID_CURR long, TARGET int, PREV_PAY_DPD_MAX_MAX double, PREV_PAY_AMT_GAP_SUM_MEAN double"


def batch_loan_rollup(payments: DataFrame) -> DataFrame:
    rows = payments.where(F.col("SK_ID_CURR").isNotNull() & F.col("SK_ID_PREV").isNotNull()).select(
        *LOAN_KEYS,
        positive_gap("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT").alias("DPD"),
        positive_gap("AMT_INSTALMENT", "AMT_PAYMENT").alias("GAP"),
    )
    return rows.groupBy(*LOAN_KEYS).agg(
        F.max("DPD").alias("DPD_MAX"), F.coalesce(F.sum("GAP"), F.lit(0.0)).alias("GAP_SUM")
    )


def merge_payment_batch(
    spark: SparkSession,
    state_dir: str,
    batch_name: str,
    payments: DataFrame,
    application: DataFrame,
    previous: DataFrame,
) -> bool:
    """Merge one batch of payment rows; returns False when ``batch_name`` was merged before."""
    loans_dir, profile_dir = f"{state_dir}/loans", f"{state_dir}/profile"
    if batch_name in vt.batch_labels(spark, profile_dir):
        return False
    merged = vt.latest_version(spark, profile_dir)
    # A run that stopped between its two commits left a newer version of the
    # loans. It is passed over, so its batch counts as not merged and may be retried.
    version = max(merged or 0, vt.latest_version(spark, loans_dir) or 0) + 1
    old_loans = vt.read_version(spark, loans_dir, merged) if merged else spark.createDataFrame([], LOANS_SCHEMA)
    new = batch_loan_rollup(payments)
    touched = new.select(*LOAN_KEYS)
    before = old_loans.join(touched, LOAN_KEYS, "left_semi")
    combined = new.unionByName(before).groupBy(*LOAN_KEYS).agg(
        F.max("DPD_MAX").alias("DPD_MAX"), F.sum("GAP_SUM").alias("GAP_SUM")
    )
    untouched = old_loans.join(touched, LOAN_KEYS, "left_anti")
    vt.commit_version(spark, loans_dir, untouched.unionByName(combined), version, batch_name)
    loans = vt.read_version(spark, loans_dir, version)

    clients = touched.select("SK_ID_CURR").distinct()
    prev_rows = previous.select(*LOAN_KEYS).join(clients, "SK_ID_CURR", "left_semi")
    per_client = (
        prev_rows.join(loans, LOAN_KEYS, "left")
        .groupBy("SK_ID_CURR")
        .agg(F.max("DPD_MAX").alias("PREV_PAY_DPD_MAX_MAX"), F.avg("GAP_SUM").alias("PREV_PAY_AMT_GAP_SUM_MEAN"))
    )
    changed = application.select("SK_ID_CURR", "TARGET").join(per_client, "SK_ID_CURR", "inner")
    old_profile = vt.read_latest(spark, profile_dir, PROFILE_SCHEMA)
    missing = (
        application.select("SK_ID_CURR", "TARGET")
        .join(old_profile.select("SK_ID_CURR"), "SK_ID_CURR", "left_anti")
        .join(changed.select("SK_ID_CURR"), "SK_ID_CURR", "left_anti")
        .select("SK_ID_CURR", "TARGET", F.lit(None).cast("double").alias("PREV_PAY_DPD_MAX_MAX"),
                F.lit(None).cast("double").alias("PREV_PAY_AMT_GAP_SUM_MEAN"))
    )
    vt.upsert(spark, profile_dir, changed.unionByName(missing), ["SK_ID_CURR"], version, batch_name)
    return True


def read_profile(spark: SparkSession, state_dir: str) -> DataFrame:
    return vt.read_latest(spark, f"{state_dir}/profile", PROFILE_SCHEMA)
