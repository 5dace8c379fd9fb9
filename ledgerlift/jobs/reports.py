"""End-to-end exploration reports, one long table per report.

Each report runs a fixed sequence of profiles over its tables and stacks
their results as ``(section, subject, stat, value)`` rows: ``section`` names
the analysis (for example ``missing:bureau`` or ``histogram:AMT_CREDIT``),
``subject`` the column, level, bin or pair, ``stat`` the statistic and
``value`` its number. Every section is a small aggregate result, so the
report stays small however large the tables are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import numeric_columns, string_columns
from ..operators import distributions as dist
from ..operators import profiling as prof
from ..plans import application as appl
from ..plans import previous as prv
from ..operators.relations import key_overlap
from . import profiles
from .common import tables

REPORT_SCHEMA = "section string, subject string, stat string, value double"


def melt(df: DataFrame, section: str, subject: list[str], stats: list[str]) -> DataFrame:
    """Stack ``stats`` columns of ``df`` into report rows, one per (row, statistic)."""
    subj = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in subject]) if subject else F.lit("")
    cells = F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value")) for s in stats])
    return df.select(F.lit(section).alias("section"), subj.alias("subject"), F.inline(cells))


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _shape(df: DataFrame, name: str) -> DataFrame:
    counts = df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).alias("n_columns"))
    return melt(counts.select(F.lit(name).alias("table"), "*"), "shape", ["table"], ["n_rows", "n_columns"])


def _histogram(df: DataFrame, value, name: str, bins, where=None) -> DataFrame:
    h = dist.histogram(df, value, bins, where)
    return melt(h, f"histogram:{name}", ["bin"], ["lower", "upper", "n"])


def _density(df: DataFrame, value, name: str, by: str = "TARGET") -> DataFrame:
    long = df.select(by, value.cast("double").alias("value"))
    d = dist.kernel_density(long, [by], grid=200)
    return melt(d, f"density:{name}", [by, "point"], ["x", "density"])


def application_eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant exploration: shape, summary, gaps, label balance, cohorts, distributions, densities, correlations."""
    app = tables(spark, tables_dir, ["application"])["application"]
    feats = appl.affordability_features(app)
    employed = F.col("DAYS_EMPLOYED") < 0
    parts = [
        _shape(app, "application"),
        melt(profiles.describe_numeric(spark, tables_dir), "summary", ["column_name"],
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        melt(prof.missing_report(app, "application"), "missing", ["column_name"], ["n_missing", "pct_missing"]),
        melt(prof.value_counts(app, "TARGET"), "label_balance", ["TARGET"], ["n", "share"]),
        melt(profiles.large_amount_share(spark, tables_dir), "large_amounts", ["column_name"], ["limit", "n_above", "pct_above"]),
        melt(profiles.target_rate_by_cohort(spark, tables_dir), "cohorts", ["cohort", "TARGET"], ["n", "pct"]),
        melt(profiles.amount_quantiles(spark, tables_dir), "amount_quantiles", ["column_name", "q"], ["value"]),
        _histogram(app, F.col("AMT_CREDIT"), "AMT_CREDIT", "auto"),
        _histogram(app, F.col("DAYS_BIRTH") / F.lit(-365.0), "AGE_YEARS", 30),
        _histogram(app, -F.col("DAYS_EMPLOYED").cast("double"), "DAYS_EMPLOYED", 30, where=employed),
        melt(profiles.box_stats(spark, tables_dir), "box", ["column_name", "TARGET"],
             ["n_values", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]),
        melt(profiles.joint_distribution(spark, tables_dir), "income_vs_credit", ["income_bin", "credit_bin"], ["n"]),
        _density(feats, F.col("credit_income_ratio"), "credit_income_ratio"),
        _density(feats.where(employed), F.col("DAYS_EMPLOYED_PERCENT"), "DAYS_EMPLOYED_PERCENT"),
        _density(feats, F.col("INCOME_PER_PERSON"), "INCOME_PER_PERSON"),
        *[_density(app, F.col(f"EXT_SOURCE_{i}"), f"EXT_SOURCE_{i}") for i in (1, 2, 3)],
        melt(profiles.target_correlation(spark, tables_dir), "label_correlation", ["rank", "feature"], ["r", "abs_r"]),
    ]
    return _stack(parts)


def bureau_eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit-bureau exploration: shape, gaps, distributions, correlations, outliers, credits per client, key coverage."""
    t = tables(spark, tables_dir, ["bureau", "bureau_balance"])
    bureau, bb = t["bureau"], t["bureau_balance"]
    num = numeric_columns(bureau, exclude=("SK_ID_CURR", "SK_ID_BUREAU"))
    parts = [
        _shape(bureau, "bureau"),
        _shape(bb, "bureau_balance"),
        melt(prof.describe_numeric(bureau, num), "summary:bureau", ["column_name"],
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        melt(prof.missing_report(bureau, "bureau"), "missing:bureau", ["column_name"], ["n_missing", "pct_missing"]),
        melt(prof.missing_report(bb, "bureau_balance"), "missing:bureau_balance", ["column_name"], ["n_missing", "pct_missing"]),
        *[_histogram(bureau, F.col(c), c, 50) for c in num],
        melt(prof.categorical_profile(bureau, "bureau", string_columns(bureau)), "categories:bureau",
             ["column_name", "value"], ["n", "share"]),
        melt(profiles.correlation_matrix(spark, tables_dir), "correlation", ["col_a", "col_b"], ["r", "n_pairs"]),
        melt(profiles.top_correlated_pairs(spark, tables_dir), "top_pairs", ["rank", "col_a", "col_b"], ["r", "abs_r"]),
        melt(profiles.iqr_outlier_report(spark, tables_dir), "outliers", ["column_name"],
             ["n_values", "q1", "q3", "lower", "upper", "n_outliers", "pct_outliers"]),
        melt(profiles.credits_per_client_stats(spark, tables_dir), "credits_per_client", [],
             ["n_clients", "mean", "std", "min", "q25", "median", "q75", "max"]),
        _histogram(bb, F.col("MONTHS_BALANCE"), "MONTHS_BALANCE", 50),
        melt(prof.value_counts(bb, "STATUS"), "status", ["STATUS"], ["n", "share"]),
        melt(key_overlap(bureau, bb, ["SK_ID_BUREAU"]), "key_coverage", [],
             ["n_left", "n_right", "n_both", "n_left_only", "n_right_only"]),
    ]
    return _stack(parts)


def previous_eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier-loan exploration over four tables: gaps, statuses, reasons, histograms, correlations, payment behaviour."""
    names = ["previous_application", "installments_payments", "credit_card_balance", "pos_cash_balance"]
    t = tables(spark, tables_dir, names)
    prev, pay, cc, pos = (t[n] for n in names)
    refused = F.col("NAME_CONTRACT_STATUS") == F.lit("Refused")
    cards = prv.card_features(cc)
    danger = prv.high_utilization_share(cc)

    def top_pairs(df: DataFrame, name: str) -> DataFrame:
        cols = [c for c in numeric_columns(df, exclude=("SK_ID_CURR", "SK_ID_PREV"))]
        counts = df.agg(*[F.count(c).alias(c) for c in cols]).first()
        cols = [c for c in cols if counts[c] > 0]
        top = prof.top_correlated_pairs(prof.correlation_matrix(df, cols), cols, 15)
        return melt(top, f"top_pairs:{name}", ["rank", "col_a", "col_b"], ["r", "abs_r"])

    parts = [
        *[_shape(t[n], n) for n in names],
        *[melt(prof.missing_report(t[n], n), f"missing:{n}", ["column_name"], ["n_missing", "pct_missing"]) for n in names],
        melt(prof.top_missing_columns(prev, "previous_application", 20), "top_missing", ["rank", "column_name"],
             ["n_missing", "pct_missing"]),
        melt(prof.value_counts(prev, "NAME_CONTRACT_STATUS"), "contract_status", ["NAME_CONTRACT_STATUS"], ["n", "share"]),
        melt(prof.value_counts(prev, "CODE_REJECT_REASON", where=refused), "reject_reasons", ["CODE_REJECT_REASON"], ["n", "share"]),
        melt(profiles.decision_age_histogram(spark, tables_dir), "histogram:YEARS_DECISION", ["bin"], ["lower", "upper", "n"]),
        melt(prof.categorical_profile(prev, "previous_application", string_columns(prev)), "categories:previous_application",
             ["column_name", "value"], ["n", "share"]),
        *[top_pairs(t[n], n) for n in names],
        _histogram(pos, F.col("SK_DPD").cast("double"), "POS_SK_DPD", 50, where=F.col("SK_DPD") > 0),
        _histogram(pos, F.col("SK_DPD_DEF").cast("double"), "POS_SK_DPD_DEF", 50, where=F.col("SK_DPD_DEF") > 0),
        melt(prof.value_counts(pos, "NAME_CONTRACT_STATUS"), "pos_status", ["NAME_CONTRACT_STATUS"], ["n", "share"]),
        _histogram(pos, F.abs(F.col("MONTHS_BALANCE").cast("double")) / F.lit(12.0), "YEARS_BALANCE", 40),
        melt(profiles.payment_behaviour_histograms(spark, tables_dir), "payment_behaviour", ["hist_name", "bin"],
             ["lower", "upper", "n"]),
        _histogram(cards, F.col("UTILIZATION"), "UTILIZATION", 50, where=F.col("UTILIZATION").between(0, 1.2)),
        melt(prof.value_counts(cc, "NAME_CONTRACT_STATUS"), "card_status", ["NAME_CONTRACT_STATUS"], ["n", "share"]),
        _histogram(danger, F.col("CC_DANGER_ZONE_FREQ"), "CC_DANGER_ZONE_FREQ", 20, where=F.col("CC_DANGER_ZONE_FREQ") > 0),
        melt(profiles.rejections_per_client_distribution(spark, tables_dir), "rejections_per_client", ["n_rejections"],
             ["n_clients", "share"]),
        melt(prof.describe_numeric(prv.payment_volatility(pay), ["PAYMENT_VOLATILITY"]), "payment_volatility",
             ["column_name"], ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
    ]
    return _stack(parts)
