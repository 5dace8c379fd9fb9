"""How the history tables separate defaulted from repaid applicants, and how sparse the wide table is.

Each job takes ``(spark, tables_dir)`` and returns a small report. History
rows are aggregated per credit or per client before any join, so raw
history never travels through a join shuffle, and every report's size is
bounded by the schema (classes, status levels, columns), not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import numeric_columns
from ..operators import profiling as prof
from ..operators.quantiles import exact_quantiles
from ..plans import previous as prv
from ..plans.feature_table import build_feature_table
from ..session import materialize, run_folder
from ..sources.tables import CREDIT_TABLES
from .common import table, tables

LABEL = "TARGET"
CLIENT_KEY = "SK_ID_CURR"
CREDIT_KEY = "SK_ID_BUREAU"


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "application").select(CLIENT_KEY, LABEL).where(F.col(CLIENT_KEY).isNotNull())


# ------------------------------------------------------------ bureau status mix

BUREAU_STATUS_MIX_BY_TARGET_SQL = """
WITH credit_label AS (
  SELECT DISTINCT b.SK_ID_BUREAU, a.TARGET
  FROM (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau
        WHERE SK_ID_BUREAU IS NOT NULL AND SK_ID_CURR IS NOT NULL) b
  JOIN application a ON a.SK_ID_CURR = b.SK_ID_CURR
),
per_credit AS (
  SELECT SK_ID_BUREAU, STATUS, count(*) AS n FROM bureau_balance
  WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU, STATUS
),
mix AS (
  SELECT c.TARGET, p.STATUS, sum(p.n) AS n_rows, count(*) AS n_credits
  FROM per_credit p JOIN credit_label c ON c.SK_ID_BUREAU = p.SK_ID_BUREAU
  GROUP BY c.TARGET, p.STATUS
)
SELECT TARGET, STATUS, n_rows, n_credits, n_rows / sum(n_rows) OVER (PARTITION BY TARGET) AS share
FROM mix
"""


def bureau_status_mix_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each monthly bureau status among the history rows of defaulted and of repaid applicants.

    ``(TARGET, STATUS, n_rows, n_credits, share)``: ``n_rows`` history rows
    with that status, over ``n_credits`` credits; ``share`` is ``n_rows``
    over all rows of the class, so the shares of a class sum to 1. A NULL
    status is its own group. History of credits missing from ``bureau``,
    and credits of clients missing from ``application``, drop out. A credit
    listed under two classes counts once in each.

    The history is first collapsed to ``(credit, status)`` counts with a
    map-side partial aggregate, so a credit with a huge history sends one
    row per map task. The credit-to-class table (one row per credit and
    class) then joins those counts on the credit key; the class-level
    aggregate at the end has a handful of groups.
    """
    t = tables(spark, tables_dir, ["bureau", "bureau_balance"])
    pairs = (
        t["bureau"].select(CREDIT_KEY, CLIENT_KEY)
        .where(F.col(CREDIT_KEY).isNotNull() & F.col(CLIENT_KEY).isNotNull())
        .distinct()
    )
    credit_label = pairs.join(_labels(spark, tables_dir), CLIENT_KEY).select(CREDIT_KEY, LABEL).distinct()
    per_credit = (
        t["bureau_balance"].where(F.col(CREDIT_KEY).isNotNull())
        .groupBy(CREDIT_KEY, "STATUS").agg(F.count(F.lit(1)).alias("n"))
    )
    mix = per_credit.join(credit_label, CREDIT_KEY).groupBy(LABEL, "STATUS").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_credits")
    )
    by_class = mix.groupBy(LABEL).agg(F.sum("n_rows").alias("_total"))
    return mix.join(by_class, LABEL).select(
        LABEL, "STATUS", "n_rows", "n_credits", (F.col("n_rows") / F.col("_total")).alias("share")
    )


# ------------------------------------------------------------ card utilisation

UTILIZATION_QUANTILES = (0.25, 0.5, 0.75)

CARD_UTILIZATION_BY_TARGET_SQL = f"""
WITH per_client AS (
  SELECT SK_ID_CURR,
         avg(CAST(AMT_BALANCE AS DOUBLE)
             / CASE WHEN CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) = 0 THEN 1.0
                    ELSE CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) END) AS u
  FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
)
SELECT a.TARGET, count(*) AS n_clients, avg(p.u) AS mean, stddev_samp(p.u) AS std, min(p.u) AS min,
       quantile_cont(p.u, 0.25) AS q25, quantile_cont(p.u, 0.5) AS median, quantile_cont(p.u, 0.75) AS q75,
       max(p.u) AS max, avg(CASE WHEN p.u > {prv.HIGH_UTILIZATION} THEN 1.0 ELSE 0.0 END) AS high_share
FROM per_client p JOIN application a ON a.SK_ID_CURR = p.SK_ID_CURR
WHERE p.u IS NOT NULL AND NOT isnan(p.u)
GROUP BY a.TARGET
"""


def card_utilization_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of each client's mean card utilisation, per default class.

    Utilisation is balance over limit (a zero limit counts as 1), averaged
    over the client's card months. Per class: client count, mean, sample
    deviation, min, exact interpolated quartiles, max, and the share of
    clients whose mean is above the high-utilisation line. Clients without
    a utilisation value, or missing from ``application``, are left out.

    The per-client mean is one partial aggregate over the card table, so
    card rows are never shuffled raw; only one row per client reaches the
    join with the labels.
    """
    cc = table(spark, tables_dir, "credit_card_balance")
    per_client = (
        cc.where(F.col(CLIENT_KEY).isNotNull())
        .groupBy(CLIENT_KEY).agg(F.avg(prv.utilization()).alias("u"))
        .where(F.col("u").isNotNull() & ~F.isnan("u"))
    )
    rows = per_client.join(_labels(spark, tables_dir), CLIENT_KEY).select(LABEL, "u")
    u = F.col("u")
    basic = rows.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n_clients"), F.avg(u).alias("mean"), F.stddev_samp(u).alias("std"),
        F.min(u).alias("min"), F.max(u).alias("max"),
        F.avg(F.when(u > F.lit(prv.HIGH_UTILIZATION), 1.0).otherwise(0.0)).alias("high_share"),
    )
    q = exact_quantiles(rows, ["u"], UTILIZATION_QUANTILES, by=[LABEL])
    wide = q.groupBy(LABEL).agg(
        *[F.max(F.when(F.col("q") == F.lit(p), F.col("value"))).alias(name)
          for p, name in zip(UTILIZATION_QUANTILES, ("q25", "median", "q75"))]
    )
    return basic.join(wide, LABEL).select(
        LABEL, "n_clients", "mean", "std", "min", "q25", "median", "q75", "max", "high_share"
    )


# ------------------------------------------------------------ late payments

LATE_PAYMENT_SHARE_BY_TARGET_SQL = """
WITH per_client AS (
  SELECT SK_ID_CURR, avg(CASE WHEN DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT THEN 1.0 ELSE 0.0 END) AS s
  FROM installments_payments
  WHERE DAYS_INSTALMENT IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL GROUP BY SK_ID_CURR
)
SELECT a.TARGET, count(*) AS n_clients, avg(s) AS mean, stddev_samp(s) AS std, min(s) AS min,
       quantile_cont(s, 0.25) AS q25, quantile_cont(s, 0.5) AS median, quantile_cont(s, 0.75) AS q75, max(s) AS max
FROM per_client p JOIN application a ON a.SK_ID_CURR = p.SK_ID_CURR
GROUP BY a.TARGET
"""


def late_payment_share_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of each client's share of payments made after the due day, per default class.

    Only payments with a due day and a paid day count, so missed ones do not.
    Clients without any are left out; every other client weighs the same.
    Payments collapse to one row per client before they meet the labels.
    """
    paid = table(spark, tables_dir, "installments_payments").select(
        CLIENT_KEY, (F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).cast("double").alias("late"))
    per_client = paid.where(F.col("late").isNotNull()).groupBy(CLIENT_KEY).agg(F.avg("late").alias("share"))
    rows = per_client.join(_labels(spark, tables_dir), CLIENT_KEY).select(LABEL, "share")
    basic = rows.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n_clients"), F.avg("share").alias("mean"), F.stddev_samp("share").alias("std"),
        F.min("share").alias("min"), F.max("share").alias("max"))
    names = {0.25: "q25", 0.5: "median", 0.75: "q75"}
    quartiles = exact_quantiles(rows, ["share"], list(names), by=[LABEL]).groupBy(LABEL).agg(
        *[F.max(F.when(F.col("q") == F.lit(q), F.col("value"))).alias(name) for q, name in names.items()])
    return basic.join(quartiles, LABEL).select(LABEL, "n_clients", "mean", "std", "min", *names.values(), "max")


# ------------------------------------------------------------ earlier outcomes

PREVIOUS_OUTCOME_MIX_BY_TARGET_SQL = """
SELECT a.TARGET, p.NAME_CONTRACT_STATUS, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY a.TARGET) AS share
FROM previous_application p JOIN application a ON a.SK_ID_CURR = p.SK_ID_CURR
WHERE p.NAME_CONTRACT_STATUS IS NOT NULL
GROUP BY a.TARGET, p.NAME_CONTRACT_STATUS
"""


def previous_outcome_mix_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each outcome among the earlier applications of defaulted and of repaid applicants.

    An earlier application counts once, so clients with many weigh more. Those
    without an outcome or of unknown clients drop out. They collapse to one row
    per client and outcome before they meet the labels.
    """
    status = "NAME_CONTRACT_STATUS"
    per_client = (table(spark, tables_dir, "previous_application").where(F.col(status).isNotNull())
                  .groupBy(CLIENT_KEY, status).agg(F.count(F.lit(1)).alias("n")))
    mix = per_client.join(_labels(spark, tables_dir), CLIENT_KEY).groupBy(LABEL, status).agg(F.sum("n").alias("n"))
    # One row per class and outcome is left.
    return mix.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(LABEL)))


# ------------------------------------------------------------ wide table profile

def feature_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps and distribution of every column of the cleaned wide feature table.

    One row per column, in table order: ``position``, ``n_missing``,
    ``pct_missing``, and for numeric columns the non-missing ``count``,
    ``mean``, ``std``, ``min``, exact ``q25``/``q50``/``q75`` and ``max``
    (NULL for text columns). NaN counts as present for ``n_missing`` and is
    left out of the statistics. It shows which history features are sparse
    before modelling.

    Both passes are aggregates over the long form of the table, so the
    result is one row per column whatever the row count.
    """
    # Written once: the statistics take several passes, and each would build the table again.
    wide = materialize(build_feature_table(tables(spark, tables_dir, CREDIT_TABLES)), run_folder(spark, "feature-profile"))
    gaps = prof.missing_report(wide, "feature_table", only_missing=False)
    stats = prof.describe_numeric(wide, numeric_columns(wide))
    return gaps.join(stats, "column_name", "left").select(
        "column_name", F.col("position").cast("int").alias("position"), "n_missing", "pct_missing",
        "count", "mean", "std", "min", "q25", "q50", "q75", "max",
    )
