"""Feature and rollup jobs over a folder of credit tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in SQL over views named after
the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import cleaning_report as cleaning_report_of
from ..operators.cleaning import fit_cleaning
from ..plans import application as appl
from ..plans import bureau as bur
from ..plans import previous as prv
from ..plans.feature_table import build_feature_table as build_table
from ..sources.tables import CREDIT_TABLES
from .common import table, tables

# ---------------------------------------------------------------- applicants

APPLICATION_FEATURES_SQL = """
SELECT SK_ID_CURR,
  CAST(AMT_INCOME_TOTAL AS DOUBLE) / NULLIF(CAST(AMT_CREDIT AS DOUBLE) + 1, 0) AS INCOME_CREDIT_RATIO,
  CAST(AMT_ANNUITY AS DOUBLE) / NULLIF(CAST(AMT_INCOME_TOTAL AS DOUBLE) / 12 + 1, 0) AS ANNUITY_INCOME_RATIO,
  CAST(AMT_CREDIT AS DOUBLE) / NULLIF(CAST(AMT_GOODS_PRICE AS DOUBLE) + 1, 0) AS CREDIT_GOODS_RATIO,
  -CAST(DAYS_BIRTH AS DOUBLE) / 365 AS AGE_YEARS,
  -CAST(DAYS_EMPLOYED AS DOUBLE) / 365 AS EMPLOYED_YEARS,
  CAST(CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE 1 END AS INTEGER) AS IS_EMPLOYED
FROM application
"""


def application_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six derived affordability, age and employment features per applicant."""
    app = table(spark, tables_dir, "application")
    feats = appl.application_feature_columns()
    return app.select("SK_ID_CURR", *[e.alias(n) for n, e in feats.items()])


AFFORDABILITY_FEATURES_SQL = """
SELECT SK_ID_CURR,
  CAST(AMT_CREDIT AS DOUBLE) / NULLIF(CAST(AMT_INCOME_TOTAL AS DOUBLE), 0) AS credit_income_ratio,
  CASE WHEN DAYS_EMPLOYED < 0 THEN CAST(DAYS_EMPLOYED AS DOUBLE) / NULLIF(CAST(DAYS_BIRTH AS DOUBLE), 0) END
    AS DAYS_EMPLOYED_PERCENT,
  CAST(AMT_INCOME_TOTAL AS DOUBLE) / NULLIF(1 + CAST(CNT_FAM_MEMBERS AS DOUBLE), 0) AS INCOME_PER_PERSON
FROM application
"""


def affordability_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit-to-income ratio, share of life employed and income per family member."""
    app = table(spark, tables_dir, "application")
    feats = appl.affordability_feature_columns()
    return app.select("SK_ID_CURR", *[e.alias(n) for n, e in feats.items()])


CLEANED_COLUMNS = ["DAYS_EMPLOYED", "AMT_INCOME_TOTAL", *appl.COUNT_LIMITS]

CLEAN_APPLICATION_SQL = """
WITH cap AS (SELECT quantile_cont(AMT_INCOME_TOTAL, 0.9999) AS c FROM application)
SELECT SK_ID_CURR,
  CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
  CASE WHEN AMT_INCOME_TOTAL > cap.c THEN cap.c ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL,
  CASE WHEN CNT_CHILDREN <= 15 THEN CNT_CHILDREN END AS CNT_CHILDREN,
  CASE WHEN OWN_CAR_AGE <= 70 THEN OWN_CAR_AGE END AS OWN_CAR_AGE,
  CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE <= 40 THEN OBS_30_CNT_SOCIAL_CIRCLE END AS OBS_30_CNT_SOCIAL_CIRCLE,
  CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE <= 30 THEN DEF_30_CNT_SOCIAL_CIRCLE END AS DEF_30_CNT_SOCIAL_CIRCLE,
  CASE WHEN OBS_60_CNT_SOCIAL_CIRCLE <= 40 THEN OBS_60_CNT_SOCIAL_CIRCLE END AS OBS_60_CNT_SOCIAL_CIRCLE,
  CASE WHEN DEF_60_CNT_SOCIAL_CIRCLE <= 20 THEN DEF_60_CNT_SOCIAL_CIRCLE END AS DEF_60_CNT_SOCIAL_CIRCLE,
  CASE WHEN AMT_REQ_CREDIT_BUREAU_QRT <= 15 THEN AMT_REQ_CREDIT_BUREAU_QRT END AS AMT_REQ_CREDIT_BUREAU_QRT,
  CASE WHEN AMT_REQ_CREDIT_BUREAU_MON <= 20 THEN AMT_REQ_CREDIT_BUREAU_MON END AS AMT_REQ_CREDIT_BUREAU_MON,
  CASE WHEN AMT_REQ_CREDIT_BUREAU_YEAR <= 22 THEN AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR
FROM application, cap
"""


def clean_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key and the eleven cleaned application columns, every row kept."""
    app = table(spark, tables_dir, "application")
    fitted = fit_cleaning(app, appl.APPLICATION_RULES)
    return fitted.transform(app).select("SK_ID_CURR", *CLEANED_COLUMNS)


CLEANING_REPORT_SQL = """
WITH cap AS (SELECT quantile_cont(AMT_INCOME_TOTAL, 0.9999) AS c FROM application)
SELECT 'DAYS_EMPLOYED' AS column_name, 'sentinel' AS rule, 365243.0::DOUBLE AS bound,
  count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS n_changed FROM application
UNION ALL SELECT 'AMT_INCOME_TOTAL', 'cap', max(cap.c), count(*) FILTER (WHERE AMT_INCOME_TOTAL > cap.c)
  FROM application, cap
UNION ALL SELECT 'CNT_CHILDREN', 'limit', 15, count(*) FILTER (WHERE CNT_CHILDREN > 15) FROM application
UNION ALL SELECT 'OWN_CAR_AGE', 'limit', 70, count(*) FILTER (WHERE OWN_CAR_AGE > 70) FROM application
UNION ALL SELECT 'OBS_30_CNT_SOCIAL_CIRCLE', 'limit', 40, count(*) FILTER (WHERE OBS_30_CNT_SOCIAL_CIRCLE > 40) FROM application
UNION ALL SELECT 'DEF_30_CNT_SOCIAL_CIRCLE', 'limit', 30, count(*) FILTER (WHERE DEF_30_CNT_SOCIAL_CIRCLE > 30) FROM application
UNION ALL SELECT 'OBS_60_CNT_SOCIAL_CIRCLE', 'limit', 40, count(*) FILTER (WHERE OBS_60_CNT_SOCIAL_CIRCLE > 40) FROM application
UNION ALL SELECT 'DEF_60_CNT_SOCIAL_CIRCLE', 'limit', 20, count(*) FILTER (WHERE DEF_60_CNT_SOCIAL_CIRCLE > 20) FROM application
UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_QRT', 'limit', 15, count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_QRT > 15) FROM application
UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_MON', 'limit', 20, count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_MON > 20) FROM application
UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR', 'limit', 22, count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR > 22) FROM application
"""


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaning rule, the bound it used and how many application values it changes."""
    app = table(spark, tables_dir, "application")
    return cleaning_report_of(app, fit_cleaning(app, appl.APPLICATION_RULES))


# ------------------------------------------------------------------- bureau

BUREAU_CREDIT_FEATURES_SQL = """
SELECT SK_ID_BUREAU, SK_ID_CURR,
  CAST(AMT_CREDIT_SUM_DEBT AS DOUBLE) / NULLIF(CAST(AMT_CREDIT_SUM AS DOUBLE) + 1, 0) AS DEBT_CREDIT_RATIO,
  CAST(DAYS_CREDIT_ENDDATE AS DOUBLE) - CAST(DAYS_CREDIT AS DOUBLE) AS CREDIT_DURATION,
  CAST(COALESCE(DAYS_ENDDATE_FACT < DAYS_CREDIT_ENDDATE, false) AS INTEGER) AS EARLY_REPAYMENT
FROM bureau
"""


def bureau_credit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debt-to-credit ratio, planned duration and early-repayment flag per external credit."""
    bureau = table(spark, tables_dir, "bureau")
    feats = bur.bureau_credit_feature_columns()
    return bureau.select("SK_ID_BUREAU", "SK_ID_CURR", *[e.alias(n) for n, e in feats.items()])


def _status_pair(level: str) -> str:
    return (
        f"CAST(count(*) FILTER (WHERE STATUS = '{level}') AS DOUBLE) / count(*) AS BB_STATUS_{level}_MEAN, "
        f"count(*) FILTER (WHERE STATUS = '{level}') AS BB_STATUS_{level}_SUM"
    )


# The status levels of the history table, in sorted order.
HISTORY_STATUS_LEVELS = ("0", "1", "2", "3", "4", "5", "C", "X")

BUREAU_BALANCE_ROLLUP_SQL = (
    "SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS BB_MONTHS_BALANCE_MIN, "
    "max(MONTHS_BALANCE) AS BB_MONTHS_BALANCE_MAX, count(*) AS BB_MONTHS_BALANCE_SIZE, "
    + ", ".join(_status_pair(level) for level in HISTORY_STATUS_LEVELS)
    + " FROM bureau_balance WHERE SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau) GROUP BY SK_ID_BUREAU"
)


def bureau_balance_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per external credit with history: month span and size, and share and count of each status."""
    t = tables(spark, tables_dir, ["bureau", "bureau_balance"])
    return bur.bureau_balance_rollup(t["bureau_balance"], t["bureau"])


def bureau_client_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External credits and their history rolled up to one row per client."""
    t = tables(spark, tables_dir, ["bureau", "bureau_balance"])
    return bur.bureau_features(t["bureau"], t["bureau_balance"])


# ---------------------------------------------------------- earlier loans

PREVIOUS_APPLICATION_FEATURES_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR,
  CAST(AMT_APPLICATION AS DOUBLE) - CAST(AMT_CREDIT AS DOUBLE) AS APPLICATION_CREDIT_DIFF,
  CAST(AMT_APPLICATION AS DOUBLE) / CASE WHEN AMT_CREDIT = 0 THEN 1.0 ELSE CAST(AMT_CREDIT AS DOUBLE) END
    AS APPLICATION_CREDIT_RATIO,
  CAST(COALESCE(NAME_CONTRACT_STATUS = 'Refused', false) AS INTEGER) AS REJECTED_FLAG
FROM previous_application
"""


def previous_application_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount asked minus granted, their ratio and a refusal flag per earlier application."""
    prev = table(spark, tables_dir, "previous_application")
    feats = prv.previous_application_feature_columns()
    return prev.select("SK_ID_PREV", "SK_ID_CURR", *[e.alias(n) for n, e in feats.items()])


INSTALLMENT_FEATURES_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
  DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS DAYS_DIFF_RAW,
  CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < 0 THEN 0.0 ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS DPD,
  CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT < 0 THEN 0.0 ELSE DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT END AS DBD,
  AMT_INSTALMENT - AMT_PAYMENT AS AMT_DIFF,
  CASE WHEN AMT_INSTALMENT - AMT_PAYMENT < 0 THEN 0.0 ELSE AMT_INSTALMENT - AMT_PAYMENT END AS AMT_GAP
FROM installments_payments
"""


def installment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days late, days early, raw day difference and shortfall per payment row."""
    pay = table(spark, tables_dir, "installments_payments")
    feats = prv.installment_feature_columns()
    return pay.select("SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", *[e.alias(n) for n, e in feats.items()])


INSTALLMENTS_ROLLUP_SQL = """
SELECT SK_ID_CURR, SK_ID_PREV,
  max(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < 0 THEN 0.0 ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END) AS PAY_DPD_MAX,
  avg(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < 0 THEN 0.0 ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END) AS PAY_DPD_MEAN,
  coalesce(sum(CASE WHEN AMT_INSTALMENT - AMT_PAYMENT < 0 THEN 0.0 ELSE AMT_INSTALMENT - AMT_PAYMENT END), 0.0) AS PAY_AMT_GAP_SUM,
  stddev_samp(DAYS_ENTRY_PAYMENT) AS PAY_DAYS_ENTRY_PAYMENT_STD
FROM installments_payments GROUP BY SK_ID_CURR, SK_ID_PREV
"""


def installments_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per earlier loan: worst and mean days past due, total shortfall, spread of payment days."""
    return prv.installments_rollup(table(spark, tables_dir, "installments_payments"))


CARD_FEATURES_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE,
  CAST(AMT_BALANCE AS DOUBLE) / CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN 1.0 ELSE CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) END AS UTILIZATION,
  CAST(COALESCE(CAST(AMT_BALANCE AS DOUBLE) / CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN 1.0 ELSE CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) END > 0.9, false) AS INTEGER) AS HIGH_UTIL_FLAG
FROM credit_card_balance
"""


def card_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card month: utilisation of the limit and a flag above 90 percent."""
    cc = table(spark, tables_dir, "credit_card_balance")
    feats = prv.card_feature_columns()
    return cc.select("SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", *[e.alias(n) for n, e in feats.items()])


CREDIT_CARD_ROLLUP_SQL = """
WITH u AS (
  SELECT *, CAST(AMT_BALANCE AS DOUBLE) / CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN 1.0 ELSE CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) END AS UTILIZATION
  FROM credit_card_balance)
SELECT SK_ID_CURR, SK_ID_PREV, max(UTILIZATION) AS CC_UTILIZATION_MAX, avg(UTILIZATION) AS CC_UTILIZATION_MEAN,
  max(SK_DPD) AS CC_SK_DPD_MAX, coalesce(sum(AMT_DRAWINGS_ATM_CURRENT), 0.0) AS CC_AMT_DRAWINGS_ATM_CURRENT_SUM
FROM u GROUP BY SK_ID_CURR, SK_ID_PREV
"""


def credit_card_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card loan: highest and mean utilisation, worst days past due, total ATM drawings."""
    return prv.credit_card_rollup(table(spark, tables_dir, "credit_card_balance"))


POS_CASH_ROLLUP_SQL = """
WITH latest AS (
  SELECT SK_ID_CURR, SK_ID_PREV, max(MONTHS_BALANCE) AS m FROM pos_cash_balance
  WHERE CNT_INSTALMENT_FUTURE IS NOT NULL GROUP BY SK_ID_CURR, SK_ID_PREV),
last_value AS (
  SELECT p.SK_ID_CURR, p.SK_ID_PREV, min(p.CNT_INSTALMENT_FUTURE) AS v FROM pos_cash_balance p
  JOIN latest l ON p.SK_ID_CURR = l.SK_ID_CURR AND p.SK_ID_PREV = l.SK_ID_PREV AND p.MONTHS_BALANCE = l.m
  WHERE p.CNT_INSTALMENT_FUTURE IS NOT NULL GROUP BY p.SK_ID_CURR, p.SK_ID_PREV)
SELECT p.SK_ID_CURR, p.SK_ID_PREV, max(p.SK_DPD) AS POS_SK_DPD_MAX, any_value(lv.v) AS POS_CNT_INSTALMENT_FUTURE_LAST
FROM pos_cash_balance p LEFT JOIN last_value lv ON p.SK_ID_CURR = lv.SK_ID_CURR AND p.SK_ID_PREV = lv.SK_ID_PREV
GROUP BY p.SK_ID_CURR, p.SK_ID_PREV
"""


def pos_cash_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point-of-sale or cash loan: worst days past due and latest known remaining instalments."""
    return prv.pos_cash_rollup(table(spark, tables_dir, "pos_cash_balance"))


def previous_client_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier applications with their three history rollups, rolled up per client."""
    t = tables(spark, tables_dir, ["previous_application", "installments_payments", "credit_card_balance", "pos_cash_balance"])
    return prv.previous_features(
        t["previous_application"], t["installments_payments"], t["credit_card_balance"], t["pos_cash_balance"]
    )


LATE_PAYMENT_PROFILE_SQL = """
WITH loan AS (
  SELECT SK_ID_CURR, SK_ID_PREV,
    max(CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < 0 THEN 0.0 ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END) AS dpd_max,
    coalesce(sum(CASE WHEN AMT_INSTALMENT - AMT_PAYMENT < 0 THEN 0.0 ELSE AMT_INSTALMENT - AMT_PAYMENT END), 0.0) AS gap_sum
  FROM installments_payments GROUP BY SK_ID_CURR, SK_ID_PREV),
client AS (
  SELECT p.SK_ID_CURR, max(l.dpd_max) AS PREV_PAY_DPD_MAX_MAX, avg(l.gap_sum) AS PREV_PAY_AMT_GAP_SUM_MEAN
  FROM previous_application p LEFT JOIN loan l ON p.SK_ID_CURR = l.SK_ID_CURR AND p.SK_ID_PREV = l.SK_ID_PREV
  GROUP BY p.SK_ID_CURR)
SELECT a.SK_ID_CURR, a.TARGET, c.PREV_PAY_DPD_MAX_MAX, c.PREV_PAY_AMT_GAP_SUM_MEAN
FROM application a LEFT JOIN client c ON a.SK_ID_CURR = c.SK_ID_CURR
"""


def late_payment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant: worst days past due and mean total shortfall over earlier loans, with the label."""
    t = tables(spark, tables_dir, ["application", "previous_application", "installments_payments"])
    return prv.late_payment_profile(t["application"], t["previous_application"], t["installments_payments"])


PAYMENT_VOLATILITY_SQL = """
SELECT SK_ID_CURR, stddev_samp(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) AS PAYMENT_VOLATILITY
FROM installments_payments GROUP BY SK_ID_CURR
"""


def payment_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: sample deviation of the gap between due day and payment day."""
    return prv.payment_volatility(table(spark, tables_dir, "installments_payments"))


REJECTED_COUNT_SQL = """
SELECT SK_ID_CURR, count(*) AS PREV_REJECTED_COUNT FROM previous_application
WHERE NAME_CONTRACT_STATUS = 'Refused' GROUP BY SK_ID_CURR
"""


def rejected_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client with a refusal: the number of refused earlier applications."""
    return prv.rejected_count(table(spark, tables_dir, "previous_application"))


HIGH_UTILIZATION_SHARE_SQL = """
SELECT SK_ID_CURR,
  avg(CASE WHEN CAST(AMT_BALANCE AS DOUBLE) / CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN 1.0 ELSE CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) END > 0.9 THEN 1.0 ELSE 0.0 END) AS CC_DANGER_ZONE_FREQ
FROM credit_card_balance GROUP BY SK_ID_CURR
"""


def high_utilization_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: share of card months above 90 percent utilisation."""
    return prv.high_utilization_share(table(spark, tables_dir, "credit_card_balance"))


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide, cleaned feature row of every applicant from all seven tables."""
    return build_table(tables(spark, tables_dir, CREDIT_TABLES))
