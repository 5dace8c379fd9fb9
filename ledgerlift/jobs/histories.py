"""Jobs on payment, card and credit histories: ledgers, monthly series, look-back features and training sets.

Each takes ``(spark, tables_dir)`` and reads only the tables it names. The SQL
beside a job states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling as prof
from ..operators.cleaning import fit_cleaning
from ..plans import histories as hist
from ..plans.application import APPLICATION_RULES
from ..session import run_folder
from .common import table, tables

INSTALMENT_LEDGER_SQL = """
SELECT *, CASE WHEN amt_owed - amt_paid > 1 THEN amt_owed - amt_paid WHEN amt_owed IS NOT NULL THEN 0 END AS amt_open
FROM (
  SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, count(AMT_PAYMENT) AS n_payments, max(DAYS_INSTALMENT) AS due_day,
         max(AMT_INSTALMENT) AS amt_owed, coalesce(sum(AMT_PAYMENT), 0) AS amt_paid,
         CASE WHEN max(DAYS_ENTRY_PAYMENT) < max(DAYS_INSTALMENT) THEN 0 ELSE max(DAYS_ENTRY_PAYMENT) - max(DAYS_INSTALMENT) END AS days_late
  FROM installments_payments WHERE NUM_INSTALMENT_NUMBER IS NOT NULL GROUP BY ALL)
"""


def instalment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each instalment still owes and how late its last payment came, over all its part payments.

    Payments without an instalment number are written to ``unnumbered`` in a
    fresh folder below the shared root.
    """
    pay = table(spark, tables_dir, "installments_payments")
    pay.where(F.col("NUM_INSTALMENT_NUMBER").isNull()).write.parquet(f"{run_folder(spark, 'instalment_ledger')}/unnumbered")
    return hist.instalment_ledger(pay)


CLIENT_MONTHLY_PANEL_SQL = """
WITH cards AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE, count(DISTINCT SK_ID_PREV) AS CC_LOANS, max(SK_DPD) AS CC_SK_DPD_MAX,
         max(AMT_BALANCE / CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN 1 ELSE AMT_CREDIT_LIMIT_ACTUAL END) AS CC_UTILIZATION_MAX
  FROM credit_card_balance GROUP BY ALL),
sales AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE, count(DISTINCT SK_ID_PREV) AS POS_LOANS, max(SK_DPD) AS POS_SK_DPD_MAX
  FROM pos_cash_balance GROUP BY ALL),
credits AS (
  SELECT SK_ID_CURR, MONTHS_BALANCE, count(DISTINCT h.SK_ID_BUREAU) AS BB_CREDITS,
         count(DISTINCT CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN h.SK_ID_BUREAU END) AS BB_CREDITS_LATE
  FROM bureau_balance h JOIN bureau b ON b.SK_ID_BUREAU = h.SK_ID_BUREAU GROUP BY ALL)
SELECT SK_ID_CURR, MONTHS_BALANCE, coalesce(CC_LOANS, 0) AS CC_LOANS, CC_UTILIZATION_MAX, CC_SK_DPD_MAX,
       coalesce(POS_LOANS, 0) AS POS_LOANS, POS_SK_DPD_MAX, coalesce(BB_CREDITS, 0) AS BB_CREDITS, coalesce(BB_CREDITS_LATE, 0) AS BB_CREDITS_LATE
FROM cards FULL JOIN sales USING (SK_ID_CURR, MONTHS_BALANCE) FULL JOIN credits USING (SK_ID_CURR, MONTHS_BALANCE)
"""


def client_monthly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One monthly series per client over cards, point-of-sale loans and external credits, for trend features."""
    t = tables(spark, tables_dir, ["bureau", "bureau_balance", "credit_card_balance", "pos_cash_balance"])
    return hist.client_monthly_panel(*t.values())


CREDIT_STATUS_TRANSITIONS_SQL = """
WITH seen AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance WHERE STATUS IS NOT NULL)
SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY a.STATUS) AS share
FROM seen a JOIN seen b ON b.SK_ID_BUREAU = a.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
GROUP BY a.STATUS, b.STATUS
"""


def credit_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often external credits move from each status to each other one a month later: arrears that grow or heal."""
    return hist.credit_status_transitions(table(spark, tables_dir, "bureau_balance"))


PLANNED_APPLICANT_FEATURES_SQL = """
WITH external AS (SELECT SK_ID_CURR, coalesce(sum(AMT_ANNUITY), 0) AS annuity FROM bureau GROUP BY SK_ID_CURR),
scores AS (
  SELECT SK_ID_CURR, avg(s) AS mean, stddev_samp(s) AS std, product(s) AS product
  FROM (SELECT SK_ID_CURR, unnest([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3]) AS s FROM application)
  WHERE s IS NOT NULL GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, a.AMT_ANNUITY / nullif(a.AMT_INCOME_TOTAL, 0) AS ANNUITY_TO_INCOME_RATIO,
       e.annuity / nullif(a.AMT_INCOME_TOTAL, 0) AS ALL_CREDITS_TO_INCOME_RATIO,
       s.mean AS EXT_SOURCE_MEAN, s.std AS EXT_SOURCE_STD, s.product AS EXT_SOURCE_PRODUCT
FROM application a LEFT JOIN external e ON e.SK_ID_CURR = a.SK_ID_CURR LEFT JOIN scores s ON s.SK_ID_CURR = a.SK_ID_CURR
"""


def planned_applicant_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annuities against income, own and external, and the combined external scores of every applicant."""
    return hist.planned_applicant_features(table(spark, tables_dir, "application"), table(spark, tables_dir, "bureau"))


def _windows_sql(day: str, months: bool, name: str, call: str) -> str:
    return ", ".join(f"{call} FILTER (WHERE {day} >= -{m if months else d}) AS {name}_{suffix}" for suffix, m, d in hist.RECENT_WINDOWS)


RECENT_BEHAVIOUR_FEATURES_SQL = f"""
WITH paid AS (
  SELECT SK_ID_CURR, {_windows_sql("DAYS_INSTALMENT", False, "PAY_LATE_SHARE", "avg(CASE WHEN DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT THEN 1.0 ELSE 0 END)")}
  FROM installments_payments WHERE DAYS_ENTRY_PAYMENT IS NOT NULL GROUP BY SK_ID_CURR),
cards AS (
  SELECT SK_ID_CURR, {_windows_sql("MONTHS_BALANCE", True, "CC_UTILIZATION_MEAN",
                                   "avg(AMT_BALANCE / CASE WHEN AMT_CREDIT_LIMIT_ACTUAL = 0 THEN 1 ELSE AMT_CREDIT_LIMIT_ACTUAL END)")}
  FROM credit_card_balance GROUP BY SK_ID_CURR),
arrears AS (
  SELECT SK_ID_CURR, {_windows_sql("MONTHS_BALANCE", True, "SK_DPD_MAX", "max(SK_DPD)")}
  FROM (SELECT SK_ID_CURR, MONTHS_BALANCE, SK_DPD FROM credit_card_balance
        UNION ALL SELECT SK_ID_CURR, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance) GROUP BY SK_ID_CURR),
refusals AS (
  SELECT SK_ID_CURR, {_windows_sql("DAYS_DECISION", False, "REFUSED", "count(*)")}
  FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Refused' GROUP BY SK_ID_CURR)
SELECT * REPLACE (coalesce(REFUSED_3M, 0) AS REFUSED_3M, coalesce(REFUSED_12M, 0) AS REFUSED_12M, coalesce(REFUSED_36M, 0) AS REFUSED_36M)
FROM (SELECT SK_ID_CURR FROM application) LEFT JOIN paid USING (SK_ID_CURR) LEFT JOIN cards USING (SK_ID_CURR)
     LEFT JOIN arrears USING (SK_ID_CURR) LEFT JOIN refusals USING (SK_ID_CURR)
"""


def recent_behaviour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late payments, card use, arrears and refusals of each applicant over the last 3, 12 and 36 months."""
    t = tables(spark, tables_dir, ["application", "previous_application", "installments_payments", "credit_card_balance", "pos_cash_balance"])
    return hist.recent_behaviour_features(*t.values())


PAST_LOAN_TRAINING_SET_SQL = """
WITH outcomes AS (
  SELECT SK_ID_CURR, SK_ID_PREV, max(CASE WHEN coalesce(DAYS_ENTRY_PAYMENT, 0) - DAYS_INSTALMENT > 30 THEN 1 ELSE 0 END) AS LATE_30
  FROM installments_payments WHERE DAYS_INSTALMENT IS NOT NULL GROUP BY ALL),
loans AS (
  SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION, LATE_30 FROM previous_application JOIN outcomes USING (SK_ID_CURR, SK_ID_PREV)
  WHERE DAYS_DECISION IS NOT NULL),
applications AS (
  SELECT l.SK_ID_PREV, count(*) AS n, count(*) FILTER (WHERE p.NAME_CONTRACT_STATUS = 'Refused') AS refused
  FROM loans l JOIN previous_application p ON p.SK_ID_CURR = l.SK_ID_CURR AND p.DAYS_DECISION < l.DAYS_DECISION GROUP BY ALL),
payments AS (
  SELECT l.SK_ID_PREV, count(*) AS n, max(CASE WHEN p.DAYS_ENTRY_PAYMENT < p.DAYS_INSTALMENT THEN 0
                                               ELSE p.DAYS_ENTRY_PAYMENT - p.DAYS_INSTALMENT END) AS dpd
  FROM loans l JOIN installments_payments p ON p.SK_ID_CURR = l.SK_ID_CURR AND p.DAYS_ENTRY_PAYMENT < l.DAYS_DECISION GROUP BY ALL),
credits AS (
  SELECT l.SK_ID_PREV, count(*) AS n FROM loans l JOIN bureau b ON b.SK_ID_CURR = l.SK_ID_CURR AND b.DAYS_CREDIT < l.DAYS_DECISION
   AND (b.DAYS_ENDDATE_FACT IS NULL OR b.DAYS_ENDDATE_FACT >= l.DAYS_DECISION) GROUP BY ALL)
SELECT l.*, coalesce(a.n, 0) AS PAST_APPLICATIONS, coalesce(a.refused, 0) AS PAST_REFUSED, coalesce(p.n, 0) AS PAST_PAYMENTS,
       p.dpd AS PAST_DPD_MAX, coalesce(c.n, 0) AS OPEN_CREDITS
FROM loans l LEFT JOIN applications a USING (SK_ID_PREV) LEFT JOIN payments p USING (SK_ID_PREV) LEFT JOIN credits c USING (SK_ID_PREV)
"""


def past_loan_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier loans as training examples: arrears or not, and only what was known when each was decided."""
    return hist.past_loan_training_set(*tables(spark, tables_dir, ["previous_application", "installments_payments", "bureau"]).values())


LOAN_VINTAGE_CURVES_SQL = """
WITH months AS (
  SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance
  UNION ALL SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance),
loans AS (
  SELECT SK_ID_CURR, SK_ID_PREV, min(MONTHS_BALANCE) AS f, min(MONTHS_BALANCE) FILTER (WHERE SK_DPD > 30) AS a FROM months GROUP BY ALL),
spread AS (
  SELECT CAST(floor(-DAYS_DECISION / 365) AS INT) AS years_ago, f, a, unnest(range(-f)) AS month_on_book
  FROM loans JOIN previous_application USING (SK_ID_CURR, SK_ID_PREV) WHERE DAYS_DECISION IS NOT NULL AND f < 0)
SELECT years_ago, CAST(month_on_book AS INT) AS month_on_book, count(*) AS n_loans, count(*) FILTER (WHERE a <= f + month_on_book) AS n_arrears,
       count(*) FILTER (WHERE a <= f + month_on_book) / count(*) AS share
FROM spread GROUP BY ALL
"""


def loan_vintage_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each year's loans that had fallen over 30 days into arrears by each month of their life."""
    return hist.loan_vintage_curves(*tables(spark, tables_dir, ["previous_application", "credit_card_balance", "pos_cash_balance"]).values())


INCOME_CORRELATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN NOT isnan(corr(AMT_INCOME_TOTAL, {c})) THEN corr(AMT_INCOME_TOTAL, {c}) END AS r, "
    f"regr_count(AMT_INCOME_TOTAL, {c}) AS n_pairs FROM application" for c in ("AMT_CREDIT", "AMT_ANNUITY"))


def income_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the raw applicant income with the amount of credit and with its annuity."""
    app, names = table(spark, tables_dir, "application"), ["AMT_CREDIT", "AMT_ANNUITY"]
    found = prof.label_correlation(app, {c: F.col(c) for c in names}, "AMT_INCOME_TOTAL")
    every = spark.createDataFrame([(c,) for c in names], "feature string")
    return every.join(found, "feature", "left").select(F.col("feature").alias("column_name"), "r", F.coalesce("n", F.lit(0)).alias("n_pairs"))


def cleaning_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of every cleaned applicant column before and after cleaning.

    The sentinel of a column is null in both stages, as it would hide the real
    values. Columns without values keep their rows, with counts of 0.
    """
    app, names = table(spark, tables_dir, "application"), APPLICATION_RULES.columns()
    fitted = fit_cleaning(app, APPLICATION_RULES)
    before = app.select(*[F.when(F.col(c) != APPLICATION_RULES.sentinels[c], F.col(c)).alias(c) if c in APPLICATION_RULES.sentinels
                          else F.col(c) for c in names], F.lit("before").alias("stage"))
    after = fitted.transform(app).select(*names, F.lit("after").alias("stage"))
    every = spark.createDataFrame([(c, s) for c in names for s in ("before", "after")], "column_name string, stage string")
    return every.join(prof.box_stats(before.unionByName(after), names, "stage"), ["column_name", "stage"], "left").fillna(0, ["n_values", "n_outliers"])
