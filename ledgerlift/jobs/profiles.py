"""Profiling jobs: shapes, gaps, value counts, distributions, correlations, key coverage.

Each job takes ``(spark, tables_dir)`` and returns a small long-format
DataFrame computed by one or two aggregation passes per table. The
``*_SQL`` constants state the results in SQL over views named after the
tables; where a report covers many columns, the SQL is generated from the
declared schemas (a fixed column list), never from the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import numeric_columns, string_columns
from ..ml.evaluation import roc_auc
from ..operators import distributions as dist
from ..operators import profiling as prof
from ..operators.aggregation import group_size_stats
from ..operators.quantiles import approx_quantiles, exact_quantiles, long_values, quantile_lookup
from ..operators.relations import key_overlap
from ..plans import previous as prv
from ..sources.tables import CREDIT_TABLES, KEY_COLUMNS, SCHEMAS
from .common import table, tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _numeric_names(name: str, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def _string_names(name: str) -> list[str]:
    return [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, T.StringType)]


def _q(c: str) -> str:
    return f'"{c}"'


# ------------------------------------------------------------ table shape

TABLE_OVERVIEW_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, count(*) AS n_rows, count({_q(f.name)}) AS n_non_null FROM {t}"
    for t in CREDIT_TABLES
    for i, f in enumerate(SCHEMAS[t].fields)
)


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the seven tables: position, type, table rows and non-missing values."""
    t = tables(spark, tables_dir, CREDIT_TABLES)
    return _union([prof.table_overview(t[n], n) for n in CREDIT_TABLES])


MISSING_REPORT_SQL = "SELECT * FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL) AS n_missing, "
    f"100.0 * count(*) FILTER (WHERE {_q(c)} IS NULL) / count(*) AS pct_missing FROM {t}"
    for t in CREDIT_TABLES
    for c in SCHEMAS[t].fieldNames()
) + "\n) WHERE n_missing > 0"


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percentage of every column with gaps, in every table."""
    t = tables(spark, tables_dir, CREDIT_TABLES)
    return _union([prof.missing_report(t[n], n).drop("position") for n in CREDIT_TABLES])


TOP_MISSING_COLUMNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_missing DESC, column_name) AS INTEGER) AS rank, column_name, n_missing, pct_missing
FROM (""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL) AS n_missing, "
    f"100.0 * count(*) FILTER (WHERE {_q(c)} IS NULL) / count(*) AS pct_missing FROM previous_application"
    for c in SCHEMAS["previous_application"].fieldNames()
) + ") ORDER BY n_missing DESC, column_name LIMIT 10"


def top_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most incomplete columns of the earlier-application table."""
    return prof.top_missing_columns(table(spark, tables_dir, "previous_application"), "previous_application", 10)


# Keys carried by each table, in schema order.
def _key_columns(name: str) -> list[str]:
    return [c for c in SCHEMAS[name].fieldNames() if c in KEY_COLUMNS]


DISTINCT_KEY_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(DISTINCT {c}) AS n_distinct FROM {t}"
    for t in CREDIT_TABLES
    for c in _key_columns(t)
)


def distinct_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct client, credit and loan keys of every table that carries them."""
    t = tables(spark, tables_dir, CREDIT_TABLES)
    return _union([prof.distinct_counts(t[n], n, [c for c in t[n].columns if c in KEY_COLUMNS]) for n in CREDIT_TABLES])


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of the distinct keys per table (1 percent standard error)."""
    t = tables(spark, tables_dir, CREDIT_TABLES)
    return _union(
        [prof.approx_distinct_counts(t[n], n, [c for c in t[n].columns if c in KEY_COLUMNS]) for n in CREDIT_TABLES]
    )


DESCRIBE_NUMERIC_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({_q(c)}) AS count, avg(CAST({_q(c)} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({_q(c)} AS DOUBLE)) AS std, CAST(min({_q(c)}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({_q(c)} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({_q(c)} AS DOUBLE), 0.5) AS q50, "
    f"quantile_cont(CAST({_q(c)} AS DOUBLE), 0.75) AS q75, CAST(max({_q(c)}) AS DOUBLE) AS max FROM application"
    for c in _numeric_names("application", ("SK_ID_CURR",))
)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum, exact quartiles and maximum of each numeric applicant column."""
    app = table(spark, tables_dir, "application")
    return prof.describe_numeric(app, numeric_columns(app, exclude=("SK_ID_CURR",)))


# ---------------------------------------------------------- value counts

TARGET_CLASS_BALANCE_SQL = """
SELECT TARGET, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM application WHERE TARGET IS NOT NULL GROUP BY TARGET
"""


def target_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of repaid and defaulted applicants."""
    return prof.value_counts(table(spark, tables_dir, "application"), "TARGET")


REFUSAL_REASON_COUNTS_SQL = """
SELECT CODE_REJECT_REASON, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Refused' AND CODE_REJECT_REASON IS NOT NULL
GROUP BY CODE_REJECT_REASON
"""


def refusal_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each reject reason among refused earlier applications."""
    prev = table(spark, tables_dir, "previous_application")
    return prof.value_counts(prev, "CODE_REJECT_REASON", where=F.col("NAME_CONTRACT_STATUS") == F.lit("Refused"))


REJECTIONS_PER_CLIENT_DISTRIBUTION_SQL = """
WITH per_client AS (
  SELECT SK_ID_CURR, count(*) AS n_rejections FROM previous_application
  WHERE NAME_CONTRACT_STATUS = 'Refused' GROUP BY SK_ID_CURR)
SELECT n_rejections, count(*) AS n_clients, count(*) / sum(count(*)) OVER () AS share
FROM per_client GROUP BY n_rejections
"""


def rejections_per_client_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients had one, two, three or more earlier applications refused."""
    per_client = prv.rejected_count(table(spark, tables_dir, "previous_application"))
    counts = per_client.select(F.col("PREV_REJECTED_COUNT").alias("n_rejections"))
    return prof.value_counts(counts, "n_rejections").select(
        "n_rejections", F.col("n").alias("n_clients"), "share"
    )


CATEGORICAL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_q(c)} AS value, count(*) AS n, "
    f"count(*) / sum(count(*)) OVER () AS share FROM {t} WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)}"
    for t in ("bureau", "previous_application")
    for c in _string_names(t)
)


def categorical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts and shares of every string column of the credit and earlier-application tables."""
    t = tables(spark, tables_dir, ["bureau", "previous_application"])
    return _union([prof.categorical_profile(t[n], n, string_columns(t[n])) for n in ("bureau", "previous_application")])


HISTORY_STATUS_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, NAME_CONTRACT_STATUS, count(*) AS n, count(*) / sum(count(*)) OVER () AS share "
    f"FROM {t} WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY NAME_CONTRACT_STATUS"
    for t in ("credit_card_balance", "pos_cash_balance")
)


def history_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each contract status in the card and point-of-sale monthly tables."""
    t = tables(spark, tables_dir, ["credit_card_balance", "pos_cash_balance"])
    return _union(
        [
            prof.value_counts(t[n], "NAME_CONTRACT_STATUS").select(F.lit(n).alias("table_name"), "NAME_CONTRACT_STATUS", "n", "share")
            for n in ("credit_card_balance", "pos_cash_balance")
        ]
    )


# Thresholds of a very large loan and a very high income.
LARGE_AMOUNTS = {"AMT_CREDIT": 2000000.0, "AMT_INCOME_TOTAL": 1000000.0}

LARGE_AMOUNT_SHARE_SQL = """
SELECT 'AMT_CREDIT' AS column_name, 2000000.0::DOUBLE AS "limit", count(*) FILTER (WHERE AMT_CREDIT > 2000000) AS n_above,
  count(*) AS n_rows, 100.0 * count(*) FILTER (WHERE AMT_CREDIT > 2000000) / count(*) AS pct_above FROM application
UNION ALL
SELECT 'AMT_INCOME_TOTAL', 1000000.0::DOUBLE, count(*) FILTER (WHERE AMT_INCOME_TOTAL > 1000000), count(*),
  100.0 * count(*) FILTER (WHERE AMT_INCOME_TOTAL > 1000000) / count(*) FROM application
"""


def large_amount_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of applicants with credit above 2,000,000 and income above 1,000,000."""
    return prof.threshold_share(table(spark, tables_dir, "application"), LARGE_AMOUNTS)


TARGET_RATE_BY_COHORT_SQL = """
WITH c AS (
  SELECT 'large_loan' AS cohort, TARGET FROM application WHERE AMT_CREDIT > 2000000
  UNION ALL SELECT 'not_employed', TARGET FROM application WHERE DAYS_EMPLOYED = 365243
  UNION ALL SELECT 'employed', TARGET FROM application WHERE DAYS_EMPLOYED < 0)
SELECT cohort, TARGET, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS pct
FROM c GROUP BY cohort, TARGET
"""


def target_rate_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaid and default mix of very large loans, the not-employed sentinel, and the employed."""
    app = table(spark, tables_dir, "application")
    cohorts = {
        "large_loan": F.col("AMT_CREDIT") > F.lit(2000000),
        "not_employed": F.col("DAYS_EMPLOYED") == F.lit(365243),
        "employed": F.col("DAYS_EMPLOYED") < F.lit(0),
    }
    return prof.rate_by_cohort(app, cohorts, "TARGET")


# ------------------------------------------------------------- quantiles

AMOUNT_QUANTILE_LEVELS = (0.25, 0.75, 0.99, 0.9999)
AMOUNT_COLUMNS = ("AMT_INCOME_TOTAL", "AMT_CREDIT")

AMOUNT_QUANTILES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {q}::DOUBLE AS q, quantile_cont({c}, {q}) AS value FROM application"
    for c in AMOUNT_COLUMNS
    for q in AMOUNT_QUANTILE_LEVELS
)


def amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated quantiles of applicant income and credit."""
    app = table(spark, tables_dir, "application")
    return exact_quantiles(app, list(AMOUNT_COLUMNS), list(AMOUNT_QUANTILE_LEVELS)).drop("n")


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of income and credit within 0.001 in rank, in one bounded-memory pass."""
    app = table(spark, tables_dir, "application")
    return approx_quantiles(app, list(AMOUNT_COLUMNS), list(AMOUNT_QUANTILE_LEVELS), rank_error=0.001)


BUREAU_KEYS = ("SK_ID_CURR", "SK_ID_BUREAU")

IQR_OUTLIER_REPORT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS n_values, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  CASE WHEN count(v) > 0 THEN count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) END AS n_outliers,
  100.0 * count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / NULLIF(count(v), 0) AS pct_outliers
FROM (SELECT CAST({_q(c)} AS DOUBLE) AS v FROM bureau),
  (SELECT quantile_cont(CAST({_q(c)} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({_q(c)} AS DOUBLE), 0.75) AS q3 FROM bureau)
GROUP BY q1, q3"""
    for c in _numeric_names("bureau", BUREAU_KEYS)
)


def iqr_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interquartile fences of each numeric credit column and the values outside them."""
    bureau = table(spark, tables_dir, "bureau")
    return prof.iqr_outlier_report(bureau, numeric_columns(bureau, exclude=BUREAU_KEYS))


def _correlation_columns(bureau: DataFrame) -> list[str]:
    cols = numeric_columns(bureau, exclude=BUREAU_KEYS)
    counts = bureau.agg(*[F.count(c).alias(c) for c in cols]).first()
    return [c for c in cols if counts[c] > 0]


def _pair_sql(a: str, b: str) -> str:
    x, y = f"CAST({_q(a)} AS DOUBLE)", f"CAST({_q(b)} AS DOUBLE)"
    r = (
        f"CASE WHEN '{a}' = '{b}' THEN CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 THEN 1.0 END "
        f"WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r, regr_count({y}, {x}) AS n_pairs FROM bureau"


CORRELATION_COLUMNS = tuple(_numeric_names("bureau", BUREAU_KEYS))

CORRELATION_MATRIX_SQL = "\nUNION ALL ".join(
    _pair_sql(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric credit columns, pairwise complete."""
    bureau = table(spark, tables_dir, "bureau")
    return prof.correlation_matrix(bureau, _correlation_columns(bureau))


TOP_CORRELATED_PAIRS_SQL = (
    "WITH pairs AS (\n"
    + "\nUNION ALL ".join(
        _pair_sql(a, b).replace(" FROM bureau", f", {i} AS pa, {j} AS pb FROM bureau")
        for i, a in enumerate(CORRELATION_COLUMNS)
        for j, b in enumerate(CORRELATION_COLUMNS)
        if i < j
    )
    + ")\nSELECT CAST(row_number() OVER (ORDER BY round(abs(r), 12) DESC NULLS LAST, pa, pb) AS INTEGER) AS rank, "
    "col_a, col_b, r, abs(r) AS abs_r FROM pairs ORDER BY round(abs(r), 12) DESC NULLS LAST, pa, pb LIMIT 15"
)


def top_correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most strongly correlated pairs of numeric credit columns."""
    bureau = table(spark, tables_dir, "bureau")
    cols = _correlation_columns(bureau)
    return prof.top_correlated_pairs(prof.correlation_matrix(bureau, cols), cols, 15)


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty cleaned applicant features (numeric or one-hot level) most correlated with default."""
    from ..operators.cleaning import fit_cleaning
    from ..operators.encoding import fit_vocabulary, one_hot_columns
    from ..plans.application import APPLICATION_RULES

    app = table(spark, tables_dir, "application")
    cleaned = fit_cleaning(app, APPLICATION_RULES).transform(app)
    vocab = fit_vocabulary(cleaned)
    feats = {c: F.col(c) for c in numeric_columns(cleaned, exclude=("TARGET",))}
    feats.update({n: e for n, e in one_hot_columns(vocab, null_level=False)})
    corr = prof.label_correlation(cleaned, feats, "TARGET")
    return prof.top_by_abs(corr.select("feature", "r"), "r", "feature", 20)


# ------------------------------------------------------------ histograms

DECISION_AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(DAYS_DECISION AS DOUBLE) / -365 AS x FROM previous_application WHERE DAYS_DECISION IS NOT NULL),
p AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT k AS bin, lo + (k - 1) * ((hi - lo) / 50) AS lower,
             CASE WHEN k = 50 THEN hi ELSE lo + k * ((hi - lo) / 50) END AS upper
      FROM p, range(1, 51) t(k) WHERE (SELECT count(*) FROM v) > 0)
SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
  (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 50 AND x <= upper))) AS n
FROM b
"""


def decision_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty equal-width bins of how many years ago earlier applications were decided."""
    prev = table(spark, tables_dir, "previous_application")
    years = F.col("DAYS_DECISION").cast("double") / F.lit(-365.0)
    return dist.histogram(prev, years, 50)


# (name, values kept, bins) of the payment-behaviour histograms.
PAYMENT_HISTOGRAMS = (
    ("dpd", "DPD > 0", 50),
    ("dbd", "0 < DBD < 45", 45),
    ("underpayment", "1 < AMT_DIFF < 1000", 50),
    ("card_dpd", "0 < SK_DPD < 30", 30),
    ("volatility", "PAYMENT_VOLATILITY < 100", 50),
)


def payment_behaviour_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five filtered histograms: days late, days early, underpayment, card days past due, volatility."""
    t = tables(spark, tables_dir, ["installments_payments", "credit_card_balance"])
    pay = prv.installment_features(t["installments_payments"])
    vol = prv.payment_volatility(t["installments_payments"])
    dpd, dbd, diff = F.col("DPD"), F.col("DBD"), F.col("AMT_DIFF")
    parts = [
        pay.where(dpd > 0).select(F.lit("dpd").alias("hist_name"), F.lit(50).alias("bins"), dpd.alias("value")),
        pay.where((dbd > 0) & (dbd < 45)).select(F.lit("dbd").alias("hist_name"), F.lit(45).alias("bins"), dbd.alias("value")),
        pay.where((diff > 1) & (diff < 1000)).select(F.lit("underpayment").alias("hist_name"), F.lit(50).alias("bins"), diff.alias("value")),
        t["credit_card_balance"].where((F.col("SK_DPD") > 0) & (F.col("SK_DPD") < 30)).select(
            F.lit("card_dpd").alias("hist_name"), F.lit(30).alias("bins"), F.col("SK_DPD").cast("double").alias("value")
        ),
        vol.where(F.col("PAYMENT_VOLATILITY") < 100).select(
            F.lit("volatility").alias("hist_name"), F.lit(50).alias("bins"), F.col("PAYMENT_VOLATILITY").alias("value")
        ),
    ]
    long = _union(parts)
    return dist.histogram_long(long, ["hist_name"], F.col("bins"))


def density_by_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of EXT_SOURCE_3 per default class, each integrating to one."""
    app = table(spark, tables_dir, "application")
    long = app.select("TARGET", F.col("EXT_SOURCE_3").cast("double").alias("value"))
    return dist.kernel_density(long, ["TARGET"], grid=200)


DENSITY_BY_TARGET_SQL = """
WITH v AS (SELECT TARGET, CAST(EXT_SOURCE_3 AS DOUBLE) AS x FROM application WHERE EXT_SOURCE_3 IS NOT NULL),
p AS (SELECT TARGET, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS mn, max(x) AS mx
      FROM v GROUP BY TARGET HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT TARGET, n, h, k AS point,
        CASE WHEN k = 200 THEN mx + 3 * h ELSE (mn - 3 * h) + (k - 1) * (((mx + 3 * h) - (mn - 3 * h)) / 199) END AS x
      FROM p, range(1, 201) t(k))
SELECT g.TARGET, CAST(g.point AS INTEGER) AS point, g.x,
  sum(exp(-0.5 * ((g.x - v.x) / g.h) * ((g.x - v.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.TARGET = v.TARGET GROUP BY g.TARGET, g.point, g.x, g.n, g.h
"""

BOX_COLUMNS = ("AMT_INCOME_TOTAL", "AMT_CREDIT", "DAYS_EMPLOYED")


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whisker ends and outlier counts per default class for income, credit and employment."""
    app = table(spark, tables_dir, "application")
    src = app.select(
        "TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT",
        F.when(F.col("DAYS_EMPLOYED") != 365243, F.col("DAYS_EMPLOYED")).alias("DAYS_EMPLOYED"),
    )
    return prof.box_stats(src, list(BOX_COLUMNS), "TARGET")


BOX_STATS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, v.TARGET, count(*) AS n_values, q.q1, q.median, q.q3,
  min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM (SELECT TARGET, CAST({"CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END" if c == "DAYS_EMPLOYED" else c} AS DOUBLE) AS x
      FROM application) v(TARGET, x)
JOIN (SELECT TARGET, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM (SELECT TARGET, CAST({"CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END" if c == "DAYS_EMPLOYED" else c} AS DOUBLE) AS x FROM application)
      WHERE x IS NOT NULL GROUP BY TARGET) q ON q.TARGET = v.TARGET
WHERE v.x IS NOT NULL GROUP BY v.TARGET, q.q1, q.median, q.q3"""
    for c in BOX_COLUMNS
)


def _income_cut(app: DataFrame) -> float | None:
    return quantile_lookup(app, ["AMT_INCOME_TOTAL"], [0.9999])[("AMT_INCOME_TOTAL", 0.9999)]


def joint_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants on a 20 x 20 grid of income against credit, top income tail cut off."""
    app = table(spark, tables_dir, "application")
    cut = _income_cut(app)
    kept = app.where(F.col("AMT_INCOME_TOTAL") < F.lit(cut)) if cut is not None else app.where(F.lit(False))
    grid = dist.joint_histogram(kept, "AMT_INCOME_TOTAL", "AMT_CREDIT", 20)
    return grid.select(F.col("x_bin").alias("income_bin"), F.col("y_bin").alias("credit_bin"), "n")


JOINT_DISTRIBUTION_SQL = """
WITH cut AS (SELECT quantile_cont(AMT_INCOME_TOTAL, 0.9999) AS c FROM application),
k AS (SELECT CAST(AMT_INCOME_TOTAL AS DOUBLE) AS x, CAST(AMT_CREDIT AS DOUBLE) AS y FROM application, cut
      WHERE AMT_INCOME_TOTAL IS NOT NULL AND AMT_CREDIT IS NOT NULL AND AMT_INCOME_TOTAL < cut.c),
p AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xl, CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xh,
             CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS yl, CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yh FROM k),
e AS (SELECT i AS b, xl + (i - 1) * ((xh - xl) / 20) AS xlo, CASE WHEN i = 20 THEN xh ELSE xl + i * ((xh - xl) / 20) END AS xhi,
             yl + (i - 1) * ((yh - yl) / 20) AS ylo, CASE WHEN i = 20 THEN yh ELSE yl + i * ((yh - yl) / 20) END AS yhi
      FROM p, range(1, 21) t(i))
SELECT CAST(ex.b AS INTEGER) AS income_bin, CAST(ey.b AS INTEGER) AS credit_bin, count(*) AS n
FROM k JOIN e ex ON k.x >= ex.xlo AND (k.x < ex.xhi OR (ex.b = 20 AND k.x <= ex.xhi))
       JOIN e ey ON k.y >= ey.ylo AND (k.y < ey.yhi OR (ey.b = 20 AND k.y <= ey.yhi))
GROUP BY ex.b, ey.b
"""

INCOME_BELOW_QUANTILE_SQL = """
SELECT SK_ID_CURR, AMT_INCOME_TOTAL FROM application
WHERE AMT_INCOME_TOTAL < (SELECT quantile_cont(AMT_INCOME_TOTAL, 0.9999) FROM application)
"""


def income_below_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicants whose income is strictly below the exact 0.9999 income quantile."""
    from ..operators.cleaning import filter_below_quantile

    app = table(spark, tables_dir, "application").select("SK_ID_CURR", "AMT_INCOME_TOTAL")
    return filter_below_quantile(app, "AMT_INCOME_TOTAL", 0.9999)


BUREAU_BALANCE_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY SK_ID_BUREAU, MONTHS_BALANCE DESC, STATUS NULLS LAST) AS INTEGER) AS row_number,
  SK_ID_BUREAU, MONTHS_BALANCE, STATUS
FROM bureau_balance ORDER BY SK_ID_BUREAU, MONTHS_BALANCE DESC, STATUS NULLS LAST LIMIT 5
"""


def bureau_balance_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five monthly history rows in key order (a top-5, not a full sort)."""
    bb = table(spark, tables_dir, "bureau_balance")
    order = [F.col("SK_ID_BUREAU").asc(), F.col("MONTHS_BALANCE").desc(), F.col("STATUS").asc_nulls_last()]
    return prof.preview(bb.select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"), order, 5)


CREDITS_PER_CLIENT_STATS_SQL = """
WITH c AS (SELECT SK_ID_CURR, count(*) AS k FROM bureau GROUP BY SK_ID_CURR)
SELECT count(*) AS n_clients, avg(k) AS mean, stddev_samp(k) AS std, min(k) AS min,
  quantile_cont(k, 0.25) AS q25, quantile_cont(k, 0.5) AS median, quantile_cont(k, 0.75) AS q75, max(k) AS max
FROM c
"""


def credits_per_client_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the number of external credits per client."""
    stats = group_size_stats(table(spark, tables_dir, "bureau"), ["SK_ID_CURR"])
    return stats.withColumnRenamed("n_groups", "n_clients")


# ------------------------------------------------------------ key coverage

BUREAU_KEY_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT SK_ID_BUREAU AS k FROM bureau), r AS (SELECT DISTINCT SK_ID_BUREAU AS k FROM bureau_balance)
SELECT (SELECT count(*) FROM l) AS n_left, (SELECT count(*) FROM r) AS n_right,
  (SELECT count(*) FROM l JOIN r USING (k)) AS n_both,
  (SELECT count(*) FROM l WHERE k NOT IN (SELECT k FROM r)) AS n_left_only,
  (SELECT count(*) FROM r WHERE k NOT IN (SELECT k FROM l)) AS n_right_only
"""


def bureau_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes, overlap and differences of the credit keys of the credit and monthly-history tables."""
    t = tables(spark, tables_dir, ["bureau", "bureau_balance"])
    return key_overlap(t["bureau"], t["bureau_balance"], ["SK_ID_BUREAU"])


HISTORY_TABLES = ("installments_payments", "credit_card_balance", "pos_cash_balance")

LOAN_HISTORY_COVERAGE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS history_table,
  (SELECT count(DISTINCT SK_ID_PREV) FROM previous_application) AS n_left,
  (SELECT count(DISTINCT SK_ID_PREV) FROM {t}) AS n_right,
  (SELECT count(*) FROM (SELECT DISTINCT SK_ID_PREV FROM previous_application) JOIN (SELECT DISTINCT SK_ID_PREV FROM {t}) USING (SK_ID_PREV)) AS n_both,
  (SELECT count(*) FROM (SELECT DISTINCT SK_ID_PREV FROM previous_application) WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM {t})) AS n_left_only,
  (SELECT count(*) FROM (SELECT DISTINCT SK_ID_PREV FROM {t}) WHERE SK_ID_PREV NOT IN (SELECT SK_ID_PREV FROM previous_application)) AS n_right_only"""
    for t in HISTORY_TABLES
)


def loan_history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history table, its loan keys against the earlier-application table."""
    t = tables(spark, tables_dir, ["previous_application", *HISTORY_TABLES])
    return _union(
        [
            key_overlap(t["previous_application"], t[h], ["SK_ID_PREV"]).select(F.lit(h).alias("history_table"), "*")
            for h in HISTORY_TABLES
        ]
    )


SPARSE_COLUMN_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL) / count(*) AS missing_share, "
    f"{'false' if c in ('SK_ID_CURR', 'TARGET') else f'count(*) FILTER (WHERE {_q(c)} IS NULL) / count(*) > 0.5'} AS dropped "
    f"FROM application"
    for c in SCHEMAS["application"].fieldNames()
)


def sparse_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant column: missing share, and whether it is dropped (share strictly above one half)."""
    from ..operators.filtering import sparse_columns

    app = table(spark, tables_dir, "application")
    return sparse_columns(app, threshold=0.5, keep=("SK_ID_CURR", "TARGET"))


FEATURE_AUC_COLUMNS = tuple(_numeric_names("application", ("SK_ID_CURR", "TARGET")))

FEATURE_AUC_SCAN_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n,
  CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN (sum(CASE WHEN y = 1 THEN rk END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) END AS auc
FROM (SELECT TARGET AS y, rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2.0 AS rk
      FROM (SELECT TARGET, CAST({_q(c)} AS DOUBLE) AS v FROM application WHERE {_q(c)} IS NOT NULL))"""
    for c in FEATURE_AUC_COLUMNS
)


def feature_auc_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC-AUC of each numeric applicant column used alone as a default score."""
    app = table(spark, tables_dir, "application")
    cols = numeric_columns(app, exclude=("SK_ID_CURR", "TARGET"))
    long = long_values(app, cols, ["TARGET"])
    aucs = roc_auc(long, "value", "TARGET", by=["column_name"])
    grid = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return grid.join(aucs, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "auc"
    )
