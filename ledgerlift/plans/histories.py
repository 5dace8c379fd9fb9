"""Instalments, monthly series and what was known about a client at a given day.

All functions take DataFrames. Histories collapse to one row per instalment,
month or day before anything is joined or ordered, so a client with a large
share of the rows sends few of them through a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import positive_gap, ratio
from ..operators.relations import attach
from .previous import CLIENT_KEY, LOAN_KEYS, utilization

CREDIT_KEY = "SK_ID_BUREAU"
MONTH = "MONTHS_BALANCE"
#: Shortfalls up to this amount are rounding, not underpayments.
LEAST_UNDERPAYMENT = 1.0
ARREARS_DAYS = 30
LATE_STATUSES = ("1", "2", "3", "4", "5")
EXTERNAL_SCORES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")
#: Look-back windows: suffix, months, days.
RECENT_WINDOWS = (("3M", 3, 90), ("12M", 12, 365), ("36M", 36, 1095))


def _refused() -> Column:
    return F.col("NAME_CONTRACT_STATUS") == F.lit("Refused")


def instalment_ledger(pay: DataFrame) -> DataFrame:
    """One row per instalment: what was owed and paid, what is open, and how late the last payment came.

    Rows without an instalment number are left out.
    """
    number = "NUM_INSTALMENT_NUMBER"
    paid = F.col("AMT_PAYMENT").cast("double")
    sums = pay.where(F.col(number).isNotNull()).groupBy(*LOAN_KEYS, number).agg(
        F.count(paid).alias("n_payments"), F.max("DAYS_INSTALMENT").cast("double").alias("due_day"),
        F.max("AMT_INSTALMENT").cast("double").alias("amt_owed"), F.coalesce(F.sum(paid), F.lit(0.0)).alias("amt_paid"),
        F.max("DAYS_ENTRY_PAYMENT").cast("double").alias("last_day"))
    short = F.col("amt_owed") - F.col("amt_paid")
    return sums.select(
        *LOAN_KEYS, number, "n_payments", "due_day", "amt_owed", "amt_paid",
        F.when(short > LEAST_UNDERPAYMENT, short).when(short.isNotNull(), 0.0).alias("amt_open"),
        positive_gap("last_day", "due_day").alias("days_late"))


def client_monthly_panel(bureau: DataFrame, bb: DataFrame, cc: DataFrame, pos: DataFrame) -> DataFrame:
    """One row per client and month with card, point-of-sale or external-credit history.

    A source without rows that month gives counts of 0 and null maxima.
    History of credits missing from ``bureau`` is left out.
    """
    keys = [CLIENT_KEY, MONTH]
    cards = cc.groupBy(*keys).agg(
        F.count_distinct("SK_ID_PREV").alias("CC_LOANS"), F.max(utilization()).alias("CC_UTILIZATION_MAX"),
        F.max("SK_DPD").alias("CC_SK_DPD_MAX"))
    sales = pos.groupBy(*keys).agg(F.count_distinct("SK_ID_PREV").alias("POS_LOANS"), F.max("SK_DPD").alias("POS_SK_DPD_MAX"))
    late = F.coalesce(F.col("STATUS").isin(*LATE_STATUSES), F.lit(False)).cast("int")
    months = bb.groupBy(CREDIT_KEY, MONTH).agg(F.max(late).alias("late"))
    credits = months.join(bureau.select(CREDIT_KEY, CLIENT_KEY).distinct(), CREDIT_KEY).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("BB_CREDITS"), F.sum("late").alias("BB_CREDITS_LATE"))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (cards, sales, credits))
    count = lambda name: F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name)
    return union.groupBy(*keys).agg(
        count("CC_LOANS"), F.max("CC_UTILIZATION_MAX").alias("CC_UTILIZATION_MAX"), F.max("CC_SK_DPD_MAX").alias("CC_SK_DPD_MAX"),
        count("POS_LOANS"), F.max("POS_SK_DPD_MAX").alias("POS_SK_DPD_MAX"), count("BB_CREDITS"), count("BB_CREDITS_LATE"))


def credit_status_transitions(bb: DataFrame) -> DataFrame:
    """``(from_status, to_status, n, share)`` between months that follow each other within one credit.

    Each row is filed under its own month as a start and under the month before
    as an end, so one grouping pairs them. Repeated rows count once; missing
    months and statuses are not bridged.
    """
    known = bb.where(F.col("STATUS").isNotNull() & F.col(CREDIT_KEY).isNotNull())
    starts = known.select(CREDIT_KEY, F.col(MONTH).alias("month"), F.col("STATUS").alias("start"), F.lit(None).cast("string").alias("end"))
    ends = known.select(CREDIT_KEY, F.col(MONTH) - 1, F.lit(None).cast("string"), "STATUS")
    pairs = (starts.union(ends).groupBy(CREDIT_KEY, "month").agg(F.collect_set("start").alias("start"), F.collect_set("end").alias("end"))
             .select(F.explode("start").alias("from_status"), "end").select("from_status", F.explode("end").alias("to_status")))
    counts = pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))
    # One row per pair of statuses is left.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_status")))


def planned_applicant_features(app: DataFrame, bureau: DataFrame) -> DataFrame:
    """Annuities against income, own and external, and the mean, deviation and product of the external scores."""
    external = bureau.groupBy(CLIENT_KEY).agg(F.coalesce(F.sum(F.col("AMT_ANNUITY").cast("double")), F.lit(0.0)).alias("_external"))
    rows = attach(app.select(CLIENT_KEY, "AMT_ANNUITY", "AMT_INCOME_TOTAL", *EXTERNAL_SCORES), external, [CLIENT_KEY])
    scores = [F.col(c).cast("double") for c in EXTERNAL_SCORES]
    total = lambda terms: reduce(Column.__add__, (F.coalesce(t, F.lit(0.0)) for t in terms))
    n = total([s.isNotNull().cast("double") for s in scores])
    mean = F.try_divide(total(scores), n)
    product = reduce(Column.__mul__, (F.coalesce(s, F.lit(1.0)) for s in scores))
    return rows.select(
        CLIENT_KEY, ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("ANNUITY_TO_INCOME_RATIO"),
        ratio("_external", "AMT_INCOME_TOTAL").alias("ALL_CREDITS_TO_INCOME_RATIO"), mean.alias("EXT_SOURCE_MEAN"),
        F.when(n > 1, F.sqrt(total([(s - mean) * (s - mean) for s in scores]) / (n - 1))).alias("EXT_SOURCE_STD"),
        F.when(n > 0, product).alias("EXT_SOURCE_PRODUCT"))


def recent_behaviour_features(app: DataFrame, prev: DataFrame, pay: DataFrame, cc: DataFrame, pos: DataFrame) -> DataFrame:
    """Per applicant: late payments, card use, arrears and refusals over the last 3, 12 and 36 months.

    Refusals are 0 when there are none; the rest is null when no value qualifies.
    """
    _, most_months, most_days = RECENT_WINDOWS[-1]

    def windowed(rows: DataFrame, day: str, months: bool, *stats: tuple[str, object, Column]) -> DataFrame:
        own = rows.where(F.col(day) >= -(most_months if months else most_days))
        return own.groupBy(CLIENT_KEY).agg(*[
            aggregate(F.when(F.col(day) >= -(m if months else d), value)).alias(f"{name}_{suffix}")
            for name, aggregate, value in stats for suffix, m, d in RECENT_WINDOWS])

    late = (F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).cast("double")
    columns = [CLIENT_KEY, MONTH, "SK_DPD"]
    arrears = cc.select(*columns, utilization().alias("use")).unionByName(pos.select(*columns), allowMissingColumns=True)
    parts = [
        windowed(pay, "DAYS_INSTALMENT", False, ("PAY_LATE_SHARE", F.avg, late)),
        windowed(arrears, MONTH, True, ("CC_UTILIZATION_MEAN", F.avg, F.col("use")), ("SK_DPD_MAX", F.max, F.col("SK_DPD"))),
        windowed(prev.where(_refused()), "DAYS_DECISION", False, ("REFUSED", F.count, F.lit(1))),
    ]
    rows = reduce(lambda a, b: attach(a, b, [CLIENT_KEY]), parts, app.select(CLIENT_KEY))
    return rows.fillna(0, [f"REFUSED_{suffix}" for suffix, _, _ in RECENT_WINDOWS])


def past_loan_training_set(prev: DataFrame, pay: DataFrame, bureau: DataFrame) -> DataFrame:
    """Every earlier loan with payments due: whether it fell into arrears, and what was known when it was decided.

    Applications, payments and credits become one row per client and day.
    Running totals up to the day before give what was known, so nothing dated on
    or after the decision can enter. A credit is open from its start until the
    later of its start and its end.
    """
    day = lambda c: F.col(c).cast("double").alias("day")
    applications = prev.groupBy(CLIENT_KEY, day("DAYS_DECISION")).agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(_refused()).alias("refused"))
    gap = positive_gap("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT")
    payments = pay.groupBy(CLIENT_KEY, day("DAYS_ENTRY_PAYMENT")).agg(F.count(F.lit(1)).alias("payments"), F.max(gap).alias("dpd"))
    started = bureau.where(F.col("DAYS_CREDIT").isNotNull())
    closed = started.where(F.col("DAYS_ENDDATE_FACT").isNotNull())
    changes = started.select(CLIENT_KEY, day("DAYS_CREDIT"), F.lit(1).alias("open")).union(closed.select(
        CLIENT_KEY, F.greatest(F.col("DAYS_CREDIT").cast("double"), F.col("DAYS_ENDDATE_FACT").cast("double")), F.lit(-1)))
    credits = changes.groupBy(CLIENT_KEY, "day").agg(F.sum("open").alias("open"))

    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (applications, payments, credits))
    days = days.where(F.col("day").isNotNull()).groupBy(CLIENT_KEY, "day").agg(
        *[F.sum(c).alias(c) for c in ("applications", "refused", "payments", "open")], F.max("dpd").alias("dpd"))
    before = Window.partitionBy(CLIENT_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = lambda c, name: F.coalesce(F.sum(c).over(before), F.lit(0)).cast("long").alias(name)
    history = days.select(
        CLIENT_KEY, "day", F.col("applications").isNotNull().alias("decided"), known("applications", "PAST_APPLICATIONS"),
        known("refused", "PAST_REFUSED"), known("payments", "PAST_PAYMENTS"), F.max("dpd").over(before).alias("PAST_DPD_MAX"),
        known("open", "OPEN_CREDITS")).where("decided").drop("decided")

    overdue = F.coalesce(F.col("DAYS_ENTRY_PAYMENT"), F.lit(0)) - F.col("DAYS_INSTALMENT") > ARREARS_DAYS
    outcomes = pay.where(F.col("DAYS_INSTALMENT").isNotNull()).groupBy(*LOAN_KEYS).agg(F.max(overdue.cast("int")).alias("LATE_30"))
    loans = prev.where(F.col("DAYS_DECISION").isNotNull()).select(*LOAN_KEYS, "DAYS_DECISION", day("DAYS_DECISION"))
    return loans.join(outcomes, LOAN_KEYS).join(history, [CLIENT_KEY, "day"]).select(
        "SK_ID_PREV", CLIENT_KEY, "DAYS_DECISION", "LATE_30", "PAST_APPLICATIONS", "PAST_REFUSED", "PAST_PAYMENTS", "PAST_DPD_MAX",
        "OPEN_CREDITS")


def loan_vintage_curves(prev: DataFrame, cc: DataFrame, pos: DataFrame) -> DataFrame:
    """``(years_ago, month_on_book, n_loans, n_arrears, share)`` of earlier loans with a monthly history.

    A loan counts in every month since its first that has passed, and as in
    arrears from the first month over 30 days past due. Loans of one year, age
    and arrears month are counted before they are spread over their months.
    """
    columns = [*LOAN_KEYS, MONTH, "SK_DPD"]
    loans = cc.select(*columns).union(pos.select(*columns)).groupBy(*LOAN_KEYS).agg(
        F.min(MONTH).alias("first"), F.min(F.when(F.col("SK_DPD") > ARREARS_DAYS, F.col(MONTH))).alias("fell"))
    decided = prev.where(F.col("DAYS_DECISION").isNotNull()).select(*LOAN_KEYS, "DAYS_DECISION")
    kinds = decided.join(loans, LOAN_KEYS).where(F.col("first") < 0).groupBy(
        F.floor(-F.col("DAYS_DECISION") / 365).cast("int").alias("years_ago"), (-F.col("first")).alias("age"),
        (F.col("fell") - F.col("first")).alias("fell_at")).agg(F.count(F.lit(1)).alias("n"))
    months = kinds.withColumn("month_on_book", F.explode(F.sequence(F.lit(0), F.col("age").cast("int") - 1)))
    fallen = F.when(F.col("fell_at") <= F.col("month_on_book"), F.col("n")).otherwise(0)
    return months.groupBy("years_ago", "month_on_book").agg(F.sum("n").alias("n_loans"), F.sum(fallen).alias("n_arrears")).withColumn(
        "share", F.col("n_arrears") / F.col("n_loans"))
