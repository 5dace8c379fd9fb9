"""Declared schemas and readers for the seven credit tables.

Tables are read from ``<dir>/<name>.parquet`` (or ``.csv``). Reading with a
declared schema keeps types stable across files and skips inference; the
column pruning and filter pushdown of the Parquet scan still apply because
every job selects only what it uses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CREDIT_TABLES = (
    "application",
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "credit_card_balance",
    "pos_cash_balance",
)

# String tokens that mean "missing" in the raw credit files. 'XNA' and 'XAP'
# are real levels ("not applicable", "not refused") and stay.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "nan")

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "application": _schema(
        ("SK_ID_CURR", L), ("TARGET", I), ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S),
        ("FLAG_OWN_CAR", S), ("FLAG_OWN_REALTY", S), ("CNT_CHILDREN", L),
        ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D), ("AMT_ANNUITY", D), ("AMT_GOODS_PRICE", D),
        ("NAME_TYPE_SUITE", S), ("NAME_INCOME_TYPE", S), ("NAME_EDUCATION_TYPE", S),
        ("NAME_FAMILY_STATUS", S), ("NAME_HOUSING_TYPE", S), ("REGION_POPULATION_RELATIVE", D),
        ("DAYS_BIRTH", L), ("DAYS_EMPLOYED", L), ("DAYS_REGISTRATION", D), ("DAYS_ID_PUBLISH", L),
        ("OWN_CAR_AGE", D), ("OCCUPATION_TYPE", S), ("CNT_FAM_MEMBERS", D),
        ("REGION_RATING_CLIENT", L), ("WEEKDAY_APPR_PROCESS_START", S),
        ("HOUR_APPR_PROCESS_START", L), ("ORGANIZATION_TYPE", S), ("EXT_SOURCE_1", D),
        ("EXT_SOURCE_2", D), ("EXT_SOURCE_3", D), ("APARTMENTS_AVG", D), ("BASEMENTAREA_AVG", D),
        ("COMMONAREA_AVG", D), ("HOUSETYPE_MODE", S), ("EMERGENCYSTATE_MODE", S),
        ("OBS_30_CNT_SOCIAL_CIRCLE", D), ("DEF_30_CNT_SOCIAL_CIRCLE", D),
        ("OBS_60_CNT_SOCIAL_CIRCLE", D), ("DEF_60_CNT_SOCIAL_CIRCLE", D),
        ("DAYS_LAST_PHONE_CHANGE", D), ("AMT_REQ_CREDIT_BUREAU_HOUR", D),
        ("AMT_REQ_CREDIT_BUREAU_DAY", D), ("AMT_REQ_CREDIT_BUREAU_WEEK", D),
        ("AMT_REQ_CREDIT_BUREAU_MON", D), ("AMT_REQ_CREDIT_BUREAU_QRT", D),
        ("AMT_REQ_CREDIT_BUREAU_YEAR", D),
    ),
    "bureau": _schema(
        ("SK_ID_CURR", L), ("SK_ID_BUREAU", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
        ("DAYS_CREDIT", L), ("CREDIT_DAY_OVERDUE", L), ("DAYS_CREDIT_ENDDATE", D),
        ("DAYS_ENDDATE_FACT", D), ("AMT_CREDIT_MAX_OVERDUE", D), ("CNT_CREDIT_PROLONG", L),
        ("AMT_CREDIT_SUM", D), ("AMT_CREDIT_SUM_DEBT", D), ("AMT_CREDIT_SUM_LIMIT", D),
        ("AMT_CREDIT_SUM_OVERDUE", D), ("CREDIT_TYPE", S), ("DAYS_CREDIT_UPDATE", L),
        ("AMT_ANNUITY", D),
    ),
    "bureau_balance": _schema(("SK_ID_BUREAU", L), ("MONTHS_BALANCE", L), ("STATUS", S)),
    "previous_application": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S), ("AMT_ANNUITY", D),
        ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("AMT_DOWN_PAYMENT", D), ("AMT_GOODS_PRICE", D),
        ("WEEKDAY_APPR_PROCESS_START", S), ("HOUR_APPR_PROCESS_START", L),
        ("FLAG_LAST_APPL_PER_CONTRACT", S), ("NFLAG_LAST_APPL_IN_DAY", L),
        ("RATE_DOWN_PAYMENT", D), ("NAME_CASH_LOAN_PURPOSE", S), ("NAME_CONTRACT_STATUS", S),
        ("DAYS_DECISION", L), ("NAME_PAYMENT_TYPE", S), ("CODE_REJECT_REASON", S),
        ("NAME_CLIENT_TYPE", S), ("NAME_GOODS_CATEGORY", S), ("NAME_PORTFOLIO", S),
        ("CHANNEL_TYPE", S), ("SELLERPLACE_AREA", L), ("NAME_YIELD_GROUP", S),
        ("PRODUCT_COMBINATION", S), ("CNT_PAYMENT", D), ("DAYS_FIRST_DUE", D),
        ("DAYS_LAST_DUE", D), ("DAYS_TERMINATION", D), ("NFLAG_INSURED_ON_APPROVAL", D),
    ),
    "installments_payments": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", D),
        ("NUM_INSTALMENT_NUMBER", L), ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D),
        ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
    ),
    "credit_card_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("AMT_BALANCE", D),
        ("AMT_CREDIT_LIMIT_ACTUAL", L), ("AMT_DRAWINGS_ATM_CURRENT", D),
        ("AMT_DRAWINGS_CURRENT", D), ("AMT_INST_MIN_REGULARITY", D), ("AMT_PAYMENT_CURRENT", D),
        ("AMT_TOTAL_RECEIVABLE", D), ("CNT_DRAWINGS_ATM_CURRENT", D), ("CNT_DRAWINGS_CURRENT", L),
        ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
    ),
    "pos_cash_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("CNT_INSTALMENT", D),
        ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L),
        ("SK_DPD_DEF", L),
    ),
}

# Columns that must be filled for a row to be valid, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "application": ("SK_ID_CURR", "TARGET"),
    "bureau": ("SK_ID_CURR", "SK_ID_BUREAU"),
    "bureau_balance": ("SK_ID_BUREAU", "MONTHS_BALANCE"),
    "previous_application": ("SK_ID_PREV", "SK_ID_CURR"),
    "installments_payments": ("SK_ID_PREV", "SK_ID_CURR"),
    "credit_card_balance": ("SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE"),
    "pos_cash_balance": ("SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE"),
}

KEY_COLUMNS = ("SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV")


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one table.

    Parquet is read as stored, or with ``schema`` when given. CSV is read with
    a header; every field comes in as text, missing tokens become NULL and
    the text is then cast to the declared type, since the CSV reader's
    ``nullValue`` accepts only one token.
    """
    path = table_path(base_dir, name, fmt)
    if fmt == "csv":
        target = schema or SCHEMAS.get(name)
        raw = spark.read.option("header", True).csv(path)
        if target is None:
            return normalise_missing(raw)
        cols = []
        for field in target.fields:
            text = F.col(field.name)
            text = F.when(~text.isin(*MISSING_TOKENS), text)
            cols.append(text.cast(field.dataType).alias(field.name))
        return raw.select(*cols)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def load_tables(
    spark: SparkSession, base_dir: str, names: Iterable[str] = CREDIT_TABLES
) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def missing_to_null(field: T.StructField) -> Column:
    """NaN becomes NULL in floating columns; missing tokens in string columns."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c).alias(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.when(~c.isin(*MISSING_TOKENS), c).alias(field.name)
    return c


def normalise_missing(df: DataFrame) -> DataFrame:
    """Map NaN and missing tokens to NULL, keeping every other value unchanged."""
    return df.select(*[missing_to_null(f) for f in df.schema.fields])
