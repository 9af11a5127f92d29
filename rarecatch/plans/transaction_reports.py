"""Reports over the card transaction table: shaping, profiling and quality checks.

Each function reads its tables from ``folder`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.features import FEATURES, KEY, LABEL, NUMERIC_FEATURES, UNUSED_COLUMNS, encode_flags
from ..operators import profile
from ..operators.transactions import (
    assemble_array,
    distinct_transactions,
    drop_columns,
    filter_class,
    head_rows,
    invalid_feature_rows,
    repeated_rows,
    select_features_label,
    tail_rows,
)
from ..operators.velocity import account_velocity
from ..session import scratch_path
from ..sources.tables import CARD_TXNS_SCHEMA, read_card_txns
from .common import transactions
from .expected_sql import DISTINCT_TXNS, present_sql


def encode_flags_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions with the two flags and the label as 0/1 ints."""
    return encode_flags(transactions(spark, folder))


def drop_unused_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions without the 17 columns no model uses."""
    return drop_columns(transactions(spark, folder), UNUSED_COLUMNS)


def select_features_label_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key, the 11 features (flags 0/1) and the 0/1 label of each transaction."""
    return select_features_label(transactions(spark, folder))


def assemble_features_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key, the 11 features as one ordered array<double>, and the 0/1 label."""
    return distinct_transactions(assemble_array(read_card_txns(spark, folder))).withColumn(LABEL, F.col(LABEL).cast("int"))


def filter_class_report(spark: SparkSession, folder: str, value: int = 1) -> DataFrame:
    """Transactions of one class (default fraud), columns unchanged."""
    return distinct_transactions(filter_class(read_card_txns(spark, folder), value))


def head_rows_report(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n transactions with the smallest txn_id."""
    return head_rows(read_card_txns(spark, folder), n)


def tail_rows_report(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n transactions with the largest txn_id, in ascending order."""
    return tail_rows(read_card_txns(spark, folder), n)


def column_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Name, type and non-null count of every card_txns column (all rows)."""
    return profile.column_profile(read_card_txns(spark, folder))


def describe_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric and text column (all rows)."""
    return profile.describe_columns(read_card_txns(spark, folder))


def describe_by_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class count, mean, stddev, min and max of each model feature."""
    return profile.describe_by_class(transactions(spark, folder), FEATURES)


def class_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per fraud label (null included) with each label's share."""
    return profile.class_counts(transactions(spark, folder).select(LABEL))


def table_shape_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the valid and fraud subsets of the model table."""
    model_table = drop_columns(transactions(spark, folder), UNUSED_COLUMNS)
    return profile.table_shape(model_table)


def approx_feature_quantiles_report(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the 9 numeric features over distinct transactions."""
    return profile.approx_quantiles(transactions(spark, folder), NUMERIC_FEATURES)


def invalid_feature_rows_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Transactions whose label or a feature is missing, with the missing names.

    They are put into a quarantine table of their own at ``output`` (default:
    a fresh folder under the session's checkpoint folder) and read from there.
    """
    target = output or scratch_path(spark, "invalid_feature_rows")
    distinct_transactions(invalid_feature_rows(read_card_txns(spark, folder))).write.parquet(target)
    return spark.read.parquet(target)


def repeated_transaction_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """txn_ids delivered more than once, with copy count and arrival range."""
    return repeated_rows(read_card_txns(spark, folder).select(KEY, "ingestedAt"))


def fraud_rate_by_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud count, rate and amounts per (merchant category, card present).

    Over distinct labelled transactions; a null category or flag is its own
    group.  Grouping keys have few values, so partial aggregation reduces
    every task to a handful of rows before the shuffle, however skewed the
    categories are.
    """
    labelled = transactions(spark, folder).filter(F.col(LABEL).isNotNull())
    fraud = F.col(LABEL).cast("int") == 1
    return (
        labelled.groupBy("merchantCategoryCode", "cardPresent")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(fraud).cast("bigint").alias("fraud"),
            F.sum("transactionAmount").alias("amount"),
            F.coalesce(F.sum(F.when(fraud, F.col("transactionAmount"))), F.lit(0.0)).alias("fraud_amount"),
        )
        .withColumn("fraud_rate", F.col("fraud") / F.col("transactions"))
        .select("merchantCategoryCode", "cardPresent", "transactions", "fraud", "fraud_rate", "amount", "fraud_amount")
    )


def account_velocity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's transactions and amount in the hour and the day before every transaction."""
    return account_velocity(read_card_txns(spark, folder))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements of what the reports above return, over views named after
# the tables.  They are the independent statement the reports are tested
# against.

_FLAG_INTS = "CAST(cardPresent AS INTEGER) AS cardPresent, CAST(expirationDateKeyInMatch AS INTEGER) AS expirationDateKeyInMatch, CAST(isFraud AS INTEGER) AS isFraud"

ENCODE_FLAGS_SQL = f"SELECT * REPLACE ({_FLAG_INTS}) FROM ({DISTINCT_TXNS})"

DROP_UNUSED_COLUMNS_SQL = f"SELECT * EXCLUDE ({', '.join(UNUSED_COLUMNS)}) FROM ({DISTINCT_TXNS})"

SELECT_FEATURES_LABEL_SQL = (
    f"SELECT txn_id, {', '.join(NUMERIC_FEATURES)}, {_FLAG_INTS} FROM ({DISTINCT_TXNS})"
)

ASSEMBLE_FEATURES_SQL = (
    "SELECT txn_id, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)
    + f"] AS features, CAST(isFraud AS INTEGER) AS isFraud FROM ({DISTINCT_TXNS}) WHERE "
    + present_sql(FEATURES)
)

FILTER_CLASS_SQL = f"SELECT * FROM ({DISTINCT_TXNS}) WHERE CAST(isFraud AS INTEGER) = 1"

HEAD_ROWS_SQL = f"SELECT * FROM ({DISTINCT_TXNS}) ORDER BY txn_id LIMIT 20"

TAIL_ROWS_SQL = f"SELECT * FROM (SELECT * FROM ({DISTINCT_TXNS}) ORDER BY txn_id DESC LIMIT 10) ORDER BY txn_id"

_SPARK_TYPES = {
    T.LongType: "bigint", T.DoubleType: "double", T.StringType: "string", T.BooleanType: "boolean",
    T.DateType: "date", T.TimestampNTZType: "timestamp_ntz",
}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal, '{f.name}' AS column_name, "
    f"'{_SPARK_TYPES[type(f.dataType)]}' AS data_type, CAST(count({f.name}) AS BIGINT) AS non_null, "
    f"CAST(count(*) AS BIGINT) AS rows FROM card_txns"
    for i, f in enumerate(CARD_TXNS_SCHEMA.fields)
)

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    (
        f"SELECT '{f.name}' AS column_name, CAST(count({f.name}) AS BIGINT) AS count, "
        f"avg(CAST({f.name} AS DOUBLE)) AS mean, stddev_samp(CAST({f.name} AS DOUBLE)) AS stddev, "
        f"CAST(min({f.name}) AS DOUBLE) AS min, CAST(max({f.name}) AS DOUBLE) AS max, "
        f"CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM card_txns"
    )
    if isinstance(f.dataType, (T.LongType, T.DoubleType))
    else (
        f"SELECT '{f.name}' AS column_name, CAST(count({f.name}) AS BIGINT) AS count, "
        f"CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min, "
        f"CAST(NULL AS DOUBLE) AS max, min({f.name}) AS min_text, max({f.name}) AS max_text FROM card_txns"
    )
    for f in CARD_TXNS_SCHEMA.fields
    if isinstance(f.dataType, (T.LongType, T.DoubleType, T.StringType))
)

DESCRIBE_BY_CLASS_SQL = " UNION ALL ".join(
    f"SELECT CAST(isFraud AS INTEGER) AS isFraud, '{c}' AS feature, "
    f"CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max "
    f"FROM (SELECT isFraud, CAST(CAST({c} AS INTEGER) AS DOUBLE) AS x FROM ({DISTINCT_TXNS}) WHERE isFraud IS NOT NULL) "
    f"GROUP BY 1"
    if c in ("cardPresent", "expirationDateKeyInMatch")
    else f"SELECT CAST(isFraud AS INTEGER) AS isFraud, '{c}' AS feature, "
    f"CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max "
    f"FROM (SELECT isFraud, CAST({c} AS DOUBLE) AS x FROM ({DISTINCT_TXNS}) WHERE isFraud IS NOT NULL) "
    f"GROUP BY 1"
    for c in FEATURES
)

CLASS_COUNTS_SQL = f"""
    WITH c AS (SELECT CAST(isFraud AS INTEGER) AS isFraud, count(*) AS transactions
               FROM ({DISTINCT_TXNS}) GROUP BY 1)
    SELECT isFraud, CAST(transactions AS BIGINT) AS transactions,
           transactions / sum(transactions) OVER () AS share
    FROM c ORDER BY transactions DESC, isFraud ASC NULLS LAST
"""

TABLE_SHAPE_SQL = f"""
    SELECT l.isFraud, CAST(count(t.txn_id) AS BIGINT) AS rows, CAST(14 AS INTEGER) AS columns
    FROM (VALUES (0), (1)) l(isFraud)
    LEFT JOIN ({DISTINCT_TXNS}) t ON CAST(t.isFraud AS INTEGER) = l.isFraud
    GROUP BY l.isFraud
"""

INVALID_FEATURE_ROWS_SQL = (
    "SELECT txn_id, null_columns FROM (SELECT txn_id, list_filter(["
    + ", ".join(f"CASE WHEN NOT ({present_sql([c])}) THEN '{c}' END" for c in (*FEATURES, LABEL))
    + f"], lambda x: x IS NOT NULL) AS null_columns FROM ({DISTINCT_TXNS})) WHERE len(null_columns) > 0"
)

REPEATED_TRANSACTION_ROWS_SQL = """
    SELECT txn_id, CAST(count(*) AS BIGINT) AS copies, min(ingestedAt) AS first_ingested_at,
           max(ingestedAt) AS last_ingested_at
    FROM card_txns GROUP BY txn_id HAVING count(*) > 1
"""

ACCOUNT_VELOCITY_SQL = f"""
    SELECT txn_id, accountNumber, transactionDateTime,
           CAST(count(*) OVER hour AS BIGINT) AS count_1h, coalesce(sum(transactionAmount) OVER hour, 0) AS amount_1h,
           CAST(count(*) OVER day AS BIGINT) AS count_24h, coalesce(sum(transactionAmount) OVER day, 0) AS amount_24h
    FROM ({DISTINCT_TXNS})
    WINDOW hour AS (PARTITION BY accountNumber ORDER BY transactionDateTime
                    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
           day AS (PARTITION BY accountNumber ORDER BY transactionDateTime
                   RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

FRAUD_RATE_BY_CATEGORY_SQL = f"""
    SELECT merchantCategoryCode, cardPresent, CAST(count(*) AS BIGINT) AS transactions,
           CAST(count_if(isFraud) AS BIGINT) AS fraud, count_if(isFraud) / count(*) AS fraud_rate,
           sum(transactionAmount) AS amount,
           coalesce(sum(CASE WHEN isFraud THEN transactionAmount END), 0.0) AS fraud_amount
    FROM ({DISTINCT_TXNS}) WHERE isFraud IS NOT NULL
    GROUP BY merchantCategoryCode, cardPresent
"""
