"""Typed readers for the card transaction, model score and landing tables.

Readers always pass a declared schema, so no job pays for schema inference
and a drifted file fails loudly instead of silently changing types.  Parquet
column pruning and filter pushdown apply to every reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 30 record fields of a card authorisation, in feed order, with types.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("txn_id", T.LongType()),
    ("accountNumber", T.LongType()),
    ("customerId", T.LongType()),
    ("creditLimit", T.DoubleType()),
    ("availableMoney", T.DoubleType()),
    ("transactionDateTime", T.TimestampNTZType()),
    ("transactionAmount", T.DoubleType()),
    ("merchantName", T.StringType()),
    ("acqCountry", T.StringType()),
    ("merchantCountryCode", T.StringType()),
    ("posEntryMode", T.StringType()),
    ("posConditionCode", T.StringType()),
    ("merchantCategoryCode", T.StringType()),
    ("currentExpDate", T.StringType()),
    ("accountOpenDate", T.DateType()),
    ("dateOfLastAddressChange", T.DateType()),
    ("cardCVV", T.LongType()),
    ("enteredCVV", T.LongType()),
    ("cardLast4Digits", T.LongType()),
    ("transactionType", T.StringType()),
    ("echoBuffer", T.StringType()),
    ("currentBalance", T.DoubleType()),
    ("merchantCity", T.StringType()),
    ("merchantState", T.StringType()),
    ("merchantZip", T.StringType()),
    ("cardPresent", T.BooleanType()),
    ("posOnPremises", T.StringType()),
    ("recurringAuthInd", T.StringType()),
    ("expirationDateKeyInMatch", T.BooleanType()),
    ("isFraud", T.BooleanType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

CARD_TXNS_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields + [T.StructField("ingestedAt", T.TimestampNTZType(), True)]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType(), True),
        T.StructField("txn_id", T.LongType(), True),
        T.StructField("model_name", T.StringType(), True),
        T.StructField("model_version", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("prediction", T.IntegerType(), True),
        T.StructField("scored_at", T.TimestampNTZType(), True),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

LABEL_DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("txn_id", T.LongType(), True),
        T.StructField("isFraud", T.BooleanType(), True),
        T.StructField("delivered_at", T.TimestampNTZType(), True),
    ]
)

SCHEMAS = {
    "card_txns": CARD_TXNS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "label_deliveries": LABEL_DELIVERIES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_card_txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_txns")


def read_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def read_label_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "label_deliveries")
