"""Column roles of the card transaction table and column-level encoders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "txn_id"
LABEL = "isFraud"

# The 11 model features, in the order the models see them.
FEATURES = [
    "accountNumber",
    "customerId",
    "creditLimit",
    "availableMoney",
    "transactionAmount",
    "cardCVV",
    "enteredCVV",
    "cardLast4Digits",
    "currentBalance",
    "cardPresent",
    "expirationDateKeyInMatch",
]

# Boolean flags among the features; models see them as 0/1.
FLAGS = ["cardPresent", "expirationDateKeyInMatch"]

# The 9 numeric (non-flag) features.
NUMERIC_FEATURES = [c for c in FEATURES if c not in FLAGS]

# Descriptive, point-of-sale and date columns that no model uses.
UNUSED_COLUMNS = [
    "posEntryMode",
    "posConditionCode",
    "transactionDateTime",
    "acqCountry",
    "merchantCountryCode",
    "merchantName",
    "merchantCategoryCode",
    "currentExpDate",
    "accountOpenDate",
    "dateOfLastAddressChange",
    "transactionType",
    "merchantCity",
    "merchantState",
    "merchantZip",
    "posOnPremises",
    "recurringAuthInd",
    "echoBuffer",
]


def encode_flags(df: DataFrame, columns: Sequence[str] = (*FLAGS, LABEL)) -> DataFrame:
    """Turn boolean flag columns (and the label) into 0/1 ints in one projection.

    true -> 1, false -> 0, null stays null.  Columns keep their position.
    """
    return df.withColumns({c: F.col(c).cast("int") for c in columns})


def is_missing(df: DataFrame, column: str) -> Column:
    """True when a value is null, or NaN for floating-point columns."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def all_present(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null or NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(df, c)
    return cond


def feature_array(columns: Sequence[str] = FEATURES) -> Column:
    """The feature columns as one ``array<double>``, in the given order.

    Flags must already be 0/1 ints (see :func:`encode_flags`).
    """
    return F.array(*[F.col(c).cast("double") for c in columns])
