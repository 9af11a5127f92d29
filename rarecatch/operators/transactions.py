"""Row-level operators on the card transaction table.

The feed can deliver the same authorisation more than once; such copies are
whole-row identical.  :func:`distinct_transactions` keeps one row per
``txn_id``.  It is a hash aggregate on the key, so Spark combines copies
map-side before the shuffle and the key is never skewed (ids are unique).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.features import (
    FEATURES,
    FLAGS,
    KEY,
    LABEL,
    UNUSED_COLUMNS,
    all_present,
    encode_flags,
    feature_array,
)


def distinct_transactions(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per transaction key (repeated deliveries count once)."""
    return df.dropDuplicates([key])


def drop_columns(df: DataFrame, columns: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Drop named columns, failing when one of them does not exist."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*columns)


def select_features_label(
    df: DataFrame, key: str = KEY, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Key, features and 0/1 label; flags and label as ints, nulls kept."""
    flags = [c for c in FLAGS if c in features]
    return encode_flags(df.select(key, *features, label), [*flags, label])


def model_input(
    df: DataFrame, key: str = KEY, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Rows that can enter a model: label and every feature present.

    Returns ``key``, the features (flags as 0/1), and ``label`` as int.
    Filtering happens before any vector is built, so the scan can push the
    null checks down.
    """
    selected = select_features_label(df, key, features, label)
    return selected.filter(all_present(selected, [*features, label]))


def assemble_array(
    df: DataFrame,
    key: str = KEY,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    output: str = "features",
) -> DataFrame:
    """``key``, the features as one ordered ``array<double>``, and the label.

    Rows with a missing feature are left out; a null label is kept.
    """
    selected = select_features_label(df, key, features, label)
    return selected.filter(all_present(selected, features)).select(
        key, feature_array(features).alias(output), label
    )


def filter_class(df: DataFrame, value: int = 1, label: str = LABEL) -> DataFrame:
    """Rows whose label (as 0/1) equals ``value``; a null label never matches."""
    return df.filter(F.col(label).cast("int") == F.lit(value))


def _rows_of_first_keys(df: DataFrame, n: int, key: str, order: Column) -> DataFrame:
    """One row for each of the first ``n`` distinct keys, in ascending key order.

    The keys are found from the key column alone; whole rows are read only
    for them.
    """
    keys = df.select(key).distinct().orderBy(order).limit(n)
    return distinct_transactions(df.join(F.broadcast(keys), key, "left_semi"), key).orderBy(F.col(key).asc())


def head_rows(df: DataFrame, n: int = 20, key: str = KEY) -> DataFrame:
    """The rows with the ``n`` smallest keys; repeated deliveries count once."""
    return _rows_of_first_keys(df, n, key, F.col(key).asc())


def tail_rows(df: DataFrame, n: int = 10, key: str = KEY) -> DataFrame:
    """The rows with the ``n`` largest keys, in ascending order; repeated deliveries count once."""
    return _rows_of_first_keys(df, n, key, F.col(key).desc())


def union_rows(first: DataFrame, second: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Append ``second`` to ``first`` by column name, keeping every row."""
    return first.unionByName(second, allowMissingColumns=allow_missing)


def invalid_feature_rows(
    df: DataFrame, key: str = KEY, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Rows that cannot enter a model: ``key`` and the names of missing columns.

    ``null_columns`` lists the missing features in feature order, then the
    label.  Complete rows do not appear.
    """
    checked = [*features, label]
    names = F.filter(
        F.array(*[F.when(~all_present(df, [c]), F.lit(c)) for c in checked]),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(key, names.alias("null_columns"))
        .filter(F.size("null_columns") > 0)
    )


def repeated_rows(df: DataFrame, key: str = KEY, arrival: str = "ingestedAt") -> DataFrame:
    """Keys delivered more than once, with copy count and first/last arrival."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(arrival).alias("first_ingested_at"),
            F.max(arrival).alias("last_ingested_at"),
        )
        .filter(F.col("copies") > 1)
    )


__all__ = [
    "assemble_array",
    "distinct_transactions",
    "drop_columns",
    "encode_flags",
    "filter_class",
    "head_rows",
    "invalid_feature_rows",
    "model_input",
    "repeated_rows",
    "select_features_label",
    "tail_rows",
    "union_rows",
]
