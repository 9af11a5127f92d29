"""Profiling: schema, per-column statistics, class balance and quantiles.

Each report is a single aggregation pass (partial aggregates combine
map-side), followed by an in-plan ``explode`` that turns the one wide result
row into one row per column -- nothing but the final handful of rows leaves
the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.features import FEATURES, FLAGS, LABEL, NUMERIC_FEATURES, encode_flags


def _explode_structs(df: DataFrame, structs: list, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(F.explode(F.array(*structs)).alias("_s"), *keep).select("_s.*", *keep)


def column_profile(df: DataFrame) -> DataFrame:
    """ordinal, column_name, data_type, non_null and rows for every column.

    An empty string counts as present; only null is missing.
    """
    aggs = [F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    counted = df.agg(*aggs, F.count(F.lit(1)).alias("rows"))
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("ordinal"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.col(f"_c{i}").cast("bigint").alias("non_null"),
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    return _explode_structs(counted, structs, ["rows"])


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def describe_columns(df: DataFrame) -> DataFrame:
    """count, mean, stddev, min, max per numeric column; text min/max per string column.

    Boolean, date and timestamp columns are left out.  Text bounds use code
    point order with case and blanks significant.  stddev is the sample
    deviation (null below two values).
    """
    aggs, structs = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, _NUMERIC):
            x = c.cast("double")
            aggs += [
                F.count(c).alias(f"_n{i}"),
                F.avg(x).alias(f"_m{i}"),
                F.stddev_samp(x).alias(f"_s{i}"),
                F.min(x).alias(f"_lo{i}"),
                F.max(x).alias(f"_hi{i}"),
            ]
            structs.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.col(f"_n{i}").cast("bigint").alias("count"),
                    F.col(f"_m{i}").alias("mean"),
                    F.col(f"_s{i}").alias("stddev"),
                    F.col(f"_lo{i}").alias("min"),
                    F.col(f"_hi{i}").alias("max"),
                    F.lit(None).cast("string").alias("min_text"),
                    F.lit(None).cast("string").alias("max_text"),
                )
            )
        elif isinstance(field.dataType, T.StringType):
            aggs += [
                F.count(c).alias(f"_n{i}"),
                F.min(c).alias(f"_lo{i}"),
                F.max(c).alias(f"_hi{i}"),
            ]
            structs.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.col(f"_n{i}").cast("bigint").alias("count"),
                    F.lit(None).cast("double").alias("mean"),
                    F.lit(None).cast("double").alias("stddev"),
                    F.lit(None).cast("double").alias("min"),
                    F.lit(None).cast("double").alias("max"),
                    F.col(f"_lo{i}").alias("min_text"),
                    F.col(f"_hi{i}").alias("max_text"),
                )
            )
    return _explode_structs(df.agg(*aggs), structs)


def describe_by_class(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """count, mean, stddev, min, max of each feature per label value.

    Flags are read as 0/1.  Null labels are left out; nulls are ignored.
    """
    flags = [c for c in FLAGS if c in features]
    enc = encode_flags(df.select(label, *features), [*flags, label]).filter(
        F.col(label).isNotNull()
    )
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"_n{i}").cast("bigint").alias("count"),
            F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("stddev"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(features)
    ]
    per_class = enc.groupBy(label).agg(*aggs)
    return _explode_structs(per_class, structs, [label]).select(
        label, "feature", "count", "mean", "stddev", "min", "max"
    )


def class_counts(df: DataFrame, label: str = LABEL, count_name: str = "transactions") -> DataFrame:
    """Rows per label (null as its own group) with each label's share.

    Ordered by count descending, then label with null last.  The share is
    computed over the handful of aggregated rows, not the input.
    """
    counted = df.groupBy(F.col(label).cast("int").alias(label)).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    total = F.sum(count_name).over(Window.partitionBy(F.lit(0)))
    return counted.withColumn("share", F.col(count_name) / total).orderBy(
        F.col(count_name).desc(), F.col(label).asc_nulls_last()
    )


def label_counts(df: DataFrame, labels: Sequence[int] = (0, 1), label: str = LABEL,
                 count_name: str = "transactions") -> DataFrame:
    """One row per listed label value with its row count (0 when absent)."""
    aggs = [F.count_if(F.col(label) == v).alias(f"_c{v}") for v in labels]
    structs = [
        F.struct(F.lit(v).cast("int").alias(label), F.col(f"_c{v}").cast("bigint").alias(count_name))
        for v in labels
    ]
    return _explode_structs(df.agg(*aggs), structs)


def table_shape(df: DataFrame, labels: Sequence[int] = (0, 1), label: str = LABEL) -> DataFrame:
    """Rows and columns of each class subset; columns is the table's width."""
    width = len(df.columns)
    return label_counts(df.select(F.col(label).cast("int").alias(label)), labels, label, "rows").withColumn(
        "columns", F.lit(width).cast("int")
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_FEATURES,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    relative_error: float = 1e-4,
) -> DataFrame:
    """Approximate quantiles per column (Greenwald-Khanna sketches, one pass).

    Each returned value is an observed value whose rank lies within
    ``relative_error * n`` of ``q * n``; nulls are ignored.
    """
    accuracy = int(round(1.0 / relative_error))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"_q{i}")
        for i, c in enumerate(columns)
    ]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(float(p)).alias("q"),
            F.col(f"_q{i}")[j].alias("value"),
        )
        for i, c in enumerate(columns)
        for j, p in enumerate(probabilities)
    ]
    return _explode_structs(df.agg(*aggs), structs)
