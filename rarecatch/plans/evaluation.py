"""One-pass evaluation of a scored, split table into a single metrics row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.features import LABEL
from ..functions.ratios import metric_columns

METRIC_COLUMNS = [
    "train_rows", "test_rows", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1",
]


def split_metrics(
    scored: DataFrame,
    in_train: Column,
    in_test: Column,
    prediction: str = "prediction",
    label: str = LABEL,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """train_rows, test_rows, test confusion counts and metrics in one aggregation.

    ``scored`` carries every row of both parts with its prediction, so the
    whole report is one pass with no join of separately aggregated parts.
    """
    y, p = F.col(label), F.col(prediction)
    counted = scored.agg(
        F.count_if(in_train).cast("bigint").alias("train_rows"),
        F.count_if(in_test).cast("bigint").alias("test_rows"),
        F.count_if(in_test & (y == 1) & (p == 1)).cast("bigint").alias("tp"),
        F.count_if(in_test & (y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if(in_test & (y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if(in_test & (y == 1) & (p == 0)).cast("bigint").alias("fn"),
        *[c.alias(n) for n, c in (extra or {}).items()],
    )
    return counted.withColumns(metric_columns())
