"""Classification metrics as column expressions over confusion counts.

Every ratio returns 0.0 on a zero denominator, so reports never fail on an
empty class, and always as a fraction (never a percentage).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0.0 when ``den`` is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_aggs(label: Column, predicted: Column) -> list[Column]:
    """Aggregates counting tp, tn, fp, fn (fraud = 1 is the positive class)."""
    return [
        F.count_if((label == 1) & (predicted == 1)).cast("bigint").alias("tp"),
        F.count_if((label == 0) & (predicted == 0)).cast("bigint").alias("tn"),
        F.count_if((label == 0) & (predicted == 1)).cast("bigint").alias("fp"),
        F.count_if((label == 1) & (predicted == 0)).cast("bigint").alias("fn"),
    ]


def accuracy(tp: Column, tn: Column, fp: Column, fn: Column) -> Column:
    return safe_ratio(tp + tn, tp + tn + fp + fn)


def precision(tp: Column, fp: Column) -> Column:
    return safe_ratio(tp, tp + fp)


def recall(tp: Column, fn: Column) -> Column:
    return safe_ratio(tp, tp + fn)


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """F1 of the positive class as ``2tp / (2tp + fp + fn)``."""
    return safe_ratio(2 * tp, 2 * tp + fp + fn)


def metric_columns(with_accuracy: bool = True) -> dict[str, Column]:
    """accuracy, precision, recall and f1 from columns named tp, tn, fp, fn."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    out = {}
    if with_accuracy:
        out["accuracy"] = accuracy(tp, tn, fp, fn)
    out["precision"] = precision(tp, fp)
    out["recall"] = recall(tp, fn)
    out["f1"] = f1(tp, fp, fn)
    return out
