"""Operators on small hand-made inputs with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rarecatch.functions.features import encode_flags
from rarecatch.functions.ratios import confusion_aggs, metric_columns
from rarecatch.operators import profile
from rarecatch.operators.clustering import mean_silhouette
from rarecatch.operators.scores import cluster_label_readings
from rarecatch.operators.transactions import drop_columns, invalid_feature_rows


def _metrics(spark, pairs):
    df = spark.createDataFrame(pairs, "isFraud int, prediction int")
    return df.agg(*confusion_aggs(F.col("isFraud"), F.col("prediction"))).withColumns(metric_columns()).first()


def _pairs(tp, tn, fp, fn):
    return [(1, 1)] * tp + [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn


@pytest.mark.parametrize(
    "counts, expected",
    [
        ((3, 4, 1, 2), (7 / 10, 3 / 4, 3 / 5, 2 / 3)),
        ((2, 1, 4, 3), (3 / 10, 1 / 3, 2 / 5, 4 / 11)),
        ((0, 5, 0, 5), (1 / 2, 0.0, 0.0, 0.0)),
        ((0, 4, 1, 0), (4 / 5, 0.0, 0.0, 0.0)),
    ],
)
def test_classification_metrics(spark, counts, expected):
    row = _metrics(spark, _pairs(*counts))
    assert (row.tp, row.tn, row.fp, row.fn) == counts
    for got, want in zip((row.accuracy, row.precision, row.recall, row.f1), expected):
        assert got == pytest.approx(want)


def test_metrics_of_nothing_are_zero(spark):
    row = _metrics(spark, [])
    assert (row.accuracy, row.precision, row.recall, row.f1) == (0.0, 0.0, 0.0, 0.0)


def test_f1_is_for_the_fraud_class(spark):
    row = _metrics(spark, _pairs(3, 4, 1, 2))
    assert row.f1 == pytest.approx(2 / 3)
    assert abs(row.f1 - 0.697) > 0.01


def test_cluster_readings_swap_ids(spark):
    # Mixed case: cluster 1 holds 3 fraud and 1 valid, cluster 0 holds 2 fraud and 4 valid.
    rows = [(1, 1)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 4
    df = spark.createDataFrame(rows, "isFraud int, prediction int")
    got = {r.reading: r for r in cluster_label_readings(df).collect()}
    assert (got["cluster_1_is_fraud"].tp, got["cluster_1_is_fraud"].fp) == (3, 1)
    assert got["majority"].tp == 3 and got["majority"].fn == 2


@pytest.mark.parametrize(
    "points, expected",
    [
        ([(0.0, 0), (1.0, 0), (4.0, 1), (6.0, 1)], (25 / 26 + 16 / 17 + 17 / 25 + 53 / 61) / 4),
        ([(1e9 + 0.0, 0), (1e9 + 1.0, 0), (1e9 + 4.0, 1), (1e9 + 6.0, 1)], (25 / 26 + 16 / 17 + 17 / 25 + 53 / 61) / 4),
        ([(0.0, 0), (1.0, 0), (4.0, 1)], 0.608796),
    ],
)
def test_silhouette_one_dimension(spark, points, expected):
    df = spark.createDataFrame(points, "x double, cluster int")
    row = mean_silhouette(df, ["x"], "cluster").first()
    assert row.silhouette == pytest.approx(expected, abs=1e-6)


def test_silhouette_needs_two_clusters(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0)], "x double, cluster int")
    with pytest.raises(ValueError):
        mean_silhouette(df, ["x"], "cluster").first()


def test_describe_numeric_column(spark):
    df = spark.createDataFrame([(1,), (2,), (6,), (None,)], "v bigint")
    row = profile.describe_columns(df).first()
    assert (row["count"], row["mean"], row["min"], row["max"]) == (3, 3.0, 1.0, 6.0)
    assert row["stddev"] == pytest.approx(math.sqrt(7))


def test_encode_flags_keeps_null(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "cardPresent boolean")
    got = [r[0] for r in encode_flags(df, ["cardPresent"]).collect()]
    assert got == [1, 0, None]


def test_drop_missing_column_fails(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        drop_columns(df, ["a", "not_there"])


def test_invalid_feature_rows_lists_missing_in_order(spark):
    df = spark.createDataFrame(
        [(1, None, 2.0, 1), (2, 5, None, None), (3, 5, 2.0, 0)], "txn_id long, a long, b double, isFraud int"
    )
    got = {r.txn_id: r.null_columns for r in invalid_feature_rows(df, "txn_id", ["a", "b"], "isFraud").collect()}
    assert got == {1: ["a"], 2: ["b", "isFraud"]}


def test_class_counts_order_and_null_group(spark):
    df = spark.createDataFrame([(0,), (0,), (1,), (None,), (None,)], "isFraud int")
    got = [(r.isFraud, r.transactions) for r in profile.class_counts(df).collect()]
    assert got == [(0, 2), (None, 2), (1, 1)]
