"""Model fitting and scoring: optimality conditions and reduced cases with closed forms."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import folder
from rarecatch.functions.features import FEATURES
from rarecatch.operators import models
from rarecatch.operators.clustering import assign_clusters
from rarecatch.plans.common import balanced_split, balanced_stratified, part
from rarecatch.sources.tables import read_card_txns


def test_logistic_one_flag_closed_form(spark):
    # One binary feature: 1 fraud in 4 rows at 0, 3 in 4 at 1 (made-up rows).
    rows = [(i, 0, int(i == 0)) for i in range(4)] + [(10 + i, 1, int(i < 3)) for i in range(4)]
    df = spark.createDataFrame(rows, "txn_id long, flag int, isFraud int")
    terms = dict(models.logistic_terms(models.fit_logistic(df, ["flag"]), ["flag"]))
    assert terms["intercept"] == pytest.approx(-math.log(3), abs=1e-5)
    assert terms["flag"] == pytest.approx(math.log(9), abs=1e-5)


def _design(df, features):
    rows = df.select(*[F.col(c).cast("double") for c in features], "isFraud").collect()
    x = np.array([[r[c] for c in features] for r in rows])
    y = np.array([r["isFraud"] for r in rows], dtype=float)
    return x, y


def test_unpenalised_gradient_vanishes(spark):
    split = balanced_split(read_card_txns(spark, folder("sf0.01")))
    train = part(split, "train")
    terms = models.logistic_terms(models.fit_logistic(train))
    x, y = _design(train, FEATURES)
    z = terms[0][1] + x @ np.array([w for _, w in terms[1:]])
    residual = y - 1 / (1 + np.exp(-z))
    assert abs(residual.sum()) < 1e-3
    scale = x.std(axis=0) + 1e-12
    assert np.all(np.abs((x / scale).T @ residual) < 1e-2)


def test_l2_optimality(spark):
    split = balanced_stratified(read_card_txns(spark, folder("sf0.1")))
    train = part(split, "train")
    terms = models.logistic_terms(models.fit_logistic(train, l2_penalty=1.0, standardization=False))
    w = np.array([t for _, t in terms[1:]])
    x, y = _design(train, FEATURES)
    residual = y - 1 / (1 + np.exp(-(terms[0][1] + x @ w)))
    assert abs(residual.sum()) < 1e-3
    grad = x.T @ residual - w
    magnitude = np.abs(x).T @ np.abs(residual) + np.abs(w) + 1e-12
    assert np.all(np.abs(grad) / magnitude < 1e-4)


def test_kmeans_two_groups(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 1, 100, 101])], "txn_id long, v double")
    centers = sorted(c[0] for c in models.fit_kmeans(df, ["v"], k=2, seed=0))
    assert centers == pytest.approx([0.5, 100.5])


def test_nearest_center_ties_to_lower_index(spark):
    df = spark.createDataFrame([(1, 5.0)], "txn_id long, v double")
    got = assign_clusters(df, ["v"], [[4.0], [6.0]]).first()
    assert (got.cluster, got.distance) == (0, 1.0)


def test_forest_probabilities_and_predictions_agree(spark):
    split = balanced_split(read_card_txns(spark, folder("sf0.01")))
    forest = models.fit_forest(part(split, "train"), num_trees=10, max_depth=5, feature_subset="sqrt", seed=42)
    rows = models.score_classifier(forest, part(split, "test")).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == int(r.probability > 0.5)


def test_logistic_beats_chance(spark):
    from rarecatch.plans.workflows import logistic_workflow

    row = logistic_workflow(read_card_txns(spark, folder("sf0.1")))["metrics"].first()
    assert row.tp + row.fn + row.tn + row.fp == row.test_rows
    assert row.accuracy > 0.6


def test_poisson_weights_leave_out_about_a_third(spark):
    df = spark.range(20000).withColumnRenamed("id", "txn_id").select(models.bag_weights(4, 101).alias("w"))
    zeros = df.select(F.explode("w").alias("x")).agg(F.avg((F.col("x") == 0).cast("double"))).first()[0]
    assert zeros == pytest.approx(math.exp(-1), abs=0.01)
