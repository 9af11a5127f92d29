"""Ranking metrics, behaviour features and the tuned forest against plain recomputation."""

from __future__ import annotations

import math
import os
import random
import tempfile

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from conftest import folder
from rarecatch.operators.ranking import ranking_metrics, with_rank
from rarecatch.plans import tuning
from rarecatch.plans.common import balanced_split, part
from rarecatch.sources.tables import read_card_txns

SCHEMA = "txn_id long, isFraud int, probability double"


@pytest.mark.parametrize("scores", [[0.1, 0.5, 0.5, 0.9], [0.3], [i / 997 for i in range(997)]])
def test_area_and_recall_equal_a_count_of_pairs(spark, scores):
    draw = random.Random(len(scores))
    rows = [(i, int(draw.random() < 0.3), draw.choice(scores)) for i in range(450)]
    found = ranking_metrics(spark.createDataFrame(rows, SCHEMA).repartition(7)).first()
    fraud, valid = [s for _, y, s in rows if y], [s for _, y, s in rows if not y]
    pairs = sum((f > v) + (f == v) / 2 for f in fraud for v in valid)
    assert found["roc_auc"] == pytest.approx(pairs / len(fraud) / len(valid), abs=1e-12)
    likeliest = sorted(rows, key=lambda r: (-r[2], r[0]))[: math.ceil(len(rows) / 100)]
    assert found["recall_at_top"] == pytest.approx(sum(y for _, y, _ in likeliest) / len(fraud))


def test_metrics_without_one_class(spark):
    assert tuple(ranking_metrics(spark.createDataFrame([(1, 0, 0.5)], SCHEMA)).first()) == (1, 0, None, None)
    assert tuple(ranking_metrics(spark.createDataFrame([], SCHEMA)).first()) == (0, 0, None, None)


def test_ranks(spark):
    values = random.Random(1).sample(range(10_000), 2000)
    ranked = with_rank(spark.createDataFrame([(v,) for v in values], "v long").repartition(5), F.col("v"))
    assert {r["v"]: r["rank"] for r in ranked.collect()} == {v: i for i, v in enumerate(sorted(values), 1)}


def test_behaviour_workflow_splits_by_time(spark):
    rows = {r["feature_set"]: r for r in tuning.behaviour_workflow_report(spark, folder("sf0.01")).collect()}
    assert set(rows) == {"raw", "behaviour"}
    txns = read_card_txns(spark, folder("sf0.01")).dropDuplicates(["txn_id"]).dropna(subset=["isFraud", "availableMoney", "enteredCVV", "cardLast4Digits"])
    late = F.col("transactionDateTime") >= "2016-10-01"
    for r in rows.values():
        assert r["train_rows"] == 2 * txns.filter(~late & F.col("isFraud")).count()
        assert (r["test_rows"], r["test_fraud"]) == (txns.filter(late).count(), txns.filter(late & F.col("isFraud")).count())
        assert 0.5 < r["roc_auc"] <= 1 and 0 <= r["recall_at_1pct"] <= 1


def test_saved_forest_gives_the_reported_accuracy(spark):
    output = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "forest")
    rows = tuning.tune_forest_report(spark, folder("sf0.01"), output).collect()
    assert [(r["num_trees"], r["max_depth"]) for r in rows] == [(10, 5), (10, 10), (80, 5), (80, 10)]
    (chosen,) = [r for r in rows if r["chosen"]]
    assert chosen["cv_accuracy"] == max(r["cv_accuracy"] for r in rows)
    model = RandomForestClassificationModel.load(output)
    assert (model.getNumTrees, model.getOrDefault("maxDepth")) == (chosen["num_trees"], chosen["max_depth"])
    test = part(balanced_split(read_card_txns(spark, folder("sf0.01"))), "test")
    assert tuning._accuracy(model, test) == chosen["test_accuracy"]
