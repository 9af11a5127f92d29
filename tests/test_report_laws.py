"""Reports without an SQL statement, checked by their laws and brute-force recomputation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import folder
from rarecatch.plans import sampling_reports, transaction_reports, workflows
from rarecatch.plans.common import balanced_split, model_rows, part, transactions
from rarecatch.sources.tables import read_card_txns


@pytest.fixture(scope="module")
def sf001():
    return folder("sf0.01")


def test_approx_undersample_bound(spark, sf001):
    got = sampling_reports.approx_undersample_report(spark, sf001)
    counts = {r.isFraud: r["count"] for r in got.groupBy("isFraud").count().collect()}
    fraud = model_rows(read_card_txns(spark, sf001)).filter("isFraud = 1").count()
    assert counts[1] == fraud
    assert abs(counts[0] - fraud) <= 4 * fraud ** 0.5 + 1
    assert got.select("txn_id").distinct().count() == got.count()


def test_approx_stratified_split_bound(spark, sf001):
    got = sampling_reports.approx_stratified_split_report(spark, sf001)
    for r in got.groupBy("isFraud").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert abs(r.t - 0.3 * r.n) <= 4 * (0.21 * r.n) ** 0.5 + 1


def test_approx_quantiles_rank_bound(spark, sf001):
    report = transaction_reports.approx_feature_quantiles_report(spark, sf001)
    got = {(r.column_name, r.q): r.value for r in report.collect()}
    txns = transactions(spark, sf001)
    for (column, q), value in got.items():
        values = np.sort(np.array([r[0] for r in txns.select(column).dropna().collect()], dtype=float))
        n = len(values)
        lo, hi = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
        assert lo <= (q + 0.001) * n + 1 and hi >= (q - 0.001) * n - 1, (column, q)


def test_workflow_laws(spark, sf001):
    split = balanced_split(read_card_txns(spark, sf001))
    test_counts = {r.isFraud: r["count"] for r in part(split, "test").groupBy("isFraud").count().collect()}
    row = workflows.logistic_workflow_report(spark, sf001).first()
    assert (row.tp + row.fn, row.tn + row.fp) == (test_counts[1], test_counts[0])
    both = workflows.compare_logistic_forest_report(spark, sf001).collect()
    assert len({(r.test_rows, r.tp + r.fn, r.tn + r.fp) for r in both}) == 1
    forest = workflows.forest_workflow_report(spark, sf001).first()
    assert forest.correct == pytest.approx(forest.accuracy * forest.test_rows)
    salts = workflows.split_salt_stability_report(spark, sf001).collect()
    assert sorted(r.salt for r in salts) == [f"split{i}" for i in range(5)]
    assert len({r.train_rows + r.test_rows for r in salts}) == 1


def test_compare_models_shares_one_stratified_split(spark):
    rows = workflows.compare_models_report(spark, folder("sf0.1")).collect()
    assert sorted(r.model for r in rows) == ["bagged_forest", "logistic_l2"]
    assert len({(r.train_rows, r.test_rows) for r in rows}) == 1
    n = rows[0].train_rows + rows[0].test_rows
    assert rows[0].test_rows == -(-3 * n // 10)


def test_training_balance_leaves_the_test_rows_alone(spark, sf001):
    from rarecatch.operators.sampling import random_split

    row = workflows.logistic_workflow_train_balanced_report(spark, sf001).first()
    rows = random_split(model_rows(read_card_txns(spark, sf001)), 0.7, "split")
    counts = {(r.split, r.isFraud): r["count"] for r in rows.groupBy("split", "isFraud").count().collect()}
    assert row.train_rows == 2 * counts["train", 1]
    assert (row.tp + row.fn, row.tn + row.fp) == (counts["test", 1], counts["test", 0])
