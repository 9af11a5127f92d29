"""Side reports of workflows, quarantine, model layouts, convergence and checkpoint storage."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from conftest import folder

from rarecatch import session
from rarecatch.functions.features import FEATURES, LABEL
from rarecatch.operators import models
from rarecatch.operators.transactions import head_rows, tail_rows
from rarecatch.plans import transaction_reports, workflows
from rarecatch.plans.common import balanced_rows, balanced_split, part
from rarecatch.sources.tables import read_card_txns


def test_logistic_workflow_leaves_its_side_reports(spark, tmp_path):
    out = str(tmp_path / "logistic")
    metrics = workflows.logistic_workflow_report(spark, folder("sf0.01"), out).first()
    after = {r[LABEL]: r["transactions"] for r in spark.read.parquet(f"{out}/label_counts_after").collect()}
    assert after[0] == after[1] and sum(after.values()) == metrics.train_rows + metrics.test_rows
    before = {r[LABEL]: r["transactions"] for r in spark.read.parquet(f"{out}/label_counts_before").collect()}
    assert before[1] == after[1] and before[0] > after[0]
    examples = spark.read.parquet(f"{out}/fraud_examples").collect()
    assert len(examples) == 5 and all(r[LABEL] == 1 and r.split == "test" and 0 <= r.probability <= 1 for r in examples)


def test_cluster_workflow_leaves_its_side_reports(spark, tmp_path):
    out = str(tmp_path / "cluster")
    workflows.cluster_workflow_report(spark, folder("sf0.001"), out).collect()
    columns = read_card_txns(spark, folder("sf0.001")).columns
    assert spark.read.parquet(f"{out}/column_profile").count() == len(columns)
    assert spark.read.parquet(f"{out}/column_stats").count() > len(FEATURES) - 2


def test_incomplete_transactions_are_quarantined(spark, tmp_path):
    out = str(tmp_path / "quarantine")
    found = transaction_reports.invalid_feature_rows_report(spark, folder("odd"), out)
    assert found.count() == spark.read.parquet(out).count() == found.select("txn_id").distinct().count() > 0


def test_filters_run_before_the_shuffle(spark):
    txns = read_card_txns(spark, folder("sf0.001"))
    plan = balanced_rows(txns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("Filter")


def test_head_and_tail_of_repeated_rows(spark):
    df = spark.createDataFrame([(i // 2, str(i // 2)) for i in range(40)], "txn_id long, v string")
    assert [r.txn_id for r in head_rows(df, 3).collect()] == [0, 1, 2]
    assert [r.txn_id for r in tail_rows(df, 3).collect()] == [17, 18, 19]


def test_forest_does_not_depend_on_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TRAINING_PARTITION", 20)
    split = balanced_split(read_card_txns(spark, folder("sf0.01")))
    usual, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("4", "200"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            model = models.fit_forest(part(split, "train"), num_trees=5, max_depth=4, max_bins=32, feature_subset="sqrt", seed=42)
            found.append(sorted(map(tuple, models.score_classifier(model, split).select("txn_id", "prediction").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert found[0] == found[1]


def test_unconverged_fit_is_an_error(spark):
    draw = np.random.default_rng(0)
    rows = [(i, float(x), int(x + draw.normal() > 0)) for i, x in enumerate(draw.normal(size=200))]
    train = spark.createDataFrame(rows, f"txn_id long, x double, {LABEL} int")
    with pytest.raises(RuntimeError, match="did not converge"):
        models.fit_logistic(train, ["x"], max_iter=1)
    assert models.fit_logistic(train, ["x"]).coefficients[0] > 0


@pytest.mark.parametrize("master, fine", [("local[4]", True), ("yarn", False), ("spark://host:7077", False), ("local-cluster[2,1,1024]", False)])
def test_checkpoints_need_shared_storage_on_a_cluster(master, fine):
    made = []
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: made[-1] if made else None, setCheckpointDir=made.append, getConf=lambda: {}
    )
    fake = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, *default: default[0] if default else "/warehouse"))
    if fine:
        assert session.checkpoint_dir(fake).startswith("/warehouse")
    else:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            session.checkpoint_dir(fake)
