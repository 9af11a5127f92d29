"""End-to-end fraud workflows: balance, split, fit, score and evaluate.

Each workflow function takes the raw transaction DataFrame and returns a
dict of lazy DataFrames: ``"metrics"`` is the headline one-row report, the
other entries are side reports (label counts, profiles, examples).  The
``*_report(spark, folder)`` functions read card_txns with its declared
schema and return the metrics.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import FEATURES, KEY, LABEL, UNUSED_COLUMNS
from ..operators import models, profile
from ..operators.clustering import assign_clusters, cluster_statistics, silhouette_column
from ..operators.sampling import random_split, stratified_split, undersample_mask
from ..operators.transactions import drop_columns
from ..session import reliable_checkpoint, scratch_path
from ..sources.landing import jsonl_scan
from ..sources.tables import read_card_txns, read_landing_lines
from .common import balanced_rows, balanced_split, model_rows, part
from .evaluation import METRIC_COLUMNS, split_metrics


def _in(part_name: str):
    return F.col("split") == part_name


def logistic_workflow(txns: DataFrame) -> dict[str, DataFrame]:
    """Held-out metrics of unpenalised logistic regression on balanced data."""
    split = balanced_split(txns)
    terms = models.logistic_terms(models.fit_logistic(part(split, "train")))
    scored = models.score_logistic(split, terms)
    return {
        "metrics": split_metrics(scored, _in("train"), _in("test")).select(*METRIC_COLUMNS),
        "label_counts_before": profile.class_counts(model_rows(txns).select(LABEL)),
        "label_counts_after": profile.class_counts(split.select(LABEL)),
        "fraud_examples": scored.filter(_in("test") & (F.col(LABEL) == 1)).orderBy(KEY).limit(5),
    }


def forest_workflow(txns: DataFrame) -> dict[str, DataFrame]:
    """Held-out accuracy of a seeded 10-tree forest on balanced data."""
    split = balanced_split(txns)
    model = models.fit_forest(
        part(split, "train"), num_trees=10, max_depth=5, max_bins=32, feature_subset="sqrt", seed=42
    )
    scored = models.score_classifier(model, split)
    metrics = split_metrics(scored, _in("train"), _in("test"))
    return {
        "metrics": metrics.select(
            "train_rows", "test_rows", (F.col("tp") + F.col("tn")).alias("correct"), "accuracy"
        )
    }


def cluster_workflow(txns: DataFrame, scaled: bool = False) -> dict[str, DataFrame]:
    """k = 2 k-means on balanced train rows; held-out silhouette and cluster-1-is-fraud metrics.

    With ``scaled`` every feature is divided by its train sample standard
    deviation first, so identifiers do not decide the clusters alone.
    """
    split = balanced_split(txns)
    if scaled:
        scales = models.feature_scales(part(split, "train"), FEATURES)
        split = models.scale_features(split, FEATURES, scales)
    centers = models.fit_kmeans(part(split, "train"), FEATURES, k=2, seed=0)
    assigned = assign_clusters(split, FEATURES, centers, cluster="prediction")
    stats = cluster_statistics(part(assigned, "test"), FEATURES, "prediction")
    scored = assigned.withColumn("silhouette", silhouette_column(stats, FEATURES, "prediction"))
    metrics = split_metrics(
        scored, _in("train"), _in("test"), extra={"silhouette": F.avg(F.when(_in("test"), F.col("silhouette")))}
    )
    return {
        "metrics": metrics.select(
            "train_rows", "test_rows", "silhouette", "tp", "tn", "fp", "fn", "precision", "recall", "f1"
        ),
        "column_profile": profile.column_profile(txns),
        "column_stats": profile.describe_columns(txns),
    }


def logistic_workflow_train_balanced(txns: DataFrame) -> dict[str, DataFrame]:
    """Balance the training rows only; evaluate on the untouched, imbalanced test rows."""
    rows = random_split(model_rows(txns), 0.7, "split")
    train_rows = part(rows, "train")
    in_balanced = undersample_mask(train_rows)
    balanced_train = reliable_checkpoint(train_rows.filter(in_balanced))
    terms = models.logistic_terms(models.fit_logistic(balanced_train))
    scored = models.score_logistic(rows, terms)
    metrics = split_metrics(scored, _in("train") & in_balanced, _in("test"))
    return {"metrics": metrics.select(*METRIC_COLUMNS)}


def compare_logistic_forest(txns: DataFrame) -> dict[str, DataFrame]:
    """Logistic regression and the 10-tree forest on one balanced split, full metrics each."""
    split = balanced_split(txns)
    train = part(split, "train")
    terms = models.logistic_terms(models.fit_logistic(train))
    forest = models.fit_forest(train, num_trees=10, max_depth=5, max_bins=32, feature_subset="sqrt", seed=42)
    cols = ["model", "test_rows", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1"]
    logistic = split_metrics(models.score_logistic(split, terms), _in("train"), _in("test")).withColumn(
        "model", F.lit("logistic")
    )
    trees = split_metrics(models.score_classifier(forest, split), _in("train"), _in("test")).withColumn(
        "model", F.lit("forest")
    )
    return {"metrics": logistic.select(*cols).unionByName(trees.select(*cols))}


def split_salt_stability(
    txns: DataFrame, salts: tuple[str, ...] = tuple(f"split{i}" for i in range(5)), parallelism: int = 5
) -> dict[str, DataFrame]:
    """The logistic workflow over several split salts, one metrics row per salt.

    The balanced set is selected and checkpointed once; the fits for the
    different salts run concurrently as independent Spark jobs.
    """
    balanced = reliable_checkpoint(balanced_rows(txns))

    def run(salt: str) -> DataFrame:
        split = random_split(balanced, 0.7, salt)
        terms = models.logistic_terms(models.fit_logistic(part(split, "train")))
        metrics = split_metrics(models.score_logistic(split, terms), _in("train"), _in("test"))
        return metrics.select(F.lit(salt).alias("salt"), *METRIC_COLUMNS)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(run, salts))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {"metrics": out}


def _with_side_reports(spark: SparkSession, name: str, reports: dict[str, DataFrame], output: str | None) -> DataFrame:
    """The workflow's metrics; its other reports become Parquet tables beside each other.

    They go to ``output/<report>``, by default in a fresh folder under the
    session's checkpoint folder.
    """
    target = output or scratch_path(spark, name)
    for report, df in reports.items():
        if report != "metrics":
            df.write.parquet(os.path.join(target, report))
    return reports["metrics"]


def logistic_workflow_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Held-out fraud metrics of unpenalised logistic regression on balanced transactions.

    Also writes the label counts before and after balancing and five scored
    fraud rows.
    """
    return _with_side_reports(spark, "logistic_workflow", logistic_workflow(read_card_txns(spark, folder)), output)


def forest_workflow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the seeded 10-tree forest on balanced transactions."""
    return forest_workflow(read_card_txns(spark, folder))["metrics"]


def cluster_workflow_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Held-out silhouette and cluster-1-is-fraud metrics of k = 2 k-means.

    Also writes the column profile and the column statistics.
    """
    return _with_side_reports(spark, "cluster_workflow", cluster_workflow(read_card_txns(spark, folder)), output)


def cluster_workflow_scaled_report(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster workflow on features scaled by their train standard deviations."""
    return cluster_workflow(read_card_txns(spark, folder), scaled=True)["metrics"]


def logistic_workflow_train_balanced_report(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic model on balanced train rows, measured on all (imbalanced) test rows."""
    return logistic_workflow_train_balanced(read_card_txns(spark, folder))["metrics"]


def compare_logistic_forest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression and 10-tree forest on the same balanced split."""
    return compare_logistic_forest(read_card_txns(spark, folder))["metrics"]


def split_salt_stability_report(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic workflow metrics under five split salts."""
    return split_salt_stability(read_card_txns(spark, folder))["metrics"]


def compare_models(records: DataFrame) -> dict[str, DataFrame]:
    """Accuracy of L2 logistic regression and an 80-tree bagged forest on one stratified split.

    ``records`` are typed transaction records (e.g. parsed JSON lines); the
    first delivery (smallest ``line_id``) of each txn_id is used.  The 17
    descriptive and date columns are dropped (failing if one is missing) and
    every remaining column other than key and label is a feature.
    """
    cols = [c for c in records.columns if c != "line_id"]
    order = "line_id" if "line_id" in records.columns else KEY
    first = records.groupBy(KEY).agg(F.min(F.struct(order, *[c for c in cols if c != KEY])).alias("_r"))
    one_per_txn = first.select(KEY, *[F.col(f"_r.{c}").alias(c) for c in cols if c != KEY])
    model_table = drop_columns(one_per_txn, UNUSED_COLUMNS)
    features = [c for c in model_table.columns if c not in (KEY, LABEL)]
    balanced = balanced_rows(model_table, features)
    split = reliable_checkpoint(stratified_split(balanced))
    train = part(split, "train")
    terms = models.logistic_terms(
        models.fit_logistic(train, features, l2_penalty=1.0, standardization=False), features
    )
    forest = models.fit_forest(
        train, features, num_trees=80, max_depth=30, max_bins=256, feature_subset="all",
        min_instances_per_node=30, seed=101,
    )
    logistic = split_metrics(models.score_logistic(split, terms), _in("train"), _in("test")).select(
        F.lit("logistic_l2").alias("model"), "train_rows", "test_rows", "accuracy"
    )
    bagged = split_metrics(models.score_classifier(forest, split, features), _in("train"), _in("test")).select(
        F.lit("bagged_forest").alias("model"), "train_rows", "test_rows", "accuracy"
    )
    return {
        "metrics": logistic.unionByName(bagged),
        "column_profile": profile.column_profile(one_per_txn),
        "label_counts": profile.class_counts(one_per_txn.select(LABEL)),
    }


def compare_models_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """L2 logistic regression vs 80-tree bagged forest on the delivered JSON-lines records.

    Also writes the column profile and the label counts.
    """
    return _with_side_reports(spark, "compare_models", compare_models(jsonl_scan(read_landing_lines(spark, folder))), output)
