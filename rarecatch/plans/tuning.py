"""Choosing models: behaviour features on later traffic, and the size of a forest."""

from __future__ import annotations

import datetime
import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import FEATURES, KEY, LABEL
from ..functions.hashing import hash_bucket
from ..operators import models
from ..operators.ranking import ranking_metrics
from ..operators.sampling import undersample_mask
from ..operators.transactions import distinct_transactions, model_input
from ..operators.velocity import account_velocity
from ..session import reliable_checkpoint, scratch_path
from ..sources.tables import read_card_txns
from .common import balanced_split, part

BEHAVIOUR = ["wrong_cvv", "count_1h", "amount_1h", "count_24h", "amount_24h"]
TREES, DEPTHS, FOLDS = (10, 80), (5, 10), 3


# ------------------------------------------------------------- behaviour features


def with_behaviour(txns: DataFrame) -> DataFrame:
    """Model rows with the account's recent activity and whether the card code was mistyped.

    Activity counts all transactions, also those that cannot enter a model.
    """
    mistyped = F.coalesce((F.col("enteredCVV") != F.col("cardCVV")).cast("int"), F.lit(0))
    at = txns.select(KEY, "transactionDateTime")
    rows = model_input(txns).join(distinct_transactions(at), KEY)
    velocity = account_velocity(txns).drop("accountNumber", "transactionDateTime")
    return distinct_transactions(rows).withColumn("wrong_cvv", mistyped).join(velocity, KEY)


def _standardised(rows: DataFrame, train: DataFrame, features: list[str]) -> DataFrame:
    """Features less their mean in ``train``, divided by its sample deviation."""
    means = train.agg(*[F.avg(c) for c in features]).first()
    centred = rows.withColumns({c: F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(features, means, strict=True)})
    return models.scale_features(centred, features, models.feature_scales(train, features))


def behaviour_workflow(txns: DataFrame, test_from: datetime.date) -> DataFrame:
    """Metrics of a logistic model with and without behaviour features, on all later transactions.

    Training takes all earlier fraud and as many valid transactions; the test
    keeps the imbalance of real traffic.
    """
    rows = reliable_checkpoint(with_behaviour(txns))
    later = F.col("transactionDateTime") >= F.lit(test_from).cast("timestamp_ntz")
    earlier = rows.filter(~later)
    train = reliable_checkpoint(earlier.filter(undersample_mask(earlier.select(KEY, LABEL))))
    size = train.count()
    results = []
    for name, features in (("raw", FEATURES), ("behaviour", [*FEATURES, *BEHAVIOUR])):
        fitted = models.fit_logistic(_standardised(train, train, features), features, l2_penalty=1.0, standardization=False)
        scored = models.score_logistic(_standardised(rows.filter(later), train, features), models.logistic_terms(fitted, features))
        results.append(ranking_metrics(scored).select(F.lit(name).alias("feature_set"), F.lit(size).cast("bigint").alias("train_rows"), "test_rows", "test_fraud", "roc_auc", F.col("recall_at_top").alias("recall_at_1pct")))
    return results[0].unionByName(results[1])


def behaviour_workflow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud models of the first nine months of 2016, compared on the last three."""
    return behaviour_workflow(read_card_txns(spark, folder), datetime.date(2016, 10, 1))


# ------------------------------------------------------------- size of a forest


def _accuracy(model: RandomForestClassificationModel, rows: DataFrame) -> float | None:
    hits = F.avg((F.col("prediction") == F.col(LABEL)).cast("double"))
    return models.score_classifier(model, rows).agg(hits).first()[0]


def tune_forest(txns: DataFrame, output: str, parallelism: int = 4) -> DataFrame:
    """Cross-validated accuracy of forests of several sizes; the best is refitted and saved.

    One row for each number and depth of trees.  The chosen forest, fitted on
    all training rows, is saved in the folder ``output``; load it with
    ``RandomForestClassificationModel.load``.  Fits of different sizes and
    folds run side by side.
    """
    split = balanced_split(txns)
    train = reliable_checkpoint(part(split, "train").withColumn("fold", hash_bucket("fold", KEY, FOLDS)))
    test = part(split, "test")
    folds = [r["fold"] for r in train.select("fold").distinct().orderBy("fold").collect()]
    sizes = list(itertools.product(TREES, DEPTHS))

    def fit(rows: DataFrame, trees: int, depth: int) -> RandomForestClassificationModel:
        return models.fit_forest(rows, num_trees=trees, max_depth=depth, max_bins=32, feature_subset="sqrt", seed=42)

    def fold_accuracy(job: tuple[tuple[int, int], int]) -> float:
        (trees, depth), fold = job
        return _accuracy(fit(train.filter(F.col("fold") != fold), trees, depth), train.filter(F.col("fold") == fold))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = list(pool.map(fold_accuracy, itertools.product(sizes, folds)))
    means = [sum(found[i * len(folds) : (i + 1) * len(folds)]) / len(folds) for i in range(len(sizes))]
    best = max(range(len(sizes)), key=lambda i: (means[i], -i))  # sizes go from fewer to more trees, then by depth
    model = fit(train, *sizes[best])
    model.save(output)
    counts = (train.count(), test.count())
    rows = [(*size, *counts, means[i], i == best, _accuracy(model, test) if i == best else None) for i, size in enumerate(sizes)]
    return txns.sparkSession.createDataFrame(rows, "num_trees int, max_depth int, train_rows long, test_rows long, cv_accuracy double, chosen boolean, test_accuracy double")


def tune_forest_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Forest sizes by cross-validated accuracy; saves the best forest in ``output`` or a fresh scratch folder."""
    return tune_forest(read_card_txns(spark, folder), output or scratch_path(spark, "tuned_forest"))
