"""Model fitting and scoring on MLlib: logistic regression, forests, k-means.

Fitting is MLlib's distributed training (gradient aggregation for logistic
regression, histogram aggregation for trees, Lloyd rounds for k-means).
Scoring of linear models and nearest-centre assignment is done with plain
column expressions over the fitted parameters, which keeps batch and
streaming scoring identical and inside whole-stage code generation.

Before fitting, inputs are laid out deterministically (hash-partitioned and
sorted by key) because tree bootstrap draws and k-means initialisation
depend on partition layout even with a fixed seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.features import FEATURES, KEY, LABEL
from ..functions.ratios import safe_ratio
from ..session import reliable_checkpoint
from .clustering import nearest_center

VECTOR = "features_vec"

# Tree training keeps each row's node id with the data (cacheNodeIds) instead
# of shipping the growing trees every round, and may split this many MB of
# node statistics per pass; deep forests then need fewer passes over the data.
TREE_MEMORY_MB = 1024


def with_vector(df: DataFrame, features: Sequence[str] = FEATURES, output: str = VECTOR) -> DataFrame:
    """Adds the features as an MLlib vector; fails on a null or NaN feature."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(df)


ROWS_PER_TRAINING_PARTITION = 100_000


def deterministic_layout(df: DataFrame, partitions: int | None = None, key: str = KEY) -> DataFrame:
    """Hash-partition on the key and sort within partitions.

    Makes seeded MLlib training repeatable: the same rows land in the same
    partition in the same order on every run.  Without ``partitions`` the
    count follows the data alone, about 100,000 rows per partition, so no
    session setting changes a fitted model.
    """
    if partitions is None:
        partitions = max(1, -(-df.count() // ROWS_PER_TRAINING_PARTITION))
    return df.repartition(partitions, key).sortWithinPartitions(key)


# ---------------------------------------------------------------- logistic


def fit_logistic(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    l2_penalty: float = 0.0,
    standardization: bool = True,
    max_iter: int = 10_000,
    tol: float = 1e-9,
    partitions: int | None = None,
) -> LogisticRegressionModel:
    """Binary logistic regression with intercept.

    ``l2_penalty`` is the weight of ``0.5 * |w|^2`` added to the *summed*
    log-loss (the intercept is not penalised).  MLlib averages the loss, so
    the penalty is passed as ``l2_penalty / n_train``; with
    ``standardization=False`` the penalty applies to raw-unit coefficients.
    Fails if ``max_iter`` rounds do not reach the tolerance.
    """
    data = with_vector(deterministic_layout(train.select(KEY, *features, label), partitions), features)
    reg = 0.0
    if l2_penalty:
        n = data.count()
        reg = l2_penalty / n if n else 0.0
    lr = LogisticRegression(
        featuresCol=VECTOR,
        labelCol=label,
        regParam=reg,
        elasticNetParam=0.0,
        standardization=standardization,
        maxIter=max_iter,
        tol=tol,
        fitIntercept=True,
        family="binomial",
    )
    model = lr.fit(data)
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"logistic regression did not converge in {max_iter} rounds; raise max_iter or tol")
    return model


def logistic_terms(model: LogisticRegressionModel, features: Sequence[str] = FEATURES) -> list[tuple[str, float]]:
    """(term, coefficient) pairs: the intercept, then one per feature."""
    coef = model.coefficients.toArray().tolist()
    return [("intercept", float(model.intercept))] + [(f, float(w)) for f, w in zip(features, coef)]


def linear_probability(terms: Sequence[tuple[str, float]]) -> Column:
    """Sigmoid of the linear predictor of (term, coefficient) pairs, as a column."""
    z = F.lit(0.0)
    for term, w in terms:
        z = z + (F.lit(float(w)) if term == "intercept" else F.lit(float(w)) * F.col(term).cast("double"))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_logistic(
    df: DataFrame, terms: Sequence[tuple[str, float]], threshold: float = 0.5
) -> DataFrame:
    """Adds ``probability`` of fraud and ``prediction`` (1 when probability > threshold)."""
    return df.withColumn("probability", linear_probability(terms)).withColumn(
        "prediction", (F.col("probability") > F.lit(threshold)).cast("int")
    )


# ---------------------------------------------------------------- forests


def fit_forest(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    num_trees: int = 10,
    max_depth: int = 5,
    max_bins: int = 32,
    feature_subset: str = "auto",
    min_instances_per_node: int = 1,
    seed: int = 42,
    partitions: int | None = None,
) -> RandomForestClassificationModel:
    """Seeded bootstrap random forest with Gini impurity."""
    data = with_vector(deterministic_layout(train.select(KEY, *features, label), partitions), features)
    rf = RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy=feature_subset,
        minInstancesPerNode=min_instances_per_node,
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=TREE_MEMORY_MB,
    )
    return rf.fit(data)


def score_classifier(model, df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Adds ``probability`` (of class 1) and ``prediction`` (1 when > 0.5)."""
    scored = model.transform(with_vector(df, features)) if VECTOR not in df.columns else model.transform(df)
    prob = vector_to_array(F.col(model.getProbabilityCol()))[1]
    out = scored.withColumn("_p1", prob).drop(
        model.getProbabilityCol(), model.getRawPredictionCol(), model.getPredictionCol(), VECTOR
    )
    return out.withColumnRenamed("_p1", "probability").withColumn(
        "prediction", (F.col("probability") > F.lit(0.5)).cast("int")
    )


def poisson_one_cdf(terms: int = 16) -> list[float]:
    """Cumulative Poisson(1) probabilities sum_{j<=k} e^-1 / j!, k = 0..terms-1."""
    cdf, p, acc = [], math.exp(-1.0), 0.0
    for k in range(terms):
        acc += p
        cdf.append(acc)
        p /= k + 1
    return cdf


def bag_weights(num_trees: int, seed: int, key: str = KEY) -> Column:
    """Bootstrap multiplicity of a row in each tree's draw, as ``array<double>``.

    Entry t is an inverse-CDF Poisson(1) draw from the uniform
    ``h("bag<seed>_<t>", key) / 2^60``: the number of CDF thresholds at or
    below it.  Poisson(1) multiplicities are the standard distributed
    stand-in for drawing n rows with replacement.
    """
    cdf = F.array(*[F.lit(v) for v in poisson_one_cdf()])
    key_text = F.col(key).cast("string")

    def draw(t: Column) -> Column:
        text = F.concat(F.lit(f"bag{seed}_"), t.cast("string"), F.lit(":"), key_text)
        u = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint").cast("double") / F.lit(float(1 << 60))
        return F.size(F.filter(cdf, lambda c: c <= u)).cast("double")

    return F.transform(F.sequence(F.lit(0), F.lit(num_trees - 1)), draw)


def out_of_bag_accuracy(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    num_trees: int = 80,
    max_depth: int = 30,
    min_instances_per_node: int = 30,
    max_bins: int = 256,
    seed: int = 101,
    parallelism: int = 8,
) -> DataFrame:
    """Out-of-bag accuracy of a bagged forest of full-feature decision trees.

    Each tree's bootstrap draw is a Poisson(1) multiplicity per row, drawn
    from a salted hash of the key, so bag membership is known exactly.  Trees
    are fitted as weighted MLlib decision trees on their own draw (rows of
    weight 0 excluded), several at a time from a thread pool.  A row's
    out-of-bag prediction is the class with the highest mean probability
    over the trees whose draw left it out (ties to 0); rows in every draw
    are skipped.  Returns one row: train_rows, oob_rows, oob_accuracy.
    """
    base = deterministic_layout(train.select(KEY, *features, label))
    weighted = with_vector(base.withColumn("_bag", bag_weights(num_trees, seed)), features)
    weighted = reliable_checkpoint(weighted.select(KEY, label, VECTOR, "_bag"))

    def fit_one(t: int):
        dt = DecisionTreeClassifier(
            featuresCol=VECTOR,
            labelCol=label,
            weightCol="_w",
            maxDepth=max_depth,
            minInstancesPerNode=min_instances_per_node,
            maxBins=max_bins,
            impurity="gini",
            seed=seed + t,
        )
        drawn = weighted.withColumn("_w", F.col("_bag")[t]).filter(F.col("_w") > 0)
        return dt.fit(drawn)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        trees = list(pool.map(fit_one, range(num_trees)))
    scored = weighted
    for t, tree in enumerate(trees):
        tree = tree.copy()
        tree.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_prob")
        scored = tree.transform(scored).withColumn(f"_p{t}", vector_to_array(F.col("_prob"))[1]).drop("_prob")
    left_out = [F.col("_bag")[t] == 0 for t in range(num_trees)]
    out_sum = sum((F.when(o, F.col(f"_p{t}")).otherwise(0.0) for t, o in enumerate(left_out)), F.lit(0.0))
    out_n = sum((F.when(o, 1).otherwise(0) for o in left_out), F.lit(0))
    per_row = scored.select(
        F.col(label),
        out_n.alias("_n"),
        F.when(out_n > 0, out_sum / out_n).alias("_p"),
    )
    counted = per_row.agg(
        F.count(F.lit(1)).cast("bigint").alias("train_rows"),
        F.count_if(F.col("_n") > 0).cast("bigint").alias("oob_rows"),
        F.count_if((F.col("_n") > 0) & ((F.col("_p") > 0.5).cast("int") == F.col(label))).alias("_correct"),
    )
    return counted.select(
        "train_rows", "oob_rows", safe_ratio(F.col("_correct"), F.col("oob_rows")).alias("oob_accuracy")
    )


# ---------------------------------------------------------------- k-means


def fit_kmeans(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    k: int = 2,
    seed: int = 0,
    max_iter: int = 20,
    tol: float = 1e-4,
    partitions: int | None = None,
) -> list[list[float]]:
    """k-means (k-means|| start, Lloyd rounds) centres, in MLlib's cluster order."""
    data = with_vector(deterministic_layout(train.select(KEY, *features), partitions), features)
    model = KMeans(featuresCol=VECTOR, k=k, seed=seed, maxIter=max_iter, tol=tol).fit(data)
    return [c.tolist() for c in model.clusterCenters()]


def kmeans_centers_table(
    train: DataFrame, features: Sequence[str], centers: Sequence[Sequence[float]]
) -> DataFrame:
    """cluster, center (array<double>) and size (train rows nearest to it)."""
    idx, _ = nearest_center(features, centers)
    sizes = train.groupBy(idx.alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    spark = train.sparkSession
    table = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centers)], "cluster int, center array<double>"
    )
    return table.join(F.broadcast(sizes), "cluster", "left").select(
        "cluster", "center", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size")
    )


def feature_scales(train: DataFrame, features: Sequence[str]) -> list[float]:
    """Sample standard deviation of each feature over ``train`` (1.0 where it is 0 or undefined)."""
    row = train.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(features)]).collect()[0]
    scales = []
    for i in range(len(features)):
        s = row[f"_s{i}"]
        scales.append(float(s) if s is not None and s > 0 and not math.isnan(s) else 1.0)
    return scales


def scale_features(df: DataFrame, features: Sequence[str], scales: Sequence[float]) -> DataFrame:
    """Divides each feature column by its scale, in place (as double)."""
    return df.withColumns({c: F.col(c).cast("double") / F.lit(s) for c, s in zip(features, scales)})
