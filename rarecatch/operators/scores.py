"""Deployed-model scores: current score per transaction and labelled outcomes.

A transaction may be scored several times by one model (rescoring under a
new version, retries).  The current score of a (model, transaction) pair is
its latest successful scoring.  It is picked with an aggregate (``max`` over
a ``(scored_at, score_id, ...)`` struct) rather than a window, so partial
aggregation collapses a pair's rescorings map-side before the shuffle: even
a transaction holding a large share of all score rows reaches the reducer as
one row per map task.  After that the pairs are at most one per (model,
txn), and the join with the deduplicated labels is on ``txn_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.features import KEY, LABEL
from ..functions.ratios import confusion_aggs, metric_columns


SCORE_PAYLOAD = ("score_id", "model_version", "score", "prediction", "scored_at")


def latest_scores(scores: DataFrame, payload: tuple[str, ...] = SCORE_PAYLOAD) -> DataFrame:
    """One row per (model_name, txn_id): the latest scoring with a prediction.

    Ties on ``scored_at`` go to the largest ``score_id``.  ``times_scored``
    counts the pair's successful scorings.  ``payload`` names the columns of
    the chosen row to keep; reports that need fewer pass fewer, so the scan
    and the shuffle carry only those.
    """
    ok = scores.filter(F.col("prediction").isNotNull())
    carried = [c for c in ("model_version", "score", "prediction") if c in payload]
    latest = F.max(F.struct("scored_at", "score_id", *carried)).alias("_last")
    return (
        ok.groupBy(KEY, "model_name")
        .agg(latest, F.count(F.lit(1)).alias("times_scored"))
        .select("model_name", KEY, *[F.col(f"_last.{c}").alias(c) for c in payload], "times_scored")
    )


def transaction_labels(txns: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per txn_id with its 0/1 label (and extra columns), label not null."""
    return (
        txns.select(KEY, LABEL, *extra)
        .dropDuplicates([KEY])
        .filter(F.col(LABEL).isNotNull())
        .withColumn(LABEL, F.col(LABEL).cast("int"))
    )


def labelled_outcomes(
    scores: DataFrame,
    txns: DataFrame,
    extra: tuple[str, ...] = (),
    payload: tuple[str, ...] = SCORE_PAYLOAD,
) -> DataFrame:
    """Current prediction of each (model, transaction) pair beside its label.

    Pairs whose transaction is unknown or unlabelled are dropped.
    """
    return latest_scores(scores, payload).join(transaction_labels(txns, extra), KEY, "inner")


def confusion_by(outcomes: DataFrame, *group: str) -> DataFrame:
    """tp, tn, fp, fn per group (fraud positive; cluster 1 for a clusterer)."""
    return outcomes.groupBy(*group).agg(*confusion_aggs(F.col(LABEL), F.col("prediction")))


def scorecard_by(outcomes: DataFrame, *group: str) -> DataFrame:
    """rows, tp, tn, fp, fn, accuracy, precision, recall, f1 per group."""
    counted = outcomes.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        *confusion_aggs(F.col(LABEL), F.col("prediction")),
    )
    return counted.withColumns(metric_columns())


def metrics_at_thresholds(
    outcomes: DataFrame, thresholds: tuple[float, ...] = tuple(i / 10 for i in range(1, 10))
) -> DataFrame:
    """Confusion counts and precision/recall/f1 per model when flagging at score > t.

    All thresholds are counted in one aggregation pass (no row
    replication); the per-threshold rows are exploded from the tiny result.
    """
    scored = outcomes.filter(F.col("score").isNotNull())
    y, s = F.col(LABEL), F.col("score")
    aggs = []
    for i, t in enumerate(thresholds):
        flagged = s > F.lit(t)
        aggs += [
            F.count_if((y == 1) & flagged).alias(f"_tp{i}"),
            F.count_if((y == 0) & ~flagged).alias(f"_tn{i}"),
            F.count_if((y == 0) & flagged).alias(f"_fp{i}"),
            F.count_if((y == 1) & ~flagged).alias(f"_fn{i}"),
        ]
    per_model = scored.groupBy("model_name").agg(*aggs)
    structs = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"_tp{i}").cast("bigint").alias("tp"),
            F.col(f"_tn{i}").cast("bigint").alias("tn"),
            F.col(f"_fp{i}").cast("bigint").alias("fp"),
            F.col(f"_fn{i}").cast("bigint").alias("fn"),
        )
        for i, t in enumerate(thresholds)
    ]
    return (
        per_model.select("model_name", F.explode(F.array(*structs)).alias("_s"))
        .select("model_name", "_s.*")
        .withColumns(metric_columns(with_accuracy=False))
    )


def cluster_label_readings(outcomes: DataFrame, cluster: str = "prediction") -> DataFrame:
    """Precision/recall/f1 of a clusterer under two readings of its cluster ids.

    ``cluster_1_is_fraud`` flags cluster 1; ``majority`` flags each cluster
    whose majority label is fraud (ties to valid).  Counts are first reduced
    to one row per cluster, so the readings work on a handful of rows.
    """
    per_cluster = outcomes.groupBy(cluster).agg(
        F.count_if(F.col(LABEL) == 0).alias("n0"),
        F.count_if(F.col(LABEL) == 1).alias("n1"),
    )
    readings = {
        "cluster_1_is_fraud": F.col(cluster) == 1,
        "majority": F.col("n1") > F.col("n0"),
    }
    parts = []
    for name, flagged in readings.items():
        parts.append(
            per_cluster.agg(
                F.lit(name).alias("reading"),
                F.coalesce(F.sum(F.when(flagged, F.col("n1")).otherwise(0)), F.lit(0)).cast("bigint").alias("tp"),
                F.coalesce(F.sum(F.when(~flagged, F.col("n0")).otherwise(0)), F.lit(0)).cast("bigint").alias("tn"),
                F.coalesce(F.sum(F.when(flagged, F.col("n0")).otherwise(0)), F.lit(0)).cast("bigint").alias("fp"),
                F.coalesce(F.sum(F.when(~flagged, F.col("n1")).otherwise(0)), F.lit(0)).cast("bigint").alias("fn"),
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.withColumns(metric_columns(with_accuracy=False))


def unmatched_scores(scores: DataFrame, txns: DataFrame) -> DataFrame:
    """Score rows whose txn_id is in no transaction row (anti join).

    Transaction ids are made distinct first, so repeated deliveries of one
    transaction are combined map-side instead of all reaching one task.
    """
    return scores.join(txns.select(KEY).distinct(), KEY, "left_anti").select(
        "score_id", KEY, "model_name", "scored_at"
    )


def score_calibration(outcomes: DataFrame, bins: int = 10) -> DataFrame:
    """Per model and score bin: rows, mean score and observed fraud rate.

    Bin b holds scores in [b/bins, (b+1)/bins), with a score of exactly 1 in
    the top bin.  Scores outside [0, 1] or null are left out.
    """
    scored = outcomes.filter(F.col("score").between(0.0, 1.0))
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return (
        scored.groupBy("model_name", b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("score").alias("mean_score"),
            F.avg(F.col(LABEL).cast("double")).alias("fraud_rate"),
        )
        .withColumn("bin_low", F.col("bin") / F.lit(float(bins)))
        .select("model_name", "bin", "bin_low", "rows", "mean_score", "fraud_rate")
    )
