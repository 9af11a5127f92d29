"""Reports on the scores deployed models gave to transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import FEATURES, FLAGS, KEY, LABEL, all_present, encode_flags
from ..operators import scores as ops
from ..operators.clustering import mean_silhouette
from ..operators.transactions import distinct_transactions
from ..sources.tables import read_card_txns, read_model_scores
from .expected_sql import DISTINCT_TXNS, confusion_sql, current_pairs_sql, metrics_sql, present_sql

CLUSTERER = "kmeans_k2"


def _outcomes(
    spark: SparkSession, folder: str, extra: tuple[str, ...] = (), payload: tuple[str, ...] = ("prediction",)
) -> DataFrame:
    return ops.labelled_outcomes(
        read_model_scores(spark, folder), read_card_txns(spark, folder), extra, payload
    )


def latest_model_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current (latest successful) score of each transaction under each model."""
    return ops.latest_scores(read_model_scores(spark, folder))


def confusion_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """tp, tn, fp, fn of each model's current predictions against the label."""
    return ops.confusion_by(_outcomes(spark, folder), "model_name")


def accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pairs and share of correct current predictions per model."""
    return ops.scorecard_by(_outcomes(spark, folder), "model_name").select(
        "model_name", "rows", "accuracy"
    )


def precision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of flagged transactions that are fraud, per model."""
    return ops.scorecard_by(_outcomes(spark, folder), "model_name").select("model_name", "precision")


def recall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of fraud transactions each model flags."""
    return ops.scorecard_by(_outcomes(spark, folder), "model_name").select("model_name", "recall")


def model_scorecard_report(spark: SparkSession, folder: str) -> DataFrame:
    """All metrics per (model, version of the current score)."""
    outcomes = _outcomes(spark, folder, payload=("model_version", "prediction"))
    return ops.scorecard_by(outcomes, "model_name", "model_version").select(
        "model_name", "model_version", "rows", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1"
    )


def segment_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """All metrics per (model, card present) segment."""
    return ops.scorecard_by(_outcomes(spark, folder, ("cardPresent",)), "model_name", "cardPresent").select(
        "model_name", "cardPresent", "rows", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1"
    )


def metrics_at_thresholds_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of each classifier when flagging at score > t, t = 0.1..0.9."""
    return ops.metrics_at_thresholds(_outcomes(spark, folder, payload=("score", "prediction")))


def cluster_label_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clusterer quality as a fraud detector under two readings of cluster ids."""
    clusterer = _outcomes(spark, folder).filter(F.col("model_name") == CLUSTERER)
    return ops.cluster_label_readings(clusterer).select(
        "reading", "tp", "tn", "fp", "fn", "precision", "recall", "f1"
    )


def silhouette_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of the clusterer's current assignments over the 11 features."""
    scores = read_model_scores(spark, folder).filter(F.col("model_name") == CLUSTERER)
    current = ops.latest_scores(scores, ("prediction",)).select(KEY, F.col("prediction").alias("cluster"))
    txns = distinct_transactions(read_card_txns(spark, folder).select(KEY, *FEATURES))
    feats = encode_flags(txns, FLAGS)
    feats = feats.filter(all_present(feats, FEATURES))
    joined = current.join(feats, KEY)
    return mean_silhouette(joined, FEATURES, "cluster").select(
        F.col("rows").cast("bigint"), "silhouette"
    )


def filter_outcome_report(spark: SparkSession, folder: str, label: int = 1, prediction: int = 0) -> DataFrame:
    """Current scores with a given label and predicted class (default: missed fraud)."""
    return (
        _outcomes(spark, folder, payload=("score_id", "score", "prediction"))
        .filter((F.col(LABEL) == label) & (F.col("prediction") == prediction))
        .select("model_name", KEY, "score_id", "score", "prediction", LABEL)
    )


def unmatched_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score rows whose transaction is absent from card_txns."""
    return ops.unmatched_scores(read_model_scores(spark, folder), read_card_txns(spark, folder))



def score_calibration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observed fraud rate against mean score in ten score bins, per classifier."""
    return ops.score_calibration(_outcomes(spark, folder, payload=("score", "prediction")))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements of what the reports above return.

LATEST_MODEL_SCORES_SQL = """
    SELECT model_name, txn_id, score_id, model_version, score, prediction, scored_at,
           CAST(count(*) OVER (PARTITION BY model_name, txn_id) AS BIGINT) AS times_scored
    FROM model_scores WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, txn_id ORDER BY scored_at DESC, score_id DESC) = 1
"""

CONFUSION_COUNTS_SQL = f"SELECT model_name, {confusion_sql()} FROM ({current_pairs_sql()}) GROUP BY model_name"

_SCORECARD = f"""
    SELECT {{keys}}, rows, tp, tn, fp, fn, {metrics_sql()}
    FROM (SELECT {{keys}}, CAST(count(*) AS BIGINT) AS rows, {confusion_sql()}
          FROM ({{pairs}}) GROUP BY {{keys}})
"""

ACCURACY_SQL = f"""
    SELECT model_name, rows, accuracy FROM ({_SCORECARD.format(keys='model_name', pairs=current_pairs_sql())})
"""

PRECISION_SQL = f"SELECT model_name, precision FROM ({_SCORECARD.format(keys='model_name', pairs=current_pairs_sql())})"

RECALL_SQL = f"SELECT model_name, recall FROM ({_SCORECARD.format(keys='model_name', pairs=current_pairs_sql())})"

MODEL_SCORECARD_SQL = _SCORECARD.format(keys="model_name, model_version", pairs=current_pairs_sql())

SEGMENT_METRICS_SQL = _SCORECARD.format(
    keys="model_name, cardPresent", pairs=current_pairs_sql(", t.cardPresent AS cardPresent")
)

METRICS_AT_THRESHOLDS_SQL = f"""
    SELECT model_name, threshold, tp, tn, fp, fn, {metrics_sql(with_accuracy=False)}
    FROM (SELECT model_name, threshold,
                 CAST(count_if(isFraud = 1 AND score > threshold) AS BIGINT) AS tp,
                 CAST(count_if(isFraud = 0 AND NOT score > threshold) AS BIGINT) AS tn,
                 CAST(count_if(isFraud = 0 AND score > threshold) AS BIGINT) AS fp,
                 CAST(count_if(isFraud = 1 AND NOT score > threshold) AS BIGINT) AS fn
          FROM ({current_pairs_sql()}) p,
               (SELECT CAST(i AS DOUBLE) / 10 AS threshold FROM range(1, 10) r(i)) th
          WHERE score IS NOT NULL
          GROUP BY model_name, threshold)
"""

CLUSTER_LABEL_METRICS_SQL = f"""
    WITH p AS (SELECT * FROM ({current_pairs_sql()}) WHERE model_name = 'kmeans_k2'),
    c AS (SELECT prediction AS cluster, count_if(isFraud = 0) AS n0, count_if(isFraud = 1) AS n1 FROM p GROUP BY 1),
    r AS (SELECT 'cluster_1_is_fraud' AS reading, cluster = 1 AS flagged, n0, n1 FROM c
          UNION ALL SELECT 'majority', n1 > n0, n0, n1 FROM c)
    SELECT reading, tp, tn, fp, fn, {metrics_sql(with_accuracy=False)}
    FROM (SELECT reading,
                 CAST(coalesce(sum(CASE WHEN flagged THEN n1 ELSE 0 END), 0) AS BIGINT) AS tp,
                 CAST(coalesce(sum(CASE WHEN NOT flagged THEN n0 ELSE 0 END), 0) AS BIGINT) AS tn,
                 CAST(coalesce(sum(CASE WHEN flagged THEN n0 ELSE 0 END), 0) AS BIGINT) AS fp,
                 CAST(coalesce(sum(CASE WHEN NOT flagged THEN n1 ELSE 0 END), 0) AS BIGINT) AS fn
          FROM r GROUP BY reading)
"""

_FEATURE_VALUES = ", ".join(
    f"CAST(CAST({c} AS INTEGER) AS DOUBLE)" if c in FLAGS else f"CAST({c} AS DOUBLE)" for c in FEATURES
)

SILHOUETTE_SQL = f"""
    WITH a AS (
        SELECT s.txn_id, s.prediction AS cluster, [{_FEATURE_VALUES}] AS x
        FROM (SELECT * FROM model_scores WHERE model_name = 'kmeans_k2' AND prediction IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, score_id DESC) = 1) s
        JOIN ({DISTINCT_TXNS}) t ON s.txn_id = t.txn_id
        WHERE {present_sql(FEATURES)}),
    d AS (
        SELECT p.txn_id, p.cluster, q.cluster AS other,
               sum({" + ".join(f"(p.x[{i + 1}] - q.x[{i + 1}]) * (p.x[{i + 1}] - q.x[{i + 1}])" for i in range(len(FEATURES)))}) AS dist,
               count(*) AS n
        FROM a p JOIN a q ON p.txn_id <> q.txn_id
        GROUP BY 1, 2, 3),
    ab AS (
        SELECT a.txn_id,
               max(CASE WHEN d.other = a.cluster THEN d.dist / d.n END) AS a_mean,
               min(CASE WHEN d.other <> a.cluster THEN d.dist / d.n END) AS b_mean
        FROM a LEFT JOIN d ON a.txn_id = d.txn_id GROUP BY a.txn_id)
    SELECT CAST(count(*) AS BIGINT) AS rows,
           avg(CASE WHEN a_mean IS NULL OR greatest(a_mean, b_mean) = 0 THEN 0.0
                    ELSE (b_mean - a_mean) / greatest(a_mean, b_mean) END) AS silhouette
    FROM ab
"""

FILTER_OUTCOME_SQL = f"""
    SELECT model_name, txn_id, score_id, score, prediction, isFraud
    FROM ({current_pairs_sql()}) WHERE isFraud = 1 AND prediction = 0
"""

UNMATCHED_SCORES_SQL = """
    SELECT score_id, txn_id, model_name, scored_at FROM model_scores s
    WHERE NOT EXISTS (SELECT 1 FROM card_txns t WHERE t.txn_id = s.txn_id)
"""

SCORE_CALIBRATION_SQL = f"""
    SELECT model_name, bin, bin / 10.0 AS bin_low, CAST(count(*) AS BIGINT) AS rows,
           avg(score) AS mean_score, avg(CAST(isFraud AS DOUBLE)) AS fraud_rate
    FROM (SELECT *, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin
          FROM ({current_pairs_sql()}) WHERE score BETWEEN 0.0 AND 1.0)
    GROUP BY model_name, bin
"""
