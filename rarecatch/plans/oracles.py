"""Index of the expected-result SQL statements, by report name."""

from __future__ import annotations

from . import account_reports as accounts
from . import landing_reports as landing
from . import sampling_reports as sampling
from . import score_reports as scores
from . import transaction_reports as txns


def oracle_queries() -> dict[str, str]:
    """Report name -> DuckDB SQL over views named after the tables."""
    return {
        "encode_flags": txns.ENCODE_FLAGS_SQL,
        "drop_unused_columns": txns.DROP_UNUSED_COLUMNS_SQL,
        "select_features_label": txns.SELECT_FEATURES_LABEL_SQL,
        "assemble_features": txns.ASSEMBLE_FEATURES_SQL,
        "filter_class": txns.FILTER_CLASS_SQL,
        "head_rows": txns.HEAD_ROWS_SQL,
        "tail_rows": txns.TAIL_ROWS_SQL,
        "column_profile": txns.COLUMN_PROFILE_SQL,
        "describe_columns": txns.DESCRIBE_COLUMNS_SQL,
        "describe_by_class": txns.DESCRIBE_BY_CLASS_SQL,
        "class_counts": txns.CLASS_COUNTS_SQL,
        "table_shape": txns.TABLE_SHAPE_SQL,
        "invalid_feature_rows": txns.INVALID_FEATURE_ROWS_SQL,
        "repeated_transaction_rows": txns.REPEATED_TRANSACTION_ROWS_SQL,
        "sample_exact": sampling.SAMPLE_EXACT_SQL,
        "undersample": sampling.UNDERSAMPLE_SQL,
        "balanced_class_counts": sampling.BALANCED_CLASS_COUNTS_SQL,
        "random_split": sampling.RANDOM_SPLIT_SQL,
        "stratified_split": sampling.STRATIFIED_SPLIT_SQL,
        "split_class_counts": sampling.SPLIT_CLASS_COUNTS_SQL,
        "balanced_train_test": sampling.BALANCED_TRAIN_TEST_SQL,
        "latest_model_scores": scores.LATEST_MODEL_SCORES_SQL,
        "confusion_counts": scores.CONFUSION_COUNTS_SQL,
        "accuracy": scores.ACCURACY_SQL,
        "precision": scores.PRECISION_SQL,
        "recall": scores.RECALL_SQL,
        "model_scorecard": scores.MODEL_SCORECARD_SQL,
        "segment_metrics": scores.SEGMENT_METRICS_SQL,
        "metrics_at_thresholds": scores.METRICS_AT_THRESHOLDS_SQL,
        "cluster_label_metrics": scores.CLUSTER_LABEL_METRICS_SQL,
        "silhouette": scores.SILHOUETTE_SQL,
        "filter_outcome": scores.FILTER_OUTCOME_SQL,
        "unmatched_scores": scores.UNMATCHED_SCORES_SQL,
        "account_velocity": txns.ACCOUNT_VELOCITY_SQL,
        "fraud_rate_by_category": txns.FRAUD_RATE_BY_CATEGORY_SQL,
        "score_calibration": scores.SCORE_CALIBRATION_SQL,
        "common_purchase_points": accounts.COMMON_PURCHASE_POINTS_SQL,
        "feature_drift": accounts.FEATURE_DRIFT_SQL,
        "chargeback_lag": accounts.CHARGEBACK_LAG_SQL,
        "jsonl_scan": landing.JSONL_SCAN_SQL,
        "union_rows": landing.UNION_ROWS_SQL,
        "malformed_landing_lines": landing.MALFORMED_LANDING_LINES_SQL,
        "csv_scan": landing.CSV_SCAN_SQL,
        "ingest_landing_files": landing.INGEST_LANDING_FILES_SQL,
    }
