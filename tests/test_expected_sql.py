"""Reports against their expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import duck, folder, rows_of, same_rows
from rarecatch.plans import account_reports, landing_reports, sampling_reports, score_reports, transaction_reports
from rarecatch.plans.oracles import oracle_queries

REPORTS = {
    "encode_flags": transaction_reports.encode_flags_report,
    "drop_unused_columns": transaction_reports.drop_unused_columns_report,
    "select_features_label": transaction_reports.select_features_label_report,
    "assemble_features": transaction_reports.assemble_features_report,
    "filter_class": transaction_reports.filter_class_report,
    "head_rows": transaction_reports.head_rows_report,
    "tail_rows": transaction_reports.tail_rows_report,
    "column_profile": transaction_reports.column_profile_report,
    "describe_columns": transaction_reports.describe_columns_report,
    "describe_by_class": transaction_reports.describe_by_class_report,
    "class_counts": transaction_reports.class_counts_report,
    "table_shape": transaction_reports.table_shape_report,
    "invalid_feature_rows": transaction_reports.invalid_feature_rows_report,
    "repeated_transaction_rows": transaction_reports.repeated_transaction_rows_report,
    "sample_exact": sampling_reports.sample_exact_report,
    "undersample": sampling_reports.undersample_report,
    "balanced_class_counts": sampling_reports.balanced_class_counts_report,
    "random_split": sampling_reports.random_split_report,
    "stratified_split": sampling_reports.stratified_split_report,
    "split_class_counts": sampling_reports.split_class_counts_report,
    "balanced_train_test": sampling_reports.balanced_train_test_report,
    "latest_model_scores": score_reports.latest_model_scores_report,
    "confusion_counts": score_reports.confusion_counts_report,
    "accuracy": score_reports.accuracy_report,
    "precision": score_reports.precision_report,
    "recall": score_reports.recall_report,
    "model_scorecard": score_reports.model_scorecard_report,
    "segment_metrics": score_reports.segment_metrics_report,
    "metrics_at_thresholds": score_reports.metrics_at_thresholds_report,
    "cluster_label_metrics": score_reports.cluster_label_metrics_report,
    "silhouette": score_reports.silhouette_report,
    "filter_outcome": score_reports.filter_outcome_report,
    "unmatched_scores": score_reports.unmatched_scores_report,
    "account_velocity": transaction_reports.account_velocity_report,
    "fraud_rate_by_category": transaction_reports.fraud_rate_by_category_report,
    "score_calibration": score_reports.score_calibration_report,
    "common_purchase_points": account_reports.common_purchase_points_report,
    "feature_drift": account_reports.feature_drift_report,
    "chargeback_lag": account_reports.chargeback_lag_report,
    "jsonl_scan": landing_reports.jsonl_scan_report,
    "union_rows": landing_reports.union_rows_report,
    "malformed_landing_lines": landing_reports.malformed_landing_lines_report,
    "csv_scan": landing_reports.csv_scan_report,
    "ingest_landing_files": landing_reports.ingest_landing_files_report,
}

ORDERED = {"class_counts", "head_rows", "tail_rows"}


def test_every_expected_statement_has_a_report():
    assert set(oracle_queries()) == set(REPORTS)


@pytest.mark.parametrize("table_folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_expected_sql(spark, name, table_folder):
    path = folder(table_folder)
    got = REPORTS[name](spark, path)
    expected = duck(path).execute(oracle_queries()[name])
    expected_cols = [d[0] for d in expected.description]
    expected_rows = rows_of(expected.fetchall())
    assert got.columns == expected_cols
    got_rows = rows_of(got.collect())
    if name in ORDERED:
        assert got_rows == expected_rows
    else:
        assert same_rows(got_rows, expected_rows)
