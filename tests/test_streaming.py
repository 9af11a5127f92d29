"""Streaming jobs: resuming from a checkpoint and agreement with the batch reports."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import folder, rows_of, same_rows
from rarecatch.operators.scores import transaction_labels
from rarecatch.plans import score_reports, transaction_reports
from rarecatch.sources.tables import read_card_txns, read_model_scores
from rarecatch.streaming import feeds, jobs


def _write_parts(df, arrival, target, parts):
    """Append ``df`` to ``target`` as ``parts`` files, oldest arrivals first."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(arrival)))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(target)


def test_class_counts_resume_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_dir, out, chk = (os.path.join(root, n) for n in ("feed", "out", "chk"))
    txns = read_card_txns(spark, folder("sf0.01"))
    early = txns.filter(F.col("ingestedAt") < "2016-07-01")
    late = txns.filter(F.col("ingestedAt") >= "2016-07-01")
    _write_parts(early, "ingestedAt", feed_dir, 2)
    feed = feeds.transaction_feed(spark, feed_dir, max_files_per_trigger=1)
    jobs.start_class_counts(feed, out, chk).awaitTermination()
    # The job stopped; more files arrive, and the job restarts from its checkpoint.
    _write_parts(late, "ingestedAt", feed_dir, 2)
    jobs.start_class_counts(feeds.transaction_feed(spark, feed_dir, 1), out, chk).awaitTermination()
    got = rows_of(jobs.class_counts_result(spark, out).collect())
    batch = transaction_reports.class_counts_report(spark, folder("sf0.01")).select("isFraud", "transactions")
    assert same_rows(got, rows_of(batch.collect()))


def test_model_confusion_follows_rescoring(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_dir, out, chk = (os.path.join(root, n) for n in ("feed", "out", "chk"))
    _write_parts(read_model_scores(spark, folder("odd")), "scored_at", feed_dir, 3)
    labels = transaction_labels(read_card_txns(spark, folder("odd")))
    jobs.start_model_confusion(feeds.score_feed(spark, feed_dir, 1), labels, out, chk).awaitTermination()
    got = rows_of(jobs.model_confusion_result(spark, out).collect())
    want = rows_of(score_reports.confusion_counts_report(spark, folder("odd")).collect())
    assert same_rows(got, want)


def test_invalid_rows_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_dir, out, chk = (os.path.join(root, n) for n in ("feed", "out", "chk"))
    _write_parts(read_card_txns(spark, folder("odd")), "ingestedAt", feed_dir, 3)
    jobs.start_invalid_rows(feeds.transaction_feed(spark, feed_dir, 1), out, chk).awaitTermination()
    got = rows_of(jobs.invalid_rows_result(spark, out).collect())
    want = rows_of(transaction_reports.invalid_feature_rows_report(spark, folder("odd")).collect())
    assert same_rows(got, want)


def test_landing_stream_equals_batch_ingest(spark):
    from rarecatch.plans.landing_reports import ingest_landing_files_report
    from rarecatch.sources.tables import read_landing_lines

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_dir, table, quarantine, chk = (os.path.join(root, n) for n in ("feed", "t", "q", "chk"))
    lines = read_landing_lines(spark, folder("odd"))
    # Whole files arrive together: cut the feed by arrival time of files.
    files = [r.received_at for r in lines.select("received_at").distinct().orderBy("received_at").collect()]
    for at in files:
        lines.filter(F.col("received_at") == at).coalesce(1).write.mode("append").parquet(feed_dir)
    jobs.start_ingest_landing(feeds.landing_feed(spark, feed_dir, 1), table, quarantine, chk).awaitTermination()
    got = rows_of(jobs.ingest_landing_result(spark, table).collect())
    want = rows_of(ingest_landing_files_report(spark, folder("odd"), os.path.join(root, "batch")).collect())
    assert same_rows(got, want)


def test_scoring_streams_equal_batch_scoring(spark):
    from rarecatch.functions.features import FEATURES
    from rarecatch.operators import models
    from rarecatch.operators.clustering import assign_clusters
    from rarecatch.plans.common import balanced_split, part, transactions

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_dir = os.path.join(root, "feed")
    txns = read_card_txns(spark, folder("odd"))
    split = balanced_split(txns)
    terms = models.logistic_terms(models.fit_logistic(part(split, "train")))
    centers = models.fit_kmeans(part(split, "train"), FEATURES, k=2, seed=0)
    _write_parts(txns, "ingestedAt", feed_dir, 3)
    jobs.start_score_logistic(
        feeds.transaction_feed(spark, feed_dir, 1), terms, os.path.join(root, "s"), os.path.join(root, "cs")
    ).awaitTermination()
    jobs.start_kmeans_assign(
        feeds.transaction_feed(spark, feed_dir, 1), centers, os.path.join(root, "k"), os.path.join(root, "ck")
    ).awaitTermination()
    complete = jobs.complete_features(transactions(spark, folder("odd")))
    want_scores = models.score_logistic(complete, terms).select("txn_id", "probability", "prediction")
    want_clusters = assign_clusters(complete, FEATURES, centers).select("txn_id", "cluster")
    assert same_rows(rows_of(jobs.score_logistic_result(spark, os.path.join(root, "s")).collect()),
                     rows_of(want_scores.collect()))
    assert same_rows(rows_of(jobs.kmeans_assign_result(spark, os.path.join(root, "k")).collect()),
                     rows_of(want_clusters.collect()))


def test_model_confusion_resumes_across_a_stop(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_dir, out, chk = (os.path.join(root, n) for n in ("feed", "out", "chk"))
    scores = read_model_scores(spark, folder("sf0.01"))
    labels = transaction_labels(read_card_txns(spark, folder("sf0.01")))
    cut = "2016-08-01"
    _write_parts(scores.filter(F.col("scored_at") < cut), "scored_at", feed_dir, 2)
    jobs.start_model_confusion(feeds.score_feed(spark, feed_dir, 1), labels, out, chk).awaitTermination()
    # More scores, some of them rescorings of pairs seen before the stop.
    _write_parts(scores.filter(F.col("scored_at") >= cut), "scored_at", feed_dir, 2)
    jobs.start_model_confusion(feeds.score_feed(spark, feed_dir, 1), labels, out, chk).awaitTermination()
    got = rows_of(jobs.model_confusion_result(spark, out).collect())
    want = rows_of(score_reports.confusion_counts_report(spark, folder("sf0.01")).collect())
    assert same_rows(got, want)


def test_running_statistics_equal_those_of_distinct_transactions(spark):
    from rarecatch.functions.features import NUMERIC_FEATURES
    from rarecatch.plans.common import transactions

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_dir, out, chk = (os.path.join(root, n) for n in ("feed", "out", "chk"))
    _write_parts(read_card_txns(spark, folder("odd")), "ingestedAt", feed_dir, 3)
    jobs.start_describe(feeds.transaction_feed(spark, feed_dir, 1), out, chk).awaitTermination()
    got = {r.column_name: tuple(r)[1:] for r in jobs.describe_result(spark, out).collect()}
    rows = transactions(spark, folder("odd"))
    assert set(got) == set(NUMERIC_FEATURES)
    for c in NUMERIC_FEATURES:
        want = rows.agg(F.count(c), F.avg(c), F.stddev_samp(c), F.min(c), F.max(c)).first()
        assert [float(f"{v:.9g}") for v in got[c]] == [float(f"{v:.9g}") for v in want]
