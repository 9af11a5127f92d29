"""Fraud alerts from two feeds against their definition over the finished tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import duck, folder, rows_of, same_rows
from rarecatch.sources.tables import CARD_TXNS_SCHEMA, MODEL_SCORES_SCHEMA, read_card_txns, read_model_scores
from rarecatch.streaming import alerts, feeds

EXPECTED = """
    SELECT t.txn_id, accountNumber, transactionAmount, merchantName, score_id, model_name, model_version, score,
           greatest(scored_at, ingestedAt) AS alerted_at
    FROM (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingestedAt) = 1) t
    JOIN (SELECT * FROM model_scores WHERE model_name IN ('lr_plain', 'forest_small') AND prediction = 1
          QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY scored_at, score_id) = 1) s USING (txn_id)
"""


def deliver(df, order, cuts, feed_dir, part):
    """Write the rows between two cuts as the feed's next file."""
    low, high = cuts[part], cuts[part + 1]
    df.filter((F.col(order) >= low) & (F.col(order) < high)).coalesce(1).write.mode("append").parquet(feed_dir)


@pytest.mark.parametrize("ahead", ["transactions", "scores"])
def test_alerts_across_stops(spark, ahead):
    """One side runs months ahead of the other, and the job stops twice in between."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    txn_dir, score_dir, out, chk = (os.path.join(root, n) for n in ("txns", "scores", "out", "chk"))
    early, late = ["2000-01-01", "2016-11-01", "2016-12-01", "2100-01-01"], ["2000-01-01", "2016-03-01", "2016-07-01", "2100-01-01"]
    txns, scores = read_card_txns(spark, folder("odd")), read_model_scores(spark, folder("odd"))
    for part in range(3):
        deliver(txns, "ingestedAt", early if ahead == "transactions" else late, txn_dir, part)
        deliver(scores, "scored_at", late if ahead == "transactions" else early, score_dir, part)
        alerts.start_fraud_alerts(feeds.transaction_feed(spark, txn_dir, 1), feeds.score_feed(spark, score_dir, 1), out, chk).awaitTermination()
    found = rows_of(alerts.fraud_alerts_result(spark, out).collect())
    expected = rows_of(duck(folder("odd")).execute(EXPECTED).fetchall())
    assert len(expected) > 0
    assert same_rows(found, expected)


def test_one_alert_from_many_flags(spark):
    """Flags that meet in one micro-batch, and later ones, are settled without a state for each transaction."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    txn_dir, score_dir, out, chk = (os.path.join(root, n) for n in ("txns", "scores", "out", "chk"))

    def rows(schema, found):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in found], schema).coalesce(1)

    def flag(txn, score, day):
        return {"txn_id": txn, "score_id": score, "model_name": "lr_plain", "prediction": 1, "scored_at": datetime(2020, 1, day)}

    deliveries = [
        ([1, 2, 2], [flag(1, 12, 3), flag(1, 11, 3), flag(1, 10, 4), flag(3, 13, 4)]),
        ([1, 3], [flag(1, 14, 5), flag(2, 16, 6), flag(2, 15, 6)]),
        ([2, 3, 4], [flag(3, 17, 7), flag(4, 18, 8)]),
    ]
    for txns, flags in deliveries:
        rows(CARD_TXNS_SCHEMA, [{"txn_id": i, "ingestedAt": datetime(2020, 1, 1)} for i in txns]).write.mode("append").parquet(txn_dir)
        rows(MODEL_SCORES_SCHEMA, flags).write.mode("append").parquet(score_dir)
        query = alerts.start_fraud_alerts(feeds.transaction_feed(spark, txn_dir), feeds.score_feed(spark, score_dir), out, chk, compact_after=2)
        query.awaitTermination()
        assert [x["operatorName"] for x in query.lastProgress["stateOperators"]] == ["symmetricHashJoin"]
    found = alerts.fraud_alerts_result(spark, out).select("txn_id", "score_id").collect()
    assert sorted(map(tuple, found)) == [(1, 11), (2, 15), (3, 13), (4, 18)]
