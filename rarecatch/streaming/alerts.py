"""Fraud alerts from two feeds: transactions as they arrive, and scores as models give them.

Either side may come first, by days.  The join keeps both in its state until
they meet, without a time limit; use the RocksDB state store for large feeds.
Each micro-batch picks the earliest flag of every transaction that it joined, and
appends the alerts that no micro-batch before has raised to a versioned table, so
that later flags and repeated deliveries stay silent.  Of the earlier alerts it
reads the keys only, which are far fewer than the rows in the join's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.features import KEY
from ..sources import versioned

CLASSIFIERS = ("lr_plain", "forest_small")
COMPACT_AFTER = 64  # segments of the stored alerts

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField("accountNumber", T.LongType()),
        T.StructField("transactionAmount", T.DoubleType()),
        T.StructField("merchantName", T.StringType()),
        T.StructField("score_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("alerted_at", T.TimestampNTZType()),
    ]
)


def first_flags(met: DataFrame) -> DataFrame:
    """One alert for each transaction in ``met``: that of its earliest flag, missing times and ids last."""
    order = [F.col("scored_at").isNull().alias("_untimed"), "scored_at", F.col("score_id").isNull().alias("_unnamed"), "score_id", "alerted_at"]
    others = [c for c in ALERTS_SCHEMA.names if c not in (KEY, "score_id", "alerted_at")]
    first = met.groupBy(KEY).agg(F.min(F.struct(*order, *others)).alias("_first"))
    return first.select(KEY, "_first.*").select(*ALERTS_SCHEMA.names)


def start_fraud_alerts(
    txns: DataFrame, scores: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, compact_after: int = COMPACT_AFTER
) -> StreamingQuery:
    """Append one alert for each transaction that a classifier flags.

    ``scores`` must arrive in the order of ``scored_at``, then ``score_id``;
    the alert then carries the earliest flag however the feeds are cut into
    micro-batches.  ``alerted_at`` is when both sides were there.  The stored
    alerts are rewritten as one segment once they have ``compact_after``.
    """
    flags = scores.filter(F.col("model_name").isin(*CLASSIFIERS) & (F.col("prediction") == 1)).drop("prediction")
    arrived = txns.select(KEY, "accountNumber", "transactionAmount", "merchantName", "ingestedAt")
    met = arrived.join(flags, KEY).withColumn("alerted_at", F.greatest("scored_at", "ingestedAt"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keep = versioned.segments(spark, output, batch_id)
        raised = versioned.read_version(spark, output, ALERTS_SCHEMA, batch_id)
        alerts = first_flags(batch).join(raised.select(KEY), KEY, "left_anti")
        if len(keep) >= compact_after:
            alerts, keep = alerts.unionByName(raised), []
        versioned.write_version(alerts, output, batch_id + 1, keep=keep)

    writer = met.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def fraud_alerts_result(spark: SparkSession, output: str) -> DataFrame:
    return versioned.read_version(spark, output, ALERTS_SCHEMA)
