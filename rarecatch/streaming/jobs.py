"""Running versions of the transaction and score reports on Structured Streaming.

Every job takes a streaming DataFrame (see :mod:`.feeds`), an output folder
and a checkpoint folder, starts the query and returns it.  Progress lives in
the checkpoint, so stopping and restarting a job with the same folders
resumes without losing or double-counting rows.  ``*_result`` functions read
the current result back as a batch DataFrame.

Repeated deliveries of a transaction are removed with a streaming
``dropDuplicates`` on ``txn_id`` without a watermark: a copy is recognised
however late it arrives, at the cost of keeping every seen id in the state
store (use the RocksDB state store provider for large feeds).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.features import FEATURES, FLAGS, KEY, LABEL, NUMERIC_FEATURES, all_present, encode_flags
from ..operators.clustering import nearest_center
from ..operators.ingest import ingest_batch, typed_table
from ..operators.models import score_logistic
from ..operators.transactions import invalid_feature_rows
from .feeds import latest_snapshot, read_appended, start_append, start_snapshots

CLASS_COUNTS_SCHEMA = T.StructType(
    [T.StructField(LABEL, T.IntegerType()), T.StructField("transactions", T.LongType())]
)


def distinct_feed(feed: DataFrame) -> DataFrame:
    """The feed with each txn_id kept once, however late a copy arrives."""
    return feed.dropDuplicates([KEY])


def start_class_counts(feed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running transactions per label (null included), updated every micro-batch."""
    counts = distinct_feed(feed).groupBy(F.col(LABEL).cast("int").alias(LABEL)).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    return start_snapshots(counts, output, checkpoint, trigger)


def class_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return latest_snapshot(spark, output, CLASS_COUNTS_SCHEMA)


def start_describe(
    feed: DataFrame, output: str, checkpoint: str, columns: Sequence[str] = NUMERIC_FEATURES,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running count, mean, sample stddev, min and max of numeric features over distinct transactions."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
        ]
    stats = distinct_feed(feed).agg(*aggs)
    return start_snapshots(stats, output, checkpoint, trigger)


def describe_result(spark: SparkSession, output: str, columns: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    fields = []
    for i in range(len(columns)):
        fields += [
            T.StructField(f"n{i}", T.LongType()), T.StructField(f"m{i}", T.DoubleType()),
            T.StructField(f"s{i}", T.DoubleType()), T.StructField(f"lo{i}", T.DoubleType()),
            T.StructField(f"hi{i}", T.DoubleType()),
        ]
    wide = latest_snapshot(spark, output, T.StructType(fields))
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ])
    return wide.select(F.explode(rows).alias("_r")).select("_r.*")


INVALID_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField("null_columns", T.ArrayType(T.StringType()))]
)


def start_invalid_rows(feed: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Quarantine distinct transactions whose label or a model feature is missing."""
    return start_append(invalid_feature_rows(distinct_feed(feed)), output, checkpoint, trigger)


def invalid_rows_result(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, INVALID_SCHEMA)


def complete_features(feed: DataFrame) -> DataFrame:
    """Distinct transactions with every feature present: txn_id and the 11 features (flags 0/1)."""
    enc = encode_flags(distinct_feed(feed).select(KEY, *FEATURES), FLAGS)
    return enc.filter(all_present(enc, FEATURES))


SCORES_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField("probability", T.DoubleType()),
     T.StructField("prediction", T.IntegerType())]
)


def start_score_logistic(
    feed: DataFrame, terms: Sequence[tuple[str, float]], output: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score each distinct, complete transaction once with fixed logistic terms.

    The fitted coefficients are bound into the plan as literals when the
    query starts, so the model is loaded once, not per batch.
    """
    scored = score_logistic(complete_features(feed), terms).select(KEY, "probability", "prediction")
    return start_append(scored, output, checkpoint, trigger)


def score_logistic_result(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, SCORES_SCHEMA)


CLUSTERS_SCHEMA = T.StructType([T.StructField(KEY, T.LongType()), T.StructField("cluster", T.IntegerType())])


def start_kmeans_assign(
    feed: DataFrame, centers: Sequence[Sequence[float]], output: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Assign each distinct, complete transaction to its nearest fixed centre."""
    idx, _ = nearest_center(FEATURES, centers)
    assigned = complete_features(feed).select(KEY, idx.alias("cluster"))
    return start_append(assigned, output, checkpoint, trigger)


def kmeans_assign_result(spark: SparkSession, output: str) -> DataFrame:
    return read_appended(spark, output, CLUSTERS_SCHEMA)


# ------------------------------------------------------------- rescoring


OUTCOMES_SCHEMA = T.StructType(
    [T.StructField("model_name", T.StringType()), T.StructField(KEY, T.LongType()),
     T.StructField("scored_at", T.TimestampNTZType()), T.StructField("score_id", T.LongType()),
     T.StructField("prediction", T.IntegerType()), T.StructField(LABEL, T.IntegerType())]
)


def start_model_confusion(
    scores: DataFrame, labels: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Collect the labelled outcome of every arriving score.

    ``scores`` is the streaming score feed, ``labels`` a static DataFrame of
    (txn_id, isFraud 0/1) with one row per transaction.  A micro-batch only
    appends its own outcomes, so its cost does not grow with the job's life.
    Which scoring of a pair counts is decided when the result is read.
    """
    outcomes = scores.filter(F.col("prediction").isNotNull()).join(labels.select(KEY, LABEL), KEY, "inner")
    return start_append(outcomes.select(*OUTCOMES_SCHEMA.names), output, checkpoint, trigger)


def model_confusion_result(spark: SparkSession, output: str) -> DataFrame:
    """Confusion counts per model over the latest scoring of each (model, transaction) pair."""
    latest = F.max(F.struct("scored_at", "score_id", "prediction", LABEL)).alias("_last")
    pairs = read_appended(spark, output, OUTCOMES_SCHEMA).groupBy("model_name", KEY).agg(latest)
    predicted, fraud = F.col("_last.prediction") == 1, F.col(f"_last.{LABEL}") == 1
    return pairs.groupBy("model_name").agg(
        F.count_if(predicted & fraud).alias("tp"), F.count_if(~predicted & ~fraud).alias("tn"),
        F.count_if(predicted & ~fraud).alias("fp"), F.count_if(~predicted & fraud).alias("fn"),
    )


# ------------------------------------------------------------- landing


def start_ingest_landing(
    lines: DataFrame, table_root: str, quarantine_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse arriving landing lines into the typed table and quarantine.

    Each micro-batch is merged by txn_id into version ``batch_id + 1`` of the
    typed table; a replayed batch rewrites the same version from the same
    base, so restarts neither lose nor double records.  All lines of a file
    must arrive in the same micro-batch (a file's header travels with it).
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, table_root, quarantine_root, version=batch_id + 1)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingest_landing_result(spark: SparkSession, table_root: str) -> DataFrame:
    return typed_table(spark, table_root)
