"""Streaming sources and exactly-once sinks for the running reports.

Feeds are Parquet folders that receive new files as data arrives; Spark's
file source tracks which files each micro-batch consumed in the query's
checkpoint, so a restarted query resumes where it stopped.

Two sink shapes are used:

* append-only outputs (scores, assignments, quarantined rows) go to Spark's
  Parquet file sink, which commits each micro-batch atomically through its
  own metadata log -- replays never duplicate rows;
* running aggregates are written by ``foreachBatch``, whole, as one version of
  a versioned table per micro-batch.  A version shows once it is committed, a
  replayed micro-batch commits an equal one, and readers open the last version
  only, however long the job has run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources import versioned
from ..sources.tables import CARD_TXNS_SCHEMA, LANDING_LINES_SCHEMA, MODEL_SCORES_SCHEMA


def read_feed(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def transaction_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_feed(spark, folder, CARD_TXNS_SCHEMA, max_files_per_trigger)


def score_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_feed(spark, folder, MODEL_SCORES_SCHEMA, max_files_per_trigger)


def landing_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_feed(spark, folder, LANDING_LINES_SCHEMA, max_files_per_trigger)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_append(df: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rows to a Parquet file sink (exactly-once per micro-batch)."""
    return _start(df.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, trigger)


def start_snapshots(df: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Commit the whole running aggregate after each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, output, batch_id + 1)

    return _start(df.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)


def latest_snapshot(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The last committed snapshot (empty with ``schema`` before the first)."""
    return versioned.read_version(spark, output, schema)


def read_appended(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Committed rows of a file sink (empty with ``schema`` before the first commit)."""
    try:
        return spark.read.schema(schema).parquet(output)
    except AnalysisException:
        return spark.createDataFrame([], schema)
