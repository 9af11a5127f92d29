"""Turn delivered landing lines into the typed transaction table.

Valid records are merged into the typed table by ``txn_id``: for every id
the record that arrived first (earliest ``received_at``, then smallest
``file_name`` and ``line_no``) wins.  The merge is a hash aggregate taking
the minimum of an (arrival, record) struct, so old and new rows combine
map-side and no per-key sort is needed.  Because the winner is a pure
function of the rows, rerunning a batch or receiving a resent file adds
nothing.

Invalid lines go to a quarantine table (line_id, file_name, line_no,
reason), merged by ``line_id``.
"""

from __future__ import annotations

import os
from collections import Counter

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import versioned
from ..sources.landing import parse_landing
from ..sources.tables import RECORD_COLUMNS, RECORD_SCHEMA

ORDER_COLUMNS = ["_received_at", "_file_name", "_line_no"]

TYPED_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("_received_at", T.TimestampNTZType(), True),
        T.StructField("_file_name", T.StringType(), True),
        T.StructField("_line_no", T.IntegerType(), True),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def typed_candidates(parsed: DataFrame) -> DataFrame:
    """Valid parsed lines in the typed-table layout (with arrival order columns)."""
    return parsed.filter(F.col("reason").isNull()).select(
        *RECORD_COLUMNS,
        F.col("file_name").alias("source_file"),
        F.col("received_at").cast("timestamp_ntz").alias("_received_at"),
        F.col("file_name").alias("_file_name"),
        F.col("line_no").alias("_line_no"),
    )


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def first_arrival(rows: DataFrame) -> DataFrame:
    """One row per txn_id: the earliest-arriving record (received_at, file_name, line_no)."""
    payload = [c for c in TYPED_SCHEMA.names if c not in ("txn_id", *ORDER_COLUMNS)]
    first = F.min(F.struct(*ORDER_COLUMNS, *payload)).alias("_first")
    return rows.select(*TYPED_SCHEMA.names).groupBy("txn_id").agg(first).select(
        "txn_id", *[F.col(f"_first.{c}").alias(c) for c in (*payload, *ORDER_COLUMNS)]
    ).select(*TYPED_SCHEMA.names)


def merge_first_arrival(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per txn_id: the earliest-arriving record among both inputs."""
    return first_arrival(existing.select(*TYPED_SCHEMA.names).unionByName(incoming.select(*TYPED_SCHEMA.names)))


def merge_quarantine(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    return existing.unionByName(incoming).dropDuplicates(["line_id"])


BUCKETS = 64  # of txn_id; a stored table keeps the number it was begun with
BUCKET = "_bucket"
COMPACT_AFTER = 64  # segments of one bucket


def bucket_of(key: str = "txn_id") -> Column:
    """The bucket of the typed table that a transaction belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _bucket_in(segment: str) -> int:
    return int(segment.rpartition("=")[2])


def stored_matches(stored: DataFrame, batch_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``stored`` whose ``key`` occurs in ``batch_keys``; a null key matches a null key."""
    keys = batch_keys.select(F.col(key).alias("_key"))
    return stored.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def ingest_batch(
    lines: DataFrame,
    table_root: str,
    quarantine_root: str,
    version: int | None = None,
    compact_after: int = COMPACT_AFTER,
) -> int:
    """Parse ``lines`` and merge them into the versioned typed and quarantine tables.

    ``version`` is the version to write (default: one past the latest
    committed).  Writing the same version again adds an equivalent attempt,
    which makes replays after a failure exactly-once.  Returns the version.

    The typed table is cut into buckets of txn_id.  A batch's new txn_ids are
    appended to their buckets as further segments.  A bucket is rewritten only
    if a record arrives that precedes one stored in it (and must replace it),
    or to compact it once it has ``compact_after`` segments.
    """
    spark = lines.sparkSession
    table_version = versioned.latest_version(spark, table_root)
    target = (table_version + 1) if version is None else version
    base = target - 1
    parsed = parse_landing(lines).persist(StorageLevel.MEMORY_AND_DISK)
    incoming = first_arrival(typed_candidates(parsed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        q_base = min(base, versioned.latest_version(spark, quarantine_root))
        q_keep = versioned.segments(spark, quarantine_root, q_base)
        old_q = versioned.read_version(spark, quarantine_root, QUARANTINE_SCHEMA, q_base)
        bad = quarantine_rows(parsed).dropDuplicates(["line_id"])
        if len(q_keep) >= compact_after:
            versioned.write_version(merge_quarantine(old_q, bad), quarantine_root, target)
        else:
            seen = stored_matches(old_q.select("line_id"), bad, "line_id")
            fresh_bad = bad.join(seen, "line_id", "left_anti")
            versioned.write_version(fresh_bad, quarantine_root, target, keep=q_keep)

        keep = versioned.segments(spark, table_root, base)
        existing = versioned.read_version(spark, table_root, TYPED_SCHEMA, base)
        stored = existing.select("txn_id", F.struct(*ORDER_COLUMNS).alias("_stored"))
        known = stored_matches(stored, incoming, "txn_id").withColumnRenamed("txn_id", "_key")
        matched = incoming.join(known, F.col("txn_id").eqNullSafe(F.col("_key")), "left").drop("_key").withColumn(BUCKET, bucket_of())
        matched = matched.persist(StorageLevel.MEMORY_AND_DISK)
        earlier = matched.filter(F.col("_stored").isNotNull() & (F.struct(*ORDER_COLUMNS) < F.col("_stored")))
        rewritten = {row[0] for row in earlier.select(BUCKET).distinct().collect()}
        rewritten |= {b for b, n in Counter(map(_bucket_in, keep)).items() if n >= compact_after}
        rows = matched.filter(F.col("_stored").isNull() & ~F.col(BUCKET).isin(*rewritten)).select(*TYPED_SCHEMA.names, BUCKET)
        if rewritten:
            old = [os.path.join(table_root, x) for x in keep if _bucket_in(x) in rewritten]
            whole = spark.read.schema(TYPED_SCHEMA).parquet(*old)
            merged = merge_first_arrival(whole, incoming.filter(bucket_of().isin(*rewritten)))
            rows = rows.unionByName(merged.withColumn(BUCKET, bucket_of()))
        keep = [x for x in keep if _bucket_in(x) not in rewritten]
        versioned.write_version(rows, table_root, target, keep=keep, bucket=BUCKET)
        matched.unpersist()
    finally:
        incoming.unpersist()
        parsed.unpersist()
    return target


def typed_table(spark, table_root: str) -> DataFrame:
    """The latest committed typed table: the 30 record columns and source_file."""
    table = versioned.read_version(spark, table_root, TYPED_SCHEMA)
    return table.select(*RECORD_COLUMNS, "source_file")


def quarantine_table(spark, quarantine_root: str) -> DataFrame:
    return versioned.read_version(spark, quarantine_root, QUARANTINE_SCHEMA)
