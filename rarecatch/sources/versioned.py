"""A minimal versioned Parquet table: immutable segment folders plus commit markers.

A version is a list of segment folders, which may be buckets of rows.  Writing version N adds one fresh
folder ``<root>/v<N>-<attempt>`` and, only after its data is complete, a
commit marker ``<root>/_commits/v<N>-<attempt>`` naming the version's
segments: either the previous version's segments plus the new one (an
append), or the new one alone (a rewrite).  Readers see the highest committed
version, so a writer that dies half-way leaves nothing visible.  Nothing is
ever overwritten or deleted: replaying version N writes a new attempt, and
because a version's content is a pure function of the previous version and
the batch, any committed attempt of N is as good as another.  This gives
idempotent, resumable upserts on any Hadoop-compatible shared storage
without an external table format.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"
_MARKER_SCHEMA = "version long, folder string, segments array<string>"


def _committed(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_MARKER_SCHEMA).json(os.path.join(root, _COMMITS, "*"))
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str) -> int:
    """Highest committed version under ``root`` (0 when there is none)."""
    marks = _committed(spark, root)
    if marks is None:
        return 0
    return int(marks.agg(F.max("version")).collect()[0][0] or 0)


def segments(spark: SparkSession, root: str, version: int | None = None) -> list[str]:
    """Segment folders of a committed version (default: the latest); empty for version 0."""
    marks = _committed(spark, root)
    v = latest_version(spark, root) if version is None else version
    if marks is None or v == 0:
        return []
    found = marks.filter(F.col("version") == v).orderBy("folder").select("segments").first()
    if found is None:
        raise ValueError(f"version {v} of {root} is not committed")
    return list(found[0])


def read_version(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The given (default: latest committed) version; empty with ``schema`` when none."""
    parts = segments(spark, root, version)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(root, p) for p in parts])


def write_version(df: DataFrame, root: str, version: int, keep: Sequence[str] = (), bucket: str | None = None) -> str:
    """Write ``df`` as a new segment and commit ``version`` = ``keep`` + that segment.

    ``keep`` lists segments of the previous version to carry over (an
    append); leave it empty to make ``df`` the whole version (a rewrite).
    With ``bucket``, the name of an integer column, each of its values gets a
    segment ``<folder>/<bucket>=<value>`` of its own.  Returns the new folder's
    name.
    """
    folder = f"v{version:010d}-{uuid.uuid4().hex[:12]}"
    path = os.path.join(root, folder)
    spark = df.sparkSession
    new = [folder]
    if bucket is None:
        df.write.mode("errorifexists").parquet(path)
    else:
        df.write.mode("errorifexists").partitionBy(bucket).parquet(path)
        written = spark.read.schema(df.schema).parquet(path).select(bucket).distinct().orderBy(bucket)
        new = [f"{folder}/{bucket}={row[0]}" for row in written.collect()]
    marker = spark.createDataFrame([(version, folder, [*keep, *new])], _MARKER_SCHEMA).coalesce(1)
    marker.write.mode("errorifexists").json(os.path.join(root, _COMMITS, folder))
    return folder
