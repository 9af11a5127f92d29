"""Readers for delivered files on storage: CSV with a header, and JSON lines.

These read files directly (one row per record).  When delivered lines are
kept in a table instead -- one row per line with its file name and arrival
time -- use :mod:`rarecatch.sources.landing`, which also reports bad lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .landing import parse_value
from .tables import RECORD_FIELDS


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV files with a header row; types are inferred unless ``schema`` is given.

    Quoting follows the usual convention (a doubled quote inside quotes is a
    literal quote); empty fields read as null.  Passing a schema skips the
    extra inference pass over the data.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_jsonl(
    spark: SparkSession, path: str, fields: list[tuple[str, T.DataType]] | None = None
) -> DataFrame:
    """JSON-lines files with a declared schema; numbers may arrive quoted.

    Every field is read as text first and then converted, so ``"0386"``
    becomes 386 in a numeric column and an empty string is null outside text
    columns (it stays empty in text columns).  Values that do not convert are
    null.  Lines that are not JSON objects yield no row.
    """
    fields = fields or RECORD_FIELDS
    text = T.StructType([T.StructField(n, T.StringType()) for n, _ in fields])
    raw = spark.read.schema(text).option("mode", "DROPMALFORMED").json(path)
    return raw.select(*[parse_value(F.col(n), t)[0].cast(t).alias(n) for n, t in fields])
