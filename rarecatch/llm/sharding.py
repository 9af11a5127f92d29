"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, so that equal texts stay next to
each other.  A sample in which every record counts by its size gives the
boundaries that cut this order into ranges of about equal bytes.  A range that
still got too much, because one text has very many copies, is subdivided by
record id.  Running totals over ranges and inside each range then tell every
record's exact place, and with it the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarecatch.llm.slots import with_scalar
from rarecatch.session import reliable_checkpoint

SHARDS = 16
RANGES = 256  # each is sorted by one task
DRAWS_PER_RANGE = 100
OVERFULL = 2  # times the mean size of a range


def shards_by_size(documents: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text", ranges: int = RANGES) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` of every document.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    Shards differ in size by little more than one record; ``slot`` numbers the
    records of a shard from 0 without gaps.  Ids are whole numbers; rows that
    are equal in id and text are placed in any order.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    records = documents.select(
        F.col(id_column).cast("long").alias("id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")
    )
    records = reliable_checkpoint(records)
    total = records.agg(F.coalesce(F.sum("size"), F.lit(1)).alias("total")).first()["total"]

    chance = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    draws = F.floor(F.col("size") * (ranges * DRAWS_PER_RANGE / total) + chance).cast("int")
    drawn = records.where(draws > 0).select(F.explode(F.array_repeat("key", draws)).alias("key"))
    splitters = drawn.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10 * ranges)).scalar()
    ranged = with_scalar(records, splitters, "range", lambda ends: F.greatest(F.size(F.filter(ends, lambda splitter: splitter <= F.col("key"))), F.lit(0)))

    # At most ``ranges`` rows, and at most as many parts again.
    parts = ranged.groupBy("range").agg(F.ceil(F.sum("size") / (OVERFULL * total / ranges)).alias("parts"))
    ranged = ranged.join(F.broadcast(parts), "range").withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), "parts")).drop("parts")
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = ranged.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    cells = cells.select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))

    inside = Window.partitionBy("range", "part").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.withColumns({"upto": F.sum("size").over(inside), "nth": F.count("*").over(inside)}).join(F.broadcast(cells), ["range", "part"])
    shard = F.floor((F.col("bytes_before") + F.col("upto") - F.col("size")) * shards / total).cast("int")
    placed = reliable_checkpoint(placed.select("id", "size", "text_crc32", shard.alias("shard"), (F.col("rows_before") + F.col("nth")).alias("place")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(documents: DataFrame, placed: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the documents as Parquet, one folder for each shard; ``path`` must not exist yet."""
    documents.join(placed.select(id_column, "shard"), id_column).write.partitionBy("shard").parquet(path)
