"""Exact ranks over a whole table, and the ranking metrics that follow from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import KEY, LABEL
from ..session import reliable_checkpoint

_PLACE_BITS = 33  # monotonically_increasing_id counts rows of a partition in its low bits


def with_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with each row's place, from 1, in the given order.

    The rows are cut into sorted ranges, and each range starts where the row
    counts of those before it end.  No task sees more than its range.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    ranges = reliable_checkpoint(ranges.withColumn("_range", F.shiftright("_id", _PLACE_BITS)))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_range", before.alias("_before"))  # one row a partition
    place = F.col("_id").bitwiseAND((1 << _PLACE_BITS) - 1)
    return ranges.join(F.broadcast(starts), "_range").withColumn(name, F.col("_before") + place + 1).drop("_id", "_range", "_before")


def ranking_metrics(scored: DataFrame, score: str = "probability", label: str = LABEL, key: str = KEY, top_percent: int = 1) -> DataFrame:
    """``(test_rows, test_fraud, roc_auc, recall_at_top)`` of scored rows with a 0/1 label.

    ``roc_auc`` is the share of pairs of a fraud and a valid row in which the
    fraud has the higher score, ties counted half.  It follows from the mean
    rank of each score.  ``recall_at_top`` is the share of fraud among the
    likeliest ``top_percent`` of all rows, rounded up; of equal scores the
    lower key comes first.  Both are null if one class is missing.
    """
    ranked = with_rank(scored.select(key, label, score), F.col(score).desc(), F.col(key))
    total = ranked.agg(F.count("*").alias("n")).scalar()
    found = F.count_if((F.col(label) == 1) & ((F.col("rank") - 1) * 100 < total * top_percent))
    by_score = ranked.groupBy(score).agg(F.count("*").alias("n"), F.sum(label).alias("fraud"), F.min("rank").alias("first"), F.max("rank").alias("last"), found.alias("found"))
    # The sum of ranks counts, for every fraud, all rows above it.
    above = F.sum(F.col("fraud") * ((F.col("first") + F.col("last")) / 2))
    sums = by_score.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("test_rows"), F.coalesce(F.sum("fraud"), F.lit(0)).alias("test_fraud"), above.alias("above"), F.sum("found").alias("found"))
    fraud, valid = F.col("test_fraud"), F.col("test_rows") - F.col("test_fraud")
    both = (fraud > 0) & (valid > 0)
    return sums.select(
        "test_rows",
        "test_fraud",
        F.when(both, 1 - (F.col("above") - fraud * (fraud + 1) / 2) / (fraud * valid)).alias("roc_auc"),
        F.when(both, F.col("found") / fraud).alias("recall_at_top"),
    )
