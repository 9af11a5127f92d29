"""Purchases that were reversed or charged twice.

A reversal undoes the latest alike purchase that is still open, as the closing
bracket of a pair does with the opening one.  Brackets can be paired without
going through them one by one: count up at each purchase and down at each
reversal.  A purchase and the reversal that undoes it then meet at the same
count, with no other event of that count between them.

Groups of alike transactions are mostly small, so one task pairs a whole group.
One account, even one pair of account and merchant, may still hold a large share
of all transactions.  The counts of such large groups are kept by day: each
day's rows are counted by themselves, and the totals of the days before, one row
a day, are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import KEY
from ..functions.times import MINUTE, merchant_key, microseconds
from .transactions import distinct_transactions

ALIKE = ["accountNumber", "transactionAmount", "merchant"]
AT = "transactionDateTime"
EARLIER = (Window.unboundedPreceding, -1)
UNTIL_NOW = (Window.unboundedPreceding, 0)
LARGE_GROUP = 100_000  # alike transactions, too many to pair in one task


def _step() -> Column:
    return F.when(F.col("opens"), 1).otherwise(-1)


def _purchase() -> Column:
    return F.when(F.col("opens") & ~F.col("asks"), F.struct(AT, KEY))


def _large_groups(rows: DataFrame, group: Column, large_group: int) -> list[int]:
    """Values of ``group`` that more than ``large_group`` rows have, at most 1000 of them.

    Their sizes are estimated in one pass over the rows, without a shuffle.
    """
    largest = rows.select(group.alias("alike")).agg(F.expr("approx_top_k(alike, 1000)")).first()[0]
    return [found["item"] for found in largest or [] if found["count"] > large_group]


def _at_levels(counted: DataFrame) -> DataFrame:
    """Each event at its count; a purchase also asks what is open just below it."""
    here = F.struct(F.when(F.col("opens"), F.col("count")).otherwise(F.col("count") + 1).alias("level"), F.lit(False).alias("asks"))
    below = F.when(F.col("opens"), F.struct((F.col("count") - 1).alias("level"), F.lit(True).alias("asks")))
    return counted.select("*", F.inline(F.array_compact(F.array(here, below))))


def _paired_by_group(rows: DataFrame) -> DataFrame:
    """Events with their ``original`` purchase.  All windows share the shuffle of the first one."""
    group = [*ALIKE, "alone"]
    order = Window.partitionBy(*group).orderBy(AT, KEY)
    size = F.count("*").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    counted = rows.withColumns({"count": F.sum(_step()).over(order.rowsBetween(*UNTIL_NOW)), "size": size})
    events = _at_levels(counted.filter((F.col("size") > 1) | ~F.col("opens")))
    order = Window.partitionBy(*group, "level").orderBy(AT, KEY)
    return events.withColumn("original", F.last(_purchase(), ignorenulls=True).over(order.rowsBetween(*EARLIER)))


def _paired_by_day(rows: DataFrame) -> DataFrame:
    """The same for groups of any size; no task needs more than a day of one."""
    rows = rows.withColumn("day", F.to_date(AT))
    order = Window.partitionBy(*ALIKE, "day").orderBy(AT, KEY)
    counted = rows.withColumn("count", F.sum(_step()).over(order.rowsBetween(*UNTIL_NOW)))
    days = counted.groupBy(*ALIKE, "day").agg(F.sum(_step()).alias("step"))
    days = days.select(*ALIKE, "day", F.coalesce(F.sum("step").over(Window.partitionBy(*ALIKE).orderBy("day").rowsBetween(*EARLIER)), F.lit(0)).alias("before"))
    events = _at_levels(counted.join(days, [*ALIKE, "day"]).withColumn("count", F.col("count") + F.col("before")))

    order = Window.partitionBy(*ALIKE, "level", "day").orderBy(AT, KEY)
    today = events.withColumn("today", F.last(_purchase(), ignorenulls=True).over(order.rowsBetween(*EARLIER)))
    days = events.groupBy(*ALIKE, "level", "day").agg(F.max(_purchase()).alias("purchase"))
    order = Window.partitionBy(*ALIKE, "level").orderBy("day")
    days = days.select(*ALIKE, "level", "day", F.last("purchase", ignorenulls=True).over(order.rowsBetween(*EARLIER)).alias("earlier"))
    return today.join(days, [*ALIKE, "level", "day"]).withColumn("original", F.coalesce("today", "earlier"))


def duplicate_charges(txns: DataFrame, within_minutes: int = 5, large_group: int = LARGE_GROUP) -> DataFrame:
    """One row for each reversal, and for each purchase made again within some minutes.

    Transactions are alike if account, amount and merchant are equal; one that
    lacks any of these is like no other.  ``original_txn_id`` is the purchase
    that a reversal undoes, null if there is none, or the latest alike purchase
    not undone before a repeated one.  Repeated deliveries count once.  Groups
    of more than ``large_group`` alike transactions are spread over tasks by
    day, with the same result.
    """
    kept = ["accountNumber", AT, "transactionAmount"]
    rows = txns.filter(F.col("transactionType").isin("PURCHASE", "REVERSAL"))
    rows = rows.select(KEY, *kept, merchant_key().alias("merchant"), (F.col("transactionType") == "PURCHASE").alias("opens"))
    comparable = F.lit(True)
    for c in [*ALIKE, AT]:
        comparable = comparable & F.col(c).isNotNull()
    group = F.xxhash64(*ALIKE)
    large_groups = _large_groups(rows.filter(comparable), group, large_group)
    large = comparable & group.isin(large_groups)

    rows = distinct_transactions(rows)
    small = rows.filter(~large & (comparable | ~F.col("opens"))).withColumn("alone", F.when(~comparable, F.struct(KEY)))
    paired = _paired_by_group(small).drop("alone", "size")
    if large_groups:
        paired = paired.unionByName(_paired_by_day(rows.filter(large)).select(paired.columns))

    repeated = F.col("asks") & (microseconds(AT) - microseconds(f"original.{AT}") <= within_minutes * MINUTE)
    return paired.filter(repeated | ~F.col("opens")).select(KEY, F.when(F.col("asks"), "repeat").otherwise("reversal").alias("kind"), F.col(f"original.{KEY}").alias("original_txn_id"), *kept)
