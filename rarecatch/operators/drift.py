"""How far features have drifted from a base period: the population stability index.

Bins end at exact tenths of the base values.  A tenth is the value at a given
rank, and finding it needs no sort: the range that holds the rank is cut into
buckets of equal width, the rows of each are counted, and the bucket with the
rank is cut again, until all its rows are equal.  All features and all tenths
share each pass over the data.  Passes are few, as a bucket is some thousand
times narrower than the range before.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import FEATURES, KEY
from ..session import reliable_checkpoint
from .transactions import distinct_transactions

TENTHS = range(1, 10)
BUCKETS = 4096


def feature_values(txns: DataFrame, features: Sequence[str], at: str) -> DataFrame:
    """``(month, feature, value)`` of each distinct transaction; NaN counts as null."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value")) for c in features])
    distinct = distinct_transactions(txns.select(KEY, at, *features))
    return distinct.select(F.to_date(F.date_trunc("month", at)).alias("month"), F.inline(values))


def exact_tenths(values: DataFrame) -> dict[str, list[float]]:
    """For each ``feature`` the distinct values that one to nine tenths of its values do not exceed.

    The smallest such value is taken for each tenth.  ``value`` has no nulls.
    """
    spans = values.groupBy("feature").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
    # (feature, tenth, rank among the rows from low to high, low, high); at most nine a feature
    sought = [(s["feature"], k, -(-k * s["n"] // 10), s["low"], s["high"]) for s in spans for k in TENTHS]
    while any(low < high for *_, low, high in sought):
        ranges = sorted({(feature, low, high) for feature, _, _, low, high in sought if low < high})
        ranges = values.sparkSession.createDataFrame(ranges, "feature string, low double, high double")
        width = F.col("high") / BUCKETS - F.col("low") / BUCKETS  # divided first: a difference may be too large
        bucket = F.least(F.lit(BUCKETS - 1), F.greatest(F.lit(0), F.floor(F.try_divide(F.col("value") - F.col("low"), width))))
        bucket = F.when(F.col("value") == F.col("high"), BUCKETS).otherwise(F.coalesce(bucket, F.lit(0)))
        inside = values.join(F.broadcast(ranges), "feature").filter("value between low and high")
        counts = inside.groupBy("feature", "low", "high", bucket.alias("bucket")).agg(F.count("*").alias("n"), F.min("value").alias("first"), F.max("value").alias("last"))
        upto = F.sum("n").over(Window.partitionBy("feature", "low", "high").orderBy("bucket"))
        counts = reliable_checkpoint(counts.withColumn("upto", upto))
        wanted = values.sparkSession.createDataFrame([s for s in sought if s[3] < s[4]], "feature string, tenth int, rank long, low double, high double")
        hits = counts.join(F.broadcast(wanted), ["feature", "low", "high"]).filter("upto >= rank and upto - n < rank")
        found = [(r["feature"], r["tenth"], r["rank"] - (r["upto"] - r["n"]), r["first"], r["last"]) for r in hits.collect()]
        sought = [s for s in sought if s[3] == s[4]] + found
    return {feature: sorted({low for name, _, _, low, _ in sought if name == feature}) for feature in {s[0] for s in sought}}


def feature_drift(txns: DataFrame, base_end: datetime.date, features: Sequence[str] = FEATURES, at: str = "transactionDateTime") -> DataFrame:
    """``(month, feature, rows, nulls, psi)`` for each month from ``base_end`` on.

    The base are all transactions before ``base_end``, the first day of a
    month.  Shares are smoothed by half a row a bin, and nulls have a bin of
    their own, so the index is finite for any data, also without a base.
    """
    values = reliable_checkpoint(feature_values(txns, features, at))
    in_base = F.col("month") < F.lit(base_end)
    edges = exact_tenths(values.filter(in_base & F.col("value").isNotNull()).select("feature", "value"))
    table = values.sparkSession.createDataFrame([(f, edges.get(f, [])) for f in features], "feature string, edges array<double>")

    number = F.when(F.col("value").isNull(), -1).otherwise(F.size(F.filter("edges", lambda e: e < F.col("value"))))
    binned = values.filter("month is not null").join(F.broadcast(table), "feature")
    counts = reliable_checkpoint(binned.groupBy(F.when(~in_base, F.col("month")).alias("month"), "feature", number.alias("bin")).agg(F.count("*").alias("n")))
    base = counts.filter("month is null").select("feature", "bin", F.col("n").alias("base_n"))
    months = counts.filter("month is not null")
    # From here on there is one row for each month, feature and bin.
    every = months.select("month").distinct().select("month", F.explode(F.array(*map(F.lit, features))).alias("feature"))
    grid = every.join(F.broadcast(table), "feature").select("month", "feature", F.explode(F.sequence(F.lit(-1), F.size("edges"))).alias("bin"))
    grid = grid.join(months, ["month", "feature", "bin"], "left").join(base, ["feature", "bin"], "left").fillna(0, ["n", "base_n"])
    whole = Window.partitionBy("month", "feature")
    p, q = ((F.col(n) + 0.5) / (F.sum(n).over(whole) + 0.5 * F.count("*").over(whole)) for n in ("base_n", "n"))
    grid = grid.withColumn("part", (q - p) * F.ln(q / p))
    return grid.groupBy("month", "feature").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("bin") == -1, F.col("n")).otherwise(0)).alias("nulls"), F.sum("part").alias("psi"))
