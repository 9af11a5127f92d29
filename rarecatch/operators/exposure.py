"""Merchants where cards may have been stolen.

For each visit to a merchant the question is when the account next saw fraud
at another merchant.  It is enough to know the next fraud, and the next one
elsewhere than that: one of the two is the answer, whatever merchant was
visited.  So no visit is ever paired with more than one fraud.

An account may hold a large share of all transactions.  Its days are searched
one by one, and what the days after hold is handed down as one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import KEY, LABEL
from ..functions.ratios import safe_ratio
from ..functions.times import DAY, merchant_key, microseconds
from ..session import reliable_checkpoint
from .transactions import distinct_transactions

NEXT = ["us", "low", "elsewhere"]  # time and merchant of a fraud, and time of the next one at another merchant


def _with_elsewhere(frauds: DataFrame, *parts: str) -> DataFrame:
    """Fills ``elsewhere`` from later rows of the same part.

    ``low`` and ``high`` are the first and last name among merchants with
    fraud at that time.  Rows of one merchant in a row all wait for the next
    row of another.
    """
    backwards = Window.partitionBy(*parts).orderBy(F.col("us").desc())
    later = F.lag(F.struct("us", "low", "high")).over(backwards)
    changes = (later["low"] != F.col("low")) | (later["high"] != F.col("low"))
    frauds = frauds.withColumn("_change", F.coalesce("elsewhere", F.when(changes, later["us"])))
    known = F.last("_change", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    return frauds.withColumn("elsewhere", known).drop("_change")


def _next_away(fraud: Column, merchant: Column) -> Column:
    """Time of the first fraud, from this one on, that was not at the merchant."""
    return F.when(fraud["low"] != merchant, fraud["us"]).otherwise(fraud["elsewhere"])


def common_purchase_points(txns: DataFrame, within_days: int = 30) -> DataFrame:
    """How many accounts bought at each merchant, and how many saw fraud elsewhere soon after.

    ``lift`` compares a merchant's share of compromised accounts with that of
    all merchants.  Transactions without a merchant, label, account or time
    play no part.  Repeated deliveries count once.
    """
    rows = txns.select(KEY, F.col("accountNumber").alias("account"), merchant_key().alias("merchant"), microseconds("transactionDateTime").alias("us"), F.col(LABEL).alias("fraud"))
    rows = distinct_transactions(rows.dropna()).withColumn("day", F.floor(F.col("us") / DAY))

    points = rows.filter("fraud").groupBy("account", "day", "us").agg(F.min("merchant").alias("low"), F.max("merchant").alias("high"))
    points = _with_elsewhere(points.withColumn("elsewhere", F.when(F.col("low") != F.col("high"), F.col("us"))), "account", "day")
    firsts = points.groupBy("account", "day").agg(F.min_by(F.struct("us", "low", "high", "elsewhere"), "us").alias("first")).select("account", "day", "first.*")
    firsts = _with_elsewhere(firsts, "account").withColumn("last_day", F.lag("day").over(Window.partitionBy("account").orderBy("us")))
    # A day's first fraud is the next one for the days before it, back to the last day with fraud.
    yesterday = F.col("day") - 1
    since = F.least(yesterday, F.greatest(F.col("day") - within_days, "last_day"))
    firsts = firsts.select("account", F.explode(F.sequence(since, yesterday)).alias("day"), F.struct(*NEXT).alias("later"))

    visits = rows.filter("not fraud").select("account", "day", "us", "merchant")
    points = points.select("account", "day", "us", F.struct(*NEXT).alias("point"))
    both = visits.unionByName(points, allowMissingColumns=True).unionByName(firsts, allowMissingColumns=True)
    day = Window.partitionBy("account", "day").orderBy(F.col("us").desc())
    today = F.last("point", ignorenulls=True).over(day.rangeBetween(Window.unboundedPreceding, -1))
    later = F.first("later", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    visits = both.withColumns({"today": today, "later": later}).filter("merchant is not null")
    fraud_at = F.coalesce(_next_away(F.col("today"), F.col("merchant")), _next_away(F.col("later"), F.col("merchant")))
    soon = F.coalesce(fraud_at - F.col("us") <= within_days * DAY, F.lit(False))

    accounts = visits.groupBy("merchant", "account").agg(F.max(soon).alias("compromised"))
    merchants = accounts.groupBy("merchant").agg(F.count("*").alias("exposed_accounts"), F.count_if("compromised").alias("compromised_accounts"))
    # Read for the overall rate and for the result: without the checkpoint, all of the above would run for each.
    merchants = reliable_checkpoint(merchants)
    rate = safe_ratio(F.col("compromised_accounts"), F.col("exposed_accounts"))
    overall = merchants.agg(safe_ratio(F.sum("compromised_accounts"), F.sum("exposed_accounts")).alias("rate")).scalar()
    return merchants.withColumn("compromised_rate", rate).withColumn("lift", safe_ratio(F.col("compromised_rate"), overall))
