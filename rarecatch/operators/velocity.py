"""Velocity of accounts: what each did in the hour and the day before a transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import KEY
from .transactions import distinct_transactions

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def account_velocity(
    txns: DataFrame, account: str = "accountNumber", at: str = "transactionDateTime", amount: str = "transactionAmount"
) -> DataFrame:
    """Count and amount of the account's transactions in the preceding 1 and 24 hours.

    A transaction exactly 1 or 24 hours earlier counts, one at the same time
    does not.  Repeated deliveries count once.  Transactions without an
    account or a time have no preceding ones.

    An account may hold a large share of all rows, so its history is cut into
    days, each sorted by itself.  A row also goes into the next day, where it
    is only looked back at.
    """
    rows = distinct_transactions(txns.select(KEY, account, at, amount))
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    rows = rows.withColumn("_us", F.timestamp_diff("MICROSECOND", epoch, F.col(at)))
    day = F.floor(F.col("_us") / DAY)
    both = rows.withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn("_day", F.when(F.col("_own"), day).otherwise(day + 1))
    both = both.filter(F.col("_own") | (F.col(account).isNotNull() & F.col("_us").isNotNull()))
    columns = {}
    for name, length in (("1h", HOUR), ("24h", DAY)):
        before = Window.partitionBy(account, "_day").orderBy("_us").rangeBetween(-length, -1)
        known = F.col(account).isNotNull() & F.col("_us").isNotNull()
        columns[f"count_{name}"] = F.when(known, F.count(F.lit(1)).over(before)).otherwise(F.lit(0)).cast("bigint")
        columns[f"amount_{name}"] = F.when(known, F.coalesce(F.sum(amount).over(before), F.lit(0.0))).otherwise(F.lit(0.0))
    return both.withColumns(columns).filter("_own").select(KEY, account, at, *columns)
