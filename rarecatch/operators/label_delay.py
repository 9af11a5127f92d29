"""How long it takes until a fraud is labelled as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import KEY, LABEL
from ..functions.times import DAY, microseconds
from .ranking import with_rank
from .transactions import distinct_transactions

PERCENTILES = {"median_days": 50, "p90_days": 90, "p99_days": 99}


def chargeback_lag(txns: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Days from transactions to their first fraud label, for each month of the transactions.

    Percentiles are exact: the smallest lag that this share of the month's
    lags does not exceed.  They are null in months without labelled fraud.
    Labels withdrawn later count, those of unknown transactions do not.
    """
    bought = distinct_transactions(txns.select(KEY, "transactionDateTime")).where("transactionDateTime is not null")
    labelled = deliveries.where(F.col(LABEL)).groupBy(KEY).agg(F.min("delivered_at").alias("delivered_at"))
    month = F.to_date(F.date_trunc("month", "transactionDateTime")).alias("month")
    lags = bought.join(labelled, KEY, "left").select(KEY, month, (microseconds("delivered_at") - microseconds("transactionDateTime")).alias("lag"))

    months = lags.groupBy("month").agg(F.count("*").alias("transactions"), F.count("lag").alias("labelled_fraud"), F.max("lag").alias("longest"))
    ranked = with_rank(lags.where("lag is not null"), F.col("month"), F.col("lag"), F.col(KEY))
    sizes = ranked.groupBy("month").agg(F.count("*").alias("n"), (F.min("rank") - 1).alias("before"))  # one row a month
    place = F.col("rank") - F.col("before")
    found = [F.max(F.when(place == F.floor((F.col("n") * p + 99) / 100), F.col("lag")) / DAY).alias(name) for name, p in PERCENTILES.items()]
    percentiles = ranked.join(F.broadcast(sizes), "month").groupBy("month").agg(*found)
    return months.join(percentiles, "month", "left").select("month", "transactions", "labelled_fraud", *PERCENTILES, (F.col("longest") / DAY).alias("max_days"))
