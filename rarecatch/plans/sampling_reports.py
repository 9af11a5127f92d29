"""Reports that sample, balance and split the transactions reproducibly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import FEATURES, KEY, LABEL, feature_array
from ..operators import profile
from ..operators import sampling
from ..session import scratch_path
from ..sources.tables import read_card_txns
from .common import balanced_rows, balanced_split, model_rows, transactions
from .expected_sql import DISTINCT_TXNS, balanced_split_sql, balanced_sql, hash_sql


def sample_exact_report(spark: SparkSession, folder: str, n: int = 1000, salt: str = "sample") -> DataFrame:
    """Exactly n transactions, first in (h(salt, txn_id), txn_id) order, with their rank."""
    return sampling.sample_exact(transactions(spark, folder).select(KEY), n, salt)


def undersample_report(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """All fraud plus the first n (default: fraud count) valid transactions in hash order."""
    return balanced_rows(read_card_txns(spark, folder), n=n).select(KEY, LABEL)


def balanced_class_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per label 0 and 1 in the balanced set."""
    return profile.label_counts(balanced_rows(read_card_txns(spark, folder)))


def random_split_report(spark: SparkSession, folder: str, weight: float = 0.7, salt: str = "split") -> DataFrame:
    """txn_id and split, 'train' when h(salt, txn_id) mod 10000 < 10000 * weight."""
    return sampling.random_split(transactions(spark, folder).select(KEY), weight, salt)


def stratified_split_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 70/30 split keeping each class's share; null labels left out."""
    labelled = transactions(spark, folder).select(KEY, F.col(LABEL).cast("int").alias(LABEL))
    return sampling.stratified_split(labelled).select(KEY, LABEL, "split")


def split_class_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (split, label) in the balanced train and test parts."""
    split = balanced_split(read_card_txns(spark, folder), checkpoint=False)
    return split.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("transactions"))


def approx_undersample_report(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """All fraud plus a Bernoulli sample of valid transactions of about the same size."""
    rows = model_rows(read_card_txns(spark, folder))
    return sampling.bernoulli_undersample(rows, seed).select(KEY, LABEL)


def approx_stratified_split_report(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Each labelled transaction to test independently with probability 0.3."""
    labelled = transactions(spark, folder).select(KEY, F.col(LABEL).cast("int").alias(LABEL))
    return sampling.bernoulli_split(labelled, 0.3, seed).select(KEY, LABEL, "split")


def write_balanced_train_test(txns: DataFrame, output: str) -> DataFrame:
    """Write the balanced train and test sets as Parquet folders under ``output``.

    Rows carry txn_id, isFraud, split and the 11-feature array.  Writes
    ``output/split=train`` and ``output/split=test`` in one pass (failing if
    ``output`` exists) and returns both read back as one DataFrame.
    """
    split = balanced_split(txns, checkpoint=False)
    table = split.select(KEY, LABEL, "split", feature_array(FEATURES).alias("features"))
    table.write.mode("errorifexists").partitionBy("split").parquet(output)
    return txns.sparkSession.read.parquet(output).select(*table.columns)


def balanced_train_test_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Balanced train/test model input, written as two Parquet folders.

    Without ``output`` the folders go to a fresh path under the session's
    checkpoint folder.
    """
    target = output or scratch_path(spark, "balanced_train_test")
    return write_balanced_train_test(read_card_txns(spark, folder), target)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements of what the reports above return.

SAMPLE_EXACT_SQL = f"""
    SELECT txn_id, CAST(row_number() OVER (ORDER BY {hash_sql('sample')}, txn_id) AS BIGINT) AS sample_rank
    FROM ({DISTINCT_TXNS}) QUALIFY sample_rank <= 1000
"""

UNDERSAMPLE_SQL = f"SELECT txn_id, isFraud FROM ({balanced_sql()})"

BALANCED_CLASS_COUNTS_SQL = f"""
    SELECT l.isFraud, CAST(count(b.txn_id) AS BIGINT) AS transactions
    FROM (VALUES (0), (1)) l(isFraud) LEFT JOIN ({balanced_sql()}) b ON b.isFraud = l.isFraud
    GROUP BY l.isFraud
"""

RANDOM_SPLIT_SQL = f"""
    SELECT txn_id, CASE WHEN {hash_sql('split')} % 10000 < 7000 THEN 'train' ELSE 'test' END AS split
    FROM ({DISTINCT_TXNS})
"""

STRATIFIED_SPLIT_SQL = f"""
    WITH l AS (SELECT txn_id, CAST(isFraud AS INTEGER) AS isFraud FROM ({DISTINCT_TXNS}) WHERE isFraud IS NOT NULL),
    sizes AS (SELECT isFraud, count(*) AS n_c FROM l GROUP BY 1),
    total AS (SELECT sum(n_c) AS n, (3 * sum(n_c) + 9) // 10 AS t FROM sizes),
    shares AS (SELECT isFraud, (t * n_c) // n AS base, (t * n_c) % n AS rem FROM sizes, total),
    ranked AS (SELECT isFraud, base, row_number() OVER (ORDER BY rem DESC, isFraud) AS r FROM shares),
    quotas AS (SELECT isFraud, base + CASE WHEN r <= (SELECT t FROM total) - (SELECT sum(base) FROM shares)
                                         THEN 1 ELSE 0 END AS quota FROM ranked)
    SELECT l.txn_id, l.isFraud,
           CASE WHEN row_number() OVER (PARTITION BY l.isFraud ORDER BY {hash_sql('split', 'l.txn_id')}, l.txn_id)
                     <= q.quota THEN 'test' ELSE 'train' END AS split
    FROM l JOIN quotas q ON l.isFraud = q.isFraud
"""

SPLIT_CLASS_COUNTS_SQL = f"""
    SELECT split, isFraud, CAST(count(*) AS BIGINT) AS transactions FROM ({balanced_split_sql()}) GROUP BY 1, 2
"""

BALANCED_TRAIN_TEST_SQL = (
    "SELECT txn_id, isFraud, split, ["
    + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)
    + f"] AS features FROM ({balanced_split_sql()})"
)
