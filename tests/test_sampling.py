"""Exact and approximate sampling: sizes, rules and independence of partitioning."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rarecatch.functions.hashing import salted_hash
from rarecatch.operators import sampling


def _ids(spark, n, partitions=3):
    return spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "txn_id")


def _window_ranks(df, salt):
    w = Window.orderBy(salted_hash(salt, "txn_id"), F.col("txn_id"))
    return {r.txn_id: r.rk for r in df.select("txn_id", F.row_number().over(w).alias("rk")).collect()}


@pytest.mark.parametrize("max_candidates", [50_000, 7])
def test_sample_exact_equals_window_ranks(spark, max_candidates):
    df = _ids(spark, 3000)
    want = {k: v for k, v in _window_ranks(df, "sample").items() if v <= 500}
    got = sampling.sample_exact(df, 500, "sample", max_candidates=max_candidates)
    assert {r.txn_id: r.sample_rank for r in got.collect()} == want


def test_sample_exact_of_zero_rows_is_empty(spark):
    assert sampling.sample_exact(_ids(spark, 50), 0).count() == 0


def test_sample_exact_short_input_returns_all(spark):
    got = sampling.sample_exact(_ids(spark, 4), 10).collect()
    assert sorted(r.sample_rank for r in got) == [1, 2, 3, 4]


def test_sample_exact_ignores_partitioning(spark):
    a = {tuple(r) for r in sampling.sample_exact(_ids(spark, 2000, 1), 300).collect()}
    b = {tuple(r) for r in sampling.sample_exact(_ids(spark, 2000, 1).repartition(7), 300).collect()}
    assert a == b


def test_undersample_keeps_all_minority_and_equal_majority(spark):
    # 8 valid, 2 fraud and 1 unlabelled row, made up for the test.
    rows = [(i, 0) for i in range(8)] + [(8, 1), (9, 1), (10, None)]
    df = spark.createDataFrame(rows, "txn_id long, isFraud int")
    got = sampling.undersample(df).collect()
    assert sorted(r.isFraud for r in got) == [0, 0, 1, 1]
    valid = {r.txn_id for r in got if r.isFraud == 0}
    first_two = sorted(range(8), key=lambda i: (_hash(spark, i), i))[:2]
    assert valid == set(first_two)


def _hash(spark, k):
    return spark.range(1).select(salted_hash("sample", F.lit(k))).first()[0]


def test_undersample_needs_both_classes(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "txn_id long, isFraud int")
    with pytest.raises(ValueError):
        sampling.undersample(df).collect()


def test_undersample_refined_cutoff_matches(spark):
    df = _ids(spark, 5000).withColumn("isFraud", (F.col("txn_id") % 9 == 0).cast("int"))
    a = {r.txn_id for r in sampling.undersample(df).collect()}
    b = {r.txn_id for r in sampling.undersample(df, max_candidates=5).collect()}
    assert a == b and len(a) == 2 * (5000 // 9)


@pytest.mark.parametrize("per_class, test_sizes", [(5, {0: 2, 1: 1}), (12417, {0: 3726, 1: 3725})])
def test_stratified_split_sizes(spark, per_class, test_sizes):
    df = _ids(spark, 2 * per_class).withColumn("isFraud", (F.col("txn_id") > per_class).cast("int"))
    split = sampling.stratified_split(df)
    got = {(r.isFraud): r["count"] for r in split.filter("split = 'test'").groupBy("isFraud").count().collect()}
    assert got == test_sizes
    assert split.count() == 2 * per_class


def test_largest_remainder_ties_to_lower_label():
    assert sampling.largest_remainder_quotas({0: 5, 1: 5}, 3, 10) == {0: 2, 1: 1}


def test_random_split_is_disjoint_complete_and_stable(spark):
    df = _ids(spark, 4000)
    a = {r.txn_id: r.split for r in sampling.random_split(df).collect()}
    b = {r.txn_id: r.split for r in sampling.random_split(df.repartition(5)).collect()}
    assert a == b and len(a) == 4000
    share = sum(v == "train" for v in a.values()) / 4000
    assert 0.65 < share < 0.75


def test_bernoulli_undersample_within_bound(spark):
    df = _ids(spark, 20000).withColumn("isFraud", (F.col("txn_id") % 50 == 0).cast("int"))
    got = sampling.bernoulli_undersample(df, seed=3)
    counts = {r.isFraud: r["count"] for r in got.groupBy("isFraud").count().collect()}
    fraud = 20000 // 50
    assert counts[1] == fraud
    assert abs(counts[0] - fraud) <= 4 * fraud ** 0.5 + 1


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.integers(1, 2500), n=st.integers(0, 2600), max_candidates=st.integers(1, 60))
def test_sample_exact_matches_brute_force(spark, rows, n, max_candidates):
    df = _ids(spark, rows, 4)
    ranks = _window_ranks(df, "prop")
    want = {k: v for k, v in ranks.items() if v <= n}
    got = sampling.sample_exact(df, n, "prop", max_candidates=max_candidates)
    assert {r.txn_id: r.sample_rank for r in got.collect()} == want
