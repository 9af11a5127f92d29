"""Exact and approximate sampling and splitting, reproducible from a salt.

Every random choice is driven by the salted hash ``h(salt, key)`` of
:mod:`rarecatch.functions.hashing`, so results never depend on partitioning,
task order or retries.

Exact "first n rows in hash order" selections (``sample_exact``,
``undersample``, ``stratified_split``) are computed with a distributed radix
select instead of a global sort or a single-task top-k:

1. count rows per (group, top 12 bits of the hash) -- a partial aggregate
   that sends at most 4096 counts per group to the driver;
2. find the bucket that holds the n-th row, and repeat on the next 12 bits
   inside that bucket only, until it holds at most ``max_candidates`` rows;
3. rank that last bucket's rows and read the exact n-th key.

The result is one cutoff key per group; the selection itself is then a plain
filter ``(h, key) <= cutoff`` that runs fully parallel and keeps Parquet
pushdown.  No task ever holds more than ``max_candidates`` rows, however large
n or the table is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import KEY, LABEL
from ..functions.hashing import HASH_BITS, hash_bucket, hash_uniform, salted_hash

BUCKET_BITS = 12
MAX_CANDIDATES = 50_000

ALL = "all"  # cutoff marker: every row of the group is selected

_GROUP = "_group"
_HASH = "_h"


def _in_ranges(ranges: Mapping[Any, tuple[int, int]], grouped: bool) -> Column:
    cond = F.lit(False)
    for g, (lo, hi) in ranges.items():
        in_range = (F.col(_HASH) >= F.lit(lo)) & (F.col(_HASH) < F.lit(hi))
        if grouped:
            in_range = in_range & (F.col(_GROUP) == F.lit(g))
        cond = cond | in_range
    return cond


def hash_cutoffs(
    keyed: DataFrame,
    quotas: Callable[[dict[Any, int]], dict[Any, int]],
    grouped: bool,
    key: str = KEY,
    max_candidates: int = MAX_CANDIDATES,
    histogram: dict[Any, dict[int, int]] | None = None,
) -> tuple[dict[Any, Any], dict[Any, int]]:
    """Exact per-group cutoffs for "the first m rows by (hash, key)".

    ``keyed`` has columns ``_h`` (the hash), ``key`` and, when ``grouped``,
    ``_group``.  ``quotas`` receives the row count of every group and returns
    how many rows m to take from each.  Returns ``(cutoffs, totals)`` where a
    cutoff is ``None`` (take nothing), :data:`ALL`, or the ``(hash, key)``
    pair of the m-th row.  When ``histogram`` is given it receives the
    per-group counts of each top-level hash bucket.
    """
    keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        group_col = F.col(_GROUP) if grouped else F.lit(0)
        shift = HASH_BITS - BUCKET_BITS
        hist = (
            keyed.groupBy(group_col.alias("g"), F.shiftright(_HASH, shift).alias("b"))
            .count()
            .collect()
        )
        per_group: dict[Any, dict[int, int]] = {}
        for row in hist:
            per_group.setdefault(row["g"], {})[row["b"]] = row["count"]
        totals = {g: sum(b.values()) for g, b in per_group.items()}
        if histogram is not None:
            histogram.update({g: dict(b) for g, b in per_group.items()})
        wanted = quotas(dict(totals))

        cutoffs: dict[Any, Any] = {}
        active: dict[Any, tuple[int, int, int]] = {}  # g -> (lo, hi, m)
        for g, total in totals.items():
            m = int(wanted.get(g, 0))
            if m <= 0:
                cutoffs[g] = None
            elif m >= total:
                cutoffs[g] = ALL
            else:
                active[g] = (0, 1 << HASH_BITS, m)

        level_counts = per_group
        while active:
            refine: dict[Any, tuple[int, int, int]] = {}
            final: dict[Any, tuple[int, int, int]] = {}
            for g, (lo, hi, m) in active.items():
                seen = 0
                for b in sorted(level_counts[g]):
                    c = level_counts[g][b]
                    if seen + c >= m:
                        target = (b << shift, (b + 1) << shift, m - seen)
                        if c <= max_candidates or shift == 0:
                            final[g] = target
                        else:
                            refine[g] = target
                        break
                    seen += c
            if final:
                ranges = {g: (lo, hi) for g, (lo, hi, _) in final.items()}
                need = F.create_map(
                    *[x for g, (_, _, m) in final.items() for x in (F.lit(g), F.lit(m))]
                )
                w = Window.partitionBy(group_col).orderBy(F.col(_HASH), F.col(key))
                found = (
                    keyed.filter(_in_ranges(ranges, grouped))
                    .withColumn("_rn", F.row_number().over(w))
                    .withColumn("_g", group_col)
                    .filter(F.col("_rn") == F.element_at(need, F.col("_g")))
                    .select("_g", _HASH, key)
                    .collect()
                )
                for row in found:
                    cutoffs[row["_g"]] = (row[_HASH], row[key])
            if not refine:
                break
            shift = max(shift - BUCKET_BITS, 0)
            ranges = {g: (lo, hi) for g, (lo, hi, _) in refine.items()}
            hist = (
                keyed.filter(_in_ranges(ranges, grouped))
                .groupBy(group_col.alias("g"), F.shiftright(_HASH, shift).alias("b"))
                .count()
                .collect()
            )
            level_counts = {}
            for row in hist:
                level_counts.setdefault(row["g"], {})[row["b"]] = row["count"]
            active = refine
        return cutoffs, totals
    finally:
        keyed.unpersist()


def _within(cutoff: Any, hash_col: Column, key_col: Column) -> Column:
    if cutoff is None:
        return F.lit(False)
    if cutoff == ALL:
        return F.lit(True)
    ch, ck = cutoff
    return (hash_col < F.lit(ch)) | ((hash_col == F.lit(ch)) & (key_col <= F.lit(ck)))


def _cutoff_condition(
    cutoffs: Mapping[Any, Any], hash_col: Column, key_col: Column, group_col: Column | None
) -> Column:
    if group_col is None:
        return _within(cutoffs.get(0), hash_col, key_col)
    expr = None
    for g, cut in cutoffs.items():
        branch = _within(cut, hash_col, key_col)
        expr = F.when(group_col == F.lit(g), branch) if expr is None else expr.when(
            group_col == F.lit(g), branch
        )
    return F.lit(False) if expr is None else expr.otherwise(F.lit(False))


def sample_exact(
    df: DataFrame,
    n: int = 1000,
    salt: str = "sample",
    key: str = KEY,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Exactly ``n`` rows (all when fewer), uniformly without replacement.

    Rows are the first ``n`` in order of ``(h(salt, key), key)``.  Returns
    ``key`` and ``sample_rank`` (1-based place in that order).  ``df`` must
    have unique keys.  Ranks are computed per 12-bit hash bucket with a
    broadcast table of bucket offsets (at most 4096 rows, taken from the
    bucket counts the selection already gathered), so no single task ranks
    the whole sample.
    """
    hashed = df.select(F.col(key), salted_hash(salt, key).alias(_HASH))
    buckets: dict[Any, dict[int, int]] = {}
    cutoffs, _ = hash_cutoffs(hashed, lambda t: {0: n}, False, key, max_candidates, buckets)
    chosen = hashed.filter(_cutoff_condition(cutoffs, F.col(_HASH), F.col(key), None))
    chosen = chosen.withColumn("_b", F.shiftright(_HASH, HASH_BITS - BUCKET_BITS))
    # Rank offsets of the top-level buckets from the counts already known:
    # the first n rows fill whole buckets in hash order, the last one partly.
    offsets, taken = [], 0
    for b in sorted(buckets.get(0, {})):
        if taken >= n:
            break
        offsets.append((b, taken))
        taken += min(buckets[0][b], n - taken)
    spark = df.sparkSession
    offset_table = spark.createDataFrame(offsets, "_b long, _off long")
    in_bucket = Window.partitionBy("_b").orderBy(F.col(_HASH), F.col(key))
    return (
        chosen.join(F.broadcast(offset_table), "_b")
        .select(
            F.col(key),
            (F.col("_off") + F.row_number().over(in_bucket)).cast("bigint").alias("sample_rank"),
        )
    )


def class_sizes(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Row count per non-null label value (a tiny partial aggregate)."""
    rows = df.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    return {r[label]: r["count"] for r in rows}


def undersample(
    df: DataFrame,
    n: int | None = None,
    label: str = LABEL,
    key: str = KEY,
    salt: str = "sample",
    minority: int = 1,
    majority: int = 0,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Every minority row plus the first ``n`` majority rows in hash order.

    ``n`` defaults to the minority count; when the majority is smaller all
    of it is kept.  Fails when either class is absent.  ``df`` must have
    unique keys and an int 0/1 label; rows of other labels are dropped.
    """
    return df.filter(
        undersample_mask(df, n, label, key, salt, minority, majority, max_candidates)
    )


def undersample_mask(
    df: DataFrame,
    n: int | None = None,
    label: str = LABEL,
    key: str = KEY,
    salt: str = "sample",
    minority: int = 1,
    majority: int = 0,
    max_candidates: int = MAX_CANDIDATES,
) -> Column:
    """The membership test of :func:`undersample` as a column expression.

    The cutoffs are computed now (a few small aggregation jobs); the
    returned expression only compares each row's hash with literals, so it
    can be applied to ``df`` or to any DataFrame with the same key and label.
    """
    keyed = df.filter(F.col(label).isin(minority, majority)).select(
        F.col(label).alias(_GROUP), salted_hash(salt, key).alias(_HASH), F.col(key)
    )

    def quotas(totals: dict[Any, int]) -> dict[Any, int]:
        if totals.get(minority, 0) == 0 or totals.get(majority, 0) == 0:
            raise ValueError(f"undersampling needs both classes, got counts {totals}")
        m = totals[minority] if n is None else n
        return {minority: totals[minority], majority: m}

    cutoffs, _ = hash_cutoffs(keyed, quotas, True, key, max_candidates)
    return _cutoff_condition(cutoffs, salted_hash(salt, key), F.col(key), F.col(label))


def largest_remainder_quotas(sizes: Mapping[Any, int], fraction_num: int, fraction_den: int) -> dict:
    """Split ``ceil(total * num / den)`` among groups by largest remainder.

    Exact integer arithmetic; ties go to the lower group value.
    """
    total = sum(sizes.values())
    if total == 0:
        return {g: 0 for g in sizes}
    target = -(-total * fraction_num // fraction_den)
    base = {g: target * s // total for g, s in sizes.items()}
    rema = {g: target * s % total for g, s in sizes.items()}
    left = target - sum(base.values())
    for g in sorted(sizes, key=lambda g: (-rema[g], g))[:left]:
        base[g] += 1
    return base


def stratified_split(
    df: DataFrame,
    test_num: int = 3,
    test_den: int = 10,
    label: str = LABEL,
    key: str = KEY,
    salt: str = "split",
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Exact stratified split: adds ``split`` = 'test' or 'train'.

    The test part has ``ceil(n * test_num / test_den)`` rows shared among
    classes by largest remainder; each class's test rows are its first ones
    by ``(h(salt, key), key)``.  Null labels are left out.
    """
    labelled = df.filter(F.col(label).isNotNull())
    keyed = labelled.select(
        F.col(label).alias(_GROUP), salted_hash(salt, key).alias(_HASH), F.col(key)
    )
    cutoffs, _ = hash_cutoffs(
        keyed,
        lambda totals: largest_remainder_quotas(totals, test_num, test_den),
        True,
        key,
        max_candidates,
    )
    in_test = _cutoff_condition(cutoffs, salted_hash(salt, key), F.col(key), F.col(label))
    return labelled.withColumn("split", F.when(in_test, "test").otherwise("train"))


def random_split(
    df: DataFrame, weight: float = 0.7, salt: str = "split", key: str = KEY
) -> DataFrame:
    """Adds ``split``: 'train' when ``h(salt, key) mod 10000 < 10000*weight``.

    A pure projection: disjoint, complete and independent of partitioning.
    """
    threshold = int(round(10000 * weight))
    return df.withColumn(
        "split",
        F.when(hash_bucket(salt, key, 10000) < threshold, "train").otherwise("test"),
    )


def bernoulli_undersample(
    df: DataFrame,
    seed: int = 0,
    label: str = LABEL,
    key: str = KEY,
    minority: int = 1,
    majority: int = 0,
) -> DataFrame:
    """All minority rows plus majority rows kept independently with p = min(1, F/V).

    One small aggregate for the class sizes, then a single filtering pass;
    the keep decision is a hash of the key, so it is reproducible per seed.
    """
    sizes = class_sizes(df.filter(F.col(label).isin(minority, majority)), label)
    f_count, v_count = sizes.get(minority, 0), sizes.get(majority, 0)
    p = 1.0 if v_count == 0 else min(1.0, f_count / v_count)
    u = hash_uniform(f"bernoulli{seed}", key)
    return df.filter(
        (F.col(label) == minority) | ((F.col(label) == majority) & (u < F.lit(p)))
    )


def bernoulli_split(
    df: DataFrame, test_fraction: float = 0.3, seed: int = 0, label: str = LABEL, key: str = KEY
) -> DataFrame:
    """Each labelled row goes to test independently with ``test_fraction``.

    Adds ``split``; sizes per class are only approximately proportional.
    """
    u = hash_uniform(f"bernoulli_split{seed}", key)
    return df.filter(F.col(label).isNotNull()).withColumn(
        "split", F.when(u < F.lit(test_fraction), "test").otherwise("train")
    )
