"""Isolation trees against a plain version that follows one transaction at a time."""

from __future__ import annotations

import hashlib
import math

import pytest

from conftest import folder
from rarecatch.functions.features import FEATURES
from rarecatch.operators.isolation import isolation_forest
from rarecatch.sources.tables import CARD_TXNS_SCHEMA, read_card_txns


def h(text):
    return int(hashlib.md5(str(text).encode()).hexdigest()[:15], 16)


def c(k):
    return 0 if k < 2 else 1 if k == 2 else 2 * (math.log(k - 1) + 0.5772156649) - 2 * (k - 1) / k


def path(row, grown_from, tree, node=1, depth=0):
    varying = [i for i in range(len(FEATURES)) if len({r[i] for r in grown_from}) > 1]
    if depth == 8 or not varying:
        return depth + c(len(grown_from))
    by = varying[h(f"{tree}:{node}:0") % len(varying)]
    low, high = min(r[by] for r in grown_from), max(r[by] for r in grown_from)
    cut = low + h(f"{tree}:{node}:1") / 16**15 * (high - low)
    right = row[by] >= cut
    return path(row, [r for r in grown_from if (r[by] >= cut) == right], tree, 2 * node + right, depth + 1)


def check(txns, trees, every=1):
    rows = {r[0]: [float(v) for v in r[1:]] for r in txns.select("txn_id", *FEATURES).collect() if None not in tuple(r)}
    order = sorted(rows, key=lambda i: (h(i), i))
    m = min(256, len(order))
    found = {r["txn_id"]: (r["mean_path"], r["score"]) for r in isolation_forest(txns, trees=trees).collect()}
    assert found.keys() == rows.keys()
    samples = [[rows[order[(256 * t + i) % len(order)]] for i in range(m)] for t in range(trees)]
    for i in order[::every]:
        mean = sum(path(rows[i], samples[t], t) for t in range(trees)) / trees
        assert found[i][0] == pytest.approx(mean, rel=1e-12)
        assert found[i][1] == (pytest.approx(2 ** (-mean / c(m)), rel=1e-12) if m > 1 else None)


@pytest.mark.parametrize("name, trees", [("sf0.001", 7), ("sf0.01", 3)])
def test_delivered_transactions(spark, name, trees):
    check(read_card_txns(spark, folder(name)), trees, every=9)


@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_few_transactions(spark, n):
    complete = read_card_txns(spark, folder("sf0.001")).dropna(subset=FEATURES).dropDuplicates(["txn_id"]).orderBy("txn_id").limit(n).collect()
    check(spark.createDataFrame(complete + complete, CARD_TXNS_SCHEMA), 4)
