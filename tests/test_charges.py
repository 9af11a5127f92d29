"""Reversed and repeated purchases against a stack for each group of alike transactions."""

from __future__ import annotations

import datetime
import random

import pytest

from conftest import folder
from rarecatch.operators.charges import LARGE_GROUP, duplicate_charges
from rarecatch.sources.tables import read_card_txns

COLUMNS = ["txn_id", "accountNumber", "transactionDateTime", "transactionAmount", "merchantName", "transactionType"]
SCHEMA = "txn_id long, accountNumber long, transactionDateTime timestamp_ntz, transactionAmount double, merchantName string, transactionType string"


def by_stacks(rows):
    stacks, found = {}, {}
    for i, account, at, amount, name, kind in sorted(set(rows), key=lambda r: (r[2], r[0])):
        if kind not in ("PURCHASE", "REVERSAL"):
            continue
        stack = [] if name is None else stacks.setdefault((account, amount, name.strip(" ").lower()), [])
        if kind == "REVERSAL":
            found[i] = ("reversal", stack.pop()[1] if stack else None)
            continue
        if stack and at - stack[-1][0] <= datetime.timedelta(minutes=5):
            found[i] = ("repeat", stack[-1][1])
        stack.append((at, i))
    return found


def result(rows, **settings):
    return {r["txn_id"]: (r["kind"], r["original_txn_id"]) for r in duplicate_charges(rows, **settings).collect()}


@pytest.mark.parametrize("large_group", [1, LARGE_GROUP])
@pytest.mark.parametrize("table_folder", ["sf0.01", "odd"])
def test_delivered_transactions(spark, table_folder, large_group):
    txns = read_card_txns(spark, folder(table_folder))
    assert result(txns, large_group=large_group) == by_stacks([tuple(r) for r in txns.select(*COLUMNS).collect()])


@pytest.mark.parametrize("large_group", [500, LARGE_GROUP])
def test_one_busy_account_over_many_days(spark, large_group):
    """Made-up charges of equal amounts, with equal times and reversals without a purchase."""
    draw, start = random.Random(5), datetime.datetime(2016, 1, 1)
    rows = []
    for i in range(3000):
        at = start + datetime.timedelta(minutes=draw.choice([1, 3, 5, 60]) * draw.randrange(5000))
        rows.append((i, 1, at, 9.5, draw.choice(["Shop", " shop ", "SHOP", None]), draw.choice(["PURCHASE", "REVERSAL", "PURCHASE", "", None])))
    found = result(spark.createDataFrame(rows + rows[:50], SCHEMA), large_group=large_group)
    assert found == by_stacks(rows)
    originals = [original for kind, original in found.values() if kind == "reversal" and original is not None]
    assert len(originals) == len(set(originals)) > 100


def test_no_transactions(spark):
    assert result(spark.createDataFrame([], SCHEMA)) == {}


def test_transactions_that_lack_something_are_like_no_other(spark):
    """Made-up charges without an account, amount, merchant or time."""
    at = datetime.datetime(2016, 1, 1)
    full = (7, at, 9.5, "Shop")
    rows = [(10 * i + k, *(None if i == n else v for n, v in enumerate(full)), kind) for i in range(4) for k, kind in enumerate(["PURCHASE", "PURCHASE", "REVERSAL"])]
    assert result(spark.createDataFrame(rows, SCHEMA), large_group=1) == {10 * i + 2: ("reversal", None) for i in range(4)}


def test_transactions_are_shuffled_by_id_and_by_group_only(spark):
    rows = spark.createDataFrame([(1, 1, datetime.datetime(2016, 1, 1), 9.5, "Shop", "PURCHASE")], SCHEMA)
    plan = duplicate_charges(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
