"""Merchants by compromised accounts, against every pair of a visit and a fraud."""

from __future__ import annotations

import datetime
import random

import pytest

from rarecatch.operators.exposure import common_purchase_points

SCHEMA = "txn_id long, accountNumber long, transactionDateTime timestamp_ntz, merchantName string, isFraud boolean"


def by_pairs(rows, days):
    rows = [(account, at, name.strip(" ").lower(), fraud) for _, account, at, name, fraud in set(rows) if None not in (account, at, name, fraud)]
    found = {}
    for account, at, merchant, fraud in rows:
        if not fraud:
            soon = any(f and a == account and m != merchant and datetime.timedelta(0) < t - at <= datetime.timedelta(days) for a, t, m, f in rows)
            accounts = found.setdefault(merchant, {})
            accounts[account] = accounts.get(account, False) or soon
    return {merchant: (len(accounts), sum(accounts.values())) for merchant, accounts in found.items()}


def made_up(n):
    """Made-up transactions of a few accounts, one of them busy, with equal times and missing values."""
    draw, start = random.Random(3), datetime.datetime(2016, 1, 1)
    rows = []
    for i in range(n):
        at = start + datetime.timedelta(hours=draw.choice([1, 6, 24]) * draw.randrange(300))
        account = draw.choice([1, 1, 1, *range(2, 40)])
        rows.append((i, draw.choice([account] * 30 + [None]), draw.choice([at] * 30 + [None]), draw.choice(["Shop", " shop ", "Café", "Straße", "x", "y", "z", None]), draw.choice([False] * 25 + [True, None])))
    return rows + rows[:40]


@pytest.mark.parametrize("days", [0, 1, 30])
def test_every_pair_of_visit_and_fraud(spark, days):
    rows = made_up(900)
    result = common_purchase_points(spark.createDataFrame(rows, SCHEMA), days).collect()
    found = {r["merchant"]: (r["exposed_accounts"], r["compromised_accounts"]) for r in result}
    assert found == by_pairs(rows, days)
    exposed, compromised = (sum(x) for x in zip(*found.values(), strict=True))
    for r in result:
        assert r["compromised_rate"] == r["compromised_accounts"] / r["exposed_accounts"]
        assert r["lift"] == pytest.approx(r["compromised_rate"] / (compromised / exposed) if compromised else 0)


def test_no_transactions(spark):
    assert common_purchase_points(spark.createDataFrame([], SCHEMA)).collect() == []


def test_overall_rate_does_not_repeat_the_search(spark):
    rows = common_purchase_points(spark.createDataFrame(made_up(50), SCHEMA))
    assert "Window" not in rows._jdf.queryExecution().executedPlan().toString()
