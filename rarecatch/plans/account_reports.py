"""Reports that follow accounts, merchants and features over time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ..functions.features import FEATURES, FLAGS
from ..operators import charges, drift, exposure, isolation, label_delay
from ..sources.tables import read_card_txns, read_label_deliveries
from .expected_sql import DISTINCT_TXNS


def duplicate_charges_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reversed purchases, and purchases charged again within five minutes, each with the original."""
    return charges.duplicate_charges(read_card_txns(spark, folder))


def common_purchase_points_report(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants by how many of their visitors saw fraud elsewhere within 30 days."""
    return exposure.common_purchase_points(read_card_txns(spark, folder))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stability index of each model feature, for each month after the first half of 2016."""
    return drift.feature_drift(read_card_txns(spark, folder), datetime.date(2016, 7, 1))


def isolation_forest_report(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each transaction is, found without labels."""
    return isolation.isolation_forest(read_card_txns(spark, folder))


def chargeback_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Days until fraud is labelled, by month of the transactions."""
    return label_delay.chargeback_lag(read_card_txns(spark, folder), read_label_deliveries(spark, folder))


CHARGEBACK_LAG_SQL = f"""
    WITH f AS (SELECT txn_id, min(delivered_at) AS delivered FROM label_deliveries WHERE isFraud GROUP BY 1),
    l AS (SELECT date_trunc('month', transactionDateTime)::DATE AS month,
                 (epoch_us(delivered) - epoch_us(transactionDateTime)) / 86400000000 AS days
          FROM ({DISTINCT_TXNS}) LEFT JOIN f USING (txn_id)),
    r AS (SELECT *, count(days) OVER (PARTITION BY month) AS n, count(days) OVER (PARTITION BY month ORDER BY days) AS upto FROM l)
    SELECT month, count(*) AS transactions, count(days) AS labelled_fraud,
           min(days) FILTER (100 * upto >= 50 * n) AS median_days, min(days) FILTER (100 * upto >= 90 * n) AS p90_days,
           min(days) FILTER (100 * upto >= 99 * n) AS p99_days, max(days) AS max_days
    FROM r GROUP BY month
"""

COMMON_PURCHASE_POINTS_SQL = f"""
    WITH t AS (SELECT accountNumber AS account, lower(trim(merchantName, ' ')) AS merchant, transactionDateTime AS at, isFraud
               FROM ({DISTINCT_TXNS}) WHERE merchantName IS NOT NULL),
    v AS (SELECT merchant, account, bool_or(EXISTS (
              SELECT 1 FROM t f WHERE f.isFraud AND f.account = t.account AND f.merchant <> t.merchant
              AND f.at > t.at AND f.at <= t.at + INTERVAL 30 DAY)) AS compromised
          FROM t WHERE NOT isFraud GROUP BY ALL),
    m AS (SELECT merchant, count(*) AS exposed_accounts, count_if(compromised) AS compromised_accounts FROM v GROUP BY 1)
    SELECT merchant, CAST(exposed_accounts AS BIGINT) AS exposed_accounts, CAST(compromised_accounts AS BIGINT) AS compromised_accounts,
           compromised_accounts / exposed_accounts AS compromised_rate,
           coalesce(compromised_accounts / exposed_accounts
                    / nullif(sum(compromised_accounts) OVER () / sum(exposed_accounts) OVER (), 0), 0) AS lift
    FROM m
"""

_VALUES = " UNION ALL ".join(
    f"SELECT date_trunc('month', transactionDateTime)::DATE AS month, '{c}' AS feature, "
    + (f"CAST(CAST({c} AS INTEGER) AS DOUBLE)" if c in FLAGS else f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END")
    + " AS value FROM d"
    for c in FEATURES
)

FEATURE_DRIFT_SQL = f"""
    WITH d AS ({DISTINCT_TXNS}), v AS ({_VALUES}),
    b AS (SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS upto, count(*) OVER (PARTITION BY feature) AS n
          FROM v WHERE month < DATE '2016-07-01' AND value IS NOT NULL),
    e AS (SELECT DISTINCT feature, min(value) AS edge FROM b, range(1, 10) k(k) WHERE 10 * upto >= k * n GROUP BY feature, k),
    x AS (SELECT month, v.feature, CASE WHEN value IS NULL THEN -1 ELSE (SELECT count(*) FROM e WHERE e.feature = v.feature AND edge < value) END AS bin FROM v),
    m AS (SELECT DISTINCT month FROM v WHERE month >= DATE '2016-07-01'),
    f AS (SELECT f.feature, count(edge) AS edges FROM (SELECT DISTINCT feature FROM v) f LEFT JOIN e USING (feature) GROUP BY 1),
    g AS (SELECT month, feature, edges, unnest(range(-1, edges + 1)) AS bin FROM m, f),
    c AS (SELECT g.month, g.feature, g.bin, g.edges,
                 (SELECT count(*) FROM x WHERE x.month = g.month AND x.feature = g.feature AND x.bin = g.bin) AS n,
                 (SELECT count(*) FROM x WHERE x.month < DATE '2016-07-01' AND x.feature = g.feature AND x.bin = g.bin) AS base_n FROM g),
    s AS (SELECT *, (n + 0.5) / (sum(n) OVER w + 0.5 * (edges + 2)) AS q, (base_n + 0.5) / (sum(base_n) OVER w + 0.5 * (edges + 2)) AS p
          FROM c WINDOW w AS (PARTITION BY month, feature))
    SELECT month, feature, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(CASE WHEN bin = -1 THEN n ELSE 0 END) AS BIGINT) AS nulls,
           sum((q - p) * ln(q / p)) AS psi
    FROM s GROUP BY month, feature
"""
