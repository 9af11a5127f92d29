"""Shared pieces of the expected-result SQL that states, in DuckDB, what reports return.

The expected-result SQL of each report lives beside the report (``*_SQL`` constants
in the plans modules).  These helpers spell out the parts every statement
repeats -- one row per transaction, the salted hash, the balanced set -- as
plain SQL text, so each statement stays self-contained.
"""

from __future__ import annotations

from ..functions.features import FEATURES, LABEL


def hash_sql(salt: str, key: str = "txn_id") -> str:
    """``h(salt, key)``: first 15 hex digits of md5('<salt>:<key>') as BIGINT."""
    return f"CAST(concat('0x', substr(md5(concat('{salt}', ':', CAST({key} AS VARCHAR))), 1, 15)) AS BIGINT)"


# One row per txn_id (repeated deliveries are identical copies).
DISTINCT_TXNS = (
    "SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingestedAt) = 1"
)

_DOUBLE_FEATURES = {"creditLimit", "availableMoney", "transactionAmount", "currentBalance"}


def present_sql(columns=(*FEATURES, LABEL)) -> str:
    """Every listed column non-null (and not NaN for doubles)."""
    parts = []
    for c in columns:
        parts.append(f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in _DOUBLE_FEATURES else ""))
    return " AND ".join(parts)


def model_rows_sql() -> str:
    """txn_id, the 11 features (flags 0/1) and the 0/1 label of complete distinct transactions."""
    feats = ", ".join(
        f"CAST({c} AS INTEGER) AS {c}" if c in ("cardPresent", "expirationDateKeyInMatch") else c
        for c in FEATURES
    )
    return (
        f"SELECT txn_id, {feats}, CAST(isFraud AS INTEGER) AS isFraud "
        f"FROM ({DISTINCT_TXNS}) WHERE {present_sql()}"
    )


def balanced_sql() -> str:
    """Model rows of every fraud transaction plus as many valid ones, first by h('sample')."""
    return f"""
        SELECT * FROM ({model_rows_sql()}) m
        WHERE isFraud = 1
           OR (isFraud = 0 AND txn_id IN (
                SELECT txn_id FROM ({model_rows_sql()}) v WHERE isFraud = 0
                QUALIFY row_number() OVER (ORDER BY {hash_sql('sample')}, txn_id)
                        <= (SELECT count(*) FROM ({model_rows_sql()}) f WHERE isFraud = 1)))
    """


def balanced_split_sql() -> str:
    """Balanced rows with split = 'train' when h('split') mod 10000 < 7000."""
    return (
        f"SELECT *, CASE WHEN {hash_sql('split')} % 10000 < 7000 THEN 'train' ELSE 'test' END AS split "
        f"FROM ({balanced_sql()})"
    )


def current_pairs_sql(extra: str = "") -> str:
    """Latest successful score per (model, txn) joined to the transaction's 0/1 label."""
    return f"""
        SELECT s.*, CAST(t.isFraud AS INTEGER) AS isFraud {extra}
        FROM (SELECT * FROM model_scores WHERE prediction IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY model_name, txn_id
                                         ORDER BY scored_at DESC, score_id DESC) = 1) s
        JOIN ({DISTINCT_TXNS}) t ON s.txn_id = t.txn_id
        WHERE t.isFraud IS NOT NULL
    """


def confusion_sql(prediction: str = "prediction") -> str:
    """tp, tn, fp, fn aggregates as BIGINT."""
    return (
        f"CAST(count_if(isFraud = 1 AND {prediction} = 1) AS BIGINT) AS tp, "
        f"CAST(count_if(isFraud = 0 AND {prediction} = 0) AS BIGINT) AS tn, "
        f"CAST(count_if(isFraud = 0 AND {prediction} = 1) AS BIGINT) AS fp, "
        f"CAST(count_if(isFraud = 1 AND {prediction} = 0) AS BIGINT) AS fn"
    )


def ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END"


def metrics_sql(with_accuracy: bool = True) -> str:
    parts = []
    if with_accuracy:
        parts.append(f"{ratio_sql('tp + tn', 'tp + tn + fp + fn')} AS accuracy")
    parts += [
        f"{ratio_sql('tp', 'tp + fp')} AS precision",
        f"{ratio_sql('tp', 'tp + fn')} AS recall",
        f"{ratio_sql('2 * tp', '2 * tp + fp + fn')} AS f1",
    ]
    return ", ".join(parts)
