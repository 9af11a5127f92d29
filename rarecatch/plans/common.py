"""Shared building blocks of the report jobs: the model table and balanced splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import FEATURES, KEY, LABEL
from ..operators.sampling import random_split, stratified_split, undersample_mask
from ..operators.transactions import distinct_transactions, model_input
from ..session import reliable_checkpoint
from ..sources.tables import read_card_txns


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """card_txns from ``folder``, one row per txn_id."""
    return distinct_transactions(read_card_txns(spark, folder))


def model_rows(txns: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Distinct transactions with label and every feature present (flags 0/1)."""
    return distinct_transactions(model_input(txns, KEY, features, LABEL))


def balanced_rows(txns: DataFrame, features: Sequence[str] = FEATURES, salt: str = "sample", n: int | None = None) -> DataFrame:
    """All fraud rows plus ``n`` valid ones (default: as many), first by ``(h(salt, txn_id), txn_id)``.

    ``txns`` may hold repeated deliveries.  They are counted by key and label
    alone, and only the few selected rows are deduplicated in full.
    """
    rows = model_input(txns, KEY, features, LABEL)
    chosen = undersample_mask(distinct_transactions(rows.select(KEY, LABEL)), n, salt=salt)
    return distinct_transactions(rows.filter(chosen))


def balanced_split(
    txns: DataFrame,
    features: Sequence[str] = FEATURES,
    split_salt: str = "split",
    weight: float = 0.7,
    checkpoint: bool = True,
) -> DataFrame:
    """Balanced rows with ``split`` ('train' / 'test') by the salted hash.

    The result is small (twice the fraud count) and reused by every fit and
    evaluation that follows, so it is checkpointed to shared storage: later
    iterative jobs read it directly instead of re-running the scan,
    deduplication and selection.
    """
    out = random_split(balanced_rows(txns, features), weight, split_salt)
    return reliable_checkpoint(out) if checkpoint else out


def balanced_stratified(
    txns: DataFrame, features: Sequence[str] = FEATURES, checkpoint: bool = True
) -> DataFrame:
    """Balanced rows with an exact stratified 70/30 ``split``."""
    out = stratified_split(balanced_rows(txns, features))
    return reliable_checkpoint(out) if checkpoint else out


def part(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col("split") == name)
