"""Salted 60-bit hash used for every reproducible random choice.

``h(salt, k)`` is the integer value of the first 15 hex digits of
``md5("<salt>:<k>")`` with ``k`` written in decimal.  It depends only on the
key, never on partitioning or task order, so samples and splits are identical
on any cluster layout and can be re-derived by any SQL engine with ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_RANGE = 1 << HASH_BITS


def salted_hash(salt: str, key: str | Column) -> Column:
    """Column expression for ``h(salt, key)`` as a non-negative bigint."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def hash_uniform(salt: str, key: str | Column) -> Column:
    """``h(salt, key)`` scaled to a double in [0, 1)."""
    return salted_hash(salt, key).cast("double") / F.lit(float(HASH_RANGE))


def hash_bucket(salt: str, key: str | Column, buckets: int = 10000) -> Column:
    """``h(salt, key) mod buckets``."""
    return F.pmod(salted_hash(salt, key), F.lit(buckets))
