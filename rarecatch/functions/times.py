"""Times as whole numbers, for windows over spans of time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60_000_000  # microseconds
DAY = 24 * 60 * MINUTE


def microseconds(at: str) -> Column:
    """Microseconds since 1970 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col(at))


def merchant_key(name: str = "merchantName") -> Column:
    """A merchant's name in lower case without spaces around it."""
    return F.lower(F.trim(name))
