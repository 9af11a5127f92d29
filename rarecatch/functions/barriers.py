"""Keep expensive per-row expressions from being re-evaluated.

Catalyst inlines a projected column into every expression that uses it
(collapsing projections, pushing filters below projections).  For cheap
columns that is ideal; for a column such as a parsed text record it means
parsing the same text once per use.  Passing rows through a one-element
``explode`` is a generator boundary the optimizer does not inline across, so
columns computed before it are evaluated exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with every column evaluated once per row."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.explode(F.array(row)).alias("_row")).select("_row.*")


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, without copying its columns' expressions.

    A plain ``filter`` on a computed column is pushed below the projection
    that computes it, duplicating the computation inside the predicate.
    Emitting each row through a zero-or-one element array avoids that.
    """
    kept = F.when(condition, F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    return df.select(F.explode(kept).alias("_row")).select("_row.*")
