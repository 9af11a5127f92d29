"""Fixed-size bit tables of 64-bit values, looked up inside SQL expressions.

A table has the same size however many values it holds.  A value that was put
in is always found; others are found by chance, more often the fuller the
table is.  So it may only spare later, exact steps some work, or stand for a
vocabulary whose terms are counted by slot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecatch.functions.barriers import computed_once

SLOTS = 1 << 22


def slot_of(value: Column) -> Column:
    """The slot of a 64-bit value."""
    return value.bitwiseAND(SLOTS - 1)


def slot_table(slots: DataFrame) -> Column:
    """A bit table of the slots in the one column of ``slots``, as a scalar for expressions."""
    slot = F.col(slots.columns[0])
    words = slots.groupBy(F.shiftright(slot, 6).cast("long").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{slots.columns[0]}` & 63 as int))")).alias("bits"))
    every = slots.sparkSession.range(SLOTS // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    ordered = F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(ordered["bits"].alias("table")).scalar()


def with_scalar(rows: DataFrame, scalar: Column, name: str, expression: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with a column computed from a scalar query inside higher-order functions.

    Spark takes such a query there only by way of a column.  ``expression``
    must use it once: the optimiser then puts the query in its place, and the
    scalar is never copied into rows.
    """
    return computed_once(rows).withColumn("_scalar", scalar).select(*rows.columns, expression(F.col("_scalar")).alias(name))


def in_table(table: Column, slot: Column) -> Column:
    """Whether the table holds the slot."""
    word = F.get(table, F.shiftright(slot, 6).cast("int"))
    return F.call_function("getbit", word, slot.bitwiseAND(63).cast("int")) == 1
