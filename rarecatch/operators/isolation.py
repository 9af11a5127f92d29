"""How unusual transactions are, by isolation trees that need no labels.

A tree splits a few hundred transactions at random values until each stands
alone.  Unusual ones are alone after few splits.  The trees grow from a sample
whose size depends on their number only, one task a tree, so they are small
enough to be sent to every task that scores transactions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import FEATURES, FLAGS, KEY, all_present, encode_flags
from ..functions.hashing import HASH_RANGE
from ..session import reliable_checkpoint
from .sampling import ALL, hash_cutoffs
from .transactions import distinct_transactions

TREES = 100
ROWS_PER_TREE = 256
DEPTH = 8
NODE = "tree int, node int, feature int, threshold double, path double"


def _drawn(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def expected_depth(rows: int) -> float:
    """Mean number of further splits that would set each of so many rows apart."""
    if rows <= 2:
        return float(rows == 2)
    return 2 * (math.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


def _grown(tree: int, values: np.ndarray, depth: int) -> Iterator[tuple]:
    """``NODE`` for each node of a tree; the children of node n are 2n and 2n + 1, a leaf has feature -1."""
    waiting = [(1, 0, values)]
    while waiting:
        node, above, rows = waiting.pop()
        varying = np.flatnonzero(rows.max(axis=0) > rows.min(axis=0)) if len(rows) else []
        if above == depth or not len(varying):
            yield tree, node, -1, 0.0, above + expected_depth(len(rows))
            continue
        feature = int(varying[_drawn(f"{tree}:{node}:0") % len(varying)])
        column = rows[:, feature]
        threshold = float(column.min() + _drawn(f"{tree}:{node}:1") / HASH_RANGE * (column.max() - column.min()))
        yield tree, node, feature, threshold, 0.0
        below = column < threshold
        waiting += [(2 * node, above + 1, rows[below]), (2 * node + 1, above + 1, rows[~below])]


def _sample(rows: DataFrame, wanted: int) -> tuple[DataFrame, int]:
    """The first ``wanted`` rows by hash of their key, with their ``number`` from 0; and the count of all rows."""
    hashed = rows.withColumn("_h", F.conv(F.substring(F.md5(F.col(KEY).cast("string")), 1, 15), 16, 10).cast("bigint"))
    cutoffs, totals = hash_cutoffs(hashed.select("_h", KEY), lambda _: {0: wanted}, False, KEY)
    last = cutoffs.get(0, ALL)
    if last != ALL:
        hashed = hashed.where(F.struct("_h", KEY) <= F.struct(F.lit(last[0]).cast("bigint"), F.lit(last[1]).cast("bigint")))
    number = F.row_number().over(Window.orderBy("_h", KEY)) - 1  # of a sample with a fixed size
    return hashed.withColumn("number", number).drop("_h"), totals.get(0, 0)


def isolation_forest(
    txns: DataFrame, features: Sequence[str] = FEATURES, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE, depth: int = DEPTH
) -> DataFrame:
    """``(txn_id, mean_path, score)``: the score nears 1 for unusual transactions.

    ``mean_path`` is the mean depth at which the trees set a transaction apart.
    Repeated deliveries count once, and transactions without all features are
    left out.  The score is null if there are fewer than two transactions.
    """
    rows = encode_flags(txns.select(KEY, *features), [c for c in FLAGS if c in features])
    rows = distinct_transactions(rows.where(all_present(rows, features))).select(KEY, *[F.col(c).cast("double").alias(c) for c in features])
    rows = reliable_checkpoint(rows)
    sample, total = _sample(rows, trees * rows_per_tree)
    size = min(rows_per_tree, total)
    if not size:
        return rows.select(KEY, F.lit(None).cast("double").alias("mean_path"), F.lit(None).cast("double").alias("score"))

    places = rows.sparkSession.range(trees * size).select(
        F.floor(F.col("id") / size).cast("int").alias("tree"), ((F.floor(F.col("id") / size) * rows_per_tree + F.col("id") % size) % total).alias("number")
    )

    def grow(part: pd.DataFrame) -> pd.DataFrame:
        nodes = _grown(int(part["tree"].iloc[0]), part[list(features)].to_numpy(), depth)
        return pd.DataFrame(list(nodes), columns=["tree", "node", "feature", "threshold", "path"])

    nodes = places.join(sample, "number").select("tree", *features).groupBy("tree").applyInPandas(grow, NODE).toPandas()
    at = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
    feature = np.full((trees, 2 << depth), -1)
    threshold, path = np.zeros(feature.shape), np.zeros(feature.shape)
    feature[at], threshold[at], path[at] = nodes["feature"], nodes["threshold"], nodes["path"]

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = np.column_stack([c.to_numpy() for c in part.columns[1:]])
            each, paths = np.arange(part.num_rows), np.zeros(part.num_rows)
            for tree in range(trees):
                node = np.ones(part.num_rows, np.int64)
                for _ in range(depth):
                    by = feature[tree, node]
                    node = np.where(by < 0, node, 2 * node + (values[each, by] >= threshold[tree, node]))
                paths += path[tree, node]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(paths / trees)], [KEY, "mean_path"])

    score = F.pow(F.lit(2.0), -F.col("mean_path") / expected_depth(size)) if size > 1 else F.lit(None).cast("double")
    return rows.mapInArrow(scored, f"{KEY} long, mean_path double").withColumn("score", score)
