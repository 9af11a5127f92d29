"""Connected components of an undirected graph held as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecatch.session import reliable_checkpoint

IN_ONE_TASK = 500_000  # links, about 100 MB


def _stars(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Rewire each node's neighbours on one side of it to the smallest node among them."""
    if keep_larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("to"))
    joined = edges.join(least, "a")
    return joined.select(F.col("b").alias("a"), F.col("to").alias("b")).unionByName(least.select("a", F.col("to").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of a link; the component is its smallest node.

    Alternates two local rewirings until each component is a star around its
    smallest node.  The number of passes grows with the logarithm of the
    number of nodes; a node with very many links is only ever summarised by a
    minimum.  Self-links and links with a null end are ignored.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges = reliable_checkpoint(edges)
    seen = None
    while True:
        edges = reliable_checkpoint(_stars(_stars(edges, keep_larger=True), keep_larger=False))
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _joined(batches: Iterator[pa.RecordBatch]) -> dict[int, int]:
    """Union-find over links: for each node the smallest node that it is connected with."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = above
        return node

    for part in batches:
        for a, b in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {node: root(node) for node in list(parent)}


def _table(groups: dict[int, int], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(groups), pa.int64()), pa.array(list(groups.values()), pa.int64())], names)


def union_find(links: DataFrame) -> DataFrame:
    """``(node, component)`` as :func:`connected_components` gives, from ``(a, b)`` without nulls.

    Each batch of links is first reduced to one link a node.  If few are left,
    one task joins them; otherwise they are joined by passes over all tasks.
    """
    reduced = reliable_checkpoint(links.mapInArrow(lambda parts: (_table(_joined(iter([part])), ["a", "b"]) for part in parts), "a long, b long"))
    if reduced.count() > IN_ONE_TASK:
        return connected_components(reduced)
    return reduced.coalesce(1).mapInArrow(lambda parts: iter([_table(_joined(parts), ["node", "component"])]), "node long, component long")
