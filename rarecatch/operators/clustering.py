"""Nearest-centre assignment and the silhouette under squared Euclidean distance.

Both work on plain feature columns with JVM expressions, so they run inside
whole-stage code generation, work the same on batch and streaming
DataFrames, and need no Python on the executors.

The silhouette uses per-cluster sufficient statistics instead of pairwise
distances.  For squared Euclidean distance the sum of distances from a
point x to all members of cluster C is

    sum_{y in C} |x - y|^2 = n_C |x - mu_C|^2 + SSE_C,

where SSE_C = n_C * sum_j var_pop(C, j).  One aggregation pass collects
(n, mean, var_pop) per cluster and feature -- k rows -- and a second
projection scores every row, so the cost is linear in the rows instead of
quadratic.  Spark's variance aggregates are numerically stable, and distances
are taken from differences to the cluster means, so large raw values such as
account numbers do not lose precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_distance(columns: Sequence[str], center: Sequence[float]) -> Column:
    """``sum_j (x_j - c_j)^2`` as a column expression."""
    terms = [F.pow(F.col(c).cast("double") - F.lit(float(v)), 2) for c, v in zip(columns, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_center(
    columns: Sequence[str], centers: Sequence[Sequence[float]]
) -> tuple[Column, Column]:
    """(cluster index, squared distance) of the nearest centre; ties go to the lower index."""
    dists = [squared_distance(columns, c) for c in centers]
    best_d = F.least(*dists) if len(dists) > 1 else dists[0]
    idx = None
    for i in range(len(dists) - 1, -1, -1):
        idx = F.lit(i) if idx is None else F.when(dists[i] == best_d, F.lit(i)).otherwise(idx)
    return idx.cast("int"), best_d


def assign_clusters(
    df: DataFrame,
    columns: Sequence[str],
    centers: Sequence[Sequence[float]],
    cluster: str = "cluster",
    distance: str = "distance",
) -> DataFrame:
    """Adds the nearest centre's index and its squared distance."""
    idx, d = nearest_center(columns, centers)
    return df.withColumn("_d", d).withColumn(cluster, idx).withColumnRenamed("_d", distance)


def cluster_statistics(df: DataFrame, columns: Sequence[str], cluster: str) -> list[dict]:
    """Per-cluster count, means and population variances (k small rows)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.var_pop(x).alias(f"_v{i}")]
    rows = df.groupBy(cluster).agg(*aggs).collect()
    stats = []
    for r in rows:
        n = r["_n"]
        means = [r[f"_m{i}"] for i in range(len(columns))]
        sse = n * sum(r[f"_v{i}"] or 0.0 for i in range(len(columns)))
        stats.append({"cluster": r[cluster], "n": n, "mean": means, "sse": sse})
    return sorted(stats, key=lambda s: s["cluster"])


def silhouette_scores(df: DataFrame, columns: Sequence[str], cluster: str) -> DataFrame:
    """Adds ``silhouette``, each row's (b - a) / max(a, b) with squared distances.

    ``a`` is the mean distance to the other members of the row's cluster and
    ``b`` the smallest mean distance to another cluster's members; a lone
    member scores 0.  Fails when fewer than two clusters are present.
    """
    stats = cluster_statistics(df, columns, cluster)
    return df.withColumn("silhouette", silhouette_column(stats, columns, cluster))


def silhouette_column(stats: list[dict], columns: Sequence[str], cluster: str) -> Column:
    """Per-row silhouette given :func:`cluster_statistics` of the scored rows."""
    if len(stats) < 2:
        raise ValueError(f"silhouette needs at least two clusters, found {len(stats)}")
    cid = F.col(cluster)
    dist = {s["cluster"]: squared_distance(columns, s["mean"]) for s in stats}
    a_expr = None
    for s in stats:
        n = s["n"]
        own = (
            F.lit(None).cast("double")
            if n < 2
            else (F.lit(float(n)) * dist[s["cluster"]] + F.lit(s["sse"])) / F.lit(float(n - 1))
        )
        a_expr = F.when(cid == s["cluster"], own) if a_expr is None else a_expr.when(cid == s["cluster"], own)
    b_terms = []
    for s in stats:
        other = dist[s["cluster"]] + F.lit(s["sse"] / s["n"])
        b_terms.append(F.when(cid != s["cluster"], other))
    b_expr = F.least(*b_terms) if len(b_terms) > 1 else b_terms[0]
    lone = cid.isin(*[s["cluster"] for s in stats if s["n"] < 2])
    a, b = a_expr, b_expr
    return (
        F.when(lone, F.lit(0.0))
        .when(F.greatest(a, b) == 0, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )


def mean_silhouette(df: DataFrame, columns: Sequence[str], cluster: str) -> DataFrame:
    """One row: ``rows`` and the mean ``silhouette``."""
    return silhouette_scores(df, columns, cluster).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("silhouette").alias("silhouette")
    )
