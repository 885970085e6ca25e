"""Cluster rows into equal-sized ntile buckets or by distance with k-means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tapemart.operators.aggregates import with_group_positions

CLUSTER = "cluster"

# Round centroids so that floating-point summation order cannot change a point's assignment.
_CENTROID_DECIMALS = 9


def assign_ntile_clusters(
    df: DataFrame, order_by: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add ``cluster`` as a zero-based SQL ``ntile``, without sorting all rows in one task."""
    # The first ``group_size % num_clusters`` clusters each get one extra row.
    start_exprs = [
        f"{n} * (group_size div {num_clusters}) + least({n}, group_size % {num_clusters})"
        for n in range(1, num_clusters)
    ]
    cluster_expr = " + ".join(
        ["0L", *[f"int(position >= {start})" for start in start_exprs]]
    )
    return with_group_positions(df, [], order_by).select(
        *df.columns, expr(cluster_expr).alias(CLUSTER)
    )


def run_kmeans(
    points: DataFrame, features: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Run Lloyd's k-means to convergence, starting from the assignments in ``cluster``.

    No iteration increases the within-cluster sum of squares, so the result is no worse than the initial
    clustering. Each iteration is one aggregation over ``points``, which should be materialized, and collects
    one row per pair of clusters. Iteration stops once at most a ``tolerance`` fraction of points would move.
    """
    assignment = col(CLUSTER)
    transitions = _aggregate_reassignments(points, features, assignment, assignment)
    while transitions:
        next_assignment = _find_nearest_centroid(
            features, _compute_centroids(transitions, features)
        )
        transitions = _aggregate_reassignments(
            points, features, assignment, next_assignment
        )
        num_reassigned = sum(
            row["size"] for row in transitions if row["source"] != row["target"]
        )
        if num_reassigned <= tolerance * sum(row["size"] for row in transitions):
            break
        assignment = next_assignment
    return points.withColumn(CLUSTER, assignment)


def _aggregate_reassignments(
    points: DataFrame, features: Sequence[str], source: Column, target: Column
) -> list:
    feature_sums = [F.sum(feature).alias(feature) for feature in features]
    grouped = points.groupBy(source.alias("source"), target.alias("target"))
    return grouped.agg(count("*").alias("size"), *feature_sums).collect()


def _compute_centroids(
    transitions: list, features: Sequence[str]
) -> dict[int, list[float]]:
    centroids = {}
    for cluster in {row["target"] for row in transitions}:
        cluster_rows = [row for row in transitions if row["target"] == cluster]
        size = sum(row["size"] for row in cluster_rows)
        centroids[cluster] = [
            round(sum(row[name] for row in cluster_rows) / size, _CENTROID_DECIMALS)
            for name in features
        ]
    return centroids


def _find_nearest_centroid(
    features: Sequence[str], centroids: dict[int, list[float]]
) -> Column:
    candidates = []
    for cluster, centroid in centroids.items():
        squared_distance = " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(features, centroid)
        )
        candidates.append(
            f"struct({squared_distance} AS distance, {cluster}L AS {CLUSTER})"
        )
    return expr(f"array_min(array({', '.join(candidates)})).{CLUSTER}")
