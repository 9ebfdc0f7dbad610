"""K-means clustering with deterministic initialization.

MLlib's k-means is randomly initialized, so its result depends on partitioning and has no minimum
quality guarantee. This implementation starts from equal-sized buckets along the first feature. No
iteration increases within-cluster variance, so the result is at least as good as that bucketing.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import summarize
from tallymill.operators.ranking import number_rows
from tallymill.plans.scratch import materialize

Point = tuple[float, ...]


def add_clusters(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    *,
    tolerance: float = 0.01,
    name: str = "cluster",
) -> DataFrame:
    """Add a cluster ID from 1 to `k`, numbered in ascending centroid order.

    Iteration stops when the fraction of rows closer to another centroid than to their own is at
    most `tolerance`. All `k` IDs are used if there are at least `k` distinct points. Each iteration
    is one aggregation that returns `k` rows. Features must be finite and non-null.
    """
    points_df = materialize(df, "points")
    squared_norm = sum(F.col(feature) ** 2 for feature in features)
    row_count, finite_count = points_df.agg(
        F.count("*"), F.count_if(squared_norm < math.inf)
    ).first()
    if finite_count < row_count:
        raise ValueError(
            f"{row_count - finite_count} rows have a null or non-finite feature"
        )
    if row_count == 0:
        return points_df.withColumn(name, F.lit(1))

    numbered_df = number_rows(points_df, [features[0], key], name="_position")
    initial_assignment = F.floor((F.col("_position") - 1) * k / row_count)
    means, _ = _update_centroids(
        numbered_df, features, initial_assignment, initial_assignment
    )
    assignment = F.lit(-1)
    while True:
        centroids = _reseed_empty_clusters(points_df, features, list(means.values()), k)
        next_assignment = _nearest_centroid(features, centroids)
        next_means, reassigned_count = _update_centroids(
            points_df, features, next_assignment, assignment
        )
        if len(centroids) == len(means) and reassigned_count <= tolerance * row_count:
            break
        assignment, means = next_assignment, next_means

    sorted_cluster_ids = F.lit(sorted(means, key=means.get))
    return points_df.withColumn(
        name, F.array_position(sorted_cluster_ids, assignment).cast("int")
    )


def _update_centroids(
    points_df: DataFrame,
    features: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> tuple[dict[int, Point], int]:
    """Return the centroid of each non-empty cluster and the number of reassigned rows."""
    assigned_df = points_df.withColumn("_cluster", assignment)
    clusters_df = summarize(
        assigned_df,
        "_cluster",
        mean=F.array(*map(F.avg, features)),
        moved=F.count_if(F.col("_cluster") != previous_assignment),
    )
    rows = sorted(clusters_df.collect())
    return {row["_cluster"]: tuple(row.mean) for row in rows}, sum(
        row.moved for row in rows
    )


def _reseed_empty_clusters(
    points_df: DataFrame, features: Sequence[str], centroids: list[Point], k: int
) -> list[Point]:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    if len(centroids) < k:
        k = points_df.select(*features).distinct().limit(k).count()
    while len(centroids) < k:
        min_squared_distance = F.array_min(_squared_distances(features, centroids))
        ((_, *farthest_point),) = points_df.agg(
            F.max(F.struct(min_squared_distance, *features))
        ).first()
        centroids = [*centroids, tuple(farthest_point)]
    return centroids


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        diffs = [
            F.col(name) - value for name, value in zip(features, centroid, strict=True)
        ]
        return sum(diff * diff for diff in diffs)

    return F.array(*map(squared_distance, centroids))


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
