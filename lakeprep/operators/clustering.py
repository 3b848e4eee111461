"""k-means over an array column, initialised from a caller-supplied cluster assignment.

MLlib's DataFrame API only supports random initial centroids. Starting from a sensible assignment
makes the result reproducible and never worse than that assignment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    when,
    zip_with,
)

from lakeprep.functions.expressions import array_sum

Centroids = Mapping[int, Sequence[float]]

_CONVERGENCE_THRESHOLD = 0.02
_SQUARED_DISTANCE_EPSILON = 1e-20


def squared_distance(features_col: str, centroid: Sequence[float]) -> Column:
    # Array literals are passed to generated code as data, so new centroids need no recompilation.
    values = expr(f"array({', '.join(f'{value:.17e}' for value in centroid)})")
    return array_sum(zip_with(features_col, values, lambda a, b: (a - b) * (a - b)))


def nearest_centroid(features_col: str, centroids: Centroids) -> Column:
    """Return ``struct<squared_distance, cluster>`` for the nearest centroid, or null if none."""
    candidates = [
        struct(squared_distance(features_col, centroid), lit(cluster))
        for cluster, centroid in centroids.items()
    ]
    candidate_array = array(*candidates).cast(
        "array<struct<squared_distance: double, cluster: int>>"
    )
    return array_min(candidate_array)


def _update_centroids(
    df: DataFrame, features_col: str, old_cluster: Column, new_cluster: Column
) -> tuple[dict[int, list[float]], float]:
    """Return the centroid of each new cluster and the fraction of rows that were reassigned."""
    stats = (
        df.select(features_col, old_cluster.alias("old"), new_cluster.alias("new"))
        .select("old", "new", posexplode(features_col))
        .groupBy("new", "pos")
        .agg(avg("col"), F.count("*"), count_if(col("old") != col("new")))
    )
    means, total_count, total_reassigned = {}, 0, 0
    for cluster, _, mean, count, num_reassigned in sorted(stats.collect()):
        means.setdefault(cluster, []).append(mean)
        total_count = total_count + count
        total_reassigned = total_reassigned + num_reassigned
    return means, total_reassigned / max(total_count, 1)


def _fill_empty_clusters(
    df: DataFrame, features_col: str, centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the row that is farthest from its nearest centroid."""
    centroids = dict(centroids)
    for cluster in sorted(set(range(k)) - set(centroids)):
        distance = nearest_centroid(features_col, centroids)["squared_distance"]
        farthest = df.agg(F.max(struct(distance.alias("gap"), features_col))).first()[0]
        if farthest is None or farthest["gap"] <= _SQUARED_DISTANCE_EPSILON:
            break
        centroids[cluster] = farthest[features_col]
    return centroids


def k_means(
    df: DataFrame, features_col: str, k: int, start: Column
) -> tuple[DataFrame, Centroids]:
    """Run k-means from the cluster IDs ``start``, all below ``k``, until few rows would move.

    Returns the rows with ``cluster`` and ``squared_distance`` to its centroid, and the centroids.
    There are fewer than ``k`` clusters only if there are fewer distinct rows. ``df`` is scanned
    once per iteration, so it should be materialized.
    """
    assignment = start
    means, _ = _update_centroids(df, features_col, assignment, assignment)
    while means:
        centroids = _fill_empty_clusters(df, features_col, means, k)
        nearest = nearest_centroid(features_col, centroids)["cluster"]
        next_means, reassigned_fraction = _update_centroids(
            df, features_col, assignment, nearest
        )
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD and set(centroids) == set(
            means
        ) == set(next_means):
            break
        assignment, means = nearest, next_means

    result = lit(None).cast("struct<cluster: int, squared_distance: double>")
    for index, (cluster, mean) in enumerate(means.items()):
        cluster_result = struct(
            lit(index).alias("cluster"),
            squared_distance(features_col, mean).alias("squared_distance"),
        )
        result = when(col("_cluster") == cluster, cluster_result).otherwise(result)
    clustered = df.withColumn("_cluster", assignment).withColumn("_result", result)
    return clustered.select(*df.columns, "_result.*"), dict(enumerate(means.values()))
