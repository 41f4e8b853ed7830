"""K-means with a scale-independent convergence check.

MLlib stops once the centers move by less than a fixed tolerance. After standardization, one outlier
can compress all other points to within that tolerance, so the MLlib result is only used to
initialize further Lloyd iterations.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    transform,
)

from courtline.session import map_concurrently

MAX_REASSIGNED_FRACTION = 0.01
MAX_ITERATIONS = 300

_RESTARTS = 4

Centers = list[list[float]]


def _nearest(point: Column, centers: Centers) -> Column:
    """Return a struct of the ``squared`` distance to the nearest center and its ``cluster`` index."""

    def compute_distance(center: Column, index: Column) -> Column:
        diffs = [point[axis] - center[axis] for axis in range(len(centers[0]))]
        return struct(
            sum(diff * diff for diff in diffs).alias("squared"), index.alias("cluster")
        )

    return array_min(transform(lit(centers), compute_distance))


def _run_kmeans(points: DataFrame, centers: Centers) -> tuple[float, Centers]:
    """Run Lloyd iterations until convergence and return the cost and centers.

    Converges when no cluster is empty and at most ``MAX_REASSIGNED_FRACTION`` of the points change
    cluster. Each pass computes the current cluster means and counts reassignments since the last pass.
    """
    point, prev_centers = col("point"), None
    mean = array(*[avg(point[axis]) for axis in range(len(centers[0]))])
    for _ in range(MAX_ITERATIONS):
        clusters = (
            points.select(
                point,
                _nearest(point, centers).alias("now"),
                _nearest(point, prev_centers or centers).alias("before"),
            )
            .groupBy("now.cluster")
            .agg(
                mean.alias("mean"),
                count("*").alias("size"),
                count_if(col("now.cluster") != col("before.cluster")).alias("moved"),
                F.sum("now.squared").alias("cost"),
                F.max(struct("now.squared", point)).alias("farthest"),
            )
            .collect()
        )
        reassigned, total, cost = (
            sum(cluster[name] for cluster in clusters)
            for name in ("moved", "size", "cost")
        )
        if prev_centers and reassigned <= MAX_REASSIGNED_FRACTION * total:
            return cost, prev_centers
        means = [cluster.mean for cluster in sorted(clusters)]
        num_empty = len(centers) - len(means)
        prev_centers = None if num_empty else centers
        centers = (
            means + [max(cluster.farthest for cluster in clusters).point] * num_empty
        )
    raise ArithmeticError(f"The clusters did not settle in {MAX_ITERATIONS} steps.")


def with_cluster(df: DataFrame, column: str, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` ID for an array column, using the best of several restarts to avoid poor local minima.

    Produces ``num_clusters`` non-empty clusters, unless there are fewer distinct points.
    """
    points = df.select(col(column).alias("point"))
    distinct_points = [row.point for row in points.distinct().take(num_clusters + 1)]
    if len(distinct_points) <= num_clusters:
        point_array = array(*map(lit, distinct_points)).cast("array<array<double>>")
        return df.withColumn(
            "cluster", array_position(point_array, col(column)).cast("int")
        )

    def fit_with_seed(seed: int) -> tuple[float, Centers]:
        vectors = points.select(array_to_vector("point").alias("features"))
        initial_model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=5e-3).fit(
            vectors
        )
        initial_centers = [center.tolist() for center in initial_model.clusterCenters()]
        return _run_kmeans(points, (initial_centers + distinct_points)[:num_clusters])

    _, centers = min(map_concurrently(df.sparkSession, fit_with_seed, range(_RESTARTS)))
    return df.withColumn("cluster", _nearest(col(column), centers).cluster)
