"""Cluster daily load shapes into typical patterns with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.numbers import sum_columns
from windrow.operators.shapes import HOURS_PER_DAY, SHAPE_KEYS
from windrow.sources.scratch import checkpoint

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.01


def assign_clusters(shapes: DataFrame, n_clusters: int, n_init: int = 2) -> DataFrame:
    """Add a ``cluster_id`` to every shape, using the best of ``n_init`` seeded k-means runs."""
    vectors = checkpoint(shapes).withColumn("features", array_to_vector(F.col("shape")))
    if vectors.isEmpty():
        return shapes.withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(
        k=n_clusters,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="cluster_id",
    )
    best_model = min(
        (kmeans.setSeed(seed).fit(vectors) for seed in range(n_init)),
        key=_model_selection_key,
    )
    return best_model.transform(vectors).drop("features")


def cluster_centres(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size and ``centre`` (the mean of its shapes)."""
    centre = F.array(*(F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY)))
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("n"), centre.alias("centre")
    )


def distances_to_centres(assignments: DataFrame, centres: DataFrame) -> DataFrame:
    """Return the Euclidean ``distance`` from each shape to its cluster centre."""
    diffs = (
        F.col("shape")[hour] - F.col("centre")[hour] for hour in range(HOURS_PER_DAY)
    )
    distance = F.sqrt(sum_columns(diff * diff for diff in diffs))
    # Safe to broadcast: there is one row per cluster, regardless of the number of shapes.
    joined = assignments.join(F.broadcast(centres), "cluster_id")
    return joined.select(*SHAPE_KEYS, "cluster_id", distance.alias("distance"))


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
