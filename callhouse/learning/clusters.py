"""k-means clustering that also handles small and empty inputs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callhouse.plans.steps import run_in_parallel


@dataclass(frozen=True)
class Clusters:
    """Cluster centroids and sizes, plus a transform that adds each row's `cluster` index."""

    centres: list[np.ndarray]
    sizes: list[int]
    assign: Callable[[DataFrame], DataFrame]


def fit_kmeans(
    features_df: DataFrame, max_clusters: int, iterations: int, starts: int = 1
) -> Clusters:
    """Fit up to `max_clusters` clusters to `features`, keeping the lowest-cost of `starts` runs.

    Each run has a fixed seed. MLlib fails if initialisation finds fewer distinct points than
    clusters, so with few distinct points, k is capped at their count and initialisation runs for k
    steps. A single distinct point yields one cluster, and an empty input yields none.
    """
    distinct_limit = 10 * max_clusters
    num_distinct = (
        features_df.select(F.xxhash64("features"))
        .distinct()
        .limit(distinct_limit)
        .count()
    )
    if num_distinct < 2:
        centroids = [row.features.toArray() for row in features_df.take(1)]
        sizes = [features_df.count()] * num_distinct
        return Clusters(centroids, sizes, lambda df: df.withColumn("cluster", F.lit(0)))

    k = min(max_clusters, num_distinct)
    params = {
        "k": k,
        "initSteps": 2 if num_distinct == distinct_limit else k,
        "maxIter": iterations,
    }
    fit_tasks = (
        partial(KMeans(seed=seed, predictionCol="cluster", **params).fit, features_df)
        for seed in range(1, starts + 1)
    )
    best_model = min(
        run_in_parallel(features_df.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = best_model.clusterCenters()
    return Clusters(
        centroids,
        best_model.summary.clusterSizes[: len(centroids)],
        best_model.transform,
    )
