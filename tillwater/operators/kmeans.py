"""K-means with no empty clusters and with results that are independent of partitioning.

MLlib's k-means guarantees neither. Centroids are initialised from a small hash-based sample, then
refined on all points with one aggregation per iteration until almost no assignments change.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwater.functions.numbers import mean_of

CONVERGENCE_THRESHOLD = 0.995
MAX_ITERATIONS = 500
_SEED_SAMPLE_PER_CLUSTER = 64
_SEED_ATTEMPTS, _SEED_STEPS = 16, 10


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _init_centroids(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ runs on distinct sample points."""
    rng = np.random.default_rng(seed)

    def fit_sample() -> np.ndarray:
        centroids = sample[rng.integers(len(sample), size=1)]
        while len(centroids) < k:
            weights = _squared_distances(sample, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(sample, p=weights / weights.sum())]
            )
        for _ in range(_SEED_STEPS):
            labels = _squared_distances(sample, centroids).argmin(axis=1)
            for cluster in np.unique(labels):
                centroids[cluster] = sample[labels == cluster].mean(axis=0)
        return centroids

    runs = (fit_sample() for _ in range(_SEED_ATTEMPTS))
    return min(
        runs,
        key=lambda centroids: _squared_distances(sample, centroids).min(axis=1).sum(),
    )


def _squared_distances_to_centroids(
    centroids: np.ndarray, features: Sequence[str]
) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(features, centroid)
        )
        for centroid in centroids.tolist()
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid_index(centroids: np.ndarray, features: Sequence[str]) -> Column:
    distances = _squared_distances_to_centroids(centroids, features)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def kmeans(
    points: DataFrame, key: str, features: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Assign each point a ``cluster_no`` and compute its ``distance`` to that cluster's centroid.

    Clusters are numbered from 1 in order of their minimum ``key``. There are fewer than ``k`` only
    if there are fewer distinct points. ``points`` is scanned on every iteration, so checkpoint it.
    """
    features = list(features)
    hashed_df = points.groupBy(features).agg(
        F.min(F.xxhash64(F.lit(seed), key)).alias("draw")
    )
    sample = np.array(
        hashed_df.orderBy("draw").select(features).take(k * _SEED_SAMPLE_PER_CLUSTER)
    )
    if not len(sample):
        return points.select(
            key, F.lit(1).alias("cluster_no"), F.lit(0.0).alias("distance")
        )
    k = min(k, len(sample))

    prev_centroids, centroids, min_keys = None, _init_centroids(sample, k, seed), None
    for _ in range(MAX_ITERATIONS):
        is_unchanged = (
            F.lit(False)
            if prev_centroids is None
            else _nearest_centroid_index(prev_centroids, features) == F.col("cluster")
        )
        clusters = (
            points.withColumn("cluster", _nearest_centroid_index(centroids, features))
            .groupBy("cluster")
            .agg(
                F.count("*").alias("n_points"),
                F.count_if(is_unchanged).alias("n_stayed"),
                F.min(key).alias("first_key"),
                F.array(*map(mean_of, features)).alias("mean"),
            )
            .collect()
        )
        if sum(c.n_stayed for c in clusters) >= CONVERGENCE_THRESHOLD * sum(
            c.n_points for c in clusters
        ):
            break
        clusters.sort()
        prev_centroids = centroids
        centroids = np.array([cluster.mean for cluster in clusters])
        min_keys = [cluster.first_key for cluster in clusters]
        while len(centroids) < k:
            min_sq_distance = F.array_min(
                _squared_distances_to_centroids(centroids, features)
            )
            farthest = (
                points.orderBy(min_sq_distance.desc(), key).select(features).first()
            )
            prev_centroids = None
            centroids = np.vstack([centroids, farthest])
    else:
        raise RuntimeError(f"The clusters did not settle in {MAX_ITERATIONS} steps")

    # ``centroids`` are the exact means of the converged assignments given by ``prev_centroids``.
    cluster_numbers = [sorted(min_keys).index(min_key) + 1 for min_key in min_keys]
    return points.withColumn(
        "cluster", _nearest_centroid_index(prev_centroids, features)
    ).select(
        key,
        F.get(F.lit(cluster_numbers), "cluster").alias("cluster_no"),
        F.sqrt(
            F.get(_squared_distances_to_centroids(centroids, features), "cluster")
        ).alias("distance"),
    )
