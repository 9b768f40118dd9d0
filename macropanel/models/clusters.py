"""Inflation and yield regimes from k-means clustering of all entity-months.

Standard k-means scans all points on each of dozens of iterations. Because the points are two-dimensional,
they can be pre-aggregated onto a fixed-size grid, where restarts and iterations are cheap. The centroids
are then refined on the full data, usually in one pass. Every iteration reduces the squared error, so both
loops converge.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.rates import clip
from macropanel.schemas import ENTITY
from macropanel.scratch import materialize_measuring

# Both coordinates are clipped to this range so that a data entry error cannot form its own cluster.
RATE_RANGE = (-10.0, 20.0)

_GRID_RESOLUTION = 200
_RESTARTS = 5
_CONVERGENCE_TOLERANCE = 0.02


def rate_regimes(metrics: DataFrame, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Assign each valid month to the nearest of ``num_clusters`` centroids, numbered by ascending inflation."""
    x, y = F.col("x"), F.col("y")
    points, stats = materialize_measuring(
        metrics.select(
            *ENTITY,
            "date",
            clip(F.col("inflation_yoy"), *RATE_RANGE).alias("x"),
            clip(F.col("dgs10"), *RATE_RANGE).alias("y"),
        ),
        "regimes",
        extent=F.greatest(F.max(x) - F.min(x), F.max(y) - F.min(y)),
    )
    cell_size = (stats["extent"] or 1.0) / _GRID_RESOLUTION
    cells = _collect_group_means(
        points, F.floor(x / cell_size), F.floor(y / cell_size)
    )[:, 2:]
    centroids = (
        _weighted_kmeans(cells[:, :2], cells[:, 2], num_clusters, seed)
        if len(cells)
        else np.zeros((1, 2))
    )

    while True:
        centroids = centroids[np.argsort(centroids[:, 0])]
        cluster_stats = _collect_group_means(points, _nearest_centroid_index(centroids))
        regimes = cluster_stats[:, 0].astype(int)
        means = cluster_stats[:, 1:3]
        if (
            np.linalg.norm(means - centroids[regimes], axis=1) <= _CONVERGENCE_TOLERANCE
        ).all():
            break
        centroids[regimes] = means

    return points.withColumn("regime", _nearest_centroid_index(centroids)).select(
        *ENTITY,
        "date",
        "regime",
        F.get(F.lit(centroids[:, 0].tolist()), "regime").alias("centre_inflation"),
        F.get(F.lit(centroids[:, 1].tolist()), "regime").alias("centre_dgs10"),
    )


def _collect_group_means(points: DataFrame, *keys: Column) -> np.ndarray:
    """Collect sorted ``(*keys, mean x, mean y, count)`` rows to the driver. The keys must have low cardinality."""
    groups = points.groupBy(*keys).agg(F.avg("x"), F.avg("y"), F.count("*")).collect()
    return np.array(sorted(groups), dtype=float).reshape(-1, len(keys) + 3)


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    distances = F.array(
        *(F.hypot(F.col("x") - x, F.col("y") - y) for x, y in centroids.tolist())
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Run weighted k-means from several k-means++ initializations and return the lowest-error centroids."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells.T - centroids[:, :, None]) ** 2).sum(axis=1)

    def fit_once() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < num_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=0)
        while True:
            assignments = squared_distances(centroids).argmin(axis=0)
            member_weights = weights * (assignments == np.unique(assignments)[:, None])
            centroids, previous = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True),
                centroids,
            )
            if centroids.shape == previous.shape and np.allclose(
                centroids, previous, rtol=0, atol=1e-9
            ):
                return centroids

    runs = (fit_once() for _ in range(_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=0)
    )
