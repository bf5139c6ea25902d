"""Cluster apps into market segments with k-means on followers, review count and positive share.

A single k-means run often converges to a poor local optimum, and each restart costs dozens of
passes over the data. Spark therefore aggregates the apps into a grid of bounded size, the restarts
run on that grid, and the best result is refined on all apps until it converges.
"""

import numpy as np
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
    greatest,
    lit,
    log,
    log1p,
    rint,
    stddev_pop,
)

from apptally.operators.daily import get_latest_complete_rows
from apptally.scratch import checkpoint_with_metrics

FEATURES = ("log_followers", "log_reviews", "positive_share")

_COORDINATE_COLUMNS = ("x", "y", "z")
_GRID_STEPS = 32
# The grid resolution is quadrupled on each axis while there are fewer occupied cells than this,
# so the cell count never exceeds 64 times this value.
_MIN_CELLS = 500
_NUM_RESTARTS = 16
_MAX_ITERATIONS_PER_RESTART = 40
# Refinement stops when at most this fraction of apps is closer to another segment's mean.
_CONVERGENCE_TOLERANCE = 0.005


def segment_apps(metrics: DataFrame, num_segments: int = 6, seed: int = 0) -> DataFrame:
    """Return each app's `FEATURES` and `segment`, numbered from 1 by ascending mean log followers.

    Features come from the app's latest complete row with at least one review and are scaled to
    unit variance. Fewer than `num_segments` are returned only if there are fewer distinct points.
    """
    reviews = col("positive_reviews").cast("double") + col("negative_reviews")
    features = (
        log1p("current_followers"),
        log(reviews),
        col("positive_reviews") / reviews,
    )
    latest = get_latest_complete_rows(metrics, min_reviews=1)
    apps, feature_stats = checkpoint_with_metrics(
        latest.select("app_id", *features).toDF("app_id", *FEATURES),
        **{
            name: array(F.min(name), F.max(name), stddev_pop(name)) for name in FEATURES
        },
    )
    coordinates, axis_ranges = {}, {}
    for axis, name in zip(_COORDINATE_COLUMNS, FEATURES):
        low, high, stddev = feature_stats[name]
        has_variance = low != high
        coordinates[axis] = (col(name) - low) / stddev if has_variance else lit(0.0)
        axis_ranges[axis] = (high - low) / stddev if has_variance else 1.0
    points = apps.withColumns(coordinates)

    cells = _aggregate_to_grid(points, axis_ranges)
    if len(cells) < 2:
        return apps.withColumn("segment", lit(1))
    rngs = np.random.default_rng(seed).spawn(_NUM_RESTARTS)
    runs = (
        _run_weighted_kmeans(cells, min(num_segments, len(cells)), rng) for rng in rngs
    )
    centroids, means = _refine_centroids(points, min(runs, key=lambda run: run[0])[1])
    labels = np.argsort(np.argsort(means[:, 0], kind="stable")) + 1
    return points.select(
        *apps.columns,
        lit(labels.tolist())[_nearest_centroid(centroids)].alias("segment"),
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array of the squared distances from a point to each centroid."""
    return array(
        *(
            sum(
                (col(axis) - coord) * (col(axis) - coord)
                for axis, coord in zip(_COORDINATE_COLUMNS, centroid)
            )
            for centroid in centroids.tolist()
        )
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances)) - 1


def _aggregate_to_grid(points: DataFrame, axis_ranges: dict[str, float]) -> np.ndarray:
    """Return the mean point of each occupied grid cell, with its app count in the last column."""
    resolution = float(_GRID_STEPS)
    while True:
        cell = array(
            *(
                rint(col(axis) * (resolution / axis_ranges[axis]))
                for axis in _COORDINATE_COLUMNS
            )
        )
        extent = greatest(*(F.max(axis) - F.min(axis) for axis in _COORDINATE_COLUMNS))
        grid = (
            points.groupBy(cell)
            .agg(*map(avg, _COORDINATE_COLUMNS), count("*"), extent)
            .collect()
        )
        if len(grid) >= _MIN_CELLS or not any(row[-1] for row in grid):
            return np.array(sorted(row[1:-1] for row in grid))
        resolution *= 4


def _run_weighted_kmeans(
    cells: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return the cost and centroids."""
    points, weights = cells[:, :-1], cells[:, -1]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (points[:, axis] - centroids[:, [axis]]) ** 2
            for axis in range(len(_COORDINATE_COLUMNS))
        )

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=0)
    for _ in range(_MAX_ITERATIONS_PER_RESTART):
        member_weights = weights * (
            squared_distances(centroids).argmin(axis=0)
            == np.arange(len(centroids))[:, None]
        )
        cluster_sizes = member_weights.sum(axis=1, keepdims=True)
        centroids = np.divide(
            member_weights @ points,
            cluster_sizes,
            out=centroids,
            where=cluster_sizes > 0,
        )
    return float(weights @ squared_distances(centroids).min(axis=0)), centroids


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all apps and return the final centroids and their cluster means."""
    previous_centroids = None
    while True:
        nearest = _nearest_centroid(centroids)
        is_reassigned = (
            lit(True)
            if previous_centroids is None
            else nearest != _nearest_centroid(previous_centroids)
        )
        cluster_stats = points.groupBy(nearest.alias("centre")).agg(
            array(*map(avg, _COORDINATE_COLUMNS)).alias("mean"),
            count("*").alias("apps"),
            count_if(is_reassigned).alias("moved"),
        )
        clusters = sorted(cluster_stats.collect())
        if sum(row.moved for row in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            row.apps for row in clusters
        ):
            return previous_centroids, centroids
        means = np.array([row.mean for row in clusters])
        if len(means) == len(centroids):
            previous_centroids, centroids = centroids, means
            continue
        # Reinitialize each empty cluster at the point farthest from its nearest centroid.
        while len(means) < len(centroids):
            farthest = (
                points.orderBy(array_min(_squared_distances(means)).desc())
                .select(*_COORDINATE_COLUMNS)
                .first()
            )
            means = np.vstack([means, farthest])
        previous_centroids, centroids = None, means
