"""Approximate nearest-neighbour search for apps with correlated daily follower changes.

Each app's changes are mean-centred and normalized to a unit vector (the `shape` column), so the
correlation of two apps is the dot product of their vectors. A bounded sample of the vectors, the
anchors, partitions the unit sphere into Voronoi cells with roughly equal app counts, regardless
of how the apps are clustered. The search has two phases:

1. Sort apps by cell and compare them within small blocks. This resolves every app whose matches
   cannot be improved by more than the tolerance. The fraction resolved in this phase grows with
   the number of apps.
2. Join each unresolved app to only those cells that could contain such an improvement.

Every reported correlation is therefore within the tolerance of the true best at the same rank.
"""

from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    nvl,
    posexplode,
    row_number,
    sqrt,
    transform,
    when,
    xxhash64,
)

from apptally.functions.times import day_or_today
from apptally.operators.daily import get_daily_followers
from apptally.scratch import checkpoint, checkpoint_with_metrics

_APPS_PER_CELL = 32
_MAX_CELLS = 16_384
_BLOCK_ROWS = 1_024
_APPS_PER_TASK = 200_000
# Number of vectors compared against all anchors in one batch.
_ANCHOR_ROWS = 128
# Differences in vectors and distances below these thresholds are floating-point error.
_SHAPE_PRECISION = 1e-10
_DISTANCE_PRECISION = 1e-7
_PLACED = "app_id bigint, shape array<double>, cell bigint, offset double"


def find_similar_growth_apps(
    metrics: DataFrame,
    day: date | None = None,
    days: int = 7,
    matches: int = 5,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return each app's top `matches` by correlation over the `days` daily changes up to `day`.

    `day` defaults to today. An app is included if it has a follower count on every date in the
    range and its changes are not constant. Correlations are always exact; with a `tolerance` of 0
    the selection of matches is exact too.
    """
    vectors = _build_growth_vectors(metrics, day_or_today(day), days)
    vectors, stats = checkpoint_with_metrics(vectors, apps=count("*"))
    anchors = _select_anchors(
        vectors, min(1 + stats["apps"] // _APPS_PER_CELL, _MAX_CELLS)
    )
    # This stage is CPU-intensive, so Spark must not choose the task count from the data size.
    parallelism = metrics.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        1 + stats["apps"] // _APPS_PER_TASK,
        min(parallelism, stats["apps"] // _BLOCK_ROWS),
    )
    apps = checkpoint(
        _add_initial_matches(_assign_cells(vectors, anchors), matches, tasks)
    )

    # For apps with too few matches so far, `worst` is a sentinel below any valid correlation.
    apps = apps.withColumn(
        "worst", nvl(get("near", matches - 1)["correlation"], lit(-9.0))
    )
    is_resolved = col("worst") + tolerance >= 1
    resolved = apps.filter(is_resolved).select(
        "app_id", posexplode("near").alias("index", "match")
    )
    unresolved = apps.filter(~is_resolved)
    cells = _candidate_cells(
        anchors, _compute_cell_radii(apps, len(anchors)), matches, tolerance
    )
    candidates = unresolved.select("app_id", inline("near")).unionByName(
        _find_better_matches(
            unresolved.withColumn("cell", explode(cells)), apps, days, matches
        )
    )
    rank_window = Window.partitionBy("app_id").orderBy(
        desc("correlation"), "similar_app_id"
    )
    ranked = candidates.withColumn("place", row_number().over(rank_window))
    return resolved.select(
        "app_id", (col("index") + 1).alias("place"), "match.*"
    ).unionByName(ranked.filter(col("place") <= matches))


def _build_growth_vectors(metrics: DataFrame, day: date, days: int) -> DataFrame:
    dates = [day - timedelta(days=days_ago) for days_ago in range(days, -1, -1)]
    daily = get_daily_followers(
        metrics.filter(col("scrape_date").between(dates[0], day))
    )
    counts = [
        F.max(when(col("scrape_date") == dt, col("current_followers"))) for dt in dates
    ]
    changes = [current - previous for previous, current in zip(counts, counts[1:])]
    # Subtract the first change before casting to preserve small differences between huge changes.
    shifted_changes = array(
        *((change - changes[0]).cast("double") for change in changes)
    )
    components = [col("shape")[i] for i in range(days)]
    return (
        daily.groupBy("app_id")
        .agg(shifted_changes.alias("shape"))
        .withColumn("mean", sum(components) / days)
        .withColumn("shape", array(*(x - col("mean") for x in components)))
        .withColumn("length", sqrt(sum(x * x for x in components)))
        .filter(col("length") > 0)
        .select(
            "app_id", array(*(x / col("length") for x in components)).alias("shape")
        )
    )


def _select_anchors(vectors: DataFrame, sample_size: int) -> np.ndarray:
    """Sample and deduplicate vectors, ordering them so that similar ones tend to be adjacent."""
    sample = vectors.orderBy(xxhash64("app_id")).select("shape").take(sample_size)
    anchors = np.array(list(dict.fromkeys(tuple(row.shape) for row in sample)), ndmin=2)
    coarse_anchors = anchors[: 1 + len(anchors) * _APPS_PER_CELL // _BLOCK_ROWS]
    return anchors[(anchors @ coarse_anchors.T).argmax(axis=1).argsort(kind="stable")]


def _compute_cell_radii(apps: DataFrame, num_cells: int) -> np.ndarray:
    """Return the distance from each cell's anchor to the farthest app in that cell."""
    radii = dict(apps.groupBy("cell").agg(F.max("offset")).collect())
    return np.array([radii.get(cell, 0.0) for cell in range(num_cells)])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in _iter_slices(len(batch), size))


def _correlation_to_distance(correlation: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * correlation, 0))


def _assign_cells(vectors: DataFrame, anchors: np.ndarray) -> DataFrame:
    """Add `cell`, the index of the nearest anchor, and `offset`, the distance to it."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, _ANCHOR_ROWS):
            similarity = _to_matrix(batch["shape"]) @ anchors.T
            batch = batch.append_column("cell", pa.array(similarity.argmax(axis=1)))
            yield batch.append_column(
                "offset", pa.array(_correlation_to_distance(similarity.max(axis=1)))
            )

    return vectors.mapInArrow(assign_batches, _PLACED)


def _candidate_cells(
    anchors: np.ndarray, radii: np.ndarray, matches: int, tolerance: float
) -> Column:
    """Return the cells an app must search to confirm its matches, given its current `worst`.

    The cells of the nearest anchors are always included. Anchors are apps, so those cells alone
    yield a full match list, and the search radius only has to cover matches that beat that list
    by the tolerance. Other cells are pruned by their radius or by the hyperplane that bisects
    their anchor and the nearest anchor.
    """

    @arrow_udf("array<bigint>")
    def cells_to_search(vectors: pa.Array, worst_correlations: pa.Array) -> pa.Array:
        cell_ids = []
        for rows in _iter_slices(len(vectors), _ANCHOR_ROWS):
            similarity = _to_matrix(vectors[rows]) @ anchors.T
            lower_bound = np.full((len(similarity), 1), -np.inf)
            if len(anchors) > matches:
                lower_bound = np.partition(similarity, -1 - matches, axis=1)[
                    :, [-1 - matches]
                ]
            threshold = (
                np.maximum(lower_bound, worst_correlations[rows].to_numpy()[:, None])
                + tolerance
            )
            search_radius = _correlation_to_distance(threshold) + _DISTANCE_PRECISION
            anchor_distances = _correlation_to_distance(
                anchors[similarity.argmax(axis=1)] @ anchors.T
            )
            margin = (
                similarity.max(axis=1, keepdims=True) - similarity - _SHAPE_PRECISION
            )
            in_range = (
                _correlation_to_distance(similarity) - radii <= search_radius
            ) & (margin <= search_radius * anchor_distances)
            cell_ids.extend(map(np.flatnonzero, in_range | (similarity >= lower_bound)))
        return pa.array(cell_ids, pa.list_(pa.int64()))

    return cells_to_search("shape", "worst")


def _match_within_blocks(
    batches: Iterator[pa.RecordBatch], matches: int
) -> Iterator[pa.RecordBatch]:
    for block in _split_batches(batches, _BLOCK_ROWS):
        vectors = _to_matrix(block["shape"])
        dissimilarity = -vectors @ vectors.T
        np.fill_diagonal(dissimilarity, np.inf)
        k = min(matches, len(block) - 1)
        rows = np.arange(len(block))[:, None]
        top_k = np.argpartition(dissimilarity, k, axis=1)[:, :k]
        top_k = top_k[rows, dissimilarity[rows, top_k].argsort(axis=1)]
        ids = block["app_id"].to_numpy()[top_k]
        correlations = -dissimilarity[rows, top_k].clip(-1, 1)
        neighbours = pa.StructArray.from_arrays(
            [ids.ravel(), correlations.ravel()], names=["similar_app_id", "correlation"]
        )
        offsets = np.arange(len(block) + 1, dtype=np.int32) * k
        yield block.append_column("near", pa.ListArray.from_arrays(offsets, neighbours))


def _add_initial_matches(apps: DataFrame, matches: int, tasks: int) -> DataFrame:
    """Add `near`, the app's top matches within its sorted block, by descending correlation."""
    # Include app_id in the sort key so that many identical vectors do not skew one partition.
    sort_keys = ("cell", "shape", "app_id")
    sorted_apps = apps.repartitionByRange(tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    near_field = "near array<struct<similar_app_id: bigint, correlation: double>>"
    return sorted_apps.mapInArrow(
        partial(_match_within_blocks, matches=matches), f"{_PLACED}, {near_field}"
    )


def _find_better_matches(
    probes: DataFrame, apps: DataFrame, days: int, matches: int
) -> DataFrame:
    """Return each probe's new matches in its `cell` whose correlation exceeds its `worst`."""
    # Identical vectors are interchangeable, so keep only enough to fill a match list, plus one
    # because an app cannot match itself.
    quantized_vector = transform("shape", lambda x: floor(x / _SHAPE_PRECISION + 0.5))
    duplicate_rank = row_number().over(
        Window.partitionBy(quantized_vector).orderBy("app_id")
    )
    candidates = (
        apps.withColumn("copy_no", duplicate_rank)
        .filter(col("copy_no") <= matches + 1)
        .select(
            "cell", col("app_id").alias("similar_app_id"), col("shape").alias("other")
        )
    )
    excluded_ids = array_append("near.similar_app_id", col("app_id")).alias("known")
    dot_product = sum(col("shape")[i] * col("other")[i] for i in range(days))
    correlation = greatest(lit(-1.0), least(lit(1.0), dot_product))
    return (
        probes.select("app_id", "shape", "worst", "cell", excluded_ids)
        .join(candidates, "cell")
        .filter(
            (dot_product > col("worst"))
            & ~array_contains("known", col("similar_app_id"))
        )
        .select("app_id", "similar_app_id", correlation.alias("correlation"))
    )
