"""Representative locations for regional editions, computed with spherical k-means.

Centroids are initialized from a summary of a few thousand weighted grid cells, then refined over
the full dataset until each one converges to the mean direction of its cluster.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, max_by

from zenithal.functions.astrometry import AT
from zenithal.functions.formulas import (
    select_columns,
    derive_columns,
    double,
    struct_expr,
)
from zenithal.functions.vectors import Vector, chord_length
from zenithal.operators.grid import cell_key, uniform_sides, sum_of_squares
from zenithal.workspace import stage

# The summary uses the finest grid with an estimated occupied cell count within MAX_SUMMARY_CELLS.
# The coarsest grid stays within that limit even if the data covers the whole globe.
SUMMARY_CELL_SIZES = [4.0**-level for level in range(2, 22)]
MAX_SUMMARY_CELLS = 5000

RESTARTS, SUMMARY_PASSES = 8, 40

# Clustering has converged once no centroid would move farther than this.
CONVERGENCE_DEGREES = 0.2


def cluster_locations(
    requests: DataFrame, n_clusters: int = 16, seed: int = 0
) -> DataFrame:
    """Return each request's `cluster_no` and centroid, with at most one cluster per location."""
    position_columns = Vector.towards("longitude", "latitude").columns("at")
    locations = stage(select_columns(requests, "request_id", **position_columns))
    cells, weights = _aggregate_by_cell(locations)
    if len(cells):
        centroids = _init_centroids(cells, weights, min(n_clusters, len(cells)), seed)
        centroids = _refine_centroids(locations, centroids)
    else:
        centroids = np.eye(3)[:1]
    centroid = Vector.named("nearest.centre")
    return select_columns(
        _with_nearest_centroid(locations, centroids),
        "request_id",
        cluster_no="nearest.cluster_no",
        centre_latitude=centroid.latitude(),
        centre_longitude=f"degrees(atan2({centroid.y}, {centroid.x}))",
    )


def _aggregate_by_cell(locations: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean position and request count of each occupied grid cell."""
    cell_keys = [
        cell_key(uniform_sides(AT, cell_size)) for cell_size in SUMMARY_CELL_SIZES
    ]
    grid_cells = locations.selectExpr(
        f"posexplode(array({', '.join(cell_keys)})) AS (grid, cell)"
    )
    counts = grid_cells.groupBy("grid").agg(
        expr("hll_sketch_estimate(hll_sketch_agg(cell))")
    )
    finest_grid = max(
        (grid for grid, n_cells in counts.collect() if n_cells <= MAX_SUMMARY_CELLS),
        default=0,
    )
    cells = locations.groupBy(expr(cell_keys[finest_grid])).agg(
        count("*"), *map(avg, AT)
    )
    summary = np.array(
        [row[1:] for row in sorted(cells.collect())], dtype=float
    ).reshape(-1, 4)
    return summary[:, 1:], summary[:, 0]


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best of several k-means++ runs on the summary (Arthur & Vassilvitskii 2007)."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (cells[:, axis, None] - centroids[:, axis]) ** 2 for axis in range(3)
        )

    def run_kmeans() -> np.ndarray:
        centroids = cells[rng.choice(len(cells), 1, p=weights / weights.sum())]
        while len(centroids) < k:
            cost = weights * squared_distances(centroids).min(axis=1)
            candidates = cells[rng.choice(len(cells), 5, p=cost / cost.sum())]
            new_costs = np.minimum(
                cost[:, None], weights[:, None] * squared_distances(candidates)
            )
            centroids = np.vstack(
                [centroids, candidates[new_costs.sum(axis=0).argmin()]]
            )
        labels = None
        for _ in range(SUMMARY_PASSES):
            previous_labels, labels = labels, squared_distances(centroids).argmin(
                axis=1
            )
            if np.array_equal(previous_labels, labels):
                break
            sums = np.column_stack(
                [np.bincount(labels, weights * axis, k) for axis in cells.T]
            )
            centroids = _normalize(
                np.where(sums.any(axis=1, keepdims=True), sums, centroids)
            )
        return centroids

    runs = (run_kmeans() for _ in range(RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )


def _refine_centroids(locations: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all locations, reseeding empty clusters at the farthest outlier."""
    while True:
        by_cluster = _with_nearest_centroid(locations, centroids).groupBy(
            "nearest.cluster_no"
        )
        clusters = by_cluster.agg(
            array(*map(F.sum, AT)).alias("total"),
            F.max("nearest.distance").alias("spread"),
            array(*(max_by(axis, "nearest.distance") for axis in AT)).alias("farthest"),
        ).collect()
        updated = centroids.copy()
        for cluster in clusters:
            updated[cluster.cluster_no] = _normalize(np.array(cluster.total))
        empty_ids = set(range(len(centroids))) - {
            cluster.cluster_no for cluster in clusters
        }
        if empty_ids:
            updated[min(empty_ids)] = max(
                clusters, key=lambda cluster: cluster.spread
            ).farthest
        elif np.linalg.norm(updated - centroids, axis=1).max() <= chord_length(
            CONVERGENCE_DEGREES
        ):
            return centroids
        centroids = updated


def _with_nearest_centroid(locations: DataFrame, centroids: np.ndarray) -> DataFrame:
    vectors = [Vector(*map(double, centroid)) for centroid in centroids]
    candidates = (
        struct_expr(
            distance=sum_of_squares(AT - centroid),
            cluster_no=str(n),
            **centroid.columns("centre"),
        )
        for n, centroid in enumerate(vectors)
    )
    return derive_columns(
        locations, nearest=f"array_min(array({', '.join(candidates)}))"
    )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
