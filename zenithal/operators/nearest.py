"""Exact k-nearest-neighbour search for many query points, robust to skewed point density."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from zenithal.functions.formulas import INFINITY, select_columns, derive_columns
from zenithal.functions.vectors import Vector
from zenithal.operators.grid import (
    BoundingBox,
    cell_key,
    uniform_sides,
    sum_of_squares,
    explode_nearby_cells,
)
from zenithal.operators.joins import LookupTable
from zenithal.operators.proximity import SAMPLE_ONE_IN, SearchRadius, around
from zenithal.operators.ranking import top_k
from zenithal.session import get_task_count
from zenithal.workspace import stage

# Each attempt uses a radius expected to hold this many points per requested neighbour, assuming
# uniform density. It skips queries near cells with more than CLUMP_POINTS points.
POINTS_PER_RANK_BY_ATTEMPT = (10, 100)
CLUMP_POINTS = 10_000

# A cell is a leaf, searched exhaustively, if its point count or its extent is within these limits.
LEAF_POINTS = 256
LEAF_EXTENT = 1e-15

# Each grid level has about this many cells across the widest cell that it subdivides.
CELLS_ACROSS = 4


def nearest_points(
    queries: DataFrame,
    query: Vector,
    points: DataFrame,
    point: Vector,
    key: str,
    k: int,
) -> DataFrame:
    """Return the `k` nearest `points` to each distinct unit vector `query`, with a 1-based `rank`.

    Ties are broken by the lowest `key`. A radius join sized for the average density resolves most
    queries. Those in sparse regions, or near cells too dense to join, use a nested grid search.
    """

    def rank_by_distance(pairs: DataFrame) -> DataFrame:
        by_distance = [sum_of_squares(query - point), key]
        return top_k(pairs, list(query), by_distance, k).select(
            *query, "rank", *points.columns
        )

    n_points = max(1, points.count())
    sample = points.filter(f"pmod(hash({key}), {SAMPLE_ONE_IN}) = 0")
    results = []
    unresolved = queries.select(*query).distinct()
    for points_per_rank in POINTS_PER_RANK_BY_ATTEMPT:
        queries = stage(unresolved)
        radius = min(2, 2 * math.sqrt(points_per_rank * k / n_points))
        dense_queries = _find_probes_near_dense_cells(
            queries, query, sample, point, radius
        )
        joinable_queries = queries.join(dense_queries, list(query), "left_anti")
        candidates = around(
            joinable_queries,
            list(query),
            points,
            SearchRadius(tuple(point), radius),
            key,
        )
        ranked = derive_columns(
            rank_by_distance(candidates),
            n_found=f"count(*) OVER (PARTITION BY {', '.join(query)})",
        )
        results.append(stage(ranked.filter(f"n_found = {k}").drop("n_found")))
        unresolved = queries.join(
            results[-1].filter("rank = 1"), list(query), "left_anti"
        )
        if unresolved.isEmpty():
            break
    else:
        results.append(
            rank_by_distance(
                _search_nested_grids(stage(unresolved), query, points, point, key, k)
            )
        )
    return reduce(DataFrame.union, results)


def _find_probes_near_dense_cells(
    queries: DataFrame, query: Vector, sample: DataFrame, point: Vector, radius: float
) -> DataFrame:
    """Return the queries whose `radius` touches a cell estimated to exceed CLUMP_POINTS points."""
    cell_counts = sample.groupBy(
        expr(f"{cell_key(uniform_sides(point, 2 * radius))} AS cell")
    ).count()
    query_cells = explode_nearby_cells(
        queries, uniform_sides(query, 2 * radius), uniform_sides(query, radius)
    )
    dense_cells = cell_counts.filter(f"count * {SAMPLE_ONE_IN} > {CLUMP_POINTS}")
    return query_cells.join(dense_cells, "cell", "left_semi")


def _search_nested_grids(
    queries: DataFrame,
    query: Vector,
    points: DataFrame,
    point: Vector,
    key: str,
    k: int,
) -> DataFrame:
    """Pair each query with a small set of candidate points that includes its k nearest.

    All queries descend the nested grids together. Any cell with at least k points bounds a query's
    search distance. Cells beyond the bound are pruned, and only the remaining non-leaf cells are
    subdivided, so each query scans just a few cells in both sparse and dense regions.
    """
    frontier = derive_columns(
        queries, bound=INFINITY, parent="explode(sequence(0L, 7L))"
    )
    query_box = BoundingBox.at(query)
    cell_box = BoundingBox.around(point)
    cell_bound = (
        f"min(IF(n_points >= {k}, {cell_box.farthest_squared(query_box)}, NULL))"
    )
    leaves = []
    cell_keys = [_octant(point)]
    active_points = points
    extent = 1.0
    while extent is not None:
        cell_size = 2 ** math.ceil(math.log2(extent)) / CELLS_ACROSS
        cell_keys.append(cell_key(uniform_sides(point, cell_size)))
        cells = LookupTable(
            _summarise_cells(active_points, point, cell_keys), ["parent"]
        )
        nearby_cells = _prune_by_bound(
            frontier, query, cells, cell_bound, cell_box.nearest_squared(query_box)
        )
        candidate_cells = stage(
            select_columns(
                nearby_cells, *query, "bound", "extent_to_open", parent="cell"
            )
        )
        leaves.append(
            candidate_cells.filter("extent_to_open IS NULL").drop("extent_to_open")
        )
        frontier = candidate_cells.filter("extent_to_open IS NOT NULL").drop(
            "extent_to_open"
        )
        extent = candidate_cells.agg(F.max("extent_to_open")).first()[0]
        cells_to_split = frontier.select("parent").distinct()
        active_points = points.join(
            cells_to_split, expr(f"{cell_keys[-1]} = parent"), "left_semi"
        )

    query_leaves = reduce(DataFrame.unionByName, leaves)
    point_cells = derive_columns(
        points, parent=f"explode(array({', '.join(cell_keys[1:])}))"
    )
    leaf_lookup = LookupTable(query_leaves.select("parent").distinct(), ["parent"])
    # Of the points that share a position, only the first k by key can be among the k nearest.
    candidates = top_k(
        leaf_lookup.join(point_cells, key, "left_semi"), ["parent", *point], [key], k
    )
    # The nearest points of k hash buckets are k distinct points, so they give a much tighter bound.
    distance = query_box.farthest_squared(BoundingBox.at(point))
    bucket_minima = (
        f"min(IF(pmod(hash({key}), {k}) = {n}, {distance}, {INFINITY}))"
        for n in range(k)
    )
    point_bound = f"greatest(0, {', '.join(bucket_minima)})"
    candidates = LookupTable(candidates.drop("rank"), ["parent"])
    return _prune_by_bound(query_leaves, query, candidates, point_bound, distance)


def _octant(point: Vector) -> str:
    """Return a SQL expression for the point's octant (0-7). Octants are the search's root cells."""
    return " + ".join(
        f"IF({axis} < 0, {2**bit}L, 0L)" for bit, axis in enumerate(point)
    )


def _summarise_cells(
    points: DataFrame, point: Vector, cell_keys: list[str]
) -> DataFrame:
    """Return the parent, point count and bounding box of each non-empty cell in the finest grid."""
    grouped = derive_columns(points, parent=cell_keys[-2], cell=cell_keys[-1]).groupBy(
        "parent", "cell"
    )
    cells = grouped.agg(count("*").alias("n_points"), *BoundingBox.aggregates(point))
    box = BoundingBox.around(point)
    extent = f"greatest({', '.join(f'{high} - {low}' for low, high in zip(box.lows, box.highs))})"
    is_leaf = f"n_points <= {LEAF_POINTS} OR {extent} <= {LEAF_EXTENT}"
    return derive_columns(cells, extent_to_open=f"IF({is_leaf}, NULL, {extent})")


def _prune_by_bound(
    frontier: DataFrame,
    query: Vector,
    children: LookupTable,
    new_bound: str,
    distance: str,
) -> DataFrame:
    """Tighten each query's squared `bound` with an aggregate, and keep the children within it.

    The frontier is joined to its children twice, so that only the few pairs that pass the filter
    are ever sorted or written.
    """
    frontier = frontier.repartition(get_task_count(frontier.sparkSession), *query)
    children_by_query = children.join(frontier, query.x).groupBy(*query)
    bounds = children_by_query.agg(expr(f"least(min(bound), {new_bound}) AS bound"))
    tightened = frontier.drop("bound").join(bounds, list(query))
    if not children.is_small:
        tightened = stage(tightened)
    return children.join(tightened, query.x).filter(f"{distance} <= bound")
