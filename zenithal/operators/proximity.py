"""Spatial joins between points within a fixed distance of each other."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from zenithal.functions.formulas import select_columns, derive_columns, double
from zenithal.operators.grid import (
    Sides,
    cell_key,
    uniform_sides,
    sum_of_squares,
    explode_nearby_cells,
)
from zenithal.operators.joins import (
    SHARES_PER_TASK,
    LookupTable,
    prefix_columns,
    salted_join,
)
from zenithal.session import get_task_count

# Grid cell width as a multiple of the search radius. Wider cells replicate fewer points across
# cell boundaries but produce more candidate pairs.
CELL_SIZE_IN_RADII = 8

# Cells with more points than this are salted on both join sides, up to the cluster's parallelism.
LANE_POINTS = 512
SAMPLE_ONE_IN = 64
MAX_SALTED_CELLS = 10_000


@dataclass(frozen=True)
class SearchRadius:
    """A maximum Euclidean distance over a set of coordinate columns."""

    columns: tuple[str, ...]
    distance: float

    def covers(self, squared_distance: str) -> str:
        """Return a SQL predicate that checks a squared distance against the squared radius."""
        return f"{squared_distance} <= {double(self.distance**2)}"


def scale_radii(radii: Sequence[SearchRadius], factor: float) -> Sides:
    """Map each coordinate column to its search radius multiplied by `factor`."""
    return {
        c: double(radius.distance * factor) for radius in radii for c in radius.columns
    }


def within_radii(radii: Sequence[SearchRadius]) -> str:
    """Return a SQL predicate that checks a row's point and `other_` point are within all radii."""
    return " AND ".join(
        radius.covers(sum_of_squares(f"{c} - other_{c}" for c in radius.columns))
        for radius in radii
    )


def distance_join(
    left: DataFrame, right: DataFrame, radii: Sequence[SearchRadius], key: str
) -> DataFrame:
    """Return all pairs within every search radius, prefixing right-side columns with `other_`.

    Each left point is replicated to the few grid cells its radii overlap, so it joins each right
    point at most once. `key` identifies a right point. Skewed cells are detected by sampling and
    salted, which only redistributes work across tasks and never changes the result.
    """
    left_cells, right_cells = _assign_cells(left, right, radii)
    sample_counts = (
        right_cells.filter(f"pmod(hash({key}), {SAMPLE_ONE_IN}) = 0")
        .groupBy("cell")
        .count()
    )
    max_salts = math.isqrt(SHARES_PER_TASK * get_task_count(left.sparkSession)) + 1
    salt_count_expr = (
        f"least(ceil(count * {SAMPLE_ONE_IN} / {LANE_POINTS}), {max_salts})"
    )
    salt_counts = select_columns(
        sample_counts, "cell", n_lanes=salt_count_expr, n_parts=salt_count_expr
    )
    skewed_cells = (
        salt_counts.filter("n_lanes > 1")
        .orderBy(desc("n_lanes"), "cell")
        .limit(MAX_SALTED_CELLS)
    )
    prefixed_right = prefix_columns(right_cells, "other_", keep=["cell"])
    candidates = salted_join(
        prefixed_right, f"other_{key}", left_cells, ["cell"], skewed_cells
    )
    return candidates.filter(within_radii(radii)).drop("cell")


def around(
    centres: DataFrame,
    centre: Sequence[str],
    points: DataFrame,
    reach: SearchRadius,
    key: str,
) -> DataFrame:
    """Join each row of `centres` to all points within the radius `reach` of its `centre` columns.

    Intended for far fewer centres than points. Centres are replicated to the grid cells their
    radius overlaps. If the result is small enough to broadcast, the points are not shuffled.
    """
    cell_size = 2 * reach.distance
    centre_cells = explode_nearby_cells(
        centres, uniform_sides(centre, cell_size), uniform_sides(centre, reach.distance)
    )
    point_cells = derive_columns(
        points, cell=cell_key(uniform_sides(reach.columns, cell_size))
    )
    squared_distance = sum_of_squares(
        f"{a} - {b}" for a, b in zip(centre, reach.columns)
    )
    return (
        LookupTable(centre_cells, ["cell"])
        .join(point_cells, key)
        .filter(reach.covers(squared_distance))
        .drop("cell")
    )


def prefilter_by_proximity(
    left: DataFrame, right: DataFrame, radii: Sequence[SearchRadius], key: str
) -> DataFrame:
    """Filter out right points far from all left points, unless that would shuffle `right`."""
    left_cells, right_cells = _assign_cells(left, right, radii)
    cell_lookup = LookupTable(left_cells.select("cell").distinct(), ["cell"])
    return (
        cell_lookup.join(right_cells, key, "left_semi").drop("cell")
        if cell_lookup.is_small
        else right
    )


def _assign_cells(
    left: DataFrame, right: DataFrame, radii: Sequence[SearchRadius]
) -> tuple[DataFrame, DataFrame]:
    cell_sizes = scale_radii(radii, CELL_SIZE_IN_RADII)
    left_cells = explode_nearby_cells(
        left, cell_sizes, margins=scale_radii(radii, 1 + 1e-9)
    )
    return left_cells, derive_columns(right, cell=cell_key(cell_sizes))
