"""Select stars to label, brightest first, with a minimum spacing between labels.

The greedy rule is sequential but spatially local, and the number of labels per chart is bounded.
Each iteration therefore takes a bounded batch of every chart's brightest pending stars and
partitions it into overlapping tiles. Each tile labels the stars whose outcome does not depend on
anything beyond its margin. An anti join then removes every star near a new label, which leaves
few for the next iteration.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zenithal.functions.brightness import BRIGHTNESS_KEY, BRIGHTNESS_ORDER
from zenithal.functions.formulas import select_columns, derive_columns, double
from zenithal.operators.grid import (
    cell_key,
    uniform_sides,
    sum_of_squares,
    explode_nearby_cells,
)
from zenithal.operators.joins import LookupTable
from zenithal.operators.ranking import top_k
from zenithal.session import register_module_by_value, get_task_count
from zenithal.workspace import stage

register_module_by_value(__name__)

# The batch cutoff is rank BATCH_SAMPLES in a 1-in-SAMPLE_ONE_IN sample, so the batch size is
# roughly their product.
BATCH_SAMPLES = 1000
SAMPLE_ONE_IN = 64

# Tile size and margin width, in multiples of the label spacing.
TILE_SPACINGS, MARGIN_SPACINGS = 50, 5


def declutter(points: DataFrame, spacing: float = 0.01) -> DataFrame:
    """Return the points with a magnitude and no brighter labelled point closer than `spacing`."""
    pending = points.filter("magnitude IS NOT NULL")
    labels = []
    while True:
        sample = pending.filter(
            f"pmod(xxhash64(hip, {len(labels)}), {SAMPLE_ONE_IN}) = 0"
        )
        cutoffs = top_k(sample, ["obs_id"], BRIGHTNESS_ORDER, BATCH_SAMPLES)
        cutoffs = select_columns(
            cutoffs.filter(f"rank = {BATCH_SAMPLES}"),
            "obs_id",
            batch_end=BRIGHTNESS_KEY,
        )
        cutoff_lookup = LookupTable(cutoffs, ["obs_id"])
        with_cutoff = cutoff_lookup.join(pending, "hip", "left")
        in_batch = f"batch_end IS NULL OR {BRIGHTNESS_KEY} <= batch_end"
        labels.append(
            stage(
                _select_labels(
                    with_cutoff.filter(in_batch).select(*points.columns), spacing
                )
            )
        )
        pending = stage(_exclude_near_labels(pending, labels[-1], spacing))
        if pending.isEmpty():
            return reduce(DataFrame.union, labels)


def _select_labels(batches: DataFrame, spacing: float) -> DataFrame:
    """Select labels per tile. A star `is_inner` if the tile also contains all its neighbours."""
    tile_size = double(TILE_SPACINGS * spacing)
    margin = MARGIN_SPACINGS / TILE_SPACINGS
    tiled = batches
    tile_keys = ["obs_id", "tile_x", "tile_y"]
    for axis in "xy":
        bounds = (
            f"floor({axis} / {tile_size} {sign} {double(margin)})" for sign in "-+"
        )
        tiled = derive_columns(
            tiled, **{f"tile_{axis}": f"explode(sequence({', '.join(bounds)}))"}
        )
    inner_half_width = double(0.5 + margin - 1.01 / TILE_SPACINGS)
    flagged = derive_columns(
        tiled,
        is_own=" AND ".join(
            f"floor({axis} / {tile_size}) = tile_{axis}" for axis in "xy"
        ),
        is_inner=" AND ".join(
            f"abs({a} / {tile_size} - tile_{a} - 0.5D) < {inner_half_width}"
            for a in "xy"
        ),
    )
    tiles = flagged.repartition(
        get_task_count(batches.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    labels = tiles.applyInArrow(
        lambda stars: _label_tile(stars, spacing), flagged.schema
    )
    return labels.filter("is_own").select(*batches.columns)


def _label_tile(stars: pa.Table, spacing: float) -> pa.Table:
    """Iteratively label inner stars with no brighter candidate nearby and drop their neighbours.

    A grid cell is too small for two labels, so only its brightest candidate can be selected.
    Each star is therefore compared with at most 25 others, regardless of the tile's density.
    """
    stars = stars.sort_by([("magnitude", "ascending"), ("hip", "ascending")])
    x, y, is_inner = (stars[name].to_numpy() for name in ("x", "y", "is_inner"))
    columns, rows = (
        ((axis - axis.min()) * 1.5 / spacing).astype(int) + 2 for axis in (x, y)
    )
    width, sentinel = columns.max() + 3, len(stars)
    cells = rows * width + columns
    neighbour_offsets = np.add.outer(width * np.arange(-2, 3), np.arange(-2, 3))
    is_label = np.zeros(len(stars), bool)
    is_candidate = np.ones(len(stars), bool)
    while True:
        candidates = np.flatnonzero(is_candidate)
        brightest_by_cell = np.full((rows.max() + 3) * width, sentinel)
        np.minimum.at(brightest_by_cell, cells[candidates], candidates)
        neighbours = brightest_by_cell[
            cells[candidates, np.newaxis] + neighbour_offsets.ravel()
        ]
        is_occupied = neighbours < sentinel
        star_idx = np.repeat(candidates, is_occupied.sum(axis=1))
        brightest_idx = neighbours[is_occupied]
        is_near = (
            np.sqrt(
                (x[star_idx] - x[brightest_idx]) ** 2
                + (y[star_idx] - y[brightest_idx]) ** 2
            )
            < spacing
        )
        star_idx = star_idx[is_near]
        brightest_idx = brightest_idx[is_near]
        is_selected = np.zeros(len(stars), bool)
        is_selected[brightest_idx] = is_inner[brightest_idx]
        is_selected[brightest_idx[star_idx < brightest_idx]] = False
        if not is_selected.any():
            return stars.filter(is_label)
        is_label |= is_selected
        is_candidate[star_idx[is_selected[brightest_idx]]] = False


def _exclude_near_labels(
    points: DataFrame, labels: DataFrame, spacing: float
) -> DataFrame:
    """Return the points with no label closer than `spacing`."""
    coord_cols = ["label_x", "label_y"]
    labels = labels.select("obs_id", "x", "y").toDF("obs_id", *coord_cols)
    label_cells = explode_nearby_cells(
        labels,
        uniform_sides(coord_cols, 4 * spacing),
        uniform_sides(coord_cols, spacing),
    )
    point_cells = derive_columns(
        points, cell=cell_key(uniform_sides(["x", "y"], 4 * spacing))
    )
    is_near = (
        f"sqrt({sum_of_squares(['x - label_x', 'y - label_y'])}) < {double(spacing)}"
    )
    remaining = LookupTable(label_cells, ["obs_id", "cell"]).join(
        point_cells, "hip", "left_anti", is_near
    )
    return remaining.select(*points.columns)
