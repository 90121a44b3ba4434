"""Quadtree partitioning of the sky into atlas pages, splitting any page with too many stars."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from zenithal.functions.brightness import BRIGHTNESS_KEY
from zenithal.functions.formulas import select_columns, clamp, derive_columns
from zenithal.operators.joins import LookupTable
from zenithal.workspace import stage

PAGE_KEY = ["page_depth", "page_x", "page_y"]

# Quadtree levels resolved per counting pass. A task then sums at most 4 ** 6 counts at a time.
MAX_DEPTHS_PER_PASS = 7


def assign_pages(
    stars: DataFrame, capacity: int = 200, max_depth: int = 20
) -> DataFrame:
    """Add each star's page: the largest enclosing cell with at most `capacity` stars.

    Cells at `max_depth` become pages even if they exceed `capacity`. Each pass counts only the
    stars that are still unassigned.
    """
    cells_per_side = 2**max_depth
    pending = derive_columns(
        stars,
        fine_x=clamp(
            f"floor({cells_per_side} * pmod(ra_hours, 24) / 24)", 0, cells_per_side - 1
        ),
        fine_y=clamp(
            f"floor({cells_per_side} * (dec_degrees + 90) / 180)", 0, cells_per_side - 1
        ),
    )
    columns, assigned = pending.columns, []
    depths = range(min(MAX_DEPTHS_PER_PASS, max_depth + 1))
    while True:
        cell_exprs = {
            f"cell_{a}": f"shiftright(fine_{a}, {max_depth - depths[-1]})" for a in "xy"
        }
        star_cells = derive_columns(pending, **cell_exprs)
        counts = star_cells.groupBy(*cell_exprs).count()
        cells = LookupTable(
            _page_depths(counts, depths, capacity, max_depth), list(cell_exprs)
        )
        with_depth = cells.join(star_cells, "hip")
        assigned.append(with_depth.filter("page_depth IS NOT NULL"))
        avg_stars_per_cell = (
            cells.table.filter("page_depth IS NULL").agg(avg("count")).first()[0]
        )
        if avg_stars_per_cell is None:
            break
        pending = with_depth.filter("page_depth IS NULL").select(*columns)
        if not cells.is_small:
            pending = stage(pending)
        # Go only slightly deeper than a uniform distribution would need, to limit the cell count.
        n_depths = min(
            round(math.log(avg_stars_per_cell / capacity, 4)) + 2, MAX_DEPTHS_PER_PASS
        )
        depths = range(depths.stop, min(depths.stop + n_depths, max_depth + 1))
    return select_columns(
        reduce(DataFrame.unionByName, assigned),
        *stars.columns,
        "page_depth",
        **{
            f"page_{a}": f"int(shiftright(fine_{a}, {max_depth} - page_depth))"
            for a in "xy"
        },
    )


def _page_depths(
    counts: DataFrame, depths: range, capacity: int, max_depth: int
) -> DataFrame:
    """Add the shallowest valid page depth, if any, to cells counted at the last of `depths`."""

    def ancestor_key(depth: int) -> str:
        x, y = (f"shiftright(cell_{axis}, {depths[-1] - depth})" for axis in "xy")
        return f"shiftleft({x}, 32) + {y}"

    cases = " ".join(
        f"WHEN sum(count) OVER (PARTITION BY root, {ancestor_key(depth)}) <= {capacity} THEN {depth}"
        for depth in depths
    )
    otherwise = max_depth if depths[-1] == max_depth else "NULL"
    partitioned = derive_columns(counts, root=ancestor_key(depths[0])).repartition(
        "root"
    )
    return select_columns(
        partitioned, *counts.columns, page_depth=f"CASE {cases} ELSE {otherwise} END"
    )


def build_page_index(paged_stars: DataFrame) -> DataFrame:
    """Return the star count and brightest star of each page."""
    return paged_stars.groupBy(*PAGE_KEY).agg(
        count("*").alias("n_stars"), expr(f"min({BRIGHTNESS_KEY}).hip AS brightest_hip")
    )
