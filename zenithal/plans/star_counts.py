"""Estimate the number of visible stars per chart without projecting individual stars.

Stars and chart centres are snapped to the centre of their grid cell, which moves each by less than
half a degree, so any miscounted star is within one degree of the horizon. The fixed number of
cells bounds all work after the first aggregation, as well as the size of both broadcasts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from zenithal.functions.astrometry import AT
from zenithal.functions.formulas import select_columns, clamp, derive_columns
from zenithal.functions.projection import CENTRE
from zenithal.functions.squares import (
    N_BANDS,
    N_COLUMNS,
    CELL_DEGREES,
    all_grid_cells,
    band_centre_latitude,
    grid_cell_columns,
)
from zenithal.operators.joins import repartition_evenly
from zenithal.plans.stars import directions


def estimate_visible_stars(stars: DataFrame, centres: DataFrame, key: str) -> DataFrame:
    """Estimate `n_visible`, the number of stars within 90 degrees of each chart's centre."""
    charts = select_columns(centres, key, **grid_cell_columns(CENTRE, "centre_"))
    cell_keys = ["centre_band", "centre_column"]
    cells = repartition_evenly(charts.select(*cell_keys).distinct(), *cell_keys)
    # In each band, the visible cells are those within `reach` columns of the centre's column.
    visible_ranges = derive_columns(
        derive_columns(cells, band=f"explode(sequence(0, {N_BANDS - 1}))"),
        centre_slope=f"tan(radians({band_centre_latitude('centre_band')}))",
        cos_reach=f"-tan(radians({band_centre_latitude('band')})) * centre_slope",
        reach=f"int(floor(degrees(acos({clamp('cos_reach', -1, 1)})) / {CELL_DEGREES}))",
        width=f"IF(cos_reach > 1, 0, least(2 * reach + 1, {N_COLUMNS}))",
        west=f"pmod(centre_column - reach, {N_COLUMNS})",
    )
    counts = (
        visible_ranges.join(broadcast(_compute_cumulative_counts(stars)), "band")
        .groupBy(*cell_keys)
        .agg(expr("sum(stars_before[west + width] - stars_before[west]) AS n_visible"))
    )
    return charts.join(broadcast(counts), cell_keys).select(key, "n_visible")


def _compute_cumulative_counts(stars: DataFrame) -> DataFrame:
    """Compute per-band prefix sums, `stars_before`, over two revolutions to avoid wraparound."""
    star_cells = select_columns(directions(stars), **grid_cell_columns(AT), n_stars="1")
    zero_counts = derive_columns(all_grid_cells(stars.sparkSession), n_stars="0")
    cell_counts = (
        star_cells.union(zero_counts)
        .groupBy("band", "column")
        .agg(F.sum("n_stars").alias("n_stars"))
    )
    cumulative = derive_columns(
        cell_counts, so_far="sum(n_stars) OVER (PARTITION BY band ORDER BY column)"
    )
    bands = cumulative.groupBy("band").agg(
        expr("sort_array(collect_list(so_far)) AS so_far")
    )
    second_revolution = f"transform(so_far, n -> n + so_far[{N_COLUMNS - 1}])"
    return select_columns(
        bands, "band", stars_before=f"concat(array(0L), so_far, {second_revolution})"
    )
