"""Bounded-size summaries of whole-catalogue charts: tiles, brightness rasters and magnitude percentiles.

All functions take the points above the horizon, with columns `obs_id`, `hip`, `magnitude`, `x` and `y`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from zenithal.functions.brightness import BRIGHTNESS_ORDER, FLUX
from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.functions.projection import chart_cell
from zenithal.operators.ranking import top_k_with_counts, top_k
from zenithal.workspace import stage

TILE_KEYS = ["obs_id", "zoom", "tile_x", "tile_y"]

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def build_tile_pyramid(
    points: DataFrame, max_zoom: int = 6, stars_per_tile: int = 20
) -> DataFrame:
    """Return the brightest stars per tile and zoom level, with the tile's total count in `n_in_tile`.

    Only the finest zoom level ranks every star. A coarser tile's top k stars are always among the
    top k of its finest tiles, so the other zoom levels rank only those candidates.
    """
    tile_x, tile_y = chart_cell(2**max_zoom)
    tiled_points = derive_columns(points, tile_x=tile_x, tile_y=tile_y)
    candidates = top_k_with_counts(
        tiled_points, ["obs_id", "tile_x", "tile_y"], BRIGHTNESS_ORDER, stars_per_tile
    )
    pyramid = derive_columns(
        stage(candidates), zoom=f"explode(sequence(0, {max_zoom}))"
    )
    pyramid = derive_columns(
        pyramid,
        **{name: f"shiftright({name}, {max_zoom} - zoom)" for name in TILE_KEYS[2:]},
    )
    counts = (
        pyramid.filter("rank = 1")
        .groupBy(*TILE_KEYS)
        .agg(F.sum("n_rows").alias("n_in_tile"))
    )
    tiles = top_k(
        pyramid, TILE_KEYS, BRIGHTNESS_ORDER, stars_per_tile, "star_rank"
    ).join(counts, TILE_KEYS)
    return tiles.select(
        *TILE_KEYS, "star_rank", "hip", "n_in_tile", "magnitude", "x", "y"
    )


def rasterize_brightness(points: DataFrame, resolution: int = 256) -> DataFrame:
    """Return the star count and total flux per non-empty pixel, ignoring stars with no magnitude."""
    pixel_x, pixel_y = chart_cell(resolution)
    binned = derive_columns(
        points.filter("magnitude IS NOT NULL"), pixel_x=pixel_x, pixel_y=pixel_y
    )
    return binned.groupBy("obs_id", "pixel_x", "pixel_y").agg(
        count("*").alias("n_stars"), expr(f"sum({FLUX}) AS flux")
    )


def estimate_magnitude_percentiles(
    points: DataFrame, percentiles: Sequence[int] = (1, 5, 10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute approximate magnitude percentiles per chart. Lower percentiles are brighter."""
    percentile_array = f"array({', '.join(map(str, percentiles))})"
    percentile_agg = percentile_approx(
        "magnitude", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    by_chart = points.filter("magnitude IS NOT NULL").groupBy("obs_id")
    chart_stats = by_chart.agg(
        count("*").alias("n_stars"), percentile_agg.alias("breaks")
    )
    breaks = chart_stats.selectExpr(
        "obs_id", "n_stars", "posexplode(breaks) AS (place, magnitude)"
    )
    return select_columns(
        breaks, "obs_id", f"{percentile_array}[place] AS pct", "n_stars", "magnitude"
    )
