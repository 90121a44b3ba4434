"""Constellation lookups for stars and for each chart's zenith and nadir."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, floor

from zenithal.concurrency import run_concurrently
from zenithal.functions.brightness import BRIGHTNESS_KEY
from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.functions.projection import CENTRE
from zenithal.operators.joins import fan_out
from zenithal.plans.boundaries import RING_KEY
from zenithal.plans.constellation_map import locate, build_map_runs
from zenithal.plans.ring_index import RingIndex
from zenithal.plans.stars import directions


def assign_stars(
    index: RingIndex, stars: DataFrame, cultures: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the first containing ring's `iau_abbreviation`, and `n_rings`, per star and culture.

    A star in no ring gets null and 0. `extra_columns` are passed through and must be non-null.
    Stars are joined to a grid index, so they are not shuffled as long as it can be broadcast.
    """
    runs, points = run_concurrently(
        stars.sparkSession,
        lambda: build_map_runs(index),
        lambda: fan_out(
            directions(stars, "hip", *extra_columns), "hip", cultures, "culture_id"
        ),
    )
    located = locate(runs, points, "hip", lambda: index)
    return located.select(
        "culture_id", "hip", *extra_columns, "iau_abbreviation", "n_rings"
    )


def count_stars_by_magnitude(
    index: RingIndex, stars: DataFrame, cultures: DataFrame
) -> DataFrame:
    """Count stars per constellation and integer magnitude, with cumulative counts and density."""
    stars_with_magnitude = stars.filter("magnitude IS NOT NULL")
    assigned = assign_stars(index, stars_with_magnitude, cultures, "magnitude")
    histogram = assigned.groupBy(
        *RING_KEY, floor("magnitude").alias("magnitude_class")
    ).agg(
        count("*").alias("n_stars"), expr(f"min({BRIGHTNESS_KEY}).hip AS brightest_hip")
    )
    running_total = f"sum(n_stars) OVER (PARTITION BY {', '.join(RING_KEY)} ORDER BY magnitude_class)"
    totals = derive_columns(histogram, n_cumulative=running_total)
    return select_columns(
        totals.join(index.rings.select(*RING_KEY, "area_sq_degrees"), RING_KEY),
        *totals.columns,
        stars_per_sq_degree="try_divide(n_cumulative, area_sq_degrees)",
    )


def find_zenith_and_nadir_rings(
    index: RingIndex, frames: DataFrame, key: str
) -> DataFrame:
    """Find the rings in each chart's culture that contain its `sky_point`, 'zenith' or 'nadir'."""
    stacked = frames.selectExpr(
        "*", "stack(2, 'zenith', 1, 'nadir', -1) AS (sky_point, sense)"
    )
    points = select_columns(
        stacked, key, "sky_point", "culture_id", **(CENTRE * "sense").columns("at")
    )
    return index.containing(points, key).select(
        key, "sky_point", "iau_abbreviation", "culture_id"
    )
