"""Proximity queries on stars: doubles, blends, clusters and catalogue cross-matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from zenithal.functions.astrometry import AT
from zenithal.functions.brightness import (
    BRIGHTNESS_KEY,
    BRIGHTNESS_ORDER,
    FLUX,
    flux_to_magnitude,
)
from zenithal.functions.formulas import INFINITY, select_columns, double
from zenithal.functions.projection import CENTRE, chart_axes, chart_position
from zenithal.functions.vectors import Vector, chord_length
from zenithal.operators.density import Neighbourhoods
from zenithal.operators.grid import sum_of_squares
from zenithal.operators.joins import LookupTable
from zenithal.operators.proximity import (
    SearchRadius,
    around,
    prefilter_by_proximity,
    distance_join,
)
from zenithal.operators.ranking import top_k_with_counts
from zenithal.plans.stars import directions
from zenithal.workspace import stage

# Stars within this separation cannot be drawn as distinct symbols.
BLEND_ARCSEC = 5.0

MOTION_COLUMNS = ("ra_mas_per_year", "dec_mas_per_year")

_SEPARATION_ARCSEC = f"3600 * {AT.degrees_to(Vector.named('other_at'))}"


def angular_radius(arcsec: float) -> SearchRadius:
    """Convert an angle in arcseconds to a search radius over catalogue unit vectors."""
    return SearchRadius(tuple(AT), chord_length(arcsec / 3600))


def find_close_pairs(stars: DataFrame, arcsec: float = BLEND_ARCSEC) -> DataFrame:
    """Return every pair of stars within `arcsec`, lower `hip` first, and the brighter of the two."""
    points = directions(stars, "hip", f"coalesce(magnitude, {INFINITY}) AS magnitude")
    return select_columns(
        distance_join(points, points, [angular_radius(arcsec)], "hip").filter(
            "hip < other_hip"
        ),
        hip_a="hip",
        hip_b="other_hip",
        separation_arcsec=_SEPARATION_ARCSEC,
        brighter_hip="IF(other_magnitude < magnitude, other_hip, hip)",
    )


def merge_blended_stars(stars: DataFrame, arcsec: float = BLEND_ARCSEC) -> DataFrame:
    """Merge each connected component of close stars into one row with their combined magnitude."""
    neighbourhoods = Neighbourhoods(
        directions(stars, "hip AS id"), [angular_radius(arcsec)]
    )
    members = select_columns(
        neighbourhoods.clusters(min_neighbours=1), hip="id", group_hip="cluster"
    )
    groups = members.join(stars.select("hip", "magnitude"), "hip").groupBy("group_hip")
    return groups.agg(
        count("*").alias("n_stars"),
        expr(f"min({BRIGHTNESS_KEY}).hip AS brightest_hip"),
        expr(f"{flux_to_magnitude(f'sum({FLUX})')} AS combined_magnitude"),
    )


def select_guide_stars(
    stars: DataFrame, per_field: int = 10, arcsec: float = BLEND_ARCSEC
) -> DataFrame:
    """Return the brightest stars of each `field_id` that have no close companion in any field."""
    neighbourhoods = Neighbourhoods(
        directions(stars, "hip AS id"), [angular_radius(arcsec)]
    )
    candidates = (
        stars.filter("field_id IS NOT NULL AND magnitude IS NOT NULL")
        .select("field_id", "hip", "magnitude")
        .join(neighbourhoods.accompanied().toDF("hip"), "hip", "left_anti")
    )
    brightest = top_k_with_counts(candidates, ["field_id"], BRIGHTNESS_ORDER, per_field)
    return brightest.selectExpr(
        "field_id", "rank AS star_rank", "hip", "magnitude", "n_rows AS n_candidates"
    )


def find_comoving_clusters(
    stars: DataFrame,
    degrees: float = 0.1,
    motion_tolerance: float = 3.0,
    min_motion: float = 50.0,
    min_neighbours: int = 4,
) -> DataFrame:
    """Cluster high-proper-motion stars by density in position and motion (milliarcseconds a year)."""
    fast_stars = stars.filter(
        f"sqrt({sum_of_squares(MOTION_COLUMNS)}) >= {double(min_motion)}"
    )
    radii = [
        angular_radius(degrees * 3600),
        SearchRadius(MOTION_COLUMNS, motion_tolerance),
    ]
    neighbourhoods = Neighbourhoods(
        directions(fast_stars, "hip AS id", *MOTION_COLUMNS), radii
    )
    return neighbourhoods.clusters(min_neighbours).toDF("hip", "cluster_hip", "is_core")


def crossmatch(incoming: DataFrame, stars: DataFrame, arcsec: float = 2.0) -> DataFrame:
    """Match each `incoming` star to `stars` by position, to detect renumbered and new stars.

    Both sides are first deduplicated by position, so duplicates cannot cause join fan-out.
    """
    queries = stage(directions(incoming, "hip"))
    radii = [angular_radius(arcsec)]
    positions = prefilter_by_proximity(
        queries, directions(stars, "hip"), radii, "hip"
    ).groupBy(*AT)
    positions = stage(
        positions.agg(F.min("hip").alias("hip"), count("*").alias("n_stars"))
    )
    pairs = distance_join(queries.select(*AT).distinct(), positions, radii, "hip")
    matches = pairs.groupBy(*AT).agg(
        F.sum("other_n_stars").alias("n_stars"),
        expr(
            f"min(struct({_SEPARATION_ARCSEC} AS arcsec, other_hip AS hip)) AS nearest"
        ),
    )
    return select_columns(
        LookupTable(matches, list(AT)).join(queries, "hip", "left"),
        "hip",
        n_candidates="coalesce(n_stars, 0)",
        matched_hip="nearest.hip",
        separation_arcsec="nearest.arcsec",
        verdict="""CASE WHEN matched_hip = hip THEN 'confirmed'
                        WHEN matched_hip != hip THEN 'other_star' ELSE 'unmatched' END""",
    )


def cone_search(centres: DataFrame, stars: DataFrame, degrees: float) -> DataFrame:
    """Join each row of `centres` to every star within `degrees` of its unit vector `centre`."""
    points = directions(stars, "hip", "magnitude")
    return around(centres, list(CENTRE), points, angular_radius(degrees * 3600), "hip")


def finder_points(
    targets: DataFrame, stars: DataFrame, degrees: float = 3.0
) -> DataFrame:
    """Project all other stars within `degrees` of each target onto a chart centred on the target."""
    charts = select_columns(
        targets,
        target_hip="hip",
        **Vector.towards("ra_hours * 15", "dec_degrees").columns("centre"),
        **chart_axes("ra_hours * 15", "dec_degrees"),
    )
    nearby_stars = cone_search(charts, stars, degrees).filter("hip != target_hip")
    return select_columns(
        nearby_stars, "target_hip", "hip", "magnitude", **chart_position(AT)
    )
