"""Clip figures and boundaries to the horizon, for charts that show only the visible sky."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from zenithal.functions.astrometry import AT
from zenithal.functions.formulas import (
    select_columns,
    derive_columns,
    filter_without_pushdown,
)
from zenithal.functions.hemisphere import visible_part
from zenithal.functions.pinches import oriented_traversal
from zenithal.functions.projection import above_horizon
from zenithal.functions.vectors import Vector
from zenithal.plans.boundaries import RING_KEY
from zenithal.plans.cultures import LABEL_COLUMNS
from zenithal.plans.layers import chart_position_exprs, build_ring_lookup
from zenithal.plans.ring_index import RingIndex
from zenithal.plans.rings import MIDDLE, triangle_area
from zenithal.plans.shapes import polygons


def clip_strokes_to_horizon(figures: DataFrame, key: str) -> DataFrame:
    """Clip each stroke (line segment) from `layers.build_figure_lines` to the horizon.

    Returns its endpoints (`x1`, `y1`) and (`x2`, `y2`) in drawing order, and a `was_cut` flag.
    """
    lines = figures.selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (line_pos, line)"
    )
    strokes = derive_columns(lines, vertex_pos="explode(sequence(0, size(line) - 2))")
    # Distances along the stroke are measured from the foot of the perpendicular from the origin.
    # This stays numerically accurate when an endpoint projects far out, close to the nadir.
    with_geometry = derive_columns(
        derive_columns(strokes, a="line[vertex_pos]", b="line[vertex_pos + 1]"),
        **chart_position_exprs("a.", "a_"),
        **chart_position_exprs("b.", "b_"),
        a_is_up=above_horizon("a_"),
        b_is_up=above_horizon("b_"),
        span="sqrt(pow(b_x - a_x, 2) + pow(b_y - a_y, 2))",
        along_x="try_divide(b_x - a_x, span)",
        along_y="try_divide(b_y - a_y, span)",
        foot="try_divide(a_x * b_y - a_y * b_x, span)",
        half_chord="sqrt(greatest(1 - foot * foot, 0))",
    )
    has_visible_part = """span > 0 AND (a_is_up AND b_is_up
        OR greatest(a_x * along_x + a_y * along_y, -half_chord)
            < least(b_x * along_x + b_y * along_y, half_chord))"""
    return select_columns(
        filter_without_pushdown(with_geometry, has_visible_part),
        key,
        *LABEL_COLUMNS,
        "line_pos",
        "vertex_pos",
        x1="IF(a_is_up, a_x, foot * along_y - half_chord * along_x)",
        y1="IF(a_is_up, a_y, -foot * along_x - half_chord * along_y)",
        x2="IF(b_is_up, b_x, foot * along_y + half_chord * along_x)",
        y2="IF(b_is_up, b_y, -foot * along_x + half_chord * along_y)",
        was_cut="NOT (a_is_up AND b_is_up)",
    )


def visible_regions(index: RingIndex, frames: DataFrame, key: str) -> DataFrame:
    """Clip every simple ring of each chart's culture to a fillable region above the horizon.

    Returns its `chart_area` and its MultiPolygon `wkb`, which are 0 and null if nothing is visible.
    """
    regions = build_ring_lookup(_clockwise_rings(index)).join(frames, key)
    clipped = regions.withColumn("part", visible_part("ring", "is_over_half_sky"))
    return clipped.select(key, "iau_abbreviation", "part.*")


def _clockwise_rings(index: RingIndex) -> DataFrame:
    """Return the simple rings, each oriented clockwise around its entire interior."""
    simple_rings = index.validity().filter("status = 'simple'")
    centres = index.sides.filter("vertex_order = 0").select(*RING_KEY, *MIDDLE)
    vertex_orders = (
        "explode(IF(vertex_order = 0, array(0, int(n_sides)), array(vertex_order)))"
    )
    rings = polygons(
        select_columns(index.sides, *RING_KEY, *AT, vertex_order=vertex_orders), *AT
    )
    rings = rings.join(simple_rings, RING_KEY).join(centres, RING_KEY)

    n_distinct = "size(array_distinct(transform(ring, v -> xxhash64(v))))"
    is_self_touching = f"{n_distinct} < n_vertices - 1 - n_empty_sides"
    rings = rings.withColumn(
        "walk", oriented_traversal(expr(f"IF({is_self_touching}, ring, NULL)"))
    )
    rings = derive_columns(
        rings, ring="coalesce(transform(walk, place -> ring[place]), ring)"
    )
    area_expr = triangle_area(Vector.named("ring[n - 1].at"), Vector.named("v.at"))
    triangle_areas = f"transform(ring, (v, n) -> IF(n = 0, 0, {area_expr}))"
    return select_columns(
        derive_columns(
            rings, area=f"aggregate({triangle_areas}, 0D, (sum, part) -> sum + part)"
        ),
        *RING_KEY,
        is_over_half_sky="coalesce(abs(area) > 2 * pi(), false)",
        # A ring with no mean direction (null `middle`) has no defined interior.
        ring="""CASE WHEN area IS NULL THEN slice(ring, 1, 1)
                     WHEN area > 0 THEN reverse(ring) ELSE ring END""",
    )
