"""Measurement, densification and adjacency of boundary rings on the sphere.

All transforms take the output of `boundaries.ring_sides`, with one row per side, so even a very
large ring is distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from zenithal.functions.astrometry import AT
from zenithal.functions.formulas import (
    select_columns,
    derive_columns,
    double,
    struct_expr,
)
from zenithal.functions.vectors import ROUNDING_TOLERANCE, Vector
from zenithal.operators.colouring import colour_greedily
from zenithal.operators.joins import LookupTable
from zenithal.operators.ordering import with_window_measures, running_sum
from zenithal.plans.boundaries import RING_KEY
from zenithal.workspace import stage

NEXT = Vector.named("next_at")
MIDDLE = Vector.named("middle")

SIDE_DEGREES = AT.degrees_to(NEXT)

# A side's endpoints as structs, which compare equal when both coordinates match.
START = struct_expr(ra="ra_hours", dec="dec_degrees")
END = struct_expr(ra="next_ra_hours", dec="next_dec_degrees")


def triangle_area(start: Vector, end: Vector) -> str:
    """Return the signed area, in steradians, of the triangle formed by the ring centre and a side.

    Follows Van Oosterom & Strackee (1983). The area is positive if the side runs anticlockwise,
    as seen from outside the sphere.
    """
    triple_product = MIDDLE.dot((start - MIDDLE).cross(end - MIDDLE))
    return f"2 * atan2({triple_product}, 1 + {MIDDLE.dot(start)} + {start.dot(end)} + {end.dot(MIDDLE)})"


# Aggregates a ring's sides. Lobes whose signed areas cancel, as in a bow tie, give exactly zero.
AREA_SQ_DEGREES = f"""degrees(degrees(abs(sum({triangle_area(AT, NEXT)})))) * int(
    abs(sum({triangle_area(AT, NEXT)})) > {ROUNDING_TOLERANCE} * sum({(AT - NEXT).length()}))"""


def measure_rings(sides: DataFrame) -> DataFrame:
    """Compute each ring's area, perimeter and centre in degrees. Area is null without a centre."""
    metrics = sides.groupBy(*RING_KEY, *MIDDLE).agg(
        expr(f"{AREA_SQ_DEGREES} AS area_sq_degrees"),
        expr(f"sum({SIDE_DEGREES}) AS perimeter_degrees"),
        expr(f"{MIDDLE.longitude()} AS middle_ra"),
        expr(f"{MIDDLE.latitude()} AS middle_dec"),
    )
    return metrics.drop(*MIDDLE)


def densify(sides: DataFrame, max_arc_degrees: float = 2.0) -> DataFrame:
    """Split each side into the fewest equal arcs within `max_arc_degrees`, so it curves on charts.

    Returns one row per point of the new closed ring, numbered by `point_pos` from 0. A side between
    antipodal points has no unique geodesic and is not split.
    """
    # The epsilon keeps rounding error from adding an arc to a side of exactly n times the limit.
    n_arcs = f"""IF({(AT + NEXT).length()} <= {ROUNDING_TOLERANCE}, 1,
                    greatest(1, ceil(side_degrees / {double(max_arc_degrees)} - 1e-11)))"""
    arc_counts = stage(
        derive_columns(sides.drop(*MIDDLE), side_degrees=SIDE_DEGREES, n_arcs=n_arcs)
    )
    running_totals = with_window_measures(
        arc_counts, ["ring_id"], "vertex_order", arcs_so_far=running_sum("n_arcs")
    )
    last_step = "IF(vertex_order = n_sides - 1, n_arcs, n_arcs - 1)"
    steps = derive_columns(running_totals, step=f"explode(sequence(0L, {last_step}))")
    split_point = Vector.named("cut")
    interpolated = AT * "sin(arc * (n_arcs - step))" + NEXT * "sin(arc * step)"

    def coordinate_expr(name: str, split_expr: str) -> str:
        return f"CASE step WHEN 0 THEN {name} WHEN n_arcs THEN next_{name} ELSE {split_expr} END"

    return select_columns(
        derive_columns(
            steps, arc="radians(side_degrees) / n_arcs", **interpolated.columns("cut")
        ),
        *RING_KEY,
        point_pos="int(arcs_so_far - n_arcs + step)",
        is_original="step IN (0, n_arcs)",
        ra_hours=coordinate_expr(
            "ra_hours", f"pmod({split_point.longitude()} / 15, 24)"
        ),
        dec_degrees=coordinate_expr("dec_degrees", split_point.latitude()),
    )


def find_shared_borders(sides: DataFrame) -> DataFrame:
    """Return the shared side count and length for each ordered pair of a culture's adjacent rings.

    Pairs are identified by `iau_abbreviation` and `neighbour`, and by `ring_id` and `neighbour_id`.
    """
    endpoints = {
        f"{func}_{field}": f"{func}({START}, {END}).{field}"
        for func in ("least", "greatest")
        for field in ("ra", "dec")
    }
    join_keys = ["culture_id", *endpoints]
    rings_by_side = LookupTable(
        derive_columns(sides.filter(f"{START} != {END}"), **endpoints)
        .groupBy(*join_keys, "iau_abbreviation", "ring_id")
        .agg(expr(f"max({SIDE_DEGREES}) AS side_degrees")),
        join_keys,
    )
    shared_sides = derive_columns(
        rings_by_side.join_itself("ring_id").filter("ring_id != other_ring_id"),
        neighbour="other_iau_abbreviation",
        neighbour_id="other_ring_id",
    )
    # Decimal sums are order-independent, so both rows of a pair get the same length.
    return shared_sides.groupBy(*RING_KEY, "neighbour", "ring_id", "neighbour_id").agg(
        count("*").alias("n_sides"),
        expr("double(sum(cast(side_degrees AS DECIMAL(28, 22)))) AS border_degrees"),
    )


def colour_rings(sides: DataFrame) -> DataFrame:
    """Return each ring's `n_neighbours` and a greedily chosen `colour_no` no neighbour shares."""
    sides = stage(sides.drop(*MIDDLE))
    adjacencies = stage(
        select_columns(
            find_shared_borders(sides),
            graph="culture_id",
            node="ring_id",
            neighbour="neighbour_id",
        )
    )
    rings = select_columns(sides.filter("vertex_order = 0"), *RING_KEY, node="ring_id")
    neighbour_counts = rings.join(adjacencies.groupBy("node").count(), "node", "left")
    return select_columns(
        neighbour_counts.join(colour_greedily(adjacencies), "node", "left"),
        *RING_KEY,
        n_neighbours="coalesce(count, 0)",
        colour_no="coalesce(colour, 0)",
    )
