"""Compute ring intersection areas from pairs of sides, without polygon clipping.

Given an arbitrary apex, a side's "shadow" is the region between that side and the apex's antipode.
A ring is the sum of its sides' shadows, signed +1 or -1 by direction, plus the full sphere if it
contains the apex. The intersection of two rings is therefore a signed sum of shadow intersections.
Two shadows intersect only where their bearing ranges about the apex overlap, so candidate pairs
come from an equi-join on wedges (bearing buckets). Each pair's intersection area has a closed form.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from zenithal.functions.astrometry import AT
from zenithal.functions.formulas import (
    select_columns,
    clamp,
    derive_columns,
    double,
    struct_expr,
)
from zenithal.functions.pinches import oriented_traversal
from zenithal.functions.vectors import Vector
from zenithal.operators.joins import LookupTable, repartition_evenly, prefix_columns
from zenithal.plans.boundaries import RING_KEY
from zenithal.plans.ring_index import FRAME, FROM, FULL_TURN, TO, RingIndex
from zenithal.plans.rings import MIDDLE, NEXT, triangle_area
from zenithal.workspace import stage

N_WEDGES = 64

# The apex is the pole after these rotations (in radians), a point no boundary is likely to cross.
APEX_ROTATIONS = {"x": "0.4123D", "y": "0.2718D"}

# In square degrees. Smaller overlaps are floating-point noise from rings that only touch.
MIN_OVERLAP = 1e-4

_STANDARD_RING = ["standard_culture_id", "standard_abbreviation"]
_WEDGE_RADIANS = double(2 * math.pi / N_WEDGES)


def overlay_on_standard(index: RingIndex, cultures: DataFrame) -> DataFrame:
    """Compute `shared_sq_degrees` for each overlapping pair of non-standard and standard simple rings."""
    simple_ring_keys = index.validity().filter("status = 'simple'").select(*RING_KEY)
    culture_flags = cultures.select("culture_id", "is_standard")
    rings = select_columns(
        index.rings.filter("has_middle")
        .join(simple_ring_keys, RING_KEY)
        .join(culture_flags, "culture_id", "left"),
        "ring_id",
        *RING_KEY,
        "cap",
        is_official="is_standard IS TRUE",
        **FRAME[2].columns("middle"),
    )
    shadows = stage(
        _split_into_wedges(
            _compute_side_shadows(
                _normalize_winding(index.sides).join(stage(rings), "ring_id")
            )
        )
    )
    standard_lookup = LookupTable(
        prefix_columns(shadows.filter("is_official"), "their_", ["wedge"]), ["wedge"]
    )
    may_overlap = f"""west < their_east AND their_west < east
        AND {(MIDDLE - Vector.named("their_middle")).length()} <= cap + their_cap"""
    non_standard = repartition_evenly(
        shadows.filter("NOT is_official"), "ring_id", "west"
    )
    candidates = standard_lookup.join(non_standard, "ring_id", condition=may_overlap)

    def min_shadow_area(start: str, end: str) -> str:
        return (
            f"least({_shadow_area(start, end)}, {_shadow_area(start, end, 'their_')})"
        )

    # Two great circles cross at most once per wedge, so take the smaller shadow on either side.
    intersection = Vector.named("normal").cross(Vector.named("their_normal"))
    shadow_overlaps = derive_columns(
        candidates,
        start="greatest(west, their_west)",
        stop="least(east, their_east)",
        crossing=f"least(stop, start + pmod(atan2({intersection.y}, {intersection.x}) - start, pi()))",
        area=f"{min_shadow_area('start', 'crossing')} + {min_shadow_area('crossing', 'stop')}",
    )
    ring_pairs = shadow_overlaps.groupBy(
        *RING_KEY, *(f"their_{name}" for name in RING_KEY)
    )
    totals = ring_pairs.agg(
        expr("degrees(degrees(abs(sum(sense * their_sense * area))))")
    )
    overlaps = totals.toDF(*RING_KEY, *_STANDARD_RING, "shared_sq_degrees")
    return overlaps.filter(col("shared_sq_degrees") > MIN_OVERLAP)


def _normalize_winding(sides: DataFrame) -> DataFrame:
    """Orient the sides (`at` to `next_at`) so that all lobes of a ring have the same winding order.

    Only the rare rings with a repeated vertex can have lobes, so only those are collected into arrays.
    """
    sides = sides.filter(f"{(AT - NEXT).length()} > 0")
    vertex_counts = sides.groupBy("ring_id", *AT).count()
    self_touching_ids = stage(
        vertex_counts.filter("count > 1").select("ring_id").distinct()
    )
    unchanged_sides = sides.join(self_touching_ids, "ring_id", "left_anti").select(
        "ring_id", *AT, *NEXT
    )
    ring_expr = f"sort_array(collect_list({struct_expr('vertex_order', at=struct_expr(*AT))})).at AS ring"
    rings = (
        sides.join(self_touching_ids, "ring_id").groupBy("ring_id").agg(expr(ring_expr))
    )
    closed_rings = derive_columns(rings, ring="array_append(ring, ring[0])")
    traversals = closed_rings.withColumn("walk", oriented_traversal(col("ring")))
    steps = traversals.selectExpr(
        "*", "posexplode(slice(walk, 2, size(walk))) AS (step, arrival)"
    )
    endpoints = Vector.named("ring[walk[step]].at"), Vector.named("ring[arrival].at")
    return unchanged_sides.union(
        steps.selectExpr("ring_id", *endpoints[0], *endpoints[1])
    )


def _compute_side_shadows(sides: DataFrame) -> DataFrame:
    """Compute each side's bearing range (`west` to `east`), sign (`sense`) and upward unit `normal`.

    A ring that contains the apex gets an extra row, with a null normal, for the full sphere.
    """
    ring_columns = sides.drop(*AT, *NEXT).columns
    normal = FROM.cross(TO - FROM)
    side_geometry = derive_columns(
        sides,
        **_rotate_to_apex_frame(AT).columns("from"),
        **_rotate_to_apex_frame(NEXT).columns("to"),
        turn=f"pmod(atan2(to_y, to_x) - atan2(from_y, from_x) + pi(), {FULL_TURN}) - pi()",
        west="atan2(from_y, from_x) + least(turn, 0)",
        east="west + abs(turn)",
        sense="-sign(turn)",
        **(normal * "sign(turn)" / normal.length()).columns("normal"),
        fan=triangle_area(AT, NEXT),
    )
    shadows = stage(
        side_geometry.select(
            *ring_columns, "west", "east", "sense", "fan", *Vector.named("normal")
        )
    )
    residual_area = f"sum(fan - sense * {_shadow_area('west', 'east')})"
    sphere_counts = shadows.groupBy(*ring_columns).agg(
        expr(f"rint({residual_area} / (4 * pi())) AS sense")
    )
    full_spheres = derive_columns(
        sphere_counts.filter("sense != 0"), west="0D", east=FULL_TURN
    )
    return shadows.drop("fan").unionByName(full_spheres, allowMissingColumns=True)


def _rotate_to_apex_frame(vector: Vector) -> Vector:
    for axis, angle in APEX_ROTATIONS.items():
        vector = vector.turned(axis, angle)
    return vector


def _shadow_area(start: str, end: str, prefix: str = "") -> str:
    """Return SQL for a shadow's area in steradians between two bearings: the integral of 1 + sin(latitude)."""

    def antiderivative(bearing: str) -> str:
        tangential_component = (
            f"{prefix}normal_y * cos({bearing}) - {prefix}normal_x * sin({bearing})"
        )
        return f"asin({clamp(tangential_component, -1, 1)})"

    sine_integral = f"IF({prefix}normal_x IS NULL, {end} - {start}, {antiderivative(end)} - {antiderivative(start)})"
    return f"({end} - {start} + {sine_integral})"


def _split_into_wedges(shadows: DataFrame) -> DataFrame:
    """Split shadows at wedge boundaries and normalize their bearings to [0, 2 * pi]."""
    wedge_indices = f"explode(sequence(floor(west / {_WEDGE_RADIANS}), floor(east / {_WEDGE_RADIANS})))"
    bucketed = derive_columns(
        derive_columns(shadows, nth=wedge_indices), wedge=f"pmod(nth, {N_WEDGES})"
    )
    return derive_columns(
        bucketed,
        west=f"wedge * {_WEDGE_RADIANS} + greatest(west - nth * {_WEDGE_RADIANS}, 0)",
        east=f"wedge * {_WEDGE_RADIANS} + least(east - nth * {_WEDGE_RADIANS}, {_WEDGE_RADIANS})",
    )
