"""Spatial index for point-in-polygon and self-intersection tests on spherical rings.

Each ring is rotated so that its centre is the north pole, then bucketed into longitude wedges. A
point is inside if the meridian from it to the south pole crosses the ring an odd number of times
(ray casting), so only the few sides in its own wedge are tested. Likewise, two sides can intersect
only if they share a wedge. Both queries become equi-joins on (ring, wedge) for any ring size.
"""

import math
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, expr

from zenithal.concurrency import run_concurrently
from zenithal.functions.astrometry import AT
from zenithal.functions.formulas import (
    select_columns,
    derive_columns,
    double,
    struct_expr,
)
from zenithal.functions.vectors import Vector
from zenithal.operators.grid import cell_key, uniform_sides, explode_nearby_cells
from zenithal.operators.joins import GroupSizes, LookupTable
from zenithal.plans.boundaries import FULL_RING_VERTICES, RING_KEY
from zenithal.plans.rings import AREA_SQ_DEGREES, END, MIDDLE, NEXT, START
from zenithal.session import get_task_count, compute_task_count
from zenithal.workspace import stage

# A ring's local coordinate frame, and a side's endpoints in that frame.
FRAME = [Vector.named(f"frame_{axis}") for axis in "xyz"]
FROM = Vector.named("from")
TO = Vector.named("to")

FULL_TURN = double(2 * math.pi)

# Padding, in radians, added to wedges and bounding caps to absorb rounding error.
EPSILON = "1e-9"

# An endpoint within this many radians of another side's great circle touches it without crossing.
TOUCH_TOLERANCE = "2e-10"

# A ring with at most this many sides is checked for self-intersections in a single task.
SHORT_RING_SIDES = 1024

# Approximate maximum number of short-ring sides compared per task.
SIDES_PER_TASK = 500_000

# Deduplicate pairs of sides that share several wedges: compare them in the first side's starting
# wedge if the other side also covers it, otherwise in the other side's starting wedge.
_IS_FIRST_SHARED_WEDGE = """wedge = first_wedge OR wedge = other_first_wedge
    AND pmod(first_wedge - other_first_wedge, n_wedges) >= other_span"""


class RingIndex:
    """Spatial index over ring sides, staged for reuse across queries."""

    def __init__(self, sides: DataFrame):
        self.sides = stage(_with_ring_frames(sides))
        ring_columns = [
            "ring_id",
            *RING_KEY,
            "n_sides",
            "has_middle",
            *(c for axis in FRAME for c in axis),
        ]
        self.rings = stage(
            self.sides.groupBy(*ring_columns).agg(
                expr(f"{AREA_SQ_DEGREES} AS area_sq_degrees"),
                expr(f"count_if({START} = {END}) AS n_empty_sides"),
                # A cap smaller than a hemisphere contains the ring if it contains every vertex.
                expr(
                    f"IF(min(from_z) > 0, max({(AT - MIDDLE).length()}), 2) + {EPSILON} AS cap"
                ),
                # Use fewer wedges for winding rings, so that a side spans two wedges on average.
                expr(
                    f"ceil(n_sides / greatest(1, sum(abs(turn)) / {FULL_TURN})) AS n_wedges"
                ),
            )
        )

    def prepare(self) -> None:
        """Build the lookup tables used by `containing`, unless they are already cached."""
        run_concurrently(
            self.sides.sparkSession, lambda: self._caps, lambda: self._wedges
        )

    def containing(self, points: DataFrame, key: str) -> DataFrame:
        """Return one row per point and ring of its `culture_id` that contains its unit vector `at`.

        The output has `iau_abbreviation` and the points' other columns, which must be a unique key.
        """
        self.prepare()
        id_columns = [name for name in points.columns if name not in AT]
        output_columns = [*id_columns, "iau_abbreviation"]
        candidates = derive_columns(
            self._within_caps(points, key),
            **_to_ring_frame(AT).columns("local"),
            off_axis="sqrt(pow(local_x, 2) + pow(local_y, 2))",
            heading_x="IF(off_axis > 0, local_x / off_axis, 1)",
            heading_y="IF(off_axis > 0, local_y / off_axis, 0)",
            wedge=f"coalesce(pmod({_wedge_index('atan2(heading_y, heading_x)')}, n_wedges), 0)",
        ).select(
            *output_columns,
            "ring_id",
            "wedge",
            "local_z",
            "off_axis",
            "heading_x",
            "heading_y",
        )
        # A salted join scans its input twice, so stage it to avoid repeating upstream shuffles.
        if not (self._wedges.is_small or self._caps[0].is_small):
            candidates = stage(candidates)
        crossings = self._wedges.join(candidates, key).filter(_crosses_meridian_below())
        # Partition by point so this count and the caller's per-point operations share one shuffle.
        by_point = crossings.repartition(
            get_task_count(points.sparkSession), *id_columns
        )
        crossing_counts = by_point.groupBy(*output_columns).count()
        return crossing_counts.filter("count % 2 = 1").drop("count")

    def validity(self) -> DataFrame:
        """Return each ring's `status` and counts of vertices, zero-length sides and crossings."""
        crossings = (
            self._pairs_in_wedges()
            .filter(_IS_FIRST_SHARED_WEDGE)
            .filter(
                "head NOT IN (other_head, other_tail) AND tail NOT IN (other_head, other_tail)"
            )
            .filter(_sides_cross())
        )
        return select_columns(
            self.rings.join(crossings.groupBy("ring_id").count(), "ring_id", "left"),
            *RING_KEY,
            n_vertices="n_sides + 1",
            n_empty_sides="n_empty_sides",
            n_crossings="coalesce(count, 0)",
            status=f"""CASE WHEN n_vertices < {FULL_RING_VERTICES} THEN 'degenerate'
                            WHEN n_crossings > 0 THEN 'self_crossing' ELSE 'simple' END""",
        )

    def _pairs_in_wedges(self) -> DataFrame:
        """Pair each side with later sides in the same ring and wedge, as `other_*` columns.

        Short rings are shuffled once and paired with a window function. Only long rings, which may
        have too many pairs for one task, are materialized by wedge and self-joined.
        """
        normal = FROM.cross(TO - FROM)
        keys = ["ring_id", "wedge"]

        def explode_wedges(sides: DataFrame) -> DataFrame:
            columns = "vertex_order", "n_wedges", "first_wedge", "span"
            normals = (normal / normal.length()).columns("normal")
            sides = sides.filter(f"{START} != {END}")
            return self._sides_by_wedge(
                sides, *columns, head=START, tail=END, **normals
            )

        n_tasks = compute_task_count(
            self.sides.sparkSession, self.sides.count(), SIDES_PER_TASK
        )
        is_short = col("n_sides") <= SHORT_RING_SIDES
        short_rings = self.sides.filter(is_short).repartition(n_tasks, "ring_id")
        short_rings = explode_wedges(
            short_rings.join(self.rings.select("ring_id", "n_wedges"), "ring_id")
        )
        other_side = struct_expr(
            **{
                f"other_{name}": name
                for name in short_rings.columns
                if name not in keys
            }
        )
        descending_window = Window.partitionBy(*keys).orderBy(desc("vertex_order"))
        later_sides_window = descending_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        collected = short_rings.withColumn(
            "others", collect_list(expr(other_side)).over(later_sides_window)
        )
        pairs = collected.selectExpr("* EXCEPT (others)", "inline(others)")
        if self._sizes.largest <= SHORT_RING_SIDES:
            return pairs
        long_rings = LookupTable(
            explode_wedges(self._with_wedge_counts(self.sides.filter(~is_short))), keys
        )
        joined = long_rings.join_itself("vertex_order")
        return pairs.unionByName(joined.filter("vertex_order < other_vertex_order"))

    def _with_wedge_counts(self, sides: DataFrame) -> DataFrame:
        return self._sizes.join(
            sides, "vertex_order", self.rings.select("ring_id", "n_wedges")
        )

    @staticmethod
    def _sides_by_wedge(sides: DataFrame, *kept: str, **formulas: str) -> DataFrame:
        """Explode each side into one row per `wedge` it covers: `span` rows from `first_wedge`."""
        wedge_ranges = derive_columns(
            sides,
            lowest=_wedge_index(f"bearing + least(turn, 0) - {EPSILON}"),
            highest=_wedge_index(f"bearing + greatest(turn, 0) + {EPSILON}"),
            first_wedge="pmod(lowest, n_wedges)",
            span="least(highest - lowest + 1, n_wedges)",
        )
        exploded = derive_columns(wedge_ranges, step="explode(sequence(0L, span - 1))")
        wedge = "(first_wedge + step) % n_wedges"
        return select_columns(
            exploded, "ring_id", *FROM, *TO, *kept, wedge=wedge, **formulas
        )

    def _within_caps(self, points: DataFrame, key: str) -> DataFrame:
        """Join each point to the rings whose bounding cap contains it, probing every grid size."""
        caps, cell_sizes = self._caps
        sizes_array = (
            f"cast(array({', '.join(map(double, cell_sizes))}) AS ARRAY<DOUBLE>)"
        )
        probes = derive_columns(points, grid=f"explode({sizes_array})")
        probes = select_columns(
            probes, *points.columns, cell=cell_key(uniform_sides(AT, "grid"))
        )
        matches = caps.join(probes, key).filter(f"{(AT - FRAME[2]).length()} <= cap")
        return derive_columns(matches, **_axes_around_pole())

    @cached_property
    def _sizes(self) -> GroupSizes:
        return GroupSizes(self.rings, ["ring_id"], "n_sides")

    @cached_property
    def _caps(self) -> tuple[LookupTable, list[float]]:
        """Rings indexed by grid cells sized to their bounding caps, and the cell sizes in use.

        Cell sizes are powers of two from EPSILON up, so there are at most 33. Each ring is
        replicated across many cells, so only the pole of its frame is stored.
        """
        columns = "ring_id", *RING_KEY, *FRAME[2], "cap", "n_wedges"
        rings = self.rings.filter("has_middle").select(*columns)
        with_grid = derive_columns(rings, grid="pow(2, ceil(log2(cap)))")
        ring_cells = explode_nearby_cells(
            with_grid, uniform_sides(FRAME[2], "grid"), uniform_sides(FRAME[2], "cap")
        )
        cell_sizes = [size for (size,) in with_grid.select("grid").distinct().collect()]
        return LookupTable(ring_cells, ["culture_id", "cell"]), cell_sizes

    @cached_property
    def _wedges(self) -> LookupTable:
        sides = self._sides_by_wedge(self._with_wedge_counts(self.sides))
        return LookupTable(sides, ["ring_id", "wedge"])


def _with_ring_frames(sides: DataFrame) -> DataFrame:
    """Add the ring frame and each side's local endpoints, `bearing` and bearing change (`turn`)."""
    pole = Vector(
        *(f"coalesce({axis}, {default})" for axis, default in zip(MIDDLE, (0, 0, 1)))
    )
    return derive_columns(
        sides,
        has_middle="middle_x IS NOT NULL",
        **pole.columns("frame_z"),
        **_axes_around_pole(),
        **_to_ring_frame(AT).columns("from"),
        **_to_ring_frame(NEXT).columns("to"),
        bearing="atan2(from_y, from_x)",
        turn=f"pmod(atan2(to_y, to_x) - bearing + pi(), {FULL_TURN}) - pi()",
    )


def _axes_around_pole() -> dict[str, str]:
    pole = FRAME[2]
    return {
        **Vector.east_at(pole.longitude()).columns("frame_x"),
        **pole.cross(FRAME[0]).columns("frame_y"),
    }


def _to_ring_frame(vector: Vector) -> Vector:
    return Vector(*(vector.dot(axis) for axis in FRAME))


def _wedge_index(bearing: str) -> str:
    return f"floor(({bearing}) / {FULL_TURN} * n_wedges)"


def _crosses_meridian_below() -> str:
    """Build a predicate for a side crossing the meridian south of the point, in the ring frame.

    An endpoint exactly on the meridian counts as lying to its right, so a vertex is counted once.
    """
    left_from, left_to = (
        f"(heading_x * {v.y} - heading_y * {v.x})" for v in (FROM, TO)
    )
    crossing = FROM * f"abs({left_to})" + TO * f"abs({left_from})"
    radial = f"(heading_x * ({crossing.x}) + heading_y * ({crossing.y}))"
    return f"""IF(({left_from} > 0) != ({left_to} > 0),
                  {radial} > 0 AND ({crossing.z}) * off_axis < local_z * {radial}, false)"""


def _sides_cross() -> str:
    """Build a predicate for two sides straddling each other's great circle in one hemisphere."""

    def orientation(endpoint: str, normal: str) -> str:
        offset = Vector.named(endpoint).dot(Vector.named(normal))
        return f"IF(abs({offset}) > {TOUCH_TOLERANCE}, sign({offset}), 0)"

    return f"""abs({orientation("other_to", "normal")} - {orientation("other_from", "normal")}
                   + {orientation("from", "other_normal")} - {orientation("to", "other_normal")}) = 4"""
