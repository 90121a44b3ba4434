"""A persistable grid index that resolves the constellation of any point in a single scan.

Each grid cell has an anchor point whose containing rings are precomputed. A point is in the same
rings as the anchor, except that each side crossed between the two toggles membership of that
side's ring. A cell therefore stores only the few sides that intersect it, and most have none.
Consecutive cells without sides in a band share the same rings, so they are run-length encoded:
each run is computed and stored once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from zenithal.concurrency import run_concurrently
from zenithal.functions import squares
from zenithal.functions.astrometry import AT
from zenithal.functions.formulas import (
    select_columns,
    derive_columns,
    double,
    struct_expr,
)
from zenithal.functions.squares import N_BANDS, N_COLUMNS, CELL_COLUMNS, CELL_DEGREES
from zenithal.functions.vectors import ROUNDING_TOLERANCE, Vector
from zenithal.operators.joins import LookupTable
from zenithal.plans.boundaries import RING_KEY
from zenithal.plans.ring_index import EPSILON, RingIndex
from zenithal.plans.rings import MIDDLE, NEXT, SIDE_DEGREES
from zenithal.workspace import stage

CULTURE_SQUARE_KEY = ["culture_id", *CELL_COLUMNS]

# A cell with more sides than this is marked crowded, and its points fall back to the ring index.
MOST_SIDES = 32

# Maximum step, in degrees, when sampling a side to find the cells it intersects.
TRACE_DEGREES = 0.2

# Upper bound, in degrees, on how far an arc between two points in a cell extends outside it.
BULGE_DEGREES = 0.001

# Offset from the cell centre, because boundaries often follow round coordinates.
_ANCHOR = Vector.towards(
    f"(column + 0.4142136D) * {CELL_DEGREES}",
    f"(band + 0.5772157D) * {CELL_DEGREES} - 90",
)


def build_map_runs(index: RingIndex) -> DataFrame:
    """Encode each culture's sky as runs of cells, from `column` to `last_column` of a `band`.

    `n_whole` counts the rings that fully contain a run, and `first_whole` is the first of them.
    A boundary cell forms its own run. Unless it `is_crowded`, it lists the intersecting `sides`
    and, in `hold_anchor`, which of their rings contain the anchor. Row size is therefore bounded
    regardless of the number or length of the rings.
    """
    runs, _ = run_concurrently(
        index.sides.sparkSession, lambda: stage(_split_into_runs(index)), index.prepare
    )
    anchors = select_columns(
        runs, *CULTURE_SQUARE_KEY, bordering="sides.ring", **_ANCHOR.columns("at")
    )
    containing_rings = derive_columns(
        index.containing(anchors, "column"),
        borders="array_contains(bordering, iau_abbreviation) IS TRUE",
    )
    ring_summary = containing_rings.groupBy(*CULTURE_SQUARE_KEY).agg(
        expr("min(iau_abbreviation) FILTER (WHERE NOT borders) AS first_whole"),
        expr("int(count_if(NOT borders)) AS n_whole"),
        expr(
            "sort_array(collect_list(iau_abbreviation) FILTER (WHERE borders)) AS hold_anchor"
        ),
    )
    runs_with_rings = runs.join(ring_summary, CULTURE_SQUARE_KEY, "left").fillna(
        {"n_whole": 0}
    )
    return derive_columns(runs_with_rings, hold_anchor="coalesce(hold_anchor, array())")


def locate(
    runs: DataFrame, points: DataFrame, key: str, index: Callable[[], RingIndex]
) -> DataFrame:
    """Replace each point's unit vector `at` with its first ring's `iau_abbreviation` and `n_rings`.

    The remaining columns, including `culture_id` and `key`, must be non-null and uniquely identify
    each point. A point in no ring gets null and 0. Only if the map has crowded cells is `index`
    called to get the index of the mapped rings, and `points` scanned a second time.
    """
    cells = derive_columns(runs, column="explode(sequence(column, last_column))").drop(
        "last_column"
    )
    lookup = LookupTable(
        cells, CULTURE_SQUARE_KEY, weight="1 + coalesce(array_size(sides), 0)"
    )
    keyed_points = derive_columns(points, **squares.grid_cell_columns(AT))
    joined = lookup.join(keyed_points, key, "left").filter("is_crowded IS NOT TRUE")
    is_odd = "(size(flips) - size(array_remove(flips, ring))) % 2 = 1"
    with_membership = derive_columns(
        joined,
        flips=f"concat(hold_anchor, filter(sides, side -> {_crosses_anchor_arc()}).ring)",
        inside=f"filter(array_distinct(flips), ring -> {is_odd})",
    )
    located = select_columns(
        with_membership,
        *points.drop(*AT).columns,
        iau_abbreviation="least(first_whole, array_min(inside))",
        n_rings="coalesce(n_whole, 0) + coalesce(array_size(inside), 0)",
    )
    if (
        crowded_cells := lookup.table.filter("is_crowded").select(*CULTURE_SQUARE_KEY)
    ).isEmpty():
        return located
    fallback_points = (
        LookupTable(crowded_cells, CULTURE_SQUARE_KEY)
        .join(keyed_points, key, "left_semi")
        .drop(*CELL_COLUMNS)
    )
    return located.unionByName(_query_index(index(), stage(fallback_points), key))


def _query_index(index: RingIndex, points: DataFrame, key: str) -> DataFrame:
    point_keys = points.drop(*AT)
    per_point = index.containing(points, key).groupBy(*point_keys.columns)
    matches = per_point.agg(
        F.min("iau_abbreviation").alias("iau_abbreviation"),
        expr("int(count(*)) AS n_rings"),
    )
    return point_keys.join(matches, point_keys.columns, "left").fillna({"n_rings": 0})


def _split_into_runs(index: RingIndex) -> DataFrame:
    """Split each band into boundary cells and the runs before, between and after them."""
    cultures = index.rings.select("culture_id").distinct()
    bands = f"explode(sequence(0, {N_BANDS - 1}))"
    sentinels = select_columns(cultures, "culture_id", band=bands, column="-1")
    breakpoints = derive_columns(
        _border_squares(index.sides).unionByName(sentinels, allowMissingColumns=True),
        onward=f"lead(column, 1, {N_COLUMNS}) OVER (PARTITION BY culture_id, band ORDER BY column)",
    )
    runs = """stack(2, column, column, sides, is_crowded, column + 1, onward - 1, NULL, false)
              AS (column, last_column, sides, is_crowded)"""
    return breakpoints.selectExpr("culture_id", "band", runs).filter(
        "column BETWEEN 0 AND last_column"
    )


def _border_squares(sides: DataFrame) -> DataFrame:
    """Collect `sides` per boundary cell. An anchor collinear with a side marks its cell crowded."""
    # Unlike at x next, this is accurate for short sides. A shared side gets exactly opposite normals.
    normal = Vector.named("normal")
    anchor = Vector.named("anchor")
    intersections = derive_columns(
        _side_square_intersections(sides),
        **(AT + NEXT).cross(NEXT - AT).columns("normal"),
        **_ANCHOR.columns("anchor"),
    )
    # Spark also applies this limit before the shuffle, so a crowded cell is never fully collected.
    cell_window = f"PARTITION BY {', '.join(CULTURE_SQUARE_KEY)} ORDER BY iau_abbreviation, vertex_order"
    ranked = derive_columns(intersections, nth=f"row_number() OVER ({cell_window})")
    inset = (
        f"sign({normal.dot(MIDDLE)}) * {double(ROUNDING_TOLERANCE)} * {normal.length()}"
    )
    side = struct_expr(
        *AT, *NEXT, *normal, *anchor, inset=inset, ring="iau_abbreviation"
    )
    is_collinear = f"abs({normal.dot(anchor)}) <= {EPSILON} * {normal.length()}"
    per_cell = ranked.filter(f"nth <= {MOST_SIDES + 1}").groupBy(*CULTURE_SQUARE_KEY)
    cell_sides = per_cell.agg(
        expr(f"sort_array(collect_list({side})) AS sides"),
        expr(f"count(*) > {MOST_SIDES} OR any({is_collinear}) AS is_crowded"),
    )
    return derive_columns(cell_sides, sides="IF(is_crowded, NULL, sides)")


def _side_square_intersections(sides: DataFrame) -> DataFrame:
    """Return one row per side and cell that the side intersects or passes close to."""
    with_length = derive_columns(sides.filter("has_middle"), side_degrees=SIDE_DEGREES)
    n_arcs = f"ceil(side_degrees / {double(TRACE_DEGREES)})"
    with_arc_count = derive_columns(
        with_length.filter("side_degrees > 0"), n_arcs=n_arcs
    )
    midpoint = (
        AT * "sin(arc * (n_arcs - step + 0.5D))" + NEXT * "sin(arc * (step - 0.5D))"
    )
    arcs = derive_columns(
        derive_columns(with_arc_count, step="explode(sequence(1L, n_arcs))"),
        arc="radians(side_degrees) / n_arcs",
        **midpoint.columns("halfway"),
    )
    search_radius = f"degrees(arc) / 2 + {double(BULGE_DEGREES)}"
    cells = squares.explode_nearby_cells(arcs, Vector.named("halfway"), search_radius)
    return cells.select(
        *RING_KEY, "vertex_order", *CELL_COLUMNS, *AT, *NEXT, *MIDDLE
    ).distinct()


def _crosses_anchor_arc() -> str:
    """Build a predicate for whether `side` crosses the arc from its cell's anchor to point `at`.

    An endpoint exactly on the arc is treated as right of it, so a vertex is counted only once. A
    point exactly on the side is treated as beyond it, as seen from the ring's centre.
    """
    start, end, normal, anchor = (
        Vector.named(f"side.{name}") for name in ("at", "next_at", "normal", "anchor")
    )
    arc_normal = anchor.cross(AT - anchor)
    orientation = f"({normal.dot(anchor)} > 0)"
    return f"""{normal.dot(anchor)} * ({normal.dot(AT)} - side.inset) < 0
               AND ({arc_normal.dot(start)} > 0) != {orientation} AND ({arc_normal.dot(end)} > 0) = {orientation}"""
