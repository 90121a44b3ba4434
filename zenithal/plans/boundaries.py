"""Build closed rings from raw boundary points.

A ring consists of the original points that share a culture and an abbreviation, in source order.
It is full, and so can form a polygon, if it has at least three points before it is closed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from zenithal.functions.astrometry import CATALOG_DIRECTION
from zenithal.functions.formulas import select_columns, derive_columns, struct_expr
from zenithal.functions.vectors import Vector, component_names
from zenithal.operators.joins import GroupSizes
from zenithal.operators.ordering import (
    first,
    lead,
    group_sum,
    with_window_measures,
    running_sum,
)
from zenithal.plans.stars import (
    EPOCH_YEAR,
    filter_valid_positions,
    with_epoch,
    with_ra_hours,
)
from zenithal.workspace import stage

RING_KEY = ["culture_id", "iau_abbreviation"]
FULL_RING_VERTICES = 4


def drop_interpolated_points(raw: DataFrame) -> DataFrame:
    """Keep the original boundary points, dropping those interpolated between them."""
    return raw.filter("point_type = 'O'")


def ring_points(raw: DataFrame) -> DataFrame:
    """Return valid points with the stored column names. Abbreviations keep their case and spaces."""
    valid = filter_valid_positions(drop_interpolated_points(raw)).filter(
        "cst IS NOT NULL"
    )
    renamed = select_columns(
        valid,
        "src_pos",
        "culture_id",
        iau_abbreviation="cst",
        ra_degrees="ra_icrs",
        dec_degrees="de_icrs",
    )
    return with_ra_hours(renamed)


def close_rings(points: DataFrame, max_ring_size: int | None = None) -> DataFrame:
    """Number each ring's points from 0 and append a copy of the first, even if already closed."""
    measures = {"place": running_sum("1"), "n_points": group_sum("1")}
    counted = with_window_measures(
        points, RING_KEY, "src_pos", max_ring_size, **measures
    )
    vertex_orders = "IF(place = 1, array(0, int(n_points)), array(int(place - 1)))"
    closed = derive_columns(counted, vertex_order=f"explode({vertex_orders})")
    flagged = derive_columns(
        closed, is_closing="vertex_order = n_points", n_vertices="n_points + 1"
    )
    return flagged.drop("place", "n_points")


def reopen_rings(vertices: DataFrame) -> DataFrame:
    """Recover the points of closed rings, such as stored ones, by dropping each closing vertex."""
    closing_vertices = vertices.groupBy(*RING_KEY).agg(
        F.max("vertex_order").alias("vertex_order")
    )
    points = vertices.join(closing_vertices, closing_vertices.columns, "left_anti")
    position_column = "id" if "id" in vertices.columns else "src_pos"
    return select_columns(
        points, *RING_KEY, "dec_degrees", "ra_hours", src_pos=position_column
    )


def summarise_rings(points: DataFrame) -> DataFrame:
    """Return one row per ring with its first point and its vertex count once closed."""
    return points.groupBy(*RING_KEY).agg(
        F.min("src_pos").alias("first_src_pos"),
        min_by("ra_hours", "src_pos").alias("ra_hours"),
        min_by("dec_degrees", "src_pos").alias("dec_degrees"),
        expr("count(*) + 1 AS n_vertices"),
    )


def rank_rings(points: DataFrame) -> DataFrame:
    """Return each ring's 1-based `ring_rank` in source order and the `first_id` of its vertices."""
    return _rank_by_first_appearance(_stage_ring_sizes(points))


def _stage_ring_sizes(points: DataFrame) -> DataFrame:
    return stage(
        summarise_rings(points).select(*RING_KEY, "first_src_pos", "n_vertices")
    )


def _rank_by_first_appearance(
    sizes: DataFrame, n_rings: int | None = None
) -> DataFrame:
    measures = {"ring_rank": running_sum("1"), "next_id": running_sum("n_vertices")}
    ranked = with_window_measures(sizes, [], "first_src_pos", n_rings, **measures)
    return select_columns(
        ranked, *RING_KEY, "first_src_pos", "ring_rank", first_id="next_id - n_vertices"
    )


def boundary_table(raw: DataFrame, epoch_year: float = EPOCH_YEAR) -> DataFrame:
    """Build the boundary table: closed rings in source order, with consecutive vertex ids from 0."""
    points = ring_points(raw)
    sizes = _stage_ring_sizes(points)
    rings = GroupSizes(sizes, RING_KEY, "n_vertices")
    first_ids = _rank_by_first_appearance(sizes, rings.n_groups).select(
        *RING_KEY, "first_id"
    )
    vertices = rings.join(close_rings(points, rings.largest), "vertex_order", first_ids)
    numbered = vertices.selectExpr(
        "first_id + vertex_order AS id",
        *RING_KEY,
        "dec_degrees",
        "ra_hours",
        "vertex_order",
    )
    return with_epoch(numbered, epoch_year)


def ring_sides(points: DataFrame) -> DataFrame:
    """Return one row per ring side, the shorter great-circle arc from one vertex to the next.

    A side runs from `ra_hours`, `dec_degrees` and the unit vector `at` to the same columns prefixed
    by `next_`. It also includes its ring's `ring_id`, `n_sides` and `middle`, the mean direction of
    the ring's points (null where they cancel), so that no ring has to be collected into one row.
    """
    vertex_columns = ["ra_hours", "dec_degrees", *component_names("at")]
    vertex = struct_expr(*vertex_columns)
    windowed = with_window_measures(
        derive_columns(points, **CATALOG_DIRECTION),
        RING_KEY,
        "src_pos",
        ring_id=first("src_pos"),
        place=running_sum("1"),
        n_sides=group_sum("1"),
        successor=lead(vertex),
        start=first(vertex),
        **{
            total: group_sum(axis)
            for total, axis in zip(component_names("total"), component_names("at"))
        },
    )
    return select_columns(
        windowed,
        "ring_id",
        *RING_KEY,
        "n_sides",
        *vertex_columns,
        vertex_order="int(place - 1)",
        **{
            f"next_{name}": f"coalesce(successor, start).{name}"
            for name in vertex_columns
        },
        **Vector.named("total").mean_direction("n_sides").columns("middle"),
    )


def filter_full_rings(sides: DataFrame) -> DataFrame:
    """Keep the sides of rings that have enough vertices to form a polygon."""
    return sides.filter(f"n_sides + 1 >= {FULL_RING_VERTICES}")
