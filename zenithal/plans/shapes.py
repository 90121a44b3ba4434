"""Build figures and boundary polygons on the sphere, once per culture.

Charts then only project these arrays, so the far larger per-chart output is never shuffled or
sorted. Each shape is a single row because its geometry must be a single value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from zenithal.functions.astrometry import AT, CATALOG_DIRECTION, STAR_STATE
from zenithal.functions.formulas import select_columns, derive_columns, struct_expr
from zenithal.operators.joins import LookupTable, bloom_prefilter
from zenithal.plans.boundaries import FULL_RING_VERTICES, RING_KEY
from zenithal.plans.cultures import FIGURE_KEY
from zenithal.plans.stars import directions
from zenithal.session import get_task_count

MIN_LINE_VERTICES = 2

# A geometry value is limited to 2 GB. Longer rings fail the job before any task collects them.
MOST_RING_VERTICES = 2**25

# Rings are rendered and encoded in chunks of this many vertices.
PIECE_VERTICES = 2**12


def match_stars(edges: DataFrame, stars: DataFrame) -> DataFrame:
    """Join each figure vertex to its star, dropping vertices with no matching star.

    The catalogue is never shuffled: either the vertices are broadcast, or a Bloom filter selects
    the few referenced stars during the scan, and these are joined with hot keys salted.
    """
    vertices = LookupTable(edges.select(*FIGURE_KEY, "segment", "id", "hip"), ["hip"])
    if vertices.is_small:
        return vertices.join(stars, "hip")
    matched = LookupTable(bloom_prefilter(stars, vertices.table, "hip"), ["hip"]).join(
        vertices.table, "culture_id"
    )
    return matched.select(*stars.columns, *FIGURE_KEY, "segment", "id")


def build_segment_lines(
    edges: DataFrame,
    stars: DataFrame,
    vertex: str = "struct(hip)",
    strict: bool = False,
) -> DataFrame:
    """Return one row per figure and segment, with each star's `vertex` in `line` in drawing order.

    A line with only one matched star is dropped, or fails the job if `strict`.
    """
    lines = (
        derive_columns(match_stars(edges, stars), vertex=vertex)
        .repartition(get_task_count(edges.sparkSession), *FIGURE_KEY)
        .groupBy(*FIGURE_KEY, "segment")
        .agg(_collect_sorted("id", "vertex").alias("line"))
    )
    return _filter_min_vertices(lines, "line", MIN_LINE_VERTICES, strict)


def multi_lines(lines: DataFrame) -> DataFrame:
    """Collect each figure's lines into a `lines` array, ordered by segment."""
    return lines.groupBy(*FIGURE_KEY).agg(
        _collect_sorted("segment", "line").alias("lines")
    )


def build_figure_shapes(
    edges: DataFrame, stars: DataFrame, strict: bool = False
) -> DataFrame:
    """Build each figure as lines of stars, ready for projection onto any chart."""
    return multi_lines(
        build_segment_lines(edges, stars, struct_expr("hip", **STAR_STATE), strict)
    )


def figure_stars(
    edges: DataFrame, stars: DataFrame, star: str = "struct(hip)"
) -> DataFrame:
    """Return one row per figure with valid lines, listing their distinct `stars`, sorted."""
    line_stars = select_columns(
        build_segment_lines(edges, stars, star), *FIGURE_KEY, star="explode(line)"
    )
    return line_stars.groupBy(*FIGURE_KEY).agg(
        expr("sort_array(collect_set(star)) AS stars")
    )


def get_figure_names(edges: DataFrame) -> DataFrame:
    """Return one row per figure with its vertex count, including unmatched stars."""
    return edges.groupBy(*FIGURE_KEY).agg(count("*").alias("n_figure_vertices"))


def join_ring_names(rings: DataFrame, edges: DataFrame) -> DataFrame:
    """Join ring rows to every figure name with exactly the same culture and abbreviation.

    Rings with no matching figure are dropped.
    """
    return rings.join(get_figure_names(edges), RING_KEY)


def polygons(vertices: DataFrame, *values: str, strict: bool = False) -> DataFrame:
    """Return one row per ring, with the `values` of its vertices collected in order into `ring`.

    A ring with too few vertices is dropped, or fails the job if `strict`.
    """
    is_within_limit = f"vertex_order < {MOST_RING_VERTICES}"
    validated = vertices.filter(
        _assertion_filter(
            is_within_limit, "Too many points for one polygon in the ring"
        )
    )
    rings = validated.groupBy(*RING_KEY).agg(
        _collect_sorted("vertex_order", struct_expr(*values)).alias("ring")
    )
    return _filter_min_vertices(rings, "ring", FULL_RING_VERTICES, strict)


def build_ring_shapes(
    boundaries: DataFrame,
    edges: DataFrame,
    strict: bool = False,
    repeat_vertices: bool = False,
) -> DataFrame:
    """Build each named ring as an array of unit vectors, ready for projection onto any chart.

    `repeat_vertices` repeats each vertex once per figure vertex, matching the fan-out of joining
    the two tables at vertex level. The shape is the same; use it to compare with layers built
    that way.
    """
    vertices = directions(boundaries, *RING_KEY, "vertex_order")
    named_rings = join_ring_names(
        polygons(vertices, "at_x", "at_y", "at_z", strict=strict), edges
    )
    if repeat_vertices:
        repeated = "flatten(transform(ring, vertex -> array_repeat(vertex, int(n_figure_vertices))))"
        named_rings = derive_columns(named_rings, ring=repeated)
    return named_rings.select(*FIGURE_KEY, "ring")


def build_polygon_chunks(
    vertices: DataFrame, *values: str, strict: bool = False
) -> DataFrame:
    """Build `polygons` of any length in chunks: each `ring` is a chunk starting at `first_order`.

    Vertex counts are computed per ring unless the input already has `n_vertices`.
    """
    has_vertex_count = "n_vertices" in vertices.columns
    keys = [*RING_KEY, "n_vertices"] if has_vertex_count else RING_KEY
    first_order = expr(f"vertex_order - vertex_order % {PIECE_VERTICES} AS first_order")
    sorted_vertices = _collect_sorted("vertex_order", struct_expr(*values)).alias(
        "ring"
    )
    chunks = vertices.groupBy(*keys, first_order).agg(sorted_vertices)
    if not has_vertex_count:
        vertex_counts = vertices.groupBy(*RING_KEY).agg(count("*").alias("n_vertices"))
        chunks = chunks.join(vertex_counts, RING_KEY)
    has_min_vertices = f"n_vertices >= {FULL_RING_VERTICES}"
    return chunks.filter(
        _assertion_filter(has_min_vertices, "Too few points in a ring")
        if strict
        else has_min_vertices
    )


def build_ring_chunks(
    closed_rings: DataFrame, edges: DataFrame, strict: bool = False
) -> DataFrame:
    """Build named rings like `build_ring_shapes`, in chunks. `is_cut` marks multi-chunk rings."""
    chunks = build_polygon_chunks(
        derive_columns(closed_rings, **CATALOG_DIRECTION), *AT, strict=strict
    )
    named_chunks = derive_columns(
        join_ring_names(chunks, edges), is_cut=f"n_vertices > {PIECE_VERTICES}"
    )
    return named_chunks.select(*FIGURE_KEY, "first_order", "is_cut", "ring")


def _collect_sorted(position: str, value: str) -> Column:
    return expr(f"sort_array(collect_list({struct_expr(position, value=value)})).value")


def _filter_min_vertices(
    shapes: DataFrame, points: str, min_vertices: int, strict: bool
) -> DataFrame:
    has_min_vertices = f"size({points}) >= {min_vertices}"
    if strict:
        return shapes.filter(
            _assertion_filter(has_min_vertices, f"Too few points in a {points}")
        )
    return shapes.filter(has_min_vertices)


def _assertion_filter(condition: str, error_prefix: str) -> str:
    """Build a predicate that keeps every row but fails the job if any violates `condition`."""
    message = (
        f"concat('{error_prefix} of ', iau_abbreviation, ' in culture ', culture_id)"
    )
    return f"assert_true({condition}, {message}) IS NULL"
