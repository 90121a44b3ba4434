"""The three layers of a chart: stars as points, figures as multi-lines, boundaries as polygons.

Nothing is clipped here: anything below the horizon projects beyond radius 1. In every function,
`key` names the column that identifies a chart frame, and `kept` lists passthrough columns.

A multi-line or polygon is one row that holds its ordered vertices and its chart's frame. Vertices
are projected to `x` and `y` after exploding, because Spark uses codegen for row-level expressions
but interprets them inside arrays. Shapes that only need encoding are never exploded.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from zenithal.functions import wkb
from zenithal.functions.astrometry import max_drift, line_of_sight, years_since_epoch
from zenithal.functions.drawing import chart_multi_line, chart_polygon
from zenithal.functions.formulas import (
    select_columns,
    derive_columns,
    filter_without_pushdown,
)
from zenithal.functions.projection import CENTRE, above_horizon, chart_position
from zenithal.functions.vectors import Vector, component_names
from zenithal.operators.grid import BoundingBox
from zenithal.operators.joins import LookupTable, fan_out
from zenithal.plans.cultures import LABEL_COLUMNS
from zenithal.plans.frames import FRAME_COLUMNS
from zenithal.plans.stars import compute_star_states
from zenithal.sources.schemas import BOUNDARIES, EDGES, STARS

# GIS tools require a planar coordinate system. This is only a label: chart units are not metres.
CHART_CRS = "EPSG:3857"

# Approximate maximum number of vertices per task when the shapes table is too large to broadcast.
VERTICES_PER_TASK = 4_000_000

LINE_OF_SIGHT = Vector.named("sight")

_BOUNDING_BOX = BoundingBox.around(component_names("at"))
_DISTANCE_TO_NADIR = (
    f"sqrt({_BOUNDING_BOX.nearest_squared(BoundingBox.at(CENTRE, '-'))})"
)

# The projection is undefined only within about 1e-8 radians of the nadir.
_NADIR_MARGIN = "1e-6"


def line_of_sight_exprs(
    star_prefix: str = "", output_prefix: str = ""
) -> dict[str, str]:
    """Return SQL expressions for a star's `<output_prefix>sight` vector at each row's instant.

    `star_prefix` qualifies the star's state columns, e.g. "vertex." for the fields of a struct.
    """
    sight_exprs = line_of_sight(f"{output_prefix}years", star_prefix).columns(
        f"{output_prefix}sight"
    )
    return {f"{output_prefix}years": years_since_epoch(star_prefix), **sight_exprs}


def chart_position_exprs(
    star_prefix: str = "", output_prefix: str = ""
) -> dict[str, str]:
    """Return SQL expressions for a star's `<output_prefix>x` and `<output_prefix>y` in a row's frame."""
    sight = Vector.named(f"{output_prefix}sight")
    position_exprs = chart_position(sight, f"{output_prefix}sight_length")
    return {
        **line_of_sight_exprs(star_prefix, output_prefix),
        f"{output_prefix}sight_length": sight.length(),
        **{output_prefix + axis: expr for axis, expr in position_exprs.items()},
    }


def cross_join_stars_and_frames(
    stars: DataFrame, frames: DataFrame, key: str, *kept: str
) -> DataFrame:
    """Cross join star states with frames to produce the rows of whole-catalogue charts."""
    return fan_out(compute_star_states(stars, *kept), "hip", frames, key)


def compute_astrometric_positions(
    stars: DataFrame, instants: DataFrame, key: str
) -> DataFrame:
    """Compute each star's geocentric right ascension and declination at each instant, in degrees."""
    with_sight = derive_columns(
        cross_join_stars_and_frames(stars, instants, key), **line_of_sight_exprs()
    )
    return select_columns(
        with_sight,
        key,
        "hip",
        ra_degrees=LINE_OF_SIGHT.longitude(),
        dec_degrees=LINE_OF_SIGHT.latitude(),
    )


def project_stars(
    stars: DataFrame, frames: DataFrame, key: str, *kept: str
) -> DataFrame:
    """Project every star onto every chart. `x` and `y` are null for a star exactly at the nadir."""
    projected = derive_columns(
        cross_join_stars_and_frames(stars, frames, key, *kept), **chart_position_exprs()
    )
    return projected.select(key, "hip", "magnitude", "x", "y", *kept)


def filter_above_horizon(points: DataFrame) -> DataFrame:
    """Return the rows whose `x` and `y` lie within the horizon circle."""
    return filter_without_pushdown(points, above_horizon())


def figure_lookup(figure_shapes: DataFrame) -> LookupTable:
    """Build a reusable lookup table of figure shapes and their bounds, keyed by culture."""
    with_bounds = derive_columns(
        figure_shapes,
        stars="flatten(lines)",
        n_vertices="size(stars)",
        top_speed=f"array_max(transform(stars, star -> {Vector.named('star.motion').length()}))",
        top_parallax="array_max(stars.parallax)",
        top_epoch="greatest(array_max(stars.epoch_day), -array_min(stars.epoch_day))",
        **_bounding_box_exprs("stars"),
    )
    return LookupTable(
        with_bounds.drop("stars"), ["culture_id"], "n_vertices", VERTICES_PER_TASK
    )


def build_ring_lookup(ring_shapes: DataFrame) -> LookupTable:
    """Build a reusable lookup table of ring shapes and their bounds, keyed by culture."""
    with_bounds = derive_columns(
        ring_shapes, n_vertices="size(ring)", **_bounding_box_exprs("ring")
    )
    return LookupTable(with_bounds, ["culture_id"], "n_vertices", VERTICES_PER_TASK)


def _bounding_box_exprs(vertices_column: str) -> dict[str, str]:
    """Return bounding box expressions, which let most shapes skip the per-vertex nadir check."""
    bound_columns = {"array_min": _BOUNDING_BOX.lows, "array_max": _BOUNDING_BOX.highs}
    return {
        name: f"{agg}({vertices_column}.{axis})"
        for agg, names in bound_columns.items()
        for name, axis in zip(names, component_names("at"))
    }


def build_figure_lines(
    figures: LookupTable, frames: DataFrame, key: str, *kept: str
) -> DataFrame:
    """Build one multi-line per chart and figure of its culture, as `lines` of stars in drawing order.

    Lines with a vertex at the nadir cannot be projected and are dropped.
    """
    sight = line_of_sight(years_since_epoch("star."), "star.")
    is_projectable = f"{chart_position(sight, sight.length())['x']} IS NOT NULL"
    drift = max_drift(
        "abs(d_tt) + top_epoch", speed="top_speed", parallax="top_parallax"
    )
    lines = f"""IF({_DISTANCE_TO_NADIR} > 2 * {drift} + {_NADIR_MARGIN}, lines,
                   filter(lines, line -> forall(line, star -> {is_projectable})))"""
    chart_figures = select_columns(
        figures.join(frames, key),
        key,
        *kept,
        *LABEL_COLUMNS,
        *FRAME_COLUMNS,
        lines=lines,
    )
    return filter_without_pushdown(chart_figures, "size(lines) > 0")


def build_boundary_polygons(
    rings: LookupTable, frames: DataFrame, key: str, *kept: str
) -> DataFrame:
    """Build one polygon per chart and named ring of its culture, as a closed `ring` of directions.

    Sides are straight on the chart, and the ring enclosing the nadir is inverted. Rings with a
    vertex exactly at the nadir are dropped.
    """
    projectable = filter_without_pushdown(
        _with_projectable_flag(rings.join(frames, key)), "is_whole"
    )
    return projectable.select(key, *kept, *LABEL_COLUMNS, *FRAME_COLUMNS, "ring")


def project_boundary_vertices(
    pieces: LookupTable, frames: DataFrame, key: str
) -> DataFrame:
    """Apply `project_polygon_vertices` to chunked rings, so that no single row holds a large ring."""
    chunks = reduce(DataFrame.unionByName, build_boundary_chunks(pieces, frames, key))
    projected = derive_columns(
        project_polygon_vertices(chunks), vertex_order="first_order + vertex_order"
    )
    return projected.drop("first_order")


def encoded_boundaries(
    pieces: LookupTable, frames: DataFrame, key: str, *kept: str
) -> DataFrame:
    """Build the boundary layer, with `wkb` and `crs`, from chunked rings.

    Chunks of a large ring are projected and encoded separately, and only their bytes are merged.
    """
    chunk_dfs = build_boundary_chunks(pieces, frames, key, *kept)
    single_chunk_df, *multi_chunk_dfs = (
        encode_features(BOUNDARIES, polygons) for polygons in chunk_dfs
    )
    features = single_chunk_df.drop("first_order")
    for encoded in multi_chunk_dfs:
        merged_wkb = wkb.joined_polygon("wkb", "first_order").alias("wkb")
        features = features.unionByName(
            encoded.groupBy(key, *kept, *LABEL_COLUMNS, "crs").agg(merged_wkb)
        )
    return features


def build_boundary_chunks(
    pieces: LookupTable, frames: DataFrame, key: str, *kept: str
) -> list[DataFrame]:
    """Return single-chunk polygons and, if any rings are split, the chunks of fully projectable ones."""
    polygons = build_boundary_polygons(
        pieces, frames, key, *kept, "first_order", "is_cut"
    )
    if (split_rings := pieces.table.filter("is_cut")).isEmpty():
        return [polygons.drop("is_cut")]
    split_lookup = LookupTable(
        split_rings, pieces.keys, pieces.weight, pieces.task_weight
    )
    unprojectable = filter_without_pushdown(
        _with_projectable_flag(split_lookup.join(frames, key)), "NOT is_whole"
    )
    projectable = LookupTable(
        unprojectable.select(key, *LABEL_COLUMNS), [key, *LABEL_COLUMNS]
    ).join(
        build_boundary_polygons(split_lookup, frames, key, *kept, "first_order"),
        "first_order",
        "left_anti",
    )
    return [polygons.filter("NOT is_cut").drop("is_cut"), projectable]


def _with_projectable_flag(polygons: DataFrame) -> DataFrame:
    is_projectable = (
        f"forall(ring, vertex -> 1 + {Vector.named('vertex.at').dot(CENTRE)} > 0)"
    )
    return derive_columns(
        polygons, is_whole=f"{_DISTANCE_TO_NADIR} > {_NADIR_MARGIN} OR {is_projectable}"
    )


def explode_lines(figures: DataFrame) -> DataFrame:
    """Explode `lines` into one row per `vertex`, with zero-based `line_pos` and `vertex_pos`."""
    # posexplode_outer stops Spark from evaluating `lines` a second time to check for empty arrays.
    lines = figures.selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (line_pos, line)"
    )
    return lines.selectExpr(
        "* EXCEPT (line)", "posexplode(line) AS (vertex_pos, vertex)"
    )


def explode_ring(polygons: DataFrame) -> DataFrame:
    """Explode `ring` into one row per `vertex`, with a zero-based `vertex_order`."""
    return polygons.selectExpr(
        "* EXCEPT (ring)", "posexplode(ring) AS (vertex_order, vertex)"
    )


def project_line_vertices(figures: DataFrame) -> DataFrame:
    """Return one row per multi-line vertex, with its position in the figure, `hip`, `x` and `y`."""
    projected = derive_columns(
        explode_lines(figures), hip="vertex.hip", **chart_position_exprs("vertex.")
    )
    return projected.select(
        *get_attribute_columns(figures), "line_pos", "vertex_pos", "hip", "x", "y"
    )


def project_polygon_vertices(polygons: DataFrame) -> DataFrame:
    """Return one row per polygon vertex, with its `vertex_order`, `x` and `y`."""
    position_exprs = chart_position(Vector.named("vertex.at"))
    return select_columns(
        explode_ring(polygons),
        *get_attribute_columns(polygons),
        "vertex_order",
        **position_exprs,
    )


def get_attribute_columns(features: DataFrame) -> list[str]:
    """Return the column names of `features`, excluding geometry and chart frame columns."""
    return [
        name
        for name in features.columns
        if name not in ("lines", "ring", *FRAME_COLUMNS)
    ]


def encode_features(layer: str, features: DataFrame) -> DataFrame:
    """Encode a layer's features for GIS tools, as attribute columns plus `wkb` and `crs`."""
    if layer == STARS:
        encoded = features.withColumn("wkb", wkb.point("x", "y")).drop("x", "y")
    elif layer == EDGES:
        encoded = features.select(
            *get_attribute_columns(features), chart_multi_line("lines").alias("wkb")
        )
    else:
        encoded = features.select(
            *get_attribute_columns(features), chart_polygon("ring").alias("wkb")
        )
    return encoded.withColumn("crs", lit(CHART_CRS))


def union_tables(
    tables: dict[str, DataFrame], label_column: str = "layer"
) -> DataFrame:
    """Union tables, recording each table's name in `label_column`. Missing columns become null."""
    labelled_dfs = (
        df.selectExpr(f"'{name}' AS {label_column}", "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def summarise_layers(layers: dict[str, DataFrame], *keys: str) -> DataFrame:
    """Aggregate the counts, byte size and extent of encoded features by `keys` and layer."""
    feature_stats = union_tables(layers).withColumn("held", wkb.measure("wkb"))
    return feature_stats.groupBy(*keys, "layer", "crs").agg(
        count("*").alias("n_features"),
        F.sum("held.n_points").alias("n_points"),
        F.sum("held.n_points_up").alias("n_points_up"),
        F.expr("sum(coalesce(length(wkb), 0)) AS wkb_bytes"),
        *(
            F.expr(f"{agg}(held.{agg}_{axis}) AS {agg}_{axis}")
            for axis in "xy"
            for agg in ("min", "max")
        ),
    )
