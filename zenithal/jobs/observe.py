"""Write chart layers for GIS tools as GeoParquet or newline-delimited GeoJSON."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zenithal.concurrency import run_concurrently
from zenithal.functions import wkb
from zenithal.functions.formulas import derive_columns, struct_expr
from zenithal.jobs.catalog import Catalog, load_catalog
from zenithal.operators.joins import spread
from zenithal.plans import frames, geojson, layers, shapes, tallies
from zenithal.plans.boundaries import close_rings, ring_points
from zenithal.plans.cultures import FIGURE_KEY, LABEL_COLUMNS
from zenithal.plans.feature_order import (
    CHART_SQUARE,
    clustered,
    clustered_star_points,
    numbered_shapes,
    numbered_star_points,
)
from zenithal.plans.repair import valid_polygons
from zenithal.plans.stars import filter_valid_positions
from zenithal.progress import DEFAULT_PROGRESS, ProgressLogger, StageMetrics
from zenithal.sources import geoparquet
from zenithal.sources.readers import read_source_with_rejects
from zenithal.sources.schemas import BOUNDARIES, EDGES, STARS, Source
from zenithal.sources.storage import StagedWrite, replace_table
from zenithal.workspace import stage, temporary_staging

ALL_LAYERS = (STARS, EDGES, BOUNDARIES)
GEOMETRY_TYPES = {STARS: "Point", EDGES: "MultiLineString", BOUNDARIES: "Polygon"}

# Maximum features per gzipped file. Gzip is not splittable, so one task reads the whole file.
GZIP_FEATURES = {STARS: 500_000, EDGES: 50_000, BOUNDARIES: 50_000}


@dataclass(frozen=True)
class LayerOptions:
    """Layer selection and output options."""

    names: Sequence[str] = ALL_LAYERS
    ordered: bool = False
    """Number features by key, and write files that preserve this order when read by file name."""
    by_observation: bool = False
    """Partition each layer by observation."""
    strict_shapes: bool = False
    """Fail on a line or ring with too few points, instead of dropping it."""
    as_geojson: bool = False
    """Write newline-delimited GeoJSON instead of GeoParquet."""
    plain_parquet: bool = False
    """Omit `bbox` and the GeoParquet footer metadata, for storage that only Spark can access."""
    clustered: bool = False
    """Cluster features spatially within each chart, so that `read_window` scans less data."""
    repaired: bool = False
    """Write boundaries as valid MultiPolygons, split at self-intersections."""
    precise: bool = False
    """Account for leap seconds and the curvature of Earth's orbit between ephemeris samples."""
    gzipped: bool = False
    """Gzip the GeoJSON files, whose lines are highly repetitive."""

    def __post_init__(self):
        if unknown := set(self.names) - set(ALL_LAYERS):
            raise ValueError(
                f"There is no layer {min(unknown)!r}; choose among {ALL_LAYERS}"
            )
        if self.ordered and self.clustered:
            raise ValueError(
                "Features can be ordered by key or clustered by place, not both."
            )
        if self.as_geojson and (self.clustered or self.repaired):
            raise ValueError("Only GeoParquet layers can be clustered or repaired.")
        if self.gzipped and not self.as_geojson:
            raise ValueError("Only GeoJSON layers can be gzipped.")


DEFAULT_OPTIONS = LayerOptions()


@temporary_staging()
def observe_sky(
    observations: DataFrame,
    catalog_path: str,
    ephemeris_path: str,
    output_path: str,
    options: LayerOptions = DEFAULT_OPTIONS,
    strict: bool = False,
    progress: ProgressLogger = DEFAULT_PROGRESS,
) -> dict[str, DataFrame]:
    """Project the stored catalog for every observation and return the written layers.

    Each layer overwrites only `<output_path>/<name>`. Invalid observations are quarantined, or
    fail the job if `strict` is set.
    """
    catalog = load_catalog(observations.sparkSession, catalog_path, ephemeris_path)
    ephemeris = catalog.ephemeris

    def build_observation_frames() -> DataFrame:
        validated = validate_and_quarantine(
            observations, ephemeris, output_path, strict, progress
        )
        instants = frames.filter_accepted(validated)
        if options.precise:
            instants = frames.refine_instants(instants, ephemeris, "obs_id")
        return stage(frames.build_chart_frames(instants, "obs_id", "culture_id"))

    metrics_fn = partial(tallies.of_filter, observations)
    chart_frames = progress.run("observations", build_observation_frames, metrics_fn)
    return write_layers(catalog, chart_frames, output_path, options, progress)


def read_window(
    spark: SparkSession,
    output_path: str,
    layer: str,
    obs_id: int,
    window: Sequence[float],
) -> DataFrame:
    """Read one observation's features whose bounding box intersects `window`.

    `window` is (min_x, min_y, max_x, max_y), inclusive. For a `clustered` layer, only the row
    groups near the window are scanned.
    """
    features = spark.read.parquet(f"{output_path}/{layer}")
    return features.filter(
        (features.obs_id == obs_id) & geoparquet.meets_window(*window)
    )


def read_and_quarantine(
    spark: SparkSession,
    path: str,
    source: Source,
    output_path: str,
    progress: ProgressLogger = DEFAULT_PROGRESS,
) -> DataFrame:
    """Read a source's valid rows, writing malformed text lines to `<output_path>/quarantine`."""
    read_result = read_source_with_rejects(spark, path, source)
    if read_result.bad_lines is not None:
        name = f"quarantine/{source.name}_lines"
        progress.quarantined(
            source.name, replace_table(read_result.bad_lines, output_path, name)
        )
    return read_result.rows


def validate_and_quarantine(
    df: DataFrame,
    ephemeris: DataFrame,
    output_path: str,
    strict: bool = False,
    progress: ProgressLogger = DEFAULT_PROGRESS,
) -> DataFrame:
    """Validate times and locations, writing rejected rows to `<output_path>/quarantine`.

    Returns all rows, both accepted and rejected.
    """
    validated = stage(frames.validate_instants(df, ephemeris))
    rejects = frames.filter_rejected(validated, df.columns)
    if strict:
        frames.require_no_rejects(rejects)
    quarantined = replace_table(rejects, output_path, "quarantine/times_and_places")
    progress.quarantined("times and places", quarantined)
    return validated


def build_layer(
    name: str,
    catalog: Catalog,
    chart_frames: DataFrame,
    options: LayerOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build one layer's features for chart frames keyed by `obs_id`.

    Only boundaries are returned already encoded, since a long ring's chunks are only ever
    reassembled in encoded form.
    """
    if name == STARS:
        if options.clustered:
            return clustered_star_points(catalog.stars, chart_frames)
        stars = spread(catalog.stars, "hip")
        if options.ordered:
            return numbered_star_points(stars, chart_frames)
        return layers.project_stars(stars, chart_frames, "obs_id")

    edges = _filter_to_requested_cultures(catalog.edges, chart_frames)
    if name == EDGES:
        figures = shapes.build_figure_shapes(
            edges, catalog.stars, options.strict_shapes
        )
        features = layers.build_figure_lines(
            layers.figure_lookup(figures), chart_frames, "obs_id"
        )
    else:
        boundaries = _filter_to_requested_cultures(catalog.boundaries, chart_frames)
        ring_lookup = layers.build_ring_lookup(
            shapes.build_ring_chunks(boundaries, edges, options.strict_shapes)
        )
        encode = (
            geojson.written_boundaries
            if options.as_geojson
            else layers.encoded_boundaries
        )
        features = encode(ring_lookup, chart_frames, "obs_id")
        features = valid_polygons(features) if options.repaired else features
    return numbered_shapes(features) if options.ordered else features


def _filter_to_requested_cultures(df: DataFrame, chart_frames: DataFrame) -> DataFrame:
    return df.join(
        chart_frames.select("culture_id").distinct(), "culture_id", "left_semi"
    )


def _prepare_for_write(name: str, layer_df: DataFrame) -> DataFrame:
    """Prepare a layer for `write_geoparquet`, which encodes points itself after any shuffle."""
    if name == STARS:
        return derive_columns(layer_df, crs=f"'{layers.CHART_CRS}'")
    return layers.encode_features(name, layer_df) if name == EDGES else layer_df


def map_layers_concurrently(
    spark: SparkSession,
    func: Callable[[str], DataFrame],
    names: Sequence[str] = ALL_LAYERS,
) -> dict[str, DataFrame]:
    """Call `func` on each layer name concurrently and return the results keyed by name."""
    return dict(
        zip(names, run_concurrently(spark, *(partial(func, name) for name in names)))
    )


@temporary_staging()
def write_layers(
    catalog: Catalog,
    chart_frames: DataFrame,
    output_path: str,
    options: LayerOptions = DEFAULT_OPTIONS,
    progress: ProgressLogger = DEFAULT_PROGRESS,
) -> dict[str, DataFrame]:
    """Build, encode and write each layer under its name, and return the written layers."""
    spark = chart_frames.sparkSession
    partition_cols = ["obs_id"] if options.by_observation else []
    stages = {
        STARS: ("star_layer", partial(tallies.of_star_layer, catalog.stars)),
        EDGES: ("figure_layer", partial(tallies.of_figure_layer, catalog.edges)),
        BOUNDARIES: (
            "boundary_layer",
            partial(tallies.of_boundary_layer, catalog.boundaries),
        ),
    }

    def write_layer(name: str) -> DataFrame:
        layer_df = build_layer(name, catalog, chart_frames, options)
        features = (
            layer_df if options.as_geojson else _prepare_for_write(name, layer_df)
        )
        if options.clustered:
            features = (
                features if name == STARS else clustered(features, *LABEL_COLUMNS)
            )
        elif partition_cols:
            features = features.sortWithinPartitions(
                *partition_cols, *["feature_no"] * options.ordered
            )
        if options.as_geojson:
            lines = geojson.feature_lines(name, features, *partition_cols)
            gzip_options = {
                "compression": "gzip",
                "maxRecordsPerFile": GZIP_FEATURES[name],
            }
            return writer.write(
                lines,
                name,
                partition_cols,
                "text",
                **(gzip_options if options.gzipped else {}),
            )
        if options.plain_parquet:
            encoded = (
                layers.encode_features(name, features) if name == STARS else features
            )
            return writer.write(encoded, name, partition_cols)
        geometry_type = (
            "MultiPolygon"
            if options.repaired and name == BOUNDARIES
            else GEOMETRY_TYPES[name]
        )
        runs_of = CHART_SQUARE if options.clustered and name == STARS else None
        return stage_geoparquet(
            writer, features, name, geometry_type, *partition_cols, runs_of=runs_of
        )

    def run_layer_stage(name: str) -> DataFrame:
        stage_name, metrics_fn = stages[name]

        def compute_metrics(written_df: DataFrame) -> StageMetrics:
            if options.as_geojson:
                written_df = geojson.read_features(name, written_df).select(
                    "properties.*"
                )
            return metrics_fn(chart_frames, written_df)

        return progress.run(stage_name, partial(write_layer, name), compute_metrics)

    with StagedWrite(spark, output_path) as writer:
        map_layers_concurrently(spark, run_layer_stage, options.names)
    return {name: writer.read(name) for name in options.names}


def stage_geoparquet(
    writer: StagedWrite,
    features: DataFrame,
    name: str,
    geometry_type: str,
    partition_by: str | None = None,
    runs_of: str | None = None,
) -> DataFrame:
    """Add a GeoParquet layer with a single geometry type to a staged write."""

    def save(path: str) -> None:
        geoparquet.write_geoparquet(
            features, path, geometry_type, partition_by, runs_of
        )

    return writer.write_with(save, name, geoparquet.stored_schema(features))


@temporary_staging()
def export_sky_geometry(
    star_catalog: DataFrame,
    boundary_points: DataFrame,
    edges: DataFrame,
    output_path: str,
) -> dict[str, DataFrame]:
    """Write all cultures' figures and boundaries with right ascension as x and declination as y.

    Reads the raw sources, since converting degrees to hours and back is not bit-exact.
    """
    star_position = struct_expr(x="ra_icrs", y="de_icrs")
    figures = shapes.multi_lines(
        shapes.build_segment_lines(
            edges, filter_valid_positions(star_catalog), star_position
        )
    )
    vertices = close_rings(ring_points(boundary_points))
    xy_vertices = derive_columns(vertices, x="ra_degrees", y="dec_degrees")
    rings = shapes.join_ring_names(
        shapes.build_polygon_chunks(xy_vertices, "x", "y"), edges
    )
    attributes = [*FIGURE_KEY, "n_points"]
    position = {"x": "vertex.x", "y": "vertex.y"}
    line_vertices = layers.explode_lines(
        derive_columns(figures, n_points="bigint(size(flatten(lines)))")
    )
    ring_vertices = layers.explode_ring(
        derive_columns(rings, n_points="bigint(n_vertices)")
    )
    chunks = wkb.polygons(
        derive_columns(ring_vertices, **position), [*attributes, "first_order"]
    )
    merged_polygon = wkb.joined_polygon("wkb", "first_order").alias("wkb")
    encoded = {
        EDGES: wkb.multi_lines(derive_columns(line_vertices, **position), attributes),
        BOUNDARIES: chunks.groupBy(*attributes).agg(merged_polygon),
    }

    def write_layer(name: str) -> DataFrame:
        return replace_table(
            derive_columns(encoded[name], crs="'ICRS'"), output_path, name
        )

    return map_layers_concurrently(edges.sparkSession, write_layer, list(encoded))
