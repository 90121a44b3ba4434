"""Intermediate results of each chart build step, for tracing how a feature was derived.

Steps that need only a time and location run over all requests. Those that involve the whole
catalogue run over the observations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zenithal.functions import wkb
from zenithal.functions.astrometry import AT, EARTH
from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.functions.projection import CENTRE, chart_position
from zenithal.functions.vectors import component_names
from zenithal.jobs import observe
from zenithal.operators.joins import LookupTable, spread
from zenithal.plans import frames, layers, shapes
from zenithal.plans.boundaries import RING_KEY
from zenithal.plans.cultures import FIGURE_KEY, LABEL_COLUMNS
from zenithal.plans.ephemeris import with_earth_position
from zenithal.plans.layers import LINE_OF_SIGHT
from zenithal.plans.stars import directions
from zenithal.queries.sky import SkyDataset
from zenithal.sources.schemas import EDGES, STARS
from zenithal.workspace import new_staging_path


def parse_observation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's raw time and its parsed UTC timestamp (null if invalid)."""
    requests = frames.deduplicate_requests(SkyDataset(spark, data_dir).chart_requests)
    return requests.select("request_id", "obs_time", "obs_utc")


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's parsed timestamp and rejection reason, if any."""
    sky = SkyDataset(spark, data_dir)
    validated_df = frames.validate_instants(sky.observations, sky.ephemeris)
    return validated_df.select("obs_id", "obs_utc", "reject_reason")


def to_time_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each request's time to days since J2000 in UT1 and in Terrestrial Time."""
    requests = frames.deduplicate_requests(SkyDataset(spark, data_dir).chart_requests)
    return frames.with_time_scales(requests).select("request_id", "d_ut1", "d_tt")


def lookup_earth_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up Earth's position at each request's time (null if ephemeris days are missing)."""
    sky = SkyDataset(spark, data_dir)
    time_scales = frames.with_time_scales(
        frames.deduplicate_requests(sky.chart_requests)
    )
    return with_earth_position(time_scales, sky.ephemeris).select(
        "request_id", "day_no", *EARTH
    )


def locate_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each accepted request's location to a geocentric direction vector."""
    sites = frames.with_site(SkyDataset(spark, data_dir).accepted_requests())
    return sites.select("request_id", "geocentric_latitude", *component_names("site"))


def find_zenith(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accepted request's zenith as a celestial unit vector."""
    centres = frames.with_centre(SkyDataset(spark, data_dir).accepted_requests())
    return centres.select("request_id", *CENTRE)


def pair_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join stars with observations and compute the days since each star's epoch."""
    pairs = _stars_per_observation(SkyDataset(spark, data_dir))
    return select_columns(pairs, "obs_id", "hip", days_since_epoch="d_tt - epoch_day")


def propagate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each star's geocentric unit vector for every observation."""
    line_of_sight_df = derive_columns(
        _stars_per_observation(SkyDataset(spark, data_dir)),
        **layers.line_of_sight_exprs()
    )
    return select_columns(
        line_of_sight_df,
        "obs_id",
        "hip",
        **(LINE_OF_SIGHT / LINE_OF_SIGHT.length()).columns("direction")
    )


def project_stereographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each boundary point onto the chart of every observation with the same culture."""
    sky = SkyDataset(spark, data_dir)
    frame_lookup = LookupTable(sky.observation_frames("culture_id"), ["culture_id"])
    points = frame_lookup.join(
        directions(sky.ring_points(), "culture_id", "src_pos"), "src_pos"
    )
    return select_columns(points, "obs_id", "src_pos", **chart_position(AT))


def make_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each star's position on every observation's chart as a hexadecimal WKB Point."""
    projected_df = derive_columns(
        _stars_per_observation(SkyDataset(spark, data_dir)),
        **layers.chart_position_exprs()
    )
    return projected_df.select(
        "obs_id", "hip", "magnitude", F.hex(wkb.point("x", "y")).alias("wkb_hex")
    )


def join_figure_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join figure vertices to their stars' position and motion, dropping unmatched vertices."""
    sky = SkyDataset(spark, data_dir)
    return shapes.match_stars(sky.edges(), sky.stars().drop("magnitude")).drop("id")


def join_boundary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ring vertices to figure names, returning one row per vertex and matching name."""
    sky = SkyDataset(spark, data_dir)
    named_vertices = shapes.join_ring_names(sky.ring_vertices(), sky.edges())
    return named_vertices.select(*FIGURE_KEY, "vertex_order", "ra_hours", "dec_degrees")


def assemble_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawn line as a JSON array of HIP numbers in drawing order."""
    sky = SkyDataset(spark, data_dir)
    lines = shapes.build_segment_lines(sky.edges(), sky.stars())
    return select_columns(lines, *FIGURE_KEY, "segment", hips="to_json(line.hip)")


def assemble_multilines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each figure as a JSON array of its drawn lines in ascending segment order."""
    sky = SkyDataset(spark, data_dir)
    figures = shapes.multi_lines(shapes.build_segment_lines(sky.edges(), sky.stars()))
    return select_columns(
        figures, *FIGURE_KEY, hips="to_json(transform(lines, line -> line.hip))"
    )


def assemble_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the polygon chunks of each full ring and explode them back into vertices."""
    chunks = shapes.build_polygon_chunks(
        SkyDataset(spark, data_dir).ring_vertices(), "ra_hours", "dec_degrees"
    )
    vertices = derive_columns(
        layers.explode_ring(chunks), vertex_order="first_order + vertex_order"
    )
    return vertices.select(*RING_KEY, "vertex_order", "vertex.*")


def encode_layer_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the observations' three layers, with `crs` and hexadecimal WKB."""
    layer_dfs = _draw_layers(SkyDataset(spark, data_dir), observe.DEFAULT_OPTIONS)
    encoded_layers = {
        name: layers.encode_features(name, layer_dfs[name]) for name in (STARS, EDGES)
    }
    return _union_layers_as_hex(layer_dfs | encoded_layers)


def order_layer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the observations' three layers, numbered in key order."""
    numbered_layers = _draw_layers(
        SkyDataset(spark, data_dir), observe.LayerOptions(ordered=True)
    )
    return layers.union_tables(numbered_layers).select(
        "layer", "feature_no", "obs_id", "hip", *LABEL_COLUMNS
    )


def write_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations' three layers and read back their features."""
    catalog, chart_frames = SkyDataset(spark, data_dir).catalog_and_frames()
    return _union_layers_as_hex(
        observe.write_layers(catalog, chart_frames, new_staging_path(spark, "layers"))
    )


def _stars_per_observation(sky: SkyDataset) -> DataFrame:
    return layers.cross_join_stars_and_frames(
        spread(sky.stars(), "hip"), sky.observation_frames(), "obs_id"
    )


def _draw_layers(
    sky: SkyDataset, options: observe.LayerOptions
) -> dict[str, DataFrame]:
    inputs = sky.catalog_and_frames()
    return observe.map_layers_concurrently(
        sky.spark, lambda name: observe.build_layer(name, *inputs, options)
    )


def _union_layers_as_hex(encoded_layers: dict[str, DataFrame]) -> DataFrame:
    return derive_columns(layers.union_tables(encoded_layers), wkb_hex="hex(wkb)").drop(
        "wkb", "bbox"
    )
