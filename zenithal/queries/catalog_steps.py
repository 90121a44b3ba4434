"""Intermediate results of each catalogue build step, for tracing changed or dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.jobs import catalog
from zenithal.operators.joins import spread
from zenithal.operators.narrowing import with_short_keys
from zenithal.plans import boundaries, cultures, stars
from zenithal.plans.boundaries import RING_KEY
from zenithal.plans.ephemeris import filter_valid_samples
from zenithal.plans.layers import union_tables
from zenithal.queries.sky import SkyDataset
from zenithal.sources.schemas import (
    BOUNDARIES,
    BOUNDARY_POINTS,
    EDGES,
    STAR_CATALOG,
    STARS,
)
from zenithal.workspace import new_staging_path


def scan_star_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw star catalogue and validate it against its schema, raising if it is empty."""
    return catalog.require_valid_rows(
        SkyDataset(spark, data_dir).star_catalog, STAR_CATALOG
    )


def scan_boundary_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the raw boundary points with their source order, raising if empty."""
    return catalog.require_valid_rows(
        SkyDataset(spark, data_dir).boundary_points, BOUNDARY_POINTS
    )


def scan_sky_culture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of every valid culture document with their raw labels."""
    return derive_columns(_entries(spark, data_dir), n_lines="size(lines)").drop(
        "lines"
    )


def scan_ephemeris_body(
    spark: SparkSession, data_dir: str, *, body: str = "earth"
) -> DataFrame:
    """Write the ephemeris and read back the valid daily positions of one body."""
    path = new_staging_path(spark, "ephemeris")
    catalog.store_ephemeris_once(SkyDataset(spark, data_dir).ephemeris, path)
    return filter_valid_samples(catalog.load_ephemeris(spark, path, body))


def filter_positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw stars and boundary points that have both coordinates."""
    sky = SkyDataset(spark, data_dir)
    position_cols = ["ra_icrs", "de_icrs"]
    sources = {
        "star_catalog": sky.star_catalog.selectExpr("hip AS row_key", *position_cols),
        "boundary_points": sky.boundary_points.selectExpr(
            "src_pos AS row_key", *position_cols
        ),
    }
    return stars.filter_valid_positions(union_tables(sources, "source"))


def filter_original_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw boundary points, excluding interpolated ones."""
    return boundaries.drop_interpolated_points(
        SkyDataset(spark, data_dir).boundary_points
    )


def normalize_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename raw star measurements to their output column names and replace NaN with null."""
    normalized_df = stars.normalize_measurements(
        SkyDataset(spark, data_dir).star_catalog
    )
    return normalized_df.select("hip", *stars.RAW_NAMES)


def normalize_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid boundary points with their output column names."""
    return SkyDataset(spark, data_dir).ring_points().drop("ra_degrees")


def ra_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw star's right ascension in degrees and in hours."""
    normalized_df = stars.normalize_measurements(
        SkyDataset(spark, data_dir).star_catalog
    )
    return stars.with_ra_hours(normalized_df).select("hip", "ra_degrees", "ra_hours")


def stamp_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw star's position with its assumed reference epoch."""
    return stars.with_epoch(
        SkyDataset(spark, data_dir).star_catalog.select("hip", "ra_icrs", "de_icrs")
    )


def first_ring_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ring's first vertex, which is also used to close it."""
    return boundaries.summarise_rings(SkyDataset(spark, data_dir).ring_points())


def close_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundary points plus a closing copy of each ring's first vertex."""
    vertices = SkyDataset(spark, data_dir).ring_vertices()
    return vertices.select(
        *RING_KEY, "src_pos", "is_closing", "ra_hours", "dec_degrees"
    )


def number_ring_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex order and source position of every vertex in the closed rings."""
    return (
        SkyDataset(spark, data_dir)
        .ring_vertices()
        .select(*RING_KEY, "vertex_order", "src_pos")
    )


def rank_by_first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rings by first appearance in the source and compute each ring's starting id."""
    return boundaries.rank_rings(SkyDataset(spark, data_dir).ring_points())


def extract_figure_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each entry's upper-case abbreviation and English name."""
    return cultures.label_entries(_entries(spark, data_dir)).drop("lines")


def flatten_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode figure lines to one row per token, with its position and an `is_star` flag."""
    tokens = cultures.explode_tokens(_entries(spark, data_dir))
    key_cols = ["culture_id", "entry_pos", "segment", "token_pos"]
    return select_columns(tokens, *key_cols, is_star="token IS NOT NULL")


def filter_integer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that are HIP numbers, with their positions in each figure."""
    return SkyDataset(spark, data_dir).edges().drop("id")


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the boundary vertices and to the figure vertices."""
    numbered_df = _union_numbered_tables(SkyDataset(spark, data_dir))
    return numbered_df.select(
        "table_name", "id", *RING_KEY, "vertex_order", "segment", "hip"
    )


def narrow_keys(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return ids and HIP numbers with 32-bit copies, for tools limited to 32-bit integers.

    Out-of-range keys are flagged in `overflows`, or fail the job if `strict` is set.
    """
    numbered_df = _union_numbered_tables(SkyDataset(spark, data_dir))
    keys = numbered_df.select("table_name", "id", "vertex_order", "segment", "hip")
    return with_short_keys(keys, ["id", "hip"], strict)


def replace_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue, overwrite it with a second build and summarise the resulting tables."""
    sources = SkyDataset(spark, data_dir).catalog_sources()
    base_path = new_staging_path(spark, "catalog")
    catalog.build_catalog(spark, sources, base_path, f"{base_path}/ephemeris")
    return catalog.build_catalog(
        spark, sources, base_path, f"{base_path}/ephemeris"
    ).summary()


def load_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and reload the catalogue, then return the union of its three tables."""
    base_path = new_staging_path(spark, "catalog")
    catalog.build_catalog(
        spark,
        SkyDataset(spark, data_dir).catalog_sources(),
        base_path,
        f"{base_path}/ephemeris",
    )
    tables = catalog.load_catalog(spark, base_path, f"{base_path}/ephemeris").tables()
    return union_tables(
        {name: tables[name] for name in (STARS, BOUNDARIES, EDGES)}, "table_name"
    )


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cultures.explode_entries(
        spread(SkyDataset(spark, data_dir).sky_cultures, "culture_id")
    )


def _union_numbered_tables(sky: SkyDataset) -> DataFrame:
    documents = cultures.stage_documents(spread(sky.sky_cultures, "culture_id"))
    tables = {
        BOUNDARIES: boundaries.boundary_table(sky.boundary_points),
        EDGES: cultures.build_edge_table(documents),
    }
    return union_tables(tables, "table_name")
