"""Queries that build the catalogue and validate its inputs."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.concurrency import run_concurrently
from zenithal.jobs import catalog
from zenithal.operators.joins import spread
from zenithal.plans import cultures, ephemeris, exports, layers, stars
from zenithal.queries.sky import SkyDataset
from zenithal.sources.files import land_exports, read_landed_exports
from zenithal.sources.schemas import BOUNDARY_POINTS, STAR_CATALOG
from zenithal.sources.votable import write_votables
from zenithal.workspace import new_staging_path


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full catalogue and return a summary of each table's rows and keys."""
    staging_dir = new_staging_path(spark, "catalog")
    sources = SkyDataset(spark, data_dir).catalog_sources()
    return catalog.build_catalog(
        spark, sources, staging_dir, f"{staging_dir}/ephemeris"
    ).summary()


def catalog_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stars table: cleaned rows for all stars with a valid position."""
    return catalog.store_stars(
        SkyDataset(spark, data_dir).star_catalog, new_staging_path(spark, "catalog")
    )


def catalog_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the boundaries table: closed rings with consecutively numbered vertices."""
    points = SkyDataset(spark, data_dir).boundary_points
    return catalog.store_boundaries(points, new_staging_path(spark, "catalog"))


def catalog_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the figures table: vertex rows numbered consecutively in document order."""
    return catalog.store_edges(
        SkyDataset(spark, data_dir).sky_cultures, new_staging_path(spark, "catalog")
    )


def cache_ephemeris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the write-once ephemeris load twice and return the stored copy's contiguous day ranges."""
    samples = SkyDataset(spark, data_dir).ephemeris
    path = new_staging_path(spark, "ephemeris")
    catalog.store_ephemeris_once(samples, path)
    return ephemeris.find_coverage_ranges(catalog.store_ephemeris_once(samples, path))


def validate_cultures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each culture document's status, with content counts for valid documents."""
    return cultures.culture_report(
        spread(SkyDataset(spark, data_dir).sky_cultures, "culture_id")
    )


def validate_star_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's status and its valid and invalid line counts."""
    files = spread(SkyDataset(spark, data_dir).star_exports, "file_id")
    return exports.build_file_report(exports.parse_export_lines(files))


def ingest_star_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports to a landing directory and ingest the latest record for each star."""
    staging_dir = new_staging_path(spark, "exports")
    land_exports(
        spread(SkyDataset(spark, data_dir).star_exports, "file_id"),
        f"{staging_dir}/landing",
    )
    return catalog.ingest_exports(
        read_landed_exports(spark, f"{staging_dir}/landing"), staging_dir
    )


def ingest_votable_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stars and boundary points as VOTables, ingest them, and return the rows read."""
    sky = SkyDataset(spark, data_dir)
    staging_dir = new_staging_path(spark, "votables")
    stars_path = f"{staging_dir}/stars"
    boundaries_path = f"{staging_dir}/boundaries"
    run_concurrently(
        spark,
        lambda: write_votables(sky.star_catalog, STAR_CATALOG, stars_path),
        lambda: write_votables(sky.boundary_points, BOUNDARY_POINTS, boundaries_path),
    )
    source_tables = catalog.ingest_votables(
        spark, stars_path, boundaries_path, f"{staging_dir}/catalog"
    )
    return layers.union_tables(source_tables, "source")


def shift_catalog_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each star's position to epoch 2000 using its proper motion."""
    return stars.shift_epoch(SkyDataset(spark, data_dir).stars(), 2000.0)
