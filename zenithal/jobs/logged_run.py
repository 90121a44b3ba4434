"""End-to-end pipeline from raw sources to stored layers, with row counts for every stage."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.jobs.catalog import CatalogSources, build_catalog
from zenithal.jobs.observe import observe_sky, read_and_quarantine
from zenithal.progress import RunLog
from zenithal.sources.schemas import OBSERVATIONS


def run_all_stages(
    spark: SparkSession,
    sources: CatalogSources,
    observations_path: str,
    catalog_path: str,
    ephemeris_path: str,
    output_path: str,
) -> DataFrame:
    """Build the catalogue and the observations' chart layers, printing each stage's row counts.

    The counts are also written to `<output_path>/run_log`, then read back and returned.
    """
    log = RunLog()
    log.tell(f"Reading {sources} and the observations {observations_path}")
    log.tell(f"Writing to {catalog_path}, {ephemeris_path} and {output_path}")
    observations = read_and_quarantine(
        spark, observations_path, OBSERVATIONS, output_path, log
    )
    build_catalog(spark, sources, catalog_path, ephemeris_path, progress=log)
    observe_sky(observations, catalog_path, ephemeris_path, output_path, progress=log)
    return log.store(spark, output_path)
