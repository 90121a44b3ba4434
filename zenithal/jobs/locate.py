"""Assign stars to constellations using a lookup map stored with the catalogue."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from zenithal.functions.formulas import derive_columns
from zenithal.operators.joins import spread
from zenithal.plans.boundaries import filter_full_rings, reopen_rings, ring_sides
from zenithal.plans.constellation_map import locate, build_map_runs
from zenithal.plans.ring_index import RingIndex
from zenithal.plans.stars import directions
from zenithal.sources.readers import SourceError
from zenithal.sources.schemas import BOUNDARIES, STARS
from zenithal.sources.storage import (
    is_complete,
    get_committed_table_paths,
    replace_table,
)
from zenithal.workspace import temporary_staging

# Directory for the maps, stored alongside the boundaries version they were built from.
CONSTELLATION_MAPS_TABLE = "constellation_maps"


@temporary_staging()
def locate_stars(
    spark: SparkSession,
    catalog_path: str,
    culture_id: int,
    output_path: str,
    stars: DataFrame | None = None,
) -> DataFrame:
    """Write and return `star_constellations`: each star's first ring in a culture, and `n_rings`.

    `stars` defaults to the catalogue's stars; pass it to use others, such as revised ones. A
    culture's map is built on first use and cached per boundaries version, so later runs only scan
    the stars. New boundaries get a new map, and an old map expires with its version.
    """
    committed_paths = get_committed_table_paths(spark, catalog_path)

    def get_table_path(name: str) -> str:
        if name not in committed_paths:
            raise SourceError(
                f"{catalog_path} holds no {name}; build the catalogue first"
            )
        return committed_paths[name]

    @cache
    def get_ring_index() -> RingIndex:
        vertices = spark.read.parquet(get_table_path(BOUNDARIES)).filter(
            f"culture_id = {culture_id:d}"
        )
        if vertices.isEmpty():
            raise SourceError(
                f"Culture {culture_id} has no boundaries in {catalog_path}"
            )
        return RingIndex(filter_full_rings(ring_sides(reopen_rings(vertices))))

    if stars is None:
        stars = spread(spark.read.parquet(get_table_path(STARS)), "hip")
    maps_path = (
        get_table_path(BOUNDARIES).removesuffix(BOUNDARIES) + CONSTELLATION_MAPS_TABLE
    )
    name = f"culture_{culture_id}"
    if not is_complete(spark, f"{maps_path}/{name}"):
        replace_table(build_map_runs(get_ring_index()), maps_path, name)
    points = derive_columns(directions(stars, "hip"), culture_id=f"{culture_id:d}L")
    located = locate(
        spark.read.parquet(f"{maps_path}/{name}"), points, "hip", get_ring_index
    )
    return replace_table(located, output_path, "star_constellations")
