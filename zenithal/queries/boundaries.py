"""Geometry and containment queries on constellation boundaries."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.concurrency import run_concurrently
from zenithal.operators.joins import spread
from zenithal.plans import constellations, rings
from zenithal.plans.boundaries import filter_full_rings, ring_sides
from zenithal.plans.overlay import overlay_on_standard
from zenithal.plans.ring_index import RingIndex
from zenithal.plans.simplify import simplify_rings
from zenithal.queries.sky import SkyDataset


def validate_boundary_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ring as simple, too short to form a polygon, or self-intersecting."""
    return RingIndex(ring_sides(SkyDataset(spark, data_dir).ring_points())).validity()


def constellation_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each full ring's spherical area, perimeter and centre."""
    return rings.measure_rings(SkyDataset(spark, data_dir).full_ring_sides())


def constellation_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent constellations and the length of each shared border."""
    borders = rings.find_shared_borders(SkyDataset(spark, data_dir).full_ring_sides())
    return borders.drop("ring_id", "neighbour_id")


def colour_constellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour each culture's rings from a small palette so that adjacent rings differ."""
    return rings.colour_rings(SkyDataset(spark, data_dir).full_ring_sides())


def densify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify each full ring to a maximum spacing of 2 degrees so that it curves when projected."""
    return rings.densify(SkyDataset(spark, data_dir).full_ring_sides())


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each full ring with a tolerance of 1 degree."""
    return simplify_rings(SkyDataset(spark, data_dir).ring_vertices())


def assign_star_constellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each star to the official constellation that contains it."""
    sky = SkyDataset(spark, data_dir)
    index, cultures = _build_official_ring_index(sky)
    return constellations.assign_stars(index, spread(sky.stars(), "hip"), cultures)


def constellation_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stars by official constellation and magnitude class, to gauge limiting magnitudes."""
    sky = SkyDataset(spark, data_dir)
    index, cultures = _build_official_ring_index(sky)
    return constellations.count_stars_by_magnitude(
        index, spread(sky.stars(), "hip"), cultures
    )


def overlay_culture_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection area of each culture's constellations with each official one."""
    sky = SkyDataset(spark, data_dir)
    return overlay_on_standard(sky.ring_index(), sky.sky_cultures)


def zenith_and_nadir_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the constellations at the zenith and nadir for each request."""
    sky = SkyDataset(spark, data_dir)
    index, frames = run_concurrently(spark, sky.ring_index, sky.request_frames)
    return constellations.find_zenith_and_nadir_rings(index, frames, "request_id")


def _build_official_ring_index(sky: SkyDataset) -> tuple[RingIndex, DataFrame]:
    cultures = sky.sky_cultures.filter("is_standard").select("culture_id")
    points = sky.ring_points().join(cultures, "culture_id", "left_semi")
    return RingIndex(filter_full_rings(ring_sides(points))), cultures
