"""Queries that validate constellation figures and compare them across cultures."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.plans import figures
from zenithal.queries.sky import SkyDataset


def figure_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data silently dropped from each figure by the vertex-to-star join."""
    sky = SkyDataset(spark, data_dir)
    return figures.join_losses(sky.edges(), sky.star_catalog)


def boundary_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abbreviations whose polygon is dropped or duplicated, and suggest a fix."""
    sky = SkyDataset(spark, data_dir)
    return figures.find_name_mismatches(sky.ring_points(), sky.edges())


def greek_letter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign Greek-letter labels to the 24 brightest stars of each figure."""
    sky = SkyDataset(spark, data_dir)
    return figures.assign_greek_labels(sky.edges(), sky.stars())


def figure_best_day(
    spark: SparkSession, data_dir: str, *, year: int = 2025
) -> DataFrame:
    """Find the day of the year when each figure's angular separation from the Sun is greatest."""
    sky = SkyDataset(spark, data_dir)
    return figures.find_best_viewing_days(sky.edges(), sky.stars(), sky.ephemeris, year)


def consensus_figure_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the figures and cultures that link each pair of stars."""
    sky = SkyDataset(spark, data_dir)
    return figures.compute_link_consensus(sky.edges(), sky.stars(), sky.sky_cultures)


def match_figures_to_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each figure from a non-standard culture to the most similar standard constellation."""
    sky = SkyDataset(spark, data_dir)
    return figures.match_to_standard(sky.edges(), sky.stars(), sky.sky_cultures)


def joined_figure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of figures that share stars within each culture."""
    sky = SkyDataset(spark, data_dir)
    return figures.find_connected_figures(sky.edges(), sky.stars())


def star_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each figure star's distance along drawn lines to a star of magnitude 2 or brighter."""
    sky = SkyDataset(spark, data_dir)
    return figures.compute_hop_distances(sky.edges(), sky.stars())
