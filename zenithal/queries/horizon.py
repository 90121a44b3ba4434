"""Queries for the features above the horizon on each requested chart."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.concurrency import run_concurrently
from zenithal.jobs.publish import write_visible_regions
from zenithal.operators.joins import spread
from zenithal.plans import clipping, figure_labels, visibility
from zenithal.plans.layers import build_figure_lines
from zenithal.plans.star_counts import estimate_visible_stars
from zenithal.queries.sky import SkyDataset
from zenithal.workspace import new_staging_path

TRAIL_MAGNITUDE = 1.5


def visible_star_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's naked-eye stars above the horizon, with altitude and bearing."""
    sky = SkyDataset(spark, data_dir)
    star_lookup, frames = run_concurrently(spark, sky.star_lookup, sky.request_frames)
    points = visibility.stars_above_horizon(star_lookup, frames, "request_id")
    return visibility.with_altitude_and_bearing(points)


def star_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bright star positions every ten minutes for two hours from each request's time."""
    sky = SkyDataset(spark, data_dir)
    bright_stars = sky.bright_stars(TRAIL_MAGNITUDE)
    return visibility.compute_star_trails(
        bright_stars, sky.accepted_requests(), sky.ephemeris, "request_id"
    )


def brightest_visible_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the full catalogue's ten brightest stars above the horizon for each request."""
    sky = SkyDataset(spark, data_dir)
    return visibility.find_brightest_visible(
        sky.stars(), sky.request_frames(), "request_id"
    )


def zenith_nearest_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five stars nearest to the zenith for each request."""
    sky = SkyDataset(spark, data_dir)
    stars = spread(sky.stars(), "hip")
    return visibility.find_nearest_to_zenith(stars, sky.request_frames(), "request_id")


def approx_visible_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many stars from the full catalogue would appear on each request's chart."""
    sky = SkyDataset(spark, data_dir)
    return estimate_visible_stars(sky.stars(), sky.request_frames(), "request_id")


def star_daily_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rise/set status, peak altitude and time above the horizon per star and observation."""
    sky = SkyDataset(spark, data_dir)
    return visibility.compute_daily_arcs(
        spread(sky.stars(), "hip"), sky.accepted_observations(), "obs_id"
    )


def clip_figures_to_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the strokes of each request's figures to the horizon circle."""
    return clipping.clip_strokes_to_horizon(
        SkyDataset(spark, data_dir).request_figures(), "request_id"
    )


def clip_boundaries_to_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each request's boundaries as polygons clipped to the horizon and return their areas."""
    sky = SkyDataset(spark, data_dir)
    index, frames = run_concurrently(spark, sky.ring_index, sky.request_frames)
    regions = write_visible_regions(
        index, frames, "request_id", new_staging_path(spark, "regions")
    )
    return regions.select("request_id", "iau_abbreviation", "chart_area")


def figure_label_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each figure's visible portion and label anchor for each request."""
    return figure_labels.compute_label_anchors(
        SkyDataset(spark, data_dir).request_figures(), "request_id"
    )


def place_figure_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place each visible figure's label box, avoiding naked-eye stars, lines and other labels."""
    sky = SkyDataset(spark, data_dir)
    star_lookup, figure_lookup, frames = run_concurrently(
        spark, sky.star_lookup, sky.figure_lookup, sky.request_frames
    )
    stars = visibility.stars_above_horizon(star_lookup, frames, "request_id")
    figure_lines = build_figure_lines(figure_lookup, frames, "request_id")
    return figure_labels.place_labels(figure_lines, stars, "request_id", frames.count())
