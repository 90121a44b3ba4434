"""Queries for the Sun, Moon and planets."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.operators.joins import repartition_evenly, spread
from zenithal.plans import ephemeris, frames, solar_system
from zenithal.queries.sky import SkyDataset


def solar_system_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the Sun, Moon and planets onto each request's chart."""
    sky = SkyDataset(spark, data_dir)
    return solar_system.project_bodies(
        sky.accepted_requests(), sky.ephemeris, "request_id"
    )


def precise_body_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate every body's position for each request with a valid timestamp.

    Positions are evaluated in Terrestrial Time, accounting for leap seconds.
    """
    sky = SkyDataset(spark, data_dir)
    requests = frames.deduplicate_requests(sky.chart_requests).filter(
        "obs_utc IS NOT NULL"
    )
    instants = frames.with_leap_second_correction(
        repartition_evenly(requests.select("request_id", "obs_utc"), "request_id")
    )
    positions = ephemeris.compute_body_positions(instants, sky.ephemeris, "request_id")
    return positions.select(
        "request_id", "body", "tt_minus_utc", "d_tt", *ephemeris.POSITION
    )


def request_darkness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute whether it is dark at each request's time, and for how much of the next 24 hours."""
    sky = SkyDataset(spark, data_dir)
    return solar_system.compute_darkness(
        sky.accepted_requests(), sky.ephemeris, "request_id"
    )


def moon_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Moon's phase at each request's time, for rendering its shape."""
    sky = SkyDataset(spark, data_dir)
    return solar_system.compute_moon_phases(
        sky.accepted_requests(), sky.ephemeris, "request_id"
    )


def body_constellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the constellations containing the Sun, Moon and planets in each request's culture."""
    sky = SkyDataset(spark, data_dir)
    index = sky.ring_index()
    requests = sky.accepted_requests()
    return solar_system.locate_bodies_in_rings(
        index, requests, sky.ephemeris, "request_id"
    )


def body_star_conjunctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find body-star conjunctions within 0.25 degrees and when they occur."""
    sky = SkyDataset(spark, data_dir)
    return solar_system.find_conjunctions(spread(sky.stars(), "hip"), sky.ephemeris)
