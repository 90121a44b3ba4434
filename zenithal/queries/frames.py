"""Queries that validate requests and compute the time and direction of each chart frame."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.functions.formulas import select_columns
from zenithal.jobs.observe import validate_and_quarantine
from zenithal.plans import frames
from zenithal.queries.sky import SkyDataset
from zenithal.workspace import new_staging_path


def validate_requests(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return each request's parsed timestamp and rejection reason, if any.

    If `strict` is set, any rejected request fails the job.
    """
    sky = SkyDataset(spark, data_dir)
    requests = frames.deduplicate_requests(sky.chart_requests)
    base_path = new_staging_path(spark, "requests")
    validated_df = validate_and_quarantine(requests, sky.ephemeris, base_path, strict)
    return validated_df.select("request_id", "obs_utc", "reject_reason")


def sidereal_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time scales, nutation, obliquity and apparent sidereal time per accepted request."""
    sidereal_df = frames.with_sidereal_time(
        SkyDataset(spark, data_dir).accepted_requests()
    )
    return sidereal_df.select(
        "request_id", "d_ut1", "d_tt", "dpsi", "deps", "eps", "gast"
    )


def chart_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the right ascension and declination of each accepted request's zenith, in degrees."""
    centres = frames.with_centre(SkyDataset(spark, data_dir).accepted_requests())
    return centres.select("request_id", "centre_ra", "centre_dec")


def earth_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Earth's barycentric position at each accepted request's time."""
    requests = SkyDataset(spark, data_dir).accepted_requests()
    return select_columns(
        requests, "request_id", "day_no", x_au="earth_x", y_au="earth_y", z_au="earth_z"
    )
