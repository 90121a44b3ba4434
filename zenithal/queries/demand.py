"""Request analytics for deciding which charts to cache or precompute."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.plans import demand
from zenithal.plans.regions import cluster_locations
from zenithal.queries.sky import SkyDataset


def distinct_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify requests for the same chart so that each chart is rendered only once."""
    return demand.find_duplicate_charts(SkyDataset(spark, data_dir).accepted_requests())


def approx_request_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and chart counts per day and over the trailing week."""
    return demand.estimate_daily_reach(SkyDataset(spark, data_dir).accepted_requests())


def approx_popular_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the whole-degree locations that account for at least 1% of requests."""
    return demand.find_popular_locations(
        SkyDataset(spark, data_dir).accepted_requests()
    )


def cluster_request_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group request locations into 16 clusters and assign each request to the nearest centre."""
    return cluster_locations(SkyDataset(spark, data_dir).accepted_requests())
