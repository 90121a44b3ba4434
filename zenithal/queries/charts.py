"""Display outputs for full-catalogue charts: tiles, rasters, labels and printable sheets."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.jobs.plot import plot_sheets
from zenithal.jobs.publish import write_tiles
from zenithal.plans import overviews
from zenithal.plans.star_labels import declutter
from zenithal.queries.sky import SkyDataset
from zenithal.workspace import new_staging_path


def chart_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each observation's tile pyramid and return the 20 brightest stars stored per tile."""
    tiles = write_tiles(
        SkyDataset(spark, data_dir).stars_above_horizon(),
        new_staging_path(spark, "tiles"),
    )
    return tiles.drop("magnitude", "x", "y")


def chart_brightness_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum star brightness into a 256 by 256 raster per observation."""
    return overviews.rasterize_brightness(
        SkyDataset(spark, data_dir).stars_above_horizon()
    )


def approx_magnitude_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the magnitude percentiles of each observation's chart, for choosing symbol sizes."""
    return overviews.estimate_magnitude_percentiles(
        SkyDataset(spark, data_dir).stars_above_horizon()
    )


def declutter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stars to label on each observation's chart, spaced at least 0.01 apart."""
    return declutter(SkyDataset(spark, data_dir).stars_above_horizon())


def render_chart_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a printable SVG sheet per observation and return each sheet's feature counts."""
    sky = SkyDataset(spark, data_dir)
    return plot_sheets(
        sky.observations, sky.observed().catalog(), new_staging_path(spark, "sheets")
    )
