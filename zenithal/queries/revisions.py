"""Queries that apply revisions to the catalogue and its derived layers."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.concurrency import run_concurrently
from zenithal.jobs import revisions
from zenithal.operators.joins import spread
from zenithal.plans import frames, history
from zenithal.plans.visibility import NAKED_EYE_MAGNITUDE
from zenithal.queries.sky import SkyDataset
from zenithal.workspace import new_staging_path, stage


def merge_star_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the stars table, merge all revisions into it and return the result."""
    sky = SkyDataset(spark, data_dir)
    stars_table = revisions.open_stars_table(spark, new_staging_path(spark, "stars"))
    stars_table.create(sky.stars())
    revisions.merge_revisions(stars_table, sky.star_revisions)
    return stars_table.read().drop("revised_at")


def star_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each star with its validity interval (SCD Type 2)."""
    sky = SkyDataset(spark, data_dir)
    return revisions.write_history(
        sky.stars(), sky.star_revisions, new_staging_path(spark, "history")
    )


def stars_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's naked-eye stars using the versions valid as of `requested_at`."""
    sky = SkyDataset(spark, data_dir)
    as_of_cols = ("request_id", "requested_at")
    history_df, requests = run_concurrently(
        spark,
        lambda: star_history(spark, data_dir),
        lambda: stage(sky.accepted_requests()),
    )
    requests_with_counts = history.with_star_counts_as_of(
        requests, history_df, *as_of_cols
    )
    chart_frames = frames.materialize_frames(
        requests_with_counts, *as_of_cols, "n_table_stars"
    )
    bright_stars = history_df.filter(history_df["magnitude"] <= NAKED_EYE_MAGNITUDE)
    points = history.get_points_as_of(bright_stars, chart_frames, *as_of_cols)
    return points.select(
        "request_id", "hip", "version_no", "magnitude", "x", "y", "n_table_stars"
    )


def refresh_star_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star layer, apply the revisions incrementally and return the changed features."""
    sky = SkyDataset(spark, data_dir)
    chart_frames = stage(sky.observation_frames())
    layer = revisions.open_star_layer(spark, new_staging_path(spark, "star-layer"))
    revisions.store_star_layer(layer, spread(sky.stars(), "hip"), chart_frames)
    changes = revisions.patch_star_layer(
        layer, sky.stars(), sky.star_revisions, chart_frames
    )
    features = layer.read(among=changes.select("hip"))
    return changes.join(features, ["obs_id", "hip"], "left")
