"""Apply revisions to the stars table and incrementally update the star layers derived from it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zenithal.operators.joins import fan_out
from zenithal.plans.history import get_stars_as_of
from zenithal.plans.layers import project_stars
from zenithal.plans.revisions import (
    REVISION_PRECEDENCE,
    get_rejected_revisions,
    detect_star_changes,
    build_star_history,
    get_latest_revisions,
)
from zenithal.sources.keyed_table import KeyedTable
from zenithal.sources.schemas import CATALOG_SCHEMAS, STARS
from zenithal.sources.storage import append_batch, replace_table
from zenithal.workspace import stage, temporary_staging

HISTORY_TABLE = "star_history"


def open_stars_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the stars table at `path`, where each row records the revision that last updated it."""
    schema = f"{CATALOG_SCHEMAS[STARS]}, revised_at TIMESTAMP_NTZ, revision_id BIGINT"
    return KeyedTable(spark, path, schema, ["hip"], REVISION_PRECEDENCE)


def merge_revisions(
    stars: KeyedTable, revisions: DataFrame, commit_no: int | None = None
) -> None:
    """Apply upserts and deletes to the stars table, and quarantine revisions of any other type.

    The merge is idempotent, and batches can be applied in any order with the same result.
    """
    commit_no = stars.next_commit() if commit_no is None else commit_no
    append_batch(
        get_rejected_revisions(revisions), f"{stars.path}/quarantine", commit_no
    )
    stars.commit(get_latest_revisions(revisions), commit_no)


@temporary_staging()
def write_history(
    stars: DataFrame, revisions: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite the history table of all star versions, used to reproduce earlier charts."""
    return replace_table(
        build_star_history(stars, revisions), output_path, HISTORY_TABLE
    )


def load_stars_as_of(
    spark: SparkSession, output_path: str, as_of: datetime
) -> DataFrame:
    """Load a full snapshot of the stars as of a UTC timestamp from the `write_history` output."""
    return get_stars_as_of(spark.read.parquet(f"{output_path}/{HISTORY_TABLE}"), as_of)


def open_star_layer(spark: SparkSession, path: str) -> KeyedTable:
    """Open the star layer at `path`. Use `layers.encode_features` to encode its rows as WKB."""
    schema = "obs_id BIGINT, hip BIGINT, magnitude DOUBLE, x DOUBLE, y DOUBLE"
    return KeyedTable(spark, path, schema, ["hip", "obs_id"])


def store_star_layer(
    layer: KeyedTable, stars: DataFrame, chart_frames: DataFrame
) -> None:
    """Project the full catalog into a new layer."""
    layer.create(project_stars(stars, chart_frames, "obs_id"))


def patch_star_layer(
    layer: KeyedTable,
    current_stars: DataFrame,
    revisions: DataFrame,
    chart_frames: DataFrame,
) -> DataFrame:
    """Incrementally update a layer built from `current_stars`, projecting only changed stars.

    `revisions` must include the latest revision of every star it references. Returns the `obs_id`,
    `hip` and `change_kind` of each feature that was inserted, updated or deleted.
    """
    changes = stage(detect_star_changes(current_stars, get_latest_revisions(revisions)))
    change_flags = changes.select("hip", "change_kind", "is_deleted")
    changed_features = fan_out(
        change_flags, "hip", chart_frames.select("obs_id"), "obs_id"
    )
    upserts = project_stars(changes.filter("NOT is_deleted"), chart_frames, "obs_id")
    layer.commit(
        upserts.unionByName(
            changed_features.filter("is_deleted"), allowMissingColumns=True
        )
    )
    return changed_features.select("obs_id", "hip", "change_kind")
