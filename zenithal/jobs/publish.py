"""Write derived datasets in read-optimized layouts. Each function returns the data it wrote."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from zenithal.jobs.observe import stage_geoparquet
from zenithal.operators.joins import LookupTable
from zenithal.plans.atlas import PAGE_KEY, assign_pages
from zenithal.plans.clipping import visible_regions
from zenithal.plans.layers import CHART_CRS, encoded_boundaries
from zenithal.plans.learning import ModelResult
from zenithal.plans.overviews import build_tile_pyramid
from zenithal.plans.repair import valid_polygons
from zenithal.plans.ring_index import RingIndex
from zenithal.progress import DEFAULT_PROGRESS, ProgressLogger
from zenithal.session import get_task_count
from zenithal.sources.storage import StagedWrite, replace_table
from zenithal.workspace import temporary_staging


@temporary_staging()
def write_tiles(points: DataFrame, output_path: str) -> DataFrame:
    """Write the tile pyramid of points above the horizon, partitioned by observation and zoom.

    Each partition gets one file, since both the tile count and the stars per tile are bounded.
    """
    partition_cols = ["obs_id", "zoom"]
    tiles = build_tile_pyramid(points).repartition(
        get_task_count(points.sparkSession), *partition_cols
    )
    return replace_table(tiles, output_path, "tiles", partition_by=partition_cols)


@temporary_staging()
def write_atlas(stars: DataFrame, output_path: str) -> DataFrame:
    """Assign stars to atlas pages and write them clustered by page.

    The page key's cardinality is too high to partition by; readers skip data using file statistics.
    """
    paged_stars = assign_pages(stars).hint("rebalance", *PAGE_KEY)
    return replace_table(
        paged_stars.sortWithinPartitions(*PAGE_KEY), output_path, "atlas"
    )


@temporary_staging()
def write_visible_regions(
    index: RingIndex, frames: DataFrame, key: str, output_path: str
) -> DataFrame:
    """Write each chart's boundaries, clipped to the horizon, as a layer of MultiPolygons.

    Adjacent regions have nearly identical points along their border, which Zstandard compresses well.
    """
    regions = visible_regions(index, frames, key).withColumn("crs", lit(CHART_CRS))
    return replace_table(regions, output_path, "visible_regions", compression="zstd")


@temporary_staging()
def write_repaired_boundaries(
    pieces: LookupTable, frames: DataFrame, key: str, output_path: str
) -> DataFrame:
    """Write each chart's boundaries as a GeoParquet layer of valid MultiPolygons."""
    features = valid_polygons(encoded_boundaries(pieces, frames, key))
    with StagedWrite(frames.sparkSession, output_path) as writer:
        stage_geoparquet(writer, features, "repaired_boundaries", "MultiPolygon")
    return writer.read("repaired_boundaries")


def write_model_results(
    result: ModelResult, output_path: str, progress: ProgressLogger = DEFAULT_PROGRESS
) -> DataFrame:
    """Write a model's `predictions` and a `report` of its errors on the held-out set."""
    with StagedWrite(result.predictions.sparkSession, output_path) as writer:
        writer.write(result.predictions, "predictions")
        writer.write(result.report(), "report")
    progress.tell(
        f"On {result.n_held_out} held-out stars the model's error is {result.model_error} and "
        f"the baseline's is {result.baseline_error}; see {output_path}/report"
    )
    return writer.read("predictions")
