"""Render observations as printable SVG sheets."""

from pyspark.sql import DataFrame

from zenithal.concurrency import run_concurrently
from zenithal.functions.formulas import select_columns, derive_columns, double
from zenithal.jobs.catalog import Catalog
from zenithal.jobs.observe import validate_and_quarantine, build_layer
from zenithal.plans import frames, layers, shapes
from zenithal.plans.boundaries import filter_full_rings, reopen_rings, ring_sides
from zenithal.plans.figure_labels import place_labels
from zenithal.plans.rings import densify
from zenithal.plans.sheets import SheetStyle, compose_sheets
from zenithal.sources.files import write_files
from zenithal.sources.schemas import EDGES, STARS
from zenithal.workspace import stage, temporary_staging


@temporary_staging()
def plot_sheets(
    observations: DataFrame,
    catalog: Catalog,
    output_path: str,
    style: SheetStyle | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write `<output_path>/files/chart<obs_id>.svg` per valid observation, and list the files."""
    style = style or SheetStyle()
    validated = validate_and_quarantine(
        observations, catalog.ephemeris, output_path, strict
    )
    accepted = frames.filter_accepted(validated)
    chart_frames = stage(frames.build_chart_frames(accepted, "obs_id", "culture_id"))

    stars, figures, boundaries = run_concurrently(
        observations.sparkSession,
        lambda: build_layer(STARS, catalog, chart_frames),
        lambda: stage(build_layer(EDGES, catalog, chart_frames)),
        lambda: _curved_boundaries(catalog, chart_frames),
    )
    points = layers.filter_above_horizon(stars)
    bright_stars = points.filter(f"magnitude <= {double(style.disc_magnitude)}")
    star_positions = select_columns(
        bright_stars, "obs_id", x="round(x, 3)", y="round(y, 3)"
    ).distinct()
    labels = place_labels(figures, star_positions, "obs_id")
    sheets = compose_sheets(accepted, points, figures, boundaries, labels, style)
    return write_files(
        derive_columns(sheets, stored_name="concat('chart', obs_id, '.svg')"),
        output_path,
    )


def _curved_boundaries(catalog: Catalog, chart_frames: DataFrame) -> DataFrame:
    requested_cultures = chart_frames.select("culture_id").distinct()
    boundaries = stage(
        catalog.boundaries.join(requested_cultures, "culture_id", "left_semi")
    )
    densified = densify(filter_full_rings(ring_sides(reopen_rings(boundaries))))
    vertices = stage(densified.withColumnRenamed("point_pos", "vertex_order"))
    ring_lookup = layers.build_ring_lookup(
        shapes.build_ring_chunks(vertices, catalog.edges)
    )
    return layers.project_boundary_vertices(ring_lookup, chart_frames, "obs_id")
