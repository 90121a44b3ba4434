"""Compute each stage's input, output and dropped counts from the tables it read and wrote."""

from pyspark.sql import DataFrame

from zenithal.plans.boundaries import RING_KEY
from zenithal.plans.cultures import FIGURE_KEY
from zenithal.progress import StageMetrics


def of_filter(given: DataFrame, kept: DataFrame) -> StageMetrics:
    """Compute metrics for a stage that emits at most one row per input row."""
    n_in, n_out = given.count(), kept.count()
    return StageMetrics(n_in, n_out, n_in - n_out)


def of_boundaries(points: DataFrame, vertices: DataFrame) -> StageMetrics:
    """Compute boundary metrics, accounting for the extra closing vertex of each ring."""
    n_in = points.count()
    n_out, n_rings = vertices.selectExpr(
        "count(*)", "count_if(vertex_order = 0)"
    ).first()
    return StageMetrics(n_in, n_out, n_in - (n_out - n_rings))


def of_edges(cultures: DataFrame, vertices: DataFrame) -> StageMetrics:
    """Compute edge metrics. A document with no vertices counts as dropped, even if it is valid."""
    n_in = cultures.count()
    n_out, n_cultures_out = vertices.selectExpr(
        "count(*)", "count(DISTINCT culture_id)"
    ).first()
    return StageMetrics(n_in, n_out, n_in - n_cultures_out)


def of_ephemeris(offered: DataFrame, stored: DataFrame) -> StageMetrics:
    """Compute ephemeris metrics. An existing copy is kept, so samples it lacks count as dropped."""
    dropped = offered.join(stored, ["body", "day_no"], "left_anti")
    return StageMetrics(offered.count(), stored.count(), dropped.count())


def of_star_layer(
    stars: DataFrame, frames: DataFrame, points: DataFrame
) -> StageMetrics:
    """Compute star layer metrics, counting all stars as inputs to each chart."""
    n_in = stars.count() * frames.count()
    n_out = points.count()
    return StageMetrics(n_in, n_out, n_in - n_out)


def of_figure_layer(
    edges: DataFrame, frames: DataFrame, lines: DataFrame
) -> StageMetrics:
    """Compute figure layer metrics, counting the figures of each chart's culture as inputs."""
    n_in = _count_expected_features(edges.select(*FIGURE_KEY), frames)
    n_out = lines.count()
    return StageMetrics(n_in, n_out, n_in - n_out)


def of_boundary_layer(
    boundaries: DataFrame, frames: DataFrame, polygons: DataFrame
) -> StageMetrics:
    """Compute boundary layer metrics, counting the rings of each chart's culture as inputs.

    A ring with two names produces two polygons.
    """
    n_in = _count_expected_features(boundaries.select(*RING_KEY), frames)
    distinct_rings = "DISTINCT obs_id, iau_abbreviation"
    n_out, n_rings_out = polygons.selectExpr(
        "count(*)", f"count({distinct_rings})"
    ).first()
    return StageMetrics(n_in, n_out, n_in - n_rings_out)


def _count_expected_features(features: DataFrame, frames: DataFrame) -> int:
    chart_counts = frames.groupBy("culture_id").count()
    return (
        features.distinct()
        .join(chart_counts, "culture_id")
        .selectExpr("sum(count)")
        .first()[0]
        or 0
    )
