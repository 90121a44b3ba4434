"""Label placement for the figures on a chart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count, count_if, desc, expr

from zenithal.functions.formulas import select_columns, derive_columns, double
from zenithal.functions.lettering import find_room
from zenithal.functions.projection import above_horizon
from zenithal.plans.clipping import clip_strokes_to_horizon
from zenithal.plans.cultures import LABEL_COLUMNS
from zenithal.plans.layers import chart_position_exprs
from zenithal.session import compute_task_count

# Character size in chart units, where the horizon has radius 1.
LETTER_WIDTH, LETTER_HEIGHT = 0.012, 0.022

# Approximate maximum number of charts whose labels, strokes and stars are sorted in one task.
CHARTS_PER_TASK = 10_000


def compute_label_anchors(figures: DataFrame, key: str) -> DataFrame:
    """Compute each drawn figure's visibility and the centroid of its visible stars."""
    # Sorting makes duplicate stars adjacent, so they can be deduplicated.
    with_stars = derive_columns(figures, stars="sort_array(flatten(lines))")
    vertices = with_stars.selectExpr("*", "posexplode_outer(stars) AS (place, star)")
    projected = derive_columns(
        vertices.filter("NOT star.hip <=> get(stars, place - 1).hip"),
        **chart_position_exprs("star."),
        is_up=above_horizon(),
    )
    figure_stats = projected.groupBy(key, *LABEL_COLUMNS).agg(
        count("*").alias("n_stars"),
        count_if("is_up").alias("n_visible"),
        *(expr(f"avg(IF(is_up, {axis}, NULL)) AS label_{axis}") for axis in "xy"),
    )
    visibility = """CASE n_visible WHEN 0 THEN 'hidden' WHEN n_stars THEN 'whole'
                                   ELSE 'partial' END AS visibility"""
    return figure_stats.selectExpr(
        "* EXCEPT (label_x, label_y)", visibility, "label_x", "label_y"
    )


def place_labels(
    figures: DataFrame, stars: DataFrame, key: str, n_charts: int | None = None
) -> DataFrame:
    """Place each visible figure's label at the nearest position clear of stars, lines and labels.

    `figures` are drawn multi-lines and `stars` are the points to avoid; a task processes one chart
    at a time. Each label is a `width` by `height` box centred on (`label_x`, `label_y`). A label
    with no collision-free position stays at its anchor, with `is_clear` false.

    `n_charts` only determines the partition count. Passing it avoids an extra scan of `figures`.
    """
    if n_charts is None:
        n_charts = figures.select(approx_count_distinct(key)).first()[0]
    labels = select_columns(
        compute_label_anchors(figures, key).filter("n_visible > 0"),
        key,
        *LABEL_COLUMNS,
        "n_visible",
        x1="label_x",
        y1="label_y",
        x2="label_x",
        y2="label_y",
        width=f"greatest(length(iau_name), 1) * {double(LETTER_WIDTH)}",
        height=double(LETTER_HEIGHT),
    )
    strokes = clip_strokes_to_horizon(figures, key).select(key, "x1", "y1", "x2", "y2")
    obstacles = strokes.union(stars.select(key, "x", "y", "x", "y"))
    # Figures with the most visible stars get placement priority.
    charts = (
        labels.unionByName(obstacles, allowMissingColumns=True)
        .repartition(
            compute_task_count(figures.sparkSession, n_charts, CHARTS_PER_TASK), key
        )
        .sortWithinPartitions(key, desc("n_visible"), *LABEL_COLUMNS)
    )
    schema = (
        f"{charts.schema.toDDL()}, label_x DOUBLE, label_y DOUBLE, is_clear BOOLEAN"
    )
    placed = charts.mapInArrow(find_room, schema).drop("n_visible", "x2", "y2")
    return placed.withColumnsRenamed({"x1": "anchor_x", "y1": "anchor_y"})
