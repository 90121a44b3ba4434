"""Simplify boundaries by dropping vertices a small chart cannot resolve (Douglas & Peucker 1973).

A span is the section of a ring between two retained vertices. Spans are independent, so long ones
are split using joins until each is small enough to simplify in a single task.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, max_by, min_by

from zenithal.functions.astrometry import AT
from zenithal.functions.formulas import derive_columns, double
from zenithal.functions.vectors import ROUNDING_TOLERANCE, component_names
from zenithal.operators.joins import LookupTable
from zenithal.plans.boundaries import FULL_RING_VERTICES, RING_KEY
from zenithal.plans.stars import directions
from zenithal.session import register_module_by_value, get_task_count
from zenithal.workspace import stage

register_module_by_value(__name__)

# Maximum span length, and target batch size, in vertices that a task holds in memory.
TASK_VERTICES = 100_000

# Deviations within this many degrees are tied; ties go to the lowest `vertex_order`.
TIE_TOLERANCE_DEGREES = 1e-9

VERTEX_COLUMNS = [*RING_KEY, "vertex_order", "ra_hours", "dec_degrees"]
SPAN_KEYS = [*RING_KEY, "span_start"]


def simplify_rings(vertices: DataFrame, tolerance_degrees: float = 1.0) -> DataFrame:
    """Simplify each non-degenerate ring so no dropped vertex deviates by more than the tolerance.

    `vertices` is the output of `boundaries.close_rings`. Returns the retained vertices.
    """
    valid_rings = vertices.filter(f"n_vertices >= {FULL_RING_VERTICES}")
    spans = stage(
        directions(
            valid_rings,
            *VERTEX_COLUMNS,
            "0 AS span_start",
            "int(n_vertices - 1) AS span_end",
        )
    )
    is_long = f"span_end - span_start >= {TASK_VERTICES}"
    n_vertices, n_long = spans.selectExpr("count(*)", f"count_if({is_long})").first()
    short_spans = [spans.filter(f"NOT {is_long}")]
    while n_long:
        spans = stage(_split_spans(spans.filter(is_long), tolerance_degrees))
        short_spans.append(spans.filter(f"NOT {is_long}"))
        n_long = spans.filter(is_long).count()

    n_tasks = get_task_count(vertices.sparkSession)
    n_batches = max(4 * n_tasks, math.ceil(n_vertices / TASK_VERTICES))
    batch_id = f"pmod(xxhash64({', '.join(SPAN_KEYS)}), {n_batches})"
    batches = derive_columns(
        reduce(DataFrame.unionByName, short_spans), batch=batch_id
    ).repartition(n_tasks, "batch")
    simplified = batches.groupBy("batch").applyInArrow(
        lambda table: _simplify_span_batch(table, tolerance_degrees),
        vertices.select(*VERTEX_COLUMNS).schema,
    )
    # Deduplicate split vertices, which appear in both halves of a span that was split by a join.
    return (
        simplified.dropDuplicates([*RING_KEY, "vertex_order"])
        if len(short_spans) > 1
        else simplified
    )


def _split_spans(spans: DataFrame, tolerance: float) -> DataFrame:
    """Split each span at its farthest vertex, or keep only its endpoints if within tolerance."""
    endpoints = spans.filter("vertex_order IN (span_start, span_end)").groupBy(
        *SPAN_KEYS
    )
    endpoints = endpoints.agg(
        *(
            min_by(axis, "vertex_order").alias(name)
            for axis, name in zip(AT, component_names("start"))
        ),
        *(
            max_by(axis, "vertex_order").alias(name)
            for axis, name in zip(AT, component_names("end"))
        ),
    )
    deviation = arrow_udf(_compute_deviations, "double")(
        *AT, *component_names("start"), *component_names("end")
    )
    with_endpoints = LookupTable(endpoints, SPAN_KEYS).join(spans, "vertex_order")
    with_deviation = stage(
        with_endpoints.select(*spans.columns, deviation.alias("deviation"))
    )

    interior = with_deviation.filter("vertex_order NOT IN (span_start, span_end)")
    max_deviations = LookupTable(
        interior.groupBy(*SPAN_KEYS).agg(F.max("deviation").alias("greatest")),
        SPAN_KEYS,
    )
    candidates = max_deviations.join(interior, "vertex_order").filter(
        f"deviation >= greatest - {TIE_TOLERANCE_DEGREES}"
    )
    exceeds_tolerance = f"min_by(deviation, vertex_order) > {double(tolerance)}"
    splits = candidates.groupBy(*SPAN_KEYS).agg(
        expr(f"IF({exceeds_tolerance}, min(vertex_order), NULL) AS cut")
    )

    halves = """IF(cut IS NULL, array(array(span_start, span_start), array(span_end, span_end)),
                                array(array(span_start, cut), array(cut, span_end)))"""
    subspans = derive_columns(
        LookupTable(splits, SPAN_KEYS).join(with_deviation, "vertex_order"),
        half=f"explode({halves})",
    )
    subspans = subspans.filter("vertex_order BETWEEN half[0] AND half[1]")
    return derive_columns(subspans, span_start="half[0]", span_end="half[1]").select(
        *spans.columns
    )


def _compute_deviations(*coordinates: pa.Array) -> pa.Array:
    values = np.column_stack([column.to_numpy() for column in coordinates])
    return pa.array(_degrees_from_arc(*np.hsplit(values, 3)))


def _simplify_span_batch(spans: pa.Table, tolerance: float) -> pa.Table:
    """Simplify a batch of complete spans, with one vectorized pass per level of splitting."""
    spans = spans.sort_by(
        [(name, "ascending") for name in [*SPAN_KEYS, "span_end", "vertex_order"]]
    )
    points = np.column_stack(
        [spans[axis].to_numpy() for axis in ("at_x", "at_y", "at_z")]
    )
    order = spans["vertex_order"].to_numpy()
    keep_mask = (order == spans["span_start"].to_numpy()) | (
        order == spans["span_end"].to_numpy()
    )
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        retained = np.flatnonzero(keep_mask)
        end_pos = np.searchsorted(retained, pending)
        deviation = _degrees_from_arc(
            points[pending], points[retained[end_pos - 1]], points[retained[end_pos]]
        )
        _, offsets, span_ids = np.unique(
            end_pos, return_index=True, return_inverse=True
        )
        is_tied = (
            deviation
            >= np.maximum.reduceat(deviation, offsets)[span_ids] - TIE_TOLERANCE_DEGREES
        )
        farthest = np.minimum.reduceat(
            np.where(is_tied, np.arange(len(span_ids)), len(span_ids)), offsets
        )
        is_split = deviation[farthest] > tolerance
        keep_mask[pending[farthest[is_split]]] = True
        pending = pending[is_split[span_ids] & ~keep_mask[pending]]
    return spans.select(VERTEX_COLUMNS).filter(keep_mask)


def _degrees_from_arc(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the angular distance to each arc, or its start if its ends are equal or antipodal."""
    norm = partial(np.linalg.norm, axis=1)

    def angle(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.degrees(np.arctan2(norm(np.cross(a, b)), np.vecdot(a, b)))

    normals = np.cross(starts, ends - starts)
    is_past_start = np.vecdot(np.cross(starts, points), normals) >= 0
    is_before_end = np.vecdot(np.cross(points, ends), normals) >= 0
    to_start = angle(points, starts)
    to_circle = abs(90 - angle(points, normals))
    to_ends = np.minimum(to_start, angle(points, ends))
    to_arc = np.where(is_past_start & is_before_end, to_circle, to_ends)
    return np.where(norm(normals) > ROUNDING_TOLERANCE, to_arc, to_start)
