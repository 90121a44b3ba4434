"""Vectorized Arrow UDF that clips rings to the horizon and builds fillable chart polygons.

Rings are clipped on the sphere, where the nadir is not a singularity, and only the visible part
is projected. Coordinates are (west, north, up), so the horizon is the plane z = 0.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from zenithal.functions.batches import run_lengths
from zenithal.functions.projection import CENTRE, EAST, NORTH
from zenithal.functions.wkb import (
    MULTI_POLYGON,
    POLYGON,
    counted_parts,
    counted_points,
    tagged,
)
from zenithal.session import register_module_by_value

register_module_by_value(__name__)

# Maximum sampling interval along an arc. Keeps the polyline within 0.001 of the true curve.
STEP_RADIANS = np.radians(5)


class Arcs(NamedTuple):
    """Great-circle arcs from `start` along `heading` for `sweep` radians, linked by `successor`."""

    shape: np.ndarray
    start: np.ndarray
    heading: np.ndarray
    sweep: np.ndarray
    successor: np.ndarray


def visible_part(ring: str, is_over_half_sky: str) -> Column:
    """Clip a ring in the row's frame; return `chart_area` and MultiPolygon `wkb` (null if empty).

    `ring` must be a closed, non-self-intersecting array of unit vectors, wound clockwise around
    its interior as seen from outside the sphere.
    """
    clip_udf = arrow_udf(cut_at_horizon, "chart_area DOUBLE, wkb BINARY")
    return clip_udf(ring, is_over_half_sky, *EAST, *NORTH, *CENTRE)


def cut_at_horizon(
    rings: pa.Array, is_over_half_sky: pa.Array, *axes: pa.Array
) -> pa.Array:
    """Clip, project and encode one Arrow batch of rings for `visible_part`."""
    frames = np.column_stack([axis.to_numpy() for axis in axes]).reshape(-1, 3, 3)
    shape_ids = np.repeat(np.arange(len(rings)), rings.value_lengths().to_numpy())
    vertices = np.column_stack([axis.to_numpy() for axis in rings.flatten().flatten()])
    local_vertices = np.einsum("nij,nj->ni", frames[shape_ids], vertices) * [-1, 1, 1]
    arcs, is_whole_disc = _clip_to_horizon(
        shape_ids, local_vertices, is_over_half_sky.to_numpy(zero_copy_only=False)
    )

    loop_ids, order = _find_loops(arcs)
    x, y, n_points, loop_areas = _project_loops(
        Arcs(*(field[order] for field in arcs)), loop_ids[order]
    )
    loop_shape_ids = arcs.shape[order][np.diff(loop_ids[order], prepend=-1) != 0]
    area = np.bincount(loop_shape_ids, loop_areas, len(rings))

    # Each loop is a separate polygon, unless it is a hole in the whole disc.
    is_hole = is_whole_disc[loop_shape_ids] & (np.diff(loop_shape_ids, prepend=-1) == 0)
    polygons = tagged(
        POLYGON, counted_parts(counted_points(x, y, n_points), run_lengths(~is_hole))
    )
    n_polygons = np.bincount(loop_shape_ids[~is_hole], minlength=len(rings))
    encoded = tagged(MULTI_POLYGON, counted_parts(polygons, n_polygons))
    columns = {
        "chart_area": np.maximum(area, 0.0),
        "wkb": pc.if_else(n_polygons > 0, encoded, None),
    }
    return pa.record_batch(columns).to_struct_array()


def _clip_to_horizon(
    shape_ids: np.ndarray, vertices: np.ndarray, is_over_half_sky: np.ndarray
) -> tuple[Arcs, np.ndarray]:
    """Return the sides above the horizon and the horizon arcs that connect them.

    Also returns a mask of the shapes that contain the entire horizon. For those shapes, the
    horizon is the first loop of the outline.
    """
    is_visible = vertices[:, 2] > 0
    side_idx = np.flatnonzero(
        (shape_ids[:-1] == shape_ids[1:]) & (is_visible[:-1] | is_visible[1:])
    )
    shape_ids = shape_ids[side_idx]
    start = vertices[side_idx]
    end = vertices[side_idx + 1]
    rising = np.flatnonzero(~is_visible[side_idx])
    setting = np.flatnonzero(~is_visible[side_idx + 1])
    crossings = _normalize(start * abs(end[:, 2:]) + end * abs(start[:, 2:]))
    start[rising], end[setting] = crossings[rising], crossings[setting]
    tangents = np.cross(np.cross(start, end), start)
    sweep = np.arctan2(np.linalg.norm(tangents, axis=1), np.vecdot(start, end))
    side_arcs = Arcs(
        shape_ids, start, _normalize(tangents), sweep, _next_in_cycle(shape_ids)
    )

    setting, rising, horizon_sweep = _pair_horizon_crossings(
        shape_ids, crossings, setting, rising
    )
    side_arcs.successor[setting] = len(side_idx) + np.arange(len(setting))
    horizon_arcs = Arcs(
        shape_ids[setting],
        end[setting],
        np.cross([0, 0, 1], end[setting]),
        horizon_sweep,
        rising,
    )

    is_whole_disc = is_over_half_sky.copy()
    is_whole_disc[shape_ids[setting]] = False
    disc_ids = np.flatnonzero(is_whole_disc)
    west, north = (np.tile(axis, (len(disc_ids), 1)) for axis in np.eye(3)[:2])
    circle_idx = len(side_idx) + len(setting) + np.arange(len(disc_ids))
    circles = Arcs(disc_ids, west, north, np.full(len(disc_ids), 2 * np.pi), circle_idx)
    return (
        Arcs(*map(np.concatenate, zip(side_arcs, horizon_arcs, circles))),
        is_whole_disc,
    )


def _pair_horizon_crossings(
    shape_ids: np.ndarray,
    crossings: np.ndarray,
    setting: np.ndarray,
    rising: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each setting side, the next rising side anticlockwise, and the angle between them."""

    def sort_by_bearing(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Offset bearings by 1 radian so that round-number inputs avoid the wraparound point.
        bearing = (np.arctan2(crossings[sides, 1], crossings[sides, 0]) + 1) % (
            2 * np.pi
        )
        order = np.lexsort([bearing, shape_ids[sides]])
        return sides[order], bearing[order]

    (setting, set_bearing), (rising, rise_bearing) = sort_by_bearing(
        setting
    ), sort_by_bearing(rising)
    # Settings and risings alternate, so the sign of the summed differences shows which is first.
    group_ids = shape_ids[setting]
    idx = np.arange(len(setting))
    rises_first = np.bincount(group_ids, rise_bearing - set_bearing)[group_ids] < -1e-9
    match_idx = np.where(rises_first, _next_in_cycle(group_ids), idx)
    sweep = (
        rise_bearing[match_idx]
        - set_bearing
        + 2 * np.pi * (rises_first & (match_idx <= idx))
    )
    return setting, rising[match_idx], np.maximum(sweep, 0)


def _find_loops(arcs: Arcs) -> tuple[np.ndarray, np.ndarray]:
    """Return each arc's loop ID (the loop's maximum arc index) and the arcs' traversal order."""
    loop_ids = np.arange(len(arcs.shape))
    jump_idx = arcs.successor
    stride = 1
    steps_to_end = np.zeros(len(loop_ids), dtype=int)
    while (is_higher := loop_ids[jump_idx] > loop_ids).any():
        steps_to_end = np.where(
            is_higher, steps_to_end[jump_idx] + stride, steps_to_end
        )
        loop_ids = np.maximum(loop_ids, loop_ids[jump_idx])
        jump_idx = jump_idx[jump_idx]
        stride = 2 * stride
    return loop_ids, np.lexsort([-steps_to_end, -loop_ids, arcs.shape])


def _project_loops(arcs: Arcs, loop_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Project arcs in traversal order; return x, y and each closed loop's point count and area."""
    n_steps = np.maximum(1, np.ceil(arcs.sweep / STEP_RADIANS)).astype(int)
    is_last = np.diff(loop_ids, append=-1) != 0
    ends = np.cumsum(n_steps + is_last)
    arc_idx = np.repeat(np.arange(len(loop_ids)), n_steps + is_last)
    angle = (np.arange(len(arc_idx)) - (ends - n_steps - is_last)[arc_idx]) * (
        arcs.sweep / n_steps
    )[arc_idx]
    west, north, up = arcs.start.T[:, arc_idx] * np.cos(angle) + arcs.heading.T[
        :, arc_idx
    ] * np.sin(angle)
    x, y = west / (1 + up), north / (1 + up)
    last_idx = ends[is_last] - 1
    n_points = np.diff(last_idx, prepend=-1)
    first_idx = last_idx + 1 - n_points
    x[last_idx], y[last_idx] = x[first_idx], y[first_idx]

    # A great circle projects to a circle whose curvature is the z component of its pole. The
    # second term adds the area of the circular segment between that circle and each chord.
    dx = np.diff(x, append=0)
    dy = np.diff(y, append=0)
    curvature = np.cross(arcs.start, arcs.heading)[:, 2][arc_idx]
    chord_sq = dx * dx + dy * dy
    signed_areas = (x * dy - y * dx) / 2 + curvature * chord_sq * np.sqrt(chord_sq) / 12
    signed_areas[last_idx] = 0
    return x, y, n_points, np.add.reduceat(signed_areas, first_idx)


def _next_in_cycle(group_ids: np.ndarray) -> np.ndarray:
    """Return the next index within each group, wrapping around. `group_ids` must be sorted."""
    is_last = np.diff(group_ids, append=-1) != 0
    return np.where(
        is_last, np.searchsorted(group_ids, group_ids), np.arange(1, len(group_ids) + 1)
    )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)
