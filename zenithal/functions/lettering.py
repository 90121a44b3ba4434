"""Greedy label placement that avoids collisions with a chart's lines and stars.

Labels within a chart must be placed sequentially, so the work is vectorized across charts: the
first label of every chart, then the second, and so on, testing many offsets per array operation.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from zenithal.functions.batches import align_batches_to_runs
from zenithal.session import register_module_by_value

register_module_by_value(__name__)

# Resolution (cells per chart unit) and extent of the occupancy grid. Each label requires
# one cell of padding on every side.
CELLS_PER_UNIT = 200
GRID_RADIUS = 1.12
GRID_SIDE = round(2 * GRID_RADIUS * CELLS_PER_UNIT)

# Spacing of candidate offsets, in cells. A label can move as far as the opposite horizon.
STEP_CELLS = 4

CHARTS_AT_ONCE, TRIES_AT_ONCE = 512, 2**15

# Each grid row is bit-packed into this many 64-bit words.
_WORDS_PER_ROW = GRID_SIDE // 64
_LOW_BIT_MASKS = np.array([2**n - 1 for n in range(65)], np.uint64)


def find_room(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place labels in input order and yield them with `label_x`, `label_y` and `is_clear`.

    The first column is the chart key, and each chart's rows must be contiguous. A row with a
    `width` and `height` is a label whose preferred position is (`x2`, `y2`). Any other row is a
    stroke from (`x1`, `y1`) to (`x2`, `y2`).
    """
    offsets = _offsets_by_distance()
    for batch in _rebatch_by_chart(batches):
        geometry = np.array(
            [batch[name] for name in ("x1", "y1", "x2", "y2", "width", "height")]
        )
        charts = np.searchsorted(_chart_starts(batch), np.arange(len(batch)), "right")
        is_label = ~np.isnan(geometry[-1])
        grid = _rasterize_strokes(
            charts[-1] + 1,
            charts[~is_label],
            geometry[:2, ~is_label],
            geometry[2:4, ~is_label],
        )
        charts = charts[is_label]
        label_boxes = geometry[2:, is_label]
        ranks = np.arange(len(charts)) - np.searchsorted(charts, charts)
        offset_idx = np.zeros(len(charts), int)
        for labels in np.split(np.argsort(ranks), np.cumsum(np.bincount(ranks)))[:-1]:
            offset_idx[labels] = _reserve_nearest_free_box(
                grid, offsets, charts[labels], label_boxes[:, labels]
            )
        x, y = label_boxes[:2] + offsets[:, np.maximum(offset_idx, 0)] / CELLS_PER_UNIT
        label_columns = dict(zip(batch.column_names, batch.filter(is_label).columns))
        yield pa.record_batch(
            label_columns | {"label_x": x, "label_y": y, "is_clear": offset_idx >= 0}
        )


def _chart_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(np.diff(batch[0].to_numpy())) + 1


def _rebatch_by_chart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in align_batches_to_runs(batches, _chart_starts):
        batch = pa.concat_batches([*buffered, batch])
        split_points = [0, *_chart_starts(batch)[CHARTS_AT_ONCE - 1 :: CHARTS_AT_ONCE]]
        yield from (batch[start:end] for start, end in pairwise(split_points))
        buffered = [batch[split_points[-1] :]]
    yield from buffered


def _offsets_by_distance() -> np.ndarray:
    steps = np.arange(-2 * CELLS_PER_UNIT, 2 * CELLS_PER_UNIT + 1, STEP_CELLS)
    offsets = np.reshape(np.meshgrid(steps, steps, indexing="ij"), (2, -1))
    offsets = offsets[:, np.hypot(*offsets) <= 2 * CELLS_PER_UNIT]
    return offsets[:, np.argsort(np.hypot(*offsets), stable=True)]


def _to_grid_cells(positions: np.ndarray) -> np.ndarray:
    return np.floor((positions + GRID_RADIUS) * CELLS_PER_UNIT).astype(int)


def _rasterize_strokes(
    n_charts: int, charts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build every chart's occupancy grid by sampling strokes at most one cell apart."""
    n_points = (np.hypot(*(ends - starts)) * CELLS_PER_UNIT).astype(int) + 2
    last_idx = np.cumsum(n_points) - 1
    grid = np.zeros(n_charts * GRID_SIDE * _WORDS_PER_ROW, np.uint64)
    if len(last_idx):
        endpoint_idx = np.column_stack([last_idx + 1 - n_points, last_idx]).ravel()
        endpoints = np.dstack([starts, ends]).reshape(2, -1)
        columns, rows = (
            _to_grid_cells(np.interp(np.arange(last_idx[-1] + 1), endpoint_idx, c))
            for c in endpoints
        )
        words = (np.repeat(charts, n_points) * GRID_SIDE + rows) * _WORDS_PER_ROW + (
            columns >> 6
        )
        np.bitwise_or.at(grid, words, _LOW_BIT_MASKS[columns & 63] + 1)
    return grid


def _reserve_nearest_free_box(
    grid: np.ndarray, offsets: np.ndarray, charts: np.ndarray, label_boxes: np.ndarray
) -> np.ndarray:
    """Reserve the nearest free box for one label per chart; return offset indices (-1 if none)."""
    centres = label_boxes[:2]
    half_sizes = label_boxes[2:] / 2
    mins = _to_grid_cells(centres - half_sizes) - 1
    maxs = _to_grid_cells(centres + half_sizes) + 1
    offset_idx, n_tried = np.full(len(charts), -1), 0
    while n_tried < offsets.shape[1] and len(pending := np.flatnonzero(offset_idx < 0)):
        n_candidates = min(
            1 + 3 * n_tried, TRIES_AT_ONCE // len(pending), offsets.shape[1] - n_tried
        )
        candidates, labels = np.reshape(
            np.meshgrid(n_tried + np.arange(n_candidates), pending), (2, -1)
        )
        shifted_centres = centres[:, labels] + offsets[:, candidates] / CELLS_PER_UNIT
        is_within_horizon = (
            np.hypot(*(abs(shifted_centres) + half_sizes[:, labels])) <= 1
        )
        labels = labels[is_within_horizon]
        candidates = candidates[is_within_horizon]
        box = (
            mins[:, labels] + offsets[:, candidates],
            maxs[:, labels] + offsets[:, candidates],
        )
        words, masks = _box_bitmasks(charts[labels], *box)
        is_free = ~(grid[words] & masks).any(axis=(0, 1))
        placed, nearest = np.unique(labels[is_free], return_index=True)
        offset_idx[placed] = candidates[is_free][nearest]
        n_tried += n_candidates
    is_placed = offset_idx >= 0
    box = (
        (corner + offsets[:, offset_idx])[:, is_placed]
        for corner in (mins + 1, maxs - 1)
    )
    words, masks = _box_bitmasks(charts[is_placed], *box)
    grid[words] |= masks
    return offset_idx


def _box_bitmasks(charts: np.ndarray, mins: np.ndarray, maxs: np.ndarray) -> tuple:
    """Return the word indices each box covers, shaped (row, word, box), and their bitmasks.

    Smaller boxes are padded to the largest size by repeating their last row or word.
    """
    (left, bottom), (right, top) = mins, maxs
    n_rows = (top - bottom).max(initial=0)
    n_words = ((right >> 6) - (left >> 6)).max(initial=0)
    rows = np.minimum(bottom + np.arange(n_rows + 1)[:, np.newaxis], top)
    words = np.minimum((left >> 6) + np.arange(n_words + 1)[:, np.newaxis], right >> 6)
    end_mask, start_mask = (
        _LOW_BIT_MASKS.take(bound - 64 * words, mode="clip")
        for bound in (right + 1, left)
    )
    return (charts * GRID_SIDE + rows)[
        :, np.newaxis
    ] * _WORDS_PER_ROW + words, end_mask & ~start_mask
