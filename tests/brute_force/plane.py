"""Compute a planar ring's interior under the even-odd rule, by exact trapezoidal decomposition."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest

from tests.brute_force.model import connected_components


def extent(points: list) -> tuple:
    x, y = zip(*points)
    return min(x), min(y), max(x), max(y)


def y_at_x(edge: tuple, x: Fraction) -> Fraction:
    (ax, ay), (bx, by) = edge
    return ay + (by - ay) * (x - ax) / (bx - ax)


def polygon_parts(ring: list) -> list[tuple]:
    """Return (area, perimeter, min_x, min_y, max_x, max_y) for each connected interior region."""
    non_vertical = [
        sorted(map(tuple, edge)) for edge in pairwise(ring) if edge[0][0] != edge[1][0]
    ]
    edges = [[tuple(map(Fraction, vertex)) for vertex in edge] for edge in non_vertical]
    slab_bounds = {x for edge in edges for x, _ in edge}
    for (a, a_bbox), (b, b_bbox) in combinations(
        zip(edges, map(extent, non_vertical)), 2
    ):
        x0, x1 = max(a_bbox[0], b_bbox[0]), min(a_bbox[2], b_bbox[2])
        if x0 < x1 and a_bbox[1] <= b_bbox[3] and b_bbox[1] <= a_bbox[3]:
            x0, x1 = Fraction(x0), Fraction(x1)
            dy0, dy1 = (y_at_x(a, x) - y_at_x(b, x) for x in (x0, x1))
            if dy0 * dy1 < 0:
                slab_bounds.add(x0 + (x1 - x0) * dy0 / (dy0 - dy1))

    areas = []
    perimeters = []
    corners = []
    neighbours = {}
    prev_slab = []
    for x0, x1 in pairwise(sorted(slab_bounds)):
        active_edges = (edge for edge in edges if edge[0][0] <= x0 < edge[1][0])
        edge_counts = Counter(
            (y_at_x(edge, x0), y_at_x(edge, x1)) for edge in active_edges
        )
        boundaries = sorted(ys for ys, n in edge_counts.items() if n % 2)
        slab = []
        for low, high in zip(boundaries[::2], boundaries[1::2]):
            base_sum = sum(high) - sum(low)
            slab.append((len(areas), low, high))
            neighbours[len(areas)] = set()
            areas.append(float(base_sum * (x1 - x0) / 2))
            perimeters.append(
                base_sum + sum(math.hypot(x1 - x0, b - a) for a, b in (low, high))
            )
            corners.append([*zip((x0, x1), low), *zip((x0, x1), high)])
        for (left, a_low, a_high), (right, b_low, b_high) in product(prev_slab, slab):
            if (overlap := min(a_high[1], b_high[0]) - max(a_low[1], b_low[0])) > 0:
                neighbours[left].add(right)
                neighbours[right].add(left)
                perimeters[left] -= 2 * overlap
        prev_slab = slab
    return [
        (
            math.fsum(areas[i] for i in part),
            math.fsum(perimeters[i] for i in part),
            *map(float, extent([corner for i in part for corner in corners[i]])),
        )
        for part in connected_components(neighbours)
    ]


def assert_same_parts(actual: list[tuple], ring: list) -> None:
    """Assert that `actual` matches the ring's polygon parts.

    Slivers are ignored because rounding the intersection points can add or remove them.
    """
    expected = [part for part in polygon_parts(ring) if part[0] > 1e-9]
    for part in (part for part in actual if part[0] > 1e-9):
        expected.remove(pytest.approx(tuple(part), rel=1e-9, abs=1e-9))
    assert not expected
