"""Consistent winding for self-touching rings that revisit a vertex, such as a figure of eight.

Although no two sides cross, the lobes may have opposite winding, so their signed areas would
cancel. Reversing some sides keeps the interior on the same side throughout the traversal.
"""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from zenithal.session import register_module_by_value

register_module_by_value(__name__)


def oriented_traversal(ring: Column) -> Column:
    """Return indices traversing a closed unit-vector ring with consistent winding; null if null."""
    return arrow_udf(_traverse_rings, "array<int>")(ring)


def _traverse_rings(rings: pa.Array) -> pa.Array:
    vertex_lists = (
        ring and [tuple(vertex.values()) for vertex in ring]
        for ring in rings.to_pylist()
    )
    return pa.array(
        [ring and _eulerian_circuit(_orient_sides(ring)) for ring in vertex_lists],
        pa.list_(pa.int32()),
    )


def _orient_sides(ring: list[tuple]) -> list[tuple[int, int]]:
    """Orient the sides so that incoming and outgoing sides alternate around every vertex."""
    first_seen = {}
    vertex_ids = [first_seen.setdefault(vertex, idx) for idx, vertex in enumerate(ring)]
    sides = [(a, b) for a, b in pairwise(vertex_ids) if a != b]
    sides_by_vertex = defaultdict(list)
    for side_idx, side in enumerate(sides):
        for src, dst in (side, side[::-1]):
            # Order duplicate sides as if they were adjacent parallel lines.
            tiebreaker = side_idx if src < dst else -side_idx
            sides_by_vertex[src].append(
                (_bearing(ring[src], ring[dst]), tiebreaker, side_idx)
            )
    parity = {
        (vertex, entry[-1]): rank % 2
        for vertex, incident_sides in sides_by_vertex.items()
        for rank, entry in enumerate(sorted(incident_sides))
    }
    directed, is_reversed = [], False
    for side_idx, (a, b) in enumerate(sides):
        is_reversed ^= side_idx > 0 and parity[a, side_idx - 1] == parity[a, side_idx]
        directed.append((b, a) if is_reversed else (a, b))
    return directed


def _bearing(origin: tuple, target: tuple) -> float:
    tangent = np.cross(origin, np.eye(3)[np.argmin(np.abs(origin))])
    return np.arctan2(np.cross(origin, tangent) @ target, tangent @ target)


def _eulerian_circuit(sides: list[tuple[int, int]]) -> list[int]:
    """Return an Eulerian circuit of the directed sides from vertex 0 (Hierholzer's algorithm)."""
    adjacency = defaultdict(list)
    for a, b in sides:
        adjacency[a].append(b)
    stack, circuit = [0], []
    while stack:
        if adjacency[stack[-1]]:
            stack.append(adjacency[stack[-1]].pop())
        else:
            circuit.append(stack.pop())
    return circuit[::-1]
