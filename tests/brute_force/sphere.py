"""Geometry on the unit sphere, written for clarity."""

import math
from itertools import pairwise

import numpy as np


def direction(ra, dec) -> np.ndarray:
    ra = np.radians(np.mod(ra, 360))
    dec = np.radians(dec)
    return np.stack(
        [np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)], axis=-1
    )


def east_and_north(ra, dec) -> tuple[np.ndarray, np.ndarray]:
    return direction(ra + 90, 0 * dec), direction(ra, dec + 90)


def length(vectors: np.ndarray):
    return np.linalg.norm(vectors, axis=-1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / length(vectors)[..., None]


def to_spherical_angles(vector: np.ndarray) -> tuple[float, float]:
    x, y, z = vector
    # Add 360 before the modulo; otherwise a tiny negative angle would round to 360.
    longitude = (math.degrees(math.atan2(y, x)) + 360) % 360
    return longitude, math.degrees(math.atan2(z, math.hypot(x, y)))


def degrees_between(a: np.ndarray, b: np.ndarray):
    return np.degrees(2 * np.arctan2(length(a - b), length(a + b)))


def rotation_matrix(axis: int, degrees: float) -> np.ndarray:
    cos = math.cos(math.radians(degrees))
    sin = math.sin(math.radians(degrees))
    return np.roll(
        np.array([[1, 0, 0], [0, cos, sin], [0, -sin, cos]]), axis - 1, axis=(0, 1)
    )


def project(vectors: np.ndarray, ra: float, dec: float) -> np.ndarray:
    east, north = east_and_north(ra, dec)
    plane_coords = np.stack([-vectors @ east, vectors @ north], axis=-1)
    return plane_coords / (1 + vectors @ direction(ra, dec))[..., None]


def middle(ring: np.ndarray) -> np.ndarray | None:
    vertex_sum = ring[:-1].sum(axis=0)
    return unit(vertex_sum) if length(vertex_sum) > 1e-12 else None


def arcs_cross(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray):
    """Return whether arcs ab and cd intersect at an interior point. Vectorised over `a`."""
    normal_ab = np.cross(a, b)
    normal_cd = np.cross(c, d)
    signs = np.array(
        np.broadcast_arrays(
            -normal_ab @ c, normal_ab @ d, -b @ normal_cd, a @ normal_cd
        )
    )
    return (signs > 1e-15).all(axis=0) | (signs < -1e-15).all(axis=0)


def contains(ring: np.ndarray, points: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(points), dtype=bool)
    if (centroid := middle(ring)) is not None:
        # Perturb the antipode so that the arc to it from the centroid itself is well defined.
        exterior_point = unit(np.array([3e-7, 5e-7, 7e-7]) - centroid)
        normals = np.cross(points, exterior_point)
        for start, end in pairwise(ring):
            candidates = np.flatnonzero((normals @ start > 0) != (normals @ end > 0))
            inside[candidates] ^= arcs_cross(
                points[candidates], exterior_point, start, end
            )
    return inside


def degrees_from_arc(point: np.ndarray, start: np.ndarray, end: np.ndarray) -> float:
    normal = np.cross(start, end)
    if length(normal) < 1e-14:
        return degrees_between(point, start)
    projection = unit(point - unit(normal) * (point @ unit(normal)))
    if (
        np.cross(start, projection) @ normal >= 0
        and np.cross(projection, end) @ normal >= 0
    ):
        return degrees_between(point, projection)
    return min(degrees_between(point, start), degrees_between(point, end))
