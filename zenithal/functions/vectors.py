"""Three-dimensional vectors over DOUBLE columns.

Sky positions are handled as unit vectors throughout, so that neither the 0/360 seam nor the
poles need a special case.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

# A sum of n unit vectors that is shorter than n times this is zero but for rounding.
ROUNDING_TOLERANCE = 1e-14


def chord_length(degrees: float) -> float:
    """The straight distance between two unit vectors that lie `degrees` apart."""
    return 2 * math.sin(math.radians(degrees) / 2)


def component_names(prefix: str) -> list[str]:
    """The names of the three columns that hold a vector."""
    return [f"{prefix}_x", f"{prefix}_y", f"{prefix}_z"]


@dataclass(frozen=True)
class Vector:
    """Three formulas, with the arithmetic that combines them into further formulas."""

    x: str
    y: str
    z: str

    @classmethod
    def named(cls, prefix: str) -> Self:
        """The vector held in the columns `<prefix>_x`, `<prefix>_y` and `<prefix>_z`."""
        return cls(*component_names(prefix))

    @classmethod
    def towards(cls, longitude: str, latitude: str) -> Self:
        """The unit vector at two angles in degrees.

        All spellings of one point (0 or 360, any longitude at a pole) give the very same vector.
        """
        turn = f"radians(pmod({longitude}, 360))"
        level = f"IF(abs({latitude}) = 90, 0, cos(radians({latitude})))"
        return cls(
            f"{level} * cos({turn})",
            f"{level} * sin({turn})",
            f"sin(radians({latitude}))",
        )

    @classmethod
    def east_at(cls, longitude: str) -> Self:
        """The unit vector along which longitude (in degrees) grows."""
        return cls(f"-sin(radians({longitude}))", f"cos(radians({longitude}))", "0D")

    @classmethod
    def north_at(cls, longitude: str, latitude: str) -> Self:
        """The unit vector along which latitude (in degrees) grows."""
        turn = f"radians({longitude})"
        tilt = f"radians({latitude})"
        return cls(
            f"-sin({tilt}) * cos({turn})", f"-sin({tilt}) * sin({turn})", f"cos({tilt})"
        )

    def __iter__(self) -> Iterator[str]:
        return iter((self.x, self.y, self.z))

    def __add__(self, other: Self) -> Self:
        return Vector(*(f"({a}) + ({b})" for a, b in zip(self, other)))

    def __sub__(self, other: Self) -> Self:
        return Vector(*(f"({a}) - ({b})" for a, b in zip(self, other)))

    def __mul__(self, factor: str) -> Self:
        return Vector(*(f"({a}) * ({factor})" for a in self))

    def __truediv__(self, divisor: str) -> Self:
        """Divide, giving nulls where the divisor is zero."""
        return Vector(*(f"try_divide({a}, {divisor})" for a in self))

    def columns(self, prefix: str) -> dict[str, str]:
        """The formulas under the column names that `Vector.named(prefix)` reads."""
        return dict(zip(component_names(prefix), self))

    def dot(self, other: Self) -> str:
        """The scalar product."""
        return "(" + " + ".join(f"({a}) * ({b})" for a, b in zip(self, other)) + ")"

    def cross(self, other: Self) -> Self:
        """The vector product."""
        return Vector(
            f"({self.y}) * ({other.z}) - ({self.z}) * ({other.y})",
            f"({self.z}) * ({other.x}) - ({self.x}) * ({other.z})",
            f"({self.x}) * ({other.y}) - ({self.y}) * ({other.x})",
        )

    def length(self) -> str:
        """The Euclidean length."""
        return "sqrt(" + " + ".join(f"pow({a}, 2)" for a in self) + ")"

    def mean_direction(self, count: str) -> Self:
        """The direction of this sum of `count` unit vectors; nulls where they cancel."""
        return (
            self
            / f"IF({self.length()} > {count} * {ROUNDING_TOLERANCE}, {self.length()}, NULL)"
        )

    def degrees_to(self, other: Self) -> str:
        """The angle to another vector, accurate for tiny and for nearly straight angles."""
        return f"degrees(atan2({self.cross(other).length()}, {self.dot(other)}))"

    def longitude(self) -> str:
        """Right ascension or longitude in degrees, in [0, 360)."""
        return f"pmod(degrees(atan2({self.y}, {self.x})), 360)"

    def latitude(self) -> str:
        """Declination or latitude in degrees."""
        return f"degrees(atan2({self.z}, sqrt(pow({self.x}, 2) + pow({self.y}, 2))))"

    def turned(self, axis: str, angle: str) -> Self:
        """The components in a frame that is turned by `angle` radians about "x", "y" or "z"."""
        parts = list(self)
        first = ("xyz".index(axis) + 1) % 3
        second = ("xyz".index(axis) + 2) % 3
        a, b = parts[first], parts[second]
        parts[first] = f"({a}) * cos({angle}) + ({b}) * sin({angle})"
        parts[second] = f"({b}) * cos({angle}) - ({a}) * sin({angle})"
        return Vector(*parts)
