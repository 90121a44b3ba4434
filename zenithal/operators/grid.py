"""Grid cells and bounding boxes for expressing proximity searches as equi-joins.

A cell's key is a hash of its size and indices. Hash collisions only add candidates, and every
caller filters its candidates with an exact predicate.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from zenithal.functions.formulas import derive_columns, double

# The cell side length for each coordinate column, as SQL expressions.
type Sides = Mapping[str, str]


def uniform_sides(columns: Iterable[str], side: float | str) -> Sides:
    """Map all `columns` to the same cell side length."""
    return dict.fromkeys(columns, side if isinstance(side, str) else double(side))


def cell_key(sides: Sides) -> str:
    """Return SQL for the key of the cell that contains a row's coordinates."""
    return _hash_cell(
        sides, (f"floor({column} / {side})" for column, side in sides.items())
    )


def explode_nearby_cells(df: DataFrame, sides: Sides, margins: Sides) -> DataFrame:
    """Explode each row into one row per `cell` within `margins` of its coordinates."""
    indices = []
    for column, side in sides.items():
        low, high = (
            f"floor(({column} {sign} {margins[column]}) / {side})" for sign in "-+"
        )
        indices.append(f"_index{len(indices)}")
        df = derive_columns(df, **{indices[-1]: f"explode(sequence({low}, {high}))"})
    return derive_columns(df, cell=_hash_cell(sides, indices)).drop(*indices)


def _hash_cell(sides: Sides, indices: Iterable[str]) -> str:
    return f"xxhash64({', '.join([*dict.fromkeys(sides.values()), *indices])})"


def sum_of_squares(values: Iterable[str]) -> str:
    """Return SQL for the squared length of a vector with any number of components."""
    return "(" + " + ".join(f"pow({value}, 2)" for value in values) + ")"


@dataclass(frozen=True)
class BoundingBox:
    """An axis-aligned box, stored as SQL expressions for its lower and upper bounds."""

    lows: tuple[str, ...]
    highs: tuple[str, ...]

    @staticmethod
    def aggregates(columns: Iterable[str]) -> list[Column]:
        """Return the min/max aggregates that `BoundingBox.around` reads as a group's bounds."""
        bounds = {"min": "low", "max": "high"}
        return [
            expr(f"{agg}({c}) AS {bound}_{c}")
            for c in columns
            for agg, bound in bounds.items()
        ]

    @classmethod
    def around(cls, columns: Iterable[str], prefix: str = "") -> Self:
        """Build a box from the columns produced by `aggregates`."""
        return cls(*zip(*((f"{prefix}low_{c}", f"{prefix}high_{c}") for c in columns)))

    @classmethod
    def at(cls, columns: Iterable[str], prefix: str = "") -> Self:
        """Build a zero-size box at a single point."""
        point = tuple(prefix + column for column in columns)
        return cls(point, point)

    def nearest_squared(self, other: Self) -> str:
        """Return SQL for the minimum squared distance between points of this box and `other`."""
        bounds = zip(self.lows, self.highs, other.lows, other.highs)
        return sum_of_squares(
            f"greatest({a} - {d}, {c} - {b}, 0)" for a, b, c, d in bounds
        )

    def farthest_squared(self, other: Self) -> str:
        """Return SQL for the maximum squared distance between points of this box and `other`."""
        bounds = zip(self.lows, self.highs, other.lows, other.highs)
        return sum_of_squares(
            f"greatest({b} - {c}, {d} - {a})" for a, b, c, d in bounds
        )

    def dot_range(self, vector: Iterable[str]) -> tuple[str, str]:
        """Return SQL for the min and max dot product of `vector` with a point in the box."""
        terms = [
            f"{v} * {a}, {v} * {b}" for v, a, b in zip(vector, self.lows, self.highs)
        ]
        return tuple(
            " + ".join(f"{func}({t})" for t in terms) for func in ("least", "greatest")
        )
