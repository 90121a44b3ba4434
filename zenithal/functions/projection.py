"""Stereographic projection: zenith at the origin, north up, east left, horizon at radius 1."""

from zenithal.functions.formulas import clamp
from zenithal.functions.vectors import Vector, component_names

CENTRE = Vector.named("centre")
EAST = Vector.named("east")
NORTH = Vector.named("north")
AXIS_COLUMNS = [
    *component_names("centre"),
    *component_names("east"),
    *component_names("north"),
]


def chart_axes(ra_degrees: str, dec_degrees: str) -> dict[str, str]:
    """Return the `east` and `north` basis vectors of a chart centred on the given coordinates."""
    return {
        **Vector.east_at(ra_degrees).columns("east"),
        **Vector.north_at(ra_degrees, dec_degrees).columns("north"),
    }


def chart_position(direction: Vector, length: str = "1") -> dict[str, str]:
    """Project a vector of the given length to `x` and `y`; null at the centre's antipode."""
    divisor = f"greatest({length} + {direction.dot(CENTRE)}, 0)"
    return {
        "x": f"try_divide(-{direction.dot(EAST)}, {divisor})",
        "y": f"try_divide({direction.dot(NORTH)}, {divisor})",
    }


def above_horizon(qualifier: str = "") -> str:
    """Return a predicate for `x` and `y` within the horizon. `qualifier` is a prefix like "p."."""
    return f"({qualifier}x * {qualifier}x + {qualifier}y * {qualifier}y <= 1)"


def chart_cell(cells_per_side: int) -> tuple[str, str]:
    """Return the column and row of `x` and `y` in a square grid, indexed from the top left."""
    return tuple(
        f"int({clamp(f'floor({cells_per_side} * ({offset}) / 2)', 0, cells_per_side - 1)})"
        for offset in ("x + 1", "1 - y")
    )
