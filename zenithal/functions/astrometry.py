"""Geocentric star positions, corrected for proper motion, parallax and light time.

The model follows ESA SP-1200, volume 1, section 1.2, without radial velocity.
"""

import math

from zenithal.functions.formulas import double
from zenithal.functions.vectors import Vector, component_names

RADIANS_PER_MAS = double(math.radians(1 / 3_600_000))
LIGHT_AU_PER_DAY = "173.1446326742D"
DAYS_PER_YEAR = "365.25D"
# Fallback for a null, zero or negative parallax: treat the star as very distant.
DISTANT_PARALLAX_MAS = "1e-6"

AT = Vector.named("at")
MOTION = Vector.named("motion")
EARTH = Vector.named("earth")
SPEED, EARTH_AU = MOTION.length(), EARTH.length()

# The unit direction vector `at`, derived from `ra_hours` and `dec_degrees`.
CATALOG_DIRECTION = Vector.towards("ra_hours * 15", "dec_degrees").columns("at")

_EAST = Vector.east_at("ra_hours * 15")
_NORTH = Vector.north_at("ra_hours * 15", "dec_degrees")
_YEARLY_MOTION = (
    _EAST * "coalesce(ra_mas_per_year, 0)" + _NORTH * "coalesce(dec_mas_per_year, 0)"
)

# Columns needed to propagate a star's position to any time. Trigonometry is precomputed once per
# star, so each chart needs only arithmetic. Deriving `at` from the cross product of east and north
# preserves the right ascension of a star at a pole with no proper motion.
STAR_STATE = {
    **_EAST.cross(_NORTH).columns("at"),
    **(_YEARLY_MOTION * RADIANS_PER_MAS).columns("motion"),
    "parallax": f"IF(parallax_mas > 0, parallax_mas, {DISTANT_PARALLAX_MAS}) * {RADIANS_PER_MAS}",
    "epoch_day": f"(epoch_year - 2000) * {DAYS_PER_YEAR}",
}

# Time-dependent columns required by the expressions below.
INSTANT_COLUMNS = ["d_tt", *component_names("earth")]


def years_since_epoch(prefix: str = "") -> str:
    """Return SQL for the years since the star's epoch, with barycentric light-time correction.

    `prefix` qualifies the STAR_STATE columns, e.g. "vertex." for the fields of a struct.
    """
    light_days = f"{Vector.named(f'{prefix}at').dot(EARTH)} / {LIGHT_AU_PER_DAY}"
    return f"((d_tt - {prefix}epoch_day + {light_days}) / {DAYS_PER_YEAR})"


def line_of_sight(years: str, prefix: str = "") -> Vector:
    """Return the geocentric direction vector to the star, of approximately unit length."""
    propagated = Vector.named(f"{prefix}at") + Vector.named(f"{prefix}motion") * years
    return propagated - EARTH * f"{prefix}parallax"


def max_drift(
    days: str, earth_au: str = EARTH_AU, speed: str = SPEED, parallax: str = "parallax"
) -> str:
    """Return SQL bounding the deviation of `line_of_sight` from `at` within `days` of the epoch."""
    years = f"({days} + {earth_au} / {LIGHT_AU_PER_DAY}) / {DAYS_PER_YEAR}"
    return f"({speed} * {years} + {parallax} * {earth_au})"
