"""Earth orientation expressions for computing an observer's zenith at a given time.

Sidereal time and precession follow Capitaine, Wallace & Chapront (2003); nutation is the short
series in Meeus, Astronomical Algorithms, chapter 22.
"""

from zenithal.functions.vectors import Vector

WGS84_FLATTENING = "(1 / 298.257223563D)"

# From `d_ut1` and `d_tt`: nutation and obliquity in arcseconds, apparent sidereal time in degrees.
SIDEREAL_TIME = {
    "centuries": "d_tt / 36525",
    "moon_node": "radians(125.04452D - 1934.136261D * centuries)",
    "twice_sun": "2 * radians(280.4665D + 36000.7698D * centuries)",
    "twice_moon": "2 * radians(218.3165D + 481267.8813D * centuries)",
    "dpsi": """-17.20D * sin(moon_node) - 1.32D * sin(twice_sun)
               - 0.23D * sin(twice_moon) + 0.21D * sin(2 * moon_node)""",
    "deps": """9.20D * cos(moon_node) + 0.57D * cos(twice_sun)
               + 0.10D * cos(twice_moon) - 0.09D * cos(2 * moon_node)""",
    "eps": "84381.406D - 46.836769D * centuries",
    "gast": """pmod(360 * (0.7790572732640D + 1.00273781191135448D * d_ut1)
                    + (0.014506D + 4612.156534D * centuries + 1.3915817D * pow(centuries, 2)
                       + dpsi * cos(radians(eps / 3600))) / 3600, 360)""",
}

# The three precession angles in arcseconds.
PRECESSION = {
    "precession_zeta": """2.650545D + 2306.083227D * centuries
                          + 0.2988499D * pow(centuries, 2) + 0.01801828D * pow(centuries, 3)""",
    "precession_z": """-2.650545D + 2306.077181D * centuries
                       + 1.0927348D * pow(centuries, 2) + 0.01826837D * pow(centuries, 3)""",
    "precession_theta": """2004.191903D * centuries
                           - 0.4294934D * pow(centuries, 2) - 0.04182264D * pow(centuries, 3)""",
}

# Earth-fixed to celestial frame: invert Earth rotation, nutation and precession, in that order.
EARTH_TO_SKY_DEGREES = [
    ("z", "-gast"),
    ("x", "(eps + deps) / 3600"),
    ("z", "dpsi / 3600"),
    ("x", "-eps / 3600"),
    ("z", "precession_z / 3600"),
    ("y", "-precession_theta / 3600"),
    ("z", "precession_zeta / 3600"),
]


def site_direction(latitude: str, longitude: str) -> dict[str, str]:
    """Return SQL for a WGS84 location's `geocentric_latitude` and Earth-fixed unit vector `site`."""
    scaled_sin_lat = f"pow(1 - {WGS84_FLATTENING}, 2) * sin(radians({latitude}))"
    return {
        "geocentric_latitude": f"degrees(atan2({scaled_sin_lat}, cos(radians({latitude}))))",
        **Vector.towards(longitude, "geocentric_latitude").columns("site"),
    }


def to_celestial(earth_fixed: Vector, name: str) -> dict[str, str]:
    """Return column expressions that rotate an Earth-fixed vector into the celestial vector `name`.

    Requires the SIDEREAL_TIME and PRECESSION columns. Each of the seven rotations gets its own
    columns, since nesting them would double the expression size at every step.
    """
    exprs, vector = {}, earth_fixed
    for step, (axis, degrees) in enumerate(EARTH_TO_SKY_DEGREES, start=1):
        prefix = name if step == len(EARTH_TO_SKY_DEGREES) else f"{name}_turn{step}"
        exprs |= vector.turned(axis, f"radians({degrees})").columns(prefix)
        vector = Vector.named(prefix)
    return exprs
