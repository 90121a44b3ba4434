"""Test the astronomy formulas against published worked examples and basic geometry."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import sphere
from zenithal.functions.astrometry import AT
from zenithal.functions.earth import PRECESSION, SIDEREAL_TIME, to_celestial
from zenithal.functions.formulas import derive_columns, double
from zenithal.functions.projection import chart_axes, chart_position
from zenithal.functions.vectors import Vector
from zenithal.plans import frames, layers, solar_system
from zenithal.plans.boundaries import ring_points, ring_sides
from zenithal.plans.overlay import overlay_on_standard
from zenithal.plans.ring_index import RingIndex
from zenithal.plans.stars import clean_stars
from zenithal.sources.schemas import BOUNDARY_POINTS, EPHEMERIS

J2000_JULIAN_DAY = 2451545.0


def evaluate(spark, **formulas):
    return derive_columns(spark.range(1), **formulas).first()


def project(spark, centre: tuple, points: list[tuple]) -> list[tuple]:
    df = spark.createDataFrame(
        [tuple(map(float, p)) for p in points], "ra DOUBLE, dec DOUBLE"
    )
    ra, dec = map(double, centre)
    projected = derive_columns(
        df,
        **Vector.towards("ra", "dec").columns("at"),
        **Vector.towards(ra, dec).columns("centre"),
        **chart_axes(ra, dec),
        **chart_position(AT),
    )
    return [(row.x, row.y) for row in projected.collect()]


def test_sidereal_time_and_nutation_match_meeus_examples_12a_and_22a(spark):
    day = double(2446895.5 - J2000_JULIAN_DAY)
    row = evaluate(spark, d_ut1=day, d_tt=day, **SIDEREAL_TIME)
    assert row.gast * 240 == pytest.approx(13 * 3600 + 10 * 60 + 46.1351, abs=0.01)
    assert row.dpsi == pytest.approx(-3.788, abs=0.5)
    assert row.deps == pytest.approx(9.443, abs=0.1)


def test_inverse_precession_matches_meeus_example_21b(spark):
    sky = Vector.named("sky")
    row = evaluate(
        spark,
        centuries=double((2462088.69 - J2000_JULIAN_DAY) / 36525),
        **dict.fromkeys(["gast", "dpsi", "deps", "eps"], "0D"),
        **PRECESSION,
        **to_celestial(Vector.towards("41.547214D", "49.348483D"), "sky"),
        ra=sky.longitude(),
        dec=sky.latitude(),
    )
    assert (row.ra, row.dec) == pytest.approx((41.054063, 49.227750), abs=0.2 / 3600)


def test_projection_maps_north_up_east_left_and_nadir_to_null(spark):
    expected = {
        (0, 0): (0, 0),
        (90, 0): (-1, 0),
        (270, 0): (1, 0),
        (0, 90): (0, 1),
        (0, -60): (0, -math.sqrt(1 / 3)),
        (120, 0): (-math.sqrt(3), 0),
        (180, 0): (None, None),
    }
    assert project(spark, (0, 0), list(expected)) == [
        pytest.approx(p) for p in expected.values()
    ]


ANGLES = st.tuples(st.floats(0, 360), st.floats(-90, 90))


@settings(max_examples=8, deadline=None, database=None)
@given(centre=ANGLES, points=st.lists(ANGLES, min_size=20, max_size=40))
def test_projected_radius_is_tangent_of_half_angular_separation(spark, centre, points):
    for point, (x, y) in zip(points, project(spark, centre, points)):
        angle = sphere.degrees_between(
            sphere.direction(*centre), sphere.direction(*point)
        )
        if angle < 179:
            assert math.hypot(x, y) == pytest.approx(
                math.tan(math.radians(angle / 2)), abs=1e-8
            )


@pytest.mark.parametrize(
    "obs_time", ["'2023-06-04T02:00:00'", f"TIMESTAMP_NTZ '{datetime(2023, 6, 4, 2)}'"]
)
def test_projected_stars_match_known_chart_positions(spark, obs_time):
    catalog = spark.createDataFrame(
        [
            (1, 1.0, 0.0, 0.0, 0.0, 240.0, -20.0),
            (2, 9.5, 550.0, -800.0, 10300.0, 270.0, 5.0),
            (3, 0.0, 750.0, -3700.0, 500.0, 220.0, -60.0),
            (4, None, -2.0, -40.0, -30.0, 200.0, -10.0),
            (5, -1.4, 380.0, -550.0, -1200.0, 100.0, -15.0),
            (6, 5.0, None, None, None, 240.0, -20.0),
            (7, 6.0, 10.0, 1.0, 1.0, None, 30.0),
        ],
        ["hip", "vmag", "plx", "pm_ra", "pm_de", "ra_icrs", "de_icrs"],
    )
    ephemeris = spark.createDataFrame(
        [("earth", day, -0.298, -0.890, -0.386) for day in (8554, 8555)],
        ["body", "day_no", "x_au", "y_au", "z_au"],
    )
    observation = derive_columns(
        spark.range(1),
        obs_time=obs_time,
        latitude="-21.232989D",
        longitude="-44.998945D",
    )
    chart = frames.build_chart_frames(
        frames.filter_accepted(frames.validate_instants(observation, ephemeris)), "id"
    )
    points = layers.project_stars(clean_stars(catalog), chart, "id").collect()
    assert {row.hip: pytest.approx((row.x, row.y), abs=2e-6) for row in points} == {
        1: (-0.025241, 0.008764),
        2: (-0.311069, 0.218860),
        3: (0.083153, -0.362324),
        4: (0.329193, 0.067028),
        5: (1.518509, -1.139453),
        6: (-0.025241, 0.008764),
    }


def test_finds_lunar_conjunctions_between_daily_samples(spark):
    moon = {0: sphere.direction(0, 0), 1: sphere.direction(13, 0)}
    samples = [
        ("moon", day, *(0.0026 * direction).tolist()) for day, direction in moon.items()
    ]
    samples += [("earth", day, 0.0, 0.0, 0.0) for day in moon]
    positions = [
        (1, 8.0, 0.2),
        (2, 4.0, -0.1),
        (3, 6.5, 0.26),
        (4, 13.2, 0.0),
        (5, 13.3, 0.0),
    ]
    stars = spark.createDataFrame(
        [(hip, 1.0, ra / 15, dec) for hip, ra, dec in positions],
        ["hip", "magnitude", "ra_hours", "dec_degrees"],
    )
    actual = solar_system.find_conjunctions(
        stars, spark.createDataFrame(samples, EPHEMERIS.schema)
    )
    assert {row.hip: row[3:] for row in actual.collect()} == {
        1: (1, date(2000, 1, 2), pytest.approx(0.2)),
        2: (1, date(2000, 1, 1), pytest.approx(0.1)),
        4: (2, date(2000, 1, 2), pytest.approx(0.2)),
    }


def test_overlay_areas_for_rings_with_vertices_on_pole_and_equator(spark):
    def make_polar_triangle(west: float, east: float) -> list[tuple]:
        return [(0.0, 90.0), (west, 0.0), (east, 0.0)]

    rings = {
        (1, "EAST"): make_polar_triangle(0.0, 90.0),
        (1, "WEST"): make_polar_triangle(360.0, 270.0),
        (1, "FAR"): make_polar_triangle(90.0, 260.0),
        (2, "SEAM"): make_polar_triangle(340.0, 30.0),
        (2, "SAME"): make_polar_triangle(0.0, 90.0)[::-1],
        (3, "WIDE"): make_polar_triangle(100.0, 275.0),
    }
    points = [
        (*key, "O", *point) for key, vertices in rings.items() for point in vertices
    ]
    raw = spark.createDataFrame(
        [(n, *p) for n, p in enumerate(points)], BOUNDARY_POINTS.schema
    )
    cultures = spark.createDataFrame(
        [(1, True), (2, False)], ["culture_id", "is_standard"]
    )
    overlaps = overlay_on_standard(
        RingIndex(ring_sides(ring_points(raw))), cultures
    ).collect()
    # A pole-to-equator triangle one degree wide covers 180 / pi square degrees.
    widths = {(row[1], row[3]): math.radians(row.shared_sq_degrees) for row in overlaps}
    assert widths == pytest.approx(
        {
            ("SEAM", "EAST"): 30,
            ("SEAM", "WEST"): 20,
            ("SAME", "EAST"): 90,
            ("WIDE", "FAR"): 160,
            ("WIDE", "WEST"): 5,
        }
    )
