"""Test each pipeline step against hand-computed results on a small synthetic dataset."""

import math
from datetime import datetime

import numpy as np
import pytest

from tests.brute_force import sphere, wkb
from tests.comparing import assert_same_rows, run_queries, selected_names
from tests.odd_sky import START, document, make_culture_entry, write_table
from zenithal.jobs.catalog import build_catalog
from zenithal.queries import all_queries, catalog_steps
from zenithal.queries.sky import SkyDataset
from zenithal.sources import schemas

WIDE = 2**31

STARS = [
    (1, 1.0, 0.0, 0.0, 0.0, 240.0, -20.0),
    (2, 9.5, 550.0, -800.0, 10300.0, 270.0, 5.0),
    (3, math.inf, None, None, None, 360.0, None),
]
POINTS = [
    (0, 1, "BBB", "O", 240.0, -20.0),
    (2, 1, "AAA", "O", 360.0, 0.0),
    (3, 1, "BBB", "I", 240.0, -25.0),
    (5, 1, "BBB", "O", 90.0, 90.0),
    (6, 1, "BBB", "O", None, 10.0),
    (9, 1, "BBB", "O", 30.0, -90.0),
]
CULTURE = document(
    make_culture_entry("Bbb", "Bow", [["thin", 2, WIDE, 1], [], [1, 2]]),
    make_culture_entry("Aaa", "Arrow", [[3, 4.0, 1]]),
)
TIME = "2023-06-04T02:00:00"
UTC = datetime(2023, 6, 4, 2)
OBSERVATION = 1, TIME, -21.232989, -44.998945, None
EARTH = [("earth", 8554, -0.3, -0.9, -0.4), ("earth", 8555, -0.29, -0.89, -0.39)]
TABLES = [
    (schemas.STAR_CATALOG, STARS),
    (schemas.BOUNDARY_POINTS, POINTS),
    (schemas.SKY_CULTURES, [(1, "western", True, CULTURE)]),
    (schemas.EPHEMERIS, [*EARTH, ("sun", 8554, 0.0, 0.0, 0.0)]),
    (schemas.OBSERVATIONS, [(7, *OBSERVATION), (8, 1, TIME, 91.0, 0.0)]),
    (
        schemas.CHART_REQUESTS,
        [(5, None, *OBSERVATION, START, START)] * 2 + [(6, None, 1, "2023-02-30")],
    ),
]

# TIME is 8,554 days and 14 hours after J2000, and Terrestrial Time is 69.184 seconds ahead.
D_UT1 = 8554 + 14 / 24
D_TT = D_UT1 + 69.184 / 86400
GEOCENTRIC = -21.103395
ZENITH = (236.922732, -21.031466)

# A pole projects onto the y axis, at the tangent of half its zenith angle.
STAR_1 = (-0.025241, 0.008764)
STAR_2 = (-0.311069, 0.218860)
NORTH_POLE = 0.0, math.tan(math.radians(90 - ZENITH[1]) / 2)
SOUTH_POLE = 0.0, -math.tan(math.radians(90 + ZENITH[1]) / 2)

BOW = (1, "BBB", "Bow")
ARROW = (1, "AAA", "Arrow")
BBB = [(16.0, -20.0), (6.0, 90.0), (2.0, -90.0), (16.0, -20.0)]
RING_VERTICES = [(*BOW, n, *vertex) for n, vertex in enumerate(BBB)]
RING_VERTICES += [(*ARROW, n, 24.0, 0.0) for n in range(2)]
FIGURE_VERTICES = [
    (*BOW, 0, 2),
    (*BOW, 0, WIDE),
    (*BOW, 0, 1),
    (*BOW, 2, 1),
    (*BOW, 2, 2),
]
FIGURE_VERTICES += [(*ARROW, 0, 3), (*ARROW, 0, 1)]
STORED = {
    1: (0.0, 0.0, 0.0, -20.0, 16.0, 1991.25),
    2: (550.0, -800.0, 10300.0, 5.0, 18.0, 1991.25),
}

EXPECTED = {
    "scan_star_catalog": [(*star, *[None] * 6) for star in STARS],
    "scan_boundary_catalog": POINTS,
    "scan_sky_culture": [(1, 0, "Bbb", "Bow", 3), (1, 1, "Aaa", "Arrow", 1)],
    "scan_ephemeris_body": EARTH,
    "filter_positioned": [
        ("star_catalog", 1, 240.0, -20.0),
        ("star_catalog", 2, 270.0, 5.0),
        *(
            ("boundary_points", point[0], *point[4:])
            for point in POINTS
            if point[0] != 6
        ),
    ],
    "filter_original_vertices": POINTS[:2] + POINTS[3:],
    "normalize_stars": [*STARS[:2], (3, None, None, None, None, 360.0, None)],
    "normalize_boundaries": [
        (0, 1, "BBB", -20.0, 16.0),
        (2, 1, "AAA", 0.0, 24.0),
        (5, 1, "BBB", 90.0, 6.0),
        (9, 1, "BBB", -90.0, 2.0),
    ],
    "ra_to_hours": [(1, 240.0, 16.0), (2, 270.0, 18.0), (3, 360.0, 24.0)],
    "stamp_epoch": [(star[0], *star[5:], 1991.25) for star in STARS],
    "first_ring_vertex": [(1, "BBB", 0, 16.0, -20.0, 4), (1, "AAA", 2, 24.0, 0.0, 2)],
    "close_rings": [
        *((1, "BBB", row_no, n == 3, *BBB[n]) for n, row_no in enumerate([0, 5, 9, 0])),
        *((1, "AAA", 2, is_closing, 24.0, 0.0) for is_closing in (False, True)),
    ],
    "number_ring_vertices": [
        *((1, "BBB", n, row_no) for n, row_no in enumerate([0, 5, 9, 0])),
        *((1, "AAA", n, 2) for n in (0, 1)),
    ],
    "rank_by_first_appearance": [(1, "BBB", 0, 1, 0), (1, "AAA", 2, 2, 4)],
    "extract_figure_labels": [(1, 0, "BBB", "Bow"), (1, 1, "AAA", "Arrow")],
    "flatten_figures": [
        *((1, 0, 0, n, n > 0) for n in range(4)),
        *((1, 0, 2, n, True) for n in range(2)),
        *((1, 1, 0, n, n != 1) for n in range(3)),
    ],
    "filter_integer_tokens": [
        *((1, 0, "BBB", "Bow", 0, n, hip) for n, hip in [(1, 2), (2, WIDE), (3, 1)]),
        *((1, 0, "BBB", "Bow", 2, n, hip) for n, hip in [(0, 1), (1, 2)]),
        *((1, 1, "AAA", "Arrow", 0, n, hip) for n, hip in [(0, 3), (2, 1)]),
    ],
    "assign_dense_ids": [
        *(
            (schemas.BOUNDARIES, n, 1, v[1], v[3], None, None)
            for n, v in enumerate(RING_VERTICES)
        ),
        *(
            (schemas.EDGES, n, 1, v[1], None, *v[3:])
            for n, v in enumerate(FIGURE_VERTICES)
        ),
    ],
    "narrow_keys": [
        *((schemas.BOUNDARIES, n, n % 4, None, None, n, None, False) for n in range(6)),
        (schemas.EDGES, 0, None, 0, 2, 0, 2, False),
        (schemas.EDGES, 1, None, 0, WIDE, 1, None, True),
        (schemas.EDGES, 2, None, 0, 1, 2, 1, False),
        (schemas.EDGES, 3, None, 2, 1, 3, 1, False),
        (schemas.EDGES, 4, None, 2, 2, 4, 2, False),
        (schemas.EDGES, 5, None, 0, 3, 5, 3, False),
        (schemas.EDGES, 6, None, 0, 1, 6, 1, False),
    ],
    "replace_catalog_tables": [
        (schemas.STARS, 2, 2, 1, 2),
        (schemas.BOUNDARIES, 6, 6, 0, 5),
        (schemas.EDGES, 7, 7, 0, 6),
        ("ephemeris", 3, 2, 8554, 8555),
    ],
    "load_catalog_tables": [
        *(
            (schemas.STARS, *star[:2], *STORED[star[0]], *[None] * 6)
            for star in STARS[:2]
        ),
        *(
            (
                schemas.BOUNDARIES,
                *[None] * 5,
                dec,
                ra,
                1991.25,
                n,
                1,
                ring,
                order,
                None,
                None,
            )
            for n, (_, ring, _, order, ra, dec) in enumerate(RING_VERTICES)
        ),
        *(
            (schemas.EDGES, hip, *[None] * 6, 1991.25, n, 1, ring, None, name, segment)
            for n, (_, ring, name, segment, hip) in enumerate(FIGURE_VERTICES)
        ),
    ],
    "parse_observation_time": [(5, TIME, UTC), (6, "2023-02-30", None)],
    "validate_observations": [(7, UTC, None), (8, UTC, "bad_latitude")],
    "to_time_scales": [(5, D_UT1, D_TT), (6, None, None)],
    "lookup_earth_position": [
        (5, 8554, *(coord + 0.01 * (D_TT - 8554) for coord in EARTH[0][2:])),
        (6, None, None, None, None),
    ],
    "pair_observations": [(7, hip, D_TT + 8.75 * 365.25) for hip in (1, 2)],
    "join_figure_stars": [
        (v[4], *STORED[v[4]], *v[:4]) for v in FIGURE_VERTICES if v[4] in STORED
    ],
    "join_boundary_names": RING_VERTICES,
    "assemble_lines": [(*BOW, 0, "[2,1]"), (*BOW, 2, "[1,2]")],
    "assemble_multilines": [(*BOW, "[[2,1],[1,2]]")],
    "assemble_polygons": [(1, "BBB", n, *vertex) for n, vertex in enumerate(BBB)],
    "order_layer_features": [
        *((schemas.STARS, hip, 7, hip, None, None) for hip in (1, 2)),
        *(
            (layer, 1, 7, None, "BBB", "Bow")
            for layer in (schemas.EDGES, schemas.BOUNDARIES)
        ),
    ],
}

# Accurate to six decimal places. Over 32.171 years, star 2's proper motion is 25.737" west and
# 331.362" north, and parallax shifts it 0.162" east and 0.259" north.
EXPECTED_APPROX = {
    "locate_site": [(5, GEOCENTRIC, *sphere.direction(OBSERVATION[3], GEOCENTRIC))],
    "find_zenith": [(5, *sphere.direction(*ZENITH))],
    "propagate_positions": [
        (7, 1, *sphere.direction(240, -20)),
        (
            7,
            2,
            *sphere.direction(
                270 - 25.575 / 3600 / math.cos(math.radians(5)), 5.092117
            ),
        ),
    ],
    "project_stereographic": [
        (7, 0, *STAR_1),
        (7, 2, *sphere.project(sphere.direction(0, 0), *ZENITH)),
        (7, 5, *NORTH_POLE),
        (7, 9, *SOUTH_POLE),
    ],
}
GEOMETRIES = [
    (wkb.POINT, [STAR_1]),
    (wkb.POINT, [STAR_2]),
    (wkb.POLYGON, [STAR_1, NORTH_POLE, SOUTH_POLE, STAR_1]),
    (wkb.MULTI_LINE, [STAR_2, STAR_1, STAR_1, STAR_2]),
]
EXPECTED_GEOMETRIES = {
    "make_points": GEOMETRIES[:2],
    "encode_layer_geometry": GEOMETRIES,
    "write_layers": GEOMETRIES,
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tiny-sky")
    for source, rows in TABLES:
        write_table(data_dir, source, [dict(zip(source.columns, row)) for row in rows])
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tiny_dir, request):
    return run_queries(spark, tiny_dir, selected_names(request))


@pytest.mark.parametrize("name", EXPECTED)
def test_step_returns_expected_rows(name, results):
    assert_same_rows(results[name].result(), EXPECTED[name], tolerance=1e-12)


@pytest.mark.parametrize("name", EXPECTED_APPROX)
def test_step_returns_expected_directions_and_positions(name, results):
    assert_same_rows(results[name].result(), EXPECTED_APPROX[name], tolerance=2e-6)


@pytest.mark.parametrize("name", EXPECTED_GEOMETRIES)
def test_step_encodes_expected_geometries(name, results):
    rows = sorted(
        results[name].result(), key=lambda row: (not row.hip, row.hip, row[0])
    )
    for row, (expected_type, expected_points) in zip(
        rows, EXPECTED_GEOMETRIES[name], strict=True
    ):
        actual_type, actual_points = wkb.decode(bytes.fromhex(row.wkb_hex))
        assert actual_type == expected_type
        assert np.reshape(actual_points, (-1, 2)) == pytest.approx(
            np.array(expected_points), abs=2e-6
        )


def test_every_step_has_expected_results():
    steps = {
        name
        for name, query in all_queries().items()
        if query.__module__.endswith("_steps")
    }
    assert steps == {*EXPECTED, *EXPECTED_APPROX, *EXPECTED_GEOMETRIES}


def test_narrow_keys_raises_on_overflow_in_strict_mode(spark, tiny_dir):
    with pytest.raises(Exception, match=f"hip {WIDE} does not fit"):
        catalog_steps.narrow_keys(spark, tiny_dir, strict=True).collect()


def test_rebuild_from_different_sources_overwrites_existing_tables(
    spark, sky, tiny_dir, tmp_path
):
    build_catalog(spark, sky.catalog_sources(), str(tmp_path), f"{tmp_path}/first")
    tiny_sources = SkyDataset(spark, tiny_dir).catalog_sources()
    rebuilt = build_catalog(spark, tiny_sources, str(tmp_path), f"{tmp_path}/second")
    assert_same_rows(rebuilt.summary().collect(), EXPECTED["replace_catalog_tables"])
