"""Compare constellation grid map lookups with brute-force point-in-polygon tests."""

from itertools import pairwise

import numpy as np
import pytest

from tests.brute_force import sphere
from tests.comparing import NO_BROADCASTS, plan_of, settings_of
from zenithal.functions.formulas import derive_columns
from zenithal.functions.squares import N_CELLS
from zenithal.jobs import locate as job
from zenithal.jobs.catalog import store_boundaries
from zenithal.plans import constellation_map
from zenithal.plans.boundaries import ring_points, ring_sides
from zenithal.plans.constellation_map import locate, build_map_runs
from zenithal.plans.ring_index import RingIndex
from zenithal.sources.readers import SourceError
from zenithal.workspace import stage

ANCHOR_MERIDIAN = (300 + 0.4142136) * 2 / 3

OUTLINES = {
    "BOW": [(100, 0), (120, 20), (120, 0), (100, 20)],
    "EAST": [(11, -10), (31, -10), (31, 10), (11, 10)],
    "INNER": [(15, -2), (15, 2), (19, 2), (19, -2)],
    "POLE": [(0, 80), (90, 89.9), (180, 80), (270, 85)],
    "SEAM": [(350, -10), (11, -10), (11, 10), (350, 10), (350, 10)],
    "SOUTH": [(40, -70), (0, -90), (77, -90), (80, -70)],
    "SPECK": [(50.1, 5.1), (50.1001, 5.1), (50.1, 5.1001)],
    "SPIKE": [(140, 30), (150, 30), (160, 50), (150, 30), (145, 40)],
}


def boundary_points(spark, outlines: dict):
    vertices = [
        (name, *map(float, vertex))
        for name, ring in outlines.items()
        for vertex in ring
    ]
    rows = [(src_pos, 1, "O", *vertex) for src_pos, vertex in enumerate(vertices)]
    columns = ["src_pos", "culture_id", "point_type", "cst", "ra_icrs", "de_icrs"]
    return spark.createDataFrame(rows, columns)


def build_ring_index(spark, outlines: dict) -> RingIndex:
    return RingIndex(ring_sides(ring_points(boundary_points(spark, outlines))))


def make_points_and_expected(spark, outlines: dict):
    """Return points sampled across the sky and near every side and vertex, with expected rows."""
    rng = np.random.default_rng(1)
    rings = {
        name: sphere.direction(*np.array([*r, r[0]], float).T)
        for name, r in outlines.items()
    }
    samples = [rng.normal(size=(3000, 3))]
    for start, end in (side for ring in rings.values() for side in pairwise(ring)):
        fractions = rng.uniform(-0.3, 1, (150, 1)).clip(0)
        offsets = rng.normal(size=(150, 3)) * rng.choice([1e-2, 1e-4, 1e-6], (150, 1))
        samples.append(start * (1 - fractions) + end * fractions + offsets)
    vectors = sphere.unit(np.concatenate(samples))
    inside = {name: sphere.contains(ring, vectors) for name, ring in rings.items()}
    matches = [[name for name in rings if inside[name][n]] for n in range(len(vectors))]
    rows = [(1, n, *vector) for n, vector in enumerate(vectors.tolist())] + [
        (2, 0, 1.0, 0.0, 0.0)
    ]
    points = stage(
        spark.createDataFrame(rows, ["culture_id", "hip", "at_x", "at_y", "at_z"])
    )
    expected = [
        (1, n, min(names, default=None), len(names)) for n, names in enumerate(matches)
    ]
    return points, [*expected, (2, 0, None, 0)]


def test_map_locates_points_in_one_scan_without_ring_index(spark):
    runs = stage(build_map_runs(build_ring_index(spark, OUTLINES)))
    n_runs, n_cells = runs.selectExpr(
        "count(*)", "sum(last_column - column + 1)"
    ).first()
    assert n_cells == N_CELLS > 20 * n_runs

    points, expected = make_points_and_expected(spark, OUTLINES)
    located = locate(runs, points, "hip", lambda: pytest.fail("No square is crowded."))
    plan = plan_of(located)
    assert "hashpartitioning" not in plan and "Union" not in plan
    assert {row[2] for row in expected} == {None, *OUTLINES} - {"INNER"}
    assert sorted(located.collect()) == expected


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS], ids=["broadcast", "salted"])
def test_dense_cells_and_anchors_on_boundary_fall_back_to_ring_index(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(constellation_map, "MOST_SIDES", 1)
    outlines = OUTLINES | {
        "ON": [(ANCHOR_MERIDIAN, -40), (ANCHOR_MERIDIAN, -20), (215, -30)]
    }
    points, expected = make_points_and_expected(spark, outlines)
    with settings_of(spark, settings):
        index = build_ring_index(spark, outlines)
        runs = stage(build_map_runs(index))
        assert runs.filter("band = 90 AND column = 300").first().is_crowded
        assert runs.selectExpr("max(array_size(sides))").first()[0] == 1
        assert sorted(locate(runs, points, "hip", lambda: index).collect()) == expected


def test_stored_map_is_reused_until_boundaries_change(spark, tmp_path, monkeypatch):
    catalog_dir = str(tmp_path / "catalog")
    stars = derive_columns(
        spark.range(2).toDF("hip"), ra_hours="double(hip)", dec_degrees="5D"
    )

    def get_constellations(culture_id: int = 1) -> list:
        located = job.locate_stars(
            spark, catalog_dir, culture_id, str(tmp_path / "located"), stars
        )
        return [row.iau_abbreviation for row in located.orderBy("hip").collect()]

    with pytest.raises(SourceError, match="build the catalogue first"):
        get_constellations()
    store_boundaries(boundary_points(spark, OUTLINES), catalog_dir)
    assert get_constellations() == ["SEAM", "EAST"]
    with monkeypatch.context() as patch:
        patch.setattr(
            job, "RingIndex", lambda _: pytest.fail("The stored map will do.")
        )
        assert get_constellations() == ["SEAM", "EAST"]
    store_boundaries(boundary_points(spark, {"NEW": OUTLINES["EAST"]}), catalog_dir)
    assert get_constellations() == [None, "NEW"]
    with pytest.raises(SourceError, match="Culture 2 has no boundaries"):
        get_constellations(2)
