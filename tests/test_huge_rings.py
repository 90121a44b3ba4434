"""Test skew handling for boundaries where one ring contains half of all points."""

import math
import re
from collections import Counter
from pathlib import Path

import pytest

from tests.comparing import plan_of
from zenithal.jobs.catalog import load_catalog
from zenithal.jobs.plot import plot_sheets
from zenithal.operators import joins
from zenithal.plans import shapes
from zenithal.plans.boundaries import boundary_table, ring_points, ring_sides
from zenithal.plans.ring_index import RingIndex
from zenithal.workspace import stage

SIZES = {"BIG": 300, **{f"R{number:02}": 5 for number in range(60)}}


@pytest.fixture(scope="module")
def circles(spark):
    points = [
        (name, 2 * math.pi * n / size)
        for name, size in SIZES.items()
        for n in range(size)
    ]
    rows = [
        (src_pos, 1, name, "O", 100 + 9 * math.cos(angle), 9 * math.sin(angle))
        for src_pos, (name, angle) in enumerate(points)
    ]
    columns = ["src_pos", "culture_id", "cst", "point_type", "ra_icrs", "de_icrs"]
    return stage(spark.createDataFrame(rows, columns))


@pytest.fixture(autouse=True)
def short_lanes(monkeypatch, nothing_fits_a_broadcast):
    monkeypatch.setattr(joins, "LANE_ROWS", 10)


def test_large_ring_is_numbered_across_multiple_partitions(circles):
    table = boundary_table(circles).select("id", "iau_abbreviation", "vertex_order")
    rows = sorted(table.selectExpr("*", "spark_partition_id() AS task").collect())
    expected = [
        (name, order) for name, size in SIZES.items() for order in range(size + 1)
    ]
    assert [row[:3] for row in rows] == [
        (n, *vertex) for n, vertex in enumerate(expected)
    ]
    assert len({row.task for row in rows if row.iau_abbreviation == "BIG"}) > 1


def test_salting_is_skipped_when_all_rings_are_small(circles):
    assert "_lane" in plan_of(boundary_table(circles))
    assert "_lane" not in plan_of(boundary_table(circles.filter("cst != 'BIG'")))


def test_large_ring_self_intersection_is_counted_once(circles):
    swapped_points = circles.replace({100: 101, 101: 100}, subset="src_pos")
    rings = RingIndex(ring_sides(ring_points(swapped_points))).validity().collect()
    assert Counter((row.n_vertices, row.n_crossings) for row in rings) == {
        (301, 1): 1,
        (6, 0): 60,
    }


def test_sheets_are_unchanged_when_rings_are_rendered_in_chunks(
    spark, sky, stored, tmp_path, monkeypatch
):
    def render_boundaries(output_dir: Path) -> dict[str, list[str]]:
        plot_sheets(sky.observations, load_catalog(spark, *stored), str(output_dir))
        sheets = output_dir.glob("files/*.svg")
        return {
            s.name: re.findall('<path class="boundary".*?>', s.read_text())
            for s in sheets
        }

    unchunked = render_boundaries(tmp_path / "whole")
    assert any(unchunked.values())
    monkeypatch.setattr(shapes, "MOST_RING_VERTICES", 3)
    monkeypatch.setattr(shapes, "PIECE_VERTICES", 3)
    assert render_boundaries(tmp_path / "pieces") == unchunked
