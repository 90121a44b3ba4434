"""Tests for invalid geometries, WKB round trips and layer query plans."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import exact, sphere
from tests.brute_force.wkb import MULTI_LINE, MULTI_POLYGON, POINT, POLYGON, decode
from tests.comparing import assert_same_rows, plan_of
from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.functions.hemisphere import cut_at_horizon
from zenithal.functions.projection import chart_axes
from zenithal.functions.vectors import Vector
from zenithal.operators import joins
from zenithal.plans import clipping, figures, layers, shapes
from zenithal.plans.stars import clean_stars
from zenithal.sources.schemas import STARS
from zenithal.workspace import stage


@pytest.fixture(scope="module")
def chart_over_the_seam(spark):
    """Return a chart frame centred on (0, 0), so that (180, 0) is exactly at the nadir."""
    return select_columns(
        spark.range(1),
        obs_id="1L",
        culture_id="1L",
        **dict.fromkeys(["d_tt", "earth_x", "earth_y", "earth_z"], "0D"),
        **Vector.towards("0D", "0D").columns("centre"),
        **chart_axes("0D", "0D"),
    )


@pytest.fixture(scope="module")
def stars(spark):
    df = spark.createDataFrame(
        [(1, 10.0), (2, 20.0), (3, 180.0)], "hip BIGINT, ra_icrs DOUBLE"
    )
    defaults = dict.fromkeys(["vmag", "plx", "pm_ra", "pm_de", "de_icrs"], "0D")
    return clean_stars(derive_columns(df, **defaults))


def make_edges_df(spark, lines_by_figure: dict[str, list[list[int]]]):
    vertices = [
        (1, name, name, segment, hip)
        for name, lines in lines_by_figure.items()
        for segment, line in enumerate(lines)
        for hip in line
    ]
    columns = ["id", "culture_id", "iau_abbreviation", "iau_name", "segment", "hip"]
    return spark.createDataFrame(
        [(n, *vertex) for n, vertex in enumerate(vertices)], columns
    )


def make_rings_df(spark, rings: dict[str, list[tuple]]):
    vertices = [
        (1, name, order, ra / 15, float(dec))
        for name, points in rings.items()
        for order, (ra, dec) in enumerate([*points, points[0]])
    ]
    columns = [
        "culture_id",
        "iau_abbreviation",
        "vertex_order",
        "ra_hours",
        "dec_degrees",
    ]
    return spark.createDataFrame(vertices, columns)


def test_star_at_nadir_is_kept_with_null_geometry(stars, chart_over_the_seam):
    points_df = layers.project_stars(stars, chart_over_the_seam, "obs_id")
    encoded_df = layers.encode_features(STARS, points_df)
    assert {row.hip for row in encoded_df.collect() if row.wkb is None} == {3}
    summary = layers.summarise_layers({STARS: encoded_df}, "obs_id").first()
    assert (summary.n_features, summary.n_points, summary.wkb_bytes) == (3, 2, 42)


def test_line_through_nadir_is_dropped(spark, stars, chart_over_the_seam):
    edges_df = make_edges_df(spark, {"PART": [[1, 3], [2, 1]], "NONE": [[2, 3]]})
    lookup = layers.figure_lookup(shapes.build_figure_shapes(edges_df, stars))
    vertices_df = layers.project_line_vertices(
        layers.build_figure_lines(lookup, chart_over_the_seam, "obs_id")
    )
    actual = sorted(
        vertices_df.select("iau_name", "line_pos", "vertex_pos", "hip").collect()
    )
    assert actual == [("PART", 0, 0, 2), ("PART", 0, 1, 1)]


def test_ring_with_vertex_at_nadir_is_dropped(spark, chart_over_the_seam):
    outlines = {
        "AT": [(180, 0), (170, 9), (190, 9)],
        "AROUND": [(180, -9), (170, 9), (190, 9)],
    }
    edges_df = make_edges_df(spark, dict.fromkeys(outlines, [[1]]))
    lookup = layers.build_ring_lookup(
        shapes.build_ring_shapes(make_rings_df(spark, outlines), edges_df)
    )
    polygons_df = layers.build_boundary_polygons(lookup, chart_over_the_seam, "obs_id")
    assert [row.iau_name for row in polygons_df.collect()] == ["AROUND"]


def test_chunked_ring_has_no_size_limit_and_is_dropped_entirely_at_nadir(
    spark, chart_over_the_seam, monkeypatch
):
    monkeypatch.setattr(shapes, "MOST_RING_VERTICES", 3)
    monkeypatch.setattr(shapes, "PIECE_VERTICES", 2)
    outlines = {
        "AT": [(170, 9), (180, 0), (190, 9)],
        "AROUND": [(180, -9), (170, 9), (190, 9)],
    }
    edges_df = make_edges_df(spark, dict.fromkeys(outlines, [[1]]))
    chunks_df = shapes.build_ring_chunks(
        derive_columns(make_rings_df(spark, outlines), n_vertices="4"), edges_df
    )
    vertices_df = layers.project_boundary_vertices(
        layers.build_ring_lookup(chunks_df), chart_over_the_seam, "obs_id"
    )
    assert sorted(vertices_df["iau_name", "vertex_order"].collect()) == [
        ("AROUND", n) for n in range(4)
    ]
    lookup = layers.build_ring_lookup(
        shapes.build_ring_chunks(make_rings_df(spark, outlines), edges_df)
    )
    (polygon,) = layers.encoded_boundaries(
        lookup, chart_over_the_seam, "obs_id"
    ).collect()
    points = [(row.x, row.y) for row in vertices_df.orderBy("vertex_order").collect()]
    assert decode(polygon.wkb) == (POLYGON, [points])


def test_shapes_with_too_few_points_are_dropped_or_raise_in_strict_mode(spark, stars):
    edges_df = make_edges_df(spark, {"A": [[1, 99]]})
    rings_df = make_rings_df(spark, {"A": [(1, 1), (2, 2)]})
    assert shapes.build_figure_shapes(edges_df, stars).isEmpty()
    assert shapes.build_ring_shapes(rings_df, edges_df).isEmpty()
    with pytest.raises(Exception, match="Too few points in a line of A"):
        shapes.build_figure_shapes(edges_df, stars, strict=True).collect()
    with pytest.raises(Exception, match="Too few points in a ring of A"):
        shapes.build_ring_shapes(rings_df, edges_df, strict=True).collect()
    with pytest.raises(Exception, match="Too few points in a ring of A"):
        shapes.build_ring_chunks(rings_df, edges_df, strict=True).collect()


def test_ring_exceeding_vertex_limit_raises(spark, monkeypatch):
    monkeypatch.setattr(shapes, "MOST_RING_VERTICES", 3)
    with pytest.raises(Exception, match="Too many points"):
        shapes.polygons(
            make_rings_df(spark, {"A": [(1, 1), (2, 2), (3, 1)]}), "ra_hours"
        ).collect()


def test_ring_vertices_can_be_repeated_per_figure_vertex(spark):
    edges_df = make_edges_df(spark, {"A": [[1, 99, 3], [3, 4, 1, 3]]})
    rings_df = make_rings_df(spark, {"A": [(1, 1), (2, 2), (3, 1)]})
    default_ring = shapes.build_ring_shapes(rings_df, edges_df).first().ring
    repeated_ring = (
        shapes.build_ring_shapes(rings_df, edges_df, repeat_vertices=True).first().ring
    )
    assert repeated_ring == [vertex for vertex in default_ring for _ in range(7)]


def test_clipped_shapes_are_closed_within_horizon_and_match_reported_area(sky):
    regions_df = clipping.visible_regions(
        sky.ring_index(), sky.request_frames(), "request_id"
    )
    max_polygons = 0
    for row in regions_df.collect():
        geometry_type, polygons = decode(row.wkb) if row.wkb else (MULTI_POLYGON, [])
        rings = [np.array(ring).T for polygon in polygons for ring in polygon]
        for x, y in rings:
            assert len(x) >= 4 and (x[0], y[0]) == (x[-1], y[-1])
            assert np.hypot(x, y).max() <= 1 + 1e-12
        area = sum(x[:-1] @ y[1:] - y[:-1] @ x[1:] for x, y in rings) / 2
        assert geometry_type == MULTI_POLYGON and 0 <= row.chart_area <= math.pi
        assert area == pytest.approx(row.chart_area, rel=0.005, abs=0.001)
        max_polygons = max(max_polygons, len(polygons))
    assert max_polygons > 1


@pytest.mark.parametrize(
    ("altitude", "holds_zenith", "area", "n_rings"),
    [
        (30, True, math.pi / 3, [1]),
        (30, False, 2 * math.pi / 3, [2]),
        (-30, True, math.pi, [1]),
        (-30, False, 0, []),
    ],
)
def test_ring_not_crossing_horizon_clips_to_disc_annulus_or_empty(
    altitude, holds_zenith, area, n_rings
):
    bearings = np.arange(361.0) * (-1 if holds_zenith else 1)
    circle = sphere.direction(bearings, np.full(361, altitude))
    rings = pa.array([[dict(zip("xyz", vertex)) for vertex in circle]])
    exceeds_hemisphere = pa.array([holds_zenith == (altitude < 0)])
    frame = [pa.array([value]) for value in np.eye(3).ravel()]
    (clipped,) = cut_at_horizon(rings, exceeds_hemisphere, *frame).to_pylist()
    assert clipped["chart_area"] == pytest.approx(area, abs=1e-4)
    assert (
        list(map(len, decode(clipped["wkb"])[1] if clipped["wkb"] else [])) == n_rings
    )


def test_single_observation_projection_matches_batch(sky, model):
    for observation in model.observations[:2]:
        frame_df = sky.observation_frames().filter(f"obs_id = {observation.id}")
        expected = [row for row in exact.star_layer(model) if row[0] == observation.id]
        assert_same_rows(
            layers.project_stars(sky.stars(), frame_df, "obs_id").collect(), expected
        )


def test_star_layer_uses_pruned_scan_without_join_shuffle_or_python_udf(sky):
    plan = plan_of(
        layers.project_stars(sky.stars(), sky.observation_frames(), "obs_id")
    )
    assert "GreaterThan(ra_icrs,-Infinity)" in plan
    for forbidden in ("Exchange", "Join", "Python", "notes"):
        assert forbidden not in plan


def test_magnitude_filter_is_pushed_down(sky):
    assert "LessThanOrEqual(vmag,5.0)" in plan_of(sky.bright_stars(5))


@pytest.mark.parametrize("match", [shapes.match_stars, figures.join_losses])
def test_catalog_is_prefiltered_without_shuffle_when_figures_exceed_broadcast_threshold(
    sky, match, monkeypatch, nothing_fits_a_broadcast
):
    staged_dfs = []
    stage_and_weigh = joins.stage_and_weigh
    monkeypatch.setattr(
        joins,
        "stage_and_weigh",
        lambda df: staged_dfs.append(df) or stage_and_weigh(df),
    )
    matched_df = match(stage(sky.edges()), sky.star_catalog)
    (plan,) = [
        plan
        for plan in map(plan_of, [*staged_dfs, matched_df])
        if "star_catalog" in plan
    ]
    plan_tree = plan.split("\n\n")[0]
    assert (
        "BroadcastHashJoin LeftSemi" in plan_tree
        and "Exchange" not in plan_tree.split("Scan parquet")[0]
    )
