"""Invariant checks for approximate, sampling, ML and layout queries, keyed by query name."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Row

from tests.brute_force import exact, plane, sphere, wkb
from tests.brute_force.model import Chart, Model, finite_or_none, group_by
from tests.comparing import assert_same_rows

INVARIANTS = {}


def law(function):
    INVARIANTS[function.__name__] = function
    return function


def _pair_requests_with_rows(m: Model, rows: list) -> list[tuple]:
    """Pair each valid request with its result row, asserting a one-to-one match."""
    assert sorted(row.request_id for row in rows) == sorted(c.id for c in m.requests)
    rows_by_id = {row.request_id: row for row in rows}
    return [(c, rows_by_id[c.id]) for c in m.requests]


@law
def approx_visible_star_counts(m: Model, rows: list):
    for chart, row in _pair_requests_with_rows(m, rows):
        sin_altitudes = m.directions @ chart.centre
        margin = math.sin(math.radians(1))
        assert (
            (sin_altitudes >= margin).sum()
            <= row.n_visible
            <= (sin_altitudes >= -margin).sum()
        )


@law
def approx_magnitude_breaks(m: Model, rows: list):
    for chart in m.observations:
        magnitudes = np.array(
            [star.magnitude for star, _, _ in chart.visible(m.down_to())]
        )
        breaks = sorted(
            (row for row in rows if row.obs_id == chart.id), key=lambda row: row.pct
        )
        assert [row.pct for row in breaks] == [1, 5, 10, 25, 50, 75, 90]
        assert [row.magnitude for row in breaks] == sorted(
            row.magnitude for row in breaks
        )
        for row in breaks:
            assert row.n_stars == len(magnitudes) and row.magnitude in magnitudes
            assert (magnitudes < row.magnitude).sum() <= (
                row.pct / 100 + 0.002
            ) * row.n_stars + 1
            assert (magnitudes <= row.magnitude).sum() >= (
                row.pct / 100 - 0.002
            ) * row.n_stars - 1


@law
def approx_request_reach(m: Model, rows: list):
    charts_by_day = group_by(m.requests, lambda c: c.row.requested_at.date())
    assert sorted(row.request_day for row in rows) == sorted(charts_by_day)
    for day, n_requests, *estimates in rows:
        trailing_week = [
            c for lag in range(7) for c in charts_by_day.get(day - timedelta(lag), [])
        ]
        exact_counts = [
            len(values - {None})
            for charts in (charts_by_day[day], trailing_week)
            for values in (
                {c.row.user_id for c in charts},
                set(map(exact.chart_identity, charts)),
            )
        ]
        assert n_requests == len(charts_by_day[day])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


@law
def approx_popular_places(m: Model, rows: list):
    cell_counts = Counter(
        (math.floor(c.row.latitude), (math.floor(c.row.longitude) + 180) % 360 - 180)
        for c in m.requests
    )
    total = len(m.requests)
    expected = [
        (*cell, n, total) for cell, n in cell_counts.items() if 100 * n >= total
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)


@law
def request_darkness(m: Model, rows: list):
    for chart, row in _pair_requests_with_rows(m, rows):
        altitude = chart.sun_altitude()
        if altitude is None:
            assert tuple(row)[1:] == (None, None, None)
            continue
        state = "day" if altitude >= 0 else "night" if altitude < -18 else "twilight"
        assert (row.sun_altitude, row.sky_state) == (
            pytest.approx(altitude, abs=1e-8),
            state,
        )
        minutes = range(0, 1441, 8)
        altitudes = [
            Chart(m, chart.row, chart.utc + timedelta(minutes=n)).sun_altitude()
            for n in minutes
        ]
        if None in altitudes:
            assert row.dark_minutes is None
        else:
            expected = (
                np.interp(np.arange(0.05, 1440, 0.1), minutes, altitudes) < -18
            ).sum() / 10
            assert row.dark_minutes == pytest.approx(expected, abs=3)


@law
def clip_boundaries_to_horizon(m: Model, rows: list):
    """Compare areas with a sum over a Fibonacci lattice, weighting each point by map scale."""
    indices = np.arange(2_000_000)
    golden_angle = 180 * (3 - math.sqrt(5))
    lattice = sphere.direction(
        indices * golden_angle, np.degrees(np.arcsin((indices + 0.5) / 1e6 - 1))
    )
    simple_rings = [
        row[:2] for row in exact.validate_boundary_rings(m) if row[-1] == "simple"
    ]
    charts_by_culture = group_by(m.requests, lambda c: c.row.culture_id)
    areas = {}
    for culture_id, name in simple_rings:
        interior_points = lattice[
            sphere.contains(m.full_rings[culture_id, name], lattice)
        ]
        for chart in charts_by_culture.get(culture_id, []):
            sin_altitudes = interior_points @ chart.centre
            areas[chart.id, name] = (
                ((1 + sin_altitudes[sin_altitudes > 0]) ** -2).sum()
                * 4
                * math.pi
                / len(lattice)
            )
    assert sorted(row[:2] for row in rows) == sorted(areas)
    for row in rows:
        assert abs(row.chart_area - areas[row[:2]]) <= 0.001, row


@law
def colour_constellations(m: Model, rows: list):
    neighbours = defaultdict(list)
    for culture_id, name, other, *_ in exact.constellation_neighbours(m):
        neighbours[culture_id, name].append((culture_id, other))
    colours = {row[:2]: row.colour_no for row in rows}
    assert sorted(row[:2] for row in rows) == sorted(m.full_rings)
    for row in rows:
        used_colours = [colours[other] for other in neighbours[row[:2]]]
        assert row.n_neighbours == len(used_colours)
        assert row.colour_no not in used_colours and set(range(row.colour_no)) <= set(
            used_colours
        )


@law
def thin_star_sample(m: Model, rows: list):
    rows_by_field = group_by(rows, lambda row: row.field_id)
    for field_id, stars in group_by(m.stars, lambda star: star.raw.field_id).items():
        sample = {(row.hip, row.magnitude) for row in rows_by_field[field_id]}
        assert len(sample) == len(rows_by_field[field_id]) == min(20, len(stars))
        assert sample <= {(star.hip, star.magnitude) for star in stars}
        assert {row.sample_weight for row in rows_by_field[field_id]} == {
            len(stars) / len(sample)
        }


def _check_predictions(m: Model, rows: list, labels: dict) -> dict:
    """Assert that predictions cover exactly the held-out and unlabelled stars, and return them."""
    expected = [
        (hip, hip in labels) for hip in m.star if hip not in labels or hip % 5 == 0
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    return {hip: prediction for hip, _, prediction in rows}


@law
def learn_missing_magnitudes(m: Model, rows: list):
    predicted = _check_predictions(
        m, rows, {star.hip: star.magnitude for star in m.down_to()}
    )
    assert all(map(math.isfinite, predicted.values()))
    measured = [
        star for star in m.down_to() if finite_or_none(star.raw.inst_mag) is not None
    ]
    offset = np.mean(
        [star.magnitude - star.raw.inst_mag for star in measured if star.hip % 5]
    )
    held_out = [
        star
        for star in measured
        if star.hip % 5 == 0 and finite_or_none(star.raw.b_v) is not None
    ]
    error = sum(abs(predicted[star.hip] - star.magnitude) for star in held_out)
    assert (
        error
        <= sum(abs(star.raw.inst_mag + offset - star.magnitude) for star in held_out)
        / 2
    )


@law
def learn_spectral_classes(m: Model, rows: list):
    initials = {star.hip: (star.raw.sp_type or "?")[0] for star in m.stars}
    labels = {hip: initial for hip, initial in initials.items() if initial in "OBAFGKM"}
    predicted = _check_predictions(m, rows, labels)
    assert set(predicted.values()) <= set("OBAFGKM")
    majority_class = Counter(
        label for hip, label in labels.items() if hip % 5
    ).most_common(1)[0][0]
    held_out = [hip for hip in labels if hip % 5 == 0]
    n_errors = sum(predicted[hip] != labels[hip] for hip in held_out)
    assert n_errors <= sum(majority_class != labels[hip] for hip in held_out) / 2


@law
def cluster_request_places(m: Model, rows: list):
    charts, rows = zip(*_pair_requests_with_rows(m, rows))
    points = np.array(
        [sphere.direction(c.row.longitude, c.row.latitude) for c in charts]
    )
    assignments = np.array([row.cluster_no for row in rows])
    clusters = sorted({row[1:] for row in rows})
    n_clusters = min(16, len(np.unique(points.round(14) + 0.0, axis=0)))
    assert [cluster[0] for cluster in clusters] == list(range(n_clusters))
    centres = np.array([sphere.direction(lon, lat) for _, lat, lon in clusters])

    def squared_distances(vectors: np.ndarray) -> np.ndarray:
        return ((points[:, None] - vectors) ** 2).sum(axis=2)

    squared_errors = squared_distances(centres)[np.arange(len(points)), assignments]
    assert (
        squared_errors <= squared_distances(centres).min(axis=1) * (1 + 1e-6) + 1e-24
    ).all()
    for cluster_no, centre in enumerate(centres):
        mean = sphere.unit(points[assignments == cluster_no].sum(axis=0))
        assert sphere.degrees_between(centre, mean) <= 0.5
    for seed in range(20):
        baseline_centres = np.random.default_rng(seed).permutation(points)[:n_clusters]
        for _ in range(20):
            nearest = squared_distances(baseline_centres).argmin(axis=1)
            baseline_centres = sphere.unit(
                np.array([points[nearest == n].sum(axis=0) for n in set(nearest)])
            )
        assert (
            squared_errors.sum()
            <= 1.25 * squared_distances(baseline_centres).min(axis=1).sum() + 1e-24
        )


@law
def place_figure_names(m: Model, rows: list):
    visible = [row[:3] for row in exact.figure_label_anchors(m) if row[5] != "hidden"]
    assert sorted(row[:3] for row in rows) == sorted(visible)
    assert all(row.is_clear for row in rows)

    segments = group_by(exact.clip_figures_to_horizon(m), lambda row: row[0])
    bright_stars = m.down_to(5)
    charts = {c.id: c for c in m.requests}
    for request_id, labels in group_by(rows, lambda row: row.request_id).items():
        stars = np.reshape(
            [point[1:] for point in charts[request_id].visible(bright_stars)], (-1, 2)
        )
        lines = [np.linspace(s[5:7], s[7:9], 500) for s in segments.get(request_id, [])]
        x, y = np.vstack([stars, *lines]).T
        for label in labels:
            in_y_range = abs(y - label.label_y) < label.height / 2
            assert (abs(x[in_y_range] - label.label_x) >= label.width / 2).all()
            assert (
                math.hypot(
                    abs(label.label_x) + label.width / 2,
                    abs(label.label_y) + label.height / 2,
                )
                <= 1
            )
        for a, b in combinations(labels, 2):
            is_disjoint_in_x = abs(a.label_x - b.label_x) >= (a.width + b.width) / 2
            assert (
                is_disjoint_in_x
                or abs(a.label_y - b.label_y) >= (a.height + b.height) / 2
            )


@law
def overlay_culture_boundaries(m: Model, rows: list):
    n_points = 200_000
    indices = np.arange(n_points) + 0.5
    lattice = sphere.direction(
        indices * 137.50776405, np.degrees(np.arcsin(2 * indices / n_points - 1))
    )
    simple_rings = [
        row[:2] for row in exact.validate_boundary_rings(m) if row[-1] == "simple"
    ]
    inside = {
        ring: sphere.contains(m.full_rings[ring], lattice) for ring in simple_rings
    }
    actual_areas = {row[:4]: row.shared_sq_degrees for row in rows}
    assert len(actual_areas) == len(rows) and min(actual_areas.values()) > 0
    for other, standard in product(simple_rings, simple_rings):
        area = actual_areas.pop((*other, *standard), 0)
        if other[0] in m.standard_cultures or standard[0] not in m.standard_cultures:
            assert area == 0
        else:
            estimate = (inside[other] & inside[standard]).mean() * 41252.96
            assert area == pytest.approx(estimate, abs=1 + math.sqrt(estimate) / 4), (
                other,
                standard,
            )
    assert not actual_areas


@law
def render_chart_sheets(m: Model, rows: list):
    assert sorted(row.obs_id for row in rows) == [c.id for c in m.observations]
    for chart, row in zip(m.observations, sorted(rows)):
        figures = [
            [point for line in lines for point in line]
            for lines in chart.figures.values()
        ]
        assert row.n_stars == len(chart.visible(m.stars))
        assert row.n_names == sum(
            any(math.hypot(*p[1:]) <= 1 for p in f) for f in figures
        )


@law
def make_points(m: Model, rows: list):
    stars = exact.star_layer(m)
    expected = {
        row[:3]: (wkb.POINT, pytest.approx(row[3:], rel=1e-9, abs=1e-9))
        for row in stars
    }
    assert len(rows) == len(expected)
    assert {row[:3]: wkb.decode(bytes.fromhex(row.wkb_hex)) for row in rows} == expected


@law
def encode_layer_geometry(m: Model, rows: list):
    expected = {}
    for chart in m.observations:
        for star, x, y in chart.place(m.stars):
            expected["stars", chart.id, star.hip, None, None] = wkb.POINT, [x, y]
        for labels, lines in chart.figures.items():
            points = [[point[1:] for point in line] for line in lines]
            expected["constellation_edges", chart.id, None, *labels] = (
                wkb.MULTI_LINE,
                points,
            )
        for labels, ring in chart.polygons.items():
            expected["constellation_boundaries", chart.id, None, *labels] = (
                wkb.POLYGON,
                [ring],
            )
    for row in rows:
        feature = row.layer, row.obs_id, row.hip, row.iau_abbreviation, row.iau_name
        geom_type, parts = expected.pop(feature)
        decoded_type, decoded_parts = wkb.decode(bytes.fromhex(row.wkb_hex))
        assert (decoded_type, row.crs) == (geom_type, "EPSG:3857")
        for decoded, part in zip(decoded_parts, parts, strict=True):
            assert np.allclose(decoded, part, rtol=1e-9, atol=1e-9)
    assert not expected


@law
def write_layers(m: Model, rows: list):
    encode_layer_geometry(m, rows)


@law
def publish_geoparquet_layers(m: Model, rows: list):
    expected = []
    for feature, points in group_by(
        exact.export_geojson_layers(m), lambda row: row[:5]
    ).items():
        magnitude, geom_type, crs, _, _ = points[0][7:]
        bbox = plane.extent([point[-2:] for point in points])
        expected.append((*feature, magnitude, len(points), *bbox, geom_type, crs))
    make_feature_row = Row(*rows[0].__fields__[:13])
    assert_same_rows([make_feature_row(*row[:13]) for row in rows], expected)
    for file_rows in group_by(rows, lambda row: (row.layer, row.file_name)).values():
        corners = [corner for row in file_rows for corner in (row[7:9], row[9:11])]
        assert {row[-4:] for row in file_rows} == {plane.extent(corners)}


@law
def repair_boundary_polygons(m: Model, rows: list):
    parts_by_polygon = group_by(rows, lambda row: row[:3])
    assert max(map(len, parts_by_polygon.values())) > 1
    for chart in m.requests:
        for labels, ring in chart.polygons.items():
            parts = sorted(parts_by_polygon.pop((chart.id, *labels), []))
            assert [part.part_no for part in parts] == list(range(1, len(parts) + 1))
            plane.assert_same_parts([part[4:] for part in parts], ring)
            assert all(a.chart_area >= b.chart_area for a, b in zip(parts, parts[1:]))
    assert not parts_by_polygon
