"""Expected rows for every query with a single correct result, registered by query name."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise, permutations

import numpy as np

from tests.brute_force import sphere
from tests.brute_force.model import (
    RADIANS_PER_MAS,
    Chart,
    Model,
    brightness,
    clean,
    connected_components,
    finite_or_none,
    group_by,
)

EXPECTED = {}
CRS = "EPSG:3857"


def expected(function):
    EXPECTED[function.__name__] = function
    return function


@expected
def catalog_stars(m: Model):
    return [(star.hip, *star.values) for star in m.stars]


@expected
def catalog_boundaries(m: Model):
    vertices = [
        (*ring, dec, ra / 15, order, 1991.25)
        for ring, points in m.rings.items()
        for order, (ra, dec) in enumerate(points)
    ]
    return [(vertex_id, *vertex) for vertex_id, vertex in enumerate(vertices)]


@expected
def catalog_edges(m: Model):
    return [(edge_id, *edge, 1991.25) for edge_id, edge in enumerate(m.edges)]


@expected
def build_catalog(m: Model):
    table_keys = {
        "stars": list(m.star),
        "constellation_boundaries": range(len(catalog_boundaries(m))),
        "constellation_edges": range(len(m.edges)),
        "ephemeris": [row.day_no for row in m.table("ephemeris")],
    }
    return [
        (name, len(k), len(set(k)), min(k), max(k)) for name, k in table_keys.items()
    ]


@expected
def cache_ephemeris(m: Model):
    for body, first_day in m.samples:
        if (body, first_day - 1) not in m.samples:
            last_day = first_day
            while (body, last_day + 1) in m.samples:
                last_day += 1
            yield body, first_day, last_day, last_day - first_day + 1


@expected
def validate_cultures(m: Model):
    n_stars = Counter(edge[0] for edge in m.edges)
    for culture_id, (status, entries) in m.documents.items():
        lines = [line for entry in entries for line in entry["lines"]]
        n_others = sum(map(len, lines)) - n_stars[culture_id]
        counts = len(entries), len(lines), n_stars[culture_id], n_others
        yield culture_id, status, *(counts if status == "ok" else [None] * 4)


@expected
def validate_star_exports(m: Model):
    return [
        (file.file_id, file.status, len(file.good), file.n_bad) for file in m.exports
    ]


@expected
def ingest_star_exports(m: Model):
    return [(star.hip, *star.values, *origin) for star, *origin in m.exported_stars]


@expected
def stream_export_ingest(m: Model):
    n_current = Counter(file_id for _, file_id, _ in m.exported_stars)
    return [(*file, n_current[file[0]]) for file in validate_star_exports(m)]


@expected
def shift_catalog_epoch(m: Model):
    for star in m.stars:
        east, north = sphere.east_and_north(star.raw.ra_icrs, star.raw.de_icrs)
        motion = (star.motion[0] or 0) * east + (star.motion[1] or 0) * north
        ra, dec = sphere.to_spherical_angles(star.at + motion * RADIANS_PER_MAS * 8.75)
        yield star.hip, ra / 15, dec, 2000.0


@expected
def validate_requests(m: Model):
    return [(c.id, c.utc, c.reason) for c in m.all_requests]


@expected
def sidereal_times(m: Model):
    return [(c.id, c.d_ut1, c.d_tt, c.dpsi, c.deps, c.eps, c.gast) for c in m.requests]


@expected
def chart_centres(m: Model):
    return [(c.id, c.ra, c.dec) for c in m.requests]


@expected
def earth_positions(m: Model):
    return [(c.id, math.floor(c.d_tt), *c.earth) for c in m.requests]


def interpolate_position(samples: dict[int, np.ndarray], d_tt: float) -> list:
    days = np.array(sorted(samples, key=lambda day: (abs(day - d_tt), day))[:8])
    if (
        len(days) < 8
        or abs(days - d_tt).max() > 10
        or not days.min() <= d_tt <= days.max()
    ):
        return [None] * 3
    vandermonde = np.vander((days - d_tt) / 4, increasing=True)
    return np.linalg.solve(vandermonde, [samples[day] for day in days])[0].tolist()


@expected
def precise_body_positions(m: Model):
    """Interpolate each body's position at every request time.

    Assumes that outlier request times fall before the first leap second or after the last.
    """
    for body in {row.body for row in m.table("ephemeris")}:
        samples = {
            day: position for (name, day), position in m.samples.items() if name == body
        }
        for c in (c for c in m.all_requests if c.utc):
            tt_offset = 42.184 if c.utc.year < 1972 else 69.184
            d_tt = (
                (c.utc - datetime(2000, 1, 1, 12)).total_seconds() + tt_offset
            ) / 86400
            yield c.id, body, tt_offset, d_tt, *interpolate_position(samples, d_tt)


@expected
def ingest_votable_sources(m: Model):
    def load_rows(table: str) -> list:
        rows = sorted(list(vars(row).values()) for row in m.table(table))
        return [
            [None if value == "" or value != value else value for value in r]
            for r in rows
        ]

    for row_no, values in enumerate(load_rows("star_catalog"), start=1):
        yield "star_catalog", row_no, *values, None, None, None
    for row_no, (_, *labels, ra, dec) in enumerate(
        load_rows("boundary_points"), start=1
    ):
        yield "boundary_points", row_no, *[None] * 5, ra, dec, *[None] * 6, *labels


@expected
def stream_chart_frames(m: Model):
    for c in m.all_requests:
        yield c.id, c.utc, c.reason, *(
            [None] * 5 if c.reason else [c.ra, c.dec, *c.earth]
        )


@expected
def star_layer(m: Model):
    for c in m.observations:
        yield from (
            (c.id, star.hip, star.magnitude, x, y) for star, x, y in c.place(m.stars)
        )


@expected
def astrometric_positions(m: Model):
    for c in m.observations:
        yield from (
            (c.id, s.hip, *sphere.to_spherical_angles(u))
            for s, u in zip(m.stars, c.sights(m.stars))
        )


@expected
def figure_layer(m: Model):
    return [
        (c.id, *labels, line_pos, vertex_pos, star.hip, x, y)
        for c in m.requests
        for labels, lines in c.figures.items()
        for line_pos, line in enumerate(lines)
        for vertex_pos, (star, x, y) in enumerate(line)
    ]


@expected
def boundary_layer(m: Model):
    return [
        (c.id, *labels, order, *point)
        for c in m.requests
        for labels, ring in c.polygons.items()
        for order, point in enumerate(ring)
    ]


def _expected_features(chart: Chart, projected_stars: list) -> dict[str, list]:
    """Map each non-empty layer to its features, as (WKB size in bytes, points) pairs."""
    layers = {
        "stars": [(21, [(x, y)]) for _, x, y in projected_stars],
        "constellation_edges": [
            (
                9 + sum(9 + 16 * len(line) for line in lines),
                [p[1:] for ps in lines for p in ps],
            )
            for lines in chart.figures.values()
        ],
        "constellation_boundaries": [
            (13 + 16 * len(r), r) for r in chart.polygons.values()
        ],
    }
    return {layer: features for layer, features in layers.items() if features}


@expected
def observe_sky(m: Model):
    for c in m.observations:
        for layer, features in _expected_features(c, c.place(m.stars)).items():
            x, y = zip(*(point for _, points in features for point in points))
            sizes = len(features), len(x), sum(n_bytes for n_bytes, _ in features)
            yield c.id, layer, CRS, *sizes, min(x), max(x), min(y), max(y)


@expected
def export_geojson_layers(m: Model):
    for c in m.observations:
        for star, *point in c.place(m.stars):
            yield "stars", c.id, star.hip, None, None, 0, 0, star.magnitude, "Point", CRS, *point
        for labels, lines in c.figures.items():
            feature = "constellation_edges", c.id, None, *labels
            for line_pos, line in enumerate(lines):
                for i, (_, *point) in enumerate(line):
                    yield *feature, line_pos, i, None, "MultiLineString", CRS, *point
        for labels, ring in c.polygons.items():
            feature = "constellation_boundaries", c.id, None, *labels
            for i, point in enumerate(ring):
                yield *feature, 0, i, None, "Polygon", CRS, *point


@expected
def stream_request_layers(m: Model):
    bright_stars = m.down_to(5)
    for c in m.requests:
        for layer, features in _expected_features(c, c.visible(bright_stars)).items():
            is_visible = [
                math.hypot(*point) <= 1 for _, points in features for point in points
            ]
            yield c.id, layer, len(features), len(is_visible), sum(is_visible)


@expected
def resume_request_layers(m: Model):
    totals = defaultdict(lambda: np.zeros(3, dtype=int))
    for c in m.requests:
        for layer, features in _expected_features(c, []).items():
            n_points = sum(len(points) for _, points in features)
            totals[c.row.received_at.date(), layer] += 1, len(features), n_points
    return [(*key, *counts.tolist()) for key, counts in totals.items()]


@expected
def ordered_layer_export(m: Model):
    charts = m.observations
    layers = {
        "stars": [(c.id, hip, None, None) for c in charts for hip in sorted(m.star)],
        "constellation_edges": [
            (c.id, None, *f) for c in charts for f in sorted(c.figures)
        ],
        "constellation_boundaries": [
            (c.id, None, *f) for c in charts for f in sorted(c.polygons)
        ],
    }
    return [
        (layer, i, *row)
        for layer, rows in layers.items()
        for i, row in enumerate(rows, 1)
    ]


@expected
def export_sky_geometry(m: Model):
    def encode_points(points: list) -> str:
        return (
            f"{len(points):08X}" + np.array(points, dtype=">f8").tobytes().hex().upper()
        )

    for figure, lines in m.drawn_figures.items():
        parts = [
            encode_points([(s.raw.ra_icrs, s.raw.de_icrs) for s in line])
            for line in lines
        ]
        wkb = f"0000000005{len(lines):08X}" + "".join(
            f"0000000002{part}" for part in parts
        )
        yield "constellation_edges", *figure, sum(map(len, lines)), wkb
    for figure in m.figures:
        if figure[:2] in m.full_rings:
            ring = m.rings[figure[:2]]
            wkb = f"000000000300000001{encode_points(ring)}"
            yield "constellation_boundaries", *figure, len(ring), wkb


@expected
def merge_star_revisions(m: Model):
    yield from ((s.hip, *s.values, None) for s in m.stars if s.hip not in m.revisions)
    for hip, (*_, latest) in m.revisions.items():
        if latest.star:
            yield hip, *latest.star.values, latest.revision_id


@expected
def stream_star_upserts(m: Model):
    for hip, revisions in m.revisions.items():
        last = revisions[-1]
        values = (
            [last.star.magnitude, last.ra_icrs / 15, last.de_icrs]
            if last.star
            else [None] * 3
        )
        yield hip, last.revision_id, len(revisions), last.star is not None, *values


@expected
def star_history(m: Model):
    for hip in m.star.keys() | m.revisions.keys():
        states = [(None, m.star[hip].values if hip in m.star else None)]
        for revised_at, star in {
            r.revised_at: r.star for r in m.revisions.get(hip, [])
        }.items():
            if (star and star.values) != states[-1][1]:
                states.append((revised_at, star and star.values))
        periods = [
            (a, b, *v) for (a, v), (b, _) in pairwise([*states, (None, None)]) if v
        ]
        yield from (
            (hip, version, *period) for version, period in enumerate(periods, 1)
        )


@expected
def stars_as_of(m: Model):
    for c in m.requests:
        snapshot, versions = dict(m.star), Counter(m.star.keys())
        for hip, history in m.revisions.items():
            changes = {
                r.revised_at: r.star
                for r in history
                if r.revised_at <= c.row.requested_at
            }
            for star in changes.values():
                previous = snapshot.pop(hip, None)
                if star:
                    snapshot[hip] = star
                    versions[hip] += not previous or previous.values != star.values
        bright_stars = [star for star in snapshot.values() if brightness(star)[0] <= 5]
        for star, x, y in c.visible(bright_stars):
            yield c.id, star.hip, versions[star.hip], star.magnitude, x, y, len(
                snapshot
            )


@expected
def refresh_star_layer(m: Model):
    for hip, (*_, latest) in m.revisions.items():
        before, after = m.star.get(hip), latest.star
        for c in m.observations:
            if before and not after:
                yield c.id, hip, "removed", None, None, None
            elif after and (not before or before.values != after.values):
                change_type = "updated" if before else "added"
                yield c.id, hip, change_type, after.magnitude, *c.place([after])[0][1:]


@expected
def validate_boundary_rings(m: Model):
    for ring, points in m.rings.items():
        edges = [edge for edge in pairwise(points) if edge[0] != edge[1]]
        starts, ends = sphere.direction(*np.reshape(edges, (-1, 2, 2)).T)
        normals = np.cross(starts, ends)
        straddles = (normals @ starts.T) * (normals @ ends.T) < 0
        n_crossings = sum(
            bool(sphere.arcs_cross(starts[a], ends[a], starts[b], ends[b]))
            for a, b in combinations(range(len(edges)), 2)
            if straddles[a, b] and not set(edges[a]) & set(edges[b])
        )
        status = (
            "degenerate"
            if len(points) < 4
            else "self_crossing" if n_crossings else "simple"
        )
        yield *ring, len(points), len(points) - 1 - len(edges), n_crossings, status


@expected
def constellation_areas(m: Model):
    for ring, vertices in m.full_rings.items():
        a = vertices[:-1]
        b = vertices[1:]
        centre = sphere.middle(vertices)
        perimeter = sphere.degrees_between(a, b).sum()
        if centre is None:
            yield *ring, None, perimeter, None, None
            continue
        triple_products = np.cross(a - centre, b - centre) @ centre
        area = (
            2
            * np.arctan2(
                triple_products, 1 + a @ centre + b @ centre + np.vecdot(a, b)
            ).sum()
        )
        yield *ring, abs(area) * math.degrees(
            1
        ) ** 2, perimeter, *sphere.to_spherical_angles(centre)


@expected
def constellation_neighbours(m: Model):
    names_by_edge = defaultdict(set)
    borders = defaultdict(list)
    for culture_id, name in m.full_rings:
        for edge in pairwise(m.rings[culture_id, name]):
            if edge[0] != edge[1]:
                names_by_edge[culture_id, frozenset(edge)].add(name)
    for (culture_id, (start, end)), names in names_by_edge.items():
        degrees = sphere.degrees_between(
            sphere.direction(*start), sphere.direction(*end)
        )
        for pair in permutations(names, 2):
            borders[culture_id, *pair].append(degrees)
    return [(*pair, len(lengths), sum(lengths)) for pair, lengths in borders.items()]


@expected
def densify_boundaries(m: Model):
    for ring, vertices in m.full_rings.items():
        points = [(True, *m.rings[ring][0])]
        for (a, b), endpoint in zip(pairwise(vertices), m.rings[ring][1:]):
            degrees = round(sphere.degrees_between(a, b), 11)
            n_arcs = 1 if degrees in (0, 180) else math.ceil(degrees / 2)
            for angle in np.radians(degrees) * np.arange(1, n_arcs) / n_arcs:
                interpolated = a * math.cos(angle) + sphere.unit(
                    b - a * (a @ b)
                ) * math.sin(angle)
                points.append((False, *sphere.to_spherical_angles(interpolated)))
            points.append((True, *endpoint))
        yield from (
            (*ring, i, is_orig, ra / 15, dec)
            for i, (is_orig, ra, dec) in enumerate(points)
        )


@expected
def simplify_boundaries(m: Model):
    def simplify(path: np.ndarray, first: int, last: int) -> list[int]:
        interior = range(first + 1, last)
        distances = {
            i: sphere.degrees_from_arc(path[i], path[first], path[last])
            for i in interior
        }
        max_distance = max(distances.values(), default=0)
        farthest = min(
            (i for i in distances if distances[i] >= max_distance - 1e-9), default=None
        )
        if farthest is None or distances[farthest] <= 1:
            return []
        return [
            *simplify(path, first, farthest),
            farthest,
            *simplify(path, farthest, last),
        ]

    for ring, vertices in m.full_rings.items():
        for i in [0, *simplify(vertices, 0, len(vertices) - 1), len(vertices) - 1]:
            yield *ring, i, m.rings[ring][i][0] / 15, m.rings[ring][i][1]


@expected
def assign_star_constellations(m: Model):
    for culture_id in m.standard_cultures:
        matches = defaultdict(list)
        for ring, vertices in m.full_rings.items():
            if ring[0] == culture_id:
                for i in np.flatnonzero(sphere.contains(vertices, m.directions)):
                    matches[i].append(ring[1])
        for i, star in enumerate(m.stars):
            yield culture_id, star.hip, min(matches[i], default=None), len(matches[i])


@expected
def constellation_census(m: Model):
    areas = {row[:2]: row[2] for row in constellation_areas(m)}
    assignments = group_by(assign_star_constellations(m), lambda row: (row[0], row[2]))
    for ring in assignments.keys() & areas.keys():
        stars = [
            s
            for row in assignments[ring]
            if (s := m.star[row[1]]).magnitude is not None
        ]
        for mag_bin, members in group_by(
            stars, lambda star: math.floor(star.magnitude)
        ).items():
            cum_count = sum(star.magnitude < mag_bin + 1 for star in stars)
            density = cum_count / areas[ring] if areas[ring] > 1e-9 else None
            yield *ring, mag_bin, len(members), min(
                members, key=brightness
            ).hip, cum_count, density


@expected
def zenith_and_nadir_rings(m: Model):
    charts_by_culture = group_by(m.requests, lambda chart: chart.row.culture_id)
    for (culture_id, name), vertices in m.full_rings.items():
        charts = charts_by_culture.get(culture_id, [])
        centres = np.reshape([chart.centre for chart in charts], (-1, 3))
        for sky_point, points in (("zenith", centres), ("nadir", -centres)):
            for i in np.flatnonzero(sphere.contains(vertices, points)):
                yield charts[i].id, sky_point, name, culture_id


@expected
def figure_join_losses(m: Model):
    catalog_hips = {row.hip for row in m.table("star_catalog")}
    for figure, lines in m.figures.items():
        hips = [hip for line in lines for hip in line]
        matched_indices = [
            [i for i, hip in enumerate(line) if hip in m.star] for line in lines
        ]
        yield (
            *figure,
            len(hips),
            sum(hip not in catalog_hips for hip in hips),
            sum(hip in catalog_hips and hip not in m.star for hip in hips),
            len(lines),
            sum(len(line) < 2 for line in matched_indices),
            sum(b - a > 1 for line in matched_indices for a, b in pairwise(line)),
        )


@expected
def boundary_name_mismatches(m: Model):
    edges = group_by(m.edges, lambda edge: edge[:2])
    for ring in m.rings.keys() | edges.keys():
        n_names = len({edge[2] for edge in edges.get(ring, [])})
        suggestion = None
        status = (
            "no_ring"
            if ring not in m.rings
            else "several_names" if n_names > 1 else "matched"
        )
        if ring not in edges:
            status = "no_figure"
            normalized_name = ring[1].strip(" ").rstrip("0123456789").upper()
            suggestion = (
                normalized_name if (ring[0], normalized_name) in edges else None
            )
        counts = len(m.rings.get(ring, [])), len(edges.get(ring, [])), n_names
        yield *ring, *counts, status, suggestion


@expected
def greek_letter_labels(m: Model):
    letters = [chr(code) for code in range(ord("α"), ord("ω") + 1) if chr(code) != "ς"]
    for figure, hips in m.figure_stars.items():
        stars = [m.star[hip] for hip in hips if m.star[hip].magnitude is not None]
        for rank, (star, letter) in enumerate(
            zip(sorted(stars, key=brightness), letters), 1
        ):
            yield *figure, rank, star.hip, f"{letter} {figure[1]}"


@expected
def figure_best_day(m: Model):
    days = [
        d
        for d in range(9132, 9497)
        if ("sun", d) in m.samples and ("earth", d) in m.samples
    ]
    to_sun = sphere.unit(
        np.array([m.samples["sun", d] - m.samples["earth", d] for d in days])
    )
    for figure, hips in m.figure_stars.items():
        angles = sphere.degrees_between(
            to_sun, sphere.unit(sum(m.star[hip].at for hip in hips))
        )
        yield *figure, date(2000, 1, 1) + timedelta(days[angles.argmax()]), angles.max()


@expected
def consensus_figure_links(m: Model):
    figures_by_edge = defaultdict(set)
    for figure, lines in m.drawn_figures.items():
        for a, b in (
            pair for line in lines for pair in pairwise(line) if pair[0] is not pair[1]
        ):
            figures_by_edge[min(a.hip, b.hip), max(a.hip, b.hip)].add(figure)
    for (a, b), figures in figures_by_edge.items():
        cultures = {figure[0] for figure in figures}
        degrees = sphere.degrees_between(m.star[a].at, m.star[b].at)
        yield a, b, len(figures), len(cultures), bool(
            cultures & m.standard_cultures
        ), degrees


@expected
def star_hop_distances(m: Model):
    forward_edges = [(a, b, length) for a, b, *_, length in consensus_figure_links(m)]
    edges = forward_edges + [(b, a, length) for a, b, length in forward_edges]
    hops = {star.hip: 0 for star in m.down_to(2)}
    degrees = dict.fromkeys(hops, 0.0)
    converged = False
    while not converged:
        converged = True
        for a, b, length in edges:
            for distances, weight in ((hops, 1), (degrees, length)):
                if a in distances and distances[a] + weight < distances.get(
                    b, math.inf
                ):
                    distances[b], converged = distances[a] + weight, False
    return [
        (hip, hops.get(hip), degrees.get(hip)) for hip in {edge[0] for edge in edges}
    ]


@expected
def match_figures_to_standard(m: Model):
    standard = {
        f: hips for f, hips in m.figure_stars.items() if f[0] in m.standard_cultures
    }
    for figure in m.figure_stars.keys() - standard.keys():
        ids = m.figure_stars[figure]
        scores = [
            (-len(ids & s) / len(ids | s), f, len(ids & s)) for f, s in standard.items()
        ]
        score, match, n_shared = min(
            (s for s in scores if s[2]), default=(0.0, [None] * 3, 0)
        )
        yield *figure, *match, n_shared, -score


@expected
def joined_figure_groups(m: Model):
    stars = m.figure_stars
    for figures in group_by(stars, lambda figure: figure[0]).values():
        for group in connected_components(
            {a: [b for b in figures if stars[a] & stars[b]] for a in figures}
        ):
            hips = set().union(*(stars[figure] for figure in group))
            yield from ((*figure, min(hips), len(group), len(hips)) for figure in group)


@expected
def visible_star_layer(m: Model):
    bright_stars = m.down_to(5)
    for c in m.requests:
        altitudes = 90 - sphere.degrees_between(c.sights(bright_stars), c.centre)
        for (star, x, y), altitude in zip(c.place(bright_stars), altitudes):
            if altitude >= 0:
                yield c.id, star.hip, star.magnitude, x, y, altitude, sphere.to_spherical_angles(
                    [y, -x, 0]
                )[
                    0
                ]


@expected
def star_trails(m: Model):
    bright_stars = m.down_to(1.5)
    for c in m.requests:
        for frame_no in range(13):
            frame = Chart(m, c.row, c.utc + timedelta(minutes=10 * frame_no))
            if frame.reason is None:
                yield from (
                    (c.id, s.hip, frame_no, x, y)
                    for s, x, y in frame.visible(bright_stars)
                )


@expected
def brightest_visible_stars(m: Model):
    stars = m.down_to()
    for c in m.requests:
        visible_stars = []
        for start in range(0, len(stars), 100):
            if len(visible_stars) < 10:
                visible_stars += c.visible(stars[start : start + 100])
        for rank, (star, x, y) in enumerate(visible_stars[:10], 1):
            yield c.id, rank, star.hip, star.magnitude, x, y


@expected
def zenith_nearest_stars(m: Model):
    hips = np.array([star.hip for star in m.stars])
    for c in m.requests:
        separations = sphere.degrees_between(m.directions, c.centre)
        # Round so that stars at the same pole tie despite floating-point error in their vectors.
        for rank, i in enumerate(np.lexsort([hips, separations.round(11)])[:5], 1):
            yield c.id, rank, int(hips[i]), separations[i]


@expected
def star_daily_arcs(m: Model):
    for c in m.observations:
        lat = 90 - sphere.degrees_between(c.pole, c.centre)
        for star, dec in zip(
            m.stars, 90 - sphere.degrees_between(c.sights(m.stars), c.pole)
        ):
            max_alt = 90 - abs(lat - dec)
            min_alt = abs(lat + dec) - 90
            if max_alt < 0 or min_alt >= 0:
                arc_type, hours = (
                    ("never_rises", 0.0) if max_alt < 0 else ("never_sets", 24.0)
                )
            else:
                cos_hour_angle = -math.tan(math.radians(lat)) * math.tan(
                    math.radians(dec)
                )
                arc_type = "rises_and_sets"
                hours = math.acos(cos_hour_angle) * 24 / math.pi
            yield c.id, star.hip, arc_type, max_alt, min_alt, hours


@expected
def solar_system_layer(m: Model):
    for body in {body for body, _ in m.samples} - {"earth"}:
        for c in m.requests:
            if (position := m.position(body, c.d_tt)) is None:
                continue
            distance = sphere.length(position - c.earth)
            x, y = (
                c.project((position - c.earth) / distance) if distance else (None, None)
            )
            yield c.id, body, distance, x, y, bool(distance and math.hypot(x, y) <= 1)


@expected
def moon_phases(m: Model):
    to_ecliptic = sphere.rotation_matrix(1, 23.4393)
    for c in m.requests:
        moon = m.position("moon", c.d_tt)
        sun = m.position("sun", c.d_tt)
        if moon is not None and sun is not None:
            to_moon, to_sun = sphere.unit(moon - c.earth), sphere.unit(sun - c.earth)
            illuminated_fraction = (1 - to_moon @ sphere.unit(sun - moon)) / 2
            moon_coords, sun_coords = (
                sphere.to_spherical_angles(to_ecliptic @ v) for v in (to_moon, to_sun)
            )
            is_waxing = (moon_coords[0] - sun_coords[0]) % 360 < 180
            yield c.id, sphere.degrees_between(
                to_moon, to_sun
            ), illuminated_fraction, is_waxing


@expected
def body_constellations(m: Model):
    charts = {c.id: c for c in m.requests}
    chart_bodies = [
        (charts[chart_id], body)
        for chart_id, body, au, *_ in solar_system_layer(m)
        if au
    ]
    for culture_id, pairs in group_by(
        chart_bodies, lambda pair: pair[0].row.culture_id
    ).items():
        points = sphere.unit(
            np.array([m.position(body, c.d_tt) - c.earth for c, body in pairs])
        )
        for ring in (ring for ring in m.full_rings if ring[0] == culture_id):
            for i in np.flatnonzero(sphere.contains(m.full_rings[ring], points)):
                yield pairs[i][0].id, pairs[i][1], *ring


@expected
def body_star_conjunctions(m: Model):
    conjunctions = defaultdict(list)
    offsets = {
        key: pos - m.samples.get(("earth", key[1]), pos)
        for key, pos in m.samples.items()
    }
    offsets = {key: offset for key, offset in offsets.items() if offset.any()}
    for (body, day), start in offsets.items():
        end = offsets.get((body, day + 1), start)
        noon, midnight, next_noon = sphere.unit(np.array([start, start + end, end]))
        for star, _ in m.near(noon, 0.25 + sphere.degrees_between(noon, next_noon)):
            arcs = (noon, midnight, day), (midnight, next_noon, day + 1)
            closest = min(
                (sphere.degrees_from_arc(star.at, a, b), day_no)
                for a, b, day_no in arcs
            )
            if closest[0] <= 0.25:
                conjunctions[body, star.hip, star.magnitude].append(closest)
    for pair, days in conjunctions.items():
        yield *pair, len(days), date(2000, 1, 1) + timedelta(min(days)[1]), min(days)[0]


@expected
def clip_figures_to_horizon(m: Model):
    for (*segment_key, _, ax, ay), (*_, vertex_pos, _, bx, by) in pairwise(
        figure_layer(m)
    ):
        dx, dy = bx - ax, by - ay
        a = dx * dx + dy * dy
        b = ax * dx + ay * dy
        c = ax * ax + ay * ay - 1
        if vertex_pos == 0 or a == 0 or b * b <= a * c:
            continue
        root = math.sqrt(b * b - a * c)
        t_enter = max((-b - root) / a, 0)
        t_exit = min((-b + root) / a, 1)
        if t_enter < t_exit:
            endpoints = (
                ax + t_enter * dx,
                ay + t_enter * dy,
                ax + t_exit * dx,
                ay + t_exit * dy,
            )
            yield *segment_key, *endpoints, max(
                math.hypot(ax, ay), math.hypot(bx, by)
            ) > 1


@expected
def figure_label_anchors(m: Model):
    for c in m.requests:
        for labels, lines in c.figures.items():
            stars = {star.hip: (x, y) for line in lines for star, x, y in line}
            visible = [point for point in stars.values() if math.hypot(*point) <= 1]
            status = (
                "hidden"
                if not visible
                else "whole" if len(visible) == len(stars) else "partial"
            )
            anchor = np.mean(visible, axis=0) if visible else (None, None)
            yield c.id, *labels, len(stars), len(visible), status, *anchor


def _group_by_grid_cell(points: list, grid_size: int) -> dict:
    def cell_index(offset: float) -> int:
        return min(math.floor(grid_size * offset / 2), grid_size - 1)

    return group_by(
        points, lambda point: (cell_index(point[1] + 1), cell_index(1 - point[2]))
    )


@expected
def chart_tile_pyramid(m: Model):
    for c in m.observations:
        visible_stars = c.visible(m.stars)
        for zoom in range(7):
            for tile, points in _group_by_grid_cell(visible_stars, 2**zoom).items():
                for rank, (star, _, _) in enumerate(points[:20], 1):
                    yield c.id, zoom, *tile, rank, star.hip, len(points)


@expected
def chart_brightness_raster(m: Model):
    for c in m.observations:
        for pixel, points in _group_by_grid_cell(c.visible(m.down_to()), 256).items():
            yield c.id, *pixel, len(points), sum(
                10 ** (-0.4 * s.magnitude) for s, _, _ in points
            )


@expected
def declutter_labels(m: Model, spacing: float = 0.01):
    for c in m.observations:
        label_positions = np.empty(0, dtype=complex)
        for star, x, y in c.visible(m.down_to()):
            if not (abs(label_positions - complex(x, y)) < spacing).any():
                label_positions = np.append(label_positions, complex(x, y))
                yield c.id, star.hip, star.magnitude, x, y


@expected
def close_star_pairs(m: Model):
    for a, separations in m.companions.items():
        for b in (hip for hip in separations if hip > a):
            yield a, b, separations[b], min(m.star[a], m.star[b], key=brightness).hip


@expected
def blended_star_groups(m: Model):
    for hips in connected_components(
        {hip: others for hip, others in m.companions.items() if others}
    ):
        stars = [m.star[hip] for hip in hips]
        flux = sum(
            10 ** (-0.4 * star.magnitude)
            for star in stars
            if star.magnitude is not None
        )
        combined_magnitude = -2.5 * math.log10(flux) if flux else None
        yield min(hips), len(hips), min(stars, key=brightness).hip, combined_magnitude


@expected
def field_guide_stars(m: Model):
    isolated = [
        s for s in m.down_to() if s.raw.field_id is not None and not m.companions[s.hip]
    ]
    for field_id, stars in group_by(isolated, lambda star: star.raw.field_id).items():
        for rank, star in enumerate(stars[:10], 1):
            yield field_id, rank, star.hip, star.magnitude, len(stars)


@expected
def comoving_clusters(m: Model):
    high_pm = {
        s.hip: s
        for s in m.stars
        if None not in s.motion and math.hypot(*s.motion) >= 50
    }
    neighbours = {
        hip: {
            other.hip
            for other, _ in m.near(star.at, 0.1)
            if other.hip in high_pm
            and other.hip != hip
            and math.dist(star.motion, other.motion) <= 3
        }
        for hip, star in high_pm.items()
    }
    core_hips = {hip for hip in high_pm if len(neighbours[hip]) >= 4}
    components = connected_components(
        {hip: neighbours[hip] & core_hips for hip in core_hips}
    )
    cluster_ids = {hip: min(component) for component in components for hip in component}
    for hip in high_pm:
        if reachable := ({hip} | neighbours[hip]) & core_hips:
            yield hip, min(cluster_ids[core] for core in reachable), hip in core_hips


@expected
def crossmatch_exports(m: Model):
    for star, _, _ in m.exported_stars:
        candidates = [
            (3600 * degrees, s.hip) for s, degrees in m.near(star.at, 2 / 3600)
        ]
        arcsec, hip = min(candidates, default=(None, None))
        status = (
            "unmatched"
            if hip is None
            else "confirmed" if hip == star.hip else "other_star"
        )
        yield star.hip, len(candidates), hip, arcsec, status


@expected
def finder_charts(m: Model):
    for target in m.down_to(4):
        for star, _ in m.near(target.at, 3):
            if star is not target:
                point = sphere.project(star.at, target.raw.ra_icrs, target.raw.de_icrs)
                yield target.hip, star.hip, star.magnitude, *point


@expected
def field_quality_report(m: Model):
    for field_id, rows in group_by(
        m.table("star_catalog"), lambda row: row.field_id
    ).items():
        stars = list(filter(None, map(clean, rows)))
        magnitudes = [star.magnitude for star in stars if star.magnitude is not None]
        yield (
            field_id,
            len(rows),
            len(rows) - len(stars),
            len(stars) - len(magnitudes),
            sum(None in star.motion for star in stars),
            sum((star.parallax or 0) <= 0 for star in stars),
            *(
                agg(magnitudes) if magnitudes else None
                for agg in (min, statistics.median, max)
            ),
        )


@expected
def fit_field_star_counts(m: Model):
    stars_with_field = [star for star in m.down_to() if star.raw.field_id is not None]
    for field_id, stars in group_by(
        stars_with_field, lambda star: star.raw.field_id
    ).items():
        x, y = zip(
            *{star.magnitude: math.log10(n) for n, star in enumerate(stars, 1)}.items()
        )
        fit = [None] * 3
        if len(x) >= 3:
            fit = [
                *statistics.linear_regression(x, y),
                statistics.correlation(x, y) ** 2,
            ]
        yield field_id, len(stars), len(x), *fit


def chart_identity(c: Chart) -> tuple:
    longitude = 180 if c.row.longitude == -180 else c.row.longitude
    return (
        c.utc,
        c.row.latitude,
        longitude,
        finite_or_none(c.row.dut1_s) or 0,
        c.row.culture_id,
    )


@expected
def distinct_charts(m: Model):
    for charts in group_by(m.requests, chart_identity).values():
        yield from (
            (c.id, min(other.id for other in charts), len(charts)) for c in charts
        )


@expected
def stream_request_counts(m: Model):
    def group_key(c: Chart) -> tuple:
        return (
            c.row.requested_at.replace(minute=0, second=0, microsecond=0),
            c.row.culture_id,
        )

    for key, charts in group_by(m.all_requests, group_key).items():
        n_late = sum(
            c.row.received_at - c.row.requested_at > timedelta(minutes=10)
            for c in charts
        )
        yield *key, len(charts), sum(c.reason is not None for c in charts), n_late


@expected
def stream_user_sessions(m: Model):
    user_requests = [c for c in m.all_requests if c.row.user_id is not None]
    for user_id, charts in group_by(user_requests, lambda c: c.row.user_id).items():
        charts.sort(key=lambda c: c.row.requested_at)
        sessions = [charts[:1]]
        for previous, c in pairwise(charts):
            if c.row.requested_at - previous.row.requested_at > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(c)
        for session in sessions:
            span = session[0].row.requested_at, session[-1].row.requested_at
            times = [c.utc for c in session if c.utc]
            yield user_id, *span, len(session), min(times, default=None), max(
                times, default=None
            )


@expected
def adaptive_atlas_pages(m: Model):
    def split_pages(stars: list, depth: int):
        def cell_key(star) -> tuple:
            coords = (
                2**depth * (star.values[5] % 24) / 24,
                2**depth * (star.values[4] + 90) / 180,
            )
            return tuple(
                min(max(math.floor(coord), 0), 2**depth - 1) for coord in coords
            )

        for page, members in group_by(stars, cell_key).items():
            if len(members) > 200 and depth < 20:
                yield from split_pages(members, depth + 1)
            else:
                yield depth, *page, len(members), members[0].hip

    return split_pages(m.stars, 0)
