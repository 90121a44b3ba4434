"""In-memory reference model of the source tables, cleaned row by row."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime
from functools import cached_property
from types import SimpleNamespace as Row

import numpy as np
import pyarrow.parquet as pq

from tests.brute_force import sphere

RADIANS_PER_MAS = math.radians(1 / 3.6e6)
EXPORT_HEADERS = ["HIP", "Vmag", "Plx", "pmRA", "pmDE", "_RA.icrs", "_DE.icrs"]


def finite_or_none(value):
    return value if value is not None and math.isfinite(value) else None


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def brightness(star) -> tuple:
    return math.inf if star.magnitude is None else star.magnitude, star.hip


def connected_components(neighbours: dict) -> list[set]:
    components, visited = [], set()
    for node in neighbours:
        if node not in visited:
            members, frontier = set(), {node}
            while frontier:
                members |= frontier
                frontier = {
                    other for member in frontier for other in neighbours[member]
                } - members
            components.append(members)
            visited |= members
    return components


def clean(raw) -> Row | None:
    """Convert a raw row to a star record, or return None if its coordinates are invalid.

    The record's `values` field holds the stored columns after `hip`.
    """
    if finite_or_none(raw.ra_icrs) is None or finite_or_none(raw.de_icrs) is None:
        return None
    measurements = [
        finite_or_none(value) for value in (raw.vmag, raw.plx, raw.pm_ra, raw.pm_de)
    ]
    return Row(
        raw=raw,
        hip=raw.hip,
        magnitude=measurements[0],
        parallax=measurements[1],
        motion=measurements[2:],
        values=(*measurements, raw.de_icrs, raw.ra_icrs / 15, 1991.25),
        at=sphere.direction(raw.ra_icrs, raw.de_icrs),
    )


def parse_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)(?:[T ]?(\d\d):(\d\d):(\d\d))?", text or "", re.A
    )
    try:
        return match and datetime(*map(int, match.groups("0")))
    except ValueError:
        return None


class Chart:
    """A chart for one time and location, whose orientation is computed if the inputs are valid."""

    def __init__(self, model: "Model", row: Row, utc: datetime | None):
        self.model, self.row, self.utc = model, row, utc
        self.id = getattr(row, "request_id", None) or getattr(row, "obs_id", 0)
        self.reason = self._check()
        if self.reason is None:
            self._orient()

    def _check(self) -> str | None:
        if self.utc is None:
            return "bad_time"
        for name, limit in (("latitude", 90), ("longitude", 180)):
            if (
                finite_or_none(getattr(self.row, name)) is None
                or abs(getattr(self.row, name)) > limit
            ):
                return f"bad_{name}"
        days = (self.utc - datetime(2000, 1, 1, 12)).total_seconds() / 86400
        self.d_ut1 = days + (finite_or_none(self.row.dut1_s) or 0) / 86400
        self.d_tt = days + 69.184 / 86400
        self.earth = self.model.position("earth", self.d_tt)
        return "no_ephemeris" if self.earth is None else None

    def _orient(self) -> None:
        t = self.d_tt / 36525
        node = 125.04452 - 1934.136261 * t
        sun = 280.4665 + 36000.7698 * t
        phases = np.radians([node, 2 * sun, 2 * (218.3165 + 481267.8813 * t), 2 * node])
        self.dpsi = np.sin(phases) @ [-17.20, -1.32, -0.23, 0.21]
        self.deps = np.cos(phases) @ [9.20, 0.57, 0.10, -0.09]
        self.eps = 84381.406 - 46.836769 * t
        equinox_correction = np.polyval([1.3915817, 4612.156534, 0.014506], t)
        equinox_correction += self.dpsi * math.cos(math.radians(self.eps / 3600))
        earth_rotations = 0.7790572732640 + 1.00273781191135448 * self.d_ut1
        self.gast = (360 * earth_rotations + equinox_correction / 3600) % 360
        rotations = [
            (3, np.polyval([0.01801828, 0.2988499, 2306.083227, 2.650545], t)),
            (2, -np.polyval([-0.04182264, -0.4294934, 2004.191903, 0], t)),
            (3, np.polyval([0.01826837, 1.0927348, 2306.077181, -2.650545], t)),
            (1, -self.eps),
            (3, self.dpsi),
            (1, self.eps + self.deps),
            (3, -self.gast * 3600),
        ]
        to_celestial = np.linalg.multi_dot(
            [sphere.rotation_matrix(axis, angle / 3600) for axis, angle in rotations]
        )
        tan_geocentric_lat = (1 - 1 / 298.257223563) ** 2 * math.tan(
            math.radians(self.row.latitude)
        )
        self.centre = to_celestial @ sphere.direction(
            self.row.longitude, math.degrees(math.atan(tan_geocentric_lat))
        )
        self.pole = to_celestial[:, 2]
        self.ra, self.dec = sphere.to_spherical_angles(self.centre)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return sphere.project(vectors, self.ra, self.dec)

    def sights(self, stars: list) -> np.ndarray:
        astrometry = [
            (
                s.raw.ra_icrs,
                s.raw.de_icrs,
                s.motion[0] or 0,
                s.motion[1] or 0,
                s.parallax or 0,
            )
            for s in stars
        ]
        ra, dec, pm_ra, pm_dec, parallax = np.array(astrometry).reshape(-1, 5).T
        directions, (east, north) = sphere.direction(ra, dec), sphere.east_and_north(
            ra, dec
        )
        years = (
            self.d_tt + 8.75 * 365.25 + directions @ self.earth / 173.1446326742
        ) / 365.25
        motion_offset = (pm_ra * east.T + pm_dec * north.T) * years
        parallax_offset = np.outer(np.where(parallax > 0, parallax, 1e-6), self.earth)
        return sphere.unit(
            directions + (motion_offset.T - parallax_offset) * RADIANS_PER_MAS
        )

    def place(self, stars: list) -> list[tuple]:
        """Project the stars onto the chart, returning (star, x, y) tuples."""
        return [
            (s, x, y)
            for s, (x, y) in zip(stars, self.project(self.sights(stars)).tolist())
        ]

    def visible(self, stars: list) -> list[tuple]:
        return [
            (star, x, y) for star, x, y in self.place(stars) if math.hypot(x, y) <= 1
        ]

    def sun_altitude(self) -> float | None:
        sun = None if self.reason else self.model.position("sun", self.d_tt)
        if sun is None:
            return None
        return 90 - sphere.degrees_between(self.centre, sphere.unit(sun - self.earth))

    @cached_property
    def figures(self) -> dict[tuple, list]:
        """Projected figure lines, keyed by (abbreviation, name)."""
        return {
            figure[1:]: [self.place(line) for line in lines]
            for figure, lines in self.model.drawn_figures.items()
            if figure[0] == self.row.culture_id
        }

    @cached_property
    def polygons(self) -> dict[tuple, list]:
        """Projected boundary rings, keyed by (abbreviation, name)."""
        return {
            figure[1:]: self.project(self.model.full_rings[figure[:2]]).tolist()
            for figure in self.model.figures
            if figure[0] == self.row.culture_id and figure[:2] in self.model.full_rings
        }


class Model:
    """A lazily loaded, in-memory view of a directory of Parquet source tables."""

    def __init__(self, data_dir: str):
        self.folder = data_dir

    def table(self, name: str) -> list[Row]:
        return [
            Row(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def stars(self) -> list[Row]:
        """Cleaned stars, sorted brightest first."""
        return sorted(
            filter(None, map(clean, self.table("star_catalog"))), key=brightness
        )

    @cached_property
    def star(self) -> dict[int, Row]:
        return {star.hip: star for star in self.stars}

    @cached_property
    def directions(self) -> np.ndarray:
        return np.array([star.at for star in self.stars])

    def down_to(self, max_magnitude: float = math.inf) -> list[Row]:
        return [
            s
            for s in self.stars
            if s.magnitude is not None and s.magnitude <= max_magnitude
        ]

    def near(self, vector: np.ndarray, radius: float) -> list[tuple]:
        """Return (star, angular separation) for each star within `radius` degrees of `vector`."""
        candidates = np.flatnonzero(
            self.directions @ vector >= math.cos(math.radians(radius)) - 1e-9
        )
        separations = sphere.degrees_between(self.directions[candidates], vector)
        return [
            (self.stars[i], sep)
            for i, sep in zip(candidates, separations)
            if sep <= radius
        ]

    @cached_property
    def companions(self) -> dict[int, dict[int, float]]:
        """Separations in arcseconds from each star to every other star within 5 arcseconds."""
        return {
            star.hip: {
                s.hip: 3600 * d
                for s, d in self.near(star.at, 5 / 3600)
                if s is not star
            }
            for star in self.stars
        }

    @cached_property
    def samples(self) -> dict[tuple, np.ndarray]:
        rows = self.table("ephemeris")
        samples = {(r.body, r.day_no): np.array([r.x_au, r.y_au, r.z_au]) for r in rows}
        return {
            key: value for key, value in samples.items() if np.isfinite(value).all()
        }

    def position(self, body: str, d_tt: float) -> np.ndarray | None:
        day = math.floor(d_tt)
        if (body, day) not in self.samples or (body, day + 1) not in self.samples:
            return None
        fraction = d_tt - day
        return (1 - fraction) * self.samples[body, day] + fraction * self.samples[
            body, day + 1
        ]

    @cached_property
    def all_requests(self) -> list[Chart]:
        rows = {row.request_id: row for row in self.table("chart_requests")}
        return [Chart(self, row, parse_time(row.obs_time)) for row in rows.values()]

    @cached_property
    def requests(self) -> list[Chart]:
        return [chart for chart in self.all_requests if chart.reason is None]

    @cached_property
    def observations(self) -> list[Chart]:
        charts = [
            Chart(self, row, parse_time(row.obs_time))
            for row in self.table("observations")
        ]
        return sorted(
            (chart for chart in charts if chart.reason is None), key=lambda c: c.id
        )

    @cached_property
    def rings(self) -> dict[tuple, list[tuple]]:
        """Closed (ra, dec) rings keyed by (culture, abbreviation), in order of first appearance."""
        points = [
            p
            for p in sorted(self.table("boundary_points"), key=lambda p: p.src_pos)
            if p.point_type == "O"
            and None
            not in (p.cst, finite_or_none(p.ra_icrs), finite_or_none(p.de_icrs))
        ]
        rings = group_by(points, lambda p: (p.culture_id, p.cst))
        return {
            key: [(p.ra_icrs, p.de_icrs) for p in [*ps, ps[0]]]
            for key, ps in rings.items()
        }

    @cached_property
    def full_rings(self) -> dict[tuple, np.ndarray]:
        rings = {key: points for key, points in self.rings.items() if len(points) >= 4}
        return {
            key: sphere.direction(*np.array(points).T) for key, points in rings.items()
        }

    @cached_property
    def standard_cultures(self) -> set[int]:
        return {row.culture_id for row in self.table("sky_cultures") if row.is_standard}

    @cached_property
    def documents(self) -> dict[int, tuple[str, list]]:
        """Parse status and entries for each culture. Entries are empty unless the status is 'ok'."""
        rows = sorted(self.table("sky_cultures"), key=lambda row: row.culture_id)
        return {row.culture_id: _read_document(row.doc_json) for row in rows}

    @cached_property
    def edges(self) -> list[tuple]:
        return [
            (
                culture_id,
                entry["iau"].upper(),
                entry["common_name"]["english"],
                segment,
                token,
            )
            for culture_id, (_, entries) in self.documents.items()
            for entry in entries
            for segment, line in enumerate(entry["lines"])
            for token in line
            if type(token) is int and -(2**63) <= token < 2**63
        ]

    @cached_property
    def figures(self) -> dict[tuple, list[list[int]]]:
        """Each figure's lines as lists of HIP IDs, ordered by segment."""
        figures = defaultdict(list)
        for key, line in sorted(group_by(self.edges, lambda edge: edge[:4]).items()):
            figures[key[:3]].append([edge[4] for edge in line])
        return dict(figures)

    @cached_property
    def drawn_figures(self) -> dict[tuple, list[list[Row]]]:
        figures = {}
        for figure, lines in self.figures.items():
            resolved = [
                [self.star[hip] for hip in line if hip in self.star] for line in lines
            ]
            if valid_lines := [line for line in resolved if len(line) >= 2]:
                figures[figure] = valid_lines
        return figures

    @cached_property
    def figure_stars(self) -> dict[tuple, set[int]]:
        figures = self.drawn_figures.items()
        return {
            figure: {star.hip for line in lines for star in line}
            for figure, lines in figures
        }

    @cached_property
    def revisions(self) -> dict[int, list[Row]]:
        """Deduplicated upserts and deletes for each star, oldest first.

        Each revision's `star` field holds the resulting record, or None if deleted or invalid.
        """
        rows = {row.revision_id: row for row in self.table("star_revisions")}.values()
        changes = [row for row in rows if row.change_kind in ("upsert", "delete")]
        for row in changes:
            row.star = clean(row) if row.change_kind == "upsert" else None
        changes.sort(key=lambda row: (row.revised_at, row.revision_id))
        return group_by(changes, lambda row: row.hip)

    @cached_property
    def exports(self) -> list[Row]:
        """Export files, oldest first, with parse results in `status`, `good` and `n_bad`."""
        files = sorted(
            self.table("star_exports"), key=lambda f: (f.landed_at, f.file_id)
        )
        for file in files:
            file.status, file.good, file.n_bad = _read_export(file.file_text or "")
        return files

    @cached_property
    def exported_stars(self) -> list[tuple]:
        """The latest valid export record for each star, as (star, file_id, line_no)."""
        latest_by_hip = {}
        for file in self.exports:
            for line_no, raw in file.good:
                if star := clean(raw):
                    latest_by_hip[star.hip] = star, file.file_id, line_no
        return list(latest_by_hip.values())


def _read_document(text: str | None) -> tuple[str, list]:
    def get_field(value, name):
        return value.get(name) if isinstance(value, dict) else None

    try:
        entries = get_field(json.loads(text or ""), "constellations")
    except ValueError:
        return "bad_json", []
    if not isinstance(entries, list):
        return "no_constellations", []
    for entry in entries:
        labels = get_field(entry, "iau"), get_field(
            get_field(entry, "common_name"), "english"
        )
        if not all(isinstance(label, str) for label in labels):
            return "bad_label", []
    for lines in (entry.get("lines") for entry in entries):
        if not isinstance(lines, list) or not all(
            isinstance(line, list) for line in lines
        ):
            return "bad_lines", []
    return "ok", entries


def _read_export(text: str) -> tuple[str, list, int]:
    numbered_lines = enumerate(text.replace("\r\n", "\n").split("\n"), start=1)
    lines = [
        (line_no, line) for line_no, line in numbered_lines if line and line[0] != "#"
    ]
    if not lines:
        return "empty", [], 0
    separator = "\t" if "\t" in lines[0][1] else ","
    (_, header), *data = [
        (n, [f.strip(" ") for f in line.split(separator)]) for n, line in lines
    ]
    if any(header.count(column) != 1 for column in EXPORT_HEADERS):
        return "bad_header", [], 0
    valid_rows = []
    for line_no, fields in data:
        if len(fields) != len(header):
            continue
        hip, *numbers = (fields[header.index(column)] for column in EXPORT_HEADERS)
        are_decimal = all(
            re.fullmatch(r"|[-+]?\d+|[-+]?\d+\.\d+", n, re.A) for n in numbers
        )
        if are_decimal and hip.isascii() and hip.isdigit() and len(hip) <= 18:
            names = ["vmag", "plx", "pm_ra", "pm_de", "ra_icrs", "de_icrs"]
            values = {name: float(n) if n else None for name, n in zip(names, numbers)}
            valid_rows.append((line_no, Row(hip=int(hip), **values)))
    return "ok" if valid_rows else "no_rows", valid_rows, len(data) - len(valid_rows)
