"""Small synthetic source tables for tests, covering edge cases and malformed rows."""

import cmath
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from zenithal.sources import schemas

NAN, INF = math.nan, math.inf
ARCSEC = 1 / 3600

# DST starts on this date in the test session time zone (02:00 jumps to 03:00).
START = datetime(2025, 3, 9)

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_table(output_dir: Path, source: schemas.Source, rows: list[dict]) -> str:
    """Write a source table to Parquet and return its path. Missing columns default to null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in source.columns.items()]
    )
    path = output_dir / f"{source.name}.parquet"
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def make_edge_case_tables() -> list[tuple[schemas.Source, list[dict]]]:
    """Generate all source tables, with the rows of each shuffled."""
    rng = random.Random(7)
    stars = _make_stars(rng)
    tables = [
        (schemas.STAR_CATALOG, stars),
        (schemas.STAR_REVISIONS, _make_revisions(rng, stars)),
        (schemas.STAR_EXPORTS, _make_exports(stars)),
        (schemas.SKY_CULTURES, _make_cultures(rng)),
        (schemas.BOUNDARY_POINTS, _make_boundary_points(rng)),
        (schemas.OBSERVATIONS, _make_observations()),
        (schemas.CHART_REQUESTS, _make_requests(rng)),
        (schemas.EPHEMERIS, _make_ephemeris()),
    ]
    return [(source, rng.sample(rows, len(rows))) for source, rows in tables]


def _make_stars(rng: random.Random) -> list[dict]:
    stars = []

    def add_star(ra: float | None, dec: float | None, **overrides) -> None:
        colour = rng.uniform(-0.3, 1.8)
        magnitude = round(rng.uniform(0, 12), 1)
        defaults = {
            "hip": len(stars) + 1,
            "vmag": magnitude,
            "plx": rng.uniform(-5, 300),
            "pm_ra": rng.gauss(0, 40),
            "pm_de": rng.gauss(0, 40),
            "e_plx": 0.2 + magnitude / 5,
            "b_v": colour,
            "sp_type": "OBAFGKM"[int((colour + 0.3) / 0.3)] + "5V",
            "field_id": rng.choice([1, 1, 1, 2, 3, None]),
        }
        star = defaults | {"ra_icrs": ra, "de_icrs": dec} | overrides
        base_mag = star["vmag"] if star["vmag"] is not None else magnitude
        stars.append(
            {"inst_mag": base_mag + 0.3 + 0.5 * colour - 0.1 * colour**2} | star
        )

    for _ in range(500):
        add_star(rng.uniform(0, 360), math.degrees(math.asin(rng.uniform(-1, 1))))
    for ra, dec in [(None, 5), (NAN, 5), (5, INF), (5, None)]:
        add_star(ra, dec, field_id=9)
    for bad in (None, NAN, INF, -INF):
        add_star(
            rng.uniform(0, 360),
            12,
            vmag=bad,
            plx=bad,
            pm_ra=bad,
            field_id=8,
            sp_type=None,
        )
        add_star(
            rng.uniform(0, 360), -12, pm_de=bad, b_v=bad, inst_mag=bad, sp_type=" k"
        )
    add_star(77, 7, plx=0.0, field_id=7, sp_type="")
    add_star(78, 8, hip=2**40, vmag=-1.3, pm_ra=2e6, pm_de=-1e6)
    add_star(79, 9, hip=-5, vmag=1.5)
    # Coordinates near the RA wraparound and the poles, plus out-of-range values.
    for ra, dec in [
        (0, 20),
        (360, 20),
        (360 - ARCSEC, 20),
        (-0.0, 21),
        (-30, 10),
        (400, 100),
    ]:
        add_star(ra, dec, vmag=3.0)
    for ra, dec in [
        (10, 90),
        (200, 90 - ARCSEC),
        (20, 90 - 3 * ARCSEC),
        (123, -90),
        (3, -88),
    ]:
        add_star(ra, dec, vmag=4.0)
    add_star(135, -90, vmag=11.0, pm_ra=None, pm_de=0.0)
    # A chain of closely spaced stars, and two stars with null magnitudes.
    for step in range(25):
        add_star(150, -40 + 4 * step * ARCSEC, vmag=9.0)
    for _ in range(2):
        add_star(160, -45, vmag=None)
    # Many stars at one position plus a companion, and a co-moving cluster with sparse edges.
    for _ in range(230):
        add_star(200, 30, pm_ra=80.0, pm_de=0.0, vmag=round(rng.uniform(7, 12), 1))
    add_star(200, 30 + 4.5 * ARCSEC, pm_ra=82.0, pm_de=0.0, vmag=8.0)
    for _ in range(60):
        motion = {"pm_ra": rng.gauss(-60, 1.2), "pm_de": rng.gauss(24, 1.2)}
        add_star(rng.gauss(0, 0.08) % 360, rng.gauss(-10, 0.08), vmag=10.0, **motion)
    return stars


def _make_revisions(rng: random.Random, stars: list[dict]) -> list[dict]:
    revisions = []
    value_columns = ["vmag", "plx", "pm_ra", "pm_de", "ra_icrs", "de_icrs"]
    for revision_id in range(1, 260):
        star = rng.choice(
            [stars[0], rng.choice(stars[:40]), rng.choice(stars[495:515])]
        )
        change = rng.choice([{}, {}, {"vmag": 5.5}, {"plx": NAN}, {"de_icrs": None}])
        kind = rng.choice(["upsert"] * 6 + ["delete", "delete", "UPSERT", None])
        revisions.append(
            {
                name: None if kind == "delete" else (star | change)[name]
                for name in value_columns
            }
            | {
                "revision_id": revision_id,
                "hip": star["hip"] + rng.choice([0] * 9 + [90_000]),
                "change_kind": kind,
                "revised_at": START + timedelta(minutes=30 * rng.randrange(40)),
                "received_at": START + timedelta(minutes=rng.randrange(20_000)),
            }
        )
    return revisions + revisions[::11]


def _make_exports(stars: list[dict]) -> list[dict]:
    header = "HIP,Vmag,Plx,pmRA,pmDE,_RA.icrs,_DE.icrs"
    remeasured = [
        f"{s['hip']},5,1,2,3,{s['ra_icrs']:.4f},{s['de_icrs']:.4f}" for s in stars[:30]
    ]
    texts = [
        "\n".join(["# remeasured", "", header, *remeasured, *remeasured[:3], ""]),
        "\r\n".join(
            [header, "1, 6.5 ,,+2,-3.25,10,20", "2,1,1,1,1,,5", header, "---", " "]
        ),
        "_DE.icrs\tnote\t HIP \tVmag\tPlx\tpmRA\tpmDE\t_RA.icrs\n20\ta,b\t0007\t\t\t\t\t359.9999",
        f"{header}\n70001,1,1,1,1,200,30\n70002,1,1,1,1,300,89.9999\n70003,1,1,1,1,200,30\n",
        f"{header}\n3,1e3,1,1,1,1,1\n3,.5,1,1,1,1,1\n3,5.,1,1,1,1,1\n-3,1,1,1,1,1,1\n３,1,1,1,1,1,1",
        f"{header}\n{'9' * 19},1,1,1,1,1,1\n{'9' * 18},1,1,1,1,1,1\n4,1,1,1,1,1\n4,1,1,1,1,1,1,",
        f"{header}\n5,1,1,1,1,1,1\r6,1,1,1,1,1,1\n8,1,1,1,1,1,1\r",
        f"{header},HIP\n1,1,1,1,1,1,1,1",
        f"\ufeff{header}\n1,1,1,1,1,1,1",
        header.lower() + "\n1,1,1,1,1,1,1",
        header,
        "<html>busy</html>",
        "# only a comment\n\n",
        "",
        None,
        f"{header}\n1,7.5,1,1,1,11,21\n9,1,1,1,1,1,1",
    ]
    return [
        {
            "file_id": index - 1,
            "file_name": "stars.csv.gz" if index % 2 else "stars.csv",
            "landed_at": START + timedelta(hours=index % 2),
            "file_text": text,
        }
        for index, text in enumerate(texts)
    ]


def make_culture_entry(iau, english_name, lines) -> dict:
    """Build one constellation entry for a sky culture document."""
    return {"iau": iau, "common_name": {"english": english_name}, "lines": lines}


def document(*entries) -> str:
    """Serialise the given entries as a sky culture JSON document."""
    return json.dumps({"about": "made up", "constellations": entries})


def _make_cultures(rng: random.Random) -> list[dict]:
    def make_lines(n_stars: int) -> list[list[int]]:
        return [rng.choices(range(1, n_stars), k=rng.randint(2, 5)) for _ in range(2)]

    valid_doc = document(make_culture_entry("Aaa", "Arrow", [[1, 2]]))
    documents = [
        document(
            *(
                make_culture_entry(f"t{n}", f"Tile {n}", make_lines(60))
                for n in range(12)
            )
        ),
        document(
            make_culture_entry(
                "Bow",
                "Bow & <Tie>",
                [["thin", 1, 99_999, 3], [], [3, 4, 501, 502, 1, 3, 3]],
            ),
            make_culture_entry("Bow", "Bow & <Tie>", [[7, 8], [9]]),
            make_culture_entry(
                "bow",
                "Second name ",
                [[2, "4", 4.0, None, True, [5], 2**63, {"a": 1}, 1]],
            ),
            make_culture_entry(
                "Ser", "Serpent", [[2**40, -5, 505, 516, 517, 519, 522]]
            ),
            make_culture_entry("straße", "Étoile 😀", [list(range(100, 160))]),
            make_culture_entry(
                "Wig", "Unknown stars", [[88_888, 88_889], [10, 88_888]]
            ),
            make_culture_entry("Two", "Too short", [[300, 301]]),
            make_culture_entry("", "", [[11, 11]]),
            make_culture_entry("Big", "No vertices", []),
        ),
        document(
            *(
                make_culture_entry(f"t{n}", f"Other {n}", make_lines(90))
                for n in range(6)
            )
        ),
        f"\n {document()} \n",
        None,
        "",
        valid_doc[:-2],
        valid_doc + " trailing",
        valid_doc + "]",
        f"{valid_doc},{valid_doc}",
        "null",
        f"[{valid_doc}]",
        json.dumps({"constellations": "[]"}),
        json.dumps({"Constellations": []}),
        document(make_culture_entry(7, "Number", [])),
        document(make_culture_entry("Aaa", None, "also bad")),
        document(None),
        document(make_culture_entry("Aaa", "Flat", [1, 2])),
        document(make_culture_entry("Aaa", "Null line", [[1, 2], None])),
        document({"iau": "Aaa", "common_name": {"english": "No lines"}}),
    ]
    return [
        {
            "culture_id": n,
            "culture_name": f"c{n}",
            "is_standard": n in (1, 5),
            "doc_json": text,
        }
        for n, text in enumerate(documents, start=1)
    ]


def _make_boundary_points(rng: random.Random) -> list[dict]:
    meridians = [17.0 + 60 * n for n in range(6)]
    rings = {
        (1, "NORTH"): [(ra, 50.0) for ra in meridians],
        (1, "SOUTH"): [(ra, -50.0) for ra in meridians],
    }
    for n in range(12):
        west = meridians[n % 6 - 1]
        east = meridians[n % 6]
        cap_dec = 50.0 if n < 6 else -50.0
        rings[1, f"T{n}"] = [(west, 1.0), (east, 1.0), (east, cap_dec), (west, cap_dec)]

    def make_radial_ring(
        ra: float, dec: float, radii: list[float]
    ) -> list[tuple[float, float]]:
        angles = [2 * math.pi * n / len(radii) for n in range(len(radii))]
        return [
            (ra + r * math.cos(t), dec + r * math.sin(t)) for r, t in zip(radii, angles)
        ]

    edge_case_rings = {
        "BOW": [(10, -20), (50, 20), (50, -20), (10, 20)],
        "SER1": [(100, 0), (110, 0), (110, 0), (110, 10), (100, 0)],
        " ser2 ": [(350, -5), (360, -25), (15, -5), (5, 25)],
        "ONE": [(5, 5)],
        "TWO": [(5, 5), (6, 6)],
        "WIG": make_radial_ring(200, 10, [rng.uniform(15, 55) for _ in range(150)]),
        "KNOT": [(rng.uniform(250, 330), rng.uniform(-40, 40)) for _ in range(40)],
        "EQUATOR": [(0, 0), (90, 0), (180, 0), (270, 0)],
        "FLAT": [(40, 0), (40, 10), (40, 20), (40, 30), (45, 15)],
        "TINY": make_radial_ring(200, 30, [0.01] * 5),
        # Most of this ring's vertices are far north, so its interior covers over half the sky.
        "BIG": [(ra, -40) for ra in range(20, 341, 40)]
        + [(340 + 2 * n, 70) for n in range(21)],
        # Two lobes with opposite winding that share one vertex, and a zero-width spike.
        "EIGHT": [(60, 0), (90, 25), (90, -25), (60, 0), (20, 30), (20, -30)],
        "SPIKE": [
            (120, -60),
            (170, -60),
            (170, -20),
            (175, 30),
            (170, -20),
            (120, -20),
        ],
    }
    rings |= {(2, name): points for name, points in edge_case_rings.items()}
    rings |= {(5, name): points for name, points in edge_case_rings.items()}
    rings[3, "T0"] = rings[3, "COPY"] = rings[3, "t1"] = rings[1, "T0"]

    pending = {ring_key: list(points) for ring_key, points in rings.items()}
    rows = []
    while pending:
        culture_id, name = ring_key = rng.choice(list(pending)[:3])
        ra, dec = pending[ring_key].pop(0)
        if not pending[ring_key]:
            del pending[ring_key]
        point = {"culture_id": culture_id, "cst": name, "point_type": "O"}
        point |= {"ra_icrs": float(ra), "de_icrs": float(dec)}
        bad_values = [
            {"point_type": "I"},
            {"point_type": None},
            {"cst": None},
            {"ra_icrs": NAN},
        ]
        rows += (
            [point | rng.choice(bad_values), point] if rng.random() < 0.1 else [point]
        )
    return [row | {"src_pos": 3 * n**3 - 50} for n, row in enumerate(rows)]


def _make_observations() -> list[dict]:
    rows = [
        (1, "2025-06-04T02:00:00", -21.232989, -44.998945, None),
        (2, "2025-03-09 02:30:00", 90.0, 10.0, 0.4),
        (None, "2025-11-0113:00:00", 40.0, -180.0, NAN),
        (5, "2025-08-20", -55.0, 70.0, -0.3),
        (1, "2025-06-04T02:00:00Z", 0.0, 0.0, None),
        (1, "2025-06-04", 90.01, 0.0, None),
        (1, "1987-06-04", 0.0, 0.0, None),
    ]
    return [
        dict(zip(schemas.OBSERVATIONS.columns, (10 - n, *row)))
        for n, row in enumerate(rows)
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    bad_times = [
        None,
        "",
        "2025-02-30",
        "0000-01-01",
        "2025-6-4",
        " 2025-06-04",
        "2025-06-04\n",
        "2025-06-04T24:00:00",
        "2025-06-04T02:00:60",
        "2025-06-04T02:00:00.5",
        "２０２５-06-04",
    ]
    # Times near gaps in the ephemeris or outside its date range.
    edge_times = [
        "0001-01-01",
        "9999-12-31",
        "2025-03-19T11:00:00",
        "2025-03-20",
        "2025-04-09",
    ]
    edge_times += ["2025-03-18T13:00:00", "2025-04-29", "2025-04-27T20:00:00"]
    same_chart = {
        "culture_id": None,
        "latitude": 0.0,
        "longitude": 180.0,
        "obs_time": "2025-07-01",
    }
    edge_cases = [
        *({"obs_time": time} for time in bad_times + edge_times),
        *({"latitude": value} for value in (None, NAN, 90.01, -INF, 90.0, -90.0)),
        *({"longitude": value} for value in (None, NAN, -180.01, 180.0, -180.0)),
        {"latitude": 90.0, "obs_time": "2025-01-28T20:00:00"},
        {"latitude": 48.7, "obs_time": "2025-06-21"},
        same_chart,
        same_chart | {"latitude": -0.0, "longitude": -180.0, "dut1_s": INF},
        same_chart | {"obs_time": "2025-07-0100:00:00", "dut1_s": -0.0},
        same_chart | {"culture_id": 0},
    ]
    requests = []
    for request_id, overrides in enumerate(edge_cases + [{}] * 60, start=1):
        obs_time = datetime(2025, 5, 2) + timedelta(seconds=rng.randrange(20_000_000))
        requested_at = START + timedelta(days=rng.choice([0, 0, 0, 1, 6, 7]))
        requested_at += timedelta(minutes=15 * rng.randrange(24))
        defaults = {
            "request_id": request_id,
            "user_id": rng.choice([1, 1, 1, 2, 3, None]),
            "culture_id": rng.choice([1, 1, 2, 2, 2, 3, 5, 404, None]),
            "obs_time": obs_time.isoformat(),
            "latitude": rng.uniform(-80, 80),
            "longitude": rng.uniform(-180, 180),
            "requested_at": requested_at,
            "received_at": requested_at
            + timedelta(minutes=rng.choice([0, 10, 11, 20_000])),
        }
        requests.append(defaults | overrides)
    return requests + requests[::7]


def _make_ephemeris() -> list[dict]:
    missing = {("earth", 9210), ("sun", 9250), ("mars", 9300)}
    rows = []
    for day in range(9120, 9510):
        earth_longitude = math.radians(100.46 + 0.985609 * day)
        earth = cmath.rect(1, earth_longitude)
        ecliptic_coords = {
            "earth": earth,
            "Earth": earth,
            "moon": earth + cmath.rect(0.00257, day / 4.35),
            "sun": cmath.rect(0.005, day / 700),
            "mars": cmath.rect(1.5, day / 109),
            "": cmath.rect(5, day / 690),
        }
        for body, coords in ecliptic_coords.items():
            x = NAN if (body, day) == ("earth", 9230) else coords.real
            y = coords.imag
            if (body, day) not in missing:
                position = {"x_au": x, "y_au": 0.9175 * y, "z_au": 0.3978 * y}
                rows.append({"body": body, "day_no": day} | position)
    return rows
