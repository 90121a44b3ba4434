"""Declared schemas of the raw sources and of the stored catalogue."""

from dataclasses import dataclass, field

# Used for text sources that do not specify a culture, and as the default standard culture.
DEFAULT_CULTURE_ID = 1


class SourceError(ValueError):
    """Raised when a source has a missing required column, a type mismatch or no usable data."""


@dataclass(frozen=True)
class Source:
    """A raw source definition: column types, optional columns and aliases used in exports."""

    name: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()
    spellings: dict[str, str] = field(default_factory=dict)
    filled: tuple[str, ...] = ()
    """Non-nullable columns. A text line is rejected if any of them is null."""

    @property
    def schema(self) -> str:
        """The columns as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


# Column headers used in star catalogue exports from astronomical data services.
STAR_EXPORT_HEADERS = {
    "hip": "HIP",
    "vmag": "Vmag",
    "plx": "Plx",
    "pm_ra": "pmRA",
    "pm_de": "pmDE",
    "ra_icrs": "_RA.icrs",
    "de_icrs": "_DE.icrs",
}

_MEASUREMENTS = dict.fromkeys(
    ["vmag", "plx", "pm_ra", "pm_de", "ra_icrs", "de_icrs"], "DOUBLE"
)
_TIME_AND_LOCATION_COLUMNS = {
    "culture_id": "BIGINT",
    "obs_time": "STRING",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
    "dut1_s": "DOUBLE",
}

STAR_CATALOG = Source(
    "star_catalog",
    {
        "hip": "BIGINT",
        **_MEASUREMENTS,
        "e_plx": "DOUBLE",
        "b_v": "DOUBLE",
        "inst_mag": "DOUBLE",
        "sp_type": "STRING",
        "field_id": "BIGINT",
        "notes": "STRING",
    },
    optional=("e_plx", "b_v", "inst_mag", "sp_type", "field_id", "notes"),
    spellings=STAR_EXPORT_HEADERS,
    filled=("hip",),
)
STAR_REVISIONS = Source(
    "star_revisions",
    {
        "revision_id": "BIGINT",
        "hip": "BIGINT",
        "change_kind": "STRING",
        **_MEASUREMENTS,
        "revised_at": "TIMESTAMP_NTZ",
        "received_at": "TIMESTAMP_NTZ",
    },
    filled=("revision_id", "hip", "revised_at", "received_at"),
)
STAR_EXPORTS = Source(
    "star_exports",
    {
        "file_id": "BIGINT",
        "file_name": "STRING",
        "landed_at": "TIMESTAMP_NTZ",
        "file_text": "STRING",
    },
)
SKY_CULTURES = Source(
    "sky_cultures",
    {
        "culture_id": "BIGINT",
        "culture_name": "STRING",
        "is_standard": "BOOLEAN",
        "doc_json": "STRING",
    },
)
BOUNDARY_POINTS = Source(
    "boundary_points",
    {
        "src_pos": "BIGINT",
        "culture_id": "BIGINT",
        "cst": "STRING",
        "point_type": "STRING",
        "ra_icrs": "DOUBLE",
        "de_icrs": "DOUBLE",
    },
    spellings={"point_type": "type", "ra_icrs": "_RA.icrs", "de_icrs": "_DE.icrs"},
    filled=("src_pos", "culture_id"),
)
OBSERVATIONS = Source(
    "observations",
    {"obs_id": "BIGINT", **_TIME_AND_LOCATION_COLUMNS},
    optional=("dut1_s",),
    filled=("obs_id",),
)
CHART_REQUESTS = Source(
    "chart_requests",
    {
        "request_id": "BIGINT",
        "user_id": "BIGINT",
        **_TIME_AND_LOCATION_COLUMNS,
        "requested_at": "TIMESTAMP_NTZ",
        "received_at": "TIMESTAMP_NTZ",
    },
    optional=("dut1_s",),
    filled=("request_id", "requested_at", "received_at"),
)
EPHEMERIS = Source(
    "ephemeris",
    {
        "body": "STRING",
        "day_no": "BIGINT",
        "x_au": "DOUBLE",
        "y_au": "DOUBLE",
        "z_au": "DOUBLE",
    },
    filled=("body", "day_no"),
)

# Measurement columns of the stars table, in schema order.
STAR_VALUE_COLUMNS = [
    "magnitude",
    "parallax_mas",
    "ra_mas_per_year",
    "dec_mas_per_year",
    "dec_degrees",
    "ra_hours",
]
STAR_COLUMNS = ["hip", *STAR_VALUE_COLUMNS, "epoch_year"]

STARS = "stars"
BOUNDARIES = "constellation_boundaries"
EDGES = "constellation_edges"

CATALOG_SCHEMAS = {
    STARS: "hip BIGINT, " + ", ".join(f"{name} DOUBLE" for name in STAR_COLUMNS[1:]),
    BOUNDARIES: """id BIGINT, culture_id BIGINT, iau_abbreviation STRING, dec_degrees DOUBLE,
                   ra_hours DOUBLE, vertex_order INT, epoch_year DOUBLE""",
    EDGES: """id BIGINT, culture_id BIGINT, iau_abbreviation STRING, iau_name STRING,
              segment INT, hip BIGINT, epoch_year DOUBLE""",
}
