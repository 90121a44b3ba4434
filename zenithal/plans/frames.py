"""Build chart frames from user-entered times and locations.

A frame holds everything one chart needs: its instant, Earth's position at that instant, and the
unit vectors `centre`, `east` and `north`. It is computed once per chart, before projecting stars.
Observations (`obs_id`) and user requests (`request_id`) go through the same transformations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zenithal.functions.astrometry import INSTANT_COLUMNS
from zenithal.functions.earth import (
    PRECESSION,
    SIDEREAL_TIME,
    site_direction,
    to_celestial,
)
from zenithal.functions.formulas import derive_columns, finite_or_null
from zenithal.functions.projection import AXIS_COLUMNS, CENTRE, chart_axes
from zenithal.functions.times import parse_utc, time_scales, true_terrestrial_time
from zenithal.functions.vectors import Vector
from zenithal.operators.joins import repartition_evenly
from zenithal.plans.ephemeris import (
    POSITION,
    get_body_samples,
    with_interpolated_position,
    with_earth_position,
)
from zenithal.workspace import stage

FRAME_COLUMNS = [*INSTANT_COLUMNS, *AXIS_COLUMNS]

DUT1_SECONDS = f"coalesce({finite_or_null('dut1_s')}, 0)"

_REJECT_REASON = """CASE
    WHEN obs_utc IS NULL THEN 'bad_time'
    WHEN (latitude BETWEEN -90 AND 90) IS NOT TRUE THEN 'bad_latitude'
    WHEN (longitude BETWEEN -180 AND 180) IS NOT TRUE THEN 'bad_longitude'
    WHEN earth_x IS NULL THEN 'no_ephemeris' END"""


class InvalidTimeOrPlace(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


def with_utc(df: DataFrame) -> DataFrame:
    """Add `obs_utc` from `obs_time`, which is either a user-entered string or a TIMESTAMP_NTZ."""
    needs_parsing = dict(df.dtypes)["obs_time"] != "timestamp_ntz"
    return derive_columns(
        df, obs_utc=parse_utc("obs_time") if needs_parsing else "obs_time"
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Add `obs_utc` and deduplicate by `request_id`. Parsing first avoids shuffling the raw text."""
    return with_utc(requests).dropDuplicates(["request_id"])


def with_time_scales(df: DataFrame) -> DataFrame:
    """Add `d_ut1` and `d_tt`, in days since J2000. A missing UT1 - UTC defaults to zero."""
    return derive_columns(
        df, **time_scales("obs_utc", DUT1_SECONDS if "dut1_s" in df.columns else "0")
    )


def validate_instants(df: DataFrame, ephemeris: DataFrame) -> DataFrame:
    """Add the instant columns and `reject_reason`, which is null for valid rows."""
    instants = with_time_scales(df if "obs_utc" in df.columns else with_utc(df))
    return derive_columns(
        with_earth_position(instants, ephemeris), reject_reason=_REJECT_REASON
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reject_reason IS NULL")


def with_leap_second_correction(df: DataFrame) -> DataFrame:
    """Add `tt_minus_utc` and recompute `d_tt` from leap seconds instead of the current fixed offset."""
    return derive_columns(df.drop("d_tt"), **true_terrestrial_time("obs_utc"))


def refine_instants(instants: DataFrame, ephemeris: DataFrame, key: str) -> DataFrame:
    """Correct accepted rows for leap seconds and interpolate Earth's position where samples allow."""
    corrected = derive_columns(with_leap_second_correction(instants), body="'earth'")
    interpolated = with_interpolated_position(
        corrected, get_body_samples(ephemeris, "earth"), key
    )
    position_exprs = {
        old: f"coalesce({new}, {old})"
        for old, new in zip(Vector.named("earth"), POSITION)
    }
    return derive_columns(interpolated, **position_exprs).select(*instants.columns)


def filter_rejected(validated: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Return the raw values and `reject_reason` of the rows that failed validation."""
    return validated.filter("reject_reason IS NOT NULL").select(
        *raw_columns, "reject_reason"
    )


def require_no_rejects(rejects: DataFrame) -> None:
    """Raise `InvalidTimeOrPlace` with a sample row if any rows were rejected."""
    sample_row = rejects.first()
    if sample_row is not None:
        raise InvalidTimeOrPlace(f"{sample_row.reject_reason}: {sample_row.asDict()}")


def with_sidereal_time(instants: DataFrame) -> DataFrame:
    """Add nutation (`dpsi`, `deps`), obliquity (`eps`) and apparent sidereal time (`gast`)."""
    return derive_columns(instants, **SIDEREAL_TIME)


def with_site(locations: DataFrame) -> DataFrame:
    """Add `geocentric_latitude` and the Earth-fixed unit vector `site`."""
    return derive_columns(locations, **site_direction("latitude", "longitude"))


def with_centre(instants: DataFrame) -> DataFrame:
    """Add the zenith as the vector `centre` and as `centre_ra` and `centre_dec` in degrees.

    This is the geocentric zenith, which lies up to 0.19 degrees from the local vertical.
    """
    return derive_columns(
        with_site(with_sidereal_time(instants)),
        **PRECESSION,
        **to_celestial(Vector.named("site"), "centre"),
        centre_ra=CENTRE.longitude(),
        centre_dec=CENTRE.latitude(),
    )


def with_pole(centred: DataFrame) -> DataFrame:
    """Add the vector `pole`, the celestial pole at each row's instant."""
    return derive_columns(centred, **to_celestial(Vector("0D", "0D", "1D"), "pole"))


def build_chart_frames(instants: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return `passthrough_columns` and the chart frame for each accepted row."""
    with_axes = derive_columns(
        with_centre(instants), **chart_axes("centre_ra", "centre_dec")
    )
    return with_axes.select(*passthrough_columns, *FRAME_COLUMNS)


def materialize_frames(
    instants: DataFrame, key: str, *passthrough_columns: str
) -> DataFrame:
    """Build evenly partitioned chart frames and materialize them so they are computed only once."""
    return stage(
        build_chart_frames(repartition_evenly(instants, key), key, *passthrough_columns)
    )
