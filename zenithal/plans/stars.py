"""Clean raw star measurements to build the stars table."""

from pyspark.sql import DataFrame

from zenithal.functions.astrometry import AT, CATALOG_DIRECTION, MOTION, STAR_STATE
from zenithal.functions.formulas import (
    select_columns,
    derive_columns,
    double,
    finite_or_null,
    is_finite,
)
from zenithal.functions.vectors import Vector
from zenithal.sources.schemas import STAR_COLUMNS

# Default reference epoch of raw positions.
EPOCH_YEAR = 1991.25

HAS_POSITION = f"({is_finite('ra_icrs')} AND {is_finite('de_icrs')})"

RAW_NAMES = {
    "magnitude": "vmag",
    "parallax_mas": "plx",
    "ra_mas_per_year": "pm_ra",
    "dec_mas_per_year": "pm_de",
    "ra_degrees": "ra_icrs",
    "dec_degrees": "de_icrs",
}


def filter_valid_positions(raw: DataFrame) -> DataFrame:
    """Keep the raw stars or boundary points whose coordinates are both finite."""
    return raw.filter(HAS_POSITION)


def normalize_measurements(raw: DataFrame) -> DataFrame:
    """Add each measurement under its target column name, replacing NaN and infinity with null."""
    return derive_columns(
        raw, **{name: finite_or_null(source) for name, source in RAW_NAMES.items()}
    )


def with_ra_hours(df: DataFrame) -> DataFrame:
    """Add right ascension in hours. The value is not wrapped, so 360 degrees maps to 24."""
    return derive_columns(df, ra_hours="ra_degrees / 15")


def with_epoch(df: DataFrame, epoch_year: float = EPOCH_YEAR) -> DataFrame:
    """Add the reference epoch of the positions as `epoch_year`."""
    return derive_columns(df, epoch_year=double(epoch_year))


def with_star_columns(raw: DataFrame, epoch_year: float = EPOCH_YEAR) -> DataFrame:
    """Add all columns of the stars table to raw measurements without filtering any rows."""
    return with_epoch(with_ra_hours(normalize_measurements(raw)), epoch_year)


def clean_stars(
    catalog: DataFrame, *extra_cols: str, epoch_year: float = EPOCH_YEAR
) -> DataFrame:
    """Build the stars table from catalogue rows with a valid position, keeping `extra_cols`."""
    return with_star_columns(filter_valid_positions(catalog), epoch_year).select(
        *STAR_COLUMNS, *extra_cols
    )


def directions(stars: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols` and each position's unit vector `at`, without applying proper motion."""
    return select_columns(stars, *extra_cols, **CATALOG_DIRECTION)


def compute_star_states(stars: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `hip`, `magnitude`, `extra_cols` and the state needed to propagate each position."""
    return select_columns(stars, "hip", "magnitude", *extra_cols, **STAR_STATE)


def shift_epoch(stars: DataFrame, epoch_year: float) -> DataFrame:
    """Propagate positions to another epoch using proper motion, to match newer sources."""
    shifted = Vector.named("moved")
    shifted_expr = AT + MOTION * f"{double(epoch_year)} - epoch_year"
    return select_columns(
        derive_columns(stars, **STAR_STATE, **shifted_expr.columns("moved")),
        "hip",
        ra_hours=f"pmod({shifted.longitude()} / 15, 24)",
        dec_degrees=shifted.latitude(),
        epoch_year=double(epoch_year),
    )
