"""A fixed spatial grid of sky cells, indexed by declination band and right ascension column."""

from pyspark.sql import DataFrame, SparkSession

from zenithal.functions.formulas import select_columns, derive_columns, double
from zenithal.functions.vectors import Vector

N_BANDS, N_COLUMNS = 270, 540
N_CELLS = N_BANDS * N_COLUMNS
CELL_COLUMNS = ["band", "column"]
CELL_DEGREES = double(180 / N_BANDS)


def grid_cell_columns(direction: Vector, prefix: str = "") -> dict[str, str]:
    """Return `<prefix>band` and `<prefix>column` for the cell that contains a direction."""
    band = f"floor(({direction.latitude()} + 90) / {CELL_DEGREES})"
    column = f"floor({direction.longitude()} / {CELL_DEGREES})"
    return {
        f"{prefix}band": f"int(least({band}, {N_BANDS - 1}))",
        f"{prefix}column": f"int(least({column}, {N_COLUMNS - 1}))",
    }


def explode_nearby_cells(
    df: DataFrame, direction: Vector, radius_degrees: str
) -> DataFrame:
    """Explode rows to every `band` and `column` that may be within the radius of a direction."""
    ra_half_width = "degrees(asin(least(1, sin(radians(_reach)) / cos(radians(_dec)))))"
    bounds = {
        "_ra": direction.longitude(),
        "_dec": direction.latitude(),
        "_reach": radius_degrees,
        "_width": f"IF(abs(_dec) + _reach >= 90, 180, {ra_half_width})",
        "_west": f"floor((_ra - _width) / {CELL_DEGREES})",
        "_east": f"least(floor((_ra + _width) / {CELL_DEGREES}), _west + {N_COLUMNS - 1})",
        "_south": f"int(greatest(floor((_dec - _reach + 90) / {CELL_DEGREES}), 0))",
        "_north": f"int(least(floor((_dec + _reach + 90) / {CELL_DEGREES}), {N_BANDS - 1}))",
    }
    bands_df = derive_columns(
        derive_columns(df, **bounds),
        band="explode(sequence(least(_south, _north), _north))",
    )
    cells_df = derive_columns(bands_df, _turn="explode(sequence(_west, _east))")
    return select_columns(
        cells_df, *df.columns, "band", column=f"int(pmod(_turn, {N_COLUMNS}))"
    )


def band_centre_latitude(band: str) -> str:
    """Return the declination of a band's centre, in degrees."""
    return f"(({band} + 0.5D) * {CELL_DEGREES} - 90)"


def all_grid_cells(spark: SparkSession) -> DataFrame:
    """Return one row per grid cell, with its `band` and `column`."""
    cell_ids = spark.range(N_CELLS)
    return select_columns(
        cell_ids, band=f"int(id DIV {N_COLUMNS})", column=f"int(id % {N_COLUMNS})"
    )
