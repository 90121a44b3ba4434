"""Daily positions of solar-system bodies, and interpolation between them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    size,
    sort_array,
    struct,
)

from zenithal.functions.formulas import select_columns, derive_columns, is_finite
from zenithal.functions.vectors import Vector
from zenithal.operators.joins import LookupTable, fan_out
from zenithal.operators.ordering import with_window_measures, running_sum

POSITION = Vector("x_au", "y_au", "z_au")

# Polynomial interpolation: the number of samples, and their maximum distance in days.
CURVE_SAMPLES, CURVE_DAYS = 8, 10

_BLOCK_DAYS = 32


def filter_valid_samples(ephemeris: DataFrame) -> DataFrame:
    """Keep samples with three finite coordinates; the rest are treated as missing days."""
    return ephemeris.filter(" AND ".join(map(is_finite, POSITION)))


def get_body_samples(ephemeris: DataFrame, body: str) -> DataFrame:
    """Return the valid samples for `body`, matched by exact name."""
    return filter_valid_samples(ephemeris.filter(col("body") == body))


def get_positions_at_offset(
    samples: DataFrame, offset_days: int, name: str, *extra_columns: str
) -> DataFrame:
    """Return the position `offset_days` after each `day_no` as the vector `name`."""
    return select_columns(
        samples,
        *extra_columns,
        day_no=f"try_subtract(day_no, {offset_days})",
        **POSITION.columns(name),
    )


def between(today: Vector, tomorrow: Vector, day_fraction: str = "day_part") -> Vector:
    """Linearly interpolate the position at a fraction of the day."""
    return today * f"1 - ({day_fraction})" + tomorrow * day_fraction


def pair_consecutive_days(samples: DataFrame, *keys: str) -> DataFrame:
    """Return the `today` and `tomorrow` vectors for days that have both. Gaps are not filled."""
    today = get_positions_at_offset(samples, 0, "today", *keys)
    return today.join(
        get_positions_at_offset(samples, 1, "tomorrow", *keys), [*keys, "day_no"]
    )


def with_earth_position(instants: DataFrame, ephemeris: DataFrame) -> DataFrame:
    """Add `day_no`, `day_part` and Earth's barycentric position `earth` at `d_tt`, if known."""
    today = Vector.named("today")
    tomorrow = Vector.named("tomorrow")
    with_day = derive_columns(
        instants, day_no="floor(d_tt)", day_part="d_tt - floor(d_tt)"
    )
    samples = get_body_samples(ephemeris, "earth").select("day_no", *POSITION)
    joined = with_day.join(samples.toDF("day_no", *today), "day_no", "left").join(
        samples.toDF("next_day", *tomorrow), expr("next_day = day_no + 1"), "left"
    )
    interpolated = derive_columns(joined, **between(today, tomorrow).columns("earth"))
    return interpolated.drop("next_day", *today, *tomorrow)


def with_interpolated_position(
    instants: DataFrame, ephemeris: DataFrame, key: str
) -> DataFrame:
    """Add the `POSITION` of each row's `body` at `d_tt` using Lagrange interpolation.

    Uses the `CURVE_SAMPLES` nearest valid samples, preferring the earlier on ties, so short gaps
    are filled. The position is null unless those samples bracket the instant and are all within
    `CURVE_DAYS` of it.
    """
    windows = LookupTable(
        _build_sample_windows(ephemeris), ["body", "half_day"], str(CURVE_SAMPLES)
    )
    joined = windows.join(
        derive_columns(instants, half_day="ceil(2 * d_tt)"), key, "left"
    )
    days = [f"days[{n}]" for n in range(CURVE_SAMPLES)]
    weights = {
        f"weight{n}": " * ".join(
            f"((d_tt - {b}) / ({a} - {b}))" for b in days if b != a
        )
        for n, a in enumerate(days)
    }
    terms = (
        Vector(*(f"{axis}[{n}]" for axis in POSITION)) * name
        for n, name in enumerate(weights)
    )
    first_day, last_day = days[0], days[-1]
    is_covered = f"""d_tt BETWEEN greatest({first_day}, {last_day} - {CURVE_DAYS})
                              AND least({last_day}, {first_day} + {CURVE_DAYS})"""
    values = (
        f"IF({is_covered}, {value}, NULL)" for value in reduce(Vector.__add__, terms)
    )
    interpolated = derive_columns(
        derive_columns(joined, **weights), **dict(zip(POSITION, values))
    )
    return interpolated.select(*instants.columns, *POSITION)


def compute_body_positions(
    instants: DataFrame, ephemeris: DataFrame, key: str
) -> DataFrame:
    """Cross join instants with every ephemeris `body` and apply `with_interpolated_position`."""
    bodies = ephemeris.select("body").distinct()
    return with_interpolated_position(
        fan_out(instants, key, bodies, "body"), ephemeris, key
    )


def _build_sample_windows(ephemeris: DataFrame) -> DataFrame:
    """Collect arrays of each body's nearest samples for the `half_day` ending at `half_day / 2`.

    A later sample replaces an earlier one only past their midpoint, always a whole or half day.
    """
    # Drop day numbers far outside any date range, which would overflow.
    samples = filter_valid_samples(ephemeris).filter(
        col("day_no").between(-(2**40), 2**40)
    )
    block_bounds = (
        f"floor((day_no + {offset}) / {_BLOCK_DAYS})"
        for offset in (-CURVE_DAYS, CURVE_DAYS)
    )
    with_block = derive_columns(
        samples, block=f"explode(sequence({', '.join(block_bounds)}))"
    )
    sorted_samples = sort_array(collect_set(struct("day_no", *POSITION))).alias("near")
    blocks = with_block.groupBy("body", "block").agg(sorted_samples)
    half_days = (
        f"sequence({2 * _BLOCK_DAYS} * block, {2 * _BLOCK_DAYS} * (block + 1) - 1)"
    )
    eligible_blocks = blocks.filter(size("near") >= CURVE_SAMPLES)
    per_half_day = select_columns(
        eligible_blocks, "body", "near", half_day=f"explode({half_days})"
    )
    is_superseded = f"sample.day_no + get(near, n + {CURVE_SAMPLES}).day_no < half_day"
    n_superseded = f"size(filter(near, (sample, n) -> {is_superseded}))"
    windows = derive_columns(
        per_half_day, near=f"slice(near, 1 + {n_superseded}, {CURVE_SAMPLES})"
    )
    axes = {axis: f"near.{axis}" for axis in POSITION}
    return select_columns(windows, "body", "half_day", days="near.day_no", **axes)


def find_coverage_ranges(ephemeris: DataFrame) -> DataFrame:
    """Return one row per body and range of consecutive days with valid samples."""
    days = filter_valid_samples(ephemeris).select("body", "day_no")
    numbered = with_window_measures(days, ["body"], "day_no", place=running_sum("1"))
    ranges = numbered.groupBy("body", expr("day_no - place AS run")).agg(
        F.min("day_no").alias("first_day"),
        F.max("day_no").alias("last_day"),
        count("*").alias("n_days"),
    )
    return ranges.drop("run")
