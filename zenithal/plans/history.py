"""Point-in-time queries on the star history: as-of snapshots and charts built from them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.functions.times import micros_since_j2000
from zenithal.operators.joins import LookupTable
from zenithal.operators.ordering import with_window_measures, running_sum
from zenithal.plans import layers
from zenithal.plans.stars import compute_star_states
from zenithal.workspace import stage

# Ticks are microseconds since an epoch long before year 1, and are always below 2 ** _TICK_BITS.
_TICK_BITS = 60

# Validity intervals are assigned to time buckets whose width is a power of 2 ** _LEVEL_BITS.
_LEVEL_BITS = 4


def get_stars_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return all columns of the star versions valid at the UTC timestamp `as_of`."""
    as_of_literal = f"TIMESTAMP_NTZ '{as_of.isoformat()}'"
    has_started = f"valid_from IS NULL OR valid_from <= {as_of_literal}"
    return history.filter(has_started).filter(
        f"valid_to IS NULL OR valid_to > {as_of_literal}"
    )


def with_star_counts_as_of(
    df: DataFrame, history: DataFrame, key: str, as_of_column: str
) -> DataFrame:
    """Add `n_table_stars`, the number of versions valid at each row's `as_of_column`.

    Uses a running sum over interval start and end events, interleaved with the query timestamps.
    """
    interval_events = _with_ticks(history).selectExpr(
        "stack(2, first_tick, 1, last_tick + 1, -1)"
    )
    queries = derive_columns(df, tick=_timestamp_to_tick(as_of_column))
    events = interval_events.toDF("tick", "change").union(
        queries.selectExpr("tick", "0")
    )
    changes = stage(events.groupBy("tick").agg(F.sum("change").alias("change")))
    star_counts = with_window_measures(
        changes, [], "tick", n_table_stars=running_sum("change")
    ).drop("change")
    return LookupTable(star_counts, ["tick"]).join(queries, key).drop("tick")


def get_points_as_of(
    history: DataFrame, frames: DataFrame, key: str, as_of_column: str
) -> DataFrame:
    """Join each frame to the star versions valid at its `as_of_column` and above its horizon.

    This is a bucketed range join. An interval spans at most two buckets at the level matching its
    length, and a chart probes one bucket per level, so even a frequently updated star yields only
    a few candidate versions.
    """
    states = compute_star_states(
        _with_ticks(history), "version_no", "first_tick", "last_tick"
    )
    bucket_bits = (
        f"{_LEVEL_BITS} * ceil(length(bin(last_tick - first_tick)) / {_LEVEL_BITS})"
    )
    with_level = derive_columns(states, level=f"int({bucket_bits})")
    bucketed = derive_columns(
        with_level, slot="explode(sequence(first_tick >> level, last_tick >> level))"
    )
    levels = f"explode(sequence({_LEVEL_BITS}, {_TICK_BITS}, {_LEVEL_BITS}))"
    probes = derive_columns(
        derive_columns(frames, tick=_timestamp_to_tick(as_of_column), level=levels),
        slot="tick >> level",
    )
    is_valid = "tick BETWEEN first_tick AND last_tick"
    joined = LookupTable(bucketed, ["level", "slot"]).join(
        probes, key, condition=is_valid
    )
    projected = select_columns(joined, "*", **layers.chart_position_exprs())
    return layers.filter_above_horizon(projected)


def _timestamp_to_tick(timestamp: str) -> str:
    return f"({micros_since_j2000(timestamp)} + {2 ** (_TICK_BITS - 1)})"


def _with_ticks(history: DataFrame) -> DataFrame:
    return derive_columns(
        history,
        first_tick=f"coalesce({_timestamp_to_tick('valid_from')}, 0)",
        last_tick=f"coalesce({_timestamp_to_tick('valid_to')}, {2**_TICK_BITS}) - 1",
    )
