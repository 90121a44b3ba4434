"""Compute star visibility when the number of charts grows along with the catalogue.

Charts with nearby centres are grouped into zones, of which there are at most a few hundred.
Stars are prefiltered per zone, and each chart is then joined only to its own zone's stars.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zenithal.functions.astrometry import AT, EARTH_AU, INSTANT_COLUMNS, max_drift
from zenithal.functions.brightness import BRIGHTNESS_KEY, BRIGHTNESS_ORDER
from zenithal.functions.formulas import select_columns, clamp, derive_columns, double
from zenithal.functions.projection import CENTRE
from zenithal.functions.vectors import Vector
from zenithal.operators.grid import BoundingBox, cell_key, uniform_sides
from zenithal.operators.joins import LookupTable, repartition_evenly, fan_out
from zenithal.operators.nearest import nearest_points
from zenithal.operators.ranking import top_k
from zenithal.plans import frames as framing
from zenithal.plans import layers
from zenithal.plans.ephemeris import POSITION, get_body_samples
from zenithal.plans.stars import directions, compute_star_states
from zenithal.workspace import stage

NAKED_EYE_MAGNITUDE = 5.0

# Zone sizes, as grid cells over the centre's unit vector. Usually only the first is needed.
ZONE_SIZES = [4.0**-level for level in range(1, 9)]

# Number of the catalogue's brightest stars used as initial candidates, per requested star.
CANDIDATES_PER_RANK = 16

# Zones with more candidates than this are subdivided.
SHORTLIST_STARS = 1000

_LOWEST, _HIGHEST = BoundingBox.around(CENTRE).dot_range(AT)
_MAX_DAYS_FROM_EPOCH = "greatest(abs(first_day - epoch_day), abs(last_day - epoch_day))"
_DRIFT_MARGIN = f"({max_drift(_MAX_DAYS_FROM_EPOCH, 'earth_au')} + 1e-9)"
_MAY_BE_VISIBLE = f"{_HIGHEST} >= -{_DRIFT_MARGIN}"
_IS_DEFINITELY_VISIBLE = f"{_LOWEST} > {_DRIFT_MARGIN}"


def star_lookup(stars: DataFrame, ephemeris: DataFrame) -> LookupTable:
    """Index stars by the zones where they may be visible at any time in the ephemeris range."""
    bounds = select_columns(
        get_body_samples(ephemeris, "earth"),
        first_day="min(day_no)",
        last_day="max(day_no)",
        earth_au=f"max({POSITION.length()})",
    ).first()
    states = compute_star_states(stars)
    with_bounds = derive_columns(
        states, **{name: double(value or 0) for name, value in bounds.asDict().items()}
    )
    candidates = _replicate_across_zones(with_bounds, ZONE_SIZES[0]).filter(
        _MAY_BE_VISIBLE
    )
    return LookupTable(candidates.select("zone", *states.columns), ["zone"])


def _replicate_across_zones(df: DataFrame, zone_size: float) -> DataFrame:
    """Replicate each row per zone that intersects the unit sphere, adding its bounding box."""
    box = BoundingBox.around(CENTRE)
    origin = BoundingBox.at(["0", "0", "0"])
    n_steps = round(1 / zone_size)
    for axis, low, high in zip(CENTRE, box.lows, box.highs):
        df = derive_columns(df, step=f"explode(sequence({-n_steps - 1}, {n_steps}))")
        grid_coords = {low: "step", axis: "step + 0.5D", high: "step + 1"}
        df = derive_columns(
            df,
            **{
                name: f"({expr}) * {double(zone_size)}"
                for name, expr in grid_coords.items()
            },
        )
    intersects_sphere = (
        f"1 BETWEEN {box.nearest_squared(origin)} AND {box.farthest_squared(origin)}"
    )
    return _with_zone(df.filter(intersects_sphere), zone_size)


def stars_above_horizon(
    stars: LookupTable, frames: DataFrame, key: str, *kept: str
) -> DataFrame:
    """Return `hip`, `magnitude`, `x` and `y` for each chart's visible stars in a `star_lookup`."""
    return _place(_with_zone(frames, ZONE_SIZES[0]), stars, key, *kept)


def with_altitude_and_bearing(points: DataFrame) -> DataFrame:
    """Add each chart position's altitude and bearing (east of north), in degrees."""
    return derive_columns(
        points,
        altitude_degrees="90 - 2 * degrees(atan(sqrt(x * x + y * y)))",
        bearing_degrees="IF(x = 0 AND y = 0, 0, pmod(degrees(atan2(-x, y)), 360))",
    )


def compute_star_trails(
    stars: DataFrame,
    observations: DataFrame,
    ephemeris: DataFrame,
    key: str,
    n_frames: int = 13,
    interval_minutes: int = 10,
) -> DataFrame:
    """Project the visible `stars` over a series of frames starting at each accepted observation.

    Frames outside the ephemeris coverage are skipped; the others keep their `frame_no`.
    """
    series = repartition_evenly(
        observations.select(key, "obs_utc", "latitude", "longitude", "dut1_s"), key
    )
    series = derive_columns(series, frame_no=f"explode(sequence(0, {n_frames - 1}))")
    frame_times = derive_columns(
        series, obs_utc=f"obs_utc + INTERVAL {interval_minutes} MINUTES * frame_no"
    )
    instants = framing.filter_accepted(
        framing.validate_instants(frame_times, ephemeris)
    )
    # Building frames and projecting in one stage would generate code over the JVM method size limit.
    frames = stage(framing.build_chart_frames(instants, key, "frame_no"))
    points = stars_above_horizon(star_lookup(stars, ephemeris), frames, key, "frame_no")
    return points.select(key, "hip", "frame_no", "x", "y")


def find_brightest_visible(
    stars: DataFrame, frames: DataFrame, key: str, k: int = 10
) -> DataFrame:
    """Return each chart's `k` brightest visible stars in the full catalogue, with `star_rank`."""
    stars = stars.filter("magnitude IS NOT NULL")
    projected = [
        _place(zoned_frames, LookupTable(candidates, ["zone"]), key)
        for zoned_frames, candidates in _iter_zone_candidates(stars, frames, k)
    ]
    ranked = top_k(
        reduce(DataFrame.union, projected), [key], BRIGHTNESS_ORDER, k, "star_rank"
    )
    return ranked.select(key, "star_rank", "hip", "magnitude", "x", "y")


def _iter_zone_candidates(
    stars: DataFrame, frames: DataFrame, k: int
) -> Iterator[tuple[DataFrame, ...]]:
    """Yield (zoned frames, top-k candidate stars) pairs, each covering a subset of the zones.

    A zone is resolved if k of the catalogue's brightest stars are definitely visible in it. Any
    other zones (e.g. when the catalogue covers only part of the sky) scan all stars and are
    subdivided while too many stars lie close to their horizon.
    """
    states = compute_star_states(stars)
    columns = ["zone", *states.columns]
    zoned_frames = _with_zone(frames, ZONE_SIZES[0])
    brightest = compute_star_states(
        stars.orderBy("magnitude", "hip").limit(k * CANDIDATES_PER_RANK)
    )
    resolved = _select_candidates(
        fan_out(stage(brightest), "hip", _aggregate_zones(zoned_frames), "zone"), k
    )
    resolved = stage(resolved.filter("cutoff IS NOT NULL").select(*columns))
    yield zoned_frames, resolved

    zoned_frames = zoned_frames.join(
        resolved.select("zone").distinct(), "zone", "left_anti"
    )
    if zoned_frames.isEmpty():
        return
    pairs = fan_out(states, "hip", _aggregate_zones(zoned_frames), "zone")
    for zone_size in ZONE_SIZES[1:]:
        candidates = stage(_select_candidates(pairs, k).select(*columns))
        oversized_zones = stage(
            candidates.groupBy("zone").count().filter(f"count > {SHORTLIST_STARS}")
        )
        yield zoned_frames, candidates.join(oversized_zones, "zone", "left_anti")
        if oversized_zones.isEmpty():
            return
        pending = zoned_frames.join(oversized_zones, "zone", "left_semi").select(
            *frames.columns, "zone"
        )
        zoned_frames = stage(
            _with_zone(pending.withColumnRenamed("zone", "parent"), zone_size)
        )
        child_zones = LookupTable(_aggregate_zones(zoned_frames, "parent"), ["parent"])
        pairs = child_zones.join(candidates.withColumnRenamed("zone", "parent"), "hip")
    yield zoned_frames, _select_candidates(pairs, k).select(*columns)


def _select_candidates(pairs: DataFrame, k: int) -> DataFrame:
    """Keep each zone's possibly visible stars down to `cutoff`, its kth definitely visible star."""
    definitely_visible = top_k(
        pairs.filter(_IS_DEFINITELY_VISIBLE), ["zone"], BRIGHTNESS_ORDER, k
    )
    cutoffs = select_columns(
        definitely_visible.filter(f"rank = {k}"), "zone", cutoff=BRIGHTNESS_KEY
    )
    candidates = pairs.filter(_MAY_BE_VISIBLE).join(cutoffs, "zone", "left")
    return candidates.filter(f"cutoff IS NULL OR {BRIGHTNESS_KEY} <= cutoff")


def _with_zone(frames: DataFrame, zone_size: float) -> DataFrame:
    return derive_columns(frames, zone=cell_key(uniform_sides(CENTRE, zone_size)))


def _aggregate_zones(zoned_frames: DataFrame, *kept: str) -> DataFrame:
    return zoned_frames.groupBy("zone", *kept).agg(
        *BoundingBox.aggregates(CENTRE),
        F.min("d_tt").alias("first_day"),
        F.max("d_tt").alias("last_day"),
        F.expr(f"max({EARTH_AU}) AS earth_au"),
    )


def _place(
    zoned_frames: DataFrame, stars_by_zone: LookupTable, key: str, *kept: str
) -> DataFrame:
    projected = derive_columns(
        stars_by_zone.join(zoned_frames, key), **layers.chart_position_exprs()
    )
    return layers.filter_above_horizon(
        projected.select(key, *kept, "hip", "magnitude", "x", "y")
    )


def find_nearest_to_zenith(
    stars: DataFrame, centres: DataFrame, key: str, k: int = 5
) -> DataFrame:
    """Return the `k` stars whose catalogue direction is nearest to each chart's centre."""
    nearest = nearest_points(centres, CENTRE, directions(stars, "hip"), AT, "hip", k)
    return select_columns(
        LookupTable(nearest, list(CENTRE)).join(centres.select(key, *CENTRE), key),
        key,
        star_rank="rank",
        hip="hip",
        separation_degrees=CENTRE.degrees_to(AT),
    )


def compute_daily_arcs(stars: DataFrame, instants: DataFrame, key: str) -> DataFrame:
    """Compute each star's daily altitude range and sidereal `hours_up` at each location."""
    pole = Vector.named("pole")
    observers = select_columns(
        framing.with_pole(framing.with_centre(instants)),
        key,
        *INSTANT_COLUMNS,
        *pole,
        zenith_dec=f"90 - {pole.degrees_to(CENTRE)}",
    )
    arcs = derive_columns(
        layers.cross_join_stars_and_frames(stars, observers, key),
        **layers.line_of_sight_exprs(),
        star_dec=f"90 - {pole.degrees_to(layers.LINE_OF_SIGHT)}",
        max_altitude="90 - abs(zenith_dec - star_dec)",
        min_altitude="abs(zenith_dec + star_dec) - 90",
        arc_kind="""CASE WHEN max_altitude < 0 THEN 'never_rises'
                         WHEN min_altitude >= 0 THEN 'never_sets' ELSE 'rises_and_sets' END""",
        cos_half_arc=clamp("-tan(radians(zenith_dec)) * tan(radians(star_dec))", -1, 1),
        hours_up="""CASE WHEN max_altitude < 0 THEN 0 WHEN min_altitude >= 0 THEN 24
                         ELSE 2 * degrees(acos(cos_half_arc)) / 15 END""",
    )
    return arcs.select(
        key, "hip", "arc_kind", "max_altitude", "min_altitude", "hours_up"
    )
