"""Sun, Moon and planet positions, Moon phases, conjunctions with stars, and sky darkness."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from zenithal.functions.astrometry import AT, EARTH
from zenithal.functions.formulas import (
    select_columns,
    clamp,
    derive_columns,
    double,
    struct_expr,
    filter_without_pushdown,
)
from zenithal.functions.projection import CENTRE, above_horizon, chart_position
from zenithal.functions.times import day_number_to_date
from zenithal.functions.vectors import Vector
from zenithal.operators.joins import repartition_evenly
from zenithal.plans import frames as framing
from zenithal.plans.companions import cone_search
from zenithal.plans.ephemeris import (
    POSITION,
    between,
    get_body_samples,
    pair_consecutive_days,
    get_positions_at_offset,
    filter_valid_samples,
)
from zenithal.plans.ring_index import RingIndex
from zenithal.workspace import stage

# Sun altitude, in degrees, below which the sky is fully dark.
NIGHT_ALTITUDE = -18

# Maximum length, in degrees, of the segments a daily track is split into for the cone search.
TRACK_DEGREES = 1.5

MINUTES_PER_DAY = 1440
SLOT_MINUTES = 30
SKY_RADIANS_PER_MINUTE = 2 * math.pi * 1.00273781191135448 / MINUTES_PER_DAY

TOWARDS = Vector.named("towards")
START = Vector.named("start")
STEP = Vector.named("step")
ECLIPTIC_POLE = Vector.towards("270D", "66.5607D")

# Earth-to-Sun vectors for a row's day and the following two days.
SUN_DAYS = [Vector.named(f"sun{day}") for day in range(3)]


def project_bodies(instants: DataFrame, ephemeris: DataFrame, key: str) -> DataFrame:
    """Compute the geocentric distance and chart position of non-Earth bodies with valid samples."""
    frames = framing.materialize_frames(instants, key, "day_no", "day_part")
    projected = derive_columns(
        _with_bodies(frames, ephemeris),
        **chart_position(TOWARDS, "distance_au"),
        is_up=f"coalesce({above_horizon()}, false)",
    )
    return projected.select(key, "body", "distance_au", "x", "y", "is_up")


def _with_bodies(instants: DataFrame, ephemeris: DataFrame) -> DataFrame:
    """Join each instant to each non-Earth `body`, adding its `towards` vector and `distance_au`."""
    sample_pairs = pair_consecutive_days(
        filter_valid_samples(ephemeris.filter("body != 'earth'")), "body"
    )
    offset = between(Vector.named("today"), Vector.named("tomorrow")) - EARTH
    return derive_columns(
        instants.join(sample_pairs, "day_no"),
        **offset.columns("towards"),
        distance_au=TOWARDS.length(),
    )


def locate_bodies_in_rings(
    index: RingIndex, instants: DataFrame, ephemeris: DataFrame, key: str
) -> DataFrame:
    """Find the rings of each chart's culture that contain each body at the chart's time."""
    direction = (TOWARDS / "distance_au").columns("at")
    points = select_columns(
        _with_bodies(instants, ephemeris), key, "body", "culture_id", **direction
    )
    return index.containing(stage(points), key)


def compute_moon_phases(
    instants: DataFrame, ephemeris: DataFrame, key: str
) -> DataFrame:
    """Compute the Moon's elongation, its illuminated fraction and whether it is waxing."""
    moon = Vector.named("moon")
    sun = Vector.named("sun")
    grouped = _with_bodies(
        instants, ephemeris.filter("body IN ('moon', 'sun')")
    ).groupBy(key)
    pivoted = grouped.agg(
        *(
            expr(f"max(IF(body = '{body}', {axis}, NULL)) AS {name}")
            for body in ("moon", "sun")
            for name, axis in TOWARDS.columns(body).items()
        )
    )
    return select_columns(
        pivoted.dropna(),
        key,
        elongation_degrees=sun.degrees_to(moon),
        lit_fraction=f"(1 + cos(radians({moon.degrees_to(moon - sun)}))) / 2",
        is_waxing=f"{sun.cross(moon).dot(ECLIPTIC_POLE)} > 0",
    )


def find_conjunctions(
    stars: DataFrame, ephemeris: DataFrame, max_degrees: float = 0.25
) -> DataFrame:
    """Find body-star pairs that come within `max_degrees`, with each pair's closest approach.

    Positions are linearly interpolated, so conjunctions between daily samples are included.
    `n_days` counts the daily steps within the threshold, and `closest_date` is a calendar date.
    """
    # The minimum separation is at an endpoint of the step or at its only stationary point.
    numerator = (
        f"{AT.dot(STEP)} * {START.dot(START)} - {AT.dot(START)} * {START.dot(STEP)}"
    )
    denominator = (
        f"{AT.dot(START)} * {STEP.dot(STEP)} - {AT.dot(STEP)} * {START.dot(STEP)}"
    )
    candidate_minima = (
        struct_expr(
            apart=(START + STEP * day_part).degrees_to(AT), day=f"day_no + {day_part}"
        )
        for day_part in ("0D", "1D", "turn")
    )
    approaches = derive_columns(
        cone_search(
            _subdivide_tracks(_build_daily_tracks(ephemeris)),
            stars,
            max_degrees + TRACK_DEGREES / 2,
        ),
        turn=clamp(f"try_divide({numerator}, {denominator})", 0, 1),
        closest=f"least({', '.join(candidate_minima)})",
    )
    conjunctions = filter_without_pushdown(
        approaches, f"closest.apart <= {double(max_degrees)}"
    )
    return conjunctions.groupBy("body", "hip", "magnitude").agg(
        count_distinct("day_no").alias("n_days"),
        expr(f"{day_number_to_date('floor(min(closest).day + 0.5D)')} AS closest_date"),
        expr("min(closest).apart AS separation_degrees"),
    )


def _build_daily_tracks(ephemeris: DataFrame) -> DataFrame:
    """Return each body's geocentric `start` and its `step` to the next day (zero before a gap)."""
    earth = get_positions_at_offset(get_body_samples(ephemeris, "earth"), 0, "earth")
    bodies = filter_valid_samples(ephemeris.filter("body != 'earth'")).join(
        earth, "day_no"
    )
    offsets = select_columns(
        bodies, "body", "day_no", **dict(zip(POSITION, POSITION - EARTH))
    )
    offsets = offsets.filter(f"{POSITION.length()} > 0")
    endpoints = get_positions_at_offset(offsets, 0, "start", "body").join(
        get_positions_at_offset(offsets, 1, "end", "body"), ["body", "day_no"], "left"
    )
    step = Vector(*(f"coalesce({axis}, 0)" for axis in Vector.named("end") - START))
    return select_columns(endpoints, "body", "day_no", *START, **step.columns("step"))


def _subdivide_tracks(tracks: DataFrame) -> DataFrame:
    """Split each daily arc into equal-angle segments and add each one's `centre` unit vector."""
    end = START + STEP
    midpoint = Vector.named("middle")
    arcs = derive_columns(
        tracks, arc=f"radians(greatest(1e-7, {START.degrees_to(end)}))"
    )
    n_segments = f"ceil(degrees(arc) / {TRACK_DEGREES})"
    segments = derive_columns(arcs, piece=f"explode(sequence(1, {n_segments}))")
    interpolated = (
        START / START.length() * "sin(arc - angle)" + end / end.length() * "sin(angle)"
    )
    midpoints = derive_columns(
        segments,
        angle=f"arc * (piece - 0.5D) / {n_segments}",
        **interpolated.columns("middle"),
    )
    return select_columns(
        midpoints, *tracks.columns, **(midpoint / midpoint.length()).columns("centre")
    )


def compute_darkness(instants: DataFrame, ephemeris: DataFrame, key: str) -> DataFrame:
    """Compute each instant's Sun altitude, sky state and `dark_minutes` over the next 24 hours.

    The day is split into half-hour slots. A slot in which the Sun stays far from NIGHT_ALTITUDE
    is evaluated once; the few remaining slots are evaluated minute by minute.
    """
    zeniths = stage(_decompose_zenith_rotation(instants, ephemeris, key))
    slot_midpoints = f"sequence({SLOT_MINUTES // 2}, {MINUTES_PER_DAY}, {SLOT_MINUTES})"
    slots = derive_columns(
        zeniths, slot=f"explode_outer(IF(doubt IS NOT NULL, {slot_midpoints}, NULL))"
    )
    slots = derive_columns(
        slots, is_clear=f"abs({_sun_altitude_margin('slot')}) > doubt"
    )
    minute_offsets = f"sequence(0, {SLOT_MINUTES - 1})"
    minutes = derive_columns(
        slots, step=f"explode_outer(IF(is_clear, array(0), {minute_offsets}))"
    )
    minute = f"(slot + IF(is_clear, 0, step + {double(0.5 - SLOT_MINUTES / 2)}))"
    dark_minutes = (
        f"int({_sun_altitude_margin(minute)} < 0) * IF(is_clear, {SLOT_MINUTES}, 1)"
    )
    totals = minutes.groupBy(key, "sun_altitude").agg(
        expr(f"double(sum({dark_minutes})) AS dark_minutes")
    )
    sky_state = f"""CASE WHEN sun_altitude >= 0 THEN 'day'
                         WHEN sun_altitude >= {NIGHT_ALTITUDE} THEN 'twilight'
                         WHEN sun_altitude < {NIGHT_ALTITUDE} THEN 'night' END AS sky_state"""
    return totals.selectExpr(key, "sun_altitude", sky_state, "dark_minutes")


def _decompose_zenith_rotation(
    instants: DataFrame, ephemeris: DataFrame, key: str
) -> DataFrame:
    """Decompose each zenith into a `fixed` component along the pole and two rotating components.

    `doubt` is an upper bound on the change in the sine of the Sun's altitude over half a slot.
    It is null where a sample is missing.
    """
    observers = framing.with_pole(
        repartition_evenly(framing.with_centre(instants), key)
    )
    pole = Vector.named("pole")
    sun = between(SUN_DAYS[0], SUN_DAYS[1])
    fixed = pole * pole.dot(CENTRE)
    sun_motion_degrees = (
        f"{SUN_DAYS[0].degrees_to(SUN_DAYS[1])} + {SUN_DAYS[1].degrees_to(SUN_DAYS[2])}"
    )
    return select_columns(
        observers.join(_get_daily_sun_vectors(ephemeris), "day_no", "left"),
        key,
        "day_part",
        *(axis for sun_vector in SUN_DAYS for axis in sun_vector),
        **fixed.columns("fixed"),
        **(CENTRE - fixed).columns("outward"),
        **pole.cross(CENTRE).columns("onward"),
        sun_altitude=f"IF({sun.length()} > 0, 90 - {CENTRE.degrees_to(sun)}, NULL)",
        doubt=f"{double(SKY_RADIANS_PER_MINUTE * SLOT_MINUTES / 2)} + radians({sun_motion_degrees})",
    )


def _get_daily_sun_vectors(ephemeris: DataFrame) -> DataFrame:
    """Return SUN_DAYS per `day_no`. A vector is null if its Sun or Earth sample is missing."""
    samples = filter_valid_samples(ephemeris.filter("body IN ('sun', 'earth')"))
    exploded = derive_columns(
        samples, ahead=f"explode(sequence(0, {len(SUN_DAYS) - 1}))"
    )

    def pivot_expr(body: str, day: int, axis: str) -> str:
        return f"max(IF(body = '{body}' AND ahead = {day}, {axis}, NULL))"

    return exploded.groupBy(expr("try_subtract(day_no, ahead) AS day_no")).agg(
        *(
            expr(
                f"{pivot_expr('sun', day, axis)} - {pivot_expr('earth', day, axis)} AS {name}"
            )
            for day, sun in enumerate(SUN_DAYS)
            for axis, name in zip(POSITION, sun)
        )
    )


def _sun_altitude_margin(minute: str) -> str:
    """Return SQL for sin(Sun altitude) - sin(NIGHT_ALTITUDE) at the given minute offset."""
    angle = f"{double(SKY_RADIANS_PER_MINUTE)} * {minute}"
    rotated = (
        Vector.named("outward") * f"cos({angle})"
        + Vector.named("onward") * f"sin({angle})"
    )
    days = f"(day_part + {minute} / {MINUTES_PER_DAY}D)"
    today, tomorrow, day_after = SUN_DAYS
    sun = (
        today
        + (tomorrow - today) * f"least({days}, 1)"
        + (day_after - tomorrow) * f"greatest({days} - 1, 0)"
    )
    sin_altitude = (
        f"try_divide({(Vector.named('fixed') + rotated).dot(sun)}, {sun.length()})"
    )
    return f"({sin_altitude} - sin(radians({NIGHT_ALTITUDE})))"
