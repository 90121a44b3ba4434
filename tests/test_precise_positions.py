"""Test leap seconds against published values and interpolated positions against holdout samples."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.brute_force.exact import interpolate_position
from tests.comparing import assert_same_rows
from zenithal.plans import ephemeris, frames
from zenithal.sources.schemas import EPHEMERIS

# TAI - UTC in seconds, for a subset of the dates on which it changed. TT = TAI + 32.184 s.
TAI_MINUS_UTC = {
    (1972, 7): 11,
    (1973, 1): 12,
    (1980, 1): 19,
    (1985, 7): 23,
    (1991, 1): 26,
    (1997, 7): 31,
    (1999, 1): 32,
    (2012, 7): 35,
    (2017, 1): 37,
}


def test_offset_increments_at_midnight_after_each_leap_second(spark):
    expected = {datetime(1900, 1, 1): 42.184, datetime(2100, 1, 1): 69.184}
    for (year, month), seconds in TAI_MINUS_UTC.items():
        midnight = datetime(year, month, 1)
        expected |= {
            midnight: seconds + 32.184,
            midnight - timedelta(seconds=1): seconds + 31.184,
        }
    instants_df = spark.createDataFrame(zip(expected), "obs_utc TIMESTAMP_NTZ")
    for utc, offset, d_tt in frames.with_leap_second_correction(instants_df).collect():
        elapsed = (utc - datetime(2000, 1, 1, 12)).total_seconds()
        assert (offset, d_tt * 86400 - elapsed) == pytest.approx(
            [expected[utc]] * 2, abs=1e-5
        )


def test_interpolation_outperforms_linear_on_holdout_samples(spark, sample_dir):
    samples_df = spark.read.parquet(f"{sample_dir}/ephemeris.parquet")
    holdout_df = samples_df.filter("day_no % 9 = 0").selectExpr(
        "body", "double(day_no) AS d_tt"
    )
    result_df = ephemeris.with_interpolated_position(
        holdout_df, samples_df.filter("day_no % 9 > 0"), "d_tt"
    )
    reference = {row[:2]: np.array(row[2:]) for row in samples_df.collect()}
    errors = {body: [] for body, _ in reference}
    for body, day, *position in result_df.dropna().collect():
        if (body, day - 1) in reference and (body, day + 1) in reference:
            linear = (reference[body, day - 1] + reference[body, day + 1]) / 2
            errors[body].append(
                np.linalg.norm([position, linear] - reference[body, day], axis=1)
            )
    assert "moon" in errors
    for polynomial, linear in (
        np.max(body_errors, axis=0) for body_errors in errors.values()
    ):
        # For a slow body such as the Sun, the error comes from rounding samples to ten decimals.
        assert polynomial < min(linear, linear / 100 + 2e-10)


def test_interpolation_uses_nearest_samples_for_gaps_endpoints_and_ties(spark):
    rng, rows = random.Random(3), []
    for body, density in {"dense": 0.9, "sparse": 0.45, "lone": 0.03}.items():
        days = [day for day in range(-70, 70) if rng.random() < density]
        rows += [(body, day, *(rng.random() for _ in "xyz")) for day in days]
    edge_cases = [
        ("broken", 0, 1.0, np.nan, 1.0),
        ("dense", 2**63 - 1, 1.0, 1.0, 1.0),
        rows[9],
    ]
    instants_df = spark.range(-340, 340).selectExpr("id", "id / 4D AS d_tt")
    ephemeris_df = spark.createDataFrame(rows + edge_cases, EPHEMERIS.schema)
    actual = ephemeris.compute_body_positions(instants_df, ephemeris_df, "id").collect()
    expected = [
        (
            n,
            n / 4,
            body,
            *interpolate_position({r[1]: r[2:] for r in rows if r[0] == body}, n / 4),
        )
        for body in ("dense", "sparse", "lone", "broken")
        for n in range(-340, 340)
    ]
    assert_same_rows(actual, expected)
    assert {row.x_au is None for row in actual if row.body == "sparse"} == {True, False}


def test_refine_instants_slightly_adjusts_earth_position_and_preserves_rows(sky):
    original_df = sky.accepted_requests()
    refined_df = frames.refine_instants(original_df, sky.ephemeris, "request_id")
    before, after = (
        dict(df.select("request_id", "earth_x").collect())
        for df in (original_df, refined_df)
    )
    assert before != after == pytest.approx(before, abs=5e-5)
