"""Test that the ring index is correct and avoids unnecessary materialisation and shuffles."""

import pytest

from tests.brute_force import exact
from tests.comparing import assert_same_rows, plan_of
from zenithal.plans import ring_index
from zenithal.plans.boundaries import ring_sides
from zenithal.plans.ring_index import RingIndex
from zenithal.queries.solar_system import body_constellations

pytestmark = pytest.mark.usefixtures("nothing_fits_a_broadcast")


def test_short_ring_validation_reuses_staged_sides(sky, model):
    index = RingIndex(ring_sides(sky.ring_points()))
    validity_df = index.validity()
    assert set(validity_df.inputFiles()) == {
        *index.sides.inputFiles(),
        *index.rings.inputFiles(),
    }
    assert_same_rows(validity_df.collect(), exact.validate_boundary_rings(model))


@pytest.mark.parametrize("most", [0, 4])
def test_long_ring_validation_matches_reference(sky, model, monkeypatch, most):
    monkeypatch.setattr(ring_index, "SHORT_RING_SIDES", most)
    validity_df = RingIndex(ring_sides(sky.ring_points())).validity()
    assert_same_rows(validity_df.collect(), exact.validate_boundary_rings(model))


def test_points_are_joined_to_ring_bounding_caps_only_once(spark, odd_dir, model):
    result_df = body_constellations(spark, odd_dir)
    assert "cell#" not in plan_of(result_df)
    assert_same_rows(result_df.collect(), exact.body_constellations(model))
