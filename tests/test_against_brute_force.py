"""Compare queries with plain Python reference implementations on small edge-case tables."""

import pytest

from tests.brute_force.exact import EXPECTED
from tests.comparing import run_queries, selected_names


@pytest.fixture(scope="module")
def results(spark, odd_dir, request):
    return run_queries(spark, odd_dir, selected_names(request))


@pytest.mark.parametrize(
    ("name", "column", "full_circle"),
    [("shift_catalog_epoch", "ra_hours", 24)],
)
def test_computed_right_ascensions_are_normalised(name, column, full_circle, results):
    assert all(0 <= row[column] < full_circle for row in results[name].result())
