"""End-to-end query tests with lowered thresholds, so edge-case tables use large-data code paths."""

import random

import pytest

from tests.brute_force import exact
from tests.brute_force.model import Model
from tests.comparing import (
    NO_BROADCASTS,
    assert_same_rows,
    run_queries,
    selected_names,
    settings_of,
)
from tests.odd_sky import make_edge_case_tables, write_table
from zenithal.operators import ordering
from zenithal.plans import shapes, simplify, star_labels, visibility
from zenithal.queries import horizon
from zenithal.sources.schemas import STAR_CATALOG

QUERIES = [
    "adaptive_atlas_pages",
    "assign_star_constellations",
    "cache_ephemeris",
    "catalog_boundaries",
    "catalog_edges",
    "constellation_areas",
    "constellation_census",
    "constellation_neighbours",
    "crossmatch_exports",
    "declutter_labels",
    "densify_boundaries",
    "distinct_charts",
    "field_quality_report",
    "figure_join_losses",
    "finder_charts",
    "fit_field_star_counts",
    "match_figures_to_standard",
    "precise_body_positions",
    "simplify_boundaries",
    "star_history",
    "stars_as_of",
    "validate_boundary_rings",
    "visible_star_layer",
    "zenith_nearest_stars",
]


@pytest.fixture(scope="module")
def results(spark, odd_dir, request):
    with pytest.MonkeyPatch.context() as patch, settings_of(spark, NO_BROADCASTS):
        patch.setattr(ordering, "SLICE_ROWS", 8)
        patch.setattr(ordering, "SAMPLES_PER_SLICE", 2)
        patch.setattr(ordering, "SLICES_PER_TASK", 12)
        patch.setattr(shapes, "MOST_RING_VERTICES", 3)
        patch.setattr(shapes, "PIECE_VERTICES", 3)
        patch.setattr(simplify, "TASK_VERTICES", 60)
        patch.setattr(star_labels, "BATCH_SAMPLES", 50)
        patch.setattr(star_labels, "SAMPLE_ONE_IN", 4)
        return run_queries(spark, odd_dir, selected_names(request))


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_with_salted_joins_and_sliced_groups(
    name, results, model
):
    assert_same_rows(results[name].result(), exact.EXPECTED[name](model))


def test_brightest_visible_stars_with_spatially_skewed_catalog(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(visibility, "SHORTLIST_STARS", 15)
    uniform = random.Random(5).uniform
    skewed_stars = [
        {"hip": n, "vmag": n % 7, "ra_icrs": uniform(0, 60), "de_icrs": uniform(0, 50)}
        for n in range(400)
    ]
    for source, rows in make_edge_case_tables():
        write_table(tmp_path, source, skewed_stars if source is STAR_CATALOG else rows)
    actual = horizon.brightest_visible_stars(spark, str(tmp_path)).collect()
    assert_same_rows(actual, exact.brightest_visible_stars(Model(str(tmp_path))))
