"""Tests for data leakage, determinism and edge cases in model training and clustering."""

import math

import pytest

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.jobs.publish import write_model_results
from zenithal.plans import learning
from zenithal.plans.fields import sample_stars_by_field
from zenithal.plans.regions import cluster_locations
from zenithal.progress import RunLog

MODELS = [learning.learn_magnitudes, learning.learn_spectral_classes]


@pytest.mark.parametrize("learn", MODELS)
def test_holdout_labels_affect_reported_error_but_not_predictions(sky, learn):
    stars_df = sky.stars(*learning.EXTRA_INPUTS)
    corrupted_df = derive_columns(
        stars_df,
        magnitude=f"IF({learning.IS_HOLDOUT}, magnitude + 3, magnitude)",
        sp_type=f"IF({learning.IS_HOLDOUT}, translate(sp_type, 'OBAFGKM', 'MOBAFGK'), sp_type)",
    )
    clean_fit = learn(stars_df)
    corrupted_fit = learn(corrupted_df)
    assert (
        clean_fit.model_error < clean_fit.baseline_error / 2 < corrupted_fit.model_error
    )
    predictions = sorted(clean_fit.predictions.collect())
    assert sorted(corrupted_fit.predictions.collect()) == [
        pytest.approx(tuple(r)) for r in predictions
    ]


@pytest.mark.parametrize("learn", MODELS)
def test_holdout_errors_are_written_and_logged(spark, sky, learn, tmp_path, capsys):
    predictions_df = write_model_results(
        learn(sky.stars(*learning.EXTRA_INPUTS)), str(tmp_path), RunLog()
    )
    (report,) = spark.read.parquet(f"{tmp_path}/report").collect()
    assert 0 < report.n_held_out <= predictions_df.filter("is_held_out").count()
    assert report.model_error < report.baseline_error / 2
    assert f"the baseline's is {report.baseline_error}" in capsys.readouterr().err


@pytest.mark.parametrize("learn", MODELS)
@pytest.mark.parametrize("training", ["false", "hip = 1", "hip IN (1, 2)"])
def test_predictions_are_valid_with_empty_or_tiny_training_set(sky, learn, training):
    stars_df = sky.stars(*learning.EXTRA_INPUTS).filter(
        f"{learning.IS_HOLDOUT} OR {training}"
    )
    predictions = [row[-1] for row in learn(stars_df).predictions.collect()]
    assert predictions
    assert all(
        p in set(learning.SPECTRAL_CLASSES) or math.isfinite(p) for p in predictions
    )


def test_sampling_is_independent_of_row_order_and_unbiased_by_star_id(spark):
    stars_df = select_columns(
        spark.range(20_000), hip="id", field_id="id % 100", magnitude="0D"
    )
    sampled_ids = sorted(row.hip for row in sample_stars_by_field(stars_df).collect())
    assert sampled_ids == sorted(
        row.hip for row in sample_stars_by_field(stars_df.repartition(5)).collect()
    )
    assert sum(sampled_ids) / len(sampled_ids) == pytest.approx(10_000, rel=0.05)


def test_equivalent_coordinates_share_a_cluster(spark):
    locations = [(90, 5), (90, -70), (10, 180), (10, -180), (0, 0)]
    requests_df = spark.createDataFrame(
        [(n, *map(float, location)) for n, location in enumerate(locations)],
        ["request_id", "latitude", "longitude"],
    )
    clusters = [
        row.cluster_no for row in sorted(cluster_locations(requests_df).collect())
    ]
    assert (
        clusters[0] == clusters[1]
        and clusters[2] == clusters[3]
        and set(clusters) == {0, 1, 2}
    )


def test_closely_spaced_locations_still_produce_sixteen_clusters(spark):
    requests_df = select_columns(
        spark.range(300),
        request_id="id",
        latitude="50 + id * 1e-6",
        longitude="id % 7 * 1e-5",
    )
    assert {row.cluster_no for row in cluster_locations(requests_df).collect()} == set(
        range(16)
    )
