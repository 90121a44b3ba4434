"""Test placement of constellation names and star labels on dense charts."""

import math

import numpy as np
import pyarrow as pa

from zenithal.functions import lettering
from zenithal.plans import star_labels

POSITION_AND_SIZE_COLUMNS = ["x1", "y1", "x2", "y2", "width", "height"]
MARKS_SCHEMA = pa.schema(
    {"chart": pa.int64(), **dict.fromkeys(POSITION_AND_SIZE_COLUMNS, pa.float64())}
)


def run_label_placement(marks: list[tuple]) -> list[dict]:
    table = pa.Table.from_pylist(
        [dict(zip(MARKS_SCHEMA.names, mark)) for mark in marks], MARKS_SCHEMA
    )
    return [
        row
        for batch in lettering.find_room(table.to_batches(50))
        for row in batch.to_pylist()
    ]


def test_label_moves_to_only_free_position_and_next_label_stays_at_anchor():
    obstacles = [(1, x, -1, x, 1) for x in np.arange(-1, 0.75, 0.01)]
    first, second = run_label_placement(
        [*[(1, -0.9, 0, -0.9, 0, 0.18, 0.4)] * 2, *obstacles]
    )
    assert first["is_clear"] and first["label_x"] > 0.8
    assert not second["is_clear"] and (second["label_x"], second["label_y"]) == (
        -0.9,
        0,
    )


def test_batched_label_placement_matches_per_chart_placement(monkeypatch):
    monkeypatch.setattr(lettering, "CHARTS_AT_ONCE", 4)
    rng = np.random.default_rng(3)
    charts = []
    for chart, n_names in enumerate(rng.integers(0, 9, 14)):
        boxes = rng.uniform((-0.1, -0.1, 0.01), (0.1, 0.1, 0.9), (n_names, 3))
        strokes = rng.uniform(-0.7, 0.7, (chart % 3 * 20 + (n_names == 0), 4))
        charts.append(
            [(chart, 0, 0, *b, 0.022) for b in boxes] + [(chart, *s) for s in strokes]
        )
    assert run_label_placement(sum(charts, [])) == [
        row for marks in charts for row in run_label_placement(marks)
    ]


def test_declutter_matches_brute_force_across_tiles_clusters_and_chains(
    spark, monkeypatch
):
    monkeypatch.setattr(star_labels, "TILE_SPACINGS", 12)
    monkeypatch.setattr(star_labels, "MARGIN_SPACINGS", 2)
    rng = np.random.default_rng(4)
    chain = [(-9 + n / 100, 0.007 * n, 0.5) for n in range(50)]
    cluster = np.column_stack(
        [rng.integers(0, 9, 3000), rng.normal(0, 0.06, (3000, 2))]
    )
    duplicates = [(3.0, 0.0, 0.0)] * 500
    stars = [
        (1, hip, *star)
        for hip, star in enumerate([*chain, *cluster.tolist(), *duplicates])
    ]
    expected = []
    for star in sorted(stars, key=lambda star: (star[2], star[1])):
        if all(math.dist(star[3:], label[3:]) >= 0.01 for label in expected):
            expected.append(star)
    points = spark.createDataFrame(stars, ["obs_id", "hip", "magnitude", "x", "y"])
    assert sorted(star_labels.declutter(points).collect()) == sorted(expected)
