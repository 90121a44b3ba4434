"""Distributed operator tests with lowered thresholds, so small inputs use large-data code paths."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest

from tests.brute_force import sphere
from tests.brute_force.model import connected_components, group_by
from tests.comparing import plan_of, settings_of
from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.functions.vectors import Vector
from zenithal.operators import (
    colouring,
    density,
    joins,
    nearest,
    ordering,
    proximity,
    ranking,
    routes,
)
from zenithal.operators import components as connected
from zenithal.operators.proximity import SearchRadius
from zenithal.workspace import stage


@pytest.mark.parametrize("keys", [["owner"], []])
def test_window_measures_are_exact_across_slices_of_skewed_group(
    spark, monkeypatch, keys
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 50)
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None] * 8 + ["warm", f"cold{n % 40}"]),
            n * 0.5 - 99,
            rng.randrange(9),
        )
        for n in range(3000)
    ]
    result_df = ordering.with_window_measures(
        spark.createDataFrame(
            rng.sample(rows, 3000), "owner STRING, at DOUBLE, value INT"
        ),
        keys,
        "at",
        so_far=ordering.running_sum("value"),
        total=ordering.group_sum("value"),
        start=ordering.first("at"),
        before=ordering.lag("at"),
        after=ordering.lead("at"),
    )
    expected = set()
    for group in group_by(rows, lambda row: row[: len(keys)]).values():
        sort_keys = [None, *(r[1] for r in group), None]
        sums = list(accumulate(r[2] for r in group))
        for row, running_sum, lag, lead in zip(group, sums, sort_keys, sort_keys[2:]):
            expected.add((*row, running_sum, sums[-1], sort_keys[1], lag, lead))
    assert set(map(tuple, result_df.collect())) == expected
    assert "_slice" in plan_of(result_df)


def test_sliced_window_plan_stays_small_with_many_shuffle_partitions(spark):
    with settings_of(spark, {"spark.sql.shuffle.partitions": "300"}):
        result_df = ordering.with_window_measures(
            spark.range(50_000), [], "id", n=ordering.running_sum("1")
        )
        assert len(plan_of(result_df)) < 500_000
        assert result_df.filter("n = id + 1").count() == 50_000


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_rows_are_numbered_in_order_without_gaps(spark, n_rows):
    df = select_columns(spark.range(n_rows), word="string(id * 7919 % 500)")
    numbered = ordering.number_rows(df, ["word"], "number").collect()
    assert [row.number for row in numbered] == list(range(1, n_rows + 1))
    assert [row.word for row in numbered] == sorted(row.word for row in numbered)


def test_top_k_limits_each_group_before_shuffle(spark):
    df = derive_columns(spark.range(100), owner="id % 2")
    assert "Partial" in plan_of(ranking.top_k(df, ["owner"], ["-id"], 3))
    assert sorted(ranking.get_latest_records(df, ["owner"], ["id"]).collect()) == [
        (98, 0),
        (99, 1),
    ]


@pytest.mark.parametrize("n_cases", [0, 4, 23])
def test_fan_out_matches_cross_join_for_any_case_count(spark, monkeypatch, n_cases):
    monkeypatch.setattr(joins, "CONSTANT_ROWS", 4)
    pairs_df = joins.fan_out(
        spark.range(30), "id", spark.range(n_cases).toDF("case_no"), "case_no"
    )
    assert sorted(pairs_df.collect()) == [
        (row, case) for row in range(30) for case in range(n_cases)
    ]
    assert "Broadcast" not in plan_of(pairs_df) and "Cartesian" not in plan_of(pairs_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_lookup_join_matches_plain_join(spark, nothing_fits_a_broadcast, how):
    df = derive_columns(
        spark.range(300),
        owner="CASE WHEN id < 200 THEN 0 WHEN id < 290 THEN id % 9 END",
    )
    lookup_df = select_columns(spark.range(40), part="id", owner="id % 5")
    joined_df = joins.LookupTable(lookup_df, ["owner"]).join(df, "id", how)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "owner", how).collect()
    )


@pytest.mark.parametrize(("n_rows", "n_table_rows"), [(600, 5), (1, 3000)])
def test_large_lookup_join_spreads_hot_key_on_either_side_across_partitions(
    spark, nothing_fits_a_broadcast, n_rows, n_table_rows
):
    lookup_df = select_columns(spark.range(n_table_rows), part="id", owner="0")
    df = stage(derive_columns(spark.range(n_rows), owner="0"))
    joined_df = joins.LookupTable(lookup_df, ["owner"]).join(df, "id")
    partition_sizes = Counter(joined_df.selectExpr("spark_partition_id()").collect())
    assert (
        partition_sizes.total() == 3000 and max(partition_sizes.values()) < 0.7 * 3000
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(
    spark, nothing_fits_a_broadcast
):
    keys_df = select_columns(spark.range(3000), id="int(id * 10)")
    retained_ids = {
        row.id
        for row in joins.bloom_prefilter(spark.range(30_000), keys_df, "id").collect()
    }
    assert retained_ids >= set(range(0, 30_000, 10)) and len(retained_ids) < 3300


def make_random_points(seed: int) -> list[tuple]:
    """Generate 2D points: sparse noise, duplicates, dense blobs and borderline cluster pairs."""
    rng = np.random.default_rng(seed)
    point_groups = [
        rng.uniform(0, 30, (250, 2)),
        np.full((40, 2), 5.0),
        rng.normal(15, 0.7, (300, 2)),
        rng.normal((20, 15), 0.5, (150, 2)),
        [(42.1, 42.1)] * 30 + [(42.6, 42.1), (43.5, 42.1)] + [(44.0, 42.1)] * 30,
        [(49.1, 49.1)] * 30 + [(49.6, 49.6), (50.5, 49.1)] + [(51.0, 49.6)] * 30,
    ]
    return [
        (point_id, *point)
        for point_id, point in enumerate(np.vstack(point_groups).tolist())
    ]


def brute_force_neighbours(points: list[tuple]) -> dict[int, set[int]]:
    return {
        a[0]: {b[0] for b in points if a != b and math.dist(a[1:], b[1:]) <= 1}
        for a in points
    }


def test_distance_join_finds_each_pair_once_in_salted_cells(spark, monkeypatch):
    monkeypatch.setattr(proximity, "LANE_POINTS", 16)
    points = make_random_points(1)
    df = spark.createDataFrame(points, "id BIGINT, u DOUBLE, v DOUBLE")
    pairs_df = proximity.distance_join(
        df, df, [SearchRadius(("u", "v"), 1.0)], "id"
    ).filter("id != other_id")
    expected = sorted(
        (a, b)
        for a, adjacent in brute_force_neighbours(points).items()
        for b in adjacent
    )
    assert sorted(pairs_df.select("id", "other_id").collect()) == expected


@pytest.mark.parametrize("min_neighbours", [1, 4])
def test_clusters_are_exact_when_dense_cells_are_collapsed(
    spark, monkeypatch, min_neighbours
):
    monkeypatch.setattr(density, "CROWD_POINTS", 8)
    points = make_random_points(min_neighbours)
    neighbours = brute_force_neighbours(points)
    core_points = {
        point
        for point, adjacent in neighbours.items()
        if len(adjacent) >= min_neighbours
    }
    core_components = connected_components(
        {point: neighbours[point] & core_points for point in core_points}
    )
    cluster_ids = {
        point: min(component) for component in core_components for point in component
    }
    expected = [
        (
            point,
            min(cluster_ids[core] for core in ({point} | adjacent) & core_points),
            point in core_points,
        )
        for point, adjacent in neighbours.items()
        if ({point} | adjacent) & core_points
    ]

    df = spark.createDataFrame(points, "id BIGINT, u DOUBLE, v DOUBLE")
    neighbourhoods = density.Neighbourhoods(df, [SearchRadius(("u", "v"), 1.0)])
    assert sorted(neighbourhoods.clusters(min_neighbours).collect()) == expected
    assert sorted(neighbourhoods.accompanied().collect()) == [
        (p,) for p in neighbours if neighbours[p]
    ]
    assert neighbourhoods.contacts.count() < sum(map(len, neighbours.values())) / 10


@pytest.mark.parametrize("n_points", [0, 3, 700])
def test_nearest_points_match_brute_force_in_dense_and_sparse_regions(
    spark, monkeypatch, n_points
):
    monkeypatch.setattr(nearest, "LEAF_POINTS", 32)
    monkeypatch.setattr(nearest, "CLUMP_POINTS", 250)
    rng = np.random.default_rng(2)
    clusters = [rng.normal((0, 80), 6, (300, 2)), rng.normal(40, 0.5, (300, 2))]
    points = sphere.direction(*np.vstack([*clusters, np.full((100, 2), 41.0)]).T)[
        :n_points
    ]
    query_coords = np.vstack(
        [rng.uniform(-180, 180, (40, 2)), rng.normal(40.5, 0.5, (20, 2))]
    )
    query_points = sphere.direction(*query_coords.T)
    result_df = nearest.nearest_points(
        spark.createDataFrame(
            query_points.tolist() * 2, "p_x DOUBLE, p_y DOUBLE, p_z DOUBLE"
        ),
        Vector.named("p"),
        spark.createDataFrame(
            [(n, *point) for n, point in enumerate(points.tolist())],
            "id BIGINT, q_x DOUBLE, q_y DOUBLE, q_z DOUBLE",
        ),
        Vector.named("q"),
        "id",
        k=5,
    )
    expected = [
        (query[0], rank, point_id)
        for query in query_points
        for rank, point_id in enumerate(
            sphere.length(points - query).argsort(stable=True)[:5], 1
        )
    ]
    assert sorted(result_df.select("p_x", "rank", "id").collect()) == sorted(expected)


def test_connected_components_merge_long_chain_and_hub_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(connected, "BATCH_LINKS", 60)
    rng = random.Random(3)
    edges = list(pairwise(rng.sample(range(-300, 300), 600)))
    edges += [(1000, 1000 + n) for n in range(200)] + [(2000, 2001), (3000, 3000)]
    edges_df = spark.createDataFrame(
        [(*edge, n) for n, edge in enumerate(edges)], ["a", "b", "block"]
    )
    expected = {
        node: node // 1000 * 1000 if node >= 1000 else -300 for node in sum(edges, ())
    }
    assert sorted(connected.connected_components(edges_df).collect()) == sorted(
        expected.items()
    )


def test_giant_component_is_relabelled_across_multiple_tasks(
    spark, monkeypatch, nothing_fits_a_broadcast
):
    monkeypatch.setattr(connected, "BATCH_LINKS", 20)
    edges = [(1000, 1001 + n, 0) for n in range(600)] + [
        (n, n + 1, n) for n in range(900, 1000)
    ]
    result_df = connected.connected_components(
        spark.createDataFrame(edges, ["a", "b", "block"])
    )
    rows = result_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row[:2] for row in rows) == [(node, 900) for node in range(900, 1601)]
    assert max(Counter(row.task for row in rows).values()) < 500


def test_shortest_paths_minimise_hops_and_distance_independently_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(routes, "BLOCK_LINKS", 20)
    monkeypatch.setattr(routes, "FOLD_EVERY", 2)
    edges = [(n, n + 1, 1.0, n // 100) for n in range(300)]
    edges += [(0, 300, 999.0, 7), (800, 801, 1.0, 7)]
    edges_df = spark.createDataFrame(edges, ["a", "b", "length", "district"])
    result_df = routes.find_shortest_paths(
        edges_df, spark.createDataFrame([(0,), (555,)], ["node"])
    )
    expected = [(n, min(n, 301 - n), float(n)) for n in range(301)]
    assert sorted(result_df.collect()) == [
        *expected,
        (800, None, None),
        (801, None, None),
    ]


def test_greedy_colouring_matches_between_single_task_and_distributed_paths(
    spark, monkeypatch
):
    rng = random.Random(4)
    neighbours = defaultdict(set)
    for a, b in [
        *(rng.sample(range(60), 2) for _ in range(90)),
        (100, 101),
        (101, 102),
    ]:
        neighbours[a].add(b)
        neighbours[b].add(a)
    rows = [
        (node // 100, node, neighbour)
        for node, adjacent in neighbours.items()
        for neighbour in adjacent
    ]
    adjacency_df = stage(spark.createDataFrame(rows, ["graph", "node", "neighbour"]))
    colours = dict(colouring.colour_greedily(adjacency_df).collect())
    monkeypatch.setattr(colouring, "TASK_ADJACENCIES", 10)
    assert sorted(colouring.colour_greedily(adjacency_df).collect()) == sorted(
        colours.items()
    )
    for node, adjacent in neighbours.items():
        assert colours[node] == min(
            set(range(len(adjacent) + 1)) - {colours[n] for n in adjacent}
        )
