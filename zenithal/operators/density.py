"""Density-based clustering (DBSCAN) that avoids enumerating the pairs within dense cells.

A dense cell (the `crowd` column) holds many points and is so small that all are neighbours. It is
treated as one node, so a million duplicates of a point cost a million rows, not a million squared.
The result is exact.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, min_by

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.operators.components import connected_components
from zenithal.operators.grid import BoundingBox, cell_key
from zenithal.operators.joins import LookupTable, prefix_columns
from zenithal.operators.proximity import (
    SearchRadius,
    distance_join,
    scale_radii,
    within_radii,
)
from zenithal.workspace import stage

CROWD_POINTS = 64
SAMPLE_ONE_IN = 8

# Edges are first merged within blocks of this many search radii per side.
BLOCK_SIZE_IN_RADII = 256


class Neighbourhoods:
    """The neighbour graph of `points` (an `id` and coordinates): pairs within all `radii`."""

    def __init__(self, points: DataFrame, radii: Sequence[SearchRadius]):
        self.reaches = radii
        self.columns = [column for radius in radii for column in radius.columns]
        self.block = cell_key(scale_radii(radii, BLOCK_SIZE_IN_RADII))
        self.crowds, self.points = self._find_crowds(points)
        self.contacts = stage(self._find_contacts())

    def accompanied(self) -> DataFrame:
        """Return the `id` of every point that has a neighbour."""
        dense_ids = self.points.filter("crowd IS NOT NULL").select("id")
        return self.contacts.select("id").distinct().union(dense_ids)

    def clusters(self, min_neighbours: int) -> DataFrame:
        """Return `id`, `cluster` and `is_core` for every point in a cluster.

        A core point has at least `min_neighbours` neighbours. Connected core points form a
        cluster, labelled with their lowest id. A border point (a non-core neighbour of a core
        point) is assigned to the neighbouring cluster with the lowest label.
        """
        if not 0 < min_neighbours < CROWD_POINTS:
            raise ValueError(f"min_neighbours must be from 1 to {CROWD_POINTS - 1}")
        core_adjacencies = self.contacts.filter(f"n_neighbours >= {min_neighbours}")
        core_points = self._connect(self._links_among(core_adjacencies))
        if self.crowds is not None:
            members = select_columns(
                self.points.filter("crowd != id"), "id", node="crowd"
            )
            core_points = core_points.union(
                members.join(core_points, "node").select("id", "component")
            )
        clustered = select_columns(
            core_points, id="node", cluster="component", is_core="true"
        )
        if min_neighbours == 1:
            return clustered
        border_points = (
            self.contacts.filter(f"n_neighbours < {min_neighbours}")
            .join(core_points, "node")
            .groupBy("id")
            .agg(F.min("component").alias("cluster"), lit(False).alias("is_core"))
        )
        return clustered.unionByName(border_points)

    def _find_crowds(self, points: DataFrame) -> tuple[DataFrame | None, DataFrame]:
        """Return the dense cells, and the points with their dense cell's id in `crowd`.

        Each dense cell takes the id and coordinates of its lowest-id point. The search is skipped
        if a sample shows no dense cells: missing a small one only affects performance.
        """
        sides = {}
        for radius in self.reaches:
            sides |= scale_radii([radius], 0.99 / math.sqrt(len(radius.columns)))
        binned = derive_columns(points, clique=cell_key(sides))
        sampled = (
            binned.filter(f"pmod(hash(id), {SAMPLE_ONE_IN}) = 0")
            .groupBy("clique")
            .count()
        )
        if sampled.filter(f"count * {SAMPLE_ONE_IN} >= {CROWD_POINTS}").isEmpty():
            return None, derive_columns(points, crowd="bigint(NULL)")

        cells = binned.groupBy("clique").agg(
            F.min("id").alias("crowd"),
            count("*").alias("n_points"),
            *(min_by(column, "id").alias(column) for column in self.columns),
            *BoundingBox.aggregates(self.columns),
        )
        are_neighbours = " AND ".join(
            radius.covers(
                BoundingBox.around(radius.columns).farthest_squared(
                    BoundingBox.around(radius.columns)
                )
            )
            for radius in self.reaches
        )
        dense_cells = stage(
            cells.filter(f"n_points >= {CROWD_POINTS} AND {are_neighbours}")
        )
        lookup = LookupTable(dense_cells.select("clique", "crowd"), ["clique"])
        return dense_cells.drop("clique"), stage(
            lookup.join(binned, "id", "left").drop("clique")
        )

    def _find_contacts(self) -> DataFrame:
        """Find every neighbouring `node` (point or dense cell) of points outside dense cells."""
        sparse_points = self.points.filter("crowd IS NULL")
        pairs = distance_join(sparse_points, self.points, self.reaches, "id").filter(
            "id != other_id"
        )
        adjacencies = select_columns(
            pairs,
            "id",
            block=self.block,
            node="coalesce(other_crowd, other_id)",
            is_crowd="other_crowd IS NOT NULL",
        )
        counts = adjacencies.groupBy(*adjacencies.columns).count()
        return derive_columns(
            counts, n_neighbours="sum(count) OVER (PARTITION BY id)"
        ).drop("count")

    def _links_among(self, core_adjacencies: DataFrame) -> DataFrame:
        """Return the edges between core nodes, plus a self-loop for each core point.

        Adjacencies between points are symmetric, so both endpoints are core if both directions
        are present.
        """
        endpoints = derive_columns(core_adjacencies, partner="explode(array(id, node))")
        edges = derive_columns(
            endpoints, a="least(id, partner)", b="greatest(id, partner)"
        )
        return (
            edges.groupBy("a", "b")
            .agg(
                F.min("block").alias("block"),
                expr("count(*) > 1 OR any(is_crowd) AS holds"),
            )
            .filter("holds OR a = b")
            .drop("holds")
        )

    def _connect(self, edges: DataFrame) -> DataFrame:
        """Compute the connected components of the core points and dense cells.

        Most neighbouring dense cells are connected through their lowest-id points. Members are
        compared only for nearby cells that this leaves in different components.
        """
        if self.crowds is None:
            return connected_components(edges)
        wider_radii = [
            SearchRadius(radius.columns, 3 * radius.distance) for radius in self.reaches
        ]
        candidates = distance_join(
            self.crowds, self.crowds, wider_radii, "crowd"
        ).filter("crowd <= other_crowd")
        candidates = stage(
            derive_columns(
                candidates.filter(self._may_reach_other(BoundingBox.around)),
                block=self.block,
            )
        )
        edge_columns = ["crowd", "other_crowd", "block"]
        edges = stage(
            edges.union(
                candidates.filter(within_radii(self.reaches)).select(*edge_columns)
            )
        )
        components = stage(connected_components(edges))
        disconnected = (
            candidates.join(components.toDF("crowd", "mine"), "crowd")
            .join(components.toDF("other_crowd", "theirs"), "other_crowd")
            .filter("mine != theirs")
        )
        if disconnected.isEmpty():
            return components
        return stage(
            connected_components(
                edges.union(self._touching(disconnected).select(*edge_columns))
            )
        )

    def _touching(self, cell_pairs: DataFrame) -> DataFrame:
        """Return the dense cell pairs in which a member of one neighbours a member of the other."""
        dense_points = self.points.filter("crowd IS NOT NULL")
        members = stage(
            dense_points.groupBy("crowd", *self.columns).agg(F.min("id").alias("id"))
        )
        box = BoundingBox.around(self.columns, "other_")
        pair_lookup = LookupTable(
            cell_pairs.select("crowd", "other_crowd", "block", *box.lows, *box.highs),
            ["crowd"],
        )
        candidates = stage(
            pair_lookup.join(members, "id").filter(
                self._may_reach_other(BoundingBox.at)
            )
        )
        member_lookup = LookupTable(prefix_columns(members, "other_"), ["other_crowd"])
        matches = member_lookup.join(
            candidates, "id", "left_semi", within_radii(self.reaches)
        )
        return matches.select("crowd", "other_crowd", "block").distinct()

    def _may_reach_other(self, make_box: Callable[..., BoundingBox]) -> str:
        return " AND ".join(
            r.covers(
                make_box(r.columns).nearest_squared(
                    BoundingBox.around(r.columns, "other_")
                )
            )
            for r in self.reaches
        )
