"""Multi-source shortest paths in an undirected graph."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zenithal.functions.formulas import select_columns
from zenithal.operators.joins import prefix_columns
from zenithal.session import register_module_by_value, get_task_count
from zenithal.workspace import stage

register_module_by_value(__name__)

# Use one block per task, or more if blocks would otherwise exceed this many edges.
BLOCK_LINKS = 200_000

# The accumulated frontiers are compacted into one table at this interval, in passes.
FOLD_EVERY = 16


def find_shortest_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each linked `node`'s minimum `n_hops` and `length` from `sources`; null if unreachable.

    `links` holds edges with endpoints `a` and `b`, a `length`, and a `district` of bounded size
    that should colocate connected edges. Each pass joins the frontier (the nodes that just
    improved) to the blocks of districts that it touches, and relaxes each block to convergence.
    A path therefore needs one pass per change of block, and each pass writes only its new frontier.
    """
    links = stage(links)
    n_blocks = max(
        get_task_count(links.sparkSession), math.ceil(links.count() / BLOCK_LINKS)
    )
    links = select_columns(
        links, "a", "b", "length", block=f"pmod(xxhash64(district), {n_blocks})"
    )
    block_nodes = stage(
        select_columns(links, "block", node="explode(array(a, b))").distinct()
    )
    min_costs = [F.min("n_hops").alias("n_hops"), F.min("length").alias("length")]
    linked_sources = sources.join(block_nodes, "node", "left_semi")
    found = frontier = stage(
        select_columns(linked_sources, "node", n_hops="0", length="0D")
    )
    for n_passes in count(1):
        if frontier.isEmpty():
            nodes = block_nodes.select("node").unionByName(
                found, allowMissingColumns=True
            )
            return nodes.groupBy("node").agg(*min_costs)
        seeds = block_nodes.join(frontier, "node")
        active_links = links.join(seeds.select("block"), "block", "left_semi")
        blocks = active_links.groupBy("block").cogroup(seeds.groupBy("block"))
        candidates = blocks.applyInArrow(
            _search_block, "node BIGINT, n_hops INT, length DOUBLE"
        )
        frontier = stage(_find_improved_paths(candidates, found))
        found = found.union(frontier)
        if n_passes % FOLD_EVERY == 0:
            found = stage(found.groupBy("node").agg(*min_costs))


def _find_improved_paths(candidates: DataFrame, found: DataFrame) -> DataFrame:
    """Return the nodes whose hop count or path length improved, with the minimum of each."""
    joined = candidates.join(
        prefix_columns(found, "known_", keep=["node"]), "node", "left"
    )
    best = joined.groupBy("node").agg(*(F.min(c).alias(c) for c in joined.columns[1:]))
    improved = best.filter(
        "known_n_hops IS NULL OR n_hops < known_n_hops OR length < known_length"
    )
    return select_columns(
        improved, "node", **{c: f"least({c}, known_{c})" for c in ("n_hops", "length")}
    )


def _search_block(links: pa.Table, seeds: pa.Table) -> pa.Table:
    nodes, (a, b) = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    order = np.argsort(np.append(a, b))
    src = np.append(a, b)[order]
    dst = np.append(b, a)[order]
    offsets = np.searchsorted(src, np.arange(len(nodes) + 1))

    def compute_min_costs(column: str, weights: np.ndarray) -> np.ndarray:
        costs = np.full(len(nodes), np.inf)
        frontier = np.searchsorted(nodes, seeds["node"])
        costs[frontier] = seeds[column]
        while len(frontier):
            ends = offsets[frontier + 1]
            degrees = ends - offsets[frontier]
            outgoing = np.arange(degrees.sum()) + np.repeat(
                ends - np.cumsum(degrees), degrees
            )
            neighbours = dst[outgoing]
            new_costs = costs[src[outgoing]] + weights[outgoing]
            frontier = np.unique(neighbours[new_costs < costs[neighbours]])
            np.minimum.at(costs, neighbours, new_costs)
        return costs

    hops = compute_min_costs("n_hops", np.ones(len(order)))
    lengths = compute_min_costs("length", np.tile(links["length"].to_numpy(), 2)[order])
    reachable = np.isfinite(hops)
    return pa.table(
        {
            "node": nodes[reachable],
            "n_hops": np.int32(hops[reachable]),
            "length": lengths[reachable],
        }
    )
