"""Greedy graph colouring: each node takes the lowest colour that no earlier neighbour has."""

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.session import register_module_by_value, get_task_count
from zenithal.workspace import stage

register_module_by_value(__name__)

# Maximum number of adjacency rows in a graph that one task colours in memory.
TASK_ADJACENCIES = 200_000


def colour_greedily(adjacencies: DataFrame) -> DataFrame:
    """Assign a zero-based `colour` to each `node` in a set of disjoint graphs.

    `adjacencies` holds (`graph`, `node`, `neighbour`) in both directions. Nodes are coloured by
    descending degree, which tends to need the fewest colours, with ties broken by hash. That order
    alone determines the result, whether a graph is coloured in one task or across the cluster.
    The adjacencies are read several times, so stage them first if they are expensive to compute.
    """
    large_graphs = (
        adjacencies.groupBy("graph").count().filter(f"count > {TASK_ADJACENCIES}")
    )
    if large_graphs.isEmpty():
        return _colour_in_tasks(adjacencies)
    large_graphs = stage(large_graphs)
    small_colours = _colour_in_tasks(
        adjacencies.join(large_graphs, "graph", "left_anti")
    )
    return small_colours.unionByName(
        _colour_in_rounds(adjacencies.join(large_graphs, "graph", "left_semi"))
    )


def _colour_in_tasks(adjacencies: DataFrame) -> DataFrame:
    hashed = derive_columns(adjacencies, draw="xxhash64(node)")
    graphs = hashed.repartition(
        get_task_count(adjacencies.sparkSession), "graph"
    ).groupBy("graph")
    return graphs.applyInArrow(_colour_graph, "node BIGINT, colour INT")


def _colour_graph(adjacencies: pa.Table) -> pa.Table:
    neighbours = defaultdict(list)
    for node, other in zip(
        adjacencies["node"].to_pylist(), adjacencies["neighbour"].to_pylist()
    ):
        neighbours[node].append(other)
    hashes = dict(zip(adjacencies["node"].to_pylist(), adjacencies["draw"].to_pylist()))
    colours = {}
    for node in sorted(
        neighbours, key=lambda node: (-len(neighbours[node]), hashes[node], node)
    ):
        used_colours = {colours.get(other) for other in neighbours[node]}
        colours[node] = next(colour for colour in count() if colour not in used_colours)
    nodes = pa.array(colours.keys(), pa.int64())
    return pa.table({"node": nodes, "colour": pa.array(colours.values(), pa.int32())})


def _colour_in_rounds(adjacencies: DataFrame) -> DataFrame:
    """Iteratively colour the nodes whose earlier neighbours are all coloured, until none remain.

    Breaking ties by hash keeps the number of rounds low (Jones & Plassmann 1993).
    """
    priority = expr(
        "struct(-count(*) AS fewness, xxhash64(node) AS draw, node) AS turn"
    )
    priorities = stage(adjacencies.groupBy("node").agg(priority))
    edges = adjacencies.join(priorities, "node").join(
        priorities.toDF("neighbour", "theirs"), "neighbour"
    )
    pending = edges.filter("theirs < turn").select("node", "neighbour")
    colours = stage(
        select_columns(
            priorities.join(pending, "node", "left_anti"), "node", colour="0"
        )
    )
    while not (pending := stage(pending.join(colours, "node", "left_anti"))).isEmpty():
        neighbour_colours = pending.join(
            colours.toDF("neighbour", "colour"), "neighbour", "left"
        )
        candidates = neighbour_colours.groupBy("node").agg(
            collect_set("colour").alias("taken"),
            expr("count(colour) = count(*) AS is_ready"),
        )
        lowest_unused = "array_min(array_except(sequence(0, size(taken)), taken))"
        colours = stage(
            colours.union(
                select_columns(
                    candidates.filter("is_ready"), "node", colour=lowest_unused
                )
            )
        )
    return colours
