"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from zenithal.operators.joins import LookupTable
from zenithal.session import register_module_by_value, get_task_count
from zenithal.workspace import stage

register_module_by_value(__name__)

# Maximum number of edges that a task holds in memory at once.
BATCH_LINKS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`: the lowest reachable node.

    Edges with the same `block` are first merged within a task, in bounded batches. The result is
    correct for any blocking, but blocks that keep most components whole leave less to merge later.
    Skewed joins are salted, so a high-degree node or giant component never ends up in one task.
    """
    partitioned = edges.repartition(get_task_count(edges.sparkSession), "block")
    local_components = stage(
        _merge_in_batches(partitioned.sortWithinPartitions("block"))
    )
    nodes = local_components.groupBy("node").agg(F.min("component").alias("component"))
    cross_edges = local_components.toDF("node", "a").join(
        nodes.toDF("node", "b"), "node"
    )
    return _merge_components(nodes, cross_edges, seed=0)


def _merge_components(nodes: DataFrame, cross_edges: DataFrame, seed: int) -> DataFrame:
    """Merge the components of `nodes` that are connected by `cross_edges` (`a`, `b`)."""
    canonical = cross_edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    cross_edges = stage(canonical.distinct())
    n_edges = cross_edges.count()
    if n_edges == 0:
        return nodes
    if n_edges <= BATCH_LINKS:
        merged = _merge_in_batches(cross_edges.coalesce(1))
    else:
        groups = stage(_contract_randomly(cross_edges, seed))
        partly_relabelled = _relabel(cross_edges, "a", groups).distinct()
        merged = _merge_components(
            groups, _relabel(partly_relabelled, "b", groups), seed + 1
        )
    return _relabel(nodes, "component", merged)


def _relabel(pairs: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map one column of distinct pairs through (old, new) `labels`, keeping unmatched values."""
    (other_column,) = set(pairs.columns) - {column}
    labelled = LookupTable(labels.toDF(column, "label"), [column]).join(
        pairs, other_column, "left"
    )
    return labelled.withColumn(column, coalesce("label", column)).select(*pairs.columns)


def _contract_randomly(edges: DataFrame, seed: int) -> DataFrame:
    """Group nodes by a random representative chosen among themselves and their neighbours.

    This shrinks any graph by a constant factor in expectation, so a logarithmic number of passes
    suffices (Bögeholz, Brand & Todor 2020, "In-database connected component analysis").
    """
    candidates = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, option)")
    representatives = candidates.groupBy("node").agg(
        expr(f"min_by(option, xxhash64({seed}, option)) AS pick")
    )
    representatives = stage(representatives)
    min_nodes = representatives.groupBy("pick").agg(F.min("node"))
    return _relabel(representatives, "pick", min_nodes).toDF("node", "component")


def _merge_in_batches(edges: DataFrame) -> DataFrame:
    merge = partial(merge_links, BATCH_LINKS)
    return edges.select("a", "b").mapInArrow(merge, "node BIGINT, component BIGINT")


def merge_links(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Within a task, reduce about `limit` edges (`a`, `b`) at a time to (`node`, `component`)."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        n_buffered += len(batch)
        if n_buffered >= limit:
            yield _union_find(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _union_find(np.hstack(buffer))


def _union_find(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, (a, b) = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "component": nodes[root]})
