"""Skew-resistant row numbering, running sums and lag/lead over ordered groups."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, min_by

from zenithal.functions.formulas import derive_columns, filter_without_pushdown
from zenithal.session import get_task_count, compute_task_count
from zenithal.workspace import checkpoint_dataframe

# Groups with fewer than roughly this many rows are not split into slices.
SLICE_ROWS = 100_000
SAMPLES_PER_SLICE = 16
SLICES_PER_TASK = 2

# Spark numbers output files with five digits, so only this many sort correctly by name.
ORDERED_FILES = 100_000

# A task can sort this many narrow rows in memory.
SORT_ROWS = 2_000_000

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def estimate_sort_tasks(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks needed to sort `n_rows` rows in memory."""
    return compute_task_count(spark, n_rows, SORT_ROWS)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    name: str,
    max_partitions: int = ORDERED_FILES,
    n_rows: int = 0,
) -> DataFrame:
    """Sort globally and add consecutive row numbers from 1, keeping the data distributed.

    The result is range-partitioned, so writing it produces ordered files. Pass `n_rows` for
    a large table, so that it gets more partitions instead of larger ones.
    """
    partitioned = df.repartitionByRange(
        min(estimate_sort_tasks(df.sparkSession, n_rows), max_partitions), *order_by
    )
    checkpointed = checkpoint_dataframe(
        derive_columns(
            partitioned.sortWithinPartitions(*order_by),
            _part="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    partition_stats = sorted(
        checkpointed.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start_rows = accumulate((count for _, _, count in partition_stats), initial=1)
    for (partition_id, min_serial, _), start_row in zip(partition_stats, start_rows):
        offsets[partition_id] = start_row - min_serial
    numbered = derive_columns(
        checkpointed, **{name: f"_serial + {_array_literal(offsets, 'bigint')}[_part]"}
    )
    return numbered.drop("_part", "_serial")


@dataclass(frozen=True)
class WindowMeasure:
    """A window function in three phases, so that it can run on a group split into slices."""

    summarise: Column
    """Aggregates one slice."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into each slice from the group's per-slice aggregates."""
    finish: Callable[[Column, WindowSpec], Column]
    """Computes a row's value from the carry (null in an unsplit group) and the row's own slice."""


def running_sum(expr: str) -> WindowMeasure:
    """Sum `expr` over the group's rows up to and including the current row."""
    total = F.sum(F.expr(expr))
    return WindowMeasure(
        total,
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_START, -1)),
        lambda carry, window: total.over(window.rowsBetween(_START, 0))
        + coalesce(carry, lit(0)),
    )


def group_sum(expr: str) -> WindowMeasure:
    """Sum `expr` over all rows in the group."""
    total = F.sum(F.expr(expr))
    return WindowMeasure(
        total,
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_START, _END)),
        lambda carry, window: coalesce(
            carry, total.over(window.rowsBetween(_START, _END))
        ),
    )


def first(expr: str) -> WindowMeasure:
    """Evaluate `expr` on the group's first row. Wrap nullable values in a struct."""
    value = F.expr(expr)
    return WindowMeasure(
        min_by(value, "_order"),
        lambda summary, window: F.first(summary).over(window),
        lambda carry, window: coalesce(
            carry, F.first(value).over(window.rowsBetween(_START, 0))
        ),
    )


def lag(expr: str) -> WindowMeasure:
    """Evaluate `expr` on the previous row, if any. Wrap nullable values in a struct."""
    value = F.expr(expr)
    return WindowMeasure(
        max_by(value, "_order"),
        lambda summary, window: F.lag(summary).over(window),
        lambda carry, window: coalesce(F.lag(value).over(window), carry),
    )


def lead(expr: str) -> WindowMeasure:
    """Evaluate `expr` on the next row, if any. Wrap nullable values in a struct."""
    value = F.expr(expr)
    return WindowMeasure(
        min_by(value, "_order"),
        lambda summary, window: F.lead(summary).over(window),
        lambda carry, window: coalesce(F.lead(value).over(window), carry),
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    max_group_size: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window `measures` per group of `keys`. `order_by` must be numeric and unique in a group.

    A plain window sends a whole group to one task. Here large groups are detected by sampling and
    split into slices along `order_by`; each slice gets its own window, and one summary row per
    slice carries totals and edge values across slice bounds. With no keys the table is one group.

    `df` is also counted and sampled, so stage it first if it is expensive to compute. Passing
    `max_group_size`, the row count of the largest group, can skip one or both of those passes.
    """
    keyed = derive_columns(
        df, _order=order_by, _group=f"xxhash64({', '.join(['0', *keys])})"
    )
    slice_rows, bounds = SLICE_ROWS if keys else SAMPLES_PER_SLICE, []
    if max_group_size is None or max_group_size > slice_rows:
        n_rows = keyed.count() if keys or max_group_size is None else max_group_size
        bounds = _sample_slice_bounds(keyed, n_rows, slice_rows)
    if bounds:
        keyed = _with_carries(_assign_slices(keyed, bounds), keys, measures)
    partition_keys = [*keys, "_slice"] if bounds else keys
    if partition_keys:
        keyed = keyed.repartition(get_task_count(df.sparkSession), *partition_keys)
    window = Window.partitionBy(*partition_keys).orderBy("_order")
    measure_columns = [
        measure.finish(col(f"_carry_{name}") if bounds else lit(None), window).alias(
            name
        )
        for name, measure in measures.items()
    ]
    return keyed.select(*df.columns, *measure_columns)


def _sample_slice_bounds(keyed: DataFrame, n_rows: int, slice_rows: int) -> list[tuple]:
    """Return sorted (group, order) lower bounds of slices; the task count caps their number."""
    if n_rows <= slice_rows:
        return []
    max_samples = (
        get_task_count(keyed.sparkSession) * SLICES_PER_TASK * SAMPLES_PER_SLICE
    )
    sample_one_in = math.ceil(max(slice_rows / SAMPLES_PER_SLICE, n_rows / max_samples))
    sample = (
        keyed.selectExpr("_group", "_order", "xxhash64(_group, _order) AS draw")
        .filter(f"pmod(draw, {sample_one_in}) = 0")
        .orderBy("draw")
        .limit(max_samples)
        .collect()
    )
    bounds = []
    for _, group_samples in groupby(
        sorted(row[:2] for row in sample), key=lambda pair: pair[0]
    ):
        bounds += list(group_samples)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    return bounds


def _assign_slices(keyed: DataFrame, bounds: list[tuple]) -> DataFrame:
    """Add `_slice`, the number of bounds at or before the row, using binary search.

    The search is a single `aggregate` expression. With chained columns, Spark would inline each
    step into the next, and the plan would grow sixfold whenever the task count doubles.
    """
    groups = _array_literal([group for group, _ in bounds], "bigint")
    orders = _array_literal(
        [order for _, order in bounds], dict(keyed.dtypes)["_order"]
    )
    strides = _array_literal(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )
    index = "_found + _stride - 1"
    is_at_or_after_bound = f"""get({groups}, {index}) < _group
        OR get({groups}, {index}) = _group AND get({orders}, {index}) <= _order"""
    slice_id = f"aggregate({strides}, 0, (_found, _stride) -> _found + IF({is_at_or_after_bound}, _stride, 0))"
    is_split = f"_group IN (get({groups}, _slice - 1), get({groups}, _slice))"
    return derive_columns(keyed, _slice=slice_id, _is_cut=is_split)


def _with_carries(
    sliced: DataFrame, keys: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Add `_carry_<name>` per measure. At most two summary rows per slice bound are broadcast."""
    summaries = (
        filter_without_pushdown(sliced, "_is_cut")
        .groupBy("_is_cut", *keys, "_slice")
        .agg(*(measure.summarise.alias(name) for name, measure in measures.items()))
    )
    # `_is_cut` is always true here. It avoids Spark's unpartitioned-window warning if `keys` is empty.
    slice_window = Window.partitionBy("_is_cut", *keys).orderBy("_slice")
    carries = summaries.select(
        *(col(key).alias(f"_of_{key}") for key in [*keys, "_slice"]),
        *(
            m.carry(col(name), slice_window).alias(f"_carry_{name}")
            for name, m in measures.items()
        ),
    )
    join_condition = " AND ".join(f"{key} <=> _of_{key}" for key in [*keys, "_slice"])
    return sliced.join(broadcast(carries), F.expr(join_condition), "left")


def _array_literal(values: list, element_type: str) -> str:
    return f"from_json('{json.dumps(values)}', 'array<{element_type}>')"
