"""Joins whose output is larger than their input, where Spark's size-based balancing cannot help."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, from_json, inline, lit, xxhash64
from pyspark.sql.types import ArrayType

from zenithal.functions.formulas import (
    select_columns,
    derive_columns,
    double,
    filter_without_pushdown,
)
from zenithal.session import get_broadcast_limit, get_task_count, compute_task_count
from zenithal.workspace import stage, stage_and_weigh

# Maximum number of rows in a table that is inlined in the query plan as a literal.
CONSTANT_ROWS = 1024

# A table whose files are larger than this is not broadcast, regardless of its row count.
BROADCAST_BYTES = 128 * 2**20

# Approximate maximum bytes of the table's files per task, for joins that are sized by weight.
TASK_BYTES = 32 * 2**20

# Salting targets this many equal-sized buckets per task, so that random imbalance averages out.
SHARES_PER_TASK = 4

# A group of at most this many rows is not worth splitting across tasks.
LANE_ROWS = 100_000

# When group sizes are unknown, sample one in this many rows to detect hot keys.
SAMPLE_ONE_IN = 1000


def spread(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores; return other scans unchanged."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    leaves_cores_idle = (
        scan.rdd.getNumPartitions() <= cores and len(scan.inputFiles()) < cores
    )
    return scan.repartition(cores, key) if leaves_cores_idle else scan


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Distribute rows with distinct `keys` evenly across tasks, ahead of compute-heavy work.

    Hashing the keys first stops Spark from eliminating this shuffle as redundant with an earlier
    one on the same keys, and then coalescing that shuffle's small partitions.
    """
    return df.repartition(get_task_count(df.sparkSession), xxhash64(*keys))


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix all column names except those in `keep`, to disambiguate the sides of a join."""
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))


def collect_as_literal(df: DataFrame, most: int = CONSTANT_ROWS) -> Column | None:
    """Return all rows as a literal array of structs, or None if there are more than `most`."""
    json_rows = [
        text
        for (text,) in df.selectExpr("to_json(struct(*))").limit(most + 1).collect()
    ]
    if len(json_rows) > most:
        return None
    return from_json(lit(f"[{','.join(sorted(json_rows))}]"), ArrayType(df.schema))


def max_inline_cases(spark: SparkSession) -> int:
    """Return the maximum number of cases that `fan_out` handles without a shuffle."""
    return min(CONSTANT_ROWS, get_broadcast_limit(spark))


def fan_out(df: DataFrame, row_key: str, cases: DataFrame, case_key: str) -> DataFrame:
    """Cross join `df` with `cases`, for results that are defined per row and case.

    A small set of cases is inlined as a literal and exploded, so `df` is not shuffled. Otherwise
    both sides are hashed into buckets and each task joins pairs of buckets, so neither side has
    to fit in memory.
    """
    spark = df.sparkSession
    literal = collect_as_literal(cases, max_inline_cases(spark))
    if literal is not None:
        return df.select("*", inline(literal))

    cases = stage(cases)
    n_tasks = get_task_count(spark)
    n_case_buckets = math.ceil(cases.count() / CONSTANT_ROWS)
    n_row_buckets = math.ceil(SHARES_PER_TASK * n_tasks / n_case_buckets)
    salt_keys = ["_lane", "_group"]
    df = derive_columns(
        df,
        _lane=_hash_salt(n_row_buckets, row_key),
        _group=_explode_salts(n_case_buckets),
    )
    cases = derive_columns(
        cases,
        _group=_hash_salt(n_case_buckets, case_key),
        _lane=_explode_salts(n_row_buckets),
    )
    return (
        df.repartition(n_tasks, *salt_keys)
        .join(cases.hint("merge"), salt_keys)
        .drop(*salt_keys)
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer `key` is in `keys_df`, plus some false positives, without shuffling.

    The keys are aggregated into a Bloom filter stored as a table with one 64-bit word per row,
    which stays within the broadcast limit regardless of the number of keys.
    """
    n_words = max(CONSTANT_ROWS, get_broadcast_limit(df.sparkSession))
    word_idx = _hash_salt(n_words, f"bigint({key})")
    mask = " | ".join(
        f"shiftleft(1L, pmod(hash(bigint({key}), {n}), 64))" for n in range(3)
    )
    bloom = keys_df.groupBy(expr(f"{word_idx} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = expr(f"{word_idx} = _word AND ({mask}) & ~_bits = 0")
    return df.join(broadcast(bloom), might_contain, "left_semi")


def salted_join(
    df: DataFrame,
    row_key: str,
    table: DataFrame,
    keys: list[str],
    hot_keys: DataFrame,
    how: str = "inner",
    condition: str | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Join `df` to `table` (inner or any left join), salting `hot_keys` to split them over tasks.

    For each hot key, `df` is hashed by `row_key` into `n_lanes` buckets and `table` into `n_parts`
    buckets; each pair of buckets is joined independently. Only inner joins support `n_parts` > 1.
    `hot_keys` is broadcast, so the caller must bound its size. Without `n_tasks`, Spark may raise
    the number of tasks to its number of shuffle partitions.
    """
    default_tasks = get_task_count(df.sparkSession)
    hot_df = broadcast(hot_keys)
    left_buckets = "coalesce(n_lanes, 1)"
    right_buckets = "coalesce(n_parts, 1)"
    # Rows with a null join key never match, so they can go to any partition.
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    left_salt = _hash_salt(f"IF({has_null}, {default_tasks}, {left_buckets})", row_key)
    right_salt = f"IF({right_buckets} = 1, 0, {_hash_salt(right_buckets, ', '.join(table.columns))})"
    left = df.join(hot_df, keys, "left")
    right = table.join(hot_df, keys, "left")
    left = select_columns(
        left, *df.columns, _lane=left_salt, _part=_explode_salts(right_buckets)
    )
    right = select_columns(
        right, *table.columns, _lane=_explode_salts(left_buckets), _part=right_salt
    )
    salted_keys = [*keys, "_lane", "_part"]
    left = left.repartition(n_tasks or default_tasks, *salted_keys)
    if n_tasks:
        # Spark overrides the partition count of shuffles that feed directly into a join.
        left = filter_without_pushdown(left, "true")
        right = right.repartition(n_tasks, *salted_keys)
    return _join(left, right.hint("merge"), salted_keys, how, condition).drop(
        "_lane", "_part"
    )


def _join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, condition: str | None
) -> DataFrame:
    if condition is None:
        return df.join(table, keys, how)
    aliases = {key: f"_their_{key}" for key in keys}
    predicates = [
        *(f"{key} = {alias}" for key, alias in aliases.items()),
        f"({condition})",
    ]
    joined = df.join(
        table.withColumnsRenamed(aliases), expr(" AND ".join(predicates)), how
    )
    return joined.drop(*aliases.values())


class LookupTable:
    """A staged lookup table with size statistics, for joins that stay balanced despite hot keys.

    `weight` is a SQL expression for the cost of one row, such as its number of nested vertices.
    If `task_weight` is set, a non-broadcast join gets one task per that much output weight.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        weight: str = "1",
        task_weight: int | None = None,
    ):
        self.table, self._n_bytes = stage_and_weigh(table)
        self.keys = list(keys)
        self.weight = weight
        self.task_weight = task_weight
        self.size = math.inf
        if self._n_bytes <= BROADCAST_BYTES:
            self.size = (
                self.table.coalesce(1).selectExpr(f"sum({weight})").collect()[0][0] or 0
            )
        self.is_small = self.size <= get_broadcast_limit(table.sparkSession)

    def join(
        self,
        df: DataFrame,
        row_key: str,
        how: str = "inner",
        condition: str | None = None,
    ) -> DataFrame:
        """Join `df` to the table (inner or any left join). `row_key` identifies the rows of `df`.

        The table is broadcast if it is within the broadcast limit. Otherwise every key that
        produces a disproportionate share of the output is salted, which takes an extra pass over
        `df` unless `row_key` is itself a join key.
        """
        if self.is_small:
            return _join(df, broadcast(self.table), self.keys, how, condition)
        hot_keys, output_weight = self._hot_keys(
            df, row_key, can_split_table=how == "inner"
        )
        n_tasks = None
        if self.task_weight:
            workloads = (output_weight, self.task_weight), (self._n_bytes, TASK_BYTES)
            n_tasks = max(
                compute_task_count(df.sparkSession, *workload) for workload in workloads
            )
        return salted_join(
            df, row_key, self.table, self.keys, hot_keys, how, condition, n_tasks
        )

    def join_itself(self, row_key: str) -> DataFrame:
        """Self-join the table on its keys, naming one side's non-key columns `other_*`.

        A staged table tends to hold a hot key's rows in one file, so they are repartitioned first.
        """
        other_df = (
            repartition_evenly(self.table, row_key, *self.keys)
            if self.is_small
            else self.table
        )
        return self.join(
            prefix_columns(other_df, "other_", keep=self.keys), f"other_{row_key}"
        )

    def _hot_keys(
        self, df: DataFrame, row_key: str, can_split_table: bool
    ) -> tuple[DataFrame, float]:
        """Return the hot keys and the total weight of the join output.

        A key is hot if it exceeds one bucket's share of the output or of the table, so there can
        only be a few.
        """
        n_buckets = SHARES_PER_TASK * get_task_count(df.sparkSession)
        weights = self.table.groupBy(*self.keys).agg(
            expr(f"sum({self.weight}) AS weight")
        )
        if row_key in self.keys:
            key_stats = stage(derive_columns(weights, n_rows="1"))
        else:
            row_counts = df.groupBy(*self.keys).agg(F.count("*").alias("n_rows"))
            key_stats = stage(
                row_counts.join(weights, self.keys, "left").fillna({"weight": 1})
            )
        output_weight = "double(n_rows) * weight"
        totals = key_stats.selectExpr(f"sum({output_weight})", "sum(weight)").first()
        output_target, table_target = (
            double(max(1, (total or 0) / n_buckets)) for total in totals
        )
        salt_counts = select_columns(
            key_stats,
            *self.keys,
            n_parts=f"ceil(weight / {table_target})" if can_split_table else "1",
            n_lanes=f"least(n_rows, ceil({output_weight} / {output_target} / n_parts))",
        )
        return salt_counts.filter("n_lanes * n_parts > 1"), totals[0] or 0


class GroupSizes:
    """Precomputed group sizes, used to detect hot keys without another pass over the data.

    `groups` is a staged table with one row per key, whose column `size` counts that key's rows.
    """

    def __init__(self, groups: DataFrame, keys: Sequence[str], size: str):
        self.keys = list(keys)
        stats = groups.selectExpr("count(*)", f"max({size})", f"sum({size})").first()
        self.n_groups, self.largest, n_rows = (stat or 0 for stat in stats)
        n_buckets = SHARES_PER_TASK * get_task_count(groups.sparkSession)
        self._share = max(LANE_ROWS, math.ceil(n_rows / n_buckets))
        hot_groups = groups.filter(col(size) > self._share)
        self._hot_keys = select_columns(
            hot_groups, *keys, n_parts="1", n_lanes=f"ceil({size} / {self._share})"
        )

    def join(
        self, df: DataFrame, row_key: str, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the groups' rows in `df`, identified by `row_key`, to a `table` of one row per key.

        Groups larger than one bucket's share of all rows are salted, so there are fewer salted
        groups than buckets.
        """
        if self.largest <= self._share:
            return df.join(table, self.keys, how)
        return salted_join(df, row_key, table, self.keys, self._hot_keys, how)


def skew_join(
    df: DataFrame,
    row_key: str,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a staged `df` to a `table` of one row per key, where both sides grow with the data.

    Neither side is broadcast. Hot keys are detected by sampling, which does not affect the result.
    """
    sampled = df.sample(1 / SAMPLE_ONE_IN, seed=0).groupBy(*keys)
    sizes = stage(sampled.agg((SAMPLE_ONE_IN * F.count("*")).alias("_size")))
    return GroupSizes(sizes, keys, "_size").join(df, row_key, table.hint("merge"), how)


def _hash_salt(count: int | str, key: str) -> str:
    return f"pmod(xxhash64({key}), {count})"


def _explode_salts(count: int | str) -> str:
    return f"explode(sequence(0L, {count} - 1))"
