"""Skew-resistant top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number, struct

from zenithal.operators.joins import LookupTable


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return each group's first `k` rows by the ascending `order_by` expressions, ranked from 1.

    For k up to 1000 Spark limits every group to k rows in each task before the shuffle, so a
    skewed group costs no more than any other.
    """
    window = Window.partitionBy(*keys).orderBy(*map(expr, order_by))
    return df.withColumn(rank_column, row_number().over(window)).filter(
        f"{rank_column} <= {k}"
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return each group's row with the highest `precedence` values; nulls rank lowest."""
    window = Window.partitionBy(*keys).orderBy(*map(desc, precedence))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def top_k_with_counts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return `top_k` by a non-null score and a unique tiebreaker, with the group size as `n_rows`.

    The counting pass also hashes each group into k buckets. Their minimum scores come from k
    distinct rows, so the largest is a safe cutoff that leaves the second pass very little to sort.
    """
    score, row_key = order_by
    buckets = df.groupBy(*keys, expr(f"pmod(hash({row_key}), {k})"))
    bucket_stats = buckets.agg(
        count("*").alias("n_rows"), expr(f"min({score}) AS best")
    )
    group_stats = bucket_stats.groupBy(struct(*keys).alias("_group")).agg(
        F.sum("n_rows").alias("n_rows"),
        expr(f"IF(count(*) = {k}, max(best), NULL) AS _cutoff"),
    )
    with_stats = LookupTable(group_stats, ["_group"]).join(
        df.withColumn("_group", struct(*keys)), row_key
    )
    candidates = with_stats.filter(f"_cutoff IS NULL OR {score} <= _cutoff")
    return top_k(candidates.select(*df.columns, "n_rows"), keys, order_by, k)
