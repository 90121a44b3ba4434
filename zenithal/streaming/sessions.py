"""Streaming sessionization of each user's chart requests.

Spark's built-in session windows emit a session only after the watermark closes it, and drop late
data. This job accepts arbitrarily late requests, which can still merge two stored sessions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.functions.times import micros_since_j2000
from zenithal.plans.frames import with_utc
from zenithal.sources.keyed_table import KeyedTable
from zenithal.sources.schemas import CHART_REQUESTS
from zenithal.streaming.base import StreamJob

SESSION_SCHEMA = """user_id BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ,
                    n_requests BIGINT, min_obs_utc TIMESTAMP_NTZ, max_obs_utc TIMESTAMP_NTZ"""

# Aggregate function applied to each column when merging partial sessions.
_SESSION_AGGREGATIONS = {
    "first_at": "min",
    "last_at": "max",
    "n_requests": "sum",
    "min_obs_utc": "min",
    "max_obs_utc": "max",
}


class SessionStream(StreamJob):
    """Maintains `<output_path>/sessions`; inactivity longer than `gap_minutes` ends a session."""

    source, key, arrival = CHART_REQUESTS, "request_id", "received_at"

    def __init__(self, spark: SparkSession, output_path: str, gap_minutes: int = 30):
        super().__init__(spark, output_path)
        self.gap_minutes = gap_minutes
        self.sessions = KeyedTable(
            spark, f"{output_path}/sessions", SESSION_SCHEMA, ["user_id", "first_at"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Filter out anonymous requests. Invalid requests still count toward sessions."""
        user_requests_df = with_utc(df.filter("user_id IS NOT NULL"))
        return user_requests_df.select("user_id", "requested_at", "obs_utc")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the requests into their users' stored sessions."""
        stored_df = self.sessions.read(among=batch_df.select("user_id"))
        self.sessions.commit(
            compute_session_changes(stored_df, batch_df, self.gap_minutes), batch_id + 1
        )

    def result(self) -> DataFrame:
        """Return all stored sessions, including those still open."""
        return self.sessions.read()


def compute_session_changes(
    stored_df: DataFrame, requests_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return new and updated sessions, plus `is_deleted` tombstones for those they replace.

    Requests are pre-aggregated into time buckets of `gap_minutes`, so a bucket never spans two
    sessions. This limits skew: the window sees at most two rows per user and bucket.
    """
    agg_exprs = [
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _SESSION_AGGREGATIONS.items()
    ]
    bucketed_df = select_columns(
        requests_df,
        "user_id",
        micros=micros_since_j2000("requested_at"),
        slot=f"micros - pmod(micros, {gap_minutes * 60_000_000})",
        first_at="requested_at",
        last_at="requested_at",
        n_requests="1L",
        min_obs_utc="obs_utc",
        max_obs_utc="obs_utc",
    )
    preaggregated_df = (
        bucketed_df.groupBy("user_id", "slot").agg(*agg_exprs).drop("slot")
    )
    partial_sessions_df = derive_columns(
        preaggregated_df, is_stored="false"
    ).unionByName(derive_columns(stored_df, is_stored="true"))

    window_prefix = "PARTITION BY user_id ORDER BY first_at, is_stored ROWS BETWEEN UNBOUNDED PRECEDING"
    with_prev_end_df = derive_columns(
        partial_sessions_df,
        busy_until=f"max(last_at) OVER ({window_prefix} AND 1 PRECEDING)",
    )
    is_new_session = f"first_at > busy_until + INTERVAL {gap_minutes} MINUTES"
    sessionized_df = derive_columns(
        with_prev_end_df,
        session_no=f"count_if({is_new_session}) OVER ({window_prefix} AND CURRENT ROW)",
    )
    merged_df = sessionized_df.groupBy("user_id", "session_no").agg(
        *agg_exprs,
        expr("collect_list(IF(is_stored, first_at, NULL)) AS absorbed"),
        expr("every(is_stored) AS is_unchanged"),
    )
    changes_df = derive_columns(
        merged_df.filter("NOT is_unchanged"),
        start="explode(array_union(array(first_at), absorbed))",
    )
    return derive_columns(changes_df, is_deleted="start != first_at", first_at="start")
