"""Test helpers for running queries and comparing results regardless of row order."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from zenithal.queries import all_queries
from zenithal.session import BROADCAST_ROWS_SETTING

# Disable broadcasts so that every join is planned as if both sides were large.
NO_BROADCASTS = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Angle columns that are always computed and must lie in [0, 360).
COMPUTED_ANGLES = ["centre_ra", "middle_ra", "gast", "bearing_degrees"]

# Wraparound periods of the columns in which rounding may put a value on either side of 0.
ANGLE_PERIODS = {"ra_hours": 24, **dict.fromkeys(["ra_degrees", *COMPUTED_ANGLES], 360)}


@contextmanager
def settings_of(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set Spark session configs for the duration of a block, and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def plan_of(rows: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run and collect the named queries concurrently, since small queries leave cores idle."""
    queries = all_queries()

    def collect_query(name: str) -> list[Row]:
        return queries[name](spark, data_dir).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(collect_query, name) for name in names}


def open_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def selected_names(request) -> list[str]:
    """Return the `name` parameters of the selected tests in the requesting module."""
    tests = (item for item in request.session.items if item.module is request.module)
    return sorted(
        {item.callspec.params["name"] for item in tests if hasattr(item, "callspec")}
    )


def assert_same_rows(
    actual: Sequence[Row], expected: Iterable[Sequence], tolerance=1e-9
) -> None:
    """Assert that the rows are equal, ignoring order.

    Rows are matched on their non-float columns, and floats are compared within `tolerance`.
    """
    expected = [tuple(row) for row in expected]
    if not actual or not expected:
        assert len(actual) == len(expected)
        return
    column_names = actual[0].__fields__
    assert len(column_names) == len(expected[0])
    columns = enumerate(zip(*actual, *expected))
    key_indices = [
        i for i, values in columns if not any(isinstance(v, float) for v in values)
    ]

    def key(row: Sequence) -> str:
        return repr([row[i] for i in key_indices])

    actual, expected = sorted(actual, key=key), sorted(expected, key=key)
    actual_keys = set(map(key, actual))
    expected_keys = set(map(key, expected))
    extra = sorted(actual_keys - expected_keys)[:5]
    missing = sorted(expected_keys - actual_keys)[:5]
    assert not extra and not missing, f"surplus {extra}, missing {missing}"
    assert len(actual) == len(expected)
    for row, other in zip(actual, expected):
        for name, a, b in zip(column_names, row, other):
            assert name not in COMPUTED_ANGLES or a is None or 0 <= a < 360, (name, row)
            assert a == b or _is_close(a, b, ANGLE_PERIODS.get(name), tolerance), (
                name,
                row,
                other,
            )


def _is_close(a, b, period: float | None, tolerance: float) -> bool:
    if not isinstance(a, float) or not isinstance(b, float):
        return False
    # Allow wraparound only for values in [0, period), so that a full period does not match 0.
    both_in_range = period and 0 <= min(a, b) and max(a, b) < period
    if both_in_range and abs(math.remainder(a - b, period)) <= tolerance:
        return True
    both_nan = math.isnan(a) and math.isnan(b)
    return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
