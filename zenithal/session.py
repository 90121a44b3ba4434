"""Spark session creation and configuration helpers."""

import math
import sys
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BROADCAST_ROWS_SETTING = "spark.zenithal.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Store streaming state on executor disks and checkpoint only the changelog for each micro-batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# These settings tune performance, diagnostics and cleanup; they never affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_stream_start_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("zenithal")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows (or nested vertices) that the library will broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose output is far larger than its input.

    Adaptive query execution coalesces partitions by input size, so it would use too few tasks.
    """
    shuffle_partitions = spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) or ""
    cores = spark.sparkContext.defaultParallelism
    return (
        max(cores, int(shuffle_partitions)) if shuffle_partitions.isdigit() else cores
    )


def compute_task_count(
    spark: SparkSession, total_size: float, max_per_task: int
) -> int:
    """Return a task count that splits `total_size` into at most `max_per_task` per task.

    The result is the smallest positive multiple of `get_task_count` that meets the limit.
    """
    parallelism = get_task_count(spark)
    return parallelism * max(1, math.ceil(total_size / (max_per_task * parallelism)))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def stream_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store with bounded memory for streams started in this context.

    In local mode, also use one state store partition per core: Spark's default of 200 is never
    coalesced and would dominate the cost of a small micro-batch. Explicit session settings take
    precedence.
    """
    partition_settings = (
        {SHUFFLE_PARTITIONS_SETTING: get_task_count(spark)}
        if is_local_mode(spark)
        else {}
    )
    with _stream_start_lock, _temporary_defaults(
        spark, ROCKSDB_STATE_SETTINGS | partition_settings
    ):
        yield


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query in this context ends, rather than at garbage collection.

    Use it around a loop that materializes each iteration's result, to limit shuffle disk usage
    to one iteration.
    """
    return _temporary_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def _temporary_defaults(spark: SparkSession, settings: dict) -> Iterator[None]:
    unset_keys = [key for key in settings if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its NumPy helpers are serialized with tasks.

    Executors then need NumPy and Arrow but no installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
