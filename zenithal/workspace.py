"""Stage intermediate results on shared storage so that jobs can recover from executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from zenithal.session import is_local_mode
from zenithal.sources.storage import locate, get_size_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_tables: ContextVar[list | None] = ContextVar(
    "temporary_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's own folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or urlparse(configured_dir).path.strip("./") in current_dir
    ):
        return current_dir
    sc.setCheckpointDir(configured_dir or _get_temp_dir(spark))
    return sc.getCheckpointDir()


def _get_temp_dir(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="zenithal-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a new staging directory and read them back.

    This materializes them once, truncates lineage and, unlike a checkpoint, gives the join planner
    accurate size statistics. Filters on the `partition_by` columns benefit from partition pruning.
    """
    return _stage_to_parquet(rows, partition_by)[0]


def stage_and_weigh(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage `rows` and return the staged DataFrame and its total file size in bytes."""
    staged_df, path = _stage_to_parquet(rows)
    return staged_df, get_size_bytes(rows.sparkSession, path)


def _stage_to_parquet(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    path = new_staging_path(spark, "stage")
    rows.write.partitionBy(*partition_by).parquet(path)
    if (temp_tables := _temporary_tables.get()) is not None:
        temp_tables.append(locate(spark, path))
    return spark.read.schema(rows.schema).parquet(path), path


@contextmanager
def temporary_staging() -> Iterator[None]:
    """Delete the tables staged within a block or decorated function when it exits.

    Use this around work that persists its results elsewhere. Other staged tables and checkpoints
    are retained, because a DataFrame may still read them.
    """
    temp_tables = []
    token = _temporary_tables.set(temp_tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for file_system, path in temp_tables:
            file_system.delete(path, True)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, preserving partitions and the row order within each."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
