"""Test the staging location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from zenithal.concurrency import run_concurrently
from zenithal.workspace import (
    CHECKPOINT_SETTING,
    get_checkpoint_dir,
    stage,
    temporary_staging,
)


def get_staging_dir(staged_df) -> Path:
    return Path(urlparse(staged_df.inputFiles()[0]).path).parent


def test_stage_writes_to_configured_checkpoint_dir(spark):
    assert get_staging_dir(stage(spark.range(3))).is_relative_to(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_staging_cleans_up_only_its_own_tables(spark):
    existing_dir = get_staging_dir(stage(spark.range(3)))
    with temporary_staging():
        temp_dirs = run_concurrently(
            spark, *[lambda: get_staging_dir(stage(spark.range(3)))] * 2
        )
        assert all(path.exists() for path in temp_dirs)
    assert existing_dir.exists() and not any(path.exists() for path in temp_dirs)
