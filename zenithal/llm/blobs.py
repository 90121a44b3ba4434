"""Binary files in shared storage, written and read by the executors."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from zenithal.llm.tasks import share
from zenithal.sources.storage import exists, qualify_path
from zenithal.workspace import new_staging_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Vocabulary files are broadcast to every executor, so files above this size are rejected.
MAX_VOCABULARY_BYTES = 64 * 2**20


@dataclass(frozen=True)
class BlobFolder:
    """A folder accessible to both Spark and PyArrow."""

    uri: str

    def write(self, name: str, content: bytes) -> None:
        """Write to a temporary file and rename it, so failed or repeated task attempts are safe."""
        file_system, folder = FileSystem.from_uri(self.uri)
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.move(temp_path, f"{folder}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, folder = FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{folder}/{name}")


def resolve_blob_folder(spark: SparkSession, path: str) -> BlobFolder:
    """Return the folder at `path`, using Spark's path resolution."""
    return BlobFolder(qualify_path(spark, path).replace("s3a://", "s3://", 1))


def new_blob_folder(spark: SparkSession, path: str) -> BlobFolder:
    """Return a new output folder, failing if `path` exists to avoid overwriting earlier output."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists.")
    return resolve_blob_folder(spark, path)


@dataclass(frozen=True)
class StoredModel:
    """A model built once per Python worker from a stored table of bounded size.

    Tasks use it like a broadcast variable, but its rows are never collected to the driver.
    """

    path: str
    loader: Broadcast

    @property
    def value(self) -> object:
        """The model, loaded on first access."""
        return self.loader.value.model


def store_model(
    df: DataFrame, build_model: Callable[[pa.Table], object]
) -> StoredModel:
    """Write `df` to a new shared folder and return a model lazily built from it by `build_model`."""
    spark = df.sparkSession
    path = new_staging_path(df.sparkSession, "model")
    df.write.parquet(path)
    return StoredModel(
        path,
        share(spark, _ModelLoader(resolve_blob_folder(spark, path).uri, build_model)),
    )


@dataclass(frozen=True)
class _ModelLoader:
    uri: str
    build: Callable[[pa.Table], object]

    @cached_property
    def model(self) -> object:
        file_system, folder = FileSystem.from_uri(self.uri)
        model = self.build(
            pq.read_table(folder, filesystem=file_system, use_threads=False)
        )
        pa.default_memory_pool().release_unused()
        return model


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer vocabulary from `path`, defaulting to `default_name` in `$TOKENIZER_DIR`."""
    file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_FOLDER_VARIABLE], default_name)
    )
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be a tokenizer's vocabulary.")
    return file.read_bytes()
