"""Executor-side reads and writes of individually named files."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.session import register_module_by_value
from zenithal.sources.storage import qualify_path, replace_table

register_module_by_value(__name__)

# A file that fits in one disk block gains nothing from compression.
MAX_UNCOMPRESSED_BYTES = 4096

MANIFEST_SCHEMA = (
    "file_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, stored_name STRING"
)


def reach(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(
        quote(uri, safe=punctuation).replace("s3a://", "s3://", 1)
    )


@contextmanager
def new_file(target: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to `name` under the URI `target`, compressing if it ends in .gz.

    Data goes to a temporary file that is renamed on success, so task failures and retries are safe.
    """
    file_system, base_path = reach(target)
    folder, _, file_name = f"{base_path}/{name}".rpartition("/")
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}-{file_name}"
    with file_system.open_output_stream(temp_path, compression="detect") as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{file_name}")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List `path`, `length`, `uri` and `file_name` for a folder or glob without opening files."""
    files_df = spark.read.load(path, "binaryFile")
    return select_columns(
        files_df, "path", "length", "_metadata.file_name", uri="_metadata.file_path"
    )


def write_files(df: DataFrame, folder: str) -> DataFrame:
    """Write each row's `text` to `<folder>/files/<stored_name>` and return the manifest.

    Files ending in .gz are compressed. The manifest contains the remaining columns and `n_bytes`,
    and is saved to `<folder>/manifest` after all files have been written.
    """
    manifest_schema = derive_columns(df.drop("text"), n_bytes="0L").schema
    target = qualify_path(df.sparkSession, f"{folder}/files")
    manifest_df = df.mapInArrow(partial(_write_batches, target), manifest_schema)
    return replace_table(manifest_df, folder, "manifest")


def _write_batches(
    target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = []
        for name, text in zip(batch["stored_name"].to_pylist(), batch["text"]):
            content = (text.as_py() or "").encode()
            with new_file(target, name) as stream:
                stream.write(content)
            sizes.append(len(content))
        yield batch.drop_columns("text").append_column(
            "n_bytes", pa.array(sizes, pa.int64())
        )


def land_exports(exports_df: DataFrame, folder: str) -> None:
    """Write star exports to a landing folder, compressing large files and those named .gz.

    Files are stored by ID because a redelivered file reuses its name.
    """
    should_compress = (
        f"file_name LIKE '%.gz' OR octet_length(file_text) > {MAX_UNCOMPRESSED_BYTES}"
    )
    files_df = select_columns(
        exports_df,
        "file_id",
        "file_name",
        "landed_at",
        stored_name=f"concat('export', file_id, IF({should_compress}, '.txt.gz', '.txt'))",
        text="file_text",
    )
    write_files(files_df, folder)


def read_landed_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read star exports from a landing folder. Empty files have a null `file_text`."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    if manifest_df.isEmpty():
        return derive_columns(manifest_df, file_text="string(NULL)").drop("stored_name")
    files_df = spark.read.text(f"{folder}/files", wholetext=True)
    contents_df = select_columns(
        files_df, stored_name="_metadata.file_name", file_text="value"
    )
    return manifest_df.join(contents_df.hint("merge"), "stored_name", "left").drop(
        "stored_name"
    )


def exports_from_files(files_df: DataFrame) -> DataFrame:
    """Build star exports from a batch or streaming `wholetext` scan of a folder with no manifest.

    `landed_at` is the file's modification time, and `file_id` is a hash of its path and that time.
    """
    return select_columns(
        files_df,
        file_id="xxhash64(_metadata.file_path, _metadata.file_modification_time)",
        file_name="_metadata.file_name",
        landed_at="""TIMESTAMP_NTZ '1970-01-01 00:00:00'
            + INTERVAL '0.000001' SECOND * unix_micros(_metadata.file_modification_time)""",
        file_text="value",
    )
