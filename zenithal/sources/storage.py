"""Read and write Parquet tables on any file system that Spark supports."""

import json
import re
from collections.abc import Callable, Sequence
from contextlib import closing
from datetime import UTC, datetime
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Spark writes this file last, so a folder without it is incomplete.
SUCCESS_MARKER = "_SUCCESS"

# Destination subfolders for staged tables and for backups of replaced tables.
DRAFTS, REPLACED = "_drafts", "_replaced"

# Destination subfolders used by `ManifestCommit` for table versions and their manifests.
VERSIONS, MANIFESTS = "versions", "manifests"


class StagedWrite:
    """Stage tables and publish them to `<destination>/<name>`, where other tools read them by path.

    Use as a context manager. If the block raises, existing tables are unchanged; otherwise the
    staged tables are swapped in one at a time. Replaced tables are moved to
    `<destination>/_replaced/<name>/<time>`. Use `ManifestCommit` for atomic multi-table updates.
    """

    folder = DRAFTS

    def __init__(self, spark: SparkSession, destination: str):
        self.spark, self.destination = spark, destination
        self._stamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        self._drafts = f"{destination}/{self.folder}/{self._stamp}"
        self._forms: dict[str, tuple[str, StructType]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if exc_type is None:
            self._publish()
        else:
            remove_owned_folder(self.spark, self._drafts)

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        form: str = "parquet",
        **options: str | int,
    ) -> DataFrame:
        """Stage the table `name` and return the staged data, readable until the block exits.

        `options` are passed to Spark's `DataFrameWriter`.
        """
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        save = writer.options(**options).partitionBy(*partition_by).format(form).save
        return self.write_with(save, name, df.schema, form)

    def write_with(
        self,
        save: Callable[[str], None],
        name: str,
        schema: StructType,
        form: str = "parquet",
    ) -> DataFrame:
        """Stage a table like `write`, calling `save` with the staging path to write the data."""
        save(f"{self._drafts}/{name}")
        self._forms[name] = form, schema
        return self._open(self._drafts, name)

    def read(self, name: str) -> DataFrame:
        """Read a published table after the block has exited."""
        return self._open(self.destination, name)

    def _open(self, folder: str, name: str) -> DataFrame:
        file_format, schema = self._forms[name]
        return self.spark.read.load(f"{folder}/{name}", file_format, schema).select(
            *schema.names
        )

    def _publish(self) -> None:
        for name in self._forms:
            path = f"{self.destination}/{name}"
            if exists(self.spark, path):
                _move(
                    self.spark,
                    path,
                    f"{self.destination}/{REPLACED}/{name}/{self._stamp}",
                )
            _move(self.spark, f"{self._drafts}/{name}", path)
        remove_owned_folder(self.spark, self._drafts)


class ManifestCommit(StagedWrite):
    """Commit new versions of related tables atomically.

    Tables are never moved. A commit writes one small manifest listing each table's current folder,
    so it is all-or-nothing even on an object store and does not affect readers of older versions.
    Look up the current paths with `get_committed_table_paths`. Only one writer at a time is
    supported. Versions that no retained manifest references can be expired.
    """

    folder = VERSIONS

    def read(self, name: str) -> DataFrame:
        """Read a table written by this commit."""
        return self._open(self._drafts, name)

    def _publish(self) -> None:
        version, table_paths = _read_latest_manifest(self.spark, self.destination)
        table_paths |= {
            name: f"{VERSIONS}/{self._stamp}/{name}" for name in self._forms
        }
        temp_path = f"{self._drafts}/manifest.json"
        file_system, hadoop_path = locate(self.spark, temp_path)
        with closing(file_system.create(hadoop_path)) as stream:
            stream.write(
                bytearray(json.dumps(table_paths, indent=2, sort_keys=True).encode())
            )
        _move(
            self.spark,
            temp_path,
            f"{self.destination}/{MANIFESTS}/{version + 1:010}.json",
        )


def get_committed_table_paths(spark: SparkSession, destination: str) -> dict[str, str]:
    """Return each table's path as of the latest `ManifestCommit`; empty before the first commit."""
    _, table_paths = _read_latest_manifest(spark, destination)
    return {name: f"{destination}/{folder}" for name, folder in table_paths.items()}


def _read_latest_manifest(
    spark: SparkSession, destination: str
) -> tuple[int, dict[str, str]]:
    folder = f"{destination}/{MANIFESTS}"
    names = [
        name
        for name in list_child_names(spark, folder)
        if re.fullmatch(r"\d{10}\.json", name)
    ]
    if not names:
        return 0, {}
    file_system, hadoop_path = locate(spark, f"{folder}/{names[-1]}")
    with closing(file_system.open(hadoop_path)) as stream:
        return int(names[-1].removesuffix(".json")), json.loads(stream.readAllBytes())


def replace_table(
    df: DataFrame,
    destination: str,
    name: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Create or overwrite the table `<destination>/<name>` and read it back.

    This is a single-table `StagedWrite`. Other contents of the destination are unchanged.
    """
    with StagedWrite(df.sparkSession, destination) as staged_write:
        staged_write.write(df, name, partition_by, **options)
    return staged_write.read(name)


def find_latest_version(spark: SparkSession, destination: str, name: str) -> str | None:
    """Return a complete table's path or None, using the latest backup if a swap was interrupted."""
    path = f"{destination}/{name}"
    backup_folder = f"{destination}/{REPLACED}/{name}"
    if not exists(spark, path) and (versions := list_child_names(spark, backup_folder)):
        path = f"{backup_folder}/{versions[-1]}"
    return path if is_complete(spark, path) else None


def _move(spark: SparkSession, path: str, target: str) -> None:
    (file_system, src_path), (_, dst_path) = locate(spark, path), locate(spark, target)
    if not (
        file_system.mkdirs(dst_path.getParent())
        and file_system.rename(src_path, dst_path)
    ):
        raise OSError(f"Could not move {path} to {target}")


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. The caller must have created it during this run."""
    file_system, hadoop_path = locate(spark, path)
    file_system.delete(hadoop_path, True)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at `path`."""
    file_system, hadoop_path = locate(spark, path)
    file_system.createNewFile(hadoop_path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch idempotently: a replayed batch overwrites its own partition."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an incrementally written table, returning an empty DataFrame before the first write."""
    return read_folders(spark, [path] if exists(spark, path) else [], schema)


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet folders with `schema`, returning an empty DataFrame if `paths` is empty."""
    fields = StructType.fromDDL(schema)
    if not paths:
        return spark.range(0).select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in fields)
        )
    return spark.read.schema(fields).parquet(*paths).select(*fields.names)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the success marker of a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a fully qualified URI the same way Spark does."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path for `path`. PySpark has no public API for these."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
