"""A merge-on-read Parquet table that supports upserts and deletes without full rewrites."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from zenithal.functions.formulas import derive_columns
from zenithal.operators.joins import prefix_columns
from zenithal.operators.ranking import get_latest_records
from zenithal.session import get_broadcast_limit, get_task_count
from zenithal.sources import storage

# Compaction runs at every commit whose number is a multiple of this interval.
COMPACT_EVERY = 16

# Changed buckets are rewritten only once the changes reach this fraction of their size.
REWRITE_SHARE = 0.25


@dataclass(frozen=True)
class _CommitBucket:
    """A single bucket partition within a commit."""

    commit: str
    bucket: int


@dataclass
class KeyedTable:
    """A table of snapshots and change sets, stored in `<path>/commits/<number>-<kind>/bucket=<n>`.

    Records are hash-bucketed on the first column in `keys`, so key lookups scan only the matching
    buckets and a snapshot contains only changed buckets. A new table gets one bucket per task.

    Each write goes to a new folder that becomes visible only when complete, so an interrupted write
    leaves the previous version readable. Deduplication keeps the record with the highest
    `precedence` values per key, breaking ties by latest commit. Deletes are kept as tombstones
    (`is_deleted`) so that an older, late-arriving upsert cannot undo them. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    _own_commits: set[str] = field(default_factory=set, init=False, repr=False)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists. Missing columns are null."""
        if self._newest_commit() is None:
            self._write(df, 0, "snapshot")

    def commit(self, changes_df: DataFrame, commit_no: int | None = None) -> None:
        """Apply upserts, and deletes where `is_deleted` is true, as commit `commit_no` (1-based).

        Previously committed numbers are skipped, so replaying a micro-batch is idempotent.
        """
        next_commit_no = self.next_commit()
        commit_no = next_commit_no if commit_no is None else commit_no
        if commit_no >= next_commit_no:
            self._write(changes_df, commit_no, "changes")
            if commit_no % COMPACT_EVERY == 0:
                self.compact(REWRITE_SHARE)

    def next_commit(self) -> int:
        """Return the next available commit number."""
        return (self._newest_commit() or 0) + 1

    def compact(self, rewrite_ratio: float = 0.0) -> None:
        """Merge changes into their buckets once they reach `rewrite_ratio` of those buckets' size.

        Below that threshold, change sets are combined into a single `digest` commit instead.
        Commits written by this instance and superseded by an earlier compaction are deleted, so
        readers have until the next compaction to finish. Commits from earlier runs are retained.
        """
        snapshots, changes = self._live_parts()
        if not changes:
            return
        commit_no = self.next_commit() - 1
        active = {part.commit for part in snapshots + changes}
        superseded = self._own_commits - active
        affected = _filter_by_buckets(snapshots, (part.bucket for part in changes))
        if self._bytes(changes) >= rewrite_ratio * self._bytes(affected):
            self._write(self._merged(affected, changes), commit_no, "snapshot")
        elif len({part.commit for part in changes}) > 1:
            self._write(self._winners(self._scan(changes)), commit_no, "digest")
        else:
            return
        for name in superseded:
            storage.remove_owned_folder(self.spark, self._folder(name))
        self._own_commits -= superseded

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, excluding tombstones. See `records` for `among`."""
        return self.records(among).filter("NOT is_deleted").drop("is_deleted")

    def records(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest record per key, including tombstones.

        A full read does not shuffle unchanged buckets. To read only matching keys, pass `among`
        with the first key column and, optionally, other key columns.
        """
        snapshots, changes = self._live_parts()
        if among is not None:
            buckets = (
                bucket for (bucket,) in among.select(self._bucket).distinct().collect()
            )
            candidates_df = self._scan(_filter_by_buckets(snapshots + changes, buckets))
            df = self._winners(
                _join_on_keys(candidates_df, among.distinct(), "left_semi")
            )
        else:
            affected = _filter_by_buckets(snapshots, (part.bucket for part in changes))
            df = self._scan(set(snapshots) - set(affected)).union(
                self._merged(affected, changes)
            )
        return df.drop("commit_no")

    def _merged(
        self, snapshots: list[_CommitBucket], changes: list[_CommitBucket]
    ) -> DataFrame:
        """Merge changes into snapshots, avoiding their one shuffle if the keys can be broadcast."""
        snapshot_df = self._scan(snapshots)
        changes_df = self._scan(changes)
        if not snapshots or changes_df.count() > get_broadcast_limit(self.spark):
            return self._winners(snapshot_df.union(changes_df))
        keys_df = broadcast(changes_df.select(*self.keys))
        candidates_df = _join_on_keys(snapshot_df, keys_df, "left_semi").union(
            changes_df
        )
        return _join_on_keys(snapshot_df, keys_df, "left_anti").union(
            self._winners(candidates_df)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.keys, [*self.precedence, "commit_no"])

    def _newest_first(self) -> list[str]:
        return storage.list_child_names(self.spark, self._folder(""))[::-1]

    def _is_complete(self, commit: str) -> bool:
        return storage.is_complete(self.spark, self._folder(commit))

    def _newest_commit(self) -> int | None:
        completed_commits = filter(self._is_complete, self._newest_first())
        return next((int(name.split("-")[0]) for name in completed_commits), None)

    def _live_parts(self) -> tuple[list[_CommitBucket], list[_CommitBucket]]:
        """Return each bucket's latest snapshot and the changes not yet superseded by compaction."""
        snapshots, changes, is_compacted = {}, [], False
        for name in self._newest_first():
            if len(snapshots) == self._n_buckets:
                break
            if name.endswith("snapshot") and self._is_complete(name):
                snapshots = {p.bucket: p for p in self._parts(name)} | snapshots
                is_compacted = True
            elif not is_compacted and self._is_complete(name):
                changes = changes + self._parts(name)
                is_compacted = name.endswith("digest")
        return list(snapshots.values()), changes

    def _parts(self, commit: str) -> list[_CommitBucket]:
        names = storage.list_child_names(self.spark, self._folder(commit))
        return [
            _CommitBucket(commit, int(n.split("=")[1]))
            for n in names
            if n.startswith("bucket=")
        ]

    @cached_property
    def _n_buckets(self) -> int:
        """The bucket count, fixed on first use and persisted as a marker file name in `buckets`."""
        folder = f"{self.path}/buckets"
        if not storage.list_child_names(self.spark, folder):
            if self._newest_first():
                raise ValueError(
                    f"{self.path} has commits, but no record of their buckets."
                )
            storage.create_marker(self.spark, f"{folder}/{get_task_count(self.spark)}")
        (n_buckets,) = map(int, storage.list_child_names(self.spark, folder))
        return n_buckets

    @cached_property
    def _bucket(self) -> Column:
        key = col(self.keys[0]).cast(self._scan([]).schema[self.keys[0]].dataType)
        return pmod(xxhash64(key), lit(self._n_buckets)).alias("bucket")

    def _write(self, df: DataFrame, commit_no: int, kind: str) -> None:
        empty_df = self._scan([])
        name = f"{commit_no:010d}-{kind}"
        records_df = derive_columns(
            empty_df.unionByName(df, allowMissingColumns=True),
            is_deleted="coalesce(is_deleted, false)",
            commit_no=f"{commit_no}L",
        )
        bucketed_df = (
            records_df.to(empty_df.schema)
            .select("*", self._bucket)
            .hint("rebalance", "bucket")
        )
        storage.replace_table(bucketed_df, self.path, f"commits/{name}", ["bucket"])
        self._own_commits.add(name)

    def _scan(self, parts: Iterable[_CommitBucket]) -> DataFrame:
        schema = f"{self.schema}, is_deleted BOOLEAN, commit_no BIGINT"
        return storage.read_folders(self.spark, sorted(map(self._place, parts)), schema)

    def _bytes(self, parts: list[_CommitBucket]) -> int:
        return sum(
            storage.get_size_bytes(self.spark, self._place(part)) for part in parts
        )

    def _place(self, part: _CommitBucket) -> str:
        return f"{self._folder(part.commit)}/bucket={part.bucket}"

    def _folder(self, commit: str) -> str:
        return f"{self.path}/commits/{commit}"


def _filter_by_buckets(
    parts: list[_CommitBucket], buckets: Iterable[int]
) -> list[_CommitBucket]:
    bucket_ids = set(buckets)
    return [part for part in parts if part.bucket in bucket_ids]


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_condition = " AND ".join(f"{key} <=> wanted_{key}" for key in keys_df.columns)
    return df.join(prefix_columns(keys_df, "wanted_"), expr(join_condition), how)
