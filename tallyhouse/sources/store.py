"""Parquet tables under a common root, with atomic multi-table commits.

A report spans several tables, and plain Parquet can neither overwrite a folder that is being read
nor update two folders atomically. Jobs therefore only write new folders::

    <root>/<table>/write=<id>/<partition folders>/*.parquet

A job commits by publishing a small manifest, ``<root>/_versions/<n>.json``, that lists each table's
current folders and records the job's progress. A job that fails before committing has no visible
effect. This module never deletes data. Concurrency is optimistic: a job is retried if another job
has modified data it depends on.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from typing import Any, TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.keys import replace_by_key, union_all
from tallyhouse.schemas import Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.task_sizes import small_tasks
from tallyhouse.workspace import scratch_scope

logger = logging.getLogger(__name__)

T = TypeVar("T")

# The values of a table's partition columns, as strings.
Partition = tuple[str | None, ...]

# A partition is eligible for compaction once it has more folders than this.
COMPACT_AFTER = 32

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Up to this many partitions, one file per task per partition is cheaper than another shuffle.
_SMALL_PARTITION_COUNT = 4
_MAX_ATTEMPTS = 5


class WriteConflictError(FileExistsError):
    """A concurrent job has modified state that this transaction depends on."""


def collect_partitions(table: Table, *dfs: DataFrame) -> set[Partition]:
    """Collect the distinct partitions of ``table`` in ``dfs`` (at most datasets times months)."""
    if not table.partition_by:
        return {()}
    partition_cols = [col(name).cast("string") for name in table.partition_by]
    partitions_df = union_all([df.select(*partition_cols) for df in dfs]).distinct()
    return {tuple(row) for row in partitions_df.collect()}


def _parse_partition_path(folder: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple(None if value == _NULL_PARTITION_VALUE else value for value in values)


def _cluster_for_write(
    table: Table, df: DataFrame, partitions: Collection[Partition] | None
) -> DataFrame:
    if table.partition_by and (
        partitions is None or len(partitions) > _SMALL_PARTITION_COUNT
    ):
        # Unlike a plain repartition, rebalancing splits a skewed partition across tasks.
        return df.hint("rebalance", *table.partition_by)
    return df


class Store:
    """Versioned tables under ``root``. A missing root folder is treated as an empty store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table from the latest snapshot. Later commits do not affect the result."""
        return Snapshot(self).read(table, partitions)

    def progress(self, name: str, default: Any = None) -> Any:
        """Return the progress last committed under ``name``."""
        return Snapshot(self).progress.get(name, default)

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction that commits the block's writes atomically, unless the block raises.

        Temporary tables created inside the block are removed on exit.
        """
        with scratch_scope(self.spark):
            change = Change(self)
            yield change
            change.publish()

    def apply(self, action: Callable[..., T], *args: Any) -> T:
        """Run ``action(change, *args)`` in a transaction, retrying on ``WriteConflictError``."""
        for retries_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                with self.change() as change:
                    return action(change, *args)
            except WriteConflictError as conflict:
                if not retries_left:
                    raise
                logger.info("%s; trying again", conflict)

    def replace_tables(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables in one transaction."""
        self.apply(Change.replace_all, dfs_by_table)

    def unused_folders(self, table: Table) -> list[str]:
        """List a table's superseded and orphaned folders, for use by a retention policy."""
        current = set(Snapshot(self).folders_of(table))
        unused = (
            folder for folder in self._written(table, "*") if folder not in current
        )
        return [f"{self.root}/{table.name}/{folder}" for folder in unused]

    def write_folders(self, table: Table, df: DataFrame) -> list[str]:
        """Write ``df`` to new, uncommitted folders and return their relative paths."""
        write_id = uuid.uuid4().hex
        path = f"{self.root}/{table.name}/write={write_id}"
        with small_tasks(df):
            df.write.partitionBy(*table.partition_by).parquet(path, compression="zstd")
        return self._written(table, write_id)

    def _written(self, table: Table, write_id: str) -> list[str]:
        segments = [f"write={write_id}", *(f"{name}=*" for name in table.partition_by)]
        paths = self.files.glob("/".join([self.root, table.name, *segments]))
        return ["/".join(path.split("/")[-len(segments) :]) for path in paths]


class Snapshot:
    """A point-in-time view of a store's latest committed version."""

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark
        manifest_path = store.files.last(f"{store.root}/_versions/*.json")
        manifest = (
            json.loads(store.files.read_text(manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self.folders: dict[str, list[str]] = manifest.get("folders", {})
        self.progress: dict[str, Any] = manifest.get("progress", {})

    def folders_of(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """Return a table's current folders, optionally limited to ``partitions``."""
        folders = self.folders.get(table.name, [])
        if partitions is None:
            return folders
        return [
            folder for folder in folders if _parse_partition_path(folder) in partitions
        ]

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        folders = self.folders_of(table, partitions)
        if not folders:
            return table.empty(self.spark)
        base_path = f"{self.store.root}/{table.name}"
        reader = self.spark.read.schema(f"{table.ddl}, write string").option(
            "basePath", base_path
        )
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return (table.settle(df) if table.settle else df).select(*table.columns)


class Change(Snapshot):
    """A transaction that reads its own writes. Separate threads may write separate tables."""

    def __init__(self, store: Store):
        super().__init__(store)
        self._folders_before, self._progress_before = deepcopy(
            (self.folders, self.progress)
        )
        self._used: list[tuple[str, Collection[Partition] | None]] = []

    def folders_of(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        self._used.append((table.name, partitions))
        return super().folders_of(table, partitions)

    def append(self, table: Table, df: DataFrame) -> set[Partition]:
        """Append ``df`` without rewriting existing rows and return the affected partitions."""
        new_folders = self.store.write_folders(table, table.conform(df))
        self.folders[table.name] = self.folders.get(table.name, []) + new_folders
        return set(map(_parse_partition_path, new_folders))

    def fragmented(self, table: Table) -> set[Partition]:
        """Return the partitions with more than ``COMPACT_AFTER`` folders."""
        folder_counts = Counter(
            map(_parse_partition_path, self.folders.get(table.name, []))
        )
        return {
            partition
            for partition, count in folder_counts.items()
            if count > COMPACT_AFTER
        }

    def compact(
        self, table: Table, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Rewrite the ``fragmented`` partitions, applying ``transform`` if given."""
        if fragmented := self.fragmented(table):
            df = self.read(table, fragmented)
            self.replace(table, transform(df) if transform else df, fragmented)

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several whole tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.replace, *pair) for pair in dfs_by_table.items())
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the given partitions, or by default the whole table, with ``df``.

        Set ``clustered`` to skip the shuffle when each task already holds only a few partitions.
        """
        df = table.conform(df)
        if not clustered:
            df = _cluster_for_write(table, df, partitions)
        superseded = set(self.folders_of(table, partitions))
        retained = [
            folder
            for folder in self.folders.get(table.name, [])
            if folder not in superseded
        ]
        self.folders[table.name] = retained + self.store.write_folders(table, df)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        *,
        replaced: DataFrame | None = None,
        partitions: Collection[Partition] | None = None,
        clustered: bool = False,
    ) -> None:
        """Upsert ``df`` with ``replace_by_key``, reading and rewriting only affected partitions.

        Finding them takes an extra scan unless the caller passes ``partitions``. If ``df`` is
        already ``clustered``, only the retained existing rows are shuffled.
        """
        if partitions is None:
            partitions = collect_partitions(
                table, *([df] if replaced is None else [df, replaced])
            )
        if partitions:
            existing_df = self.read(table, partitions)
            delete_keys_df = df if replaced is None else replaced
            if clustered:
                retained_df = replace_by_key(
                    existing_df, table.empty(self.spark), keys, delete_keys_df
                )
                merged_df = union_all(
                    [_cluster_for_write(table, retained_df, partitions), df]
                )
            else:
                merged_df = replace_by_key(existing_df, df, keys, delete_keys_df)
            self.replace(table, merged_df, partitions, clustered=clustered)

    def publish(self) -> None:
        """Commit this transaction, rebasing it onto any concurrent commits."""
        base_folders = self._folders_before
        changed_tables = sorted(
            name
            for name, folders in self.folders.items()
            if folders != base_folders.get(name, [])
        )
        if not changed_tables and self.progress == self._progress_before:
            return
        versions_dir = f"{self.store.root}/_versions"
        while True:
            version = self.version + 1
            manifest = {
                "version": version,
                "folders": self.folders,
                "progress": self.progress,
            }
            draft_path = f"{versions_dir}/{uuid.uuid4().hex}.draft"
            self.store.files.write_text(draft_path, json.dumps(manifest))
            try:
                self.store.files.rename(
                    draft_path, f"{versions_dir}/{version:012d}.json"
                )
                break
            except FileExistsError:
                self._catch_up(Snapshot(self.store))
        logger.info(
            "published version %d of %s, changing %s",
            version,
            self.store.root,
            changed_tables,
        )

    def _catch_up(self, latest: Snapshot) -> None:
        """Rebase onto ``latest``, raising ``WriteConflictError`` if a concurrent commit conflicts."""
        for name, committed in latest.folders.items():
            changed_folders = set(committed) ^ set(self._folders_before.get(name, []))
            changed_partitions = set(map(_parse_partition_path, changed_folders))
            read_sets = (
                read_set
                for table, read_set in self._used
                if table == name and changed_folders
            )
            if any(
                read_set is None or changed_partitions.intersection(read_set)
                for read_set in read_sets
            ):
                raise WriteConflictError(f"another job has changed {name}")
            self.folders[name] = sorted(
                changed_folders ^ set(self.folders.get(name, []))
            )
        for name, committed in latest.progress.items():
            if committed != self._progress_before.get(name):
                if self.progress.get(name) != self._progress_before.get(name):
                    raise WriteConflictError(f"another job has advanced {name}")
                self.progress[name] = committed
        self.version = latest.version
        self._folders_before, self._progress_before = latest.folders, latest.progress
