"""A versioned Parquet table with atomic commits and snapshot isolation.

    <path>/_data/_write_id=<id>/[<partition>=<date>/]part-*.parquet
    <path>/_versions/<number>/snapshot.json
    <path>/_versions/<number>/files.json

Spark writes every change to a new folder, and a numbered snapshot file then lists the folders that
make up the table. Nothing is overwritten or deleted, so incomplete writes are invisible, readers
keep the version they opened, earlier versions stay readable, and partitions that a write doesn't
touch keep their files.

The `files.json` manifest is committed with the snapshot and lists its columns and files for
external readers. Reading the table root directly would mix versions, so a guard file that is not
valid Parquet makes such reads fail.
"""

from __future__ import annotations

import json
import logging
import secrets
from bisect import bisect
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit
from pyspark.sql.types import DateType, StringType, StructType

from terrace.functions.casts import find_field
from terrace.functions.text import column
from terrace.functions.times import truncate_to_utc_second
from terrace.operators.columns import empty_dataframe
from terrace.operators.joins import Key
from terrace.session import configure
from terrace.tables.filesystem import Folder, escape_glob_paths
from terrace.tables.snapshot import NULL_PARTITION, Batch, Partitioning, Snapshot

log = logging.getLogger(__name__)

DATA = "_data"
WRITE_ID = "_write_id"
FOLDER = "_folder"
GUARD_FILE = "versioned-table/read-the-newest-files-json-under-_versions.parquet"
MAX_COMMIT_ATTEMPTS = 10


class TableNotFoundError(FileNotFoundError):
    """The table or the requested version does not exist."""


class ConcurrentWriteError(RuntimeError):
    """A write could not be committed because of conflicting concurrent writes."""


@dataclass(frozen=True)
class Rewrite:
    """The rows to write and the folders they replace.

    `audit` receives the written rows and may raise to abort the commit. With `sort_by`, rows are
    sorted within their existing Spark partitions instead of being rebalanced.
    """

    operation: str
    rows: DataFrame
    partitioning: Partitioning | None
    replaces: Collection[str] = ()
    unique_key: Key | None = None
    audit: Callable[[DataFrame], None] | None = None
    sort_by: tuple[str, ...] = ()


class Table:
    """A table at a path. `partitioning` applies when the table is created or overwritten."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.partitioning = partitioning

    def version(self) -> int:
        """Find the latest version by exponential search, as versions are consecutive from 1."""
        upper_bound = 1
        while self.exists(upper_bound):
            upper_bound *= 2
        return bisect(
            range(1, upper_bound),
            False,
            upper_bound // 2,
            key=lambda n: not self.exists(n),
        )

    def exists(self, version: int = 1) -> bool:
        return self.folder.exists(_get_snapshot_path(version))

    def is_delta(self) -> bool:
        """Return whether the path holds a Delta table, which can be a source but not a target."""
        return self.folder.exists("_delta_log")

    def snapshot(self, version: int | None = None) -> Snapshot:
        version = self.version() if version is None else version
        if version == 0:
            return Snapshot(partitioning=self.partitioning)
        if not self.exists(version):
            raise TableNotFoundError(f"{self.path} has no version {version}")
        return Snapshot.from_json(self.folder.read_text(_get_snapshot_path(version)))

    def read(
        self, version: int | None = None, with_partition: bool = False
    ) -> DataFrame:
        """Read a version, by default the latest. Later writes don't affect the DataFrame.

        `with_partition` appends the partition column; filtering on it enables partition pruning.
        """
        snapshot = self.snapshot(version)
        if not snapshot.exists:
            raise TableNotFoundError(f"there is no table at {self.path}")
        if version is not None:
            self.require_readable(version)
        return self.scan(snapshot, snapshot.folders, with_partition)

    def scan(
        self, snapshot: Snapshot, folders: Collection[str], with_partition: bool = False
    ) -> DataFrame:
        """Read the given snapshot folders. Columns added after a folder was written are null."""
        df = self._scan_with_folders(snapshot, folders)
        partitioning = snapshot.partitioning
        return df.drop(
            WRITE_ID,
            *([partitioning.name] if partitioning and not with_partition else []),
        )

    def scan_by_folder(self, snapshot: Snapshot, folders: Collection[str]) -> DataFrame:
        """Like `scan`, with each row's folder in a `FOLDER` column; filtering on it skips files."""
        df = self._scan_with_folders(snapshot, folders)
        path_parts = [lit(f"{WRITE_ID}="), WRITE_ID]
        if partitioning := snapshot.partitioning:
            label = coalesce(
                column(partitioning.name).cast("string"), lit(NULL_PARTITION)
            )
            path_parts += [lit(f"/{partitioning.name}="), label]
        return df.select(
            *map(column, snapshot.schema.names), concat(*path_parts).alias(FOLDER)
        )

    def require_readable(self, version: int) -> None:
        """Raise TableNotFoundError if `seal_history` has made the version unreadable."""
        if 0 < version < (min_version := self.snapshot().readable_from):
            raise TableNotFoundError(
                f"the versions of {self.path} before {min_version} are sealed"
            )

    def data_path(self, folder: str = "") -> str:
        return f"{self.path}/{DATA}/{folder}"

    def write(
        self, plan_rewrite: Callable[[Snapshot], Rewrite], batch: Batch | None = None
    ) -> Snapshot:
        """Plan a rewrite from the latest snapshot, write it and commit it as the next version."""
        if self.is_delta():
            raise FileExistsError(
                f"{self.path} is a Delta table; load it into a new path first"
            )
        return self.commit(lambda base: self._store(base, plan_rewrite(base)), batch)

    def commit(
        self, update: Callable[[Snapshot], Snapshot], batch: Batch | None = None
    ) -> Snapshot:
        """Apply `update` to the latest snapshot and commit it, unless `batch` is already included.

        Uses optimistic concurrency: if another writer commits first, `update` is retried on that
        writer's snapshot, so neither write is lost.
        """
        for _ in range(MAX_COMMIT_ATTEMPTS):
            base = self.snapshot()
            if base.includes(batch):
                return base
            if batch and batch.follows not in (None, base.position(batch.origin)):
                raise ConcurrentWriteError(
                    f"another job has moved {self.path} past {batch}"
                )
            updated = update(base)
            batch_progress = {batch.origin: batch.number} if batch else {}
            proposed = replace(
                updated,
                table_id=base.table_id or secrets.token_hex(8),
                version=base.version + 1,
                written_at=truncate_to_utc_second().isoformat(),
                readable_from=max(base.readable_from, updated.readable_from),
                progress={**base.progress, **updated.progress, **batch_progress},
            )
            if self.publish(proposed):
                log.info(
                    "%s: %s made version %d",
                    self.path,
                    proposed.operation,
                    proposed.version,
                )
                return proposed
        raise ConcurrentWriteError(
            f"other writers came first {MAX_COMMIT_ATTEMPTS} times: {self.path}"
        )

    def publish(self, snapshot: Snapshot) -> bool:
        """Make a snapshot visible to readers. Return False if its version already exists."""
        sidecar_files = {"files.json": _build_manifest(snapshot)}
        return self.folder.create_once(
            _get_snapshot_path(snapshot.version), snapshot.to_json(), sidecar_files
        )

    def _scan_with_folders(
        self, snapshot: Snapshot, folders: Collection[str]
    ) -> DataFrame:
        schema = StructType(list(snapshot.schema)).add(WRITE_ID, StringType())
        if snapshot.partitioning:
            schema.add(snapshot.partitioning.name, DateType())
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.data_path())
        return reader.parquet(*escape_glob_paths(map(self.data_path, folders)))

    def _store(self, base: Snapshot, rewrite: Rewrite) -> Snapshot:
        if not base.exists:
            self.folder.create_once(
                GUARD_FILE, "This folder holds several versions of one table.\n"
            )
        new_folders = self._write_files(rewrite)
        replaced_folders = set(rewrite.replaces)
        staged_snapshot = Snapshot(
            operation=rewrite.operation,
            schema=rewrite.rows.schema.toNullable(),
            folders=(
                *(folder for folder in base.folders if folder not in replaced_folders),
                *new_folders,
            ),
            partitioning=rewrite.partitioning,
            unique_key=rewrite.unique_key,
        )
        if rewrite.audit:
            rewrite.audit(self.scan(staged_snapshot, new_folders))
        return staged_snapshot

    def _write_files(self, rewrite: Rewrite) -> list[str]:
        df = rewrite.rows
        partitioning = rewrite.partitioning
        partition_columns = [partitioning.name] if partitioning else []
        if partitioning:
            if find_field(df.schema, partitioning.name):
                raise ValueError(
                    f"the partition name {partitioning.name!r} is also a column of the data"
                )
            df = df.withColumn(partitioning.name, partitioning.value())
        if rewrite.sort_by:
            df = df.sortWithinPartitions(
                *partition_columns, *map(column, rewrite.sort_by)
            )
        elif partitioning:
            # Rebalance so small partitions get one file and large ones are split across tasks. The
            # writer has to sort anyway, and time-ordered files are smaller and allow data skipping.
            df = df.hint("rebalance", partitioning.name)
            df = df.sortWithinPartitions(partitioning.name, column(partitioning.source))
        folder = f"{WRITE_ID}={secrets.token_hex(8)}"
        df.write.partitionBy(*partition_columns).parquet(self.data_path(folder))
        if partitioning is None:
            return [folder]
        names = self.folder.names(f"{DATA}/{folder}")
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{partitioning.name}=")
        ]


def _get_snapshot_path(version: int) -> str:
    return f"_versions/{version:010d}/snapshot.json"


def _build_manifest(snapshot: Snapshot) -> str:
    """Build the JSON manifest for external readers. Partition values are in the folder names."""
    column_types = {
        field.name: field.dataType.simpleString() for field in snapshot.schema
    }
    if snapshot.partitioning:
        column_types[snapshot.partitioning.name] = "date"
    return json.dumps(
        {
            "version": snapshot.version,
            "columns": [
                {"name": name, "type": data_type}
                for name, data_type in column_types.items()
            ],
            "base": DATA,
            "files": [f"{DATA}/{folder}/*.parquet" for folder in snapshot.folders],
        }
    )
