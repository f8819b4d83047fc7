"""Table version history: change sets, rollback and retention."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from terrace.operators.columns import select_columns
from terrace.operators.joins import Key, key_join
from terrace.operators.merge import stack
from terrace.tables.snapshot import Batch, Snapshot
from terrace.tables.table import DATA, Table, TableNotFoundError

UPSTREAM_ORIGIN_PREFIX = "table "


@dataclass(frozen=True)
class ChangeSet:
    """The changes between two table versions: the `before` rows were replaced by the `after` rows.

    Only folders that differ between the versions are read. For inserts, `before` is empty and
    `after` holds only the new rows; for a rewrite, both also include the partition's unchanged
    rows. Jobs that write data derived from the changes should pass `batch` to that write.
    """

    before: DataFrame
    after: DataFrame
    snapshot: Snapshot
    batch: Batch

    def signed(self, sign_column: str) -> DataFrame:
        """Union both sides, setting `sign_column` to 1 for `after` and -1 for `before`."""
        added_df = self.after.withColumn(sign_column, lit(1))
        return added_df.unionByName(self.before.withColumn(sign_column, lit(-1)))

    def new_rows(self, key: Key) -> DataFrame:
        """Return the inserted rows, whose key is in `after` but not in `before`."""
        return key_join(self.after, self.before, key, "left_anti")

    def lost_rows(self, key: Key) -> DataFrame:
        """Return the deleted rows, whose key is in `before` but not in `after`."""
        return key_join(self.before, self.after, key, "left_anti")


def changes_between(table: Table, earlier: int, later: int) -> ChangeSet:
    table.require_readable(earlier or later)
    old = table.snapshot(earlier)
    new = table.snapshot(later)
    after_df = table.scan(new, sorted(set(new.folders) - set(old.folders)))
    before_df = table.scan(old, sorted(set(old.folders) - set(new.folders)))
    aligned_before_df = select_columns(
        stack(after_df.limit(0), before_df), after_df.columns
    )
    return ChangeSet(
        aligned_before_df, after_df, new, Batch(_origin(new), later, earlier)
    )


def get_pending_changes(upstream: Table, downstream: Table) -> ChangeSet | None:
    """Return the `upstream` changes not yet applied to `downstream`, or None if it is up to date.

    The downstream offset is committed with its data, so a failure between the two tables' writes
    neither loses changes nor applies them twice.
    """
    versions = get_pending_versions(upstream, downstream)
    return (
        changes_between(upstream, versions[0] - 1, versions[-1]) if versions else None
    )


def get_pending_versions(upstream: Table, downstream: Table) -> range:
    """Return the `upstream` versions newer than the last one applied to `downstream`."""
    upstream_snapshot = upstream.snapshot()
    downstream_snapshot = downstream.snapshot()
    last_applied = downstream_snapshot.position(_origin(upstream_snapshot))
    if downstream_snapshot.exists and not last_applied:
        raise ValueError(
            f"{downstream.path} was not built by following {upstream.path}"
        )
    return range(last_applied + 1, upstream_snapshot.version + 1)


def find_version_for_batch(table: Table, batch: Batch) -> int:
    """Return the first table version that includes `batch`."""
    version = table.version()
    while table.snapshot(version - 1).includes(batch):
        version -= 1
    return version


def roll_back(table: Table, version: int) -> Snapshot:
    """Restore an earlier version as a new version, without copying data.

    Batches ingested since then stay marked as processed, so the bad load is not ingested again.
    Offsets for upstream tables are reset, so a downstream table reprocesses their later changes.
    """
    target = table.snapshot(version)
    if not target.exists:
        raise TableNotFoundError(f"{table.path} has no version {version}")
    table.require_readable(version)
    upstream_offsets = {
        origin: offset
        for origin, offset in target.progress.items()
        if origin.startswith(UPSTREAM_ORIGIN_PREFIX)
    }
    restored = replace(
        target, operation=f"rollback to {version}", progress=upstream_offsets
    )
    return table.commit(lambda _: restored)


def seal_history(table: Table) -> Snapshot:
    """Block reads of and rollbacks to versions before the latest, letting their folders expire.

    Downstream tables must be caught up first, or they will need to be rebuilt.
    """
    return table.commit(
        lambda base: replace(base, operation="seal", readable_from=base.version)
    )


def list_expired_folders(
    table: Table, keep_versions: int, abandoned_after: timedelta = timedelta(days=7)
) -> list[str]:
    """List the data folders not referenced by the latest `keep_versions` readable versions.

    Nothing is deleted; pass the list to the storage system's retention process. Orphan folders from
    uncommitted writes are listed once they are older than `abandoned_after`, which must exceed the
    duration of the longest write.
    """
    if keep_versions < 1:
        raise ValueError("the newest version must be kept")
    write_folders = table.folder.names(DATA) if table.folder.exists(DATA) else []
    latest = table.snapshot()
    min_retained_version = max(latest.version - keep_versions + 1, latest.readable_from)
    expired: set[str] = set()
    retained: set[str] = set()
    for version in range(1, latest.version + 1):
        (retained if version >= min_retained_version else expired).update(
            table.snapshot(version).folders
        )
    uncommitted = set(write_folders) - {
        folder.partition("/")[0] for folder in expired | retained
    }
    cutoff = datetime.now(UTC) - abandoned_after
    expired |= {
        name
        for name in uncommitted
        if table.folder.modified_at(f"{DATA}/{name}") < cutoff
    }
    return [table.data_path(folder) for folder in sorted(expired - retained)]


def _origin(upstream: Snapshot) -> str:
    return f"{UPSTREAM_ORIGIN_PREFIX}{upstream.table_id}"
