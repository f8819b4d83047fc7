"""Table write operations. Each commits one new version, or none if it fails.

When a table is partitioned by one of the key columns, a keyed write reads only the partitions
that its rows fall in, so its cost scales with the batch rather than the table. The keys of a
small batch are broadcast to avoid shuffling the stored rows. A write with a `Batch` is applied
at most once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from terrace.operators.columns import require_columns, select_columns
from terrace.operators.dedupe import drop_duplicates
from terrace.operators.joins import (
    Key,
    filter_by_key_hash,
    is_large,
    is_small_change,
    build_bloom_filter,
    key_join,
    prepare_join_keys,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from terrace.operators.merge import (
    find_ambiguous_keys,
    conform_to_schema,
    find_duplicate_keys,
    stack,
    upsert_in_ranges,
    upsert_rows,
)
from terrace.session import cached, estimate_input_bytes
from terrace.tables.snapshot import Batch, Snapshot, partition_of
from terrace.tables.table import FOLDER, Rewrite, Table

MAX_KEYS_IN_ERROR = 5
# Folders are worth compacting in a shuffle once they exceed one file per BYTES_PER_FILE, plus a
# small allowance per folder.
BYTES_PER_FILE = 4 << 20
SPARE_FILES_PER_FOLDER = 4


class AmbiguousUpsertError(ValueError):
    """Multiple source rows match one target row. `keys` lists each such key and `source_rows`."""

    def __init__(self, path: str, keys: DataFrame, examples: Sequence[dict]) -> None:
        super().__init__(
            f"upsert into {path} refused: several source rows match the same stored row, "
            f"for example {list(examples)}"
        )
        self.keys = keys


def append(
    table: Table,
    rows: DataFrame,
    batch: Batch | None = None,
    audit: Callable[[DataFrame], None] | None = None,
) -> Snapshot:
    """Append rows without reading existing data. `audit` may reject them after they are written."""

    def plan(snapshot: Snapshot) -> Rewrite:
        widened = stack(table.scan(snapshot, ()), rows)
        return Rewrite("append", widened, snapshot.partitioning, audit=audit)

    return table.write(plan, batch)


def overwrite(
    table: Table,
    rows: DataFrame,
    batch: Batch | None = None,
    unique_key: Key | None = None,
) -> Snapshot:
    """Replace the rows, schema and partitioning. Readers see the old version until the commit."""

    def plan(snapshot: Snapshot) -> Rewrite:
        return Rewrite(
            "overwrite", rows, table.partitioning, snapshot.folders, unique_key
        )

    return table.write(plan, batch)


def upsert(
    table: Table,
    rows: DataFrame,
    key: Key,
    unique: bool = False,
    batch: Batch | None = None,
) -> Snapshot:
    """Update rows whose key already exists and insert the rest; see `operators.merge`.

    If the table doesn't exist, it is created from `rows` as is. Otherwise AmbiguousUpsertError is
    raised if multiple source rows match one target row. `unique` declares that `rows` has no
    duplicate keys, which skips the check. Only folders containing a matching row are rewritten.
    """
    require_columns(rows, key.columns)

    def plan(snapshot: Snapshot) -> Rewrite:
        if not snapshot.exists:
            return Rewrite(
                "create",
                rows,
                snapshot.partitioning,
                unique_key=key if unique else None,
            )
        source = resources.enter_context(
            cached(conform_to_schema(rows, snapshot.schema))
        )
        keys = select_columns(source.filter(key.can_match()), key.columns)
        folders = snapshot.folders_matching(keys, key.columns)
        candidates = table.scan_by_folder(snapshot, folders)
        stored = candidates.drop(FOLDER)
        small_change = is_small_change(source, stored)
        large_merge = not small_change and (is_large(stored) or is_large(keys))
        partitioning = snapshot.partitioning
        partitioned_by_key = (
            partitioning is not None and partitioning.source in key.columns
        )
        bloom_split = None
        if folders and (partitioning or len(folders) > 1):
            if large_merge and partitioned_by_key:
                keys = keys.filter(
                    partitioning.label().isin({*map(partition_of, folders)})
                )
            if (
                large_merge
                and partitioned_by_key
                and snapshot.unique_key == key
                and _is_compact(candidates, folders)
            ):
                bloom_filter = resources.enter_context(
                    cached(build_bloom_filter(keys, key))
                )
                bloom_split = split_by_bloom_filter(candidates, bloom_filter, key)
                matches = filter_by_key_hash(
                    resources.enter_context(cached(bloom_split[0])), keys, key
                )
            elif large_merge:
                matches = prefilter_by_keys(candidates, keys, key)
            else:
                matches = key_join(
                    candidates,
                    broadcast(keys) if small_change else keys,
                    key,
                    "left_semi",
                )
            folders, stored = _folders_holding(candidates, matches)
        # Casting keys to the target type can make distinct keys equal.
        known_unique = unique and _get_key_types(rows, key) == _get_key_types(
            source, key
        )
        source_is_unique = known_unique or find_duplicate_keys(source, key).isEmpty()
        if not source_is_unique:
            _raise_if_ambiguous(table, stored, source, key)
        stays_unique = source_is_unique and snapshot.unique_key == key
        if large_merge and stays_unique and partitioned_by_key:
            if bloom_split:
                # Rows that the Bloom filter rules out are written without a shuffle.
                possible_matches, unchanged = (
                    _filter_by_folders(df, folders) for df in bloom_split
                )
                merged = stack(
                    unchanged,
                    upsert_in_ranges(
                        possible_matches, source, key, partitioning.source
                    ),
                )
            else:
                merged = upsert_in_ranges(stored, source, key, partitioning.source)
            return Rewrite(
                "upsert",
                merged,
                partitioning,
                folders,
                key,
                sort_by=(partitioning.source,),
            )
        merged = upsert_rows(stored, source, key, stays_unique, small_change)
        return Rewrite(
            "upsert",
            merged,
            snapshot.partitioning,
            folders,
            key if stays_unique else None,
        )

    with ExitStack() as resources:
        return table.write(plan, batch)


def insert_new(
    table: Table, rows: DataFrame, key: Key, batch: Batch | None = None
) -> Snapshot:
    """Insert one row for each key not yet in the table, without rewriting existing data.

    This is equivalent to an upsert when every column is part of the key. The new folders contain
    only the inserted rows, so downstream incremental jobs read nothing else.
    """

    def plan(snapshot: Snapshot) -> Rewrite:
        source = drop_duplicates(conform_to_schema(rows, snapshot.schema), key.columns)
        if not snapshot.exists:
            return Rewrite("create", source, snapshot.partitioning, unique_key=key)
        source = resources.enter_context(cached(source))
        stored = table.scan(snapshot, snapshot.folders_matching(source, key.columns))
        new_rows = key_join(
            source, select_columns(stored, key.columns), key, "left_anti"
        )
        unique_key = key if snapshot.unique_key == key else None
        return Rewrite(
            "insert",
            stack(stored.limit(0), new_rows),
            snapshot.partitioning,
            (),
            unique_key,
        )

    with ExitStack() as resources:
        return table.write(plan, batch)


def upsert_with_combiner(
    table: Table,
    rows: DataFrame,
    key_columns: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> Snapshot:
    """Upsert using `combine` to reduce the stored and incoming rows to one row per key.

    Use this to sum counts, keep the latest record and so on in a single aggregation.
    `combine` must return a single stored row unchanged, since unmatched rows may bypass it.
    """

    def plan(snapshot: Snapshot) -> Rewrite:
        if not snapshot.exists:
            return Rewrite("combine", combine(rows), snapshot.partitioning)
        source = resources.enter_context(
            cached(conform_to_schema(rows, snapshot.schema))
        )
        folders = snapshot.folders_matching(source, key_columns)
        stored = table.scan(snapshot, folders)
        if is_small_change(source, stored):
            key = Key.of(*key_columns, null_safe=True)
            keys = broadcast(select_columns(source, key_columns))
            matched, unmatched = (
                key_join(stored, keys, key, how) for how in ("left_semi", "left_anti")
            )
            combined = stack(unmatched, combine(stack(matched, source)))
        else:
            combined = combine(stack(stored, source))
        return Rewrite("combine", combined, snapshot.partitioning, folders)

    with ExitStack() as resources:
        return table.write(plan, batch)


def replace_groups(
    table: Table,
    rows: DataFrame,
    by: Sequence[str],
    groups: DataFrame | None = None,
    batch: Batch | None = None,
) -> Snapshot:
    """Replace all stored rows in the given groups, such as dates or users, with `rows`.

    The groups are the values of `by` in `groups`, which defaults to `rows`. Null is a group too.
    """

    def plan(snapshot: Snapshot) -> Rewrite:
        if not snapshot.exists:
            return Rewrite("create", rows, snapshot.partitioning)
        source = resources.enter_context(cached(rows)) if groups is None else rows
        group_keys = select_columns(source if groups is None else groups, by).distinct()
        group_keys = resources.enter_context(cached(group_keys))
        key = Key.of(*by, null_safe=True)
        folders = snapshot.folders_matching(group_keys, by)
        stored = table.scan(snapshot, folders)
        unmatched = key_join(
            stored, prepare_join_keys(group_keys, stored, key), key, "left_anti"
        )
        return Rewrite(
            "replace", stack(unmatched, source), snapshot.partitioning, folders
        )

    with ExitStack() as resources:
        return table.write(plan, batch)


def delete_keys(table: Table, rows: DataFrame, key: Key) -> Snapshot:
    """Delete stored rows whose key appears in `rows`, rewriting only the affected folders."""

    def plan(snapshot: Snapshot) -> Rewrite:
        candidates = table.scan_by_folder(
            snapshot, snapshot.folders_matching(rows, key.columns)
        )
        keys = prepare_join_keys(rows, candidates, key)
        folders, stored = _folders_holding(
            candidates, key_join(candidates, keys, key, "left_semi")
        )
        unmatched = key_join(stored, keys, key, "left_anti")
        return Rewrite(
            "delete", unmatched, snapshot.partitioning, folders, snapshot.unique_key
        )

    with cached(rows):
        return table.write(plan)


def _folders_holding(
    nearby: DataFrame, matches: DataFrame
) -> tuple[list[str], DataFrame]:
    """Return the folders that contain a matching row, and all rows in those folders."""
    folders = [row[0] for row in matches.select(FOLDER).distinct().collect()]
    return folders, _filter_by_folders(nearby, folders)


def _filter_by_folders(rows: DataFrame, folders: list[str]) -> DataFrame:
    return rows.filter(col(FOLDER).isin(folders)).drop(FOLDER)


def _is_compact(stored: DataFrame, folders: Sequence[str]) -> bool:
    """Check whether the folders have enough data, in few enough files, to skip the shuffle."""
    target_file_count = estimate_input_bytes(stored) // BYTES_PER_FILE
    return target_file_count > 0 and len(
        stored.inputFiles()
    ) <= target_file_count + SPARE_FILES_PER_FOLDER * len(folders)


def _get_key_types(rows: DataFrame, key: Key) -> list[str]:
    return [type_name for _, type_name in select_columns(rows, key.columns).dtypes]


def _raise_if_ambiguous(
    table: Table, stored: DataFrame, source: DataFrame, key: Key
) -> None:
    keys = find_ambiguous_keys(stored, source, key)
    examples = [row.asDict() for row in keys.take(MAX_KEYS_IN_ERROR)]
    if examples:
        raise AmbiguousUpsertError(table.path, keys, examples)
