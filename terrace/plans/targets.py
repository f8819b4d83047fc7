"""Target tables and the write modes that combine incoming rows with existing ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from terrace.operators.dedupe import drop_duplicates, merge_duplicate_flags, keep_latest
from terrace.operators.joins import Key
from terrace.tables import writes
from terrace.tables.snapshot import Batch, Partitioning, Snapshot
from terrace.tables.table import Table

WRITER_ALIASES = {"delta_lake_merge": "merge"}
REDUCING_WRITERS = ("insert_new", "merge_newest", "merge_flags")
KEYED_WRITERS = ("merge", *REDUCING_WRITERS)
WRITERS = (*KEYED_WRITERS, "append", "overwrite")


@dataclass(frozen=True)
class Target:
    """A target table and its write mode.

    - `merge` upserts on the key.
    - `insert_new` inserts rows with new keys and leaves existing rows unchanged.
    - `merge_newest` keeps the existing or incoming row with the highest `order_by` for each key.
    - `merge_flags` keeps one row per key, taking the logical OR of each boolean column and the
      maximum of every other column.
    - `append` and `overwrite` need no key.

    `merge_newest` and `merge_flags` always use null-safe key matching.
    """

    folder: str
    name: str
    writer: str = "merge"
    key: Key | None = None
    partitioning: Partitioning | None = None
    order_by: str | None = None

    def __post_init__(self) -> None:
        if self.writer not in WRITERS:
            raise ValueError(
                f"unknown writer_type {self.writer!r}; the writers are {WRITERS}"
            )
        if self.writer in KEYED_WRITERS and self.key is None:
            raise ValueError(
                f"writer_type {self.writer!r} needs a primary_key that is not empty"
            )
        if self.writer == "merge_newest" and not self.order_by:
            raise ValueError("writer_type 'merge_newest' needs order_by")

    @property
    def path(self) -> str:
        return f"{self.folder.rstrip('/')}/{self.name}"

    def table(self, spark: SparkSession) -> Table:
        return Table(spark, self.path, self.partitioning)

    def side_table(self, spark: SparkSession, suffix: str) -> Table:
        return Table(spark, f"{self.path}_{suffix}")

    def write(
        self,
        table: Table,
        df: DataFrame,
        unique: bool = False,
        batch: Batch | None = None,
        afresh: bool = False,
    ) -> Snapshot:
        """Write `df` to the table using the configured write mode.

        Set `unique` only if `df` has one row per key. `afresh` overwrites the existing rows.
        """
        unique = unique and self.key is not None
        if afresh or self.writer == "overwrite":
            return writes.overwrite(
                table, self._reduce(df), batch, self.key if unique else None
            )
        if self.writer == "append":
            return writes.append(table, df, batch)
        if self.writer == "merge":
            return writes.upsert(table, df, self.key, unique, batch)
        if self.writer == "insert_new":
            return writes.insert_new(table, df, self.key, batch)
        return writes.upsert_with_combiner(
            table, df, self.key.columns, self._reduce, batch
        )

    def stores_as_given(self, version: int, afresh: bool = False) -> bool:
        """Return whether this table version contains exactly the rows passed to `write`."""
        starts_empty = version == 1 or afresh or self.writer == "overwrite"
        return starts_empty and self.writer not in REDUCING_WRITERS

    def _reduce(self, df: DataFrame) -> DataFrame:
        """Apply this write mode's deduplication, if any, as if writing to an empty table."""
        if self.writer == "insert_new":
            return drop_duplicates(df, self.key.columns)
        if self.writer == "merge_newest":
            return keep_latest(df, self.key.columns, self.order_by)
        if self.writer == "merge_flags":
            return merge_duplicate_flags(df, self.key.columns)
        return df
