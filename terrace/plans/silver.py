"""Silver load: apply a spec's steps to newly landed files and write to the target table.

Alongside the table `<name>`, a load may maintain `<name>_rejected` (unreadable lines and files),
`<name>_quarantine` (rows with an invalid key) and `<name>_runs` (metrics per run). Every write is
tagged with the batch number, which makes loads idempotent: rerunning an interrupted load performs
only the missing writes.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Iterator
from contextlib import nullcontext
from datetime import datetime
from functools import partial, reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from terrace.functions.times import truncate_to_utc_second
from terrace.operators.columns import require_columns
from terrace.operators.merge import stack
from terrace.operators.quarantine import split_invalid_rows
from terrace.operators.steps import apply_steps, get_declared_types
from terrace.plans.erasure import ErasureRequests
from terrace.plans.run_log import get_idle_run_metrics, log_run, compute_run_metrics
from terrace.plans.specs import SilverSpec, SpecError
from terrace.session import cached
from terrace.sources.extract import PROVENANCE_COLUMNS
from terrace.sources.landing import FileBatch, FileLedger, list_landed
from terrace.tables import writes
from terrace.tables.filesystem import Folder
from terrace.tables.history import find_version_for_batch
from terrace.tables.snapshot import Batch
from terrace.tables.table import Table

log = logging.getLogger(__name__)


class SilverLoad:
    """The load job defined by a silver spec, and its output tables."""

    def __init__(self, spark: SparkSession, spec: SilverSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.table = spec.target.table(spark)
        self.rejected = spec.target.side_table(spark, "rejected")
        self.quarantine = spec.target.side_table(spark, "quarantine")
        self.run_log = spec.target.side_table(spark, "runs")
        # Specs that load the same table from different folders each get their own ledger.
        source_uris = "\n".join(Folder(spark, feed.path).uri() for feed in spec.feeds)
        ledger_name = hashlib.sha256(source_uris.encode()).hexdigest()[:16]
        self.ledger = FileLedger(spark, f"{self.table.path}/_ledgers/{ledger_name}")

    def run(self, at: datetime | None = None, full: bool = False) -> list[FileBatch]:
        """Load pending files with load time `at` (default: now) and return the processed batches.

        A `full` refresh also reprocesses consumed files and overwrites the table, as required
        after a spec change. Table sources are always read in full.
        """
        at = truncate_to_utc_second(at)
        feeds = self.spec.feeds
        if all(feed.names_table(self.spark) for feed in feeds):
            self.store(
                _union_all(feed.read_all(self.spark, at) for feed in feeds),
                at,
                afresh=full,
            )
            return []

        processed_batches = []
        for file_batch in self.deliveries(full):
            self._load(file_batch, at)
            self.ledger.mark_consumed(file_batch)
            processed_batches.append(file_batch)
        if not processed_batches:
            log.info("%s: no new files", self.table.path)
            if self.spec.run_log:
                log_run(self.run_log, get_idle_run_metrics(self.table), at)
        return processed_batches

    def deliveries(self, full: bool = False) -> Iterator[FileBatch]:
        """Claim the pending file batches in the ledger."""
        listers = [
            partial(list_landed, self.spark, feed.path) for feed in self.spec.feeds
        ]
        return self.ledger.deliveries(listers, full)

    def read(self) -> DataFrame:
        """Read the target table.

        If it doesn't exist yet and the spec declares its columns, return an empty DataFrame.
        """
        if self.table.exists() or not self.spec.declares_columns:
            return self.table.read()
        return dry_run(self.spark, self.spec)

    def store(
        self,
        raw: DataFrame,
        at: datetime,
        batch: Batch | None = None,
        afresh: bool = False,
        rejected: DataFrame | None = None,
        files_read: int = 0,
    ) -> None:
        """Apply the spec's steps to the raw feed rows and write the target and side tables."""
        spec = self.spec
        if spec.erasure_requests:
            raw = ErasureRequests(Table(self.spark, spec.erasure_requests)).screen(raw)
        valid_df, invalid_df = raw, None
        if spec.quarantine_nulls:
            types = get_declared_types(spec.steps)
            valid_df, invalid_df = split_invalid_rows(raw, spec.quarantine_nulls, types)
        output_df = apply_steps(valid_df.drop(*PROVENANCE_COLUMNS), spec.steps, at)

        write_side_table = writes.overwrite if afresh else writes.append
        # For the run log, count a backlog from the table, since a cached copy would be far larger.
        is_stored_as_is = partial(spec.target.stores_as_given, afresh=afresh)
        needs_cache = spec.run_log and not is_stored_as_is(self.table.version() + 1)
        with cached(output_df) if needs_cache else nullcontext():
            snapshot = spec.target.write(
                self.table, output_df, spec.leaves_unique_keys, batch, afresh
            )
            for side_table, side_df in (self.quarantine, invalid_df), (
                self.rejected,
                rejected,
            ):
                if side_df is not None:
                    write_side_table(side_table, side_df, batch)
            if spec.run_log:
                version = (
                    find_version_for_batch(self.table, batch)
                    if batch
                    else snapshot.version
                )
                written_df = (
                    self.table.read(version) if is_stored_as_is(version) else output_df
                )
                metrics = compute_run_metrics(
                    self.table,
                    version,
                    spec.target.key,
                    files_read,
                    raw,
                    invalid_df,
                    written_df,
                )
                log_run(self.run_log, metrics, at, batch)

    def _load(self, file_batch: FileBatch, at: datetime) -> None:
        feed_dfs, rejected_dfs, files_read = [], [], 0
        for feed, files in zip(self.spec.feeds, file_batch.files):
            if files:
                extract = feed.read_files(self.spark, files)
                feed_dfs.append(apply_steps(extract.rows, feed.steps, at))
                rejected_dfs.append(extract.rejected)
                files_read += feed.count_files(files)
        log.info(
            "%s: run %d loads %d files", self.table.path, file_batch.number, files_read
        )
        self.store(
            _union_all(feed_dfs),
            at,
            file_batch.batch,
            file_batch.full,
            _union_all(rejected_dfs),
            files_read,
        )


def run_silver(
    spark: SparkSession,
    spec: SilverSpec,
    at: datetime | None = None,
    full: bool = False,
) -> SilverLoad:
    """Run a silver spec once and return the load, whose `table` is the target table."""
    load = SilverLoad(spark, spec)
    load.run(at, full)
    return load


def dry_run(spark: SparkSession, spec: SilverSpec) -> DataFrame:
    """Run a spec with declared columns on empty input; raise SpecError on a schema mismatch."""
    try:
        feed_dfs = (
            apply_steps(feed.read_nothing(spark), feed.steps) for feed in spec.feeds
        )
        raw_df = _union_all(feed_dfs).drop(*PROVENANCE_COLUMNS)
        require_columns(raw_df, spec.quarantine_nulls)
        output_df = apply_steps(raw_df, spec.steps)
        require_columns(output_df, spec.target.key.columns if spec.target.key else ())
    except (ValueError, PySparkException) as error:
        raise SpecError(f"{spec.target.name}: {error}") from error
    return output_df


def _union_all(dfs: Iterable[DataFrame | None]) -> DataFrame | None:
    present_dfs = [df for df in dfs if df is not None]
    return reduce(stack, present_dfs) if present_dfs else None
