"""Registry of jobs that incrementally update gold tables from an upstream table's changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from terrace.plans.incremental import (
    BY_VIEW_MONTH,
    restate_audience_sketches,
    restate_days,
    update_counts,
)
from terrace.plans.members import update_change_feed
from terrace.plans.sessions import BY_SESSION_DATE, update_sessions
from terrace.tables.snapshot import Partitioning
from terrace.tables.table import Table, TableNotFoundError


@dataclass(frozen=True)
class IncrementalJob:
    """An `update(upstream, target)` function and the target table's partitioning."""

    update: Callable[[Table, Table], None]
    partitioning: Partitioning | None = None


INCREMENTAL_JOBS: Mapping[str, IncrementalJob] = {
    "platform_counts": IncrementalJob(
        partial(update_counts, dimension="platform", count="users_count")
    ),
    "course_counts": IncrementalJob(
        partial(update_counts, dimension="course_id", count="views_count")
    ),
    "daily_activity": IncrementalJob(restate_days, BY_VIEW_MONTH),
    "audience_sketches": IncrementalJob(restate_audience_sketches, BY_VIEW_MONTH),
    "sessions": IncrementalJob(update_sessions, BY_SESSION_DATE),
    "member_changes": IncrementalJob(update_change_feed),
}


def follow(spark: SparkSession, name: str, upstream_path: str, path: str) -> Table:
    """Update the table at `path` to reflect the latest version of its upstream table."""
    job = INCREMENTAL_JOBS[name]
    upstream = Table(spark, upstream_path)
    if not upstream.exists():
        raise TableNotFoundError(f"there is no table at {upstream.path}")
    target = Table(spark, path, job.partitioning)
    job.update(upstream, target)
    return target
