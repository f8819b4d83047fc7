"""Gold tables built from the raw views stream.

Views can arrive weeks late, duplicates can be arbitrarily far apart, and some clocks are years
ahead, so no watermark could evict state without dropping or double-counting views. Deduplication
state is therefore a table of distinct views, partitioned by day: each batch is checked only against
the partitions it touches, and the gold tables are updated incrementally from the new views.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from terrace.plans.incremental import insert_new_views, restate_hours, update_counts
from terrace.plans.sessions import update_sessions
from terrace.session import gather_results
from terrace.sources.exports import VIEW_COLUMNS, cast_views
from terrace.streaming.runner import get_checkpoint_path, start_batch_writer_stream
from terrace.tables.snapshot import Batch
from terrace.tables.table import Table


def start_views_stream(
    raw_views: DataFrame,
    views_table: Table,
    downstream_updates: Mapping[str, Callable[[], None]],
    every: str | None = None,
) -> StreamingQuery:
    """Insert each micro-batch's new views, then run the downstream updates concurrently."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        insert_new_views(views_table, batch_df, batch)
        gather_results(views_table.spark, downstream_updates)

    typed_df = cast_views(raw_views.select(*VIEW_COLUMNS))
    return start_batch_writer_stream(
        typed_df, write_batch, get_checkpoint_path(views_table), every
    )


def start_counts_stream(
    raw_views: DataFrame,
    views_table: Table,
    platform_counts: Table,
    course_counts: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update view counts per daypart, by platform and by course."""
    downstream_updates = {
        "platforms": partial(
            update_counts, views_table, platform_counts, "platform", "users_count"
        ),
        "courses": partial(
            update_counts, views_table, course_counts, "course_id", "views_count"
        ),
    }
    return start_views_stream(raw_views, views_table, downstream_updates, every)


def start_hourly_stream(
    raw_views: DataFrame,
    views_table: Table,
    hourly_table: Table,
    courses: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Update view and user counts per hour and category, restating hours that get late views."""
    downstream_updates = {
        "hourly": partial(restate_hours, views_table, hourly_table, courses)
    }
    return start_views_stream(raw_views, views_table, downstream_updates, every)


def start_sessions_stream(
    raw_views: DataFrame,
    views_table: Table,
    sessions_table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update user sessions. A late view can extend a session or merge two."""
    downstream_updates = {
        "sessions": partial(update_sessions, views_table, sessions_table)
    }
    return start_views_stream(raw_views, views_table, downstream_updates, every)
