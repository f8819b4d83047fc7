"""Incremental sessionization of new and late-arriving views.

Extending a session only requires its start, end and view count, so earlier views are never
rescanned. Sessions shorter than a day are partitioned by start date, and the rare longer ones go in
the null partition. A new view can therefore only affect that partition and those of nearby dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, explode, lit, timestamp_diff, to_date, when

from terrace.operators.merge import stack
from terrace.operators.sequences import assign_session_numbers, aggregate_event_spans
from terrace.plans.incremental import VIEW_KEY
from terrace.reports.journeys import SESSION_GAP
from terrace.session import cached
from terrace.tables.history import get_pending_changes
from terrace.tables.snapshot import Partitioning, Snapshot
from terrace.tables.table import Rewrite, Table
from terrace.tables.writes import overwrite

PARTITION_TIME_COLUMN = "filed_under"
BY_SESSION_DATE = Partitioning("session_date", PARTITION_TIME_COLUMN)
SESSION_TO_SPAN_COLUMNS = {
    "session_start": "start",
    "session_end": "end",
    "views_count": "events",
}
# A short session within the session gap of a view starts at one of these offsets from its date.
NEARBY_DAY_OFFSETS = (-2, -1, 0, 1)


def sessions_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, BY_SESSION_DATE)


def read_sessions(sessions: Table) -> DataFrame:
    """Return one row per session, including open sessions that a later view may extend."""
    return sessions.read().drop(PARTITION_TIME_COLUMN)


def update_sessions(views: Table, sessions: Table) -> None:
    """Merge new rows from a deduplicated views table into the sessions table.

    A view can't be retracted from a session, so all sessions are rebuilt if any views were
    deleted, for example by a rollback.
    """
    changes = get_pending_changes(views, sessions)
    if changes is None:
        return
    if not sessions.exists() or not changes.lost_rows(VIEW_KEY).isEmpty():
        rebuilt_df = _merge_session_spans(
            _get_session_spans(views.read(changes.snapshot.version))
        )
        overwrite(sessions, rebuilt_df, changes.batch)
        return

    def plan_rewrite(base: Snapshot) -> Rewrite:
        offset = explode(lit([*NEARBY_DAY_OFFSETS, None])).alias("offset")
        days_df = (
            new_spans_df.select(to_date("start").alias("day"))
            .distinct()
            .select("day", offset)
        )
        nearby_dates_df = days_df.select(
            date_add("day", "offset").alias(PARTITION_TIME_COLUMN)
        )
        partitions = base.folders_matching(nearby_dates_df, [PARTITION_TIME_COLUMN])
        existing_df = (
            sessions.scan(base, partitions)
            .drop(PARTITION_TIME_COLUMN)
            .withColumnsRenamed(SESSION_TO_SPAN_COLUMNS)
        )
        return Rewrite(
            "extend",
            _merge_session_spans(stack(existing_df, new_spans_df)),
            base.partitioning,
            partitions,
        )

    with cached(_get_session_spans(changes.new_rows(VIEW_KEY))) as new_spans_df:
        sessions.write(plan_rewrite, changes.batch)


def _get_session_spans(views: DataFrame) -> DataFrame:
    return aggregate_event_spans(views, "user_id", "timestamp", SESSION_GAP)


def _merge_session_spans(spans_df: DataFrame) -> DataFrame:
    numbered_df = assign_session_numbers(spans_df, "user_id", SESSION_GAP)
    sessions_df = numbered_df.groupBy("user_id", "session_number").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("events").alias("views_count"),
    )
    is_short = timestamp_diff("DAY", "session_start", "session_end") == 0
    dated_df = sessions_df.withColumn(
        PARTITION_TIME_COLUMN, when(is_short, to_date("session_start"))
    )
    return dated_df.drop("session_number")
