"""Update gold tables incrementally from a views table's changes, avoiding a full recompute.

Each gold table stores the last processed version of the views table along with its rows. An update
can therefore be repeated, skipped or interrupted: the next one processes exactly the pending changes.
Updates are cheapest when the views table is written with `insert_new`, since its changes are then
just the new views.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, date_trunc, isnotnull, to_date, xxhash64

from terrace.operators.columns import (
    LOAD_TIMESTAMP_COLUMN,
    PART_OF_DAY_COLUMN,
    stamp_load_time,
    with_part_of_day,
)
from terrace.operators.joins import Key
from terrace.reports.activity import daily_activity, hourly_category_activity
from terrace.reports.estimates import daily_audience_sketches
from terrace.session import cached
from terrace.sources.exports import VIEW_COLUMNS
from terrace.tables.history import ChangeSet, get_pending_changes
from terrace.tables.snapshot import Batch, Partitioning
from terrace.tables.table import Table
from terrace.tables.writes import (
    insert_new,
    overwrite,
    replace_groups,
    upsert_with_combiner,
)

VIEW_KEY = Key(VIEW_COLUMNS, null_safe=True)
BY_VIEW_DATE = Partitioning("view_date", "timestamp")
BY_VIEW_MONTH = Partitioning("view_month", "view_date", "month")


def distinct_views_table(spark: SparkSession, path: str) -> Table:
    """Return a table for `insert_new_views`, partitioned by day to limit the deduplication scan."""
    return Table(spark, path, BY_VIEW_DATE)


def insert_new_views(
    views: Table, typed_df: DataFrame, batch: Batch | None = None
) -> None:
    """Insert the views that are not already in the table, using null-safe key matching."""
    insert_new(views, typed_df.select(*VIEW_COLUMNS), VIEW_KEY, batch)


def update_counts(
    views: Table, gold: Table, dimension: str, count: str, at: datetime | None = None
) -> None:
    """Update the view counts by `dimension` and part of day by applying the pending deltas.

    Only groups whose count changes get the load timestamp `at`.
    """
    changes = get_pending_changes(views, gold)
    if changes is None:
        return
    group_columns = [dimension, PART_OF_DAY_COLUMN]

    def sum_counts(df: DataFrame) -> DataFrame:
        latest_load_time = F.max(LOAD_TIMESTAMP_COLUMN).alias(LOAD_TIMESTAMP_COLUMN)
        totals_df = df.groupBy(*group_columns).agg(
            F.sum(count).alias(count), latest_load_time
        )
        return totals_df.filter(col(count) != 0)

    deltas_df = stamp_load_time(with_part_of_day(changes.signed(count)), at)
    upsert_with_combiner(
        gold, sum_counts(deltas_df), group_columns, sum_counts, changes.batch
    )


def restate_days(views: Table, gold: Table, at: datetime | None = None) -> None:
    """Recompute view and distinct user counts for changed days, and update their load timestamp."""

    def compute_activity(df: DataFrame) -> DataFrame:
        return stamp_load_time(daily_activity(df), at)

    recompute_changed_periods(
        views, gold, "view_date", to_date("timestamp"), compute_activity
    )


def restate_hours(views: Table, gold: Table, courses: DataFrame) -> None:
    """Recompute view and distinct user counts per category for the hours whose views changed."""
    hour = date_trunc("hour", "timestamp")
    recompute_changed_periods(
        views,
        gold,
        "hour_start",
        hour,
        lambda df: hourly_category_activity(df, courses),
    )


def restate_audience_sketches(views: Table, sketches: Table) -> None:
    """Recompute the course audience sketches for the days whose views changed."""
    recompute_changed_periods(
        views, sketches, "view_date", to_date("timestamp"), daily_audience_sketches
    )


def recompute_changed_periods(
    views: Table,
    gold: Table,
    period_col: str,
    period_expr: Column,
    compute: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace each changed period with the result of `compute` over all of that period's views.

    Use this for non-additive metrics, such as distinct users. `period_expr` truncates a view's
    timestamp to a day or finer, and `compute` must return that value in `period_col`. Only the
    partitions of changed periods are read.
    """
    changes = get_pending_changes(views, gold)
    if changes is None:
        return
    if not gold.exists():
        overwrite(gold, compute(changes.after), changes.batch)
        return
    snapshot = changes.snapshot
    with cached(_find_changed_periods(changes, period_col, period_expr)) as periods_df:
        timestamps_df = periods_df.select(col(period_col).alias("timestamp"))
        pruned_df = views.scan(
            snapshot, snapshot.folders_matching(timestamps_df, ["timestamp"])
        )
        affected_df = pruned_df.join(
            periods_df, period_expr == col(period_col), "left_semi"
        )
        replace_groups(
            gold, compute(affected_df), [period_col], periods_df, changes.batch
        )


def _find_changed_periods(
    changes: ChangeSet, period_col: str, period_expr: Column
) -> DataFrame:
    # A view rewritten unchanged appears both before and after, so its sign and hash cancel out.
    is_changed = (F.sum("sign") != 0) | (bit_xor(xxhash64(*VIEW_COLUMNS)) != 0)
    periods_df = (
        changes.signed("sign")
        .groupBy(period_expr.alias(period_col))
        .agg(is_changed.alias("differs"))
    )
    return periods_df.filter(col("differs") & isnotnull(period_col)).select(period_col)
