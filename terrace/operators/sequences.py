"""Operators over each entity's time-ordered rows.

The data is skewed: one entity, such as a shared kiosk account, may hold a third of all rows. These
operators therefore never put all of an entity's raw rows in one window partition. They first work
within short time buckets and pass only a few rows per bucket to the per-entity window, so its size
is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from terrace.functions.times import to_microseconds, time_bucket
from terrace.operators.columns import filter_not_null


def find_value_changes(
    df: DataFrame,
    entity_col: str,
    time_col: str,
    tiebreakers: Sequence[str],
    value_col: str,
    with_first: bool = False,
    bucket_size: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Return the rows whose `value_col` differs from the entity's previous row.

    The output columns are entity, time, `previous` and value. Rows are ordered by `time_col`, then
    by `tiebreakers` with nulls first. Rows with a null entity, time or value are dropped.
    `with_first` also includes each entity's first row, with a null `previous`.

    A window partition holds either an entity's rows for one time bucket or two rows from each of
    its buckets. With one-minute buckets, both stay near a million rows even for an entity with
    half a trillion rows a year.
    """
    bucket_window = Window.partitionBy(entity_col, "_slot").orderBy(
        time_col, *tiebreakers
    )
    bucketed_df = (
        filter_not_null(df, entity_col, time_col, value_col)
        .withColumn("_slot", time_bucket(time_col, bucket_size))
        .select(
            entity_col,
            time_col,
            value_col,
            "_slot",
            row_number().over(bucket_window).alias("_place"),
            lag(value_col).over(bucket_window).alias("previous"),
            lead(value_col).over(bucket_window).isNull().alias("_closes"),
        )
    )
    # The first and last rows of an entity's buckets share one window partition, so each first row
    # can look up its previous value. Interior rows already have one and stay partitioned by bucket.
    is_boundary = (col("_place") == 1) | col("_closes")
    is_changed = col("previous") != col(value_col)
    boundary_window = Window.partitionBy(
        entity_col, when(~is_boundary, col("_slot"))
    ).orderBy("_slot", "_place")
    return (
        bucketed_df.filter(is_boundary | is_changed)
        .withColumn(
            "previous", coalesce("previous", lag(value_col).over(boundary_window))
        )
        .filter(coalesce(is_changed, lit(with_first)))
        .select(entity_col, time_col, "previous", value_col)
    )


def aggregate_event_spans(
    df: DataFrame, entity_col: str, time_col: str, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate events into spans: entity, `start`, `end`, `events` and any extra aggregates.

    Each span lies within one time bucket of length `gap`, so its events always share a session.
    """
    span_aggs = (
        F.min(time_col).alias("start"),
        F.max(time_col).alias("end"),
        count("*").alias("events"),
    )
    grouped = filter_not_null(df, entity_col, time_col).groupBy(
        entity_col, time_bucket(time_col, gap).alias("_slot")
    )
    return grouped.agg(*span_aggs, *extra_aggs).drop("_slot")


def assign_session_numbers(
    spans_df: DataFrame, entity_col: str, gap: timedelta
) -> DataFrame:
    """Add a 1-based `session_number` per entity. Inactivity of `gap` or more starts a new session.

    Spans may overlap or be nested, so existing sessions can be merged with late-arriving spans.
    """
    entity_window = Window.partitionBy(entity_col).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = unix_micros("start") - unix_micros(
        max_previous_end
    ) < to_microseconds(gap)
    running_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans_df.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_number", F.sum("_opens").over(running_window).cast("int"))
        .drop("_opens")
    )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    entity_col: str,
    date_col: str,
    output_col: str,
) -> DataFrame:
    """Add the entity's latest `right_df` record on or before each row's date as struct `output_col`.

    Both sides should already be reduced: `left_df` to a few rows per entity and date, `right_df` to
    one. They are unioned and sorted once, avoiding a range join that would pair every date with
    every earlier record. A null entity or date never matches.
    """
    payload = struct(*right_df.drop(entity_col, date_col).columns).alias("_record")
    records_df = filter_not_null(right_df, entity_col, date_col).select(
        entity_col, date_col, payload
    )
    entity_window = Window.partitionBy(entity_col).orderBy(
        date_col, col("_record").isNull()
    )
    running_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        left_df.unionByName(records_df, allowMissingColumns=True)
        .withColumn(output_col, last("_record", ignorenulls=True).over(running_window))
        .filter(col("_record").isNull())
        .drop("_record")
    )
