"""Streaming loads into silver tables."""

from __future__ import annotations

from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, to_date, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from terrace.functions.times import to_microseconds, truncate_to_utc_second
from terrace.operators.columns import filter_not_null
from terrace.operators.dedupe import keep_latest
from terrace.operators.steps import apply_steps
from terrace.plans.incremental import insert_new_views
from terrace.plans.silver import SilverLoad
from terrace.plans.specs import SilverSpec
from terrace.session import cached
from terrace.sources.csv_files import build_string_schema
from terrace.sources.exports import cast_members, cast_views
from terrace.sources.extract import SOURCE_FILE, ExtractResult, with_provenance
from terrace.sources.landing import get_pending_folder
from terrace.streaming.runner import (
    get_checkpoint_path,
    read_file_stream,
    start_batch_writer_stream,
)
from terrace.tables.snapshot import Batch
from terrace.tables.table import Table
from terrace.tables.writes import append, upsert_with_combiner

ALLOWED_LATENESS = timedelta(hours=72)
ON_TIME = "on_time"
CURRENT_MEMBER_COLUMNS = (
    "user_id",
    "record_id",
    "updated_date",
    "last_login",
    "plan_name",
    "time_zone",
)


def start_silver_stream(
    spark: SparkSession, spec: SilverSpec, every: str | None = None
) -> StreamingQuery:
    """Stream a silver spec's landing folder, stamping each batch with its processing time.

    The spec must have one CSV source with declared columns. With `null_safe` set, the result is
    independent of batch boundaries. As in a batch load, a `multiLine` file with an unclosed quote
    goes to the rejected table.
    """
    feed = spec.feeds[0]
    if (
        len(spec.feeds) > 1
        or feed.file_type != "csv"
        or feed.is_split_as_text
        or not feed.columns
    ):
        raise ValueError(
            "a stream needs one CSV source, not untidy, with columns by position"
        )
    load = SilverLoad(spark, spec)
    schema = build_string_schema(list(feed.columns))
    options = {"header": True, **feed.options}
    if feed.has_line_breaks:
        # Here the stream is only used for file discovery. Disable header handling so that a file
        # whose entire content parses as the header is still discovered.
        options["header"] = False
    source_df = read_file_stream(
        spark, get_pending_folder(spark, feed.path), "csv", schema, options
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        now = truncate_to_utc_second()
        extract = ExtractResult(batch_df)
        files_df = batch_df.select(SOURCE_FILE).distinct()
        # Collects only this batch's file names, which the file source already holds in memory.
        if feed.has_line_breaks and (
            paths := [unquote(uri) for (uri,) in files_df.collect()]
        ):
            extract = feed.read_files(batch_df.sparkSession, paths)
        files_read = files_df.count() if spec.run_log else 0
        raw_df = apply_steps(extract.rows, feed.steps, now)
        load.store(raw_df, now, batch, rejected=extract.rejected, files_read=files_read)

    stream_df = feed.with_path_columns(with_provenance(source_df))
    return start_batch_writer_stream(
        stream_df, write_batch, f"{load.ledger.table.path}_stream", every
    )


def start_current_members_stream(
    raw_members: DataFrame, members_table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each member, regardless of arrival order."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return keep_latest(df, ["user_id"], "record_id")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_with_combiner(
            members_table, batch_df, ["user_id"], get_latest_records, batch
        )

    members_df = filter_not_null(cast_members(raw_members), "user_id").select(
        *CURRENT_MEMBER_COLUMNS
    )
    return start_batch_writer_stream(
        members_df, write_batch, get_checkpoint_path(members_table), every
    )


def start_routing_stream(
    raw_views: DataFrame,
    on_time_table: Table,
    side_table: Table,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    every: str | None = None,
) -> StreamingQuery:
    """Write deduplicated on-time views, routing all undated, future and late rows to a side table.

    Lateness is measured against each row's `landed_at` instead of a watermark, so the result is
    independent of batch boundaries and one skewed clock can't cause other rows to be marked late.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            insert_new_views(
                on_time_table, batch_df.filter(col("route") == ON_TIME), batch
            )
            append(side_table, batch_df.filter(col("route") != ON_TIME), batch)

    routed_df = cast_views(raw_views).withColumn(
        "route", _assign_route(allowed_lateness)
    )
    return start_batch_writer_stream(
        routed_df, write_batch, get_checkpoint_path(on_time_table), every
    )


def count_routes(on_time_table: Table, side_table: Table) -> DataFrame:
    """Count the rows in both tables by date and route."""
    on_time_df = on_time_table.read().select("timestamp", lit(ON_TIME).alias("route"))
    combined_df = on_time_df.unionByName(side_table.read().select("timestamp", "route"))
    grouped = combined_df.groupBy(to_date("timestamp").alias("view_date"), "route")
    return grouped.agg(count("*").alias("row_count"))


def _assign_route(allowed_lateness: timedelta) -> Column:
    delay_micros = unix_micros("landed_at") - unix_micros("timestamp")
    return (
        when(isnull("timestamp"), "undated")
        .when(delay_micros < 0, "future")
        .when(delay_micros > to_microseconds(allowed_lateness), "late")
        .otherwise(ON_TIME)
    )
